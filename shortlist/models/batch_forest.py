"""A persisted random forest, trained incrementally with one tree per batch of log lines.

Batches have a fixed number of lines, so each batch's bookings fit in one task regardless of log
size, and many trees are fitted in parallel. The forest itself grows with the log, so it is stored
in a table from which scoring tasks read their trees.
"""

from collections.abc import Callable, Mapping
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType

from shortlist.arrays import list_array_to_matrix, matrix_to_list_array
from shortlist.models.forest_votes import (
    add_mean_votes,
    mean_votes_beside,
    quality_by_tree,
)
from shortlist.models.training import ForestSize, Predictor
from shortlist.models.tree import Tree, fit_tree
from shortlist.operators.splits import batch_class_coverage, filter_bookings
from shortlist.schema import CLUSTER, DOUBLE, FEATURES, INT, LINE_NO, LONG, struct_of
from shortlist.session import cached, create_local_df
from shortlist.sources.folders import materialize
from shortlist.sources.store import VersionedStore, Table

MIN_LEAF_ROWS = 20
# An interrupted run loses at most this many batches of work.
BATCHES_PER_COMMIT = 8_192

BATCH_SCHEMA = struct_of(
    batch_no=LONG,
    line_count=LONG,
    bookings=LONG,
    clusters=INT,
    accepted=BooleanType(),
    trees=INT,
)
TREE_SCHEMA = struct_of(
    batch_no=LONG,
    feature=ArrayType(INT),
    threshold=ArrayType(DOUBLE),
    link=ArrayType(INT),
    cell=ArrayType(INT),
    share=ArrayType(DOUBLE),
    depth=INT,
)


class BatchForest(VersionedStore):
    """A forest of equally weighted trees stored in a folder, with a record of each processed batch.

    The last batch may be *open* (still receiving lines). Its record and tree are then stored
    separately and rebuilt when more lines arrive.
    """

    def __init__(self, spark: SparkSession, folder: str, version: int | None = None):
        super().__init__(spark, folder, version)
        self.batches, self.trees = Table(self, "batches", BATCH_SCHEMA), Table(
            self, "trees", TREE_SCHEMA
        )
        self._open_batch = Table(self, "open_batch", BATCH_SCHEMA)
        self._open_tree = Table(self, "open_tree", TREE_SCHEMA)

    @property
    def batch_count(self) -> int:
        """The number of closed batches. Every batch with a lower `batch_no` is closed."""
        return self.notes.get("batches", 0)

    @property
    def tree_count(self) -> int:
        """The number of trees: one per accepted batch, including the open batch."""
        return self.notes.get("trees", 0) + (not self._open_tree.is_new())

    def all_batches(self) -> DataFrame:
        """Return the records of all closed batches and of the open batch, if any."""
        return self.batches.read().union(self._open_batch.read())

    def all_trees(self) -> DataFrame:
        """Return the trees of all closed batches and of the open batch, if any."""
        return self.trees.read().union(self._open_tree.read())

    def size(self) -> ForestSize:
        """Return the tree count, maximum depth and total leaf count."""
        num_leaves = F.sum(F.expr("(size(feature) + 1) div 2"))
        return ForestSize(
            *self.all_trees().agg(F.count("*"), F.max("depth"), num_leaves).first()
        )

    def grow(
        self,
        lines: DataFrame,
        examples: DataFrame,
        max_batches: int | None = None,
        min_leaf_rows: int = MIN_LEAF_ROWS,
        max_depth: int | None = None,
        open_batch: int | None = None,
        seed: int = 42,
    ) -> None:
        """Fit a tree for each new batch of `lines` whose bookings cover every cluster.

        `lines` must have a `batch_no`, and `examples` holds their bookings with features. Closed
        batches are skipped, so an interrupted call is safe to retry. The last batch is left open if
        its number equals `open_batch`.
        """
        bookings = filter_bookings(lines).select(LINE_NO, "batch_no")
        batched_df = examples.select(LINE_NO, CLUSTER, FEATURES).join(bookings, LINE_NO)
        fit_fn = partial(fit_tree, min_leaf_rows=min_leaf_rows, max_depth=max_depth)
        with cached(batch_class_coverage(lines, "batch_no")) as coverage:
            end = coverage.agg(F.max("batch_no") + 1).first()[0] or 0
            end = end if max_batches is None else min(end, max_batches)
            closed_end = end - (open_batch == end - 1)
            if end - self.batch_count > BATCHES_PER_COMMIT:
                # Sorted files let each commit read only its own batches.
                batched_df = materialize(
                    batched_df.orderBy("batch_no"), "batched-examples"
                )
            add_batches = partial(
                self._add_batches,
                coverage,
                partial(_fit_trees, batched_df, fit_fn, seed),
            )
            for start in range(self.batch_count, closed_end, BATCHES_PER_COMMIT):
                batch_numbers = range(
                    start, min(start + BATCHES_PER_COMMIT, closed_end)
                )
                with self.commit():
                    num_trees = add_batches(batch_numbers, self.batches, self.trees)
                    self.notes.update(batches=batch_numbers.stop, trees=num_trees)
            if closed_end < end:
                with self.commit():
                    add_batches(
                        range(closed_end, end), self._open_batch, self._open_tree
                    )

    def transform(self, df: DataFrame) -> DataFrame:
        """Add `probs` to a DataFrame with a `features` column."""
        return add_mean_votes(df, self._voters())

    def score_beside(
        self, df: DataFrame, other_predictors: Mapping[str, Predictor]
    ) -> DataFrame:
        """Replace `features` with `probs` and the outputs of `other_predictors`, in a single pass."""
        return mean_votes_beside(df, self._voters(), other_predictors)

    def growth_curve(self, holdout_df: DataFrame) -> DataFrame:
        """Return the batch records with `holdout_map`, the MAP@5 on `holdout_df` as of each batch.

        Votes accumulate tree by tree, so the whole curve needs only one scoring pass.
        """
        return self.all_batches().join(
            quality_by_tree(holdout_df, self.all_trees()), "trees", "left"
        )

    def _voters(self) -> DataFrame:
        if not self.tree_count:
            raise ValueError(
                "the forest has no tree: no batch's bookings held every cluster"
            )
        return self.all_trees()

    def _add_batches(
        self,
        coverage: DataFrame,
        fit_batches: Callable[[list[int]], DataFrame],
        numbers: range,
        batch_table: Table,
        tree_table: Table,
    ) -> int:
        """Append the batches in `numbers`, replacing any open batch, and return the tree count."""
        for table in (self._open_batch, self._open_tree):
            self.set_parts(table.name, [])
        selected_df = coverage.filter(
            F.col("batch_no").between(numbers[0], numbers[-1])
        )
        records = []
        accepted = []
        prior_tree_count = self.tree_count
        for batch in sorted(
            selected_df.select(*BATCH_SCHEMA.names[:-2], "complete").collect()
        ):
            if batch["complete"]:
                accepted.append(batch["batch_no"])
            records.append((*batch, prior_tree_count + len(accepted)))
        if accepted:
            tree_table.append(fit_batches(accepted))
        batch_table.append(
            create_local_df(self.spark, records, BATCH_SCHEMA).coalesce(1)
        )
        return prior_tree_count + len(accepted)


def _fit_trees(
    examples: DataFrame, shaped: Callable[..., Tree], seed: int, numbers: list[int]
) -> DataFrame:
    """Call `shaped` to fit a tree for each batch in `numbers` (ascending), one task per batch."""

    def fit_batch(batch: pa.Table) -> pa.Table:
        batch = batch.sort_by(LINE_NO)
        rng = np.random.default_rng([seed, batch["batch_no"][0].as_py()])
        tree = shaped(
            list_array_to_matrix(batch[FEATURES]), batch[CLUSTER].to_numpy(), rng=rng
        )
        tree_cols = {
            name: matrix_to_list_array(values[None])
            for name, values in tree._asdict().items()
        }
        depth = np.int32([tree.depth])
        return pa.table(
            {"batch_no": batch["batch_no"][:1], **tree_cols, "depth": depth}
        )

    partition_id = (F.col("batch_no") - numbers[0]).cast("int").alias("task")
    return (
        examples.filter(F.expr(f"batch_no IN ({', '.join(map(str, numbers))})"))
        .select(partition_id, "batch_no", LINE_NO, CLUSTER, FEATURES)
        .repartitionById(numbers[-1] - numbers[0] + 1, "task")
        .groupBy("task")
        .applyInArrow(fit_batch, TREE_SCHEMA)
    )
