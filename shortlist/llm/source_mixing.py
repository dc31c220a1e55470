"""Mix sources by target weight into shards of fixed-length blocks.

Each source's documents are concatenated in a seeded order and split into blocks. A `Schedule`
assigns a source and block to each slot of each shard, and a join on the block index fills the
slots. Planning uses only document sizes; tokens are not shuffled until they are requested.
"""

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate, count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shortlist.llm.mix_schedule import Schedule, compute_capped_targets
from shortlist.llm.tasks import parse_arrow_schema
from shortlist.llm.workspace import (
    DOCUMENT_KEY,
    Workspace,
    join_to_first_row,
    document_key_columns,
    add_running_total,
    pack_row_struct,
)
from shortlist.operators.joins import join_on
from shortlist.schema import DOUBLE, INT, LONG, TEXT, struct_of
from shortlist.session import get_shuffle_partitions, create_local_df

# Bounded because per-source sizes are collected to the driver and per-source targets are broadcast.
MAX_SOURCES = 100_000

_WORD = r"[^\x20\x09-\x0D]+"
_SPACING = r"[\x20\x09-\x0D]*"
_SLOT_SCHEMA = "shard long, slot int, source_no int, epoch int, block long, length long"
_SOURCE_SCHEMA = struct_of(
    source=TEXT, source_no=INT, source_size=LONG, source_start=LONG, target=DOUBLE
)
_DOCUMENT_SOURCE_KEY = [*DOCUMENT_KEY, "source"]

Weights = Mapping[str | None, float] | Callable[[list[str | None]], Sequence[float]]


def words(text: str | Column = "text") -> Column:
    """Split `text` into words on ASCII whitespace."""
    return F.regexp_extract_all(text, F.lit(_WORD), 0)


@dataclass(frozen=True)
class MixPlan:
    """A planned mix of `docs`.

    `placed` holds each row's `size` and `start` offset within its source. `layout` has one row per
    document segment in a slot, covering `taken` tokens from token offset `first`.
    """

    docs: DataFrame
    tokens: Column
    placed: DataFrame
    layout: DataFrame

    def usage(self) -> DataFrame:
        """Return each row's doc_id, size, source_size, source target, tokens taken and source."""
        join_keys = ["source_no", "start", "size"]
        totals = self.layout.groupBy(join_keys).agg(F.sum("taken").alias("taken"))
        joined = self.placed.join(totals, join_keys, "left").fillna({"taken": 0})
        return joined.select(
            "doc_id", "size", "source_size", "target", "taken", "source"
        )

    def blocks(self) -> DataFrame:
        """Return the mixed blocks: the `source` and `tokens` for each `slot` of each `shard`."""
        segment = F.struct("shard", "slot", "start", "first", "taken")
        segment_tokens = F.slice("content", F.col("first") + 1, "taken").alias("tokens")
        sorted_segments = F.sort_array(
            F.collect_list(F.struct("start", segment_tokens))
        )
        return (
            self._with_content(self.layout, segment, self.tokens)
            .groupBy("shard", "slot", "source")
            .agg(F.flatten(sorted_segments["tokens"]).alias("tokens"))
        )

    def documents(self) -> DataFrame:
        """Return a word-level mix in the input schema, with one row per document per epoch used.

        Fully selected texts are unchanged. Partially selected texts are reduced to the selected
        words, each with its trailing whitespace. Other columns pass through unchanged.
        """
        sorted_spans = F.sort_array(F.collect_list(F.struct("first", "taken")))
        per_epoch = self.layout.groupBy(
            *_DOCUMENT_SOURCE_KEY, "start", "size", "epoch"
        ).agg(F.when(F.sum("taken") < F.col("size"), sorted_spans).alias("spans"))
        text = F.col("content.text")
        spans = F.col("spans")

        def concat_spans(tokens: Column) -> Column:
            slices = F.transform(
                spans, lambda span: F.slice(tokens, span.first + 1, span.taken)
            )
            return F.array_join(F.flatten(slices), "")

        # Wrap the words in a one-element array so the regex runs once rather than once per span.
        wrapped = F.array(F.regexp_extract_all(text, F.lit(_WORD + _SPACING), 0))
        new_text = F.when(spans.isNull(), text).otherwise(
            F.transform(wrapped, concat_spans)[0]
        )
        df = self._with_content(per_epoch, F.struct("spans"), pack_row_struct())
        return df.select(
            F.col("content").withField("text", new_text).alias("row")
        ).select("row.*")

    def _with_content(
        self, df: DataFrame, fields: Column, content: Column
    ) -> DataFrame:
        """Return `fields` for each row of `df`, joined to its document's `source` and `content`."""
        per_doc = df.groupBy(*_DOCUMENT_SOURCE_KEY).agg(
            F.collect_list(fields).alias("uses")
        )
        contents = self.docs.select(
            *document_key_columns(), _source_column(), content.alias("content")
        )
        return join_to_first_row(contents, per_doc, _DOCUMENT_SOURCE_KEY).select(
            "source", "content", F.inline("uses")
        )


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    tokens: Column | None = None,
    total: int | None = None,
    max_epochs: int = 3,
    block_tokens: int = 2_048,
    shard_blocks: int = 1_024,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of `total` tokens (default: the input token count), weighted by `source`.

    `weights` maps sources to weights; missing sources get weight 0. It can also be a function that
    receives all sources in code point order, nulls last. `tokens` is an array column and defaults
    to `words()`. Each source contributes exactly its capped target, rounded to a whole token, and
    no token is used more than `max_epochs` times. The result is deterministic across clusters for
    the same rows and seed.

    Null is treated as a regular source. Null or empty texts have size 0 and are never selected, and
    long texts span multiple blocks. All rows are counted, including those with null or duplicate
    ids. Empty input produces an empty mix. Other columns are ignored.
    """
    if min(max_epochs, block_tokens, shard_blocks) < 1 or (total or 0) < 0:
        raise ValueError(
            "epochs and sizes must be positive, and the total not negative"
        )
    spark = docs.sparkSession
    tokens = words() if tokens is None else tokens
    size = F.greatest(F.array_size(tokens), F.lit(0)).cast("long").alias("size")
    with Workspace(spark, "mix") as workspace:
        doc_sizes = workspace.table(
            docs.select(*document_key_columns(), _source_column(), size)
        )
        names, sizes = _collect_source_sizes(doc_sizes)
        total = sum(sizes) if total is None else total
        targets = compute_capped_targets(
            sizes, _resolve_weights(names, weights), total, max_epochs
        )
        source_rows = zip(
            names, count(), sizes, accumulate(sizes, initial=0), map(float, targets)
        )
        sources = F.broadcast(create_local_df(spark, list(source_rows), _SOURCE_SCHEMA))
        hashed = join_on(
            doc_sizes, sources, ["source"], "inner", match_nulls=True
        ).withColumn("lot", F.xxhash64(F.lit(seed), *DOCUMENT_KEY))
        offsets = add_running_total(
            workspace, hashed, ["source_no", "lot", *DOCUMENT_KEY], "size", "start"
        )
        relative_offsets = offsets.withColumn(
            "start", F.col("start") - F.col("source_start")
        )
        positions = workspace.result(
            relative_offsets.drop("lot", "source_start"), "mix-positions"
        )

    quotas = np.array([round(target) for target in targets], np.int64)
    schedule = Schedule(
        np.array(sizes, np.int64), quotas, block_tokens, shard_blocks, seed
    )
    return MixPlan(
        docs, tokens, positions, _assign_documents_to_slots(positions, schedule)
    )


def _source_column() -> Column:
    return F.col("source").cast("string").alias("source")


def _collect_source_sizes(doc_sizes: DataFrame) -> tuple[list[str | None], list[int]]:
    """Collect source names and total sizes, sorted by name in code point order with nulls last."""
    rows = doc_sizes.groupBy("source").agg(F.sum("size")).take(MAX_SOURCES + 1)
    if len(rows) > MAX_SOURCES:
        raise ValueError(f"there are more than {MAX_SOURCES} sources")
    rows.sort(key=lambda row: (row[0] is None, row[0]))
    return [row[0] for row in rows], [row[1] for row in rows]


def _resolve_weights(names: list[str | None], weights: Weights) -> Sequence[float]:
    values = (
        weights(names)
        if callable(weights)
        else [weights.get(name, 0) for name in names]
    )
    if len(values) != len(names) or not all(0 <= value < math.inf for value in values):
        raise ValueError("each source needs one finite weight that is not negative")
    return values


def _assign_documents_to_slots(positions: DataFrame, schedule: Schedule) -> DataFrame:
    """Join the schedule's slots to the document segments that make up their blocks."""
    spark = positions.sparkSession
    schema = parse_arrow_schema(_SLOT_SCHEMA)
    block_size = schedule.block_tokens

    def build_slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard in batch["id"].to_pylist():
                yield pa.RecordBatch.from_pydict(schedule.slots(shard), schema)

    n_partitions = max(min(schedule.shards, get_shuffle_partitions(spark)), 1)
    slots = spark.range(schedule.shards, numPartitions=n_partitions).mapInArrow(
        build_slots, _SLOT_SCHEMA
    )
    block_indices = F.expr(
        f"sequence(start div {block_size}, (start + size - 1) div {block_size})"
    )
    segments = positions.filter(F.col("size") > 0).withColumn(
        "block", F.explode(block_indices)
    )
    block_start = F.col("block") * block_size - F.col("start")
    first = F.greatest(block_start, F.lit(0))
    stop = F.least(block_start + F.col("length"), "size")
    return (
        segments.join(slots, ["source_no", "block"])
        .withColumns({"first": first.cast("int"), "taken": (stop - first).cast("int")})
        .filter(F.col("taken") > 0)
        .drop("length", "source_size", "target")
    )
