"""Intermediate tables, plus join and running-total helpers shared by several operators."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shortlist.llm.tasks import SMALL_BATCH_CONF
from shortlist.schema import INT, LONG, struct_of
from shortlist.session import default_conf, create_local_df
from shortlist.sources.folders import ScratchFolder, materialize

# Broadcast threshold for numeric tables, in values (rows times columns).
MAX_BROADCAST_VALUES = 1_500_000
# Rows that match on both columns are duplicates of the same document.
DOCUMENT_KEY = ("doc_id", "text_hash")

# A query's shuffle files are no longer needed once its result is materialized.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


class Workspace(ScratchFolder):
    """Intermediate tables for one operator call. They truncate lineage and survive executor loss."""

    def table(self, df: DataFrame) -> DataFrame:
        """Materialize `df` for the duration of the `with` block and return the stored copy."""
        with default_conf(self.spark, _SHUFFLE_CLEANUP_CONF | SMALL_BATCH_CONF):
            return super().table(df)

    def result(self, df: DataFrame, purpose: str) -> DataFrame:
        """Materialize `df` to a table that outlives the `with` block."""
        with default_conf(self.spark, _SHUFFLE_CLEANUP_CONF | SMALL_BATCH_CONF):
            return materialize(df, purpose)


def document_key_columns() -> list[Column]:
    """Return the `DOCUMENT_KEY` columns, which identify documents even with null or duplicate ids."""
    return [
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64("text").alias("text_hash"),
    ]


def pack_row_struct() -> Column:
    """Pack all input columns into a `row` struct to avoid name collisions with temporary columns."""
    return F.struct("*").alias("row")


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a materialized numeric table if a count shows it is small enough."""
    is_small = df.count() * len(df.columns) <= MAX_BROADCAST_VALUES
    return F.broadcast(df) if is_small else df


def join_to_first_row(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Left join `lookup_df`, unique on `keys`, to one row of `df` per key; duplicates get nulls.

    The join is null-safe and shares one shuffle with the window that picks among duplicates.
    """
    # Leading with the hash keeps the sort fast, and encoding the key as JSON makes it null-safe.
    join_keys = {"key_hash": F.xxhash64(*keys), "key": F.to_json(F.struct(*keys))}
    joined = df.withColumns(join_keys).join(
        lookup_df.withColumns(join_keys).drop(*keys), list(join_keys), "left"
    )
    row_number = F.row_number().over(Window.partitionBy(*join_keys).orderBy(F.lit(0)))
    first_row_cols = {
        name: F.when(F.col("copy") == 1, F.col(name))
        for name in lookup_df.drop(*keys).columns
    }
    return (
        joined.withColumn("copy", row_number)
        .withColumns(first_row_cols)
        .drop(*join_keys, "copy")
    )


def add_running_total(
    workspace: Workspace,
    df: DataFrame,
    order_cols: Sequence[str],
    value_col: str,
    output_col: str,
) -> DataFrame:
    """Add `output_col`, the sum of `value_col` over all preceding rows ordered by `order_cols`.

    Rows are range-partitioned and each range is summed in its own task. Only one total per shuffle
    partition is collected, and the result doesn't depend on the partition boundaries.
    """
    ranged_df = workspace.table(
        df.repartitionByRange(*order_cols).withColumn("range", F.spark_partition_id())
    )
    totals = sorted(ranged_df.groupBy("range").agg(F.sum(value_col)).collect())
    starts = accumulate((total for _, total in totals), initial=0)
    offsets = [
        (partition_id, start) for (partition_id, _), start in zip(totals, starts)
    ]
    offsets_df = create_local_df(
        workspace.spark, offsets, struct_of(range=INT, range_start=LONG)
    )
    window = (
        Window.partitionBy("range")
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        ranged_df.repartitionById(max(len(totals), 1), "range")
        .join(F.broadcast(offsets_df), "range")
        .withColumn(
            output_col,
            F.col("range_start") + F.sum(value_col).over(window) - F.col(value_col),
        )
        .drop(*offsets_df.columns)
    )
