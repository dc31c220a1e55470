"""Deterministic, exact-size random splits and sequential batching."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shortlist.operators.lots import exact_sample_condition, lot
from shortlist.operators.numbering import assign_row_ids, number_by_digest
from shortlist.schema import (
    CLUSTER,
    ID,
    IS_BOOKING,
    LINE_NO,
    N_CLUSTERS,
    REQUEST_SCHEMA,
    GROUND_TRUTH_SCHEMA,
)
from shortlist.sources.folders import make_unique_path

# Hold out 20% of the rows. The two splits use different seeds so that they are independent.
HOLDOUT_FRACTION = 0.2
HOLDOUT_SEED = 42
STRATIFIED_SEED = 43
# Number of log events, including clicks, in the training batch for each tree of the forest.
BATCH_LINES = 200_000


@dataclass(frozen=True, eq=False)
class Split:
    """A split of `lines` into history (training) and holdout sets, defined by a condition."""

    lines: DataFrame
    is_held_out: Column

    @classmethod
    def of(cls, history_df: DataFrame, holdout_df: DataFrame) -> "Split":
        """Create a split from two separate tables. Reading one set doesn't scan the other."""
        events_df = history_df.withColumn("_held_out", F.lit(False)).unionByName(
            holdout_df.withColumn("_held_out", F.lit(True))
        )
        return cls(events_df, F.col("_held_out"))

    @property
    def history(self) -> DataFrame:
        """The events used for training."""
        return self.lines.filter(~self.is_held_out)

    @property
    def holdout(self) -> DataFrame:
        """The events used for evaluation."""
        return self.lines.filter(self.is_held_out)

    @property
    def bookings(self) -> "Split":
        """This split restricted to bookings. Clicks are filtered out before any hashing."""
        return Split(filter_bookings(self.lines), self.is_held_out)

    def written(self, *columns: str) -> "Split":
        """Materialise `columns` in the shared folder, partitioned by the holdout flag.

        The returned split can be reused without rescanning the log or recomputing hashes.
        """
        spark = self.lines.sparkSession
        flagged_df = self.lines.select(*columns, self.is_held_out.alias("held_out"))
        flagged_df.write.partitionBy("held_out").parquet(
            path := make_unique_path(spark, "split")
        )
        return Split(
            spark.read.schema(flagged_df.schema).parquet(path), F.col("held_out")
        )


def filter_bookings(events_df: DataFrame) -> DataFrame:
    """Return only booking events, excluding clicks."""
    return events_df.filter(F.col(IS_BOOKING) == 1)


def holdout_split(
    events_df: DataFrame,
    key: str = LINE_NO,
    fraction: float = HOLDOUT_FRACTION,
    seed: int = HOLDOUT_SEED,
) -> Split:
    """Split events into history and a holdout of exactly `fraction` of the rows, rounded up."""
    return Split(events_df, exact_sample_condition(events_df, key, fraction, seed))


def assign_holdout_ids(
    holdout_df: DataFrame,
    key: str = LINE_NO,
    fraction: float = HOLDOUT_FRACTION,
    seed: int = HOLDOUT_SEED,
) -> DataFrame:
    """Assign consecutive ids from 0 to the holdout from `holdout_split`, in sampling hash order."""
    return number_by_digest(holdout_df, lot(key, seed), key, ID, spread=fraction)


def build_validation_tables(holdout_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split a numbered holdout into unlabelled requests and ground truth with matching ids."""
    return holdout_df.select(REQUEST_SCHEMA.names), holdout_df.select(
        GROUND_TRUTH_SCHEMA.names
    )


def stratified_split(
    df: DataFrame,
    key: str = LINE_NO,
    label_col: str = CLUSTER,
    fraction: float = HOLDOUT_FRACTION,
    seed: int = STRATIFIED_SEED,
) -> DataFrame:
    """Add a `split` column, 'train' or 'validation', stratified by the integer `label_col`.

    Exactly `fraction` of the rows, rounded up, are 'validation'. They are allocated across labels
    by the largest remainder method.
    """
    is_validation = exact_sample_condition(df, key, fraction, seed, strata=label_col)
    return df.withColumn(
        "split", F.when(is_validation, "validation").otherwise("train")
    )


def assign_folds(
    df: DataFrame, num_folds: int, key: str = LINE_NO, seed: int = HOLDOUT_SEED
) -> DataFrame:
    """Assign `fold` round-robin in sampling hash order, so fold sizes differ by at most one."""
    numbered_df = number_by_digest(df, lot(key, seed), key, "fold", narrow=True)
    return numbered_df.withColumn("fold", (F.col("fold") % num_folds).cast("int"))


def assign_batches(events_df: DataFrame, batch_size: int = BATCH_LINES) -> DataFrame:
    """Add a `batch_no` column that increments every `batch_size` rows in `line_no` order."""
    numbered_df = assign_row_ids(events_df, LINE_NO, "batch_no")
    return numbered_df.withColumn("batch_no", F.expr(f"batch_no div {batch_size:d}"))


def batch_class_coverage(
    events_df: DataFrame, *batch_cols: str, num_clusters: int = N_CLUSTERS
) -> DataFrame:
    """Compute per-batch statistics and flag as `complete` those with bookings in every cluster."""
    booked_cluster = F.when(F.col(IS_BOOKING) == 1, F.col(CLUSTER))
    return (
        events_df.groupBy(*batch_cols)
        .agg(
            F.min(LINE_NO).alias("first_line_no"),
            F.max(LINE_NO).alias("last_line_no"),
            F.count("*").alias("line_count"),
            F.count(booked_cluster).alias("bookings"),
            F.count_distinct(booked_cluster).cast("int").alias("clusters"),
        )
        .withColumn("complete", F.col("clusters") == num_clusters)
    )
