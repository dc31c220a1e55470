"""Per-key ranking, top-k selection and deduplication.

Cluster ranking takes one row per key and cluster, so even a hot key in the log has no more rows
here than there are clusters.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from shortlist.schema import CLUSTER, LIST_LENGTH


def cluster_rank(
    keys: Sequence[str], score: Column, ties_as_text: bool = False
) -> Column:
    """Return each row's 1-based rank within its key, by descending `score`.

    Ties are broken by ascending cluster, lexicographically (10 before 2) if `ties_as_text` is set.
    """
    return F.row_number().over(_score_desc_window(keys, score, ties_as_text))


def top_k_per_key(
    scores: DataFrame,
    keys: Sequence[str],
    k: int = LIST_LENGTH,
    ties_as_text: bool = False,
    totals: Sequence[str] = (),
) -> DataFrame:
    """Return one row per key, with its top `k` (`hotel_cluster`, `score`) structs in `best`.

    The columns named in `totals` are summed over all of the key's clusters.
    """
    # A window sorts the rows once. `collect_list` in a `groupBy` would sort them twice, once on
    # each side of the shuffle, and then sort each list.
    rank_window = _score_desc_window(keys, F.col("score"), ties_as_text)
    unbounded_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    ranked_df = scores.select(
        *keys,
        F.row_number().over(rank_window).alias("_rank"),
        F.collect_list(F.struct(CLUSTER, "score"))
        .over(rank_window.rowsBetween(0, k - 1))
        .alias("best"),
        *(F.sum(column).over(unbounded_window).alias(column) for column in totals),
    )
    return ranked_df.filter(F.col("_rank") == 1).drop("_rank")


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Return each key's latest row by `order_by` (nulls first), plus `extra_aggs` over its rows.

    Uses an aggregation rather than a window so that rows are deduplicated before the shuffle too.
    """
    value_cols = [column for column in df.columns if column not in keys]
    latest_row = F.max_by(F.struct(*value_cols), F.struct(*order_by)).alias("_row")
    latest_df = df.groupBy(*keys).agg(latest_row, *extra_aggs)
    row_fields = (
        f"_row.{column}" for column in value_cols if column not in latest_df.columns
    )
    return latest_df.select(*keys, *row_fields, *latest_df.columns[len(keys) + 1 :])


def _score_desc_window(
    keys: Sequence[str], score: Column, ties_as_text: bool
) -> WindowSpec:
    tie_breaker = F.col(CLUSTER).cast("string") if ties_as_text else F.col(CLUSTER)
    return Window.partitionBy(*keys).orderBy(score.desc(), tie_breaker)
