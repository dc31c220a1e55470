"""Jobs that evaluate history matching and other heuristic recommenders on held-out data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shortlist.functions.dates import month_start
from shortlist.functions.lists import backfill
from shortlist.functions.weights import FLAT, RECENCY
from shortlist.operators.affinity import get_popular_clusters, recommend_by_place
from shortlist.operators.matching import MONTH, Matcher
from shortlist.operators.metrics import (
    compare_lists,
    aggregate_report_rows,
    list_quality_aggregates,
)
from shortlist.operators.splits import Split, filter_bookings, holdout_split
from shortlist.schema import (
    CLUSTER,
    CLUSTERS,
    EVENT_TIME,
    INT,
    IS_BOOKING,
    LINE_NO,
    struct_of,
)
from shortlist.session import run_concurrently, create_local_df
from shortlist.sources.tables import read_table

__all__ = [
    "baseline_holdout_map",
    "match_holdout_map",
    "match_tier_precision",
    "match_time_backtest",
    "match_weight_comparison",
]


def match_holdout_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the matcher's MAP@5 on held-out bookings, held-out clicks and both combined."""
    split = _split_log(spark, data_dir)
    matches = Matcher().match(
        split.history, split.holdout, [LINE_NO], keep=[CLUSTER, IS_BOOKING]
    )
    is_booking = F.col(IS_BOOKING) == 1
    scopes = {"bookings": is_booking, "clicks": ~is_booking, "all": None}
    report_rows = [
        [
            F.lit(scope).alias("scope"),
            *list_quality_aggregates(F.col(CLUSTERS), condition),
        ]
        for scope, condition in scopes.items()
    ]
    return aggregate_report_rows(matches, report_rows).withColumnRenamed(
        "answered", "matched"
    )


def match_tier_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the candidate hit rate on held-out bookings for each tier and rank."""
    matcher = Matcher()
    matches = matcher.explain(_match_bookings(matcher, _split_log(spark, data_dir)))
    is_hit = F.col("offer")[CLUSTER] == F.col(CLUSTER)
    candidates = matches.withColumn("offer", F.explode("offers")).select(
        "offer.tier",
        "offer.tier_rank",
        is_hit.alias("is_hit"),
        F.array_contains("placed", F.col("offer")).alias("is_placed"),
    )
    ranks = [
        (n, rank + 1)
        for n, tier in enumerate(matcher.tiers, 1)
        for rank in range(tier.limit)
    ]
    all_tier_ranks = create_local_df(spark, ranks, struct_of(tier=INT, tier_rank=INT))
    return (
        candidates.unionByName(all_tier_ranks, allowMissingColumns=True)
        .groupBy("tier", "tier_rank")
        .agg(
            F.count("is_hit").alias("offered"),
            F.count_if("is_hit").alias("hits"),
            F.count_if(F.col("is_hit") & F.col("is_placed")).alias("placed_hits"),
        )
        .withColumn("hit_rate", F.try_divide("hits", "offered"))
    )


def match_weight_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare recency and flat weighting of the user tiers on the held-out bookings.

    Both variants share a single history scan and a single join.
    """
    variants = {
        "recency": Matcher(),
        "flat": Matcher().reweighted(RECENCY, FLAT, "flat"),
    }
    all_tiers = dict.fromkeys(
        tier for matcher in variants.values() for tier in matcher.tiers
    )
    matches = _match_bookings(Matcher(tuple(all_tiers)), _split_log(spark, data_dir))
    recommendations = matches.withColumns(
        {name: matcher.clusters() for name, matcher in variants.items()}
    )
    report_rows = [
        [
            F.lit(name).alias("weighting"),
            F.count_if(F.col(name) != F.col("recency")).alias("changed"),
            *list_quality_aggregates(F.col(name)),
        ]
        for name in variants
    ]
    return aggregate_report_rows(recommendations, report_rows).select(
        "weighting", "cases", "changed", "hits", "map_at_5"
    )


def match_time_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the matcher on each month's bookings using only earlier months.

    A random holdout leaks future events into the history, so this estimate is more realistic.
    """
    log = read_table(spark, data_dir, "search_log")
    matches = Matcher().backtest(log, filter_bookings(log), [LINE_NO], keep=[CLUSTER])
    return (
        matches.groupBy(month_start(F.col(MONTH)).alias("month_start"))
        .agg(*list_quality_aggregates(F.col(CLUSTERS)))
        .withColumnRenamed("answered", "matched")
    )


def baseline_holdout_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the baseline recommenders, which need no training, on held-out bookings."""
    split = _split_log(spark, data_dir)
    matches, place_recommendations, popular_clusters = run_concurrently(
        spark,
        lambda: _match_bookings(Matcher(), split),
        lambda: recommend_by_place(split.history, split.bookings.holdout, LINE_NO),
        lambda: get_popular_clusters(split.bookings.history),
    )
    methods = {
        "popular": popular_clusters,
        "affinity": F.col("by_place"),
        "match": F.col(CLUSTERS),
        "match_then_affinity": backfill(F.col(CLUSTERS), F.col("by_place")),
    }
    recommendations = matches.join(
        place_recommendations.withColumnRenamed(CLUSTERS, "by_place"), LINE_NO
    )
    return compare_lists(recommendations, methods, "method")


def _split_log(spark: SparkSession, data_dir: str) -> Split:
    split = holdout_split(read_table(spark, data_dir, "search_log"))
    return split.written(LINE_NO, EVENT_TIME, IS_BOOKING, CLUSTER, *Matcher().keys[:-1])


def _match_bookings(matcher: Matcher, split: Split) -> DataFrame:
    return matcher.match(
        split.history, split.bookings.holdout, [LINE_NO], keep=[CLUSTER]
    )
