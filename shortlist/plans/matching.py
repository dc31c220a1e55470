"""Jobs that build lookup tables, match requests against history and explain the matches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shortlist.functions.weights import WEIGHT_SCALE
from shortlist.operators.matching import (
    ANY_CITY_TABLE,
    CITY_DISTANCE_TABLE,
    NO_DISTANCE_TABLE,
    SAME_CITY_TABLE,
    TABLE,
    Matcher,
    compute_key_purity,
    compute_ranked_scores,
)
from shortlist.schema import (
    CITY,
    CLUSTER,
    CLUSTERS,
    DISTANCE,
    EVENT_TIME,
    FEED_KEY,
    ID,
    IS_BOOKING,
    PLACE,
    USER,
)
from shortlist.session import cached, run_concurrently
from shortlist.sources import feeds
from shortlist.sources.csv_files import as_list_file, list_as_text
from shortlist.sources.outputs import Outputs
from shortlist.sources.tables import read_table

__all__ = [
    "cascade_candidates",
    "city_distance_purity",
    "city_distance_scores",
    "history_match",
    "match_explanations",
    "match_tier_totals",
    "text_key_match",
    "user_match_scores",
]


def history_match(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Recommend up to five clusters per request from matching log records.

    Writes the result file `match_lists`, empty lists included, and the report `tier_totals`.
    """
    outputs = Outputs(spark, out_dir, "history_match")
    matches = outputs.table("matches", match_requests(spark, data_dir))
    run_concurrently(
        spark,
        lambda: outputs.lists("match_lists", matches),
        lambda: outputs.report("tier_totals", Matcher().tier_totals(matches)),
    )
    return as_list_file(matches)


def match_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match all requests against the full log and return the output of `Matcher.match`."""
    log = read_table(spark, data_dir, "search_log")
    return Matcher().match(log, read_table(spark, data_dir, "search_requests"))


def match_explanations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each recommended cluster's position, source tier, rank within the tier and score."""
    matches = Matcher().explain(match_requests(spark, data_dir))
    return matches.select(ID, F.posexplode("placed").alias("index", "offer")).select(
        ID,
        (F.col("index") + 1).alias("slot"),
        f"offer.{CLUSTER}",
        "offer.tier",
        "offer.tier_rank",
        (F.col("offer.score") / WEIGHT_SCALE).alias("score"),
    )


def cascade_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each tier's candidates per request, marked as selected, duplicate or over the limit."""
    matches = Matcher().explain(match_requests(spark, data_dir))
    candidate = F.col("offer")
    is_first_occurrence = (
        F.array_position(F.col("offers")[CLUSTER], candidate[CLUSTER])
        == F.col("index") + 1
    )
    outcome = (
        F.when(F.array_contains("placed", candidate), "placed")
        .when(is_first_occurrence, "list_full")
        .otherwise("repeat")
    )
    candidates = matches.select(
        ID, "offers", "placed", F.posexplode("offers").alias("index", "offer")
    )
    return candidates.select(
        ID,
        "offer.tier",
        "offer.tier_rank",
        f"offer.{CLUSTER}",
        outcome.alias("outcome"),
    )


def match_tier_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each tier's candidates, its selected clusters and the requests it contributes to."""
    return Matcher().tier_totals(match_requests(spark, data_dir))


def city_distance_scores(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the ranked lookup table of clusters per city and exact distance, weighted by month."""
    ranked = compute_ranked_scores(
        read_table(spark, data_dir, "search_log"), [CITY_DISTANCE_TABLE]
    )
    score = F.expr(f"score div {WEIGHT_SCALE}").alias("score")
    lookup_table = ranked.select(CITY, DISTANCE, CLUSTER, score, "cluster_rank")
    return Outputs(spark, out_dir, "city_distance_scores").table(
        "city_distance_scores", lookup_table
    )


def user_match_scores(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the three ranked lookup tables of clusters per user and place, one partition each."""
    log = read_table(spark, data_dir, "search_log")
    ranked = compute_ranked_scores(
        log, [NO_DISTANCE_TABLE, SAME_CITY_TABLE, ANY_CITY_TABLE]
    )
    score = (F.col("score") / WEIGHT_SCALE).alias("score")
    lookup_tables = ranked.select(
        TABLE, USER, CITY, *PLACE, CLUSTER, score, "cluster_rank"
    )
    return Outputs(spark, out_dir, "user_match_scores").table(
        "user_match_scores", lookup_tables, [TABLE]
    )


def city_distance_purity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how well city and exact distance predict the cluster, and their request coverage."""
    log = read_table(spark, data_dir, "search_log")
    return compute_key_purity(
        log, read_table(spark, data_dir, "search_requests"), CITY_DISTANCE_TABLE.keys
    )


def text_key_match(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Match the request feed against the log feed, comparing join keys as raw strings.

    For example, a distance of 5.5000 does not match 5.5. Writes one row per request line to
    `match_lists`.
    """
    outputs = Outputs(spark, out_dir, "text_key_match")

    def read_with_text_keys(
        table: str, line_format: feeds.LineFormat, *typed_cols: str
    ) -> DataFrame:
        feed = feeds.distinct_lines(read_table(spark, data_dir, table))
        keys = (
            F.nullif(line_format.text_of(key), F.lit("")).alias(key)
            for key in (USER, CITY, DISTANCE, *PLACE)
        )
        return feeds.good_lines(feeds.judge_lines(feed, line_format)).select(
            *keys, *typed_cols
        )

    history = read_with_text_keys(
        "log_feed", feeds.LOG_LINE, EVENT_TIME, IS_BOOKING, CLUSTER
    )
    with cached(
        read_with_text_keys("request_feed", feeds.REQUEST_LINE, *FEED_KEY, ID)
    ) as requests:
        matches = Matcher().match(history, requests, ids=FEED_KEY, keep=[ID])
        recommendations = outputs.table(
            "matches", matches.select(*FEED_KEY, ID, CLUSTERS)
        )
    # An id can appear on any number of lines, so the output is not sorted by id.
    outputs.csv("match_lists", as_list_file(recommendations))
    return list_as_text(recommendations)
