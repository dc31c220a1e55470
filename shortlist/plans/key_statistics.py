"""Jobs that estimate cardinality and find hot keys before building match and affinity tables."""

from pyspark.sql import DataFrame, SparkSession

from shortlist.operators.sketches import (
    estimate_distinct_keys_by_month,
    find_heavy_hitters,
)
from shortlist.schema import CITY, DESTINATION, DISTANCE, MARKET, PLACE, USER
from shortlist.sources.tables import read_table

__all__ = ["approx_hot_keys", "approx_key_counts"]

KEY_SETS = {
    "user": (USER,),
    "place": PLACE,
    "city_distance": (CITY, DISTANCE),
    "user_place": (USER, *PLACE),
    "user_city_place": (USER, CITY, *PLACE),
}
HOT_SHARE = 0.005


def approx_key_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct keys in each lookup table, per month and overall."""
    return estimate_distinct_keys_by_month(
        read_table(spark, data_dir, "search_log"), KEY_SETS
    )


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find destinations, markets, cities and users that account for at least 0.5% of log rows."""
    log = read_table(spark, data_dir, "search_log")
    return find_heavy_hitters(log, (DESTINATION, MARKET, CITY, USER), HOT_SHARE)
