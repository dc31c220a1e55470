"""Place affinity jobs: the affinity table, a recommender, a leakage check and cross-validation."""

from pyspark.sql import DataFrame, SparkSession

from shortlist.functions.keys import matches_null_pattern
from shortlist.operators import affinity
from shortlist.operators.joins import Lookup, lookup_join
from shortlist.operators.splits import assign_folds, filter_bookings
from shortlist.schema import CLUSTER, IS_BOOKING, LINE_NO, PLACE
from shortlist.sources.csv_files import list_as_text
from shortlist.sources.outputs import Outputs
from shortlist.sources.tables import read_table

__all__ = [
    "affinity_cross_validation",
    "affinity_pivot",
    "affinity_recommendations",
    "own_label_leakage",
    "place_cluster_shares",
]

FOLDS = 5
# Candidate click weights, as a percentage of the booking weight.
CLICK_PCTS = (0, 5, 15, 50, 100)


def place_cluster_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bookings and events per place and cluster, with each cluster's share of its place."""
    events_df = read_table(spark, data_dir, "search_log")
    return affinity.add_cluster_shares(affinity.count_bookings(events_df))


def affinity_pivot(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Pivot affinities to one row per place and one column per cluster, and export them as CSV."""
    out = Outputs(spark, out_dir, "affinity_pivot")
    vectors_df = write_affinity(out, read_table(spark, data_dir, "search_log"))
    export_affinity(out, vectors_df)
    return affinity.affinity_pivot(vectors_df)


def write_affinity(out: Outputs, events_df: DataFrame) -> DataFrame:
    """Write and return the table of per-place affinity vectors."""
    return out.table(
        "affinity_vectors",
        affinity.affinity_vectors(affinity.count_bookings(events_df)),
    )


def export_affinity(out: Outputs, vectors_df: DataFrame) -> None:
    """Write the affinities as the CSV table `place_affinity`, with one column per cluster."""
    out.csv("place_affinity", affinity.affinity_pivot(vectors_df))


def affinity_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend the five clusters with the highest affinity for each request's place."""
    events_df = read_table(spark, data_dir, "search_log")
    recommendations_df = affinity.recommend_by_place(
        events_df, read_table(spark, data_dir, "search_requests")
    )
    return list_as_text(recommendations_df)


def own_label_leakage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure target leakage: how much each booking's own label inflates its affinity feature.

    This leakage makes training metrics optimistic, which is why a holdout set is needed.
    """
    events_df = read_table(spark, data_dir, "search_log")
    join_keys = (*PLACE, CLUSTER)
    bookings_df = (
        filter_bookings(events_df)
        .filter(matches_null_pattern(PLACE))
        .select(LINE_NO, *join_keys)
    )
    leave_one_out_df = affinity.leave_one_out(affinity.count_bookings(events_df))
    return lookup_join(
        bookings_df, Lookup(leave_one_out_df, join_keys), spread_by=[LINE_NO]
    ).drop(*join_keys)


def affinity_cross_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune the click weight for place affinity using five-fold cross-validation."""
    events_df = read_table(spark, data_dir, "search_log").select(
        LINE_NO, *PLACE, CLUSTER, IS_BOOKING
    )
    return affinity.cross_validate(assign_folds(events_df, FOLDS), FOLDS, CLICK_PCTS)
