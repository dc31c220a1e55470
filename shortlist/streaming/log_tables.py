"""Streaming jobs that incrementally maintain the typed log and its derived counts and rankings."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from shortlist.functions.dates import month_index
from shortlist.functions.keys import matches_null_pattern
from shortlist.operators.affinity import (
    BOOKING_COUNTS_SCHEMA,
    count_bookings,
    merge_counts,
    rank_clusters_by_place,
)
from shortlist.operators.ranking import top_k_per_key
from shortlist.plans.ingest import LogStore
from shortlist.schema import (
    CITY,
    CLUSTER,
    CLUSTERS,
    DISTANCE,
    DOUBLE,
    EVENT_TIME,
    INT,
    LONG,
    PLACE,
    project_log_schema,
)
from shortlist.session import cached
from shortlist.sources import feeds
from shortlist.sources.csv_files import list_as_text
from shortlist.sources.feed_store import FeedStore
from shortlist.sources.outputs import Outputs
from shortlist.sources.store import KeyedTable, VersionedStore
from shortlist.sources.tables import read_table
from shortlist.streaming.runner import StreamSettings, process_stream, process_feed

__all__ = [
    "stream_booking_counts",
    "stream_city_distance_top",
    "stream_log_ingest",
    "stream_place_affinity",
]


class PlaceStore(FeedStore):
    """A store of the top clusters per place, updated incrementally from the log feed."""

    line_format = feeds.LOG_LINE

    @property
    def counts(self) -> KeyedTable:
        """Counts for every place and cluster, used to re-rank the places affected by a batch."""
        return KeyedTable(
            self, "counts", BOOKING_COUNTS_SCHEMA, [*PLACE, CLUSTER], sought_by=PLACE
        )

    @property
    def serving(self) -> KeyedTable:
        """The serving table, with one ranked list per place."""
        schema = project_log_schema(
            *PLACE, event_count=LONG, clusters=ArrayType(INT), top_affinity=DOUBLE
        )
        return KeyedTable(self, "serving", schema, PLACE)

    def seed(self, log_df: DataFrame) -> None:
        """Initialize the store from `log_df`. No-op if the store already has a commit."""
        if not self.version:
            with self.commit():
                self.counts.replace(count_bookings(log_df))
                self.serving.replace(rank_clusters_by_place(self.counts.read()))

    def absorb(self, parsed_df: DataFrame) -> None:
        with cached(count_bookings(feeds.good_lines(parsed_df))) as increments_df:
            self.counts.merge(increments_df, merge_counts)
            self.serving.upsert(
                rank_clusters_by_place(self.counts.touched_by(increments_df, PLACE))
            )


class CityDistanceStore(VersionedStore):
    """A store of the top clusters per city and exact distance, updated from typed log events."""

    keys = (CITY, DISTANCE)

    @property
    def scores(self) -> KeyedTable:
        """Running totals for all clusters, so one that re-enters the top k has its full score."""
        schema = project_log_schema(*self.keys, CLUSTER, score=LONG, line_count=LONG)
        return KeyedTable(
            self, "scores", schema, [*self.keys, CLUSTER], sought_by=self.keys
        )

    @property
    def lookup(self) -> KeyedTable:
        """The lookup table, with one ranked list per city and distance."""
        schema = project_log_schema(
            *self.keys, clusters=ArrayType(INT), top_score=LONG, line_count=LONG
        )
        return KeyedTable(self, "lookup", schema, self.keys)

    def add(self, events_df: DataFrame) -> None:
        """Add the events' month weights to the running scores and re-rank the affected keys."""
        score = F.sum(month_index(F.col(EVENT_TIME))).alias("score")
        increments_df = (
            events_df.filter(matches_null_pattern(self.keys))
            .groupBy(*self.scores.keys)
            .agg(score, F.count("*").alias("line_count"))
        )
        top_k = F.col("best")
        lookup_cols = {CLUSTERS: top_k[CLUSTER], "top_score": top_k[0]["score"]}
        with self.commit(), cached(increments_df):
            self.scores.merge(
                increments_df, partial(merge_counts, keys=self.scores.keys)
            )
            affected_df = self.scores.touched_by(increments_df, self.keys)
            ranked_df = top_k_per_key(
                affected_df, self.keys, ties_as_text=True, totals=["line_count"]
            )
            self.lookup.upsert(ranked_df.withColumns(lookup_cols))


def stream_log_ingest(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: StreamSettings = StreamSettings(),
) -> DataFrame:
    """Stream log lines into the typed and quarantine tables, and return per-file ingestion stats."""
    store = LogStore(
        spark, Outputs(spark, out_dir, "stream_log_ingest").path("log_store")
    )
    process_feed(pace.read(spark, data_dir, "log_feed"), store, pace)
    return store.accounts.read()


def stream_booking_counts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: StreamSettings = StreamSettings(),
) -> DataFrame:
    """Maintain running booking and event counts per place and cluster as log events arrive."""
    store = VersionedStore(
        spark, Outputs(spark, out_dir, "stream_booking_counts").path("running_counts")
    )
    counts_table = KeyedTable(store, "counts", BOOKING_COUNTS_SCHEMA, [*PLACE, CLUSTER])
    events_df = pace.read(spark, data_dir, "search_log")
    process_stream(count_bookings(events_df), store, counts_table.upsert, pace)
    return counts_table.read()


def stream_place_affinity(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: StreamSettings = StreamSettings(),
) -> DataFrame:
    """Maintain the top five clusters per place, seeded from the stored log and updated from the raw feed."""
    store = PlaceStore(
        spark, Outputs(spark, out_dir, "stream_place_affinity").path("place_store")
    )
    store.seed(read_table(spark, data_dir, "search_log"))
    process_feed(pace.read(spark, data_dir, "log_feed"), store, pace)
    return list_as_text(store.serving.read())


def stream_city_distance_top(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: StreamSettings = StreamSettings(),
) -> DataFrame:
    """Maintain the top five clusters per user city and distance as log events arrive."""
    outputs = Outputs(spark, out_dir, "stream_city_distance_top")
    store = CityDistanceStore(spark, outputs.path("city_distance_store"))
    process_stream(pace.read(spark, data_dir, "search_log"), store, store.add, pace)
    return list_as_text(store.lookup.read())
