"""Jobs that incrementally merge new log lines into stored results, without rescanning the log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from shortlist.functions.lists import format_ranked_list
from shortlist.operators.affinity import (
    BOOKING_COUNTS_SCHEMA,
    count_bookings,
    merge_counts,
)
from shortlist.operators.joins import join_on
from shortlist.operators.matching import Matcher
from shortlist.schema import (
    CLUSTER,
    CLUSTERS,
    ID,
    INT,
    LONG,
    PLACE,
    REQUEST_SCHEMA,
    struct_of,
)
from shortlist.session import cached
from shortlist.sources import feeds
from shortlist.sources.feed_store import FeedStore
from shortlist.sources.outputs import Outputs
from shortlist.sources.store import KeyedTable
from shortlist.sources.tables import read_table

__all__ = ["booking_counts_merge", "match_refresh_merge"]

_LIST = ArrayType(INT)


class BookingCountStore(FeedStore):
    """Booking counts per place and cluster, updated incrementally from the log feed."""

    line_format = feeds.LOG_LINE

    @property
    def counts(self) -> KeyedTable:
        """The output of `count_bookings`, plus `fed_events`: the number of events from the feed."""
        schema = StructType([*BOOKING_COUNTS_SCHEMA, *struct_of(fed_events=LONG)])
        return KeyedTable(self, "counts", schema, [*PLACE, CLUSTER], sought_by=PLACE)

    def seed(self, log: DataFrame) -> None:
        """Initialise the store with the counts of `log`. No-op if already initialised."""
        if not self.version:
            with self.commit():
                self.counts.replace(
                    count_bookings(log).withColumn("fed_events", F.lit(0))
                )

    def absorb(self, validated_lines: DataFrame) -> None:
        delta = count_bookings(feeds.good_lines(validated_lines))
        self.counts.merge(
            delta.withColumn("fed_events", F.col("event_count")), merge_counts
        )


class MatchStore(FeedStore):
    """The four score tables and each request's list, updated incrementally from the log feed."""

    line_format = feeds.LOG_LINE
    matcher = Matcher()
    asked = [name for name in REQUEST_SCHEMA.names if name in (ID, *Matcher().keys)]

    @property
    def scores(self) -> KeyedTable:
        """All cluster scores, even those below a tier's cutoff, as new lines can promote them."""
        keys = self.matcher.keys
        schema = self.matcher.score_schema
        return KeyedTable(self, "scores", schema, [*keys, CLUSTER], sought_by=keys)

    @property
    def requests(self) -> KeyedTable:
        """Each request's latest lookup keys and `seed_clusters`: its list before any feed load."""
        fields = [
            *(REQUEST_SCHEMA[name] for name in self.asked),
            *struct_of(seed_clusters=_LIST),
        ]
        return KeyedTable(self, "requests", StructType(fields), [ID])

    @property
    def lists(self) -> KeyedTable:
        """Each request's current ranked list."""
        return KeyedTable(self, "lists", struct_of(id=LONG, clusters=_LIST), [ID])

    def seed(self, log: DataFrame) -> None:
        """Initialise the store with the scores of `log`. No-op if already initialised."""
        if not self.version:
            with self.commit():
                # Skew is bounded: even a hot key has only one row per cluster.
                self.scores.replace_evenly(self.matcher.scores(log))

    def ask(self, requests: DataFrame) -> None:
        """Match new or updated `requests` against the stored scores and upsert the results."""
        stored = self.requests.read()
        incoming = requests.select(self.asked)
        with cached(
            join_on(incoming, stored, self.asked, "left_anti", match_nulls=True)
        ) as delta:
            if delta.isEmpty():
                return
            seed_lists = MatchStore(self.spark, self.folder, version=1)._answer(delta)
            with self.commit(), cached(seed_lists):
                self.requests.upsert(
                    delta.join(seed_lists.toDF(ID, "seed_clusters"), ID)
                )
                self.lists.upsert(
                    seed_lists if self.seen.is_new() else self._answer(delta)
                )

    def absorb(self, validated_lines: DataFrame) -> None:
        """Merge the valid lines' scores and rematch only requests that look up a changed key."""
        with cached(self.matcher.scores(feeds.good_lines(validated_lines))) as delta:
            # This check also populates the cache; otherwise two branches of one query both would.
            if not delta.isEmpty():
                self._refresh(delta)

    def _refresh(self, delta: DataFrame) -> None:
        """Merge `delta` and recompute the affected lists, scanning the stored scores only once."""
        matcher, scores = self.matcher, self.scores
        with cached(matcher.touched_requests(self.requests.read(), delta)) as affected:
            lookup_keys = delta.select(matcher.keys).unionByName(
                matcher.wanted_keys(affected)
            )
            with cached(scores.touched_by(lookup_keys, matcher.keys)) as stored:
                scores.merge(delta, self._changed_scores, stored)
                merged_scores = merge_counts(stored, delta, keys=scores.keys)
                new_lists = matcher.answer(merged_scores, affected).select(ID, CLUSTERS)
                self.lists.upsert(
                    new_lists.join(self.lists.read(), [ID, CLUSTERS], "left_anti")
                )

    def _changed_scores(self, stored: DataFrame, delta: DataFrame) -> DataFrame:
        """Return the updated totals for only the keys and clusters present in `delta`."""
        flagged = stored.withColumn("fed", F.lit(0)), delta.withColumn("fed", F.lit(1))
        return merge_counts(*flagged, keys=self.scores.keys).filter(F.col("fed") > 0)

    def _answer(self, requests: DataFrame) -> DataFrame:
        scores = self.scores.near(self.matcher.wanted_keys(requests))
        return self.matcher.answer(scores, requests).select(ID, CLUSTERS)


def booking_counts_merge(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert the log feed into the stored booking counts and report each row's merge outcome."""
    store = BookingCountStore(
        spark, Outputs(spark, out_dir, "booking_counts_merge").path("count_store")
    )
    store.seed(read_table(spark, data_dir, "search_log"))
    store.load(read_table(spark, data_dir, "log_feed"))
    n_fed = F.col("fed_events")
    outcome = (
        F.when(n_fed == 0, "kept")
        .when(n_fed == F.col("event_count"), "inserted")
        .otherwise("updated")
    )
    return store.counts.read().select(
        *BOOKING_COUNTS_SCHEMA.names, outcome.alias("outcome")
    )


def match_refresh_merge(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge the log feed into the stored match tables and return each list before and after.

    Requests may be added, updated or deleted between calls with the same `out_dir`.
    """
    store = MatchStore(
        spark, Outputs(spark, out_dir, "match_refresh_merge").path("match_store")
    )
    requests = read_table(spark, data_dir, "search_requests")
    store.seed(read_table(spark, data_dir, "search_log"))
    store.ask(requests)
    store.load(read_table(spark, data_dir, "log_feed"))

    old, new = (format_ranked_list(F.col(name)) for name in ("seed_clusters", CLUSTERS))
    return (
        requests.select(ID)
        .join(store.requests.read(), ID)
        .join(store.lists.read(), ID)
        .select(
            ID, old.alias("old_list"), new.alias(CLUSTER), (old != new).alias("changed")
        )
    )
