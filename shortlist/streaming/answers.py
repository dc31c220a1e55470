"""Streaming jobs that update each request's ranked list as requests or model scores arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from shortlist.operators.blending import (
    BlendWeights,
    add_blend,
    filter_valid_scores,
    pivot_scores_by_model,
)
from shortlist.operators.matching import Matcher
from shortlist.operators.ranking import latest_per_key
from shortlist.plans.ingest import DELIVERY_ORDER, latest_requests
from shortlist.schema import ID, INT, LONG, MODEL, REQUEST_SCHEMA, struct_of
from shortlist.session import cached
from shortlist.sources import feeds
from shortlist.sources.csv_files import list_as_text
from shortlist.sources.feed_store import FeedStore
from shortlist.sources.outputs import Outputs
from shortlist.sources.store import KeyedTable, VersionedStore, Table
from shortlist.sources.tables import read_table
from shortlist.streaming.runner import StreamSettings, process_stream, process_feed

__all__ = ["stream_blend", "stream_history_match"]

BLENDED_LISTS = struct_of(id=LONG, clusters=ArrayType(INT), models=INT)


class MatchResultStore(FeedStore):
    """A store of history match results for the latest version of each ingested request."""

    line_format = feeds.REQUEST_LINE
    matcher = Matcher()

    @property
    def scores(self) -> Table:
        """Historical scores, pre-aggregated so that each micro-batch only needs a lookup."""
        return Table(
            self, "scores", self.matcher.score_schema, sought_by=self.matcher.keys
        )

    @property
    def answers(self) -> KeyedTable:
        """The ranked list for each request id, with a reference to its source line."""
        schema = StructType(
            [REQUEST_SCHEMA[ID], *DELIVERY_ORDER, *struct_of(clusters=ArrayType(INT))]
        )
        return KeyedTable(self, "answers", schema, [ID], sought_by=[ID])

    def seed(self, history: DataFrame) -> None:
        """Initialize the store from `history`. No-op if the store already has a commit."""
        if not self.version:
            with self.commit():
                self.scores.replace(self.matcher.scores(history))

    def absorb(self, parsed_df: DataFrame) -> None:
        order_cols = DELIVERY_ORDER.names
        with cached(latest_requests(parsed_df)) as requests_df:
            scores_df = self.scores.near(self.matcher.wanted_keys(requests_df))
            results_df = self.matcher.answer(scores_df, requests_df, keep=order_cols)
            self.answers.merge(
                results_df.select(self.answers.schema.names),
                lambda existing_df, new_df: latest_per_key(
                    existing_df.unionByName(new_df), [ID], order_cols
                ),
            )


def stream_history_match(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: StreamSettings = StreamSettings(),
) -> DataFrame:
    """Match incoming raw requests against history, updating the result when a request is amended."""
    store = MatchResultStore(
        spark, Outputs(spark, out_dir, "stream_history_match").path("answer_store")
    )
    store.seed(read_table(spark, data_dir, "search_log"))
    process_feed(pace.read(spark, data_dir, "request_feed"), store, pace)
    return list_as_text(store.answers.read().drop("arrived_at"))


def stream_blend(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: StreamSettings = StreamSettings(),
    weights: BlendWeights = BlendWeights(),
) -> DataFrame:
    """Blend model probabilities, updating a ranked list whenever another model's scores arrive.

    The streaming state holds at most one vector per id and model.
    """
    store = VersionedStore(
        spark, Outputs(spark, out_dir, "stream_blend").path("running_blend")
    )
    lists_table = KeyedTable(store, "lists", BLENDED_LISTS, [ID])
    scores_df = filter_valid_scores(pace.read(spark, data_dir, "model_scores"))
    vectors_df = pivot_scores_by_model(
        scores_df.filter(F.col(MODEL).isin(*weights._fields))
    )
    process_stream(add_blend(vectors_df, weights), store, lists_table.upsert, pace)
    return list_as_text(lists_table.read())
