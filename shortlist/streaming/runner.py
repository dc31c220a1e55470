"""Run streaming queries that write to a store with exactly-once semantics."""

import threading
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from shortlist.session import default_conf
from shortlist.sources.feed_store import FeedStore
from shortlist.sources.folders import exists
from shortlist.sources.store import VersionedStore
from shortlist.sources.tables import stream_table

LAST_BATCH_KEY = "last_stream_batch"

# Late data is always included, so state is never evicted. RocksDB keeps it on disk and off-heap.
ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
# A streaming query copies the session config on startup, so start queries one at a time.
_QUERY_START_LOCK = threading.Lock()


@dataclass(frozen=True)
class StreamSettings:
    """Trigger and batch size settings. By default a query processes available data and stops.

    With an `interval`, such as '1 minute', it polls for new files until it is stopped.
    """

    files_per_batch: int | None = None
    interval: str | None = None

    def read(self, spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
        """Read an input table as a streaming DataFrame."""
        return stream_table(spark, data_dir, table_name, self.files_per_batch)


def process_stream(
    stream_df: DataFrame,
    store: VersionedStore,
    apply_batch: Callable[[DataFrame], None],
    pace: StreamSettings,
) -> None:
    """Process `stream_df`, calling `apply_batch` to update `store` in one commit per micro-batch.

    Spark may replay the last micro-batch after a restart. The batch ID is committed with the
    tables, so a replayed batch is detected and skipped.
    """
    if LAST_BATCH_KEY in store.notes and not exists(
        store.spark, _checkpoint_location(store)
    ):
        raise FileNotFoundError(
            f"{store.folder} has taken in a stream whose progress is lost"
        )

    def apply_batch_once(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id <= store.notes.get(LAST_BATCH_KEY, -1):
            # A stateful query only commits its state if the micro-batch is fully evaluated.
            batch_df.write.format("noop").mode("append").save()
            return
        with store.commit():
            apply_batch(batch_df)
            store.notes[LAST_BATCH_KEY] = batch_id

    _run_query(stream_df, store, apply_batch_once, pace)


def process_feed(feed_df: DataFrame, store: FeedStore, pace: StreamSettings) -> None:
    """Ingest a stream of raw feed lines. The store's ledger ensures each is loaded only once."""
    _run_query(feed_df, store, lambda batch_df, _: store.load(batch_df), pace)


def _run_query(
    stream_df: DataFrame,
    store: VersionedStore,
    sink: Callable[[DataFrame, int], None],
    pace: StreamSettings,
) -> None:
    trigger = (
        {"processingTime": pace.interval} if pace.interval else {"availableNow": True}
    )
    writer = (
        stream_df.writeStream.outputMode("update")
        .foreachBatch(sink)
        .option("checkpointLocation", _checkpoint_location(store))
        .trigger(**trigger)
    )
    with _QUERY_START_LOCK, default_conf(store.spark, ROCKSDB_STATE_CONF):
        query = writer.start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def _checkpoint_location(store: VersionedStore) -> str:
    return f"{store.folder}/stream_progress"
