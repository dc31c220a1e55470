"""Stores that ingest each feed line exactly once."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shortlist.operators.joins import prefilter_by_keys
from shortlist.schema import FEED_KEY, INT, LONG, TEXT, struct_of
from shortlist.session import cached, run_concurrently
from shortlist.sources.feeds import (
    BAD,
    LineFormat,
    bad_lines,
    distinct_lines,
    judge_lines,
)
from shortlist.sources.store import VersionedStore, Table

LINE_KEY_SCHEMA = struct_of(file_name=TEXT, file_line=LONG)
QUARANTINE_SCHEMA = struct_of(
    file_name=TEXT, file_line=LONG, field_count=INT, reason=TEXT, raw_line=TEXT
)


class FeedStore(VersionedStore, ABC):
    """A store that tracks the keys of processed lines and quarantines invalid lines.

    Processed keys are committed atomically with the resulting table changes. Loading is therefore
    idempotent across replays, different batching and restarts, so `load` also works as a streaming sink.
    """

    line_format: LineFormat

    def __init__(self, spark: SparkSession, folder: str, version: int | None = None):
        super().__init__(spark, folder, version)
        self.seen = Table(self, "seen_lines", LINE_KEY_SCHEMA, sought_by=["file_name"])
        self.quarantine = Table(self, "quarantine", QUARANTINE_SCHEMA)

    def load(self, feed_df: DataFrame) -> None:
        """Validate the unprocessed lines of `feed_df` and apply them in a single commit."""
        lines_df = distinct_lines(feed_df)
        if not self.seen.is_new():
            seen_df = prefilter_by_keys(self.seen.near(feed_df), feed_df, FEED_KEY)
            lines_df = lines_df.join(seen_df, list(FEED_KEY), "left_anti")
        raw_line_if_bad = F.when(F.col("status") == BAD, F.col("raw_line"))
        parsed_df = judge_lines(lines_df, self.line_format).withColumn(
            "raw_line", raw_line_if_bad
        )
        with self.commit(), cached(parsed_df.drop("fields")) as parsed_df:
            # This write populates the cache for the two concurrent writes below.
            self.seen.append(parsed_df)
            run_concurrently(
                self.spark,
                lambda: self.absorb(parsed_df),
                lambda: self.quarantine.append(bad_lines(parsed_df)),
            )

    @abstractmethod
    def absorb(self, parsed_df: DataFrame) -> None:
        """Apply new lines, as returned by `judge_lines`, to the subclass's tables."""
