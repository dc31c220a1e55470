"""Manage a job's output folder."""

import json
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, Row, SparkSession

from shortlist.session import create_local_df
from shortlist.sources.csv_files import write_csv, write_ranked_lists
from shortlist.sources.folders import (
    exists,
    make_unique_path,
    write_text_atomically,
    read_text,
    replace_folder,
)

log = logging.getLogger(__name__)


class ChangedInputError(ValueError):
    """Raised when an output folder holds partial or complete results from different inputs."""


class Outputs:
    """Writer for a job's named outputs, all stored in one folder.

    Rewriting an output replaces only that output. If no folder is given, a new one is created under
    the cluster's shared folder.
    """

    def __init__(self, spark: SparkSession, folder: str | None, job_name: str):
        self.spark = spark
        self.folder = (
            str(folder).rstrip("/") if folder else make_unique_path(spark, job_name)
        )
        log.info("%s writes to %s", job_name, self.folder)

    def path(self, name: str) -> str:
        """Return the path of the named output."""
        return f"{self.folder}/{name}"

    def claim(self, inputs: dict[str, object]) -> dict[str, object]:
        """Record `inputs` on first use and verify them later, so a job never resumes on different data.

        Returns the originally recorded inputs. Later calls may pass a subset of them.
        """
        inputs_path = self.path("inputs.json")
        if not exists(self.spark, inputs_path):
            write_text_atomically(self.spark, inputs_path, json.dumps(inputs))
        recorded_inputs = json.loads(read_text(self.spark, inputs_path))
        changed = [name for name in inputs if inputs[name] != recorded_inputs.get(name)]
        if changed:
            raise ChangedInputError(
                f"{self.folder} was not begun with this {' and '.join(changed)}; use a new folder"
            )
        return recorded_inputs

    def table(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Write a Parquet table and read it back, so downstream steps don't recompute it."""
        with replace_folder(self.spark, self.path(name)) as path:
            df.write.partitionBy(*partition_by).parquet(path)
        return (
            self.spark.read.schema(df.schema)
            .parquet(self.path(name))
            .select(df.columns)
        )

    def csv(self, name: str, df: DataFrame, partition_by: Sequence[str] = ()) -> None:
        """Write `df` as CSV with a header."""
        with replace_folder(self.spark, self.path(name)) as path:
            write_csv(df, path, partition_by)

    def lists(self, name: str, lists_df: DataFrame) -> None:
        """Write `id` and `clusters` as a result file, sorted by id."""
        with replace_folder(self.spark, self.path(name)) as path:
            write_ranked_lists(lists_df, path)

    def report(self, name: str, summary_df: DataFrame) -> list[Row]:
        """Collect and log a summary, and write it as one CSV file. Its size must not grow with the data."""
        rows = sorted(summary_df.collect())
        for row in rows:
            log.info("%s: %s", name, row.asDict())
        self.csv(name, create_local_df(self.spark, rows, summary_df.schema).coalesce(1))
        return rows
