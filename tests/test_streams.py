"""Test that streaming and batch results match regardless of micro-batch boundaries or restarts."""

import time
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import numpy as np
import pytest

from shortlist.jobs import JOBS
from shortlist.sources.tables import read_table
from shortlist.streaming.runner import StreamSettings
from tests.awkward import make_edge_case_tables
from tests.helpers import (
    assert_matches_sql,
    append_table_file,
    get_reference_sql,
)

ONE_FILE_PER_BATCH = StreamSettings(files_per_batch=1)


def prepare_stream_inputs(
    data_dir: Path, tables: dict, streaming_table: str
) -> list[list[dict]]:
    """Write the static tables and return the streaming table's records in three batches."""
    for name, records in tables.items():
        if name != streaming_table:
            append_table_file(data_dir, name, records)
    return [tables[streaming_table][start::3] for start in range(3)]


def test_stream_with_trigger_interval_ingests_new_files_until_stopped(spark, tmp_path):
    job_name = "stream_booking_counts"
    log = make_edge_case_tables()["search_log"]
    append_table_file(tmp_path, "search_log", log[:300])
    with ThreadPoolExecutor() as pool:
        future = pool.submit(
            JOBS[job_name],
            spark,
            str(tmp_path),
            pace=StreamSettings(interval="1 second"),
        )
        while not (spark.streams.active or future.done()):
            time.sleep(0.1)
        for query in spark.streams.active:
            query.processAllAvailable()
            append_table_file(tmp_path, "search_log", log[300:])
            query.processAllAvailable()
            query.stop()
    assert_matches_sql(future.result(), tmp_path, get_reference_sql(job_name))
    assert len(list((tmp_path / "search_log.parquet").iterdir())) == 2
