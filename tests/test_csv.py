"""Tests for reading CSV files and importing them as input tables."""

import math
import os
from datetime import date
from itertools import chain, product

import pytest
from pyspark.sql import functions as F

from shortlist import cli
from shortlist.schema import LOG_SCHEMA, REQUEST_SCHEMA
from shortlist.session import default_conf
from shortlist.sources import csv_files, csv_import
from shortlist.sources.tables import read_table
from tests.awkward import STAY_DATES
from tests.helpers import (
    to_csv_line,
    line,
    make_log_df,
    request,
    collect_rows,
    override_conf,
)

HEADER = ",".join(f"named_otherwise_{index}" for index in range(24))


def write_csv_file(path, *lines: str) -> str:
    path.parent.mkdir(exist_ok=True)
    path.write_text("\n".join(lines) + "\n", newline="")
    return str(path)


def test_csv_written_from_one_partition_can_be_read_in_parallel(spark, tmp_path):
    df = spark.range(1_100_000, numPartitions=1)
    csv_files.write_csv(df, path := str(tmp_path / "rows"))
    reloaded_df = csv_files.scan_csv_positional(spark, path, {0: "id"}, multiline=True)
    with override_conf(spark, {"spark.sql.files.maxPartitionBytes": "1m"}):
        partition_sizes = [
            size
            for _, size in collect_rows(
                reloaded_df.groupBy(F.spark_partition_id()).count()
            )
        ]
    assert sum(partition_sizes) == 1_100_000 and max(partition_sizes) <= 500_000
    part_files = sorted((tmp_path / "rows").glob("*.csv"))
    written_ids = [
        int(text) for part in part_files for text in part.read_text().split()[1:]
    ]
    assert written_ids == list(range(1_100_000))


def test_csv_round_trip_preserves_special_characters(spark, tmp_path):
    special_chars = ['"', ",", "\n", "\r", "\\", " ", "\t", "\0", "\ufeff", "#", "0"]
    char_sequences = (product(special_chars, repeat=length) for length in (1, 2, 3))
    texts = [*filter(None, STAY_DATES), None, *map("".join, chain(*char_sequences))]
    log_df = make_log_df(
        spark, [line(n, srch_ci=text, srch_co=text) for n, text in enumerate(texts)]
    )
    csv_files.write_csv(log_df, str(tmp_path / "log"))
    reloaded_df = csv_files.scan_csv(
        spark, str(tmp_path / "log"), LOG_SCHEMA, multiline=True
    )
    assert sorted(collect_rows(reloaded_df)) == sorted(collect_rows(log_df))


def test_types_are_inferred_without_a_schema(spark, tmp_path):
    df = csv_files.scan_csv(
        spark, write_csv_file(tmp_path / "a.csv", "n,x,t", "1,,a", ",2.5,")
    )
    assert df.dtypes == [("n", "int"), ("x", "double"), ("t", "string")]
    assert collect_rows(df) == [(1, None, "a"), (None, 2.5, None)]


def test_positional_scan_selects_columns_as_raw_strings(spark, tmp_path):
    path = write_csv_file(tmp_path / "a.csv", "a,b,c,d", "1,5.5000,,x", "", "2,007")
    df = csv_files.scan_csv_positional(spark, path, {2: "city", 1: "distance"})
    assert collect_rows(df.select("distance", "city")) == [
        ("5.5000", None),
        ("007", None),
    ]


def test_invalid_stay_date_does_not_drop_row(spark, tmp_path):
    lines = [line(1), line(2, srch_ci="2014-03-00", srch_co="2014-03-00")]
    path = write_csv_file(tmp_path / "a.csv", HEADER, *map(to_csv_line, lines))
    assert collect_rows(
        csv_files.scan_event_log(spark, path).select("srch_ci", "srch_co")
    ) == [
        (date(2014, 8, 20), date(2014, 8, 23)),
        (date(2015, 12, 31), None),
    ]


def test_import_numbers_lines_in_file_order_regardless_of_splits(spark, tmp_path):
    lines = [
        line(line_no, user_id=-line_no, hotel_market=None) for line_no in range(900)
    ]
    write_csv_file(tmp_path / "csv" / "b c.csv", HEADER, *map(to_csv_line, lines[200:]))
    write_csv_file(
        tmp_path / "csv" / "a.csv", HEADER, "", *map(to_csv_line, lines[:200])
    )
    with override_conf(spark, {"spark.sql.files.maxPartitionBytes": "7000"}):
        cli.main(
            ["import", "search_log", str(tmp_path / "csv"), "--output", str(tmp_path)]
        )
    imported_df = read_table(spark, str(tmp_path), "search_log")
    assert len(imported_df.inputFiles()) > 5
    assert sorted(collect_rows(imported_df)) == sorted(
        collect_rows(make_log_df(spark, lines))
    )


def test_import_loads_requests_destinations_and_output_template(spark, tmp_path):
    header = ",".join(REQUEST_SCHEMA.names)
    files = {
        "search_requests": (
            header,
            to_csv_line(request(7, date_time=None), REQUEST_SCHEMA),
        ),
        "destinations": ("place,d1,d2,d3", "3,-2.25,1,"),
        "output_template": ("id,hotel_cluster", "7,99 1"),
    }
    for name, lines in files.items():
        csv_import.import_table(
            spark, name, write_csv_file(tmp_path / name, *lines), str(tmp_path)
        )
    request_row, destination_row, template_row = (
        read_table(spark, str(tmp_path), name).first() for name in files
    )
    assert (request_row["id"], request_row["date_time"], request_row["srch_ci"]) == (
        7,
        None,
        "2014-08-20",
    )
    assert destination_row.asDict() == {
        "srch_destination_id": 3,
        "d1": -2.25,
        "d2": 1.0,
        "d3": None,
    }
    assert tuple(template_row) == (7, "99 1")


@pytest.mark.parametrize(
    ("fault", "message"),
    [
        ({"hotel_cluster": 100}, "out of range"),
        ({"date_time": None}, "missing"),
        ({"user_id": "guest"}, "Malformed"),
    ],
)
def test_import_rejects_invalid_log(spark, tmp_path, fault, message):
    path = write_csv_file(
        tmp_path / "a.csv", HEADER, to_csv_line(line(0)), to_csv_line(line(1, **fault))
    )
    with pytest.raises(Exception, match=message):
        csv_import.import_table(spark, "search_log", path, str(tmp_path))


def test_import_rejects_duplicate_ids(spark, tmp_path):
    path = write_csv_file(tmp_path / "a.csv", "place,d1", "3,0.5", "4,0.5", "3,1.5")
    with pytest.raises(ValueError, match="srch_destination_id 3 occurs 2 times"):
        csv_import.import_table(spark, "destinations", path, str(tmp_path))


def test_line_numbers_are_stable_when_parallelism_changes(spark, tmp_path):
    for file_index in range(8):
        lines = (
            line(0, user_id=user_id)
            for user_id in range(50 * file_index, 50 * file_index + 50)
        )
        write_csv_file(tmp_path / f"{file_index}.csv", HEADER, *map(to_csv_line, lines))
    log_df = csv_import.scan_log(spark, str(tmp_path))
    with default_conf(spark, {"spark.sql.leafNodeDefaultParallelism": "1"}):
        assert sorted(collect_rows(log_df.select("line_no", "user_id"))) == [
            (n, n) for n in range(400)
        ]
