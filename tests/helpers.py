"""Test helpers for building small input tables and comparing results."""

import csv
import math
import random
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import datetime
from importlib import import_module
from importlib.util import find_spec
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shortlist.arrays import matrix_to_list_array
from shortlist.jobs import JOBS
from shortlist.schema import (
    DOUBLE,
    LOG_SCHEMA,
    LOG_FIELDS_SCHEMA,
    LONG,
    REQUEST_SCHEMA,
    TABLE_SCHEMAS,
    struct_of,
)

TRAITS = [f"d{i}" for i in range(1, 33)]
SCHEMAS = {
    **TABLE_SCHEMAS,
    "destinations": struct_of(
        srch_destination_id=LONG, **dict.fromkeys(TRAITS, DOUBLE)
    ),
}
SPARK_TYPES = {
    "BIGINT": "bigint",
    "INTEGER": "int",
    "DOUBLE": "double",
    "DOUBLE[]": "array<double>",
    "VARCHAR": "string",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "TIMESTAMP": "timestamp_ntz",
}

DEFAULT_LOG_LINE = {
    **dict.fromkeys(LOG_FIELDS_SCHEMA.names, 1),
    "date_time": datetime(2014, 8, 11, 18),
    "orig_destination_distance": 5.5,
    "srch_ci": "2014-08-20",
    "srch_co": "2014-08-23",
}


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


def line(line_no: int, **overrides) -> dict:
    """Return the default booking log record with `overrides` applied."""
    return {"line_no": line_no, **DEFAULT_LOG_LINE, **overrides}


def request(request_id: int, **overrides) -> dict:
    """Return the default request record with `overrides` applied."""
    return {"id": request_id, **DEFAULT_LOG_LINE, **overrides}


def to_csv_line(record: Mapping, schema: StructType = LOG_FIELDS_SCHEMA) -> str:
    """Serialize a record as a raw CSV feed line."""
    return ",".join(
        "" if record[name] is None else str(record[name]) for name in schema.names
    )


def make_feed_records(
    file_name: str, raw_lines: Iterable[str | None], day: int = 1
) -> list[dict]:
    """Build the feed records for one file: a header followed by `raw_lines`."""
    arrived_at = datetime(2015, 1, day)
    return [
        {
            "file_name": file_name,
            "file_line": line_no,
            "arrived_at": arrived_at,
            "raw_line": text,
        }
        for line_no, text in enumerate(["header", *raw_lines], 1)
    ]


def make_learnable_tables(line_count: int = 4000) -> dict[str, list[dict]]:
    """Generate tables where the destination strongly predicts the cluster, with a few null keys."""
    rng = random.Random(7)

    def random_search_fields() -> dict:
        destination = rng.randrange(100)
        return {
            "srch_destination_id": destination if rng.random() < 0.97 else None,
            "hotel_cluster": destination if rng.random() < 0.8 else rng.randrange(100),
            "orig_destination_distance": rng.choice([None, destination / 4]),
            "user_location_city": rng.randrange(30),
            "user_id": rng.randrange(500),
            "srch_ci": rng.choice(["2014-08-20", "2014-09-00", None]),
            "is_booking": rng.choice([0, 1, 1, 1]),
        }

    return {
        "search_log": [
            line(3 * n, **random_search_fields()) for n in range(line_count)
        ],
        "search_requests": [request(n, **random_search_fields()) for n in range(120)],
        "destinations": [
            {"srch_destination_id": n, "d1": rng.random()} for n in range(5, 110)
        ],
    }


def make_arrow_table(records: Sequence[Mapping], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(list(records), to_arrow_schema(schema))


def make_df(
    spark: SparkSession, records: Sequence[Mapping], schema: StructType
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(records, schema), schema)


def make_log_df(spark: SparkSession, records: Sequence[Mapping]) -> DataFrame:
    return make_df(spark, records, LOG_SCHEMA)


def make_request_df(spark: SparkSession, requests: Sequence[Mapping]) -> DataFrame:
    return make_df(spark, requests, REQUEST_SCHEMA)


def make_examples_df(
    spark: SparkSession, features: np.ndarray, labels: np.ndarray
) -> DataFrame:
    """Build a DataFrame of training examples with `line_no` starting at 0."""
    columns = {
        "line_no": np.arange(len(labels)),
        "hotel_cluster": np.int32(labels),
        "features": matrix_to_list_array(np.float64(features)),
    }
    return spark.createDataFrame(pa.table(columns))


def write_tables(data_dir: Path, **tables: Sequence[Mapping]) -> str:
    """Write each input table as a single Parquet file. Omitted tables are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def append_table_file(
    data_dir: Path, table_name: str, records: Sequence[Mapping]
) -> None:
    """Append one Parquet part file to a table directory."""
    table_dir = data_dir / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    part_path = table_dir / f"part-{len(list(table_dir.iterdir())):03d}.parquet"
    # Write and then rename, so a running stream never sees a partially written file.
    pq.write_table(
        make_arrow_table(records, SCHEMAS[table_name]), data_dir / "_arriving"
    )
    (data_dir / "_arriving").rename(part_path)


def read_csv_parts(csv_dir: Path | str) -> tuple[list[str], list[list[str]]]:
    """Read CSV part files in file name order and return their shared header and all rows."""
    headers, rows = set(), []
    for part_path in sorted(Path(csv_dir).glob("part-*")):
        with part_path.open(newline="", encoding="utf-8") as csv_file:
            header, *body = csv.reader(csv_file)
        headers.add(tuple(header))
        rows += body
    (header,) = headers
    return list(header), rows


def get_reference_sql(job_name: str) -> str | None:
    """Return the reference SQL from the job's companion `_sql` module, if any."""
    module = f"{JOBS[job_name].__module__}_sql"
    return (
        getattr(import_module(module), job_name.upper(), None)
        if find_spec(module)
        else None
    )


def run_sql(data_dir: Path | str, sql: str) -> duckdb.DuckDBPyRelation:
    """Run DuckDB SQL over the tables in `data_dir`."""
    connection = duckdb.connect()
    for table_path in Path(data_dir).glob("*.parquet"):
        files = table_path / "*.parquet" if table_path.is_dir() else table_path
        connection.execute(
            f"CREATE VIEW {table_path.stem} AS FROM read_parquet('{files}')"
        )
    return connection.sql(sql)


def assert_matches_sql(result_df: DataFrame, data_dir: Path | str, sql: str) -> None:
    """Assert that `result_df` has the same columns, types and rows as the result of `sql`."""
    expected = run_sql(data_dir, sql)
    expected_types = [SPARK_TYPES[str(column_type)] for column_type in expected.types]
    assert result_df.dtypes == list(zip(expected.columns, expected_types))
    assert_same_rows(collect_rows(result_df), expected.fetchall())


def collect_rows(df: DataFrame) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in df.toArrow().columns)))


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that the rows match, ignoring order and allowing a small tolerance for doubles."""
    actual, expected = (
        sorted(map(tuple, rows), key=_row_sort_key) for rows in (actual, expected)
    )
    for got, wanted in zip(actual, expected):
        assert got == wanted or _is_close(got, wanted), f"got {got}, expected {wanted}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def evaluate_expression(spark: SparkSession, expression: Column):
    """Evaluate a column expression built from literals and return its value."""
    return spark.sql("SELECT 1").select(expression).first()[0]


def top_five(probs: Sequence[float]) -> list[int]:
    return sorted(range(len(probs)), key=lambda cluster: (-probs[cluster], cluster))[:5]


def reference_map_at_5(
    predictions: Iterable[Sequence[int]], labels: Iterable[int]
) -> float:
    """Compute MAP@5 in plain Python, one example at a time."""
    cases = list(zip(predictions, labels, strict=True))
    reciprocal_ranks = (
        1 / (ranking.index(label) + 1) for ranking, label in cases if label in ranking
    )
    return sum(reciprocal_ranks) / len(cases)


def assert_valid_scores(rows: Iterable[Row]) -> None:
    """Assert that each row has a probability distribution over clusters and lists the top five."""
    for row in rows:
        assert len(row["probs"]) == 100 and min(row["probs"]) >= 0
        assert math.isclose(sum(row["probs"]), 1)
        assert row["hotel_cluster"] == " ".join(map(str, top_five(row["probs"])))


@contextmanager
def override_conf(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session config, restoring the original values on exit."""
    original_conf = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)


def with_feature_counter(df: DataFrame, accumulator) -> DataFrame:
    """Instrument `df` to increment `accumulator` each time a feature vector is computed."""

    @F.udf("array<double>")
    def count_vector(vector):
        accumulator.add(1)
        return vector

    return df.withColumn("features", count_vector("features"))


def with_row_counter(df: DataFrame, accumulator) -> DataFrame:
    """Instrument `df` to increment `accumulator` each time a row is computed."""

    @F.udf("boolean")
    def count_row():
        accumulator.add(1)
        return True

    return df.where(count_row.asNondeterministic()())


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def _row_sort_key(row: tuple) -> list:
    return [(value is not None, value) for value in row if not isinstance(value, list)]


def _is_close(got, wanted) -> bool:
    if isinstance(got, (list, tuple)) and isinstance(wanted, (list, tuple)):
        return len(got) == len(wanted) and all(map(_is_close, got, wanted))
    if isinstance(got, float) and isinstance(wanted, float):
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-11)
    return got == wanted
