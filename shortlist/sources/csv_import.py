"""Import CSV files into the jobs' input tables.

Fields are mapped by position, so header names may differ. The files are assumed to be valid, and a
type mismatch fails the import. Files that may be malformed are imported as a raw feed instead, and
the ingestion jobs quarantine their invalid lines.

NaN and infinite values are treated as null.
"""

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shortlist.functions.keys import matches_null_pattern
from shortlist.schema import (
    DESTINATION,
    DISTANCE,
    ID,
    LINE_NO,
    LIST_FILE_SCHEMA,
    LOG_SCHEMA,
    LOG_FIELDS_SCHEMA,
    REQUEST_SCHEMA,
)
from shortlist.sources.csv_files import scan_csv
from shortlist.sources.feeds import LOG_LINE, REQUEST_LINE, LineFormat
from shortlist.sources.file_order import number_in_file_order
from shortlist.sources.tables import table_path


def scan_log(spark: SparkSession, path: str, multiline: bool = False) -> DataFrame:
    """Read 24-field log files as `search_log`, assigning `line_no` in file order."""
    log_df = scan_csv(spark, path, LOG_FIELDS_SCHEMA, multiline, strict=True)
    return _validate_rows(
        number_in_file_order(log_df, LINE_NO), LOG_LINE, LINE_NO
    ).select(LOG_SCHEMA.names)


def scan_requests(spark: SparkSession, path: str, multiline: bool = False) -> DataFrame:
    """Read 22-field request files as `search_requests`."""
    return _validate_rows(
        scan_csv(spark, path, REQUEST_SCHEMA, multiline, strict=True), REQUEST_LINE, ID
    )


def scan_destinations(spark: SparkSession, path: str) -> DataFrame:
    """Read files with an id and any number of numeric features as `destinations`."""
    df = scan_csv(spark, path, strict=True)
    key, *feature_names = df.columns
    feature_cols = (
        _finite_or_null(df[name].cast("double")).alias(name) for name in feature_names
    )
    return df.select(df[key].cast("long").alias(DESTINATION), *feature_cols)


def scan_lists(spark: SparkSession, path: str) -> DataFrame:
    """Files of `id,hotel_cluster`, such as a template or the lists of an earlier run."""
    return scan_csv(spark, path, LIST_FILE_SCHEMA, strict=True)


def scan_feed(spark: SparkSession, path: str) -> DataFrame:
    """Recursively read the files under `path` as a feed of raw lines.

    Files are identified by full path, so same-named files in different folders stay distinct.
    `arrived_at` is the file's modification time in UTC. Lines may end in CR, LF or CRLF.
    """
    lines_df = spark.read.text(path, recursiveFileLookup=True)
    mtime_seconds = F.unix_seconds("_metadata.file_modification_time")
    arrived_at = F.timestamp_add(
        "SECOND", mtime_seconds, F.lit("1970-01-01").cast("timestamp_ntz")
    )
    with_metadata_df = lines_df.withColumns(
        {"file_name": F.col("_metadata.file_path"), "at": arrived_at}
    )
    return number_in_file_order(with_metadata_df, "index", per_file=True).select(
        "file_name",
        (F.col("index") + 1).alias("file_line"),
        F.col("at").alias("arrived_at"),
        F.col("value").alias("raw_line"),
    )


SCANNERS: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    "search_log": scan_log,
    "search_requests": scan_requests,
    "destinations": scan_destinations,
    "output_template": scan_lists,
    "earlier_match_lists": scan_lists,
    "earlier_model_lists": scan_lists,
    "log_feed": scan_feed,
    "request_feed": scan_feed,
}


def import_table(
    spark: SparkSession, table_name: str, path: str, data_dir: str
) -> None:
    """Import the CSV file or folder at `path` as the named table in `data_dir`.

    Feeds are appended to, since their consumers deduplicate lines. Any other table must not exist
    yet, and its first column must be unique.
    """
    scanner = SCANNERS[table_name]
    df = scanner(spark, path)
    if scanner not in (scan_feed, scan_log):
        require_unique(df, df.columns[0])
    df.write.parquet(
        table_path(data_dir, table_name),
        mode="append" if scanner is scan_feed else "error",
    )


def require_unique(df: DataFrame, key: str) -> None:
    """Raise if `key` has duplicate values, which would fan out rows in downstream joins."""
    if duplicate := df.groupBy(key).count().filter(F.col("count") > 1).first():
        raise ValueError(f"{key} {duplicate[key]} occurs {duplicate['count']} times")


def _validate_rows(df: DataFrame, line_format: LineFormat, key: str) -> DataFrame:
    """Add required-field and range checks to `df`, and null out non-finite distances.

    The checks are lazy: they raise on the first invalid row when `key` is evaluated.
    """
    is_valid = matches_null_pattern(line_format.required)
    for name, bounds in line_format.ranges.items():
        is_valid &= F.col(name).between(*bounds)
    error_message = F.concat(
        F.lit("a value is missing or out of range: "), F.to_json(F.struct("*"))
    )
    checked_key = F.when(is_valid, F.col(key)).otherwise(F.raise_error(error_message))
    return df.withColumns(
        {key: checked_key, DISTANCE: _finite_or_null(F.col(DISTANCE))}
    )


def _finite_or_null(column: Column) -> Column:
    return F.when(F.abs(column) < math.inf, column)
