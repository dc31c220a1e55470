"""Read and write CSV files with a header. Strings round-trip unchanged; empty fields read as null."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shortlist.functions.dates import parse_date, repair_date
from shortlist.functions.lists import format_ranked_list
from shortlist.schema import (
    CHECK_IN,
    CHECK_OUT,
    CLUSTER,
    CLUSTERS,
    ID,
    LOG_FIELDS_SCHEMA,
    TEXT,
    struct_of,
)

CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    # Without this, the reader treats a NUL in a quoted field as an escape character and drops it.
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
}
# Multiline CSV files are not splittable, so cap their size. This many log rows take about 60 MB.
ROWS_PER_FILE = 500_000


def scan_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    multiline: bool = False,
    strict: bool = False,
) -> DataFrame:
    """Read CSV files, applying `schema` by position or else using header names and inferred types.

    With `multiline`, quoted fields may contain line breaks. Spark then reads each file in one task,
    which suits the multi-file output of `write_csv` but not a single large file. Malformed values
    become null, or raise an error if `strict` is set.
    """
    reader = spark.read.options(
        **CSV_OPTIONS, mode="FAILFAST" if strict else "PERMISSIVE"
    )
    if multiline:
        reader = reader.options(multiLine=True, lineSep="\n")
    return reader.csv(path, schema=schema, inferSchema=schema is None)


def scan_event_log(
    spark: SparkSession,
    path: str,
    schema: StructType = LOG_FIELDS_SCHEMA,
    multiline: bool = False,
) -> DataFrame:
    """Read log events or requests, parsing check-in and check-out dates. Invalid dates become null."""
    return scan_csv(spark, path, schema, multiline).withColumns(
        {
            CHECK_IN: parse_date(repair_date(F.col(CHECK_IN))),
            CHECK_OUT: parse_date(F.col(CHECK_OUT)),
        }
    )


def scan_csv_positional(
    spark: SparkSession,
    path: str,
    names_by_position: Mapping[int, str],
    multiline: bool = False,
) -> DataFrame:
    """Read only the fields at the given zero-based positions, as string columns with the given names."""
    schema = struct_of(
        **{f"field_{position}": TEXT for position in range(max(names_by_position) + 1)}
    )
    columns = (
        F.col(f"field_{position}").alias(name)
        for position, name in names_by_position.items()
    )
    return scan_csv(spark, path, schema, multiline).select(*columns)


def write_csv(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Write CSV files with headers to a new folder. Nulls and empty strings become empty fields."""
    writer = df.write.options(
        **CSV_OPTIONS, emptyValue="", maxRecordsPerFile=ROWS_PER_FILE
    )
    writer.partitionBy(*partition_by).csv(path)


def list_as_text(lists_df: DataFrame) -> DataFrame:
    """Replace the `clusters` array with the `hotel_cluster` string used in result files."""
    formatted_df = lists_df.withColumn(CLUSTERS, format_ranked_list(F.col(CLUSTERS)))
    return formatted_df.withColumnRenamed(CLUSTERS, CLUSTER)


def as_list_file(lists_df: DataFrame) -> DataFrame:
    """Just the two columns of a result file: `id,hotel_cluster`."""
    return list_as_text(lists_df.select(ID, CLUSTERS))


def write_ranked_lists(lists_df: DataFrame, path: str) -> None:
    """Write one `id,hotel_cluster` line per row. The parts, taken by name, are in id order."""
    write_csv(as_list_file(lists_df).orderBy(ID), path)
