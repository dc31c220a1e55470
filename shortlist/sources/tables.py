"""Read the input tables, each stored as a Parquet file or folder named `NAME.parquet`."""

import re

from pyspark.sql import DataFrame, SparkSession

from shortlist.schema import TABLE_SCHEMAS
from shortlist.sources.folders import describe_path

# Streams process a backlog in micro-batches of about this size to limit reprocessing after a restart.
BYTES_PER_BATCH = 256 << 30


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the named table in `data_dir`."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named table from `data_dir`, using its declared schema if it has one."""
    reader = (
        spark.read.schema(TABLE_SCHEMAS[name]) if name in TABLE_SCHEMAS else spark.read
    )
    return reader.parquet(table_path(data_dir, name))


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read the named table as a file stream that picks up newly added files."""
    reader = spark.readStream.schema(TABLE_SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    else:
        reader = reader.option("maxBytesPerTrigger", BYTES_PER_BATCH)
    # The file source requires a plain path to be a folder, but a glob can also match a single file.
    escaped_dir = re.sub(r"([\\*?\[\]{}])", r"\\\1", str(data_dir))
    return reader.parquet(f"{escaped_dir}/{{{name}.parquet}}")


def describe_tables(spark: SparkSession, data_dir: str, *names: str) -> dict[str, dict]:
    """Return each table's file metadata, which a resumed job uses to detect changed inputs."""
    return {name: describe_path(spark, table_path(data_dir, name)) for name in names}
