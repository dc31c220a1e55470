"""Utilities for folders and small marker files on Spark's configured file system."""

import hashlib
import json
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime
from typing import Self

from pyspark.sql import DataFrame, SparkSession


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by `spark.checkpoint.dir`.

    A local session without the setting gets a temporary folder. A cluster must name its own.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="shortlist-"))
        folder = sc.getCheckpointDir()
    return folder.rstrip("/")


def make_unique_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder."""
    return f"{get_shared_folder(spark)}/shortlist/{prefix}-{uuid.uuid4().hex}"


def make_deterministic_path(spark: SparkSession, prefix: str, inputs: dict) -> str:
    """Return a path in the shared folder derived from a hash of the JSON-serializable `inputs`."""
    digest = hashlib.sha256(json.dumps(inputs, sort_keys=True).encode()).hexdigest()
    return f"{get_shared_folder(spark)}/shortlist/{prefix}-{digest[:32]}"


def materialize(df: DataFrame, prefix: str) -> DataFrame:
    """Write `df` to the shared folder and read it back.

    The result is computed only once and survives executor loss.
    """
    path = make_unique_path(df.sparkSession, prefix)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class ScratchFolder:
    """A private subfolder of the shared folder for intermediate tables.

    When used as a context manager, the subfolder is deleted on exit.
    """

    def __init__(self, spark: SparkSession, prefix: str):
        self.spark = spark
        self._folder = make_unique_path(spark, prefix)
        self._tables = 0

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_) -> None:
        self._remove(self._folder)

    def table(self, df: DataFrame) -> DataFrame:
        """Write `df` as a new intermediate table and read it back."""
        self._tables += 1
        path = f"{self._folder}/{self._tables}"
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def _remove(self, scratch_path: str) -> None:
        fs, target = _resolve_hadoop_path(self.spark, scratch_path)
        fs.delete(target, True)


class ScratchTable(ScratchFolder):
    """An intermediate table that is rewritten on each iteration of a loop.

    Only the latest version is retained, so long loops don't accumulate copies as checkpoints would.
    """

    def rewrite(self, df: DataFrame) -> DataFrame:
        """Write `df` as the next version and read it back. `df` may depend on the previous version."""
        materialized_df = self.table(df)
        self._remove(f"{self._folder}/{self._tables - 1}")
        return materialized_df


@contextmanager
def replace_folder(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield the path to write to: `path` itself, or a staging path if `path` already exists.

    An existing folder stays in place until the new one is complete. It is then moved to a sibling
    `_replaced` folder, so a failed or accidental rerun never destroys a result.
    """
    if not exists(spark, path):
        yield path
        return
    parent, _, name = path.rpartition("/")
    suffix = f"{datetime.now(UTC):%Y%m%d-%H%M%S}-{uuid.uuid4().hex[:8]}"
    staging_path = f"{parent}/_drafts/{name}-{suffix}"
    yield staging_path
    move(spark, path, f"{parent}/_replaced/{name}-{suffix}")
    move(spark, staging_path, path)
    spark.catalog.refreshByPath(path)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at `path`."""
    fs, target = _resolve_hadoop_path(spark, path)
    return fs.exists(target)


def describe_path(spark: SparkSession, path: str) -> dict:
    """Return the path, total size and modification time of a file or folder."""
    fs, target = _resolve_hadoop_path(spark, path)
    if not fs.exists(target):
        raise FileNotFoundError(f"{path} does not exist")
    status = fs.getFileStatus(target)
    return {
        "path": status.getPath().toString(),
        "bytes": fs.getContentSummary(target).getLength(),
        "modified": status.getModificationTime(),
    }


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted non-hidden names in `folder`, or an empty list if it doesn't exist."""
    fs, target = _resolve_hadoop_path(spark, folder)
    if not fs.exists(target):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(target))
    return sorted(name for name in names if not name.startswith(("_", ".")))


def read_text(spark: SparkSession, path: str) -> str:
    """Return the contents of a small text file."""
    fs, target = _resolve_hadoop_path(spark, path)
    stream = fs.open(target)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text_atomically(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small text file. Raise `FileExistsError` if it already exists."""
    fs, target = _resolve_hadoop_path(spark, path)
    _, staging_path = _resolve_hadoop_path(
        spark, f"{path.rpartition('/')[0]}/.draft-{uuid.uuid4().hex}"
    )
    stream = fs.create(staging_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if fs.exists(target) or not fs.rename(staging_path, target):
        raise FileExistsError(f"{path} was written by another run")


def move(spark: SparkSession, old_path: str, new_path: str) -> None:
    """Move a file or folder to `new_path`, which must not exist yet."""
    (fs, source), (_, target) = _resolve_hadoop_path(
        spark, old_path
    ), _resolve_hadoop_path(spark, new_path)
    fs.mkdirs(target.getParent())
    if not fs.rename(source, target):
        raise OSError(f"{old_path} could not be moved to {new_path}")


def _resolve_hadoop_path(spark: SparkSession, path: str):
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark._jsc.hadoopConfiguration()), target
