"""Spark session setup and helpers for configuration, partitioning, caching and concurrency."""

import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager, suppress

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# None of these settings affects query results.
SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.adaptive.enabled": "true",
    # Kill stalled Python workers so that their tasks fail and can be retried.
    "spark.python.worker.idleTimeoutSeconds": "900",
    "spark.python.worker.killOnIdleTimeout": "true",
    # Reduce overhead when running many short queries in a row, as training does.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session for the CLI and tests. The jobs also work with any other session."""
    builder = SparkSession.builder.appName("shortlist").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the number of partitions to use for a large shuffle."""
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(partitions, spark.sparkContext.defaultParallelism)


def repartition_small_scan(
    scan: DataFrame, *keys: str, tasks_per_core: int = 4
) -> DataFrame:
    """Repartition a `scan` that has few partitions, to balance expensive per-row work.

    A scan with over `tasks_per_core` partitions per core is already balanced and is not shuffled.
    """
    cores = scan.sparkSession.sparkContext.defaultParallelism
    has_enough_partitions = scan.rdd.getNumPartitions() > tasks_per_core * cores
    return scan if has_enough_partitions else scan.repartition(cores, *keys)


@contextmanager
def default_conf(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply `settings`, skipping any that the user has already set."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def without_adaptive_execution(rows: DataFrame) -> DataFrame:
    """Return `rows` in a new session with the same settings but adaptive execution (AQE) disabled.

    An adaptive plan runs its shuffles eagerly on conversion to an RDD, even if the RDD is never
    read. Other queries in the caller's session still use AQE.
    """
    spark = rows.sparkSession
    view = f"rows_{uuid.uuid4().hex}"
    new_session = spark.newSession()
    for key, value in {
        **spark.conf.getAll,
        "spark.sql.adaptive.enabled": "false",
    }.items():
        if new_session.conf.get(key, None) != value:
            # Application-wide settings can't be modified, and already apply to both sessions.
            with suppress(AnalysisException):
                new_session.conf.set(key, value)
    rows.createGlobalTempView(view)
    try:
        return new_session.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view)


def create_local_df(
    spark: SparkSession, rows: Sequence[Sequence], schema: StructType
) -> DataFrame:
    """Create a small DataFrame from local rows, using Arrow to avoid starting a Python worker."""
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache `rows` for the duration of the context. Lost cache blocks are recomputed."""
    if rows.is_cached:
        yield rows
        return
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently to make use of otherwise idle cores.

    Returns their results in order. If one fails, its exception is raised after all have finished.
    """
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
