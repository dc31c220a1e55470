"""Aggregate a DataFrame into a few NumPy arrays whose size is independent of the row count."""

import math
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import BinaryType

from shortlist.arrays import rebatch
from shortlist.schema import LONG, struct_of
from shortlist.session import get_shuffle_partitions

MAX_BATCH_ROWS = 10_000
# Partial results are collected to the driver once their worst-case size is within this limit.
# Until then they are tree-reduced on the executors, `FAN_IN` at a time.
MAX_COLLECTED_BYTES = 128 << 20
FAN_IN = 256
LOCAL_THREADS = 4

_PARTS = struct_of(key=LONG, task=LONG, size=LONG, packed=BinaryType())
_ARROW_PARTS = to_arrow_schema(_PARTS)

KeyedArrays = Iterable[tuple[int, np.ndarray]]


def reduce_arrays(
    rows: DataFrame,
    summarise: Callable[[pa.RecordBatch], KeyedArrays],
    max_values: int,
    combine: Callable[[np.ndarray, np.ndarray], np.ndarray] = np.add,
    tasks: int | None = None,
) -> dict[int, np.ndarray]:
    """Map each batch of `rows` to keyed arrays with `summarise`, then reduce by key with `combine`.

    Arrays are combined and returned as flat float64 arrays. Their total length across all keys must
    not exceed `max_values`. At most `tasks` tasks read the input, each emitting one array per key.
    """
    num_partitions = tasks or 4 * get_shuffle_partitions(rows.sparkSession)
    max_partials_per_key = MAX_COLLECTED_BYTES // (8 * max(max_values, 1))
    partials_df = compute_partial_arrays(
        rows, summarise, num_partitions, max(max_partials_per_key, 1), combine
    )
    partials_by_key = defaultdict(list)
    for part in partials_df.toArrow().to_pylist():
        partials_by_key[part["key"]].append(part)
    with ThreadPoolExecutor(LOCAL_THREADS) as pool:
        aggregates = pool.map(
            lambda key: reduce(combine, map(unpack_array, partials_by_key[key])),
            sorted(partials_by_key),
        )
        return dict(zip(sorted(partials_by_key), aggregates))


def compute_partial_arrays(
    rows: DataFrame,
    summarise: Callable[[pa.RecordBatch], KeyedArrays],
    num_partitions: int,
    max_partials_per_key: int = FAN_IN,
    combine: Callable[[np.ndarray, np.ndarray], np.ndarray] = np.add,
    batch_rows: int | None = None,
) -> DataFrame:
    """Aggregate on the executors into at most `max_partials_per_key` compressed arrays per `key`.

    If `batch_rows` is set, the input to `summarise` is rebatched to that many rows, regardless of
    Spark's Arrow batch size.
    """

    def combine_by_key(arrays: KeyedArrays) -> Iterator[pa.RecordBatch]:
        aggregates = {}
        for key, values in arrays:
            values = np.ascontiguousarray(values, np.float64).ravel()
            aggregates[key] = (
                combine(aggregates[key], values) if key in aggregates else values
            )
        partition_id = TaskContext.get().partitionId()
        partials = [
            {"key": key, "task": partition_id, **pack_array(values)}
            for key, values in aggregates.items()
        ]
        yield pa.RecordBatch.from_pylist(partials, _ARROW_PARTS)

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        batch_size = batch_rows or MAX_BATCH_ROWS
        yield from combine_by_key(
            keyed_array
            for batch in (rebatch(batches, batch_size) if batch_rows else batches)
            for start in range(0, len(batch), batch_size)
            for keyed_array in summarise(batch.slice(start, batch_size))
        )

    def merge_partials(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partials = (part for batch in batches for part in batch.to_pylist())
        yield from combine_by_key(
            (part["key"], unpack_array(part)) for part in partials
        )

    partials_df = rows.coalesce(num_partitions).mapInArrow(aggregate_partition, _PARTS)
    while num_partitions > max_partials_per_key:
        num_partitions = math.ceil(num_partitions / FAN_IN)
        partials_df = partials_df.repartition(
            "key", F.col("task") % num_partitions
        ).mapInArrow(merge_partials, _PARTS)
    return partials_df


def pack_array(values: np.ndarray) -> dict:
    """Compress a float64 array into the `size` and `packed` fields of a partial result.

    Histograms compress at a ratio of about 8:1.
    """
    return {
        "size": values.nbytes,
        "packed": pa.compress(values.data, "lz4", asbytes=True),
    }


def unpack_array(part: dict) -> np.ndarray:
    """Decompress a partial result from `pack_array` into a float64 array."""
    return np.frombuffer(pa.decompress(part["packed"], part["size"], "lz4"))
