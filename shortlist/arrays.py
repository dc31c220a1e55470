"""Vectorized conversion between Arrow columns and NumPy matrices inside Spark tasks."""

import tempfile
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from itertools import chain, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

# About 200 MB of feature vectors at Spark's default batch size.
PREFETCH_BATCHES = 16


@contextmanager
def spill_batches(
    batches: Iterable[pa.RecordBatch], schema: pa.Schema
) -> Iterator[Callable[[], Iterator[pa.RecordBatch]]]:
    """Spill `batches` to a temporary file and yield a function that reads them from the start."""
    with tempfile.TemporaryFile() as spill_file:
        with pa.ipc.new_stream(spill_file, schema) as writer:
            for batch in batches:
                writer.write_batch(batch)
                del batch

        def read_batches() -> Iterator[pa.RecordBatch]:
            spill_file.seek(0)
            yield from pa.ipc.open_stream(spill_file)

        yield read_batches


def prefetch_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Prefetch `batches` from the JVM in chunks. Intended for UDFs with large outputs.

    A worker that returns output after every batch keeps its socket buffers full in both directions,
    which stalls loopback connections on some kernels. Prefetched batches are spilled to local disk.
    """
    batches = iter(batches)
    for batch in batches:
        chunk = chain([batch], islice(batches, PREFETCH_BATCHES - 1))
        with spill_batches(chunk, batch.schema) as read_batches:
            del batch
            yield from read_batches()
    release_freed_memory()


def rebatch(
    batches: Iterable[pa.RecordBatch], batch_size: int
) -> Iterator[pa.RecordBatch]:
    """Regroup rows into batches of `batch_size`, preserving order. The last may be smaller."""
    pending, remaining = [], batch_size

    def flush() -> pa.RecordBatch:
        (combined,) = pa.Table.from_batches(pending).combine_chunks().to_batches()
        pending.clear()
        return combined

    for batch in batches:
        while len(batch):
            pending.append(batch[:remaining])
            batch = batch[remaining:]
            remaining = remaining - len(pending[-1])
            if not remaining:
                yield flush()
                remaining = batch_size
    if pending:
        yield flush()


def release_freed_memory() -> None:
    """Release unused memory from the Arrow pools, which a worker would otherwise hold until exit."""
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def map_vectors(
    func: Callable[..., pa.Array], return_type: str, *columns: str | Column
) -> Column:
    """Apply `func` as an Arrow UDF, passing one matrix for each vector column in `columns`."""

    @F.arrow_udf(return_type)
    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in prefetch_batches(map(pa.RecordBatch.from_struct_array, batches)):
            yield func(*map(list_array_to_matrix, batch.columns))

    return apply(F.struct(*columns))


def list_array_to_matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a column of equal-length lists to a matrix with one row per list."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy().reshape(len(column), -1)


def matrix_to_list_array(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array with one list per row."""
    n_rows, n_cols = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(n_rows + 1, dtype=np.int32) * n_cols, matrix.ravel()
    )


def binary_array_to_matrix(column: pa.Array, dtype: type) -> np.ndarray:
    """Unpack a binary column produced by `matrix_to_binary_array` into a matrix."""
    width = len(column[0].as_buffer())
    packed = column.cast(pa.binary(width))
    data = packed.buffers()[1].slice(packed.offset * width, len(packed) * width)
    return np.frombuffer(data, dtype).reshape(len(packed), -1)


def matrix_to_binary_array(matrix: np.ndarray) -> pa.Array:
    """Pack each matrix row into a binary value, which the JVM copies in bulk, not per element."""
    row_type = pa.binary(matrix[0].nbytes)
    data = pa.py_buffer(np.ascontiguousarray(matrix))
    return pa.Array.from_buffers(row_type, len(matrix), [None, data]).cast(pa.binary())


def softmax(scores: np.ndarray, axis: int = -1) -> np.ndarray:
    """Compute the softmax of `scores` along `axis` in double precision."""
    probs = scores.astype(np.float64)
    probs -= scores.max(axis=axis, keepdims=True)
    np.exp(probs, out=probs)
    probs /= probs.sum(axis=axis, keepdims=True)
    return probs


def compute_label_ranks(scores: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Return each row's 1-based label rank by descending score, with ties to the lower class."""
    labels = labels[:, None]
    label_scores = np.take_along_axis(scores, labels, axis=1)
    outranks = (scores > label_scores) | (
        (scores == label_scores) & (np.arange(scores.shape[1]) < labels)
    )
    return (np.count_nonzero(outranks, axis=1) + 1).astype(np.int32)
