"""Utilities for ragged arrays, stored as a flat array of values plus row offsets."""

from collections.abc import Iterator

import numpy as np


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each row, followed by the end offset of the last row."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def lengths_to_row_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the row index of each element in the flat array."""
    return np.repeat(np.arange(len(lengths)), lengths)


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `arange(start, start + length)` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    positions = np.repeat(starts - offsets[:-1], lengths)
    positions += np.arange(offsets[-1])
    return positions


def reduce_rows(ufunc: np.ufunc, values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Reduce each row with `ufunc`, returning 0 for empty rows."""
    non_empty_rows = np.flatnonzero(np.diff(offsets))
    reduced = ufunc.reduceat(values, offsets[non_empty_rows])
    result = np.zeros(len(offsets) - 1, reduced.dtype)
    result[non_empty_rows] = reduced
    return result


def chunk_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield row slices with a total size of at most `limit`. A larger row gets its own slice."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
            start + 1,
        )
        yield slice(start, stop)
        start = stop
