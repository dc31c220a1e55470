"""Feature binning for histogram-based split search.

Bin edges come from a single pass that counts each feature's values in fine-grained histogram
*cells*. Values share a cell if their leading bits match, dropping just enough low bits to leave a
few cells per bin. Unlike a quantile sketch or a sample, the counts do not depend on partitioning.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from shortlist.arrays import list_array_to_matrix
from shortlist.operators.reduction import KeyedArrays, reduce_arrays
from shortlist.schema import FEATURES

MAX_BINS = 8_192
MIN_CELLS, CELLS_PER_BIN = 1_024, 4


@dataclass(frozen=True)
class Bins:
    """Fitted bins. `edges[f]` holds feature f's ascending upper edges, padded with infinity.

    A value is at most `edges[f, b]` if and only if its bin is at most b. Every finite edge is the
    midpoint of two adjacent values in the `row_count` rows used for fitting.
    """

    edges: np.ndarray
    row_count: int

    def encode(self, features: np.ndarray) -> np.ndarray:
        """Return the bin index of every value in a rows-by-features matrix."""
        bin_indices = np.empty(
            features.shape, dtype=np.min_scalar_type(self.edges.shape[1])
        )
        for feature, edges in enumerate(self.edges):
            bin_indices[:, feature] = np.searchsorted(edges, features[:, feature])
        return bin_indices


def fit_bins(df: DataFrame, n_bins: int) -> Bins:
    """Fit approximately equal-frequency bins to the `features` column of `df`."""
    if not 2 <= n_bins <= MAX_BINS:
        raise ValueError(
            f"the number of bins must lie between 2 and {MAX_BINS}, not {n_bins}"
        )
    max_cells = max(MIN_CELLS, CELLS_PER_BIN * n_bins)

    def build_histograms(batch: pa.RecordBatch) -> KeyedArrays:
        ones = np.ones(len(batch))
        for feature, column in enumerate(list_array_to_matrix(batch[FEATURES]).T):
            # Adding zero normalises -0.0, which has a different bit pattern, to 0.0.
            values = np.sort(column + 0.0)
            yield feature, _Cells(0, values, values, ones).coarsened(max_cells).flat()

    def merge_histograms(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return (
            _Cells.from_flat(left)
            .merged(_Cells.from_flat(right))
            .coarsened(max_cells)
            .flat()
        )

    size = feature_count(df) * (3 * max_cells + 1)
    histograms = reduce_arrays(
        df.select(FEATURES), build_histograms, size, merge_histograms
    )
    feature_cells = [_Cells.from_flat(values) for values in histograms.values()]
    edges = np.array([cells.bin_edges(n_bins) for cells in feature_cells]).reshape(
        -1, n_bins
    )
    return Bins(edges, int(feature_cells[0].count.sum()) if feature_cells else 0)


def feature_count(df: DataFrame) -> int:
    """Return the length of the `features` vectors, assumed uniform, or 0 if `df` is empty."""
    first_row = df.selectExpr(f"size({FEATURES})").first()
    return first_row[0] if first_row else 0


def midpoint_threshold(low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Return a split threshold with `low <= threshold < high`, even for adjacent floats."""
    midpoint = low / 2 + high / 2
    return np.where(midpoint < high, midpoint, low)


class _Cells(NamedTuple):
    """One feature's histogram: the min, max and count of each value range, in ascending order."""

    ignored_bits: int
    low: np.ndarray
    high: np.ndarray
    count: np.ndarray

    @classmethod
    def from_flat(cls, values: np.ndarray) -> "_Cells":
        return cls(int(values[0]), *values[1:].reshape(3, -1))

    def flat(self) -> np.ndarray:
        return np.hstack(self)

    def merged(self, other: "_Cells") -> "_Cells":
        ranges = np.hstack([self[1:], other[1:]])
        sorted_ranges = ranges.take(np.argsort(ranges[0], kind="stable"), axis=1)
        return _Cells(max(self.ignored_bits, other.ignored_bits), *sorted_ranges)

    def coarsened(self, max_cells: int) -> "_Cells":
        """Merge ranges in the same cell, dropping more low bits if needed to fit `max_cells`."""
        bits = self.low.view(np.uint64)
        shift = self.ignored_bits
        bit_diffs = bits[1:] ^ bits[:-1]
        if len(bit_diffs) >= max_cells:
            shift = max(shift, int(np.sort(bit_diffs)[-max_cells]).bit_length())
        starts = np.flatnonzero(
            np.concatenate([[True], bit_diffs >> np.uint64(shift) > 0])
        )
        high = np.maximum.reduceat(self.high, starts)
        count = np.add.reduceat(self.count, starts)
        return _Cells(shift, self.low[starts], high, count)

    def bin_edges(self, n_bins: int) -> np.ndarray:
        """Group whole cells into `n_bins` bins and return the upper edges, padded with infinity.

        Plain quantiles would waste most bins on a very frequent value, such as an affinity of zero.
        Each cell's weight is therefore capped at two bins, just enough to give it its own bin.
        """
        is_bin_start = np.ones(len(self.count) - 1, dtype=bool)
        if len(self.count) > n_bins:
            weights = self.count
            while (weight_cap := 2 * weights.sum() / n_bins) < 0.999 * weights.max():
                weights = np.minimum(weights, weight_cap)
            centres = (np.cumsum(weights) - weights / 2) / weights.sum()
            is_bin_start = np.diff(np.floor(centres * n_bins)) > 0
        edges = midpoint_threshold(self.high[:-1], self.low[1:])[is_bin_start]
        return np.pad(edges, (0, n_bins - len(edges)), constant_values=np.inf)
