"""Shingle hashing, MinHash signatures, and tensored LSH banding."""

import math
from dataclasses import dataclass
from itertools import combinations, count, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

from shortlist.llm.ragged import (
    lengths_to_offsets,
    ranges,
    reduce_rows,
    lengths_to_row_indices,
)
from shortlist.llm.texts import split_words, to_utf8_buffers

PARITY_WORDS = 16

# An odd constant, 2**64 divided by the golden ratio.
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def hash_shingles(
    texts: pa.Array, words_per_shingle: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted 64-bit hashes of each text's distinct shingles, and the row offsets.

    Texts are ASCII-lowercased and split on ASCII whitespace. A text with fewer than
    `words_per_shingle` words produces a single shingle, or none if it has no words.
    """
    data, byte_offsets = to_utf8_buffers(pc.ascii_lower(texts))
    words = split_words(
        data, byte_offsets, (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    )
    vocab = words.distinct.to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocab), np.uint64, len(vocab)
    )

    # Zero-pad each text so that shingles never cross a text boundary.
    lengths = np.diff(words.offsets)
    starts = lengths_to_offsets(lengths + words_per_shingle)
    padded = np.zeros(starts[-1] + words_per_shingle, np.uint64)
    padded[ranges(starts[:-1], lengths)] = word_hashes[words.codes]
    hashes = np.zeros(starts[-1], np.uint64)
    for shift in range(words_per_shingle):
        hashes *= _MULTIPLIER
        hashes ^= hashes >> 32
        hashes += padded[shift : shift + len(hashes)]
    counts = np.maximum(lengths - words_per_shingle + 1, lengths > 0)
    hashes = hashes[ranges(starts[:-1], counts)]
    offsets = lengths_to_offsets(counts)

    for start, stop in pairwise(offsets.tolist()):
        hashes[start:stop].sort()
    is_first_occurrence = np.ones(len(hashes) + 1, bool)
    is_first_occurrence[1:-1] = hashes[1:] != hashes[:-1]
    is_first_occurrence[offsets] = True
    unique_indices = np.flatnonzero(is_first_occurrence[:-1])
    return hashes[unique_indices], np.searchsorted(unique_indices, offsets)


def compute_set_digests(hashes: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    """Return two 64-bit checksums per set, used together to detect identical sets."""
    remixed = (hashes ^ (hashes >> 29)) * _MULTIPLIER
    return [
        reduce_rows(np.add, terms, offsets).view(np.int64)
        for terms in (hashes, remixed)
    ]


def compute_parity_sketches(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return a sketch of `PARITY_WORDS` longs per set, in which each element toggles one bit.

    The Hamming distance of two sketches is a lower bound on the size of the symmetric difference.
    """
    num_bits = 64 * PARITY_WORDS
    sizes = np.diff(offsets)
    positions = lengths_to_row_indices(sizes) * num_bits + (
        hashes.view(np.int64) & (num_bits - 1)
    )
    flip_counts = np.bincount(positions, minlength=len(sizes) * num_bits).astype(
        np.uint8
    )
    return np.packbits(flip_counts & 1).view(np.int64).reshape(len(sizes), PARITY_WORDS)


@dataclass(frozen=True)
class TensoredBands:
    """LSH banding with `collections` groups of `width` minhashes and one table per pair of groups.

    L tables need about sqrt(2L) * width minhashes, compared with 2L * width for standard banding.
    """

    collections: int
    width: int = 3
    seed: int = 0

    @classmethod
    def for_similarity(
        cls, similarity: float, miss_rate: float = 1e-5
    ) -> "TensoredBands":
        """Choose the fewest collections with false negative rate <= `miss_rate` at `similarity`."""
        candidates = map(cls, count(2))
        return next(
            bands for bands in candidates if bands.miss_rate(similarity) <= miss_rate
        )

    @property
    def tables(self) -> int:
        """The number of LSH tables. Each set has one key per table."""
        return math.comb(self.collections, 2)

    def miss_rate(self, similarity: float) -> float:
        """Return the probability that two sets share no key (fewer than two collections match)."""
        p_match = similarity**self.width
        n = self.collections
        return (1 - p_match) ** n + n * p_match * (1 - p_match) ** (n - 1)

    def half_keys(self, hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Hash each collection's index and minhashes, returning a (sets, collections) matrix."""
        rng = np.random.default_rng(self.seed)
        elements = (hashes >> 32).astype(np.uint32)
        permuted = np.empty_like(elements)
        half_keys = np.empty((self.collections, len(offsets) - 1), np.uint64)
        for index, collection_keys in enumerate(half_keys):
            collection_keys[:] = index + 1
            for factor in rng.integers(1 << 32, size=self.width, dtype=np.uint32) | 1:
                np.multiply(elements, factor, out=permuted)
                collection_keys *= _MULTIPLIER
                collection_keys ^= reduce_rows(np.minimum, permuted, offsets)
        return half_keys.T.view(np.int64)

    def table_keys(self, half_keys: Column) -> Column:
        """Hash every pair in a sorted array of half keys into an LSH table key."""
        # Colexicographic order puts the pairs among the first n half keys before all others.
        pairs = sorted(
            combinations(range(self.collections), 2), key=lambda pair: pair[::-1]
        )
        left_indices, right_indices = (
            F.lit(np.array(side, np.int32)) for side in zip(*pairs)
        )
        pair_count = (F.size(half_keys) * (F.size(half_keys) - 1) / 2).cast("int")
        return F.zip_with(
            F.slice(left_indices, 1, pair_count),
            F.slice(right_indices, 1, pair_count),
            lambda i, j: F.xxhash64(half_keys[i], half_keys[j]),
        )
