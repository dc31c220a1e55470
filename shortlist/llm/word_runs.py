"""Find items' word n-grams in text, exactly or with one word substituted, inserted or deleted.

A single word edit leaves the first or last half of an n-gram intact. Each half is looked up by hash,
and candidates are verified word by word from that end, so there are no misses or false positives.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shortlist.llm.ragged import chunk_by_size, ranges, lengths_to_row_indices

_MULTIPLIER = np.uint32(0x9E3779B1)
_PREFIX_BITS = 20
_RUNS_PER_BATCH = 1 << 14


class Words(NamedTuple):
    """The words in a batch of normalized texts. Text i starts at word `offsets[i]`."""

    spellings: pa.Array
    starts: np.ndarray
    stops: np.ndarray
    offsets: np.ndarray


def split_words(code_points: np.ndarray, offsets: np.ndarray) -> Words:
    """Split texts on spaces, given their 32-bit `code_points` and start `offsets`."""
    in_word = code_points != ord(" ")
    continues_word = np.append(False, in_word) & np.append(in_word, False)
    continues_word[offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    stops = np.flatnonzero(in_word & ~continues_word[1:]) + 1
    byte_offsets = 4 * np.append(0, np.cumsum(stops - starts))
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(code_points[in_word])]
    spellings = pa.Array.from_buffers(pa.large_binary(), len(starts), buffers)
    return Words(spellings, starts, stops, np.searchsorted(starts, offsets))


def hash_qgrams(values: np.ndarray, q: int) -> np.ndarray:
    """Hash the q-gram at each position. Collisions can only produce extra candidates."""
    hashes = np.zeros(max(len(values) - q + 1, 0), np.uint32)
    for shift in range(q):
        hashes += values[shift : shift + len(hashes)]
        hashes *= _MULTIPLIER
    return hashes


class WordNGramIndex:
    """Index of each item's n-grams of `run_words` words. Shorter multi-word items are indexed whole.

    A word edit is allowed only if at least `min_chars` characters of the n-gram remain. `items` maps
    each n-gram to its item index.
    """

    def __init__(self, words: Words, run_words: int, min_chars: int):
        self._words, self._min_chars = words, min_chars
        self._vocabulary = pc.unique(words.spellings)
        self._ids = self._numbered(words)
        sizes = np.diff(words.offsets)
        counts = np.where(sizes > 1, np.maximum(sizes - run_words, 0) + 1, 0)
        self.items = lengths_to_row_indices(counts)
        self._firsts = ranges(words.offsets[:-1], counts)
        lengths = np.minimum(sizes, run_words)[self.items]
        self._halves = []
        for length in np.unique(lengths):
            ngrams = np.flatnonzero(lengths == length)
            hashes = hash_qgrams(self._ids, length // 2)
            for step, half_offset in ((1, 0), (-1, length - length // 2)):
                keys = hashes[self._firsts[ngrams] + half_offset]
                order = np.argsort(keys)
                prefix_filter = np.zeros(1 << _PREFIX_BITS, bool)
                prefix_filter[keys >> (32 - _PREFIX_BITS)] = True
                self._halves.append(
                    (length, step, prefix_filter, keys[order], ngrams[order])
                )

    def search(self, words: Words) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield all matches in `words` as batches of (rows, n-gram indices, edits, starts, stops)."""
        ids = self._numbered(words)
        for length, step, prefix_filter, keys, ngrams in self._halves:
            hashes = hash_qgrams(ids, length // 2)
            positions = np.flatnonzero(
                prefix_filter.take(hashes >> (32 - _PREFIX_BITS))
            )
            starts = np.searchsorted(keys, hashes[positions])
            sizes = np.searchsorted(keys, hashes[positions], "right") - starts
            anchors = positions + (step < 0) * (length // 2 - 1)
            for chunk in chunk_by_size(sizes, _RUNS_PER_BATCH):
                pairs = ngrams[ranges(starts[chunk], sizes[chunk])], np.repeat(
                    anchors[chunk], sizes[chunk]
                )
                yield self._compare(words, ids, *pairs, length, step)

    def _numbered(self, words: Words) -> np.ndarray:
        word_ids = pc.index_in(words.spellings, self._vocabulary).fill_null(
            len(self._vocabulary)
        )
        return word_ids.to_numpy().astype(np.uint32)

    def _compare(
        self,
        words: Words,
        ids: np.ndarray,
        ngrams: np.ndarray,
        anchors: np.ndarray,
        n: int,
        step: int,
    ) -> tuple[np.ndarray, ...]:
        """Verify candidate n-grams against the text, from word `anchors` in direction `step`."""
        rows = np.searchsorted(words.offsets, anchors, "right") - 1
        shifts = np.arange(n + 1)[:, None]
        positions = anchors + step * shifts
        ngram_anchors = self._firsts[ngrams] + (step < 0) * (n - 1)
        in_bounds = (positions >= words.offsets[rows]) & (
            positions < words.offsets[rows + 1]
        )
        actual = np.where(
            in_bounds, ids.take(positions, mode="clip"), len(self._vocabulary)
        )
        expected = self._ids[ngram_anchors + step * shifts[:n]]
        is_equal = expected == actual[:n]
        prefix_matches = np.logical_and.accumulate(is_equal)
        prefix_len = prefix_matches.sum(axis=0)
        is_exact = prefix_matches[-1]
        is_deletion = (prefix_matches[:-1] | (expected[1:] == actual[: n - 1])).all(
            axis=0
        )
        is_insertion = (prefix_matches | (expected == actual[1:])).all(axis=0)
        match_masks = np.stack(
            [is_exact, is_insertion, is_deletion, is_equal.sum(axis=0) == n - 1]
        )

        expected_len = _word_lengths(self._words, ngram_anchors + step * prefix_len)
        actual_len = _word_lengths(words, anchors + step * prefix_len)
        ngram_starts = self._firsts[ngrams]
        ngram_chars = (
            self._words.stops[ngram_starts + n - 1] - self._words.starts[ngram_starts]
        )
        match_masks[1] &= ngram_chars >= self._min_chars
        match_masks[2:] &= ngram_chars - expected_len >= self._min_chars
        edits = np.select(
            match_masks,
            [0, actual_len + 1, expected_len + 1, np.maximum(expected_len, actual_len)],
        )
        opposite_ends = anchors + step * np.select(
            match_masks, [n - 1, n, n - 2, n - 1]
        )
        is_match = match_masks.any(axis=0)
        first, last = np.sort([anchors[is_match], opposite_ends[is_match]], axis=0)
        return (
            rows[is_match],
            ngrams[is_match],
            edits[is_match],
            words.starts[first],
            words.stops[last],
        )


def _word_lengths(words: Words, positions: np.ndarray) -> np.ndarray:
    return words.stops.take(positions, mode="clip") - words.starts.take(
        positions, mode="clip"
    )
