"""Subword segmentation lattices and the forward-backward algorithm over them."""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from shortlist.llm.ragged import ranges, lengths_to_row_indices
from shortlist.llm.texts import to_utf8_buffers

# Longer words are split into chunks of this size so that probabilities don't underflow a double.
MAX_WORD_BYTES = 40
# Word-initial pieces are prefixed with a space.
WORD_START = b" "


class PieceTrie:
    """A trie of vocabulary pieces. Every single byte is a piece, so any word can be segmented."""

    def __init__(self, pieces: Iterable[bytes]):
        self.pieces = sorted({*pieces, *(bytes([byte]) for byte in range(256))})
        prefixes = sorted(
            {piece[:end] for piece in self.pieces for end in range(len(piece) + 1)}
        )
        nodes = {prefix: node for node, prefix in enumerate(prefixes)}
        # Node 0 is the root, and also the sentinel for a missing child.
        self.children = np.zeros((len(nodes), 256), np.min_scalar_type(len(nodes)))
        for prefix in prefixes[1:]:
            self.children[nodes[prefix[:-1]], prefix[-1]] = nodes[prefix]
        self.piece_at = np.full(len(nodes), -1, np.int32)
        self.piece_at[[nodes[piece] for piece in self.pieces]] = np.arange(
            len(self.pieces)
        )


class _Arcs(NamedTuple):
    """Lattice arcs for one span: bytes `start` to `stop` of `words[i]` match `pieces[i]`."""

    start: int
    stop: int
    words: np.ndarray
    pieces: np.ndarray


class Lattice:
    """A lattice of all piece occurrences in a batch of words. Words must be non-empty."""

    def __init__(self, trie: PieceTrie, words: pa.Array):
        data, offsets = to_utf8_buffers(words)
        num_chunks = -(-np.diff(offsets) // MAX_WORD_BYTES)
        word_ids = lengths_to_row_indices(num_chunks)
        starts = offsets[word_ids] + MAX_WORD_BYTES * ranges(
            np.zeros_like(num_chunks), num_chunks
        )
        lengths = np.minimum(offsets[word_ids + 1] - starts, MAX_WORD_BYTES) + len(
            WORD_START
        )
        # Sort by descending length so the words that reach any position form a prefix of the array.
        order = np.argsort(-lengths.astype(np.int8), kind="stable")
        self._owners, self._word_count, starts = (
            word_ids[order],
            len(words),
            starts[order],
        )
        self._reaching = np.cumsum(np.bincount(lengths, minlength=2)[::-1])[::-1]
        columns = [np.full(len(starts), WORD_START[0], np.uint8)]
        columns += [
            data[starts[:count] + pos] for pos, count in enumerate(self._reaching[2:])
        ]
        self._arcs = list(_find_arcs(trie, columns))

    def log_likelihoods(self, probabilities: np.ndarray) -> np.ndarray:
        """Return log P(word) over all segmentations, one row per column of `probabilities`."""
        log_probs = np.log(self._totals(self._forward(probabilities)))
        return np.stack(
            [np.bincount(self._owners, col, self._word_count) for col in log_probs.T]
        )

    def expected_counts(
        self, probabilities: np.ndarray, weights: np.ndarray
    ) -> np.ndarray:
        """Return the expected count of each piece, given the word frequencies in `weights`.

        Each term is rounded to an integer, so sums don't depend on how the words are partitioned.
        """
        forward = self._forward(probabilities)
        scale = weights[self._owners] / self._totals(forward)
        backward = [np.zeros(count) for count in self._reaching]
        for position, word_slice in self._endings():
            backward[position][word_slice] = scale[word_slice]
        counts = np.zeros(len(probabilities))
        for start, stop, words, pieces in reversed(self._arcs):
            suffix_scores = probabilities[pieces] * backward[stop][words]
            backward[start][words] += suffix_scores
            np.add.at(counts, pieces, np.rint(forward[start][words] * suffix_scores))
        return counts.astype(np.int64)

    def _forward(self, probabilities: np.ndarray) -> list[np.ndarray]:
        """Run the forward pass, summing probabilities over all segmentations of each prefix."""
        forward = [
            np.zeros((count, *probabilities.shape[1:])) for count in self._reaching
        ]
        forward[0][:] = 1
        for start, stop, words, pieces in self._arcs:
            path_probs = forward[start].take(words, axis=0) * probabilities.take(
                pieces, axis=0
            )
            forward[stop][words] = forward[stop].take(words, axis=0) + path_probs
        return forward

    def _totals(self, forward: list[np.ndarray]) -> np.ndarray:
        totals = np.empty_like(forward[0])
        for position, word_slice in self._endings():
            totals[word_slice] = forward[position][word_slice]
        return totals

    def _endings(self) -> Iterator[tuple[int, slice]]:
        """Pair each position with the slice of words that end there."""
        return enumerate(map(slice, [*self._reaching[1:], 0], self._reaching))


def _find_arcs(trie: PieceTrie, columns: list[np.ndarray]) -> Iterator[_Arcs]:
    """Yield arcs by traversing the trie from each start position, vectorized across words."""
    for start in range(len(columns)):
        words = np.arange(len(columns[start]))
        nodes = np.zeros(len(words), np.intp)
        for stop, column in enumerate(columns[start:], start + 1):
            words = words[: np.searchsorted(words, len(column))]
            nodes = trie.children.take(
                (nodes[: len(words)] << 8) + column[words]
            ).astype(np.intp)
            active = np.flatnonzero(nodes > 0)
            if not len(active):
                break
            words, nodes = words[active], nodes[active]
            pieces = trie.piece_at[nodes]
            matched = np.flatnonzero(pieces >= 0)
            yield _Arcs(start, stop, words[matched], pieces[matched])
