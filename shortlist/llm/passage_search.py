"""Approximate passage matching using a q-gram filter followed by banded alignment.

By the q-gram lemma, a passage of n characters that matches with at most k edits shares at least
n + 1 - (k + 1) q of its q-grams with the matched text, and they lie on k + 1 adjacent diagonals.
Bands of 2 (k + 1) diagonals that overlap by half therefore fully contain every match, and a band
with fewer shared q-grams contains none. The filter has no false negatives, and the alignment
removes false positives.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shortlist.llm.ragged import (
    lengths_to_offsets,
    chunk_by_size,
    ranges,
    lengths_to_row_indices,
)
from shortlist.llm.texts import (
    DIGIT,
    decode_code_points,
    classify_char,
    to_utf8_buffers,
)
from shortlist.llm.word_runs import WordNGramIndex, hash_qgrams, split_words

_SPACE = ord(" ")
_HITS_AT_ONCE = 1 << 20
_BANDS_AT_ONCE = 1 << 13


@dataclass(frozen=True)
class MatchRule:
    """Contamination criteria: a passage of an item must match with at most `max_edits` edits.

    Texts are lowercased, and each run of non-alphanumeric characters is collapsed to one space.
    Passages are sliding windows of `passage_chars` characters, taken every `stride` characters,
    with the last aligned to the end of the item. A shorter item is a single passage with a
    proportional edit budget, unless it is under `min_chars` characters and could match by chance.

    Each n-gram of `run_words` words is also a passage, as is a shorter item of at least two words.
    These match exactly at any length, or with one word of any length substituted, inserted or
    deleted if `min_chars` characters remain. Every character of that word counts as an edit.
    """

    passage_chars: int = 80
    max_edits: int = 6
    stride: int = 10
    min_chars: int = 30
    q: int = 9
    run_words: int = 13

    def __post_init__(self):
        lengths = np.arange(self.min_chars, self.passage_chars + 1)
        if min(self.stride, self.q, self.max_edits + 1, len(lengths)) < 1:
            raise ValueError(
                "sizes must be positive, and min_chars at most passage_chars"
            )
        if self.run_words < 2:
            raise ValueError("a run must have at least two words")
        if self.shared_grams(lengths).min() < 1:
            raise ValueError(
                "so many edits could destroy every q-gram; lower q or max_edits"
            )

    def budget(self, lengths: np.ndarray) -> np.ndarray:
        """Return the maximum edit distance allowed for each passage length."""
        return lengths * self.max_edits // self.passage_chars

    def shared_grams(self, lengths: np.ndarray) -> np.ndarray:
        """Return the minimum number of q-grams a match must share, for each passage length."""
        return lengths + 1 - (self.budget(lengths) + 1) * self.q


class NormalisedTexts(NamedTuple):
    """Concatenated normalised texts, with each character's position in the original texts."""

    points: np.ndarray
    offsets: np.ndarray
    origins: np.ndarray
    original_offsets: np.ndarray

    def original_spans(
        self, rows: np.ndarray, starts: np.ndarray, stops: np.ndarray
    ) -> np.ndarray:
        """Map spans of `points` to start and stop positions in the original texts of `rows`."""
        spans = np.stack([self.origins[starts], self.origins[stops - 1] + 1])
        return spans - self.original_offsets[rows]


class Normaliser:
    """Normalises texts using a lazily populated code point lookup table."""

    def __init__(self):
        self._forms = np.zeros(0x110000, np.uint32)

    def __call__(self, texts: pa.Array) -> NormalisedTexts:
        original = decode_code_points(to_utf8_buffers(texts)[0])
        offsets = lengths_to_offsets(pc.utf8_length(texts).to_numpy())
        points = self._forms.take(original)
        if not points.all():
            for code_point in np.unique(original[points == 0]):
                in_word = classify_char(chr(code_point)) >= DIGIT
                self._forms[code_point] = (
                    ord(chr(code_point).lower()[0]) if in_word else _SPACE
                )
            points = self._forms.take(original)
        in_word = points != _SPACE
        follows_word = np.concatenate([[False], in_word])
        follows_word[offsets] = False
        origins = np.flatnonzero(in_word | follows_word[:-1])
        return NormalisedTexts(
            points.take(origins), np.searchsorted(origins, offsets), origins, offsets
        )


class Matches(NamedTuple):
    """Passage `passages[i]` of item `items[i]` matches text `rows[i]`. Spans are approximate."""

    rows: np.ndarray
    items: np.ndarray
    passages: np.ndarray
    edits: np.ndarray
    starts: np.ndarray
    stops: np.ndarray


class PassageIndex:
    """An inverted index from q-grams to their positions in the items' passages."""

    def __init__(self, items: pa.Array, rule: MatchRule):
        self._rule, self._normalise = rule, Normaliser()
        self._points, offsets, _, _ = self._normalise(items)
        ends_in_space = np.concatenate([[False], self._points == _SPACE])[offsets[1:]]
        sizes = np.diff(offsets) - ends_in_space
        max_starts = np.maximum(sizes - rule.passage_chars, 0)
        counts = np.where(sizes >= rule.min_chars, -(-max_starts // rule.stride) + 1, 0)
        self._items = lengths_to_row_indices(counts)
        starts = np.minimum(
            rule.stride * ranges(np.zeros_like(counts), counts), max_starts[self._items]
        )
        self._starts = offsets[self._items] + starts
        self._lengths = np.minimum(sizes, rule.passage_chars)[self._items]
        self._needed = rule.shared_grams(self._lengths)

        num_grams = self._lengths - rule.q + 1
        hashes = hash_qgrams(self._points, rule.q)[ranges(self._starts, num_grams)]
        order = np.argsort(hashes, kind="stable")
        self._grams, posting_counts = np.unique(hashes, return_counts=True)
        self._posting_offsets = lengths_to_offsets(posting_counts)
        self._posted_passages = lengths_to_row_indices(num_grams)[order].astype(
            np.int32
        )
        self._posted_places = ranges(np.zeros_like(num_grams), num_grams)[order].astype(
            np.int32
        )
        # A sparse table of hash prefixes rejects most of a text's q-grams in a single lookup.
        self._shift = 32 - min(len(self._grams).bit_length() + 5, 26)
        self._is_known = np.zeros(1 << (32 - self._shift), bool)
        self._is_known[self._grams >> self._shift] = True
        words = split_words(self._points, offsets)
        self._runs = WordNGramIndex(words, rule.run_words, rule.min_chars)

    def search(self, texts: pa.Array) -> Matches:
        """Find all passages that match `texts` within their edit budget. May return duplicates."""
        text = self._normalise(texts)
        matches = [Matches(*np.zeros((len(Matches._fields), 0), np.int64))]
        for bands in self._promising_bands(text) if len(self._grams) else ():
            for start in range(0, bands.shape[1], _BANDS_AT_ONCE):
                matches.append(
                    self._align(text, *bands[:, start : start + _BANDS_AT_ONCE])
                )
        for rows, ngrams, edits, *span in self._runs.search(
            split_words(text.points, text.offsets)
        ):
            items = self._runs.items[ngrams]
            passages = len(self._items) + ngrams
            matches.append(
                Matches(rows, items, passages, edits, *text.original_spans(rows, *span))
            )
        return Matches(*map(np.concatenate, zip(*matches)))

    def _promising_bands(self, text: NormalisedTexts) -> Iterator[np.ndarray]:
        """Yield the rows, passages and lowest diagonals of bands that pass the q-gram filter."""
        rule, (positions, gram_ids) = self._rule, self._shared_grams(text.points)
        max_span = rule.passage_chars + rule.max_edits
        half_width = rule.max_edits + 1
        # Pad the positions before each text so that diagonals of different texts never overlap.
        padding = max_span + 2 * half_width
        padded_offsets = text.offsets + padding * np.arange(len(text.offsets))
        padded = positions + padding * np.searchsorted(text.offsets, positions, "right")
        posting_starts = self._posting_offsets[gram_ids]
        sizes = self._posting_offsets[gram_ids + 1] - posting_starts
        for chunk in chunk_by_size(sizes, _HITS_AT_ONCE):
            window = slice(
                chunk.start,
                np.searchsorted(positions, positions[chunk.stop - 1] + max_span),
            )
            postings = ranges(posting_starts[window], sizes[window])
            diagonals = (
                np.repeat(padded[window], sizes[window]) - self._posted_places[postings]
            )
            passages = self._posted_passages[postings].astype(np.int64)
            bins, hits = np.unique(
                (passages << 32) + diagonals // half_width, return_counts=True
            )
            # Each bin is half a band. Sum its hits with the next bin's and with the previous bin's.
            is_adjacent = np.diff(bins) == 1
            upper_hits = hits + np.append(hits[1:] * is_adjacent, 0)
            lower_hits = hits + np.append(0, hits[:-1] * is_adjacent)
            min_hits = self._needed[bins >> 32]
            bands = np.union1d(
                bins[upper_hits >= min_hits], bins[lower_hits >= min_hits] - 1
            )
            band_starts = (bands & 0xFFFFFFFF) * half_width
            rows = np.searchsorted(padded_offsets, band_starts, "right") - 1
            yield np.stack([rows, bands >> 32, band_starts - padding * (rows + 1)])

    def _shared_grams(self, code_points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions and ids of indexed q-grams that could contribute to a match."""
        hashes = hash_qgrams(code_points, self._rule.q)
        positions = self._crowded(
            np.flatnonzero(self._is_known.take(hashes >> self._shift))
        )
        gram_ids = np.minimum(
            np.searchsorted(self._grams, hashes[positions]), len(self._grams) - 1
        )
        is_hit = self._grams[gram_ids] == hashes[positions]
        hits = positions[is_hit]
        gram_ids = gram_ids[is_hit]
        positions = self._crowded(hits)
        return positions, gram_ids[np.searchsorted(hits, positions)]

    def _crowded(self, positions: np.ndarray) -> np.ndarray:
        """Filter sorted `positions` to clusters dense enough to meet the lowest hit threshold."""
        rule = self._rule
        min_hits = int(self._needed.min())
        if len(positions) < min_hits:
            return positions[:0]
        spans = positions[min_hits - 1 :] - positions[: len(positions) - min_hits + 1]
        starts = np.flatnonzero(spans <= rule.passage_chars + rule.max_edits - rule.q)
        return positions[
            ranges(starts, np.minimum(np.diff(starts, append=len(positions)), min_hits))
        ]

    def _align(
        self,
        text: NormalisedTexts,
        rows: np.ndarray,
        passages: np.ndarray,
        band_starts: np.ndarray,
    ) -> Matches:
        """Run banded semi-global alignment: a passage may start and end anywhere in its text."""
        lengths = self._lengths[passages]
        cutoff = self._rule.max_edits + 1
        band_offsets = np.arange(2 * cutoff, dtype=np.int32)[:, None]
        edits = np.full(len(rows), cutoff)
        stops = np.zeros(len(rows), np.int64)
        active = np.arange(len(rows))
        # `cost[d, i]` is the edit distance of the current passage prefix ending before `ends[d, i]`.
        ends = band_starts + band_offsets
        cost = np.where(ends < text.offsets[rows], cutoff, 0).astype(np.int32)
        for position in range(lengths.max()):
            expected = self._points[self._starts[passages[active]] + position]
            next_cost = cost + (text.points.take(ends, mode="clip") != expected)
            np.minimum(next_cost[:-1], cost[1:] + 1, out=next_cost[:-1])
            ends += 1
            cost = (
                np.minimum.accumulate(next_cost - band_offsets, axis=0) + band_offsets
            )
            row_ids = rows[active]
            cost[
                (ends < text.offsets[row_ids]) | (ends > text.offsets[row_ids + 1])
            ] = cutoff
            min_cost = cost.min(axis=0)
            is_last = lengths[active] == position + 1
            edits[active[is_last]] = min_cost[is_last]
            stops[active[is_last]] = ends[0, is_last] + cost[:, is_last].argmin(axis=0)
            if not (is_active := (min_cost < cutoff) & ~is_last).all():
                active = active[is_active]
                cost = cost[:, is_active]
                ends = ends[:, is_active]

        is_match = edits <= self._rule.budget(lengths)
        rows = rows[is_match]
        passages = passages[is_match]
        stops = stops[is_match]
        starts = np.maximum(stops - lengths[is_match], text.offsets[rows])
        spans = text.original_spans(rows, starts, stops)
        return Matches(rows, self._items[passages], passages, edits[is_match], *spans)
