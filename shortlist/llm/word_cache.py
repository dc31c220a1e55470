"""A fixed-size cache that maps short words to their token ids, with vectorized lookups."""

from typing import NamedTuple

import numpy as np

MAX_WORD_BYTES = 24
# With these defaults the cache uses about 50 MB.
SLOT_BITS, MAX_IDS = 20, 1 << 22

# Row n is a bitmask that keeps the first n bytes of a key.
_MASKS = (np.tri(MAX_WORD_BYTES + 1, 32, -1, np.uint8) * 0xFF).view(np.int64)
_MULTIPLIERS = np.random.default_rng(0).integers(1 << 63, size=4) | 1


class CacheLookup(NamedTuple):
    """Batch lookup result. Word i maps to `ids[starts[i]:][:lengths[i]]` unless i is in `missing`."""

    keys: np.ndarray
    slots: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    missing: np.ndarray


class WordCache:
    """A direct-mapped cache: each word hashes to one slot and evicts any older entry there.

    A slot is four longs: three hold the word's bytes, and one packs its size with the length and
    start of its slice of `ids`. Full keys are compared, so hash collisions never cause false hits.
    """

    def __init__(self, slot_bits: int = SLOT_BITS, max_ids: int = MAX_IDS):
        self._slots = np.zeros((1 << slot_bits, 4), np.int64)
        self._slot_bits = slot_bits
        self.ids = np.empty(max_ids, np.int32)
        self._used = 0
        self._max_ids = max_ids

    def probe(self, data: np.ndarray, split_points: np.ndarray) -> CacheLookup:
        """Look up the words in `data` delimited by `split_points`. All words must be non-empty."""
        if self._used > self._max_ids:
            self._slots[:], self._used = 0, 0
        sizes = np.diff(split_points)
        padded = np.append(data, np.zeros(32, np.uint8))
        windows = np.ndarray(len(data), "V32", padded, strides=(1,))
        keys = windows[split_points[:-1]].view(np.int64).reshape(-1, 4)
        keys &= _MASKS.take(sizes, axis=0, mode="clip")
        hashes = keys @ _MULTIPLIERS
        hashes = ((hashes ^ (hashes >> 32)) * _MULTIPLIERS[3]).view(np.uint64)
        slots = (hashes >> (64 - self._slot_bits)).view(np.int64)
        entries = self._slots.take(slots, axis=0)
        metadata = entries[:, 3].copy()
        entries ^= keys
        mismatch = (
            entries[:, 0] | entries[:, 1] | entries[:, 2] | ((metadata & 0xFF) ^ sizes)
        )
        keys[:, 3] = sizes
        return CacheLookup(
            keys,
            slots,
            metadata >> 16,
            (metadata >> 8) & 0xFF,
            np.flatnonzero(mismatch != 0),
        )

    def complete(
        self,
        lookup: CacheLookup,
        ids: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
    ) -> None:
        """Fill the cache misses in `lookup` with the given slices of `ids`, and cache them."""
        base_offset, self._used = self._used, self._used + len(ids)
        if self._used > len(self.ids):
            self.ids = np.pad(self.ids, (0, self._used - len(self.ids)))
        self.ids[base_offset : self._used] = ids
        lookup.starts[lookup.missing], lookup.lengths[lookup.missing] = (
            base_offset + starts,
            lengths,
        )
        entries = lookup.keys[lookup.missing]
        is_cacheable = entries[:, 3] <= MAX_WORD_BYTES
        entries[:, 3] |= ((base_offset + starts) << 16) | (lengths << 8)
        slots, first_indices = np.unique(
            lookup.slots[lookup.missing][is_cacheable], return_index=True
        )
        self._slots[slots] = entries[is_cacheable][first_indices]
