"""An adaptive context-mixing range coder for one block of token ids.

The block is split into equal-length lanes that are coded in lockstep, so each step is a few
vectorized operations. Each lane has its own coder state, and all lanes update one shared model,
which is reset for each block. Integer-only arithmetic makes the output portable across machines.
"""

import math

import numpy as np

from shortlist.llm.ragged import lengths_to_offsets

MAX_LANE_IDS = 1_024
# Order-0 frequencies sum to at most 2**20, and the mixing weights to 2**10.
FREQUENCY_BITS, WEIGHT_BITS = 20, 10
MAX_VOCABULARY = 1 << (FREQUENCY_BITS - 1)

_TOTAL_BITS = FREQUENCY_BITS + WEIGHT_BITS
_WORD_BITS = 32
_WORD = 1 << _WORD_BITS
_FULL_RANGE = (1 << 64) - 1
_PAIR_CELLS = 1 << 18
_PAIR_MULTIPLIER = 162_007

# Each context cell stores its predicted id in the high bits and a confidence in the low three bits.
_CONFIDENCE_BITS = 3
_MAX_CONFIDENCE = (1 << _CONFIDENCE_BITS) - 1
_CONFIDENCE_PER_HIT = 3
# A mixer context selects the weights, based on both confidences and whether the predictions agree.
_NUM_MIXER_CONTEXTS = 2 << (2 * _CONFIDENCE_BITS)


def encode(ids: np.ndarray, vocabulary_size: int) -> bytes:
    """Encode `ids` as each lane's count of 32-bit words, followed by the words of all lanes."""
    if (
        vocabulary_size > MAX_VOCABULARY
        or not 0 <= ids.min() <= ids.max() < vocabulary_size
    ):
        raise ValueError(f"ids must lie in a vocabulary of at most {MAX_VOCABULARY}")
    lanes, steps = _compute_lane_shape(len(ids))
    lane_ids = np.pad(ids, (0, lanes * steps - len(ids))).reshape(lanes, steps)
    model = _ContextMixer(vocabulary_size, lanes)
    encoder = _RangeEncoder(lanes, steps)
    for step_ids in np.ascontiguousarray(lane_ids.T, np.int32):
        model.predict()
        encoder.narrow(*model.observe(step_ids))
    return encoder.finish()


def decode(
    payload: bytes | memoryview, id_count: int, vocabulary_size: int
) -> np.ndarray:
    """Decode the token ids from a payload produced by `encode`."""
    lanes, steps = _compute_lane_shape(id_count)
    model = _ContextMixer(vocabulary_size, lanes)
    decoder = _RangeDecoder(payload, lanes)
    decoded = np.empty((steps, lanes), np.int32)
    for step_ids in decoded:
        model.predict()
        step_ids[:] = model.id_at(decoder.point())
        decoder.narrow(*model.observe(step_ids))
    return decoded.T.ravel()[:id_count]


def _compute_lane_shape(id_count: int) -> tuple[int, int]:
    """Return the lane count and lane length. An odd length keeps transposing cache-friendly."""
    steps = min(math.isqrt(id_count), MAX_LANE_IDS - 1) | 1
    return -(-id_count // steps), steps


class _ContextMixer:
    """P(id) = w0 * frequency(id) + w1 * [order 1 predicts id] + w2 * [order 2 predicts id].

    The order-1 and order-2 contexts each predict one id and are updated at every step. The weights
    are the observed hit rates of those predictions. Weights and frequencies are recomputed each
    time the step count doubles.
    """

    def __init__(self, vocabulary_size: int, lanes: int):
        self._counts = np.zeros(vocabulary_size, np.int64)
        self._cells = np.zeros(_PAIR_CELLS + vocabulary_size, np.int32)
        # Hit counts per mixer context: neither order, only order 1, only order 2, and both.
        self._outcomes = np.tile([14, 1, 1, 0], _NUM_MIXER_CONTEXTS)
        self._last = self._before_last = np.zeros(lanes, np.intp)
        self._contexts = np.empty((2, lanes), np.intp)
        self._steps = 0
        self._rescale()

    def predict(self) -> None:
        """Compute the distribution of each lane's next id."""
        np.add(self._last, _PAIR_CELLS, out=self._contexts[0])
        pair_hashes = self._before_last * _PAIR_MULTIPLIER + self._last
        np.bitwise_and(pair_hashes, _PAIR_CELLS - 1, out=self._contexts[1])
        cells = self._cells.take(self._contexts)
        self._guesses, self._trust = cells >> _CONFIDENCE_BITS, cells & _MAX_CONFIDENCE
        agree = self._guesses[0] == self._guesses[1]
        mixer_contexts = (
            (self._trust[0] << (_CONFIDENCE_BITS + 1)) + (self._trust[1] << 1) + agree
        )
        self._situations = mixer_contexts.astype(np.intp)
        weights = self._weights.take(self._situations, axis=1)
        self._scale = (1 << WEIGHT_BITS) - weights[0] - weights[1]
        self._bonuses = weights << FREQUENCY_BITS

    def id_at(self, cum_freqs: np.ndarray) -> np.ndarray:
        """Return the id whose interval contains each lane's cumulative frequency."""
        if self._owners is None:
            self._owners = np.repeat(
                np.arange(len(self._counts), dtype=np.int32), self._widths
            )
        # A predicted id's extra probability mass is at the low end of its interval. Subtracting it
        # for both predictions leaves only the order-0 distribution.
        first_is_lower = self._guesses[0] <= self._guesses[1]
        extra_mass = cum_freqs - self._starts.take(self._guesses) * self._scale
        extra_mass[0] -= self._bonuses[1] * ~first_is_lower
        extra_mass[1] -= self._bonuses[0] * first_is_lower
        extra_mass = np.minimum(extra_mass * (extra_mass > 0), self._bonuses)
        return self._owners.take(
            (cum_freqs - extra_mass[0] - extra_mass[1]) // self._scale
        )

    def observe(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the interval start and width for each lane's id, and update the model."""
        self._before_last, self._last = self._last, ids.astype(np.intp)
        hits = self._guesses == ids
        mass_below = self._bonuses * (self._guesses < ids)
        hit_mass = self._bonuses * hits
        starts = (
            self._starts.take(self._last) * self._scale + mass_below[0] + mass_below[1]
        )
        widths = self._widths.take(self._last) * self._scale + hit_mass[0] + hit_mass[1]
        self._learn(ids, hits)
        return starts.astype(np.uint64), widths.astype(np.uint64)

    def _learn(self, ids: np.ndarray, hits: np.ndarray) -> None:
        confidence = self._trust + hits * np.int32(_CONFIDENCE_PER_HIT + 1) - 1
        evict = confidence < 0
        predictions = self._guesses + (ids - self._guesses) * evict
        cells = (predictions << _CONFIDENCE_BITS) + np.minimum(
            confidence + evict, _MAX_CONFIDENCE
        )
        # `put` writes in order, so the last write wins when lanes share a context.
        self._cells.put(self._contexts, cells)
        hit_flags = hits.view(np.uint8)
        np.add.at(
            self._outcomes,
            (self._situations << 2) + (hit_flags[0] + 2 * hit_flags[1]),
            1,
        )
        np.add.at(self._counts, self._last, 1)
        self._steps += 1
        if self._steps.bit_count() == 1:
            self._rescale()

    def _rescale(self) -> None:
        budget = (1 << FREQUENCY_BITS) - len(self._counts)
        self._widths = (1 + self._counts * budget // max(self._counts.sum(), 1)).astype(
            np.int32
        )
        self._starts = lengths_to_offsets(self._widths).astype(np.int32)
        self._owners = None
        neither, order1, order2, both = self._outcomes.reshape(-1, 4).T
        scaled_hits = np.stack([order1, order2 + both]) * ((1 << WEIGHT_BITS) - 1)
        self._weights = (scaled_hits // (neither + order1 + order2 + both)).astype(
            np.int32
        )


class _RangeEncoder:
    """Tracks a 64-bit interval per lane and emits the top word when the range drops below 2**32."""

    def __init__(self, lanes: int, steps: int):
        self._low = np.zeros(lanes, np.uint64)
        self._range = np.full(lanes, _FULL_RANGE, np.uint64)
        # Row i holds word i of every lane. The upper 32 bits of each entry accumulate carries.
        self._words = np.zeros((steps + 1) * lanes, np.uint64)
        self._next = np.arange(lanes)
        self._lanes = lanes

    def narrow(self, starts: np.ndarray, widths: np.ndarray) -> None:
        """Narrow each lane's interval to the given subrange and renormalize."""
        unit = self._range >> _TOTAL_BITS
        self._advance(unit * starts)
        self._range = unit * widths
        # Lanes that don't emit at this step overwrite this word later.
        self._words[self._next] = self._low >> _WORD_BITS
        should_emit = self._range < _WORD
        self._next += should_emit * self._lanes
        shift = should_emit * np.uint64(_WORD_BITS)
        self._low <<= shift
        self._range <<= shift

    def finish(self) -> bytes:
        """Flush all lanes and return the payload.

        Each lane ends with a single word that, padded with zeros, falls inside its interval.
        """
        self._advance(np.uint64(_WORD - 1))
        self._words[self._next] = self._low >> _WORD_BITS
        lengths = self._next // self._lanes + 1
        words = self._words.reshape(-1, self._lanes)[: lengths.max()]
        for row in range(len(words) - 1, 0, -1):
            words[row - 1] += words[row] >> _WORD_BITS
        in_use = np.arange(len(words)) < lengths[:, None]
        return lengths.astype("<u2").tobytes() + words.astype("<u4").T[in_use].tobytes()

    def _advance(self, delta: np.ndarray) -> None:
        self._low += delta
        carry_lanes = np.flatnonzero(self._low < delta)
        self._words[self._next[carry_lanes] - self._lanes] += 1


class _RangeDecoder:
    """Mirrors the encoder's intervals and tracks the code value's offset within each."""

    def __init__(self, payload: bytes | memoryview, lanes: int):
        offsets = lengths_to_offsets(np.frombuffer(payload, "<u2", lanes))
        words = np.frombuffer(payload, "<u4", offset=2 * lanes)
        self._words = np.append(np.insert(words, offsets[1:], 0), 0).astype(np.uint64)
        lane_starts = offsets[:-1] + np.arange(lanes)
        self._depth = (self._words[lane_starts] << _WORD_BITS) | self._words[
            lane_starts + 1
        ]
        self._range = np.full(lanes, _FULL_RANGE, np.uint64)
        self._next = lane_starts + 2

    def point(self) -> np.ndarray:
        """Return each lane's code value scaled to a cumulative frequency."""
        self._unit = self._range >> _TOTAL_BITS
        return (self._depth // self._unit).astype(np.int32)

    def narrow(self, starts: np.ndarray, widths: np.ndarray) -> None:
        """Narrow each lane's interval to the given subrange and renormalize."""
        self._depth -= self._unit * starts
        self._range = self._unit * widths
        refill_lanes = np.flatnonzero(self._range < _WORD)
        offsets = self._next[refill_lanes]
        self._depth[refill_lanes] = (
            self._depth[refill_lanes] << _WORD_BITS
        ) | self._words[offsets]
        self._range[refill_lanes] <<= _WORD_BITS
        self._next[refill_lanes] = offsets + 1
