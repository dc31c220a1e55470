"""Per-source token targets for a data mix, and the assignment of blocks to shard slots."""

from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction

import numpy as np

from shortlist.llm.ragged import ranges, lengths_to_row_indices

_FEISTEL_ROUNDS = 4


def compute_capped_targets(
    sizes: Sequence[int], weights: Sequence[float], total: int, max_epochs: int
) -> list[Fraction]:
    """Allocate `total` by weight, capping each source at `max_epochs` times its size.

    Any excess is redistributed by weight among the other sources until none exceeds its cap. If
    every source is capped, the targets sum to less than `total`.
    """
    targets = [Fraction(0)] * len(sizes)
    remaining = Fraction(total)
    active_weights = {
        source: Fraction(weight) for source, weight in enumerate(weights) if weight
    }
    weight_sum = sum(active_weights.values())
    for source in sorted(
        active_weights, key=lambda source: sizes[source] / active_weights[source]
    ):
        fair_share = remaining * active_weights[source] / weight_sum
        targets[source] = min(fair_share, Fraction(max_epochs * sizes[source]))
        remaining = remaining - targets[source]
        weight_sum = weight_sum - active_weights[source]
    return targets


def permute(indices: np.ndarray, sizes: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Map each index through a keyed pseudorandom permutation of `range(size)`.

    Uses a Feistel network over the next power of four, cycle walking until the result is in range.
    The permutation is never materialized, and any task can look up any index.
    """
    values = indices.astype(np.uint64)
    sizes = sizes.astype(np.uint64)
    half_bits = ((np.frexp(sizes)[1] + 1) // 2).astype(np.uint64)
    pending = np.arange(len(values))
    while len(pending):
        bits = half_bits[pending]
        mask = (np.uint64(1) << bits) - 1
        left = values[pending] >> bits
        right = values[pending] & mask
        for i in range(_FEISTEL_ROUNDS):
            left, right = right, left ^ (
                _splitmix64(_splitmix64(keys[pending] + i) ^ right) & mask
            )
        values[pending] = (left << bits) | right
        pending = pending[values[pending] >= sizes[pending]]
    return values.astype(np.int64)


@dataclass(frozen=True)
class Schedule:
    """A schedule that samples `quotas[i]` tokens, including repeats, from a source of `sizes[i]`.

    Blocks are sampled without replacement within an epoch and reshuffled between epochs. A source's
    partial block comes last in each epoch, and its final draw is truncated to meet the quota.
    """

    sizes: np.ndarray
    quotas: np.ndarray
    block_tokens: int
    shard_blocks: int
    seed: int

    @property
    def draws(self) -> np.ndarray:
        """The number of slots allocated to each source."""
        epochs, remainder = np.divmod(self.quotas, np.maximum(self.sizes, 1))
        return epochs * self._blocks_for(self.sizes) + self._blocks_for(remainder)

    @property
    def shards(self) -> int:
        """The number of shards. Only the last may have fewer than `shard_blocks` slots."""
        return -(-int(self.draws.sum()) // self.shard_blocks)

    def slots(self, shard: int) -> dict[str, np.ndarray]:
        """Return the source, epoch, block and token count for each slot in a shard."""
        prior_counts, counts = self.source_counts(shard)
        sources = lengths_to_row_indices(counts)
        draws = ranges(prior_counts, counts)
        sizes = self.sizes[sources]
        epochs, steps = np.divmod(draws, self._blocks_for(sizes))
        keys = _splitmix64(_splitmix64((sources << 32) + epochs) + np.uint64(self.seed))
        full_blocks = sizes // self.block_tokens
        blocks = steps.copy()
        is_full = steps < full_blocks
        blocks[is_full] = permute(steps[is_full], full_blocks[is_full], keys[is_full])
        remaining = (
            np.minimum(sizes, self.quotas[sources] - epochs * sizes)
            - steps * self.block_tokens
        )
        return {
            "shard": np.full(len(sources), shard),
            "slot": np.random.default_rng([self.seed, shard]).permutation(len(sources)),
            "source_no": sources,
            "epoch": epochs,
            "block": blocks,
            "length": np.minimum(remaining, self.block_tokens),
        }

    def source_counts(self, shard: int) -> tuple[np.ndarray, np.ndarray]:
        """Return per-source slot counts for all preceding shards and for this shard.

        Bisects the shard range, splitting the slots at each step with a multinomial draw seeded by
        the range bounds. Every task therefore computes the same counts independently, and they sum
        to exactly `draws` across shards.
        """
        counts, low, high = self.draws, 0, self.shards
        prior_counts = np.zeros_like(counts)
        while high - low > 1:
            middle = (low + high) // 2
            rng = np.random.default_rng([self.seed, low, high])
            low_counts = _sample_capped_multinomial(
                rng, (middle - low) * self.shard_blocks, counts
            )
            if shard < middle:
                counts, high = low_counts, middle
            else:
                prior_counts = prior_counts + low_counts
                counts = counts - low_counts
                low = middle
        return prior_counts, counts

    def _blocks_for(self, token_counts: np.ndarray) -> np.ndarray:
        return -(-token_counts // self.block_tokens)


def _sample_capped_multinomial(
    rng: np.random.Generator, total: int, caps: np.ndarray
) -> np.ndarray:
    """Sample multinomial counts in proportion to `caps`, resampling any excess over a cap."""
    counts = np.zeros_like(caps)
    while remaining := total - counts.sum():
        capacity = caps - counts
        counts += np.minimum(
            rng.multinomial(remaining, capacity / capacity.sum()), capacity
        )
    return counts


def _splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 output function, using its published constants."""
    values = values.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)
