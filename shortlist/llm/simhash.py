"""SimHash using only DataFrame operations, as a single aggregation over each text's words."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Vote counters for four hash bits are packed into one long, each `_COUNTER_BITS` wide.
_COUNTERS, _COUNTER_BITS = 4, 15
_MAX_VOTES = (1 << _COUNTER_BITS) - 1
_LOWEST_BITS = sum(1 << (_COUNTER_BITS * counter) for counter in range(_COUNTERS))
_MAX_WORD_WEIGHT = 12


@dataclass(frozen=True)
class SimHash:
    """A fingerprint of `blocks` * `block_bits` bits, with each distinct word weighted by length.

    Narrower or more blocks let less similar texts become candidate pairs. Unrelated texts start to
    collide at about 2**block_bits texts, which costs time but never produces a false match.
    """

    blocks: int = 6
    block_bits: int = 28

    def __post_init__(self):
        if self.blocks < 1 or self.block_bits not in range(_COUNTERS, 64, _COUNTERS):
            raise ValueError(
                "there must be a block, and its bits must be a multiple of 4 below 64"
            )

    def of_forms(self, df: DataFrame) -> DataFrame:
        """Replace the `form` column with its SimHash `blocks`.

        `form` holds words separated by single spaces. The other columns must uniquely identify each
        row. No shuffle occurs if `df` is already partitioned by a subset of those columns.
        """
        key_cols = df.drop("form").columns
        sums_per_block = self.block_bits // _COUNTERS
        n_sums = self.blocks * sums_per_block
        seeds = range(-(-n_sums // _COUNTER_BITS))
        word_hashes = (
            df.select(*key_cols, F.array_distinct(F.split("form", " ")).alias("words"))
            .select(*key_cols, F.size("words").alias("voters"), "words")
            .select(*key_cols, "voters", F.explode_outer("words").alias("word"))
            .select(
                *key_cols,
                _word_weight().alias("weight"),
                *(
                    F.xxhash64("word", F.lit(seed)).alias(f"hash_{seed}")
                    for seed in seeds
                ),
            )
        )
        half_weight = F.expr("sum(weight) div 2").alias("half")
        vote_sums = word_hashes.groupBy(*key_cols).agg(
            half_weight, *map(_sum_votes, range(n_sums))
        )
        blocks = [
            _pack_majority_bits(i, sums_per_block)
            for i in range(0, n_sums, sums_per_block)
        ]
        return vote_sums.select(*key_cols, F.array(*blocks).alias("blocks"))


def _word_weight() -> Column:
    """Return the weight of `word`, capped by the word count (`voters`) to avoid counter overflow.

    If even a weight of 1 per word would overflow, words are sampled by hash at a rate that fits,
    and each sampled word gets weight 1.
    """
    cap = F.expr(f"{_MAX_VOTES} div voters")
    weight = F.least(F.octet_length("word"), cap, F.lit(_MAX_WORD_WEIGHT))
    is_sampled = (F.hash("word") / 2**32 + 0.5) * F.col("voters") < _MAX_VOTES / 2
    return F.coalesce(
        F.when(cap > 0, weight).otherwise(is_sampled.cast("long")), F.lit(0)
    )


def _sum_votes(number: int) -> Column:
    seed, shift = divmod(number, _COUNTER_BITS)
    bits_expr = f"shiftright(hash_{seed}, {shift}) & {_LOWEST_BITS}"
    return F.expr(f"sum(({bits_expr}) * weight)").alias(f"votes_{number}")


def _pack_majority_bits(start: int, n_sums: int) -> Column:
    """Pack the given vote sums into one long, setting a bit for each counter above `half`."""
    # Adding this bias sets a counter's top bit if and only if it holds a majority.
    top_bit = _COUNTER_BITS - 1
    bias = f"({(1 << top_bit) - 1} - half) * {_LOWEST_BITS}"
    bit_exprs = (
        f"shiftright((votes_{start + i} + {bias}) & {_LOWEST_BITS << top_bit}, {i})"
        for i in range(n_sums)
    )
    return F.expr(" | ".join(bit_exprs))
