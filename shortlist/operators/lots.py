"""Deterministic random sampling with an exact sample size.

A row's sampling hash (`lot`) is the MD5 digest of a seed and its unique key, so a sample is
independent of row order and partitioning. The rows with the lowest hashes are selected. Hashes are
uniform, so the cutoff can be found by interpolation: two counting passes over the key column are
enough for a trillion rows, with no sort. The sample is then applied as a filter.
"""

import math
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Individual hashes are collected only once about this many candidates remain across all strata.
MAX_COLLECTED = 20_000
# Each pass reduces the candidate count to about its square root, unless there are duplicate keys.
MAX_PASSES = 12

# A stratum's hashes are counted in three zones: below, inside and above the confidence interval.
_BELOW, _INSIDE, _ABOVE = 1, 2, 3
_Cutoff = tuple[str, int]


def lot(key: str, seed: int) -> Column:
    """Return the seeded hash that defines a deterministic random row order, as a hex string."""
    return F.md5(F.concat(F.lit(f"{seed}:"), F.col(key).cast("string")))


def exact_sample_condition(
    rows: DataFrame, key: str, fraction: float, seed: int, strata: str | None = None
) -> Column:
    """Return a filter condition that selects exactly `fraction` of `rows`, rounded up.

    `key` must be a unique integer column. If `strata` names a low-cardinality integer column, such
    as a class label, the sample is stratified proportionally by its values.
    """
    stratum_col = F.col(strata) if strata else F.lit(0)
    sort_cols = [lot(key, seed).alias("lot"), F.col(key).cast("long").alias("key")]
    cutoffs = _find_cutoffs(
        rows.select(stratum_col.alias("stratum"), *sort_cols), fraction
    )
    if not cutoffs:
        return F.lit(False)
    cutoff_literals = {
        stratum: f"named_struct('lot', '{cutoff_hash}', 'key', {cutoff_key}L)"
        for stratum, (cutoff_hash, cutoff_key) in cutoffs.items()
    }
    return F.coalesce(
        F.struct(*sort_cols) <= _lookup_by_stratum(cutoff_literals, stratum_col),
        F.lit(False),
    )


def allocate_proportional_quotas(
    sizes: Mapping[int, int], fraction: float
) -> dict[int, int]:
    """Allocate `fraction` of all rows, rounded up, to strata by the largest remainder method."""
    if not 0 <= fraction <= 1:
        raise ValueError(f"fraction must lie between 0 and 1, not {fraction}")
    total = sum(sizes.values())
    sample_size = math.ceil(Fraction(str(fraction)) * total)
    quotas = {stratum: size * sample_size // total for stratum, size in sizes.items()}
    by_remainder = sorted(
        sizes, key=lambda stratum: (-(sizes[stratum] * sample_size % total), stratum)
    )
    for stratum in by_remainder[: sample_size - sum(quotas.values())]:
        quotas[stratum] += 1
    return quotas


@dataclass(frozen=True)
class _Search:
    """Search state: the cutoff is the `rank`-th lowest of the `size` hashes in (`low`, `high`]."""

    rank: int
    size: int
    low: int = -1
    high: int = 2**128 - 1

    @property
    def slack(self) -> int:
        """Four standard deviations of the number of hashes below the cutoff's expected value."""
        return 4 * math.isqrt(self.rank * (self.size - self.rank) // self.size) + 4

    def zone_edges(self) -> list[int]:
        """Return `low`, the bounds of the cutoff's confidence interval, and `high`."""
        rank_bounds = max(self.rank - self.slack, 0), min(
            self.rank + self.slack, self.size
        )
        ranks = (0, *rank_bounds, self.size)
        return [self.low + (self.high - self.low) * rank // self.size for rank in ranks]

    def narrowed(self, zone_counts: Sequence[tuple]) -> "_Search | _Cutoff":
        """Return the cutoff if its hash was collected, otherwise a search narrowed to its zone."""
        rank = self.rank
        for zone, digest, key, count in sorted(zone_counts):
            if rank <= count:
                low, high = self.zone_edges()[zone - 1 : zone + 1]
                return (digest, key) if digest else _Search(rank, count, low, high)
            rank -= count
        raise RuntimeError("the rows changed while they were being drawn")


def _find_cutoffs(hashed_df: DataFrame, fraction: float) -> dict[int, _Cutoff]:
    """Find the hash and key of the last sampled row in each stratum with a nonzero quota."""
    sizes = {}
    for stratum, size, key_count in (
        hashed_df.groupBy("stratum").agg(F.count("*"), F.count("key")).collect()
    ):
        if stratum is None or key_count < size:
            raise ValueError("a draw needs a key and a stratum that are never null")
        sizes[stratum] = size
    quotas = allocate_proportional_quotas(sizes, fraction)
    states = {
        stratum: _Search(quota, sizes[stratum])
        for stratum, quota in quotas.items()
        if quota
    }
    for _ in range(MAX_PASSES):
        searches = {
            stratum: state
            for stratum, state in states.items()
            if isinstance(state, _Search)
        }
        if not searches:
            return states
        zone_counts = _count_zones(hashed_df, searches)
        states |= {
            stratum: search.narrowed(zone_counts[stratum])
            for stratum, search in searches.items()
        }
    raise ValueError("a draw needs a key that is unique")


def _count_zones(
    hashed_df: DataFrame, searches: Mapping[int, _Search]
) -> dict[int, list[tuple]]:
    """Return (zone, hash, key, count) per stratum, with hash and key only in small intervals."""
    edge_literals = {
        stratum: "array({})".format(
            ", ".join(f"'{edge:032x}'" for edge in search.zone_edges())
        )
        for stratum, search in searches.items()
    }
    zoned_df = hashed_df.withColumn(
        "edges", _lookup_by_stratum(edge_literals, F.col("stratum"))
    ).withColumn(
        "zone",
        sum((F.col("lot") > F.col("edges")[index]).cast("int") for index in range(4)),
    )
    fits_on_driver = (
        sum(2 * search.slack for search in searches.values()) <= MAX_COLLECTED
    )
    should_collect = (F.col("zone") == _INSIDE) & F.lit(fits_on_driver)
    detail_cols = (F.when(should_collect, F.col(name)) for name in ("lot", "key"))
    zone_counts = defaultdict(list)
    for stratum, zone, *rest in (
        zoned_df.groupBy("stratum", "zone", *detail_cols).count().collect()
    ):
        if zone in (_BELOW, _INSIDE, _ABOVE):
            zone_counts[stratum].append((zone, *rest))
    return zone_counts


def _lookup_by_stratum(literals: Mapping[int, str], stratum_col: Column) -> Column:
    """Look up the SQL literal for each row's stratum, returning null if there is none."""
    entries = ", ".join(
        f"{stratum}L, {literal}" for stratum, literal in literals.items()
    )
    return F.try_element_at(F.expr(f"map({entries})"), stratum_col.cast("long"))
