"""Skew-aware joins that keep partitions balanced when a few hot keys dominate the data."""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shortlist.functions.keys import fingerprint, matches_null_pattern
from shortlist.schema import ID, INT, LONG, struct_of
from shortlist.session import (
    get_shuffle_partitions,
    create_local_df,
    repartition_small_scan,
)

# Keys with more rows than this are salted across multiple tasks.
ROWS_PER_SALT = 20_000
# Maximum number of key fingerprints to broadcast for dropping unmatched keys before a shuffle.
MAX_FILTERED_KEYS = 4_000_000
# Up to this multiple of MAX_FILTERED_KEYS, use a Bloom filter no larger than that broadcast.
# With more keys, its false positive rate would be too high.
BLOOM_FILTER_REACH = 16
# Maximum uncompressed size of a broadcast table.
MAX_BROADCAST_BYTES = 96 << 20

_FINGERPRINT, _SALT = "_fingerprint", "_salt"


@dataclass(frozen=True)
class Lookup:
    """A lookup `table` with at most one row per value of the join `keys`.

    `match_nulls` enables null-safe key equality. The table may have multiple rows per key if
    `summarise(table, columns)` aggregates it to one row per value of `columns`. That aggregation
    reuses the join's shuffle, and unmatched keys are filtered out beforehand where possible.
    """

    table: DataFrame
    keys: Sequence[str]
    match_nulls: bool = False
    summarise: Callable[[DataFrame, Sequence[str]], DataFrame] | None = None
    is_small: bool = False

    def measured(self, max_row_bytes: int) -> "Lookup":
        """Count the table and return a copy with `is_small` set if it can be broadcast."""
        is_small = (
            not self.summarise
            and self.table.count() * max_row_bytes <= MAX_BROADCAST_BYTES
        )
        return replace(self, is_small=is_small)


def lookup_join(
    rows: DataFrame, *lookups: Lookup, spread_by: Sequence[str]
) -> DataFrame:
    """Left join `rows` to each of the `lookups`. All inputs may be of any size.

    Tables marked `is_small` are broadcast, after any shuffle joins. For the others, a single
    counting pass over `rows` detects hot keys. Rows with a hot key are salted by a hash of the
    `spread_by` columns and the matching lookup row is replicated per salt, which keeps tasks
    roughly balanced.
    """
    if large_lookups := [lookup for lookup in lookups if not lookup.is_small]:
        max_rows, hot_keys_by_lookup = _detect_hot_keys(rows, large_lookups)
        joined = rows
        for lookup, hot_keys in zip(large_lookups, hot_keys_by_lookup):
            _require_same_types(rows, lookup.table, lookup.keys)
            if lookup.summarise:
                lookup = replace(
                    lookup,
                    table=_prefilter_by_broadcast(
                        lookup.table, rows, lookup.keys, max_rows
                    ),
                )
            joined = _salted_join(joined, lookup, hot_keys, spread_by)
    else:
        joined = repartition_small_scan(rows, *spread_by)
    for small in (lookup for lookup in lookups if lookup.is_small):
        joined = join_on(
            joined, F.broadcast(small.table), small.keys, "left", small.match_nulls
        )
    return joined


def join_on(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str,
    match_nulls: bool = False,
) -> DataFrame:
    """Equi-join on `keys`, keeping the left key columns. `match_nulls` makes the join null-safe."""
    operator = "<=>" if match_nulls else "="
    return _join(
        left, right, keys, [f"`{key}` {operator} `_right_{key}`" for key in keys], how
    )


def prefilter_by_keys(
    table: DataFrame, rows: DataFrame, keys: Sequence[str], sift: bool = False
) -> DataFrame:
    """Filter a stored `table` to the keys present in `rows`, allowing a few false positives.

    The table is shuffled only if `rows` is very large. With `sift`, a Bloom filter drops most of it
    before that shuffle, which pays off when the table has far more keys than `rows`.
    """
    _require_same_types(rows, table, keys)
    row_count = rows.count()
    if sift and row_count > MAX_FILTERED_KEYS:
        table = _prefilter_by_broadcast(table, rows, keys, row_count)
    return _semi_join_by_fingerprint(
        table, rows, keys, are_few=row_count <= MAX_FILTERED_KEYS
    )


def align_by_id(
    ids: DataFrame, *tables: DataFrame, on: Sequence[str] = (ID,)
) -> DataFrame:
    """Left join per-request results from several stages onto `ids`, keeping exactly those ids."""
    return reduce(lambda acc, table: acc.join(table, list(on), "left"), tables, ids)


def _detect_hot_keys(
    rows: DataFrame, lookups: Sequence[Lookup]
) -> tuple[int, list[list[tuple[int, int]]]]:
    """Return a row count upper bound and each lookup's hot keys as (fingerprint, salt count).

    With N tasks, at most 2N keys can each exceed half a task's share of the rows, which bounds
    how much is collected here and broadcast later. Other keys do not need salting.
    """
    n_partitions = get_shuffle_partitions(rows.sparkSession)
    fingerprints = F.array(*(fingerprint(lookup.keys) for lookup in lookups))
    top_keys = (
        rows.select(F.posexplode(fingerprints).alias("lookup", "key"))
        .groupingSets([["lookup", "key"], []], "lookup", "key")
        .count()
        .filter(F.col("count") > ROWS_PER_SALT)
        .orderBy(F.desc("count"))
        .take(2 * n_partitions * len(lookups) + 1)
    )
    counts = {(index, key): count for index, key, count in top_keys}
    max_rows = counts.pop((None, None), ROWS_PER_SALT)
    hot_keys = [[] for _ in lookups]
    for (index, key), count in counts.items():
        hot_keys[index].append(
            (key, min(math.ceil(count / ROWS_PER_SALT), 4 * n_partitions))
        )
    return max_rows, hot_keys


def _salted_join(
    rows: DataFrame,
    lookup: Lookup,
    hot_keys: Sequence[tuple[int, int]],
    spread_by: Sequence[str],
) -> DataFrame:
    """Left join, shuffling and sorting both sides by key fingerprint and, if needed, salt."""
    keys = list(lookup.keys)
    shuffle_keys = [_FINGERPRINT]
    table = (
        lookup.table
        if lookup.match_nulls
        else lookup.table.filter(matches_null_pattern(keys))
    )
    rows, table = (
        df.withColumn(_FINGERPRINT, fingerprint(keys)) for df in (rows, table)
    )
    if hot_keys:
        hot_keys_df = create_local_df(
            rows.sparkSession, hot_keys, struct_of(_hot=LONG, _salts=INT)
        )
        salt_count = F.coalesce("_salts", F.lit(1))
        rows = _with_salt(rows, hot_keys_df, F.pmod(F.hash(*spread_by), salt_count))
        table = _with_salt(
            table, hot_keys_df, F.explode(F.sequence(F.lit(0), salt_count - 1))
        )
        shuffle_keys.append(_SALT)
    if lookup.summarise:
        table = lookup.summarise(
            table.repartition(*shuffle_keys), [*shuffle_keys, *keys]
        )

    # Express key equality as two inequalities. With `=`, Spark would reshuffle on the join keys.
    left_keys = ", ".join(f"`{key}`" for key in keys)
    right_keys = ", ".join(f"`_right_{key}` AS `{key}`" for key in keys)
    conditions = [f"{name} = _right_{name}" for name in shuffle_keys]
    conditions += [
        f"struct({left_keys}) {op} struct({right_keys})" for op in ("<=", ">=")
    ]
    return _join(rows, table, [*shuffle_keys, *keys], conditions, "left").drop(
        *shuffle_keys
    )


def _join(
    left: DataFrame,
    right: DataFrame,
    shared_columns: Sequence[str],
    conditions: Sequence[str],
    how: str,
) -> DataFrame:
    """Join on SQL `conditions`, where the right side's `shared_columns` are prefixed `_right_`."""
    aliases = {name: f"_right_{name}" for name in shared_columns}
    joined = left.join(
        right.withColumnsRenamed(aliases), F.expr(" AND ".join(conditions)), how
    )
    return joined.drop(*aliases.values())


def _with_salt(df: DataFrame, hot_keys_df: DataFrame, salt: Column) -> DataFrame:
    joined = df.join(
        F.broadcast(hot_keys_df), F.col(_FINGERPRINT) == F.col("_hot"), "left"
    )
    return joined.withColumn(_SALT, salt).drop(*hot_keys_df.columns)


def _prefilter_by_broadcast(
    table: DataFrame, rows: DataFrame, keys: Sequence[str], max_rows: int
) -> DataFrame:
    """Drop keys from `table` that a size-bounded broadcast shows are absent from `rows`."""
    if max_rows <= MAX_FILTERED_KEYS:
        return _semi_join_by_fingerprint(table, rows, keys, are_few=True)
    if max_rows <= BLOOM_FILTER_REACH * MAX_FILTERED_KEYS:
        return _apply_bloom_filter(table, rows, keys)
    return table


def _semi_join_by_fingerprint(
    table: DataFrame, rows: DataFrame, keys: Sequence[str], are_few: bool
) -> DataFrame:
    """Semi-join `table` to the key fingerprints of `rows`, broadcasting them if `are_few`."""
    fingerprints = rows.select(fingerprint(keys).alias("_wanted")).distinct()
    fingerprints = F.broadcast(fingerprints) if are_few else fingerprints
    return table.join(fingerprints, fingerprint(keys) == F.col("_wanted"), "left_semi")


def _apply_bloom_filter(
    table: DataFrame, rows: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Filter `table` by a broadcast Bloom filter of the keys in `rows`, allowing false positives.

    A key's fingerprint selects one of a fixed number of 64-bit words, and three bits within it.
    """
    word_index = F.pmod(fingerprint(keys), F.lit(math.ceil(MAX_FILTERED_KEYS / 2)))
    offsets = (
        F.shiftright(fingerprint(keys), n).bitwiseAND(63).cast("int")
        for n in (40, 46, 52)
    )
    bits = (
        F.call_function("shiftleft", F.lit(1).cast("long"), offset)
        for offset in offsets
    )
    mask = reduce(lambda left, right: left.bitwiseOR(right), bits)
    bloom_filter = rows.groupBy(word_index.alias("_word")).agg(
        F.bit_or(mask).alias("_marked")
    )
    might_contain = (word_index == F.col("_word")) & (
        F.col("_marked").bitwiseAND(mask) == mask
    )
    return table.join(F.broadcast(bloom_filter), might_contain, "left_semi")


def _require_same_types(rows: DataFrame, table: DataFrame, keys: Sequence[str]) -> None:
    """Raise if join key types differ, since equal values would get different fingerprints."""
    for key in keys:
        left_type, right_type = (
            df.schema[key].dataType.simpleString() for df in (rows, table)
        )
        if left_type != right_type:
            raise TypeError(
                f"key {key} is {left_type} on one side and {right_type} on the other"
            )
