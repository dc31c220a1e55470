"""Test exact-size random splits, consecutive row numbering and batching."""

import hashlib
import math
from collections import Counter

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shortlist.operators import lots, numbering, splits
from tests.helpers import get_physical_plan, collect_rows


def sort_by_hash(keys, seed: int = splits.HOLDOUT_SEED) -> list[int]:
    return sorted(
        keys, key=lambda key: hashlib.md5(f"{seed}:{key}".encode()).hexdigest()
    )


def make_range_df(spark, num_rows: int, num_partitions: int = 3):
    return spark.range(num_rows, numPartitions=num_partitions).withColumnRenamed(
        "id", "line_no"
    )


def collect_keys(df) -> set[int]:
    return {key for (key,) in collect_rows(df.select("line_no"))}


@pytest.mark.parametrize(
    ("count", "fraction", "drawn"),
    [
        (0, 0.2, 0),
        (1, 0.2, 1),
        (15, 0.2, 3),
        (16, 0.2, 4),
        (100, 0.07, 7),
        (9, 1, 9),
        (9, 0, 0),
    ],
)
def test_holdout_selects_rows_with_lowest_hashes(spark, count, fraction, drawn):
    split = splits.holdout_split(make_range_df(spark, count), fraction=fraction)
    sorted_keys = sort_by_hash(range(count))
    assert collect_keys(split.holdout) == set(sorted_keys[:drawn])
    assert collect_keys(split.history) == set(sorted_keys[drawn:])


def test_cutoff_is_exact_with_multi_pass_search(spark, monkeypatch):
    monkeypatch.setattr(lots, "MAX_COLLECTED", 60)
    split = splits.holdout_split(make_range_df(spark, 50_000))
    assert collect_keys(split.holdout) == set(sort_by_hash(range(50_000))[:10_000])


def test_cutoffs_are_exact_outside_estimated_search_ranges(spark, monkeypatch):
    monkeypatch.setattr(lots._Search, "slack", 2)
    df = make_range_df(spark, 20_000).withColumn("hotel_cluster", F.col("line_no") % 10)
    validation_keys = collect_keys(
        splits.stratified_split(df).filter("split = 'validation'")
    )
    strata = (
        sort_by_hash(range(start, 20_000, 10), splits.STRATIFIED_SEED)
        for start in range(10)
    )
    assert validation_keys == {key for stratum in strata for key in stratum[:400]}


def test_holdout_split_rejects_null_keys(spark):
    with pytest.raises(ValueError, match="never null"):
        splits.holdout_split(
            make_range_df(spark, 5).selectExpr("nullif(line_no, 3) AS line_no")
        )


@given(st.dictionaries(st.integers(0, 99), st.integers(1, 10**12), min_size=1))
def test_quotas_use_largest_remainder_method(sizes):
    total = sum(sizes.values())
    sample_size = -(-total // 5)
    quotas = lots.allocate_proportional_quotas(sizes, 0.2)
    remainders = {0: [-1], 1: [total]}
    for stratum, size in sizes.items():
        remainders[quotas[stratum] - size * sample_size // total].append(
            size * sample_size % total
        )
    assert sum(quotas.values()) == sample_size
    assert max(remainders[0]) <= min(remainders[1])


def test_row_ids_follow_key_order_without_single_partition_window(spark):
    keys = [-(2**63), -5, *range(0, 3000, 3), *range(2**62, 2**62 + 40), 2**63 - 1]
    df = spark.range(1).select(F.explode(F.split(F.lit(str(keys[::-1])[1:-1]), ", ")))
    df = df.selectExpr("bigint(col) AS line_no").repartition(5)
    numbered_df = numbering.assign_row_ids(df, "line_no")
    assert "SinglePartition" not in get_physical_plan(numbered_df)
    assert sorted(collect_rows(numbered_df)) == list(zip(keys, range(len(keys))))
    first_n_df = numbering.take_first_n_rows(df, 333, "line_no")
    assert sorted(collect_rows(first_n_df)) == list(zip(keys, range(333)))


def test_narrow_and_wide_numbering_match_with_null_and_duplicate_keys(spark):
    df = spark.range(2_000).selectExpr("nullif(id % 1500, 7) AS line_no")
    digest = lots.lot("line_no", splits.HOLDOUT_SEED)
    wide, narrow = (
        Counter(
            collect_rows(
                numbering.number_by_digest(df, digest, "line_no", "n", narrow=is_narrow)
            )
        )
        for is_narrow in (False, True)
    )
    assert narrow == wide and sorted(row_id for _, row_id in narrow) == list(
        range(2_000)
    )
    assert splits.assign_folds(df.limit(0), 5).isEmpty()


def test_assign_folds_produces_balanced_partitions(spark):
    folds_df = splits.assign_folds(make_range_df(spark, 100_000), 5)
    sizes = Counter(
        partition_id
        for _, partition_id in collect_rows(
            folds_df.select("fold", F.spark_partition_id())
        )
    )
    assert len(sizes) >= 8 and max(sizes.values()) < 1.25 * min(sizes.values())
