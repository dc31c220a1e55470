"""Tests that source mixing meets its targets exactly and its blocks match the reported usage."""

import random
from collections import Counter
from fractions import Fraction

import numpy as np
import pytest

from shortlist.llm.jobs import mix_usage
from shortlist.llm.mix_schedule import Schedule, compute_capped_targets, permute
from shortlist.llm.source_mixing import mix_sources
from tests.helpers import assert_same_rows, collect_rows, run_sql, override_conf
from tests.llm.corpus import documents

WEIGHTS = {"web": 1, "books": 2, "rare": 3, None: 1}
SMALL_SHARD_SETTINGS = {"block_tokens": 16, "shard_blocks": 10}


def test_capped_targets_redistribute_shortfall_by_weight():
    assert compute_capped_targets([1, 10, 89, 0], [3, 2, 1, 1], 100, 3) == [
        3,
        30,
        67,
        0,
    ]
    assert compute_capped_targets([50, 50, 9], [1, 2, 0], 100, 3) == [
        Fraction(100, 3),
        Fraction(200, 3),
        0,
    ]
    assert compute_capped_targets([2, 3], [1, 1], 100, 2) == [4, 6]


@pytest.mark.parametrize("size", [1, 2, 5, 64, 1000])
def test_each_key_gives_a_permutation(size):
    indices = np.arange(size)
    sizes = np.full(size, size)
    first, second = (
        permute(indices, sizes, np.full(size, key, np.uint64)) for key in (1, 99)
    )
    assert sorted(first) == sorted(second) == list(indices)
    assert size < 64 or np.mean(first == second) < 0.2


def test_shards_are_full_and_source_proportions_vary_around_weights():
    schedule = Schedule(
        np.array([9_000, 1_000, 7]), np.array([6_000, 2_500, 0]), 1, 100, 0
    )
    offsets, counts = map(
        np.array, zip(*map(schedule.source_counts, range(schedule.shards)))
    )
    assert set(counts.sum(axis=1)) == {100} and counts.sum(axis=0).tolist() == [
        6_000,
        2_500,
        0,
    ]
    assert np.array_equal(offsets, counts.cumsum(axis=0) - counts)
    assert 2 < counts[:, 1].std() < 10


def test_blocks_documents_and_usage_are_consistent_on_edge_cases(spark):
    rng = random.Random(4)
    sizes = [("web", rng.randrange(40)) for _ in range(60)] + [
        ("web", 900),
        ("unweighted", 30),
    ]
    sizes += [("books", 333), ("books", 100), ("rare", 5), (None, 401)]
    rows = [
        (n, "\t ".join(f"{n}:{position}" for position in range(size)), source)
        for n, (source, size) in enumerate(sizes)
    ]
    rows += [
        (None, "None:0 None:1", "books"),
        (100, None, "web"),
        (101, " \n", "blank"),
    ]
    docs = documents(spark, rows, "source")
    mix = mix_sources(docs, WEIGHTS, **SMALL_SHARD_SETTINGS)
    usage = mix.usage().collect()
    blocks = mix.blocks().collect()
    mixed_df = mix.documents()

    token_counts = Counter(token for block in blocks for token in block.tokens)
    tokens_per_doc = Counter(token.split(":")[0] for token in token_counts.elements())
    assert len(usage) == len(rows) and max(token_counts.values()) == 3
    assert all(row.taken == tokens_per_doc[str(row.doc_id)] for row in usage)
    for source, target in {(row.source, row.target) for row in usage}:
        assert sum(
            len(block.tokens) for block in blocks if block.source == source
        ) == round(target)
    assert sorted(block[:2] for block in blocks) == [
        divmod(n, 10) for n in range(len(blocks))
    ]
    assert sum(len(block.tokens) != 16 for block in blocks) <= 3 * len(WEIGHTS)
    assert mixed_df.dtypes == docs.dtypes
    assert (
        Counter(token for row in mixed_df.collect() for token in row.text.split())
        == token_counts
    )

    with override_conf(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        reordered_mix = mix_sources(
            documents(spark, rows[::-1], "source"), WEIGHTS, **SMALL_SHARD_SETTINGS
        )
    assert sorted(reordered_mix.blocks().collect()) == sorted(blocks)


def test_mix_counts_duplicate_rows_and_handles_empty_input(spark):
    mix = mix_sources(
        documents(spark, [(1, " a b", "web")] * 2, "source"), WEIGHTS, total=8
    )
    assert collect_rows(mix.usage()) == [(1, 2, 4, 8.0, 4, "web")] * 2
    assert collect_rows(mix.documents().select("text")) == [(" a b",)] * 4
    assert mix_sources(documents(spark, [], "source"), WEIGHTS).usage().isEmpty()


def test_mix_usage_job_samples_each_source_by_weight(spark, sample_dir):
    usage = (
        mix_usage(spark, sample_dir)
        .groupBy("source", "source_size", "target")
        .sum("taken")
    )
    sizes = Counter()
    for source, text in run_sql(
        sample_dir, "SELECT source, text FROM documents"
    ).fetchall():
        sizes[source] += len(text.encode().split())
    weights = {source: n % 3 + 1 for n, source in enumerate(sorted(sizes))}
    targets = {
        name: sizes.total() * weights[name] / sum(weights.values()) for name in sizes
    }
    expected = [
        (name, sizes[name], target, round(target)) for name, target in targets.items()
    ]
    assert_same_rows(collect_rows(usage), expected)
