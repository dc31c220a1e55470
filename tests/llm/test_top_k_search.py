"""Tests that pruned top-k search returns the same results as brute-force search."""

import math
import random

import numpy as np

from shortlist.llm.block_index import BlockIndex
from shortlist.llm.jobs import nearest_embeddings
from shortlist.llm.jobs_sql import NEAREST_EMBEDDINGS
from shortlist.llm.top_k_search import quantise, top_k_search
from tests.helpers import assert_matches_sql, collect_rows
from tests.llm.corpus import table, with_clashing_columns

VECTOR_SCHEMA = "vec_id long, vector array<long>"


def brute_force_top_k(queries: list, corpus: list, k: int) -> list[tuple]:
    hits = []
    for query_id, query in queries:
        candidates = (row for row in corpus if row[0] != query_id)
        ranked = sorted(
            (-sum(map(math.prod, zip(query, vector))), vec_id)
            for vec_id, vector in candidates
        )
        hits += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(ranked[:k], 1)
        ]
    return sorted(hits)


def test_search_handles_ties_and_edge_cases_across_segments(spark):
    rng = random.Random(5)
    rows = [
        (n, [rng.randint(-2, 2) for _ in range(4)] if n % 3 else [1] * 4)
        for n in range(300)
    ]
    rows += [
        (-1, []),
        (-2, [3]),
        (-3, [0] * 9 + [5]),
        (-4, [2**30 + 1] * 4),
        (-5, [2**30 - 1] * 4),
    ]
    invalid_rows = [(None, [9] * 4), (900, None), (901, [9, None]), (902, [2**40])]
    queries, corpus = rows[280:], rows + rows[:2]
    result = top_k_search(
        with_clashing_columns(
            table(spark, queries + queries[:1] + invalid_rows, VECTOR_SCHEMA)
        ),
        with_clashing_columns(table(spark, corpus + invalid_rows, VECTOR_SCHEMA)),
        k=7,
        skip_own_id=True,
        block_rows=4,
        segment_rows=80,
        batch_queries=10,
    )
    assert sorted(collect_rows(result)) == brute_force_top_k(queries, corpus, 7)


def test_search_handles_small_and_empty_inputs(spark):
    small_df = table(spark, [(1, [2]), (2, [-3])], VECTOR_SCHEMA)
    empty_df = table(spark, [], VECTOR_SCHEMA)
    expected = [(1, 1, 1, 4), (1, 2, 2, -6), (2, 1, 2, 9), (2, 2, 1, -6)]
    assert sorted(collect_rows(top_k_search(small_df, small_df))) == expected
    assert (
        top_k_search(small_df, empty_df).isEmpty()
        and top_k_search(empty_df, small_df).isEmpty()
    )


def test_search_prunes_most_blocks_when_vectors_are_clustered_by_id():
    rng = np.random.default_rng(2)
    vectors = np.repeat(rng.integers(-40, 40, (50, 16)), 32, axis=0)
    vectors += rng.integers(3, size=(1600, 16))
    queries = vectors[::100]
    top_k = BlockIndex(np.arange(1600), vectors, block_rows=32).search(queries, k=10)
    assert np.array_equal(
        top_k.ids, np.argsort(-queries @ vectors.T, kind="stable")[:, :10]
    )
    assert top_k.blocks_scored.max() <= 5


def test_quantise_rounds_down_and_maps_non_finite_values_to_null(spark):
    df = table(
        spark, [([-0.01, 0.5, math.nan, -math.inf, None],)], "embedding array<float>"
    )
    assert df.select(quantise("embedding", 64)).first()[0] == [-1, 32, None, None, None]


def test_nearest_embeddings_job_matches_reference_sql(spark, sample_dir):
    assert_matches_sql(
        nearest_embeddings(spark, sample_dir), sample_dir, NEAREST_EMBEDDINGS
    )
