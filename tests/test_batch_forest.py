"""Tests for BatchForest, which trains one tree per batch."""

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from shortlist.models.batch_forest import BatchForest
from tests.helpers import (
    make_examples_df,
    collect_rows,
)


@pytest.fixture(scope="module")
def examples(spark):
    """Return five batches of 1,000 bookings, with one cluster missing from the second batch."""
    labels = np.arange(5000) % 100
    labels[1000:2000] = np.maximum(labels[1000:2000], 1)
    noise = np.random.default_rng(2).normal(size=(5000, 3))
    df = make_examples_df(spark, labels[:, None] + noise, labels)
    return df.selectExpr("*", "line_no div 1000 AS batch_no", "1 AS is_booking")


@pytest.fixture(scope="module")
def forest(spark, examples, tmp_path_factory):
    forest = BatchForest(spark, str(tmp_path_factory.mktemp("forest")))
    forest.grow(examples, examples, min_leaf_rows=3)
    return forest


def test_only_batches_with_all_clusters_add_a_tree(forest):
    batches_df = forest.batches.read().select(
        "batch_no", "clusters", "accepted", "trees"
    )
    assert sorted(collect_rows(batches_df))[:3] == [
        (0, 100, 1, 1),
        (1, 99, 0, 1),
        (2, 100, 1, 2),
    ]
    assert sorted(collect_rows(forest.trees.read().select("batch_no"))) == [
        (0,),
        (2,),
        (3,),
        (4,),
    ]


def test_transform_reads_trees_table_without_intermediate_files(examples, forest):
    assert set(forest.transform(examples).inputFiles()) == set(
        forest.trees.read().inputFiles()
    )
