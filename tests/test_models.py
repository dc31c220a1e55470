"""Test the model trainers against single-node reference implementations."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F
from shortlist.session import default_conf, without_adaptive_execution
from tests.helpers import (
    get_physical_plan,
    collect_rows,
)


def make_noisy_examples(num_rows: int = 800) -> tuple[np.ndarray, np.ndarray]:
    """Generate features and noisy labels.

    Cardinality is low enough for each value to get its own bin. The last feature is constant.
    """
    rng = np.random.default_rng(5)
    features = rng.integers(-10, 10, size=(num_rows, 5)) * [1, 0.5, 1e12, 1, 0]
    labels = np.where(features[:, 0] > 2, 99, np.where(features[:, 1] > -1, 10, 2))
    return features, np.where(
        rng.random(num_rows) < 0.7, labels, rng.integers(8, size=num_rows)
    )


def with_validation_split(df):
    return df.withColumn("split", F.expr("if(line_no % 5 = 0, 'validation', 'train')"))


def iter_split_masks(features: np.ndarray):
    for column in features.T:
        for threshold in np.unique(column)[:-1]:
            yield column <= threshold


def test_disabling_aqe_inherits_conf_without_modifying_original_session(spark):
    with default_conf(spark, {"spark.sql.files.openCostInBytes": "123"}):
        df = without_adaptive_execution(spark.range(5).repartition(2))
    assert df.sparkSession.conf.get("spark.sql.files.openCostInBytes") == "123"
    assert "Adaptive" not in get_physical_plan(df) and sorted(collect_rows(df)) == [
        (n,) for n in range(5)
    ]
    assert "Adaptive" in get_physical_plan(spark.range(5).repartition(2))
    assert not spark.catalog.listTables("global_temp", "rows_*")
