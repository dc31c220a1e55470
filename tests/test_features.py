"""Tests for feature vectors, and for feature and key statistics against brute-force results."""

import numpy as np
import pytest

from shortlist.operators import binning, feature_stats, reduction
from shortlist.operators.affinity import affinity_vectors, count_bookings
from shortlist.operators.features import (
    DATE_FEATURES,
    FeatureBuilder,
    add_date_features,
)
from shortlist.plans import key_statistics, key_statistics_sql
from tests.helpers import make_examples_df, line, make_log_df, collect_rows, run_sql

DATA_DIR_FIXTURES = ["sample_dir", "awkward_dir", "empty_dir"]


def make_mixed_features(num_rows: int) -> np.ndarray:
    """Generate continuous, sparse, low-cardinality, large-offset, rare and constant features."""
    rng = np.random.default_rng(3)
    normal = rng.normal(size=num_rows)
    return np.column_stack(
        [
            normal,
            np.where(
                rng.random(num_rows) < 0.9,
                rng.choice([0.0, -0.0], num_rows),
                rng.random(num_rows),
            ),
            rng.integers(3, size=num_rows),
            1e15 + np.rint(50 * normal + rng.normal(size=num_rows) * 30),
            np.arange(num_rows) == 17,
            np.full(num_rows, 0.1),
        ]
    )


def test_date_features_handle_valid_malformed_and_missing_dates(spark):
    stays = [
        ("2014-08-11", "2014-08-14"),
        ("2014-02-00", "2016-01-02"),
        (None, "2014-02-00"),
    ]
    lines = [
        line(n, srch_ci=check_in, srch_co=check_out)
        for n, (check_in, check_out) in enumerate(stays)
    ]
    assert collect_rows(
        add_date_features(make_log_df(spark, lines)).select(*DATE_FEATURES)
    ) == [
        (3.0, -0.75, 8, 11, 8, 11, 18),
        (2.0, 506.25, 12, 31, 8, 11, 18),
        (0.0, -16293.75, 1, 1, 8, 11, 18),
    ]


def test_vectors_align_with_feature_names_for_arbitrary_destination_columns(spark):
    log_df = make_log_df(
        spark, [line(1, adults=4, hotel_cluster=9), line(2, srch_destination_id=None)]
    )
    destinations = spark.sql(
        "SELECT 1 AS srch_destination_id, 0.5 AS sun, double(NULL) AS snow"
    )
    builder = FeatureBuilder(affinity_vectors(count_bookings(log_df)), destinations)
    matched, unmatched = (
        dict(zip(builder.names, vector, strict=True))
        for _, vector in sorted(builder.build(log_df, "line_no").collect())
    )
    names = ("adults", "sun", "snow", "aff_9", "aff_1", "srch_duration")
    assert [matched[name] for name in names] == [4, 0.5, 0, 1, 0, 3]
    assert [unmatched[name] for name in names] == [1, 0, 0, 0, 0, 3]


def test_bins_do_not_depend_on_partitioning(spark, monkeypatch):
    monkeypatch.setattr(reduction, "MAX_BATCH_ROWS", 700)
    values = make_mixed_features(5000)
    examples = make_examples_df(spark, values, np.zeros(5000))
    bins, repartitioned_bins = (
        binning.fit_bins(examples.repartition(n), 16) for n in (1, 7)
    )
    assert bins.row_count == 5000
    np.testing.assert_array_equal(bins.edges, repartitioned_bins.edges)

    for column, edges in zip(values.T, bins.edges):
        distinct = np.unique(column)
        assert set(edges[np.isfinite(edges)]) <= set(
            distinct[:-1] / 2 + distinct[1:] / 2
        )
    bin_counts = [np.bincount(codes) for codes in bins.encode(values).T]
    assert (
        bin_counts[0].max() < 1.3 * 5000 / 16 and bin_counts[3].max() < 1.3 * 5000 / 16
    )
    assert (
        bin_counts[1][0] == np.count_nonzero(values[:, 1] == 0)
        and len(bin_counts[1]) > 12
    )
    assert [len(bin_counts[feature]) for feature in (2, 4, 5)] == [3, 2, 1]


def test_correlations_are_numerically_stable_with_large_offset(spark, monkeypatch):
    monkeypatch.setattr(reduction, "MAX_BATCH_ROWS", 90)
    values = make_mixed_features(1000)
    vectors = make_examples_df(spark, values, np.zeros(1000)).repartition(3)
    expected = np.abs(np.corrcoef((values - values[0]).T[:5]))
    for a, b, correlation in feature_stats.compute_absolute_correlations(
        vectors, 6
    ).collect():
        assert correlation == (
            None if b == 5 else pytest.approx(expected[a, b], abs=1e-12)
        )


def test_split_gains_match_exhaustive_threshold_search(spark, monkeypatch):
    monkeypatch.setattr(feature_stats, "ROWS_PER_RANGE", 40)
    values = make_mixed_features(400)
    labels = np.where(
        values[:, 0] > 0.3, 99, np.random.default_rng(1).integers(6, size=400)
    )

    def weighted_gini(subset: np.ndarray) -> float:
        return (
            (1 - ((np.bincount(subset) / len(subset)) ** 2).sum())
            * len(subset)
            / len(labels)
        )

    def compute_best_gain(column: np.ndarray) -> float:
        left_masks = (column <= threshold for threshold in np.unique(column)[:-1])
        split_impurities = (
            weighted_gini(labels[mask]) + weighted_gini(labels[~mask])
            for mask in left_masks
        )
        return weighted_gini(labels) - min(
            split_impurities, default=weighted_gini(labels)
        )

    gains = feature_stats.compute_best_split_gains(
        make_examples_df(spark, values, labels), 6
    )
    assert dict(gains.collect()) == pytest.approx(
        dict(enumerate(map(compute_best_gain, values.T)))
    )


@pytest.mark.parametrize("tables", DATA_DIR_FIXTURES)
def test_approx_key_counts_are_close_to_exact_counts(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    exact = sorted(run_sql(data_dir, key_statistics_sql.EXACT_KEY_COUNTS).fetchall())
    estimated = sorted(key_statistics.approx_key_counts(spark, data_dir).collect())
    assert [row[:3] for row in estimated] == [row[:3] for row in exact]
    for estimated_row, exact_row in zip(estimated, exact):
        assert estimated_row["key_count"] == pytest.approx(
            exact_row[3], rel=0.05, abs=3
        )
