"""Test the results, output files and holdout accuracy of single-model training jobs."""

from collections import Counter
from functools import partial
from pathlib import Path

import numpy as np
import pytest
from shortlist.plans import training
from shortlist.plans.features_sql import FEATURE_SPLIT_GAIN, TRAINING_FEATURES
from shortlist.plans.shared_sql import HELD_OUT_BOOKINGS, HISTORY
from shortlist.plans.training import ModelSettings
from shortlist.session import run_concurrently
from shortlist.sources.outputs import ChangedInputError
from tests.helpers import assert_valid_scores, reference_map_at_5, run_sql, top_five

RECOMMENDERS = {
    "forest": training.forest_recommendations,
    "boosting": training.boosted_recommendations,
    "adaboost": training.adaboost_recommendations,
}


def load_holdout_labels(data_dir: str) -> dict[int, int]:
    return dict(
        run_sql(
            data_dir, f"SELECT id, hotel_cluster FROM {HELD_OUT_BOOKINGS}"
        ).fetchall()
    )


@pytest.fixture(scope="module")
def popular_map(sample_dir) -> float:
    """Return the holdout MAP@5 of always predicting the history's five most booked clusters."""
    bookings = run_sql(
        sample_dir, f"SELECT hotel_cluster FROM {HISTORY} WHERE is_booking = 1"
    )
    top_clusters = top_five(
        np.bincount([cluster for (cluster,) in bookings.fetchall()])
    )
    labels = load_holdout_labels(sample_dir).values()
    return reference_map_at_5([top_clusters] * len(labels), labels)


def test_rerun_with_changed_input_retrains_forest(
    spark, learnable_dir, awkward_dir, tmp_path
):
    settings = ModelSettings(batch_lines=1600)
    training.forest_recommendations(spark, learnable_dir, tmp_path, settings)
    rows = training.forest_recommendations(
        spark, awkward_dir, tmp_path, settings
    ).collect()
    assert not any(row["probs"][50] for row in rows)


def test_random_forest_holdout(spark, popular_map, sample_dir, awkward_dir, empty_dir):
    def score_holdout(data_dir: str) -> list:
        rows = training.random_forest_holdout(spark, data_dir).collect()
        assert_valid_scores(rows)
        assert sorted(row[:2] for row in rows) == sorted(
            load_holdout_labels(data_dir).items()
        )
        return rows

    data_dirs = (sample_dir, awkward_dir, empty_dir)
    rows, edge_case_rows, _ = run_concurrently(
        spark, *(partial(score_holdout, path) for path in data_dirs)
    )
    predictions = (top_five(row["probs"]) for row in rows)
    assert (
        reference_map_at_5(predictions, (row["true_cluster"] for row in rows))
        > 3 * popular_map
    )
    assert not any(row["probs"][50] for row in edge_case_rows)


def test_forest_growth_curve_is_persisted_and_rejects_changed_input(
    spark, popular_map, sample_dir, awkward_dir, tmp_path
):
    run_job = partial(
        training.forest_growth_curve, settings=ModelSettings(batch_lines=22_000)
    )
    full_batch, partial_batch = sorted(run_job(spark, sample_dir, tmp_path).collect())
    assert (full_batch["accepted"], full_batch["trees"], partial_batch["accepted"]) == (
        True,
        1,
        False,
    )
    assert (
        partial_batch[3:] == full_batch[3:]
        and full_batch["holdout_map"] > 1.5 * popular_map
    )

    assert sorted(run_job(spark, sample_dir, tmp_path).collect()) == [
        full_batch,
        partial_batch,
    ]
    assert len(list((tmp_path / "forest_model" / "commits").glob("*.json"))) == 1
    with pytest.raises(ChangedInputError, match="search_log"):
        run_job(spark, awkward_dir, tmp_path)


def test_first_stump_has_near_optimal_split_gain(spark, sample_dir):
    stumps = sorted(training.adaboost_rounds(spark, sample_dir).collect())
    assert [stump["round_no"] for stump in stumps] == list(range(1, 11))
    _, feature, threshold, error = stumps[0]
    leaf_counts = {False: Counter(), True: Counter()}
    for _, label, features in run_sql(sample_dir, TRAINING_FEATURES).fetchall():
        leaf_counts[features[feature] > threshold][label] += 1
    root_counts = leaf_counts[False] + leaf_counts[True]

    def weighted_purity(counts: Counter) -> float:
        return (
            sum(count**2 for count in counts.values())
            / counts.total()
            / root_counts.total()
        )

    best_gain = max(
        gain for _, gain in run_sql(sample_dir, FEATURE_SPLIT_GAIN).fetchall()
    )
    assert (
        sum(map(weighted_purity, leaf_counts.values())) - weighted_purity(root_counts)
        >= 0.75 * best_gain
    )
    num_correct = sum(max(counts.values()) for counts in leaf_counts.values())
    assert error == pytest.approx(1 - num_correct / root_counts.total())


def test_training_reports_handle_small_and_empty_inputs(spark, awkward_dir, empty_dir):
    jobs = (
        training.forest_growth_curve,
        training.boosting_learning_curve,
        training.adaboost_rounds,
    )
    runs = [
        partial(job, spark, path) for path in (awkward_dir, empty_dir) for job in jobs
    ]
    batches, curve, stumps, *empty_results = (
        df.collect() for df in run_concurrently(spark, *runs)
    )
    assert [batch[2:] for batch in batches] == [(False, 0, None)]
    assert [point["round_no"] for point in curve if point["is_best"]] == [
        len(curve) - 1
    ]
    assert len(stumps) == 10
    assert empty_results == [[], [], []]


def test_depth_search_respects_limits_and_flags_best_trial(
    spark, popular_map, sample_dir, awkward_dir, empty_dir
):
    data_dirs = (sample_dir, awkward_dir, empty_dir)
    searches = (
        partial(training.forest_depth_search, spark, path) for path in data_dirs
    )
    results = run_concurrently(spark, *searches)
    trials, edge_case_trials, empty_trials = (sorted(df.collect()) for df in results)
    assert [row[:2] for row in trials] == [
        (0, 1),
        (0, 20),
        (8, 1),
        (8, 20),
        (16, 1),
        (16, 20),
    ]
    assert [row["depth"] for row in trials[2::2]] == [8, 16] and trials[0]["depth"] > 16
    assert all(a["leaves"] > b["leaves"] for a, b in zip(trials[::2], trials[1::2]))
    best_map = max(row["holdout_map"] for row in trials)
    assert all(row["is_best"] == (row["holdout_map"] == best_map) for row in trials)
    assert best_map > 3 * popular_map
    assert [row["trees"] for row in edge_case_trials] == [1] * 6 and not empty_trials
