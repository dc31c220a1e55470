"""Test report jobs against hand-computed results on small tables."""

import hashlib
import math
from datetime import date, datetime

import pytest

from shortlist.jobs import JOBS
from tests.helpers import (
    assert_same_rows,
    line,
    request,
    collect_rows,
    write_tables,
)

NULL_KEYS = dict.fromkeys(["user_id", "user_location_city", "srch_destination_id"])


@pytest.fixture
def report(spark, tmp_path):
    """Return a function that runs a job on the given tables and collects its rows."""
    return lambda job_name, **tables: collect_rows(
        JOBS[job_name](spark, write_tables(tmp_path, **tables))
    )


def renumber_in_hash_order(records: list[dict]) -> list[dict]:
    """Assign line numbers in hash order so that the first 20% of `records` form the holdout."""
    line_nos = sorted(
        range(len(records)), key=lambda n: hashlib.md5(f"42:{n}".encode()).hexdigest()
    )
    return [line(line_no, **fields) for line_no, fields in zip(line_nos, records)]


def vector(*prefix: float | None) -> list[float | None]:
    return [*prefix, *[0.0] * (100 - len(prefix))]


@pytest.fixture
def two_held_out_bookings() -> list[dict]:
    """Return a search log with two holdout bookings, for clusters 8 and 4.

    For the first, tier 1 recommends 7 and then 8. For the second, tier 3 recommends
    3 (a recent click) and then 4 (an older booking).
    """
    other_user = {"user_id": 2, "user_location_city": 2}
    records = [
        {"hotel_cluster": 8},
        {**other_user, "user_location_city": 3, "hotel_cluster": 4},
        *[{"hotel_cluster": cluster} for cluster in (7, 7, 8)],
        {**other_user, "hotel_cluster": 3, "is_booking": 0},
        {**other_user, "hotel_cluster": 4, "date_time": datetime(2013, 1, 5)},
        *[NULL_KEYS] * 3,
    ]
    return renumber_in_hash_order(records)


def test_tier_precision(report, two_held_out_bookings):
    rows = report("match_tier_precision", search_log=two_held_out_bookings)
    expected = [
        (tier, *rank) for tier in (1, 3) for rank in ((1, 1, 0, 0, 0), (2, 1, 1, 1, 1))
    ]
    assert sorted(row for row in rows if row[2]) == expected and len(rows) == 13


def test_weight_comparison(report, two_held_out_bookings):
    rows = report("match_weight_comparison", search_log=two_held_out_bookings)
    assert sorted(rows) == [("flat", 2, 1, 2, 0.75), ("recency", 2, 0, 2, 0.5)]


def test_time_backtest(report):
    bookings = [(3, 8), (1, 7), (2, 8), (2, 7), (2, 8), (3, 7)]
    log = [
        line(line_no, date_time=datetime(2013, month, 9), hotel_cluster=cluster)
        for line_no, (month, cluster) in enumerate(bookings)
    ]
    by_month = [(1, 0, 0, 0.0), (3, 3, 1, 1 / 3), (2, 2, 2, 0.75)]
    expected = [
        (date(2013, month, 1), *metrics) for month, metrics in enumerate(by_month, 1)
    ]
    assert_same_rows(report("match_time_backtest", search_log=log), expected)


def test_affinity_cross_validation(report):
    """Each fold has one record.

    At low click weights, the remaining booking for cluster 9 outranks three clicks on cluster 2.
    """
    records = [{"hotel_cluster": 9}] * 2 + [{"hotel_cluster": 2, "is_booking": 0}] * 3
    expected = [
        (
            percent,
            fold,
            *((1, 1, 1.0 if 3 * percent < 100 else 0.5) if fold < 2 else (0, 0, None)),
        )
        for percent in (0, 5, 15, 50, 100)
        for fold in range(5)
    ]
    rows = report(
        "affinity_cross_validation", search_log=renumber_in_hash_order(records)
    )
    assert_same_rows(rows, expected)


def test_affinity_cross_validation_with_nulls(report):
    """Bookings with a null place key count as misses. Rows with null `is_booking` are ignored."""
    records = [{"hotel_market": None}] * 2 + [{"hotel_cluster": 9}] * 2
    records += [{"hotel_cluster": 2, "is_booking": None}] * 6
    by_fold = [(1, 0, 0.0)] * 2 + [(1, 1, 1.0)] * 2 + [(0, 0, None)]
    expected = [
        (percent, fold, *metrics)
        for percent in (0, 5, 15, 50, 100)
        for fold, metrics in enumerate(by_fold)
    ]
    rows = report(
        "affinity_cross_validation", search_log=renumber_in_hash_order(records)
    )
    assert_same_rows(rows, expected)


def test_own_label_leakage(report):
    log = [line(1, hotel_cluster=5), line(2, hotel_cluster=5, is_booking=0), line(3)]
    log += [line(4, hotel_market=2), line(5, hotel_market=None)]
    expected = [
        (1, 1.15 / 2.15, 0.15 / 1.15, True, False),
        (3, 1 / 2.15, 0.0, False, False),
        (4, 1.0, None, True, False),
    ]
    assert_same_rows(report("own_label_leakage", search_log=log), expected)


def test_city_distance_purity(report):
    history = [(1, 7), (1, 7), (1, 8), (2, 7), (3, 9), (3, 9), (None, 7)]
    log = [
        line(n, user_location_city=city, hotel_cluster=cluster)
        for n, (city, cluster) in enumerate(history)
    ]
    requests = [
        request(n, user_location_city=city)
        for n, city in enumerate([1, 2, 2, 3, 4, None])
    ]
    rows = report("city_distance_purity", search_log=log, search_requests=requests)
    assert_same_rows(rows, [(0, 0, 0, None, 2), (1, 2, 3, 1.0, 3), (2, 1, 3, 2 / 3, 1)])


def test_hot_keys(report):
    """Out of 1,000 rows, user -1 is a hot key with 5 rows, while user -2 with 3 is not."""
    users = [-1] * 5 + [-2] * 3 + list(range(992))
    log = [
        line(line_no, **NULL_KEYS | {"user_id": user})
        for line_no, user in enumerate(users)
    ]
    rows = report("approx_hot_keys", search_log=log)
    assert sorted(rows) == [("hotel_market", 1, 1000), ("user_id", -1, 5)]


def test_probability_audit(report):
    probs_by_status = {
        "ok": vector(0.5, 0.5005),
        "no_vector": None,
        "wrong_length": [1.0],
        "not_finite": vector(-1, math.nan),
        "negative": vector(2, -1),
        "all_zero": vector(),
        "not_normalised": vector(0.998),
    }
    scores = [
        {"id": n, "model": "forest", "probs": p}
        for n, p in enumerate(probs_by_status.values())
    ]
    scores += [scores[0], {"id": 99, "model": "forest", "probs": None}]
    template = [{"id": request_id} for request_id in range(8)]
    expected = [
        ("forest", status, 1, int(n == 0), n)
        for n, status in enumerate(probs_by_status)
    ]
    expected += [("forest", "missing", 1, 0, 7), ("forest", "unknown_id", 1, 0, 99)]
    expected += [(model, "missing", 8, 0, 0) for model in ("boosting", "adaboost")]
    rows = report(
        "probability_store_audit", model_scores=scores, output_template=template
    )
    assert_same_rows(rows, expected)


def test_map_at_5_for_original_and_shifted_predictions(report):
    """The top five predictions are 1 2 3 4 5, and the shifted predictions are 0 1 2 3 4."""
    probs = [0.01, 0.30, 0.25, 0.20, 0.12, 0.08, *[0.05] * 94]
    log = [
        line(line_no, hotel_cluster=label) for line_no, label in enumerate([1, 3, 0])
    ]
    scores = [
        {"line_no": line_no, "model": "forest", "probs": probs}
        for line_no in (0, 1, 2, 2, 9)
    ]
    rows = report("model_map_at_5", search_log=log, validation_scores=scores)
    assert_same_rows(
        rows, [("forest", 3, (1 + 1 / 3) / 3, (1 / 2 + 1 / 4 + 1) / 3, 2 / 3)]
    )
