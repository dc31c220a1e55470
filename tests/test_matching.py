"""Tests for history matching and place affinity on a small log with hand-computed results."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from shortlist.functions.weights import FLAT
from shortlist.operators import affinity
from shortlist.operators.matching import CITY_DISTANCE_TABLE, Matcher, ScoreTable, Tier
from shortlist.plans.matching import history_match
from shortlist.schema import CITY, DISTANCE, PLACE, USER
from tests.helpers import (
    assert_same_rows,
    read_csv_parts,
    line,
    make_log_df,
    request,
    make_request_df,
    write_tables,
)

KEYS = (USER, CITY, DISTANCE, *PLACE)

# Each entry is (month in 2013, join key values, is_booking, hotel_cluster).
LOG = [
    (1, (1, 10, 5.5, 100, 7, 70), 0, 2),
    (1, (2, 10, 5.5, 100, 7, 70), 1, 10),
    (3, (3, 10, 5.5, 100, 7, 70), 0, 30),
    (2, (1, 20, None, 100, 7, 70), 1, 40),
    (5, (1, 20, None, 100, 7, 70), 0, 2),
    (4, (1, 10, 9.0, 100, 7, 70), 0, 50),
    (1, (4, 10, 1.0, 200, None, None), 0, 60),
    (6, (5, 30, 2.0, 100, 7, 70), 0, 30),
    (5, (5, 30, 2.0, 100, 7, 70), 0, 71),
    (4, (5, 30, 2.0, 100, 7, 70), 0, 72),
    (3, (5, 30, 2.0, 100, 7, 70), 0, 50),
    (2, (5, 30, 2.0, 100, 7, 70), 0, 74),
]
CASES = {
    "ties follow text order": ((9, 10, 5.5, 100, 7, 70), "30 10 2"),
    "a booking beats a later click": ((1, 20, None, 100, 7, 70), "40 2 50"),
    "a visit from the same city blocks the third tier": ((1, 10, 7.7, 100, 7, 70), ""),
    "null keys match, and don't block": ((4, 10, 3.3, 200, None, None), "60"),
    "repeats are dropped and the list is cut": (
        (5, 10, 5.5, 100, 7, 70),
        "30 10 2 71 72",
    ),
    "the third tier gives at most four": ((5, None, None, 100, 7, 70), "30 71 72 50"),
    "a repeat pulls in no further cluster": ((5, 10, 9.0, 100, 7, 70), "50 30 71 72"),
    "a request without any key is still answered": ((None,) * 6, ""),
}
LINES = [
    line(
        line_no,
        date_time=datetime(2013, month, 9),
        is_booking=is_booking,
        hotel_cluster=cluster,
        **dict(zip(KEYS, keys)),
    )
    for line_no, (month, keys, is_booking, cluster) in enumerate(LOG)
]
REQUESTS = [
    request(n, **dict(zip(KEYS, keys))) for n, (keys, _) in enumerate(CASES.values())
]


def test_history_match_overwrites_lists_and_tier_report_on_rerun(
    spark, tmp_path, awkward_dir
):
    data_dir = write_tables(
        tmp_path / "in", search_log=LINES, search_requests=REQUESTS[::-1]
    )
    output_dir = tmp_path / "out"
    history_match(spark, awkward_dir, output_dir)
    (output_dir / "notes.txt").write_text("not the job's")
    lists_by_id = dict(history_match(spark, data_dir, output_dir).collect())

    expected = {case: clusters for case, (_, clusters) in CASES.items()}
    assert {
        case: lists_by_id[request_id] for request_id, case in enumerate(CASES)
    } == expected
    expected_rows = [
        [str(request_id), clusters]
        for request_id, clusters in enumerate(expected.values())
    ]
    assert read_csv_parts(output_dir / "match_lists") == (
        ["id", "hotel_cluster"],
        expected_rows,
    )
    assert [
        count for _, _, count, _ in read_csv_parts(output_dir / "tier_totals")[1]
    ] == ["7", "2", "11"]
    assert (output_dir / "notes.txt").exists()


def test_merged_partial_scores_match_full_aggregation(spark):
    matcher = Matcher()
    partial_scores = [
        matcher.scores(make_log_df(spark, batch))
        for batch in (LINES[:2], LINES[2:], LINES)
    ]
    merged_df = affinity.merge_counts(
        *partial_scores, keys=[*matcher.keys, "hotel_cluster"]
    )
    assert_same_rows(
        merged_df.collect(), matcher.scores(make_log_df(spark, LINES * 2)).collect()
    )


def test_matcher_supports_custom_tiers(spark):
    market_table = ScoreTable(
        "market", ("hotel_market",), FLAT, present=("hotel_market",)
    )
    matcher = Matcher(
        (Tier(CITY_DISTANCE_TABLE, limit=1), Tier(market_table, limit=3)), length=3
    )
    matches_df = matcher.match(
        make_log_df(spark, LINES), make_request_df(spark, REQUESTS[:1])
    )
    assert matches_df.first()["clusters"] == [30, 10, 40]


def test_matcher_rejects_tiers_sharing_a_score_table():
    with pytest.raises(ValueError, match="name of its own"):
        Matcher(
            (Tier(CITY_DISTANCE_TABLE, limit=1), Tier(CITY_DISTANCE_TABLE, limit=2))
        )


def test_affinities_are_normalised_per_place(spark):
    vectors = affinity.affinity_vectors(
        affinity.count_bookings(make_log_df(spark, LINES))
    )
    (place,) = vectors.collect()
    cluster_scores = {
        10: 1,
        40: 1,
        2: 0.3,
        30: 0.3,
        50: 0.3,
        71: 0.15,
        72: 0.15,
        74: 0.15,
    }
    assert place["affinities"] == pytest.approx(
        [cluster_scores.get(n, 0) / 3.35 for n in range(100)]
    )
    pivot_row = (
        affinity.affinity_pivot(vectors).select("aff_0", F.round("aff_10", 6)).first()
    )
    assert tuple(pivot_row) == (None, 0.298507)
