"""Tests for column expressions against hand-computed values."""

import math
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from shortlist.functions import dates, lists, text, vectors, weights
from shortlist.schema import DOUBLE, INT, TEXT, TIME
from tests.helpers import evaluate_expression


def vector(*values):
    return F.array(*map(F.lit, values)).cast("array<double>")


def timestamp_literal(value: str):
    return F.lit(value).cast("timestamp_ntz")


@pytest.mark.parametrize(
    ("written", "index"),
    [("2013-01-01", 1), ("2012-12-31 23:59:59", 0), ("2011-11-05", -13)],
)
def test_month_index_counts_calendar_months_from_the_epoch(spark, written, index):
    assert (
        evaluate_expression(spark, dates.month_index(timestamp_literal(written)))
        == index
    )
    assert (
        str(evaluate_expression(spark, dates.month_start(F.lit(index))))
        == f"{written[:7]}-01"
    )


def test_lead_time_ignores_daylight_saving_gap(spark):
    lead_time = dates.lead_time(
        timestamp_literal("2013-03-10 02:30:00"), F.lit(date(2013, 3, 11))
    )
    assert evaluate_expression(spark, lead_time) == pytest.approx(21.5 / 24)


@pytest.mark.parametrize(
    ("weighting", "month", "is_booking", "hundredths"),
    [
        (weights.RECENCY, 2, 1, 8240),
        (weights.RECENCY, -5, 0, 7500),
        (weights.FLAT, 9, 1, 856),
        (weights.BY_MONTH, -3, 1, -300),
    ],
)
def test_event_weight(spark, weighting, month, is_booking, hundredths):
    weight = weights.event_weight(F.lit(month), F.lit(is_booking), weighting)
    assert evaluate_expression(spark, weight) == hundredths


def test_affinity_score_of_twenty_clicks_equals_three_bookings(spark):
    click_score = weights.affinity_score(F.lit(0), F.lit(20))
    assert evaluate_expression(
        spark, click_score == weights.affinity_score(F.lit(3), F.lit(3))
    )


def test_weight_with_more_than_two_decimals_is_rejected(spark):
    with pytest.raises(ValueError, match="two decimals"):
        weights.hundredths(0.125)


@pytest.mark.parametrize(
    ("data_type", "written", "value"),
    [
        (INT, "-007", -7),
        *(
            (INT, written, None)
            for written in ("", "+1", " 1", "1\n", "2.0", "１", "2147483648")
        ),
        (DOUBLE, "5.5000", 5.5),
        *((DOUBLE, written, None) for written in ("1e3", ".5", "NaN", "9" * 400)),
        (TIME, "2013-03-10 02:30:00", datetime(2013, 3, 10, 2, 30)),
        *(
            (TIME, written, None)
            for written in ("2013-02-29 10:00:00", "2013-03-10T02:30:00")
        ),
        (TEXT, " ", " "),
        (TEXT, "", None),
    ],
)
def test_strict_parsing_requires_exact_format(spark, data_type, written, value):
    assert (
        evaluate_expression(spark, text.parse_strictly(F.lit(written), data_type))
        == value
    )


@pytest.mark.parametrize(
    ("matches", "expected"),
    [
        (" 30 10 2", "30 10 2 5 6"),
        (None, "10 5 6 7 8"),
        (" 30 10 2 71 72", "30 10 2 71 72"),
    ],
)
def test_backfill_puts_matches_first(spark, matches, expected):
    primary, fallback = (
        lists.parse_ranked_list(F.lit(raw)) for raw in (matches, "10 5 6 7 8")
    )
    assert (
        evaluate_expression(
            spark, lists.format_ranked_list(lists.backfill(primary, fallback))
        )
        == expected
    )


def test_parse_ranked_list_drops_invalid_and_duplicate_clusters(spark):
    parsed = lists.parse_ranked_list(F.lit(" 7  07 nan 100 7.0 1\t2 -1 99 "))
    assert evaluate_expression(spark, parsed) == [7, 99]


def test_ordered_distinct_keeps_first_item_per_key(spark):
    items = F.array(*map(F.lit, ["b", "A", None, "a", "b", "B", "c"]))
    assert evaluate_expression(spark, lists.ordered_distinct(items)) == [
        "b",
        "A",
        "a",
        "B",
        "c",
    ]
    assert evaluate_expression(spark, lists.ordered_distinct(items, key=F.lower)) == [
        "b",
        "A",
        "c",
    ]


def test_l1_normalize_uses_absolute_values_and_preserves_zero_vectors(spark):
    assert evaluate_expression(spark, vectors.l1_normalize(vector(3, -1, 0))) == [
        0.75,
        -0.25,
        0,
    ]
    assert evaluate_expression(spark, vectors.l1_normalize(vector(0, 0, 0))) == [
        0,
        0,
        0,
    ]


@pytest.mark.parametrize(
    ("shares", "blend", "ranking"),
    [
        ((0.44, 0.55, 0.01), [0.517, 0.308, 0.165], [0, 1, 2]),
        ((0, 0.55, 0.01), [0.165, 0.220, 0.165], [1, 0, 2]),
    ],
)
def test_blended_probabilities_and_ranking(spark, shares, blend, ranking):
    predictions = [vector(8, 2, 0), vector(0.3, 0.4, 0.3), vector(0, 0, 0)]
    blended = vectors.blend_probabilities(predictions, shares, length=3)
    assert evaluate_expression(spark, blended) == pytest.approx(blend)
    assert (
        evaluate_expression(spark, vectors.top_k_classes(blended, length=3)) == ranking
    )


def test_off_by_one_top_k_starts_with_least_likely_cluster(spark):
    ranking = vectors.ranked_classes(
        vector(0.05, 0.30, 0.25, 0.20, 0.12, 0.08), length=6
    )
    assert evaluate_expression(spark, lists.off_by_one_top_k(ranking)) == [
        0,
        1,
        2,
        3,
        4,
    ]


@pytest.mark.parametrize(
    "values", [(1,), (1, 2, 3), (1, None), (1, math.nan), (-math.inf, 1)]
)
def test_invalid_vectors_fail_validation(spark, values):
    assert (
        evaluate_expression(spark, vectors.is_valid_vector(vector(*values), length=2))
        is False
    )
