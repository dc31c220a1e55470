"""Ranking metrics for cases with a single ground-truth cluster."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shortlist.functions.lists import list_position
from shortlist.schema import CLUSTER, LIST_LENGTH


def max_rank_points(k: int = LIST_LENGTH) -> int:
    """Return the points for a hit at rank 1, scaled so every rank up to `k` scores an integer."""
    return math.lcm(*range(1, k + 1))


def rank_points(position: Column, k: int = LIST_LENGTH) -> Column:
    """Return `max_rank_points(k) / position` for positions 1 to `k`, else 0. Sums are exact."""
    return F.when(
        position.between(1, k), (max_rank_points(k) / position).cast("long")
    ).otherwise(0)


def map_at_k(position: Column, k: int = LIST_LENGTH) -> Column:
    """Compute MAP@k, the mean of 1 / position with 0 for a miss. Null positions are ignored."""
    return F.try_divide(
        F.sum(rank_points(position, k)), F.count(position) * max_rank_points(k)
    )


def list_quality_aggregates(
    predictions: Column, condition: Column | None = None, label_col: str = CLUSTER
) -> list[Column]:
    """Build aggregates that evaluate ranked `predictions`, optionally filtered by `condition`.

    The aggregates are `cases`, `answered` (cases with a non-empty list), `hits` and `map_at_5`.
    """
    is_included = F.lit(True) if condition is None else condition
    position = list_position(predictions, F.col(label_col))
    case_count = F.count_if(is_included)
    total_points = F.sum(F.when(is_included, rank_points(position)))
    return [
        case_count.alias("cases"),
        F.count_if(is_included & (F.size(predictions) > 0)).alias("answered"),
        F.count_if(is_included & (position > 0)).alias("hits"),
        F.try_divide(total_points, case_count * max_rank_points()).alias("map_at_5"),
    ]


def compare_lists(
    cases_df: DataFrame, rankings: Mapping[str, Column], name_col: str
) -> DataFrame:
    """Return one row of `list_quality_aggregates` per ranking, identified by `name_col`."""
    report_rows = [
        [F.lit(name).alias(name_col), *list_quality_aggregates(ranking)]
        for name, ranking in rankings.items()
    ]
    return aggregate_report_rows(cases_df, report_rows)


def aggregate_report_rows(
    df: DataFrame, report_rows: Sequence[Sequence[Column]]
) -> DataFrame:
    """Aggregate `df` once, returning one row per sequence of named aggregates in `report_rows`.

    Unlike a grouped aggregation, this returns every report row even if no input contributes to it.
    """
    report_array = F.array(*(F.struct(*row) for row in report_rows))
    return df.agg(report_array.alias("report")).select(F.inline("report"))
