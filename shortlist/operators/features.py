"""Model features: one vector per booking or request, with the same layout for both.

In order: the numeric search fields, the destination features (`traits`), the place's affinity for
each cluster, and seven date features. Missing and non-finite values are replaced with 0.
"""

from collections.abc import Sequence
from functools import reduce
from itertools import starmap

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shortlist.functions import dates
from shortlist.functions.vectors import zeros
from shortlist.operators.affinity import AFFINITIES
from shortlist.operators.joins import Lookup, lookup_join
from shortlist.schema import (
    CHECK_IN,
    CHECK_OUT,
    CLUSTER,
    DESTINATION,
    EVENT_TIME,
    FEATURES,
    ID,
    LINE_NO,
    N_CLUSTERS,
    PLACE,
    SEARCH_FIELDS,
    USER,
)
from shortlist.session import run_concurrently

RAW_FEATURES = tuple(
    f for f in SEARCH_FIELDS if f not in (EVENT_TIME, USER, CHECK_IN, CHECK_OUT)
)
DATE_FEATURES = (
    "srch_duration",
    "time_to_ci",
    "ci_month",
    "ci_day",
    "bk_month",
    "bk_day",
    "bk_hour",
)
# Vector indices of the place columns, which determine the destination features and affinities.
PLACE_POSITIONS = tuple(RAW_FEATURES.index(name) for name in PLACE)
TRAITS = "traits"
KIND = "kind"


def union_searches(**sources: DataFrame) -> DataFrame:
    """Union log events and requests as `kind`, `id`, the search fields and `hotel_cluster`.

    Log events use `line_no` as their `id`. The label is null for unlabelled sources.
    """

    def align_schema(kind: str, searches: DataFrame) -> DataFrame:
        id_column = LINE_NO if LINE_NO in searches.columns else ID
        label = (
            F.col(CLUSTER) if CLUSTER in searches.columns else F.lit(None).cast("int")
        )
        return searches.select(
            F.lit(kind).alias(KIND),
            F.col(id_column).alias(ID),
            *SEARCH_FIELDS,
            label.alias(CLUSTER),
        )

    return reduce(
        lambda left, right: left.unionByName(right),
        starmap(align_schema, sources.items()),
    )


def fill_dates(searches: DataFrame) -> DataFrame:
    """Repair and parse the stay dates. Missing or invalid dates and times default to 1970-01-01."""
    default_date = F.lit(dates.MISSING_DATE)
    check_in = dates.parse_date(dates.repair_date(F.col(CHECK_IN)))
    return searches.withColumns(
        {
            EVENT_TIME: F.coalesce(EVENT_TIME, default_date.cast("timestamp_ntz")),
            CHECK_IN: F.coalesce(check_in, default_date.cast("date")),
            CHECK_OUT: F.coalesce(
                dates.parse_date(F.col(CHECK_OUT)), default_date.cast("date")
            ),
        }
    )


def add_date_features(searches: DataFrame) -> DataFrame:
    """Apply `fill_dates` and add the `DATE_FEATURES` columns, which are never null."""
    event_time = F.col(EVENT_TIME)
    check_in = F.col(CHECK_IN)
    return fill_dates(searches).withColumns(
        {
            "srch_duration": dates.stay_duration(check_in, F.col(CHECK_OUT)),
            "time_to_ci": dates.lead_time(event_time, check_in),
            **dates.extract_date_parts(event_time, check_in),
        }
    )


class FeatureBuilder:
    """Builds feature vectors for searches from `affinity_vectors` and the destinations table.

    Both tables grow with the log, so each is counted once and broadcast only if it is small enough.
    Otherwise a shuffle join is used, salting the few hot places that account for most searches.
    """

    def __init__(
        self, affinity: DataFrame, destinations: DataFrame, keys: Sequence[str] = PLACE
    ):
        self.trait_names = [
            column for column in destinations.columns if column != DESTINATION
        ]
        traits = destinations.selectExpr(
            f"bigint({DESTINATION}) AS {DESTINATION}",
            f"{_null_filled_array_sql(self.trait_names)} AS {TRAITS}",
        )
        self._lookups = run_concurrently(
            affinity.sparkSession,
            lambda: Lookup(traits, [DESTINATION]).measured(
                _estimate_row_bytes(len(self.trait_names))
            ),
            lambda: Lookup(affinity, keys).measured(_estimate_row_bytes(N_CLUSTERS)),
        )

    @property
    def names(self) -> list[str]:
        """The feature names, in vector order."""
        affinity_names = (f"aff_{cluster}" for cluster in range(N_CLUSTERS))
        return [*RAW_FEATURES, *self.trait_names, *affinity_names, *DATE_FEATURES]

    def build(
        self, searches: DataFrame, id_column: str, *keep_columns: str
    ) -> DataFrame:
        """Return exactly one row per search, with `id_column`, `keep_columns` and `features`."""
        return self.assemble(self.join(searches, id_column), id_column, *keep_columns)

    def join(self, searches: DataFrame, id_column: str) -> DataFrame:
        """Left join the destination's `traits` and the place's `affinities`; null if unmatched."""
        return lookup_join(searches, *self._lookups, spread_by=[id_column])

    def assemble(self, joined: DataFrame, *keep_columns: str | Column) -> DataFrame:
        """Select `keep_columns` and assemble the `features` vector from the output of `join`."""
        vector = F.concat(
            F.expr(_null_filled_array_sql(RAW_FEATURES)),
            F.coalesce(TRAITS, zeros(len(self.trait_names))),
            F.coalesce(AFFINITIES, zeros(N_CLUSTERS)),
            F.expr(_null_filled_array_sql(DATE_FEATURES)),
        )
        return add_date_features(joined).select(*keep_columns, vector.alias(FEATURES))


def _estimate_row_bytes(vector_length: int) -> int:
    """Return a size upper bound for a row of a few keys and a double vector, with null flags."""
    return 64 + 9 * vector_length


def _null_filled_array_sql(columns: Sequence[str]) -> str:
    cast_exprs = (f"double(`{column}`)" for column in columns)
    elements = ", ".join(
        f"if(abs({expr}) < double('inf'), {expr}, 0D)" for expr in cast_exprs
    )
    return f"CAST(array({elements}) AS array<double>)"
