"""Place affinity: how strongly the clicks and bookings at a place favour each cluster.

All metrics derive from counts per place and cluster. These are pre-aggregated before the shuffle
and leave at most one row per place and cluster, so downstream windows and arrays stay small.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from shortlist.functions.keys import matches_null_pattern
from shortlist.functions.vectors import vector_sum, zeros
from shortlist.functions.weights import WEIGHT_SCALE, affinity_score
from shortlist.operators.joins import Lookup, lookup_join
from shortlist.operators.metrics import max_rank_points, rank_points
from shortlist.operators.ranking import cluster_rank, top_k_per_key
from shortlist.schema import (
    CLUSTER,
    CLUSTERS,
    DOUBLE,
    ID,
    INT,
    IS_BOOKING,
    LIST_LENGTH,
    LONG,
    N_CLUSTERS,
    PLACE,
    project_log_schema,
    struct_of,
)
from shortlist.session import get_shuffle_partitions, create_local_df

AFFINITIES = "affinities"
BOOKING_COUNTS_SCHEMA = project_log_schema(
    *PLACE, CLUSTER, bookings=LONG, event_count=LONG
)
AFFINITY_VECTORS_SCHEMA = project_log_schema(*PLACE, affinities=ArrayType(DOUBLE))


def count_bookings(
    events: DataFrame, keys: Sequence[str] = (*PLACE, CLUSTER)
) -> DataFrame:
    """Aggregate `bookings` and `event_count` per key, dropping events with a null key column."""
    return (
        events.dropna(subset=list(keys))
        .groupBy(*keys)
        .agg(F.sum(IS_BOOKING).alias("bookings"), F.count("*").alias("event_count"))
    )


def merge_counts(
    *tables: DataFrame, keys: Sequence[str] = (*PLACE, CLUSTER)
) -> DataFrame:
    """Union count tables and sum every non-key column per key."""
    unioned = reduce(lambda left, right: left.unionByName(right), tables)
    sums = (
        F.sum(column).alias(column) for column in unioned.columns if column not in keys
    )
    return unioned.groupBy(*keys).agg(*sums)


def worth() -> Column:
    """Return the exact affinity score, in hundredths, of a `count_bookings` row."""
    return affinity_score(F.col("bookings"), F.col("event_count"))


def group_share(value: Column, keys: Sequence[str] = PLACE) -> Column:
    """Divide `value` by its sum over rows with the same `keys`; null if the sum is zero."""
    return F.try_divide(value, F.sum(value).over(Window.partitionBy(*keys)))


def add_cluster_shares(counts: DataFrame) -> DataFrame:
    """Add `score` and each cluster's share of its place's bookings, events and score."""
    return counts.withColumns(
        {
            "score": worth() / WEIGHT_SCALE,
            "booking_share": group_share(F.col("bookings")),
            "event_share": group_share(F.col("event_count")),
            "affinity": group_share(worth()),
        }
    )


def accumulate_batch_counts(
    prior_counts: DataFrame, batch_counts: DataFrame
) -> DataFrame:
    """Return cumulative counts as of the end of each batch, for the places booked in that batch.

    `batch_counts` is `count_bookings` per `batch_no`; `prior_counts` predates the first batch.
    """
    booked_places = (
        batch_counts.filter(F.col("bookings") > 0).select(*PLACE, "batch_no").distinct()
    )
    deltas = batch_counts.unionByName(prior_counts.withColumn("batch_no", F.lit(-1)))
    output_keys = booked_places.join(
        deltas.select(*PLACE, CLUSTER).distinct(), list(PLACE)
    )
    cumulative_window = Window.partitionBy(*PLACE, CLUSTER).orderBy("batch_no")
    sums = {
        name: F.sum(name).over(cumulative_window)
        for name in ("bookings", "event_count")
    }
    return (
        deltas.unionByName(
            output_keys.withColumn("is_asked", F.lit(True)), allowMissingColumns=True
        )
        .withColumns(sums)
        .filter(F.col("is_asked") & (F.col("event_count") > 0))
        .drop("is_asked")
    )


def affinity_vectors(
    counts: DataFrame, n_clusters: int = N_CLUSTERS, keys: Sequence[str] = PLACE
) -> DataFrame:
    """Build a dense `affinities` vector per place: each cluster's score share, or 0 if unseen.

    Each share is a single division of two integers, so equal fractions give identical values.
    """
    places = counts.groupBy(*keys).agg(
        F.sort_array(F.collect_list(F.struct(CLUSTER, worth().alias("worth")))).alias(
            "seen"
        ),
        F.sum(worth()).alias("total"),
    )

    def left_pad_share(entry: Column, index: Column) -> Column:
        """Return a cluster's share, preceded by a zero for each unseen cluster just before it."""
        previous_cluster = F.coalesce(F.get("seen", index - 1)[CLUSTER], F.lit(-1))
        share = entry["worth"] / F.col("total")
        return F.concat(zeros(entry[CLUSTER] - previous_cluster - 1), F.array(share))

    trailing_zeros = zeros(n_clusters - 1 - F.element_at("seen", -1)[CLUSTER])
    shares = F.concat(F.flatten(F.transform("seen", left_pad_share)), trailing_zeros)
    return places.select(*keys, shares.alias(AFFINITIES))


def affinity_pivot(vectors: DataFrame, n_clusters: int = N_CLUSTERS) -> DataFrame:
    """Expand `affinity_vectors` into one `aff_N` column per cluster; null for unseen clusters."""
    column_exprs = (
        f"nullif({AFFINITIES}[{n}], 0D) AS aff_{n}" for n in range(n_clusters)
    )
    return vectors.selectExpr(*PLACE, *column_exprs)


def rank_clusters_by_place(counts: DataFrame, k: int = LIST_LENGTH) -> DataFrame:
    """Return each place's `event_count` and top `k` `clusters`, breaking ties by lowest id.

    `top_affinity` is the top cluster's share of the place's score; `covered` is the top `k` share.
    """
    scored = counts.withColumn("score", worth())
    places = top_k_per_key(scored, PLACE, k, totals=["event_count", "score"])
    top_scores = F.col("best")["score"]
    return places.select(
        *PLACE,
        "event_count",
        F.col("best")[CLUSTER].alias(CLUSTERS),
        (top_scores[0] / F.col("score")).alias("top_affinity"),
        (vector_sum(top_scores) / F.col("score")).alias("covered"),
    )


def recommend_by_place(
    history: DataFrame, requests: DataFrame, id_column: str = ID
) -> DataFrame:
    """Return each request id with its place's `clusters` and `covered`; null for unseen places."""
    rankings = rank_clusters_by_place(count_bookings(history)).select(
        *PLACE, CLUSTERS, "covered"
    )
    places = requests.select(id_column, *PLACE)
    return lookup_join(places, Lookup(rankings, PLACE), spread_by=[id_column]).drop(
        *PLACE
    )


def get_popular_clusters(bookings: DataFrame, k: int = LIST_LENGTH) -> Column:
    """Return the `k` most booked clusters as an array literal, breaking ties by lowest id."""
    counts = bookings.groupBy(CLUSTER).count()
    top_clusters = [
        row[CLUSTER] for row in counts.orderBy(F.desc("count"), CLUSTER).take(k)
    ]
    return F.lit(top_clusters).cast("array<int>")


def leave_one_out(counts: DataFrame) -> DataFrame:
    """Compute each booked cluster's place affinity with and without one of its own bookings.

    Returns one row per place and booked cluster. `affinity` is its score share and `leads` is
    whether it ranks first; `affinity_without` and `leads_without` leave one booking out.
    """
    place_window = Window.partitionBy(*PLACE)
    rank_window = place_window.orderBy(worth().desc(), CLUSTER)
    rank_key = F.struct(worth().alias("worth"), (-F.col(CLUSTER)).alias("precedence"))
    ranked = counts.withColumns(
        {
            "total": F.sum(worth()).over(place_window),
            "leads": F.row_number().over(rank_window) == 1,
            "runner_up": F.lead(rank_key).over(rank_window),
        }
    )
    booking_score = affinity_score(F.lit(1), F.lit(1))
    remaining_score = worth() - booking_score
    runner_up = F.col("runner_up")
    keeps_rank = runner_up.isNull() | (
        rank_key.withField("worth", remaining_score) > runner_up
    )
    return ranked.filter(F.col("bookings") > 0).select(
        *PLACE,
        CLUSTER,
        (worth() / F.col("total")).alias("affinity"),
        F.try_divide(remaining_score, F.col("total") - booking_score).alias(
            "affinity_without"
        ),
        "leads",
        (F.col("leads") & (remaining_score > 0) & keeps_rank).alias("leads_without"),
    )


def cross_validate(
    events: DataFrame, n_folds: int, click_pcts: Sequence[int]
) -> DataFrame:
    """Evaluate the affinity ranking on each `fold`'s bookings, for each click weight in percent.

    Bookings with the same fold, place and cluster share a rank, so the events are aggregated once
    for all folds and weights, and only the counts are ranked. Only per-fold counts are shuffled;
    the training counts are summed from the other folds afterwards.
    """
    is_booking = F.col(IS_BOOKING) == 1
    fold_counts = (
        F.count_if((F.col("fold") == fold) & condition).alias(f"{event_type}_{fold}")
        for event_type, condition in (("bookings", is_booking), ("clicks", ~is_booking))
        for fold in range(n_folds)
    )

    def build_fold_struct(fold: int) -> Column:
        train_folds = [i for i in range(n_folds) if i != fold]
        return F.struct(
            F.lit(fold).alias("fold"),
            F.col(f"bookings_{fold}").alias("cases"),
            sum((F.col(f"bookings_{i}") for i in train_folds), F.lit(0)).alias(
                "bookings"
            ),
            sum((F.col(f"clicks_{i}") for i in train_folds), F.lit(0)).alias("clicks"),
        )

    def build_rank_struct(click_pct: int) -> Column:
        score = F.col("bookings") * WEIGHT_SCALE + F.col("clicks") * click_pct
        rank = F.when(
            matches_null_pattern(PLACE) & (score > 0),
            cluster_rank([*PLACE, "fold"], score),
        )
        return F.struct(F.lit(click_pct).alias("click_pct"), rank.alias("position"))

    ranked = (
        events.groupBy(*PLACE, CLUSTER)
        .agg(*fold_counts)
        # Partitions sized from this compact input would be too large once rows are ranked per fold.
        .repartition(get_shuffle_partitions(events.sparkSession), *PLACE)
        .select(
            *PLACE, CLUSTER, F.inline(F.array(*map(build_fold_struct, range(n_folds))))
        )
        .withColumn("standings", F.array(*map(build_rank_struct, click_pcts)))
        .filter(F.col("cases") > 0)
        .select("fold", "cases", F.inline("standings"))
    )
    param_grid = create_local_df(
        events.sparkSession,
        [(click_pct, fold, 0) for click_pct in click_pcts for fold in range(n_folds)],
        struct_of(click_pct=INT, fold=INT, cases=LONG),
    )
    cases, rank = F.col("cases"), F.col("position")
    points = F.sum(cases * rank_points(rank))
    return (
        ranked.unionByName(param_grid, allowMissingColumns=True)
        .groupBy("click_pct", "fold")
        .agg(
            F.sum(cases).alias("cases"),
            F.sum(F.when(rank <= LIST_LENGTH, cases).otherwise(0)).alias("hits"),
            F.try_divide(points, F.sum(cases) * max_rank_points()).alias("map_at_5"),
        )
    )
