"""Statistics for the `features` column: profiles, quantiles, correlations and split gains."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shortlist.arrays import list_array_to_matrix, map_vectors, matrix_to_list_array
from shortlist.operators.binning import MAX_BINS, fit_bins
from shortlist.operators.reduction import KeyedArrays, reduce_arrays
from shortlist.schema import CLUSTER, FEATURES, N_CLUSTERS
from shortlist.session import get_shuffle_partitions

FEATURE_NO = "feature_no"
# Target maximum number of bookings per feature value range during split search.
ROWS_PER_RANGE = 10_000


def profile_features(vectors: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute each feature's row count, zero count, min, max, mean and population stddev."""
    value = F.col("value")
    min_value, max_value = F.min(value), F.max(value)
    return (
        vectors.select(*by, F.posexplode(FEATURES).alias(FEATURE_NO, "value"))
        .groupBy(*by, FEATURE_NO)
        .agg(
            F.count("*").alias("vectors"),
            F.count_if(value == 0).alias("zeros"),
            min_value.alias("low"),
            max_value.alias("high"),
            F.avg(value).alias("mean"),
            F.when(min_value == max_value, 0.0)
            .otherwise(F.stddev_pop(value))
            .alias("spread"),
        )
    )


def compute_quantile_edges(
    vectors: DataFrame, n_bins: int = 32, accuracy: int = 1000
) -> DataFrame:
    """Estimate each feature's `edge` at quantile `edge_no / n_bins`, within `1 / accuracy` in rank.

    Each task keeps one mergeable quantile sketch per feature, and only the sketches are shuffled.
    """
    # Spark falls back to sort-based aggregation for sketches once a task has seen 128 groups.
    # Group the features into blocks to stay below that threshold.
    block_size = 4
    quantiles = F.lit([edge_no / n_bins for edge_no in range(1, n_bins)])
    block_starts = F.sequence(F.lit(0), F.size(FEATURES) - 1, F.lit(block_size))
    coalesced = vectors.coalesce(get_shuffle_partitions(vectors.sparkSession))
    values = coalesced.select(FEATURES, F.explode(block_starts).alias("first")).select(
        "first",
        *(
            F.get(FEATURES, F.col("first") + i).alias(f"value_{i}")
            for i in range(block_size)
        ),
    )
    sketches = (
        F.percentile_approx(f"value_{i}", quantiles, accuracy)
        for i in range(block_size)
    )
    return (
        values.groupBy("first")
        .agg(F.array(*sketches).alias("block"))
        .select("first", F.posexplode("block").alias("offset", "edges"))
        .select(
            (F.col("first") + F.col("offset")).alias(FEATURE_NO),
            F.posexplode("edges").alias("index", "edge"),
        )
        .select(FEATURE_NO, (F.col("index") + 1).alias("edge_no"), "edge")
    )


def compute_absolute_correlations(vectors: DataFrame, n_features: int) -> DataFrame:
    """Compute `abs_corr` for every pair `feature_a` < `feature_b`; null if either is constant.

    Each task computes a co-moment matrix, and the matrices are merged (Chan, Golub and LeVeque
    1979). Means are stored relative to an observed value of the feature, which avoids catastrophic
    cancellation at large offsets and gives exact zeros for constant features.
    """

    def compute_moments(batch: pa.RecordBatch) -> KeyedArrays:
        values = list_array_to_matrix(batch[FEATURES])
        shifted = values - values[0]
        mean = shifted.mean(axis=0)
        shifted -= mean
        yield 0, np.vstack(
            [np.full(n_features, len(values)), values[0], mean, shifted.T @ shifted]
        )

    def merge_moments(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        count, shift, mean, moments = np.split(left.reshape(-1, n_features), [1, 2, 3])
        right_count, right_shift, right_mean, right_moments = np.split(
            right.reshape(-1, n_features), [1, 2, 3]
        )
        delta = (right_shift - shift) + (right_mean - mean)
        right_weight = right_count / (count + right_count)
        moments = moments + right_moments + delta.T * delta * count * right_weight
        return np.vstack(
            [count + right_count, shift, mean + delta * right_weight, moments]
        ).ravel()

    size = (n_features + 3) * n_features
    totals = reduce_arrays(
        vectors.select(FEATURES), compute_moments, size, merge_moments
    )
    moments = totals.get(0, np.zeros(size)).reshape(-1, n_features)[3:]
    a, b = np.int32(np.triu_indices(n_features, 1))
    norms = np.sqrt(moments.diagonal())
    pairs = {
        "feature_a": a,
        "feature_b": b,
        "joint": moments[a, b],
        "scale": norms[a] * norms[b],
    }
    abs_corr = F.abs(F.try_divide("joint", "scale"))
    return vectors.sparkSession.createDataFrame(pa.table(pairs)).select(
        "feature_a",
        "feature_b",
        F.when(abs_corr > 1, 1.0).otherwise(abs_corr).alias("abs_corr"),
    )


def compute_best_split_gains(examples: DataFrame, n_features: int) -> DataFrame:
    """Compute each feature's exact `gain`: the largest Gini impurity decrease from a single split.

    A split's gain depends on its left-side cluster counts, a cumulative sum over the feature's
    sorted values. Values are partitioned into ranges so that no task sorts an entire feature.
    Each range is scanned independently, starting from the total counts of the preceding ranges.
    """
    feature_ids = examples.sparkSession.range(n_features)
    zero_gains = feature_ids.selectExpr(f"int(id) AS {FEATURE_NO}", "0D AS gain")
    totals = np.zeros(N_CLUSTERS)
    for cluster, count in examples.groupBy(CLUSTER).count().collect():
        totals[cluster] = count
    row_count = int(totals.sum())
    if not row_count:
        return zero_gains
    bins = fit_bins(examples, min(row_count // ROWS_PER_RANGE + 2, MAX_BINS))

    def assign_ranges(features: np.ndarray) -> pa.Array:
        return matrix_to_list_array(bins.encode(features).astype(np.int16))

    counts = (
        examples.withColumn(
            "ranges", map_vectors(assign_ranges, "array<short>", FEATURES)
        )
        .select(CLUSTER, "ranges", F.posexplode(FEATURES).alias(FEATURE_NO, "value"))
        .groupBy(
            FEATURE_NO,
            F.get("ranges", F.col(FEATURE_NO)).alias("range"),
            "value",
            CLUSTER,
        )
        .agg(F.count("*").cast("double").alias("rows"))
    )
    left_stats = _compute_left_split_stats(counts, bins.edges.shape[1], totals)

    # With L, R and T as the left, right and total cluster counts, sum(R^2) equals
    # sum(T^2) - 2 sum(T L) + sum(L^2).
    total_squares = float(totals @ totals)
    left_squares = F.col("squares")
    left_count = F.col("rows")
    right_squares = total_squares - 2 * F.col("products") + left_squares
    purity = left_squares / left_count + F.try_divide(
        right_squares, row_count - left_count
    )
    gain = (purity - total_squares / row_count) / row_count
    gains = left_stats.select(FEATURE_NO, gain.alias("gain"))
    return (
        gains.unionByName(zero_gains)
        .groupBy(FEATURE_NO)
        .agg(F.max("gain").alias("gain"))
    )


def _compute_left_split_stats(
    counts: DataFrame, n_ranges: int, totals: np.ndarray
) -> DataFrame:
    """Compute sum(L), sum(L^2) and sum(totals L) for cumulative cluster counts L at each value."""
    # Carry the counts of preceding ranges into each range as null-valued rows, which sort first.
    carry_window = Window.partitionBy(FEATURE_NO, CLUSTER).orderBy("range")
    last_range = F.lead("range", 1, n_ranges - 1).over(carry_window)
    later_ranges = F.when(
        F.col("range") < F.col("last"), F.sequence(F.col("range") + 1, "last")
    )
    prefix_counts = (
        counts.groupBy(FEATURE_NO, CLUSTER, "range")
        .agg(F.sum("rows").alias("rows"))
        .withColumns({"rows": F.sum("rows").over(carry_window), "last": last_range})
        .withColumn("range", F.explode(later_ranges))
        .drop("last")
    )
    cluster_window = Window.partitionBy(FEATURE_NO, "range", CLUSTER).orderBy("value")
    range_window = Window.partitionBy(FEATURE_NO, "range").orderBy("value")
    count = F.col("rows")
    return (
        counts.unionByName(prefix_counts, allowMissingColumns=True)
        .repartition(FEATURE_NO, "range")
        .withColumn(
            "square_step", count * (2 * F.sum(count).over(cluster_window) - count)
        )
        .select(
            FEATURE_NO,
            F.sum(count).over(range_window).alias("rows"),
            F.sum("square_step").over(range_window).alias("squares"),
            F.sum(count * F.get(F.lit(totals), F.col(CLUSTER)))
            .over(range_window)
            .alias("products"),
        )
    )
