"""Jobs that evaluate stored validation probabilities against the booked clusters."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shortlist.functions.lists import list_position, off_by_one_top_k
from shortlist.functions.vectors import ranked_classes
from shortlist.operators import blending
from shortlist.operators.blending import BlendWeights
from shortlist.operators.metrics import list_quality_aggregates, map_at_k
from shortlist.schema import (
    CLUSTER,
    CLUSTERS,
    COUNTRY,
    LINE_NO,
    LIST_LENGTH,
    MODEL,
    PROBS,
)
from shortlist.sources.tables import read_table

__all__ = ["blend_quality_by_segment", "blend_weight_search", "model_map_at_5"]

SEGMENTS = (CLUSTER, COUNTRY, "channel", "is_mobile", "is_package")
WEIGHT_STEP_PCT = 10


def model_map_at_5(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's MAP@5 and an off-by-one variant ranking its least likely cluster first.

    The variant is reported for comparison with scores that were computed that way.
    """
    scores = blending.filter_valid_scores(
        read_table(spark, data_dir, "validation_scores")
    )
    ranking, label = F.col("ranking"), F.col(CLUSTER)
    # Reduce the probability vectors to top-k lists before any shuffle.
    recommendations = scores.withColumn("ranking", ranked_classes(F.col(PROBS))).select(
        LINE_NO,
        MODEL,
        F.slice(ranking, 1, LIST_LENGTH).alias("best"),
        off_by_one_top_k(ranking).alias("shifted"),
    )
    positions = _join_ground_truth(recommendations.distinct(), data_dir).select(
        MODEL,
        list_position(F.col("best"), label).alias("position"),
        list_position(F.col("shifted"), label).alias("shifted"),
    )
    return positions.groupBy(MODEL).agg(
        F.count("*").alias("cases"),
        map_at_k(F.col("position")).alias("map_at_5"),
        map_at_k(F.col("shifted")).alias("shifted_map_at_5"),
        (F.count_if(F.col("position") > 0) / F.count("*")).alias("hit_rate"),
    )


def blend_quality_by_segment(
    spark: SparkSession, data_dir: str, weights: BlendWeights = BlendWeights()
) -> DataFrame:
    """Break the blend's MAP@5 down by cluster, country, channel, device and package."""
    segments = (
        F.struct(
            F.lit(name).alias("segment"),
            F.col(name).cast("long").alias("segment_value"),
        )
        for name in SEGMENTS
    )
    return (
        blending.add_blend(_load_validation_cases(spark, data_dir), weights)
        .select(CLUSTER, CLUSTERS, F.inline(F.array(*segments)))
        .groupBy("segment", "segment_value")
        .agg(*list_quality_aggregates(F.col(CLUSTERS)))
        .drop("answered")
    )


def blend_weight_search(
    spark: SparkSession, data_dir: str, weights: BlendWeights = BlendWeights()
) -> DataFrame:
    """Grid-search blend weights in 10% steps, plus `weights`, and flag the best by MAP@5."""
    steps = range(0, 101, WEIGHT_STEP_PCT)
    grid = [(a, b, 100 - a - b) for a in steps for b in steps if a + b <= 100]
    current_pcts = tuple(weights.percents().values())
    return blending.grid_search_weights(
        _load_validation_cases(spark, data_dir), sorted({*grid, current_pcts})
    )


def find_best_weights(spark: SparkSession, data_dir: str) -> BlendWeights:
    """Return the best grid search weights. Ties favour the default, then boosting, then forest."""
    rows = blend_weight_search(spark, data_dir).filter("is_best").collect()
    candidates = [
        BlendWeights(*(row[name] / 100 for name in BlendWeights().percents()))
        for row in rows
    ]

    def tie_break_key(weights: BlendWeights) -> tuple:
        return weights == BlendWeights(), weights.boosting, weights.forest

    return max(candidates, key=tie_break_key, default=BlendWeights())


def _load_validation_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    scores = read_table(spark, data_dir, "validation_scores")
    return _join_ground_truth(
        blending.pivot_scores_by_model(scores, [LINE_NO]), data_dir
    )


def _join_ground_truth(predictions: DataFrame, data_dir: str) -> DataFrame:
    return predictions.join(
        read_table(predictions.sparkSession, data_dir, "search_log"), LINE_NO
    )
