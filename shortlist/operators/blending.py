"""Blend model probabilities and merge the result with the history matches."""

from collections.abc import Iterable, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from shortlist.arrays import list_array_to_matrix, compute_label_ranks
from shortlist.functions.lists import backfill
from shortlist.functions.vectors import (
    blend_probabilities,
    is_valid_vector,
    l1_normalize,
    top_k_classes,
    zeros,
)
from shortlist.operators.joins import align_by_id
from shortlist.operators.metrics import max_rank_points
from shortlist.operators.reduction import KeyedArrays, reduce_arrays
from shortlist.schema import (
    CLUSTER,
    CLUSTERS,
    DOUBLE,
    ID,
    INT,
    LIST_LENGTH,
    MODEL,
    PROBS,
    struct_of,
)
from shortlist.session import create_local_df


class BlendWeights(NamedTuple):
    """Each model's weight in the blend."""

    forest: float = 0.44
    boosting: float = 0.55
    adaboost: float = 0.01

    def percents(self) -> dict[str, int]:
        """Return the weights as integer percentages, keyed by `<model>_pct`."""
        return {
            f"{model}_pct": round(100 * weight)
            for model, weight in self._asdict().items()
        }


MODELS = BlendWeights._fields


def filter_valid_scores(scores: DataFrame) -> DataFrame:
    """Keep rows whose vector has one finite value per cluster. Does not deduplicate."""
    return scores.filter(is_valid_vector(F.col(PROBS)))


def pivot_scores_by_model(
    scores: DataFrame, id_columns: Sequence[str] = (ID,), models: Sequence[str] = MODELS
) -> DataFrame:
    """Pivot `scores` to one row per id and one column per model, holding a valid vector or null.

    Duplicate rows do not affect the result, so this also works as a streaming aggregation.
    """
    return scores.groupBy(*id_columns).agg(*_model_vectors(models))


def blend(weights: BlendWeights = BlendWeights()) -> Column:
    """Return the blended probability vector for a `pivot_scores_by_model` row."""
    return blend_probabilities([F.col(model) for model in MODELS], weights)


def add_blend(vectors: DataFrame, weights: BlendWeights = BlendWeights()) -> DataFrame:
    """Add the blend's top `clusters`, its `top_score` and the number of non-null `models`."""
    model_count = sum(F.col(model).isNotNull().cast("int") for model in MODELS)
    blended = F.col("_blend")
    return (
        vectors.withColumn("_blend", blend(weights))
        .withColumns(
            {
                CLUSTERS: top_k_classes(blended),
                "top_score": F.array_max(blended),
                "models": model_count,
            }
        )
        .drop("_blend")
    )


def blend_scores_for_ids(
    ids: DataFrame, scores: DataFrame, weights: BlendWeights = BlendWeights()
) -> DataFrame:
    """Apply `add_blend` for every row of `ids`, treating missing or invalid vectors as zeros."""
    # Union the ids into the same aggregation as the vectors to avoid joining wide rows.
    unioned = scores.unionByName(
        ids.withColumn("_wanted", F.lit(True)), allowMissingColumns=True
    )
    is_requested = F.max("_wanted").alias("_wanted")
    vectors = unioned.groupBy(*ids.columns).agg(*_model_vectors(MODELS), is_requested)
    return add_blend(vectors.filter("_wanted").drop("_wanted"), weights)


def final_lists(
    matches: DataFrame, blended: DataFrame, id_columns: Sequence[str] = (ID,)
) -> DataFrame:
    """Return `matched`, `blended` and the backfilled matches as `clusters`, per `blended` row."""
    joined = align_by_id(
        blended.select(*id_columns, F.col(CLUSTERS).alias("blended")),
        matches.select(*id_columns, F.col(CLUSTERS).alias("matched")),
        on=id_columns,
    )
    merged = backfill(F.col("matched"), F.col("blended"))
    return joined.select(*id_columns, "matched", "blended", merged.alias(CLUSTERS))


def grid_search_weights(
    examples: DataFrame,
    weight_grid: Sequence[Sequence[int]],
    models: Sequence[str] = MODELS,
) -> DataFrame:
    """Return the blend's `map_at_5` and an `is_best` flag for each set of percentage weights.

    `examples` has the `pivot_scores_by_model` columns and the `hotel_cluster` label. It is scanned
    once: each task evaluates the whole grid on its rows and emits one partial sum per weight set.
    """
    weight_matrix = np.array(weight_grid) / 100
    max_points = max_rank_points()

    def evaluate_grid(batch: pa.RecordBatch) -> KeyedArrays:
        vectors = [list_array_to_matrix(batch[model]) for model in models]
        labels = batch[CLUSTER].to_numpy()
        for index, weights in enumerate(weight_matrix):
            blended = sum(weight * vector for weight, vector in zip(weights, vectors))
            ranks = compute_label_ranks(blended, labels)
            hit_ranks = ranks[ranks <= LIST_LENGTH]
            yield index, np.array([(max_points // hit_ranks).sum(), len(labels)])

    normalised = (
        F.coalesce(l1_normalize(F.col(model)), zeros()).alias(model) for model in models
    )
    totals = reduce_arrays(
        examples.select(CLUSTER, *normalised), evaluate_grid, 2 * len(weight_grid)
    )
    best_points = max((points for points, _ in totals.values()), default=None)

    def compute_metrics(index: int) -> tuple[float | None, bool]:
        if not totals:
            return None, False
        points, count = totals[index]
        return points / (count * max_points), bool(points == best_points)

    weight_fields = {f"{model}_pct": INT for model in models}
    schema = struct_of(**weight_fields, map_at_5=DOUBLE, is_best=BooleanType())
    rows = [
        (*weights, *compute_metrics(index)) for index, weights in enumerate(weight_grid)
    ]
    return create_local_df(examples.sparkSession, rows, schema)


def _model_vectors(models: Iterable[str]) -> list[Column]:
    probs = F.col(PROBS)
    is_valid = is_valid_vector(probs)
    return [
        F.first(
            F.when((F.col(MODEL) == model) & is_valid, probs), ignorenulls=True
        ).alias(model)
        for model in models
    ]
