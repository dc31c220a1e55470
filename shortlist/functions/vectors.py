"""Expressions over probability vectors indexed by cluster id."""

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from shortlist.schema import LIST_LENGTH, N_CLUSTERS


def zeros(length: int | Column = N_CLUSTERS) -> Column:
    """Return a vector of zeros."""
    return F.array_repeat(F.lit(0.0), length)


def all_finite(vector: Column) -> Column:
    """Check that a non-empty vector has no null, NaN or infinite elements."""
    # `array_contains` is false only if the value is absent and no element is null. These three
    # functions support codegen, whereas `forall` would be interpreted element by element.
    no_null_or_nan = F.array_contains(vector, math.nan).eqNullSafe(False)
    return (
        no_null_or_nan
        & (F.array_min(vector) > -math.inf)
        & (F.array_max(vector) < math.inf)
    )


def is_valid_vector(vector: Column, length: int = N_CLUSTERS) -> Column:
    """Check that `vector` has exactly one finite value per cluster."""
    return vector.isNotNull() & (F.size(vector) == length) & all_finite(vector)


def vector_sum(vector: Column) -> Column:
    """Sum the elements from left to right."""
    return F.aggregate(vector, F.lit(0.0), lambda total, value: total + value)


def l1_norm(vector: Column) -> Column:
    """Return the sum of absolute values."""
    return F.aggregate(vector, F.lit(0.0), _add_magnitude)


def l1_normalize(vector: Column, weight: float = 1.0) -> Column:
    """Divide `vector` by its L1 norm and multiply by `weight`. A zero vector is unchanged."""

    def rescale(norm: Column) -> Column:
        scaled = F.transform(vector, lambda value: value / norm * weight)
        return F.when(norm > 0, scaled).otherwise(vector)

    # Rescale in the aggregate's finish function so the norm is computed once, not per element.
    return F.aggregate(vector, F.lit(0.0), _add_magnitude, rescale)


def blend_probabilities(
    vectors: Sequence[Column], weights: Sequence[float], length: int = N_CLUSTERS
) -> Column:
    """Return the weighted sum of the non-null, L1-normalized vectors, without renormalizing."""
    terms = [
        F.coalesce(l1_normalize(vector, weight), zeros(length))
        for vector, weight in zip(vectors, weights, strict=True)
        if weight
    ]
    if not terms:
        return zeros(length)
    return reduce(
        lambda total, term: F.zip_with(total, term, lambda a, b: a + b), terms
    )


def ranked_classes(vector: Column, length: int = N_CLUSTERS) -> Column:
    """Rank all clusters by descending value, breaking ties by lower cluster id."""
    entries = F.arrays_zip(
        vector.alias("value"),
        F.sequence(F.lit(length), F.lit(1)).alias("precedence"),
        F.sequence(F.lit(0), F.lit(length - 1)).alias("cluster"),
    )
    return F.sort_array(entries, asc=False)["cluster"]


def top_k_classes(
    vector: Column, k: int = LIST_LENGTH, length: int = N_CLUSTERS
) -> Column:
    """Return the top `k` clusters by descending value, breaking ties by lower cluster id."""
    return F.slice(ranked_classes(vector, length), 1, k)


def top_k_mass(vector: Column, k: int = LIST_LENGTH) -> Column:
    """Return the sum of the top `k` values divided by the L1 norm, or 0 for a zero vector."""
    top_values = F.slice(F.sort_array(vector, asc=False), 1, k)
    return F.coalesce(F.try_divide(vector_sum(top_values), l1_norm(vector)), F.lit(0.0))


def _add_magnitude(total: Column, value: Column) -> Column:
    return total + F.abs(value)
