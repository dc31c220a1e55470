"""Consecutive global row numbers without a single-partition window.

Rows are split into range buckets of similar size. One count gives each bucket's offset, and a
window numbers the rows within it. `MAX_BUCKETS` bounds the size of the broadcast offset table.
"""

import math
from bisect import bisect_left
from collections.abc import Sequence
from itertools import accumulate

import numpy as np
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shortlist.arrays import list_array_to_matrix
from shortlist.functions.keys import lane
from shortlist.schema import INT, LONG, struct_of
from shortlist.session import get_shuffle_partitions, create_local_df

MAX_BUCKETS = 16_384
_BUCKET = "_bucket"


def assign_row_ids(df: DataFrame, key: str, output_col: str = "row_no") -> DataFrame:
    """Assign consecutive row numbers from 0, ordered by the unique numeric column `key`."""
    return _number_bucketed_rows(_bucket_by_quantile(df, key), [key], output_col)


def take_first_n_rows(
    df: DataFrame, n: int, key: str, output_col: str = "row_no"
) -> DataFrame:
    """Return the first `n` rows by `key`, numbered, avoiding the single partition of `limit`.

    The input is first filtered to the buckets that contain those rows, so they span many buckets
    even when they are a small fraction of the table.
    """
    while True:
        bucketed_df = _bucket_by_quantile(df, key)
        bucket_stats = sorted(
            bucketed_df.groupBy(_BUCKET).agg(F.count("*"), F.max(key)).collect()
        )
        end_offsets = list(accumulate(size for _, size, _ in bucket_stats))
        last_index = bisect_left(end_offsets, n)
        if (
            last_index == len(end_offsets)
            or 2 * end_offsets[last_index] > end_offsets[-1]
        ):
            return _number_bucketed_rows(
                bucketed_df, [key], output_col, stop_at=n
            ).filter(F.col(output_col) < n)
        df = df.filter(F.col(key) <= bucket_stats[last_index][2])


def number_by_digest(
    df: DataFrame,
    digest: Column,
    key: str,
    output_col: str,
    spread: float = 1.0,
    narrow: bool = False,
) -> DataFrame:
    """Assign row numbers from 0, ordered by a hexadecimal `digest` and then by ascending `key`.

    Digests are uniform, so their leading digits give balanced buckets without scanning the data.
    `spread` is the fraction of the digest range, from its low end, that the rows occupy.

    Digests are incompressible and would double the shuffle size of narrow rows. With `narrow`, the
    digest is dropped before the shuffle and recomputed for the sort.
    """
    num_buckets = _get_bucket_count(df)
    position = F.conv(F.substring("_digest", 1, 8), 16, 10).cast("long") / 16**8
    bucket = F.least(
        F.floor(position * (num_buckets / (spread or 1))), F.lit(num_buckets - 1)
    ).cast("int")
    bucketed_df = df.withColumn("_digest", digest).withColumn(_BUCKET, bucket)
    if narrow:
        return _number_bucketed_rows(
            bucketed_df.drop("_digest"),
            [F.unhex(digest), key],
            output_col,
            shuffle_first=True,
        )
    # Binary digests sort in the same order as hex strings at half the shuffle size.
    compact_df = bucketed_df.withColumn("_digest", F.unhex("_digest"))
    return _number_bucketed_rows(compact_df, ["_digest", key], output_col).drop(
        "_digest"
    )


def _get_bucket_count(df: DataFrame) -> int:
    return min(4 * get_shuffle_partitions(df.sparkSession), MAX_BUCKETS)


def _bucket_by_quantile(df: DataFrame, key: str) -> DataFrame:
    num_buckets = _get_bucket_count(df)
    probabilities = (np.arange(num_buckets) + 0.5) / num_buckets
    probabilities_sql = ", ".join(f"{probability}D" for probability in probabilities)
    sketch = F.expr(
        f"approx_percentile(double(`{key}`), array({probabilities_sql}), {2 * num_buckets})"
    )
    grouped = df.select(key, lane().alias("_lane")).groupBy("_lane")
    group_stats = grouped.agg(
        sketch.alias("quantiles"), F.count("*").alias("size")
    ).toArrow()
    edges = [0.0]
    if len(group_stats):
        weights = np.repeat(group_stats["size"].to_numpy(), num_buckets)
        quantiles = list_array_to_matrix(group_stats["quantiles"]).ravel()
        edges = np.quantile(
            quantiles, probabilities, weights=weights, method="inverted_cdf"
        ).tolist()
    splits = [-math.inf, *sorted(set(edges)), math.inf]
    bucketed_df = Bucketizer(splits=splits, inputCol=key, outputCol=_BUCKET).transform(
        df
    )
    return bucketed_df.withColumn(_BUCKET, F.col(_BUCKET).cast("int"))


def _number_bucketed_rows(
    bucketed_df: DataFrame,
    order_by: Sequence[str | Column],
    output_col: str,
    stop_at: float = math.inf,
    shuffle_first: bool = False,
) -> DataFrame:
    """Number rows by bucket, then by `order_by`, dropping buckets that start at or after `stop_at`.

    With `shuffle_first`, buckets are assigned to partitions round-robin before `order_by` is
    evaluated and the offsets are joined.
    """
    sizes = sorted(bucketed_df.groupBy(_BUCKET).count().collect())
    starts = accumulate((size for _, size in sizes), initial=0)
    offsets = [
        (bucket, start) for (bucket, _), start in zip(sizes, starts) if start < stop_at
    ]
    offsets_df = create_local_df(
        bucketed_df.sparkSession, offsets, struct_of(_bucket=INT, _offset=LONG)
    )

    if shuffle_first:
        bucketed_df = bucketed_df.repartitionById(
            get_shuffle_partitions(bucketed_df.sparkSession), _BUCKET
        )
    bucket_row_number = F.row_number().over(
        Window.partitionBy(_BUCKET).orderBy(*order_by)
    )
    return (
        bucketed_df.join(F.broadcast(offsets_df), _BUCKET)
        .withColumn(output_col, F.col("_offset") + bucket_row_number - 1)
        .drop(*offsets_df.columns)
    )
