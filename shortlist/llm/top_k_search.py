"""Exact top-k inner product search of query batches against one `BlockIndex` per corpus segment."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from shortlist.llm.block_index import NO_SCORE, BlockIndex
from shortlist.llm.tasks import parse_arrow_schema

HIT_SCHEMA = "query_id long, vec_id long, score long"
# Vectors whose squared norm is below this have inner products that fit in 64 bits.
MAX_SQUARED_NORM = 9e18


def quantise(vector: str | Column, scale: float) -> Column:
    """Quantise each component x to floor(scale * x). Non-finite components become null."""

    def to_integer(component: Column) -> Column:
        scaled = component.cast("double") * scale
        return F.when(F.abs(scaled) < 2.0**62, F.floor(scaled))

    return F.transform(vector, to_integer)


def top_k_search(
    queries: DataFrame,
    corpus: DataFrame,
    k: int = 20,
    skip_own_id: bool = False,
    block_rows: int = 64,
    segment_rows: int = 8_192,
    batch_queries: int = 1_024,
) -> DataFrame:
    """Return up to `k` highest inner products per query, as query_id, rank, vec_id and score.

    Both inputs need an integer `vec_id` and an integer array `vector`; other columns are ignored.
    Each task scores about `batch_queries` queries against about `segment_rows` documents. Both sides
    are hash-partitioned by id, so duplicate vectors don't cause skew. Nothing is broadcast.

    Ties go to the smaller `vec_id`, and shorter vectors are zero-padded. Rows are dropped if the id
    or vector is null, or if the vector contains a null or its norm could overflow 64-bit scores.
    Corpus rows with duplicate ids are all candidates, while queries are deduplicated by id, keeping
    the smallest vector. If either input is empty, the result is empty.
    """
    if min(k, block_rows, segment_rows, batch_queries) < 1:
        raise ValueError("k and all sizes must be positive")
    grid = {
        "segment": max(math.ceil(corpus.count() / segment_rows), 1),
        "batch": max(math.ceil(queries.count() / batch_queries), 1),
    }
    unique_queries = (
        _filter_valid_vectors(queries)
        .groupBy("vec_id")
        .agg(F.min("vector").alias("vector"))
    )
    schema = parse_arrow_schema(HIT_SCHEMA)

    def search_segment(batch: pa.Table, segment: pa.Table) -> pa.Table:
        if not len(batch) or not len(segment):
            return schema.empty_table()
        index = BlockIndex(
            segment["vec_id"].to_numpy(),
            _to_padded_matrix(segment["vector"]),
            block_rows,
        )
        query_ids = batch["vec_id"].to_numpy()
        top_k = index.search(
            _to_padded_matrix(batch["vector"]), k, query_ids if skip_own_id else None
        )
        is_hit = top_k.scores != NO_SCORE
        hit_query_ids = np.repeat(query_ids, is_hit.sum(axis=1))
        return pa.table(
            [hit_query_ids, top_k.ids[is_hit], top_k.scores[is_hit]], schema=schema
        )

    rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        _replicate_across_grid(unique_queries, grid, "batch")
        .cogroup(_replicate_across_grid(_filter_valid_vectors(corpus), grid, "segment"))
        .applyInArrow(search_segment, HIT_SCHEMA)
        .select(
            "query_id",
            F.row_number().over(rank_window).alias("rank"),
            "vec_id",
            "score",
        )
        .filter(F.col("rank") <= k)
    )


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    typed_df = df.select(
        F.col("vec_id").cast("long"), F.col("vector").cast("array<long>")
    )
    squared_norm = F.aggregate(
        "vector", F.lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    return typed_df.filter(
        F.col("vec_id").isNotNull() & (squared_norm < MAX_SQUARED_NORM)
    )


def _replicate_across_grid(
    df: DataFrame, grid: dict[str, int], hash_axis: str
) -> GroupedData:
    """Hash-partition rows along `hash_axis` of the grid and replicate them along the other axis."""
    (replica_axis,) = grid.keys() - {hash_axis}
    bucket = F.pmod(F.xxhash64("vec_id"), F.lit(grid[hash_axis])).cast("int")
    replicas = F.explode(F.sequence(F.lit(0), F.lit(grid[replica_axis] - 1)))
    return df.withColumns({hash_axis: bucket, replica_axis: replicas}).groupBy(*grid)


def _to_padded_matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    """Stack the vectors as matrix rows, zero-padded to the longest vector."""
    lists = vectors.combine_chunks()
    lengths = lists.value_lengths().to_numpy()
    matrix = np.zeros((len(lists), lengths.max()), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = lists.flatten().to_numpy()
    return matrix
