"""Fixed-memory key statistics for logs whose key cardinality makes a full shuffle expensive."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shortlist.functions.keys import fingerprint, matches_null_pattern, lane
from shortlist.schema import EVENT_TIME
from shortlist.session import get_shuffle_partitions

# 2**15 registers give a standard error of 0.6%, in 32 KB per sketch.
LOG2_REGISTERS = 15


def estimate_distinct_keys_by_month(
    events_df: DataFrame, key_sets: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Count events with non-null keys and estimate distinct keys, per key set and `event_month`.

    One scan builds a HyperLogLog sketch per month and key set; their union gives the 'all' row.
    """
    summaries = []
    for name, keys in key_sets.items():
        has_key = matches_null_pattern(keys)
        sketch = F.hll_sketch_agg(F.when(has_key, fingerprint(keys)), LOG2_REGISTERS)
        event_count = F.count_if(has_key).alias("lines")
        summaries.append(
            F.struct(F.lit(name).alias("key_set"), event_count, sketch.alias("sketch"))
        )
    month = F.concat_ws("-", F.lpad("year", 4, "0"), F.lpad("month", 2, "0"))
    return (
        events_df.withColumn("lane", lane())
        .groupBy(
            F.year(EVENT_TIME).alias("year"), F.month(EVENT_TIME).alias("month"), "lane"
        )
        .agg(F.array(*summaries).alias("summaries"))
        .select(
            F.explode(F.array(month, F.lit("all"))).alias("event_month"),
            F.inline("summaries"),
        )
        .filter(F.col("lines") > 0)
        .groupBy("key_set", "event_month")
        .agg(
            F.sum("lines").alias("line_count"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("key_count"),
        )
    )


def find_heavy_hitters(
    df: DataFrame, columns: Sequence[str], min_support: float
) -> DataFrame:
    """Find non-null values of the integer `columns` that occur in at least `min_support` of rows.

    A frequent-items sketch yields about `1 / min_support` candidates per column, with no false
    negatives. A second scan counts only those, so the counts are exact and the shuffle is tiny.
    """
    row_count = df.count()
    # A single task merges all sketches, so the partition count must not grow with the data.
    coalesced_df = df.coalesce(get_shuffle_partitions(df.sparkSession))
    frequent_items = coalesced_df.stat.freqItems(
        list(columns), min_support * 0.9
    ).first()

    def build_candidate_sql(column: str, values: Sequence[int | None]) -> str:
        in_list = (
            ", ".join(f"{value}L" for value in values if value is not None) or "NULL"
        )
        value_sql = f"if(`{column}` IN ({in_list}), bigint(`{column}`), NULL)"
        return f"named_struct('key_name', '{column}', 'key_value', {value_sql})"

    return (
        df.selectExpr(
            f"inline(array({', '.join(map(build_candidate_sql, columns, frequent_items))}))"
        )
        .filter(F.col("key_value").isNotNull())
        .groupBy("key_name", "key_value")
        .agg(F.count("*").alias("line_count"))
        .filter(F.try_divide("line_count", F.lit(row_count)) >= min_support)
    )
