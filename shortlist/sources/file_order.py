"""Assign sequential row numbers to the lines of text files, preserving file order."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shortlist.schema import LONG, TEXT, struct_of
from shortlist.session import create_local_df
from shortlist.sources.folders import materialize

# Above this many input splits, the offsets use a shuffle join instead of a broadcast join.
MAX_BROADCAST_SPLITS = 1_000_000

_SPLIT_OFFSETS_SCHEMA = struct_of(_file=TEXT, _start=LONG, _shift=LONG)


def number_in_file_order(
    scan_df: DataFrame, index_col: str, per_file: bool = False
) -> DataFrame:
    """Add a zero-based row number `index_col` to a file scan, ordered by file path and position.

    With `per_file`, numbering restarts in each file. Two scans may be split differently, so the rows
    are materialized once in the shared folder with their position in their input split. Each split's
    offset is computed from the row counts of that copy, which avoids shuffling the rows.
    """
    tagged_df = scan_df.withColumns(
        {
            "_file": F.col("_metadata.file_path"),
            "_start": F.col("_metadata.file_block_start"),
            index_col: F.monotonically_increasing_id(),
        }
    )
    tagged_df = materialize(tagged_df, "file-order")
    # Safe to collect: Spark's own scan plan already holds one entry per split.
    splits = (
        tagged_df.groupBy("_file", "_start")
        .agg(F.min(index_col), F.count("*"))
        .collect()
    )
    offsets, rows_before, previous_file = [], 0, None
    for file, start, first_id, row_count in sorted(splits):
        if per_file and file != previous_file:
            rows_before = 0
        offsets.append((file, start, rows_before - first_id))
        rows_before = rows_before + row_count
        previous_file = file

    offsets_df = create_local_df(scan_df.sparkSession, offsets, _SPLIT_OFFSETS_SCHEMA)
    if len(offsets) <= MAX_BROADCAST_SPLITS:
        offsets_df = F.broadcast(offsets_df)
    joined_df = tagged_df.join(offsets_df, ["_file", "_start"], "left")
    return joined_df.withColumn(index_col, F.col(index_col) + F.col("_shift")).drop(
        *_SPLIT_OFFSETS_SCHEMA.names
    )
