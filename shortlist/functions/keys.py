"""Predicates on key columns, and derived shuffle keys."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

LANES = 128


def matches_null_pattern(
    non_null_cols: Sequence[str], null_cols: Sequence[str] = ()
) -> Column:
    """Check that all `non_null_cols` have a value and all `null_cols` are null."""
    predicates = [f"`{name}` IS NOT NULL" for name in non_null_cols] + [
        f"`{name}` IS NULL" for name in null_cols
    ]
    return F.expr(" AND ".join(predicates) or "true")


def fingerprint(keys: Sequence[str]) -> Column:
    """Return a 64-bit hash of the key columns. Equal keys of the same types have equal hashes."""
    return F.xxhash64(*keys)


def lane() -> Column:
    """Return a salt key that distributes partitions across `LANES` buckets.

    Grouping by it avoids merging the sketches from every partition in a single task.
    """
    return F.spark_partition_id() % LANES
