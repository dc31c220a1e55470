"""Versioned, crash-safe Parquet tables with atomic commits.

Each write goes to a new folder, called a *part*. A commit then publishes a small manifest listing every
table's parts, so readers see all of a commit's changes or none. A store supports one writer at a time.

Nothing is overwritten or deleted. To free space, delete only what `VersionedStore.unused_parts` returns.
Never apply age-based retention to a store: its oldest part usually holds most of the live rows.
"""

import copy
import json
import uuid
from bisect import bisect_left
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shortlist.operators.joins import join_on, prefilter_by_keys
from shortlist.operators.ranking import latest_per_key
from shortlist.schema import INT, struct_of
from shortlist.session import cached, get_shuffle_partitions, create_local_df
from shortlist.sources.folders import (
    describe_path,
    exists,
    list_names,
    write_text_atomically,
    read_text,
)

# This many parts at the same compaction level are merged into one to keep the part count low.
PARTS_PER_COMPACTION = 16
# In an append-only table, parts this large are not worth compacting.
LARGE_PART_BYTES = 128 << 20
# Lookups of up to this many keys use predicate pushdown to skip non-matching Parquet pages.
MAX_SOUGHT_KEYS = 1_000

_BUCKET = "_bucket"
_ALL_ROWS = "true"


class VersionedStore:
    """A folder of tables that are committed together. `version` is the number of commits.

    Pass a `version` to read the snapshot as of that commit.
    """

    def __init__(self, spark: SparkSession, folder: str, version: int | None = None):
        self.spark = spark
        self.folder = folder
        self.version = self._last_version() if version is None else version
        self._state = {"parts": {}, "notes": {}}
        self._is_open = False
        if self.version:
            self._state = json.loads(read_text(spark, self._commit_file(self.version)))

    @property
    def notes(self) -> dict:
        """Small JSON metadata, such as progress counters, committed with the tables."""
        return self._state["notes"]

    def parts(self, table: str) -> list[dict]:
        """Return a table's parts, oldest first, each with its relative `path`, `writes` and `bytes`."""
        return self._state["parts"].get(table, [])

    def set_parts(self, table: str, parts: list[dict]) -> None:
        """Set a table's parts in the open transaction."""
        if not self._is_open:
            raise RuntimeError(
                "tables can only be changed inside `with store.commit():`"
            )
        self._state["parts"][table] = parts

    @contextmanager
    def commit(self) -> Iterator[None]:
        """Commit the block's changes atomically on exit. Nested blocks join the outer transaction."""
        if self._is_open:
            yield
            return
        previous_state, self._is_open = copy.deepcopy(self._state), True
        try:
            yield
            write_text_atomically(
                self.spark, self._commit_file(self.version + 1), json.dumps(self._state)
            )
            self.version += 1
        except BaseException:
            self._state = previous_state
            raise
        finally:
            self._is_open = False

    def clear(self) -> None:
        """Reset the store by committing a manifest with no tables or notes."""
        if self.version:
            with self.commit():
                self._state = {"parts": {}, "notes": {}}

    def unused_parts(self, retained_versions: Sequence[int] = (1,)) -> list[str]:
        """Return the paths of parts not referenced by the current version or `retained_versions`.

        Version 1 is retained by default, since jobs use it as a baseline for later results. A running
        job's uncommitted parts are never listed.
        """
        snapshots = [
            VersionedStore(self.spark, self.folder, n)
            for n in retained_versions
            if n < self.version
        ]
        part_lists = (
            parts
            for store in (self, *snapshots)
            for parts in store._state["parts"].values()
        )
        referenced_paths = {part["path"] for parts in part_lists for part in parts}
        return [
            f"{self.folder}/{table}/{name}"
            for table in self._state["parts"]
            for name in list_names(self.spark, f"{self.folder}/{table}")
            if int(name.partition("-")[0]) <= self.version
            and f"{table}/{name}" not in referenced_paths
        ]

    def _commit_file(self, version: int) -> str:
        return f"{self.folder}/commits/{version:010d}.json"

    def _last_version(self) -> int:
        def is_missing(version: int) -> bool:
            return not exists(self.spark, self._commit_file(version))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return bisect_left(range(1, upper_bound), True, key=is_missing)


class Table:
    """An appendable table in a `VersionedStore`.

    With `sought_by`, each part is sorted by a hash of those columns, so point lookups can skip the
    rest of the data.
    """

    def __init__(
        self,
        store: VersionedStore,
        name: str,
        schema: StructType,
        sought_by: Sequence[str] = (),
    ):
        self.store = store
        self.name = name
        self.schema = schema
        self.sought_by = list(sought_by)

    def is_new(self) -> bool:
        """Return whether the table has no parts yet."""
        return not self.store.parts(self.name)

    def read(self) -> DataFrame:
        """Return a snapshot of the table that is unaffected by later commits."""
        if self.is_new():
            return create_local_df(self.store.spark, [], self.schema)
        return self._combine(self.store.parts(self.name))

    def near(self, rows: DataFrame) -> DataFrame:
        """Return a superset of the stored rows that match `rows` on the `sought_by` columns."""
        if self.is_new():
            return self.read()
        return self._combine(self.store.parts(self.name), self._filter_for(rows))

    def replace(self, rows: DataFrame) -> None:
        """Replace the table's contents with `rows`."""
        self.store.set_parts(self.name, [self._write(rows)])

    def replace_evenly(self, rows: DataFrame) -> None:
        """Replace the table's contents, assuming `rows` is not skewed on `sought_by`.

        Equal-width hash ranges then produce evenly sized files, which avoids computing `rows` a
        second time to sample the range boundaries.
        """
        typed_df = rows.select(self.schema.names).to(self.schema)
        hashed_df = typed_df.withColumn(_BUCKET, F.hash(*self.sought_by))
        num_partitions = get_shuffle_partitions(self.store.spark)
        partition_id = (
            F.width_bucket(_BUCKET, F.lit(-(2**31)), F.lit(2**31), num_partitions) - 1
        )
        sorted_df = hashed_df.repartitionById(
            num_partitions, partition_id.cast("int")
        ).sortWithinPartitions(_BUCKET)
        # A table without `sought_by` preserves the input order on write.
        Table(self.store, self.name, sorted_df.schema).replace(sorted_df)

    def append(self, rows: DataFrame) -> None:
        """Append `rows` as a new part, compacting recent parts if needed."""
        parts = [*self.store.parts(self.name), self._write(rows)]
        group_size = PARTS_PER_COMPACTION
        while len(parts) >= group_size and self._gains_by_compaction(
            parts[-group_size:]
        ):
            writes = group_size * parts[-1]["writes"]
            parts[-group_size:] = [
                self._write(self._combine(parts[-group_size:]), writes)
            ]
        self.store.set_parts(self.name, parts)

    def _gains_by_compaction(self, parts: Sequence[dict]) -> bool:
        return _should_compact(parts) and all(
            part["bytes"] < LARGE_PART_BYTES for part in parts
        )

    def _write(self, rows: DataFrame, writes: int = 1) -> dict:
        path = f"{self.name}/{self.store.version + 1:010d}-{uuid.uuid4().hex[:12]}"
        rows = rows.select(self.schema.names).to(self.schema)
        if self.sought_by:
            # The secondary sort key spreads a hot key's rows across multiple files.
            sort_keys = [_BUCKET, F.hash(*self.schema.names)]
            rows = rows.withColumn(_BUCKET, F.hash(*self.sought_by)).orderBy(*sort_keys)
        rows.write.parquet(target := f"{self.store.folder}/{path}")
        size_bytes = describe_path(self.store.spark, target)["bytes"]
        return {"path": path, "writes": writes, "bytes": size_bytes}

    def _sought(self, rows: DataFrame) -> DataFrame:
        return rows.to(StructType([self.schema[name] for name in self.sought_by]))

    def _filter_for(self, rows: DataFrame) -> str:
        if not self.sought_by:
            return _ALL_ROWS
        keys_df = self._sought(rows)
        buckets = (
            keys_df.select(F.hash(*self.sought_by)).distinct().take(MAX_SOUGHT_KEYS + 1)
        )
        predicates = [f"{_BUCKET} = {bucket}" for (bucket,) in sorted(buckets)]
        return (
            _ALL_ROWS
            if len(predicates) > MAX_SOUGHT_KEYS
            else _build_balanced_or(predicates or ["false"])
        )

    def _scan(self, parts: Sequence[dict], condition: str) -> DataFrame:
        paths = (f"{self.store.folder}/{part['path']}" for part in parts)
        file_schema = StructType([*self.schema, *struct_of(_bucket=INT)])
        return (
            self.store.spark.read.schema(file_schema)
            .parquet(*paths)
            .filter(condition)
            .drop(_BUCKET)
        )

    def _combine(self, parts: Sequence[dict], condition: str = _ALL_ROWS) -> DataFrame:
        return self._scan(parts, condition)


class KeyedTable(Table):
    """A merge-on-read table with one row per key. Updates write only the affected keys."""

    def __init__(
        self,
        store: VersionedStore,
        name: str,
        schema: StructType,
        keys: Sequence[str],
        sought_by: Sequence[str] = (),
    ):
        super().__init__(store, name, schema, sought_by)
        self.keys = list(keys)

    def near(self, rows: DataFrame) -> DataFrame:
        parts = self.store.parts(self.name)
        if len(parts) < 2 or not self.sought_by:
            return super().near(rows)
        condition = self._filter_for(rows)
        base_df = self._scan(parts[:1], condition)
        if condition == _ALL_ROWS:
            # Prefilter the base part, since it is shuffled if the later parts are too large to broadcast.
            base_df = prefilter_by_keys(
                base_df, self._sought(rows), self.sought_by, sift=True
            )
        return self._overlay(base_df, parts[1:], condition)

    def upsert(self, rows: DataFrame) -> None:
        """Insert `rows`, replacing existing rows with the same key. Keys must be unique in `rows`."""
        self.append(rows)

    def merge(
        self,
        updates_df: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        existing_df: DataFrame | None = None,
    ) -> None:
        """Upsert `merge_fn(existing_df, updates_df)`.

        `existing_df` holds the current rows for the updated keys. They are looked up in the table
        only if the caller doesn't supply them.
        """
        if self.is_new():
            self.upsert(merge_fn(self.read(), updates_df))
            return
        with cached(updates_df):
            if existing_df is None:
                existing_df = self.touched_by(updates_df, self.keys)
            self.upsert(merge_fn(existing_df, updates_df))

    def touched_by(self, rows: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Return the current rows that match `rows` on `keys`, which must include `sought_by`."""
        if self.is_new():
            return self.read()
        parts = self.store.parts(self.name)
        scanned_df = self._versions(parts, self._filter_for(rows))
        versions_df = prefilter_by_keys(scanned_df, rows, keys, sift=True)
        return (
            self._newest(versions_df) if len(parts) > 1 else versions_df.drop("_part")
        )

    def _gains_by_compaction(self, parts: Sequence[dict]) -> bool:
        return _should_compact(parts)

    def _combine(self, parts: Sequence[dict], condition: str = _ALL_ROWS) -> DataFrame:
        return self._overlay(self._scan(parts[:1], condition), parts[1:], condition)

    def _overlay(
        self, base_df: DataFrame, parts: Sequence[dict], condition: str
    ) -> DataFrame:
        """Apply the upserts in the later `parts` to `base_df`, the rows of the oldest part."""
        if not parts:
            return base_df
        # The base part is usually by far the largest. An anti join avoids shuffling it.
        versions_df = self._versions(parts, condition)
        updates_df = (
            self._newest(versions_df) if len(parts) > 1 else versions_df.drop("_part")
        )
        return join_on(
            base_df, updates_df, self.keys, "left_anti", match_nulls=True
        ).unionByName(updates_df)

    def _versions(self, parts: Sequence[dict], condition: str) -> DataFrame:
        scans = (self._scan([part], condition) for part in parts)
        numbered_scans = (
            scan.withColumn("_part", F.lit(n)) for n, scan in enumerate(scans)
        )
        return reduce(lambda left, right: left.unionByName(right), numbered_scans)

    def _newest(self, versions_df: DataFrame) -> DataFrame:
        return latest_per_key(versions_df, self.keys, ["_part"]).drop("_part")


def _should_compact(parts: Sequence[dict]) -> bool:
    """Return whether the parts share a compaction level and none would dominate the rewrite cost."""
    *smaller_sizes, largest_size = sorted(part["bytes"] for part in parts)
    return len({part["writes"] for part in parts}) == 1 and largest_size <= 2 * sum(
        smaller_sizes
    )


def _build_balanced_or(terms: Sequence[str]) -> str:
    """Build a balanced OR expression. Unlike with IN, Parquet checks each term against every page."""
    middle = len(terms) // 2
    return (
        f"({_build_balanced_or(terms[:middle])} OR {_build_balanced_or(terms[middle:])})"
        if middle
        else terms[0]
    )
