"""Test atomic commits and exactly-once ingestion for stored tables."""

import pytest
from pyspark.sql import functions as F

from shortlist.jobs import JOBS
from shortlist.operators import joins
from shortlist.operators.matching import Matcher
from shortlist.plans.refresh import MatchStore
from shortlist.schema import FEED_SCHEMA, LONG, TEXT, struct_of
from shortlist.session import get_shuffle_partitions, create_local_df
from shortlist.sources import store as stores
from shortlist.sources.outputs import Outputs
from shortlist.sources.store import KeyedTable, VersionedStore, Table
from tests.awkward import make_edge_case_tables
from tests.helpers import (
    SimulatedCrash,
    assert_matches_sql,
    assert_same_rows,
    with_row_counter,
    to_csv_line,
    make_feed_records,
    make_df,
    line,
    make_log_df,
    get_physical_plan,
    request,
    make_request_df,
    collect_rows,
    override_conf,
    get_reference_sql,
    write_tables,
)

KEY_VALUE_SCHEMA = struct_of(key=LONG, value=TEXT)


def pairs(spark, *rows):
    return create_local_df(spark, rows, KEY_VALUE_SCHEMA).coalesce(1)


def test_output_is_replaced_only_on_success_and_previous_version_is_archived(
    spark, tmp_path
):
    outputs = Outputs(spark, tmp_path, "job")
    outputs.table("result", pairs(spark, (1, "old")))
    with pytest.raises(Exception, match="out of order"):
        outputs.table(
            "result",
            spark.range(1).selectExpr("string(raise_error('out of order')) AS a"),
        )
    assert collect_rows(spark.read.parquet(outputs.path("result"))) == [(1, "old")]

    assert collect_rows(outputs.table("result", pairs(spark, (2, "new")))) == [
        (2, "new")
    ]
    (archived_path,) = (tmp_path / "_replaced").iterdir()
    assert collect_rows(spark.read.parquet(str(archived_path))) == [(1, "old")]


def test_failed_commit_rolls_back_all_changes(spark, tmp_path):
    store = VersionedStore(spark, str(tmp_path))
    with store.commit():
        Table(store, "a", KEY_VALUE_SCHEMA).append(pairs(spark, (1, "old")))
    with pytest.raises(SimulatedCrash), store.commit():
        Table(store, "a", KEY_VALUE_SCHEMA).replace(pairs(spark, (1, "new")))
        store.notes["step"] = 2
        raise SimulatedCrash
    for reader in (store, VersionedStore(spark, str(tmp_path))):
        assert (
            collect_rows(Table(reader, "a", KEY_VALUE_SCHEMA).read()) == [(1, "old")]
            and not reader.notes
        )


def test_conflicting_commit_is_rejected(spark, tmp_path):
    first = VersionedStore(spark, str(tmp_path))
    second = VersionedStore(spark, str(tmp_path))
    with first.commit():
        first.notes["by"] = "first"
    with pytest.raises(FileExistsError), second.commit():
        second.notes["by"] = "second"
    assert VersionedStore(spark, str(tmp_path)).notes == {"by": "first"}


def test_upserts_keep_latest_row_per_key_across_compactions(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(stores, "PARTS_PER_COMPACTION", 2)
    store = VersionedStore(spark, str(tmp_path))
    expected = {}
    table = KeyedTable(store, "pairs", KEY_VALUE_SCHEMA, ["key"])
    for step in range(7):
        changes = dict.fromkeys(
            [step, step // 2, None if step % 3 == 0 else 99], f"step {step}"
        )
        with store.commit():
            table.upsert(pairs(spark, *changes.items()))
        expected |= changes
    assert [part["writes"] for part in store.parts("pairs")] == [4, 2, 1]
    assert sorted(collect_rows(table.read()), key=str) == sorted(
        expected.items(), key=str
    )
    matched_df = table.touched_by(pairs(spark, (None, ""), (1, ""), (50, "")), ["key"])
    assert sorted(collect_rows(matched_df), key=str) == [
        (1, expected[1]),
        (None, expected[None]),
    ]


def test_point_lookup_scans_small_fraction_of_large_table(spark, tmp_path):
    store = VersionedStore(spark, str(tmp_path))
    table = KeyedTable(store, "pairs", KEY_VALUE_SCHEMA, ["key"], sought_by=["key"])
    with store.commit():
        table.replace(
            spark.range(1_000_000).selectExpr("id AS key", "string(-id) AS value")
        )
    keys_df = pairs(spark, (5, ""), (999_000, ""), (None, ""))
    assert sorted(collect_rows(table.touched_by(keys_df, ["key"]))) == [
        (5, "-5"),
        (999_000, "-999000"),
    ]
    with override_conf(spark, {"spark.sql.adaptive.enabled": "false"}):
        candidates_df = table.near(keys_df)
        assert len(candidates_df.collect()) == 2
    scan = candidates_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert 0 < scan.metrics().apply("numOutputRows").value() < 100_000
    for num_keys in (stores.MAX_SOUGHT_KEYS, stores.MAX_SOUGHT_KEYS + 1):
        assert (
            table.touched_by(spark.range(num_keys).toDF("key"), ["key"]).count()
            == num_keys
        )


def test_bulk_lookup_avoids_full_table_shuffle(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(joins, "MAX_FILTERED_KEYS", 500)
    store = VersionedStore(spark, str(tmp_path))
    table = KeyedTable(store, "pairs", KEY_VALUE_SCHEMA, ["key"], sought_by=["key"])
    with store.commit():
        table.replace(
            spark.range(40_000).selectExpr("nullif(id, 0) AS key", "'old' AS value")
        )
        table.upsert(pairs(spark, (20, "new"), (40_000, "new")))
    keys_df = spark.range(0, 40_100, 20).selectExpr("nullif(id, 0) AS key")
    expected = [
        (n or None, "new" if n in (20, 40_000) else "old") for n in range(0, 40_001, 20)
    ]
    with override_conf(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        for matched_df in (table.near(keys_df), table.touched_by(keys_df, ["key"])):
            assert "BroadcastHashJoin" in get_physical_plan(matched_df)
            assert_same_rows(collect_rows(matched_df), expected)


def test_small_upserts_preserve_base_part_and_unused_parts_are_listed(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(stores, "PARTS_PER_COMPACTION", 2)
    store = VersionedStore(spark, str(tmp_path))
    table = KeyedTable(store, "pairs", KEY_VALUE_SCHEMA, ["key"])
    with store.commit():
        table.replace(spark.range(50_000).selectExpr("id AS key", "'old' AS value"))
    (base_part,) = store.parts("pairs")
    for key in range(4):
        with store.commit():
            table.upsert(pairs(spark, (key, "new")))
    assert store.parts("pairs")[:-1] == [base_part]
    assert dict(collect_rows(table.read().groupBy("value").count())) == {
        "old": 49_996,
        "new": 4,
    }

    active_paths = {tmp_path / part["path"] for part in store.parts("pairs")}
    unused_paths = sorted(map(str, set((tmp_path / "pairs").iterdir()) - active_paths))
    with store.commit():
        table.upsert(pairs(spark, (0, "not yet committed")))
        assert (
            VersionedStore(spark, str(tmp_path)).unused_parts() == unused_paths
            and len(unused_paths) == 6
        )


def test_refresh_handles_inserted_updated_and_deleted_requests(
    spark, awkward_dir, tmp_path
):
    job_name = "match_refresh_merge"
    tables = make_edge_case_tables()
    requests = tables["search_requests"]
    stale_requests = [
        {**old, "id": new["id"]} for old, new in zip(requests[::-1], requests[1::3])
    ]
    initial_requests = [*requests[::3], *stale_requests, {**requests[0], "id": 987_654}]
    initial_tables = {
        "search_requests": initial_requests,
        "log_feed": tables["log_feed"][::2],
    }
    JOBS[job_name](
        spark, write_tables(tmp_path / "begun", **tables | initial_tables), tmp_path
    )
    assert_matches_sql(
        JOBS[job_name](spark, awkward_dir, tmp_path),
        awkward_dir,
        get_reference_sql(job_name),
    )


def test_replace_evenly_writes_balanced_files_with_disjoint_bucket_ranges(
    spark, tmp_path
):
    store = VersionedStore(spark, str(tmp_path))
    table = KeyedTable(store, "pairs", KEY_VALUE_SCHEMA, ["key"], sought_by=["key"])
    df = spark.range(100_000).selectExpr("nullif(id, 0) AS key", "string(-id) AS value")
    with store.commit():
        table.replace_evenly(df)
    by_file = spark.read.parquet(*table.read().inputFiles()).groupBy(
        F.input_file_name()
    )
    file_stats = sorted(
        collect_rows(by_file.agg(F.min("_bucket"), F.max("_bucket"), F.count("*")))
    )
    _, min_buckets, max_buckets, sizes = zip(*file_stats)
    assert len(sizes) == get_shuffle_partitions(spark) and max(sizes) < 1.25 * min(
        sizes
    )
    assert all(end < start for end, start in zip(max_buckets, min_buckets[1:]))
    matched_df = table.touched_by(pairs(spark, (5, ""), (None, "")), ["key"])
    assert_same_rows(collect_rows(matched_df), [(5, "-5"), (None, "0")])


def test_initial_scores_are_computed_once(spark, tmp_path, monkeypatch):
    rows_computed = spark.sparkContext.accumulator(0)
    original_scores = Matcher.scores
    monkeypatch.setattr(
        Matcher,
        "scores",
        lambda *args: with_row_counter(original_scores(*args), rows_computed),
    )
    store = MatchStore(spark, str(tmp_path))
    store.seed(make_log_df(spark, [line(n, user_id=n) for n in range(20)]))
    assert rows_computed.value == store.scores.read().count() > 0


def test_refresh_reads_scores_once_and_writes_only_changes(
    spark, tmp_path, monkeypatch
):
    store = MatchStore(spark, str(tmp_path))
    store.seed(make_log_df(spark, [line(n, hotel_cluster=n) for n in range(7)]))
    store.ask(make_request_df(spark, [request(1)]))
    num_scores = store.scores.read().count()
    rows_read = spark.sparkContext.accumulator(0)
    original_scan = Table._scan

    def scan_with_counter(table, *args):
        df = original_scan(table, *args)
        return with_row_counter(df, rows_read) if table.name == "scores" else df

    monkeypatch.setattr(Table, "_scan", scan_with_counter)
    store.load(
        make_df(
            spark,
            make_feed_records("new", [to_csv_line(line(0, hotel_cluster=6))]),
            FEED_SCHEMA,
        )
    )
    assert rows_read.value == num_scores
    assert collect_rows(store.lists.read()) == [(1, [6, 0, 1, 2, 3])]
    written_df = spark.read.parquet(str(tmp_path / store.parts("scores")[-1]["path"]))
    assert collect_rows(written_df.select("hotel_cluster")) == [(6,)] * 3


@pytest.mark.parametrize("most_keys", [joins.MAX_FILTERED_KEYS, 2])
def test_refresh_preserves_null_keys_duplicates_and_unchanged_tiers(
    spark, tmp_path, monkeypatch, most_keys
):
    """The records are synthetic. Each request matches on only one of its lookup keys."""
    monkeypatch.setattr(joins, "MAX_FILTERED_KEYS", most_keys)
    other_location = {"user_location_city": 2, "hotel_market": None}
    log = [line(0, hotel_cluster=7, **other_location)] * 2 + [
        line(1, hotel_cluster=8, user_id=None)
    ]
    new_records = [
        line(0, hotel_cluster=9, user_id=None),
        line(0, hotel_cluster=3, user_id=5, **other_location),
    ]
    feed = (
        make_feed_records(
            "new", [*map(to_csv_line, new_records), None, "", "too,short"]
        )
        * 2
    )
    requests = [
        request(1, hotel_market=None),
        request(2, user_id=5, user_location_city=3, hotel_market=None),
        request(3, user_id=None, user_location_city=None),
    ]
    data_dir = write_tables(
        tmp_path, search_log=log, log_feed=feed, search_requests=requests
    )
    expected = [(1, "8 7", "8 9 7", True), (2, "", "3", True), (3, "", "", False)]
    assert_same_rows(
        collect_rows(JOBS["match_refresh_merge"](spark, data_dir)), expected
    )
