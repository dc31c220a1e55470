"""Test scalability: join skew handling, bounded driver collects and safe task retries."""

import re
import tempfile
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from shortlist.functions.keys import fingerprint
from shortlist.operators import joins, reduction
from shortlist.operators.binning import fit_bins
from shortlist.operators.joins import Lookup, lookup_join
from shortlist.operators.numbering import take_first_n_rows
from shortlist.plans.affinity import affinity_cross_validation
from shortlist.plans.blend_quality import model_map_at_5
from shortlist.plans.match_quality import baseline_holdout_map
from shortlist.plans.matching import match_requests
from shortlist.schema import CLUSTER, IS_BOOKING, LINE_NO, PLACE
from shortlist.session import run_concurrently
from shortlist.sources.folders import ScratchTable, list_names, get_shared_folder
from tests.helpers import (
    SimulatedCrash,
    make_examples_df,
    get_physical_plan,
    collect_rows,
    override_conf,
)

FORCE_SHUFFLE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.enabled": "false",
}


@pytest.mark.parametrize("hot_key", ["7", "NULL"])
def test_skewed_join_key_is_distributed_across_partitions(spark, monkeypatch, hot_key):
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 300)
    df = spark.range(30_000).selectExpr(
        "id", f"if(id % 3 = 0, {hot_key}, id % 1000) AS key"
    )
    lookup_df = spark.range(900).selectExpr("id AS key", "-id AS value")
    with override_conf(spark, FORCE_SHUFFLE_CONF):
        joined_df = lookup_join(df, Lookup(lookup_df, ["key"]), spread_by=["id"])
        result = collect_rows(joined_df.withColumn("task", F.spark_partition_id()))

    assert sorted(row[0] for row in result) == list(range(30_000))
    for _, key, value, _ in result:
        assert value == (-key if key is not None and key < 900 else None)
    assert np.bincount([partition_id for *_, partition_id in result]).max() < 30_000 / 5


def test_lookup_is_broadcast_only_within_size_limit(spark):
    df = spark.range(50)
    lookup_df = spark.range(1000).selectExpr("id", "-id AS value")
    max_row_bytes = joins.MAX_BROADCAST_BYTES // 1000
    with override_conf(spark, FORCE_SHUFFLE_CONF):
        for row_bytes, is_broadcast in (
            (max_row_bytes, True),
            (max_row_bytes + 1, False),
        ):
            joined_df = lookup_join(
                df, Lookup(lookup_df, ["id"]).measured(row_bytes), spread_by=["id"]
            )
            assert ("BroadcastHashJoin" in get_physical_plan(joined_df)) == is_broadcast


@pytest.mark.parametrize("most_keys", [999, 1000])
def test_prefilter_keys_are_broadcast_only_within_key_limit(
    spark, monkeypatch, most_keys
):
    monkeypatch.setattr(joins, "MAX_FILTERED_KEYS", most_keys)
    with override_conf(spark, FORCE_SHUFFLE_CONF):
        filtered_df = joins.prefilter_by_keys(
            spark.range(20_000), spark.range(0, 20_000, 20), ["id"]
        )
        assert ("Broadcast" in get_physical_plan(filtered_df)) == (most_keys == 1000)
        assert sorted(key for (key,) in collect_rows(filtered_df)) == list(
            range(0, 20_000, 20)
        )


def test_take_first_n_rows_distributes_numbering_across_partitions(spark):
    with override_conf(spark, FORCE_SHUFFLE_CONF):
        first_n_df = take_first_n_rows(spark.range(400_000), 2_000, "id")
        rows = collect_rows(first_n_df.withColumn("task", F.spark_partition_id()))
    assert sorted(row[:2] for row in rows) == [(n, n) for n in range(2_000)]
    assert np.bincount([partition_id for *_, partition_id in rows]).max() < 2_000 / 3


def test_fit_bins_stays_balanced_with_thousands_of_bins(spark):
    values = np.arange(2**16, 2**17, dtype=float)[:, None]
    bins = fit_bins(make_examples_df(spark, values, np.zeros(len(values))), 2_048)
    assert np.bincount(bins.encode(values).ravel()).max() <= 2 * len(values) / 2_048


def test_baselines_read_materialised_split_instead_of_log(spark, awkward_dir):
    assert not find_log_scans(spark, lambda: baseline_holdout_map(spark, awkward_dir))


def test_probability_vectors_are_ranked_before_shuffle(spark, awkward_dir):
    plan = get_physical_plan(model_map_at_5(spark, awkward_dir))
    assert not re.search(r"(Aggregate|Exchange|Sort ).*probs", plan)


def test_cross_validation_does_not_shuffle_derivable_columns(
    spark, awkward_dir, capsys
):
    affinity_cross_validation(spark, awkward_dir).explain("formatted")
    shuffle_inputs = re.findall(
        r"\) Exchange\nInput \[\d+\]: \[(.*)\]", capsys.readouterr().out
    )
    log_cols, sum_cols, place_cols, _ = (
        re.findall(r"(\w+)#\d+", cols) for cols in shuffle_inputs
    )
    assert set(log_cols) == {LINE_NO, *PLACE, CLUSTER, IS_BOOKING, "_bucket"}
    # Four place and cluster key columns, plus booking and click counts for each of five folds.
    assert len(sum_cols) == len(place_cols) == 4 + 2 * 5


def test_lookup_join_rejects_mismatched_key_types(spark):
    lookup_df = spark.range(3).selectExpr("int(id) AS id")
    with pytest.raises(TypeError, match="bigint on one side and int"):
        lookup_join(spark.range(3), Lookup(lookup_df, ["id"]), spread_by=["id"])


def find_log_scans(spark, build_df) -> list[str]:
    with override_conf(spark, {"spark.sql.maxMetadataStringLength": "10000"}):
        return re.findall(r"FileScan .*search_log.*", get_physical_plan(build_df()))


def test_match_scans_log_once_and_prunes_to_nine_columns(spark, sample_dir):
    (scan,) = find_log_scans(spark, lambda: match_requests(spark, sample_dir))
    assert scan.split("ReadSchema: ")[1].count(":") == 9


def test_match_filters_keys_before_aggregation_and_shuffle(spark, sample_dir):
    plan = get_physical_plan(match_requests(spark, sample_dir))
    assert plan.index("partial_sum") < plan.index("LeftSemi")


def test_large_match_ranks_and_joins_in_one_shuffle(spark, sample_dir, monkeypatch):
    monkeypatch.setattr(joins, "MAX_FILTERED_KEYS", 0)
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 2)
    with override_conf(spark, FORCE_SHUFFLE_CONF):
        plan = get_physical_plan(match_requests(spark, sample_dir))
    # One shuffle to aggregate the log, one per join side, and one to group matches by request.
    assert plan.count("Exchange hashpartitioning") == 4
    assert "_salt" in plan


def test_lookup_is_filtered_before_aggregation_even_above_key_limit(spark, monkeypatch):
    monkeypatch.setattr(joins, "MAX_FILTERED_KEYS", 4_000)
    df = spark.range(27_000).selectExpr("id", "nullif(10 * id, 0) AS key")
    lookup_df = spark.range(200_000).selectExpr("nullif(id, 0) AS key", "id AS value")
    input_row_counts = []

    def aggregate(input_df, key_cols):
        input_row_counts.append(input_df.count())
        return input_df.groupBy(*key_cols).sum("value")

    lookup = Lookup(lookup_df, ["key"], match_nulls=True, summarise=aggregate)
    joined_df = lookup_join(df, lookup, spread_by=["id"]).drop("key")
    assert sorted(collect_rows(joined_df)) == [
        (n, 10 * n if n < 20_000 else None) for n in range(27_000)
    ]
    assert input_row_counts[0] < 50_000


def test_lookup_join_handles_fingerprint_collisions(spark):
    keys_df = spark.sql(
        "SELECT * FROM VALUES (1, 5, NULL), (2, NULL, 5) AS keys(id, a, b)"
    )
    assert keys_df.select(fingerprint(["a", "b"])).distinct().count() == 1
    lookup = Lookup(
        keys_df.withColumnRenamed("id", "found"), ["a", "b"], match_nulls=True
    )
    joined_df = lookup_join(keys_df, lookup, spread_by=["id"])
    assert sorted(collect_rows(joined_df.select("id", "found"))) == [(1, 1), (2, 2)]


@pytest.mark.parametrize("collected_bytes", [reduction.MAX_COLLECTED_BYTES, 0])
def test_reduce_arrays_counts_each_row_once_on_task_retry(
    spark, monkeypatch, collected_bytes
):
    monkeypatch.setattr(reduction, "MAX_COLLECTED_BYTES", collected_bytes)
    monkeypatch.setattr(reduction, "MAX_BATCH_ROWS", 40)
    monkeypatch.setattr(reduction, "FAN_IN", 3)

    def aggregate_batch(batch):
        values = batch["id"].to_numpy()
        yield 0, np.array([len(values), values.sum()])
        if TaskContext.get().attemptNumber() == 0 and 555 in values:
            raise OSError("this executor is lost")
        yield 1, np.bincount(values % 3, minlength=3)

    totals = reduction.reduce_arrays(
        spark.range(1000, numPartitions=7), aggregate_batch, 5, tasks=7
    )
    assert {key: values.tolist() for key, values in totals.items()} == {
        0: [1000, 499_500],
        1: [334, 333, 333],
    }


def test_scratch_table_retains_only_latest_version(spark):
    def list_scratch_dirs() -> list[str]:
        parent = f"{spark.conf.get('spark.checkpoint.dir')}/shortlist"
        return [
            f"{parent}/{name}"
            for name in list_names(spark, parent)
            if "doubling" in name
        ]

    with ScratchTable(spark, "doubling") as scratch:
        df = spark.range(1, 2)
        for _ in range(3):
            df = scratch.rewrite(df.selectExpr("2 * id AS id"))
        assert collect_rows(df) == [(8,)]
        assert [list_names(spark, path) for path in list_scratch_dirs()] == [["3"]]
    assert not list_scratch_dirs()


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
    conf = {"spark.checkpoint.dir": "hdfs:///shared/"}
    assert (
        get_shared_folder(SimpleNamespace(sparkContext=context, conf=conf))
        == "hdfs:///shared"
    )


def test_local_session_without_checkpoint_dir_reuses_shared_folder(
    monkeypatch, tmp_path
):
    monkeypatch.setattr(tempfile, "tempdir", str(tmp_path))
    checkpoint_dirs = [None]
    context = SimpleNamespace(
        master="local[2]",
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=lambda path: checkpoint_dirs.append(f"{path}/made-by-spark"),
    )
    session = SimpleNamespace(sparkContext=context, conf={})
    assert get_shared_folder(session) == get_shared_folder(session)


def test_run_concurrently_waits_for_all_actions_before_raising(spark):
    def fail():
        raise SimulatedCrash

    counts = []
    with pytest.raises(SimulatedCrash):
        run_concurrently(spark, fail, lambda: counts.append(spark.range(4).count()))
    assert counts == [4]
