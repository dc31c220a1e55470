"""Tests that every job with a reference SQL query returns the same rows as that query."""

from functools import partial

import pytest

from shortlist.jobs import JOBS
from shortlist.session import run_concurrently
from tests.helpers import assert_matches_sql, get_physical_plan, get_reference_sql


def check_job(spark, name: str, data_dir: str) -> None:
    try:
        result = JOBS[name](spark, data_dir)
        assert_matches_sql(result, data_dir, get_reference_sql(name))
        for operator in (
            "CartesianProduct",
            "BroadcastNestedLoopJoin",
            "BatchEvalPython",
        ):
            assert operator not in get_physical_plan(result)
    except Exception as error:
        error.add_note(f"in {name} on {data_dir}")
        raise


@pytest.mark.parametrize("name", [name for name in JOBS if get_reference_sql(name)])
def test_job_matches_reference_sql(spark, name, sample_dir, awkward_dir, empty_dir):
    data_dirs = (sample_dir, awkward_dir, empty_dir)
    run_concurrently(
        spark, *(partial(check_job, spark, name, data_dir) for data_dir in data_dirs)
    )
