"""End-to-end tests for the seven-stage pipeline: output files, resuming runs and the CLI."""

import shutil
from pathlib import Path

import numpy as np
import pytest

from shortlist import cli
from shortlist.jobs import JOBS
from shortlist.plans.match_quality_sql import BASELINE_HOLDOUT_MAP
from shortlist.sources.tables import read_table
from tests.helpers import (
    read_csv_parts,
    line,
)

QUICK_FLAGS = ["--batch-lines", "1600", "--max-rounds", "2"]


def modification_times(directory: Path) -> dict[Path, int]:
    return {
        path: path.stat().st_mtime_ns for path in directory.rglob("*") if path.is_file()
    }


def test_cli_lists_and_runs_jobs(spark, learnable_dir, tmp_path, capsys):
    cli.main(["list"])
    assert [row.split()[0] for row in capsys.readouterr().out.splitlines()] == list(
        JOBS
    )
    for name in ("affinity_pivot", "affinity_recommendations"):
        cli.main(["job", name, "--input", learnable_dir, "--output", str(tmp_path)])
    assert len(read_csv_parts(tmp_path / "place_affinity")[1]) == 100
    assert (
        spark.read.parquet(str(tmp_path / "affinity_recommendations_result")).count()
        == 120
    )


def test_readme_lists_every_job():
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    assert [name for name in JOBS if f"`{name}`" not in readme] == []
