"""Test the files and tables that jobs write in addition to their returned DataFrame."""

import pytest

from shortlist.jobs import JOBS
from shortlist.sources.store import Table
from tests.helpers import read_csv_parts

HEADER = ["id", "hotel_cluster"]
FINAL_AND_BLEND = {"final_lists": "hotel_cluster", "blend_lists": "blended"}


@pytest.mark.parametrize(
    ("name", "files"),
    [
        ("blend_recommendations", {"blend_lists": "hotel_cluster"}),
    ],
)
def test_output_files_match_returned_recommendations(
    spark, awkward_dir, tmp_path, name, files
):
    rows = sorted(JOBS[name](spark, awkward_dir, tmp_path).collect())
    for file, column in files.items():
        assert read_csv_parts(tmp_path / file) == (
            HEADER,
            [[str(row.id), row[column]] for row in rows],
        )


def test_text_key_match_writes_all_recommendations(spark, awkward_dir, tmp_path):
    rows = JOBS["text_key_match"](spark, awkward_dir, tmp_path).collect()
    header, csv_rows = read_csv_parts(tmp_path / "match_lists")
    assert header == HEADER
    assert sorted(csv_rows) == sorted([str(row.id), row.hotel_cluster] for row in rows)


def test_top_five_output_is_partitioned_by_model(spark, awkward_dir, tmp_path):
    rows = JOBS["model_top_five"](spark, awkward_dir, tmp_path).collect()
    for model in ("forest", "boosting", "adaboost"):
        header, csv_rows = read_csv_parts(tmp_path / "model_lists" / f"model={model}")
        expected = [
            [str(row.id), row.hotel_cluster] for row in rows if row.model == model
        ]
        assert expected and (header, sorted(csv_rows)) == (HEADER, sorted(expected))
