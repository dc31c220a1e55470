"""End-to-end tests for the corpus pipeline, where each stage reads the previous stage's output."""

import pytest

import corpus_pipeline
from shortlist.sources.folders import materialize
from tests.helpers import assert_same_rows, collect_rows
from tests.llm.corpus import (
    reference_token_ids,
    generate_text,
    table,
    with_clashing_columns,
)

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
QUOTED_TEXT = generate_text(1_000, 30)


@pytest.fixture
def data_dir(spark, tmp_path) -> str:
    benchmark_df = table(spark, [(0, QUOTED_TEXT)], "item_id long, text string")
    benchmark_df.write.parquet(str(tmp_path / "benchmark.parquet"))
    return str(tmp_path)


def test_each_stage_drops_expected_rows_and_keeps_clean_rows(spark, data_dir):
    clean = [(n, generate_text(n, 100), "xx", "ab"[n % 2], 0) for n in range(20)]
    clean += [
        (None, generate_text(20, 100), None, None, None),
        (21, generate_text(21, 30_000), "xx", "a", 0),
    ]
    no_words = [
        (30, None, "xx", "a", 0),
        (31, "", "xx", "a", 0),
        (32, "1 2 3", "xx", "a", 0),
    ]
    duplicates = [
        clean[0],
        (40, *clean[1][1:]),
        (41, clean[2][1] + " more", "xx", "b", 0),
    ]
    contaminated = [(50, f"{generate_text(50, 100)} {QUOTED_TEXT}", "xx", "a", 0)]
    docs_df = with_clashing_columns(
        table(spark, no_words + duplicates + contaminated + clean, DOCUMENT_SCHEMA)
    )

    stage_dfs = [docs_df]
    for name, stage in corpus_pipeline.STAGES:
        stage_dfs.append(materialize(stage(spark, stage_dfs[-1], data_dir), name))
    *filtered_dfs, mixed_df, encoded_df = stage_dfs[1:]
    assert all(df.dtypes == docs_df.dtypes for df in stage_dfs[:-1])
    for df, expected in zip(
        filtered_dfs, (duplicates + contaminated + clean, contaminated + clean, clean)
    ):
        assert_same_rows((row[:5] for row in collect_rows(df)), expected)

    mixed_rows = mixed_df.collect()
    words = {
        source: [row.text.split() for row in mixed_rows if row.source == source]
        for source in ("b", None)
    }
    assert (
        sum(map(len, words["b"])) == 3_000 and words[None] == [clean[20][1].split()] * 3
    )
    assert sum(len(row.text.split()) for row in mixed_rows) == 32_100
    assert all(row.n_chars == len(row.text) for row in mixed_rows)
    expected_token_counts = [
        (row.doc_id, len(reference_token_ids(row.text)) + 1) for row in mixed_rows
    ]
    assert_same_rows(
        collect_rows(encoded_df.select("doc_id", "n_tokens")), expected_token_counts
    )


def test_empty_input_produces_empty_output(spark, data_dir):
    table(spark, [], DOCUMENT_SCHEMA).write.parquet(f"{data_dir}/documents.parquet")
    assert corpus_pipeline.run(spark, data_dir).isEmpty()
