"""Tests for line deduplication against a brute-force pairwise comparison."""

import random
import re
from itertools import combinations

import duckdb
import pytest

from shortlist.llm.line_dedup import dedup_lines, normalise_line
from shortlist.llm.simhash import SimHash
from tests.helpers import assert_same_rows, get_physical_plan, collect_rows
from tests.llm.corpus import (
    documents,
    edit_distance,
    generate_words,
    generate_text,
    reference_connected_components,
    table,
)


def compute_simhash_blocks(
    spark, normalised_lines: list[str], simhash: SimHash
) -> list[list[int]]:
    df = table(spark, list(enumerate(normalised_lines)), "number int, form string")
    return [blocks for _, blocks in sorted(collect_rows(simhash.of_forms(df)))]


def test_normalise_line_keeps_only_lowercase_words(spark):
    rng = random.Random(1)
    lines = [
        "".join(rng.choices("aZÉ語1  ,-\t\r", k=rng.randrange(12))) for _ in range(500)
    ]
    df = table(spark, [(line,) for line in lines], "line string")
    normalised_df = df.select("line", normalise_line("line"))
    assert all(
        actual == " ".join(re.findall(r"\w+", line.lower()))
        for line, actual in collect_rows(normalised_df)
    )


def test_simhash_bits_are_weighted_majority_of_distinct_words(spark):
    words = generate_words(random.Random(2), 9) + ["x" * 30]
    *word_hashes, line_hash = compute_simhash_blocks(
        spark, [*words, " ".join(words + words[:3])], SimHash()
    )
    weights = [min(len(word), 12) for word in words]
    for block_index, block in enumerate(line_hash):
        for bit in range(64):
            votes = sum(
                w
                for w, blocks in zip(weights, word_hashes)
                if blocks[block_index] >> bit & 1
            )
            assert block >> bit & 1 == (2 * votes > sum(weights))


def test_simhash_distinguishes_lines_exceeding_counter_capacity(spark):
    lines = [
        generate_text(1, 90_000),
        generate_text(1, 89_999),
        generate_text(2, 90_000),
    ]
    original, near_duplicate, unrelated = map(
        set, compute_simhash_blocks(spark, lines, SimHash())
    )
    assert original & near_duplicate and not original & unrelated


def test_dedup_keeps_first_line_of_each_connected_component(spark):
    rng, lines, simhash = random.Random(3), [], SimHash(blocks=8, block_bits=8)
    for _ in range(12):
        words = generate_words(rng, 10)
        for _ in range(6):
            lines += [" ".join(words), " ".join(rng.sample(words, 10))][
                : rng.choice([1, 1, 2])
            ]
            words[rng.randrange(10)] = generate_words(rng, 1)[0]
    lines += lines[:1] * 30
    rng.shuffle(lines)

    distinct_lines = set(lines)
    edges = [(lines.index(line), n) for n, line in enumerate(lines)] + [
        (lines.index(a), lines.index(b))
        for a, b in combinations(distinct_lines, 2)
        if 100 * edit_distance(a, b) <= 15 * max(len(a), len(b))
    ]
    roots = set(reference_connected_components(range(len(lines)), edges).values())
    assert len(roots) < 0.7 * len(distinct_lines)
    starts = range(0, len(lines), 5)
    docs = documents(
        spark, [(start, "\n".join(lines[start : start + 5])) for start in starts]
    )
    expected = [
        (start, "\n".join(lines[n] for n in range(start, start + 5) if n in roots))
        for start in starts
    ]
    assert (
        sorted(
            collect_rows(dedup_lines(docs, simhash=simhash).select("doc_id", "text"))
        )
        == expected
    )


def near_copies(line: str, num_edits: int) -> list[str]:
    """Return synthetic near-duplicates with edits spread evenly or concentrated at the ends."""
    positions = {n * len(line) // num_edits for n in range(num_edits)}
    half = num_edits // 2
    return [
        "".join("x" if i in positions else char for i, char in enumerate(line)),
        line[num_edits:],
        line[:-num_edits],
        line[half:] + "x" * half,
        "x" * half + line[: len(line) - half],
    ]


@pytest.mark.parametrize("percent, options", [(15, {}), (40, {"similarity": 0.6})])
def test_dedup_matches_pairwise_edit_similarity(spark, percent, options):
    rng, lines = random.Random(5), ["a", "ab"]
    for length in (7, 20, 79, 80, 229, 230, 380, 600, 700):
        for variant in range(5):
            for extra_edits in (0, 1):
                line = generate_text(len(lines), length)[: length - 1] + "z"
                near_duplicate = near_copies(
                    line, length * percent // 100 + extra_edits
                )[variant]
                lines += [line, re.sub("^ | $", "x", near_duplicate)]
    rng.shuffle(lines)

    all_pairs_sql = """
        WITH lines AS (SELECT unnest($1) AS line, unnest(range(len($1))) AS n)
        SELECT a.n, b.n FROM lines a JOIN lines b ON a.n < b.n
        WHERE 100 * levenshtein(a.line, b.line) <= $2 * greatest(len(a.line), len(b.line))
    """
    edges = duckdb.execute(all_pairs_sql, [lines, percent]).fetchall()
    roots = set(reference_connected_components(range(len(lines)), edges).values())
    assert 0.6 * len(lines) < len(roots) < 0.85 * len(lines)
    result = dedup_lines(documents(spark, list(enumerate(lines))), **options)
    assert {
        n for n, text in collect_rows(result.select("doc_id", "text")) if text
    } == roots


def test_edit_distance_counts_unicode_code_points(spark):
    line = "".join(random.Random(6).choices("aéж語𠀀𠀁𠀂", k=40))
    lines = [line, near_copies(line, 6)[0], line[7:]]
    result = dedup_lines(documents(spark, [(1, "\n".join(lines))]))
    assert result.first().removed_lines == [1]


def test_dedup_handles_edge_cases(spark):
    long_line = generate_text(4, 40_000)
    cases = [
        (None, "Top line", "Top line", 1, []),
        (1, "top, LINE!\r\n\n---\nnew\nNew", "\n---\nnew", 5, [0, 4]),
        (2, "---\ntwice", "---\ntwice", 2, []),
        (2, "---\ntwice", "---", 2, [1]),
        (3, None, None, 0, []),
        (4, "", "", 1, []),
        (5, long_line, long_line, 1, []),
        (6, long_line + "x", "", 1, [0]),
        (7, "aa aa aa aa aa aa bb", "aa aa aa aa aa aa bb", 1, []),
        (8, "aa aa aa aa aa bb\naa aa aa bb", "aa aa aa bb", 2, [0]),
    ]
    docs = documents(spark, [case[:2] for case in cases])
    result = dedup_lines(docs)
    assert result.columns == [*docs.columns, "removed_lines"]
    actual = collect_rows(
        result.select("doc_id", "text", "n_lines", "removed_lines", "lines")
    )
    assert_same_rows(actual, [(case[0], *case[2:], "mine") for case in cases])
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(result))
    assert dedup_lines(documents(spark, [])).isEmpty()
