"""Test that q-gram filtering with banded alignment finds the same matches as full alignment."""

import random

import pyarrow as pa
import pytest

from shortlist.llm import passage_search
from shortlist.llm.decontamination import drop_contaminated, mark_contaminated
from shortlist.llm.jobs import benchmark_leaks
from shortlist.llm.passage_search import MatchRule, PassageIndex
from tests.helpers import assert_same_rows, collect_rows, run_sql
from tests.llm.corpus import (
    documents,
    edit_distance,
    generate_text,
    table,
    with_clashing_columns,
)

ITEM_SCHEMA = "item_id long, text string"


def apply_random_edits(rng: random.Random, text: str, edit_count: int) -> str:
    for _ in range(edit_count):
        pos = rng.randrange(len(text))
        text = text[:pos] + rng.choice(["", "é", "a" + text[pos]]) + text[pos + 1 :]
    return text


@pytest.mark.parametrize("hits_at_once", [7, 1 << 20])
def test_search_matches_brute_force_alignment(monkeypatch, hits_at_once):
    monkeypatch.setattr(passage_search, "_HITS_AT_ONCE", hits_at_once)
    rng = random.Random(hits_at_once)
    rule = MatchRule(passage_chars=20, max_edits=3, stride=6, min_chars=12, q=3)
    items = ["".join(rng.choices("abcé", k=size)) for size in (11, 12, 19, 20, 33)] + [
        "ab" * 11
    ]
    edited = (
        apply_random_edits(rng, rng.choice(items), rng.randrange(7)) for _ in range(200)
    )
    texts = ["c" * rng.randrange(3) + text[rng.randrange(3) :] for text in edited]
    texts += [items[3][:10], items[3][10:], "", "ab" * 60]
    expected = {}
    for item_index, item in enumerate(items[1:], 1):
        last_start = max(len(item) - 20, 0)
        passages = [
            item[start : start + 20] for start in [*range(0, last_start, 6), last_start]
        ]
        for row, text in enumerate(texts):
            edits = min(
                edit_distance(passage, text, anywhere=True) for passage in passages
            )
            if edits <= len(passages[0]) * 3 // 20:
                expected[row, item_index] = edits
    matches = PassageIndex(pa.array(items), rule).search(pa.array(texts))
    sorted_matches = sorted(
        zip(matches.edits, matches.rows, matches.items), reverse=True
    )
    assert {(row, item): edits for edits, row, item in sorted_matches} == expected
    assert 40 < len(expected) < 160


def find_match_pairs(
    texts: list[str], items: list[str], rule: MatchRule = MatchRule()
) -> set[tuple]:
    matches = PassageIndex(pa.array(items), rule).search(pa.array(texts))
    return set(zip(matches.rows, matches.items))


def test_detects_13_word_overlap_at_every_offset():
    words = generate_text(1, 60).split() + list("abcdefghijklmnop")
    texts = [
        f"zz {' '.join(words[start : start + 13])} zz"
        for start in range(len(words) - 12)
    ]
    assert find_match_pairs(texts, [" ".join(words)]) == {
        (row, 0) for row in range(len(texts))
    }


def test_detects_item_with_any_single_word_edit():
    words = generate_text(2, 11).split()
    # Synthetic edits: substitute each word, delete it, or insert another word after it.
    texts = [
        " ".join([*words[:i], *replacement, *words[i + 1 :]])
        for i, word in enumerate(words)
        for replacement in (["x" * 20], [], [word, "x" * 20])
    ]
    assert find_match_pairs(texts, [" ".join(words)]) == {
        (row, 0) for row in range(len(texts))
    }


def test_short_item_requires_exact_normalized_match():
    texts = ["So, WHAT is 2 + 2?", "what is 2+3", "what is 2+22", "what is", "2+2"]
    assert find_match_pairs(texts, ["What is 2+2?", "what"]) == {(0, 0)}


def test_word_ngram_search_matches_brute_force_alignment():
    rng = random.Random(7)
    items = [rng.choices("abcé", k=size) for size in (2, 3, 5, 6, 7, 12)]
    texts = [rng.choices("abcéz", k=rng.randrange(25)) for _ in range(400)]
    texts += [
        list(apply_random_edits(rng, "".join(item), rng.randrange(3)))
        for item in items * 20
    ]
    expected = {
        (row, item_index)
        for item_index, item in enumerate(items)
        for row, text in enumerate(texts)
        for start in range(max(len(item) - 7, 0) + 1)
        if edit_distance(item[start : start + 7], text, anywhere=True)
        <= (len(item) >= 5)
    }
    rule = MatchRule(max_edits=0, min_chars=8, q=3, run_words=7)
    assert (
        find_match_pairs([*map(" ".join, texts)], [*map(" ".join, items)], rule)
        == expected
    )
    assert {item_index for _, item_index in expected} == set(range(len(items)))


def test_rejects_max_edits_too_large_for_qgram_filter():
    with pytest.raises(ValueError, match="every q-gram"):
        MatchRule(max_edits=20)


@pytest.mark.parametrize("chars_per_pass", [300, 10_000])
def test_detects_contamination_in_edge_case_rows(spark, chars_per_pass):
    first, second, third = (generate_text(seed, 40) for seed in (1, 2, 3))
    items = [
        (1, first),
        (1, first),
        (2, second),
        (None, third),
        (4, None),
        (5, ""),
        (6, "the"),
    ]
    rows = [
        (1, f"Größe:  {first}. More"),
        (2, second.upper().replace(" ", ",\n")),
        (
            3,
            f"{generate_text(4, 200_000)} {apply_random_edits(random.Random(1), second[50:170], 4)}",
        ),
        (None, third),
        (None, third),
        (1, f"the {first[:60]} {generate_text(5, 30)}"),
        (6, None),
        (7, ""),
    ]
    docs_df = documents(spark, rows)
    benchmark_df = with_clashing_columns(table(spark, items, ITEM_SCHEMA))
    marked = mark_contaminated(
        docs_df, benchmark_df, chars_per_pass=chars_per_pass
    ).collect()
    actual = [
        (row.doc_id, row.contaminated, [leak.item_id for leak in row.leaks])
        for row in marked
    ]
    contaminated = [
        (1, True, [1]),
        (2, True, [2]),
        (3, True, [2]),
        *2 * [(None, True, [None])],
    ]
    assert_same_rows(
        actual, contaminated + [(1, False, []), (6, False, []), (7, False, [])]
    )
    (leak,) = (leak for row in marked for leak in row.leaks if row.doc_id == 1)
    assert rows[0][1][leak.start : leak.stop] == first and leak.edits == 0

    clean_df = drop_contaminated(docs_df, benchmark_df, chars_per_pass=chars_per_pass)
    assert (
        clean_df.columns == docs_df.columns
        and sorted(row[:2] for row in clean_df.collect()) == rows[5:]
    )


def test_empty_tables(spark):
    empty_benchmark_df = table(spark, [], ITEM_SCHEMA)
    docs_df = documents(spark, [(1, generate_text(1, 40))])
    assert collect_rows(mark_contaminated(docs_df, empty_benchmark_df)) == [
        (1, False, [])
    ]
    assert mark_contaminated(
        documents(spark, []), table(spark, [(1, "x" * 99)], ITEM_SCHEMA)
    ).isEmpty()


def test_job_flags_documents_containing_benchmark_items(spark, sample_dir):
    exact_match_sql = "SELECT DISTINCT doc_id FROM documents d JOIN benchmark b ON contains(d.text, b.text)"
    expected = set(run_sql(sample_dir, exact_match_sql).fetchall())
    actual = set(
        collect_rows(
            benchmark_leaks(spark, sample_dir).filter("contaminated").select("doc_id")
        )
    )
    assert expected and expected <= actual and len(actual) <= 1.2 * len(expected)
