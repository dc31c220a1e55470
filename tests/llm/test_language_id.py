"""Test the forward algorithm against brute-force segmentation, and language ID on unseen text."""

import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from shortlist.llm.jobs import document_languages
from shortlist.llm.language_id import fit_language_model
from shortlist.llm.piece_lattice import Lattice, PieceTrie
from tests.helpers import collect_rows, run_sql
from tests.llm.corpus import documents, generate_text

ALPHABETS = {"aa": "aeioklmn", "bb": "aeiorstü", "el": "αεικλμνο"}


def segmentations(word: bytes, pieces: list[bytes]) -> list[list[int]]:
    if not word:
        return [[]]
    prefix_ids = [n for n, piece in enumerate(pieces) if word.startswith(piece)]
    return [
        [n, *rest]
        for n in prefix_ids
        for rest in segmentations(word[len(pieces[n]) :], pieces)
    ]


def test_lattice_sums_over_all_segmentations():
    trie = PieceTrie([b" a", b"ab", b"ba", b"aba", b" abab", b"bb", "é".encode()])
    probabilities = (
        np.random.default_rng(0).dirichlet(np.ones(len(trie.pieces)), 2).T.copy()
    )
    words = ["ababab", "a", "bbébb", "z"]
    weights = np.array([1, 2, 3, 4]) * 10**9
    lattice = Lattice(trie, pa.array(words))
    reference_counts = Counter()
    for word, weight, log_likelihoods in zip(
        words, weights, lattice.log_likelihoods(probabilities).T
    ):
        paths = segmentations(b" " + word.encode(), trie.pieces)
        path_probs = np.array([probabilities[path].prod(axis=0) for path in paths])
        np.testing.assert_allclose(log_likelihoods, np.log(path_probs.sum(axis=0)))
        for path, posterior in zip(paths, path_probs[:, 0] / path_probs[:, 0].sum()):
            reference_counts.update(
                {piece: path.count(piece) * posterior * weight for piece in path}
            )
    counts = lattice.expected_counts(probabilities[:, 0], weights)
    np.testing.assert_allclose(
        counts, [reference_counts[n] for n in range(len(counts))], atol=20
    )


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (n, generate_text(n, 50, ALPHABETS[lang]), lang)
        for lang in ALPHABETS
        for n in range(40)
    ]
    rows += [(None, generate_text(1, 50), None), (1, None, "cc"), (2, "12 ?", "dd")]
    return fit_language_model(documents(spark, rows, "lang"), docs_per_language=20)


def test_identifies_unseen_and_edge_case_texts(spark, model):
    mixed_language_text = (
        generate_text(1, 2_000, ALPHABETS["aa"])
        + " "
        + generate_text(2, 200_000, ALPHABETS["bb"])
    )
    cases = [
        (generate_text(99, 6, letters).upper(), lang)
        for lang, letters in ALPHABETS.items()
    ]
    cases += [
        (None, "und"),
        ("", "und"),
        ("12 \u0301 !?", "und"),
        ("klmn" * 50_000, "aa"),
    ]
    cases += [(mixed_language_text, "bb"), cases[0]]
    docs_df = documents(spark, [(None, text, lang) for text, lang in cases], "lang")
    predictions_df = model.identify(docs_df)
    assert predictions_df.columns == [*docs_df.columns, "coverage"]
    for row in predictions_df.drop("text").collect():
        assert row.lang_pred == row.lang and row.row == "mine"
        assert row.score == 0 if row.lang == "und" else 0.9 < row.score <= 1
    assert model.identify(documents(spark, [])).isEmpty()


def test_filter_drops_mixed_language_excluded_language_and_null_texts(spark, model):
    texts = [generate_text(7, 30, letters) for letters in ALPHABETS.values()]
    docs_df = documents(spark, list(enumerate([*texts, " ".join(texts), None])))
    filtered_df = model.keep_identified(docs_df)
    assert filtered_df.columns == docs_df.columns and sorted(
        row[0] for row in filtered_df.collect()
    ) == [0, 1, 2]
    assert collect_rows(model.keep_identified(docs_df, ["el"]).select("doc_id")) == [
        (2,)
    ]


def test_ties_break_alphabetically_and_untrained_model_predicts_und(spark):
    docs_df = documents(spark, [(1, "same", "y"), (1, "same", "x")], "lang")
    tied_row = fit_language_model(docs_df, iterations=1).identify(docs_df).first()
    assert tied_row.lang_pred == "x" and math.isclose(tied_row.score, 0.5)
    untrained_row = (
        fit_language_model(docs_df.limit(0), iterations=1).identify(docs_df).first()
    )
    assert (untrained_row.lang_pred, untrained_row.score) == ("und", 0)


def test_job_accuracy_on_held_out_documents(spark, sample_dir):
    labels = dict(run_sql(sample_dir, "SELECT doc_id, lang FROM documents").fetchall())
    rows = document_languages(spark, sample_dir).collect()
    is_correct = [row.lang_pred == labels[row.doc_id] for row in rows if row.held_out]
    assert (
        len(rows) == len(labels)
        and len(is_correct) > len(labels) / 5
        and np.mean(is_correct) > 0.98
    )
