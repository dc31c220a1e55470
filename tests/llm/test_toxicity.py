"""Tests for toxicity features and scores on unseen texts. The abusive examples are synthetic."""

import numpy as np
import pyarrow as pa
import pytest

from shortlist.llm.jobs import toxicity_scores
from shortlist.llm.toxicity import fit_toxicity_model
from shortlist.llm.toxicity_features import FEATURE_NAMES, Lexicon, TokenizedTexts
from tests.helpers import collect_rows, run_sql
from tests.llm.corpus import documents, generate_text, table, with_clashing_columns

LABEL_SCHEMA = "doc_id long, toxic int"


def test_features_match_hand_computed_values():
    lexicon = Lexicon(
        pa.array(["grob", "blöd-"]), np.array([[0.9, 0], [0.6, 0.6], [0, 0]])
    )
    texts = pa.array(["YOU 1d10t! Grob, blöde a b grob you", "grob", ""])
    first, second, empty = TokenizedTexts(texts).features(lexicon, np.array([0, 1, 0]))
    assert dict(zip(FEATURE_NAMES, first)) == pytest.approx(
        {
            "insult_density": 1 / 8,
            "profanity_density": 0,
            "threat_density": 0,
            "learned_density": (0.9 + 0.6 + 0.9) / 8,
            "strong_density": 2 / 8,
            "top_weight": 0.9,
            "second_person_density": 2 / 8,
            "second_person_proximity": 3 / 8,
            "obfuscation_rate": 1 / 8,
            "obfuscated_abuse_rate": 1 / 8,
            "capital_rate": 4 / 23,
            "punctuation_rate": 2 / 35,
            "exclamation_rate": 1 / 35,
        }
    )
    assert not second.any() and not empty.any()
    assert not TokenizedTexts(pa.array([""])).features(lexicon, np.array([0])).any()


def test_model_trains_on_dirty_labels_and_detects_toxicity_in_edge_cases(spark):
    toxic_suffix = " zzgrob zzwurm zzgrob"
    rows = [(n, generate_text(n, 30) + toxic_suffix * (n % 4 == 0)) for n in range(200)]
    rows += [(200, None), (None, "x")]
    labels = [(n, int(n % 4 == 0)) for n in range(200)]
    labels += [(0, 0), (1, None), (200, 0), (None, 1), (999, 1)]
    labels = with_clashing_columns(table(spark, labels, LABEL_SCHEMA))
    model = fit_toxicity_model(documents(spark, rows), labels, trees=4)

    long_toxic_text = generate_text(1, 170_000) + toxic_suffix * 6_000
    toxic = [
        generate_text(500, 30) + toxic_suffix.upper(),
        generate_text(501, 30) + " zzgr0b zzwurmy",
        long_toxic_text,
    ]
    clean = [None, "", generate_text(502, 30), generate_text(502, 30)]
    cases = [(None, text, str(int(text in toxic))) for text in toxic + clean]
    docs = documents(spark, cases, "truth")
    scored_df = model.score(docs)
    assert scored_df.columns == docs.columns
    for row in scored_df.collect():
        assert row.predicted == int(row.truth) == (row.score >= 0.5)
        assert 0 <= row.score <= 1 and row.features == "mine"
    assert model.score(documents(spark, [])).isEmpty()


@pytest.mark.parametrize(
    ("labels", "score"), [([], 0.0), ([(1, 0)], 0.0), ([(1, 1)], 1.0)]
)
def test_model_falls_back_to_base_rate_when_a_class_is_missing(spark, labels, score):
    docs = documents(spark, [(1, "text")])
    model = fit_toxicity_model(docs, table(spark, labels, LABEL_SCHEMA))
    assert collect_rows(model.score(docs).select("score", "predicted")) == [
        (score, score)
    ]


def test_toxicity_job_is_accurate_and_calibrated_on_held_out_documents(
    spark, sample_dir
):
    labels = dict(run_sql(sample_dir, "SELECT doc_id, toxic FROM labels").fetchall())
    rows = toxicity_scores(spark, sample_dir).filter("held_out").collect()
    cases = [
        (row.score, row.predicted, labels[row.doc_id])
        for row in rows
        if row.doc_id in labels
    ]
    score, predicted, toxic = np.array(cases).T
    assert predicted[toxic == 1].mean() >= 0.8 and predicted[toxic == 0].mean() <= 0.02
    assert np.mean((score - toxic) ** 2) < 0.03
