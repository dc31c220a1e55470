"""Toxicity scores from gradient-boosted trees over dense features, with isotonic calibration.

Besides fixed word lists, the features use a lexicon learned from the labels. Training features are
computed out-of-fold: each fold uses a lexicon learned from the other folds, so its features are as
noisy as those of unseen texts. One fold is held out from tree training and used for calibration.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shortlist.arrays import matrix_to_list_array
from shortlist.llm.ragged import lengths_to_row_indices
from shortlist.llm.tasks import map_slices, map_texts, safe_text
from shortlist.llm.toxicity_features import Lexicon, TokenizedTexts
from shortlist.llm.workspace import Workspace, broadcast_if_small, pack_row_struct
from shortlist.schema import DOUBLE, struct_of
from shortlist.session import create_local_df

NUM_FOLDS = 5
# Maximum lexicon size. The terms found in the most toxic examples are kept.
MAX_TERMS = 20_000

# A text gives a term a full vote if the term makes up at least this fraction of its words, and a
# partial vote otherwise. This keeps long texts, which contain nearly every term, from dominating.
_FULL_VOTE, _FULL_VOTE_SHARE = 100, 0.01
_MIN_TOXIC_VOTES = 2 * _FULL_VOTE
# Smoothing pseudo-count added to each term's clean votes.
_CLEAN_PRIOR = _FULL_VOTE // 2
# Weight of the raw score in the final score. Preserves ranking where the calibration curve is flat.
_TIE_BREAK = 1e-3
_EXAMPLES_PER_TASK = 100_000


@dataclass(frozen=True)
class ToxicityModel:
    """Toxicity classifier. Unless trained on both classes, it has no trees and scores `base_rate`."""

    base_rate: float
    lexicon: Lexicon | None = None
    trees: GBTClassificationModel | None = None
    calibration: IsotonicRegressionModel | None = None

    def score(self, docs: DataFrame) -> DataFrame:
        """Add `score`, the toxicity probability, and `predicted`: 1 if `score` >= 0.5, else 0.

        The score depends only on the full text. Null text is treated as empty, with all-zero features.
        Rows are scored independently, so duplicates get the same score and empty input gives empty
        output. Existing `score` and `predicted` columns are overwritten; all others are preserved.
        """
        if self.trees is None:
            scored_df = docs.select(
                pack_row_struct(), F.lit(self.base_rate).alias("score")
            )
        else:
            features_df = docs.select(
                pack_row_struct(), _extract_features(self.lexicon, F.lit(NUM_FOLDS))
            )
            calibrated_df = self.calibration.transform(
                _add_raw_score(features_df, self.trees)
            )
            blended_score = (1 - _TIE_BREAK) * F.col("prediction") + _TIE_BREAK * F.col(
                "raw"
            )
            scored_df = calibrated_df.select("row", blended_score.alias("score"))
        predicted = (F.col("score") >= 0.5).cast("int")
        result = (
            F.col("row")
            .withField("score", F.col("score"))
            .withField("predicted", predicted)
        )
        return scored_df.select(result.alias("row")).select("row.*")


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    trees: int = 20,
    depth: int = 3,
    seed: int = 0,
) -> ToxicityModel:
    """Train on the full texts of up to `max_examples` labelled documents, sampled by id hash.

    `labels` has `doc_id` and `toxic` (0 or 1). Null labels and null or unknown ids are ignored. An
    id with several labels is toxic if any label is, and an id with several texts uses the one that
    sorts first. If there are no training examples, every text scores 0.
    """
    with Workspace(docs.sparkSession, "toxicity") as workspace:
        examples = workspace.table(
            _sample_examples(workspace, docs, labels, max_examples, seed)
        )
        summary = examples.agg(F.count("*"), F.avg("label"), F.max("fold"))
        num_examples, base_rate, max_fold = summary.first()
        if not max_fold or base_rate in (0, 1):
            return ToxicityModel(base_rate or 0.0)
        lexicon = _learn_lexicon(examples, base_rate)
        features = _extract_features(lexicon, F.col("fold"))
        features_df = workspace.table(
            examples.select("doc_id", "label", "fold", features)
        )

        # Partitioning and row order depend only on the data, so any cluster trains the same trees.
        num_partitions = math.ceil(num_examples / _EXAMPLES_PER_TASK)
        train_df = (
            features_df.filter(F.col("fold") > 0)
            .repartitionById(
                num_partitions, F.pmod(F.hash("doc_id"), F.lit(num_partitions))
            )
            .sortWithinPartitions("doc_id")
            .withColumn("features", array_to_vector("features"))
        )
        gbt_params = {
            "maxIter": trees,
            "maxDepth": depth,
            "maxBins": 128,
            "minInstancesPerNode": 3,
        }
        gbt_model = GBTClassifier(**gbt_params, stepSize=0.2, seed=seed).fit(train_df)
        holdout_df = _add_raw_score(features_df.filter(F.col("fold") == 0), gbt_model)
        return ToxicityModel(base_rate, lexicon, gbt_model, _fit_calibrator(holdout_df))


def _sample_examples(
    workspace: Workspace, docs: DataFrame, labels: DataFrame, limit: int, seed: int
) -> DataFrame:
    sampled_labels = workspace.table(
        labels.select("doc_id", "toxic")
        .dropna()
        .join(docs.select("doc_id"), "doc_id", "left_semi")
        .groupBy("doc_id")
        .agg((F.max("toxic").cast("int") > 0).cast("int").alias("label"))
        .orderBy(F.xxhash64(F.lit(seed), "doc_id"), "doc_id")
        .limit(limit)
    )
    # Assign folds by text hash so that duplicate texts can't leak labels across folds.
    return (
        docs.select("doc_id", "text")
        .join(broadcast_if_small(sampled_labels), "doc_id")
        .groupBy("doc_id", "label")
        .agg(safe_text(F.min("text")))
        .withColumn(
            "fold",
            F.pmod(F.xxhash64(F.lit(seed), "text"), F.lit(NUM_FOLDS)).cast("int"),
        )
    )


def _extract_features(lexicon: Lexicon, version: Column) -> Column:
    def compute_features(batch: pa.RecordBatch) -> dict:
        matrix = TokenizedTexts(batch["text"]).features(
            lexicon, batch["version"].to_numpy()
        )
        return {"features": matrix_to_list_array(matrix)}

    feature_struct = map_texts(
        compute_features, "features array<double>", version.alias("version")
    )
    return feature_struct["features"].alias("features")


def _add_raw_score(features_df: DataFrame, trees: GBTClassificationModel) -> DataFrame:
    predictions = trees.transform(
        features_df.withColumn("features", array_to_vector("features"))
    )
    raw_score = vector_to_array("probability")[1].alias("raw")
    return predictions.select(*features_df.drop("features").columns, raw_score)


def _fit_calibrator(holdout_df: DataFrame) -> IsotonicRegressionModel:
    # Add both endpoints to keep the curve increasing even if the holdout fold has only one class.
    schema = struct_of(raw=DOUBLE, label=DOUBLE)
    endpoints = create_local_df(
        holdout_df.sparkSession, [(0.0, 0.0), (1.0, 1.0)], schema
    )
    return IsotonicRegression(featuresCol="raw").fit(
        holdout_df.select(schema.names).union(endpoints)
    )


def _learn_lexicon(examples: DataFrame, base_rate: float) -> Lexicon:
    """Weight each term by the fraction of its votes from toxic texts, keeping only high weights.

    Lexicon version f excludes fold f, and version `NUM_FOLDS` uses all examples.
    """
    min_weight = (1 + base_rate) / 2
    vote_cols = [f"votes_{i}" for i in range(2 * NUM_FOLDS)]
    schema = ", ".join(["term string", *(f"{name} int" for name in vote_cols)])

    def count_terms(batch: pa.RecordBatch) -> dict:
        terms, counts = _count_term_votes(batch)
        return {"term": terms, **dict(zip(vote_cols, counts))}

    partial_votes = map_slices(
        examples.select("text", "label", "fold").distinct(), count_terms, schema
    )
    total_votes = partial_votes.groupBy("term").agg(
        *(F.sum(name).alias(name) for name in vote_cols)
    )
    clean, toxic = (
        F.expr(" + ".join(cols))
        for cols in (vote_cols[:NUM_FOLDS], vote_cols[NUM_FOLDS:])
    )
    # Upper bound on a term's weight across all lexicon versions.
    max_weight = toxic / (
        toxic + clean - F.greatest(*vote_cols[:NUM_FOLDS]) + _CLEAN_PRIOR
    )
    candidates = total_votes.filter(
        (toxic >= _MIN_TOXIC_VOTES) & (max_weight >= min_weight)
    )
    table = candidates.orderBy(toxic.desc(), "term").limit(MAX_TERMS).toArrow()

    counts = np.stack([table[name].to_numpy() for name in vote_cols], axis=1).reshape(
        -1, 2, NUM_FOLDS
    )
    holdout_votes = np.pad(counts, [(0, 1), (0, 0), (0, 1)])
    clean, toxic = (holdout_votes.sum(axis=2, keepdims=True) - holdout_votes).transpose(
        1, 0, 2
    )
    weights = toxic / (toxic + clean + _CLEAN_PRIOR)
    weights *= (toxic >= _MIN_TOXIC_VOTES) & (weights >= min_weight)
    return Lexicon(table["term"].combine_chunks(), weights.astype(np.float32))


def _count_term_votes(examples: pa.RecordBatch) -> tuple[pa.Array, np.ndarray]:
    """Return the distinct terms in `examples` and each term's vote count per label and fold."""
    tokenized = TokenizedTexts(examples["text"])
    terms = pa.concat_arrays(tokenized.terms).dictionary_encode()
    word_counts = np.diff(tokenized.offsets)
    word_term_ids = np.stack(
        np.split(terms.indices.to_numpy().astype(np.int64), len(tokenized.terms))
    )
    pair_keys = word_term_ids[:, tokenized.codes] * len(
        examples
    ) + lengths_to_row_indices(word_counts)
    pair_keys, term_counts = np.unique(pair_keys, return_counts=True)
    term_ids, rows = np.divmod(pair_keys, len(examples))
    vote_fractions = np.minimum(term_counts / word_counts[rows] / _FULL_VOTE_SHARE, 1)
    label_fold_ids = (
        examples["label"].to_numpy() * NUM_FOLDS + examples["fold"].to_numpy()
    )
    votes = np.zeros((2 * NUM_FOLDS, len(terms.dictionary)), np.int32)
    np.add.at(
        votes,
        (label_fold_ids[rows], term_ids),
        np.ceil(_FULL_VOTE * vote_fractions).astype(np.int32),
    )
    return terms.dictionary, votes
