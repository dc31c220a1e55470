"""Language identification using unigram models that sum over all segmentations.

All languages share one fixed, public vocabulary of word pieces, and each has its own piece
probabilities. The likelihood of a text is the sum over all its segmentations, computed with the
forward algorithm. Pieces never cross word boundaries, so this is the product of word likelihoods.
"""

from collections.abc import Collection
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from shortlist.llm.piece_lattice import WORD_START, Lattice, PieceTrie
from shortlist.llm.ragged import reduce_rows, lengths_to_row_indices
from shortlist.llm.tasks import WorkerLocal, map_slices, map_texts, safe_text
from shortlist.llm.texts import (
    LETTER,
    MARK,
    Words,
    classify_char,
    classify_bytes,
    split_words,
    to_utf8_buffers,
)
from shortlist.llm.tokenizer import resolve_vocabulary_path
from shortlist.llm.workspace import Workspace
from shortlist.schema import INT, LONG, TEXT, struct_of
from shortlist.session import create_local_df

UNDETERMINED = "und"
DEFAULT_VOCABULARY = "piece_bpe_32k.model"
# Limits the size of the model, a pieces-by-languages matrix that is sent to every task.
MAX_LANGUAGES = 500
PREDICTION_SCHEMA = "lang_pred string, score double, coverage double"

# Fraction of each language's probability mass spread uniformly, so no word has zero probability.
_SMOOTHING = 0.01
# Expected counts are summed in fixed point, as integer multiples of 1 / _RESOLUTION.
_RESOLUTION = 4_096
# Words are batched so that a lattice has at most this many (word, language) cells per position.
_LATTICE_CELLS = 1 << 16


@dataclass(frozen=True)
class LanguageModel:
    """Unigram probabilities of `pieces` for each of `languages`."""

    languages: list[str]
    pieces: list[bytes]
    probabilities: np.ndarray

    def identify(self, docs: DataFrame) -> DataFrame:
        """Add `lang_pred`, `score` and `coverage`, computed from each row's full text.

        `score` is the posterior of the most likely language under a uniform prior, with ties broken
        by name. `coverage` is the fraction of letters in words whose most likely language is the
        predicted one, so it is low for mixed-language texts. Null texts and texts without letters
        get `und` and zeros, as does every text if the model has no languages. Rows are scored
        independently, and empty input yields empty output. Existing columns with these three names
        are overwritten.
        """
        prediction = self._prediction(docs)
        column_names = ("lang_pred", "score", "coverage")
        return docs.withColumns({name: prediction[name] for name in column_names})

    def keep_identified(
        self,
        docs: DataFrame,
        languages: Collection[str] | None = None,
        min_score: float = 0.9,
        min_coverage: float = 0.5,
    ) -> DataFrame:
        """Filter to rows in `languages` (default: all) that meet `min_score` and `min_coverage`."""
        prediction = self._prediction(docs)
        return docs.filter(
            prediction["lang_pred"].isin(
                list(self.languages if languages is None else languages)
            )
            & (prediction["score"] >= min_score)
            & (prediction["coverage"] >= min_coverage)
        )

    def _prediction(self, docs: DataFrame) -> Column:
        scorer = WorkerLocal(docs.sparkSession, partial(_Scorer, self))
        return map_texts(
            lambda batch: scorer.get().predict(batch["text"]), PREDICTION_SCHEMA
        )


def fit_language_model(
    docs: DataFrame,
    docs_per_language: int = 2_000,
    iterations: int = 3,
    vocabulary_path: str | None = None,
) -> LanguageModel:
    """Fit piece probabilities to `text` and `lang` using expectation maximisation.

    Languages with more than `docs_per_language` rows are downsampled to about that many full texts
    by a hash of `doc_id` and `text`. Rows with a null `lang` or no letters are ignored, and
    duplicate rows each count. Empty input yields a model with no languages.
    """
    spark = docs.sparkSession
    pieces = PieceTrie(_load_word_pieces(vocabulary_path)).pieces
    labelled = docs.select("doc_id", "text", F.col("lang").cast("string")).filter(
        F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")
    )
    doc_counts = sorted(labelled.groupBy("lang").count().take(MAX_LANGUAGES + 1))
    if len(doc_counts) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    language_rows = [(index, *row) for index, row in enumerate(doc_counts)]
    languages = create_local_df(
        spark, language_rows, struct_of(language=INT, lang=TEXT, size=LONG)
    )
    sample = (
        labelled.join(F.broadcast(languages), "lang")
        .filter(F.pmod(F.xxhash64("doc_id", "text"), "size") < docs_per_language)
        .select("language", safe_text())
    )

    trie = WorkerLocal(spark, partial(PieceTrie, pieces))
    probabilities = np.full((len(pieces), len(doc_counts)), 1 / len(pieces))
    with Workspace(spark, "language-model") as workspace:
        partial_counts = map_slices(
            sample, _count_words, "language int, text binary, count long"
        )
        word_counts = workspace.table(
            partial_counts.groupBy("language", "text").agg(
                F.sum("count").alias("count")
            )
        )
        for _ in range(iterations):
            probabilities = _run_em_step(word_counts, trie, probabilities)
    return LanguageModel([name for name, _ in doc_counts], pieces, probabilities)


def _load_word_pieces(vocabulary_path: str | None) -> list[bytes]:
    """Load the pieces of a SentencePiece model that can occur in a lowercase word."""
    path = resolve_vocabulary_path(vocabulary_path, DEFAULT_VOCABULARY)
    model = SentencePieceProcessor(model_file=str(path))
    return [
        piece.encode().replace("▁".encode(), WORD_START)
        for piece in model.id_to_piece(list(range(len(model))))
        if all(
            classify_char(character) in (MARK, LETTER)
            for character in piece.removeprefix("▁")
        )
    ]


def _extract_words(texts: pa.Array) -> tuple[Words, np.ndarray]:
    """Return each text's lowercased words and a mask of the texts that contain a letter."""
    data, offsets = to_utf8_buffers(texts)
    byte_classes = classify_bytes(data)
    cased = split_words(data, offsets, byte_classes >= MARK)
    lowercased = pc.utf8_lower(
        cased.distinct.cast(pa.large_string())
    ).dictionary_encode()
    words = Words(
        lowercased.dictionary, lowercased.indices.to_numpy()[cased.codes], cased.offsets
    )
    return words, reduce_rows(np.maximum, byte_classes, offsets) >= LETTER


def _count_words(docs: pa.RecordBatch) -> dict:
    words, _ = _extract_words(docs["text"])
    languages = docs["language"].to_numpy()[
        lengths_to_row_indices(np.diff(words.offsets))
    ]
    packed_keys, counts = np.unique(
        words.codes * np.int64(MAX_LANGUAGES) + languages, return_counts=True
    )
    codes, languages = np.divmod(packed_keys, MAX_LANGUAGES)
    return {"language": languages, "text": words.distinct.take(codes), "count": counts}


def _run_em_step(
    word_counts: DataFrame, trie: WorkerLocal, probabilities: np.ndarray
) -> np.ndarray:
    """Run one EM step, collecting one count per (piece, language) to the driver."""

    def compute_expected_counts(batch: pa.RecordBatch) -> dict:
        counts = np.zeros(probabilities.shape, np.int64)
        for language in batch["language"].unique().to_pylist():
            language_batch = batch.filter(pc.equal(batch["language"], language))
            weights = language_batch["count"].to_numpy() * _RESOLUTION
            lattice = Lattice(trie.get(), language_batch["text"])
            counts[:, language] = lattice.expected_counts(
                probabilities[:, language].copy(), weights
            )
        pieces, languages = np.nonzero(counts)
        return {
            "piece": pieces,
            "language": languages,
            "count": counts[pieces, languages],
        }

    partial_sums = map_slices(
        word_counts, compute_expected_counts, "piece int, language int, count long"
    )
    sums = (
        partial_sums.groupBy("piece", "language")
        .agg(F.sum("count").alias("count"))
        .toArrow()
    )
    counts = np.zeros(probabilities.shape)
    counts[sums["piece"].to_numpy(), sums["language"].to_numpy()] = sums[
        "count"
    ].to_numpy()
    return (1 - _SMOOTHING) * counts / np.maximum(
        counts.sum(axis=0), 1
    ) + _SMOOTHING / len(counts)


class _Scorer:
    """Worker-local scorer that holds a model and its piece trie."""

    def __init__(self, model: LanguageModel):
        self._trie = PieceTrie(model.pieces)
        self._probabilities = model.probabilities
        self._names = np.array([*model.languages, UNDETERMINED], object)

    def predict(self, texts: pa.Array) -> dict:
        """Predict each text's language and return the columns of `PREDICTION_SCHEMA`."""
        (distinct_words, codes, offsets), has_letter = _extract_words(texts)
        best_language = 0
        score = np.zeros(len(texts))
        coverage = np.zeros(len(texts))
        if has_letter.any() and self._probabilities.size:
            codes, word_log_probs = codes.astype(np.intp), self._log_likelihoods(
                distinct_words
            )
            text_log_probs = np.stack(
                [
                    reduce_rows(np.add, log_probs[codes], offsets)
                    for log_probs in word_log_probs
                ]
            )
            best_language = text_log_probs.argmax(axis=0)
            score = 1 / np.exp(text_log_probs - text_log_probs.max(axis=0)).sum(axis=0)
            word_lengths = pc.utf8_length(distinct_words).to_numpy()[codes]
            matches_prediction = word_log_probs.argmax(axis=0)[codes] == np.repeat(
                best_language, np.diff(offsets)
            )
            covered_letters = reduce_rows(
                np.add, word_lengths * matches_prediction, offsets
            )
            coverage = covered_letters / np.maximum(
                reduce_rows(np.add, word_lengths, offsets), 1
            )
        return {
            "lang_pred": self._names[np.where(has_letter, best_language, -1)],
            "score": score * has_letter,
            "coverage": coverage * has_letter,
        }

    def _log_likelihoods(self, words: pa.Array) -> np.ndarray:
        """Return a log-likelihood matrix of shape (languages, words)."""
        batch_size = _LATTICE_CELLS // self._probabilities.shape[1]
        lattices = (
            Lattice(self._trie, words[start : start + batch_size])
            for start in range(0, len(words), batch_size)
        )
        return np.hstack(
            [lattice.log_likelihoods(self._probabilities) for lattice in lattices]
        )
