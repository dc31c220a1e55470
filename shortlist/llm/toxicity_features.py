"""Dense features for toxicity classification, computed over each full text."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shortlist.llm.ragged import reduce_rows
from shortlist.llm.texts import (
    CAPITAL,
    DIGIT,
    LETTER,
    SIGN,
    from_utf8_buffers,
    classify_bytes,
    split_words,
    translate,
    to_utf8_buffers,
)

# Common abusive words in English. Other words and languages are learned from the labels.
WORD_LISTS = {
    "insult": "idiot idiots stupid moron morons dumb fool loser jerk ugly".split(),
    "profanity": "fuck fucking shit bitch bastard asshole damn crap".split(),
    "threat": "kill murder stab shoot strangle hate".split(),
}
# Second-person pronouns in English, German, French and Spanish.
SECOND_PERSON = (
    "you your yours yourself du dich dir dein deine tu toi vous votre tú usted".split()
)
# Leetspeak characters used to evade filters, and the letters they replace.
LOOKALIKES = b"013457@$"
PLAIN_LETTERS = b"oieastas"

# Word prefixes of these lengths are separate terms, so unseen inflections also match.
STEM_LETTERS = (4, 6)
# Learned terms with at least this weight are almost always abusive.
STRONG_WEIGHT = 0.85
NEARBY_WORDS = 4

FEATURE_NAMES = (
    *(f"{name}_density" for name in WORD_LISTS),
    "learned_density",
    "strong_density",
    "top_weight",
    "second_person_density",
    "second_person_proximity",
    "obfuscation_rate",
    "obfuscated_abuse_rate",
    "capital_rate",
    "punctuation_rate",
    "exclamation_rate",
)


class Lexicon(NamedTuple):
    """Learned terms. `weights` has one column per version and a final zero row for unknown terms."""

    terms: pa.Array
    weights: np.ndarray

    def weights_of(self, terms: pa.Array) -> np.ndarray:
        """Look up the weights of `terms` as a matrix of shape (terms, versions)."""
        return self.weights[
            pc.index_in(terms, self.terms).fill_null(len(self.terms)).to_numpy()
        ]


class TokenizedTexts:
    """A batch of texts split into lowercase `words`, with leetspeak characters mapped to letters.

    Words are dictionary-encoded by original spelling; text i is `codes[offsets[i]:offsets[i + 1]]`.
    `terms` holds the words, followed by their stems for each prefix length.
    """

    def __init__(self, texts: pa.Array):
        self._data, self._byte_offsets = to_utf8_buffers(texts)
        self._kinds = classify_bytes(self._data)
        in_word = self._kinds >= DIGIT
        for symbol in b"@$*":
            in_word |= self._data == symbol
        raw_words, self.codes, self.offsets = split_words(
            self._data, self._byte_offsets, in_word
        )
        trimmed = pc.ascii_rtrim(
            pc.ascii_ltrim(raw_words.cast(pa.string()), "*"), "@$*"
        )
        self._spellings = pc.utf8_lower(trimmed)
        data, offsets = to_utf8_buffers(self._spellings)
        normalized = translate(data, bytes.maketrans(LOOKALIKES, PLAIN_LETTERS))
        self.words = from_utf8_buffers(normalized, offsets).cast(pa.string())
        stems = (
            pc.utf8_slice_codeunits(self.words, 0, length) for length in STEM_LETTERS
        )
        self.terms = [
            self.words,
            *(pc.binary_join_element_wise(stem, "-", "") for stem in stems),
        ]

    def features(self, lexicon: Lexicon, versions: np.ndarray) -> np.ndarray:
        """Return the (texts, `FEATURE_NAMES`) matrix. Text i uses lexicon version `versions[i]`."""
        features_by_name = (
            self._word_features(lexicon, versions) | self._character_features()
        )
        return np.stack(
            [features_by_name[name] for name in FEATURE_NAMES], axis=1, dtype=np.float64
        )

    def _word_features(
        self, lexicon: Lexicon, versions: np.ndarray
    ) -> dict[str, np.ndarray]:
        list_masks = {name: self._is_among(words) for name, words in WORD_LISTS.items()}
        weights = np.max([lexicon.weights_of(terms) for terms in self.terms], axis=0)
        is_listed = np.any(list(list_masks.values()), axis=0)
        is_second_person = self._is_among(SECOND_PERSON)
        is_obfuscated = self._is_obfuscated()

        # Restrict the remaining work to the few words that contribute to a feature.
        is_relevant = is_listed | is_second_person | is_obfuscated | weights.any(axis=1)
        positions = np.flatnonzero(is_relevant[self.codes])
        codes = self.codes[positions]
        rows = np.searchsorted(self.offsets, positions, "right") - 1
        weight = weights[codes, versions[rows]]
        is_abusive = is_listed[codes] | (weight >= STRONG_WEIGHT)
        # Pad between texts so that the proximity window never crosses a text boundary.
        padded_positions = positions + NEARBY_WORDS * rows
        window_bounds = [
            padded_positions - NEARBY_WORDS,
            padded_positions + NEARBY_WORDS + 1,
        ]
        window_start, window_end = np.searchsorted(
            padded_positions[is_second_person[codes]], window_bounds
        )
        word_values = {
            **{f"{name}_density": mask[codes] for name, mask in list_masks.items()},
            "learned_density": weight,
            "strong_density": weight >= STRONG_WEIGHT,
            "second_person_density": is_second_person[codes],
            "second_person_proximity": is_abusive & (window_end > window_start),
            "obfuscation_rate": is_obfuscated[codes],
            "obfuscated_abuse_rate": is_obfuscated[codes] & is_abusive,
        }
        sizes = np.maximum(np.diff(self.offsets), 1)
        top_weight = np.zeros(len(versions))
        np.maximum.at(top_weight, rows, weight)
        rates = {
            name: np.bincount(rows, values, len(sizes)) / sizes
            for name, values in word_values.items()
        }
        return {**rates, "top_weight": top_weight}

    def _character_features(self) -> dict[str, np.ndarray]:
        is_char_start = (self._data & 0xC0) != 0x80

        def count_chars(mask: np.ndarray) -> np.ndarray:
            return reduce_rows(np.add, mask & is_char_start, self._byte_offsets)

        char_counts = np.maximum(count_chars(is_char_start), 1)
        letter_counts = np.maximum(count_chars(self._kinds >= LETTER), 1)
        return {
            "capital_rate": count_chars(self._kinds == CAPITAL) / letter_counts,
            "punctuation_rate": count_chars(self._kinds == SIGN) / char_counts,
            "exclamation_rate": count_chars(self._data == ord("!")) / char_counts,
        }

    def _is_among(self, words: list[str]) -> np.ndarray:
        return pc.is_in(self.words, pa.array(words)).to_numpy(zero_copy_only=False)

    def _is_obfuscated(self) -> np.ndarray:
        """Flag spellings that contain a digit or symbol followed by a letter, as in "sh*t"."""
        data, offsets = to_utf8_buffers(self._spellings)
        byte_classes = classify_bytes(data)
        is_transition = np.zeros(len(data) + 1, bool)
        is_transition[1:-1] = (byte_classes[:-1] <= DIGIT) & (
            byte_classes[1:] >= LETTER
        )
        is_transition[offsets] = False
        return reduce_rows(np.logical_or, is_transition[:-1], offsets)
