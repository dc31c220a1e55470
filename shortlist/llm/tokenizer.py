"""Vectorized byte-level BPE tokenization, with a cache of token ids for recently seen words."""

import codecs
import json
import os
from functools import partial
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from shortlist.llm.ragged import lengths_to_offsets, chunk_by_size, ranges
from shortlist.llm.tasks import WorkerLocal
from shortlist.llm.texts import from_utf8_buffers, to_utf8_buffers
from shortlist.llm.word_cache import WordCache

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
# The `tokenizers` library has about 100 bytes of memory overhead per input byte in a call.
_BYTES_PER_CALL = 1 << 14

# A plain word consists of Latin letters, so the byte-level pre-tokenizer never splits it.
_PLAIN_WORD = "^ ?[A-Za-zÀ-ÖØ-öø-ž]+$"
# Plain words are BPE-encoded in groups, joined by a separator byte that none of them contains.
_BARRIER, _WORDS_PER_RUN = b"\n", 64
# Byte-level vocabularies map printable bytes to themselves and the rest to U+0100 onwards.
_NON_PRINTABLE_BYTES = [
    byte for byte in range(256) if byte == 0x20 or not chr(byte).isprintable()
]
_BYTE_SYMBOLS = "".join(
    chr(
        0x100 + _NON_PRINTABLE_BYTES.index(byte)
        if byte in _NON_PRINTABLE_BYTES and byte != 0x0A
        else byte
    )
    for byte in range(256)
)


def resolve_vocabulary_path(path: str | None, default_name: str) -> Path:
    """Return `path` if given, otherwise `default_name` under the $TOKENIZER_DIR directory."""
    return Path(path) if path else Path(os.environ["TOKENIZER_DIR"], default_name)


def load_encoder(spark: SparkSession, path: str | None = None) -> WorkerLocal:
    """Validate the tokenizer in the local file `path` and distribute it to the executors."""
    tokenizer_json = resolve_vocabulary_path(path, DEFAULT_TOKENIZER).read_text(
        encoding="utf-8"
    )
    config = json.loads(tokenizer_json)
    pre_tokenizer = config["pre_tokenizer"] or {}
    is_byte_level = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
        "use_regex", True
    )
    has_added_words = not all(token["special"] for token in config["added_tokens"])
    has_unsupported_options = (
        has_added_words or config["normalizer"] or config["model"].get("ignore_merges")
    )
    if (
        not is_byte_level
        or pre_tokenizer["add_prefix_space"]
        or has_unsupported_options
    ):
        raise ValueError(
            "the tokenizer must be byte-level BPE that takes the text as it is"
        )
    return WorkerLocal(spark, partial(Encoder, tokenizer_json))


class Encoder:
    """Caching encoder that produces the same ids as running `tokenizers` on each full text.

    No special tokens are added, and special token strings in the input are encoded as ordinary text.
    """

    def __init__(self, tokenizer_json: str):
        # Spark already runs one worker per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        config = json.loads(tokenizer_json)
        vocabulary = config["model"]["vocab"]
        added_tokens = config["added_tokens"]
        self.vocabulary_size = (
            max(*vocabulary.values(), *(token["id"] for token in added_tokens)) + 1
        )
        # A byte-level vocabulary represents each byte as one character.
        self.token_bytes = np.zeros(self.vocabulary_size, np.int64)
        self.token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        # Give the separator a sentinel id that is never merged and that no input text can produce.
        vocabulary[_BARRIER.decode()] = self.vocabulary_size
        self._tokenizer = Tokenizer.from_str(json.dumps(config))
        self._merger = Tokenizer(self._tokenizer.model)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._cache = WordCache()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of `texts` and each text's offset into them."""
        data, offsets = to_utf8_buffers(texts)
        split_points = _find_safe_split_points(data, offsets)
        lookup = self._cache.probe(data, split_points)
        if len(lookup.missing):
            uncached_words = (
                from_utf8_buffers(data, split_points)
                .take(lookup.missing)
                .dictionary_encode()
            )
            ids, starts, lengths = self._encode_words(uncached_words.dictionary)
            codes = uncached_words.indices.to_numpy()
            self._cache.complete(lookup, ids, starts[codes], lengths[codes])
        ids = self._cache.ids.take(ranges(lookup.starts, lookup.lengths))
        return (
            ids,
            lengths_to_offsets(lookup.lengths)[np.searchsorted(split_points, offsets)],
        )

    def decode(self, ids: np.ndarray) -> str:
        """Decode token `ids` back to text."""
        return self._tokenizer.decode(ids.tolist(), skip_special_tokens=False)

    def _encode_words(
        self, words: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the token ids of `words`, with the start and length of each word's slice."""
        is_plain = pc.match_substring_regex(words.cast(pa.large_string()), _PLAIN_WORD)
        is_plain = is_plain.to_numpy(zero_copy_only=False)
        word_bytes = words.to_numpy(zero_copy_only=False)
        sizes = pc.binary_length(words).to_numpy()
        groups = np.flatnonzero(is_plain), np.flatnonzero(~is_plain)
        encoded_chunks = [
            encode_fn(word_bytes[group[chunk]].tolist())
            for group, encode_fn in zip(groups, (self._merge, self._tokenise))
            for chunk in chunk_by_size(sizes[group], _BYTES_PER_CALL)
        ]
        ids = np.concatenate(encoded_chunks)
        order = np.concatenate(groups)
        offsets = np.searchsorted(
            lengths_to_offsets(self.token_bytes[ids]), lengths_to_offsets(sizes[order])
        )
        starts, lengths = np.empty((2, len(words)), np.int64)
        starts[order], lengths[order] = offsets[:-1], np.diff(offsets)
        return ids, starts, lengths

    def _merge(self, words: list[bytes]) -> np.ndarray:
        """Encode plain words, skipping pre-tokenization, which dominates the library's runtime."""
        starts = range(0, len(words), _WORDS_PER_RUN)
        chunks = (
            _BARRIER.join(words[start : start + _WORDS_PER_RUN]) for start in starts
        )
        symbol_strings = [
            codecs.charmap_decode(chunk, "strict", _BYTE_SYMBOLS)[0] for chunk in chunks
        ]
        encodings = self._merger.encode_batch_fast(
            symbol_strings, add_special_tokens=False
        )
        ids = np.fromiter(
            chain.from_iterable(encoding.ids for encoding in encodings), np.int32
        )
        return ids[ids < self.vocabulary_size]

    def _tokenise(self, words: list[bytes]) -> np.ndarray:
        (encoding,) = self._tokenizer.encode_batch_fast(
            [list(map(bytes.decode, words))],
            is_pretokenized=True,
            add_special_tokens=False,
        )
        return np.array(encoding.ids, np.int32)


def _find_safe_split_points(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the byte positions where texts can be split without changing their tokenization.

    The byte-level pre-tokenizer always splits at the last whitespace before non-whitespace, and at
    the first symbol or digit after a letter. Omitting a split point is harmless, so none is placed
    before a lead byte that could start a multi-byte whitespace character.
    """
    before, after = data[:-1], data[1:]
    may_be_space = (
        (after <= 0x20) | (after == 0xC2) | ((after >= 0xE1) & (after <= 0xE3))
    )
    is_split = np.zeros(len(data) + 1, bool)
    is_split[: len(before)] = ((before == 0x20) | (before == 0x0A)) & ~may_be_space
    is_letter = (before | 0x20) - np.uint8(ord("a")) < 26
    is_split[1 : len(data)] |= is_letter & (after < ord("A"))
    # The lookahead from a text's last byte reads into the next text, so ignore its result.
    is_split[offsets - 1] = False
    is_split[offsets] = True
    return np.flatnonzero(is_split)
