"""Vectorized character classification and word splitting, directly on Arrow buffers."""

import unicodedata
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from shortlist.llm.ragged import lengths_to_offsets

# Character classes, ordered so that one comparison selects letters, or letters and combining marks.
SPACE, SIGN, DIGIT, MARK, LETTER, CAPITAL = range(6)


class Words(NamedTuple):
    """Dictionary-encoded words. Text i has `distinct[codes[offsets[i]:offsets[i + 1]]]`."""

    distinct: pa.Array
    codes: np.ndarray
    offsets: np.ndarray


def to_utf8_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and offsets of `texts`, which must not contain nulls."""
    binary = texts.cast(pa.large_binary())
    _, offsets, data = binary.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(binary) + 1, 8 * binary.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_utf8_buffers(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow array from bytes and offsets. Zero-copy inverse of `to_utf8_buffers`."""
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def decode_code_points(data: np.ndarray) -> np.ndarray:
    """Decode UTF-8 bytes into an array of Unicode code points."""
    return np.frombuffer(str(data, "utf-8").encode("utf-32-le"), "<u4")


def classify_char(character: str) -> int:
    """Return the character class of `character`."""
    category = unicodedata.category(character)
    if character.isspace():
        return SPACE
    if category in ("Lu", "Lt"):
        return CAPITAL
    return {"L": LETTER, "M": MARK, "N": DIGIT}.get(category[0], SIGN)


_ASCII_CHAR_CLASSES = bytes(classify_char(chr(byte)) for byte in range(128)) + bytes(
    128
)


def translate(data: np.ndarray, table: bytes) -> np.ndarray:
    """Return a copy of `data` with each byte mapped through the lookup `table`."""
    return np.frombuffer(bytearray(data).translate(table), np.uint8)


def classify_bytes(data: np.ndarray) -> np.ndarray:
    """Return the class of the character that each UTF-8 byte belongs to."""
    result = translate(data, _ASCII_CHAR_CLASSES)
    non_ascii = np.flatnonzero(data >= 0x80)
    code_points, inverse = np.unique(
        decode_code_points(data[non_ascii]), return_inverse=True
    )
    classes = np.array(
        [classify_char(chr(code_point)) for code_point in code_points], np.uint8
    )
    result[non_ascii] = classes[inverse][np.cumsum(data[non_ascii] >= 0xC0) - 1]
    return result


def split_words(data: np.ndarray, offsets: np.ndarray, word_mask: np.ndarray) -> Words:
    """Split each text into words, defined as maximal runs of bytes where `word_mask` is true."""
    is_continuation = np.zeros(len(data) + 1, bool)
    np.logical_and(word_mask[:-1], word_mask[1:], out=is_continuation[1:-1])
    is_continuation[offsets] = False
    starts = np.flatnonzero(word_mask & ~is_continuation[:-1])
    lengths = np.flatnonzero(word_mask & ~is_continuation[1:]) + 1 - starts
    words = from_utf8_buffers(
        data[word_mask], lengths_to_offsets(lengths)
    ).dictionary_encode()
    return Words(
        words.dictionary, words.indices.to_numpy(), np.searchsorted(starts, offsets)
    )
