"""Count tokens per field or section by tokenizing the whole document once.

Tokens can cross section boundaries, so tokenizing sections separately would not match what a model
sees. Instead, each token is mapped to its character span and range-joined to the sections.
"""

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shortlist.llm.ragged import lengths_to_offsets, lengths_to_row_indices
from shortlist.llm.tasks import map_slices, safe_text
from shortlist.llm.texts import to_utf8_buffers
from shortlist.llm.tokenizer import Encoder, load_encoder

# The first line is the title, and each subsequent non-empty line is a paragraph.
TITLE_AND_PARAGRAPHS = r"(?P<title>\A.+)|(?P<paragraph>.+)"
ATTRIBUTION_RULES = ("majority", "first", "proportional")
SECTION_COUNTS_SCHEMA = (
    "doc_id long, section_no int, section string, start long, stop long, "
    "inside long, crossing long, tokens double, doc_tokens long"
)

Section = tuple[str | None, int, int]


def attribute_tokens(
    docs: DataFrame,
    sections: str | Column = TITLE_AND_PARAGRAPHS,
    rule: str = "majority",
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Return one row per document section, numbered from 1, with the `tokens` attributed to it.

    `sections` is either a regex, where each match is a section named after its capture group, or a
    column of (name, start, stop) structs with code point offsets. `inside` counts tokens fully
    contained in the section, and `crossing` counts those that cross its boundary. Depending on
    `rule`, a crossing token goes to the section with most of its characters ("majority", ties to
    the earlier section), goes to the first section it overlaps ("first"), or is split by character
    overlap ("proportional"). Section 0 holds tokens that overlap no section, so a document's
    `tokens` sum to its `doc_tokens`.

    Overlapping characters belong to the section that starts first. Sections are clipped to the
    text, and those that are empty or have null bounds are dropped. A null or empty text has only
    section 0, with no tokens. Texts are never truncated. Each input row is counted independently,
    regardless of `doc_id`, and empty input produces empty output. Other columns are ignored.
    """
    if rule not in ATTRIBUTION_RULES:
        raise ValueError(f"rule must be one of {ATTRIBUTION_RULES}")
    encoder = load_encoder(docs.sparkSession, tokenizer_path)
    pattern = re.compile(sections) if isinstance(sections, str) else None

    def count_tokens(batch: pa.RecordBatch) -> dict:
        texts = batch["text"].to_pylist()
        if pattern:
            parsed = (
                [(m.lastgroup, *m.span()) for m in pattern.finditer(text)]
                for text in texts
            )
        else:
            structs = batch["sections"].to_pylist()
            parsed = (
                [tuple(span.values()) for span in spans or () if span]
                for spans in structs
            )
        disjoint = [
            _remove_overlaps(spans, len(text)) for spans, text in zip(parsed, texts)
        ]
        return _count_section_tokens(batch, disjoint, encoder.get(), rule)

    section_cols = [] if pattern else [sections.alias("sections")]
    inputs = docs.select(F.col("doc_id").cast("long"), safe_text(), *section_cols)
    return map_slices(inputs, count_tokens, SECTION_COUNTS_SCHEMA)


def concat_fields(*fields: str, separator: str = "\n") -> tuple[Column, Column]:
    """Return the concatenated columns and their section spans, treating nulls as empty strings."""
    values = [F.coalesce(field, F.lit("")) for field in fields]
    spans, start = [], F.lit(0)
    for field, value in zip(fields, values):
        stop = start + F.length(value)
        spans.append(
            F.struct(
                F.lit(field).alias("name"), start.alias("start"), stop.alias("stop")
            )
        )
        start = stop + len(separator)
    return F.concat_ws(separator, *values), F.array(*spans)


def _remove_overlaps(sections: list[Section], text_length: int) -> list[Section]:
    bounded = (section for section in sections if None not in section[1:])
    disjoint, prev_stop = [], 0
    for name, start, stop in sorted(bounded, key=lambda section: section[1]):
        start = max(start, prev_stop)
        stop = min(stop, text_length)
        if start < stop:
            disjoint.append((name, start, stop))
            prev_stop = stop
    return disjoint


def _count_section_tokens(
    docs: pa.RecordBatch, sections: list[list[Section]], encoder: Encoder, rule: str
) -> dict:
    """Count tokens per section for a slice, using character offsets into its concatenated texts."""
    ids, id_offsets = encoder.encode(docs["text"])
    data, byte_offsets = to_utf8_buffers(docs["text"])
    byte_to_char = lengths_to_offsets((data & 0xC0) != 0x80)
    token_offsets = lengths_to_offsets(encoder.token_bytes[ids])
    # A token that covers part of a multi-byte character spans the whole character.
    token_spans = (
        byte_to_char[token_offsets[:-1] + 1] - 1,
        byte_to_char[token_offsets[1:]],
    )

    counts = np.array([len(doc_sections) for doc_sections in sections])
    section_offsets = lengths_to_offsets(counts)[:-1]
    rows = lengths_to_row_indices(counts)
    flat_sections = [section for doc_sections in sections for section in doc_sections]
    spans = (
        np.array([section[1:] for section in flat_sections], np.int64).reshape(-1, 2).T
    )
    inside, crossing, attributed = _join_spans(
        token_spans, spans + byte_to_char[byte_offsets[rows]], rule
    )

    totals = np.diff(id_offsets)
    zeros = np.zeros(len(docs), np.int64)
    unmatched = totals - np.rint(np.bincount(rows, inside + attributed, len(docs)))
    all_rows = np.concatenate([np.arange(len(docs)), rows])
    nulls = [None] * len(docs)
    return {
        "doc_id": docs["doc_id"].take(all_rows),
        "section_no": np.concatenate(
            [zeros, np.arange(len(rows)) - section_offsets[rows] + 1]
        ),
        "section": nulls + [section[0] for section in flat_sections],
        "start": nulls + spans[0].tolist(),
        "stop": nulls + spans[1].tolist(),
        "inside": np.concatenate([unmatched.astype(np.int64), inside]),
        "crossing": np.concatenate([zeros, crossing]),
        "tokens": np.concatenate([unmatched, inside + attributed]),
        "doc_tokens": totals[all_rows],
    }


def _join_spans(
    token_spans: tuple[np.ndarray, np.ndarray], section_spans: np.ndarray, rule: str
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each section's contained count, crossing count and share of crossing tokens.

    Both inputs are sorted, so each section overlaps a contiguous range of tokens, and only the
    first and last of those can cross its boundary.
    """
    (token_starts, token_stops), (starts, stops) = token_spans, section_spans
    first = np.searchsorted(token_stops, starts, "right")
    last = np.searchsorted(token_starts, stops, "left") - 1
    token = np.stack([first, last], axis=1).ravel()
    section = np.repeat(np.arange(len(starts)), 2)
    is_crossing = (token_starts[token] < starts[section]) | (
        token_stops[token] > stops[section]
    )
    is_crossing[1::2] &= last > first
    token = token[is_crossing]
    section = section[is_crossing]
    overlap = np.minimum(token_stops[token], stops[section])
    overlap -= np.maximum(token_starts[token], starts[section])

    if rule == "proportional":
        _, group = np.unique(token, return_inverse=True)
        share = overlap / np.bincount(group, overlap)[group]
    else:
        order = np.lexsort(
            (section, -overlap, token) if rule == "majority" else (section, token)
        )
        share = np.zeros(len(token))
        share[order[np.unique(token[order], return_index=True)[1]]] = 1
    crossing = np.bincount(section, minlength=len(starts))
    return (
        last + 1 - first - crossing,
        crossing,
        np.bincount(section, share, len(starts)),
    )
