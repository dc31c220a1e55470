"""Detect and remove documents that contain exact or approximate copies of benchmark passages.

The benchmark is sent to the workers, so documents are searched without a shuffle. A benchmark longer
than `chars_per_pass` characters is split into chunks, and the documents are scanned once per chunk.
"""

from collections.abc import Iterator
from functools import partial, reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shortlist.llm.passage_search import MatchRule, PassageIndex
from shortlist.llm.tasks import WorkerLocal, map_slices, safe_text
from shortlist.llm.workspace import (
    DOCUMENT_KEY,
    Workspace,
    broadcast_if_small,
    document_key_columns,
    add_running_total,
    pack_row_struct,
)
from shortlist.operators.joins import join_on

# An index of this many characters uses about 100 MB per worker.
MAX_CHARS_PER_PASS = 1_000_000

_LEAK_COLUMNS = ("item_id", "passages", "edits", "start", "stop")
_LEAK_SCHEMA = "doc_id long, text_hash long, item_id long, passages int, edits int, start long, stop long"
_LEAK_AGGREGATIONS = [
    ("passages", "count_distinct"),
    ("edits", "min"),
    ("starts", "min"),
    ("stops", "max"),
]


def mark_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: MatchRule = MatchRule(),
    chars_per_pass: int = MAX_CHARS_PER_PASS,
) -> DataFrame:
    """Return `doc_id`, a `contaminated` flag and an array of `leaks` for each row.

    `benchmark` must have an integer `item_id` and a `text` column. Each leak contains the item ID,
    the number of matched `passages`, the minimum `edits` among them, and the span they cover in the
    document, in code points. `start` can be off by up to the number of edits.

    Texts are searched in full regardless of length. Null and empty texts on either side never
    match, and an empty benchmark flags no rows. Null IDs are preserved. Duplicate rows get the same
    result, duplicate items count once, and empty input yields empty output. Other columns are
    ignored.
    """
    leaks = F.sort_array(F.collect_set(F.struct(*_LEAK_COLUMNS))).alias("leaks")
    leaks_by_doc = (
        _find_leaks(docs, benchmark, rule, chars_per_pass)
        .groupBy(*DOCUMENT_KEY)
        .agg(leaks)
    )
    joined = join_on(
        docs.select(*document_key_columns()),
        leaks_by_doc,
        DOCUMENT_KEY,
        "left",
        match_nulls=True,
    )
    is_contaminated = F.col("leaks").isNotNull().alias("contaminated")
    return joined.select(
        "doc_id", is_contaminated, F.coalesce("leaks", F.array()).alias("leaks")
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: MatchRule = MatchRule(),
    chars_per_pass: int = MAX_CHARS_PER_PASS,
) -> DataFrame:
    """Drop the rows that `mark_contaminated` would flag and return the rest unchanged."""
    leaks = broadcast_if_small(
        _find_leaks(docs, benchmark, rule, chars_per_pass).select(*DOCUMENT_KEY)
    )
    keyed_docs = docs.select(pack_row_struct(), *document_key_columns())
    return join_on(
        keyed_docs, leaks, DOCUMENT_KEY, "left_anti", match_nulls=True
    ).select("row.*")


def _find_leaks(
    docs: DataFrame, benchmark: DataFrame, rule: MatchRule, chars_per_pass: int
) -> DataFrame:
    texts = docs.select(*document_key_columns(), safe_text())
    with Workspace(docs.sparkSession, "decontamination") as workspace:
        leak_dfs = [
            _match_items(workspace, texts, items, rule)
            for items in _chunk_benchmark(workspace, benchmark, chars_per_pass)
        ]
        return workspace.result(reduce(DataFrame.union, leak_dfs), "leaks")


def _chunk_benchmark(
    workspace: Workspace, benchmark: DataFrame, chars_per_pass: int
) -> Iterator[pa.Table]:
    """Yield benchmark items in chunks that exceed `chars_per_pass` by less than one item."""
    items = benchmark.select(F.col("item_id").cast("long"), safe_text()).distinct()
    items = workspace.table(items.withColumn("size", F.length("text") + 1))
    total_chars = items.agg(F.sum("size")).first()[0] or 0
    if total_chars <= chars_per_pass:
        yield items.toArrow()
        return
    with_offsets = workspace.table(
        add_running_total(workspace, items, ["item_id", "text"], "size", "start")
    )
    for start in range(0, total_chars, chars_per_pass):
        if len(
            chunk := with_offsets.filter(
                F.col("start").between(start, start + chars_per_pass - 1)
            ).toArrow()
        ):
            yield chunk


def _match_items(
    workspace: Workspace, texts: DataFrame, items: pa.Table, rule: MatchRule
) -> DataFrame:
    """Return one row per (text, item) pair with at least one matching passage."""
    index = WorkerLocal(
        workspace.spark, partial(PassageIndex, items["text"].combine_chunks(), rule)
    )
    item_ids = items["item_id"].combine_chunks()

    def search_batch(batch: pa.RecordBatch) -> dict:
        matches = pa.table(index.get().search(batch["text"])._asdict())
        leaks = matches.group_by(["rows", "items"], use_threads=False).aggregate(
            _LEAK_AGGREGATIONS
        )
        row_indices, item_indices, *metrics = (
            column.combine_chunks() for column in leaks.columns
        )
        return {
            **{name: batch[name].take(row_indices) for name in DOCUMENT_KEY},
            **dict(zip(_LEAK_COLUMNS, [item_ids.take(item_indices), *metrics])),
        }

    leaks = workspace.table(map_slices(texts, search_batch, _LEAK_SCHEMA))
    index.release()
    return leaks
