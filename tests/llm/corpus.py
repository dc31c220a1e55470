"""Small corpora and helpers for testing the text operators. All text is synthetic."""

import random
from collections.abc import Iterable, Sequence
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from shortlist.llm.tokenizer import DEFAULT_TOKENIZER, resolve_vocabulary_path
from shortlist.session import create_local_df

LETTERS = "abcdefghiklmnoprstu"
# Names that the operators use for intermediate or output columns.
CLASHING_NAMES = (
    "row text_hash node bucket component key copy lines words size start count first label fold "
    "features score predicted prediction lang_pred n_lines kept group range leaks content a.b"
).split()


def table(spark: SparkSession, rows: Sequence[Sequence], schema_ddl: str) -> DataFrame:
    return create_local_df(spark, rows, StructType.fromDDL(schema_ddl)).coalesce(2)


def documents(
    spark: SparkSession, rows: Sequence[Sequence], *extra_columns: str
) -> DataFrame:
    """Build a DataFrame of `doc_id`, `text` and string `extra_columns`, plus `CLASHING_NAMES`."""
    schema_ddl = ", ".join(
        ["doc_id long", *(f"{name} string" for name in ("text", *extra_columns))]
    )
    return with_clashing_columns(table(spark, rows, schema_ddl))


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(dict.fromkeys(CLASHING_NAMES, F.lit("mine")))


def generate_words(
    rng: random.Random, word_count: int, letters: str = LETTERS
) -> list[str]:
    return [
        "".join(rng.choices(letters, k=rng.randint(3, 8))) for _ in range(word_count)
    ]


def generate_text(seed: int, word_count: int, letters: str = LETTERS) -> str:
    return " ".join(generate_words(random.Random(seed), word_count, letters))


def reference_connected_components(nodes: Iterable, edges: Iterable[tuple]) -> dict:
    """Map each node to the smallest node in its connected component by merging sets."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components |= dict.fromkeys(merged, merged)
    return {node: min(component) for node, component in components.items()}


def edit_distance(pattern: str, text: str, anywhere: bool = False) -> int:
    """Return the Levenshtein distance to `text`, or to its closest substring if `anywhere`."""
    row = [0 if anywhere else column for column in range(len(text) + 1)]
    for i, pattern_char in enumerate(pattern, 1):
        prev_row, row = row, [i]
        for j, text_char in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (pattern_char != text_char),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return min(row) if anywhere else row[-1]


@cache
def build_reference_tokenizer() -> Tokenizer:
    tokenizer = Tokenizer.from_file(
        str(resolve_vocabulary_path(None, DEFAULT_TOKENIZER))
    )
    tokenizer.encode_special_tokens = True
    return tokenizer


def reference_token_ids(text: str | None) -> list[int]:
    return build_reference_tokenizer().encode(text or "", add_special_tokens=False).ids
