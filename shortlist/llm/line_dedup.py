"""Remove duplicate and near-duplicate lines across a corpus using only DataFrame operations.

Lines are compared in normalised form: lowercased, with each run of non-alphanumeric characters
collapsed to one space. Two lines match if and only if their edit similarity meets a threshold.

Each distinct form gets a SimHash of its words, split into blocks, and a join on the blocks cheaply
groups the closest duplicates. However, a few edits can change every word, so no blocking scheme
finds all similar lines. A second pass therefore checks all cross-group pairs by length, then by
q-grams and finally by edit distance. It has no false negatives, but is quadratic in the number of
distinct forms.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from string import ascii_lowercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shortlist.llm.components import (
    find_bucket_components,
    connected_components,
    find_cross_component_pairs,
    get_distinct_nodes,
    with_components,
)
from shortlist.llm.gram_filter import QGramFilter
from shortlist.llm.simhash import SimHash
from shortlist.llm.workspace import (
    DOCUMENT_KEY,
    Workspace,
    broadcast_if_small,
    join_to_first_row,
    document_key_columns,
    pack_row_struct,
)
from shortlist.operators.joins import join_on
from shortlist.session import get_shuffle_partitions

# Edit distance is quadratic in line length, so a cheaper chunked upper bound is tried first.
# Each entry is (chunk regex, maximum edits counted per chunk, minimum line length).
_CHUNK_LEVELS = (
    ("[^ ]+ ?", 32, 0),
    (".{1,256}", 32, 256),
    (".{1,2048}", 256, 4_096),
    (".{1,16384}", 2_048, 65_536),
)
# Longer lines need larger bitmaps. A pair's filter is selected by the length of its longer line.
_FILTERS_BY_LENGTH = (
    (range(1, 80), QGramFilter(q=3, zones=4, longs=16)),
    (range(80, 230), QGramFilter(q=3, zones=8, longs=32)),
    (range(230, 380), QGramFilter(q=4, zones=4, longs=64)),
    (range(380, 600), QGramFilter(q=4, zones=8, longs=128)),
    (range(600, 2**31), QGramFilter(q=4, zones=16, longs=512)),
)
_WORD_CHAR_PATTERN = r"[\p{L}\p{M}\p{N}]"
_LINE_KEY = [*DOCUMENT_KEY, "line_no"]


def dedup_lines(
    docs: DataFrame, similarity: float = 0.85, simhash: SimHash = SimHash()
) -> DataFrame:
    """Deduplicate the lines in `text`, keeping the first of each connected group of matches.

    Adds `n_lines`, the original line count, and `removed_lines`, the zero-based indices of removed
    lines. Lines are split on line feeds and ordered by `doc_id` (nulls first), then line number.
    Edit similarity is 1 - distance / the longer length, and the threshold is inclusive. Lines are
    compared in full regardless of length, and identical normalised forms always match. `simhash`
    affects only performance.

    Lines without a letter or digit are always kept. A null text stays null and has no lines, and a
    text with all lines removed becomes empty. Among rows with the same ID and text, only one keeps
    its lines; rows that share only an ID are ordered by text hash. Empty input yields empty output.
    Existing columns with the two new names are overwritten, and other columns are unchanged.
    """
    if not 0 < similarity <= 1:
        raise ValueError("similarity must lie in (0, 1]")
    texts = docs.select(*document_key_columns(), "text")
    with Workspace(docs.sparkSession, "line-dedup") as workspace:
        hashed = simhash.of_forms(_get_first_occurrences(texts)).select(
            *_LINE_KEY, "length", "blocks"
        )
        forms = workspace.table(
            hashed.withColumn("node", F.monotonically_increasing_id())
        )
        members = forms.select(
            "node", F.posexplode("blocks").alias("position", "block")
        )
        members = members.select(
            F.xxhash64("position", "block").alias("bucket"), "node"
        )
        verifier = _EditDistanceVerifier(workspace, texts, forms, similarity)
        components = find_bucket_components(
            workspace, members, verifier.verify, verifier.remaining_pairs
        )
        components = verifier.complete(components)
        first_lines = workspace.result(
            _select_lines_to_keep(workspace, forms, components), "first-lines"
        )
    return _filter_lines(docs, first_lines)


def normalise_line(line: str | Column) -> Column:
    """Return the normalised form used to compare lines."""
    # Matching whole phrases with an explicit list of letters is far cheaper than matching each word.
    phrase_pattern = (
        f"{_WORD_CHAR_PATTERN}(?:[{ascii_lowercase} ]*{_WORD_CHAR_PATTERN})*+"
    )
    single_spaced = F.replace(F.lower(line), F.lit("  "), F.lit(","))
    return F.array_join(
        F.regexp_extract_all(single_spaced, F.lit(phrase_pattern), 0), " "
    )


def _has_words(line: Column) -> Column:
    return line.rlike(r"[\p{L}\p{N}]")


def _explode_lines(texts: DataFrame) -> DataFrame:
    lines = F.posexplode_outer(F.split("text", "\n")).alias("line_no", "line")
    return texts.select(*DOCUMENT_KEY, lines)


def _get_first_occurrences(texts: DataFrame) -> DataFrame:
    """Return each distinct `form` with its `length` and the key of its first occurrence.

    Duplicates are combined map-side, before the shuffle.
    """
    return (
        _explode_lines(texts)
        .filter(_has_words(F.col("line")))
        .withColumn("form", normalise_line("line"))
        .groupBy(F.xxhash64("form").alias("digest_1"), F.hash("form").alias("digest_2"))
        .agg(
            F.min(F.struct(*_LINE_KEY, F.length("form").alias("length"), "form")).alias(
                "first"
            )
        )
        .select("digest_1", "digest_2", "first.*")
    )


@dataclass(frozen=True)
class _EditDistanceVerifier:
    """Compares normalised lines by edit distance, re-reading them from `texts` only as needed."""

    work: Workspace
    texts: DataFrame
    forms: DataFrame
    similarity: float

    def verify(self, pairs: DataFrame) -> DataFrame:
        """Return the candidate pairs that meet the similarity threshold."""
        node_forms = self._spell(get_distinct_nodes(self.work, pairs))
        joined = pairs.join(node_forms.toDF("a", "of_a"), "a").join(
            node_forms.toDF("b", "of_b"), "b"
        )
        max_edits = self._budget(F.length("of_a"), F.length("of_b"))
        lengths_compatible = F.abs(F.length("of_a") - F.length("of_b")) <= max_edits
        return joined.filter(
            lengths_compatible & _is_within_edit_distance(max_edits, _CHUNK_LEVELS)
        ).select("a", "b")

    def remaining_pairs(self, members: DataFrame) -> DataFrame:
        """Return cross-component candidate pairs that share a bucket and pass the length filter."""
        with_lengths = self.work.table(
            members.join(self.forms.select("node", "length"), "node")
        )
        shorter = F.col("x.length")
        longer = F.col("y.length")
        lengths_compatible = (longer - shorter).between(
            0, self._budget(shorter, longer)
        )
        return find_cross_component_pairs(
            self.work, with_lengths, self.verify, lengths_compatible
        )

    def complete(self, components: DataFrame) -> DataFrame:
        """Search exhaustively for edges between `components` and merge those that are connected."""
        node_forms = self._spell(self.forms.select("node")).withColumn(
            "length", F.length("form")
        )
        lines = with_components(node_forms, components)
        edges = components.toDF("a", "b")
        for length_range, gram_filter in _FILTERS_BY_LENGTH:
            edges = edges.union(self._crossing_links(lines, length_range, gram_filter))
        return connected_components(self.work, edges)

    def _crossing_links(
        self, lines: DataFrame, length_range: range, gram_filter: QGramFilter
    ) -> DataFrame:
        """Return all cross-component edges where the longer line's length is in `length_range`."""
        spark = self.work.spark
        length = F.col("length")
        min_length = F.lit(length_range[0])
        lines = lines.filter(
            length.between(
                min_length - self._budget(min_length, min_length), length_range[-1]
            )
        )
        has_pairs = (F.max(length) >= min_length) & (
            F.min("component") != F.max("component")
        )
        if not lines.agg(has_pairs).first()[0]:
            return lines.select("node", "component").limit(0).toDF("a", "b")

        def select_join_side(df: DataFrame, alias: str, bitmap: str) -> DataFrame:
            aliased_columns = [
                f"{column} AS {column}_{alias}" for column in ("length", "component")
            ]
            bitmap_columns = gram_filter.columns(bitmap)
            return df.selectExpr(
                f"node AS {alias}",
                f"form AS of_{alias}",
                *aliased_columns,
                *bitmap_columns,
            )

        longer = F.col("length_a")
        shorter = F.col("length_b")
        max_edits = F.col("budget")
        is_candidate = (
            (longer - shorter).between(0, max_edits)
            & ((longer > shorter) | (F.col("a") > F.col("b")))
            & (F.col("component_a") != F.col("component_b"))
        )
        # Few of these pairs match, so the chunked upper bound only pays off for very long lines.
        is_similar = _is_within_edit_distance(max_edits, _CHUNK_LEVELS[-2:])
        is_match = is_candidate & F.when(
            gram_filter.may_be_within(max_edits), is_similar
        )
        with Workspace(spark, "line-bitmaps") as workspace:
            repartitioned = lines.repartition(get_shuffle_partitions(spark), "node")
            with_bitmaps = workspace.table(
                gram_filter.bitmaps(repartitioned, self._edits_per_million / 1e6)
            )
            left = select_join_side(
                with_bitmaps.filter(length >= min_length), "a", "own"
            )
            left = left.withColumn("budget", self._budget(longer, longer))
            # Each task reads one partition from each side, so candidates are never shuffled or stored.
            right = select_join_side(with_bitmaps, "b", "reach").hint(
                "shuffle_replicate_nl"
            )
            return self.work.table(left.join(right, is_match, "cross").select("a", "b"))

    @property
    def _edits_per_million(self) -> int:
        return round((1 - self.similarity) * 1e6)

    def _budget(self, length: Column, other_length: Column) -> Column:
        """Return the maximum edit distance allowed between lines of these lengths."""
        longer = F.greatest(length, other_length).cast("long")
        return (longer * self._edits_per_million / 1e6).cast("int")

    def _spell(self, nodes: DataFrame) -> DataFrame:
        selected_forms = self.forms.join(broadcast_if_small(nodes), "node", "left_semi")
        line_keys = broadcast_if_small(
            self.work.table(selected_forms.select("node", *_LINE_KEY))
        )
        matched_lines = join_on(
            _explode_lines(self.texts), line_keys, _LINE_KEY, "inner", match_nulls=True
        )
        node_forms = matched_lines.select("node", normalise_line("line").alias("form"))
        return self.work.table(node_forms.dropDuplicates(["node"]))


def _is_within_edit_distance(
    max_edits: Column, chunk_levels: Sequence[tuple[str, int, int]]
) -> Column:
    """Check whether `of_a` and `of_b` are within `max_edits`, trying chunked upper bounds first."""
    is_similar = F.call_function("levenshtein", "of_a", "of_b", max_edits) >= 0
    for pattern, max_chunk_edits, min_length in reversed(chunk_levels):
        upper_bound = _chunked_edit_distance("of_a", "of_b", pattern, max_chunk_edits)
        is_similar = (
            (F.length("of_a") >= min_length) & (upper_bound <= max_edits)
        ) | is_similar
    return is_similar


def _chunked_edit_distance(
    left_column: str, right_column: str, pattern: str, max_chunk_edits: int
) -> Column:
    """Return an upper bound on the edit distance of two columns, summed over corresponding chunks.

    Chunks more than `max_chunk_edits` edits apart count as fully replaced.
    """

    def compute_chunk_distance(left: Column, right: Column) -> Column:
        pair = [F.coalesce(chunk, F.lit("")) for chunk in (left, right)]
        # levenshtein returns -1 above the threshold, which pmod maps to the longer chunk's length.
        distance = F.pmod(
            F.levenshtein(*pair, max_chunk_edits), F.greatest(*map(F.length, pair)) + 1
        )
        return F.when(left == right, 0).otherwise(distance)

    chunks = (
        F.regexp_extract_all(column, F.lit(pattern), 0)
        for column in (left_column, right_column)
    )
    return F.aggregate(
        F.zip_with(*chunks, compute_chunk_distance), F.lit(0), lambda acc, x: acc + x
    )


def _select_lines_to_keep(
    workspace: Workspace, forms: DataFrame, components: DataFrame
) -> DataFrame:
    """Return `first_lines` per document: the indices of lines that are first in their component."""
    roots = components.select(F.col("component").alias("node"), "component").distinct()
    memberships = broadcast_if_small(workspace.table(components.union(roots)))
    singletons = forms.join(memberships, "node", "left_anti").select(*_LINE_KEY)
    first_key = F.min(F.struct(*_LINE_KEY)).alias("first")
    representatives = (
        forms.join(memberships, "node")
        .groupBy("component")
        .agg(first_key)
        .select("first.*")
    )
    line_indices = F.collect_list("line_no").alias("first_lines")
    return singletons.union(representatives).groupBy(*DOCUMENT_KEY).agg(line_indices)


def _filter_lines(docs: DataFrame, first_lines: DataFrame) -> DataFrame:
    """Remove duplicate lines from `docs`. This is the only step that shuffles full documents."""
    empty_array = F.array().cast("array<int>")
    eligible_indices = F.transform(
        "lines", lambda line, index: F.when(_has_words(line), index)
    )
    removed_indices = F.array_except(
        F.array_compact(eligible_indices), F.coalesce("first_lines", empty_array)
    )
    all_indices = F.transform("lines", lambda _, index: index)
    retained_lines = F.transform(
        F.array_except(all_indices, "removed"), lambda index: F.col("lines")[index]
    )
    updated_row = (
        F.col("row")
        .withField("text", F.array_join(retained_lines, "\n"))
        .withField("n_lines", F.coalesce(F.array_size("lines"), F.lit(0)))
        .withField("removed_lines", F.col("removed"))
    )
    return (
        join_to_first_row(
            docs.select(pack_row_struct(), *document_key_columns()),
            first_lines,
            DOCUMENT_KEY,
        )
        .withColumn("lines", F.split("row.text", "\n"))
        .withColumn("removed", F.coalesce(removed_indices, empty_array))
        .select(updated_row.alias("row"))
        .select("row.*")
    )
