"""Near-duplicate document detection using MinHash LSH with tensored banding.

Two documents match if the Jaccard similarity of their word shingle sets meets a threshold.
Identical sets are deduplicated first, so exact copies add no comparison cost. LSH tables then
generate candidate pairs, and each match is verified against the full shingle sets.
"""

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shortlist.arrays import matrix_to_list_array
from shortlist.llm.components import (
    find_bucket_components,
    find_cross_component_pairs,
    get_distinct_nodes,
    with_components,
)
from shortlist.llm.minhash import (
    PARITY_WORDS,
    TensoredBands,
    compute_set_digests,
    compute_parity_sketches,
    hash_shingles,
)
from shortlist.llm.tasks import map_slices, safe_text
from shortlist.llm.workspace import (
    DOCUMENT_KEY,
    Workspace,
    broadcast_if_small,
    document_key_columns,
    pack_row_struct,
)
from shortlist.operators.joins import join_on
from shortlist.sources.folders import materialize

# Buckets with more unresolved members than this use prefix filtering to generate candidate pairs.
MAX_DIRECT_MEMBERS = 16

_DIGEST_COLUMNS = ["digest_1", "digest_2"]
_SKETCH_COLUMNS = ["n_shingles", "halves", "parity"]
_SIGNATURE_SCHEMA = (
    "doc_id long, text_hash long, n_shingles long, digest_1 long, digest_2 long, "
    "halves array<long>, parity array<long>"
)


def near_duplicate_groups(
    docs: DataFrame,
    words_per_shingle: int = 5,
    similarity: float = 0.8,
    bands: TensoredBands | None = None,
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and `kept` for each input row.

    `component_id` is the smallest id in the row's connected component, and `kept` is true if it
    equals `doc_id`. The threshold is inclusive. The default `bands` miss one in 100,000 pairs at
    the threshold, and far fewer above it. Texts are never truncated.

    Null or blank texts have no shingles and no matches. Duplicate rows get the same result. Rows
    with a null id are matched normally, but rank after any row with an id. Empty input returns an
    empty result. Other columns are ignored.
    """
    groups = _find_groups(docs, words_per_shingle, similarity, bands)
    is_kept = F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept")
    return groups.select("doc_id", "n_shingles", "component_id", is_kept)


def drop_near_duplicates(
    docs: DataFrame,
    words_per_shingle: int = 5,
    similarity: float = 0.8,
    bands: TensoredBands | None = None,
) -> DataFrame:
    """Return exactly one unmodified row for each group in `near_duplicate_groups`.

    Keeps the row with the smallest id. Rows with the same id and text are deduplicated too.
    """
    groups = _find_groups(docs, words_per_shingle, similarity, bands)
    counts = groups.groupBy(*DOCUMENT_KEY, "is_first").count()
    duplicates = materialize(
        counts.filter(~F.col("is_first") | (F.col("count") > 1)), "near-copies"
    )
    keyed_rows = docs.select(pack_row_struct(), *document_key_columns())

    def join_by_key(keys_df: DataFrame, how: str) -> DataFrame:
        keys = broadcast_if_small(keys_df.select(*DOCUMENT_KEY))
        return join_on(keyed_rows, keys, DOCUMENT_KEY, how, match_nulls=True)

    deduped = join_by_key(duplicates, "left_anti")
    ties = duplicates.filter("is_first")
    if not ties.isEmpty():
        min_row = F.min_by("row", F.to_json("row")).alias("row")
        deduped = deduped.unionByName(
            join_by_key(ties, "left_semi").groupBy(*DOCUMENT_KEY).agg(min_row)
        )
    return deduped.select("row.*")


def _find_groups(
    docs: DataFrame,
    words_per_shingle: int,
    similarity: float,
    bands: TensoredBands | None,
) -> DataFrame:
    """Return each row's key, `n_shingles`, `component_id` and `is_first` (first in its group)."""
    if words_per_shingle < 1 or not 0 < similarity <= 1:
        raise ValueError("a shingle needs a word, and similarity must lie in (0, 1]")
    bands = bands or TensoredBands.for_similarity(similarity)
    texts = docs.select(*document_key_columns(), "text")
    # Sort null ids last.
    sort_key = F.struct(F.col("doc_id").isNull().alias("lacks_id"), *DOCUMENT_KEY)

    with Workspace(docs.sparkSession, "near-dedup") as work:
        signatures = work.table(_compute_signatures(texts, words_per_shingle, bands))
        sets = work.table(
            signatures.filter(F.col("n_shingles") > 0)
            .groupBy(*_DIGEST_COLUMNS)
            .agg(
                F.min(sort_key).alias("first"),
                *(F.first(c).alias(c) for c in _SKETCH_COLUMNS),
            )
            .withColumn("node", F.monotonically_increasing_id())
        )
        threshold = Fraction(similarity).limit_denominator(10_000)
        verifier = _JaccardVerifier(work, texts, sets, words_per_shingle, threshold)
        members = _assign_lsh_buckets(work, sets, bands)
        components = find_bucket_components(
            work, members, verifier.verify, verifier.remaining_pairs
        )

        labelled = work.table(with_components(sets.drop(*_SKETCH_COLUMNS), components))
        canonical = work.table(
            labelled.groupBy("component").agg(F.min("first").alias("first"))
        )
        digest_lookup = work.table(
            labelled.drop("first")
            .join(canonical, "component")
            .select(*_DIGEST_COLUMNS, "first")
        )
        canonical_key = F.coalesce("first", sort_key)
        groups = signatures.join(digest_lookup, _DIGEST_COLUMNS, "left").select(
            *DOCUMENT_KEY,
            "n_shingles",
            canonical_key["doc_id"].alias("component_id"),
            canonical_key.eqNullSafe(sort_key).alias("is_first"),
        )
        return work.result(groups, "near-duplicate-groups")


def _compute_signatures(
    texts: DataFrame, words_per_shingle: int, bands: TensoredBands
) -> DataFrame:
    def sketch_batch(batch: pa.RecordBatch) -> dict:
        hashes, offsets = hash_shingles(batch["text"], words_per_shingle)
        return {
            **{name: batch[name] for name in DOCUMENT_KEY},
            **dict(zip(_DIGEST_COLUMNS, compute_set_digests(hashes, offsets))),
            "n_shingles": np.diff(offsets),
            "halves": matrix_to_list_array(bands.half_keys(hashes, offsets)),
            "parity": matrix_to_list_array(compute_parity_sketches(hashes, offsets)),
        }

    return map_slices(
        texts.select(*DOCUMENT_KEY, safe_text()), sketch_batch, _SIGNATURE_SCHEMA
    )


def _assign_lsh_buckets(
    work: Workspace, sets: DataFrame, bands: TensoredBands
) -> DataFrame:
    """Return a (bucket, node) row for every LSH key that could collide with another set's key.

    A key is shared only if both of its half keys are. Most sets have fewer than two shared half
    keys, so their keys are never generated.
    """
    half_keys = sets.select("node", F.explode("halves").alias("half"))
    shared = work.table(
        half_keys.groupBy("half").count().filter(F.col("count") > 1).drop("count")
    )
    candidates = work.table(
        half_keys.join(broadcast_if_small(shared), "half", "left_semi")
        .groupBy("node")
        .agg(F.sort_array(F.collect_list("half")).alias("halves"))
        .filter(F.size("halves") > 1)
    )
    return candidates.select(
        F.explode(bands.table_keys(F.col("halves"))).alias("bucket"), "node"
    )


@dataclass(frozen=True)
class _JaccardVerifier:
    """Verifies exact Jaccard similarity, recomputing shingle sets only for nodes that need them."""

    work: Workspace
    texts: DataFrame
    sets: DataFrame
    words_per_shingle: int
    threshold: Fraction

    def verify(self, pairs: DataFrame) -> DataFrame:
        """Return the pairs whose Jaccard similarity meets the threshold."""
        shingles = self._shingles_of(get_distinct_nodes(self.work, pairs))
        joined = pairs.join(shingles.toDF("a", "of_a"), "a").join(
            shingles.toDF("b", "of_b"), "b"
        )
        overlap = F.size(F.array_intersect("of_a", "of_b"))
        return joined.filter(
            self._suffices(overlap, F.size("of_a"), F.size("of_b"))
        ).select("a", "b")

    def remaining_pairs(self, members: DataFrame) -> DataFrame:
        """Return candidate pairs that cover every cross-component match within a bucket."""
        is_large_bucket = F.col("size") > MAX_DIRECT_MEMBERS
        small_buckets = self.work.table(
            self._with_parities(members.filter(~is_large_bucket))
        )
        pairs = find_cross_component_pairs(
            self.work, small_buckets, self.verify, self._may_match()
        )
        if members.filter(is_large_bucket).isEmpty():
            return pairs
        nodes = members.filter(is_large_bucket).select("node", "component").distinct()
        return pairs.union(
            self._pairs_by_rare_shingle(self.work.table(self._with_parities(nodes)))
        )

    def _pairs_by_rare_shingle(self, nodes: DataFrame) -> DataFrame:
        """Apply prefix filtering (Xiao et al., 2008) to buckets skewed by a common passage.

        Each set's shingles are ranked by descending frequency. The overlap of two sets is at most
        the rank of their rarest shared shingle, so low ranks can be pruned without losing matches.
        """
        postings = self._shingles_of(nodes.select("node")).select(
            "node",
            F.size("shingles").alias("n_shingles"),
            F.explode("shingles").alias("bucket"),
        )
        shared = self.work.table(
            postings.groupBy("bucket").count().filter(F.col("count") > 1)
        )
        by_frequency = Window.partitionBy("node").orderBy(F.desc("count"), "bucket")
        size, rank = F.col("n_shingles"), F.col("rank")
        prefixes = self.work.table(
            postings.join(shared, "bucket")
            .select(
                "bucket", "node", size, F.row_number().over(by_frequency).alias("rank")
            )
            .filter(self._suffices(rank, size, rank))
            .join(nodes.drop("n_shingles"), "node")
        )
        may_match = self._may_match(F.col("x.rank"), F.col("y.rank"))
        may_be_smaller = self._suffices(rank, size, size)
        return find_cross_component_pairs(
            self.work, prefixes, self.verify, may_match, may_be_smaller
        )

    def _with_parities(self, df: DataFrame) -> DataFrame:
        return df.join(self.sets.select("node", "n_shingles", "parity"), "node")

    def _may_match(self, *extra_bounds: Column) -> Column:
        """Build a predicate: set x is no larger than y, and all overlap bounds allow a match."""
        x_size = F.col("x.n_shingles")
        y_size = F.col("y.n_shingles")
        hamming = " + ".join(
            f"bit_count(x.parity[{n}] ^ y.parity[{n}])" for n in range(PARITY_WORDS)
        )
        max_overlap = F.least(
            x_size, (x_size + y_size - F.expr(hamming)) / 2, *extra_bounds
        )
        return (x_size <= y_size) & self._suffices(max_overlap, x_size, y_size)

    def _suffices(self, overlap: Column, size: Column, other_size: Column) -> Column:
        """Check whether `overlap` meets the Jaccard threshold, using integer arithmetic."""
        numer, denom = self.threshold.as_integer_ratio()
        return (
            overlap.cast("long") * (numer + denom)
            >= (size.cast("long") + other_size) * numer
        )

    def _shingles_of(self, nodes: DataFrame) -> DataFrame:
        words_per_shingle = self.words_per_shingle

        def shingle_batch(batch: pa.RecordBatch) -> dict:
            hashes, offsets = hash_shingles(batch["text"], words_per_shingle)
            shingles = pa.ListArray.from_arrays(offsets, hashes.view(np.int64))
            return {"node": batch["node"], "shingles": shingles}

        doc_keys = self.sets.join(nodes, "node").select(
            "node", "first.doc_id", "first.text_hash"
        )
        node_lookup = broadcast_if_small(self.work.table(doc_keys))
        node_texts = join_on(
            self.texts, node_lookup, DOCUMENT_KEY, "inner", match_nulls=True
        )
        deduped = node_texts.select("node", safe_text()).dropDuplicates(["node"])
        return self.work.table(
            map_slices(deduped, shingle_batch, "node long, shingles array<long>")
        )
