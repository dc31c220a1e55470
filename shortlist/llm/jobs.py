"""Jobs that run each operator on a folder of tables: documents, benchmark, labels and embeddings."""

from itertools import cycle, islice

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shortlist.llm.chat_trees import (
    TREE_BATCH_CONF,
    build_chat_trees,
    read_conversations,
)
from shortlist.llm.decontamination import mark_contaminated
from shortlist.llm.language_id import fit_language_model
from shortlist.llm.line_dedup import dedup_lines
from shortlist.llm.near_dedup import near_duplicate_groups
from shortlist.llm.source_mixing import mix_sources
from shortlist.llm.token_counts import attribute_tokens
from shortlist.llm.token_files import read_token_files, write_token_files
from shortlist.llm.top_k_search import quantise, top_k_search
from shortlist.llm.toxicity import fit_toxicity_model
from shortlist.session import default_conf, repartition_small_scan
from shortlist.sources.folders import materialize
from shortlist.sources.outputs import Outputs
from shortlist.sources.tables import read_table


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate and near-duplicate lines across the corpus, keeping the first occurrence."""
    return dedup_lines(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours of every twentieth embedding by quantised inner product."""
    embeddings = read_table(spark, data_dir, "embeddings")
    vectors = embeddings.select("vec_id", quantise("embedding", 64).alias("vector"))
    return top_k_search(
        vectors.filter(F.col("vec_id") % 20 == 0), vectors, k=20, skip_own_id=True
    )


def section_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the tokens in each document's title and in each of its paragraphs."""
    return attribute_tokens(_read_documents(spark, data_dir))


def mix_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words used from each document in a corpus-sized source mix."""
    return mix_sources(
        read_table(spark, data_dir, "documents"), stepped_weights
    ).usage()


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, excluding the 25% marked `held_out` from training."""
    held_out = _assign_fold(4) == 2
    model = fit_language_model(
        read_table(spark, data_dir, "documents").filter(~held_out)
    )
    return model.identify(_read_documents(spark, data_dir)).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "coverage"
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain benchmark passages and report the matching spans."""
    return mark_contaminated(
        _read_documents(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )


def encoded_documents(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write all documents as token files and return an audit summary of their contents."""
    return encode_and_audit(read_table(spark, data_dir, "documents"), out_dir)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose three-word shingles have a Jaccard similarity of at least 0.85."""
    docs = read_table(spark, data_dir, "documents")
    return near_duplicate_groups(docs, words_per_shingle=3, similarity=0.85)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, excluding the 20% marked `held_out` from training."""
    held_out = _assign_fold(5) == 0
    labels = read_table(spark, data_dir, "labels").filter(~held_out)
    model = fit_toxicity_model(read_table(spark, data_dir, "documents"), labels)
    scored = model.score(_read_documents(spark, data_dir))
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def stepped_weights(sources: list[str | None]) -> list[int]:
    """Return one weight per source, cycling through 1, 2, 3."""
    return list(islice(cycle((1, 2, 3)), len(sources)))


def encode_and_audit(docs: DataFrame, out_dir: str | None = None) -> DataFrame:
    """Write the `tokens` folder and read back each document's start offset, length and checksum."""
    spark = docs.sparkSession
    path = Outputs(spark, out_dir, "encoded_documents").path("tokens")
    write_token_files(docs, path)
    encoded_docs = read_token_files(spark, path, as_bytes=True)
    return encoded_docs.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def format_and_audit(turns: DataFrame, out_dir: str | None = None) -> DataFrame:
    """Write the `chat_trees` table and read back each conversation's sizes and digests."""
    outputs = Outputs(turns.sparkSession, out_dir, "formatted_chats")
    with default_conf(outputs.spark, TREE_BATCH_CONF):
        conversations = read_conversations(
            outputs.table("chat_trees", build_chat_trees(turns))
        )
        # Materialize now: a lazy result would read the trees with the session's usual batch size.
        return materialize(_compute_chat_digests(conversations), "chat-digests")


def _compute_chat_digests(conversations: DataFrame) -> DataFrame:
    def format_turn(turn: Column) -> Column:
        return F.concat(
            F.coalesce(turn.role, F.lit("")), F.lit("\n"), turn.text, F.lit("\n")
        )

    return conversations.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(F.transform("turns", format_turn), ""), 256).alias(
            "turns_sha256"
        ),
        F.length("loss_text").cast("long").alias("loss_chars"),
        F.sha2("loss_text", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
        "n_tokens",
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_small_scan(
        read_table(spark, data_dir, "documents"), "doc_id", tasks_per_core=1
    )


def _assign_fold(num_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % num_folds
