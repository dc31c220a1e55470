"""Corpus pipeline: language filtering, deduplication, decontamination, mixing and tokenization.

Each stage reads the full output of the previous one, and its result is materialized in the shared
directory before the next starts. All stages but the last return the `documents` schema.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shortlist.llm.decontamination import drop_contaminated
from shortlist.llm.jobs import encode_and_audit, stepped_weights
from shortlist.llm.language_id import fit_language_model
from shortlist.llm.near_dedup import drop_near_duplicates
from shortlist.llm.source_mixing import mix_sources
from shortlist.sources.folders import materialize
from shortlist.sources.tables import read_table


def filter_by_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents confidently classified as mostly one of the languages in the `lang` column.

    Null and empty texts are dropped. A null `lang` only excludes a row from model training.
    """
    return fit_language_model(docs).keep_identified(docs)


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate rows and exact or near-duplicate texts, keeping each group's smallest id.

    Texts with no words are never treated as duplicates of other texts.
    """
    return drop_near_duplicates(docs)


def decontaminate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows containing a passage from the `benchmark` table. Null and empty texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def resample_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample small sources and downsample large ones, treating null as its own source.

    Repeated documents keep their id, partially sampled documents are truncated, and documents with
    no words are dropped.
    """
    mixed_df = mix_sources(docs, stepped_weights).documents()
    return mixed_df.withColumn("n_chars", F.length("text").cast("long"))


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write every row to the token files and return its location and checksum.

    A null or empty text is encoded as the end token alone.
    """
    return encode_and_audit(docs)


STAGES = [
    ("language_id", filter_by_language),
    ("near_dedup", deduplicate_documents),
    ("decontamination", decontaminate_documents),
    ("source_mixing", resample_sources),
    ("token_files", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all `STAGES` on the `documents` table in `sf_dir`. Empty input produces empty output."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
