"""Build training batches from raw documents: filter, deduplicate, mix and pack.

Each stage takes the Spark session, the previous stage's output and the data directory.
All but the last return rows of `docs` unchanged, preserving every column regardless of its name.
Up to the mixing stage, rows with a null `doc_id` are dropped and the rest are deduplicated by it.
Mixing then repeats rows intentionally, and packing keeps them all. Empty input gives empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catalogspark.llm.corpus import deduplicate_by_key, read_corpus_table
from catalogspark.llm.exact_dedup import exact_duplicates, remove_whitespace
from catalogspark.llm.mixing import cyclic_weights, document_sizes, fair_queue_mix
from catalogspark.llm.packing import pack_documents
from catalogspark.llm.quality import classify_quality
from catalogspark.llm.queries import BUDGET_RATIO, SOURCE_WEIGHTS, trusted_documents
from catalogspark.llm.simhash import simhash_duplicates
from catalogspark.session import materialize


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are null, blank or too dissimilar to trusted documents in their language."""
    classified_df = classify_quality(docs, trusted_documents(spark, sf_dir))
    return _exclude_documents(docs, classified_df.filter("NOT kept"))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts ignoring whitespace. Keep the longest, breaking ties by lowest ID."""
    return _exclude_documents(
        docs, exact_duplicates(docs, remove_whitespace("text")).filter("NOT kept")
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest ID in each SimHash near-duplicate cluster. Blank texts form one cluster."""
    return _exclude_documents(
        docs, simhash_duplicates(docs).filter("doc_id <> component_id")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document once or twice according to the source mix, dropping blank ones."""
    sizes_df, total_size = document_sizes(docs)
    mix_df = fair_queue_mix(
        sizes_df, cyclic_weights(sizes_df, SOURCE_WEIGHTS), BUDGET_RATIO * total_size
    )
    deduplicated_df = deduplicate_by_key(docs, "doc_id", "text", "source").select(
        "doc_id", F.struct("*").alias("row")
    )
    return deduplicated_df.join(mix_df.select("doc_id"), "doc_id").select("row.*")


def pack_batches(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split every row into sequences and assign each a length bucket, batch and slot."""
    return pack_documents(docs)


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("exact_dedup", drop_exact_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("source_mixing", mix_sources),
    ("packing", pack_batches),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to `documents`, writing each result to the shared directory as Parquet."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def _exclude_documents(docs: DataFrame, excluded_df: DataFrame) -> DataFrame:
    """Anti-join on the excluded IDs, materialised first so a small set avoids shuffling texts."""
    deduplicated_df = deduplicate_by_key(docs, "doc_id", "text", "lang")
    ids_df = materialize(excluded_df.select("doc_id"))
    return deduplicated_df.join(
        ids_df, deduplicated_df["doc_id"] == ids_df["doc_id"], "anti"
    )
