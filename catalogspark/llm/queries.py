"""Queries that run each operator on a full table in a data directory, with production settings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from catalogspark.llm.corpus import prepare_documents, read_corpus_table
from catalogspark.llm.embedding_dedup import embedding_duplicates
from catalogspark.llm.exact_dedup import exact_duplicates, remove_whitespace
from catalogspark.llm.hidden_markov import markov_scores
from catalogspark.llm.licenses import find_notices
from catalogspark.llm.mixing import (
    cyclic_weights,
    document_sizes,
    fair_queue_mix,
    source_targets,
    join_source_columns,
)
from catalogspark.llm.packing import pack_documents
from catalogspark.llm.quality import classify_quality
from catalogspark.llm.repeated_passages import remove_repeated_passages
from catalogspark.llm.simhash import simhash_duplicates
from catalogspark.llm.site_templates import extract_main_text
from catalogspark.session import run_concurrently

# Data mix: weights are assigned to sources round-robin; the budget is a multiple of corpus size.
SOURCE_WEIGHTS = (3, 1, 2)
BUDGET_RATIO = 1.5

# License names whose exact matches are reported separately from all other matches.
BASE_PHRASES = ("gnu general public license", "apache license", "cc by", "mit license")


def trusted_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ids of documents labelled as high quality and not labelled as toxic."""
    labels = read_corpus_table(spark, data_dir, "labels")
    return labels.filter("quality = 1 AND toxic IS DISTINCT FROM 1").select("doc_id")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a model trained on about 6/7 of the corpus."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    return markov_scores(read_corpus_table(spark, data_dir, "documents"), held_out)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's perplexity and whether it passes its language's quality cutoffs."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return classify_quality(docs, trusted_documents(spark, data_dir))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word count in the mix (`taken`) and its source's `target`."""
    doc_sizes, total_size = document_sizes(
        read_corpus_table(spark, data_dir, "documents")
    )
    weights = cyclic_weights(doc_sizes, SOURCE_WEIGHTS)
    budget = BUDGET_RATIO * total_size
    mix, targets = run_concurrently(
        spark,
        lambda: fair_queue_mix(doc_sizes, weights, budget),
        lambda: source_targets(doc_sizes, weights, budget),
    )
    doc_usage = mix.groupBy("doc_id").agg(
        F.count("*").alias("copies"), F.min("position").alias("first_position")
    )
    enriched = join_source_columns(doc_sizes, targets).join(doc_usage, "doc_id", "left")
    return enriched.fillna({"copies": 0}).selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "copies",
        "first_position",
    )


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses each document mentions. `score` is the similarity of its best match."""
    notices = find_notices(read_corpus_table(spark, data_dir, "documents"))
    base = F.filter(
        "matches", lambda match: (match.edits == 0) & match.phrase.isin(*BASE_PHRASES)
    )
    similarities = F.transform(
        "matches", lambda match: 1 - match.edits / F.length(match.phrase)
    )

    def format_labels(col_name: str) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(col_name)), ",")

    return notices.withColumn("base", base).select(
        "doc_id",
        "n_words",
        F.size("base").cast("long").alias("n_base"),
        F.array_min("base.first_word").alias("first_word"),
        F.array_max("base.first_word").alias("last_word"),
        format_labels("base.label").alias("base_labels"),
        format_labels("matches.label").alias("labels"),
        F.coalesce(F.array_max(similarities), F.lit(0.0)).alias("score"),
        F.to_json("matches").alias("spans"),
    )


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's matches at cosine similarity >= 0.9 and its duplicate group."""
    return embedding_duplicates(read_corpus_table(spark, data_dir, "embeddings"))


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash and its near-duplicate group."""
    components = simhash_duplicates(read_corpus_table(spark, data_dir, "documents"))
    hex_hash = F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    return components.withColumns(
        {"fingerprint": hex_hash, "kept": F.expr("doc_id = component_id")}
    )


def packed_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split documents into sequences and return each sequence's bucket, batch and slot."""
    return pack_documents(read_corpus_table(spark, data_dir, "documents"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    extracted = extract_main_text(read_corpus_table(spark, data_dir, "pages"))
    length = F.length("text").cast("long").alias("n_chars")
    return extracted.select("page_id", "url", "text", length, "template_subtrees")


def passage_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate passages of 50+ words, keeping first occurrences. Spans are returned as JSON."""
    cleaned = remove_repeated_passages(read_corpus_table(spark, data_dir, "documents"))
    spans = {name: F.to_json(name) for name in ("repeated_spans", "removed_spans")}
    return cleaned.withColumns({**spans, "has_repeat": F.col("repeated_words") > 0})


def exact_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical copy among its exact duplicates, ignoring whitespace."""
    docs = read_corpus_table(spark, data_dir, "documents")
    content = remove_whitespace("text")
    digests = prepare_documents(docs).select(
        "doc_id", F.sha2(content, 256).alias("text_sha256")
    )
    return exact_duplicates(docs, content).join(digests, "doc_id")
