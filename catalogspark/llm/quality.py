"""Perplexity-based quality filter, using a language model trained on trusted text.

Each language's cutoff is derived from a perplexity quantile of its held-out trusted documents. It
is independent of the fraction of low-quality documents, so a clean corpus is left intact.
Repeating a common word gives low perplexity under any n-gram model, so lexical diversity
(`variety`) is checked against the complementary quantile in the same way.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from catalogspark.llm.corpus import prepare_documents
from catalogspark.llm.kneser_ney import ORDER, VOCABULARY_SIZE, train_kneser_ney
from catalogspark.operators.joins import lookup_join
from catalogspark.session import materialize

# Quantiles are approximated from a log-scale histogram whose bins are 0.23% wide.
BINS_PER_DECADE = 1000


@dataclass(frozen=True)
class QualitySettings:
    """Model training parameters and filter thresholds."""

    order: int = ORDER
    vocabulary_size: int = VOCABULARY_SIZE
    # The model is trained on half of the trusted documents, up to this limit, sampled by id hash.
    # The remaining trusted documents are held out to calibrate the cutoffs.
    max_training_documents: int = 5000
    quantile: float = 0.98
    # Factor by which each cutoff is relaxed from its quantile.
    tolerance: float = 2.0
    # Tolerance for a language with one held-out document; halved for two, and so on.
    tolerance_of_one: float = 10.0
    # Log10 surprisal allowance per text, so that two rare words don't get a sentence rejected.
    forgiven_surprise: float = 12.0


def classify_quality(
    docs: DataFrame, trusted: DataFrame, settings: QualitySettings = QualitySettings()
) -> DataFrame:
    """Classify `docs` (`doc_id`, `text`, `lang`), using the ids in `trusted` as the reference set.

    Returns one row per document: `doc_id`, `lang`, `n_tokens`, `perplexity` with its language's
    `cutoff`, `variety` with its language's `least_variety`, and the `trained_on` and `kept` flags.
    Null and blank texts are rejected, and identical texts in the same language get the same result.
    A null language is treated as a separate language. A language with no held-out trusted documents
    has no cutoffs, so its non-blank texts are kept. Rows with a null id are dropped, and the rest
    are deduplicated by id.
    """
    texts = prepare_documents(docs, "lang")
    trusted_ids = texts.select("doc_id").join(
        trusted.select("doc_id"), "doc_id", "semi"
    )
    hashed_ids = materialize(trusted_ids.withColumn("lot", F.xxhash64("doc_id")))
    train_ids = (
        hashed_ids.filter("lot < 0")
        .orderBy("lot", "doc_id")
        .limit(settings.max_training_documents)
    )
    sample = F.broadcast(
        materialize(train_ids.select("doc_id", F.lit(True).alias("trained_on")))
    )
    train_texts = materialize(texts.join(sample, "doc_id", "semi").select("text"))
    model = train_kneser_ney(train_texts, settings.order, settings.vocabulary_size)

    scored = materialize(
        model.perplexities(texts)
        .join(texts.select("doc_id", F.struct("lang").alias("language")), "doc_id")
        .join(hashed_ids, "doc_id", "left")
        .join(sample, "doc_id", "left")
        .fillna({"trained_on": False})
    )
    held_out = scored.filter("lot IS NOT NULL AND NOT trained_on AND n_tokens > 1")
    max_perplexity = F.col("cutoff") * F.pow(
        10, settings.forgiven_surprise / F.col("n_tokens")
    )
    passes = (F.col("perplexity") <= max_perplexity) & (
        F.col("variety") >= F.col("least_variety")
    )
    return lookup_join(
        scored, materialize(_compute_cutoffs(held_out, settings)), "language", "doc_id"
    ).select(
        "doc_id",
        "language.lang",
        "n_tokens",
        "perplexity",
        "cutoff",
        "variety",
        "least_variety",
        "trained_on",
        ((F.col("n_tokens") > 1) & F.coalesce(passes, F.lit(True))).alias("kept"),
    )


def _compute_cutoffs(held_out: DataFrame, settings: QualitySettings) -> DataFrame:
    tolerance = F.greatest(
        F.lit(settings.tolerance), settings.tolerance_of_one / F.count("*")
    )
    return held_out.groupBy("language").agg(
        (_quantile("perplexity", settings.quantile) * tolerance).alias("cutoff"),
        (_quantile("variety", 1 - settings.quantile) / tolerance).alias(
            "least_variety"
        ),
    )


def _quantile(col_name: str, probability: float) -> Column:
    """Return the upper edge of the bin containing the quantile. Only histograms are shuffled."""
    bin_expr = f"ceil(log10({col_name}) * {BINS_PER_DECADE})"
    quantile_bin = F.expr(
        f"percentile_disc({probability}D) WITHIN GROUP (ORDER BY {bin_expr})"
    )
    return F.pow(10, quantile_bin / BINS_PER_DECADE)
