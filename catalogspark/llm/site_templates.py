"""Extract the main text of web pages by removing each site's template.

Every DOM subtree is hashed, the hashes are counted per host, and subtrees that appear on many of a
host's pages are removed (Gibson, Punera and Tomkins, WWW 2005). Counting shuffles only hashes and
uses partial aggregation, so very large hosts do not cause skew. Their templates also stay small,
because each template subtree must appear on a minimum fraction of the host's pages.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catalogspark.llm.arrays import chunk_batches
from catalogspark.llm.corpus import limit_arrow_batches, deduplicate_by_key
from catalogspark.llm.main_text import MainText
from catalogspark.operators.joins import lookup_join
from catalogspark.session import materialize

HOST_PATTERN = (
    r"^\s*(?:(?:[a-z][a-z0-9+.-]*:)?//)?(?:[^/?#@]*@)?(\[[^\]]*\]|[^/?#:\s]*)"
)

# Sentinel added to every page's digests to count pages. Real digests are never negative.
WHOLE_PAGE_DIGEST = -1


@dataclass(frozen=True)
class TemplateRule:
    """Minimum count and fraction of a host's distinct pages a template subtree must appear on."""

    fewest_pages: int = 3
    share: float = 0.2
    # Articles quote and copy each other, so subtrees inside an article need stricter thresholds.
    fewest_pages_in_article: int = 6
    share_in_article: float = 0.8


def extract_main_text(
    pages: DataFrame, rule: TemplateRule = TemplateRule()
) -> DataFrame:
    """Extract the article from each page (`page_id`, `url`, `html`), one line per text block.

    Returns `page_id`, `url`, `text` and the number of `template_subtrees` removed. Null HTML and
    pages without an article produce empty text, and invalid UTF-8 bytes become U+FFFD. A page
    without a host has no template. Pages with the same article are counted once, so duplicates are
    not mistaken for a template. Rows with a null id are dropped, and the rest deduplicated by id.
    """
    limit_arrow_batches(pages.sparkSession)
    html = F.coalesce(F.col("html").cast("string"), F.lit("")).alias("html")
    typed_pages = pages.select(
        F.col("page_id").cast("long"), F.col("url").cast("string"), html
    )
    host = F.nullif(F.regexp_extract(F.lower("url"), HOST_PATTERN, 1), F.lit(""))
    with_host = deduplicate_by_key(typed_pages, "page_id", "html", "url").withColumn(
        "host", host
    )
    with_template = lookup_join(
        with_host, materialize(site_templates(with_host, rule)), "host", "page_id"
    )
    output_schema = "page_id long, url string, text string, template_subtrees long"
    return with_template.mapInArrow(_extract_batches, output_schema)


def site_templates(pages: DataFrame, rule: TemplateRule) -> DataFrame:
    """Return each host's template digests: `recurring`, and `pervasive` for use inside articles."""
    host_html = pages.filter("host IS NOT NULL").select("host", "html")
    hashed = host_html.mapInArrow(
        _hash_subtrees, "host string, article long, digests array<long>"
    )
    distinct_pages = hashed.groupBy("host", "article").agg(
        F.min("digests").alias("digests")
    )
    occurrences = distinct_pages.select("host", F.explode("digests").alias("digest"))
    counts = occurrences.groupBy("host", "digest").count()
    counts = materialize(counts.filter(F.col("count") >= rule.fewest_pages))

    page_counts = counts.filter(F.col("digest") == WHOLE_PAGE_DIGEST).selectExpr(
        "host", "count AS pages"
    )
    subtree_counts = counts.filter(F.col("digest") != WHOLE_PAGE_DIGEST)
    subtrees = lookup_join(subtree_counts, page_counts, "host", "digest", "inner")
    page_fraction = F.col("count") / F.col("pages")
    is_pervasive = (F.col("count") >= rule.fewest_pages_in_article) & (
        page_fraction >= rule.share_in_article
    )
    return (
        subtrees.filter(page_fraction >= rule.share)
        .groupBy("host")
        .agg(
            F.collect_list("digest").alias("recurring"),
            F.collect_list(F.when(is_pervasive, F.col("digest"))).alias("pervasive"),
        )
    )


def _parse_pages(html: pa.Array) -> Iterator[MainText]:
    contents = html.cast(pa.binary()).to_pylist()
    return (MainText(content.decode(errors="replace")) for content in contents)


def _hash_subtrees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in chunk_batches(batches, "html"):
        article_hashes, digests = [], []
        for page in _parse_pages(batch["html"]):
            digests.append(
                [WHOLE_PAGE_DIGEST, *{element.digest for element in page.subtrees()}]
            )
            page.remove_furniture()
            article_hashes.append(xxhash.xxh3_64_intdigest(page.text().encode()) >> 1)
        yield pa.record_batch(
            {"host": batch["host"], "article": article_hashes, "digests": digests}
        )


def _extract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in chunk_batches(batches, "html"):
        texts, removed_counts = [], []
        templates = (batch[name].to_pylist() for name in ("recurring", "pervasive"))
        for page, recurring, pervasive in zip(_parse_pages(batch["html"]), *templates):
            removed_counts.append(
                page.remove_template(set(recurring or ()), set(pervasive or ()))
            )
            page.remove_furniture()
            texts.append(page.text())
        rows = batch.select(["page_id", "url"]).append_column(
            "text", pa.array(texts, pa.string())
        )
        yield rows.append_column(
            "template_subtrees", pa.array(removed_counts, pa.int64())
        )
