"""An interpolated modified Kneser-Ney n-gram model (Chen and Goodman, 1998).

Each n-gram is encoded as one integer of bit-packed word IDs, with the last word in the lowest bits.
The counts stay in a distributed table, sharded by the last word of the context. This co-locates
everything that interpolation needs above the unigram level, so a text's n-grams are joined to the
counts only once, and only partial sums per document and shard are returned.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catalogspark.llm.arrays import chunk_batches, concat_ranges, run_starts
from catalogspark.llm.packets import (
    PACKETS_SCHEMA,
    RequestHandler,
    pack_by_shard,
    join_shards,
)
from catalogspark.llm.words import split_words
from catalogspark.operators.columns import union_by_name
from catalogspark.session import (
    materialize,
    materialize_counted,
    get_shuffle_parallelism,
)

ORDER = 3
VOCABULARY_SIZE = 1 << 16

# Word IDs start after these special tokens. Words seen only once train the unknown token.
UNKNOWN, START, END, MARKS = range(4)
MIN_WORD_COUNT = 2

# Fallback discounts for counts of 1, 2 and 3+, used when there is too little text to estimate them.
DEFAULT_DISCOUNTS = (0.5, 1.0, 1.5)

NGRAMS_PER_SHARD = 250_000

# Each shard gets one replica (lane) per this many partitions, so parallelism grows with the corpus.
PARTITIONS_PER_LANE = 8

# Log probabilities are summed as fixed-point integers, so results don't depend on summation order.
LOG_PROB_SCALE = 1 << 30


@dataclass(frozen=True)
class NGramEncoder:
    """Encodes texts as integer n-grams: one per word, plus one for the end token."""

    words: pa.Array
    order: int
    bits: int

    def grams(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated n-grams of all texts and the n-gram count of each text."""
        words, word_counts = split_words(pc.ascii_lower(texts))
        word_ids = (
            pc.index_in(words, self.words).fill_null(UNKNOWN - MARKS).to_numpy() + MARKS
        )
        tokens = np.insert(word_ids.astype(np.int64), np.cumsum(word_counts), END)
        positions = concat_ranges(0, word_counts + 1)
        grams = tokens.copy()
        for lag in range(1, self.order):
            grams |= (
                np.where(positions >= lag, np.roll(tokens, lag), START)
                << lag * self.bits
            )
        return grams, word_counts + 1

    def count(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunk_batches(batches):
            grams, counts = np.unique(self.grams(batch["text"])[0], return_counts=True)
            yield pa.record_batch({"gram": grams, "count": counts})

    def mask(self, words: int) -> int:
        """Return the bitmask that selects the last `words` words of an n-gram."""
        return (1 << words * self.bits) - 1


@dataclass(frozen=True)
class KneserNeyModel:
    """A trained model. `counts` has `order`, `gram` and `count` for all n-grams except unigrams."""

    counts: DataFrame
    scorer: ShardScorer

    def perplexities(self, texts: DataFrame) -> DataFrame:
        """Compute `n_tokens`, `perplexity` and `variety` for each document.

        Requires a unique `doc_id` and a non-null `text`. `variety` is the ratio of distinct to
        total n-grams; the same join yields it because identical n-grams go to the same shard.
        """
        count_packets = self.counts.mapInArrow(self.scorer.deal_counts, PACKETS_SCHEMA)
        requests = texts.select("doc_id", "text").mapInArrow(
            self.scorer.deal_texts, PACKETS_SCHEMA
        )
        num_partitions = min(
            texts.rdd.getNumPartitions(), get_shuffle_parallelism(texts.sparkSession)
        )
        num_replicas = max(math.ceil(num_partitions / PARTITIONS_PER_LANE), 1)
        schema = "doc_id long, n_tokens long, repeats long, surprise long"
        partial_sums = join_shards(
            count_packets,
            requests,
            self.scorer.shards,
            num_replicas,
            self.scorer.load,
            schema,
        )
        mean_surprisal = F.sum("surprise") / F.sum("n_tokens") / LOG_PROB_SCALE
        return partial_sums.groupBy("doc_id").agg(
            F.sum("n_tokens").alias("n_tokens"),
            F.pow(10, mean_surprisal).alias("perplexity"),
            (1 - F.sum("repeats") / F.sum("n_tokens")).alias("variety"),
        )


def train_kneser_ney(
    texts: DataFrame,
    order: int = ORDER,
    vocabulary_size: int = VOCABULARY_SIZE,
    grams_per_shard: int = NGRAMS_PER_SHARD,
) -> KneserNeyModel:
    """Train a model on all non-null `text` values, with A-Z lowercased. Reads the input twice.

    Words outside the `vocabulary_size` most frequent map to the unknown token and split its
    probability evenly, so that gibberish is not scored as a single frequent word.
    """
    bits = (vocabulary_size - 1).bit_length()
    if order < 2 or vocabulary_size <= MARKS or order * bits > 63:
        raise ValueError(
            "The order must be 2 or more, and so many word numbers must fit 63 bits"
        )
    texts = texts.select("text").where("text IS NOT NULL")
    partial_counts = texts.mapInArrow(_count_words, "word string, count long")
    word_counts, num_distinct_words = materialize_counted(
        _sum_counts(partial_counts, "word")
    )
    frequent_words = word_counts.where(F.col("count") >= MIN_WORD_COUNT)
    vocab = (
        frequent_words.orderBy(F.desc("count"), "word")
        .limit(vocabulary_size - MARKS)
        .toArrow()
    )
    encoder = NGramEncoder(vocab["word"].combine_chunks(), order, bits)

    counts = _adjusted_counts(texts, encoder)
    counts_of_counts = (
        counts.groupBy("order", F.least("count", F.lit(5))).count().collect()
    )
    discounts = {
        n: estimate_discounts(
            {
                count: freq
                for gram_order, count, freq in counts_of_counts
                if gram_order == n
            }
        )
        for n in range(1, order + 1)
    }
    unigram_probs = _unigram_probabilities(
        counts.where("order = 1").toArrow(), discounts[1], len(vocab) + MARKS
    )
    # With a power-of-two shard count, a shard's n-grams share some bits and compress better.
    num_shards = (
        1
        << (
            sum(freq for _, _, freq in counts_of_counts) // grams_per_shard
        ).bit_length()
    )
    scorer = ShardScorer(
        encoder,
        discounts,
        unigram_probs,
        max(num_distinct_words - len(vocab), 1),
        num_shards,
    )
    return KneserNeyModel(counts.where("order > 1"), scorer)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in chunk_batches(batches):
        words, _ = split_words(pc.ascii_lower(batch["text"]))
        yield pa.record_batch(words.value_counts().flatten(), ["word", "count"])


def _sum_counts(partial_counts: DataFrame, key: str) -> DataFrame:
    return partial_counts.groupBy(key).agg(F.sum("count").alias("count"))


def _adjusted_counts(texts: DataFrame, encoder: NGramEncoder) -> DataFrame:
    """Compute raw counts for the highest order and continuation counts for lower orders.

    A continuation count is the number of distinct words that precede an n-gram. Nothing can precede
    the start of a text, so n-grams that begin there keep their raw counts.
    """
    partial_counts = texts.mapInArrow(encoder.count, "gram long, count long")
    counts_by_order = {encoder.order: materialize(_sum_counts(partial_counts, "gram"))}
    for order in range(encoder.order - 1, 0, -1):
        gram = F.col("gram").bitwiseAND(encoder.mask(order))
        at_start = F.shiftright(gram, (order - 1) * encoder.bits) == START
        count = F.when(at_start, F.col("count")).otherwise(1)
        suffixes = counts_by_order[order + 1].select(
            gram.alias("gram"), count.alias("count")
        )
        counts_by_order[order] = materialize(_sum_counts(suffixes, "gram"))
    return union_by_name(
        df.withColumn("order", F.lit(order)) for order, df in counts_by_order.items()
    )


def estimate_discounts(counts_of_counts: Mapping[int, int]) -> np.ndarray:
    """Estimate the discounts for counts of 0, 1, 2 and 3+ from the number of n-grams per count."""
    n = [counts_of_counts.get(count, 0) for count in range(5)]
    if all(n[1:]):
        ratio = n[1] / (n[1] + 2 * n[2])
        estimates = [
            count - (count + 1) * ratio * n[count + 1] / n[count] for count in (1, 2, 3)
        ]
        if min(estimates) > 0:
            return np.array([0, *estimates])
    return np.array([0, *DEFAULT_DISCOUNTS])


def _unigram_probabilities(
    unigrams: pa.Table, discounts: np.ndarray, size: int
) -> np.ndarray:
    counts = np.zeros(size, np.int64)
    counts[unigrams["gram"].to_numpy()] = unigrams["count"].to_numpy()
    gram_discounts = discounts[np.minimum(counts, 3)]
    uniform = (np.arange(size) != START) / (size - 1)
    return (
        (counts - gram_discounts + gram_discounts.sum() * uniform) / counts.sum()
        if counts.any()
        else uniform
    )


@dataclass(frozen=True)
class ShardScorer:
    """The model state sent to every task. Its size is bounded by the vocabulary size."""

    coder: NGramEncoder
    discounts: dict[int, np.ndarray]
    unigrams: np.ndarray
    unknown_words: int
    shards: int

    def _shard(self, grams: np.ndarray) -> np.ndarray:
        return (grams >> self.coder.bits & self.coder.mask(1)) % self.shards

    def deal_counts(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sorted_batch = batch.sort_by("gram")
            orders, grams, counts = (
                sorted_batch[name].to_numpy() for name in ("order", "gram", "count")
            )
            yield pack_by_shard(self._shard(grams), orders, grams, counts)

    def deal_texts(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunk_batches(batches):
            grams, lengths = self.coder.grams(batch["text"])
            yield pack_by_shard(
                self._shard(grams),
                np.repeat(batch["doc_id"].to_numpy(), lengths),
                grams,
            )

    def load(self, *columns: np.ndarray) -> RequestHandler:
        """Load a shard's counts and return a handler that sums n-gram surprisal per document."""
        orders, grams, counts = columns or np.zeros((3, 0), np.int64)
        tables = [
            _NGramTable(
                grams[orders == order],
                counts[orders == order],
                discounts,
                order,
                self.coder,
            )
            for order, discounts in self.discounts.items()
            if order > 1
        ]

        def score_request(doc_ids: np.ndarray, asked: np.ndarray) -> pa.RecordBatch:
            word_ids = asked & self.coder.mask(1)
            probabilities = self.unigrams[word_ids]
            for table in tables:
                probabilities = table.interpolate(asked, probabilities)
            probabilities[word_ids == UNKNOWN] /= self.unknown_words
            surprisal = np.rint(-LOG_PROB_SCALE * np.log10(probabilities)).astype(
                np.int64
            )
            starts = run_starts(doc_ids)
            lengths = np.diff(starts, append=len(doc_ids))
            sorted_grams = asked[np.lexsort((asked, np.repeat(starts, lengths)))]
            is_duplicate = np.append(0, sorted_grams[1:] == sorted_grams[:-1])
            is_duplicate[starts] = 0
            partial_sums = {
                "doc_id": doc_ids[starts],
                "n_tokens": lengths,
                "repeats": np.add.reduceat(is_duplicate, starts),
                "surprise": np.add.reduceat(surprisal, starts),
            }
            return pa.record_batch(partial_sums)

        return score_request


class _NGramTable:
    """A probability lookup table for the n-grams of one order in one shard."""

    def __init__(
        self,
        grams: np.ndarray,
        counts: np.ndarray,
        discounts: np.ndarray,
        order: int,
        encoder: NGramEncoder,
    ) -> None:
        self._mask = encoder.mask(order)
        self._bits = encoder.bits
        context_ids, contexts = pd.factorize(grams >> encoder.bits)
        self._grams = pd.Index(grams)
        self._contexts = pd.Index(contexts)
        gram_discounts = discounts[np.minimum(counts, 3)]
        context_totals = np.bincount(context_ids, counts)
        # A failed lookup returns index -1, which selects the appended default.
        self._shares = np.append(
            (counts - gram_discounts) / context_totals[context_ids], 0
        )
        self._leftovers = np.append(
            np.bincount(context_ids, gram_discounts) / context_totals, 1
        )

    def interpolate(
        self, asked: np.ndarray, lower_order_probs: np.ndarray
    ) -> np.ndarray:
        grams = asked & self._mask
        backoff_weights = self._leftovers[
            self._contexts.get_indexer(grams >> self._bits)
        ]
        return (
            self._shares[self._grams.get_indexer(grams)]
            + backoff_weights * lower_order_probs
        )
