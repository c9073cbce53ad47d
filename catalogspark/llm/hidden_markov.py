"""A hidden Markov language model, trained with Baum-Welch (Rabiner, Proc. IEEE 1989).

Each state emits a symbol, and each symbol emits a word. The most frequent words have dedicated
symbols; all others are bucketed by suffix and split their symbol's probability by word count. This
keeps the re-estimated, broadcast parameters at a fixed size, while the full vocabulary stays in a
distributed table. Each bundle of texts is joined to that table once per distinct word, which keeps
frequent words from becoming hot keys.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from catalogspark.llm.arrays import blocks, chunk_batches, concat_ranges, start_offsets
from catalogspark.llm.corpus import prepare_documents
from catalogspark.llm.packets import PACKET_TYPE, pack, unpack
from catalogspark.llm.words import split_words
from catalogspark.operators.partitioning import repartition_for_parallelism
from catalogspark.session import materialize, materialize_measured

# End-of-sequence token. Words are never empty, so it cannot collide with one.
END_TOKEN = ""

SUFFIX_LENGTH = 2

# Subtracted from the count of each word in a shared symbol to reserve mass for unknown words.
DISCOUNT = 0.5

# Additive smoothing for every expected count, so that no sequence has zero probability.
PSEUDO_COUNT = 0.01

# States initially last about fifty words, which biases them toward learning topics and languages.
INITIAL_SELF_TRANSITION_PROB = 0.98

BUNDLE_BYTES = 32 << 20
TOKEN_BATCH_SIZE = 1 << 18

# Each row holds either a packet of dictionary-encoded texts or one entry of the bundle dictionary.
BUNDLES_SCHEMA = pa.schema(
    {
        "bundle": pa.int64(),
        "packet": PACKET_TYPE,
        "code": pa.int32(),
        "word": pa.string(),
        "count": pa.int64(),
    }
)
SEQUENCES_SCHEMA = """
    doc_id long, held_out boolean, n_tokens long, n_known long, base_score double,
    word_score double, symbols binary"""
SCORES_SCHEMA = """
    doc_id long, held_out boolean, n_tokens long, n_known long, base_score double, score double"""


@dataclass(frozen=True)
class MarkovSettings:
    """Model size and training hyperparameters."""

    states: int = 8
    iterations: int = 4
    # Number of words with a dedicated symbol, and number of suffix buckets for all other words.
    frequent_words: int = 4096
    ending_classes: int = 1024
    # Training splits longer texts into chunks of this many tokens and uses every chunk.
    # Scoring does not split texts.
    stretch: int = 256
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            min(self.states, self.ending_classes, self.stretch) < 1
            or self.symbols > 1 << 16
        ):
            raise ValueError("Sizes must be positive, with 65,536 symbols at most")

    @property
    def symbols(self) -> int:
        return self.frequent_words + self.ending_classes


def markov_scores(
    docs_df: DataFrame,
    held_out: Column | None = None,
    settings: MarkovSettings = MarkovSettings(),
) -> DataFrame:
    """Train on documents not matching `held_out`, a predicate on `doc_id`, and score all documents.

    Tokens are the ASCII-lowercased words plus an end token; null or blank texts have only the end
    token. Returns `doc_id`, `held_out`, `n_tokens`, `n_known` (tokens seen in training),
    `train_tokens`, and the text's log10 probability under an add-one smoothed unigram baseline
    (`base_score`) and under the HMM (`score`). If the training set is empty, all tokens are
    unknown. Rows with a null id are dropped, and the rest are deduplicated by id.
    """
    is_held_out = (
        F.lit(False) if held_out is None else F.coalesce(held_out, F.lit(False))
    )
    texts_df = prepare_documents(docs_df).withColumn("held_out", is_held_out)
    sequences_df, num_train_tokens = encode_sequences(texts_df, settings)
    model = train_hmm(sequences_df.where("NOT held_out"), settings)
    return sequences_df.mapInArrow(model.score, SCORES_SCHEMA).select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        F.lit(num_train_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def encode_sequences(
    texts_df: DataFrame, settings: MarkovSettings
) -> tuple[DataFrame, int]:
    """Return the texts as materialized `SEQUENCES_SCHEMA` rows, and the training token count.

    `word_score` is the log10 probability of the words, given their symbols.
    """
    bundles_df = materialize(
        texts_df.mapInArrow(_bundle_texts, from_arrow_schema(BUNDLES_SCHEMA))
    )
    dictionary_df = bundles_df.where("word IS NOT NULL")
    vocab_df, totals = materialize_measured(
        dictionary_df.where("count > 0")
        .groupBy("word")
        .agg(F.sum("count").alias("count")),
        tokens=F.coalesce(F.sum("count"), F.lit(0)),
        types=F.count("*"),
    )
    top_words_df = vocab_df.orderBy(F.desc("count"), "word").limit(
        settings.frequent_words
    )
    top_words = top_words_df.select("word").toArrow()
    indexed_words = top_words.append_column("own", pa.array(np.arange(len(top_words))))
    frequent_df = F.broadcast(texts_df.sparkSession.createDataFrame(indexed_words))
    suffix_bucket = F.pmod(
        F.xxhash64(F.right("word", F.lit(SUFFIX_LENGTH))), settings.ending_classes
    )
    symbol = (
        F.coalesce("own", suffix_bucket + settings.frequent_words)
        .cast("int")
        .alias("symbol")
    )

    by_symbol = vocab_df.join(frequent_df, "word", "left").groupBy(symbol)
    stats = by_symbol.agg(
        F.sum("count").alias("tokens"), F.count("*").alias("types")
    ).toArrow()
    token_counts, type_counts = (
        np.bincount(
            stats["symbol"].to_numpy(), stats[col_name].to_numpy(), settings.symbols
        )
        for col_name in ("tokens", "types")
    )
    lexicon = Lexicon(settings.frequent_words, token_counts, type_counts)

    word_counts_df = dictionary_df.select("bundle", "code", "word").join(
        vocab_df, "word", "left"
    )
    lookup_df = word_counts_df.join(frequent_df, "word", "left").select(
        F.col("bundle").alias("asker"),
        "code",
        symbol,
        F.coalesce("count", F.lit(0)).alias("count"),
    )
    packets_df = repartition_for_parallelism(
        bundles_df.where("word IS NULL").select("bundle", "packet"), "bundle"
    )
    cogrouped = packets_df.groupBy("bundle").cogroup(
        repartition_for_parallelism(lookup_df, "asker").groupBy("asker")
    )
    sequences_df = cogrouped.applyInArrow(
        lambda packets, lookup: lexicon.spell(packets, lookup), SEQUENCES_SCHEMA
    )
    return materialize(sequences_df), totals["tokens"]


class _EncodedTexts(NamedTuple):
    """Concatenated, dictionary-encoded texts: `places` holds indices into the distinct `words`."""

    ids: np.ndarray
    held_out: np.ndarray
    lengths: np.ndarray
    places: np.ndarray
    words: pa.Array

    @classmethod
    def of(cls, batch: pa.RecordBatch) -> _EncodedTexts:
        """Encode a batch of texts, copying arrays so their larger backing buffers can be freed."""
        words, lengths = split_words(pc.ascii_lower(batch["text"]))
        encoded = words.dictionary_encode()
        ids, held_out, indices = map(
            np.array, (batch["doc_id"], batch["held_out"], encoded.indices)
        )
        return cls(
            ids, held_out, lengths, indices, pa.concat_arrays([encoded.dictionary])
        )


def _bundle_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Group texts into `BUNDLES_SCHEMA` batches, buffering them only in dictionary-encoded form."""
    chunks, buffered_bytes = [], 0
    for batch in chunk_batches(batches):
        chunks.append(_EncodedTexts.of(batch))
        buffered_bytes += batch["text"].nbytes
        if buffered_bytes >= BUNDLE_BYTES:
            yield from _encode_words(chunks)
            chunks, buffered_bytes = [], 0
    if chunks:
        yield from _encode_words(chunks)
    # Release memory now: the worker is idle during the joins, when executor heap usage peaks.
    pa.default_memory_pool().release_unused()


def _encode_words(chunks: list[_EncodedTexts]) -> Iterator[pa.RecordBatch]:
    """Dictionary-encode a bundle's words and count their occurrences in its training texts."""
    word_arrays = [
        pa.array([END_TOKEN], chunks[0].words.type),
        *(chunk.words for chunk in chunks),
    ]
    encoded = pa.concat_arrays(word_arrays).dictionary_encode()
    pa.default_memory_pool().release_unused()
    dictionary = encoded.dictionary
    remaining_codes = encoded.indices.to_numpy()[1:]
    counts = np.zeros(len(dictionary), np.int64)
    packets = []
    for ids, held_out, lengths, indices, words in chunks:
        chunk_codes, remaining_codes = np.split(remaining_codes, [len(words)])
        codes = np.insert(chunk_codes[indices], np.cumsum(lengths), 0)
        counts += np.bincount(
            codes[np.repeat(~held_out, lengths + 1)], minlength=len(counts)
        )
        packets.append(pack(ids, held_out, lengths + 1, codes))
    bundle_id = pa.scalar(chunks[0].ids[0])
    yield _build_bundle_batch(bundle_id, packet=packets)
    yield _build_bundle_batch(
        bundle_id, code=np.arange(len(counts)), word=dictionary, count=counts
    )


def _build_bundle_batch(bundle_id: pa.Scalar, **columns) -> pa.RecordBatch:
    num_rows = len(next(iter(columns.values())))
    null_columns = {
        field.name: pa.nulls(num_rows, field.type) for field in BUNDLES_SCHEMA
    }
    return pa.record_batch(
        {**null_columns, "bundle": pa.repeat(bundle_id, num_rows), **columns},
        schema=BUNDLES_SCHEMA,
    )


@dataclass(frozen=True)
class Lexicon:
    """Per-symbol counts of training `tokens` and distinct words (`types`)."""

    frequent_words: int
    tokens: np.ndarray
    types: np.ndarray

    def word_probabilities(self, symbols: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Return P(word | symbol), treating all unknown words of a symbol as a single outcome."""
        smoothed = np.where(
            counts > 0, counts - DISCOUNT, DISCOUNT * self.types[symbols] + 1
        )
        return np.where(
            symbols < self.frequent_words, 1, smoothed / (self.tokens[symbols] + 1)
        )

    def spell(self, packets: pa.Table, lookup: pa.Table) -> pa.Table:
        """Convert a bundle's dictionary-encoded texts to `SEQUENCES_SCHEMA` rows."""
        lookup = lookup.sort_by("code")
        symbols = lookup["symbol"].to_numpy().astype("<u2")
        counts = lookup["count"].to_numpy()
        metrics = {
            "n_known": np.sign(counts),
            "base_score": np.log10(
                (counts + 1) / (self.tokens.sum() + self.types.sum() + 1)
            ),
            "word_score": np.log10(self.word_probabilities(symbols, counts)),
        }
        tables = []
        for packet in packets["packet"]:
            ids, held_out, lengths, codes = unpack(packet.as_py())
            starts = start_offsets(lengths)
            sums = {
                name: np.add.reduceat(values[codes], starts)
                for name, values in metrics.items()
            }
            sequences = [
                sequence.tobytes() for sequence in np.split(symbols[codes], starts[1:])
            ]
            metadata = {
                "doc_id": ids,
                "held_out": held_out.astype(bool),
                "n_tokens": lengths,
            }
            tables.append(
                pa.table(
                    {**metadata, **sums, "symbols": pa.array(sequences, pa.binary())}
                )
            )
        return pa.concat_tables(tables)


def train_hmm(sequences_df: DataFrame, settings: MarkovSettings) -> HiddenMarkovModel:
    """Train with Baum-Welch, summing expected counts per task and aggregating them by parameter."""
    model = HiddenMarkovModel.random(settings)
    for _ in range(settings.iterations):
        e_step = partial(model.expect, stretch=settings.stretch)
        partial_counts_df = sequences_df.select("symbols").mapInArrow(
            e_step, "cell long, count double"
        )
        totals = (
            partial_counts_df.groupBy("cell")
            .agg(F.sum("count").alias("count"))
            .toArrow()
        )
        counts = np.bincount(
            totals["cell"].to_numpy(), totals["count"].to_numpy(), model.cells
        )
        model = HiddenMarkovModel.from_counts(counts + PSEUDO_COUNT, settings.states)
    return model


@dataclass(frozen=True)
class HiddenMarkovModel:
    """The initial state, transition and emission probabilities of an HMM."""

    start: np.ndarray
    transition: np.ndarray
    emission: np.ndarray

    @classmethod
    def random(cls, settings: MarkovSettings) -> HiddenMarkovModel:
        states = settings.states
        transition = (
            INITIAL_SELF_TRANSITION_PROB * np.eye(states)
            + (1 - INITIAL_SELF_TRANSITION_PROB) / states
        )
        emission = np.random.default_rng(settings.seed).uniform(
            1, 3, states * settings.symbols
        )
        return cls.from_counts(
            np.concatenate([np.ones(states), transition.ravel(), emission]), states
        )

    @classmethod
    def from_counts(cls, counts: np.ndarray, states: int) -> HiddenMarkovModel:
        """Build a model by normalizing a flat array of start, transition and emission counts."""
        start, transition, emission = np.split(
            counts, [states, states + states * states]
        )
        tables = start, transition.reshape(states, -1), emission.reshape(states, -1)
        return cls(*(table / table.sum(axis=-1, keepdims=True) for table in tables))

    @property
    def cells(self) -> int:
        return self.start.size + self.transition.size + self.emission.size

    def expect(
        self, batches: Iterator[pa.RecordBatch], stretch: int
    ) -> Iterator[pa.RecordBatch]:
        """Run the E-step, yielding expected counts summed over all sequences in a partition."""
        counts = np.zeros(self.cells)
        for batch in batches:
            symbols, lengths = _read_symbols(batch)
            num_chunks = -(-lengths // stretch)
            remaining = np.repeat(lengths, num_chunks) - stretch * concat_ranges(
                0, num_chunks
            )
            for chunk_lengths in blocks(
                np.minimum(remaining, stretch), TOKEN_BATCH_SIZE // stretch
            ):
                chunk_symbols, symbols = np.split(symbols, [chunk_lengths.sum()])
                counts += self.expected_counts(chunk_symbols, chunk_lengths)
        param_indices = np.flatnonzero(counts)
        yield pa.record_batch({"cell": param_indices, "count": counts[param_indices]})

    def score(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Score `SEQUENCES_SCHEMA` batches, yielding `SCORES_SCHEMA` batches."""
        for batch in batches:
            scores = (
                self.log_likelihoods(*_read_symbols(batch))
                + batch["word_score"].to_numpy()
            )
            passthrough = batch.drop_columns(["word_score", "symbols"])
            yield passthrough.append_column("score", pa.array(scores))

    def log_likelihoods(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the exact log10 probability of each sequence concatenated in `symbols`.

        The scaled forward algorithm is vectorized across sequences and keeps only the latest step.
        """
        longest_first = np.argsort(-lengths)
        starts = start_offsets(lengths)[longest_first]
        predicted = self.start[:, None]
        log_probs = np.zeros(len(lengths))
        for step, num_active in enumerate(_count_active_sequences(lengths)[:-1]):
            emission_probs = self.emission.take(
                symbols[starts[:num_active] + step], axis=1
            )
            alpha = predicted[:, :num_active] * emission_probs
            scale = alpha.sum(axis=0)
            log_probs[:num_active] += np.log10(scale)
            predicted = self.transition.T @ (alpha / scale)
        return log_probs[np.argsort(longest_first)]

    def expected_counts(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Compute expected start, transition and emission counts using forward-backward."""
        time_major, step_ranges = _to_time_major(symbols, lengths)
        state_probs, scales = self._forward(time_major, step_ranges)
        transition_weights = np.zeros_like(self.transition)
        weighted_beta = np.empty((len(self.start), 0))
        for begin, end in reversed(step_ranges):
            active_probs = state_probs[:, begin : begin + weighted_beta.shape[1]]
            transition_weights += active_probs @ weighted_beta.T
            beta = self.transition @ weighted_beta
            active_probs *= beta
            weighted_beta = (
                self.emission.take(time_major[begin:end], axis=1) / scales[begin:end]
            )
            weighted_beta[:, : beta.shape[1]] *= beta
        emission_counts = (
            np.bincount(time_major, posterior, self.emission.shape[1])
            for posterior in state_probs
        )
        start_counts = state_probs[:, : len(lengths)].sum(axis=1)
        return np.concatenate(
            [
                start_counts,
                (transition_weights * self.transition).ravel(),
                *emission_counts,
            ]
        )

    def _forward(
        self, time_major: np.ndarray, step_ranges: list[tuple[int, int]]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the normalized forward probabilities at each symbol and their scaling factors."""
        alphas = self.emission.take(time_major, axis=1)
        scales = np.empty(len(time_major))
        predicted = self.start[:, None]
        for begin, end in step_ranges:
            alpha = alphas[:, begin:end]
            alpha *= predicted[:, : end - begin]
            alpha /= alpha.sum(axis=0, out=scales[begin:end])
            predicted = self.transition.T @ alpha
        return alphas, scales


def _read_symbols(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    symbols = np.frombuffer(b"".join(batch["symbols"].to_pylist()), "<u2")
    return symbols, pc.binary_length(batch["symbols"]).to_numpy() // symbols.itemsize


def _count_active_sequences(lengths: np.ndarray) -> np.ndarray:
    """Count the sequences longer than t, for each t from zero to the maximum length."""
    return len(lengths) - np.cumsum(np.bincount(lengths))


def _to_time_major(
    symbols: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, list[tuple[int, int]]]:
    """Reorder symbols into time-major order, with the longest sequences first in each step.

    Also returns the index range of each time step.
    """
    ranks = np.argsort(np.argsort(-lengths))
    offsets = start_offsets(_count_active_sequences(lengths))
    positions = offsets[concat_ranges(0, lengths)] + np.repeat(ranks, lengths)
    time_major = np.empty(len(symbols), np.intp)
    time_major[positions] = symbols
    return time_major, list(pairwise(offsets.tolist()))
