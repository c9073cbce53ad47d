"""Find and remove duplicate passages using a sparse suffix array.

A window is `min_words` consecutive words. Its seed is its n-gram with the lowest hash, and its
minimizer is the position where the seed starts (Grabowski and Raniszewski, SPIRE 2015). Identical
windows have their minimizer at the same offset, so only suffixes at minimizers are sampled, about
one in twenty. Suffixes with a repeated seed are sorted, adjacent ones are compared word by word,
and matches are extended to the left and right. This finds every duplicate window.

To limit skew, the suffixes of a very frequent seed are salted into several partitions (`part`).
Each partition emits the first occurrence of each of its windows as a candidate, and candidates are
matched across partitions by a 128-bit digest.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import batched

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from catalogspark.llm.arrays import (
    chunk_batches,
    concat_ranges,
    run_starts,
    start_offsets,
    rebatch_by_key,
)
from catalogspark.llm.corpus import prepare_documents
from catalogspark.llm.words import WHITESPACE, iter_phrases, split_words, word_spans
from catalogspark.operators.joins import lookup_join
from catalogspark.operators.partitioning import repartition_for_parallelism
from catalogspark.session import materialize

MIN_WORDS = 50
SEED_WORDS = 12
SUFFIXES_PER_PART = 1000

# Polynomial hash multiplier. Any large odd number works; this is 2**64 over the golden ratio.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

CONTEXT_BATCH_SIZE = 20_000

# The windows whose minimizer is at `position` cover words [position - before, position + after).
SUFFIXES_SCHEMA = "seed long, doc_id long, position int, before int, after int"
CONTEXTS_SCHEMA = (
    "part long, divided boolean, doc_id long, position int, before int, context string"
)

# In the `repeated` and `later` bitmasks, bit i is the window starting i words before `position`.
MATCHES_SCHEMA = "doc_id long, position int, repeated long, later long, digest binary"

SPAN_TYPE = pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()}))
RESULT_SCHEMA = """
    doc_id long, n_words long, repeated_words long, removed_words long,
    repeated_spans array<struct<start: int, end: int>>,
    removed_spans array<struct<start: int, end: int>>, text string"""


def remove_repeated_passages(
    docs: DataFrame,
    min_words: int = MIN_WORDS,
    seed_words: int = SEED_WORDS,
    suffixes_per_part: int = SUFFIXES_PER_PART,
) -> DataFrame:
    """Deduplicate passages of at least `min_words` words, keeping the first occurrence of each.

    Matching is case-sensitive, treats all whitespace alike, and includes repeats within a document.
    Occurrences are ordered by `doc_id`, then by position. The other parameters only affect
    performance.

    Returns one row per document: `doc_id` and `n_words`; `repeated_spans`, which include first
    occurrences, and `removed_spans`, both as half-open code point ranges; their word counts,
    `repeated_words` and `removed_words`; and the remaining `text`. Null texts become empty, and
    short texts are unchanged. Rows with a null id are dropped, and the rest are deduplicated by id.
    """
    if not 1 <= seed_words <= min_words < seed_words + 63:
        raise ValueError("seed_words must be positive, and 0 to 62 less than min_words")
    index = SparseSuffixes(min_words, seed_words)
    texts = prepare_documents(docs)
    suffixes = materialize(texts.mapInArrow(index.retain, SUFFIXES_SCHEMA))

    # Keep both joins with `texts` in one plan so that they reuse a single shuffle.
    candidates = _find_candidate_suffixes(suffixes, suffixes_per_part)
    contexts = texts.join(candidates, "doc_id").mapInArrow(
        index.contexts, CONTEXTS_SCHEMA
    )
    sorted_contexts = repartition_for_parallelism(
        contexts, "part"
    ).sortWithinPartitions("part")
    matches = _merge_partition_matches(
        sorted_contexts.mapInArrow(index.match, MATCHES_SCHEMA)
    )
    match_list = F.collect_list(F.struct("position", "repeated", "later")).alias(
        "marks"
    )
    doc_matches = matches.filter("repeated <> 0").groupBy("doc_id").agg(match_list)
    return texts.join(doc_matches, "doc_id", "left").mapInArrow(
        index.cut, RESULT_SCHEMA
    )


def _find_candidate_suffixes(suffixes: DataFrame, suffixes_per_part: int) -> DataFrame:
    """Collect each document's `suffixes` that have a repeated seed, with salted partition keys."""
    seed_counts = suffixes.groupBy("seed").count().filter("count > 1")
    n_parts = F.ceil(F.col("count") / suffixes_per_part).alias("parts")
    candidates = lookup_join(
        suffixes,
        materialize(seed_counts.select("seed", n_parts)),
        "seed",
        "doc_id",
        "inner",
    )
    part = F.xxhash64("seed", F.pmod(F.xxhash64("doc_id", "position"), "parts")).alias(
        "part"
    )
    suffix = F.struct(
        part, (F.col("parts") > 1).alias("divided"), "position", "before", "after"
    )
    return candidates.groupBy("doc_id").agg(F.collect_list(suffix).alias("suffixes"))


def _merge_partition_matches(matches: DataFrame) -> DataFrame:
    """Resolve candidate windows across partitions; a digest has at most one row per partition."""
    is_resolved = F.col("digest").isNull()
    digest_window = Window.partitionBy("digest", F.when(is_resolved, F.col("doc_id")))
    ordered_window = digest_window.orderBy("doc_id", "position")
    has_previous = F.lag("doc_id").over(ordered_window).isNotNull()
    is_repeated = has_previous | F.lead("doc_id").over(ordered_window).isNotNull()
    return matches.select(
        "doc_id",
        "position",
        F.when(is_resolved, F.col("repeated"))
        .otherwise(is_repeated.cast("long"))
        .alias("repeated"),
        F.when(is_resolved, F.col("later"))
        .otherwise(has_previous.cast("long"))
        .alias("later"),
    )


@dataclass(frozen=True)
class SparseSuffixes:
    """Executor-side `mapInArrow` steps for passage deduplication."""

    min_words: int
    seed_words: int

    @property
    def reach(self) -> int:
        """The number of seed positions in a window."""
        return self.min_words - self.seed_words + 1

    def retain(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield the suffixes that start at each text's minimizers."""
        for batch in chunk_batches(batches):
            words, counts = split_words(batch["text"])
            starts = start_offsets(counts)
            window_starts = concat_ranges(
                starts, np.maximum(counts - self.min_words + 1, 0)
            )
            if not len(window_starts):
                continue
            seeds = self._seeds(words)
            minimizers = _find_minimizers(seeds, self.reach)[window_starts]
            first = run_starts(minimizers)
            last = np.append(first[1:], len(minimizers)) - 1
            offsets = minimizers[first]
            doc_idx = np.searchsorted(starts + counts, offsets, side="right")
            columns = {
                "seed": seeds[offsets].view(np.int64),
                "doc_id": batch["doc_id"].take(doc_idx),
                "position": (offsets - starts[doc_idx]).astype(np.int32),
                "before": (offsets - window_starts[first]).astype(np.int32),
                "after": (window_starts[last] + self.min_words - offsets).astype(
                    np.int32
                ),
            }
            yield pa.record_batch(columns)

    def _seeds(self, words: pa.Array) -> np.ndarray:
        encoded = words.cast(pa.binary()).dictionary_encode()
        vocab_hashes = map(
            xxhash.xxh3_64_intdigest, encoded.dictionary.to_numpy(zero_copy_only=False)
        )
        hashes = np.fromiter(vocab_hashes, np.uint64)[encoded.indices.to_numpy()]
        seeds = np.zeros(len(words) - self.seed_words + 1, np.uint64)
        for offset in range(self.seed_words):
            seeds *= HASH_MULTIPLIER
            seeds += hashes[offset : offset + len(seeds)]
        return seeds

    def contexts(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield each candidate suffix with its context: the words covered by its windows."""
        for batch in chunk_batches(batches):
            words, counts = split_words(batch["text"])
            doc_idx = batch["suffixes"].value_parent_indices().to_numpy()
            part, is_salted, position, before, after = (
                batch["suffixes"].flatten().flatten()
            )
            starts = (
                start_offsets(counts)[doc_idx] + position.to_numpy() - before.to_numpy()
            )
            texts = iter_phrases(words, starts, before.to_numpy() + after.to_numpy())
            columns = {
                "part": part,
                "divided": is_salted,
                "doc_id": batch["doc_id"].take(doc_idx),
                "position": position,
                "before": before,
            }
            rows = pa.record_batch(columns)
            for chunk_idx, chunk in enumerate(batched(texts, CONTEXT_BATCH_SIZE)):
                chunk_rows = rows.slice(chunk_idx * CONTEXT_BATCH_SIZE, len(chunk))
                yield chunk_rows.append_column(
                    "context", pa.array(chunk, pa.binary()).view(pa.string())
                )

    def match(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Sort each partition's suffixes and flag the windows covered by their matches."""
        for batch in rebatch_by_key(batches, "part"):
            sorted_batch = batch.sort_by(
                [("doc_id", "ascending"), ("position", "ascending")]
            )
            yield from self._match(sorted_batch)

    def _match(self, rows: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        words, counts = split_words(rows["context"])
        word_ids = words.dictionary_encode().indices.to_numpy()
        before = rows["before"].to_numpy()
        after = counts - before
        suffix_starts = start_offsets(counts) + before
        right = _SuffixArray(word_ids, suffix_starts, after, 1, self.min_words)
        left = _SuffixArray(word_ids, suffix_starts - 1, before, -1, self.reach)

        is_salted = rows["divided"].to_numpy(zero_copy_only=False)
        repeated, later = np.zeros((2, len(rows)), np.int64)
        is_candidate = np.zeros((len(rows), self.reach), bool)
        for offset in range(self.reach):
            valid_idx = np.flatnonzero(
                (before >= offset) & (after >= self.min_words - offset)
            )
            window_ids = right.runs(self.min_words - offset) * len(rows) + left.runs(
                offset
            )
            _, first, n_copies = np.unique(
                window_ids[valid_idx], return_index=True, return_counts=True
            )
            repeated[np.delete(valid_idx, first[n_copies == 1])] |= 1 << offset
            later[np.delete(valid_idx, first)] |= 1 << offset
            is_candidate[valid_idx[first], offset] = is_salted[valid_idx[first]]

        ids = rows["doc_id"].to_numpy()
        positions = rows["position"].to_numpy()
        yield _build_match_batch(ids, positions, repeated, later, [None] * len(rows))
        row_idx, offset = np.nonzero(is_candidate)
        digests = map(
            xxhash.xxh3_128_digest,
            iter_phrases(words, suffix_starts[row_idx] - offset, self.min_words),
        )
        empty_masks = np.zeros_like(row_idx)
        yield _build_match_batch(
            ids[row_idx],
            positions[row_idx] - offset,
            empty_masks,
            empty_masks,
            list(digests),
        )

    def cut(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Merge each text's flagged windows into spans and remove all but first occurrences."""
        for batch in chunk_batches(batches):
            doc_matches = zip(batch["text"].to_pylist(), batch["marks"])
            doc_results = [
                self._cut(text, matches.values) for text, matches in doc_matches
            ]
            repeated_words, removed_words, repeated_spans, removed_spans, texts = zip(
                *doc_results
            )
            columns = {
                "doc_id": batch["doc_id"],
                "n_words": split_words(batch["text"])[1],
                "repeated_words": pa.array(repeated_words, pa.int64()),
                "removed_words": pa.array(removed_words, pa.int64()),
                "repeated_spans": pa.array(repeated_spans, SPAN_TYPE),
                "removed_spans": pa.array(removed_spans, SPAN_TYPE),
                "text": pa.array(texts, pa.string()),
            }
            yield pa.record_batch(columns)

    def _cut(
        self, text: str, matches: pa.StructArray | None
    ) -> tuple[int, int, list, list, str]:
        if matches is None:
            return 0, 0, [], [], text
        word_bounds = word_spans(text)
        positions, repeated, later = (field.to_numpy() for field in matches.flatten())
        repeated_words, repeated_spans = self._spans(word_bounds, positions, repeated)
        removed_words, removed_spans = self._spans(word_bounds, positions, later)
        bounds = [0, *(bound for span in removed_spans for bound in span), len(text)]
        first, *rest = (
            text[start:end] for start, end in zip(bounds[::2], bounds[1::2])
        )
        remaining = first + "".join(segment.lstrip(WHITESPACE) for segment in rest)
        return repeated_words, removed_words, repeated_spans, removed_spans, remaining

    def _spans(
        self, word_bounds: np.ndarray, positions: np.ndarray, masks: np.ndarray
    ) -> tuple[int, list[tuple[int, int]]]:
        """Merge the flagged windows and return their word count and code point spans."""
        bits = np.unpackbits(masks.astype("<i8").view(np.uint8), bitorder="little")
        row_idx, offset = np.divmod(np.flatnonzero(bits), 64)
        if not len(row_idx):
            return 0, []
        starts = np.sort(positions[row_idx] - offset)
        gaps = np.diff(starts) > self.min_words
        span_starts = starts[np.append(True, gaps)]
        span_ends = starts[np.append(gaps, True)] + self.min_words
        spans = list(
            zip(
                word_bounds[span_starts, 0].tolist(),
                word_bounds[span_ends - 1, 1].tolist(),
            )
        )
        return int((span_ends - span_starts).sum()), spans


def _build_match_batch(
    ids: np.ndarray,
    positions: np.ndarray,
    repeated: np.ndarray,
    later: np.ndarray,
    digests: list,
) -> pa.RecordBatch:
    columns = [
        ids,
        positions.astype(np.int32),
        repeated,
        later,
        pa.array(digests, pa.binary()),
    ]
    return pa.record_batch(
        columns, ["doc_id", "position", "repeated", "later", "digest"]
    )


def _find_minimizers(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the leftmost argmin of each sliding window of `width` hashes, by upper 32 bits."""
    minima = hashes >> 32 << 32 | np.arange(len(hashes), dtype=np.uint64)
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        minima = np.minimum(minima[:-step], minima[step:])
        covered = covered + step
    return (minima & 0xFFFFFFFF).astype(np.int64)


class _SuffixArray:
    """Depth-limited forward or backward suffix array with a longest common prefix (LCP) array."""

    def __init__(
        self,
        word_ids: np.ndarray,
        places: np.ndarray,
        lengths: np.ndarray,
        step: int,
        depth: int,
    ) -> None:
        offsets = np.arange(depth)
        suffixes = word_ids.take(places[:, None] + step * offsets, mode="clip")
        suffixes[offsets >= lengths[:, None]] = -1
        self._order = np.argsort(suffixes.view(f"V{suffixes.strides[0]}").ravel())
        is_equal = suffixes[self._order[1:]] == suffixes[self._order[:-1]]
        self._common = np.where(is_equal.all(axis=1), depth, is_equal.argmin(axis=1))

    def runs(self, depth: int) -> np.ndarray:
        """Return a group id per suffix, shared by suffixes whose first `depth` words are equal."""
        group_ids = np.zeros(len(self._order), np.int64)
        group_ids[self._order[1:]] = np.cumsum(self._common < depth)
        return group_ids
