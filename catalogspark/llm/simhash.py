"""Near-duplicate detection with SimHash (Charikar, STOC 2002) and an anchor-point similarity join.

The anchors are the codewords of a Hamming code over all 64 bits with covering radius 1, so every
fingerprint is at most one bit from its nearest anchor. Each fingerprint is replicated to every
anchor within that radius plus the distance threshold, which includes the nearest anchor of every
near-duplicate (Afrati, Das Sarma, Rajaraman, Rule, Salihoglu and Ullman, ICDT 2014). Fingerprints
are deduplicated first, so at most 64 share a nearest anchor, regardless of corpus size or skew.

Anchors are grouped into shards. A fingerprint is shuffled once per target shard and expanded into
replicas there. A task holds one shard's build side (fingerprints whose nearest anchor is in the
shard) in memory and streams its probe side (the replicas). At a threshold of 2 a fingerprint has
about 680 anchors, which bounds its replication factor regardless of the number of shards.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import groupby, pairwise, repeat
from operator import itemgetter

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catalogspark.llm.arrays import (
    blocks,
    equi_join_indices,
    chunk_batches,
    concat_ranges,
    run_starts,
    start_offsets,
)
from catalogspark.llm.corpus import prepare_documents
from catalogspark.llm.words import iter_phrases, split_words
from catalogspark.operators.graphs import (
    connected_components,
    connected_component_labels,
)
from catalogspark.operators.joins import lookup_join
from catalogspark.operators.partitioning import repartition_for_parallelism
from catalogspark.session import (
    materialize,
    materialize_counted,
    get_shuffle_parallelism,
)

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
HASH_SEED = 42

BITS = 64
COVERING_RADIUS = 1

# Upper bound on a shard's average build-side size; the probe side is roughly 100 times larger.
FINGERPRINTS_PER_SHARD = 1 << 19
SHARDS_PER_TASK = 4
REPLICA_BATCH_SIZE = 1 << 20

SHARDED_WORDS_SCHEMA = "shard long, words array<long>"


def simhash_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Group documents into connected components, linking fingerprints within `max_distance` bits.

    Returns one row per document: `doc_id`, its 64-bit `fingerprint` and `component_id`, the lowest
    id in its group. Null and blank texts have fingerprint 0, which is matched like any other. Rows
    with a null id are dropped, and the rest are deduplicated by id.
    """
    return hamming_components(
        materialize(compute_fingerprints(docs, shingle_words)), max_distance
    )


def compute_fingerprints(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Compute each text's `fingerprint`, the bitwise strict majority of its XXH64 shingle hashes.

    ASCII letters are lowercased. A text shorter than `shingle_words` is treated as one shingle.
    """
    compute = partial(_fingerprint_texts, shingle_words=shingle_words)
    return prepare_documents(docs).mapInArrow(compute, "doc_id long, fingerprint long")


def _fingerprint_texts(
    batches: Iterator[pa.RecordBatch], shingle_words: int
) -> Iterator[pa.RecordBatch]:
    byte_bits = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(float)
    for batch in chunk_batches(batches):
        words, counts = split_words(pc.ascii_lower(batch["text"]))
        width = np.minimum(counts, shingle_words)
        n_shingles = np.where(counts > 0, counts - width + 1, 0)
        shingles = iter_phrases(
            words,
            concat_ranges(start_offsets(counts), n_shingles),
            np.repeat(width, n_shingles),
        )
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8"
        )
        bin_offsets = np.repeat(np.arange(len(batch)) * 256, n_shingles)
        bit_counts = [
            np.bincount(bin_offsets + byte, minlength=len(batch) * 256).reshape(-1, 256)
            @ byte_bits
            for byte in hashes.view(np.uint8).reshape(-1, 8).T
        ]
        majority = np.packbits(
            2 * np.hstack(bit_counts) > n_shingles[:, None], bitorder="little"
        )
        yield pa.record_batch(
            {"doc_id": batch["doc_id"], "fingerprint": majority.view("<i8")}
        )


def hamming_components(
    fingerprints: DataFrame, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Add `component_id` to a materialized DataFrame with one `fingerprint` per unique `doc_id`."""
    if not 0 <= max_distance <= 3:
        raise ValueError(
            "max_distance must be 0 to 3: each bit multiplies the replicas by ten"
        )
    distinct, count = materialize_counted(
        fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    )
    min_shards = max(
        count / FINGERPRINTS_PER_SHARD,
        SHARDS_PER_TASK * get_shuffle_parallelism(fingerprints.sparkSession),
    )
    cover = AnchorCover(max_distance, math.ceil(math.log2(min_shards)))
    hashes = repartition_for_parallelism(distinct.select("fingerprint"), "fingerprint")
    build_side = hashes.mapInArrow(cover.settle, SHARDED_WORDS_SCHEMA).withColumn(
        "visiting", F.lit(False)
    )
    probe_side = hashes.mapInArrow(cover.send, SHARDED_WORDS_SCHEMA).withColumn(
        "visiting", F.lit(True)
    )
    sharded = repartition_for_parallelism(
        build_side.union(probe_side), "shard"
    ).sortWithinPartitions("shard", "visiting")
    edges = sharded.mapInArrow(cover.link, "src long, dst long")

    labels = connected_components(edges).toDF("fingerprint", "label")
    labelled = materialize(
        distinct.join(labels, "fingerprint", "left").withColumn(
            "label", F.coalesce("label", "fingerprint")
        )
    )
    min_ids = labelled.groupBy("label").agg(F.min("first_id").alias("component_id"))
    components = lookup_join(labelled, min_ids, "label", "fingerprint").select(
        "fingerprint", "component_id"
    )
    return lookup_join(fingerprints, components, "fingerprint", "doc_id").select(
        *fingerprints.columns, "component_id"
    )


def syndromes(values: np.ndarray) -> np.ndarray:
    """Return the XOR of set-bit positions: 0 for an anchor, else the bit to flip to reach one."""
    result = np.zeros_like(values)
    for parity_bit in range(6):
        parity_mask = sum(
            1 << position for position in range(BITS) if position >> parity_bit & 1
        )
        result |= (np.bitwise_count(values & np.uint64(parity_mask)) & 1) << parity_bit
    return result


def nearest_anchors(hashes: np.ndarray) -> np.ndarray:
    error_positions = syndromes(hashes)
    return hashes ^ ((error_positions > 0).astype(np.uint64) << error_positions)


@dataclass(frozen=True)
class AnchorCover:
    """Anchor-point similarity join over fingerprints, partitioned into `2 ** shard_bits` shards."""

    max_distance: int
    shard_bits: int

    def shards(self, values: np.ndarray) -> np.ndarray:
        """XOR-fold values into shard ids. Using every bit spreads near-duplicates across shards."""
        folded = np.zeros_like(values)
        for shift in range(0, BITS, self.shard_bits):
            folded ^= values >> shift
        return folded & (1 << self.shard_bits) - 1

    @cached_property
    def _moves(self) -> tuple[np.ndarray, np.ndarray]:
        """XOR masks within the replication radius and their syndrome/shard deltas, by delta."""
        masks = np.zeros(1, np.uint64)
        single_bits = np.append(masks, np.uint64(1) << np.arange(BITS, dtype=np.uint64))
        for _ in range(COVERING_RADIUS + self.max_distance):
            masks = pd.unique((masks[:, None] | single_bits).ravel())
        deltas = syndromes(masks) << self.shard_bits | self.shards(masks)
        order = np.argsort(deltas)
        return masks[order], deltas[order]

    def settle(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Assign each fingerprint to the shard of its nearest anchor (build side)."""
        for batch in batches:
            hashes = batch["fingerprint"].to_numpy().view(np.uint64)
            yield _group_by_shard(self.shards(nearest_anchors(hashes)), hashes)

    def send(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Replicate each fingerprint to every shard containing one of its anchors (probe side)."""
        for batch in batches:
            deltas = pd.unique(self._moves[1])
            batch_hashes = batch["fingerprint"].to_numpy().view(np.uint64)
            for hashes in blocks(
                batch_hashes, REPLICA_BATCH_SIZE * BITS // len(deltas)
            ):
                hash_idx, delta_idx = equi_join_indices(
                    syndromes(hashes), deltas >> self.shard_bits
                )
                shards = (
                    self.shards(hashes)[hash_idx]
                    ^ deltas[delta_idx] & (1 << self.shard_bits) - 1
                )
                yield _group_by_shard(shards, hashes[hash_idx])

    def replicas(self, hashes: np.ndarray, shard: int) -> tuple[np.ndarray, np.ndarray]:
        """Pair each fingerprint with every anchor in `shard` within the replication radius."""
        masks, deltas = self._moves
        join_keys = syndromes(hashes) << self.shard_bits | self.shards(
            hashes
        ) ^ np.uint64(shard)
        hash_idx, mask_idx = equi_join_indices(join_keys, deltas)
        return hashes[hash_idx], hashes[hash_idx] ^ masks[mask_idx]

    def link(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield near-duplicate edges. Input must be grouped by shard, build-side rows first."""
        for shard, shard_runs in groupby(_iter_shard_runs(batches), itemgetter(0)):
            build_side = None
            for is_probe, runs in groupby(shard_runs, itemgetter(1)):
                chunks = map(itemgetter(2), runs)
                if not is_probe:
                    build_side = np.concatenate(list(chunks))
                elif build_side is not None:
                    yield from self._compare(shard, build_side, chunks)

    def _compare(
        self, shard: int, build_side: np.ndarray, probe_chunks: Iterable[np.ndarray]
    ) -> Iterator[pa.RecordBatch]:
        """Compare probe and build sides per anchor; yield spanning forests instead of all pairs."""
        build_side = build_side[np.argsort(nearest_anchors(build_side))]
        build_anchors = nearest_anchors(build_side)
        anchor_index = pd.Index(pd.unique(build_anchors))
        masks, deltas = self._moves
        block_size = REPLICA_BATCH_SIZE * len(run_starts(deltas)) // len(masks)
        for block in (
            block for chunk in probe_chunks for block in blocks(chunk, block_size)
        ):
            probe_side, probe_anchors = self.replicas(block, shard)
            has_match = anchor_index.get_indexer(probe_anchors) >= 0
            probe_idx, build_idx = equi_join_indices(
                probe_anchors[has_match], build_anchors
            )
            pairs = np.stack([probe_side[has_match][probe_idx], build_side[build_idx]])
            within_distance = np.bitwise_count(pairs[0] ^ pairs[1]) <= self.max_distance
            edges = pairs[:, within_distance & (pairs[0] < pairs[1])].view(np.int64)
            nodes, endpoints = np.unique(edges, return_inverse=True)
            yield pa.record_batch(
                {
                    "src": nodes,
                    "dst": nodes[connected_component_labels(len(nodes), *endpoints)],
                }
            )


def _group_by_shard(shards: np.ndarray, hashes: np.ndarray) -> pa.RecordBatch:
    """Group fingerprints into one `SHARDED_WORDS_SCHEMA` row per target shard."""
    order = np.argsort(shards)
    starts = run_starts(shards[order])
    offsets = pa.array(np.append(starts, len(order)), pa.int32())
    hash_lists = pa.ListArray.from_arrays(offsets, hashes[order].view(np.int64))
    return pa.record_batch(
        {"shard": shards[order[starts]].view(np.int64), "words": hash_lists}
    )


def _iter_shard_runs(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, bool, np.ndarray]]:
    """Yield (shard, is_probe, fingerprints) per run of rows with equal `shard` and `visiting`."""
    for batch in batches:
        shards = np.array(batch["shard"])
        is_probe = np.array(batch["visiting"])
        for start, end in pairwise([*run_starts(2 * shards + is_probe), len(batch)]):
            hashes = batch["words"][start:end].flatten().to_numpy().view(np.uint64)
            yield int(shards[start]), bool(is_probe[start]), hashes
