import random
from functools import reduce
from itertools import combinations
from operator import xor

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from catalogspark.llm.queries import simhash_groups
from catalogspark.llm.simhash import (
    AnchorCover,
    compute_fingerprints,
    hamming_components,
    simhash_duplicates,
)
from tests.llm.corpora import (
    collect_by_id,
    create_documents_df,
    tokenize_lowercase,
    connected_components,
    edge_case_texts,
    with_dirty_data,
)
from tests.support import read_stored_rows


def simhash(text):
    words = tokenize_lowercase(text)
    shingles = (
        [words[pos : pos + 3] for pos in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    bit_counts = (
        sum(shingle_hash >> bit & 1 for shingle_hash in hashes) for bit in range(64)
    )
    return sum((2 * count > len(hashes)) << bit for bit, count in enumerate(bit_counts))


def brute_force(fingerprints, max_distance=2):
    pairs = combinations(fingerprints, 2)
    edges = [
        (a, b)
        for a, b in pairs
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= max_distance
    ]
    return connected_components(fingerprints, edges)


def test_matches_brute_force_on_sample_data(spark, small_dir):
    fingerprints = {
        row["doc_id"]: simhash(row["text"])
        for row in read_stored_rows(small_dir, "documents")
    }
    component_ids = brute_force(fingerprints)
    assert {
        doc_id: tuple(row)
        for doc_id, row in collect_by_id(simhash_groups(spark, small_dir)).items()
    } == {
        doc_id: (
            doc_id,
            f"{fingerprints[doc_id]:016x}",
            component_ids[doc_id],
            doc_id == component_ids[doc_id],
        )
        for doc_id in fingerprints
    }


def test_single_shingle_fingerprint_equals_its_hash(spark):
    expected = spark.range(1).select(F.xxhash64(F.lit("a É c"))).first()[0]
    assert (
        compute_fingerprints(create_documents_df(spark, [" A\tÉ  c\n"]))
        .first()
        .fingerprint
        == expected
    )


def test_fingerprint_is_routed_to_every_anchor_within_radius_plus_threshold():
    fingerprint = 0xF00D_CAFE_1234_5678
    bit_flips = (bits for count in range(4) for bits in combinations(range(64), count))
    syndrome = reduce(xor, (bit for bit in range(64) if fingerprint >> bit & 1))
    anchor_flips = (bits for bits in bit_flips if reduce(xor, bits, 0) == syndrome)
    expected = sorted(
        fingerprint ^ sum(1 << bit for bit in bits) for bits in anchor_flips
    )

    cover = AnchorCover(max_distance=2, shard_bits=11)
    fingerprints = np.array([fingerprint], np.uint64)
    (routed_batch,) = cover.send(
        [pa.record_batch({"fingerprint": fingerprints.view(np.int64)})]
    )
    anchors_per_shard = [
        cover.replicas(fingerprints, shard)[1]
        for shard in routed_batch["shard"].to_pylist()
    ]
    assert sorted(np.concatenate(anchors_per_shard).tolist()) == expected


@pytest.mark.parametrize("distance", [0, 1, 2, 3])
def test_groups_near_duplicate_fingerprints_transitively(spark, no_broadcast, distance):
    rng = random.Random(distance)
    fingerprints = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(20))]
    for _ in range(400):
        flipped_bits = rng.sample(range(64), rng.randrange(distance + 3))
        fingerprints.append(
            rng.choice(fingerprints) ^ sum(1 << bit for bit in flipped_bits)
        )
    fingerprints += [fingerprints[-1]] * 200
    rng.shuffle(fingerprints)
    signed_fingerprints = np.array(fingerprints, np.uint64).view(np.int64)
    fingerprints_df = spark.createDataFrame(
        pa.table(
            {"doc_id": range(len(fingerprints)), "fingerprint": signed_fingerprints}
        )
    )
    rows_by_id = collect_by_id(hamming_components(fingerprints_df, distance))
    component_ids = {doc_id: row.component_id for doc_id, row in rows_by_id.items()}
    assert component_ids == brute_force(dict(enumerate(fingerprints)), distance)


def test_edge_case_rows(spark):
    texts = [*edge_case_texts(), edge_case_texts()[-1] + " more"]
    fingerprints = dict(enumerate(map(simhash, texts)))
    rows_by_id = collect_by_id(
        simhash_duplicates(with_dirty_data(create_documents_df(spark, texts)))
    )
    assert {
        doc_id: row.fingerprint % 2**64 for doc_id, row in rows_by_id.items()
    } == fingerprints
    assert {
        doc_id: row.component_id for doc_id, row in rows_by_id.items()
    } == brute_force(fingerprints)
    assert (
        rows_by_id[2].component_id == 0
        and rows_by_id[len(texts) - 1].component_id == len(texts) - 2
    )


def test_empty_input(spark):
    result_df = simhash_duplicates(create_documents_df(spark, []))
    assert (result_df.columns, result_df.count()) == (
        ["doc_id", "fingerprint", "component_id"],
        0,
    )
