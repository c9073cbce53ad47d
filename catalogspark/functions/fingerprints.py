"""Fingerprints as sorted arrays of set bit positions, and bucket keys for similarity joins."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from catalogspark.functions.basic import ColumnOrName
from catalogspark.functions.text import normalize_text, shingles
from catalogspark.session import register_pickle_by_value

register_pickle_by_value(__name__)

FINGERPRINT_BITS = 2048


def normalize_bits(bits: ColumnOrName) -> Column:
    """Return the distinct non-null bit positions in ascending order."""
    return F.sort_array(F.array_except(bits, F.array(F.lit(None).cast("int"))))


def hash_to_fingerprint(features: ColumnOrName) -> Column:
    """Build a fingerprint by hashing each feature in an array to a bit position."""
    num_bits = F.lit(FINGERPRINT_BITS)
    return normalize_bits(
        F.transform(features, lambda feature: F.pmod(F.hash(feature), num_bits))
    )


def name_fingerprint(name: ColumnOrName) -> Column:
    """Build a fingerprint from a name's trigrams after normalizing case and whitespace."""
    return hash_to_fingerprint(shingles(normalize_text(name)))


def _splitmix64(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """Hash integers with the SplitMix64 generator."""
    mixed = values.astype(np.uint64) + np.uint64(
        (seed + 1) * 0x9E3779B97F4A7C15 % 2**64
    )
    mixed = (mixed ^ (mixed >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ (mixed >> 27)) * np.uint64(0x94D049BB133111EB)
    return mixed ^ (mixed >> 31)


def _offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths)])


def partition_keys(
    bits: ColumnOrName, use_own_size_class: Column, threshold: float, seed: int
) -> Column:
    """Generate bucket keys such that any two fingerprints with similarity >= `threshold` share one.

    Such fingerprints differ in at most d bits, where d depends on their size. Bit positions are
    hashed into d + 1 partitions, so the two match on at least one, and each partition's content is
    hashed to a key (Arasu, Ganti and Kaushik, VLDB 2006). Sizes are grouped into classes with the
    same d. The larger fingerprint of a pair is in the smaller one's size class or the next, and
    `use_own_size_class` selects which of the two to generate keys for.
    """

    def compute_keys(fingerprints: pa.Array, own_class_mask: pa.Array) -> pa.Array:
        sizes = fingerprints.value_lengths().to_numpy()
        upper_bounds = [1, max(2, int(1 / threshold))]
        while upper_bounds[-2] < sizes.max(initial=0):
            upper_bounds.append(
                max(upper_bounds[-1] + 1, int(upper_bounds[-1] / threshold))
            )
        size_classes = np.searchsorted(upper_bounds, sizes) + ~own_class_mask.to_numpy(
            zero_copy_only=False
        )
        max_hamming_distance = (
            2 * (1 - threshold) / (1 + threshold) * np.array(upper_bounds)[size_classes]
        )
        num_partitions = max_hamming_distance.astype(int) + 1

        offsets = _offsets(num_partitions)
        partition_ids = np.arange(offsets[-1]) - np.repeat(offsets[:-1], num_partitions)
        keys = _splitmix64(
            _splitmix64(np.repeat(size_classes, num_partitions))
            + partition_ids.astype(np.uint64)
        )
        bit_hashes = _splitmix64(fingerprints.flatten().to_numpy(), seed)
        bit_partition_ids = (bit_hashes >> 33).astype(int) % np.repeat(
            num_partitions, sizes
        )
        np.add.at(keys, np.repeat(offsets[:-1], sizes) + bit_partition_ids, bit_hashes)
        return pa.ListArray.from_arrays(offsets.astype(np.int32), keys.view(np.int64))

    return F.arrow_udf(compute_keys, "array<bigint>")(bits, use_own_size_class)


def minhash_keys(bits: ColumnOrName, num_bands: int, band_size: int) -> Column:
    """Generate one MinHash LSH key per band.

    Non-empty fingerprints with similarity s share each key with probability s**band_size.
    """

    def compute_keys(fingerprints: pa.Array) -> pa.Array:
        starts = _offsets(fingerprints.value_lengths().to_numpy())[:-1]
        unique_bits, inverse = np.unique(
            fingerprints.flatten().to_numpy(), return_inverse=True
        )
        band_keys = np.zeros((len(fingerprints), num_bands), np.uint64)
        for seed in range(num_bands * band_size):
            band_keys[:, seed % num_bands] += np.minimum.reduceat(
                _splitmix64(unique_bits, seed)[inverse], starts
            )
        offsets = np.arange(len(fingerprints) + 1, dtype=np.int32) * num_bands
        return pa.ListArray.from_arrays(offsets, band_keys.ravel().view(np.int64))

    return F.arrow_udf(compute_keys, "array<bigint>")(bits)
