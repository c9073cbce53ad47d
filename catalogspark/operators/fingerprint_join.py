"""Fingerprint indexing and a similarity self-join over the distinct fingerprints.

The metric is Tanimoto similarity: the intersection of the set bits over their union. Ingredients
with identical fingerprints are first deduplicated into one group, so duplicates add no comparisons.
Groups become candidates only if they share a bucket key. There are three key types: fingerprint
partitions (exact, for high thresholds), pairs of the rarest bits (exact, for lower thresholds) and
MinHash bands (approximate).

A family (a cluster of near-duplicates) has far more pairs than members, so it is split into blocks.
Every other group is a singleton block, and buckets only determine which blocks to compare. Each
pair is emitted exactly once, by the task that compares its two blocks, and can be aggregated there
without a shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from catalogspark.functions.fingerprints import (
    FINGERPRINT_BITS,
    normalize_bits,
    minhash_keys,
    partition_keys,
)
from catalogspark.operators.blocking import TILE_SIZE, BucketSplitter, find_bucket_pairs
from catalogspark.operators.columns import with_pushdown_barrier
from catalogspark.operators.joins import lookup_join
from catalogspark.operators.partitioning import (
    sample_for_sizing,
    repartition_for_parallelism,
)
from catalogspark.session import (
    materialize,
    materialize_counted,
    register_pickle_by_value,
)
from catalogspark.settings import DEFAULTS

register_pickle_by_value(__name__)

# Candidate filters lower the threshold by this much so that rounding errors cannot drop a pair.
EPSILON = 1e-9

# For the join, each fingerprint is XOR-folded into this many longs. Folding can only hide
# differences, so the sketch distance is a safe lower bound that takes a few instructions to check.
SKETCH_WORDS = 4

# Below this threshold, fingerprint partitions have too few bits to be selective, and pairs of
# rare bits make better keys. Only bits of the same class are paired.
MIN_PARTITION_THRESHOLD = 0.8
BIT_CLASSES = 8

# Probability that the approximate search misses a pair exactly at the threshold. More similar pairs
# are missed far less often. The number of bands is chosen to meet this rate for any band size.
FALSE_NEGATIVE_RATE = 0.01

# Family detection samples this many groups per tile, and is skipped if all fit in a few tiles.
SAMPLES_PER_TILE = 32
SMALL_INPUT_TILES = 4


def build_index(ingredients: DataFrame, structures: DataFrame) -> DataFrame:
    """Return the ingredients whose structure has a fingerprint (even an empty one), with `bits`."""
    fingerprints = (
        structures.filter("bits IS NOT NULL")
        .select("smiles", "bits")
        .dropDuplicates(["smiles"])
    )
    with_smiles = ingredients.dropna(subset="smiles")
    joined = lookup_join(
        with_smiles,
        fingerprints,
        "smiles",
        "ingredient_id",
        "inner",
        hot_keys_apart=True,
    )
    return joined.select(*ingredients.columns, normalize_bits("bits").alias("bits"))


@dataclass(frozen=True)
class FingerprintGroups:
    """The distinct non-empty fingerprints of an index.

    `rows` holds each fingerprint's `bits`, its `members` count and its lowest member id as
    `group_id`. `member_id` is the name of the index's id column.
    """

    rows: DataFrame
    count: int
    member_id: str

    @classmethod
    def of(
        cls, index: DataFrame, member_id: str = "ingredient_id"
    ) -> FingerprintGroups:
        sketch_words = (
            f"""'word_{n}', aggregate(bits, 0L, (word, bit) ->
                if(pmod(bit >> 6, {SKETCH_WORDS}) = {n}, word ^ shiftleft(1L, bit), word))"""
            for n in range(SKETCH_WORDS)
        )
        item = f"named_struct('size', size(bits), 'id', group_id, {', '.join(sketch_words)}) AS item"
        groups = (
            index.filter("size(bits) > 0")
            .groupBy("bits")
            .agg(F.min(member_id).alias("group_id"), F.count("*").alias("members"))
        )
        rows, count = materialize_counted(groups.selectExpr("*", item))
        return cls(rows, count, member_id)

    def label(self, index: DataFrame) -> DataFrame:
        """Replace `bits` with `group_id` and `members`, which are null for an empty fingerprint.

        `index` must contain only rows these groups were built from. A row without duplicates is its
        own group, so only groups with multiple members are joined.
        """
        duplicate_groups = self.rows.filter("members > 1").select(
            "bits", "group_id", "members"
        )
        has_bits = F.size("bits") > 0
        group_columns = {
            "group_id": F.when(has_bits, F.coalesce("group_id", self.member_id)),
            "members": F.when(has_bits, F.coalesce("members", F.lit(1))),
        }
        return (
            lookup_join(index, duplicate_groups, "bits", self.member_id)
            .withColumns(group_columns)
            .drop("bits")
        )

    def similar(
        self,
        threshold: float,
        tile_size: int = TILE_SIZE,
        labels: DataFrame | None = None,
        pair_filter: Column | None = None,
    ) -> SimilarGroups:
        """Find every pair of groups with a similarity of at least `threshold`.

        `labels` has the columns `group_id`, `label` and `terms`. If given, a pair is only guaranteed
        to be found if it shares a label for which `a.terms` and `b.terms` satisfy `pair_filter`.
        Unlabelled groups are dropped, and the rest get a `by_label` map of their terms.
        """
        min_similarity = threshold - EPSILON
        rarest_first = (
            None if threshold >= MIN_PARTITION_THRESHOLD else self._rarest_first()
        )

        def assign_buckets(groups: DataFrame) -> DataFrame:
            entries = _assign_single_bucket(groups)
            if labels is not None:
                item = F.col("item").withField("terms", F.col("terms"))
                labelled = entries.selectExpr(
                    "* EXCEPT (by_label)", "explode(by_label) AS (label, terms)"
                )
                entries = labelled.withColumns(
                    {"bucket": F.xxhash64("label"), "item": item}
                )
            if rarest_first is None:
                return _split_by_partition_keys(
                    _replicate_to_size_classes(entries), 0, min_similarity
                )
            return _bucket_by_rare_pairs(entries, rarest_first, min_similarity)

        splitter = (
            _split_by_partition_keys
            if rarest_first is None
            else _split_with_size_classes
        )
        rank = None if rarest_first is None else F.col("item.size")
        search_groups = self if labels is None else self._with_labels(labels)
        return search_groups._compared(
            assign_buckets,
            partial(splitter, least=min_similarity),
            threshold,
            tile_size,
            pair_filter,
            rank,
        )

    def probably_similar(
        self,
        threshold: float,
        band_size: int = DEFAULTS.band_size,
        tile_size: int = TILE_SIZE,
    ) -> SimilarGroups:
        """Find nearly all similar pairs using MinHash LSH. Far cheaper at low thresholds."""
        band_miss_rate = max(1 - threshold**band_size, FALSE_NEGATIVE_RATE)
        keys = minhash_keys(
            "bits", math.ceil(math.log(FALSE_NEGATIVE_RATE, band_miss_rate)), band_size
        )

        def assign_buckets(groups: DataFrame) -> DataFrame:
            return _assign_single_bucket(groups).withColumn("bucket", F.explode(keys))

        splitter = partial(_split_with_size_classes, least=threshold - EPSILON)
        return self._compared(assign_buckets, splitter, threshold, tile_size)

    def _with_labels(self, labels: DataFrame) -> FingerprintGroups:
        """Join the labels once up front, since each such join shuffles all fingerprints."""
        by_label = F.map_from_entries(F.collect_list(F.struct("label", "terms"))).alias(
            "by_label"
        )
        labelled = self.rows.join(labels.groupBy("group_id").agg(by_label), "group_id")
        return FingerprintGroups(*materialize_counted(labelled), self.member_id)

    def _rarest_first(self) -> Column:
        """Sort `bits` by ascending group frequency. Collects one count per position to the driver."""
        positions = self.rows.selectExpr("explode(bits) AS bit")
        position = f"pmod(bit, {FINGERPRINT_BITS})"
        counts = dict(positions.groupBy(F.expr(position)).count().collect())
        counts_csv = ",".join(str(counts.get(i, 0)) for i in range(FINGERPRINT_BITS))
        frequency = f"CAST(split('{counts_csv}', ',') AS array<bigint>)[{position}]"
        return F.expr(
            f"sort_array(transform(bits, bit -> struct({frequency}, bit AS bit))).bit"
        )

    def _compared(
        self,
        assign_buckets: Callable[[DataFrame], DataFrame],
        splitter: BucketSplitter,
        threshold: float,
        tile_size: int,
        pair_filter: Column | None = None,
        rank: Column | None = None,
    ) -> SimilarGroups:
        is_candidate = _may_be_similar(threshold)
        condition = (
            is_candidate & F.expr("a < b")
            if pair_filter is None
            else is_candidate & F.expr("a < b") & pair_filter
        )
        groups = self.rows.withColumn("block", _block("group_id"))
        centre_count = 0
        if self.count > SMALL_INPUT_TILES * tile_size:
            rows_per_sample = max(tile_size // SAMPLES_PER_TILE, 1)
            sample = assign_buckets(
                sample_for_sizing(self.rows, "group_id", rows_per_sample)
            )
            sample_pairs = find_bucket_pairs(
                sample,
                self.count // rows_per_sample,
                condition,
                splitter,
                tile_size,
                rank,
            )
            centre_ids, centre_count = materialize_counted(
                self._family_centres(sample_pairs)
            )
            if centre_count:
                centres = materialize(
                    assign_buckets(self.rows.join(centre_ids, "group_id", "semi"))
                )
                all_entries = _select_join_side(assign_buckets(self.rows), "a")
                centre_pairs = lookup_join(
                    all_entries, _select_join_side(centres, "b"), "bucket", "a", "inner"
                )
                # Comparing whole structs also prevents nested column pruning, which Spark gets
                # wrong below multiple generators.
                groups = self._in_family_blocks(
                    centre_pairs.filter(is_candidate | F.expr("a = b")), tile_size
                )
        with_blocks = groups.withColumn(
            "item", F.col("item").withField("block", F.col("block"))
        )
        tiles = find_bucket_pairs(
            assign_buckets(with_blocks),
            self.count,
            condition,
            splitter,
            tile_size,
            rank,
        ).selectExpr(
            "least(a.block, b.block) AS block_a",
            "greatest(a.block, b.block) AS block_b",
        )
        return SimilarGroups(
            groups, materialize(tiles.distinct()), threshold, centre_count > 0
        )

    @staticmethod
    def _family_centres(sample_pairs: DataFrame) -> DataFrame:
        """Return the lowest neighbour id of each group with multiple neighbours in the sample."""
        id_bounds = F.min("a.id").alias("group_id"), F.max("a.id").alias("last")
        neighbours = sample_pairs.groupBy("b.id").agg(*id_bounds)
        return neighbours.filter("group_id < last").select("group_id").distinct()

    def _in_family_blocks(self, centre_pairs: DataFrame, tile_size: int) -> DataFrame:
        """Split the groups `a` that share a lowest centre `b` into blocks with positive ids."""
        assignments = centre_pairs.groupBy(F.col("a.id").alias("group_id")).agg(
            F.min("b.id").alias("centre")
        )
        assignments = materialize(assignments)
        with_counts = lookup_join(
            assignments, assignments.groupBy("centre").count(), "centre", "group_id"
        )
        salt = F.pmod(F.xxhash64("group_id"), F.ceil(F.col("count") / tile_size))
        block = F.when(F.isnull("centre"), _block("group_id")).otherwise(
            -_block("centre", salt)
        )
        joined = self.rows.join(with_counts, "group_id", "left")
        return materialize(joined.select(*self.rows.columns, block.alias("block")))


@dataclass(frozen=True)
class SimilarGroups:
    """The `groups` with their `block` ids, and the candidate block pairs (`tiles`) to compare.

    Similar pairs are recomputed on every use. Aggregate them before any shuffle.
    """

    groups: DataFrame
    tiles: DataFrame
    threshold: float
    has_families: bool

    def pairs(self, details: DataFrame | None = None) -> DataFrame:
        """Return each similar pair once, as `a` and `b`, with `shared_bits` and `similarity`.

        Both structs hold `group_id`, `by_label` if present, and the group's columns from `details`.
        If `details` is given, groups missing from it are dropped.
        """
        enriched, fields = self._described(details)
        member = F.struct(F.struct(*fields).alias("group"), "bits")
        blocks = enriched.groupBy("block").agg(F.collect_list(member))

        def join_blocks(tiles: DataFrame) -> DataFrame:
            # Join the large family blocks second so that they are not shuffled with each tile.
            with_block_a = tiles.join(blocks.toDF("block_a", "listed_a"), "block_a")
            joined = repartition_for_parallelism(with_block_a, "block_b").join(
                blocks.toDF("block_b", "listed_b"), "block_b"
            )
            return joined.selectExpr(
                "listed_a", "listed_b", "block_a = block_b AS same"
            )

        # Applying the same filter to both blocks lets both joins reuse one shuffle of the blocks.
        singleton_tiles = join_blocks(
            self.tiles.filter("block_a <= 0 AND block_b <= 0")
        )
        singleton_pairs = _compare_pairwise(singleton_tiles, self.threshold)
        if not self.has_families:
            return singleton_pairs
        compare = partial(_compare_as_matrices, threshold=self.threshold)
        family_tiles = join_blocks(self.tiles.filter("block_b > 0"))
        return singleton_pairs.union(
            family_tiles.mapInArrow(compare, singleton_pairs.schema.toNullable())
        )

    def reach(self, details: DataFrame | None = None) -> DataFrame:
        """Return `own`, `other` and `similarity` for pairs in both directions, plus self-pairs."""
        both_directions = """inline(array(
            named_struct('own', a, 'other', b), named_struct('own', b, 'other', a)))"""
        enriched, fields = self._described(details)
        self_pairs = enriched.select(F.struct(*fields), F.struct(*fields), F.lit(1.0))
        return (
            self.pairs(details)
            .selectExpr(both_directions, "similarity")
            .union(self_pairs)
        )

    def _described(self, details: DataFrame | None) -> tuple[DataFrame, list[str]]:
        enriched = self.groups.drop("members", "item")
        if details is not None:
            enriched = enriched.join(details, "group_id")
        return enriched, enriched.drop("block", "bits").columns


def _compare_pairwise(tiles: DataFrame, threshold: float) -> DataFrame:
    candidates = (
        tiles.selectExpr("*", "explode(listed_a) AS a")
        .selectExpr("*", "explode(listed_b) AS b")
        .filter("NOT same OR a.group.group_id < b.group.group_id")
    )
    shared_bits = F.size(F.array_intersect("a.bits", "b.bits"))
    similarity = (
        "shared_bits / (size(a.bits) + size(b.bits) - shared_bits) AS similarity"
    )
    return (
        with_pushdown_barrier(candidates, shared_bits=shared_bits)
        .selectExpr("a.group AS a", "b.group AS b", "shared_bits", similarity)
        .filter(F.col("similarity") >= threshold)
    )


def _compare_as_matrices(
    tiles: Iterator[pa.RecordBatch], threshold: float
) -> Iterator[pa.RecordBatch]:
    """Vectorized equivalent of `_compare_pairwise` that is much cheaper for large blocks."""
    for block_a, block_b, same_block in (
        tile for batch in tiles for tile in zip(*batch.columns)
    ):
        (a, bits_a), (b, bits_b) = block_a.values.flatten(), block_b.values.flatten()
        bits = pa.concat_arrays([bits_a, bits_b])
        sizes = bits.value_lengths().to_numpy()
        positions = bits.flatten().dictionary_encode()
        bit_matrix = np.zeros((len(bits), len(positions.dictionary)), np.float32)
        bit_matrix[
            np.repeat(np.arange(len(bits)), sizes), positions.indices.to_numpy()
        ] = 1
        shared_bits = (bit_matrix[: len(a)] @ bit_matrix[len(a) :].T).astype(np.int32)
        similarity = shared_bits / (
            sizes[: len(a), None] + sizes[len(a) :] - shared_bits
        )
        mask = similarity >= threshold
        if same_block.as_py():
            mask &= (
                a.field("group_id").to_numpy()[:, None] < b.field("group_id").to_numpy()
            )
        indices_a, indices_b = np.nonzero(mask)
        columns = [
            a.take(indices_a),
            b.take(indices_b),
            shared_bits[mask],
            similarity[mask],
        ]
        yield pa.record_batch(columns, ["a", "b", "shared_bits", "similarity"])


def _block(*columns: Column | str) -> Column:
    """Hash `columns` to a negative block id. Colliding blocks are simply compared as one."""
    return -F.shiftrightunsigned(F.xxhash64(*columns), 1)


def _may_be_similar(threshold: float) -> Column:
    """Return a prefilter on the sketches of items `a` and `b` that has no false negatives."""
    min_similarity = threshold - EPSILON
    hamming_distance = " + ".join(
        f"bit_count(a.word_{n} ^ b.word_{n})" for n in range(SKETCH_WORDS)
    )
    return F.expr(
        f"{hamming_distance} <= {(1 - min_similarity) / (1 + min_similarity)}D * (a.size + b.size)"
    )


def _assign_single_bucket(groups: DataFrame) -> DataFrame:
    return groups.selectExpr("*", "0L AS bucket", "true AS as_a", "true AS as_b")


def _select_join_side(entries: DataFrame, side: str) -> DataFrame:
    return entries.filter(f"as_{side}").selectExpr("bucket", f"item AS {side}")


def _bucket_by_rare_pairs(
    entries: DataFrame, rarest_first: Column, least: float
) -> DataFrame:
    """Bucket each fingerprint by same-class pairs of its rarest bits (prefix filtering).

    Similar fingerprints share most of their bits, so their first few shared bits fall in both
    prefixes. Among any `BIT_CLASSES + 1` of these, two have the same class (Wang, Xiao, Qin et al.,
    SIGMOD 2016). A fingerprint that may share fewer bits is also bucketed by its individual bits.
    """
    probe_prefix_len, index_prefix_len = (
        f"item.size - int(ceil(item.size * {min_overlap}D)) + {BIT_CLASSES + 1}"
        for min_overlap in (least, 2 * least / (1 + least))
    )
    prefixes = with_pushdown_barrier(
        entries, rare=F.slice(rarest_first, 1, F.expr(probe_prefix_len))
    )
    # Repartition first: each row explodes into dozens of entries, too many for the few scan tasks.
    return (
        repartition_for_parallelism(prefixes, "group_id")
        .selectExpr("*", "posexplode(rare) AS (at, bit)")
        .selectExpr(
            "*",
            f"explode(slice(rare, 1, at + int({probe_prefix_len} > item.size))) AS partner",
        )
        .filter(f"pmod(bit, {BIT_CLASSES}) = pmod(partner, {BIT_CLASSES})")
        .selectExpr(
            "xxhash64(bucket, partner, bit) AS bucket",
            "item",
            f"at < {index_prefix_len} AS as_a",
            "as_b",
            "bits",
        )
    )


def _split_with_size_classes(crowded: DataFrame, depth: int, least: float) -> DataFrame:
    """Split oversized buckets by partition keys, adding the size classes their initial keys lack."""
    return _split_by_partition_keys(
        _replicate_to_size_classes(crowded) if depth == 1 else crowded, depth, least
    )


def _replicate_to_size_classes(entries: DataFrame) -> DataFrame:
    """Replicate each item to its size class and the next. It is the larger side only in its own."""
    return entries.withColumn("as_b", F.explode(F.lit([True, False])))


def _split_by_partition_keys(entries: DataFrame, depth: int, least: float) -> DataFrame:
    keys = partition_keys("bits", F.col("as_b"), least, depth)
    keyed = entries.withColumn("key", F.explode(keys))
    return keyed.withColumn("bucket", F.xxhash64("bucket", "key")).drop("key")
