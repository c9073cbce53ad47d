"""String similarity join that finds all near-duplicate names without a cross join.

A ratio of at least t leaves at most (1 - t) of the two names' characters unmatched. If one name is
split into one more segment than that count, some segment must occur unchanged in the other, at one
of a few known positions (Li, Deng, Wang and Feng, "Pass-Join", VLDB 2011). Joining on these
segments gives no false negatives, and the exact ratio is computed only for the remaining candidates.
"""

from __future__ import annotations

from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catalogspark.functions.sequence_ratio import sequence_ratio
from catalogspark.operators.blocking import TILE_SIZE, find_matching_pairs
from catalogspark.operators.columns import with_pushdown_barrier
from catalogspark.session import materialize_counted

# Subtracted from the threshold in the filters so that rounding errors cannot drop a valid pair.
EPSILON = 1e-9

# One bit per character, flipped by each occurrence. An unmatched character flips at most one bit.
PARITY_MASK_EXPR = "aggregate(split(name, ''), 0L, (mask, letter) -> mask ^ shiftleft(1L, ascii(letter)))"


class _NameSketches(NamedTuple):
    """Distinct names, each with a compact numeric sketch (`item`) that represents it in the join."""

    rows: DataFrame
    size: int


def find_similar_names(
    names: DataFrame, threshold: float, tile_size: int = TILE_SIZE
) -> DataFrame:
    """Find pairs of distinct `name` values whose ratio is at least `threshold` in either direction.

    Returns `name_a` and `name_b` in sorted order, with `ratio_ab` and `ratio_ba`.
    """
    sketches = _build_sketches(names)
    scored = with_pushdown_barrier(
        _generate_candidates(sketches, sketches, threshold, tile_size).selectExpr(
            "least(probe, whole) AS name_a", "greatest(probe, whole) AS name_b"
        ),
        ratio_ab=sequence_ratio("name_a", "name_b"),
        ratio_ba=sequence_ratio("name_b", "name_a"),
    )
    return scored.filter(F.greatest("ratio_ab", "ratio_ba") >= threshold)


def match_names(
    names: DataFrame,
    known_names: DataFrame,
    threshold: float,
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Match each distinct `name` to every `known_name` with a `ratio` of at least `threshold`."""
    pairs = _generate_candidates(
        _build_sketches(names), _build_sketches(known_names), threshold, tile_size
    )
    pairs = pairs.toDF("name", "known_name")
    scored = with_pushdown_barrier(pairs, ratio=sequence_ratio("name", "known_name"))
    return scored.filter(F.col("ratio") >= threshold)


def _build_sketches(names: DataFrame) -> _NameSketches:
    sketch_expr = f"named_struct('size', length(name), 'id', xxhash64(name), 'parity', {PARITY_MASK_EXPR}) AS item"
    distinct_names = names.select("name").filter("name <> ''").distinct()
    return _NameSketches(
        *materialize_counted(distinct_names.selectExpr("name", sketch_expr))
    )


def _generate_candidates(
    probes: _NameSketches, indexed: _NameSketches, threshold: float, tile_size: int
) -> DataFrame:
    """Return (`probe`, `whole`) pairs that pass the segment, length, parity and edit filters."""
    min_ratio = threshold - EPSILON
    is_self_join = probes is indexed
    split_fn = partial(
        _split_into_segments, least=min_ratio, probe_is_shorter=is_self_join
    )

    def init_entries(names: DataFrame, is_probe: bool) -> DataFrame:
        side_flags = (f"{is_probe} AS as_a", f"{not is_probe} AS as_b")
        return names.selectExpr("0L AS bucket", "item", *side_flags, "name AS rest")

    max_edits = f"int({1 - min_ratio}D * (a.size + b.size))"
    sketch_filter = (
        f"greatest(bit_count(a.parity ^ b.parity), abs(a.size - b.size)) <= {max_edits}"
    )
    edit_filter = f"levenshtein(probe, whole, {max_edits}) >= 0"
    if is_self_join:
        sketch_filter += " AND a <= b"
        edit_filter = f"(a < b OR probe < whole) AND {edit_filter}"
    entries = split_fn(
        init_entries(probes.rows, True).union(init_entries(indexed.rows, False)), 0
    )
    pairs = (
        find_matching_pairs(
            entries,
            max(probes.size, indexed.size),
            F.expr(sketch_filter),
            split_fn,
            tile_size,
        )
        .join(probes.rows.toDF("probe", "a"), "a")
        .join(indexed.rows.toDF("whole", "b"), "b")
    )
    return pairs.filter(edit_filter).select("probe", "whole")


def _split_into_segments(
    entries: DataFrame, depth: int, least: float, probe_is_shorter: bool
) -> DataFrame:
    """Key indexed names by each segment of `rest`, and probes by each substring that may match one.

    Scanning the segments in order, let i be the first by whose end fewer than i + 1 characters are
    unmatched. Segment i is unchanged, and exactly i unmatched characters precede it. Each shifts
    it by one position: right if the character belongs to the probe, otherwise left.
    """
    # Bounds relative to a name's length: longest match, most unmatched characters, shortest match.
    max_length_factor = (2 - least) / least
    max_edit_factor = (1 - least) * (2 if probe_is_shorter else 1 + max_length_factor)
    min_length_factor = 1 if probe_is_shorter else 1 / max_length_factor
    # A probe tries the segmentation for every length a match could have. At most `spare` of its
    # characters can be unmatched, and `agreed` characters were removed by earlier splits.
    with_bounds = entries.selectExpr(
        "*",
        f"if(as_a, int(ceil(item.size * {min_length_factor}D)), item.size) AS shortest",
        f"if(as_a, int(item.size * {max_length_factor}D), item.size) AS longest",
        f"int(item.size - {least}D * (item.size + shortest) / 2) AS spare",
        "item.size - length(rest) AS agreed",
    )
    width_expr = (
        f"int(greatest(size - agreed, 0) DIV (int(size * {max_edit_factor}D) + 1))"
    )
    widths_expr = (
        f"array_distinct(transform(sequence(shortest, longest), size -> {width_expr}))"
    )
    segments_expr = f"sequence(0, if(width = 0, 0, int(longest * {max_edit_factor}D)))"
    shifts_expr = (
        "if(as_a, sequence(-piece, 2 * least(piece, spare) - piece, 2), array(0))"
    )
    return (
        with_bounds.selectExpr("*", f"explode({widths_expr}) AS width")
        .selectExpr("*", f"explode({segments_expr}) AS piece")
        .selectExpr("*", f"explode({shifts_expr}) AS shift")
        .selectExpr("*", "piece * width + shift + 1 AS start")
        .filter("start BETWEEN 1 AND item.size - agreed - width + 1")
        .selectExpr(
            f"xxhash64(bucket, {depth}, piece, substring(rest, start, width)) AS bucket",
            "item",
            "as_a",
            "as_b",
            "concat(left(rest, start - 1), substring(rest, start + width)) AS rest",
        )
    )
