"""Ratcliff-Obershelp string similarity."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from catalogspark.functions.basic import ColumnOrName
from catalogspark.session import register_pickle_by_value

register_pickle_by_value(__name__)


def _longest_common_substring(first: str, second: str) -> tuple[int, int]:
    """Return the start in `first` and the length of the earliest longest common substring."""
    start = length = index = 0
    while index + length < len(first):
        if first[index : index + length + 1] in second:
            start, length = index, length + 1
        else:
            index += 1
    return start, length


def _count_matching_chars(first: str, second: str) -> int:
    total, stack = 0, [(first, second)]
    while stack:
        first_segment, second_segment = stack.pop()
        start, length = _longest_common_substring(first_segment, second_segment)
        if length:
            before, _, after = second_segment.partition(
                first_segment[start : start + length]
            )
            stack += [
                (first_segment[:start], before),
                (first_segment[start + length :], after),
            ]
            total += length
    return total


def _compute_ratios(firsts: pa.Array, seconds: pa.Array) -> pa.Array:
    pairs = zip(firsts.to_pylist(), seconds.to_pylist())
    ratios = [
        1.0 if a == b else 2 * _count_matching_chars(a, b) / (len(a) + len(b))
        for a, b in pairs
    ]
    return pa.array(ratios, pa.float64())


def sequence_ratio(first: ColumnOrName, second: ColumnOrName) -> Column:
    """Compute the similarity of two non-null strings as 2 * matching characters / combined length.

    Matches the longest common substring first, then repeats on the segments to its left and right.
    Ties are broken by earliest position in `first`, so swapping the arguments can change the result.
    """
    return F.arrow_udf(_compute_ratios, "double")(first, second)
