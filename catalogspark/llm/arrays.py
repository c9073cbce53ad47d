"""Index arithmetic for vectorized processing of concatenated texts or groups."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Intermediate arrays use tens of bytes of memory per input byte in a chunk.
CHUNK_BYTES = 2 << 20


def start_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each concatenated segment (an exclusive prefix sum)."""
    return np.cumsum(lengths, dtype=np.int64) - lengths


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + length)` for each start and length."""
    return np.repeat(starts - start_offsets(lengths), lengths) + np.arange(
        lengths.sum()
    )


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive equal values."""
    is_run_start = np.ones(len(values), dtype=bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_run_start)


def equi_join_indices(
    keys: np.ndarray, sorted_keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices into both arrays for every pair of matching keys."""
    match_starts = np.searchsorted(sorted_keys, keys)
    match_counts = np.searchsorted(sorted_keys, keys, side="right") - match_starts
    return np.repeat(np.arange(len(keys)), match_counts), concat_ranges(
        match_starts, match_counts
    )


def blocks(values: np.ndarray, block_size: int) -> Iterator[np.ndarray]:
    """Yield consecutive slices of up to `block_size` elements, treating sizes below 1 as 1."""
    step = max(block_size, 1)
    return (values[start : start + step] for start in range(0, len(values), step))


def chunk_batches(
    batches: Iterable[pa.RecordBatch],
    column: str = "text",
    chunk_bytes: int = CHUNK_BYTES,
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into chunks with about `chunk_bytes` bytes of a non-null column."""
    for batch in batches:
        byte_offsets = start_offsets(pc.binary_length(batch[column]).to_numpy())
        for start, end in pairwise(
            [*run_starts(byte_offsets // chunk_bytes), len(batch)]
        ):
            yield batch.slice(start, end - start)


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows sorted by an integer `key` so that no group spans multiple batches."""
    pending = None
    for batch in batches:
        combined = batch if pending is None else pa.concat_batches([pending, batch])
        last_group_start = run_starts(combined[key].to_numpy())[-1]
        if last_group_start:
            yield combined.slice(0, last_group_start)
        pending = combined.slice(last_group_start)
    if pending is not None:
        yield pending
