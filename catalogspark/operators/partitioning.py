"""Partitioning helpers that control where rows are processed without affecting results."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catalogspark.functions.basic import ColumnOrName
from catalogspark.session import get_shuffle_parallelism

ROWS_COMBINED_AT_ONCE = 1_000_000


def repartition_for_parallelism(rows: DataFrame, *keys: ColumnOrName) -> DataFrame:
    """Repartition small but compute-heavy data that Spark would otherwise process in one task.

    Pass `keys` if a join or aggregation on them follows; otherwise partitioning is round-robin.
    """
    return rows.repartition(get_shuffle_parallelism(rows.sparkSession), *keys)


def sample_for_sizing(
    rows: DataFrame, key_col: str, downsample_factor: int
) -> DataFrame:
    """Keep the rows for about 1 in `downsample_factor` values of `key_col`, to estimate group sizes.

    Unlike `DataFrame.sample`, this is a filter. The optimizer pushes it below the joins and
    generators that produce `rows`, so the estimate doesn't rerun them on the full input.
    """
    return rows.where(
        F.hash(key_col, F.lit("sizing")) < -(2**31) + 2**32 // downsample_factor
    )


def combine_within_partitions(
    rows: DataFrame, combiner: Callable[[pd.DataFrame], pd.DataFrame]
) -> DataFrame:
    """Run a map-side combine, for cases where Spark's partial aggregation would require a sort.

    `combiner` must reduce rows without changing the final result. It is reapplied to its own
    output together with subsequent rows, so each task buffers a bounded number of rows.
    """
    buffer_limit = ROWS_COMBINED_AT_ONCE

    def combine_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        buffer: list[pd.DataFrame] = []
        for batch in batches:
            buffer.append(batch)
            if sum(map(len, buffer)) >= buffer_limit:
                buffer = [combiner(pd.concat(buffer, ignore_index=True))]
                if len(buffer[0]) > buffer_limit // 2:
                    yield buffer.pop()
        if buffer:
            yield combiner(pd.concat(buffer, ignore_index=True))

    return rows.mapInPandas(combine_batches, rows.schema)
