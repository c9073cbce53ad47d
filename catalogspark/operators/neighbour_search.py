"""Nearest-neighbour search over ingredient fingerprints.

There is no similarity threshold to prune by, so the search scans the full index. Each task scores
its rows against a bounded page of requests and emits only its local top N.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from catalogspark.operators.joins import lookup_join
from catalogspark.operators.ordering import (
    first_per_group,
    add_row_numbers,
    top_per_group,
)
from catalogspark.session import (
    materialize_counted,
    materialize_measured,
    register_pickle_by_value,
)

register_pickle_by_value(__name__)

DEFAULT_TOP_N = 5

# Limits up to this size are applied within each task. Larger ones require a distributed sort.
SHORTLIST_SIZE = 1000

# Up to this many requests are sent to every task, which avoids shuffling the index. Above that,
# request pages are cogrouped with index shards in a shuffle.
REQUESTS_PER_SCAN = 2000
ROWS_PER_SHARD = 200_000
ROWS_PER_BATCH = 10_000

CANDIDATE_SCHEMA = pa.schema(
    {
        "request_id": pa.int64(),
        "top_n": pa.int32(),
        "ingredient_id": pa.int64(),
        "inci_name": pa.string(),
        "smiles": pa.string(),
        "similarity": pa.float64(),
    }
)
CANDIDATE_SORT_KEYS = [("similarity", "descending"), ("ingredient_id", "ascending")]


def resolve_names(requests: DataFrame, ingredients: DataFrame) -> DataFrame:
    """Resolve requests by `inci_name` to the `ingredient_id` and `smiles` of the lowest-id match."""
    named_requests = requests.dropna(subset="inci_name").select(
        "request_id", "inci_name", "top_n"
    )
    catalogue = ingredients.select("inci_name", "ingredient_id", "smiles")
    matches = lookup_join(
        catalogue, named_requests, "inci_name", "ingredient_id", "semi"
    )
    return named_requests.join(
        first_per_group(matches, ["inci_name"], "ingredient_id"), "inci_name", "left"
    )


def find_nearest_ingredients(
    requests: DataFrame, index: DataFrame, requests_per_scan: int = REQUESTS_PER_SCAN
) -> DataFrame:
    """Return the `top_n` most similar rows of `index` for each request, with their `rank`.

    A request has `request_id`, `top_n`, `bits`, and a nullable `inci_name` to exclude from its
    results. Similarity is rounded to 3 decimals before ranking; ties are broken by lowest id.
    """
    valid_requests = requests.selectExpr(
        "request_id", f"coalesce(top_n, {DEFAULT_TOP_N}) AS top_n", "inci_name", "bits"
    ).where("top_n > 0 AND bits IS NOT NULL")
    search_index = index.select("ingredient_id", "inci_name", "smiles", "bits")

    page = [request.asDict() for request in valid_requests.take(requests_per_scan + 1)]
    if len(page) <= requests_per_scan:
        max_top_n = max((request["top_n"] for request in page), default=0)
        candidates = search_index.mapInArrow(
            partial(_top_n_across_batches, page), from_arrow_schema(CANDIDATE_SCHEMA)
        )
    else:
        valid_requests, metrics = materialize_measured(
            valid_requests, count=F.count("*"), most=F.max("top_n")
        )
        max_top_n = metrics["most"]
        num_pages = math.ceil(metrics["count"] / requests_per_scan)
        candidates = _top_n_per_shard(valid_requests, num_pages, search_index)

    candidates = candidates.withColumn("distance", -F.col("similarity"))
    order_by = ["distance", "ingredient_id"]
    is_small_limit = F.col("top_n") <= SHORTLIST_SIZE
    ranked = top_per_group(
        candidates.where(is_small_limit), ["request_id"], order_by, SHORTLIST_SIZE
    )
    if max_top_n > SHORTLIST_SIZE:
        large_results = add_row_numbers(
            candidates.where(~is_small_limit), "rank", order_by, ["request_id"]
        )
        ranked = ranked.unionByName(large_results)
    return ranked.where("rank <= top_n").selectExpr(
        "request_id",
        "int(rank) AS rank",
        "ingredient_id",
        "inci_name",
        "smiles",
        "similarity",
    )


def _top_n_per_shard(
    requests: DataFrame, num_pages: int, index: DataFrame
) -> DataFrame:
    index, num_rows = materialize_counted(index)
    num_shards = max(math.ceil(num_rows / ROWS_PER_SHARD), 1)
    paged = requests.selectExpr(
        "*",
        f"pmod(hash(request_id), {num_pages}) page",
        f"explode(sequence(0, {num_shards - 1})) shard",
    )
    sharded = index.selectExpr(
        "*",
        f"pmod(hash(ingredient_id), {num_shards}) shard",
        f"explode(sequence(0, {num_pages - 1})) page",
    )
    tiles = paged.groupBy("page", "shard").cogroup(sharded.groupBy("page", "shard"))
    return tiles.applyInArrow(_top_n_in_tile, from_arrow_schema(CANDIDATE_SCHEMA))


def _top_n_in_tile(page: pa.Table, shard: pa.Table) -> pa.Table:
    candidates = _top_n_across_batches(
        page.to_pylist(), shard.to_batches(ROWS_PER_BATCH)
    )
    return pa.Table.from_batches(candidates, CANDIDATE_SCHEMA)


def _top_n_across_batches(
    page: list[dict], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each request's top N once per task, or once per batch if N exceeds `SHORTLIST_SIZE`."""
    running_top_n = [CANDIDATE_SCHEMA.empty_table()] * len(page)
    for batch in batches:
        bit_counts = batch["bits"].value_lengths().to_numpy().astype(np.int64)
        unique_bits, bit_indices = np.unique(
            batch["bits"].flatten().to_numpy(), return_inverse=True
        )
        bit_matrix = np.zeros((len(unique_bits), len(batch)), dtype=bool)
        bit_matrix[bit_indices, np.repeat(np.arange(len(batch)), bit_counts)] = True

        for i, request in enumerate(page):
            intersection_sizes = bit_matrix[np.isin(unique_bits, request["bits"])].sum(
                axis=0
            )
            union_sizes = np.maximum(
                bit_counts + len(request["bits"]) - intersection_sizes, 1
            )
            similarities = (
                (2000 * intersection_sizes + union_sizes) // (2 * union_sizes) / 1000
            )
            top_rows = _update_top_n(running_top_n[i], request, batch, similarities)
            if request["top_n"] <= SHORTLIST_SIZE:
                running_top_n[i] = top_rows
            else:
                yield from top_rows.to_batches()
    for top_rows in running_top_n:
        yield from top_rows.to_batches()


def _update_top_n(
    top_rows: pa.Table, request: dict, batch: pa.RecordBatch, similarities: np.ndarray
) -> pa.Table:
    """Merge a batch into a request's running top N, reading only the rows that could qualify."""
    min_similarity = (
        top_rows["similarity"][-1].as_py() if len(top_rows) == request["top_n"] else 0
    )
    indices = np.flatnonzero(similarities >= min_similarity)
    if request["inci_name"] is not None and len(indices):
        name_differs = pc.not_equal(
            batch["inci_name"].take(indices), request["inci_name"]
        )
        indices = indices[name_differs.fill_null(True).to_numpy(zero_copy_only=False)]
    if not len(indices):
        return top_rows
    kth = max(len(indices) - request["top_n"], 0)
    indices = indices[
        similarities[indices] >= np.partition(similarities[indices], kth)[kth]
    ]
    columns = {
        name: batch[name].take(indices)
        for name in ("ingredient_id", "inci_name", "smiles")
    }
    columns |= {
        name: np.full(len(indices), request[name]) for name in ("request_id", "top_n")
    }
    candidates = pa.table(
        {**columns, "similarity": similarities[indices]}, schema=CANDIDATE_SCHEMA
    )
    merged = pa.concat_tables([top_rows, candidates]).combine_chunks()
    return merged.take(
        pc.select_k_unstable(merged, request["top_n"], CANDIDATE_SORT_KEYS)
    )
