"""Read input tables from a data directory. Each is a file or directory named NAME.parquet."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from catalogspark.sources.files import FileSystem

SCHEMAS = {
    "listings": """
        listing_id bigint, source string, supplier string, ingredient_name string, cas string,
        ec string, function_list string, restriction string, smiles string, price_raw string,
        unit string, currency string, min_order string, density double,
        price_includes_vat boolean, country string, in_stock int, listed_at timestamp""",
    "inventory_lines": "line_id bigint, file_name string, line_text string",
    "catalogue_files": "file_id bigint, file_name string, sent_at timestamp, file_bytes binary",
    "catalogue_cells": "row_id bigint, file_id bigint, sheet string, cells array<string>",
    "lookup_responses": """
        response_id bigint, endpoint string, lookup_key string, attempt int,
        fetched_at timestamp, http_status int, payload string""",
    "ingredients": """
        ingredient_id bigint, inci_name string, cas_no string, ec_no string, description string,
        restriction string, function_list string, update_date string, cid string, smiles string,
        inchikey string, formula string, iupac_name string, checked string""",
    "functional_roles": "role_id bigint, ingredient_id bigint, role string",
    "molecular_descriptors": """
        descriptor_id bigint, ingredient_id bigint, mol_weight double, logp double, tpsa double""",
    "structures": "smiles string, logp double, tpsa double, hbd int, hba int, bits array<int>",
    "search_requests": """
        request_id bigint, query_text string, match_mode string, categories array<string>,
        matters array<string>, wanted_roles array<string>""",
    "similarity_requests": "request_id bigint, inci_name string, smiles string, top_n int",
}

# Target compressed bytes per task for compute-heavy work, and Spark's minimum scan split size.
COMPUTE_HEAVY_TASK_BYTES = 128 * 1024
SCAN_TASK_BYTES = 4 * 1024 * 1024


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def has_table(spark: SparkSession, data_dir: str, name: str) -> bool:
    path = table_path(data_dir, name)
    return FileSystem(spark, path).exists(path)


def read_table(
    spark: SparkSession, data_dir: str, name: str, spread: bool = False
) -> DataFrame:
    """Read a table using its predefined schema. Columns missing from the files are null.

    Set `spread` to increase parallelism when downstream per-row processing is expensive.
    """
    path = table_path(data_dir, name)
    df = spark.read.schema(SCHEMAS[name]).parquet(path)
    return repartition_single_file(df, path) if spread else df


def repartition_single_file(df: DataFrame, path: str) -> DataFrame:
    """Repartition a single-file table that has too few row groups to use all cores.

    Larger tables are scanned without a shuffle.
    """
    num_partitions = _get_target_partition_count(df.sparkSession, path)
    return df.repartition(num_partitions, df.columns[0]) if num_partitions else df


def _get_target_partition_count(spark: SparkSession, path: str) -> int | None:
    """Return a file's target partition count if it at least doubles parallelism, else None."""
    fs = FileSystem(spark, path)
    size_bytes = fs.file_size(path) or 0
    target_tasks = min(
        spark.sparkContext.defaultParallelism, size_bytes // COMPUTE_HEAVY_TASK_BYTES
    )
    scan_tasks = 1
    if size_bytes > SCAN_TASK_BYTES:
        scan_tasks = min(
            math.ceil(size_bytes / SCAN_TASK_BYTES), fs.count_row_groups(path)
        )
    return target_tasks if target_tasks >= 2 * scan_tasks else None


def empty_table(spark: SparkSession, schema: str) -> DataFrame:
    """Return an empty DataFrame that the optimiser can prune from downstream query plans."""
    return conform(spark.range(1).limit(0), schema)


def conform(df: DataFrame, schema: str) -> DataFrame:
    """Select, order and cast columns to match `schema`, filling missing columns with null."""
    existing_cols = set(df.columns)
    cast_exprs = []
    for field in StructType.fromDDL(schema):
        value = f"`{field.name}`" if field.name in existing_cols else "NULL"
        cast_exprs.append(
            f"CAST({value} AS {field.dataType.simpleString()}) AS `{field.name}`"
        )
    return df.selectExpr(*cast_exprs)
