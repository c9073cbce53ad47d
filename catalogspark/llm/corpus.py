"""Read corpus tables and normalize their rows to the format the operators expect."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catalogspark.sources.tables import repartition_single_file, table_path

ARROW_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_arrow_batches(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python to 8 MB, unless the session already sets a limit.

    Several copies of each batch are held off-heap. At Spark's default of 64 MB, they exceed
    the memory overhead typically allocated to executors.
    """
    if spark.conf.get(ARROW_BATCH_BYTES, None) is None:
        spark.conf.set(ARROW_BATCH_BYTES, "8m")


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read `documents`, `labels`, `pages` or `embeddings`, inferring the schema from the files."""
    path = table_path(data_dir, table_name)
    return repartition_single_file(spark.read.parquet(path), path)


def deduplicate_by_key(df: DataFrame, key: str, *order_cols: str) -> DataFrame:
    """Drop rows with a null `key` and, for each key, keep the row that sorts last by `order_cols`.

    The duplicate check reads only the key column, so full rows are not shuffled if keys are unique.
    """
    non_null_df = df.filter(F.col(key).isNotNull())
    row_count, distinct_count = non_null_df.agg(
        F.count(key), F.count_distinct(key)
    ).first()
    if row_count == distinct_count:
        return non_null_df
    packed_df = non_null_df.select(
        key, F.struct("*").alias("row"), F.struct(*order_cols).alias("rank")
    )
    return (
        packed_df.groupBy(key).agg(F.max_by("row", "rank").alias("row")).select("row.*")
    )


def prepare_documents(docs_df: DataFrame, *extra_cols: str) -> DataFrame:
    """Return one row per document with `doc_id`, a non-null `text` and `extra_cols` cast to string."""
    limit_arrow_batches(docs_df.sparkSession)
    selected_df = docs_df.select(
        F.col("doc_id").cast("long"),
        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"),
        *(F.col(name).cast("string") for name in extra_cols),
    )
    return deduplicate_by_key(selected_df, "doc_id", "text", *extra_cols)
