"""Small test corpora with edge cases that every operator must handle."""

import random
import re
import string

import duckdb
import pyarrow as pa
from pyspark.sql import functions as F

from catalogspark.sources.tables import table_path

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)

# Column names that the operators use internally.
CONFLICTING_COLUMNS = """count size name level kept row rank lot block weight queue fingerprint held_out copy
    bucket value word score keep_id component_id perplexity position epoch host vector""".split()

# Use many partitions and tiny Arrow batches so that groups are split as in a large corpus.
SMALL_PARTITIONS_CONF = {
    "spark.sql.shuffle.partitions": "7",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "13",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}

LOWER_CASE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def tokenize(text):
    return re.findall(r"[^ \t-\r]+", text or "")


def tokenize_lowercase(text):
    return tokenize((text or "").translate(LOWER_CASE))


def generate_zipf_text(seed, length, vocabulary=2000, stem="w"):
    """Generate text by sampling words from a Zipf distribution."""
    weights = [1 / rank for rank in range(1, vocabulary + 1)]
    word_ids = random.Random(seed).choices(range(vocabulary), weights, k=length)
    return " ".join(f"{stem}{word_id}" for word_id in word_ids)


def edge_case_texts():
    return [
        None,
        "",
        " \t\n\v\f\r",
        "One",
        "one",
        "Two  WORDS\n",
        "Écoute ÉCOUTE \U0001f600 a b\x1fc\x00d İ",
        "tie break",
        "tie break",
        "x" * 70_000,
        generate_zipf_text("long", 30_000),
    ]


def create_documents_df(spark, texts, **columns):
    """Create a documents DataFrame, with sequential IDs from 0 unless `doc_id` is provided."""
    provided_columns = {
        "doc_id": list(range(len(texts))),
        "text": list(texts),
        **columns,
    }
    all_columns = {
        name: provided_columns.get(name, [None] * len(texts))
        for name in DOCUMENTS_SCHEMA.names
    }
    return spark.createDataFrame(
        pa.table(all_columns, schema=DOCUMENTS_SCHEMA)
    ).coalesce(3)


def with_dirty_data(df):
    """Add a duplicate and a null-ID copy of every row, plus columns with conflicting names."""
    null_id_df = df.withColumn(df.columns[0], F.lit(None).cast("long"))
    return with_conflicting_columns(df.union(df).union(null_id_df)).coalesce(3)


def with_conflicting_columns(df):
    extra_columns = {name: F.lit("clash") for name in CONFLICTING_COLUMNS}
    return df.withColumns({**extra_columns, "a.b": F.create_map(F.lit(1), F.lit(2))})


def collect_by_id(df):
    """Collect rows into a dict keyed by the first column, which must be unique."""
    rows = df.collect()
    rows_by_id = {row[0]: row for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id


def connected_components(nodes, edges):
    labels = {node: node for node in nodes}
    while unmerged_edges := [
        (src, dst) for src, dst in edges if labels[src] != labels[dst]
    ]:
        for src, dst in unmerged_edges:
            labels[src] = labels[dst] = min(labels[src], labels[dst])
    return labels


def run_corpus_sql(data_dir, sql):
    with duckdb.connect() as conn:
        conn.read_parquet(table_path(data_dir, "documents")).create_view("documents")
        return conn.sql(sql).to_arrow_table()
