from collections import Counter, defaultdict
from itertools import combinations

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from catalogspark.llm import packing
from catalogspark.llm.packing import optimal_boundaries, pack_documents
from catalogspark.llm.queries import packed_batches
from tests.llm.corpora import (
    create_documents_df,
    edge_case_texts,
    with_dirty_data,
    tokenize,
)
from tests.support import read_stored_rows, collect_sorted_tuples


def padded_tokens(histogram, boundaries):
    padded_lengths = {
        length: min(b for b in boundaries if b >= length) for length in histogram
    }
    return sum(count * padded_lengths[length] for length, count in histogram.items())


def assert_valid_packing(rows, sizes, max_length, num_buckets, batch_tokens):
    expected = Counter(
        (doc_id, start, min(size - start, max_length))
        for doc_id, size in sizes
        for start in range(0, max(size, 1), max_length)
    )
    assert (
        Counter((row.doc_id, row.token_start, row.n_tokens) for row in rows) == expected
    )
    assert all((row.batch_id is None) == (row.n_tokens == 0) for row in rows)

    batched_rows = [row for row in rows if row.n_tokens]
    boundaries = optimal_boundaries(
        Counter(row.n_tokens for row in batched_rows), num_buckets
    )
    batches = defaultdict(list)
    for row in batched_rows:
        expected_length = min(
            boundary for boundary in boundaries if boundary >= row.n_tokens
        )
        assert row.padded_length == boundaries[row.bucket] == expected_length
        batches[row.batch_id].append(row)
    assert sorted(batches) == list(range(len(batches)))
    partial_batch_counts = Counter()
    for batch_rows in batches.values():
        (length,) = {row.padded_length for row in batch_rows}
        assert sorted(row.slot for row in batch_rows) == list(range(len(batch_rows)))
        assert length * len(batch_rows) <= batch_tokens
        partial_batch_counts[length] += length * (len(batch_rows) + 1) <= batch_tokens
    assert max(partial_batch_counts.values()) <= 1


@settings(deadline=None, database=None)
@given(
    st.dictionaries(st.integers(1, 60), st.integers(1, 50), min_size=1, max_size=11),
    st.data(),
)
def test_optimal_boundaries_minimize_padding(histogram, data):
    num_buckets = data.draw(st.integers(1, len(histogram) + 1))
    *shorter_lengths, max_length = sorted(histogram)
    candidates = combinations(
        shorter_lengths, min(num_buckets - 1, len(shorter_lengths))
    )
    min_padded_tokens = min(
        padded_tokens(histogram, [*candidate, max_length]) for candidate in candidates
    )
    boundaries = optimal_boundaries(histogram, num_buckets)
    assert (
        len(boundaries) <= num_buckets
        and padded_tokens(histogram, boundaries) == min_padded_tokens
    )


def test_packs_all_tokens_in_sample_data(spark, data_dir):
    docs = read_stored_rows(data_dir, "documents")
    sizes = [(doc["doc_id"], len(tokenize(doc["text"]))) for doc in docs]
    assert_valid_packing(
        packed_batches(spark, data_dir).collect(), sizes, 2048, 16, 65_536
    )


def test_heavily_duplicated_row_is_distributed_deterministically(
    spark, finely_divided, monkeypatch
):
    monkeypatch.setattr(packing, "COPIES_PER_RUN", 16)
    sizes = [*((n, n % 45) for n in range(200)), *[(500, 7)] * 100]
    doc_ids, lengths = map(list, zip(*sizes))
    docs_df = create_documents_df(
        spark, [None] * len(doc_ids), doc_id=doc_ids, n_chars=lengths
    )
    packed_df = pack_documents(docs_df, 20, 3, 64, size=F.col("n_chars"))
    rows = packed_df.collect()
    assert_valid_packing(rows, sizes, 20, 3, 64)
    assert sorted(row["copy"] for row in rows if row.doc_id == 500) == list(range(100))
    rerun_df = pack_documents(docs_df.repartition(5), 20, 3, 64, size=F.col("n_chars"))
    assert collect_sorted_tuples(rerun_df) == collect_sorted_tuples(packed_df)


def test_edge_case_rows(spark):
    lengths = [len(tokenize(text)) for text in edge_case_texts()]
    sizes = [
        *enumerate(lengths),
        *enumerate(lengths),
        *((None, length) for length in lengths),
    ]
    rows = pack_documents(
        with_dirty_data(create_documents_df(spark, edge_case_texts()))
    ).collect()
    assert_valid_packing(rows, sizes, 2048, 16, 65_536)


def test_empty_input(spark):
    assert pack_documents(create_documents_df(spark, [])).collect() == []
