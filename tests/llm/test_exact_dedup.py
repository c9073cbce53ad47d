import random
from collections import defaultdict

from pyspark.sql import functions as F

from catalogspark.llm import exact_dedup
from catalogspark.llm.exact_dedup import exact_duplicates, remove_whitespace
from catalogspark.llm.queries import exact_groups
from catalogspark.llm.queries_sql import EXACT_GROUPS
from tests.llm.corpora import (
    create_documents_df,
    edge_case_texts,
    run_corpus_sql,
    with_dirty_data,
    tokenize,
)
from tests.support import assert_same_rows, collect_dicts, collect_sorted_tuples


def brute_force(texts, normalize=lambda text: text):
    groups = defaultdict(list)
    for doc_id, text in enumerate(text or "" for text in texts):
        groups[normalize(text)].append((-len(text), doc_id))
    return sorted(
        (doc_id, min(group)[1], len(group), doc_id == min(group)[1])
        for group in groups.values()
        for _, doc_id in group
    )


def generate_similar_texts():
    """Generate short texts from a small alphabet so they share blocks. A third are identical."""
    rng = random.Random(1)
    random_texts = [
        "".join(rng.choices("aaaaaaab", k=rng.randrange(14))) for _ in range(200)
    ]
    return [*random_texts, *["abaabaabb"] * 100]


def test_groups_match_sql(spark, data_dir):
    expected = run_corpus_sql(data_dir, EXACT_GROUPS)
    result_df = exact_groups(spark, data_dir)
    assert result_df.columns == expected.column_names
    assert_same_rows(collect_dicts(result_df), expected.to_pylist())


def test_groups_are_consistent_across_levels_ranges_and_batches(spark, finely_divided):
    texts = generate_similar_texts()
    assert collect_sorted_tuples(
        exact_duplicates(create_documents_df(spark, texts), block_bytes=2)
    ) == brute_force(texts)


def test_hash_collisions_do_not_merge_distinct_texts(
    spark, finely_divided, monkeypatch
):
    monkeypatch.setattr(exact_dedup, "_route", lambda value: F.xxhash64(value) % 2)
    texts = generate_similar_texts()
    assert collect_sorted_tuples(
        exact_duplicates(create_documents_df(spark, texts), block_bytes=4)
    ) == brute_force(texts)


def test_edge_case_rows(spark):
    long_text = edge_case_texts()[-1]
    texts = [
        *edge_case_texts(),
        "tiebreak",
        " tie\tbreak\n",
        long_text + "!",
        long_text.replace(" ", "\r\n"),
    ]
    result_df = exact_duplicates(
        with_dirty_data(create_documents_df(spark, texts)), remove_whitespace("text")
    )
    assert collect_sorted_tuples(result_df) == brute_force(
        texts, lambda text: "".join(tokenize(text))
    )


def test_empty_input(spark):
    result_df = exact_duplicates(create_documents_df(spark, []))
    assert (result_df.columns, result_df.count()) == (
        ["doc_id", "keep_id", "group_size", "kept"],
        0,
    )
