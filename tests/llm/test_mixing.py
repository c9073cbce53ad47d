from collections import Counter
from itertools import accumulate, cycle

import pytest

from catalogspark.llm.mixing import (
    cyclic_weights,
    document_sizes,
    fair_queue_mix,
    source_targets,
)
from catalogspark.llm.queries import source_mix
from tests.llm.corpora import (
    collect_by_id,
    create_documents_df,
    edge_case_texts,
    with_dirty_data,
    tokenize,
)
from tests.support import read_stored_rows, collect_sorted_tuples


def redistribute_budget(sizes, weights, budget):
    """Allocate the budget by weight, capping sources at two epochs and redistributing the excess."""
    capped = {}
    while True:
        uncapped = [source for source in sizes if source not in capped]
        tokens_per_weight = (budget - sum(capped.values())) / max(
            sum(weights[source] for source in uncapped), 1
        )
        allocations = {
            source: tokens_per_weight * weights[source] for source in uncapped
        }
        newly_capped = {
            source: 2 * sizes[source]
            for source in uncapped
            if allocations[source] > 2 * sizes[source]
        }
        if not newly_capped:
            return capped | allocations
        capped |= newly_capped


def create_weights_df(spark, weights):
    rows = [(source, float(weight)) for source, weight in weights.items()]
    return spark.createDataFrame(rows, "source string, weight double")


def test_source_token_counts_approximate_targets_on_sample_data(spark, data_dir):
    docs = read_stored_rows(data_dir, "documents")
    rows_by_id = collect_by_id(source_mix(spark, data_dir))
    sizes, sampled_tokens = Counter(), Counter()
    for doc in docs:
        row = rows_by_id[doc["doc_id"]]
        assert row.size == len(tokenize(doc["text"])) and row.taken in (
            0,
            row.size,
            2 * row.size,
        )
        sizes[doc["source"]] += row.size
        sampled_tokens[doc["source"]] += row.taken
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    targets = redistribute_budget(
        sizes, dict(zip(sorted_sources, cycle([3, 1, 2]))), 1.5 * sizes.total()
    )
    max_doc_size = max(row.size for row in rows_by_id.values())

    assert len(rows_by_id) == len(docs)
    assert 0 <= 1.5 * sizes.total() - sampled_tokens.total() < max_doc_size
    for row in rows_by_id.values():
        assert row.source_size == sizes[row.source]
        assert row.target == pytest.approx(targets[row.source])
        assert abs(sampled_tokens[row.source] - row.target) < max_doc_size


def test_every_mix_prefix_respects_source_weights(spark, finely_divided):
    weights = {"large": 1, "small": 2, None: 1, "unwanted": 0}
    sources = [*["large"] * 200, *["small"] * 40, *[None] * 60, "unwanted", "unlisted"]
    docs_df = create_documents_df(
        spark, ["w " * (1 + n % 5) for n in range(len(sources))], source=sources
    )
    sizes_df = document_sizes(docs_df)[0]
    weights_df = create_weights_df(spark, weights)
    mixed_rows = fair_queue_mix(sizes_df, weights_df, 700).orderBy("position").collect()

    assert [row.position for row in mixed_rows] == list(range(len(mixed_rows)))
    *offsets, total_tokens = accumulate((row.size for row in mixed_rows), initial=0)
    assert [
        row.token_offset for row in mixed_rows
    ] == offsets and 695 < total_tokens <= 700
    tokens_by_source = Counter()
    for row in mixed_rows:
        tokens_by_source[row.source] += row.size
        assert row.finish_time == tokens_by_source[row.source] / weights[row.source]
        for source, available_tokens in (("large", 1200), ("small", 240), (None, 360)):
            assert (
                0
                <= min(row.finish_time * weights[source], available_tokens)
                - tokens_by_source[source]
                <= 5
            )
    small_source_rows = [row for row in mixed_rows if row.source == "small"]
    assert [row.epoch for row in small_source_rows] == [1] * 40 + [2] * 40
    epoch1_ids, epoch2_ids = (
        [row.doc_id for row in epoch_rows]
        for epoch_rows in (small_source_rows[:40], small_source_rows[40:])
    )
    assert sorted(epoch1_ids) == sorted(epoch2_ids) != epoch1_ids != epoch2_ids

    rerun_df = fair_queue_mix(sizes_df.repartition(5), weights_df, 700)
    assert rerun_df.orderBy("position").collect() == mixed_rows


def test_selects_all_documents_when_budget_exceeds_available_tokens(spark):
    sizes_df, _ = document_sizes(
        create_documents_df(spark, ["a b c", "d"], source=["x", "y"])
    )
    weights_df = create_weights_df(spark, {"x": 1, "y": 5})
    assert collect_sorted_tuples(
        source_targets(sizes_df, weights_df, 100, max_epochs=3)
    ) == [("x", 3, 9), ("y", 1, 3)]
    assert fair_queue_mix(sizes_df, weights_df, 100, max_epochs=3).count() == 6


def test_edge_case_rows(spark):
    texts = edge_case_texts()
    sources = ["blank", "blank", None, "", "\U0001f600", "￿", "Z", "a", "a", None, "a"]
    sizes_df, total_tokens = document_sizes(
        with_dirty_data(create_documents_df(spark, texts, source=sources))
    )
    sizes = [len(tokenize(text)) for text in texts]
    assert collect_sorted_tuples(sizes_df) == list(
        zip(range(len(texts)), sources, sizes)
    ) and total_tokens == sum(sizes)

    weights_df = cyclic_weights(sizes_df, [3, 1, 2])
    sorted_sources = ["", "Z", "a", "blank", "￿", "\U0001f600", None]
    assert dict(weights_df.collect()) == dict(zip(sorted_sources, cycle([3, 1, 2])))
    targets = collect_by_id(source_targets(sizes_df, weights_df, 1.5 * total_tokens))
    assert (targets["blank"].target, targets[None].target) == (0, 2)
    sample_counts = Counter(
        row.doc_id
        for row in fair_queue_mix(sizes_df, weights_df, 1.5 * total_tokens).collect()
    )
    assert [sample_counts[doc_id] for doc_id in (0, 1, 2, 3, 9, 10)] == [
        0,
        0,
        0,
        2,
        2,
        1,
    ]


def test_empty_input(spark):
    sizes_df, total_tokens = document_sizes(create_documents_df(spark, []))
    weights_df = cyclic_weights(sizes_df, [1])
    assert fair_queue_mix(sizes_df, weights_df, total_tokens).collect() == []
    assert source_targets(sizes_df, weights_df, total_tokens).collect() == []
