from collections import Counter

import pytest

import corpus_pipeline
from catalogspark.session import materialize
from catalogspark.sources.tables import table_path
from tests.llm.corpora import (
    create_documents_df,
    generate_zipf_text,
    with_dirty_data,
    tokenize,
)
from tests.support import collect_sorted_tuples

CLEAN_DOC_COUNT = 60


@pytest.fixture(scope="module")
def planted(spark, tmp_path_factory):
    """Write clean documents followed by one case per filter; return the directory and texts."""
    clean_texts = [
        generate_zipf_text("long", 9000),
        *(generate_zipf_text(n, 150) for n in range(1, CLEAN_DOC_COUNT)),
    ]
    low_quality_texts = [None, " ", "### ".join(tokenize(clean_texts[5]))]
    texts = [
        *clean_texts,
        *low_quality_texts,
        clean_texts[1],
        clean_texts[2] + "\n",
        clean_texts[0] + " w1",
    ]
    sources = [("a", "b", None)[doc_id % 3] for doc_id in range(len(texts))]
    corpus_dir = tmp_path_factory.mktemp("corpus")
    with_dirty_data(create_documents_df(spark, texts, source=sources)).write.parquet(
        table_path(corpus_dir, "documents")
    )
    labels = [
        *((doc_id, 1, None) for doc_id in range(10, CLEAN_DOC_COUNT)),
        (None, 1, 0),
        (62, None, 0),
    ]
    labels_df = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    labels_df.write.parquet(table_path(corpus_dir, "labels"))
    return str(corpus_dir), texts


def test_each_stage_consumes_previous_stage_output(spark, planted):
    corpus_dir, texts = planted
    docs_df = spark.read.parquet(table_path(corpus_dir, "documents"))
    input_dtypes, ids_by_stage = docs_df.dtypes, []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = materialize(stage(spark, docs_df, corpus_dir))
        rows = docs_df.collect()
        assert docs_df.dtypes == input_dtypes and all(
            row.text == texts[row.doc_id] for row in rows
        )
        ids_by_stage.append(sorted(row.doc_id for row in rows))

    quality_ids, exact_dedup_ids, near_dedup_ids, mixed_ids = ids_by_stage
    assert quality_ids == [*range(CLEAN_DOC_COUNT), 63, 64, 65]
    assert exact_dedup_ids == [0, 1, *range(3, CLEAN_DOC_COUNT), 64, 65]
    assert near_dedup_ids == exact_dedup_ids[:-1]
    assert set(mixed_ids) <= set(near_dedup_ids) and set(
        Counter(mixed_ids).values()
    ) == {1, 2}

    packed_df = corpus_pipeline.pack_batches(spark, docs_df, corpus_dir)
    token_counts = dict(packed_df.groupBy("doc_id").sum("n_tokens").collect())
    assert token_counts == {
        doc_id: count * len(tokenize(texts[doc_id]))
        for doc_id, count in Counter(mixed_ids).items()
    }
    assert collect_sorted_tuples(
        corpus_pipeline.run(spark, corpus_dir)
    ) == collect_sorted_tuples(packed_df)


@pytest.mark.parametrize("stage", dict(corpus_pipeline.STAGES).values())
def test_empty_input(spark, planted, stage):
    assert stage(spark, create_documents_df(spark, []), planted[0]).collect() == []
