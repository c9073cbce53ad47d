import json
import random
from collections import defaultdict

import pytest

from catalogspark.llm.queries import passage_dedup
from catalogspark.llm.repeated_passages import remove_repeated_passages
from tests.llm.corpora import (
    collect_by_id,
    create_documents_df,
    edge_case_texts,
    generate_zipf_text,
    with_dirty_data,
    tokenize,
)
from tests.support import read_stored_rows


def assert_matches_brute_force(rows_by_id, texts, min_words):
    words = {doc_id: tokenize(text) for doc_id, text in texts.items()}
    occurrences = defaultdict(list)
    for doc_id in sorted(words):
        for pos in range(len(words[doc_id]) - min_words + 1):
            occurrences[tuple(words[doc_id][pos : pos + min_words])].append(
                (doc_id, pos)
            )
    repeated = defaultdict(set)
    removed = defaultdict(set)
    for positions in occurrences.values():
        for doc_id, pos in positions if len(positions) > 1 else []:
            repeated[doc_id].update(range(pos, pos + min_words))
        for doc_id, pos in positions[1:]:
            removed[doc_id].update(range(pos, pos + min_words))

    assert rows_by_id.keys() == texts.keys()
    for doc_id, row in rows_by_id.items():
        expected_counts = (
            len(words[doc_id]),
            len(repeated[doc_id]),
            len(removed[doc_id]),
        )
        assert (row.n_words, row.repeated_words, row.removed_words) == expected_counts
        remaining_words = [
            word for pos, word in enumerate(words[doc_id]) if pos not in removed[doc_id]
        ]
        assert tokenize(row.text) == remaining_words
        assert removed[doc_id] or row.text == (texts[doc_id] or "")
        for spans, positions in (
            (row.repeated_spans, repeated),
            (row.removed_spans, removed),
        ):
            spans = json.loads(spans) if isinstance(spans, str) else spans
            span_text = " ".join(
                texts[doc_id][span["start"] : span["end"]] for span in spans
            )
            assert tokenize(span_text) == [
                words[doc_id][pos] for pos in sorted(positions[doc_id])
            ]


def test_matches_brute_force_on_sample_data(spark, data_dir):
    texts = {
        row["doc_id"]: row["text"] for row in read_stored_rows(data_dir, "documents")
    }
    rows_by_id = collect_by_id(passage_dedup(spark, data_dir))
    assert_matches_brute_force(rows_by_id, texts, 50)
    assert {row.has_repeat for row in rows_by_id.values()} == {True, False}


@pytest.mark.parametrize("seed_words, per_part", [(1, 5), (3, 1000), (3, 4), (9, 1)])
def test_overlapping_matches_with_small_vocabulary(
    spark, finely_divided, seed_words, per_part
):
    rng = random.Random(seed_words)
    texts = [" ".join(rng.choices("aabc", k=rng.randrange(60))) for _ in range(40)]
    result_df = remove_repeated_passages(
        create_documents_df(spark, texts), 9, seed_words, per_part
    )
    assert_matches_brute_force(collect_by_id(result_df), dict(enumerate(texts)), 9)


def test_keeps_only_first_occurrence_of_frequent_passage(spark):
    passage = generate_zipf_text("shared", 50, stem="p")
    texts = [
        f"{generate_zipf_text(n, n, stem=f'a{n}_')}\n{passage} z{n} end{n}"
        for n in range(90)
    ]
    rows_by_id = collect_by_id(
        remove_repeated_passages(create_documents_df(spark, texts), suffixes_per_part=7)
    )
    assert [rows_by_id[n].removed_words for n in range(90)] == [0, *[50] * 89]
    assert rows_by_id[1].text == f"{generate_zipf_text(1, 1, stem='a1_')}\nz1 end1"


def test_ignores_passage_one_word_below_min_length(spark):
    passage = generate_zipf_text("shared", 49)
    result_df = remove_repeated_passages(
        create_documents_df(spark, [f"a {passage} b", f"c {passage} d"])
    )
    assert [row.repeated_words for row in result_df.collect()] == [0, 0]


def test_edge_case_rows(spark):
    suffix = "\n".join(tokenize(edge_case_texts()[-1])[-55:])
    texts = [
        *edge_case_texts(),
        f"\U0001f600 é {suffix} fin",
        "la " * 25_000,
        suffix.upper(),
    ]
    rows_by_id = collect_by_id(
        remove_repeated_passages(with_dirty_data(create_documents_df(spark, texts)))
    )
    assert_matches_brute_force(rows_by_id, dict(enumerate(texts)), 50)
    assert rows_by_id[len(texts) - 3].text == "\U0001f600 é fin"


def test_empty_input(spark):
    assert remove_repeated_passages(create_documents_df(spark, [])).collect() == []
