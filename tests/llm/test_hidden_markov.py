import math
import random
from itertools import pairwise, product

import numpy as np
import pytest
from pyspark.sql import functions as F

from catalogspark.llm.hidden_markov import (
    HiddenMarkovModel,
    Lexicon,
    MarkovSettings,
    markov_scores,
)
from catalogspark.llm.queries import language_model_scores
from catalogspark.llm.queries_sql import UNIGRAM_SCORES
from tests.llm.corpora import (
    collect_by_id,
    create_documents_df,
    tokenize_lowercase,
    edge_case_texts,
    generate_zipf_text,
    run_corpus_sql,
    with_dirty_data,
)
from tests.support import assert_same_rows

SEQUENCES = [[0, 1, 3, 3, 2], [2], [1, 1, 0], [3, 0, 1, 2, 2]]
SMALL_SETTINGS = MarkovSettings(
    states=4, iterations=3, frequent_words=20, ending_classes=8, stretch=50
)


@pytest.fixture
def chain():
    return HiddenMarkovModel.from_counts(
        np.random.default_rng(5).uniform(0.1, 1, 3 + 9 + 12), states=3
    )


def enumerate_state_paths(model, symbols):
    for states in product(range(3), repeat=len(symbols)):
        transition_prob = math.prod(
            model.transition[transition] for transition in pairwise(states)
        )
        emission_prob = math.prod(model.emission[pair] for pair in zip(states, symbols))
        yield states, model.start[states[0]] * transition_prob * emission_prob


def concatenate_sequences(sequences):
    return np.concatenate(sequences), np.array(
        [len(sequence) for sequence in sequences]
    )


def generate_bilingual_corpus():
    return [
        generate_zipf_text(n, 60, vocabulary=12, stem="ab"[n % 2]) for n in range(60)
    ]


def test_forward_algorithm_sums_over_all_paths(chain):
    expected = [
        math.log10(sum(p for _, p in enumerate_state_paths(chain, symbols)))
        for symbols in SEQUENCES
    ]
    assert chain.log_likelihoods(*concatenate_sequences(SEQUENCES)) == pytest.approx(
        expected, rel=1e-12
    )


def test_expected_counts_average_over_all_paths(chain):
    start_counts = np.zeros(3)
    transition_counts = np.zeros((3, 3))
    emission_counts = np.zeros((3, 4))
    for symbols in SEQUENCES:
        likelihood = sum(p for _, p in enumerate_state_paths(chain, symbols))
        for states, p in enumerate_state_paths(chain, symbols):
            start_counts[states[0]] += p / likelihood
            for transition in pairwise(states):
                transition_counts[transition] += p / likelihood
            for pair in zip(states, symbols):
                emission_counts[pair] += p / likelihood
    expected = np.concatenate(
        [start_counts, transition_counts.ravel(), emission_counts.ravel()]
    )
    assert chain.expected_counts(*concatenate_sequences(SEQUENCES)) == pytest.approx(
        expected, rel=1e-10
    )


def test_known_and_unknown_word_probabilities_sum_to_one_per_symbol():
    lexicon = Lexicon(
        frequent_words=1, tokens=np.array([9.0, 7.0]), types=np.array([1.0, 3.0])
    )
    probabilities = lexicon.word_probabilities(
        np.array([0, 1, 1, 1, 1]), np.array([9, 4, 2, 1, 0])
    )
    assert (probabilities[0], probabilities[1:].sum()) == pytest.approx((1, 1))


def test_unigram_baseline_matches_sql_and_hmm_outperforms_it_on_held_out_text(
    spark, data_dir
):
    actual = language_model_scores(spark, data_dir).toArrow()
    expected = run_corpus_sql(data_dir, UNIGRAM_SCORES)
    assert actual.column_names == [*expected.column_names, "score"]
    assert_same_rows(actual.drop_columns("score").to_pylist(), expected.to_pylist())
    beats_baseline = [
        row["score"] > row["base_score"]
        for row in actual.to_pylist()
        if row["held_out"]
    ]
    assert np.mean(beats_baseline) > 0.95


def test_hmm_captures_word_order_unlike_unigram_baseline(spark):
    words = f"{generate_zipf_text(-1, 40, 12, 'a')} {generate_zipf_text(-2, 40, 12, 'b')}".split()
    eval_texts = [" ".join(words), " ".join(random.Random(0).sample(words, len(words)))]
    docs_df = create_documents_df(spark, [*eval_texts, *generate_bilingual_corpus()])
    rows_by_id = collect_by_id(
        markov_scores(docs_df, F.col("doc_id") < 2, SMALL_SETTINGS)
    )
    assert rows_by_id[0].base_score == pytest.approx(rows_by_id[1].base_score)
    assert (
        rows_by_id[0].score > rows_by_id[0].base_score + 10 > rows_by_id[1].score + 10
    )


def test_scores_are_independent_of_partitioning_and_held_out_texts(
    spark, finely_divided
):
    held_out = F.col("doc_id") >= 60
    texts = generate_bilingual_corpus()
    expected = collect_by_id(
        markov_scores(
            create_documents_df(spark, texts).coalesce(1), held_out, SMALL_SETTINGS
        )
    )
    actual = collect_by_id(
        markov_scores(
            create_documents_df(spark, [*texts, "a1 other " * 99]),
            held_out,
            SMALL_SETTINGS,
        )
    )
    assert [actual[doc_id].score for doc_id in expected] == pytest.approx(
        [row.score for row in expected.values()]
    )


def test_edge_case_rows(spark):
    texts = edge_case_texts()
    rows_by_id = collect_by_id(
        markov_scores(
            with_dirty_data(create_documents_df(spark, texts)),
            F.col("doc_id") == 5,
            SMALL_SETTINGS,
        )
    )
    lengths = [len(tokenize_lowercase(text)) + 1 for text in texts]
    assert [rows_by_id[doc_id].n_tokens for doc_id in sorted(rows_by_id)] == lengths
    assert (rows_by_id[5].n_known, rows_by_id[5].train_tokens) == (1, sum(lengths) - 3)
    assert all(-math.inf < row.score < 0 for row in rows_by_id.values())
    assert rows_by_id[0].score == pytest.approx(rows_by_id[2].score)
    assert rows_by_id[3].score == pytest.approx(rows_by_id[4].score)


def test_empty_training_set(spark):
    (row,) = markov_scores(
        create_documents_df(spark, ["some words"]), F.lit(True), SMALL_SETTINGS
    ).collect()
    assert (row.n_known, row.train_tokens, row.base_score) == (0, 0, 0)
    assert -math.inf < row.score < 0


def test_empty_input(spark):
    assert (
        markov_scores(create_documents_df(spark, []), settings=SMALL_SETTINGS).collect()
        == []
    )
