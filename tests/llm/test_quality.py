import math
from collections import Counter, defaultdict

import numpy as np
import pytest

from catalogspark.llm import kneser_ney
from catalogspark.llm.corpus import prepare_documents, read_corpus_table
from catalogspark.llm.kneser_ney import estimate_discounts, train_kneser_ney
from catalogspark.llm.packets import pack, unpack
from catalogspark.llm.quality import QualitySettings, classify_quality
from catalogspark.llm.queries import trusted_documents
from tests.llm.corpora import (
    collect_by_id,
    create_documents_df,
    tokenize_lowercase,
    edge_case_texts,
    generate_zipf_text,
    with_dirty_data,
)
from tests.support import get_dataset_dir, read_stored_rows


class ReferenceLanguageModel:
    """Reference Kneser-Ney model that applies the recursive definition to word tuples."""

    def __init__(self, texts, order, size):
        word_counts = Counter(
            word for text in texts for word in tokenize_lowercase(text)
        )
        ranked_words = sorted(word_counts, key=lambda word: (-word_counts[word], word))
        self.known = {
            word for word in ranked_words[: size - 3] if word_counts[word] > 1
        }
        self.order, self.unknown = order, max(len(word_counts) - len(self.known), 1)
        self.after = defaultdict(Counter)
        self.discounts = {}
        ngrams = [ngram for text in texts for ngram in self.grams(text)]
        for length in range(1, order + 1):
            counts = Counter(ngram[-length:] for ngram in ngrams)
            continuation_counts = Counter(
                extended[1:] for extended in {ngram[-length - 1 :] for ngram in ngrams}
            )
            for ngram in counts:
                if length < order and ngram[0] != "<s>":
                    counts[ngram] = continuation_counts[ngram]
                self.after[ngram[:-1]][ngram[-1]] = counts[ngram]
            self.discounts[length] = estimate_discounts(Counter(counts.values()))

    def grams(self, text):
        words = [
            word if word in self.known else "<unk>" for word in tokenize_lowercase(text)
        ]
        padded = [*["<s>"] * (self.order - 1), *words, "</s>"]
        return [tuple(padded[pos : pos + self.order]) for pos in range(len(words) + 1)]

    def probability(self, ngram):
        if not ngram:
            return 1 / (len(self.known) + 2)
        next_word_counts = self.after[ngram[:-1]]
        discounts = self.discounts[len(ngram)]
        if not next_word_counts:
            return self.probability(ngram[1:])
        count = next_word_counts[ngram[-1]]
        backoff_mass = sum(
            discounts[min(word_count, 3)] for word_count in next_word_counts.values()
        )
        smoothed_count = (
            count
            - discounts[min(count, 3)]
            + backoff_mass * self.probability(ngram[1:])
        )
        return smoothed_count / next_word_counts.total()

    def perplexity(self, text):
        log_probs = [
            math.log10(
                self.probability(ngram) / (self.unknown if ngram[-1] == "<unk>" else 1)
            )
            for ngram in self.grams(text)
        ]
        return 10 ** -np.mean(log_probs)


def ids(spark, doc_ids):
    return spark.createDataFrame([(doc_id,) for doc_id in doc_ids], "doc_id long")


def test_pack_unpack_round_trip():
    columns = [
        np.array([-(2**63), -1, 0, 2**63 - 1]),
        np.arange(100_000),
        np.zeros(0, int),
    ]
    assert all(map(np.array_equal, unpack(pack(*columns)), columns))


def test_discounts_match_hand_computed_values():
    assert estimate_discounts({1: 60, 2: 20, 3: 10, 4: 5}) == pytest.approx(
        [0, 0.6, 1.1, 1.8]
    )
    assert estimate_discounts({1: 60, 2: 20}) == pytest.approx([0, 0.5, 1, 1.5])


@pytest.mark.parametrize("order, size", [(2, 1 << 16), (3, 1 << 16), (5, 64)])
def test_sharded_scores_match_reference_model(spark, monkeypatch, order, size):
    monkeypatch.setattr(kneser_ney, "PARTITIONS_PER_LANE", 2)
    train_texts = [generate_zipf_text(n, n, vocabulary=400) for n in range(70)]
    texts = [
        *train_texts[::9],
        *(generate_zipf_text(-n, 30, 600).upper() for n in range(9)),
        *edge_case_texts()[:-1],
    ]
    reference = ReferenceLanguageModel(train_texts, order, size)
    context = reference.grams(train_texts[9])[5][:-1]
    vocabulary = [*reference.known, "<unk>", "</s>"]
    assert sum(
        reference.probability((*context, word)) for word in vocabulary
    ) == pytest.approx(1)

    model = train_kneser_ney(
        create_documents_df(spark, train_texts), order, size, grams_per_shard=900
    )
    assert model.scorer.shards > 1
    rows_by_id = collect_by_id(
        model.perplexities(prepare_documents(create_documents_df(spark, texts)))
    )
    expected = [reference.perplexity(text) for text in texts]
    assert [
        rows_by_id[doc_id].perplexity for doc_id in sorted(rows_by_id)
    ] == pytest.approx(expected, rel=1e-7)
    distinct_ratios = [
        len(set(ngrams)) / len(ngrams) for ngrams in map(reference.grams, texts)
    ]
    assert [
        rows_by_id[doc_id].variety for doc_id in sorted(rows_by_id)
    ] == pytest.approx(distinct_ratios)


def test_accuracy_on_held_out_labels(spark):
    dataset_dir = get_dataset_dir("sf0.01")
    trusted_df = trusted_documents(spark, dataset_dir).filter("doc_id % 3 <> 0")
    rows_by_id = collect_by_id(
        classify_quality(read_corpus_table(spark, dataset_dir, "documents"), trusted_df)
    )
    labels = read_stored_rows(dataset_dir, "labels")
    high_quality_ids = [
        row["doc_id"] for row in labels if row["quality"] and row["doc_id"] % 3 == 0
    ]
    low_quality_ids = [row["doc_id"] for row in labels if not row["quality"]]
    assert np.mean([rows_by_id[doc_id].kept for doc_id in high_quality_ids]) >= 0.99
    assert np.mean([rows_by_id[doc_id].kept for doc_id in low_quality_ids]) <= 0.12


def test_perplexity_cutoff_is_computed_per_language(spark, no_broadcast):
    vocab_sizes = {"plain": 5, "rich": 3000, None: 50}
    languages = [language for language in vocab_sizes for _ in range(50)]
    texts = [
        generate_zipf_text(n, 80, vocab_sizes[doc_lang], str(doc_lang))
        for n, doc_lang in enumerate(languages)
    ]
    eval_text = generate_zipf_text("probe", 80, 3000, "rich")
    docs_df = create_documents_df(
        spark, [*texts, *[eval_text] * 3], lang=[*languages, "rich", "plain", "new"]
    )
    settings = QualitySettings(max_training_documents=40, quantile=0.75, tolerance=2)
    rows_by_id = collect_by_id(
        classify_quality(docs_df, ids(spark, range(150)), settings)
    )

    assert sum(row.trained_on for row in rows_by_id.values()) == 40
    for language in vocab_sizes:
        rows = [
            rows_by_id[n]
            for n, doc_lang in enumerate(languages)
            if doc_lang == language
        ]
        held_out_perplexities = [row.perplexity for row in rows if not row.trained_on]
        quantile = np.quantile(held_out_perplexities, 0.75, method="inverted_cdf")
        assert rows[0].cutoff == pytest.approx(2 * quantile, rel=0.003)
    assert [rows_by_id[doc_id].kept for doc_id in (150, 151, 152)] == [
        True,
        False,
        True,
    ]
    assert rows_by_id[152].cutoff is None


def test_drops_keyword_stuffing_and_keeps_short_text_of_rare_words(spark):
    eval_texts = [
        "w0 " * 300,
        "w1234 w1777 w1999",
        " ".join(f"w{n}" for n in range(1500, 1800)),
    ]
    docs_df = create_documents_df(
        spark, [*eval_texts, *(generate_zipf_text(n, 200) for n in range(40))]
    )
    rows_by_id = collect_by_id(classify_quality(docs_df, ids(spark, range(3, 43))))
    assert [
        rows_by_id[doc_id].perplexity <= rows_by_id[doc_id].cutoff
        for doc_id in range(3)
    ] == [True, False, False]
    assert [rows_by_id[doc_id].kept for doc_id in range(3)] == [False, True, False]
    assert all(rows_by_id[doc_id].kept for doc_id in range(3, 43))


def test_edge_case_rows(spark):
    texts = [
        *edge_case_texts(),
        *(generate_zipf_text(n, 200) for n in range(40)),
        generate_zipf_text("junk", 40, stem="é"),
    ]
    trusted_df = ids(spark, [None, 0, 999, *range(11, 51), *range(11, 51)])
    rows_by_id = collect_by_id(
        classify_quality(with_dirty_data(create_documents_df(spark, texts)), trusted_df)
    )
    lengths = [len(tokenize_lowercase(text)) + 1 for text in texts]
    assert [rows_by_id[doc_id].n_tokens for doc_id in sorted(rows_by_id)] == lengths
    assert [rows_by_id[doc_id].kept for doc_id in (0, 1, 2, 51, 10)] == [
        False,
        False,
        False,
        False,
        True,
    ]
    assert rows_by_id[7].perplexity == rows_by_id[8].perplexity


def test_keeps_all_non_empty_text_without_trusted_documents(spark):
    rows_by_id = collect_by_id(
        classify_quality(
            create_documents_df(spark, ["some words", None]), ids(spark, [])
        )
    )
    assert [rows_by_id[doc_id].kept for doc_id in (0, 1)] == [True, False]


def test_empty_input(spark):
    assert (
        classify_quality(create_documents_df(spark, []), ids(spark, [1])).collect()
        == []
    )
