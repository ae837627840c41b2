"""Test the sharded Kneser-Ney model against a recursive reference implementation, and the filter built on it."""

import math
import random
import string
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from offerrank.llm import jobs, kneser_ney
from offerrank.llm.fluency import FluencyFilter
from offerrank.llm.kneser_ney import DEFAULT_DISCOUNTS, KneserNey, estimate_discounts
from offerrank.session import session_setting
from offerrank.sources.tables import read_table
from tests.llm.corpus import (
    make_document,
    documents,
    make_documents,
    make_edge_case_rows,
    prose,
    add_extra_columns,
    words_in,
)
from tests.support import as_pandas, assert_same_rows

BEGIN = "<text begins>"
END = "<text ends>"
UNKNOWN = "<unseen word>"


class ReferenceNgramModel:
    def __init__(self, texts, order):
        self.order = order
        self.followers = defaultdict(dict)
        self.discounts = {}
        self.words = Counter(word for text in texts for word in words_in(text))
        self.vocabulary = [*self.words, END, UNKNOWN]
        counts = Counter(ngram for text in texts for ngram in self.grams(text))
        for length in range(order, 0, -1):
            self.discounts[length] = estimate_discounts(
                *map(list(counts.values()).count, (1, 2, 3, 4))
            )
            for ngram, count in counts.items():
                self.followers[ngram[:-1]][ngram[-1]] = count
            counts = Counter(ngram[1:] for ngram in counts)

    def grams(self, text):
        tokens = [*[BEGIN] * (self.order - 1), *words_in(text), END]
        return [
            tuple(tokens[start : start + self.order])
            for start in range(len(tokens) - self.order + 1)
        ]

    def probability(self, ngram):
        if not ngram:
            return 1 / len(self.vocabulary)
        next_word_counts = self.followers[ngram[:-1]]
        lower_order_prob = self.probability(ngram[1:])
        word_discounts = {
            word: self.discounts[len(ngram)][min(count, 3)]
            for word, count in next_word_counts.items()
        }
        discounted_count = next_word_counts.get(ngram[-1], 0) - word_discounts.get(
            ngram[-1], 0
        )
        return (
            (discounted_count + sum(word_discounts.values()) * lower_order_prob)
            / sum(next_word_counts.values())
            if next_word_counts
            else lower_order_prob
        )

    def perplexity(self, text):
        ngrams, words = self.grams(text), words_in(text)
        probabilities = [self.probability(ngram) for ngram in ngrams]
        for position, word in enumerate(words):
            if words[max(position - 2, 0) : position] == [word, word]:
                probabilities.append(1 / max(self.words[word], 1))
        return math.exp(-sum(map(math.log, probabilities)) / len(ngrams))


def compute_perplexities(spark, model, texts):
    docs_df = documents(spark, make_documents(texts))
    text_keys_df = docs_df.select(
        "text", F.xxhash64("text").alias("text_key")
    ).distinct()
    return dict(
        model.perplexities(docs_df)
        .join(text_keys_df, "text_key")
        .select("text", "perplexity")
        .collect()
    )


def test_estimates_discounts_from_counts_of_counts():
    assert list(estimate_discounts(100, 50, 30, 20)) == pytest.approx(
        [0, 0.5, 1.1, 3 - 4 / 3]
    )
    assert (
        tuple(estimate_discounts(5, 0, 1, 1)[1:])
        == tuple(estimate_discounts(9, 1, 9, 1)[1:])
        == DEFAULT_DISCOUNTS
    )


@pytest.mark.parametrize("order", [2, 3, 5])
def test_sharded_perplexities_match_reference_model(spark, order):
    train_texts = [prose(seed, 100) for seed in range(60)] + [None, "", prose(0, 100)]
    texts = [
        prose("new", 300),
        train_texts[0],
        "",
        "one",
        "WOW!! ### 傷🚗 " * 9,
        "bababa " * 400,
    ]
    texts += [f"{i} bababa bababa bababa" for i in range(200)]
    model = KneserNey.fit(documents(spark, make_documents(train_texts)), order)
    reference = ReferenceNgramModel(train_texts, order)
    for ngram in reference.grams(texts[0])[:4]:
        assert sum(
            reference.probability((*ngram[:-1], word)) for word in reference.vocabulary
        ) == pytest.approx(1)
    with session_setting(spark, "spark.sql.shuffle.partitions", "16"):
        perplexities = compute_perplexities(spark, model, texts * 2)
    assert perplexities == pytest.approx(
        {t: reference.perplexity(t) for t in texts}, rel=1e-5
    )


def test_perplexity_is_unaffected_by_batch_sizes_and_empty_shards(spark, monkeypatch):
    monkeypatch.setattr(kneser_ney, "GRAMS_PER_PASS", 4)
    monkeypatch.setattr(kneser_ney, "GRAMS_PER_LANE", 200)
    train_texts = [prose(0, 12)]
    texts = [prose(seed, 12) for seed in range(800)]
    perplexities = compute_perplexities(
        spark, KneserNey.fit(documents(spark, make_documents(train_texts))), texts
    )
    assert perplexities == pytest.approx(
        {t: ReferenceNgramModel(train_texts, 3).perplexity(t) for t in texts}, rel=1e-5
    )


def test_perplexity_depends_on_order_of_rare_words_with_same_shape(spark):
    common_text = " ".join(f"a{i:04}" for i in range(5_000))
    seen_text = "z0001 z0002 z0003"
    reversed_text = "z0003 z0002 z0001"
    model = KneserNey.fit(
        documents(spark, make_documents([common_text] * 4 + [seen_text] * 3))
    )
    perplexities = compute_perplexities(spark, model, [seen_text, reversed_text])
    assert perplexities[reversed_text] > 100 * perplexities[seen_text]


def test_large_vocabulary_keeps_exact_word_counts(spark):
    words = [f"w{i:06}" for i in range(270_000)]
    train_texts = [" ".join(words)] * 3 + [f"{word} w800000" for word in words[:3]]
    in_vocab_text = "unseen w800000 unseen"
    out_of_vocab_text = "unseen w900000 unseen"
    perplexities = compute_perplexities(
        spark,
        KneserNey.fit(documents(spark, make_documents(train_texts))),
        [in_vocab_text, out_of_vocab_text],
    )
    assert perplexities[in_vocab_text] < perplexities[out_of_vocab_text]
    reference = ReferenceNgramModel(train_texts, 3)
    assert perplexities == pytest.approx(
        {text: reference.perplexity(text) for text in perplexities}, rel=1e-5
    )


def test_rejects_scrambled_and_repetitive_text_but_keeps_short_prose(spark):
    rng = random.Random(3)
    clean_rows = make_documents(
        prose(f"new {i}", n_words) for i in range(40) for n_words in (10, 30, 300)
    )
    scrambled_text = "".join(
        rng.choice(string.ascii_lowercase) if char.isalpha() else char
        for char in prose("a")
    )
    repetitive_text = " ".join(
        word for word in prose("b", 9).split() for _ in range(15)
    )
    fluency_filter = FluencyFilter.fit(
        documents(spark, make_documents(map(prose, range(400))))
    )
    filtered_df = fluency_filter.drop_rejected(
        documents(
            spark, clean_rows + make_documents([scrambled_text, repetitive_text], 500)
        )
    )
    assert_same_rows(filtered_df, add_extra_columns(clean_rows))


def test_applies_per_language_thresholds_after_save_and_load(spark, tmp_path):
    def make_low_entropy_text(seed):
        return " ".join(random.Random(seed).choices(["la", "di", "da"], k=100))

    train_rows = [make_document(n, prose(n), "en") for n in range(200)] + [
        make_document(n, make_low_entropy_text(n), None) for n in range(200)
    ]
    FluencyFilter.fit(
        documents(spark, train_rows), held_out=0.25, min_documents=20
    ).save(spark, str(tmp_path))
    fluency_filter = FluencyFilter.load(spark, str(tmp_path))
    accepted_rows = [
        make_document(1, prose("a"), "en"),
        make_document(2, make_low_entropy_text("b"), None),
        *[make_document(None, prose("c"), "unseen")] * 2,
    ]
    rejected_rows = [
        make_document(1, prose("d"), None),
        make_document(3, prose("e").upper()),
        make_document(4, " "),
        make_document(None, None),
    ]
    assert_same_rows(
        fluency_filter.drop_rejected(documents(spark, accepted_rows + rejected_rows)),
        add_extra_columns(accepted_rows),
    )
    assert fluency_filter.verdicts(documents(spark, [])).isEmpty()


def test_empty_training_set_keeps_all_non_blank_edge_case_rows(
    spark, without_broadcasts
):
    rows = make_edge_case_rows()
    filtered_df = FluencyFilter.fit(documents(spark, [])).drop_rejected(
        documents(spark, rows)
    )
    assert_same_rows(
        filtered_df, add_extra_columns(row for row in rows if words_in(row[1]))
    )


def test_fluency_job_agrees_with_quality_labels(spark, medium_dir):
    verdicts_df = jobs.fluency_verdicts(spark, medium_dir).join(
        read_table(spark, medium_dir, jobs.LABELS), "doc_id"
    )
    keep_rate = as_pandas(verdicts_df).groupby("quality").kept.mean()
    assert keep_rate[1] > 0.98 and keep_rate[0] < 0.3
