"""Test mixture sampling by raking (iterative proportional fitting): marginals, factorization and sampled rows."""

import random

import numpy as np
import pytest

from offerrank.llm import jobs
from offerrank.llm.mixing import Margin, MixtureSpec
from tests.llm.corpus import (
    make_document,
    documents,
    make_edge_case_rows,
    add_extra_columns,
    words_in,
)
from tests.support import as_pandas, as_tuples, assert_same_rows

TARGETS = {
    "source": {"web": 0.4, "books": 0.35, "code": 0.25},
    "lang": {"en": 0.6, "de": 0.4},
    "topic": {"law": 0.5, "art": 0.5},
}


def make_correlated_rows():
    rng, rows = random.Random(5), []
    for doc_id in range(6_000):
        source = rng.choices(["web", "books", "code", "spam"], [6, 2, 2, 1])[0]
        lang = "en" if rng.random() < (0.8 if source == "web" else 0.5) else "de"
        topic = "law" if rng.random() < (0.7 if lang == "de" else 0.3) else "art"
        rows.append(
            make_document(
                doc_id,
                f"{topic} " * rng.randint(5, 60 if source == "books" else 20),
                lang,
                source,
            )
        )
    return rows


def test_probabilities_match_target_marginals_and_factorize_by_level(spark):
    margins = [
        Margin("source", "source", TARGETS["source"] | {"absent": 9.0}),
        Margin("lang", "lang", TARGETS["lang"]),
        Margin("topic", "left(text, 3)", TARGETS["topic"]),
    ]
    mixture = MixtureSpec(margins, token_share=0.2, tolerance=1e-4)
    decisions_df = mixture.decisions(documents(spark, make_correlated_rows()))
    decisions = as_pandas(decisions_df)
    token_budget = 0.2 * decisions.n_tokens.sum()
    for report_row in mixture.report(decisions_df).collect():
        level_rows = decisions[decisions[report_row.margin] == report_row.level]
        assert report_row.target_tokens == pytest.approx(
            token_budget * TARGETS[report_row.margin].get(report_row.level, 0)
        )
        assert (level_rows.n_tokens * level_rows.probability).sum() == pytest.approx(
            report_row.target_tokens, rel=1e-3
        )
        assert (
            level_rows[level_rows.sampled].n_tokens.sum()
            == report_row.sampled_tokens
            == pytest.approx(report_row.target_tokens, rel=0.15)
        )
    log_probs = np.log(
        decisions[decisions.source != "spam"]
        .groupby(list(TARGETS))
        .probability.first()
        .to_numpy()
    ).reshape(3, 2, 2)
    assert all(np.ptp(np.diff(log_probs, axis=axis)) < 1e-9 for axis in (1, 2))


def test_undersized_level_is_fully_sampled(spark):
    rows = [
        make_document(doc_id, "a b", source="rare" if doc_id < 5 else "web")
        for doc_id in range(100)
    ]
    decisions_df = MixtureSpec([Margin("source", "source", exponent=0)]).decisions(
        documents(spark, rows)
    )
    assert_same_rows(
        decisions_df.select("source", "probability").distinct(),
        [("rare", 1.0), ("web", 25 / 95)],
    )


def test_sampling_edge_case_rows_is_independent_of_partitioning(
    spark, without_broadcasts
):
    rows = make_edge_case_rows()
    mixture = MixtureSpec(max_sweeps=1)
    decisions = as_pandas(mixture.decisions(documents(spark, rows, partitions=1)))
    assert sorted(decisions.n_tokens) == sorted(len(words_in(row[1])) for row in rows)
    assert (
        (decisions.probability > 0) == (decisions.n_tokens > 0)
    ).all() and decisions.probability.max() <= 1
    sample = as_tuples(mixture.sample(documents(spark, rows, partitions=4)))
    assert sorted(len(words_in(row[1])) for row in sample) == sorted(
        decisions[decisions.sampled].n_tokens
    )
    assert sample and set(sample) <= set(add_extra_columns(rows))


def test_empty_input_returns_no_rows(spark):
    assert MixtureSpec().sample(documents(spark, [])).isEmpty()


def test_invalid_mixture_config_raises():
    with pytest.raises(ValueError, match="token_share"):
        MixtureSpec(token_share=1.5)
    with pytest.raises(ValueError, match="negative"):
        Margin("lang", "lang", {"en": -1})


def test_mixture_job_halves_tokens_and_flattens_language_distribution(
    spark, medium_dir
):
    decisions = as_pandas(jobs.mixture_decisions(spark, medium_dir))
    weights = decisions.groupby("lang").n_tokens.sum() ** 0.7
    expected_tokens = (
        (decisions.n_tokens * decisions.probability).groupby(decisions.lang).sum()
    )
    np.testing.assert_allclose(
        expected_tokens,
        decisions.n_tokens.sum() / 2 * weights / weights.sum(),
        rtol=0.01,
    )
