"""Test quality rule signals against a plain Python reference, and the per-group thresholds."""

from collections import Counter

from offerrank.llm import jobs
from offerrank.llm.quality_rules import filter_by_quality_rules, evaluate_quality_rules
from offerrank.llm.quality_rules_sql import QUALITY_RULES_SQL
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
from tests.support import as_pandas, as_tuples, assert_matches_sql, assert_same_rows

BASE_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def compute_reference_counts(doc_id, text, *_):
    words = words_in(text)
    lines = [line for line in (text or "").split("\n") if words_in(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    n_repeat_words = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(8)
        }
    )
    n_symbols = sum(map((text or "").count, "#*$%&|<>"))
    base_failed = len(words) < 20 or 100 * n_repeat_words > 30 * len(words)
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def make_text_with_markup(seed):
    return prose(seed).replace(". ", ". ## ")


def test_counts_match_reference_on_edge_case_rows(spark, without_broadcasts):
    text_at_threshold = f"{prose(1, 15)} {prose(2, 70)} {prose(1, 15)}"
    repetitive_texts = [
        "a " * 8,
        "a " * 9,
        "a b\n \na b\n \na b\r\n\n",
        text_at_threshold,
        text_at_threshold.split(" ", 20)[-1],
        prose(3, 30_000) * 2,
    ]
    rows = make_edge_case_rows() + make_documents(
        [*repetitive_texts, make_text_with_markup(1), prose(4, 19), prose(4, 20)]
    )
    verdicts_df = evaluate_quality_rules(documents(spark, rows))
    assert_same_rows(
        verdicts_df.select(*BASE_COLUMNS),
        [compute_reference_counts(*row) for row in rows],
    )
    assert verdicts_df.where("kept IS NULL OR base_failed AND kept").isEmpty()


def test_thresholds_are_per_source_with_fallback_for_small_groups(spark):
    baseline_rows = [make_document(i, prose(i), "en", "news") for i in range(300)]
    baseline_rows += [
        make_document(300 + i, make_text_with_markup(i), "de", None) for i in range(60)
    ]
    passing_rows = [make_document(400, make_text_with_markup("a"), "de", "small")]
    failing_rows = [
        make_document(401, make_text_with_markup("a"), "en", "news"),
        make_document(400, make_text_with_markup("b"), None, "small"),
    ]
    failing_rows += [
        make_document(402, prose("c").upper(), "de", None),
        make_document(403, prose("d").replace(" ", "", 80)),
    ]
    assert_same_rows(
        filter_by_quality_rules(
            documents(spark, baseline_rows + passing_rows + failing_rows)
        ),
        add_extra_columns(baseline_rows + passing_rows),
    )


def test_input_without_valid_text_returns_no_rows(spark):
    assert evaluate_quality_rules(documents(spark, [])).isEmpty()
    assert filter_by_quality_rules(
        documents(spark, make_documents([None, "", "short"]))
    ).isEmpty()


def test_verdicts_match_reference_sql(spark, medium_dir, tmp_path):
    docs_df = documents(
        spark,
        as_tuples(read_table(spark, medium_dir, jobs.DOCUMENTS))
        + make_edge_case_rows(),
    )
    docs_df.write.parquet(f"{tmp_path}/{jobs.DOCUMENTS}.parquet")
    assert_matches_sql(
        jobs.quality_rule_verdicts(spark, str(tmp_path)),
        str(tmp_path),
        QUALITY_RULES_SQL,
    )


def test_quality_rules_job_matches_reference_counts_and_labels(spark, medium_dir):
    verdicts_df = jobs.quality_rule_verdicts(spark, medium_dir)
    expected = [
        compute_reference_counts(*row)
        for row in as_tuples(read_table(spark, medium_dir, jobs.DOCUMENTS))
    ]
    assert_same_rows(verdicts_df.select(*BASE_COLUMNS), expected)
    labelled_verdicts = as_pandas(
        verdicts_df.where("NOT base_failed").join(
            read_table(spark, medium_dir, jobs.LABELS), "doc_id"
        )
    )
    keep_rate = labelled_verdicts.groupby("quality").kept.mean()
    assert keep_rate[1] > 0.98 and keep_rate[0] < 0.1
