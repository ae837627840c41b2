"""Rule-based quality filtering with adaptive limits per language and source, using only SQL functions.

Quality signals are computed in a single pass over the texts. Quantile sketches of the signals per language and source
determine each group's limits, which are joined back to the documents. Groups with too few documents fall back to the
merged sketches of their language, or of the whole corpus.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerrank.functions.values import content_hash_sql, sql_double, sql_text
from offerrank.llm import sketches
from offerrank.llm.frames import (
    DOC_KEY_SQL,
    lookup_join,
    store,
    select_texts,
    exclude_documents,
    split_words_sql,
)

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
REPEAT_WINDOW = 8
COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_capitals",
)

_FAILS_BASE_RULES = (
    f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words"
)


@dataclass(frozen=True)
class QualityRule:
    """An outlier check of a signal, given as SQL over ``COUNT_COLUMNS``, against the quartiles of its group.

    Each limit lies a multiple of the interquartile range (IQR) beyond a quartile, but at least ``slack`` beyond it:
    most signals are 0 in most documents, and a single stray symbol should not fail the rule. Only ``two_sided`` rules
    have a lower limit.
    """

    name: str
    signal: str
    slack: float
    two_sided: bool = False


QUALITY_RULES = (
    QualityRule("word_length", "word_chars / n_words", slack=2.0, two_sided=True),
    QualityRule("symbols", "n_symbols / n_words", slack=0.05),
    QualityRule("capitals", "n_capitals / word_chars", slack=0.15),
    QualityRule("repeated_lines", "n_dup_lines / n_lines", slack=0.35),
    QualityRule("repeated_words", "n_repeat_words / n_words", slack=0.25),
)


def compute_text_counts(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``doc_key``, ``lang``, ``source`` and the ``COUNT_COLUMNS`` for every row.

    ``word_chars`` counts code points in words and ``n_symbols`` counts the characters ``#*$%&|<>``. ``n_lines`` counts
    non-blank lines and ``n_dup_lines`` those that duplicate an earlier line. ``n_repeat_words`` counts the words covered
    by windows of ``REPEAT_WINDOW`` words that occur more than once. All counts are 0 for null or blank text.
    """
    passthrough_cols = ("doc_id", "doc_key", "lang", "source")
    tokenized_df = select_texts(
        docs,
        f"{DOC_KEY_SQL} AS doc_key",
        "STRING(lang) AS lang",
        "STRING(source) AS source",
    ).selectExpr(
        "*",
        f"{split_words_sql('text')} AS words",
        r"filter(split(text, '\n'), line -> line RLIKE r'[^\x20\x09-\x0D]') AS lines",
    )
    starts_sql = f"IF(size(words) < {REPEAT_WINDOW}, array(), sequence(1, size(words) - {REPEAT_WINDOW - 1}))"
    hashed_df = tokenized_df.selectExpr(
        "*",
        "transform(words, word -> xxhash64(word)) AS hashes",
        f"{starts_sql} AS starts",
    )
    # Reference ``hashes`` twice, or the optimizer would inline it into the lambda and recompute it for every window.
    windows_sql = f"IF(size(hashes) = 0, array(), transform(starts, at -> xxhash64(slice(hashes, at, {REPEAT_WINDOW}))))"
    count_exprs = {
        "n_words": "size(words)",
        "word_chars": "length(array_join(words, ''))",
        "n_symbols": "regexp_count(text, '[#*$%&|<>]')",
        "n_dup_lines": "size(lines) - size(array_distinct(lines))",
        "n_repeat_words": _repeated_word_count_sql("ordered"),
        "n_lines": "size(lines)",
        "n_capitals": r"regexp_count(text, r'\p{Lu}')",
    }
    sorted_windows_sql = "IF(size(array_distinct(windows)) = size(windows), array(), sort_array(arrays_zip(windows, starts)))"
    return (
        hashed_df.selectExpr("*", f"{windows_sql} AS windows")
        .selectExpr("*", f"{sorted_windows_sql} AS ordered")
        .selectExpr(
            *passthrough_cols,
            *(f"BIGINT({count_exprs[name]}) AS {name}" for name in COUNT_COLUMNS),
        )
    )


def build_signal_sketches(
    counts_df: DataFrame, rules: Sequence[QualityRule] = QUALITY_RULES
) -> DataFrame:
    """Build one quantile sketch per ``lang``, ``source`` and ``rule`` from the documents that pass the base rules."""
    signals_sql = ", ".join(
        f"{sql_text(rule.name)}, DOUBLE({rule.signal})" for rule in rules
    )
    valid_df = counts_df.filter(f"NOT ({_FAILS_BASE_RULES})")
    unpivoted_df = valid_df.selectExpr(
        "lang", "source", f"stack({len(rules)}, {signals_sql}) AS (rule, value)"
    )
    return sketches.build_quantile_sketch(
        unpivoted_df, ["lang", "source", "rule"], "value"
    )


def compute_adaptive_limits(
    sketches_df: DataFrame,
    rules: Sequence[QualityRule] = QUALITY_RULES,
    iqr_multiplier: float = 3.0,
    min_documents: int = 50,
) -> DataFrame:
    """Return each rule's ``<name>_low`` and ``<name>_high`` limits per ``lang`` and ``source``.

    Limits lie ``iqr_multiplier`` interquartile ranges beyond the quartiles. The quartiles come from the most specific
    level (group, language or corpus) that has at least ``min_documents`` documents.
    """

    def compute_quartiles(level_name: str, *group_cols: str) -> DataFrame:
        keys = [*group_cols, "rule"]
        estimates_df = sketches.estimate_quantiles(
            sketches.merge(sketches_df, keys), keys, q1=0.25, q3=0.75
        )
        has_min_documents = f"n_values >= {min_documents if group_cols else 0}"
        quartile_exprs = (
            f"IF({has_min_documents}, {quartile}, NULL) AS {level_name}_{quartile}"
            for quartile in ("q1", "q3")
        )
        return estimates_df.selectExpr(*keys, *quartile_exprs)

    levels_df = store(compute_quartiles("group", "lang", "source"))
    for level_name, group_cols in (("language", ["lang"]), ("corpus", [])):
        join_key = F.expr(content_hash_sql([*group_cols, "rule"]))
        fallback_df = store(
            compute_quartiles(level_name, *group_cols)
            .withColumn("level", join_key)
            .drop(*group_cols, "rule")
        )
        levels_df = lookup_join(
            levels_df.withColumn("level", join_key), fallback_df, "level"
        )
    quartiles_df = levels_df.selectExpr(
        "*",
        *(
            f"coalesce(group_{q}, language_{q}, corpus_{q}) AS {q}"
            for q in ("q1", "q3")
        ),
    )
    limit_exprs = []
    for rule in rules:
        margin = f"greatest({sql_double(iqr_multiplier)} * (q3 - q1), {sql_double(rule.slack)})"
        rule_filter = f"FILTER (WHERE rule = {sql_text(rule.name)})"
        limit_exprs.append(
            F.expr(
                f"min({f'q1 - {margin}' if rule.two_sided else '0D'}) {rule_filter} AS {rule.name}_low"
            )
        )
        limit_exprs.append(
            F.expr(f"max(q3 + {margin}) {rule_filter} AS {rule.name}_high")
        )
    return quartiles_df.groupBy("lang", "source").agg(*limit_exprs)


def evaluate_quality_rules(
    docs: DataFrame,
    rules: Sequence[QualityRule] = QUALITY_RULES,
    iqr_multiplier: float = 3.0,
    min_documents: int = 50,
) -> DataFrame:
    """Return the output of ``compute_text_counts`` with ``base_failed``, ``broken_rules`` (rule names) and ``kept``.

    A document fails the base rules if it has fewer than ``MIN_WORDS`` words (including null and empty texts) or if more
    than ``MAX_REPEAT_PERCENT`` percent of its words are in repeated windows; the other rules are then skipped. Limits
    are inclusive. A null language or source forms its own group.
    """
    counts_df = store(compute_text_counts(docs))
    limits_df = compute_adaptive_limits(
        store(build_signal_sketches(counts_df, rules)),
        rules,
        iqr_multiplier,
        min_documents,
    )
    join_key = F.expr(content_hash_sql(["lang", "source"]))
    group_limits_df = store(
        limits_df.withColumn("group", join_key).drop("lang", "source")
    )
    checks_sql = ", ".join(
        f"IF({rule.signal} NOT BETWEEN {rule.name}_low AND {rule.name}_high, {sql_text(rule.name)}, NULL)"
        for rule in rules
    )
    return lookup_join(
        counts_df.withColumn("group", join_key), group_limits_df, "group", "left"
    ).selectExpr(
        *counts_df.columns,
        f"{_FAILS_BASE_RULES} AS base_failed",
        f"IF(base_failed, array(), array_compact(array({checks_sql}))) AS broken_rules",
        "NOT base_failed AND size(broken_rules) = 0 AS kept",
    )


def filter_by_quality_rules(
    docs: DataFrame,
    rules: Sequence[QualityRule] = QUALITY_RULES,
    iqr_multiplier: float = 3.0,
    min_documents: int = 50,
) -> DataFrame:
    """Return the rows of ``docs`` that ``evaluate_quality_rules`` marks as ``kept``."""
    return exclude_documents(
        docs,
        evaluate_quality_rules(docs, rules, iqr_multiplier, min_documents).filter(
            "NOT kept"
        ),
    )


def _repeated_word_count_sql(sorted_windows: str) -> str:
    """Return SQL that counts the words covered by repeated windows, given (window, start) pairs sorted by window."""
    is_duplicate = f"pair.windows IN (get({sorted_windows}, at - 1).windows, get({sorted_windows}, at + 1).windows)"
    return f"""aggregate(
        sort_array(filter({sorted_windows}, (pair, at) -> {is_duplicate}).starts),
        named_struct('words', 0, 'last', {-REPEAT_WINDOW}),
        (seen, start) -> named_struct('words', seen.words + least({REPEAT_WINDOW}, start - seen.last), 'last', start)
    ).words"""
