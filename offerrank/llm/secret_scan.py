"""Detect and redact credentials. High-recall regexes extract candidates, and a random forest filters false positives.

Features cover a candidate's length, character class transitions, dictionary coverage, document path and surrounding
text. The forest is compiled to SQL, so a scan is a single projection with no shuffle and no Python UDFs.
"""

import re
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from itertools import groupby

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerrank.functions.values import sql_double, sql_text
from offerrank.llm.forest_sql import fit_forest, probability_sql
from offerrank.llm.frames import (
    ROW_COLUMN,
    TEXT_SQL,
    packed,
    store,
    deterministic_uniform_sql,
    unpacked,
)
from offerrank.sources.files import read_json, write_json

REDACTION_PLACEHOLDER = "[SECRET]"
CONTEXT_CHARS = 40
SHORTEST_WORD, LONGEST_WORD = 4, 12

# Variable names that typically hold credentials, and the public prefixes of common key formats.
CREDENTIAL_NAMES = "password|passwd|passphrase|pwd|secret|token|key|credentials?|auth"
KEY_PREFIXES = "AKIA|ASIA|AIza|gh[pousr]_|github_pat_|glpat-|xox[abprs]-|[sr]k_live_|sk-|npm_|hf_|eyJ|-----BEGIN"

_VALUE_DELIMITERS = r"""\s"'`,;"""
CANDIDATE_PATTERN = "(?<![A-Za-z0-9_])(?:{})".format(
    "|".join(
        (
            r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[A-Za-z0-9+/=\s\\]*+-----END [A-Z ]{0,20}PRIVATE KEY-----",
            r"eyJ[\w-]{8,1024}+\.[\w-]{8,}+\.[\w-]{8,}+",
            # Run the cheap lookbehind first so that most words skip the expensive ones.
            rf"""(?<=[=:] ?["']?)(?:(?<=://[^\s:/@]{{1,40}}:)[^\s@/]{{4,128}}+(?=@)"""
            rf"""|(?<=(?i:{CREDENTIAL_NAMES})["']? {{0,2}}[=:] ?["']?)[^{_VALUE_DELIMITERS}]{{5,}}[^{_VALUE_DELIMITERS}.])""",
            r"[A-Za-z0-9][\w+/-]{15,}+(?:={1,2}+(?![\w\"']))?",
        )
    )
)

_CONTEXT_SQL = "concat(c.before, ' ', c.after)"
# Binary features of a candidate's value and context, as (SQL expression to match, regex).
_REGEX_FEATURES = {
    "key_prefix": ("c.value", f"(?<![A-Za-z0-9])(?:{KEY_PREFIXES})"),
    "placeholder": (
        "c.value",
        r"(?i)example|your|change_?me|dummy|redacted|secret|password|xxxx|\*{4}|^[$<{%\[]|\(",
    ),
    "hexadecimal": ("c.value", "^[0-9a-fA-F-]+$"),
    "named_credential": (
        "c.before",
        rf"""(?i)(?:(?:{CREDENTIAL_NAMES})["']? *[=:]|bearer|://[^\s:/@]+:) *["']?$""",
    ),
    "named_identifier": (
        "c.before",
        r"(?i)(?:commit|sha\d*|md5|checksum|digest|hash|etag|uuid|[\W_]id|version)\W*$",
    ),
    "example_nearby": (
        _CONTEXT_SQL,
        r"(?i)(?<![\w.@])(?:example|sample|dummy|fake|placeholder)(?![\w.])",
    ),
    "example_path": (
        "c.path",
        r"(?i)(?<![a-z])(?:tests?|examples?|samples?|docs?|fixtures?|readme)(?![a-z])",
    ),
    "settings_path": (
        "c.path",
        r"(?i)\.env|config|settings|credentials|secrets|deploy",
    ),
}
_NUMERIC_FEATURES = (
    "length",
    "transitions",
    "variety",
    "digits",
    "capitals",
    "signs",
    "dictionary_coverage",
)
FEATURES = (*_NUMERIC_FEATURES, *_REGEX_FEATURES)

_PREFIX_SUM_BLOCK_SIZE = 256


def build_corpus_dictionary(docs: DataFrame, size: int = 5_000) -> list[str]:
    """Return the top ``size`` lowercase words by document frequency (minimum 2), breaking ties alphabetically."""
    pattern = f"(?<![A-Za-z0-9])[a-z]{{{SHORTEST_WORD},{LONGEST_WORD}}}+(?![A-Za-z0-9])"
    words = docs.selectExpr(
        f"explode_outer(array_distinct(regexp_extract_all({TEXT_SQL}, '{pattern}', 0))) AS word"
    )
    doc_counts = words.groupBy("word").count().filter("word IS NOT NULL AND count > 1")
    return [row.word for row in doc_counts.orderBy(F.desc("count"), "word").head(size)]


def extract_finding_features(
    findings: DataFrame, dictionary: Sequence[str]
) -> DataFrame:
    """Return ``label`` and the ``FEATURES`` of labelled findings. Null contexts and paths are treated as empty."""
    fields = ", ".join(
        f"coalesce({name}, '') AS {name}"
        for name in ("value", "before", "after", "path")
    )
    candidates = findings.selectExpr(
        "DOUBLE(is_secret) AS label", f"array(struct({fields})) AS candidates"
    )
    return candidates.selectExpr(
        "label", f"inline(transform(candidates, c -> {_features_sql(dictionary)}))"
    )


@dataclass(frozen=True)
class SecretScanner:
    """Secret detector with a word ``dictionary`` and a fitted ``forest``: SQL over a struct ``f`` of ``FEATURES``."""

    dictionary: list[str]
    forest: str
    threshold: float = 0.5

    @classmethod
    def fit(
        cls,
        findings: DataFrame,
        dictionary: Sequence[str],
        num_trees: int = 20,
        max_depth: int = 8,
        max_findings: int = 200_000,
    ) -> "SecretScanner":
        """Train on findings with a ``value``, the text ``before`` and ``after`` it, its ``path`` and ``is_secret``.

        Larger inputs are downsampled to about ``max_findings`` rows. Rows without a value or label are ignored, and
        ValueError is raised if no rows remain.
        """
        valid_findings = findings.filter("value != '' AND is_secret IS NOT NULL")
        if not (count := valid_findings.count()):
            raise ValueError("A secret scanner needs labelled findings to learn from")
        sample = valid_findings.filter(
            F.expr(deterministic_uniform_sql("value", "before", "after", "path"))
            < max_findings / count
        )
        forest = fit_forest(
            store(extract_finding_features(sample, dictionary)),
            FEATURES,
            num_trees,
            max_depth,
        )
        return cls(
            list(dictionary),
            probability_sql(
                findings.sparkSession, forest, [f"f.{name}" for name in FEATURES]
            ),
        )

    def scan(self, docs: DataFrame, path: str = "source") -> DataFrame:
        """Return ``doc_id``, ``n_candidates``, the detected ``secrets`` and the redacted ``text`` for every row.

        Each secret is replaced with ``REDACTION_PLACEHOLDER`` and reported as a span of the original text, in code
        points, with a score of at least ``threshold``. Its value is never returned. ``path`` is a SQL expression for
        the document's source path. Null text stays null.
        """
        return self._scanned(docs, path).selectExpr(
            f"{ROW_COLUMN}.doc_id",
            "BIGINT(size(values)) AS n_candidates",
            "secrets",
            "redacted AS text",
        )

    def redact(self, docs: DataFrame, path: str = "source") -> DataFrame:
        """Return all rows and columns of ``docs``, with ``text`` redacted as in ``scan``."""
        return unpacked(
            self._scanned(docs, path).select(
                F.col(ROW_COLUMN).withField("text", F.col("redacted")).alias(ROW_COLUMN)
            )
        )

    def save(self, spark: SparkSession, path: str) -> None:
        write_json(spark, path, asdict(self))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "SecretScanner":
        return cls(**read_json(spark, path))

    def _scanned(self, docs: DataFrame, path: str) -> DataFrame:
        """Split each text into candidate ``values`` and the surrounding ``gaps``, then score, redact and rejoin."""
        is_secret_sql = f"get(scores, at) >= {sql_double(self.threshold)}"
        # A long variable name is itself a candidate, so the left context must include the previous candidate.
        before_sql = f"right(concat_ws('', get(gaps, at - 1), get(values, at - 1), gaps[at]), {CONTEXT_CHARS})"
        after_sql = f"left(gaps[at + 1], {CONTEXT_CHARS})"
        candidates_sql = f"transform(values, (value, at) -> struct(value, {before_sql} AS before, {after_sql} AS after, path))"
        replacement_sql = (
            f"IF({is_secret_sql}, {sql_text(REDACTION_PLACEHOLDER)}, get(values, at))"
        )
        span_sql = f"struct({_prefix_sum_sql('at + 1')} AS stop, length(value) AS size, scores[at] AS score)"
        derived_columns = {
            "scores": f"transform(transform({candidates_sql}, c -> {_features_sql(self.dictionary)}), f -> {self.forest})",
            "sizes": "transform(values, (value, at) -> length(gaps[at]) + length(value))",
            "block_sums": f"transform(sequence(0, size(sizes), {_PREFIX_SUM_BLOCK_SIZE}), at -> {_slice_sum_sql('sizes', 'at', _PREFIX_SUM_BLOCK_SIZE)})",
        }
        df = (
            packed(
                docs,
                text=F.expr(TEXT_SQL),
                path=F.expr(f"coalesce(STRING({path}), '')"),
            )
            .withColumn(
                "values", F.regexp_extract_all("text", F.lit(CANDIDATE_PATTERN), 0)
            )
            .withColumn(
                "gaps",
                F.when(
                    F.size("values") > 0, F.split("text", CANDIDATE_PATTERN)
                ).otherwise(F.array("text")),
            )
        )
        for name, sql in derived_columns.items():
            # The single-element explode stops the optimizer from inlining the array into a lambda and recomputing it.
            df = df.withColumn(name, F.expr(f"explode(array({sql}))"))
        return df.selectExpr(
            "*",
            f"""transform(array_compact(transform(values, (value, at) -> IF({is_secret_sql}, {span_sql}, NULL))),
                          s -> struct(s.stop - s.size AS start, s.stop AS stop, s.score AS score)) AS secrets""",
            f"""IF({ROW_COLUMN}.text IS NULL, NULL,
                   array_join(transform(gaps, (gap, at) -> concat_ws('', gap, {replacement_sql})), '')) AS redacted""",
        )


def _slice_sum_sql(array: str, offset: str | int, count: str | int) -> str:
    return f"aggregate(slice({array}, {offset} + 1, {count}), 0, (total, term) -> total + term)"


def _prefix_sum_sql(count: str) -> str:
    """Build SQL that sums the first ``count`` sizes. Precomputed block sums keep this cheap on texts with many keys."""
    full_blocks = f"INT(({count}) DIV {_PREFIX_SUM_BLOCK_SIZE})"
    remainder = f"({count}) % {_PREFIX_SUM_BLOCK_SIZE}"
    return f"{_slice_sum_sql('block_sums', 0, full_blocks)} + {_slice_sum_sql('sizes', f'{full_blocks} * {_PREFIX_SUM_BLOCK_SIZE}', remainder)}"


def _features_sql(dictionary: Sequence[str]) -> str:
    """Build SQL for the ``FEATURES`` struct of a candidate ``c``."""

    def match_ratio_sql(pattern: str) -> str:
        return f"regexp_count(c.value, '{pattern}') / length(c.value)"

    features = {
        "length": "length(c.value)",
        "transitions": match_ratio_sql("[a-z]+|[A-Z]+|[0-9]+|[^A-Za-z0-9]+"),
        "variety": "size(array_distinct(split(c.value, ''))) / least(length(c.value), 32)",
        "digits": match_ratio_sql("[0-9]"),
        "capitals": match_ratio_sql("[A-Z]"),
        "signs": match_ratio_sql("[^A-Za-z0-9]"),
        "dictionary_coverage": f"{_dictionary_coverage_sql(dictionary)} / length(c.value)",
    } | {
        name: f"{input_sql} RLIKE {sql_text(pattern)}"
        for name, (input_sql, pattern) in _REGEX_FEATURES.items()
    }
    return f"struct({', '.join(f'DOUBLE({features[name]}) AS {name}' for name in FEATURES)})"


def _build_trie_pattern(words: Sequence[str]) -> str:
    """Build a trie-structured regex that matches the longest of ``words``, which must be sorted."""
    branches = [
        first_char and first_char + _build_trie_pattern([word[1:] for word in group])
        for first_char, group in groupby(words, lambda word: word[:1])
    ]
    return branches[0] if len(branches) == 1 else f"(?:{'|'.join(reversed(branches))})"


def _dictionary_coverage_sql(dictionary: Sequence[str]) -> str:
    """Build SQL that counts a candidate's letters covered by the longest dictionary match at each position.

    The words are combined into one regex because thousands of literals would be memory-intensive to parse and plan.
    """
    words = filter(
        re.compile(f"[a-z]{{{SHORTEST_WORD},{LONGEST_WORD}}}").fullmatch, dictionary
    )
    longest_matches_sql = f"regexp_extract_all(lower(c.value), '(?s)(?=({_build_trie_pattern(sorted({'', *words}))})).', 1)"
    return f"""aggregate(
        transform({longest_matches_sql}, word -> length(word)),
        struct(0 AS covered, 0 AS ahead),
        (seen, n) -> struct(seen.covered + INT(greatest(seen.ahead, n) > 0) AS covered,
                            greatest(seen.ahead, n, 1) - 1 AS ahead)
    ).covered"""
