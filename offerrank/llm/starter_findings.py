"""Synthetic labelled findings for bootstrapping a secret scanner until a team has its own reviewed findings.

All values are synthetic and none is a working credential. Secrets follow the public formats of real credentials.
Negative examples are typical false positives of regex scanners: digests, ids, numbers, long words, paths and
placeholders.

A value in a secret format is also labelled negative if it is in a test or documentation path and nearby text marks it
as an example. Neither signal is sufficient alone, because real keys leak into tests and appear next to such words.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerrank.functions.values import typed_literal, sql_text
from offerrank.llm.frames import store
from offerrank.llm.secret_scan import (
    CONTEXT_CHARS,
    REDACTION_PLACEHOLDER,
    SecretScanner,
    build_corpus_dictionary,
)

_FALLBACK_WORDS = (
    "account",
    "between",
    "content",
    "default",
    "general",
    "message",
    "service",
    "value",
)

# Text that immediately precedes a value.
_ASSIGNMENT_PREFIXES = (
    "password=",
    "password: ",
    'token = "',
    "API_KEY=",
    '"secret": "',
    "pwd='",
    "auth_token: ",
    "KEY = ",
)
_CONNECTION_PREFIXES = ("Authorization: Bearer ", "postgres://admin:")
_IDENTIFIER_PREFIXES = (
    "commit ",
    "sha256: ",
    "checksum=",
    'etag: "',
    "request_id=",
    "uuid ",
    "md5 ",
)
_PROSE_PREFIXES = ("", "", "", '"', "(", "| ", "\n")

_PLAIN_PATHS = ("", "web", "forum", "src/app.py")
_CONFIG_PATHS = (".env", "deploy/config.yml")
_EXAMPLE_PATHS = ("docs/setup.md", "tests/fixtures.json")
_EXAMPLE_WORDS = ("example", "sample", "dummy", "fake", "placeholder")
# (paths, whether a nearby word marks the value as an example, whether a secret in this context is real)
_CONTEXT_SCENARIOS = (
    *[(_PLAIN_PATHS, False, True)] * 3,
    (_CONFIG_PATHS, False, True),
    (_EXAMPLE_PATHS, False, True),
    (_PLAIN_PATHS + _CONFIG_PATHS, True, True),
    *[(_EXAMPLE_PATHS, True, False)] * 2,
)


def _random_choice_sql(options: Sequence[str], salt: str) -> str:
    return f"array({', '.join(map(sql_text, options))})[pmod(hash(id, '{salt}'), {len(options)})]"


def _random_length_prefix_sql(source_col: str, min_length: int, max_length: int) -> str:
    return f"left({source_col}, {min_length} + pmod(hash(id, 'size'), {max_length - min_length + 1}))"


_KEY_PREFIX_SQL = _random_choice_sql(
    ("ghp_", "gho_", "sk_live_", "xoxb-", "AIza", "glpat-", "hf_", "sk-", "npm_"),
    "prefix",
)
_UUID_SQL = r"regexp_replace(left(hex, 32), '(.{8})(.{4})(.{4})(.{4})', '$1-$2-$3-$4-')"
_PLACEHOLDER_VALUES = (
    "changeme",
    "xxxxxxxxxxxx",
    "********",
    "<your-token>",
    "YOUR_API_KEY",
    "${DB_PASSWORD}",
    REDACTION_PLACEHOLDER,
)
_PRIVATE_KEY_SQL = "concat('-----BEGIN PRIVATE KEY-----\n', repeat(base64, 8), '\n-----END PRIVATE KEY-----')"

# (SQL for the value, possible prefixes, whether it is a secret)
_VALUE_TEMPLATES = (
    (
        "concat('AKIA', left(upper(mixed), 16))",
        _PROSE_PREFIXES + _ASSIGNMENT_PREFIXES[:2],
        True,
    ),
    ("concat('ASIA', left(upper(letters), 16))", _PROSE_PREFIXES, True),
    (
        f"concat({_KEY_PREFIX_SQL}, {_random_length_prefix_sql('mixed', 20, 48)})",
        _PROSE_PREFIXES + _ASSIGNMENT_PREFIXES,
        True,
    ),
    (
        "concat('eyJ', left(mixed, 30), '.', right(mixed, 40), '.', left(hex, 43))",
        _PROSE_PREFIXES + _CONNECTION_PREFIXES[:1],
        True,
    ),
    (_PRIVATE_KEY_SQL, _PROSE_PREFIXES, True),
    (_random_length_prefix_sql("hex", 10, 24), _ASSIGNMENT_PREFIXES, True),
    (
        _random_length_prefix_sql("hex", 24, 64),
        _ASSIGNMENT_PREFIXES + _CONNECTION_PREFIXES,
        True,
    ),
    (f"upper({_random_length_prefix_sql('hex', 16, 64)})", _ASSIGNMENT_PREFIXES, True),
    (
        _random_length_prefix_sql("mixed", 8, 40),
        _ASSIGNMENT_PREFIXES + _CONNECTION_PREFIXES,
        True,
    ),
    (_random_length_prefix_sql("base64", 24, 64), _ASSIGNMENT_PREFIXES, True),
    (
        f"concat({_random_length_prefix_sql('hex', 8, 24)}, {_random_choice_sql(('!', '!!', '#', '$$$', '%&', '*?'), 'signs')})",
        _ASSIGNMENT_PREFIXES,
        True,
    ),
    (
        f"concat(initcap(word1), {_random_length_prefix_sql('digits', 2, 4)}, {_random_choice_sql(('', '!', '#'), 'signs')})",
        _ASSIGNMENT_PREFIXES,
        True,
    ),
    (_UUID_SQL, _ASSIGNMENT_PREFIXES, True),
    (
        _random_length_prefix_sql("hex", 32, 64),
        _IDENTIFIER_PREFIXES + _PROSE_PREFIXES,
        False,
    ),
    (_UUID_SQL, _IDENTIFIER_PREFIXES + _PROSE_PREFIXES, False),
    (_random_length_prefix_sql("base64", 24, 64), _IDENTIFIER_PREFIXES, False),
    (_random_length_prefix_sql("digits", 16, 20), _PROSE_PREFIXES, False),
    ("regexp_replace(left(digits, 16), '(.{4})(?=.)', '$1-')", _PROSE_PREFIXES, False),
    ("concat(word1, word2, word3)", _PROSE_PREFIXES, False),
    (
        f"initcap(concat(word1, word2, lower({_random_length_prefix_sql('letters', 4, 12)})))",
        _PROSE_PREFIXES,
        False,
    ),
    (
        f"upper(concat(word1, word2, {_random_length_prefix_sql('letters', 0, 10)}))",
        _PROSE_PREFIXES,
        False,
    ),
    (f"lower({_random_length_prefix_sql('letters', 16, 30)})", _PROSE_PREFIXES, False),
    (
        "concat(word1, initcap(word2), initcap(word3), left(digits, pmod(id DIV 7, 3)))",
        _PROSE_PREFIXES,
        False,
    ),
    (
        f"concat_ws({_random_choice_sql(('/', '_', '-'), 'joint')}, word1, word2, word3, {_random_length_prefix_sql('digits', 0, 4)})",
        _PROSE_PREFIXES,
        False,
    ),
    (
        _random_choice_sql(_PLACEHOLDER_VALUES, "stand-in"),
        _ASSIGNMENT_PREFIXES + _CONNECTION_PREFIXES,
        False,
    ),
    (
        "concat('AKIA', left(upper(mixed), 9), 'EXAMPLE')",
        _PROSE_PREFIXES + _ASSIGNMENT_PREFIXES,
        False,
    ),
    (
        f"concat({_KEY_PREFIX_SQL}, repeat('x', 32))",
        _PROSE_PREFIXES + _ASSIGNMENT_PREFIXES,
        False,
    ),
    (
        f"concat(word1, {_random_choice_sql(('', '_', '.'), 'joint')}, word2, {_random_choice_sql(('', '()'), 'call')})",
        _ASSIGNMENT_PREFIXES,
        False,
    ),
    ("word1", _ASSIGNMENT_PREFIXES, False),
)


def generate_starter_findings(
    spark: SparkSession, words: Sequence[str], rows_per_template: int = 200
) -> DataFrame:
    """Generate deterministic training findings for ``SecretScanner.fit``, using corpus ``words`` as context."""
    words = list(words or _FALLBACK_WORDS)
    sampled_words = F.expr(
        f"transform(sequence(1, 5), n -> words[pmod(hash(id, n), {len(words)})])"
    )
    random_strings = (
        spark.range(0, rows_per_template * len(_VALUE_TEMPLATES), numPartitions=1)
        .withColumn("words", typed_literal(words, "array<string>"))
        .select("id", sampled_words.alias("picks"))
        .selectExpr(
            "id",
            *(f"picks[{i}] AS word{i + 1}" for i in range(5)),
            "sha2(concat('hex', id), 512) AS hex",
            r"regexp_replace(base64(unhex(sha2(concat('base', id), 512))), r'[\s=]', '') AS base64",
            "translate(base64, '+/', '') AS mixed",
            "regexp_replace(mixed, '[0-9]', '') AS letters",
            "regexp_replace(hex, '[a-f]', '') AS digits",
        )
    )

    def select_by_template(choices: Sequence[str]) -> str:
        branches = " ".join(
            f"WHEN {i} THEN {choice}" for i, choice in enumerate(choices)
        )
        return f"CASE id % {len(_VALUE_TEMPLATES)} {branches} END"

    def select_by_scenario(choices: Sequence[str]) -> str:
        return f"array({', '.join(map(str, choices))})[INT(id DIV {len(_VALUE_TEMPLATES)} % {len(_CONTEXT_SCENARIOS)})]"

    values, prefixes, labels = zip(*_VALUE_TEMPLATES, strict=True)
    paths, has_example_word, is_real_secret = zip(*_CONTEXT_SCENARIOS, strict=True)
    prefix_sql = select_by_template(
        [_random_choice_sql(options, "lead") for options in prefixes]
    )
    return store(
        store(random_strings).selectExpr(
            f"{select_by_template(values)} AS value",
            f"right(concat(word4, ' ', {prefix_sql}), {CONTEXT_CHARS}) AS before",
            f"concat(' ', IF({select_by_scenario(has_example_word)}, {_random_choice_sql(_EXAMPLE_WORDS, 'remark')}, word5)) AS after",
            f"{select_by_scenario([_random_choice_sql(options, 'path') for options in paths])} AS path",
            f"{select_by_template(labels)} AND {select_by_scenario(is_real_secret)} AS is_secret",
        )
    )


def fit_starter_scanner(docs: DataFrame) -> SecretScanner:
    """Fit a scanner on the starter findings, using a dictionary built from ``docs``."""
    dictionary = build_corpus_dictionary(docs)
    return SecretScanner.fit(
        generate_starter_findings(docs.sparkSession, dictionary), dictionary
    )
