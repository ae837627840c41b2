"""Small synthetic corpora for the tests."""

import random
from collections.abc import Iterable, Sequence
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import create_partitioned_df

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
LABEL_SCHEMA = "doc_id bigint, quality int, toxic int"

WORDS = [
    "".join(syllables)
    for syllables in product(
        ["ba", "ne", "li", "to", "ru", "mes", "dor", "kin"], repeat=3
    )
]
# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMN_NAMES = "_row doc_key text_key fingerprint cluster score label words values path topic kept a.b".split()
# Synthetic texts that stress tokenizers and offset handling.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f ",
    "one",
    "Two WORDS",
    "Ünï İstanbul ΟΔΟΣ ẞ é 傷🚗👩‍👩‍👧  nbsp line\u0085next 　 wide",
    "it's  they'RE 12345 3.14, a.b,c...  \n\n\n  x\x00y\x1c z <|endoftext|> <|next chunk|> end  ",
    "x" * 5_000,
]


def prose(seed: object, words: int = 120, line_words: int = 1_000_000) -> str:
    """Generate sentences of synthetic words with a Zipf-like frequency distribution."""
    sampled_words = random.Random(str(seed)).choices(
        WORDS, [1 / rank for rank in range(3, len(WORDS) + 3)], k=words
    )
    separators = (
        ".\n" if position % line_words == 0 else ". " if position % 10 == 0 else " "
        for position in range(1, words + 1)
    )
    return "".join(
        word + separator
        for word, separator in zip(sampled_words, separators, strict=True)
    ).strip()


def replace_words(text: str, *positions: int, mark: str = "changed") -> str:
    return " ".join(
        mark if position in positions else word
        for position, word in enumerate(text.split(" "))
    )


def make_document(
    doc_id: int | None,
    text: str | None,
    lang: str | None = "en",
    source: str | None = "web",
) -> tuple:
    return doc_id, text, lang, source, None if text is None else len(text)


def make_documents(texts: Iterable[str | None], start_id: int = 0) -> list[tuple]:
    return [make_document(doc_id, text) for doc_id, text in enumerate(texts, start_id)]


def make_edge_case_rows() -> list[tuple]:
    """Return rows covering nulls in every column, empty and very long texts, duplicate rows and IDs, and extreme IDs."""
    return [
        *make_documents(EDGE_CASE_TEXTS, 1_000),
        make_document(1_100, prose("long", 70_000, line_words=500)),
        *[make_document(1_101, prose("repeated"))] * 3,
        make_document(1_102, prose("one version")),
        make_document(1_102, prose("another version"), None, None),
        make_document(None, prose("no id"), "de", None),
        make_document(None, None, None, None),
        make_document(-(2**63), prose("lowest"), None),
        make_document(2**63 - 1, prose("repeated")),
    ]


def documents(
    spark: SparkSession, rows: Sequence[tuple], partitions: int = 3
) -> DataFrame:
    """Create a documents DataFrame with an extra column for each of ``CONFLICTING_COLUMN_NAMES``."""
    df = create_partitioned_df(spark, rows, DOCUMENT_SCHEMA, partitions)
    return df.select(
        "*", *(F.lit("extra").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def add_extra_columns(rows: Iterable[tuple]) -> list[tuple]:
    """Append the extra column values that ``documents`` adds to each row."""
    return [(*row, *["extra"] * len(CONFLICTING_COLUMN_NAMES)) for row in rows]


def words_in(text: str | None) -> list[str]:
    return [word.decode() for word in (text or "").encode().split()]


def find_connected_components(
    n_nodes: int, edges: Iterable[tuple[int, int]]
) -> list[int]:
    """Label each node with the smallest node index in its connected component, using union-find."""
    parent = list(range(n_nodes))

    def find_root(node: int) -> int:
        while parent[node] != node:
            node = parent[node]
        return node

    for left, right in edges:
        low, high = sorted((find_root(left), find_root(right)))
        parent[high] = low
    return [find_root(node) for node in range(n_nodes)]
