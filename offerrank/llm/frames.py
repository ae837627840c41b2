"""DataFrame helpers shared by the corpus operators. All of them run in the JVM, without Python UDFs."""

from contextlib import ExitStack

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from offerrank.functions.values import content_hash_sql
from offerrank.llm.key_filter import MAX_KEYS, KeyFilter
from offerrank.operators.joins import find_hot_keys, salted_join
from offerrank.session import session_setting, get_task_slots
from offerrank.sources.scratch import materialize

TEXT_SQL = "make_valid_utf8(coalesce(STRING(text), ''))"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
WORD_COUNT_SQL = f"regexp_count({TEXT_SQL}, r'{WORD_PATTERN}')"
# Distinguishes rows with a duplicate or null doc_id.
DOC_KEY_SQL = content_hash_sql(["doc_id", "text"])
ROW_COLUMN = "_row"

BROADCAST_ROWS = 200_000

_FIXED_WIDTH_TYPES = {"bigint", "int", "double", "boolean"}
_CHECKPOINT_CONF = {
    # Upstream shuffle files are no longer needed once the table is written.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Each text batch has several copies outside the JVM heap, and tasks process less than this at a time anyway.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}


def split_words_sql(text: str) -> str:
    """Build SQL that splits ``text`` into words on ASCII whitespace."""
    return f"regexp_extract_all({text}, r'{WORD_PATTERN}', 0)"


def deterministic_uniform_sql(*values: str | int) -> str:
    """Build SQL that hashes ``values`` to a uniform number in [0, 1), so task retries produce the same result."""
    return f"shiftrightunsigned(xxhash64({', '.join(map(str, values))}), 11) / {2**53}D"


def select_texts(docs: DataFrame, *extra_exprs: str) -> DataFrame:
    """Select ``doc_id``, a non-null ``text``, and any additional SQL expressions over the input."""
    return docs.selectExpr(
        "BIGINT(doc_id) AS doc_id", f"{TEXT_SQL} AS text", *extra_exprs
    )


def store(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the shared checkpoint directory, using settings that reduce disk and memory usage."""
    with ExitStack() as stack:
        for key, value in _CHECKPOINT_CONF.items():
            stack.enter_context(session_setting(df.sparkSession, key, value))
        return materialize(df)


def trigger_executor_gc(spark: SparkSession) -> None:
    """Request garbage collection in the executor JVMs so that they release unused heap to the OS.

    Otherwise the heap stays at its peak size, which leaves little memory for Python workers.
    """
    slots = get_task_slots(spark)
    spark.range(0, slots, numPartitions=slots).selectExpr(
        "reflect('java.lang.System', 'gc')"
    ).collect()


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join ``df`` to a materialized lookup table with one row per integer ``key``, handling key skew in ``df``.

    Small tables with only fixed-width columns are broadcast. Others use a shuffle join with hot keys salted.
    """
    if {
        dtype for _, dtype in lookup_df.dtypes
    } <= _FIXED_WIDTH_TYPES and lookup_df.count() <= BROADCAST_ROWS:
        return df.join(F.broadcast(lookup_df), key, how)
    return salted_join(df, lookup_df, key, find_hot_keys(df, key), how)


def sparse_join(
    df: DataFrame, lookup_df: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Run an inner or ``left_anti`` ``lookup_join`` optimized for wide rows, such as texts, with a low match rate.

    If the lookup table is too large to broadcast, a Bloom filter of its keys is broadcast instead, and only rows that
    pass the filter are shuffled.
    """
    if not BROADCAST_ROWS < lookup_df.count() <= MAX_KEYS:
        return lookup_join(df, lookup_df, key, how)
    candidates_df, unmatched_df = KeyFilter.of(lookup_df, key).split(df, key)
    joined_df = lookup_join(candidates_df, lookup_df, key, how)
    return joined_df.unionByName(unmatched_df) if how == "left_anti" else joined_df


def with_group_aggregates(
    df: DataFrame, group_col: str, **aggregates: Column
) -> DataFrame:
    """Add fixed-width ``aggregates`` over the non-null integer ``group_col`` to each row, in a single shuffle.

    Groups up to roughly one task's share of the rows use a window. Hot keys are aggregated separately and broadcast.
    """
    hot_keys = find_hot_keys(df, group_col)
    is_hot = F.col(group_col).isin(hot_keys)
    window = Window.partitionBy(group_col)
    windowed_df = df.filter(~is_hot).withColumns(
        {name: agg.over(window) for name, agg in aggregates.items()}
    )
    if not hot_keys:
        return windowed_df
    hot_aggs_df = store(
        df.filter(is_hot)
        .groupBy(group_col)
        .agg(*(agg.alias(name) for name, agg in aggregates.items()))
    )
    return windowed_df.unionByName(df.join(F.broadcast(hot_aggs_df), group_col))


def packed(docs: DataFrame, **columns: Column) -> DataFrame:
    """Nest each input row in the ``ROW_COLUMN`` struct and add working ``columns``, avoiding column name collisions."""
    return docs.select(
        F.struct("*").alias(ROW_COLUMN),
        *(column.alias(name) for name, column in columns.items()),
    )


def unpacked(df: DataFrame) -> DataFrame:
    return df.select(f"{ROW_COLUMN}.*")


def exclude_documents(docs: DataFrame, excluded_df: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` whose ``DOC_KEY_SQL`` value is not in ``excluded_df.doc_key``."""
    keys_df = store(excluded_df.select("doc_key").distinct())
    return unpacked(
        sparse_join(
            packed(docs, doc_key=F.expr(DOC_KEY_SQL)), keys_df, "doc_key", "left_anti"
        )
    )


def select_labelled_texts(
    docs: DataFrame, labels: DataFrame, label: str, *extra_exprs: str
) -> DataFrame:
    """Join ``select_texts`` output to each document's 0/1 ``label``, dropping unlabelled or conflicting ids."""
    labels_df = labels.selectExpr("BIGINT(doc_id) AS doc_id", f"INT({label}) AS label")
    consistent_df = (
        labels_df.filter("doc_id IS NOT NULL AND label IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.min("label").alias("lowest"), F.max("label").alias("label"))
        .filter("lowest = label")
    )
    return sparse_join(
        select_texts(docs, *extra_exprs), store(consistent_df.drop("lowest")), "doc_id"
    )
