"""Exact ranks and running totals within groups of any size, using a single shuffle by key range.

An ``order`` is a list of SQL expressions, all ascending. Inputs are scanned several times, so materialize costly ones.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerrank.functions.values import content_hash_sql
from offerrank.operators.joins import SizedTable
from offerrank.operators.key_ranges import (
    RANGE_ID,
    RANGE_KEY,
    KeyRanges,
    partition_by_clause,
)
from offerrank.session import get_shuffle_partitions

COPIES_PER_BLOCK = 10_000


def count_duplicates(df: DataFrame) -> DataFrame:
    """Return the distinct rows with their counts in ``_copies``. Duplicates are aggregated before the shuffle."""
    return df.groupBy(*(f"`{name}`" for name in df.columns)).agg(
        F.expr("count(*) AS _copies")
    )


def split_duplicates_into_blocks(duplicate_counts: DataFrame) -> DataFrame:
    """Split each counted row into one row per ``_block`` of at most ``COPIES_PER_BLOCK`` duplicates."""
    return duplicate_counts.withColumn(
        "_block", F.expr(f"explode(sequence(1L, _copies, {COPIES_PER_BLOCK}L))")
    )


def explode_duplicate_blocks(blocks: DataFrame) -> DataFrame:
    """Explode the output of ``split_duplicates_into_blocks`` into rows, numbering duplicates from 1 in ``_copy``."""
    copy_number = F.expr(
        f"explode(sequence(_block, least(_block + {COPIES_PER_BLOCK - 1}, _copies)))"
    )
    return blocks.withColumn("_copy", copy_number).drop("_block", "_copies")


def expand_duplicates(duplicate_counts: DataFrame) -> DataFrame:
    """Invert ``count_duplicates`` in blocks distributed across tasks, numbering duplicates from 1 in ``_copy``."""
    blocks = split_duplicates_into_blocks(duplicate_counts)
    # Use a fixed partition count, because a block's size in bytes does not reflect how many rows it explodes into.
    repartitioned = blocks.repartition(
        get_shuffle_partitions(duplicate_counts.sparkSession),
        F.expr(content_hash_sql(blocks.columns)),
    )
    return explode_duplicate_blocks(repartitioned)


def rank_rows(
    df: DataFrame,
    order: Sequence[str],
    groups: Sequence[str] = (),
    rank: str = "rank",
    size: str | None = None,
) -> DataFrame:
    """Rank the rows of each group from 1 by ``order``, optionally adding the group's row count as column ``size``.

    Duplicates get consecutive ranks. Rows that tie in ``order`` should be exact duplicates; otherwise, add a content
    hash as the final tiebreaker. In skewed ranges, duplicates are collapsed to one row for ranking and then expanded.
    """
    return rank_range_partitioned(KeyRanges.of(df, order, groups), rank, size)


def rank_range_partitioned(
    ranges: KeyRanges, rank: str, size: str | None = None
) -> DataFrame:
    """Rank rows that are already range-partitioned. See ``rank_rows``."""
    df = ranges.rows.drop(RANGE_ID, RANGE_KEY)
    totals = ranges.span_totals({"_rows": "1"})
    is_skewed = (
        f"{RANGE_ID} IN ({', '.join(map(str, ranges.crowded))})"
        if ranges.crowded
        else "false"
    )

    def with_global_rank(joined: DataFrame, local_rank: str) -> DataFrame:
        size_exprs = [f"_rows_total AS {size}"] if size else []
        return joined.selectExpr(
            *(f"`{name}`" for name in df.columns),
            f"_rows_before + {local_rank} AS {rank}",
            *size_exprs,
        )

    # The window leaves the rows partitioned and sorted by RANGE_KEY, so the join does not shuffle them again.
    numbered = ranges.rows.filter(f"NOT {is_skewed}").withColumn(
        "_place", F.expr(f"row_number() {ranges.window()}")
    )
    ranked = with_global_rank(numbered.join(totals, RANGE_KEY), "_place")
    if not ranges.crowded:
        return ranked
    preceding_count = F.expr(
        f"sum(_copies) {ranges.window(content_hash_sql(df.columns))} - _copies"
    )
    duplicate_counts = count_duplicates(ranges.rows.filter(is_skewed)).withColumn(
        "_earlier", preceding_count
    )
    return ranked.unionByName(
        with_global_rank(
            expand_duplicates(duplicate_counts.join(totals, RANGE_KEY)),
            "_earlier + _copy",
        )
    )


def rank_sized_table(
    table: SizedTable, order: Sequence[str], groups: Sequence[str], rank: str
) -> DataFrame:
    """Rank a ``SizedTable`` with a plain window if it is small, and with ``rank_rows`` otherwise."""
    if not table.small:
        return rank_rows(table.rows, order, groups, rank)
    window = f"OVER ({partition_by_clause(groups)} ORDER BY {', '.join(order)})"
    return table.rows.withColumn(rank, F.expr(f"BIGINT(row_number() {window})"))


def with_running_totals(
    df: DataFrame,
    order: Sequence[str],
    measures: Sequence[str],
    groups: Sequence[str] = (),
) -> DataFrame:
    """Add ``<measure>_running``, the sum up to and including each row, and ``<measure>_total``, the group total.

    ``df`` must be aggregated to one row per group and sort key.
    """
    ranges = KeyRanges.of(df, order, groups)
    local_sums = ranges.rows.selectExpr(
        "*", *(f"sum({name}) {ranges.window()} AS {name}_so_far" for name in measures)
    )
    return local_sums.join(
        ranges.span_totals({name: name for name in measures}), RANGE_KEY
    ).selectExpr(
        *df.columns,
        *(f"{name}_before + {name}_so_far AS {name}_running" for name in measures),
        *(f"{name}_total" for name in measures),
    )
