"""Partition all-pairs comparisons within a group into bounded-size tiles, so no task has to load an entire group."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerrank.llm.frames import lookup_join, store


def with_majority_flag(members: DataFrame, group_col: str, label_col: str) -> DataFrame:
    """Add ``settled``: whether a row has the most frequent non-null ``label_col`` value in its group.

    Settled rows do not need to be compared with each other.
    """
    label_counts = (
        members.filter(f"{label_col} IS NOT NULL")
        .groupBy(group_col, label_col)
        .count()
        .filter("count > 1")
    )
    majority_labels = store(
        label_counts.groupBy(group_col).agg(
            F.expr(f"max(struct(count, {label_col})).{label_col} AS commonest")
        )
    )
    joined = lookup_join(members, majority_labels, group_col, "left")
    return joined.selectExpr(
        *members.columns, f"coalesce({label_col} = commonest, false) AS settled"
    )


def assign_blocks(
    members: DataFrame,
    group_col: str,
    item_col: str,
    load_sql: str,
    settled: str = "false",
) -> DataFrame:
    """Hash-partition each group into ``all_blocks`` blocks and add each row's ``block`` index.

    ``load_sql`` is the fraction of a block's capacity that a row uses. Rows matching the ``settled`` predicate do not
    need to be compared with each other. If a group needs more than one block, they are assigned to the blocks numbered
    ``open_blocks`` and above.
    """
    block_counts = members.groupBy(group_col).agg(
        F.expr(f"sum({load_sql}) > 1 AS is_crowded"),
        F.expr(f"INT(ceil(sum(IF({settled}, 0D, {load_sql})))) AS open_blocks"),
        F.expr(f"INT(ceil(sum(IF({settled}, {load_sql}, 0D)))) AS settled_blocks"),
    )
    single_block_defaults = {"is_crowded": False, "open_blocks": 1, "settled_blocks": 0}
    joined = lookup_join(
        members, store(block_counts.filter("is_crowded")), group_col, "left"
    ).fillna(single_block_defaults)
    hash_sql = f"xxhash64({group_col}, {item_col})"
    return joined.selectExpr(
        *members.columns,
        f"IF(is_crowded AND {settled}, open_blocks + pmod({hash_sql}, settled_blocks), pmod({hash_sql}, open_blocks)) AS block",
        "open_blocks",
        "open_blocks + settled_blocks AS all_blocks",
    )


def replicate_to_tiles(blocked: DataFrame) -> DataFrame:
    """Replicate each row from ``assign_blocks`` to the tiles (``low``, ``high``), or block pairs, it is compared in."""
    partner_blocks = F.expr(
        "explode(sequence(0, IF(block < open_blocks, all_blocks, open_blocks) - 1))"
    )
    return (
        blocked.filter("open_blocks > 0")
        .withColumn("partner", partner_blocks)
        .withColumns(
            {"low": F.least("block", "partner"), "high": F.greatest("block", "partner")}
        )
        .drop("partner", "open_blocks", "all_blocks")
    )
