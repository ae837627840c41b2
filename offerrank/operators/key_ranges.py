"""Range-partition rows into key ranges of roughly equal size, so that no window has to process an entire large group.

Each range is its own window partition, and a small table of range totals provides its offset. Range bounds affect only
load balancing, never the result. An ``order`` is a list of numeric or string SQL expressions, all ascending.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerrank.functions.values import typed_literal
from offerrank.schema import SEED
from offerrank.session import get_task_slots

ROWS_PER_RANGE = 2_000_000
RANGES_PER_TASK_SLOT = 4
MAX_RANGE_BITS = 15
SAMPLES_PER_RANGE = 32

RANGE_ID = "_range"
# Composite key of the group columns and range id. Using a struct keeps joins null-safe when a group value is null.
RANGE_KEY = "_span"


def partition_by_clause(groups: Sequence[str]) -> str:
    """Return the PARTITION BY clause of a SQL window, or an empty string if there are no groups."""
    return f"PARTITION BY {', '.join(groups)}" if groups else ""


def alias_key_columns(expressions: Sequence[str]) -> list[str]:
    """Alias the expressions as ``_key0``, ``_key1``, ..."""
    return [
        f"{expression} AS _key{index}" for index, expression in enumerate(expressions)
    ]


@dataclass(frozen=True)
class RangeEdges:
    """The ``2 ** bits - 1`` ascending keys that split an ``order`` into ranges. Each is an inclusive upper bound."""

    order: Sequence[str]
    bits: int
    edges: list[dict | None]

    @classmethod
    def of(cls, df: DataFrame, order: Sequence[str]) -> "RangeEdges":
        """Compute range bounds from the quantiles of a bounded sample."""
        return cls(
            order, *_sample_range_bounds(df.selectExpr(*alias_key_columns(order)))
        )

    @property
    def crowded(self) -> list[int]:
        """The ids of skewed ranges, whose upper bound is a hot key."""
        return [
            range_id
            for range_id, (edge, next_edge) in enumerate(pairwise(self.edges))
            if edge == next_edge
        ]

    def with_range(self, df: DataFrame) -> DataFrame:
        """Add ``RANGE_ID`` by binary search over the edges, using one projection per step to stay within codegen."""
        key_exprs = alias_key_columns(self.order)
        bits = self.bits
        edges_by_step = [
            self.edges[2 ** (bits - step - 1) - 1 :: 2 ** (bits - step)]
            for step in range(bits)
        ]
        search_exprs = [f"struct({', '.join(key_exprs)}) AS _sought", "0 AS _node0"] + [
            f"2 * _node{step} + IF(_sought > _steps[{step}][_node{step}], 1, 0) AS _node{step + 1}"
            for step in range(bits)
        ]
        key_type = df.selectExpr(*key_exprs).schema.simpleString()
        with_edges = df.withColumn(
            "_steps", typed_literal(edges_by_step, f"array<array<{key_type}>>")
        )
        # The one-element explode stops the optimizer from inlining the whole search into filters on its result.
        return with_edges.selectExpr("*", *search_exprs).selectExpr(
            *(f"`{name}`" for name in df.columns),
            f"explode(array(_node{bits})) AS {RANGE_ID}",
        )


@dataclass(frozen=True)
class KeyRanges:
    """Rows with ``RANGE_ID`` and ``RANGE_KEY`` columns. ``crowded`` lists the ranges skewed by a hot key."""

    rows: DataFrame
    order: Sequence[str]
    groups: Sequence[str]
    crowded: Sequence[int]

    @classmethod
    def of(
        cls, df: DataFrame, order: Sequence[str], groups: Sequence[str] = ()
    ) -> "KeyRanges":
        """Split at quantiles of a bounded sample of ``(groups, order)``, so that large groups get many ranges."""
        edges = RangeEdges.of(df, [*groups, *order])
        return cls(
            _with_range_key(edges.with_range(df), groups), order, groups, edges.crowded
        )

    @classmethod
    def of_ranks(
        cls, df: DataFrame, rank_col: str, max_rank: int, groups: Sequence[str] = ()
    ) -> "KeyRanges":
        """Split ranks up to ``max_rank`` into equal-width ranges without a scan. Ranks must be unique per group."""
        width = min(
            ROWS_PER_RANGE,
            max_rank // (RANGES_PER_TASK_SLOT * get_task_slots(df.sparkSession)) + 1,
        )
        return cls(
            _with_range_key(
                df.withColumn(RANGE_ID, F.expr(f"{rank_col} DIV {width}")), groups
            ),
            [rank_col],
            groups,
            [],
        )

    def window(self, *tiebreakers: str) -> str:
        """Return the SQL window from the start of the ``RANGE_KEY`` partition to the current row."""
        return f"OVER (PARTITION BY {RANGE_KEY} ORDER BY {', '.join([*self.order, *tiebreakers])} ROWS UNBOUNDED PRECEDING)"

    def span_totals(self, measures: dict[str, str]) -> DataFrame:
        """Sum each measure per ``RANGE_KEY``.

        ``<name>_inside`` covers the range, ``<name>_before`` the group's preceding ranges and ``<name>_total`` the group.
        Each window partition has one row per range, so at most ``2 ** MAX_RANGE_BITS`` rows regardless of data size.
        """
        range_sums = self.rows.groupBy(*self.groups, RANGE_ID).agg(
            *(
                F.expr(f"sum({expr}) AS {name}_inside")
                for name, expr in measures.items()
            )
        )
        window_prefix = f"{partition_by_clause(self.groups)} ORDER BY {RANGE_ID} ROWS BETWEEN UNBOUNDED PRECEDING AND"
        columns = [RANGE_KEY]
        for name in measures:
            columns += [
                f"{name}_inside",
                f"sum({name}_inside) OVER ({window_prefix} CURRENT ROW) - {name}_inside AS {name}_before",
                f"sum({name}_inside) OVER ({window_prefix} UNBOUNDED FOLLOWING) AS {name}_total",
            ]
        return _with_range_key(range_sums, self.groups).selectExpr(*columns)


def _with_range_key(df: DataFrame, groups: Sequence[str]) -> DataFrame:
    return df.selectExpr(
        "*", f"struct({', '.join([*groups, RANGE_ID])}) AS {RANGE_KEY}"
    )


def _sample_range_bounds(keys: DataFrame) -> tuple[int, list[dict | None]]:
    """Choose ``bits`` and the ``2 ** bits - 1`` ascending bounds that split ``keys`` into roughly equal ranges."""
    row_count = keys.count()
    target_parallelism = min(
        RANGES_PER_TASK_SLOT * get_task_slots(keys.sparkSession),
        row_count / SAMPLES_PER_RANGE,
    )
    bits = min(
        MAX_RANGE_BITS,
        math.ceil(math.log2(max(2, target_parallelism, row_count / ROWS_PER_RANGE))),
    )
    num_ranges = 2**bits
    sample = keys.sample(
        min(1.0, num_ranges * SAMPLES_PER_RANGE / max(row_count, 1)), SEED
    ).toArrow()
    if sample.num_rows == 0:
        return 1, [None]
    sorted_sample = sample.sort_by(
        [(name, "ascending") for name in sample.column_names], null_placement="at_start"
    )
    return (
        bits,
        sorted_sample.take(
            [i * sample.num_rows // num_ranges for i in range(1, num_ranges)]
        ).to_pylist(),
    )
