"""A blocked Bloom filter for integer keys (Putze et al., 2007), stored as a bounded-size table built and probed in SQL.

It prefilters a corpus to the few rows that may match a join, so the remaining texts do not need to be shuffled.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerrank.sources.scratch import materialize

KEYS_PER_BLOCK = 4
MAX_BLOCKS = 2**21
# Above this many keys, the false positive rate exceeds one in six.
MAX_KEYS = 16 * MAX_BLOCKS

_BITS_PER_KEY = 4


@dataclass(frozen=True)
class KeyFilter:
    """Up to ``MAX_BLOCKS`` materialized rows of block index and 64-bit mask. Each key sets a few bits in one block."""

    blocks: DataFrame
    n_blocks: int

    @classmethod
    def of(cls, keys_df: DataFrame, key: str) -> "KeyFilter":
        n_blocks = min(MAX_BLOCKS, keys_df.count() // KEYS_PER_BLOCK + 1)
        grouped = keys_df.groupBy(F.expr(f"{_block(key, n_blocks)} AS _block"))
        return cls(
            materialize(grouped.agg(F.expr(f"bit_or({_bits(key)}) AS _bits"))), n_blocks
        )

    def split(self, df: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into possible matches on ``key`` and definite non-matches, without a shuffle."""
        might_contain = F.expr(
            f"_block = {_block(key, self.n_blocks)} AND ({_bits(key)}) & ~_bits = 0"
        )
        blocks_df = F.broadcast(self.blocks)
        return df.join(blocks_df, might_contain, "left_semi"), df.join(
            blocks_df, might_contain, "left_anti"
        )


def _block(key: str, n_blocks: int) -> str:
    return f"pmod(xxhash64({key}), {n_blocks})"


def _bits(key: str) -> str:
    return " | ".join(
        f"shiftleft(1L, hash({key}, {seed}) & 63)" for seed in range(_BITS_PER_KEY)
    )
