"""Sample a corpus to match target token shares by source, language and topic, using only SQL functions.

Documents are aggregated into cells, one per combination of levels. Iterative proportional fitting (raking) then scales
the cells' sampling probabilities to each margin in turn until they converge, and each document is sampled with the
probability of its cell. The document text is never shuffled.
"""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerrank.functions.values import (
    typed_literal,
    content_hash_sql,
    sql_double,
    sql_text,
)
from offerrank.llm.frames import (
    DOC_KEY_SQL,
    ROW_COLUMN,
    TEXT_SQL,
    WORD_COUNT_SQL,
    lookup_join,
    packed,
    store,
    deterministic_uniform_sql,
    unpacked,
    split_words_sql,
)
from offerrank.operators.joins import union_all
from offerrank.schema import SEED

_log = logging.getLogger(__name__)


def minhash_topic_sql(num_topics: int = 8, min_length: int = 6) -> str:
    """Return SQL for a proxy topic label: the MinHash of a text's long words, bucketed into ``num_topics`` classes.

    Intended for corpora without topic labels. The more vocabulary two texts share, the more likely they are to get the
    same topic. The topic is null if a text has no word of at least ``min_length`` bytes.
    """
    hashes = f"transform({split_words_sql(TEXT_SQL)}, word -> IF(octet_length(word) >= {min_length}, xxhash64(word), NULL))"
    return f"concat('topic_', pmod(array_min({hashes}), {num_topics}))"


@dataclass(frozen=True)
class Margin:
    """A stratification dimension, defined by the SQL expression ``level``, and the target token share of each level.

    ``targets`` maps levels to weights. Levels missing from it, including null, are not sampled, and levels missing from
    the corpus are ignored. Without targets, a level's weight is its token count raised to ``exponent``: 1 preserves the
    original distribution and 0 makes it uniform. In that case null is treated as a regular level.
    """

    name: str
    level: str
    targets: Mapping[str, float] | None = None
    exponent: float = 0.7

    def __post_init__(self) -> None:
        if self.targets is not None and not all(
            0 <= weight < float("inf") for weight in self.targets.values()
        ):
            raise ValueError(
                f"The targets of {self.name} must be finite and not negative"
            )

    @property
    def key(self) -> str:
        return f"_{self.name}_key"


MARGINS = (
    Margin("source", "source"),
    Margin("lang", "lang"),
    Margin("topic", minhash_topic_sql()),
)


@dataclass(frozen=True)
class MixtureSpec:
    """A data mixture that samples ``token_share`` of all ``tokens``, distributed according to ``margins``.

    Sampling is without replacement, so probabilities are capped at 1 and other cells compensate where possible.
    ``report`` shows how close each level gets to its target. Documents with no tokens contribute nothing and are never
    sampled. The random draw depends only on ``seed``, id and text, so duplicate rows are kept or dropped together.
    """

    margins: Sequence[Margin] = MARGINS
    token_share: float = 0.5
    tokens: str = WORD_COUNT_SQL
    seed: int = SEED
    tolerance: float = 1e-3
    max_sweeps: int = 50

    def __post_init__(self) -> None:
        if not 0 < self.token_share <= 1:
            raise ValueError("token_share must be above 0 and at most 1")

    def decisions(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, the level of each margin, ``n_tokens``, ``probability`` and ``sampled`` for every row."""
        profiles = store(self._profiles(docs).drop(ROW_COLUMN))
        decisions_df = self._decided(profiles, self._raked_cells(profiles))
        return decisions_df.select(
            "doc_id", *self._names, "n_tokens", "probability", "sampled"
        )

    def sample(self, docs: DataFrame) -> DataFrame:
        """Return the rows of ``docs`` that ``decisions`` marks as sampled."""
        profiles = self._profiles(docs)
        return unpacked(
            self._decided(profiles, self._raked_cells(profiles)).filter("sampled")
        )

    def report(self, decisions: DataFrame) -> DataFrame:
        """Return the available, target, expected and sampled token counts per ``margin`` and ``level``."""
        margin_reports = []
        for margin in self.margins:
            level_totals = decisions.groupBy(margin.name).agg(
                F.expr("sum(n_tokens) AS tokens"),
                F.expr("sum(n_tokens * probability) AS expected_tokens"),
                F.expr("sum(IF(sampled, n_tokens, 0)) AS sampled_tokens"),
            )
            report_df = self._with_targets(
                store(level_totals), margin
            ).withColumnRenamed(margin.name, "level")
            margin_reports.append(
                report_df.selectExpr(f"{sql_text(margin.name)} AS margin", "*")
            )
        return union_all(margin_reports)

    @property
    def _names(self) -> list[str]:
        return [margin.name for margin in self.margins]

    def _profiles(self, docs: DataFrame) -> DataFrame:
        level_cols = {
            margin.name: F.expr(margin.level).cast("string") for margin in self.margins
        }
        token_count = F.expr(f"greatest(BIGINT({self.tokens}), 0L)")
        random_draw = F.expr(deterministic_uniform_sql(self.seed, DOC_KEY_SQL))
        profiles = packed(
            docs,
            doc_id=F.col("doc_id"),
            n_tokens=token_count,
            _draw=random_draw,
            **level_cols,
        )
        return profiles.withColumn("_cell", F.expr(content_hash_sql(self._names)))

    def _decided(self, profiles: DataFrame, cells: DataFrame) -> DataFrame:
        joined = lookup_join(
            profiles, cells.select("_cell", "probability"), "_cell", "left"
        )
        joined = joined.withColumn(
            "probability", F.expr("IF(n_tokens > 0, coalesce(probability, 0D), 0D)")
        )
        return joined.withColumn("sampled", F.expr("_draw < probability"))

    def _with_targets(self, level_totals: DataFrame, margin: Margin) -> DataFrame:
        """Add ``target_tokens`` to a materialized DataFrame of one margin's levels and their ``tokens``."""
        if margin.targets is None:
            weight = F.pow("tokens", margin.exponent)
        else:
            weight = F.try_element_at(
                typed_literal(dict(margin.targets), "map<string, double>"),
                F.col(margin.name),
            )
        weight = F.coalesce(F.when(F.col("tokens") > 0, weight), F.lit(0.0))
        total_tokens, total_weight = level_totals.agg(
            F.sum("tokens"), F.sum(weight)
        ).first()
        return level_totals.withColumn(
            "target_tokens",
            weight
            * (self.token_share * total_tokens / total_weight if total_weight else 0.0),
        )

    def _raked_cells(self, profiles: DataFrame) -> DataFrame:
        """Fit the sampling ``probability`` of each ``_cell`` by iterative proportional fitting."""
        join_keys = {
            margin.key: F.expr(content_hash_sql([margin.name]))
            for margin in self.margins
        }
        cell_totals = store(
            profiles.groupBy("_cell", *self._names)
            .agg(F.sum("n_tokens").alias("tokens"))
            .withColumns(join_keys)
        )
        cells = cell_totals.drop(*self._names).withColumn(
            "probability", F.lit(float(self.token_share))
        )
        for margin in self.margins:
            level_totals = store(
                cell_totals.groupBy(margin.key, margin.name).agg(
                    F.sum("tokens").alias("tokens")
                )
            )
            targets = self._with_targets(level_totals, margin).selectExpr(
                margin.key, f"target_tokens AS {margin.name}_target"
            )
            cells = lookup_join(cells, targets, margin.key)
        cells = store(cells)
        for _ in range(self.max_sweeps):
            cells = cells.withColumn("before", F.col("probability"))
            for margin in self.margins:
                cells = _rake_to_margin(margin, cells)
            if cells.filter(
                f"abs(probability - before) > {sql_double(self.tolerance)}"
            ).isEmpty():
                break
        else:
            _log.warning(
                "The mixture still moved after %d sweeps; its targets may contradict",
                self.max_sweeps,
            )
        return cells


def _rake_to_margin(margin: Margin, cells: DataFrame) -> DataFrame:
    """Run one raking step: scale cell probabilities so that each level's expected token count matches its target."""
    factor = F.expr(
        f"coalesce(try_divide(max({margin.name}_target), sum(tokens * probability)), 0D) AS factor"
    )
    joined = lookup_join(
        cells, store(cells.groupBy(margin.key).agg(factor)), margin.key
    )
    return store(
        joined.withColumn(
            "probability", F.expr("least(1D, probability * factor)")
        ).drop("factor")
    )
