"""Perplexity-based quality filter: keep documents that score comparably to reference text under a model fitted on it."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerrank.functions.values import content_hash_sql, sql_double
from offerrank.llm import sketches
from offerrank.llm.frames import (
    DOC_KEY_SQL,
    TEXT_SQL,
    WORD_COUNT_SQL,
    select_labelled_texts,
    lookup_join,
    store,
    deterministic_uniform_sql,
    exclude_documents,
)
from offerrank.llm.kneser_ney import KneserNey
from offerrank.sources.files import read_json, write_json
from offerrank.sources.scratch import drop_materialized, write_parquet

_KEY_EXPRS = (
    f"xxhash64({TEXT_SQL}) AS text_key",
    f"{content_hash_sql(['lang'])} AS lang_key",
)
_HAS_WORDS = rf"{TEXT_SQL} RLIKE r'[^\x20\x09-\x0D]'"
# Approximate standard deviation of a single word's log probability.
WORD_SPREAD = 4.0


def select_reference_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Return ``text`` and ``lang`` for documents whose ``labels.quality`` is 1, with no conflicting 0 label."""
    return (
        select_labelled_texts(docs, labels, "quality", "lang")
        .filter("label = 1")
        .select("text", "lang")
    )


@dataclass(frozen=True)
class FluencyFilter:
    """A language model with per-language perplexity limits and a ``general_limit`` fallback for other languages."""

    model: KneserNey
    limits: DataFrame
    general_limit: float | None

    @classmethod
    def fit(
        cls,
        reference_docs: DataFrame,
        order: int = 3,
        held_out: float = 0.1,
        quantile: float = 0.9,
        limit_multiplier: float = 2.0,
        min_documents: int = 100,
    ) -> "FluencyFilter":
        """Fit one model for all languages on ``text`` and ``lang`` rows, calibrating limits on a ``held_out`` fraction.

        Each limit is ``limit_multiplier`` times the ``quantile`` of the held-out perplexities. It is independent of the
        amount of low-quality text in a corpus, unbiased by the training data, and robust to a few mislabelled reference
        texts. Languages with fewer than ``min_documents`` held-out texts use the limit computed across all languages.
        Null is treated as a separate language, and duplicate texts count once towards a limit.
        """
        is_held_out = f"{deterministic_uniform_sql(TEXT_SQL)} < {sql_double(held_out)}"
        model = KneserNey.fit(reference_docs.filter(f"NOT ({is_held_out})"), order)
        held_out_df = store(
            reference_docs.filter(f"{is_held_out} AND {_HAS_WORDS}").selectExpr(
                "text", *_KEY_EXPRS
            )
        )
        scored_df = (
            held_out_df.drop("text")
            .distinct()
            .join(model.perplexities(held_out_df), "text_key")
        )
        sketch_df = store(
            sketches.build_quantile_sketch(scored_df, ["lang_key"], "perplexity")
        )
        drop_materialized(held_out_df)
        limit_sql = f"level * {sql_double(limit_multiplier)} AS max_perplexity"
        lang_quantiles_df = sketches.estimate_quantiles(
            sketch_df, ["lang_key"], level=quantile
        ).filter(f"n_values >= {min_documents}")
        general_limit = (
            sketches.estimate_quantiles(
                sketches.merge(sketch_df, []), [], level=quantile
            )
            .selectExpr(limit_sql)
            .first()[0]
        )
        return cls(
            model,
            store(lang_quantiles_df.selectExpr("lang_key", limit_sql)),
            general_limit,
        )

    def verdicts(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``doc_key``, ``lang``, ``perplexity``, ``max_perplexity`` and ``kept`` for every row.

        A few rare words can inflate a short text's perplexity by chance, so ``max_perplexity`` is the language's limit
        widened by one standard error of the mean for the text's word count. The bound is inclusive. Texts without
        words have null for both values and are rejected. If no reference text was held out, there is no limit and
        every text with words is kept.
        """
        keys_df = store(
            docs.selectExpr(
                "doc_id",
                f"{DOC_KEY_SQL} AS doc_key",
                "lang",
                f"{WORD_COUNT_SQL} AS n_words",
                *_KEY_EXPRS,
            )
        )
        margin_sql = f"exp(try_divide({sql_double(WORD_SPREAD)}, sqrt(n_words)))"
        with_limits_df = store(lookup_join(keys_df, self.limits, "lang_key", "left"))
        scored_df = lookup_join(
            with_limits_df, self.model.perplexities(docs), "text_key"
        ).selectExpr(
            "doc_id",
            "doc_key",
            "lang",
            "IF(n_words > 0, perplexity, NULL) AS perplexity",
            f"coalesce(max_perplexity, {sql_double(self.general_limit)}) * {margin_sql} AS max_perplexity",
        )
        return scored_df.withColumn(
            "kept",
            F.expr("coalesce(perplexity <= max_perplexity, perplexity IS NOT NULL)"),
        )

    def drop_rejected(self, docs: DataFrame) -> DataFrame:
        """Return the rows of ``docs`` that ``verdicts`` marks as ``kept``."""
        return exclude_documents(docs, self.verdicts(docs).filter("NOT kept"))

    def save(self, spark: SparkSession, folder: str) -> None:
        self.model.save(spark, folder)
        write_parquet(self.limits, f"{folder}/limits")
        write_json(
            spark,
            f"{folder}/general_limit.json",
            {"max_perplexity": self.general_limit},
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "FluencyFilter":
        general_limit = read_json(spark, f"{folder}/general_limit.json")[
            "max_perplexity"
        ]
        return cls(
            KneserNey.load(spark, folder),
            spark.read.parquet(f"{folder}/limits"),
            general_limit,
        )
