"""Convert raw documents to token ids for training: filter, deduplicate, redact, mix and encode.

Each stage takes the session, the previous stage's output and the data directory. All but the last preserve the input
columns. See the operators in ``offerrank.llm`` for how null, empty and duplicate rows are handled.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerrank.llm.byte_bpe import ByteBpe
from offerrank.llm.chunk_encoder import resolve_tokenizer_path
from offerrank.llm.fluency import FluencyFilter, select_reference_documents
from offerrank.llm.frames import trigger_executor_gc, store
from offerrank.llm.jobs import BYTE_VOCABULARY, DOCUMENTS, LABELS
from offerrank.llm.mixing import MixtureSpec
from offerrank.llm.simhash import drop_near_duplicates
from offerrank.llm.starter_findings import fit_starter_scanner
from offerrank.session import get_session
from offerrank.sources.scratch import (
    drop_materialized,
    temporary_scratch_tables,
    write_parquet,
)
from offerrank.sources.tables import read_table


def keep_fluent(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with no words or with high perplexity under a model fitted on those labelled as good."""
    return FluencyFilter.fit(
        select_reference_documents(docs, read_table(spark, sf_dir, LABELS))
    ).drop_rejected(docs)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping one row with the smallest id per group."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials and recompute ``n_chars``. No rows are dropped, and null text stays null."""
    return (
        fit_starter_scanner(docs)
        .redact(docs)
        .withColumn("n_chars", F.length("text").cast("bigint"))
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample half of the corpus by word count, rebalancing source, language and topic. Null is its own category."""
    return MixtureSpec().sample(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token ``ids``, token count and decoded ``text``. Null text produces no ids."""
    trigger_executor_gc(spark)
    encoded_df = ByteBpe.from_rank_file(resolve_tokenizer_path(BYTE_VOCABULARY)).encode(
        docs, offsets=False, round_trip=True
    )
    return encoded_df.selectExpr(
        "doc_id", "BIGINT(size(ids)) AS n_tokens", "ids", "STRING(decoded) AS text"
    )


STAGES = [
    ("quality_classifier", keep_fluent),
    ("simhash_near_dedup", keep_one_of_each),
    ("secret_scan", redact_secrets),
    ("source_mixing", mix_sources),
    ("byte_bpe", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result in the checkpoint directory for the next stage."""
    docs = read_table(spark, sf_dir, DOCUMENTS)
    for _, stage in STAGES:
        previous_docs = docs
        docs = store(stage(spark, docs, sf_dir))
        drop_materialized(previous_docs)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "--data", required=True, help="folder of the tables documents and labels"
    )
    parser.add_argument(
        "--output", required=True, help="folder for the Parquet table of token ids"
    )
    options = parser.parse_args()
    spark = get_session()
    with temporary_scratch_tables(spark):
        write_parquet(run(spark, options.data), options.output)


if __name__ == "__main__":
    main()
