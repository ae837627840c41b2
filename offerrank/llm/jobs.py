"""Jobs that run each operator over a full input table: ``documents``, ``labels`` or ``embeddings``."""

from pyspark.sql import DataFrame, SparkSession

from offerrank.llm.byte_bpe import ByteBpe
from offerrank.llm.chunk_encoder import resolve_tokenizer_path
from offerrank.llm.embeddings import find_near_duplicate_vectors
from offerrank.llm.fluency import FluencyFilter, select_reference_documents
from offerrank.llm.mixing import MixtureSpec
from offerrank.llm.quality_rules import evaluate_quality_rules
from offerrank.llm.simhash import find_near_duplicate_groups
from offerrank.llm.starter_findings import fit_starter_scanner
from offerrank.llm.substrings import remove_repeated_passages
from offerrank.llm.token_store import (
    fetch_documents,
    open_token_store,
    read_stored_keys,
    write_token_store,
)
from offerrank.llm.toxicity import ToxicityModel
from offerrank.sources.scratch import resolve_output_dir
from offerrank.sources.tables import read_table

DOCUMENTS = "documents"
LABELS = "labels"
EMBEDDINGS = "embeddings"
BYTE_VOCABULARY = "byte_bpe_50k.tiktoken"
WORD_VOCABULARY = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 1
IS_HELD_OUT = "crc32(STRING(doc_id)) % 5 <=> 0"


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its near-duplicate group."""
    groups_df = find_near_duplicate_groups(read_table(spark, data_dir, DOCUMENTS))
    return groups_df.selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
    )


def mixture_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampling probability and draw for a 50% sample rebalanced by source, language and topic."""
    return MixtureSpec().decisions(read_table(spark, data_dir, DOCUMENTS))


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 50 or more words that occur in an earlier document, and list the documents that retain them."""
    deduplicated_df = remove_repeated_passages(read_table(spark, data_dir, DOCUMENTS))
    return deduplicated_df.selectExpr(
        "*",
        "n_removed_words > 0 AS has_repeat",
        "sort_array(array_distinct(removed.kept_in)) AS kept_in",
    )


def scanned_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect and redact credentials in each document."""
    docs = read_table(spark, data_dir, DOCUMENTS)
    scanned_df = fit_starter_scanner(docs).scan(docs)
    return scanned_df.selectExpr(
        "doc_id",
        "n_candidates",
        "BIGINT(size(secrets)) AS n_secrets",
        "secrets",
        "text",
    )


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's neighbour count at cosine similarity 0.95, its group, and whether it is the representative."""
    return find_near_duplicate_vectors(read_table(spark, data_dir, EMBEDDINGS))


def byte_bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document; return token and character counts and digests of the ids and decoded bytes."""
    bpe = ByteBpe.from_rank_file(resolve_tokenizer_path(BYTE_VOCABULARY, tokenizer_dir))
    return bpe.encode(
        read_table(spark, data_dir, DOCUMENTS), round_trip=True
    ).selectExpr(
        "doc_id",
        "BIGINT(size(ids)) AS n_tokens",
        "sha2(array_join(CAST(ids AS array<string>), ' '), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
        "BIGINT(coalesce(array_max(stops), 0)) AS n_chars",
    )


def quality_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality signals and whether they are within the limits for its language and source."""
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    verdicts_df = evaluate_quality_rules(read_table(spark, data_dir, DOCUMENTS))
    return verdicts_df.select(
        "doc_id", *count_cols, "base_failed", "kept", "broken_rules"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and offending sentences, holding out the labels of 20% of ids from training."""
    docs = read_table(spark, data_dir, DOCUMENTS)
    model = ToxicityModel.fit(
        docs, read_table(spark, data_dir, LABELS).filter(f"NOT ({IS_HELD_OUT})")
    )
    return model.score(docs).selectExpr(
        "doc_id",
        f"{IS_HELD_OUT} AS held_out",
        "score",
        "INT(score >= 0.5) AS predicted",
        "offending",
    )


def token_store_round_trip(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents as token shards, then read each back through the index and return its offset and checksum."""
    store_dir = f"{resolve_output_dir(spark, output_dir)}/tokens"
    vocabulary_path = resolve_tokenizer_path(WORD_VOCABULARY, tokenizer_dir)
    write_token_store(
        read_table(spark, data_dir, DOCUMENTS),
        store_dir,
        vocabulary_path,
        END_OF_DOCUMENT_ID,
    )
    token_store = open_token_store(spark, store_dir)
    fetched_df = fetch_documents(token_store, read_stored_keys(spark, token_store))
    return fetched_df.selectExpr(
        "doc_id", "start", "n_tokens", "crc32(payload) AS ids_crc32"
    )


def fluency_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score perplexity with a model fitted on documents labelled high quality, and apply each language's limit."""
    docs = read_table(spark, data_dir, DOCUMENTS)
    fluency_filter = FluencyFilter.fit(
        select_reference_documents(docs, read_table(spark, data_dir, LABELS))
    )
    return fluency_filter.verdicts(docs).drop("doc_key")
