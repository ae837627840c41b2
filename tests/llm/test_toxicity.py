"""Tests for the noisy-OR toxicity model: holdout accuracy, sentence localization and data leakage."""

import math
import zlib

import pytest
from pyspark.sql import functions as F

from offerrank.llm import jobs
from offerrank.llm.toxicity import ToxicityModel, ToxicityTrainingConfig
from offerrank.sources.tables import read_table
from tests import brute_force
from tests.llm.corpus import (
    LABEL_SCHEMA,
    documents,
    make_documents,
    make_edge_case_rows,
    prose,
)
from tests.support import as_pandas, as_tuples, assert_same_rows, create_partitioned_df

# Made-up insults.
INSULTS = ("grobnik", "zwerfel", "plonkus")


def make_insult(index):
    return f"You bane {INSULTS[index % 3]} toru!"


@pytest.fixture(scope="module")
def stored_scores(spark, medium_dir):
    return as_pandas(jobs.toxicity_scores(spark, medium_dir))


@pytest.mark.parametrize("bytes_per_label", [2**26, 60_000], ids=["whole", "sampled"])
def test_locates_toxic_sentence_from_document_level_labels(
    spark, tmp_path, bytes_per_label
):
    texts = [
        f"{prose(doc_id, 50)} {make_insult(doc_id) * (doc_id % 5 == 0)} {prose(-doc_id, 50)}"
        for doc_id in range(300)
    ]
    labels_df = create_partitioned_df(
        spark,
        [(doc_id, 1, int(doc_id % 5 == 0)) for doc_id in range(1_200)],
        LABEL_SCHEMA,
    )
    config = ToxicityTrainingConfig(bytes_per_label=bytes_per_label)
    ToxicityModel.fit(
        documents(spark, make_documents(texts) + make_edge_case_rows()[:8]),
        labels_df,
        config,
    ).save(spark, f"{tmp_path}/model")
    unseen_texts = [
        f"傷🚗 {prose('a', 5_000)}\n {make_insult(1).upper()}  {prose('b')}",
        prose("c", 50_000),
    ]
    toxic, clean = sorted(
        ToxicityModel.load(spark, f"{tmp_path}/model")
        .score(documents(spark, make_documents(unseen_texts)))
        .collect()
    )
    assert toxic.score > 0.8 and [
        unseen_texts[0][span.start : span.stop] for span in toxic.offending
    ] == [make_insult(1).upper()]
    assert clean.score < 0.2 and not clean.offending


def test_document_score_is_noisy_or_of_sentence_scores(spark):
    model = ToxicityModel(
        ["grob", "ugh "], [math.log(3), math.log(3)], bias=-math.log(9), leak=0.1
    )
    texts = ["Fine.", "Grobnik, grobs.", "«Ugh»—grobnik", "Ugh. Ugh!\nUgh", "Ughs"]
    expected = [0.1, 1 - 0.9 * 0.75, 1 - 0.9 * 0.5, 1 - 0.9 * 0.75**3, 0.1]
    expected_edge_cases = [(row[0], 0.1) for row in make_edge_case_rows()]
    scored_df = model.score(
        documents(spark, make_documents(texts) + make_edge_case_rows())
    )
    assert_same_rows(
        scored_df.select("doc_id", "score"),
        [*enumerate(expected), *expected_edge_cases],
    )
    assert scored_df.where("(score >= 0.5) != (size(offending) > 0)").isEmpty()


@pytest.mark.parametrize(
    "marks", [[], [(1_003, None, 0), (1_004, 1, None), (None, 1, 1)]]
)
def test_model_flags_nothing_when_trained_without_both_classes(spark, marks):
    docs_df = documents(spark, make_edge_case_rows())
    model = ToxicityModel.fit(
        docs_df, create_partitioned_df(spark, marks, LABEL_SCHEMA)
    )
    assert (
        not model.cues and model.leak < 0.05 and model.score(docs_df.limit(0)).isEmpty()
    )


def test_holdout_auc_and_accuracy_exceed_thresholds(spark, medium_dir, stored_scores):
    assert list(stored_scores.held_out) == [
        zlib.crc32(str(doc_id).encode()) % 5 == 0 for doc_id in stored_scores.doc_id
    ]
    holdout = stored_scores[stored_scores.held_out].merge(
        as_pandas(read_table(spark, medium_dir, jobs.LABELS))
    )
    assert (
        brute_force.roc_auc(holdout.toxic, holdout.score) > 0.85
        and (holdout.predicted == holdout.toxic).mean() > 0.93
    )


def test_scores_are_independent_of_holdout_labels_language_and_source(
    spark, medium_dir, stored_scores, tmp_path
):
    docs_df, labels_df = (
        read_table(spark, medium_dir, name) for name in (jobs.DOCUMENTS, jobs.LABELS)
    )
    docs_df.withColumns({"lang": F.lit("xx"), "source": F.lit("yy")}).repartition(
        5
    ).write.parquet(f"{tmp_path}/documents.parquet")
    labels_df.withColumn(
        "toxic", F.expr(f"IF({jobs.IS_HELD_OUT}, 1 - toxic, toxic)")
    ).write.parquet(f"{tmp_path}/labels.parquet")
    rerun_scores = as_tuples(
        jobs.toxicity_scores(spark, str(tmp_path)).select("doc_id", "score")
    )
    assert sorted(rerun_scores) == sorted(
        zip(stored_scores.doc_id, stored_scores.score)
    )
