"""Test each stage of the corpus pipeline."""

import pytest

import corpus_pipeline
from offerrank.llm import jobs
from offerrank.llm.frames import store
from offerrank.llm.secret_scan import REDACTION_PLACEHOLDER
from offerrank.sources.tables import read_table
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    LABEL_SCHEMA,
    documents,
    make_documents,
    make_edge_case_rows,
)
from tests.support import as_pandas, as_tuples, executed_plans, create_partitioned_df

JVM_ONLY_STAGES = ("secret_scan", "source_mixing")


@pytest.fixture(scope="module")
def stages(spark, medium_dir):
    """Return the input (with edge cases and near-duplicates added) and each stage's output, plus the executed plans."""
    rows = as_tuples(read_table(spark, medium_dir, jobs.DOCUMENTS))
    near_duplicates = make_documents((f"{row[1]} the" for row in rows[:20]), 2_000)
    stage_dfs = [documents(spark, rows + make_edge_case_rows() + near_duplicates)]
    plans = {}
    for name, stage in corpus_pipeline.STAGES:
        with executed_plans(spark) as plans[name]:
            stage_dfs.append(store(stage(spark, stage_dfs[-1], medium_dir)))
    return stage_dfs, plans


def test_all_stages_except_last_preserve_input_schema(stages):
    stage_dfs, _ = stages
    assert all(df.dtypes == stage_dfs[0].dtypes for df in stage_dfs[:-1])


def test_each_stage_applies_its_transformation(spark, medium_dir, stages):
    raw, filtered, deduplicated, redacted, mixed, encoded = map(as_pandas, stages[0])
    labels = as_pandas(read_table(spark, medium_dir, jobs.LABELS))
    keep_rate = labels.doc_id.isin(filtered.doc_id).groupby(labels.quality).mean()
    assert (
        keep_rate[1] > 0.98
        and keep_rate[0] < 0.3
        and set(filtered.text) < set(raw.text)
    )
    assert (
        not filtered.text.is_unique
        and deduplicated.text.is_unique
        and set(deduplicated.text) < set(filtered.text)
    )
    n_docs_with_secrets = deduplicated.text.str.contains('token = "').sum()
    assert len(redacted) == len(deduplicated)
    assert (
        redacted.text.str.contains(
            f'token = "{REDACTION_PLACEHOLDER}"', regex=False
        ).sum()
        == n_docs_with_secrets
        > 0
    )
    assert (redacted.n_chars == redacted.text.str.len()).all()
    assert (
        set(mixed.text) < set(redacted.text) and 0.3 < len(mixed) / len(redacted) < 0.75
    )
    assert (
        sorted(encoded.text) == sorted(mixed.text)
        and (encoded.n_tokens == encoded.ids.map(len)).all()
    )


@pytest.mark.parametrize("name", JVM_ONLY_STAGES)
def test_jvm_only_stages_use_no_python_udfs(stages, name):
    plans = "".join(stages[1][name])
    assert "Scan parquet" in plans and not [
        node for node in ("Python", "Pandas", "Arrow") if node in plans
    ]


def test_empty_input_returns_no_rows(spark, tmp_path):
    for name, schema in (
        (jobs.DOCUMENTS, DOCUMENT_SCHEMA),
        (jobs.LABELS, LABEL_SCHEMA),
    ):
        create_partitioned_df(spark, [], schema).write.parquet(
            f"{tmp_path}/{name}.parquet"
        )
    result_df = corpus_pipeline.run(spark, str(tmp_path))
    assert result_df.isEmpty() and result_df.columns == [
        "doc_id",
        "n_tokens",
        "ids",
        "text",
    ]
