"""Tests that streaming jobs match batch results regardless of micro-batch boundaries, restarts and failed batches."""

import random
from itertools import count

import pytest
from pyspark.errors import StreamingQueryException

from offerrank.errors import MissingInputError
from offerrank.plans import features_sql, uploads_sql
from offerrank.schema import RESPONSES, SCORED, TRAIN, UPLOADS
from offerrank.sources import upsert_table
from offerrank.sources.files import write_text
from offerrank.sources.tables import read_table
from offerrank.sources.upload_store import UploadStore
from offerrank.streaming import customers, outcomes, results_sql
from tests.odd_tables import add_table_file, read_sample_rows
from tests.support import assert_matches_sql


def make_batches_with_duplicates(table_name):
    """Return the table's sample rows as three shuffled batches, with a quarter of the rows duplicated."""
    rows = read_sample_rows(table_name)
    rows += rows[::4]
    random.Random(2).shuffle(rows)
    return rows[0::3], rows[1::3], rows[2::3]


@pytest.mark.parametrize(
    ("job", "table", "commits_per_batch", "sql"),
    [
        (outcomes.stream_latest_outcomes, RESPONSES, 1, results_sql.LATEST_OUTCOMES),
        (outcomes.stream_daily_response, RESPONSES, 2, results_sql.DAILY_RESPONSE),
        (customers.stream_encoding_refresh, TRAIN, 2, features_sql.ENCODING_MAP),
        (customers.stream_upload_quality, UPLOADS, 1, results_sql.DAILY_UPLOAD_QUALITY),
    ],
    ids=["latest outcomes", "daily response", "encodings", "upload quality"],
)
def test_stream_recovers_after_restart_and_failed_batch(
    spark, tmp_path, monkeypatch, job, table, commits_per_batch, sql
):
    def run_stream():
        return job(spark, str(tmp_path), f"{tmp_path}/output", files_per_batch=1)

    first_batch, *remaining_batches = make_batches_with_duplicates(table)
    add_table_file(tmp_path, SCORED, read_sample_rows(SCORED))
    add_table_file(tmp_path, table, first_batch)
    assert_matches_sql(run_stream(), str(tmp_path), sql)

    for rows in remaining_batches:
        add_table_file(tmp_path, table, rows)
    commit_counter = count(1)

    def fail_last_commit_of_batch(session, path, text):
        if path.endswith("_COMMITTED") and next(commit_counter) == commits_per_batch:
            raise InterruptedError
        write_text(session, path, text)

    monkeypatch.setattr(upsert_table, "write_text", fail_last_commit_of_batch)
    with pytest.raises(StreamingQueryException):
        run_stream()
    assert_matches_sql(run_stream(), str(tmp_path), sql)
    if table == UPLOADS:
        accepted_df = (
            UploadStore(spark, f"{tmp_path}/output/uploads")
            .accepted()
            .drop("uploaded_at")
        )
        assert_matches_sql(accepted_df, str(tmp_path), uploads_sql.ACCEPTED_LINES)


def test_stream_raises_on_missing_source_table(spark, tmp_path):
    with pytest.raises(MissingInputError, match=RESPONSES):
        outcomes.stream_latest_outcomes(spark, str(tmp_path))
