"""Test upload parsing, storage, scoring and merging with synthetic files, some deliberately malformed."""

import pytest
from offerrank.operators.uploads import parse_lines
from offerrank.plans import uploads, uploads_sql
from offerrank.schema import TABLE_TYPES, TEST, UPLOADS, to_ddl
from offerrank.session import create_local_dataframe
from offerrank.sources import upload_store
from offerrank.sources.upload_store import UploadStore
from tests.odd_tables import HEADER, add_table_file, read_sample_rows, line, make_upload
from tests.support import (
    as_pandas,
    as_tuples,
    assert_matches_sql,
    assert_same_rows,
    read_csv_export,
)


def create_uploads_df(spark, *files):
    return create_local_dataframe(
        spark, [tuple(file.values()) for file in files], to_ddl(TABLE_TYPES[UPLOADS])
    )


def test_parse_lines_reports_rejection_reason_per_line(spark):
    expected_reasons = {
        line(-(2**63), age="007", annual_premium="-0.50"): None,
        line(gender='"Fe,""male"""', age='"40"', vintage=""): None,
        line(vehicle_damage='"' + 'x""' * 50_000 + '"'): None,
        line(""): "id is empty",
        line(2**63): "id is not a plain bigint",
        line(age=" 40"): "Age is not a plain bigint",
        line(age="+40"): "Age is not a plain bigint",
        line(age="\N{ARABIC-INDIC DIGIT FOUR}"): "Age is not a plain bigint",
        line(region_code="NaN"): "Region_Code is not a plain double",
        line(region_code="28."): "Region_Code is not a plain double",
        line(vintage="1\N{LINE SEPARATOR}"): "Vintage is not a plain bigint",
        line(gender='"open'): "malformed quoting",
        line(gender='"a"b'): "malformed quoting",
        line() + ",": "12 fields instead of 11",
        " ": "1 fields instead of 11",
    }
    parsed = (
        as_pandas(
            parse_lines(
                create_uploads_df(spark, make_upload(1, HEADER, *expected_reasons))
            )
        )
        .set_index("line_no")
        .sort_index()
    )
    assert list(parsed.reason) == [None, *expected_reasons.values()]
    assert (parsed.age[2], parsed.annual_premium[2], parsed.gender[3]) == (
        7,
        -0.5,
        'Fe,"male"',
    )
    assert parsed.vehicle_damage[4] == 'x"' * 50_000


def test_invalid_header_quarantines_entire_file_without_blocking_others(
    spark, tmp_path
):
    store = UploadStore(spark, str(tmp_path))
    valid_header_upload = make_upload(
        2,
        "\N{ZERO WIDTH NO-BREAK SPACE}" + HEADER + "\r",
        "\r",
        line(5) + "\r",
        "cut short",
    )
    store.ingest(
        create_uploads_df(
            spark,
            make_upload(1, HEADER + ",Age", line() + ",40"),
            valid_header_upload,
            valid_header_upload,
        )
    )
    assert as_tuples(
        store.accepted().select("upload_id", "line_no", "id", "vintage")
    ) == [(2, 3, 5, 100)]
    assert_same_rows(
        store.quarantine().select("upload_id", "status", "reason", "line"),
        [
            (1, "refused", "the header must name once: Age", HEADER + ",Age"),
            (1, "refused", "the header must name once: Age", line() + ",40"),
            (2, "rejected", "1 fields instead of 11", "cut short"),
        ],
    )


def test_ingest_is_idempotent_across_reruns_and_interruptions(
    spark, tmp_path, monkeypatch
):
    store = UploadStore(spark, str(tmp_path))
    first = make_upload(1, HEADER, line(1))
    second = make_upload(2, HEADER, line(2))
    store.ingest(create_uploads_df(spark, first))

    def raise_interrupted(*_):
        raise InterruptedError

    with monkeypatch.context() as patched, pytest.raises(InterruptedError):
        patched.setattr(upload_store, "write_text", raise_interrupted)
        store.ingest(create_uploads_df(spark, first, second))
    assert store.accepted().count() == 1
    for _ in range(2):
        store.ingest(create_uploads_df(spark, first, second))
    for accepted_df in (store.accepted(), spark.read.parquet(f"{tmp_path}/accepted")):
        assert_same_rows(accepted_df.select("id"), [(1,), (2,)])


def test_null_export_gate_exports_only_complete_batches(spark, small_dir, tmp_path):
    batches = as_pandas(uploads.null_export_gate(spark, small_dir, str(tmp_path)))
    passed = batches[batches.exported]
    failed = batches[~batches.exported]
    exported_rows = read_csv_export(tmp_path / "complete_uploads")
    assert sorted(int(row["upload_id"]) for row in exported_rows) == sorted(
        passed.upload_id.repeat(passed.row_count)
    )
    assert all(all(row.values()) for row in exported_rows)
    report_rows = read_csv_export(tmp_path / "reports" / "incomplete_uploads")
    assert (
        sorted(int(row["upload_id"]) for row in report_rows)
        == sorted(failed.upload_id)
        != []
    )


def test_upsert_handles_out_of_order_and_replayed_uploads(spark, small_dir, tmp_path):
    newest_first = sorted(
        read_sample_rows(UPLOADS),
        key=lambda upload: upload["uploaded_at"],
        reverse=True,
    )
    midpoint = len(newest_first) // 2
    add_table_file(tmp_path, TEST, read_sample_rows(TEST))
    for batch in (newest_first[:midpoint], newest_first[midpoint:], newest_first):
        add_table_file(tmp_path, UPLOADS, batch)
        merged_df = uploads.upsert_uploaded_customers(
            spark, str(tmp_path), f"{tmp_path}/output"
        )
    assert_matches_sql(merged_df, small_dir, uploads_sql.MERGED_CUSTOMERS)
