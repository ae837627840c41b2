"""Tests for CSV round trips, header validation, persisted tables and the checkpoint directory."""

import csv
import io
import json
from pathlib import Path
from types import SimpleNamespace

import pytest

from offerrank.errors import ColumnContractError, MissingInputError
from offerrank.operators.quality import with_not_null_assertion
from offerrank.schema import CUSTOMER_COLUMNS, SUBMISSION_TEMPLATE, TEST
from offerrank.session import create_local_dataframe, session_setting
from offerrank.sources import csv_files, csv_records, scratch
from offerrank.sources.tables import read_bundle
from offerrank.sources.upsert_table import UpsertTable
from tests.odd_tables import HEADER, DEFAULT_CUSTOMER, line
from tests.support import (
    as_tuples,
    assert_same_rows,
    read_csv_export,
    create_partitioned_df,
)

# Synthetic strings covering edge cases that a CSV writer or reader could mishandle.
EDGE_CASE_TEXTS = [
    " ends ",
    '"',
    'a,"b"',
    "a\\b\\",
    '\\"',
    "two\nlines\n",
    "cr\rlf\r\n",
    "#x",
    "傷🚗",
    "\t",
    "NaN",
]


def test_csv_round_trip_is_lossless(spark, tmp_path):
    rows = [(text, i / 7) for i, text in enumerate([*EDGE_CASE_TEXTS, "", None])]
    csv_files.write_csv(
        create_partitioned_df(spark, rows, "text string, share double"),
        str(tmp_path / "rows"),
    )
    assert set(
        as_tuples(
            csv_files.read_csv(
                spark, str(tmp_path / "rows"), "text string, share double"
            )
        )
    ) == set(rows)


def test_write_csv_does_not_overwrite_unrelated_directory(spark, tmp_path):
    (tmp_path / "submission").mkdir()
    (tmp_path / "submission" / "notes.txt").write_text("keep")
    with pytest.raises(FileExistsError, match="submission"):
        csv_files.write_csv(spark.range(1), str(tmp_path / "submission"))
    assert (tmp_path / "submission" / "notes.txt").read_text() == "keep"


def test_raw_bundle_round_trip_reads_empty_strings_and_nan_as_null(
    spark, odd_dir, tmp_path
):
    tables = read_bundle(spark, odd_dir).by_name()
    for name, df in tables.items():
        csv_files.write_csv(
            csv_files.with_source_column_names(df),
            f"{tmp_path}/{csv_files.RAW_FILES[name]}",
        )
    original_contents = {file: file.read_bytes() for file in tmp_path.rglob("part-*")}
    for name, df in csv_files.read_raw_bundle(spark, str(tmp_path)).by_name().items():
        source_rows = as_tuples(tables[name])
        assert df.dtypes == tables[name].dtypes
        assert_same_rows(
            df,
            [
                tuple(None if str(value) in ("", "nan") else value for value in row)
                for row in source_rows
            ],
        )
    assert original_contents == {
        file: file.read_bytes() for file in tmp_path.rglob("part-*")
    }


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_parses_multiline_records_across_input_splits(spark, tmp_path, line_end):
    notes = [
        *EDGE_CASE_TEXTS,
        'a "long"\n\nnote,\n' * 300,
        f"{HEADER}\n{line(7)}\n" * 20,
    ] * 4
    rows = [
        tuple(({"id": n} | DEFAULT_CUSTOMER | {"vehicle_damage": note}).values())
        for n, note in enumerate(notes)
    ]
    content = io.StringIO()
    csv.writer(content, lineterminator=line_end).writerows([HEADER.split(","), *rows])
    (tmp_path / "test.csv").write_bytes(content.getvalue().encode())
    with session_setting(spark, "spark.sql.files.maxPartitionBytes", "1500"):
        lines_df = csv_records._read_numbered_lines(spark, str(tmp_path))
        (actual_df,) = csv_files.read_raw_tables(
            spark, {TEST: str(tmp_path / "test.csv")}
        )
    assert lines_df.selectExpr("count(DISTINCT shiftright(place, 33))").first()[0] > 10
    assert_same_rows(actual_df, rows)


@pytest.mark.parametrize(
    ("lines", "message"),
    [
        (['1,"0', "2,0"], "never closed"),
        (['1,0"', '2,0"'], "Not a CSV record"),
        (["1,0,0"], "Not a CSV record of 2"),
    ],
)
def test_read_fails_on_malformed_records(spark, tmp_path, lines, message):
    (tmp_path / "a.csv").write_text("\n".join(["id,Response", *lines]))
    with pytest.raises(Exception, match=message):
        csv_files.read_raw_tables(spark, {SUBMISSION_TEMPLATE: str(tmp_path)})


def test_read_customer_file_resolves_columns_by_name_and_keeps_extra_columns(
    spark, tmp_path
):
    header, values = (
        ",".join(reversed(text.split(","))) for text in (HEADER.upper(), line(5))
    )
    (tmp_path / "a.csv").write_text(f"Sales rep.,{header}\nKim,{values}\n")
    df = csv_files.read_customer_file(spark, str(tmp_path))
    assert df.columns == [*CUSTOMER_COLUMNS, "Sales rep."]
    assert as_tuples(df) == [(5, *DEFAULT_CUSTOMER.values(), "Kim")]
    (tmp_path / "a.csv").write_text("id,Gender\n1,Male\n")
    with pytest.raises(ColumnContractError, match="vintage"):
        csv_files.read_customer_file(spark, str(tmp_path))


def test_reads_single_file_with_bom_and_crlf_line_endings(spark, tmp_path):
    (tmp_path / "test.csv").write_bytes(
        f"{HEADER}\r\n{line(1)}\r\n{line(2)}".encode("utf-8-sig")
    )
    (df,) = csv_files.read_raw_tables(spark, {TEST: str(tmp_path / "test.csv")})
    assert_same_rows(df.select("id", "vintage"), [(1, 100), (2, 100)])


@pytest.mark.parametrize(
    "header", ["Response,id", "id,response", "id", "id,Response,Extra", "1,0"]
)
def test_read_fails_on_header_mismatch_in_any_file(spark, tmp_path, header):
    (tmp_path / "a.csv").write_text("id,Response\n1,0\n")
    (tmp_path / "b.csv").write_text(f"{header}\n2,0\n")
    with pytest.raises(ColumnContractError, match="header"):
        csv_files.read_raw_tables(spark, {SUBMISSION_TEMPLATE: str(tmp_path)})


def test_parses_common_null_markers_and_integer_formats(spark, tmp_path):
    lines = [
        HEADER,
        line(2**63 - 1, age="35.0", annual_premium="nan"),
        line(2, age="NA", annual_premium="inf"),
    ]
    (tmp_path / "test.csv").write_text("\n".join(lines))
    (df,) = csv_files.read_raw_tables(spark, {TEST: str(tmp_path)})
    assert_same_rows(
        df.select("id", "age", "annual_premium"),
        [(2**63 - 1, 35, None), (2, None, float("inf"))],
    )


def test_read_fails_on_invalid_value_in_numeric_column(spark, tmp_path):
    (tmp_path / "test.csv").write_text("\n".join([HEADER, line(age="35.5")]))
    with pytest.raises(Exception, match="Age must be a bigint, not: 35.5"):
        csv_files.read_raw_tables(spark, {TEST: str(tmp_path)})


def test_missing_raw_file_raises_descriptive_error(spark, tmp_path):
    with pytest.raises(MissingInputError, match="train.csv"):
        csv_files.read_raw_bundle(spark, str(tmp_path))
    with pytest.raises(MissingInputError, match="no files"):
        csv_files.read_raw_tables(spark, {TEST: str(tmp_path)})


@pytest.mark.parametrize("gap", [None, float("nan")])
def test_export_commits_nothing_when_not_null_assertion_fails(spark, tmp_path, gap):
    df = create_partitioned_df(spark, [(1, 1.0), (2, gap)], "id bigint, premium double")
    with pytest.raises(Exception, match="The batch holds a missing value"):
        csv_files.write_csv(
            with_not_null_assertion(df, "The batch"), str(tmp_path / "out")
        )
    assert not read_csv_export(tmp_path)


def test_upserts_replace_duplicate_keys_and_survive_compaction(spark, tmp_path):
    schema = "id bigint, note string"
    table = UpsertTable(spark, str(tmp_path), schema, ("id",), max_change_sets=3)
    assert not table.exists() and table.read().isEmpty()
    expected = [(1, "a"), (1, "b"), (2, "c"), (2, "c")]
    table.replace(create_local_dataframe(spark, expected, schema))
    for key, note in [(1, "x"), (1, None), (3, "y"), (3, "z")]:
        table.upsert(create_local_dataframe(spark, [(key, note)], schema))
        expected = [row for row in expected if row[0] != key] + [(key, note)]
        assert_same_rows(table.read(), expected)
    assert len(list(tmp_path.glob("*/_SNAPSHOT"))) == 2


def test_retention_deletes_own_expired_snapshots_and_only_lists_those_of_other_jobs(
    spark, tmp_path
):
    existing_snapshot_dir = tmp_path / "version=0"
    spark.range(1).write.parquet(str(existing_snapshot_dir))
    for marker in ("_SNAPSHOT", "_COMMITTED"):
        (existing_snapshot_dir / marker).touch()
    table = UpsertTable(spark, str(tmp_path), "id bigint", ("id",), kept_snapshots=2)
    for size in range(2, 6):
        table.replace(spark.range(size))
    assert sorted(version_dir.name for version_dir in tmp_path.glob("version=*")) == [
        "version=0",
        "version=3",
        "version=4",
    ]
    assert table.read().count() == 5 and table.expired_folders() == [
        str(existing_snapshot_dir)
    ]


def test_uncommitted_upsert_is_ignored_and_overwritten(spark, tmp_path):
    schema = "id bigint, note string"
    table = UpsertTable(spark, str(tmp_path), schema, ("id",))
    scratch.write_parquet(
        create_local_dataframe(spark, [(9, "half written")], schema),
        f"{tmp_path}/version=0",
    )
    assert table.read().isEmpty()
    table.upsert(create_local_dataframe(spark, [(1, "a")], schema))
    assert as_tuples(table.read()) == [(1, "a")]


def test_temporary_scratch_tables_removes_only_tables_created_in_context(spark):
    checkpoint_dir = Path(scratch.get_checkpoint_dir(spark).removeprefix("file:"))
    existing_df = scratch.materialize(spark.range(3))
    existing_paths = set(checkpoint_dir.glob("table-*"))
    with scratch.temporary_scratch_tables(spark):
        scratch.materialize(spark.range(3))
        assert len(set(checkpoint_dir.glob("table-*")) - existing_paths) == 1
    assert (
        set(checkpoint_dir.glob("table-*")) == existing_paths
        and existing_df.count() == 3
    )


def test_drop_materialized_deletes_only_scratch_tables(spark, tmp_path):
    external_df = scratch.write_parquet(spark.range(3), f"{tmp_path}/given")
    scratch_df = scratch.materialize(spark.range(3))
    scratch.drop_materialized(external_df, scratch_df)
    assert external_df.count() == 3 and not any(
        Path(file.removeprefix("file:")).exists() for file in scratch_df.inputFiles()
    )


def test_cluster_requires_shared_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))


@pytest.mark.parametrize(
    ("variable", "expected"), [("/own", "/own"), ("", "/warehouse/checkpoints")]
)
def test_local_checkpoint_dir_falls_back_to_env_var_or_warehouse(
    monkeypatch, variable, expected
):
    monkeypatch.setenv(scratch.LOCAL_CHECKPOINT_ENV_VAR, variable)
    checkpoint_dirs = [None]
    context = SimpleNamespace(
        master="local[2]",
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    session = SimpleNamespace(
        sparkContext=context, conf={"spark.sql.warehouse.dir": "/warehouse"}
    )
    assert scratch.get_checkpoint_dir(session) == expected
