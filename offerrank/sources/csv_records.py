"""Parse CSV files of any size into records, with one task per file split.

Spark's reader needs ``multiLine`` for quoted line breaks, which forces each file into a single task. This module reads
files as lines instead. A line with an odd number of quotes opens or closes a multiline record, so a running count of
such lines, first within each split and then across splits, identifies the lines that belong to the same record.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerrank.errors import ColumnContractError, MissingInputError
from offerrank.functions.csv_text import split_fields_sql
from offerrank.operators.joins import SizedTable
from offerrank.sources.scratch import materialize

MAX_HEADER_CHARS = 100_000


@dataclass(frozen=True)
class CsvRecords:
    """Parsed CSV data: the ``header`` shared by all files, and ``rows`` with one ``fields`` array per record."""

    header: list[str]
    rows: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, path: str) -> "CsvRecords":
        """Read an RFC 4180 file or directory of files. Empty lines are skipped; a malformed record fails its task."""
        lines_df = _read_numbered_lines(spark, path)
        header = _get_common_header(lines_df, path)
        records_df = (
            _merge_multiline_records(lines_df, path)
            .filter("record <> ''")
            .withColumn("found", F.expr(split_fields_sql("record")))
        )
        error_sql = f"raise_error(concat('Not a CSV record of {len(header)} fields: ', left(record, 200)))"
        validated_sql = f"IF(size(found) = {len(header)}, found, {error_sql})"
        # The explode ensures that every record is validated exactly once, whichever fields are selected downstream.
        return cls(
            header, records_df.selectExpr(f"explode(array({validated_sql})) AS fields")
        )


def _read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read each line with its position, quote parity (``odd``) and count of earlier odd-quote lines in its split."""
    text_df = spark.read.text(path, lineSep="\n")
    if not text_df.inputFiles():
        raise MissingInputError(f"There are no files in {path}")
    lines_df = text_df.selectExpr(
        "_metadata.file_path AS file",
        "_metadata.file_block_start AS split",
        "monotonically_increasing_id() AS place",
        "value AS line",
        """(octet_length(value) - octet_length(replace(value, '"'))) % 2 AS odd""",
    )
    running_window = (
        "OVER (PARTITION BY file, split ORDER BY place ROWS UNBOUNDED PRECEDING)"
    )
    counted_df = lines_df.selectExpr(
        "*", f"sum(odd) {running_window} - odd AS odd_before"
    )
    return materialize(
        counted_df.selectExpr(
            "*", f"split = 0 AND count(*) {running_window} = 1 AS is_header"
        )
    )


def _get_common_header(lines_df: DataFrame, path: str) -> list[str]:
    header_sql = f"left({_strip_carriage_return('line')}, {MAX_HEADER_CHARS}) AS text"
    headers_df = lines_df.filter("is_header").selectExpr(header_sql).distinct()
    headers = [
        row[0] for row in headers_df.selectExpr(split_fields_sql("text")).head(2)
    ]
    if len(headers) != 1 or headers[0] is None:
        raise ColumnContractError(
            f"The files of {path} must begin with one well-formed header, but have {headers}"
        )
    return headers[0]


def _merge_multiline_records(lines_df: DataFrame, path: str) -> DataFrame:
    """Merge the non-header lines into one row per ``record``. Only multiline records are shuffled again."""
    split_counts_df = lines_df.groupBy("file", "split").agg(F.sum("odd").alias("odd"))
    split_offsets = SizedTable.of(
        split_counts_df.selectExpr(
            "file",
            "split",
            "sum(odd) OVER (PARTITION BY file ORDER BY split) - odd AS odd_earlier",
            "sum(odd) OVER (PARTITION BY file) % 2 = 1 AS unclosed",
        )
    )
    if not split_offsets.rows.filter("unclosed").isEmpty():
        raise ValueError(f"A file of {path} has a quote that is never closed")
    body_df = split_offsets.join_to(lines_df.filter("NOT is_header"), ["file", "split"])
    body_df = body_df.withColumn("turns", F.expr("odd_earlier + odd_before"))
    is_single_line = "odd = 0 AND turns % 2 = 0"
    concat_lines = F.expr(
        r"array_join(sort_array(collect_list(struct(split, place, line))).line, '\n') AS line"
    )
    multiline_df = (
        body_df.filter(f"NOT ({is_single_line})")
        .groupBy("file", F.expr("turns DIV 2"))
        .agg(concat_lines)
    )
    records_df = (
        body_df.filter(is_single_line).select("line").union(multiline_df.select("line"))
    )
    return records_df.selectExpr(f"{_strip_carriage_return('line')} AS record")


def _strip_carriage_return(line: str) -> str:
    return rf"IF(endswith({line}, '\r'), left({line}, length({line}) - 1), {line})"
