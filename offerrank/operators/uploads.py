"""Parse and validate customer CSV files uploaded for scoring. Each file's full text is in a ``content`` column."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerrank.functions.csv_text import (
    split_lines_sql,
    split_fields_sql,
    cast_field_sql,
)
from offerrank.functions.values import replace_nan_with_null, sql_text, utc_date
from offerrank.schema import (
    ATTRIBUTE_COLUMNS,
    CUSTOMER_COLUMNS,
    CUSTOMER_TYPES,
    SOURCE_COLUMN_NAMES,
    ID,
    LABEL,
)

HEADER = "header"
ACCEPTED = "accepted"
REJECTED = "rejected"
REFUSED = "refused"

LINES_PER_BLOCK = 1_000

_REQUIRED_NAMES = [sql_text(SOURCE_COLUMN_NAMES[name]) for name in CUSTOMER_COLUMNS]
_REQUIRED_NAMES_SQL = f"array({', '.join(_REQUIRED_NAMES)})"
_HEADER_NAMES = f"IF(header = '', NULL, {split_fields_sql('header')})"
_LINE_VERSION = "struct(uploaded_at, upload_id, line_no)"


def check_headers(uploads_df: DataFrame) -> DataFrame:
    """Compare each upload's header with the column contract. An empty or malformed header has no column names."""
    first_line_expr = (
        r"IF(contains(content, '\n'), left(content, instr(content, '\n')), content)"
    )
    headers_df = uploads_df.selectExpr(
        "upload_id", f"{first_line_expr} AS opening"
    ).distinct()
    column_names_df = headers_df.selectExpr(
        "upload_id", f"{split_lines_sql('opening')}[0] AS header"
    ).selectExpr("upload_id", f"coalesce({_HEADER_NAMES}, array()) AS names")
    return column_names_df.selectExpr(
        "upload_id",
        "BIGINT(size(names)) AS column_count",
        f"array_join(array_except({_REQUIRED_NAMES_SQL}, names), '|') AS missing_columns",
        f"array_join(filter(names, name -> NOT array_contains({_REQUIRED_NAMES_SQL}, name)), '|') AS extra_columns",
        f"array_contains(names, {sql_text(SOURCE_COLUMN_NAMES[LABEL])}) AS has_label",
        f"names = {_REQUIRED_NAMES_SQL} AS matches_contract",
    )


def parse_lines(uploads_df: DataFrame) -> DataFrame:
    """Parse each distinct upload into one row for line 1 and one for every other non-empty line.

    ``status`` is ``REFUSED`` on all lines of a file whose header does not contain each required column exactly once.
    Otherwise it is ``HEADER`` on line 1 and ``ACCEPTED`` or ``REJECTED`` on data lines. Accepted lines have the typed
    customer columns; refused and rejected ones have a ``reason`` and the raw ``line``. Materialize the result before
    filtering it by status, or each filter recomputes the parsing.
    """
    lines_df = _split_into_line_blocks(uploads_df).selectExpr(
        "* EXCEPT (block)", "posexplode(block) AS (place, line)"
    )
    fields_df = lines_df.filter("line <> '' OR first_line_no + place = 1").selectExpr(
        "*",
        "first_line_no + place AS line_no",
        f"IF(refusal IS NULL, {split_fields_sql('line')}, NULL) AS fields",
    )
    raw_field_exprs = [
        f"get(fields, places[{i}]) AS {name}_text"
        for i, name in enumerate(CUSTOMER_COLUMNS)
    ]
    cast_exprs = [
        f"{cast_field_sql(f'{name}_text', data_type)} AS {name}"
        for name, data_type in CUSTOMER_TYPES.items()
    ]
    cast_error_cases = " ".join(
        f"WHEN {name}_text <> '' AND {name} IS NULL THEN '{SOURCE_COLUMN_NAMES[name]} is not a plain {data_type}'"
        for name, data_type in CUSTOMER_TYPES.items()
        if data_type != "string"
    )
    reason_expr = f"""CASE WHEN refusal IS NOT NULL OR line_no = 1 THEN refusal
                      WHEN fields IS NULL THEN 'malformed quoting'
                      WHEN size(fields) <> width THEN concat(size(fields), ' fields instead of ', width)
                      WHEN {ID}_text = '' THEN 'id is empty'
                      {cast_error_cases} END AS reason"""
    status_expr = f"""CASE WHEN refusal IS NOT NULL THEN '{REFUSED}' WHEN line_no = 1 THEN '{HEADER}'
                      WHEN reason IS NULL THEN '{ACCEPTED}' ELSE '{REJECTED}' END AS status"""
    parsed_df = (
        fields_df.selectExpr("*", *raw_field_exprs)
        .selectExpr("*", *cast_exprs)
        .selectExpr("*", reason_expr)
    )
    return parsed_df.selectExpr(
        "upload_id",
        "uploaded_at",
        "file_name",
        "line_no",
        status_expr,
        "reason",
        "IF(reason IS NULL, NULL, line) AS line",
        *CUSTOMER_COLUMNS,
    )


def _split_into_line_blocks(uploads_df: DataFrame) -> DataFrame:
    """Validate each header, then split the file into blocks of lines with any header error and the column positions.

    A single shuffle by block both deduplicates redelivered uploads and distributes a very large file across tasks.
    """
    files_df = uploads_df.selectExpr(
        "upload_id",
        "uploaded_at",
        "file_name",
        f"{split_lines_sql('content')} AS lines",
    )
    with_header_df = files_df.selectExpr("*", "lines[0] AS header").selectExpr(
        "*", f"{_HEADER_NAMES} AS names"
    )
    invalid_columns_expr = f"filter({_REQUIRED_NAMES_SQL}, required -> size(filter(names, name -> name = required)) <> 1) AS not_once"
    header_error_expr = """CASE WHEN names IS NULL THEN 'the header is absent or malformed'
                      WHEN size(not_once) > 0 THEN concat('the header must name once: ', array_join(not_once, ', '))
                 END AS refusal"""
    validated_df = with_header_df.selectExpr("*", invalid_columns_expr).selectExpr(
        "* EXCEPT (header, names, not_once)",
        header_error_expr,
        "size(names) AS width",
        f"array({', '.join(f'INT(array_position(names, {name})) - 1' for name in _REQUIRED_NAMES)}) AS places",
    )
    blocks_expr = f"""inline(transform(sequence(1, size(lines), {LINES_PER_BLOCK}),
        start -> struct(BIGINT(start) AS first_line_no, slice(lines, start, {LINES_PER_BLOCK}) AS block)))"""
    return validated_df.selectExpr("* EXCEPT (lines)", blocks_expr).dropDuplicates(
        ["upload_id", "first_line_no"]
    )


def get_accepted_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the accepted lines as typed customer rows, with their source upload and line number."""
    return parsed_df.filter(f"status = '{ACCEPTED}'").select(
        "upload_id", "uploaded_at", "line_no", *CUSTOMER_COLUMNS
    )


def get_quarantined_lines(parsed_df: DataFrame) -> DataFrame:
    """Return rejected lines and the lines of refused files, with their raw text and the failure reason."""
    quarantined_df = parsed_df.filter(f"status IN ('{REJECTED}', '{REFUSED}')")
    return quarantined_df.select(
        "upload_id", "uploaded_at", "file_name", "line_no", "status", "reason", "line"
    )


def summarize_files(parsed_df: DataFrame) -> DataFrame:
    """Return one row per upload with its refused flag and its accepted and rejected line counts."""
    return parsed_df.groupBy("upload_id", "uploaded_at", "file_name").agg(
        F.expr(f"bool_or(status = '{REFUSED}') AS refused"),
        F.expr(f"count_if(status = '{ACCEPTED}') AS accepted_lines"),
        F.expr(f"count_if(status = '{REJECTED}') AS rejected_lines"),
    )


def aggregate_daily_quality(summaries_df: DataFrame) -> DataFrame:
    """Aggregate the output of ``summarize_files`` by UTC upload date."""
    return summaries_df.groupBy(utc_date("uploaded_at").alias("upload_day")).agg(
        F.expr("count(*) AS files"),
        F.expr("count_if(refused) AS refused_files"),
        F.expr("sum(accepted_lines) AS accepted_lines"),
        F.expr("sum(rejected_lines) AS rejected_lines"),
    )


def to_initial_snapshot(customers_df: DataFrame) -> DataFrame:
    """Build the initial snapshot of the upsert target table, with ``change_type`` 'kept' and null upload metadata."""
    return replace_nan_with_null(customers_df).selectExpr(
        *CUSTOMER_COLUMNS,
        "'kept' AS change_type",
        "CAST(NULL AS TIMESTAMP_LTZ) AS uploaded_at",
        "BIGINT(NULL) AS upload_id",
        "BIGINT(NULL) AS line_no",
    )


def get_customer_upserts(stored_df: DataFrame, accepted_df: DataFrame) -> DataFrame:
    """Return the latest accepted line for each id, unless the stored row has the same or a newer version.

    Versions are ordered by upload time, then upload id, then line number. ``change_type`` is 'updated' if the id was in
    the initial snapshot and 'inserted' otherwise, so it does not depend on how uploads are ordered or batched.
    """
    versioned_line_expr = (
        f"struct({_LINE_VERSION} AS version, {', '.join(ATTRIBUTE_COLUMNS)})"
    )
    latest_df = accepted_df.groupBy(ID).agg(
        F.expr(f"max({versioned_line_expr}) AS line")
    )
    stored_versions_df = stored_df.groupBy(ID).agg(
        F.expr("bool_or(change_type <> 'inserted') AS from_start"),
        # Only 'kept' rows can have duplicate ids, and their version is null, so all three maxima come from one row.
        *(
            F.expr(f"max({name}) AS {name}")
            for name in ("uploaded_at", "upload_id", "line_no")
        ),
    )
    upserts_df = latest_df.join(stored_versions_df, ID, "left").filter(
        f"upload_id IS NULL OR line.version > {_LINE_VERSION}"
    )
    return upserts_df.selectExpr(
        ID,
        *(f"line.{name}" for name in ATTRIBUTE_COLUMNS),
        "IF(from_start, 'updated', 'inserted') AS change_type",
        "line.version.*",
    )
