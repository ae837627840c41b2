"""Strict parsing of individual CSV lines.

``from_csv`` repairs stray quotes, pads short lines and accepts numbers such as ``1e3``, but upload validation must
reject such lines. The patterns use possessive quantifiers, so they run in linear time and constant stack space.
"""

from offerrank.functions.values import sql_text

# A field is either fully quoted, with inner quotes doubled, or contains no quotes.
_FIELD_PATTERN = r'"(?:[^"]++|"")*+"|[^",]*+'
_VALID_LINE_PATTERN = rf"\A(?>{_FIELD_PATTERN})(?:,(?>{_FIELD_PATTERN}))*+\z"
_NUMBER_PATTERNS = {
    "bigint": r"\A-?[0-9]++\z",
    "double": r"\A-?[0-9]++(?:\.[0-9]++)?\z",
}
_LINE_END_PATTERN = r"\r?\n"
_BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"


def split_lines_sql(content: str) -> str:
    """Build SQL that strips a leading byte-order mark and splits content into lines. Null yields one empty line."""
    text_sql = f"IF(startswith({content}, '{_BYTE_ORDER_MARK}'), substring({content}, 2), coalesce({content}, ''))"
    return f"split({text_sql}, {sql_text(_LINE_END_PATTERN)})"


def split_fields_sql(line: str) -> str:
    """Build SQL that splits a line into unquoted, untrimmed fields. A malformed line yields null."""
    fields_sql = f"regexp_extract_all(concat(',', {line}), {sql_text(f',({_FIELD_PATTERN})')}, 1)"
    unquote_sql = """text -> IF(startswith(text, '"'), replace(substring(text, 2, length(text) - 2), '""', '"'), text)"""
    return f"""CASE WHEN NOT contains({line}, '"') THEN split({line}, ',')
                    WHEN {line} RLIKE {sql_text(_VALID_LINE_PATTERN)} THEN transform({fields_sql}, {unquote_sql}) END"""


def cast_field_sql(field: str, data_type: str) -> str:
    """Build SQL that casts a field. Empty fields and numeric fields not in plain decimal notation yield null."""
    if data_type == "string":
        return f"IF({field} = '', NULL, {field})"
    return f"IF({field} RLIKE {sql_text(_NUMBER_PATTERNS[data_type])}, try_cast({field} AS {data_type}), NULL)"
