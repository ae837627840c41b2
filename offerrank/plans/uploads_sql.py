"""DuckDB reference queries for the upload jobs that do not need a model."""

from offerrank.plans.shared_sql import NAN_AS_NULL

_COLUMN_TYPES = {
    "id": "BIGINT",
    "Gender": "VARCHAR",
    "Age": "BIGINT",
    "Driving_License": "BIGINT",
    "Region_Code": "DOUBLE",
    "Previously_Insured": "BIGINT",
    "Vehicle_Age": "VARCHAR",
    "Vehicle_Damage": "VARCHAR",
    "Annual_Premium": "DOUBLE",
    "Policy_Sales_Channel": "DOUBLE",
    "Vintage": "BIGINT",
}
_REQUIRED_NAMES_SQL = str(list(_COLUMN_TYPES))
_COLUMNS = ", ".join(name.lower() for name in _COLUMN_TYPES)
_TERMINATED_FIELD_PATTERN = '("(?:[^"]|"")*"|[^",]*),'


def _split_fields_sql(line: str) -> str:
    return f"""if({line} <> '' AND regexp_full_match({line} || ',', '({_TERMINATED_FIELD_PATTERN})*'),
        [if(field LIKE '"%', replace(field[2:-2], '""', '"'), field)
         FOR field IN regexp_extract_all({line} || ',', '{_TERMINATED_FIELD_PATTERN}', 1)], NULL)"""


def _get_field_sql(name: str) -> str:
    return f"fields[list_position(names, '{name}')]"


def _is_valid_field_sql(name: str) -> str:
    field_sql = _get_field_sql(name)
    if _COLUMN_TYPES[name] == "BIGINT":
        return f"({field_sql} = '' OR regexp_full_match({field_sql}, '-?[0-9]+') AND try_cast({field_sql} AS BIGINT) IS NOT NULL)"
    return (
        f"regexp_full_match({field_sql}, '(-?[0-9]+([.][0-9]+)?)?')"
        if _COLUMN_TYPES[name] == "DOUBLE"
        else "true"
    )


UPLOADED_FILES = f"""(
    SELECT *, list_sort([name FOR name IN names IF name IN {_REQUIRED_NAMES_SQL}]) = list_sort({_REQUIRED_NAMES_SQL}) AS usable
    FROM (SELECT *, coalesce({_split_fields_sql("lines[1]")}, []) AS names
          FROM (SELECT DISTINCT upload_id, uploaded_at,
                    string_split_regex(regexp_replace(content, '^' || chr(65279), ''), '\\r?\\n') AS lines
                FROM customer_uploads)))"""

DATA_LINES = f"""(
    SELECT *, coalesce(len(fields) = len(names) AND {_get_field_sql("id")} <> ''
                       AND {" AND ".join(map(_is_valid_field_sql, _COLUMN_TYPES))}, false) AS accepted
    FROM (SELECT *, {_split_fields_sql("line")} AS fields
          FROM (SELECT upload_id, uploaded_at, names, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no
                FROM {UPLOADED_FILES} WHERE usable)
          WHERE line_no > 1 AND line <> ''))"""

_TYPED_FIELDS = ", ".join(
    f"try_cast(nullif({_get_field_sql(name)}, '') AS {data_type}) AS {name.lower()}"
    for name, data_type in _COLUMN_TYPES.items()
)
_ACCEPTED = f"(SELECT upload_id, uploaded_at, line_no, {_TYPED_FIELDS} FROM {DATA_LINES} WHERE accepted)"

HEADER_CHECKS = f"""
SELECT upload_id, len(names) AS column_count,
    coalesce(array_to_string([name FOR name IN {_REQUIRED_NAMES_SQL} IF NOT list_contains(names, name)], '|'), '')
        AS missing_columns,
    coalesce(array_to_string([name FOR name IN names IF NOT list_contains({_REQUIRED_NAMES_SQL}, name)], '|'), '')
        AS extra_columns,
    list_contains(names, 'Response') AS has_label, names = {_REQUIRED_NAMES_SQL} AS matches_contract
FROM {UPLOADED_FILES}
"""

ACCEPTED_LINES = f"SELECT * EXCLUDE uploaded_at FROM {_ACCEPTED}"

UPLOAD_COMPLETENESS = f"""
SELECT upload_id, count(*) AS row_count, sum(gaps)::BIGINT AS missing_values,
    count(*) FILTER (gaps > 0) AS incomplete_rows, max(gaps) = 0 AS exported
FROM (SELECT upload_id, {" + ".join(f"({name} IS NULL)::INT" for name in _COLUMN_TYPES)} AS gaps FROM {_ACCEPTED})
GROUP BY upload_id
"""

MERGED_CUSTOMERS = f"""
WITH winners AS (
    FROM {_ACCEPTED}
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY uploaded_at DESC, upload_id DESC, line_no DESC) = 1)
SELECT {_COLUMNS}, if(id IN (SELECT id FROM test_customers), 'updated', 'inserted') AS change_type, upload_id, line_no
FROM winners
UNION ALL
SELECT * {NAN_AS_NULL}, 'kept', NULL, NULL FROM test_customers WHERE id NOT IN (SELECT id FROM winners)
"""
