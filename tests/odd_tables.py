"""Edge-case variants of the smallest dataset. All added rows, including the malformed ones, are synthetic."""

import math
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from offerrank.schema import (
    ATTRIBUTE_COLUMNS,
    AUDIENCES,
    HOLDOUT_SCORES,
    RESPONSES,
    SCORED,
    TABLE_TYPES,
    SUBMISSION_TEMPLATE,
    TEST,
    TRAIN,
    UPLOADS,
)
from tests.support import get_data_dir

SKEWED_ID = 2**62
HEADER = (
    "id,Gender,Age,Driving_License,Region_Code,Previously_Insured,Vehicle_Age,Vehicle_Damage,Annual_Premium,"
    "Policy_Sales_Channel,Vintage"
)
MIDNIGHT = datetime(2025, 6, 1, tzinfo=UTC)
DEFAULT_CUSTOMER = dict(
    zip(
        ATTRIBUTE_COLUMNS,
        ("Male", 40, 1, 28.0, 0, "1-2 Year", "Yes", 30_000.0, 57.0, 100),
        strict=True,
    )
)

_EDGE_CASE_ATTRIBUTES = [
    dict.fromkeys(ATTRIBUTE_COLUMNS),
    {
        "annual_premium": math.inf,
        "region_code": math.inf,
        "policy_sales_channel": math.nan,
    },
    {"annual_premium": -math.inf, "region_code": -0.4, "policy_sales_channel": 1e20},
    {"annual_premium": math.nan, "region_code": 12.5, "policy_sales_channel": 13.5},
    {"annual_premium": -0.0, "age": 0, "vintage": -5, "previously_insured": 7},
    {"gender": "", "vehicle_age": " ", "vehicle_damage": 'a "dent",\nback\\slash 傷 '},
    {
        "gender": "\N{GRINNING FACE}",
        "vehicle_damage": "\N{FULLWIDTH LATIN CAPITAL LETTER Y}es",
    },
    {"gender": "\N{FULLWIDTH LATIN CAPITAL LETTER M}", "vehicle_damage": ""},
]


def line(customer_id: object = 1, **changes: object) -> str:
    """Return a CSV line for the default customer, with ``changes`` overriding individual fields."""
    return ",".join(map(str, [customer_id, *(DEFAULT_CUSTOMER | changes).values()]))


def make_upload(upload_id: int, *lines: str, hours: int = 0) -> dict:
    uploaded_at = MIDNIGHT + timedelta(hours=hours)
    return {
        "upload_id": upload_id,
        "uploaded_at": uploaded_at,
        "file_name": "leads.csv",
        "content": "\n".join(lines),
    }


def read_sample_rows(table_name: str) -> list[dict]:
    return pq.read_table(f"{get_data_dir('sf0.001')}/{table_name}.parquet").to_pylist()


def add_table_file(data_dir: Path, table_name: str, rows: list[dict]) -> None:
    """Write the rows as a new Parquet part file in the table's directory."""
    table_dir = data_dir / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    schema = pq.read_schema(f"{get_data_dir('sf0.001')}/{table_name}.parquet")
    pq.write_table(
        pa.Table.from_pylist(rows, schema),
        table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet",
    )


def write_empty_tables(data_dir: Path) -> None:
    for table_name in TABLE_TYPES:
        add_table_file(
            data_dir,
            table_name,
            read_sample_rows(table_name) if table_name == AUDIENCES else [],
        )


def write_edge_case_tables(data_dir: Path) -> None:
    """Write each sample table with edge-case rows added, in random order.

    Every table except the audiences is skewed by duplicating its first edge-case row until it is a third of the table.
    """
    for table_name, edge_case_rows in _make_edge_case_rows().items():
        rows = read_sample_rows(table_name) + edge_case_rows
        if table_name != AUDIENCES:
            rows += edge_case_rows[:1] * (len(rows) // 2)
        random.Random(1).shuffle(rows)
        for part in range(3):
            add_table_file(data_dir, table_name, rows[part::3])


def _make_edge_case_rows() -> dict[str, list[dict]]:
    customers = [
        {"id": SKEWED_ID - i, **DEFAULT_CUSTOMER, **overrides}
        for i, overrides in enumerate([{}, *_EDGE_CASE_ATTRIBUTES])
    ]
    duplicate_id_rows = [customer | {"id": SKEWED_ID} for customer in customers[1:4]]
    scores = [
        0.7,
        1.0,
        0.0,
        -0.0,
        0.5,
        0.95,
        0.99,
        0.98,
        0.97,
        math.nan,
        math.inf,
        None,
        5e-324,
    ]
    return {
        TRAIN: [
            row | {"response": i % 2}
            for i, row in enumerate(customers + duplicate_id_rows)
        ]
        + [customers[1] | {"id": -1, "response": 3}],
        TEST: customers + duplicate_id_rows,
        SUBMISSION_TEMPLATE: [
            {"id": SKEWED_ID, "response": 0.0},
            {"id": SKEWED_ID, "response": math.nan},
            {"id": -5, "response": None},
        ],
        SCORED: [
            row | {"propensity_score": score}
            for row, score in zip(customers, scores, strict=False)
        ],
        HOLDOUT_SCORES: [
            {
                "id": SKEWED_ID - i // 2,
                "model_name": model_name,
                "response": i % 2,
                "propensity_score": score,
            }
            for model_name in ("trees_v2", "")
            for i, score in enumerate(scores)
        ]
        + [
            {
                "id": 1,
                "model_name": "Only, one",
                "response": 1,
                "propensity_score": 0.25,
            }
        ],
        RESPONSES: [
            {
                "id": SKEWED_ID,
                "contacted_at": contacted_at,
                "received_at": MIDNIGHT,
                "response": response,
            }
            for contacted_at in (MIDNIGHT, MIDNIGHT - timedelta(microseconds=1), None)
            for response in (0, 1, 2, None)
        ],
        UPLOADS: [
            make_upload(
                9001,
                HEADER,
                line(SKEWED_ID),
                line(SKEWED_ID, age=41),
                "",
                line(7, gender='"a,""b"""'),
            ),
            make_upload(
                9002,
                HEADER,
                line(2**63),
                line(8, age="4.0"),
                line(9, region_code="1e3"),
                line(10, gender='a"b'),
            ),
            make_upload(9003, HEADER + "\r"),
            make_upload(9004, "", HEADER, line()),
            make_upload(
                9005,
                f'{HEADER},"a|b",,',
                line() + ",,,",
                line(vintage='""') + ",x,y,z",
                hours=-1,
            ),
            make_upload(
                9006, HEADER, *(line(customer_id) for customer_id in range(2_500))
            ),
        ],
        AUDIENCES: [
            {
                "audience_name": "a/b = c",
                "genders": ["", None],
                "deciles": [1, 1, None, 2],
            },
            {"audience_name": "only null", "deciles": [None]},
        ],
    }
