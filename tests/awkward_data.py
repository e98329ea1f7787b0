"""A small edge-case dataset. All data, including the malformed text, is synthetic."""

import json
import random
from datetime import date, datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq

_TEXT = pa.string()
_LONG = pa.int64()
_DOUBLE = pa.float64()
_TIME = pa.timestamp("us")
_FIELD = pa.struct({"long_value": _LONG, "string_value": _TEXT, "is_null": pa.bool_()})

SCHEMAS = {
    "raw_transactions": {
        "transaction_id": _TEXT,
        "amount": _DOUBLE,
        "date": _TEXT,
        "category_id": _LONG,
        "customer_id": _TEXT,
        "source_file": _TEXT,
        "landed_at": _TIME,
    },
    "raw_lines": {
        "source_file": _TEXT,
        "line_no": _LONG,
        "line_text": _TEXT,
        "landed_at": _TIME,
    },
    "dim_category": {
        "id": _LONG,
        "name": _TEXT,
        "description": _TEXT,
        "created_at": _TIME,
    },
    "category_loads": {
        "load_no": _LONG,
        "row_no": _LONG,
        "id": _LONG,
        "name": _TEXT,
        "description": _TEXT,
        "loaded_at": _TIME,
    },
    "statement_pages": {
        "statement_id": _TEXT,
        "page_no": _LONG,
        "fetched_at": _TIME,
        "column_metadata": pa.list_(pa.struct({"name": _TEXT, "type_name": _TEXT})),
        "records": pa.list_(pa.list_(_FIELD)),
    },
    "warehouse_totals": {
        "transaction_date": pa.date32(),
        "category_id": _LONG,
        "category_name": _TEXT,
        "total_amount": _DOUBLE,
        "transaction_count": _LONG,
    },
}

GUEST_CUSTOMER_ID = "CU000000000"
EDGE_CASE_NAMES = [
    "Teas",
    "Teas ",
    "TEAS",
    "Caf\u00e9",
    "Cafe\u0301",
    'Frames, 12" \\ Prints\\',
    " Odds\r\nand\rEnds\n",
    "NULL",
    "",
    "\U0001f388",
    "\uff21",
]

_DAYS = (
    "2023-12-03 2023-12-04 2023-12-31 2024-01-01 2024-01-02 2024-01-09 2024-01-17 2024-01-31 "
    "2024-02-01 2024-02-29 2024-07-04 2024-10-31 2024-12-31 2025-01-01"
).split()
_INVALID_DAYS = [
    None,
    "",
    "2024-02-30",
    "2024-7-4",
    " 2024-01-01",
    "2024-01-01\n",
    "0000-01-01",
]
_OUT_OF_RANGE_DAYS = ["1500-03-01", "2099-12-31"]
_AMOUNTS = [
    0.1,
    0.2,
    9.99,
    -9.99,
    20.0,
    -20.0,
    0.0,
    -0.0,
    1.005,
    2.675,
    -0.005,
    0.004,
    19.995,
]
_EDGE_CASE_AMOUNTS = [None, float("nan"), float("inf"), 1e16, -1e300, 123456789012.34]
_CATEGORIES = [1, 1, 1, 1, 1, 2, 2, 3, 4, 5, 6, 7, 8, 9, 10, 11, 2**40, 50, -1, None]
_CUSTOMERS = [GUEST_CUSTOMER_ID] * 8 + [
    None,
    "",
    "ann",
    "ann ",
    "ANN",
    "\uff21",
    "\U0001f388",
]


def _random_transaction(rng, index):
    day = rng.choice(_DAYS)
    landed_at = datetime.fromisoformat(day) + timedelta(
        days=rng.choice([0, 0, 0, 7, 8, 40, -1])
    )
    amount = rng.choice([round(rng.lognormvariate(3, 1.5), 2), rng.choice(_AMOUNTS)])
    edge_case_id = rng.choice([None, "", f"T{rng.randrange(40):04d}"])
    return (
        edge_case_id if rng.random() < 0.06 else f"T{index:04d}",
        rng.choice(_EDGE_CASE_AMOUNTS) if rng.random() < 0.04 else amount,
        rng.choice(_INVALID_DAYS + _OUT_OF_RANGE_DAYS) if rng.random() < 0.06 else day,
        rng.choice(_CATEGORIES),
        rng.choice([rng.choice(_CUSTOMERS), f"c{rng.randrange(30)}"]),
        f"{landed_at:%Y/%m%d}_{rng.randrange(2)}.json",
        landed_at,
    )


def _generate_transactions(rng):
    rows = [_random_transaction(rng, index) for index in range(900)]
    late_arrival = ("resent.json", datetime(2025, 1, 1))
    rows += [row[:5] + late_arrival for row in rows[:40] if row[2] != "2024-01-09"]
    rows += [
        (
            "FLOOD",
            9.99,
            "2024-01-09",
            1,
            GUEST_CUSTOMER_ID,
            "flood.json",
            datetime(2024, 1, 9),
        )
    ] * 450
    rows += [
        ("ZERO", zero, "2024-01-01", 1, "ann", *late_arrival) for zero in (0.0, -0.0)
    ]
    rows += [("NAN", float("nan"), "2024-01-01", 1, "ann", *late_arrival)] * 2
    rows += [
        (None, None, "2024-07-04", 12, "lonely", *late_arrival),
        (None,) * 5 + late_arrival,
    ]
    rows += [("DECEMBER", 5.0, "2023-12-31", 13, "bob", *late_arrival)]
    rng.shuffle(rows)
    return rows


def _generate_raw_lines(rng):
    fields = list(SCHEMAS["raw_transactions"])[:5]
    sales = [dict(zip(fields, _random_transaction(rng, index))) for index in range(240)]
    texts = [
        json.dumps(sale) for sale in sales if abs(sale["amount"] or 0) < float("inf")
    ]
    valid_json = (
        '{"transaction_id":"X","amount":1.5,"date":"2024-01-01","category_id":1}'
    )
    texts += [
        "",
        " \t",
        "{}",
        "null",
        "<html>",
        valid_json[:-9],
        valid_json + "x",
        valid_json * 2,
        f"[{valid_json}]",
    ]
    texts += [
        valid_json.replace("1.5", value) for value in ('"1.5"', "true", "[1]", "1e2")
    ]
    texts += [
        valid_json.replace(":1}", f":{value}}}")
        for value in ('"1"', "1.0", 2**63, "[1]")
    ]
    texts += [
        valid_json.replace('"X"', value)
        for value in ("7", '{"a":"}"}', '"\\u00e9\u5e97"')
    ]
    rng.shuffle(texts)

    files = {
        "a.json": texts[:100],
        "2024/01/b.json": texts[100:200],
        "x/c.json": texts[200:],
    }
    files |= {"retry/a.json": files["a.json"], "retry/again/a.json": files["a.json"]}
    files |= {"half.json": files["a.json"][:50], "reversed.json": files["a.json"][::-1]}
    return [
        (
            name,
            (line_index + 1) * (1 + file_index % 2),
            text,
            datetime(2024, 3, 9 - file_index // 2, 23, 59),
        )
        for file_index, (name, lines) in enumerate(files.items())
        for line_index, text in enumerate(lines)
    ]


def _generate_dimension():
    categories = [
        *enumerate(EDGE_CASE_NAMES, start=1),
        (1, "Teas"),
        (2, "Kites"),
        (2**40, "Kites"),
    ]
    categories += [(12, "Unpriced"), (13, "Seasonal"), (14, "Unsold")]
    return [
        (id_, name, [None, "", "text"][id_ % 3], datetime(2023, 1, 1))
        for id_, name in categories
    ]


def _generate_category_loads():
    january_ts = datetime(2024, 1, 9, 23, 59)
    february_ts = datetime(2024, 2, 1)
    rows = [
        (1, "Herbs", None, january_ts),
        (1, "Green Teas", "loose", january_ts),
        (1, "Green Teas", "loose", february_ts),
        (1, "Herbs", None, datetime(2024, 7, 5)),
        (50, "\U0001f388" * 100, "d" * 255, february_ts),
        (3, "n" * 100 + " ", None, february_ts),
        (4, "Fine", "d" * 256, february_ts),
        (None, None, None, february_ts),
        (5, "Later", None, february_ts + timedelta(hours=1)),
        (5, "Earlier", None, february_ts),
    ]
    return [(1 + index // 3, index % 3, *row) for index, row in enumerate(rows)]


def _generate_statement_pages(rng):
    edge_case_fields = [
        None,
        (None,) * 3,
        (7, "flagged", True),
        (8, None, False),
        (None, "9", None),
    ]
    pages = []
    for statement_no in range(8):
        fetched_at = datetime(
            2024, 5, 1 + statement_no // 2, microsecond=statement_no // 4
        )
        for page_no in (3, 2):
            column_names = rng.sample(
                ["id", "name", "name", "description", "ID", None], 5
            )
            metadata = [
                name and (name, rng.choice(["int4", "int8", None]))
                for name in column_names
            ]
            records = [None, []]
            for id_ in rng.choices(range(1, 9), k=10):
                string_field = (None, rng.choice(EDGE_CASE_NAMES[:2]), None)
                record = [
                    (id_, None, None) if name == "id" else string_field
                    for name in column_names
                ]
                record[rng.randrange(5)] = rng.choice(edge_case_fields)
                records.append(record)
            content = ([], []) if statement_no == 3 else (metadata, records)
            pages.append((f"s{7 * statement_no % 8}", page_no, fetched_at, *content))
    return pages


def _generate_warehouse_totals(rng):
    days = [None, date(2023, 7, 1), date(2024, 1, 1), date(2024, 1, 2)]
    totals = [None, 0.1, 1.005, -3.0, float("nan")]
    return [
        (rng.choice(days), rng.choice([1, 2, 77]), "Old", rng.choice(totals), 2)
        for _ in range(40)
    ] + [(date(2023, 7, 2), 1, "Alone", 4.0, 0)] * 2


def generate_tables():
    """Generate deterministic rows for the six input tables, keyed by table name."""
    rng = random.Random(11)
    return {
        "raw_transactions": _generate_transactions(rng),
        "raw_lines": _generate_raw_lines(rng),
        "dim_category": _generate_dimension(),
        "category_loads": _generate_category_loads(),
        "statement_pages": _generate_statement_pages(rng),
        "warehouse_totals": _generate_warehouse_totals(rng),
    }


def to_arrow_table(table_name, rows):
    """Convert rows to an Arrow table using the named input table's schema."""
    schema = pa.schema(SCHEMAS[table_name])
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def write_dataset(output_dir, rows_by_table):
    """Write every input table as Parquet; tables missing from `rows_by_table` are empty."""
    for table_name in SCHEMAS:
        pq.write_table(
            to_arrow_table(table_name, rows_by_table.get(table_name, [])),
            output_dir / f"{table_name}.parquet",
        )
    return str(output_dir)
