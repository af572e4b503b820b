"""Variants of a sales dataset. The corrupted values in here are made up for the tests."""

import json
from collections.abc import Callable, Sequence
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.support.builders import HEADER, to_csv_line, event, make_sale

_EDGE_CASE_IDS = [
    None,
    "",
    " ",
    "\t",
    "\u00a0",
    " C1",
    "c1",
    "\u00e9",
    "e\u0301",
    "\uff5e",
    "\U0001f600",
]
_EDGE_CASE_IDS += [
    "\U0001f600" * 50,
    "x" * 51,
    'a,"b"',
    '"',
    '""',
    "a\\",
    '\\"',
    "#1",
    "null",
    "\ufeffa",
]

# Raw strings that test the boundaries of each column's validation rules.
EDGE_CASE_STRINGS = {
    "transaction_id": _EDGE_CASE_IDS,
    "customer_id": _EDGE_CASE_IDS,
    "region_id": _EDGE_CASE_IDS,
    "product_id": _EDGE_CASE_IDS,
    "transaction_date": [
        None,
        "",
        " ",
        "2024-02-29",
        "2026-02-29",
        "2026-02-30",
        "2026-9-1",
    ]
    + [
        "0000-01-01",
        "0001-01-01",
        "1582-10-10",
        "9999-12-31",
        "2026-09-01 ",
        "2026",
        "today",
    ]
    + [
        "2026-09-01 23:59:59",
        "2026-09-01 24:00:00",
        "2026-09-01 10:00:60",
        "2026-09-01T10:00:00",
    ]
    + ["\u0662026-09-01"],
    "transaction_amount": [
        None,
        "",
        " ",
        "0",
        "-0.00",
        "-0.003",
        "0.004",
        "1.005",
        "0.0000005",
    ]
    + [
        "1e3",
        "1E-2",
        "1e-9",
        "1e22",
        "9.9e21",
        "1e400",
        "1e-400",
        "+5",
        ".5",
        "5.",
        ".",
        "007.50",
    ]
    + [
        " 5 ",
        "\t5",
        "5d",
        "0x10",
        "1,000",
        "1_000",
        "NaN",
        "-NaN",
        "nan",
        "+Inf",
        "-Infinity",
    ]
    + [
        "9999999999999999.994",
        "9999999999999999.995",
        "-10000000000000000",
        "1" + "0" * 45,
    ]
    + ["0." + "3" * 45],
    "quantity": [
        None,
        "",
        " ",
        "0",
        "-0",
        "-2",
        "+2",
        "0002",
        " 2",
        "2 ",
        "2.0",
        "2e1",
        "\u0663",
    ]
    + [
        "2147483647",
        "2147483648",
        "-2147483648",
        "-2147483649",
        "9" * 45,
        "0" * 20 + "1",
    ],
    "payment_method": [
        None,
        "",
        " Cash ",
        "cash",
        "upi",
        "CREDIT CARD",
        "Ca\u017fh",
        "x" * 31,
    ],
}

_JSON_VALUES = [
    "null",
    '""',
    '" "',
    "0",
    "7",
    "-1",
    "2.0",
    "2.75",
    "0.25",
    "-0.5",
    "1e2",
    "1e22",
]
_JSON_VALUES += [
    "-1e22",
    "true",
    "false",
    '"true"',
    '"3"',
    '" +3 "',
    '"2.75"',
    '"1e2"',
    '"5d"',
]
_JSON_VALUES += [
    '"NaN"',
    '"Infinity"',
    "NaN",
    "[1]",
    '{"a":1}',
    '"[1]"',
    "9223372036854775807",
]
_JSON_VALUES += ["9223372036854775808", '"9223372036854775808"', '"\\u00e9\\n\\""']
_JSON_IDS = [value for value in _JSON_VALUES if "e22" not in value]

EDGE_CASE_TIMESTAMPS = [
    "2026-10-03",
    "2026-10-03T10:05",
    "2026-10-03T10:05Z",
    "2026-10-03T10:05-03:30",
]
EDGE_CASE_TIMESTAMPS += [
    "2026-10-03T10:05:07.1234567+23:59",
    "2026-10-03T10:05:07.0000001-00:00",
]
EDGE_CASE_TIMESTAMPS += [
    "1969-12-31T23:59:59.5",
    "1582-10-10T00:00:00-00:30",
    "2026-02-30T10:00",
]
EDGE_CASE_TIMESTAMPS += [
    "2026-10-03T24:00",
    "2026-10-03T10:05:60",
    "2026-10-03T10",
    "2026-10-03Z",
]
EDGE_CASE_TIMESTAMPS += [
    "2026-10-03 10:05",
    " 2026-10-03",
    "2026-10-03\n",
    "2026-10-03T10:05+0530",
]
EDGE_CASE_TIMESTAMPS += ["2026-10-03T10:05:07.", "0000-01-01", "20261003", "10:05:07"]
_BULK_WRITE_TIME = datetime(2026, 9, 15, 12)


def create_edge_case_dataset(source_dir: str, output_dir: Path) -> str:
    """Copy a dataset, appending edge-case rows to each table."""
    rows_by_table = {
        "raw_transactions": _build_delivery_rows(),
        "csv_lines": _build_file_lines(),
        "event_lines": _build_feed_rows(_build_event_payloads()),
        "wide_event_lines": _build_feed_rows(_build_transaction_payloads()),
        "source_db_rows": [
            (row_id, _BULK_WRITE_TIME, "written-twice") for row_id in (-1, -2)
        ],
        "source_api_pages": [
            (-1, _BULK_WRITE_TIME, '{"records": [7, {}, {"quantity": true}]}')
        ],
        **_build_warehouse_rows(),
    }
    for name, rows in rows_by_table.items():
        table = pq.read_table(Path(source_dir, f"{name}.parquet"))
        edge_cases = pa.Table.from_pylist(
            [dict(zip(table.column_names, r)) for r in rows], table.schema
        )
        pq.write_table(
            pa.concat_tables([table, edge_cases]), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def create_empty_dataset(source_dir: str, output_dir: Path) -> str:
    """Create a dataset with the same table schemas and no rows."""
    for path in Path(source_dir).glob("*.parquet"):
        pq.write_table(pq.read_schema(path).empty_table(), output_dir / path.name)
    return str(output_dir)


def _build_edge_case_sales() -> list[dict[str, str | None]]:
    variants = [
        make_sale(f"{column}-{i}") | {column: value}
        for column, values in EDGE_CASE_STRINGS.items()
        for i, value in enumerate(values)
    ]
    duplicates = [
        make_sale("contested", transaction_amount=amount)
        for amount in ("10", "9.50", "9.5", "x")
    ]
    duplicates += [
        make_sale("by-bytes", customer_id=customer_id)
        for customer_id in ("\U0001f600", "\uff5e")
    ]
    identity_chain = [
        make_sale(f"link-{n}", customer_id=f"L{n + offset}")
        for n in range(40)
        for offset in (0, 1)
    ]
    return [*variants, *duplicates, *identity_chain, dict.fromkeys(make_sale(None))]


def _build_delivery_rows() -> list[tuple]:
    early_date = date(2026, 7, 2)
    late_date = date(2026, 10, 2)
    date_change_rows = [
        (*make_sale("moved", transaction_date="2026-01-02").values(), early_date),
        (*make_sale("moved", transaction_date="2026-01-01").values(), late_date),
    ]
    return [
        (*record.values(), day)
        for record in _build_edge_case_sales()
        for day in (early_date, late_date)
    ] + date_change_rows


def _build_file_lines() -> list[tuple]:
    valid_line = to_csv_line(make_sale("in-many-files").values())
    malformed_lines = [
        "",
        "  ",
        "\r",
        "\t",
        ",,,,,,,",
        valid_line + ",",
        "a,b",
        HEADER,
        '"","",x',
        "a\r\r",
    ]
    files = {
        "values.csv": [
            HEADER,
            *(to_csv_line(record.values()) for record in _build_edge_case_sales()),
        ],
        "shapes.csv": [HEADER, *malformed_lines],
        "windows.csv": [f"\ufeff{HEADER}\r", f"{valid_line}\r"],
        "quoted.csv": [
            '"' + line.replace(",", '","') + '"' for line in (HEADER, valid_line)
        ],
        "header-only.csv": [HEADER],
        "blank-header.csv": ["", HEADER, valid_line],
        "long-header.csv": [f"{HEADER},,quantity,note", valid_line],
        "spaced-header.csv": [HEADER.replace(",", ", "), valid_line],
    }
    numbered_lines = [
        (name, *line) for name, lines in files.items() for line in enumerate(lines, 1)
    ]
    return [*numbered_lines, ("no-first-line.csv", 2, valid_line)]


def _build_field_variants(
    make_payload: Callable[..., str], field: str, values: Sequence[str]
) -> list[str]:
    """Build one payload per raw JSON value, with ``field`` set to that value."""
    records = (
        json.loads(make_payload(f"{field}-{n}")) | {field: "?"}
        for n in range(len(values))
    )
    return [
        json.dumps(record).replace('"?"', value)
        for record, value in zip(records, values)
    ]


def _build_malformed_variants(line: str) -> list[str]:
    body = line[1:-1]
    return [
        *(
            "",
            " \t",
            "{}",
            "null",
            "7",
            f"[{line}]",
            line[:-1],
            line + line,
            line + "]",
        ),
        *(f"{line},1", f" {line}\t", f"{{{body},}}", f'{{{body},"quantity":1}}'),
        *(
            f'{{{body},"a":{{"b":1,"b":2}}}}',
            f'{{{body},"a.b":null,"":[],"\\u0041":false}}',
        ),
        *(f'{{{body},"rejection_reason":1}}', line.replace('"', "'"), line.upper()),
        *(
            f'{{{body},"quantity":"1"}}',
            f'{{{body},"a":"b"}}',
            f'{{{body},"a":"b","a":"b"}}',
        ),
        *(
            line.replace("C1", "C\t1"),
            line.replace(": 1", ": 01"),
            f"{line}\n",
            f"{line}\nx",
        ),
    ]


def _build_event_payloads() -> list[str]:
    event_times = [*map(json.dumps, EDGE_CASE_TIMESTAMPS), *_JSON_VALUES]
    return [
        *_build_field_variants(event, "transaction_id", _JSON_IDS),
        *_build_field_variants(event, "region_id", _JSON_IDS),
        *_build_field_variants(event, "quantity", _JSON_VALUES),
        *_build_field_variants(event, "amount", _JSON_VALUES),
        *_build_field_variants(event, "event_time", event_times),
        *_build_malformed_variants(event("broken")),
    ]


def _build_transaction_payloads() -> list[str]:
    def make_payload(transaction_id: str) -> str:
        return json.dumps(
            make_sale(transaction_id, transaction_amount=10.0, quantity=1)
        )

    dates = list(map(json.dumps, EDGE_CASE_STRINGS["transaction_date"]))
    return [
        *_build_field_variants(make_payload, "region_id", _JSON_IDS),
        *_build_field_variants(make_payload, "transaction_date", dates),
        *_build_field_variants(make_payload, "transaction_amount", _JSON_VALUES),
        *_build_field_variants(make_payload, "quantity", _JSON_VALUES),
        *_build_malformed_variants(make_payload("broken")),
    ]


def _build_feed_rows(payloads: list[str]) -> list[tuple]:
    """Build two feed rows per payload, sequenced after all of the dataset's existing feed rows."""
    start = datetime(2026, 10, 5)
    arrivals = enumerate(payloads * 2)
    return [
        (2**62 + n, start + timedelta(minutes=n), payload) for n, payload in arrivals
    ]


def _build_warehouse_rows() -> dict[str, list[tuple]]:
    """Build duplicate dimension members, opaque keys, orphan facts, refunds and very large amounts."""
    dates_by_key = {-5: date(1999, 12, 31), 7: date(2026, 9, 10), 8: date(2030, 1, 31)}
    dimension_rows = [(-7, "twice"), (-8, "twice"), (-9, "")]
    facts = [
        (-5, -7, -7, -7, "-12.34"),
        (7, -8, -8, -8, "99999999999999.99"),
        (7, -7, -8, -9, "0.01"),
        (-99, -9, -9, -9, "1.00"),
        (7, -99, -9, -9, "2.00"),
        (7, -9, -99, -9, "3.00"),
        (7, -9, -9, -99, "4.00"),
    ]

    def build_fact_rows(prefix: str, first_key: int) -> list[tuple]:
        return [
            (-key, f"{prefix}{key}", *foreign_keys, Decimal(amount), 2**31 - 1, "", 3)
            for key, (*foreign_keys, amount) in enumerate(facts, first_key)
        ]

    return {
        "wh_date": [
            (key, day, day.year, day.month, day.day)
            for key, day in dates_by_key.items()
        ],
        "wh_region": dimension_rows,
        "wh_customer": dimension_rows,
        "wh_product": dimension_rows,
        "wh_fact": build_fact_rows("link-", 1),
        "wh_fact_pending": [
            *build_fact_rows("pending-", 7),
            (None,) * 10,
            (None,) * 10,
        ],
    }
