"""Edge-case rows to add to the source tables. All data is synthetic, including corrupted text and contact details."""

from __future__ import annotations

import json
import random
from collections.abc import Iterator
from datetime import date, datetime, timedelta
from decimal import Decimal
from itertools import count, cycle
from pathlib import Path

import pyarrow.parquet as pq

from tests.support import append_source_file
from txlake.sources.tables import SCHEMAS

NAMES = [
    "Acme Sur",
    "  acme   sur ",
    "\tACME Sur　",
    "peña",
    "PEÑA",
    'say "hi", ok',
    "line\nfeed",
    "re\r\nturn\r",
    "back\\slash\\",
    "#hash",
    "\U0001f600 café",
    "\U0001f601 café",
    "zero​width",
    "\x1fcontrol",
    "A",
    "B",
    "",
    " \t",
    '""',
    None,
]
DATES = [
    "2022-03-16",
    "2022/3/6",
    "2022-03/16",
    "2022-04-03 2:30",
    "2022-10-30T01:30:00",
    "2022-03-16T23:59:59.9999999999",
    "2022-02-29",
    "2020-02-29",
    "2022-13-01",
    "2022-03-16 24:00",
    "2022-03-16 23:60",
    "2022-03-16 23:59:60",
    "2022-03-16 8",
    "2022-03-16T10:00:00Z",
    "2022-03-16Z",
    "2022-03-16 10:00:00.",
    " 2022-03-16",
    "2022-03-16\r",
    "2022-03-16\n",
    "20220316",
    "20220230",
    "16/03/2022",
    "16-03-2022",
    "16/03-2022",
    "03/16/2022",
    "1582-10-10",
    "9999-12-31",
    "2022",
    "٢٠٢٢-03-16",
    "",
    None,
]
AMOUNTS = [
    "10",
    "-0.00",
    "-5.5",
    " 7.25 ",
    "1000000",
    "1000000.01",
    "9999999999999999.99",
    "-9999999999999999.99",
    "99999999999999999",
    "1.234",
    "1.",
    ".5",
    "+3",
    "1e3",
    "12,50",
    "NaN",
    "",
    " ",
    None,
]
OFFSET_TIMES = [
    "2022-04-03 02:30:00-06",
    "2022-12-31T20:00:00-08:00",
    "2022-01-01T01:00:00+05:30",
    "2022-06-01T00:10:00-00:30",
    "2022-02-30 10:00:00Z",
    "2022-03-01 24:00:00Z",
    "2022-03-01 10:00:00",
    "2022-03-01 10:00:00+0530",
    "2022-03-01 10:00:00.5Z",
    " 2022-03-01 10:00:00Z",
    "2022-03-01 10:00:00z",
    "",
    None,
]
WALL_CLOCK_TIMES = [
    datetime(2022, 4, 3, 1, 59, 59),
    datetime(2022, 4, 3, 2),
    datetime(2022, 4, 3, 2, 59, 59, 999999),
    datetime(2022, 4, 3, 3),
    datetime(2022, 10, 30, 0, 59, 59),
    datetime(2022, 10, 30, 1),
    datetime(2022, 10, 30, 1, 59),
    datetime(2022, 10, 30, 2),
    datetime(2022, 12, 31, 18),
    datetime(2022, 11, 1),
    datetime(2021, 6, 1),
    datetime(2031, 1, 1),
    None,
]
HEADER = "id,name,company_id,amount,status,created_at,paid_at"
FILES = [
    None,
    "",
    "\r\n\n",
    HEADER,
    f"\n\r\n{HEADER}\r\r\nu,n,c,1,paid,2022-01-05,\r\r\n\r\n",
    f'{HEADER}\n"","",,"1,5","a ""b""","2022-01-05","x\ry\r"\r',
    f"{HEADER}\n,,,,,,\n \n,,,,,,,\n,,,,,",
    f'{HEADER}\nu,"open,c,1,paid,2022-01-05,\nu,a"b,c,1,paid,2022-01-05,\nu,"a"b,c,1,paid,,\n'
    'u, "a",c,1,paid,,\nu,",c,1,p,,"',
    f'{HEADER}\nu,"{"a,""b"" " * 5000}",c,n/a,paid,16/03/2022,',
    '"id", name ,company_id,"created_at\r",extra\nu,n,c,,e',
    "created_at,company_id,name,id\nsoon,c,n,u",
    "id,name,name ,company_id,created_at,x,x\n1,2,3,4,5,6,7",
    "id,Name,company_id,created_at\nu,n,c,2022-01-05",
    'id,"name,company_id,created_at\nu,n,c,2022-01-05',
    "id,name,company_id,created_at,\nu,n,c,2022-01-05,z",
]
RECORDS = [
    {
        "customer_id": 1,
        "name": 5,
        "segment": "old",
        "customer_segment": None,
        "contact": {"email": "a@b.test", "phone": 7},
    },
    {
        "customer_id": "007",
        "email": "",
        "contact": {"email": "unused@b.test"},
        "birth_date": "2001-02-29",
        "Name": "x",
    },
    {
        "customer_id": -3,
        "birth_date": "2000-2-29",
        "updated_at": "2023-01-01 10:00:00",
        "contact": "none",
        "a.b/c": [],
    },
    {
        "customer_id": 2**63 - 1,
        "name": 'q"\\\n\U0001f600',
        "updated_at": "2022-04-03T02:30:00",
        "birth_date": "2000-02-29",
    },
    {"customer_id": 2**63, "vip": True},
    {"customer_id": "-3"},
    {"customer_id": " 4"},
    {"customer_id": 4.5},
    {"customer_id": True},
    {"customer_id": [1]},
    {},
    None,
    7,
    '{"customer_id": 9}',
    [{"customer_id": 9}],
]
_PAGE_JSON = json.dumps({"data": RECORDS})
RESPONSE_BODIES = [
    _PAGE_JSON,
    f" {_PAGE_JSON}\n",
    _PAGE_JSON[:-1],
    f"{_PAGE_JSON} x",
    f"{_PAGE_JSON}]",
    f"{_PAGE_JSON},{_PAGE_JSON}",
    f"[{_PAGE_JSON}]",
    '{"data": {}}',
    '{"data": "[]"}',
    '{"data": null}',
    '{"data": []}',
    "null",
    "",
    None,
]


def build(source_dir: Path, target_dir: Path) -> None:
    """Copy every source table and append edge-case rows that respect each source's key constraints."""
    rng = random.Random(11)
    base_rows = {
        table: pq.read_table(source_dir / f"{table}.parquet").to_pylist()
        for table in SCHEMAS
    }
    noon = datetime(2023, 1, 2, 12)
    edge_case_rows = {
        "landing_transactions": _generate_landing_rows(
            base_rows["landing_transactions"], rng
        ),
        "landing_files": [
            (i, f"odd-{i}.csv", noon, content) for i, content in enumerate(FILES)
        ],
        "crm_api_pages": [
            (i, noon, 200, body) for i, body in enumerate(RESPONSE_BODIES)
        ]
        + [(99, noon, 500, _PAGE_JSON)],
        "crm_customers": _generate_customer_rows(base_rows["crm_customers"], rng),
        "f2_transactions": _generate_f2_rows(base_rows["f2_transactions"], rng),
        "f2_changes": _changes(
            base_rows["f2_changes"], base_rows["f2_transactions"], rng
        ),
        "f3_transactions": _generate_f3_rows(base_rows["f3_transactions"], rng),
        "dim_customer_cross_reference": [
            (1, "F2", -1, -1),
            (2, "f2", 0, 1),
            (3, "F3", -1, 2),
            (4, "F3", -1, -1),
        ],
        "fx_rates": [
            (10**6, " usd", date(2022, 4, 3), Decimal("0.005")),
            (10**6 + 1, "USD", date(2022, 4, 3), Decimal("0.5")),
            (10**6 + 2, "MXN", date(2022, 1, 1), Decimal(3)),
            (10**6 + 3, "XAU", date(1999, 1, 31), Decimal("999999.999999")),
        ],
    }
    for table in SCHEMAS:
        append_source_file(target_dir, table, base_rows[table])
        if table in edge_case_rows:
            append_source_file(target_dir, table, edge_case_rows[table])


def _generate_rows_with_nulls(
    rows: list[dict], required_columns: set[str], rng: random.Random
) -> Iterator[dict]:
    """Yield one sampled row with all optional columns null, then sampled rows with optional columns null at random."""
    for null_rate in [1.0] + [0.15] * 60:
        yield {
            column: value
            for column, value in rng.choice(rows).items()
            if column in required_columns or rng.random() >= null_rate
        }


def _generate_landing_rows(rows: list[dict], rng: random.Random) -> Iterator[dict]:
    for _, name, created_at, amount in zip(
        range(250), cycle(NAMES), cycle(DATES), cycle(AMOUNTS)
    ):
        company_id = rng.choice(["c1", " c1\t", "C1", "c 1", "", None])
        values = {
            "name": name,
            "company_id": company_id,
            "amount": amount,
            "created_at": created_at,
            "paid_at": rng.choice(DATES),
        }
        yield {
            **values,
            "id": rng.choice(["u", "", " ", None]),
            "status": rng.choice(["paid", " PAID\t", "", None]),
        }
    yield from _generate_rows_with_nulls(rows, set(), rng)
    yield from [rows[0]] * 600 + [{}] * 2


def _generate_customer_rows(rows: list[dict], rng: random.Random) -> Iterator[dict]:
    emails = [
        "a@b.test",
        " A@B.test ",
        "a b@c.test",
        "a@b@c.test",
        "@b.test",
        "a@",
        "plain",
        "x@y\nz",
        "",
        " ",
        None,
    ]
    phones = [
        "+52 (055) 000-0001",
        "0550000001",
        "1234567",
        "12345678",
        "none",
        "١" * 10,
        " ",
        None,
    ]
    birth_dates = [
        date(1900, 1, 1),
        date(1900, 1, 2),
        date(1850, 5, 5),
        date(2005, 1, 1),
        date(2005, 1, 2),
        date(2023, 1, 1),
        None,
    ]
    addresses = [
        "Calle 1, CP 01234\t",
        "cp 01234",
        "CP 012345",
        "CP  01234",
        "CP 01234 x",
        "a\n b",
        "",
        None,
    ]
    start = datetime(2022, 3, 1, 8)
    customers = zip(
        range(-1, 45), *map(cycle, (NAMES, emails, phones, birth_dates, addresses))
    )
    for i, name, email, phone, birth_date, address in customers:
        values = {
            "name": name,
            "email": email,
            "phone": phone,
            "birth_date": birth_date,
            "address": address,
        }
        yield {
            **values,
            "customer_id": i,
            "customer_status": rng.choice([" Blocked ", "active", None]),
            "extracted_at": start,
        }
    for i, row in enumerate(_generate_rows_with_nulls(rows, {"customer_id"}, rng)):
        yield from [
            {**row, "extracted_at": start + timedelta(days=5 * i, microseconds=i + 1)}
        ] * 2
    for i in range(100):
        overrides = {
            "customer_segment": rng.choice(["retail", " RETAIL", "premium", "", None]),
            "gender": rng.choice("fF"),
        }
        yield {
            **rows[0],
            **overrides,
            "extracted_at": start + timedelta(hours=9 * i, minutes=1),
        }


def _generate_f2_rows(rows: list[dict], rng: random.Random) -> Iterator[dict]:
    ids = count(-5)
    amounts = [
        Decimal(text)
        for text in (
            "0.005",
            "-0.005",
            "0.01",
            "999999999999999.9999",
            "-999999999999999.9998",
        )
    ]
    currencies = ["usd ", "MXN", "XAU", "\tUSD"]
    for _, timestamp, amount, currency in zip(
        range(65), cycle(WALL_CLOCK_TIMES), cycle(amounts), cycle(currencies)
    ):
        values = {
            "transaction_date": timestamp,
            "amount": amount,
            "currency": currency,
            "customer_id": rng.choice([-1, 0]),
        }
        yield {
            **rng.choice(rows),
            **values,
            "transaction_id": next(ids),
            "updated_at": timestamp or datetime(2022, 12, 1),
        }
    for row in _generate_rows_with_nulls(rows, {"updated_at"}, rng):
        yield {**row, "transaction_id": next(ids)}
    timestamp = datetime(2022, 4, 3, 1)
    for _ in range(400):
        timestamp += timedelta(seconds=rng.choice([0, 0, 0.25, 120, 120.000001]))
        yield {**rows[0], "transaction_id": next(ids), "transaction_date": timestamp}


def _changes(
    rows: list[dict], snapshot: list[dict], rng: random.Random
) -> Iterator[dict]:
    for change_seq in rng.sample(range(-50, 10_000), 300):
        committed_at = datetime(2022, 4, 3, 1) + timedelta(
            seconds=rng.randrange(200_000), microseconds=rng.randrange(10**6)
        )
        captured_at = committed_at + timedelta(
            seconds=rng.choice([-1, 0, 3600, 3600.5, 90_000])
        )
        op = rng.choice("IIUUDd")
        values = (
            {}
            if op == "D"
            else {c: v for c, v in rng.choice(rows).items() if rng.random() > 0.1}
        )
        change = {
            **values,
            "change_seq": change_seq,
            "op": op,
            "committed_at": committed_at,
            "captured_at": captured_at,
            "transaction_id": rng.choice(
                [snapshot[0]["transaction_id"], rng.randrange(-30, 30)]
            ),
            "transaction_status": (
                None if op == "D" else rng.choice(["PE", " pe", "AP", None])
            ),
        }
        yield from [change] * rng.choice([1, 1, 2])
    yield from [rows[0]] * 250


def _generate_f3_rows(rows: list[dict], rng: random.Random) -> Iterator[dict]:
    for i, timestamp in enumerate(OFFSET_TIMES * 2):
        amount = Decimal(rng.choice(["9999999999999999.99", "0.01"]))
        values = {
            "transaction_date": timestamp,
            "amount": amount,
            "channel": rng.choice(["\tweb ", " WEB", "", 'a,\n"b"\r']),
        }
        yield {
            **rng.choice(rows),
            **values,
            "transaction_id": i - 5,
            "customer_id": -1,
            "currency": rng.choice(["usd", "MXN"]),
        }
    for i, row in enumerate(
        _generate_rows_with_nulls(rows, {"transaction_id", "extracted_at"}, rng)
    ):
        yield from [
            {**row, "updated_at": datetime(2022, 7, 1) + timedelta(microseconds=i)}
        ] * 2
    for i in range(300):
        yield {
            **rng.choice(rows),
            "transaction_id": 77,
            "updated_at": datetime(2022, 4, 3, 2) + timedelta(seconds=i),
        }
