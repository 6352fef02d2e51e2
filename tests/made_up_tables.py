"""Small synthetic test datasets, including deliberately invalid rows and malformed lines."""

import datetime as dt
import json
import random
from pathlib import Path

import pyarrow.parquet as pq

from orderloom.sources import schemas
from orderloom.sources.schemas import ORDER_FIELDS
from tests.support import make_arrow_table, parse_utc, order

NAN, INFINITY = float("nan"), float("inf")

_PRODUCTS = {
    "Laptop": 900.0,
    "Tablet": 400.0,
    "Monitor": 200.0,
    "Mouse": 20.0,
    "Headset": 60.0,
    "laptop": 900.0,
    " Mouse\u00a0": 20.0,
    "Mose": 20.0,
    'Cable, 6" long': 5.25,
    "Caf\u00e9 Hub": 30.0,
    "Cafe\u0301 Hub": 30.0,
    "\U0001f5b1 Pad": 8.5,
    "\uff2d Pad": 8.5,
    "": 1.0,
    "Dock " * 300: 75.0,
}
_CUSTOMERS = [*(f"C{number}" for number in range(60)), "c1", " C1", ""]

EDGE_CASE_DELIVERIES = [
    order(None, None, None, None, None, None),
    order(None, "only without id"),
    order(2, quantity=0),
    order(3, price=0.0),
    order(3, price=-0.0),
    order(4, quantity=-1),
    order(5, quantity=-2, price=-10.0),
    order(6, "only without amount", quantity=None),
    order(7, price=None),
    order(8, customer=None),
    order(9, product=None),
    order(10, placed=None),
    order(10, placed=None),
    order(11, placed="1970-01-01 00:00"),
    order(12, placed="1969-12-31 23:59:59.999999"),
    order(13, placed="2025-02-01 12:00", arrived="2025-01-31 12:00"),
    order(14, placed="2024-06-29 00:00", arrived="2024-07-01 00:00"),
    order(15, placed="2024-06-28 23:59:59.999999", arrived="2024-07-01 00:00"),
    order(16, placed="2024-11-03 07:30", arrived="2025-01-01 00:00"),
    order(-17, product="Sold once", price=0.0001),
    order(2**63 - 1),
    order(-(2**63)),
    *(
        order(20 + n, "rush", placed=f"2024-08-01 00:0{n}", arrived="2024-08-02")
        for n in range(3)
    ),
    *(
        order(30 + n, "rush", placed=f"2024-07-31 23:5{n}", arrived="2024-06-02")
        for n in (5, 9)
    ),
]

EXTREME_DELIVERIES = [
    order(40, "C2", "Laptop", price=NAN, placed="2024-03-05 10:00"),
    order(40, "C2", "Laptop", price=NAN, placed="2024-03-05 10:00"),
    order(41, "only NaN", "Priceless", price=NAN),
    order(42, "C3", "Monitor", price=INFINITY, placed="2025-05-20 10:00"),
    order(43, "C4", quantity=2**31 - 1),
    order(44, "C4", quantity=2**31 - 1),
    order(45, "C5", placed="1901-01-01 00:00"),
    order(46, "C6", placed="2200-01-01 00:00"),
]

_VALID_JSON_FIELDS = (
    '"order_id": 1, "customer_id": "C1", "quantity": 2, "unit_price": 3.5'
)
EDGE_CASE_JSON_LINES = [
    "",
    " \t ",
    "not json",
    "null",
    "17",
    "{}",
    "[]",
    f"[{{{_VALID_JSON_FIELDS}}}]",
    f"{{{_VALID_JSON_FIELDS}",
    f"{{{_VALID_JSON_FIELDS}}}{{{_VALID_JSON_FIELDS}}}",
    f"{{{_VALID_JSON_FIELDS}}} and more",
    f"  {{{_VALID_JSON_FIELDS}}}  ",
    "{'order_id': 1, 'quantity': 2, 'unit_price': 3}",
    '{"order_id": 01, "quantity": 2, "unit_price": 3}',
    '{"order_id": "2", "quantity": 2, "unit_price": 3}',
    '{"order_id": 3, "quantity": "2", "unit_price": 3}',
    '{"order_id": 4, "quantity": 2.0, "unit_price": 3}',
    '{"order_id": 5, "quantity": 2, "unit_price": "3.5"}',
    '{"order_id": 6, "quantity": 5000000000, "unit_price": 1e2}',
    '{"order_id": 7, "quantity": [1], "unit_price": {"net": 3}, "customer_id": "C7"}',
    '{"order_id": 8, "quantity": null, "unit_price": true}',
    '{"Order_ID": 9, "quantity": 2, "unit_price": 3}',
    '{"order_id": 10, "customer_id": 77, "product_name": "Caf\\u00e9", "unit_price": 3}',
    f'{{{_VALID_JSON_FIELDS}, "order_timestamp": "2024-03-01T23:30:00-08:00"}}',
    f'{{{_VALID_JSON_FIELDS}, "order_timestamp": "2024-02-30T10:00:00"}}',
    f'{{{_VALID_JSON_FIELDS}, "order_timestamp": "yesterday"}}',
    f'{{{_VALID_JSON_FIELDS}, "order_timestamp": 1717171717}}',
    f'{{{_VALID_JSON_FIELDS}, "tags": [], "shipping": null, "referrer": null, "empty": {{}}}}',
    f'{{{_VALID_JSON_FIELDS}, "tags": ["a", null, "b]"], "shipping": {{"method": "}}", "fee": 0}}}}',
    f'{{{_VALID_JSON_FIELDS}, "a.b `c`": "say \\"1\\": 2", "is_gift": false}}',
]

EDGE_CASE_CSV_LINES = [
    "",
    " ",
    ",,,,,",
    ",".join(ORDER_FIELDS),
    "1,C1,Mouse,1,2.50",
    "1,C1,Mouse,1,2.50,2024-01-01 10:00:00,",
    "1,C1,Mouse,1,2,50,2024-01-01 10:00:00",
    '1,C1,Mouse,1,"2,50",2024-01-01 10:00:00',
    '1,C1,"Mouse,1,2.50,2024-01-01 10:00:00',
    '"1","C1","Mouse","1","2.50","2024-01-01 10:00:00"',
    '1,C1,The "Big" One,1,2.50,2024-01-01 10:00:00',
    '1,C1,27" Monitor,1,2.50,2024-01-01 10:00:00',
    '1,C1,"Big" One,1,2.50,2024-01-01 10:00:00',
    '1,"",Mouse,two,2.50,2024-01-01 10:00:00',
    "1, C1 ,\\Mouse\t,0,0,2024-02-29 23:59:59",
    "1,C1,Mouse,-1,-2.50,1970-01-01 00:00:00",
    "9223372036854775807,C1,Mouse,2147483647,2.50,2024-12-31 10:00:00",
    "9223372036854775808,C1,Mouse,1,2.50,2024-01-01 10:00:00",
    "1,C1,Mouse,2147483648,2.50,2024-01-01 10:00:00",
    "1,C1,Mouse, 1,2.50,2024-01-01 10:00:00",
    "1,C1,Mouse,1.0,2.50,2024-01-01 10:00:00",
    "1,C1,Mouse,1,$2.50,2024-01-01 10:00:00",
    "1,C1,Mouse,1,NaN,2024-01-01 10:00:00",
    "1,C1,Mouse,1,1e3,2024-01-01 10:00:00",
    "1,C1,Mouse,1,2.50,2023-02-29 10:00:00",
    "1,C1,Mouse,1,2.50,2024-04-31 10:00:00",
    "1,C1,Mouse,1,2.50,2024-01-01 25:00:00",
    "1,C1,Mouse,1,2.50,2024-01-01T10:00:00",
    "1,C1,Mouse,1,2.50,2024-03-10 02:30:00",
]

EDGE_CASE_RULES = [
    (7, "Mouse", "Pointing"),
    (3, "Mouse", None),
    (9, "Mouse", "Pets"),
    (1, None, "Nameless"),
    (2, "Laptop", "Computing"),
    (4, "Laptop", "Computing"),
    (5, "Caf\u00e9 Hub", "Networking"),
    (6, "Never sold", "Storage"),
    (8, "", "Blank"),
]


def skewed_deliveries(num_checkouts: int = 500, seed: int = 7) -> list[tuple]:
    """Generate valid feed rows: about a third share a customer, another third are duplicates."""
    rng, rows = random.Random(seed), []
    for _ in range(num_checkouts):
        customer = "GUEST" if rng.random() < 0.5 else rng.choice(_CUSTOMERS)
        placed = parse_utc("2024-01-01") + dt.timedelta(
            days=rng.randrange(0, 546, 5), minutes=rng.randrange(0, 120, 15)
        )
        for product in rng.sample([*_PRODUCTS], rng.choice([1, 1, 2, 3, 5])):
            price = _PRODUCTS[product] * rng.choice([1, 1, 1, 0.75, 1.5, 100])
            arrived = placed + dt.timedelta(hours=rng.choice([0, 1, 1, 48, 49, 3000]))
            order_id = 5_000_000_000 + rng.randrange(8 * num_checkouts) * 1_000_003
            rows.append(
                (order_id, customer, product, rng.randint(1, 4), price, placed, arrived)
            )
    return rows + [order(1, "C1", placed="2024-09-09 09:09")] * (len(rows) // 2)


def _to_json_line(row: tuple) -> str:
    return json.dumps(
        dict(zip(ORDER_FIELDS, row, strict=False)), default=dt.datetime.isoformat
    )


def _to_csv_line(row: tuple) -> str:
    order_id, customer, product, quantity, price, placed, _ = row
    name = '"' + product.replace('"', '""') + '"' if "," in product else product
    return f"{order_id},{customer},{name},{quantity},{price:.4f},{placed:%Y-%m-%d %H:%M:%S}"


def write_tables(
    data_dir: Path, feed=(), extract=(), json_lines=(), csv_lines=(), rules=()
) -> str:
    """Write the raw tables as Parquet. `json_lines` holds (line, arrival timestamp) pairs."""
    tables = {
        "order_feed": (feed, schemas.FEED_SCHEMA),
        "order_extract": (extract, schemas.ORDER_SCHEMA),
        "order_json_lines": (
            [
                (f"{n % 3}.json", n // 3 + 1, *record)
                for n, record in enumerate(json_lines)
            ],
            schemas.JSON_LINES_SCHEMA,
        ),
        "order_csv_lines": (
            [(f"{n % 3}.csv", n // 3 + 1, line) for n, line in enumerate(csv_lines)],
            schemas.CSV_LINES_SCHEMA,
        ),
        "category_rules": (rules, schemas.CATEGORY_RULES_SCHEMA),
    }
    for name, (rows, schema) in tables.items():
        pq.write_table(make_arrow_table(rows, schema), data_dir / f"{name}.parquet")
    return str(data_dir)


def write_edge_case_tables(data_dir: Path, extra_deliveries=()) -> str:
    """Write skewed tables with nulls, duplicates, boundary values and malformed lines."""
    valid_rows = skewed_deliveries()
    feed = [*valid_rows, *EDGE_CASE_DELIVERIES, *extra_deliveries]
    extract_rows = [
        row for row in feed[50:] if None not in row and not row[3] * row[4] < 0
    ]
    return write_tables(
        data_dir,
        feed=feed,
        extract=[
            *extract_rows,
            order(99, "only in extract", placed="2024-11-30 23:59:59"),
        ],
        json_lines=[
            *(
                (_to_json_line(row), row[6])
                for row in [*valid_rows, *EDGE_CASE_DELIVERIES]
            ),
            *((line, parse_utc("2024-10-01")) for line in EDGE_CASE_JSON_LINES),
        ],
        csv_lines=[*map(_to_csv_line, valid_rows), *EDGE_CASE_CSV_LINES],
        rules=EDGE_CASE_RULES,
    )
