"""Small edge-case tables for tests. All rows, names and addresses are synthetic."""

import random
from datetime import date, timedelta
from decimal import Decimal
from pathlib import Path

from tallyroom.schemas import LISTING_FIELDS, LISTINGS, ORDER_LINES, TARGETS
from tallyroom.sources.csv_files import LINE_SCHEMA, RECORD_SCHEMA
from tests.support import write_rows

NAN = float("nan")

SCHEMAS = {
    "listings_csv": RECORD_SCHEMA,
    "sales_csv": LINE_SCHEMA,
    **{table.name: table.schema for table in (LISTINGS, ORDER_LINES)},
    **{
        table.name: table.schema
        for target in TARGETS
        for table in (target.table, target.log)
    },
}

EDGE_CASE_STRINGS = [
    None,
    "",
    " ",
    "NA",
    "a",
    "A",
    "a ",
    "é",
    "é",
    "🧵",
    'say "hi", then\ngo',
    "back\\slash\\",
    "cr\r",
    "[]",
]

LISTING_HEADER = ",".join(field.name for field in LISTING_FIELDS)
SALES_HEADER = ",".join(ORDER_LINES.columns).encode()


def make_sales_line(**overrides: str) -> bytes:
    """Build a sales CSV line from valid defaults and the given field overrides."""
    default_line = (
        "1,W-1,3/7/2016,03/09/2016,First Class,K1,Ann Lee,Trade,Land,Town,Shire,01000,Coast,"
        "P1,Pets,Bowl,Dish,12.5,2,0.2,1.25"
    )
    fields = dict(zip(ORDER_LINES.columns, default_line.split(",")))
    return ",".join({**fields, **overrides}.values()).encode("latin-1")


def write_sales_file(directory: Path, file_id: int | str, *lines: bytes) -> None:
    """Write a sales CSV file with a header row to ``directory``."""
    directory.mkdir(parents=True, exist_ok=True)
    (directory / f"sales-{file_id}.csv").write_bytes(
        b"".join(line + b"\n" for line in (SALES_HEADER, *lines))
    )


def write_tables(data_dir: Path, tables: dict[str, list]) -> str:
    """Write every table to ``data_dir`` and return its path. Tables not provided are written empty."""
    for name, schema in SCHEMAS.items():
        write_rows(data_dir / f"{name}.parquet", schema, tables.get(name, []))
    return str(data_dir)


def numbered(files: dict[int, list]) -> list[tuple]:
    return [
        (file_id, line_no, line)
        for file_id, lines in files.items()
        for line_no, line in enumerate(lines)
    ]


def generate_edge_case_tables(seed: int = 7) -> dict[str, list]:
    rng = random.Random(seed)
    tables = {
        "listings": _generate_listings(rng),
        "listings_csv": _generate_listing_records(rng),
        "order_lines": _generate_order_lines(rng),
        "sales_csv": _generate_sales_lines(rng),
        **_generate_shop_tables(rng),
        **_generate_submissions(rng),
    }
    for rows in tables.values():
        rng.shuffle(rows)
    return tables


def _generate_listings(rng: random.Random) -> list[tuple]:
    pick = rng.choice
    row_numbers = [
        -(2**63),
        -5,
        *range(100),
        *(2**62 + i for i in range(40)),
        2**63 - 1,
    ]
    rows = []
    for index, row_no in enumerate(row_numbers):
        new_values = (
            pick([None, 1, 2, 2**62, 2**62 + 1]),
            pick(EDGE_CASE_STRINGS),
            pick([None, NAN, 0.0, -0.0, 4.49, 4.5, 5.0]),
            pick([None, 0, 100, 101, 7]),
            pick(
                [
                    None,
                    NAN,
                    -1.0,
                    -0.5,
                    0.0,
                    0.01,
                    20.0,
                    20.01,
                    50.0,
                    100.0,
                    101.0,
                    1e-7,
                ]
            ),
            pick([None, "Unknown Seller", "Loom", "loom", ""]),
            pick([None, "No Information", "x"]),
            None if index < 4 or 30 < index < 90 else pick([None, *EDGE_CASE_STRINGS]),
            pick([None, None, "long, " * 5000, *EDGE_CASE_STRINGS]),
        )
        rows.append(
            (
                row_no,
                *(pick(rows)[1:] if index > 4 and rng.random() < 0.3 else new_values),
            )
        )
    return rows


def _generate_listing_records(rng: random.Random) -> list[tuple]:
    records = [
        "1,Plain,4.5,101,,Loom,,S,fine",
        "1,Plain,4.5,101,0,Loom,No Information,,fine",
        '2,"Quoted, ""twice""",NaN,N/A,"20",null,"None",,"two\nlines\r\nhere"',
        '3,5" wide, 4.0,4.0,1e1, NA,na,<NA>,back\\',
        "9223372036854775808,Too big,1e999,+7,-0.0,,,#N/A N/A,",
        "+004,Forms,.5,007,5.,Infinity,0x10,1d,١",
        "5,Short",
        "",
        ",,,,,,,,",
        '""',
        "6,a,1,1,1,a,a,a,a,one too many",
        '7,"never closed,1,1,1,a,a,a,a',
        '8,"closed" early,1,1,1,a,a,a,a',
        '9,Long,3,3,150,🧵,,,"' + 'word, ""word"" ' * 4000 + '"',
    ]
    record_counts = {3: 60, 2**60: 9, 2**60 + 1: 9}
    files = {
        file_id: [LISTING_HEADER, *rng.choices(records, k=count)]
        for file_id, count in record_counts.items()
    }
    return numbered(
        {-1: [LISTING_HEADER], 2: [LISTING_HEADER, *reversed(records)], **files}
    )


def _generate_order_lines(rng: random.Random) -> list[dict]:
    pick = rng.choice
    dates = [
        "2015-12-31",
        "2016-01-01",
        "2016-02-29",
        "2017-01-01",
        "2017-01-02",
        "2018-02-01",
    ]
    dates = [None, *map(date.fromisoformat, dates)]
    rows = [
        {
            "row_id": pick([None, 1, 1, 2**62, rng.randrange(200)]),
            "order_id": pick([None, "", *(f"W-{n}" for n in range(30))]),
            "order_date": pick(dates),
            "ship_mode": pick([None, "First Class", "first class", "First Class "]),
            "customer_id": pick([None, "", "K1", "K1", "K1", f"K{rng.randrange(20)}"]),
            "customer_name": pick(EDGE_CASE_STRINGS),
            "segment": pick([None, "Trade", "trade"]),
            "city": pick(
                [None, "Évora", "evora", "EVORA", "evora ", "e-vora", "Tie", "Tie 2"]
            ),
            "postal_code": pick([None, 1, 2]),
            "region": pick([None, "Coast", ""]),
            "product_id": pick([None, f"P{rng.randrange(40)}"]),
            "category": pick(EDGE_CASE_STRINGS[:8]),
            "product_name": pick([None, f"Name {rng.randrange(150)}"]),
            "sales": pick(
                [
                    None,
                    0.0,
                    -0.0,
                    -2.675,
                    1.005,
                    0.00005,
                    0.12345,
                    4999.9975,
                    123456789012.3456,
                ]
            ),
            "discount": pick(
                [None, -0.01, -0.005, 0.0, 0.2, 0.2000001, 0.5, 1.0, 20.0]
            ),
            "profit": pick([None, 0.0, -0.005, 0.005, -40.0, 2.5]),
        }
        for _ in range(220)
    ]
    boundary_rows = [
        {
            "city": "At the sales bound",
            "sales": 10000.0,
            "profit": 0.0,
            "segment": "Tied",
        },
        {
            "city": "Just above it",
            "sales": 10000.0001,
            "profit": 999.9999,
            "region": "No customers",
        },
        {
            "city": "Just as much",
            "sales": 10000.0002,
            "profit": 0.0,
            "segment": "Also tied",
        },
        {"city": "At the profit bound", "sales": 20000.0, "profit": 1000.0},
        {
            "city": "No profit",
            "sales": 1e20,
            "segment": "No profit",
            "category": "Vast",
        },
    ]
    return [*rows, *boundary_rows, *[rows[0]] * 100, {}, {}]


def _generate_sales_lines(rng: random.Random) -> list[tuple]:
    valid_lines = [
        make_sales_line(),
        make_sales_line(sales="1e2", quantity="+02", profit="-.5") + b"\r",
        make_sales_line(
            row_id="",
            product_name='"14"" \x93wide\x94, \xe9\x81\x80\xff"',
            city=' 5" \\',
        ),
        make_sales_line(
            row_id=str(2**62),
            order_date='"2/29/2016"',
            ship_date='""',
            customer_name="NA",
            sales="-1",
        ),
        make_sales_line(
            row_id="-9223372036854775808",
            order_date="1/1/0001",
            ship_date="12/31/9999",
            category="",
        ),
        make_sales_line(
            row_id="900",
            sales="20000.00005",
            quantity="2147483647",
            customer_name="inner\rreturn",
        ),
        b"," * 20,
    ]
    invalid_lines = [
        b"",
        b"\r",
        b"," * 30_000,
        make_sales_line() + b",",
        make_sales_line() + b"\r\r",
        make_sales_line(city='"open'),
        make_sales_line(city='"shut" early'),
        make_sales_line(profit='"1'),
        *(
            make_sales_line(order_date=date_str, sales="x")
            for date_str in (
                "2/30/2016",
                "2016-03-07",
                "3/7/16",
                "1/1/0000",
                "13/1/2016",
            )
        ),
        *(
            make_sales_line(quantity=number)
            for number in ("2147483648", "1.0", " 1", "1e1", "-")
        ),
        *(
            make_sales_line(sales=number)
            for number in ("NaN", "Infinity", "1e999", '"1,200"', "1d", ".", "0x1")
        ),
    ]
    files = {
        file_id: [SALES_HEADER, *rng.choices(valid_lines, k=count)]
        for file_id, count in [(1, 40), (2**60, 5), (7, 0)]
    }
    return numbered(
        {
            **files,
            2: [b'"any header', *valid_lines],
            3: [SALES_HEADER, *valid_lines, *invalid_lines],
            4: [SALES_HEADER, b""],
        }
    )


def _random_boundary_date(rng: random.Random) -> date:
    boundary = rng.choice(
        [date(2024, 1, 1), date(2024, 8, 10), date(2024, 8, 26), date(2025, 1, 1)]
    )
    return boundary - timedelta(rng.randrange(2))


def _generate_shop_tables(rng: random.Random) -> dict[str, list]:
    """Generate shop tables whose rows have keys and required values but may violate any other constraint."""
    pick = rng.choice
    texts = [*EDGE_CASE_STRINGS[1:], "a/b", "x" * 120]
    prices = [
        Decimal(price)
        for price in (
            "-1",
            "0.01",
            "999.99",
            "1000",
            "2000",
            "2000.01",
            "3000",
            "3000.01",
        )
    ]
    statuses = [
        "Delivered",
        "Delivered",
        "delivered",
        "Cancelled",
        "Cancelled ",
        "Pending",
        "",
    ]
    states = ["Maharashtra", "maharashtra", ""]
    flags = [None, True]
    discounts = [None, Decimal(0), Decimal("12.5"), Decimal(50), Decimal("999.99")]
    return {
        "shop_customers": [
            (
                key,
                pick(texts),
                pick(texts),
                f"C{key % 25}@x.example",
                pick(texts),
                pick(states),
                _random_boundary_date(rng),
                pick(flags),
            )
            for key in range(30)
        ],
        "shop_products": [
            *(
                (
                    key,
                    pick(texts),
                    pick(["Electronics", "electronics", ""]),
                    "b",
                    pick(prices),
                    1,
                )
                for key in range(20)
            ),
            (20, "At the bound", "Exactly", "b", Decimal(2000), 0),
            (2**62, "Dearest", "Dear", "b", Decimal("99999999.99"), -1),
        ],
        "shop_orders": [
            (
                key,
                pick([1, 99, rng.randrange(20)]),
                _random_boundary_date(rng),
                pick(statuses),
                pick(prices),
            )
            for key in range(60)
        ],
        "shop_order_items": [
            *(
                (
                    key,
                    pick([3, rng.randrange(10, 70)]),
                    pick([77, *range(5)]),
                    3,
                    pick(prices),
                    pick(discounts),
                )
                for key in range(500)
            ),
            (500, 3, 2**62, 2**31 - 1, Decimal("99999999.99"), Decimal("-999.99")),
        ],
    }


def _generate_submissions(rng: random.Random) -> dict[str, list]:
    def sample_value(default: object, *edge_cases: object) -> object:
        return default if rng.random() < 0.93 else rng.choice([None, *edge_cases])

    def random_amount(*edge_cases: str) -> Decimal:
        return sample_value(Decimal("5.00"), *map(Decimal, edge_cases))

    def random_key() -> int:
        return sample_value(rng.randrange(15, 140), 2**62 + 1)

    def random_date() -> date:
        return sample_value(_random_boundary_date(rng))

    def random_flag() -> bool:
        return rng.random() < 0.3

    def random_name() -> str:
        return sample_value("n", "", "🧵" * 50, "n" * 50 + " ", "n" * 101)

    def random_email() -> str:
        return sample_value(
            f"{rng.choice('cCéÉ')}{rng.randrange(150)}@x.example", "", "e" * 101
        )

    def random_status() -> str:
        return sample_value("Shipped", "shipped", "", "s" * 21)

    row_factories = {
        "customer_inserts": lambda: (
            random_key(),
            random_name(),
            random_name(),
            random_email(),
            random_name(),
            random_name(),
            random_date(),
            sample_value(True),
            random_flag(),
        ),
        "product_inserts": lambda: (
            random_key(),
            random_name(),
            random_name(),
            random_name(),
            random_amount("0", "99999999.99", "1e8", "-1e9"),
            sample_value(0, -1),
            random_flag(),
        ),
        "order_inserts": lambda: (
            random_key(),
            sample_value(rng.randrange(45)),
            random_date(),
            random_status(),
            random_amount("0", "-0.01", "1e10"),
            random_flag(),
            random_flag(),
        ),
        "item_inserts": lambda: (
            sample_value(rng.randrange(490, 600)),
            sample_value(rng.randrange(80)),
            sample_value(rng.randrange(30)),
            sample_value(1, 0),
            random_amount("0", "1e8"),
            random_amount("100", "100.01", "-0.01", "1000"),
            random_flag(),
        ),
    }
    return {
        table_name: [
            (entry_id, rng.randrange(-20, 140) * 2**55, *make_row())
            for entry_id in range(200)
        ]
        for table_name, make_row in row_factories.items()
    }
