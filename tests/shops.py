"""Small shop datasets for tests. All rows, including the corrupted ones, are synthetic."""

import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from basketrank.sources.shop import SCHEMAS

_ARROW_TYPES = {
    "long": pa.int64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
}

# Six customers and five products, small enough to compute every expected value by hand.
SMALL_BASKETS = [
    (1, "A|B|A"),
    (1, "C"),
    (2, "A|B"),
    (2, "B|B"),
    (3, "A|A|A|D"),
    (3, "C|C"),
    (4, "B|B|D"),
    (5, "E"),
    (6, "A|B|B|C"),
]

# Product codes sensitive to trimming, case folding, numeric parsing, CSV quoting or UTF-16 order.
EDGE_CASE_CODES = [
    "",
    " ",
    " A",
    "A",
    "a",
    "007",
    "7",
    "10",
    "9",
    "X,1",
    'HOSE 3/4"',
    "back\\slash",
    "two\r\nlines",
    "#4",
    "null",
    "NA",
    "CAF\u00c9",
    "CAFE\u0301",
    "\uff34EA",
    "\U0001f381",
]

EDGE_CASE_PURCHASE_FILES = {
    "plain.csv": "CustomerID,StockCode\n1,A|B\n2,A|B|C\n2,B\n3,C|D\n",
    "resent.csv": "CustomerID,StockCode\n1,A|B\n2,A|B|C\n2,B\n3,C|D\n",
    "quoted.csv": '\ufeff\r\n"Note","StockCode","CustomerID"\r\n"a, ""b""","X,1| A","12.0"\r\n',
    "dirty.csv": (
        "StockCode,CustomerID,CustomerID\n"
        'NA,4,5\n"",4,\nA,,\n\n'
        '"open,4,5\nmid"dle,4,5\n"a"b,4,5\nA,4\nA,4,5,6\n'
        "A,guest,\nA,10.5,\nA, 4,\nA,1234567890123456789,\nStockCode,CustomerID,CustomerID"
    ),
    "renamed.csv": "Account,StockCode\n1,A\n",
    "header_only.csv": "CustomerID,StockCode",
    "empty.csv": "",
    "missing.csv": None,
}

EDGE_CASE_CUSTOMER_FILES = {
    "ids.csv": 'CustomerID\n1\n12\n12.0\n\n""\nguest\n99\n',
    "wide.csv": "Till,CustomerID\r\nT1,2\r\nT2,1\r\nT3\r\nT4,",
    "renamed.csv": "Account\n3\n",
    "missing.csv": None,
}


def write_table(path: Path, name: str, rows: list[tuple]) -> None:
    """Write rows of the named shop table to one Parquet file."""
    fields = [field.split() for field in SCHEMAS[name].split(",")]
    schema = pa.schema((column, _ARROW_TYPES[dtype]) for column, dtype in fields)
    path.parent.mkdir(parents=True, exist_ok=True)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def write_shop(folder: Path, **tables: list[tuple]) -> str:
    """Write all shop tables to ``folder``. Omitted tables are written empty."""
    for name in SCHEMAS:
        write_table(folder / f"{name}.parquet", name, tables.get(name, []))
    return str(folder)


def edge_case_tables() -> dict[str, list[tuple]]:
    """Build tables with nulls, duplicates and edge-case product codes.

    The data includes a hot customer key and a customer who has bought every product.
    """
    rng = random.Random(7)
    days = [
        datetime(2025, month, day) for month in (3, 9, 10, 11, 12) for day in (1, 28)
    ]
    customer_ids = [*range(1, 25), 5_000_000_000, None, *[500] * 12]

    def make_basket() -> str | None:
        codes = rng.choices(EDGE_CASE_CODES, k=rng.randint(1, 6))
        return "|".join(codes) if rng.random() > 0.05 else None

    purchases = [
        (
            n // 2,
            rng.choice(customer_ids),
            make_basket(),
            rng.choice([*days, None]),
            rng.choice(days),
        )
        for n in range(150)
    ]
    purchases += purchases[:10]
    purchases += [
        (900, 500, "|".join([*EDGE_CASE_CODES, "RARE"]), days[0], days[0]),
        (901, 77, None, days[0], days[0]),
        (902, 78, "RARE|RARE", days[-1], days[0]),
        (903, 500, "RARE", days[-1], days[-1]),
    ]
    target_ids = [*customer_ids[10:], 77, 78, 99]
    codes = [*EDGE_CASE_CODES, "UNSOLD", None]
    lead_times = [
        timedelta(0),
        timedelta(hours=168),
        timedelta(hours=168, microseconds=1),
    ]
    lookups = [
        (n, customer_id, days[4 + n % 4] - lead_times[n % 5 % 3])
        for n, customer_id in enumerate([*customer_ids, 77, 99] * 3)
    ]
    flags = [True, True, False, None]
    return {
        "purchases": purchases,
        "target_customers": [
            (customer_id, rng.choice(days)) for customer_id in target_ids
        ],
        "lookup_requests": lookups * 2,
        "score_requests": [
            (n, rng.choice(target_ids), rng.choice(codes)) for n in range(200)
        ],
        "core_range": [
            (code, rng.choice(flags), rng.choice(flags)) for code in codes[:-1]
        ],
        "purchase_files": [
            (name, days[0], text) for name, text in EDGE_CASE_PURCHASE_FILES.items()
        ],
        "customer_files": [
            (name, days[0], text) for name, text in EDGE_CASE_CUSTOMER_FILES.items()
        ],
        "orders": [(n, rng.choice([*range(8), None])) for n in range(30)],
        "lineitem": [
            (rng.randrange(33), rng.choice([*range(5, 30), None])) for _ in range(90)
        ],
        "customer": [(n,) for n in range(10)],
    }


def skewed_counts(seed: int, products: int = 120, customers: int = 40) -> list[tuple]:
    """Generate skewed purchase counts: two customers buy most products and most buy ``p0``."""
    rng = random.Random(seed)
    sizes = [
        products * 9 // 10,
        products // 2,
        *(rng.randint(1, 6) for _ in range(customers)),
    ]
    return [
        (customer_id, f"p{product}", rng.choice([1, 1, 1, 2, 3, 8]))
        for customer_id, size in enumerate(sizes)
        for product in {*rng.sample(range(products), size), rng.choice([0, 0, 1])}
    ]
