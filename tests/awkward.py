"""Generators for small input tables made up mostly of edge cases.

Each column is sampled from a short list of values, so nulls, ties, duplicates and orphaned keys
occur in all combinations. All names, addresses and malformed lines are synthetic.
"""

import random

from tallymill.plans.feeds import FEEDS, Feed
from tests.support import ALL_SCHEMAS, landed_file

MAX_KEY = 2**63 - 1
KEYS = [None, -1, 0, *range(1, 9), MAX_KEY]
NAMES = [
    None,
    "",
    " ",
    "Ana",
    "ana",
    "Ana ",
    "Anna",
    "Hanna",
    "Aná",
    "Ana\u0301",
    "An-na!",
    "A",
    "\U0001d49cna",
    "\uff5ena",
    'Say "hi", then\nleave',
    "back\\slash",
    "cr\r\nlf",
    "#1",
    "x" * 300,
    "x" * 150 + "y" + "x" * 150,
]
COUNTRIES = [
    None,
    "",
    "US",
    "USA",
    "us",
    " US",
    "United States",
    "UK",
    "FR",
    "France",
    "CA",
    "Canada ",
    "DE",
    "Germany",
    "U\u212a",
    "Singapore",
]
DATES = [
    None,
    "1969-12-31",
    "1970-01-01",
    "2099-12-31",
    "2023-02-28",
    "2024-02-29",
    "2024-10-02",
    "2024-10-03",
    "2024-11-15",
    "2024-12-01",
    "2024-12-31",
    "2025-01-01",
    "2025-01-20",
    "2025-02-10",
    "2025-06-30",
    "2025-07-01",
]
TIMESTAMPS = [
    "2024-11-01T23:59:59.999999",
    "2024-11-02T00:00:00",
    "2025-01-01T02:00:00",
    "2025-01-02T00:00:00",
    "2025-03-09T02:30:00",
    "2025-07-01T00:00:00",
]
AMOUNTS = [
    None,
    0,
    "0.005",
    "-0.005",
    "1.0049",
    "10.125",
    "-10.125",
    10,
    30,
    90,
    "99.995",
    300,
]

VALUES_BY_COLUMN = {
    "salesordernumber": [
        None,
        "",
        " ",
        "SO1",
        "so1",
        "SO1 ",
        *(f"SO{n}" for n in range(2, 40)),
    ],
    "order_id": [None, -7, *range(1, 40), 60_000_000, MAX_KEY],
    "customer_id": KEYS,
    "employeeid": KEYS,
    "quantity": [None, 0, -1, 1, 1, 2, 3, 5, 2**31 - 1],
    "order_amount": [
        None,
        0.0,
        -0.0,
        -5,
        99.99,
        100,
        299.99,
        300,
        "nan",
        "inf",
        "-inf",
    ],
    "target": [None, 0, -50, 20, 400, 900, 2000],
    "status": [None, "", "Pending", " pending ", "Completed", "Cancelled", "ÉCHOUÉ"],
    "category": [None, "", " ", "Unknown", "Audio", "audio", "Garden"],
    "city": [None, "", "--", "Singapore", " singapore", "Bergen"],
    "country": COUNTRIES,
    "country_region": COUNTRIES,
}
VALUES_BY_TYPE = {
    "string": NAMES,
    "bigint": KEYS,
    "date": DATES,
    "timestamp_ntz": [None, *TIMESTAMPS],
}
ROW_COUNTS = {
    "fact_sales": 1200,
    "sales_csv": 500,
    "customer_orders": 300,
    "targets_csv": 250,
}

VALID_FIELDS = {
    "string": ["", "SO1", " padded ", "US", '"a,b"', '"say ""hi"""', '""', "é\u2028"],
    "bigint": ["", "7", "007", "-3", '"8"', "9223372036854775807"],
    "int": ["", "2", "-0", "-2147483648"],
    "double": ["", "100", "299.99", "-12.5", "0300"],
    "date": ["", "2024-02-29", "2026-01-31"],
    "money": [
        "",
        "45.00",
        '"$1,200.50"',
        "-$3.10",
        "($3.10)",
        "(7)",
        '"12,345,678,901,234.5"',
    ],
}
INVALID_FIELDS = [
    "n/a",
    " 7",
    "7 ",
    "+7",
    "1e3",
    "7.",
    ".5",
    '"12,5"',
    "\u0667",
    "NaN",
    "2147483648",
    "9223372036854775808",
    "2025-02-29",
    "2025-1-5",
    "31/01/2026",
    "0000-01-01",
    "$-3",
    "(-3)",
    "(3",
    "1.23456",
    "123456789012345",
    '"123,456,789,012,345"',
    '"open',
    'in"side',
    '"a"b',
    "7\u0085",
]


def generate_edge_case_tables(seed: int = 0) -> dict[str, list]:
    rng = random.Random(seed)
    tables = {}
    for table, schema in ALL_SCHEMAS.items():
        value_pools = {
            name: VALUES_BY_COLUMN.get(name)
            or VALUES_BY_TYPE.get(schema[name], AMOUNTS)
            for name in schema
        }
        if table == "fact_sales":
            value_pools["loaded_at"] = TIMESTAMPS
        if table == "reseller_csv":
            value_pools["resellerkey"] = [*KEYS, *range(9, 60)]
        row_count = 80 if table == "reseller_csv" else ROW_COUNTS.get(table, 14)
        rows = [
            {name: rng.choice(pool) for name, pool in value_pools.items()}
            for _ in range(row_count)
        ]
        tables[table] = rows + rng.sample(rows, row_count // 7)
    tables["landed_lines"] = [
        line for feed in FEEDS for line in _generate_landed_files(feed, rng)
    ]
    tables["landed_lines"] += landed_file(
        "returns", "unknown feed.csv", "a,b", "1,x", "2,"
    )
    return tables


def _generate_landed_files(feed: Feed, rng: random.Random) -> list[tuple]:
    names = list(feed.columns)
    join_fields = feed.separator.join

    def make_line(columns: list[str]) -> str:
        fields = [
            rng.choice(VALID_FIELDS[feed.columns.get(name, "int")]) for name in columns
        ]
        return join_fields(fields)

    def inject_into_each_column(value: str) -> list[str]:
        valid_fields = [VALID_FIELDS[dtype][1] for dtype in feed.columns.values()]
        return [
            join_fields([*valid_fields[:i], value, *valid_fields[i + 1 :]])
            for i in range(len(valid_fields))
        ]

    def make_file(file_name: str, columns: list[str]) -> list[tuple]:
        return landed_file(
            feed.name,
            file_name,
            join_fields(columns),
            *(make_line(columns) for _ in range(12)),
        )

    header = join_fields(names)
    malformed_lines = [
        "",
        "\r",
        header,
        make_line(names[1:]),
        make_line([*names, "more"]),
        join_fields([""] * len(names)),
    ]
    long_quoted_field = '"' + 'long ""' * 2000 + '"'
    malformed_lines += [
        line
        for value in [*INVALID_FIELDS, long_quoted_field]
        for line in inject_into_each_column(value)
    ]
    return [
        *make_file("plain.csv", names),
        *make_file("reordered.csv", names[::-1]),
        *make_file("extra.csv", ["Batch", *names]),
        *make_file("doubled column.csv", [*names, names[0]]),
        *make_file("short.csv", names[1:]),
        *make_file("first line lost.csv", names)[1:],
        *landed_file(feed.name, "damaged.csv", header, *malformed_lines),
        *landed_file(
            feed.name,
            "crlf.csv",
            f"\ufeff{header}\r",
            make_line(names) + "\r",
            make_line(names),
        ),
        *landed_file(feed.name, "header only.csv", header),
        *landed_file(feed.name, "headerless.csv", make_line(names), make_line(names)),
        *landed_file(feed.name, "lower case.csv", header.swapcase(), make_line(names)),
        *landed_file(feed.name, "semicolons.csv", ";".join(names), "1;2", "", '""'),
        *landed_file(feed.name, "blank.csv", "", "", "5"),
    ]
