"""Generate a small export from random combinations of edge-case values.

All rows and files are synthetic, and many are deliberately malformed. Values are sampled
from short lists to force duplicate keys and exercise tie-breaking.
"""

import random
from datetime import date, datetime, timedelta

from tallyhouse.feeds import (
    CATEGORIES,
    CUSTOMERS,
    DEMOGRAPHICS,
    FEEDS,
    LOCATIONS,
    PRODUCTS,
    SALES,
    Feed,
)

INT_MIN, INT_MAX = -(2**31), 2**31 - 1

LOAD_TIMES = [
    datetime(2023, 12, 31, 23, 59, 59, 999999) + timedelta(days=45 * step)
    for step in range(6)
]
CUSTOMER_NUMBERS = [
    None,
    "",
    " ",
    "k1",
    "K1 ",
    *(f"K{number}" for number in range(1, 25)),
]
NAMES = [
    None,
    "",
    "  ",
    "Ann",
    " ann ",
    "Anne",
    "Anna",
    "Änn",
    "Ann\t",
    " Bo",
    'B, "o"',
    "😀n",
    "￿n",
    "n/a",
]
PRODUCT_NUMBERS = [
    "",
    "p1",
    "P1 ",
    "￿",
    "😀",
    *(f"P{number}" for number in range(1, 6)),
]
DAYS = [
    None,
    date(1500, 1, 1),
    *(date(2023, month, 15) for month in (1, 6, 12)),
    date(2024, 2, 29),
    date(2024, 8, 1),
]
BIRTHDATES = [
    None,
    date(1900, 1, 1),
    date(1905, 4, 1),
    date(1995, 4, 1),
    date(1995, 4, 2),
    date(2025, 4, 1),
    date.max,
]
START_TIMESTAMPS = [
    day and datetime(day.year, day.month, day.day, hour)
    for day in DAYS
    for hour in (0, 23)
]
VALID_SALES_DATES = [
    20221231,
    20230114,
    20230115,
    20230615,
    20230616,
    20231215,
    20240229,
    20240301,
    20240705,
    20240801,
]
SALES_DATES = [
    None,
    0,
    -20230101,
    2023011,
    202301010,
    20230230,
    20231301,
    99999999,
    *VALID_SALES_DATES * 4,
]
IDS = [None, -1, 0, 2**62, *range(1, 60)]

COLUMN_VALUES_BY_FEED = {
    CUSTOMERS: [
        IDS,
        CUSTOMER_NUMBERS,
        NAMES,
        NAMES[1:6],
        [None, "S", " m ", "Single", "S\t"],
        [None, "f", "M ", "Female"],
        DAYS,
    ],
    PRODUCTS: [
        [None, None, *range(40)],
        [
            None,
            "AA",
            "AA-BB",
            *(
                f"{prefix}-{number}"
                for prefix in ("AA-BB", "AA_BB", "CC-DD")
                for number in PRODUCT_NUMBERS
            ),
        ],
        NAMES,
        [None, 0, -3, 7, 7, 1000],
        [None, "M ", "r", "S", " t", "X", ""],
        START_TIMESTAMPS,
        START_TIMESTAMPS,
    ],
    SALES: [
        [None, "", "o1", *(f"O{number}" for number in range(40))],
        [None, "unknown", *PRODUCT_NUMBERS],
        [*IDS, 999, *[7] * 30],
        SALES_DATES,
        SALES_DATES,
        SALES_DATES,
        [None, 0, -5, 20, INT_MAX],
        [None, 0, -2, 1, 2, 2, 100_000],
        [None, 0, -10, 3, 9, 10, 10, 10, 11, 31, INT_MIN, INT_MAX],
    ],
    DEMOGRAPHICS: [
        [
            None,
            None,
            "NAS",
            *(
                prefix + number
                for prefix in ("", "NAS", "nas", "NASNAS")
                for number in CUSTOMER_NUMBERS[1:20]
            ),
        ],
        BIRTHDATES,
        [None, "", "F", " female ", "MALE", "m", "x"],
    ],
    LOCATIONS: [
        [
            None,
            "-",
            "K–1",
            *(
                number.replace("K", prefix)
                for prefix in ("K", "K-", "-K--")
                for number in CUSTOMER_NUMBERS[5:]
            ),
        ],
        [None, "", "  ", "DE", " US", "USA ", "de", "USA\t", "Chile ", "n/a"],
    ],
    CATEGORIES: [
        [None, "AA_BB", "AA_BB ", "AA"],
        [None, "Camp", "Hike"],
        [None, "", "Tents"],
        [None, "Yes", "no"],
    ],
}
ROW_COUNTS = {
    CUSTOMERS: 150,
    PRODUCTS: 90,
    SALES: 900,
    DEMOGRAPHICS: 120,
    LOCATIONS: 60,
    CATEGORIES: 12,
}

# Replacement field values used to corrupt a record. Whether a value is invalid depends on the field's type.
EDGE_CASE_CSV_FIELDS = [
    '"',
    'a"b',
    '"a"b',
    ' "a"',
    "a,b",
    '""',
    "1.0",
    "+7",
    " 7 ",
    "٧",
    "9" * 19,
    "é" * 50,
    "é" * 51,
    "a\rb",
]
EDGE_CASE_CSV_FIELDS += [
    "2023-02-29",
    "2023-1-1",
    "0000-01-01",
    "2023-01-01 24:00:00",
    "2023-01-01T00:00:00",
    " 2023-01-01 ",
]


def tables(seed: int) -> dict[str, list[tuple]]:
    rng = random.Random(seed)
    rows_by_table = {feed.name: _generate_bronze_rows(rng, feed) for feed in FEEDS}
    rows_by_table["landing_files"] = [
        file for feed in FEEDS for file in _generate_landing_files(rng, feed)
    ]
    rows_by_table["file_processing_log"] = _generate_file_log(rng)
    watermarks = [
        LOAD_TIMES[2],
        LOAD_TIMES[3],
        LOAD_TIMES[2],
        LOAD_TIMES[-1],
        datetime(2026, 1, 1),
    ]
    rows_by_table["etl_watermark"] = [
        (feed.silver_table, watermark, None)
        for feed, watermark in zip(FEEDS, watermarks, strict=False)
    ]
    rows_by_table["etl_watermark"].append(("silver.retired", LOAD_TIMES[0], None))
    return rows_by_table


def _generate_record(rng: random.Random, feed: Feed) -> tuple:
    return tuple(rng.choice(values) for values in COLUMN_VALUES_BY_FEED[feed])


def _generate_bronze_rows(rng: random.Random, feed: Feed) -> list[tuple]:
    file_names = [f"{feed.file_prefix}_{number}.csv" for number in range(4)]
    rows = [
        (*_generate_record(rng, feed), rng.choice(LOAD_TIMES), rng.choice(file_names))
        for _ in range(ROW_COUNTS[feed])
    ]
    rows += rng.sample(rows, len(rows) // 5)
    return rows + [
        (*row[:-2], LOAD_TIMES[-1], "copy.csv")
        for row in rows
        if row[-1] == file_names[0]
    ]


def _generate_landing_files(rng: random.Random, feed: Feed) -> list[tuple]:
    suffixes = [f"_{number}.csv" for number in range(2, 22)] + [
        ".csv",
        " a+b%20%.csv",
        "[1]{a,b}'${x}é.csv",
        ".CSV",
    ]
    paths = [f"{feed.folder}/{feed.file_prefix}{suffix}" for suffix in suffixes]
    paths += [
        f"{feed.folder}/year=2024/{feed.file_prefix}_9.csv",
        f"elsewhere/{feed.file_prefix}.csv",
    ]
    return [
        (path, rng.choice(LOAD_TIMES), _generate_csv_content(rng, feed))
        for path in paths
    ]


def _generate_csv_content(rng: random.Random, feed: Feed) -> str:
    lines = [rng.choice(["header", "", '﻿"a",b', ",".join(feed.columns)])]
    for _ in range(rng.randrange(4)):
        fields = [
            _format_csv_field(rng, value) for value in _generate_record(rng, feed)
        ]
        if rng.random() < 0.35:
            fields[rng.randrange(len(fields))] = rng.choice(EDGE_CASE_CSV_FIELDS)
        lines.append(",".join(fields) if rng.random() > 0.03 else "")
    line_ending = rng.choice(["\n", "\r\n"])
    return line_ending.join(lines) + rng.choice(["", line_ending])


def _format_csv_field(rng: random.Random, value: object) -> str:
    if value is None:
        return ""
    text = str(value)
    needs_quotes = not text or "," in text or '"' in text
    return (
        '"' + text.replace('"', '""') + '"'
        if needs_quotes or rng.random() < 0.2
        else text
    )


def _generate_file_log(rng: random.Random) -> list[tuple]:
    entries = [
        (
            rng.choice([feed.source_system] * 5 + ["POS"]),
            feed.bronze_table,
            f"{feed.file_prefix}_{number}.csv",
            rng.choice(["SUCCESS", "SUCCESS", "SUCCESS", "FAILED", "success"]),
            rng.choice(LOAD_TIMES),
            rng.choice([None, *LOAD_TIMES]),
            rng.choice([None, 0, 3]),
            None,
        )
        for feed in FEEDS
        for number in range(1, 7)
    ]
    return [(3 * index, *entry) for index, entry in enumerate(entries)]
