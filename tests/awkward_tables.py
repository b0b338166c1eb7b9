"""Small test tables dominated by unusual values, ties and boundary cases.

All data, including the malformed CSV lines, is synthetic.
"""

from __future__ import annotations

import random
from datetime import date, datetime, time, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StringType, StructType

from curate.operators.skew import MIN_HOT_ROWS
from curate.schema import (
    ARCHIVE_SCHEMA,
    DELTA_SCHEMA,
    MARKER_SCHEMA,
    RECORD_SCHEMA,
    REJECT_SCHEMA,
    build_schema,
)
from curate.sources.tables import COUNTRY_SCHEMA, SEGMENT_SCHEMA
from tests.support import HEADER, at

_COLUMNS_AFTER_DRIFT = (
    "country",
    "party_key",
    "batch_date",
    "name",
    "is_deleted",
    "ingested_at",
    "source_updated_at",
)
SCHEMAS = {
    "customer_deltas": DELTA_SCHEMA,
    "curated_customer": RECORD_SCHEMA,
    "customer_rejects": REJECT_SCHEMA,
    "drifted_deltas": build_schema(
        StructType([DELTA_SCHEMA[name] for name in _COLUMNS_AFTER_DRIFT]),
        email=StringType(),
        segment=StringType(),
    ),
    "landing_lines": ARCHIVE_SCHEMA,
    "reshaped_lines": ARCHIVE_SCHEMA,
    "batch_markers": MARKER_SCHEMA,
    "party_segments": SEGMENT_SCHEMA,
    "country_codes": COUNTRY_SCHEMA,
}

# The dates include the start of US daylight saving time on 10 March.
DAYS = [date(2024, 3, day) for day in (8, 9, 10, 12, 13, 14)]
KEYS = [f"P{i:010d}" for i in range(150)] + [
    "",
    " ",
    "p0000000001",
    "P0000000001 ",
    "Ｐ",
    "\U00020001",
]
NAMES = [
    None,
    "",
    " ",
    "NULL",
    "N/A",
    "Doe, Jo",
    'Jo "J" Doe',
    "Zoë",
    "Zoë",
    "\U00020001 Li",
    "a\\b",
    "x" * 5000,
]
COUNTRIES = [
    "SG",
    "ID",
    "ID",
    "MY",
    None,
    "",
    "sg",
    "SG ",
    "060",
    "N/A",
    "%20",
    "__HIVE_DEFAULT_PARTITION__",
]
COUNTRIES += ["odd-values", "日本", "y" * 300]
UPDATE_TIMES = [
    at(text)
    for text in (
        "2000-01-01",
        "2024-02-01",
        "2024-03-01 06:00",
        "2024-03-01 06:00:00.000001",
    )
]
INGESTION_TIMES = [
    at(text)
    for text in ("2024-02-29 23:59:59.5", "2024-03-09 06:00", "2024-03-10 02:30")
]

CORRUPT_LINES = [
    HEADER,
    "",
    "   ",
    "\t",
    "\r",
    "P0,2024-03-01T10:00:00,x\ry,1990-01-01,SG,false,",
    ",,,,,,",
    "#comment",
    "TRAILER,17",
    "P1,2024-03-01T10:00:00,Jo,1990-01-01,SG,false,,",
    "P2,2024-03-01 10:00:00,Jo,1990-01-01,SG,false,",
    "P3,2024-03-01T24:00:00,Jo,1990-01-01,SG,false,",
    "P4,2024-03-01T10:00:00Z,Jo,1990-1-1,SG,1,",
    "P5,2024-03-01T10:00:00,Jo,2023-02-29,SG,TRUE,",
    "P6,2024-03-01T10:00:00,Jo,1500-01-01,SG, true,",
    "P7,2024-03-01T10:00:00,Jo,0000-01-01,SG,true,",
    "P8,2024-03-01T10:00:00,Jo,,SG,tRuE,2024-03-01T10:00:60",
    "P9,2024-03-01T10:00:00,Doe, Jo,1990-01-01,SG,false,",
    '"P10","2024-03-01T10:00:00","","","",false,""',
    ' P11 ,2024-03-01T10:00:00,"\\"a\\",\\"b\\"",, SG,false,',
]


def write_tables(output_dir: Path, tables: dict[str, list[dict]]) -> str:
    """Write each table to Parquet. Tables with no rows provided are written empty."""
    for name, schema in SCHEMAS.items():
        table = pa.Table.from_pylist(tables.get(name, []), to_arrow_schema(schema))
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)


def generate_edge_case_rows(seed: int) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    error_rates = dict(zip(DAYS, (0.01, 0.3, 0.0, 0.01, 0.01)))
    deltas = [
        _generate_delta(rng, day, rate)
        for day, rate in error_rates.items()
        for _ in range(120)
    ]
    deltas += rng.choices(deltas, k=80) + [
        {**row, "batch_date": DAYS[4]} for row in rng.sample(deltas, 20)
    ]
    deltas += [dict(batch_date=DAYS[5], source_file="nulls.csv")] * 3

    curated = [
        {
            **_generate_delta(rng, DAYS[0], 0.1),
            "ingested_at": rng.choice(INGESTION_TIMES),
        }
        for _ in range(200)
    ]
    curated += rng.choices(curated, k=10) + [
        row for row in rng.sample(deltas, 30) if row.get("ingested_at")
    ]

    reasons = [
        "NULL_PARTY_KEY",
        "INVALID_SOURCE_UPDATED_AT",
        "NULL_IS_DELETED",
        "null_party_key",
        "",
        "007",
    ]
    reject_days = [date(2024, 3, 1), *DAYS[:3]] * 40
    rejects = [
        {**_generate_delta(rng, day, 0.3), "reject_reason": rng.choice(reasons)}
        for day in reject_days
    ]
    rejects += [
        {**row, "reject_reason": "NULL_PARTY_KEY"}
        for row in deltas
        if row.get("party_key") is None
    ][:5] * 2

    extra_fields = [
        {"email": email, "segment": segment}
        for email in (None, "a@example.com")
        for segment in (None, "gold")
    ]
    return {
        "customer_deltas": deltas,
        "curated_customer": curated,
        "customer_rejects": rejects,
        "drifted_deltas": [
            {**row, **rng.choice(extra_fields)} for row in rng.choices(deltas, k=200)
        ],
        "landing_lines": _generate_archive_lines(rng),
        "reshaped_lines": _generate_archive_lines(random.Random(seed)),
        "batch_markers": [
            {"batch_date": DAYS[0], "completed_at": _run_time(DAYS[0])},
            {"batch_date": DAYS[3], "completed_at": None},
        ],
        "party_segments": [
            {
                "party_key": key,
                "segment": rng.choice([None, "gold"]),
                "assigned_on": rng.choice([None, DAYS[0]]),
            }
            for key in [None, KEYS[0], KEYS[0], *rng.choices(KEYS, k=80)]
        ],
        "country_codes": [
            {"country": "SG", "market": "harbour", "is_allowed": True},
            {"country": "", "market": None, "is_allowed": True},
            {"country": "MY", "market": None, "is_allowed": False},
        ],
    }


def generate_skewed_rows(seed: int) -> dict[str, list[dict]]:
    """Return the edge-case rows plus hot keys with many versions, exact duplicates or timestamp ties."""
    tables = generate_edge_case_rows(seed)
    hot_row_indices = range(MIN_HOT_ROWS + 200)
    base_row = {
        **_generate_delta(random.Random(seed), DAYS[2], 0),
        "name": "Test Person",
        "ingested_at": INGESTION_TIMES[1],
    }
    timestamps = (
        UPDATE_TIMES[1] + timedelta(seconds=7 * (i // 2)) for i in hot_row_indices
    )
    versions = [
        {**base_row, "party_key": KEYS[0], "source_updated_at": updated_at}
        for updated_at in timestamps
    ]
    duplicates = [
        {**base_row, "party_key": KEYS[1], "source_updated_at": _run_time(DAYS[2])}
    ] * len(hot_row_indices)
    tied_rows = [
        {**duplicates[0], "party_key": KEYS[2], "name": f"Twin {i}"}
        for i in hot_row_indices
    ]
    null_key_rows = [
        {**row, "party_key": None, "batch_date": DAYS[1]} for row in tied_rows
    ]

    skewed_rows = versions + duplicates + tied_rows + null_key_rows
    tables["customer_deltas"] += skewed_rows
    tables["drifted_deltas"] += skewed_rows
    tables["curated_customer"] += skewed_rows[::3]
    tables["customer_rejects"] += [
        {**row, "reject_reason": "NULL_PARTY_KEY"} for row in skewed_rows
    ]
    return tables


def _run_time(batch_date: date) -> datetime:
    return datetime.combine(batch_date + timedelta(days=1), time(6))


def _generate_delta(rng: random.Random, batch_date: date, error_rate: float) -> dict:
    def sample_value(valid: list, invalid: list):
        return rng.choice(invalid if rng.random() < error_rate else valid)

    epsilon = timedelta(microseconds=1)
    return {
        "party_key": sample_value([KEYS[0]] * 70 + KEYS, [None]),
        "source_updated_at": sample_value(
            [*UPDATE_TIMES * 3, _run_time(batch_date)],
            [None, UPDATE_TIMES[0] - epsilon, _run_time(batch_date) + epsilon],
        ),
        "name": rng.choice(NAMES + [f"Person {rng.randrange(300)}"] * 40),
        "dob": rng.choice([None, date(1900, 1, 1), date(1990, 1, rng.randint(1, 9))]),
        "country": rng.choice(COUNTRIES),
        "is_deleted": sample_value([False, False, True], [None]),
        "ingested_at": rng.choice([None, *INGESTION_TIMES]),
        "batch_date": batch_date,
        "source_file": rng.choice(["a.csv", "B.csv", "ｂ.csv", "\U00020001.csv"]),
    }


def _to_csv_line(row: dict) -> str:
    def format_field(value) -> str:
        text = (
            value.isoformat(timespec="seconds")
            if isinstance(value, datetime)
            else str(value)
        )
        return '"' + text.replace('"', '\\"') + '"' if {",", '"'} & set(text) else text

    return ",".join(
        "" if row[name] is None else format_field(row[name])
        for name in RECORD_SCHEMA.names
    )


def _generate_archive_lines(rng: random.Random) -> list[dict]:
    def generate_lines(
        batch_date: date, count: int, error_rate: float = 0.005
    ) -> list[str]:
        return [
            _to_csv_line(_generate_delta(rng, batch_date, error_rate))
            for _ in range(count)
        ]

    headerless_lines = generate_lines(DAYS[2], 30)
    files = [
        (DAYS[0], "part-0.csv", 0, [HEADER, *generate_lines(DAYS[0], 100)]),
        (DAYS[0], "part-1.csv", 1, [HEADER.upper(), *generate_lines(DAYS[0], 20)]),
        (DAYS[0], "part-2.csv.tmp", -60, [HEADER, *generate_lines(DAYS[0], 5)]),
        (
            DAYS[1],
            "part-0.csv",
            3600,
            [HEADER, *generate_lines(DAYS[1], 60, 0.2), *CORRUPT_LINES],
        ),
        (
            DAYS[2],
            "part-0.csv",
            3601,
            ["", "  ", HEADER + ",", *CORRUPT_LINES, *generate_lines(DAYS[2], 900)],
        ),
        (
            DAYS[2],
            "part-a b+c%20[1].csv",
            4000,
            [headerless_lines[0], *headerless_lines],
        ),
        (
            DAYS[2],
            "part-.csv",
            4000,
            [",".join(reversed(RECORD_SCHEMA.names)), *generate_lines(DAYS[2], 5)],
        ),
        (DAYS[2], "part-2.volume-1.csv", 0, ["\t", *generate_lines(DAYS[2], 3)]),
        (DAYS[2], "part-2.volume-2.csv", 0, [HEADER, *generate_lines(DAYS[2], 3)]),
        (DAYS[3], "PART-0.CSV", 0, [HEADER, *generate_lines(DAYS[3], 5)]),
        (DAYS[3], "part-0.csv", 0, ["", " "]),
        (DAYS[4], "part-0.csv", -1, [HEADER]),
        (DAYS[5], "notes.csv", 0, ["topic,note", "feed,late"]),
    ]
    rows = [
        {
            "batch_date": batch_date,
            "file_name": file_name,
            "line_no": 3 * line_number,
            "line_text": line,
            "arrived_at": _run_time(batch_date)
            + timedelta(seconds=delay - (len(lines) - line_number)),
        }
        for batch_date, file_name, delay, lines in files
        for line_number, line in enumerate(lines, start=1)
    ]
    return rng.sample(rows, len(rows))
