"""Shared row builders and assertion helpers. All people and values in the tests are synthetic."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import date, datetime
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from curate.notices import Notice
from curate.schema import DELTA_SCHEMA, RECORD_COLUMNS
from curate.sources.landing import LandingZone
from curate.sources.local import create_local_df

DAY_1 = date(2024, 3, 1)
DAY_2 = date(2024, 3, 2)
DAY_3 = date(2024, 3, 3)
HEADER = ",".join(RECORD_COLUMNS)
TABLE_FIXTURES = (
    "generated_tables",
    "awkward_tables",
    "lopsided_tables",
    "empty_tables",
)


def at(iso_timestamp: str) -> datetime:
    return datetime.fromisoformat(iso_timestamp)


def delta(
    party_key: str | None = "A", updated: str | None = "2024-03-01 10:00", **values
) -> dict:
    """Build a valid delta record for ``DAY_1``, overriding the defaults with the given values."""
    return {
        "party_key": party_key,
        "source_updated_at": at(updated) if updated else None,
        "name": "Test Person",
        "dob": date(1990, 1, 1),
        "country": "SG",
        "is_deleted": False,
        "ingested_at": at("2024-03-01 12:00"),
        "batch_date": DAY_1,
        "source_file": "part-0.csv",
        **values,
    }


def valid_deltas(count: int, **values) -> list[dict]:
    return [delta(f"K{i}", **values) for i in range(count)]


def make_df(
    spark: SparkSession, rows: Iterable[dict], schema: StructType = DELTA_SCHEMA
) -> DataFrame:
    return create_local_df(
        spark, ([row.get(name) for name in schema.names] for row in rows), schema
    )


def csv_line(
    party_key: str = "A",
    updated: str = "2024-03-01T10:00:00",
    name="Test Person",
    country="SG",
) -> str:
    return f"{party_key},{updated},{name},1990-01-01,{country},false,"


def valid_lines(count: int, **values) -> list[str]:
    return [csv_line(f"K{i}", **values) for i in range(count)]


def write_landing_file(
    landing: LandingZone, batch_date: date, name: str, lines: Iterable[str]
) -> Path:
    """Write a CSV file with the standard header to a local landing zone."""
    path = Path(landing.folder(batch_date).path) / name
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(f"{line}\n" for line in [HEADER, *lines]), encoding="utf-8")
    return path


def collect_multiset(df: DataFrame, *columns: str) -> Counter:
    """Collect rows into a multiset of tuples, or of scalars if a single column is requested."""
    rows = (df.select(*columns) if columns else df).collect()
    return Counter(row[0] if len(columns) == 1 else tuple(row) for row in rows)


def largest_task_share(df: DataFrame) -> float:
    """Return the fraction of rows in the largest partition of the final stage."""
    partition_counts = collect_multiset(
        df.withColumn("task", F.spark_partition_id()), "task"
    )
    return max(partition_counts.values()) / partition_counts.total()


def codes(notices: Iterable[Notice]) -> list[tuple[str, date | None]]:
    return [(notice.code, notice.batch_date) for notice in notices]


def fail(*_arguments) -> None:
    """Raise ``OSError`` to simulate a failure in a patched pipeline step."""
    raise OSError("made-up outage")


def parquet_files(directory) -> set[Path]:
    return set(Path(str(directory)).rglob("*.parquet"))


def final_plan(df: DataFrame) -> str:
    """Run the query and return the final physical plan chosen by adaptive query execution (AQE)."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@contextmanager
def executed_plans(spark: SparkSession) -> Iterator[list[str]]:
    """Capture the physical plans of queries run in the ``with`` block. The yielded list is populated on exit."""

    def get_recent_executions() -> list:
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        store = spark._jsparkSession.sharedState().statusStore()
        executions = store.executionsList(max(store.executionsCount() - 100, 0), 100)
        return [executions.apply(index) for index in range(executions.size())]

    plans = []
    last_id = max(
        (execution.executionId() for execution in get_recent_executions()), default=-1
    )
    yield plans
    plans += [
        execution.physicalPlanDescription()
        for execution in get_recent_executions()
        if execution.executionId() > last_id
    ]


def run_sql(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query over the Parquet tables in ``data_dir`` and return its column names and rows."""
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            connection.execute(
                f"CREATE VIEW {table_path.stem} AS SELECT * FROM read_parquet('{table_path}')"
            )
        result = connection.sql(sql)
        return list(result.columns), result.fetchall()


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that ``df`` and the DuckDB result have the same ordered columns and the same multiset of rows."""
    columns, rows = run_sql(sql, data_dir)
    assert df.columns == columns
    actual = Counter(map(_normalize_row, df.collect()))
    expected = Counter(map(_normalize_row, rows))
    unexpected = list((actual - expected).items())
    missing = list((expected - actual).items())
    assert (
        not unexpected and not missing
    ), f"surplus: {unexpected[:3]}, missing: {missing[:3]}"


def _normalize_row(row: Iterable) -> tuple:
    return tuple(
        float(f"{value:.12g}") if isinstance(value, float) else value for value in row
    )
