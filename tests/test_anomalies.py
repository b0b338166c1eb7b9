"""Tests that anomaly detection flags faults injected into a stable synthetic feed, but not healthy files."""

import random
from datetime import date, datetime, time, timedelta

import pytest

from curate.operators.anomalies import file_anomalies
from curate.plans import profiling, profiling_sql
from tests.support import delta, make_df, run_sql

DAYS = [date(2024, 3, day) for day in range(1, 11)]

# None of these faults violates a hard or soft validation rule.
SILENT_FAULTS = {
    (DAYS[5], "part-1.csv"): ("deleted", {"is_deleted": True}),
    (DAYS[6], "part-2.csv"): ("missing_dob", {"dob": None}),
    (DAYS[7], "part-0.csv"): ("country_sg", {"country": "SG"}),
    (DAYS[7], "part-3.csv"): ("placeholder_name", {"name": "N/A"}),
}
TRUNCATED_FILE = (DAYS[8], "part-1.csv")
OUTAGE_FILE = (DAYS[4], "part-0.csv")


def generate_file_rows(rng: random.Random, day: date, file_name: str) -> list[dict]:
    rows = []
    for _ in range(2 if (day, file_name) == TRUNCATED_FILE else rng.randint(250, 500)):
        updated_at = datetime.combine(day, time()) + timedelta(
            seconds=rng.randrange(86_400)
        )
        row = delta(
            f"P{rng.randrange(10**10):010d}",
            updated_at.isoformat(),
            dob=None if rng.random() < 0.05 else date(1980, 1, 1),
            country=rng.choice(["ID", "ID", "MY", "SG"]),
            is_deleted=rng.random() < 0.04,
            ingested_at=updated_at + timedelta(minutes=5),
            batch_date=day,
            source_file=file_name,
        )
        if (day, file_name) in SILENT_FAULTS and rng.random() < 0.3:
            row.update(SILENT_FAULTS[day, file_name][1])
        rows.append(
            {**row, "party_key": None} if (day, file_name) == OUTAGE_FILE else row
        )
    return rows


@pytest.fixture(scope="module")
def feed(spark):
    rng = random.Random(5)
    files = (
        generate_file_rows(rng, day, f"part-{i}.csv") for day in DAYS for i in range(5)
    )
    return make_df(spark, (row for file_rows in files for row in file_rows))


@pytest.fixture(scope="module")
def verdicts(feed) -> dict:
    return collect_by_file(file_anomalies(feed))


def collect_by_file(anomalies_df) -> dict:
    return {(row.batch_date, row.source_file): row for row in anomalies_df.collect()}


def test_flags_exactly_the_injected_faults(verdicts):
    assert {file for file, row in verdicts.items() if row.anomalous} == {
        *SILENT_FAULTS,
        TRUNCATED_FILE,
        OUTAGE_FILE,
    }


def test_top_signal_identifies_fault(verdicts):
    expected = {
        TRUNCATED_FILE: "row_count",
        **{file: signal for file, (signal, _) in SILENT_FAULTS.items()},
    }
    assert {file: verdicts[file].top_signal for file in expected} == expected


def test_missed_by_thresholds_excludes_faults_that_block_batch(verdicts):
    assert {file for file, row in verdicts.items() if row.missed_by_thresholds} == {
        *SILENT_FAULTS,
        TRUNCATED_FILE,
    }


def test_warmup_batches_are_not_scored(verdicts):
    assert {day for (day, _), row in verdicts.items() if row.score is None} == set(
        DAYS[:3]
    )


def test_later_batches_do_not_change_earlier_results(feed, verdicts):
    earlier_results = collect_by_file(
        file_anomalies(feed.filter(feed.batch_date <= DAYS[5]))
    )
    assert earlier_results == {
        file: row for file, row in verdicts.items() if row.batch_date <= DAYS[5]
    }


def test_returns_one_row_per_source_file(spark, any_tables):
    files = run_sql(
        "SELECT DISTINCT batch_date, source_file FROM customer_deltas", any_tables
    )[1]
    anomalies_df = profiling.feed_anomaly_detection(spark, any_tables)
    assert sorted(
        (row.batch_date, row.source_file) for row in anomalies_df.collect()
    ) == sorted(files)


def test_flags_outages_in_generated_feed(spark, generated_tables):
    sql = f"SELECT batch_date, source_file FROM ({profiling_sql.FILE_QUALITY}) WHERE bad_ratio > 0.15"
    outage_files = run_sql(sql, generated_tables)[1]
    results = collect_by_file(profiling.feed_anomaly_detection(spark, generated_tables))
    assert outage_files and all(results[file].anomalous for file in outage_files)


def test_flags_stuck_columns_with_low_overall_anomaly_rate(spark, generated_tables):
    sql = """
        SELECT batch_date, source_file FROM monitored_deltas GROUP BY ALL
        HAVING count(*) > 30 AND least(count(DISTINCT name), count(DISTINCT source_updated_at)) < 0.4 * count(*)
    """
    results = collect_by_file(
        profiling.monitored_feed_failures(spark, generated_tables)
    )
    stuck_results = [
        results[file]
        for file in run_sql(sql, generated_tables)[1]
        if results[file].score is not None
    ]
    assert stuck_results and all(
        "stuck_" in row.anomalous_signals for row in stuck_results
    )
    assert sum(row.anomalous for row in results.values()) < 0.25 * len(results)
