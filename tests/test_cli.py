"""End-to-end tests for the CLI commands, invoked as a scheduler or user would run them."""

import re
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from curate.cli import main, get_builtin_queries
from curate.plans import daily_sql, merging_sql, validation_sql
from curate.sources.tables import Tables
from curate.storage.versioned import BatchTable
from tests.support import (
    DAY_1,
    DAY_2,
    assert_matches_sql,
    at,
    collect_multiset,
    csv_line,
    write_landing_file,
    delta,
    make_df,
    parquet_files,
    valid_lines,
)


@pytest.fixture
def curate(spark):
    return lambda *args: main([str(arg) for arg in args], spark)


def test_daily_runs_are_order_independent(spark, curate, lake, folder, awkward_tables):
    tables = Tables(spark, awkward_tables)
    assert curate("restore", folder, tables.location("landing_lines")) == 0
    assert curate("adopt", folder, tables.location("curated_customer")) == 0
    batch_dates = lake.landing.batch_dates()
    curate("daily", folder, *batch_dates[1:])
    curate("daily", folder, *batch_dates[:3])
    assert_matches_sql(
        lake.curated.read(), daily_sql.CURATED_AFTER_DAILY_RUNS, awkward_tables
    )


def test_exit_code_and_ledger_report_batch_status(curate, lake, folder, capsys):
    assert curate("daily", folder, DAY_1) == 1
    assert curate("daily", folder, DAY_1, "--no-validation") == 1
    write_landing_file(
        lake.landing, DAY_1, "part-0.csv", [csv_line(""), *valid_lines(9)]
    )
    assert curate("daily", folder, DAY_1) == 1
    assert curate("daily", folder, DAY_1, "--threshold", 0.1) == 0

    curate("ledger", folder)
    assert capsys.readouterr().out.count("SUCCEEDED") == 3
    curate("audit", DAY_1, "--root", folder)
    assert "NULL_PARTY_KEY" in capsys.readouterr().out


def test_inspect_lists_late_file_and_merge_loads_it(curate, lake, folder, capsys):
    lake.markers.mark(DAY_1, at("2024-03-02 06:10"))
    write_landing_file(lake.landing, DAY_1, "part-late.csv", [csv_line("A")])
    curate("inspect", folder, DAY_1)
    header_report, late_files_report = capsys.readouterr().out.split("late_files")
    assert "part-late.csv" in late_files_report and "part-late.csv" not in header_report

    curate("merge", folder, DAY_1)
    assert collect_multiset(lake.curated.read(), "party_key") == {"A": 1}


@pytest.mark.parametrize(
    ("job", "rows"), [("merge", 1), ("route", 3), ("quality", 1), ("distinct", 2)]
)
def test_stream_command_runs_each_job(spark, curate, folder, job, rows):
    make_df(spark, [delta("A"), delta("A"), delta(None)]).write.parquet(
        (folder / "inbox").path
    )
    assert (
        curate(
            "stream", job, folder / "inbox", folder / "output", folder / "checkpoint"
        )
        == 0
    )
    assert (
        sum(
            pq.read_metadata(path).num_rows for path in parquet_files(folder / "output")
        )
        == rows
    )


def test_backfill_merges_passing_batches_and_fails_if_any_are_blocked(
    spark, curate, lake, folder, awkward_tables
):
    tables = Tables(spark, awkward_tables)
    curate("adopt", folder, tables.location("curated_customer"))
    assert curate("backfill", folder, tables.location("customer_deltas")) == 1
    assert_matches_sql(
        lake.curated.read(), merging_sql.CURATED_AFTER_BACKFILL, awkward_tables
    )


def test_audit_of_named_tables_writes_four_reports_for_batch(spark, curate, folder):
    deltas_df = make_df(
        spark, [delta("A"), delta("A"), delta("B"), *[delta("C", batch_date=DAY_2)] * 2]
    )
    deltas_df.createOrReplaceTempView("audited_raw")
    deltas_df.filter("party_key = 'B'").createOrReplaceTempView("audited_curated")
    deltas_df.selectExpr("*", "'ANY' AS reject_reason").createOrReplaceTempView(
        "audited_rejects"
    )
    curate(
        "audit",
        DAY_1,
        "--tables",
        "audited_raw",
        "audited_curated",
        "audited_rejects",
        "--output",
        folder,
    )

    reports = {name: BatchTable(folder / name).read() for name in folder.names()}
    assert collect_multiset(reports["duplicate_keys"], "party_key", "record_count") == {
        ("A", 2): 1
    }
    assert collect_multiset(
        reports["reconciliation"], "raw_total", "raw_unique_keys", "curated_total"
    ) == {(3, 2, 1): 1}
    assert collect_multiset(reports["rejected_records"], "exists_in_curated") == {
        "NO": 2,
        "YES": 1,
    }
    assert collect_multiset(
        reports["reject_reasons"], "rejected_count", "pct_of_total_rejections"
    ) == {(3, 100.0): 1}


def test_streamed_files_can_be_merged_compacted_and_retracted(
    curate, lake, folder, capsys
):
    for batch_date in (DAY_1, DAY_2):
        write_landing_file(
            lake.landing,
            batch_date,
            "part-0.csv",
            [csv_line(str(batch_date)), csv_line("")],
        )
        assert (
            curate(
                "stream",
                "pickup",
                lake.landing.root,
                lake.staging.root,
                folder / "pickup",
            )
            == 0
        )
    stream_dirs = lake.staging.root, lake.curated.root, folder / "merge"
    curate("stream", "merge", *stream_dirs, "--quarantine", lake.quarantine.root)
    assert (
        collect_multiset(lake.curated.read(), "country") == {"SG": 2}
        and lake.quarantine.read().count() == 2
    )

    (increment_dir,) = lake.curated.data_folders()
    curate("rewrite", folder, "--buckets", 2)
    curate("unused", folder, "--keep-versions", 1)
    assert capsys.readouterr().out.split() == [increment_dir.path]

    curate("retract", folder, DAY_1)
    curate("release", folder)
    curate(
        "sql",
        folder,
        "SELECT party_key FROM latest",
        "--tables",
        "staged",
        "latest",
        "rejected",
    )
    assert re.findall(r"\d[\d-]+", capsys.readouterr().out) == [str(DAY_2)]


def test_deltas_can_be_compacted_and_merged_into_parquet_directory(
    spark, curate, folder, capsys
):
    deltas_df = make_df(
        spark, [delta(key, batch_date=day) for key in "AB" for day in (DAY_1, DAY_2)]
    )
    deltas_df.write.partitionBy("batch_date").parquet((folder / "arrivals").path)
    curate("compact", folder / "arrivals", folder / "compacted")
    compacted_df = spark.read.parquet(capsys.readouterr().out.strip())
    assert collect_multiset(compacted_df, "batch_date") == {
        str(DAY_1): 2,
        str(DAY_2): 2,
    }
    assert len(compacted_df.inputFiles()) == 1

    curate("merge-folder", folder / "compacted", folder / "shared")
    assert collect_multiset(
        spark.read.parquet((folder / "shared").path), "party_key"
    ) == {"A": 1, "B": 1}


def test_builtin_query_writes_output(spark, curate, folder, awkward_tables):
    curate("query", "hard_gate_metrics", awkward_tables, "--output", folder / "gate")
    assert_matches_sql(
        spark.read.parquet((folder / "gate").path),
        validation_sql.GATE_METRICS,
        awkward_tables,
    )


def test_all_builtin_queries_are_documented():
    query_docs = (Path(__file__).parents[1] / "docs" / "queries.md").read_text("utf-8")
    assert [
        name for name in get_builtin_queries() if f"`{name}`" not in query_docs
    ] == []
