"""Tests that streams resume from their checkpoints without losing or duplicating rows."""

import os
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from curate.sources.inbox import stream_deltas
from curate.storage.curated import CuratedTable
from curate.storage.layout import BY_BATCH_AND_COUNTRY, Layout
from curate.storage.versioned import SnapshotTable
from curate.streaming import jobs
from curate.streaming.sinks import StreamOutput, await_queries
from tests.support import (
    DAY_1,
    DAY_2,
    at,
    collect_multiset,
    csv_line,
    write_landing_file,
    delta,
    fail,
    make_df,
    parquet_files,
)


@pytest.fixture
def arrive(spark, folder):
    """Provide a function that appends a file of deltas to the inbox and returns the inbox as a stream."""

    def append_deltas(*rows: dict):
        make_df(spark, rows).coalesce(1).write.mode("append").parquet(
            (folder / "inbox").path
        )
        return stream_deltas(folder / "inbox")

    return append_deltas


def delete_checkpoint_commits(checkpoint) -> None:
    """Delete the commit files to simulate a crash between writing and committing the first micro-batch."""
    for commit_file in Path(checkpoint.path).rglob("commits/*"):
        commit_file.unlink()


def test_ingests_each_file_once_including_late_arrivals(lake, folder):
    staging_table = lake.staging

    def run_ingestion() -> set[Path]:
        await_queries(
            jobs.ingest_files(lake.landing, staging_table, folder / "checkpoint")
        )
        return parquet_files(staging_table.root)

    write_landing_file(lake.landing, DAY_1, "part-0.csv", [csv_line("A")])
    temp_file = write_landing_file(
        lake.landing, DAY_1, "part-1.csv.tmp", [csv_line("late")]
    )
    run_ingestion()
    os.utime(temp_file.rename(temp_file.with_suffix("")), (86_400, 86_400))
    write_landing_file(lake.landing, DAY_2, "part-0.csv", [csv_line("B")])

    assert run_ingestion() == run_ingestion()
    assert collect_multiset(staging_table.read(), "party_key", "batch_date") == {
        ("A", DAY_1): 1,
        ("late", DAY_1): 1,
        ("B", DAY_2): 1,
    }


def test_ingestion_is_idempotent_after_crash_before_commit(lake, folder):
    write_landing_file(lake.landing, DAY_1, "part-0.csv", [csv_line("A")])
    await_queries(jobs.ingest_files(lake.landing, lake.staging, folder / "checkpoint"))
    delete_checkpoint_commits(folder / "checkpoint")
    await_queries(jobs.ingest_files(lake.landing, lake.staging, folder / "checkpoint"))
    assert collect_multiset(lake.staging.read(), "party_key") == {"A": 1}


def test_ingestion_respects_max_files_and_merge_preserves_partition_columns(
    lake, folder
):
    for index, country in enumerate(["SG", "sg", ""]):
        lines = [
            csv_line(f"K{index}", country=country),
            csv_line("K0", "2099-01-01T00:00:00"),
        ]
        write_landing_file(lake.landing, DAY_1, f"part-{index}.csv", lines)
    await_queries(
        jobs.ingest_files(lake.landing, lake.staging, folder / "pickup", max_files=2)
    )
    await_queries(
        jobs.merge_staged_continuously(
            lake.staging, lake.curated, lake.quarantine, folder / "merge", None, 1
        )
    )

    assert lake.staging.current().number == lake.curated.current().number == 2
    assert collect_multiset(lake.curated.read(), "country", "source_updated_at") == {
        (country, at("2024-03-01 10:00")): 1 for country in ("SG", "sg", None)
    }
    assert collect_multiset(lake.quarantine.read(), "reject_reason", "batch_date") == {
        ("INVALID_SOURCE_UPDATED_AT", DAY_1): 1
    }


@pytest.mark.parametrize(
    "layout", [BY_BATCH_AND_COUNTRY, Layout(("country", "batch_date"))]
)
def test_partitioned_inbox_yields_same_rows_as_unpartitioned(spark, folder, layout):
    deltas = make_df(
        spark,
        [delta(country=country) for country in ("SG", "sg", "060", "N/A %20+", None)],
    )
    layout.write(deltas, (folder / "inbox").path)
    sink = StreamOutput(folder / "copy", deltas.schema)
    await_queries(
        [
            sink.start(
                stream_deltas(folder / "inbox", max_files=3), folder / "checkpoint"
            )
        ]
    )
    assert collect_multiset(sink.read()) == collect_multiset(deltas)


def test_null_batch_date_fails_stream(lake, folder, arrive):
    deltas = arrive(delta("A", "2099-01-01", batch_date=None))
    with pytest.raises(StreamingQueryException, match="has no batch_date"):
        await_queries(
            jobs.merge_continuously(deltas, lake.curated, folder / "checkpoint")
        )


def test_failed_micro_batch_merge_is_retried_on_restart(
    lake, folder, arrive, monkeypatch
):
    deltas = arrive(delta("A"), delta(None))
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(lake.curated, "publish", fail)
        await_queries(
            jobs.merge_continuously(deltas, lake.curated, folder / "checkpoint")
        )
    assert lake.curated.read().isEmpty()

    await_queries(jobs.merge_continuously(deltas, lake.curated, folder / "checkpoint"))
    assert collect_multiset(lake.curated.read(), "party_key") == {"A": 1}


def test_stream_merges_into_bucketed_table(folder, arrive):
    curated = CuratedTable(folder / "curated")
    curated.rewrite(buckets=8)
    for rows in (
        [delta("A", name="old"), delta("B", name="kept")],
        [delta("A", "2024-03-01 11:00", name="new")],
    ):
        await_queries(
            jobs.merge_continuously(arrive(*rows), curated, folder / "checkpoint")
        )
    assert curated.current().buckets
    assert collect_multiset(curated.read(), "name") == {"new": 1, "kept": 1}


def test_replayed_micro_batch_is_routed_once(folder, arrive):
    outputs = jobs.RoutedOutputs(folder / "routed")
    await_queries(
        jobs.validate_and_route(
            arrive(delta("A"), delta(None, None)), outputs, folder / "checkpoint"
        )
    )
    delete_checkpoint_commits(folder / "checkpoint")
    await_queries(
        jobs.validate_and_route(
            arrive(delta("B", name=None)), outputs, folder / "checkpoint"
        )
    )

    assert collect_multiset(outputs.accepted(), "party_key", "quality_flag") == {
        ("A", None): 1,
        ("B", "MISSING_NAME"): 1,
    }
    assert collect_multiset(outputs.rejected(), "reject_reasons") == {
        "NULL_PARTY_KEY,INVALID_SOURCE_UPDATED_AT": 1
    }


def test_hourly_metrics_count_replayed_micro_batch_once_and_late_row_in_its_own_window(
    folder, arrive
):
    metrics_table = SnapshotTable(folder / "figures")
    late_timestamp = at("2020-01-01")
    await_queries(
        jobs.monitor_hourly_quality(
            arrive(delta(), delta(ingested_at=late_timestamp)),
            metrics_table,
            folder / "checkpoint",
        )
    )
    delete_checkpoint_commits(folder / "checkpoint")
    await_queries(
        jobs.monitor_hourly_quality(
            arrive(delta(ingested_at=late_timestamp, name=None)),
            metrics_table,
            folder / "checkpoint",
        )
    )

    hourly_metrics = set(
        collect_multiset(metrics_table.read(), "hour_start", "total_rows", "name_alert")
    )
    assert hourly_metrics == {
        (late_timestamp, 2, True),
        (at("2024-03-01 12:00"), 1, False),
    }


def test_deduplicates_before_shuffle_and_retains_state_after_restart(folder, arrive):
    sink = StreamOutput(folder / "changes", jobs.CHANGE_SCHEMA)
    (query,) = jobs.drop_redeliveries(
        arrive(*[delta(name=None)] * 5000), sink, folder / "checkpoint"
    )
    await_queries([query])
    assert (
        query.lastProgress.stateOperators[0].customMetrics["numDroppedDuplicateRows"]
        == 0
    )

    redelivered = arrive(
        delta(name=None, batch_date=DAY_2, ingested_at=None), delta(name="")
    )
    await_queries(jobs.drop_redeliveries(redelivered, sink, folder / "checkpoint"))
    assert collect_multiset(sink.read(), "name") == {None: 1, "": 1}


def test_stream_stays_active_with_trigger_interval(folder, arrive):
    sink = StreamOutput(folder / "changes", jobs.CHANGE_SCHEMA)
    (query,) = jobs.drop_redeliveries(
        arrive(delta("A")), sink, folder / "checkpoint", "200 milliseconds"
    )
    try:
        query.processAllAvailable()
        arrive(delta("A"), delta("B"))
        query.processAllAvailable()
        assert query.isActive
    finally:
        query.stop()
    assert collect_multiset(sink.read(), "party_key") == {"A": 1, "B": 1}
