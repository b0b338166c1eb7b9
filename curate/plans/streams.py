"""Replay historical data through the streaming jobs in two phases, stopping and resuming each job in between."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from curate.plans.workspace import create_scratch_lake
from curate.sources.landing import LandingZone
from curate.sources.tables import Tables
from curate.storage.scratch import create_scratch_folder
from curate.storage.versioned import SnapshotTable
from curate.streaming.jobs import (
    CHANGE_SCHEMA,
    HOURLY_SCHEMA,
    RoutedOutputs,
    drop_redeliveries,
    merge_continuously,
    merge_staged_continuously,
    ingest_files,
    validate_and_route,
    monitor_hourly_quality,
)
from curate.streaming.replay import replay_deltas, replay_files
from curate.streaming.sinks import StreamOutput, await_queries


def stream_file_pickup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each source file exactly once as it lands and return the staged records."""
    tables = Tables(spark, data_dir)
    lake = create_scratch_lake(tables)
    checkpoint = create_scratch_folder(spark, "pickup")
    replay_files(
        tables.lines,
        lake.landing,
        lambda landing: ingest_files(landing, lake.staging, checkpoint),
    )
    return lake.staging.read()


def stream_pickup_and_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage, validate and merge the files that land in each replay phase, then return the curated table."""
    tables = Tables(spark, data_dir)
    work_dir = create_scratch_folder(spark, "pickup")
    lake = create_scratch_lake(tables, history=True)

    def ingest_and_merge(landing: LandingZone) -> list[StreamingQuery]:
        await_queries(ingest_files(landing, lake.staging, work_dir / "pickup"))
        return merge_staged_continuously(
            lake.staging, lake.curated, lake.quarantine, work_dir / "merge"
        )

    replay_files(tables.lines, lake.landing, ingest_and_merge)
    return lake.curated.latest()


def stream_merge_curated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert valid deltas as they arrive and return the resulting curated table."""
    tables = Tables(spark, data_dir)
    work_dir = create_scratch_folder(spark, "upserts")
    curated = create_scratch_lake(tables, history=True).curated
    replay_deltas(
        tables.deltas,
        work_dir / "inbox",
        lambda deltas: merge_continuously(deltas, curated, work_dir / "checkpoint"),
    )
    return curated.latest()


def stream_validate_and_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate deltas on arrival and return rejected rows with reasons and accepted rows with quality flags."""
    work_dir = create_scratch_folder(spark, "routing")
    outputs = RoutedOutputs(work_dir / "routed")
    replay_deltas(
        Tables(spark, data_dir).deltas,
        work_dir / "inbox",
        lambda deltas: validate_and_route(deltas, outputs, work_dir / "checkpoint"),
    )
    return outputs.rejected().unionByName(outputs.accepted(), allowMissingColumns=True)


def stream_hourly_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute soft rule counts and alerts per ingestion hour to detect feed issues before the daily run."""
    work_dir = create_scratch_folder(spark, "hourly")
    metrics = SnapshotTable(work_dir / "figures", schema=HOURLY_SCHEMA)
    replay_deltas(
        Tables(spark, data_dir).deltas,
        work_dir / "inbox",
        lambda deltas: monitor_hourly_quality(deltas, metrics, work_dir / "checkpoint"),
    )
    return metrics.read()


def stream_drop_redeliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate changes that the source redelivers within and across batches."""
    deltas = Tables(spark, data_dir).deltas
    work_dir = create_scratch_folder(spark, "changes")
    changes = StreamOutput(work_dir / "changes", CHANGE_SCHEMA)
    job = partial(
        drop_redeliveries,
        changes=changes,
        checkpoint=work_dir / "checkpoint",
        expected_rows=deltas.count(),
    )
    replay_deltas(deltas, work_dir / "inbox", job)
    return changes.read()
