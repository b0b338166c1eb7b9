"""Queries that merge into the curated table and return the persisted result."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curate.jobs.merging import backfill, merge_deliveries, merge_with_changes
from curate.jobs.retraction import retract_batches
from curate.operators.merge import to_merge_records, with_status
from curate.plans.workspace import create_scratch_lake
from curate.schema import BATCH
from curate.session import shuffle_partitions
from curate.sources.tables import Tables, list_batch_dates
from curate.storage.scratch import create_scratch_folder
from curate.storage.versioned import SnapshotTable

WITHDRAWN_BATCHES = (date(2024, 3, 6), date(2024, 3, 12))


def idempotent_csv_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all delivered files without validation and return the curated records with their status."""
    lake = create_scratch_lake(Tables(spark, data_dir), files=True, history=True)
    merge_deliveries(lake.landing, lake.curated)
    return with_status(lake.curated.read())


def merge_first_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the curated table after an initial load of the raw deltas with no existing history."""
    tables = Tables(spark, data_dir)
    curated = create_scratch_lake(tables).curated
    curated.merge(to_merge_records(tables.deltas))
    return curated.read()


def merge_late_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the oldest batch last, retry it, and return the curated table. Newer records are not overwritten."""
    tables = Tables(spark, data_dir)
    curated = create_scratch_lake(tables, history=True).curated
    is_late = F.col(BATCH).isin(list_batch_dates(tables.deltas)[:1])
    for batch_filter in (~is_late, is_late, is_late):
        curated.merge(to_merge_records(tables.deltas.filter(batch_filter)))
    return curated.read()


def merge_bucketed_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the curated table after a merge bucketed by party key, which avoids shuffling the history."""
    tables = Tables(spark, data_dir)
    curated = create_scratch_lake(tables, history=True).curated
    curated.rewrite(buckets=shuffle_partitions(spark))
    curated.merge(to_merge_records(tables.deltas))
    return curated.read()


def merge_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge deltas with added, missing and reordered columns and return the curated table with its evolved schema."""
    tables = Tables(spark, data_dir)
    curated = create_scratch_lake(tables, history=True).curated
    curated.merge(to_merge_records(tables.drifted_deltas))
    return curated.read()


def merge_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all deltas and return the downstream change feed, which contains only added or replaced records."""
    tables = Tables(spark, data_dir)
    changes = SnapshotTable(create_scratch_folder(spark, "changes"))
    merge_with_changes(
        tables.deltas, create_scratch_lake(tables, history=True).curated, changes
    )
    return changes.read()


def backfill_validated_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate all raw batches in a single run, merge the accepted records and return the curated table."""
    tables = Tables(spark, data_dir)
    lake = create_scratch_lake(tables, history=True)
    backfill(tables.deltas, lake.curated, lake.quarantine)
    return lake.curated.read()


def retract_merged_batches(
    spark: SparkSession,
    data_dir: str,
    batch_dates: tuple[date, ...] = WITHDRAWN_BATCHES,
) -> DataFrame:
    """Retract previously merged batches and return the removed and restored records."""
    tables = Tables(spark, data_dir)
    lake = create_scratch_lake(tables, history=True)
    lake.staging.replace(tables.deltas)
    lake.curated.merge(to_merge_records(lake.staging.read()))
    corrections = SnapshotTable(create_scratch_folder(spark, "corrections"))
    retract_batches(lake, corrections, *batch_dates)
    return corrections.read()
