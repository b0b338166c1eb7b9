"""Audits and reconciliations of the raw, curated and quarantine tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curate.functions.clock import resolve_as_of
from curate.jobs.audit import as_views, run_audit
from curate.jobs.merging import load_raw, release_quarantined
from curate.operators.audit import (
    duplicate_keys,
    trace_parties,
    reconcile_counts,
    find_redeliveries,
    reject_reasons,
    rejected_records,
    top_duplicates,
)
from curate.operators.merge import combine, to_merge_records
from curate.operators.recovery import find_recoveries, with_version_at_rejection
from curate.operators.rules import hard_rules
from curate.operators.timeline import (
    counts_after_each_merge,
    count_new_and_known_keys,
    reconcile_row_counts,
    measure_staleness,
)
from curate.plans.workspace import create_scratch_lake
from curate.schema import BATCH, KEY
from curate.sources.tables import Tables
from curate.storage.catalog import LayerNames, register_layers
from curate.storage.scratch import create_scratch_folder
from curate.storage.versioned import SnapshotTable


def batch_audit_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return summary metrics from the four audit reports for every batch."""
    tables = Tables(spark, data_dir)
    with as_views(tables.deltas, tables.curated, tables.rejects) as view_names:
        return run_audit(spark, None, view_names).headline()


def load_and_query_lake(
    spark: SparkSession, data_dir: str, names: LayerNames = LayerNames()
) -> DataFrame:
    """Load a new lake and trace every party through its three layers, which stay registered for SQL queries."""
    tables = Tables(spark, data_dir)
    lake = create_scratch_lake(tables, history=True)
    load_raw(tables.deltas, lake)
    register_layers(lake, names)
    return trace_parties(
        spark.table(names.raw),
        spark.table(names.curated),
        spark.table(names.quarantine),
    )


def duplicate_party_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the party keys duplicated within a raw batch, most frequent first."""
    return duplicate_keys(Tables(spark, data_dir).deltas)


def top_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most duplicated party keys in each raw batch."""
    return top_duplicates(Tables(spark, data_dir).deltas)


def raw_vs_curated_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each raw batch's row and key counts against the curated table."""
    tables = Tables(spark, data_dir)
    return reconcile_counts(tables.deltas, tables.curated)


def new_and_updated_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new and updated party keys per batch, which comparing totals cannot distinguish."""
    tables = Tables(spark, data_dir)
    return count_new_and_known_keys(tables.deltas, tables.curated)


def replay_batches_reconciled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the curated table's total, active and soft-deleted counts after each daily merge."""
    tables = Tables(spark, data_dir)
    return counts_after_each_merge(tables.deltas, tables.curated)


def batch_row_accounting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw rows per batch by outcome: blocked, rejected, dropped with their party, superseded or current."""
    tables = Tables(spark, data_dir)
    return reconcile_row_counts(tables.deltas, tables.curated, hard_rules())


def stale_deltas_by_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each batch that were already stale on arrival."""
    tables = Tables(spark, data_dir)
    return measure_staleness(tables.deltas, tables.curated)


def redelivered_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the changes that the source redelivered in later batches."""
    return find_redeliveries(Tables(spark, data_dir).deltas)


def rejected_records_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return quarantined records, flagging whether each record's party exists in the curated table."""
    tables = Tables(spark, data_dir)
    return rejected_records(tables.rejects, tables.curated)


def reject_reason_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rejection counts and percentages by batch and reason."""
    return reject_reasons(Tables(spark, data_dir).rejects)


def reject_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether and when the source later delivered a valid record for each quarantined party."""
    tables = Tables(spark, data_dir)
    return find_recoveries(tables.rejects, tables.deltas, hard_rules())


def rejects_as_of_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each quarantined record to its party's version as of the rejection time."""
    tables = Tables(spark, data_dir)
    matched = with_version_at_rejection(
        tables.rejects, combine(tables.curated, to_merge_records(tables.deltas))
    )
    values = (
        F.col(f"version.{name}").alias(f"version_{name}")
        for name in ("name", "dob", "country", "is_deleted")
    )
    updated_at = F.col("version.source_updated_at").alias("version_updated_at")
    return matched.select(
        KEY, "source_updated_at", "reject_reason", BATCH, updated_at, *values
    )


def quarantine_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quarantined records valid as of the latest validation run, as written for the next merge."""
    tables = Tables(spark, data_dir)
    (latest_run_time,) = tables.rejects.agg(F.max(resolve_as_of())).first()
    released = SnapshotTable(create_scratch_folder(spark, "released"))
    release_quarantined(tables.rejects, tables.curated, released, as_of=latest_run_time)
    return released.read()
