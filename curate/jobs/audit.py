"""Batch audits across the raw, curated and quarantine tables."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import date
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType

from curate.operators.audit import (
    duplicate_keys,
    reconcile_counts,
    reject_reasons,
    rejected_records,
)
from curate.schema import BATCH, build_schema
from curate.sources.local import create_local_df
from curate.storage.catalog import LayerNames
from curate.storage.lake import Lake
from curate.storage.location import Location
from curate.storage.versioned import BatchTable


@dataclass(frozen=True)
class AuditReports:
    """The four reports produced by an audit."""

    duplicate_keys: DataFrame
    reconciliation: DataFrame
    rejected_records: DataFrame
    reject_reasons: DataFrame

    def headline(self) -> DataFrame:
        """Summarise the key metrics of all four reports in one row per batch."""
        duplicate_counts = self.duplicate_keys.groupBy(BATCH).agg(
            F.count("*").alias("duplicate_keys")
        )
        reject_counts = self.rejected_records.groupBy(BATCH).agg(
            F.count("*").alias("rejected_count"),
            F.count_if(F.col("exists_in_curated") == "YES").alias("rejects_in_curated"),
        )
        reason_counts = self.reject_reasons.groupBy(BATCH).agg(
            F.count("*").alias("reason_count")
        )
        summary = self.reconciliation
        for counts in (duplicate_counts, reject_counts, reason_counts):
            summary = summary.join(counts, BATCH, "left")
        return summary.fillna(0).select(
            BATCH,
            "raw_total",
            "raw_unique_keys",
            "duplicate_keys",
            "curated_total",
            "curated_anomalies",
            "rejected_count",
            "rejects_in_curated",
            "reason_count",
        )

    def store(self, root: Location, *batch_dates: date) -> None:
        """Write each report to its own table under ``root``, overwriting previous audits of these batches."""
        for name, report in vars(self).items():
            BatchTable(root / name).replace(report, batch_dates)


def run_audit(
    spark: SparkSession, batch_date: date | None, tables: LayerNames = LayerNames()
) -> AuditReports:
    """Audit one batch, or every batch with raw or quarantined rows if ``batch_date`` is ``None``."""
    raw, curated, rejects = (
        spark.table(tables.raw),
        spark.table(tables.curated),
        spark.table(tables.quarantine),
    )
    if batch_date is None:
        batches = rejects.select(BATCH).distinct()
    else:
        batches = create_local_df(
            spark, [(batch_date,)], build_schema(batch_date=DateType())
        )
        raw, rejects = (
            table.filter(F.col(BATCH) == batch_date) for table in (raw, rejects)
        )
    return AuditReports(
        duplicate_keys=duplicate_keys(raw),
        reconciliation=reconcile_counts(raw, curated, batches),
        rejected_records=rejected_records(rejects, curated),
        reject_reasons=reject_reasons(rejects),
    )


def audit_lake(lake: Lake, batch_date: date) -> AuditReports:
    """Audit a batch across the lake's layers, using the staging area as the raw table."""
    layers = (
        lake.staging.read([batch_date]),
        lake.curated.read(),
        lake.quarantine.read([batch_date]),
    )
    with as_views(*layers) as tables:
        return run_audit(lake.curated.spark, batch_date, tables)


@contextmanager
def as_views(
    raw: DataFrame, curated: DataFrame, quarantine: DataFrame
) -> Iterator[LayerNames]:
    """Register the three DataFrames as temporary views for the duration of a ``with`` block."""
    suffix = uuid4().hex
    views = {
        f"raw_{suffix}": raw,
        f"curated_{suffix}": curated,
        f"quarantine_{suffix}": quarantine,
    }
    try:
        for name, df in views.items():
            df.createTempView(name)
        yield LayerNames(*views)
    finally:
        for name in views:
            raw.sparkSession.catalog.dropTempView(name)
