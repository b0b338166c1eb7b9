"""Run the daily pipeline over all archived deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from curate.jobs.daily import run_daily, stage_and_merge
from curate.plans.workspace import create_scratch_lake
from curate.schema import BATCH
from curate.sources.tables import Tables


def daily_ingestion_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run detection, validation, quarantine, staging and merge for every delivery and return the curated table."""
    lake = create_scratch_lake(Tables(spark, data_dir), files=True, history=True)
    run_daily(lake, *lake.landing.batch_dates())
    return lake.curated.latest()


def daily_run_line_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the curated table and malformed lines after a daily run that parses each file by its header."""
    lake = create_scratch_lake(Tables(spark, data_dir), files=True, history=True)
    run_daily(lake, *lake.landing.batch_dates(), distrust_files=True)
    return lake.curated.latest().unionByName(
        lake.malformed.read().drop("problem"), allowMissingColumns=True
    )


def daily_stage_and_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage and merge deliveries with no completion marker, skipping validation, and return the curated table."""
    lake = create_scratch_lake(
        Tables(spark, data_dir), files=True, history=True, markers=True
    )
    stage_and_merge(lake, *lake.landing.batch_dates())
    return lake.curated.latest()


def daily_run_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each batch's status (succeeded, failed or skipped) for every step from delivery to staging."""
    lake = create_scratch_lake(Tables(spark, data_dir), files=True)
    run_daily(lake, *lake.landing.batch_dates(), merge=False)
    return lake.ledger.latest().select(BATCH, "step", "status", "item_count")
