"""Read, validate and stage delivered CSV files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType

from curate.jobs.sizing import size_archived_batches
from curate.jobs.staging import stage, stage_deliveries, stage_well_formed
from curate.operators.deliveries import (
    arrival_status,
    build_date_spine,
    data_files,
    find_late_files,
    validate_headers,
    parse_records_by_header,
)
from curate.plans.workspace import create_scratch_lake
from curate.schema import BATCH, KEY, RECORD_COLUMNS, build_schema
from curate.sources.archive import restore
from curate.sources.local import create_local_df
from curate.sources.tables import Tables
from curate.storage.scratch import materialize


def csv_permissive_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all delivered records. Malformed lines keep any parsed values, with raw text in ``corrupt_record``."""
    landing = create_scratch_lake(Tables(spark, data_dir), files=True).landing
    corrupt_record = F.when(F.isnotnull("problem"), F.col("line_text"))
    return landing.scan().select(
        *RECORD_COLUMNS, BATCH, "file_name", corrupt_record.alias("corrupt_record")
    )


def csv_corrupt_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the malformed lines quarantined for the sender to fix, each with its ``problem``."""
    lake = create_scratch_lake(Tables(spark, data_dir), files=True)
    stage_well_formed(
        lake.landing, lake.staging, lake.malformed, lake.landing.batch_dates()
    )
    return lake.malformed.read()


def csv_header_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each data file's header against the record schema."""
    return validate_headers(data_files(Tables(spark, data_dir).lines))


def csv_scan_by_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all delivered records, resolving columns by name instead of position in files that reorder them."""
    lines = Tables(spark, data_dir).lines
    return parse_records_by_header(lines, materialize(data_files(lines), "files"))


def reshaped_csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read files with missing, extra or reordered columns, parsing each by its own header."""
    tables = Tables(spark, data_dir)
    landing = create_scratch_lake(tables).landing
    restore(tables.reshaped_lines, landing)
    return landing.scan_by_header().select(
        *RECORD_COLUMNS, BATCH, "file_name", "problem"
    )


def detect_batch_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each day's files were ready for the 06:00 run, arrived while it waited, or missed the timeout."""
    lines = Tables(spark, data_dir).lines
    return arrival_status(data_files(lines), build_date_spine(lines))


def late_files_after_marker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return late files that a load relying on completion markers would never process, with their record counts."""
    tables = Tables(spark, data_dir)
    late_df = find_late_files(data_files(tables.lines), tables.markers)
    return late_df.select(
        BATCH,
        "file_name",
        "arrived_at",
        "completed_at",
        late_df.record_lines.alias("missed_records"),
    )


def batch_volume_sizing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each delivery's size and required partition and file counts. Settings are emitted as notices."""
    return size_archived_batches(Tables(spark, data_dir).lines).figures


def stage_large_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage all deliveries and return the staged rows, each with its arrival time and source file."""
    lake = create_scratch_lake(Tables(spark, data_dir), files=True)
    stage(lake.landing.deltas(), lake.staging, lake.landing.batch_dates())
    return lake.staging.read()


def stage_with_checkpoint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run staging twice with completion markers and return each batch's status per run and final staged counts."""
    lake = create_scratch_lake(Tables(spark, data_dir), files=True, markers=True)
    batch_dates = lake.landing.batch_dates()
    first_run = stage_deliveries(lake.landing, lake.staging, lake.markers, batch_dates)
    rerun = stage_deliveries(lake.landing, lake.staging, lake.markers, batch_dates)

    statuses = create_local_df(
        spark,
        [
            (batch_date, first_run[batch_date].value, rerun[batch_date].value)
            for batch_date in batch_dates
        ],
        build_schema(
            batch_date=DateType(), status=StringType(), rerun_status=StringType()
        ),
    )
    staged_by_batch = lake.staging.read().groupBy(BATCH)
    counts = staged_by_batch.agg(
        F.count("*").alias("staged_rows"), F.count_distinct(KEY).alias("staged_keys")
    )
    return statuses.join(counts, BATCH, "left").fillna(0)
