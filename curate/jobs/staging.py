"""Stage each delivered batch exactly once and route malformed lines to a separate table."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from datetime import date
from enum import Enum

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curate.functions.clock import utc_now
from curate.operators.merge import fill_ingested_at
from curate.schema import BATCH, MALFORMED_SCHEMA
from curate.sources.landing import LandingZone
from curate.storage.scratch import materialize
from curate.storage.staging import BatchMarkers, StagingArea
from curate.storage.versioned import BatchTable


class StagingStatus(Enum):
    """Outcome of a staging run for one batch."""

    STAGED = "STAGED"
    SKIPPED = "SKIPPED"
    NO_FILES = "NO_FILES"


def stage(deltas: DataFrame, staging: StagingArea, batch_dates: Sequence[date]) -> None:
    """Fill in ingestion timestamps and stage the given batches of ``deltas``, overwriting their existing rows."""
    staging.replace(
        fill_ingested_at(deltas.filter(F.col(BATCH).isin(list(batch_dates)))),
        batch_dates,
    )


def stage_and_mark(
    deltas: DataFrame,
    staging: StagingArea,
    markers: BatchMarkers,
    files_by_batch: Mapping[date, Sequence[str]],
) -> None:
    """Stage the batches, then write a completion marker for each one that lists its source files.

    The marker is written last. If a run fails before then, the batch is treated as incomplete and the next run
    overwrites any partial output.
    """
    if files_by_batch:
        stage(deltas, staging, list(files_by_batch))
    for batch_date, files in files_by_batch.items():
        markers.mark(batch_date, utc_now(), files)


def stage_once(
    deltas: DataFrame,
    staging: StagingArea,
    markers: BatchMarkers,
    batch_dates: Iterable[date],
) -> list[date]:
    """Stage and mark the batches that have no completion marker, and return their dates."""
    pending_dates = markers.unmarked(batch_dates)
    stage_and_mark(deltas, staging, markers, dict.fromkeys(pending_dates, ()))
    return pending_dates


def stage_deliveries(
    landing: LandingZone,
    staging: StagingArea,
    markers: BatchMarkers,
    batch_dates: Sequence[date],
) -> dict[date, StagingStatus]:
    """Stage each batch's landing files once. Completed batches are skipped without listing their files."""
    pending_dates = markers.unmarked(batch_dates)
    files_by_batch = {
        batch_date: files
        for batch_date in pending_dates
        if (files := landing.data_files(batch_date))
    }
    if files_by_batch:
        stage_and_mark(landing.deltas(files_by_batch), staging, markers, files_by_batch)
    return {
        **dict.fromkeys(batch_dates, StagingStatus.SKIPPED),
        **dict.fromkeys(pending_dates, StagingStatus.NO_FILES),
        **dict.fromkeys(files_by_batch, StagingStatus.STAGED),
    }


def separate_malformed(
    landing: LandingZone,
    malformed_table: BatchTable,
    batch_dates: Sequence[date],
    *,
    by_header: bool = False,
) -> DataFrame:
    """Store the batches' malformed lines with their raw text and return the well-formed records.

    The files are parsed once into a scratch table, from which both outputs are read.
    """
    scanned_df = (
        landing.scan_by_header(batch_dates) if by_header else landing.scan(batch_dates)
    )
    is_malformed = F.isnotnull("problem")
    parsed_df = materialize(
        scanned_df.withColumn("line_text", F.when(is_malformed, F.col("line_text"))),
        "parsed",
    )
    malformed_table.replace(
        parsed_df.filter(is_malformed).select(*MALFORMED_SCHEMA.names), batch_dates
    )
    return landing.as_deltas(parsed_df.filter(~is_malformed))


def stage_well_formed(
    landing: LandingZone,
    staging: StagingArea,
    malformed_table: BatchTable,
    batch_dates: Sequence[date],
) -> None:
    """Write the batches' malformed lines to ``malformed_table`` and stage the remaining records."""
    stage(
        separate_malformed(landing, malformed_table, batch_dates), staging, batch_dates
    )
