"""Jobs that merge deltas into the curated table."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curate.defaults import MAX_REJECT_RATIO
from curate.functions.clock import AsOf
from curate.jobs.validation import GateDecision, validate_hard
from curate.notices import Notice, Notify, log_notice
from curate.operators.latest import latest_per_key
from curate.operators.merge import (
    changes_between,
    combine,
    to_merge_records,
    split_by_party,
    status_counts,
)
from curate.operators.recovery import find_releasable_records
from curate.operators.rules import hard_rules
from curate.schema import BATCH, KEY, RECORD_COLUMNS
from curate.sources.landing import LandingZone
from curate.storage.curated import CuratedTable
from curate.storage.lake import Lake
from curate.storage.layout import Layout
from curate.storage.location import Location
from curate.storage.plain import PlainFolder
from curate.storage.quarantine import Quarantine
from curate.storage.scratch import store, workspace
from curate.storage.versioned import SnapshotTable


@dataclass(frozen=True)
class CuratedCounts:
    """Curated record counts by deletion flag: false (active), true (soft-deleted) and null (undecided)."""

    total: int
    active: int
    soft_deleted: int
    undecided: int


def merge_deliveries(
    landing: LandingZone,
    curated: CuratedTable,
    batch_dates: Iterable[date] | None = None,
    notify: Notify = log_notice,
) -> CuratedCounts:
    """Merge landing files into the curated table without validation and report the resulting record counts."""
    _materialize_and_merge(landing.deltas(batch_dates), curated)
    counts = CuratedCounts(**status_counts(curated.read()).first().asDict())
    notify(
        Notice(
            "MERGED",
            f"{counts.total} records: {counts.active} active, {counts.soft_deleted} soft-deleted",
        )
    )
    return counts


def merge_with_changes(
    deltas: DataFrame, curated: CuratedTable, changes: SnapshotTable
) -> None:
    """Merge ``deltas`` and publish the inserted and updated records as the next version of ``changes``.

    The changes are published before the curated table. If a run fails between the two steps, the retry
    republishes them; the reverse order would lose them.
    """
    records = to_merge_records(deltas)
    base = curated.current()
    draft = curated.draft_merge(records, base)
    history_df = curated.read(base)
    affected_keys = records.select(KEY)
    if not base.crowds:
        # The first merge also deduplicates the existing history, so include its duplicate keys.
        affected_keys = affected_keys.union(
            history_df.groupBy(KEY).count().filter(F.col("count") > 1).select(KEY)
        )
    with workspace(curated.spark, "changes") as scratch_dir:
        combined_df = combine(
            history_df.withColumn("_is_old", F.lit(True)), curated.read(draft)
        )
        affected_df, _ = split_by_party(
            combined_df, store(affected_keys.distinct(), scratch_dir / "parties")
        )
        affected_df = store(affected_df, scratch_dir / "touched")
        old_df, new_df = (
            affected_df.filter(pred("_is_old")).drop("_is_old")
            for pred in (F.isnotnull, F.isnull)
        )
        changes.replace(changes_between(old_df, new_df))
    curated.publish(draft)


def merge_into_folder(deltas: DataFrame, folder: Location) -> None:
    """Merge into a country-partitioned Parquet directory that external tools have written and still read.

    Existing columns are preserved and new columns from the deltas are added. An empty country is normalized
    to null, because partition directory names cannot distinguish the two.
    """
    table = PlainFolder(folder, Layout(("country",)))
    table.finish_interrupted_swap()
    records = (
        combine(table.read(), to_merge_records(deltas))
        if folder.names()
        else to_merge_records(deltas)
    )
    table.replace(
        latest_per_key(records.withColumn("country", F.nullif("country", F.lit(""))))
    )


def backfill(
    deltas: DataFrame,
    curated: CuratedTable,
    quarantine: Quarantine,
    threshold: float = MAX_REJECT_RATIO,
    notify: Notify = log_notice,
) -> list[GateDecision]:
    """Validate each raw batch independently, merge those that pass, and return the decisions for blocked batches.

    Equivalent to one daily run per batch, but rewrites the curated table only once.
    """
    validation = validate_hard(deltas, threshold=threshold, notify=notify)
    validation.store_rejects(quarantine)
    _materialize_and_merge(validation.clean, curated)
    return validation.blocked


def load_raw(
    deltas: DataFrame, lake: Lake, notify: Notify = log_notice
) -> list[GateDecision]:
    """Write raw batches unchanged to the lake's staging area, then :func:`backfill` them."""
    lake.staging.replace(deltas)
    return backfill(deltas, lake.curated, lake.quarantine, notify=notify)


def release_quarantined(
    rejects: DataFrame, curated: DataFrame, released: SnapshotTable, as_of: AsOf
) -> None:
    """Publish rejects that pass the hard rules at ``as_of`` for the next merge. They also remain in quarantine."""
    released.replace(find_releasable_records(rejects, curated, hard_rules(as_of)))


def merge_released(released: SnapshotTable, curated: CuratedTable) -> None:
    """Merge the records published by :func:`release_quarantined`, each under its original batch date."""
    curated.merge(
        to_merge_records(
            released.read().select(
                *RECORD_COLUMNS, F.col("first_batch_date").alias(BATCH)
            )
        )
    )


def _materialize_and_merge(deltas: DataFrame, curated: CuratedTable) -> None:
    """Materialize expensive deltas before merging, because a merge evaluates its input twice."""
    with workspace(curated.spark, "incoming") as scratch_dir:
        curated.merge(store(to_merge_records(deltas), scratch_dir / "records"))
