"""Roll back bad batches that have already been merged."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import functions as F

from curate.functions.clock import utc_now
from curate.operators.latest import detect_tie_skew, latest_per_key
from curate.operators.merge import (
    combine,
    diff_snapshots,
    to_merge_records,
    split_by_party,
)
from curate.operators.rules import Rule, filter_valid_rows
from curate.schema import KEY
from curate.storage.lake import Lake
from curate.storage.scratch import store, workspace
from curate.storage.versioned import SnapshotTable


def retract_batches(
    lake: Lake,
    corrections: SnapshotTable,
    *batch_dates: date,
    rules: Sequence[Rule] = (),
) -> None:
    """Rebuild the curated table as if the given staged batches had never been merged, and publish the diff.

    Only the parties in those batches are recomputed, using the adopted history, rows from all other staged batches
    that pass ``rules``, and curated records absent from the retracted batches. ``corrections`` receives the distinct
    removed and restored records, labelled ``REMOVED`` and ``RESTORED``.

    Staged rows are retained for auditing. The batches are marked as withdrawn first, so neither a daily run nor a
    later retraction reintroduces them. The job is idempotent: a rerun is a no-op or completes an interrupted run.
    """
    for batch_date in lake.withdrawn.unmarked(
        lake.staging.batch_dates().intersection(batch_dates)
    ):
        lake.withdrawn.mark(batch_date, utc_now())
    retracted_df = lake.staging.read(batch_dates)
    other_batches_df = lake.staging.read(
        lake.withdrawn.unmarked(lake.staging.batch_dates())
    )
    remaining_df = combine(
        lake.curated.adopted_history(),
        to_merge_records(filter_valid_rows(other_batches_df, rules)),
    )

    base = lake.curated.current()
    with workspace(lake.curated.spark, "retraction") as scratch_dir:
        old_df, unaffected_df = split_by_party(lake.curated.latest(), retracted_df)
        old_df = store(old_df, scratch_dir / "old")
        retained_df = (
            diff_snapshots(old_df, to_merge_records(retracted_df))
            .filter("is_gone")
            .drop("is_gone")
        )
        source_df = store(
            combine(retained_df, split_by_party(remaining_df, retracted_df)[0]),
            scratch_dir / "sources",
        )
        repaired_df = store(latest_per_key(source_df), scratch_dir / "repaired")

        skew = detect_tie_skew(repaired_df, base.crowds)
        snapshot_df = combine(unaffected_df, repaired_df)
        regular_df = snapshot_df.filter(~skew.is_hot([KEY]))
        hot_key_df = snapshot_df.filter(skew.is_hot([KEY]))
        draft = lake.curated.draft_apart(
            regular_df, hot_key_df, skew, base, base.buckets
        )
        correction = F.when(F.col("is_gone"), "REMOVED").otherwise("RESTORED")
        # Publish corrections first, so a retry after a failure between the two steps cannot lose them.
        corrections.replace(
            diff_snapshots(old_df, repaired_df)
            .withColumn("correction", correction)
            .drop("is_gone")
        )
    lake.curated.publish(draft)
