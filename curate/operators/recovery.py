"""Track the recovery of quarantined records and find those eligible for reprocessing."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from curate.defaults import RUN_DELAY
from curate.functions.compare import version
from curate.operators.joins import salted_join
from curate.operators.merge import split_by_party
from curate.operators.parties import get_curated_update_times
from curate.operators.rules import Rule, filter_valid_rows
from curate.schema import BATCH, KEY, RECORD_COLUMNS, VERSION_ORDER
from curate.storage.scratch import materialize


def find_recoveries(
    rejects: DataFrame, deltas: DataFrame, rules: Sequence[Rule]
) -> DataFrame:
    """For each party quarantined in a batch, find the first later batch with a valid row for that party."""
    rejected = rejects.select(KEY, BATCH, F.lit(False).alias("is_valid"))
    valid = filter_valid_rows(deltas, rules).select(
        KEY, BATCH, F.lit(True).alias("is_valid")
    )
    # Aggregate to one row per party and day so a window can replace a range join and avoid its row explosion.
    daily_status = (
        rejected.unionByName(valid)
        .dropna(subset=[KEY])
        .groupBy(KEY, BATCH)
        .agg(
            F.count_if(~F.col("is_valid")).alias("reject_rows"),
            F.some("is_valid").alias("has_valid"),
        )
    )
    later_batches_window = (
        Window.partitionBy(KEY)
        .orderBy(F.desc(BATCH))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    recovered_on = F.min(F.when(F.col("has_valid"), F.col(BATCH))).over(
        later_batches_window
    )
    return (
        daily_status.select(
            BATCH, KEY, "reject_rows", recovered_on.alias("recovered_on")
        )
        .filter(F.col("reject_rows") > 0)
        .withColumn("days_to_recover", F.datediff("recovered_on", BATCH))
    )


def find_releasable_records(
    rejects: DataFrame, curated: DataFrame, rules: Sequence[Rule]
) -> DataFrame:
    """Return distinct quarantined records that now pass ``rules``, flagging those newer than the curated record."""
    valid = filter_valid_rows(rejects, rules).select(*RECORD_COLUMNS, BATCH)
    curated_updated_at = F.max("curated_updated_at")
    return (
        salted_join(valid, get_curated_update_times(curated), KEY, "left")
        .groupBy(*RECORD_COLUMNS)
        .agg(
            F.min(BATCH).alias("first_batch_date"),
            (
                curated_updated_at.isNull()
                | (curated_updated_at < F.col("source_updated_at"))
            ).alias("newer_than_curated"),
        )
    )


def with_version_at_rejection(rejects: DataFrame, records: DataFrame) -> DataFrame:
    """Join each rejected row to its party's distinct latest records as of its batch's run time.

    The match is returned in the ``version`` struct, which is null if there is none. Records without a key or an
    update time never match. This as-of join avoids pairing rejects with all earlier versions: each party is first
    reduced to its latest version per day, so even a hot key contributes only one row per day to the window.
    """
    rejected = rejects.select(KEY, BATCH).dropna()
    versions = materialize(
        split_by_party(records.dropna(subset=[KEY, VERSION_ORDER[0]]), rejected)[0],
        "versions",
    )

    # The first batch whose run time is at or after the version's update time.
    first_batch = (
        F.col(VERSION_ORDER[0]) + F.lit(timedelta(days=1, microseconds=-1) - RUN_DELAY)
    ).cast("date")
    events = versions.select(KEY, first_batch.alias(BATCH), version().alias("made"))
    daily_versions = events.unionByName(rejected, allowMissingColumns=True).groupBy(
        KEY, BATCH
    )
    daily_versions = daily_versions.agg(
        F.max("made").alias("made"), F.some(F.isnull("made")).alias("has_reject")
    )
    as_of_versions = daily_versions.withColumn(
        "made", F.max("made").over(Window.partitionBy(KEY).orderBy(BATCH))
    )
    versions_at_rejection = as_of_versions.filter("has_reject").select(
        KEY, BATCH, "made.*"
    )

    matches = salted_join(
        versions, versions_at_rejection, [KEY, *VERSION_ORDER], nulls_match=True
    ).distinct()
    matches = matches.select(KEY, BATCH, F.struct(*records.columns).alias("version"))
    return salted_join(rejects, matches, [KEY, BATCH], "left")
