"""Merge deltas into a history table, keeping the latest record for each party."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curate.defaults import MAX_BROADCAST_KEY_BYTES
from curate.functions.clock import AsOf, resolve_as_of
from curate.operators.joins import lookup_join, salted_join
from curate.operators.latest import deduplicate_latest, latest_by_rank, latest_per_key
from curate.operators.skew import measure_skew
from curate.schema import KEY, LINEAGE_COLUMNS, VERSION_ORDER


def fill_ingested_at(deltas: DataFrame, as_of: AsOf = None) -> DataFrame:
    """Fill a missing ``ingested_at`` with ``as_of``, by default the scheduled run time of the row's batch."""
    return deltas.withColumn(
        "ingested_at", F.coalesce("ingested_at", resolve_as_of(as_of))
    )


def to_merge_records(deltas: DataFrame, as_of: AsOf = None) -> DataFrame:
    """Prepare deltas for merging by filling ``ingested_at`` and dropping the lineage columns."""
    return fill_ingested_at(deltas, as_of).drop(*LINEAGE_COLUMNS)


def combine(history: DataFrame, records: DataFrame) -> DataFrame:
    """Union both inputs by column name, filling missing columns with null."""
    return history.unionByName(records, allowMissingColumns=True)


def merge_latest(
    history: DataFrame,
    records: DataFrame,
    keys: Sequence[str] = (KEY,),
    order_by: Sequence[str] = VERSION_ORDER,
) -> DataFrame:
    """Return the latest whole records per key across both inputs, keeping all distinct tied records.

    The merge is idempotent, commutative and associative, so retries and late-arriving batches are safe.
    """
    return latest_per_key(combine(history, records), keys, order_by)


def merge_into_buckets(
    history: DataFrame, records: DataFrame, num_buckets: int
) -> DataFrame:
    """Merge like :func:`merge_latest` without shuffling ``history``, which must be bucketed by party key.

    Neither input may contain a key with a large number of tied rows.
    """
    incoming = latest_by_rank(records, [KEY], VERSION_ORDER).repartition(
        num_buckets, KEY
    )
    # Spark only recognizes the inputs as co-partitioned if the repartitioned one comes first in the union.
    copartitioned = combine(incoming, history).select(
        *combine(history, records).columns
    )
    return deduplicate_latest(
        latest_by_rank(copartitioned, [KEY], VERSION_ORDER), [KEY]
    )


def split_by_party(
    records: DataFrame, parties: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``records`` into (matched, unmatched) by whether their key is in ``parties``. Matching is null-safe.

    ``records`` is not shuffled as long as the measured size of the keys is within the broadcast limit.
    """
    party_keys = parties.select(KEY).distinct().withColumn("_is_named", F.lit(True))
    flagged = lookup_join(
        records, party_keys, KEY, "left", MAX_BROADCAST_KEY_BYTES, nulls_match=True
    )
    return flagged.filter("_is_named").drop("_is_named"), flagged.filter(
        F.isnull("_is_named")
    ).drop("_is_named")


def active(records: DataFrame) -> DataFrame:
    """Return the records where ``is_deleted`` is false."""
    return records.filter(~F.col("is_deleted"))


def soft_deleted(records: DataFrame) -> DataFrame:
    """Return the records where ``is_deleted`` is true."""
    return records.filter(F.col("is_deleted"))


def with_status(records: DataFrame) -> DataFrame:
    """Add ``status``: ``ACTIVE``, ``SOFT_DELETED``, or null where ``is_deleted`` is null."""
    is_deleted = F.col("is_deleted")
    return records.withColumn(
        "status", F.when(is_deleted, "SOFT_DELETED").when(~is_deleted, "ACTIVE")
    )


def status_counts(records: DataFrame) -> DataFrame:
    """Return one row of record counts: ``total``, ``active``, ``soft_deleted`` and ``undecided`` (null flag)."""
    is_deleted = F.col("is_deleted")
    return records.agg(
        F.count("*").alias("total"),
        F.count_if(~is_deleted).alias("active"),
        F.count_if(is_deleted).alias("soft_deleted"),
        F.count_if(is_deleted.isNull()).alias("undecided"),
    )


def diff_snapshots(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the distinct records found in only one snapshot, with ``is_gone`` true if removed, false if added."""
    combined = combine(
        before.withColumn("_before", F.lit(True)),
        after.withColumn("_before", F.lit(False)),
    )
    columns = combined.drop("_before").columns
    flagged = combined.groupBy(*columns).agg(
        F.every("_before").alias("is_gone"), F.some("_before").alias("_existed")
    )
    return flagged.filter(F.col("is_gone") == F.col("_existed")).drop("_existed")


def changes_between(
    before: DataFrame, after: DataFrame, keys: Sequence[str] = (KEY,)
) -> DataFrame:
    """Return the distinct records that differ between two snapshots, with their ``change_type``.

    Removed records are ``REPLACED``. Added records are ``INSERTED`` if their key is new and ``UPDATED`` if it
    already existed. All comparisons are null-safe.
    """
    existing_keys = before.select(*keys).distinct().withColumn("_known", F.lit(True))
    skew = measure_skew(combine(before, after), keys)
    changes = salted_join(
        diff_snapshots(before, after),
        existing_keys,
        keys,
        "left",
        nulls_match=True,
        skew=skew,
    )
    change_type = (
        F.when(F.col("is_gone"), "REPLACED")
        .when(F.col("_known"), "UPDATED")
        .otherwise("INSERTED")
    )
    return changes.withColumn("change_type", change_type).drop("is_gone", "_known")
