"""Derive the state of each party from its version history."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curate.functions.compare import has_multiple_values, version
from curate.operators.joins import salted_join
from curate.operators.latest import latest_per_key
from curate.operators.merge import combine
from curate.schema import BATCH, KEY, LINEAGE_COLUMNS, VERSION_ORDER


def find_deleted_parties(records: DataFrame) -> DataFrame:
    """Return parties whose latest records include a deletion, with their deletion and last active timestamps.

    A deletion is ``contested`` if an active record has the same version.
    """
    is_deleted = F.col("is_deleted")
    parties = (
        records.dropna(subset=[KEY])
        .groupBy(KEY)
        .agg(
            F.max(version()).alias("latest"),
            F.max(F.when(is_deleted, version())).alias("latest_deleted"),
            F.max(F.when(~is_deleted, version())).alias("latest_live"),
        )
    )
    return parties.filter(F.col("latest_deleted") == F.col("latest")).select(
        KEY,
        F.col("latest.source_updated_at").alias("deleted_at"),
        F.col("latest_live.source_updated_at").alias("last_active_at"),
        F.col("latest_live").eqNullSafe(F.col("latest")).alias("contested"),
    )


def find_tie_conflicts(records: DataFrame) -> DataFrame:
    """Return parties whose latest version has multiple distinct records, flagging the columns that differ."""
    value_columns = [
        name for name in records.columns if name not in (KEY, *VERSION_ORDER)
    ]
    return (
        latest_per_key(records.dropna(subset=[KEY]))
        .groupBy(KEY, *VERSION_ORDER)
        .agg(
            F.count("*").alias("variants"),
            *(
                has_multiple_values(name).alias(f"{name}_differs")
                for name in value_columns
            ),
        )
        .filter(F.col("variants") > 1)
    )


def get_latest_lineage(deltas: DataFrame) -> DataFrame:
    """Return the batch and file that first delivered each party's latest update, along with delivery counts."""
    updates = deltas.select(KEY, "source_updated_at", *LINEAGE_COLUMNS).dropna(
        subset=[KEY, "source_updated_at"]
    )
    first_delivery = F.min(F.struct(*LINEAGE_COLUMNS))
    return (
        latest_per_key(updates, order_by=["source_updated_at"], ties="keep")
        .groupBy(*updates.columns)
        .agg(F.count("*").alias("rows"))
        .groupBy(KEY, "source_updated_at")
        .agg(
            first_delivery[BATCH].alias("first_batch_date"),
            first_delivery["source_file"].alias("first_source_file"),
            F.max(BATCH).alias("last_batch_date"),
            F.sum("rows").alias("delivery_count"),
            F.count("*").alias("file_count"),
        )
    )


def count_country_changes(curated: DataFrame, records: DataFrame) -> DataFrame:
    """Count parties per (old, new) country change that merging ``records`` would cause. Null counts as a value."""
    columns = [KEY, *VERSION_ORDER, "country"]
    merged = latest_per_key(
        combine(curated, records).select(*columns).dropna(subset=[KEY])
    )
    new_countries = merged.select(KEY, F.col("country").alias("new_country")).distinct()
    # Exclude unchanged countries first, so every joined row represents a change.
    removed_countries = (
        curated.select(KEY, F.col("country").alias("old_country"))
        .distinct()
        .subtract(new_countries)
    )
    return (
        removed_countries.join(new_countries, KEY)
        .groupBy("old_country", "new_country")
        .agg(F.count("*").alias("parties"))
    )


def get_curated_update_times(curated: DataFrame) -> DataFrame:
    """Return the latest update time of each party in the curated table as ``curated_updated_at``."""
    return curated.groupBy(KEY).agg(
        F.max("source_updated_at").alias("curated_updated_at")
    )


def classify_deltas(deltas: DataFrame, curated: DataFrame) -> DataFrame:
    """Set each delta's ``standing`` against ``curated``: ``NO_KEY``, ``NEW_KEY``, ``NEWER``, ``SAME`` or ``OLDER``."""
    updates = deltas.select(KEY, "source_updated_at", *LINEAGE_COLUMNS)
    curated_parties = get_curated_update_times(curated).withColumn(
        "is_known", F.lit(True)
    )
    source_updated_at = F.col("source_updated_at")
    curated_updated_at = F.col("curated_updated_at")
    classification = (
        F.when(F.isnull(KEY), "NO_KEY")
        .when(F.isnull("is_known"), "NEW_KEY")
        .when(source_updated_at.eqNullSafe(curated_updated_at), "SAME")
        .when(
            curated_updated_at.isNull() | (source_updated_at > curated_updated_at),
            "NEWER",
        )
        .otherwise("OLDER")
    )
    return (
        salted_join(updates, curated_parties, KEY, "left")
        .withColumn("standing", classification)
        .drop("is_known")
    )
