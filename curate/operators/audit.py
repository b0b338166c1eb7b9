"""Audit reports over the raw, curated and quarantine tables."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from curate.functions.compare import percent, sum_where
from curate.operators.joins import salted_join
from curate.operators.rules import is_invalid_update_time
from curate.schema import BATCH, CHANGE_COLUMNS, KEY


def duplicate_keys(deltas: DataFrame, key: str = KEY) -> DataFrame:
    """Return the duplicate keys in each batch, most frequent first. Null keys form one group."""
    return _duplicate_keys(deltas, key).orderBy(BATCH, F.desc("record_count"), key)


def top_duplicates(deltas: DataFrame, limit: int = 20, key: str = KEY) -> DataFrame:
    """Return the ``limit`` most duplicated keys in each batch, with their rank in ``place``."""
    rank_window = Window.partitionBy(BATCH).orderBy(F.desc("record_count"), key)
    duplicates = _duplicate_keys(deltas, key)
    ranked = duplicates.select(
        BATCH, F.row_number().over(rank_window).alias("place"), *duplicates.columns[1:]
    )
    return ranked.filter(F.col("place") <= limit)


def _duplicate_keys(deltas: DataFrame, key: str) -> DataFrame:
    key_stats = deltas.groupBy(BATCH, key).agg(
        F.count("*").alias("record_count"),
        F.min("source_updated_at").alias("earliest_update"),
        F.max("source_updated_at").alias("latest_update"),
        F.count_distinct("ingested_at").alias("distinct_ingested_at_values"),
    )
    return key_stats.filter(F.col("record_count") > 1)


def reconcile_counts(
    deltas: DataFrame, curated: DataFrame, batches: DataFrame | None = None
) -> DataFrame:
    """Compare each batch's row, key and soft-delete counts with those of the whole curated table.

    ``curated_anomalies`` should be 0. If ``batches`` is given, all of its dates are included, even those
    without deltas.
    """
    raw_counts = deltas.groupBy(BATCH).agg(*_layer_counts("raw"))
    if batches is not None:
        raw_counts = batches.join(raw_counts, BATCH, "full").fillna(0)
    curated_counts = curated.agg(F.struct(*_layer_counts("curated"))).scalar()
    counts = raw_counts.withColumn("curated", curated_counts).select(
        *raw_counts.columns, "curated.*"
    )
    return counts.withColumns(
        {
            "raw_duplicates_eliminated": F.col("raw_total") - F.col("raw_unique_keys"),
            "curated_anomalies": F.col("curated_total") - F.col("curated_unique_keys"),
            "net_new_or_updated_keys": F.col("raw_unique_keys")
            - F.col("curated_unique_keys"),
        }
    )


def _layer_counts(layer: str) -> list[Column]:
    return [
        F.count("*").alias(f"{layer}_total"),
        F.count_distinct(KEY).alias(f"{layer}_unique_keys"),
        F.count_if("is_deleted").alias(f"{layer}_soft_deletes"),
    ]


def rejected_records(rejects: DataFrame, curated: DataFrame) -> DataFrame:
    """Return each quarantined row once, flagging whether its party exists in the curated table."""
    reject_details = rejects.select(
        KEY, "source_updated_at", "reject_reason", "ingested_at", BATCH
    )
    curated_keys = (
        curated.select(KEY).distinct().withColumn("exists_in_curated", F.lit("YES"))
    )
    joined = salted_join(reject_details, curated_keys, KEY, "left").fillna(
        {"exists_in_curated": "NO"}
    )
    # The last two sort keys spread a hot key's rows across range partitions instead of sending them to one task.
    return joined.orderBy(
        BATCH, "reject_reason", KEY, "source_updated_at", F.spark_partition_id()
    )


def reject_reasons(rejects: DataFrame) -> DataFrame:
    """Return the count and percentage of each batch's rejects by reason, most frequent first."""
    counts = rejects.groupBy(BATCH, "reject_reason").agg(
        F.count("*").alias("rejected_count")
    )
    batch_total = F.sum("rejected_count").over(Window.partitionBy(BATCH))
    shares = counts.withColumn(
        "pct_of_total_rejections", percent(F.col("rejected_count"), batch_total)
    )
    return shares.orderBy(BATCH, F.desc("rejected_count"), "reject_reason")


def curated_health(curated: DataFrame, as_of: datetime) -> DataFrame:
    """Return the curated table's status counts and data quality violation counts per country."""
    is_deleted = F.col("is_deleted")
    row_counts = {
        "total_rows": F.count("*"),
        "active_rows": F.count_if(~is_deleted),
        "soft_deleted_rows": F.count_if(is_deleted),
        "null_deleted_rows": F.count_if(is_deleted.isNull()),
        "null_key_rows": F.count_if(F.isnull(KEY)),
    }
    party_counts = curated.groupBy(KEY, "country").agg(
        *(count.alias(name) for name, count in row_counts.items()),
        F.count_if(is_invalid_update_time(as_of)).alias("invalid_time_rows"),
    )
    is_duplicate_key = F.isnotnull(KEY) & (
        F.sum("total_rows").over(Window.partitionBy(KEY)) > 1
    )
    country_counts = (
        party_counts.withColumn("key_is_shared", is_duplicate_key)
        .groupBy("country")
        .agg(
            *(F.sum(name).alias(name) for name in row_counts),
            sum_where(F.col("key_is_shared"), "total_rows").alias("shared_key_rows"),
            F.sum("invalid_time_rows").alias("invalid_time_rows"),
        )
    )
    max_violations = F.greatest(
        "null_deleted_rows", "null_key_rows", "shared_key_rows", "invalid_time_rows"
    )
    return country_counts.withColumn("healthy", max_violations == 0)


def find_redeliveries(
    deltas: DataFrame, change_columns: Sequence[str] = CHANGE_COLUMNS
) -> DataFrame:
    """Return changes delivered in more than one batch, with delivery counts and first and last batch dates."""
    changes = deltas.groupBy(*change_columns).agg(
        F.count("*").alias("delivery_count"),
        # The set has at most one entry per day. A distinct count would shuffle all the changes a second time.
        F.size(F.collect_set(BATCH)).cast("long").alias("batch_count"),
        F.min(BATCH).alias("first_batch_date"),
        F.max(BATCH).alias("last_batch_date"),
    )
    return changes.filter(F.col("batch_count") > 1)


def trace_parties(raw: DataFrame, curated: DataFrame, rejects: DataFrame) -> DataFrame:
    """Return each party's row count per layer and its latest curated update time. Null keys form one group."""
    layers = (
        raw.select(KEY, F.lit("raw").alias("layer"))
        .union(rejects.select(KEY, F.lit("reject")))
        .unionByName(
            curated.select(KEY, F.lit("curated").alias("layer"), "source_updated_at"),
            True,
        )
    )
    counts = (
        F.count_if(F.col("layer") == layer).alias(f"{layer}_rows")
        for layer in ("raw", "reject", "curated")
    )
    return layers.groupBy(KEY).agg(
        *counts, F.max("source_updated_at").alias("curated_updated_at")
    )
