"""Approximate aggregations using mergeable sketches: one scan, fixed memory and no shuffle of input rows."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from curate.functions.clock import seconds_between
from curate.schema import BATCH, KEY

# Number of intermediate tasks that merge the per-partition sketches before the final merge.
_MERGE_TASKS = 64


def estimate_frequent_values(
    df: DataFrame, value: Column, min_share: float
) -> DataFrame:
    """Return ``value, estimated_rows, total_rows`` for values estimated to occur in at least ``min_share`` of rows.

    There are no false negatives. Counts are never underestimated, and are overestimated by at most a third
    of ``min_share`` times the total row count.
    """
    top_k = math.ceil(2 / min_share)
    max_items_tracked = 4 * top_k
    sketches = (
        df.select(
            value.alias("value"),
            (F.spark_partition_id() % _MERGE_TASKS).alias("merge_task"),
        )
        .groupBy("merge_task")
        .agg(
            F.expr(f"approx_top_k_accumulate(value, {max_items_tracked})").alias(
                "sketch"
            ),
            F.count("*").alias("rows"),
        )
    )
    # Group by a constant so that empty input, which has no sketches to combine, produces no rows.
    merged = sketches.groupBy(F.lit("all")).agg(
        F.expr(
            f"approx_top_k_estimate(approx_top_k_combine(sketch, {max_items_tracked}), {top_k})"
        ).alias("top"),
        F.sum("rows").alias("total_rows"),
    )
    estimates = merged.select(
        F.inline("top").alias("value", "estimated_rows"), "total_rows"
    )
    return estimates.filter(F.col("estimated_rows") / F.col("total_rows") >= min_share)


def estimate_hot_keys(
    df: DataFrame, key: str = KEY, min_share: float = 0.002
) -> DataFrame:
    """Return non-null keys likely to cause join skew, with ``estimated_rows`` and the exact ``keyed_rows`` total."""
    hot_keys = estimate_frequent_values(
        df.filter(F.isnotnull(key)), F.col(key), min_share
    )
    return hot_keys.withColumnsRenamed({"value": key, "total_rows": "keyed_rows"})


def estimate_distinct_keys(
    deltas: DataFrame, curated: DataFrame, precision: int = 14
) -> DataFrame:
    """Estimate the distinct key count of each batch and of all history up to and including that batch.

    The standard error is about ``1.04 / sqrt(2 ** precision)``, which is 0.8% by default.
    """
    keys = deltas.select(BATCH, KEY).unionByName(
        curated.select(KEY), allowMissingColumns=True
    )
    # Hash first so the empty string counts as a key; the HLL sketch would otherwise skip it.
    key_hash = F.when(F.isnotnull(KEY), F.xxhash64(KEY))
    batch_sketches = keys.groupBy(BATCH).agg(
        F.count("*").alias("raw_total"),
        F.hll_sketch_agg(key_hash, precision).alias("batch"),
    )
    # This unpartitioned window has only one row per day. The curated row has a null date, so it sorts first.
    cumulative_window = Window.orderBy(BATCH).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    cumulative_sketches = batch_sketches.withColumn(
        "known", F.hll_union_agg("batch").over(cumulative_window)
    ).filter(F.isnotnull(BATCH))
    return cumulative_sketches.select(
        BATCH,
        "raw_total",
        _estimate_cardinality("batch").alias("batch_keys"),
        _estimate_cardinality("known").alias("known_keys"),
    )


def _estimate_cardinality(sketch_column: str) -> Column:
    # The estimate of an unmerged sketch depends on input order. Union the sketch with itself so the
    # estimate depends only on the set of values.
    return F.hll_sketch_estimate(F.hll_union(sketch_column, sketch_column))


def estimate_arrival_lag_quantiles(
    deltas: DataFrame, rank_error: float = 0.001
) -> DataFrame:
    """Estimate the p50, p90 and p99 lag from source update to ingestion, in seconds, for each batch."""
    lag = seconds_between(F.col("source_updated_at"), F.col("ingested_at"))
    percentiles = (50, 90, 99)
    quantiles = F.percentile_approx(
        lag, [percentile / 100 for percentile in percentiles], math.ceil(1 / rank_error)
    )
    return (
        deltas.dropna(subset=["source_updated_at", "ingested_at"])
        .groupBy(BATCH)
        .agg(
            F.count("*").alias("measured_rows"),
            *(
                quantiles[index].alias(f"lag_p{percentile}")
                for index, percentile in enumerate(percentiles)
            ),
        )
    )
