"""Data quality profiling, approximate statistics and learned expectations."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from curate.operators.anomalies import HIGH_CARDINALITY_COLUMNS, file_anomalies
from curate.operators.audit import curated_health
from curate.operators.drift import detect_schema_drift, count_value_changes
from curate.operators.expectations import (
    check_expectations,
    customer_features,
    learn_expectations,
)
from curate.operators.merge import to_merge_records
from curate.operators.profiles import (
    profile_columns,
    profile_file_quality,
    profile_skew,
    find_unknown_countries,
)
from curate.operators.rules import hard_rules
from curate.operators.sketches import (
    estimate_arrival_lag_quantiles,
    estimate_hot_keys,
    estimate_distinct_keys,
)
from curate.sources.tables import Tables, read_batches_with_stored_schemas
from curate.storage.scratch import create_scratch_folder
from curate.storage.versioned import SnapshotTable

# Time of the last run that wrote to the curated history. Any later update timestamp in it is invalid.
HISTORY_CUTOFF = datetime(2024, 3, 1, 6)


def curated_health_by_country(
    spark: SparkSession, data_dir: str, as_of: datetime = HISTORY_CUTOFF
) -> DataFrame:
    """Report the curated table's status counts, duplicate keys and invalid rows per country."""
    return curated_health(Tables(spark, data_dir).curated, as_of)


def unknown_country_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """List country values that fail the allow-list check, with row and party counts, to diagnose a country alert."""
    tables = Tables(spark, data_dir)
    return find_unknown_countries(tables.deltas, tables.countries)


def source_file_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rule violations per source file to identify which file caused a blocked batch or an alert."""
    return profile_file_quality(Tables(spark, data_dir).deltas, hard_rules())


def batch_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the null count, cardinality and top-value frequency of each record column per batch."""
    return profile_columns(Tables(spark, data_dir).deltas)


def key_skew_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most frequent values of the join key and each partition column to show join and write skew."""
    return profile_skew(Tables(spark, data_dir).deltas)


def schema_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report added, dropped and reordered columns, with non-null counts, per batch of the drifted feed."""
    return detect_schema_drift(
        read_batches_with_stored_schemas(
            Tables(spark, data_dir).location("drifted_deltas")
        )
    )


def values_erased_by_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the curated values per column that merging the drifted feed would change, populate or set to null."""
    tables = Tables(spark, data_dir)
    return count_value_changes(tables.curated, to_merge_records(tables.drifted_deltas))


def approx_unique_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate per-batch and cumulative distinct party counts, for use when exact counts are too expensive."""
    tables = Tables(spark, data_dir)
    return estimate_distinct_keys(tables.deltas, tables.curated)


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hot keys (at least 0.2% of rows with a non-null key) without keeping a count for every key."""
    return estimate_hot_keys(Tables(spark, data_dir).deltas)


def approx_arrival_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate per-batch percentiles of the lag between source update and ingestion."""
    return estimate_arrival_lag_quantiles(Tables(spark, data_dir).deltas)


def learned_expectations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn expectations from the curated table, store them, and check each raw batch against them."""
    tables = Tables(spark, data_dir)
    features = customer_features()
    expectations = SnapshotTable(create_scratch_folder(spark, "expectations"))
    expectations.replace(learn_expectations(tables.curated, features))
    return check_expectations(tables.deltas, features, expectations.read())


def feed_anomaly_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each source file against earlier batches to detect anomalies that the rule thresholds miss."""
    return file_anomalies(Tables(spark, data_dir).deltas)


def monitored_feed_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score monitored feed files against earlier batches, also checking for frozen timestamps and repeated records."""
    return file_anomalies(
        Tables(spark, data_dir).monitored_deltas,
        varied_columns=HIGH_CARDINALITY_COLUMNS,
    )
