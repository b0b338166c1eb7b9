"""Hard and soft validation of the raw batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from curate.jobs.validation import (
    raise_alerts,
    report_passed,
    validate,
    validate_hard,
    validate_soft,
)
from curate.operators.gate import (
    findings,
    gate_metrics,
    extract_rejects,
    valid_rows_dropped_by_key,
)
from curate.operators.rules import (
    hard_rules,
    filter_valid_rows,
    compute_rule_results,
    soft_rules,
)
from curate.plans.workspace import create_scratch_lake
from curate.schema import BATCH, RECORD_COLUMNS
from curate.sources.tables import Tables


def hard_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the quality gate and return the rows in unblocked batches whose party has no rejects in that batch."""
    validation = validate_hard(Tables(spark, data_dir).deltas)
    report_passed(validation)
    return validation.clean


def soft_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Send each batch's alerts and return every delta with its quality flag."""
    return validate_soft(Tables(spark, data_dir).deltas)


def validate_and_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run full validation and return quarantined rows with reject reasons and clean rows with quality flags."""
    tables = Tables(spark, data_dir)
    quarantine = create_scratch_lake(tables).quarantine
    clean_df = validate(tables.deltas, quarantine).clean
    combined_df = quarantine.read().unionByName(clean_df, allowMissingColumns=True)
    return combined_df.select(*RECORD_COLUMNS, BATCH, "reject_reason", "quality_flag")


def quarantine_append_rerun(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate all batches twice, idempotently appending rejects to the existing quarantine, and return its rows."""
    tables = Tables(spark, data_dir)
    quarantine = create_scratch_lake(tables).quarantine
    quarantine.append(tables.rejects)
    for _attempt in range(2):
        validate_hard(tables.deltas, scope="row").store_rejects(quarantine)
    return quarantine.read()


def quarantine_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per distinct record and violated hard rule, including records in blocked batches."""
    return extract_rejects(findings(Tables(spark, data_dir).deltas, hard_rules()))


def hard_gate_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each batch's rule violation counts, its reject rate, and whether the quality gate blocks it."""
    rules = hard_rules()
    return gate_metrics(
        findings(Tables(spark, data_dir).deltas, rules), rules
    ).withColumnsRenamed(
        {
            "NULL_PARTY_KEY": "null_key_rows",
            "INVALID_SOURCE_UPDATED_AT": "invalid_time_rows",
            "NULL_IS_DELETED": "null_deleted_rows",
        }
    )


def clean_rows_row_scope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every delta that passes the hard rules, even if other rows for the same party are rejected."""
    return filter_valid_rows(Tables(spark, data_dir).deltas, hard_rules())


def rows_lost_with_rejected_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find parties whose valid rows are neither merged nor quarantined because a row with their key was rejected."""
    return valid_rows_dropped_by_key(Tables(spark, data_dir).deltas, hard_rules())


def soft_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Send and return alerts for batches that exceed the unknown-country or missing-name threshold."""
    return (
        raise_alerts(Tables(spark, data_dir).deltas, soft_rules())
        .filter("raised")
        .drop("raised")
    )


def rule_suite_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate every hard and soft rule against each batch."""
    return compute_rule_results(
        Tables(spark, data_dir).deltas, [*hard_rules(), *soft_rules()]
    )
