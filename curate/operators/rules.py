"""Declarative data quality rules, evaluated in a single pass.

Hard rules enforce integrity: rows that violate them are rejected. Soft rules monitor quality: rows that violate
them are flagged but still loaded.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime
from enum import Enum

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curate.defaults import (
    ALLOWED_COUNTRIES,
    MIN_UPDATE_TIMESTAMP,
    MAX_MISSING_NAME_RATIO,
    MAX_REJECT_RATIO,
    MAX_UNKNOWN_COUNTRY_RATIO,
)
from curate.functions.clock import AsOf, timestamp_ntz_literal, resolve_as_of
from curate.functions.compare import any_of, percent, share
from curate.schema import BATCH, KEY


class Severity(Enum):
    """Whether a rule violation rejects the row or only flags it."""

    HARD = "HARD"
    SOFT = "SOFT"


@dataclass(frozen=True, eq=False)
class Rule:
    """A data quality rule.

    A row fails if ``condition`` is true. A batch fails if its ratio of failed rows exceeds ``threshold``.
    """

    name: str
    condition: Column
    severity: Severity
    threshold: float
    alert_code: str | None = None

    @property
    def broken(self) -> Column:
        """The violation condition with null coalesced to false, so every row either passes or fails."""
        return F.coalesce(self.condition, F.lit(False))


def is_invalid_update_time(
    as_of: AsOf = None, min_timestamp: datetime = MIN_UPDATE_TIMESTAMP
) -> Column:
    """Return whether the update time is missing, before ``min_timestamp`` or after the run time. Never null."""
    updated_at = F.col("source_updated_at")
    return updated_at.isNull() | ~updated_at.between(
        timestamp_ntz_literal(min_timestamp), resolve_as_of(as_of)
    )


def hard_rules(
    as_of: AsOf = None, min_timestamp: datetime = MIN_UPDATE_TIMESTAMP
) -> list[Rule]:
    """Return the hard rules, which require a non-null key, a valid update time and a non-null deletion flag."""
    return [
        Rule("NULL_PARTY_KEY", F.col(KEY).isNull(), Severity.HARD, MAX_REJECT_RATIO),
        Rule(
            "INVALID_SOURCE_UPDATED_AT",
            is_invalid_update_time(as_of, min_timestamp),
            Severity.HARD,
            MAX_REJECT_RATIO,
        ),
        Rule(
            "NULL_IS_DELETED",
            F.col("is_deleted").isNull(),
            Severity.HARD,
            MAX_REJECT_RATIO,
        ),
    ]


def soft_rules(
    allowed_countries: Sequence[str] = ALLOWED_COUNTRIES,
    max_unknown_country_ratio: float = MAX_UNKNOWN_COUNTRY_RATIO,
    max_missing_name_ratio: float = MAX_MISSING_NAME_RATIO,
) -> list[Rule]:
    """Return the soft rules, which check for an exact match in ``allowed_countries`` and a non-null name."""
    country = F.col("country")
    is_unknown_country = country.isNull() | ~country.isin(list(allowed_countries))
    return [
        Rule(
            "UNKNOWN_COUNTRY",
            is_unknown_country,
            Severity.SOFT,
            max_unknown_country_ratio,
            "SOFT_COUNTRY_ANOMALY",
        ),
        Rule(
            "MISSING_NAME",
            F.col("name").isNull(),
            Severity.SOFT,
            max_missing_name_ratio,
            "SOFT_NAME_NULL_HIGH",
        ),
    ]


def violates_any(rules: Sequence[Rule]) -> Column:
    """Return whether a row violates at least one rule. Never null."""
    return any_of(rule.broken for rule in rules)


def violated_rule_names(rules: Sequence[Rule]) -> list[Column]:
    """Return one column per rule, containing the rule name if the row violates it and null otherwise."""
    return [F.when(rule.condition, rule.name) for rule in rules]


def first_violated_rule(rules: Sequence[Rule]) -> Column:
    """Return the name of the first rule a row violates, or null if it passes all rules."""
    return F.coalesce(*violated_rule_names(rules), F.lit(None).cast("string"))


def filter_valid_rows(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return the rows that pass all rules, evaluating each row independently."""
    return df.filter(~violates_any(rules))


def with_quality_flag(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add a ``quality_flag`` column with the name of the first rule each row violates."""
    return df.withColumn("quality_flag", first_violated_rule(rules))


def compute_rule_results(
    df: DataFrame, rules: Sequence[Rule], by: Sequence[str] = (BATCH,)
) -> DataFrame:
    """Return row counts and a ``passed`` flag per batch and rule. Every rule is evaluated against every row."""
    return _evaluate_rules(df, rules, by).drop("alert_code")


def evaluate_alerts(
    df: DataFrame, rules: Sequence[Rule], by: Sequence[str] = (BATCH,)
) -> DataFrame:
    """Return alert metrics, a message and a ``raised`` flag per batch and rule."""
    message = F.format_string(
        "%s in %.2f%% of rows (%d of %d); the threshold is %.2f%%",
        "rule_name",
        F.zeroifnull(percent(F.col("failed_rows"), F.col("total_rows"))),
        "failed_rows",
        "total_rows",
        100 * F.col("threshold"),
    )
    return _evaluate_rules(df, rules, by).select(
        *by,
        "alert_code",
        F.col("failed_rows").alias("affected_rows"),
        "total_rows",
        F.col("failed_ratio").alias("ratio"),
        "threshold",
        message.alias("message"),
        (~F.col("passed")).alias("raised"),
    )


def _evaluate_rules(
    df: DataFrame, rules: Sequence[Rule], by: Sequence[str]
) -> DataFrame:
    if not rules:
        raise ValueError("at least one rule is needed")
    results = [
        F.struct(
            F.lit(rule.name).alias("rule_name"),
            F.lit(rule.alert_code or rule.name).alias("alert_code"),
            F.lit(rule.severity.value).alias("severity"),
            F.lit(float(rule.threshold)).alias("threshold"),
            F.count("*").alias("total_rows"),
            F.count_if(rule.broken).alias("failed_rows"),
        )
        for rule in rules
    ]
    return (
        df.groupBy(*by)
        .agg(F.array(*results).alias("results"))
        .select(*by, F.inline("results"))
        .withColumn("failed_ratio", F.zeroifnull(share("failed_rows", "total_rows")))
        .withColumn("passed", F.col("failed_ratio") <= F.col("threshold"))
    )
