"""Batch validation: the hard-rule quality gate, quarantine, quality flags and alerts."""

from __future__ import annotations

import logging
from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import date
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curate.defaults import ALLOWED_COUNTRIES, MAX_REJECT_RATIO
from curate.notices import Notice, Notify, log_notice
from curate.operators.gate import (
    findings,
    gate_metrics,
    extract_rejects,
    drop_rejected_keys,
)
from curate.operators.rules import (
    Rule,
    evaluate_alerts,
    hard_rules,
    filter_valid_rows,
    soft_rules,
    with_quality_flag,
)
from curate.schema import BATCH, KEY
from curate.sources.local import create_local_df
from curate.storage.quarantine import Quarantine
from curate.storage.scratch import materialize


class BatchBlockedError(RuntimeError):
    """Raised when a batch exceeds the reject threshold, which suggests a problem with the upstream feed."""


@dataclass(frozen=True)
class GateDecision:
    """Quality gate decision for one batch."""

    batch_date: date
    total_rows: int
    reject_count: int
    threshold: float

    @property
    def blocked(self) -> bool:
        """Whether the reject ratio is strictly above the threshold. An empty batch passes."""
        return (
            self.total_rows > 0 and self.reject_count / self.total_rows > self.threshold
        )

    def __str__(self) -> str:
        return f"{self.reject_count} rejects in {self.total_rows} rows; the threshold is {self.threshold:.2%}"


@dataclass(frozen=True)
class ValidationResult:
    """Gate decisions for all batches, plus the valid and rejected rows of the batches that passed."""

    verdicts: tuple[GateDecision, ...]
    clean: DataFrame
    rejects: DataFrame

    @property
    def blocked(self) -> list[GateDecision]:
        """Gate decisions for the blocked batches."""
        return [decision for decision in self.verdicts if decision.blocked]

    def raise_if_blocked(self) -> None:
        """Raise :class:`BatchBlockedError` if any batch is blocked, for all-or-nothing loads."""
        if self.blocked:
            raise BatchBlockedError(
                "; ".join(f"batch {d.batch_date} is blocked: {d}" for d in self.blocked)
            )

    def store_rejects(self, quarantine: Quarantine) -> None:
        """Quarantine the rejected rows, skipping batches that are blocked or have no rejects."""
        batch_dates = [
            d.batch_date for d in self.verdicts if d.reject_count and not d.blocked
        ]
        quarantine.add_missing(self.rejects, batch_dates)


def validate_hard(
    deltas: DataFrame,
    rules: Sequence[Rule] | None = None,
    *,
    threshold: float = MAX_REJECT_RATIO,
    gate_on: Literal["reject_count", "bad_rows"] = "reject_count",
    scope: Literal["key", "row"] = "key",
    key: str = KEY,
    malformed_lines: Mapping[date, int] | None = None,
    notify: Notify = log_notice,
) -> ValidationResult:
    """Apply the hard rules and quality gate to each batch of ``deltas`` independently, in a single scan.

    A blocked batch is reported as an error and yields no rows; other batches are unaffected. ``gate_on`` selects
    the metric from :func:`curate.operators.gate.gate_metrics` to compare with the threshold. With ``scope="key"``,
    rows that share a key and batch with a reject are also dropped; with ``"row"``, only the reject is dropped.
    ``malformed_lines`` holds per-batch counts of lines removed earlier; each counts as both a row and a reject.
    """
    if scope not in ("key", "row"):
        raise ValueError(f"scope must be 'key' or 'row', not {scope!r}")
    rules = hard_rules() if rules is None else rules
    findings_df = materialize(findings(deltas, rules), "findings")
    row_counts = Counter(malformed_lines)
    reject_counts = Counter(malformed_lines)
    for metrics in (
        gate_metrics(findings_df, rules).select(BATCH, "total_rows", gate_on).collect()
    ):
        row_counts[metrics[BATCH]] += metrics.total_rows
        reject_counts[metrics[BATCH]] += metrics[gate_on]
    decisions = tuple(
        GateDecision(day, row_counts[day], reject_counts[day], threshold)
        for day in sorted(row_counts)
    )

    passed_gate = F.col(BATCH).isin(
        [decision.batch_date for decision in decisions if not decision.blocked]
    )
    rejects_df = extract_rejects(findings_df.filter(passed_gate))
    valid_df = filter_valid_rows(deltas.filter(passed_gate), rules)
    if scope == "key":
        valid_df = drop_rejected_keys(valid_df, rejects_df, key)

    validation = ValidationResult(decisions, valid_df, rejects_df)
    for decision in validation.blocked:
        notify(
            Notice("BATCH_BLOCKED", str(decision), decision.batch_date, logging.ERROR)
        )
    return validation


def report_passed(validation: ValidationResult, notify: Notify = log_notice) -> None:
    """Report the valid and rejected row counts for each batch that passed the gate."""
    valid_counts = dict(validation.clean.groupBy(BATCH).count().collect())
    for decision in validation.verdicts:
        if not decision.blocked:
            message = f"{valid_counts.get(decision.batch_date, 0)} rows passed, {decision.reject_count} rejected"
            notify(Notice("BATCH_VALIDATED", message, decision.batch_date))


def raise_alerts(
    df: DataFrame, rules: Sequence[Rule], notify: Notify = log_notice
) -> DataFrame:
    """Send an alert for each batch and rule over its threshold. Return all metrics, whether or not they alerted."""
    alerts_df = evaluate_alerts(df, rules)
    alerts = sorted(alerts_df.collect())
    for alert in alerts:
        if alert.raised:
            notify(
                Notice(
                    alert.alert_code, alert.message, alert.batch_date, logging.WARNING
                )
            )
    return create_local_df(df.sparkSession, alerts, alerts_df.schema)


def validate_soft(
    df: DataFrame,
    allowed_countries: Sequence[str] = ALLOWED_COUNTRIES,
    notify: Notify = log_notice,
) -> DataFrame:
    """Send soft-rule alerts for each batch and return all rows with a ``quality_flag``. Never blocks a load."""
    rules = soft_rules(allowed_countries)
    raise_alerts(df, rules, notify)
    return with_quality_flag(df, rules)


def validate(
    deltas: DataFrame,
    quarantine: Quarantine,
    allowed_countries: Sequence[str] = ALLOWED_COUNTRIES,
    threshold: float = MAX_REJECT_RATIO,
    notify: Notify = log_notice,
) -> ValidationResult:
    """Run full validation: apply the quality gate, quarantine rejects, then flag and alert on the valid rows."""
    validation = validate_hard(deltas, threshold=threshold, notify=notify)
    validation.store_rejects(quarantine)
    return replace(
        validation, clean=validate_soft(validation.clean, allowed_countries, notify)
    )
