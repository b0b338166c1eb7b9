"""Data quality gate: reject records that violate hard rules and block batches with too many rejects."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curate.defaults import MAX_BROADCAST_KEY_BYTES, MAX_REJECT_RATIO
from curate.functions.compare import share, sum_where
from curate.operators.joins import lookup_join
from curate.operators.rules import Rule, violates_any, violated_rule_names
from curate.schema import BATCH, KEY, LINEAGE_COLUMNS


def findings(deltas: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Validate ``deltas`` in a single scan and return ``batch_date, record, reasons, copies``.

    Each distinct invalid record in a batch gets one row listing the rules it violates. A batch's valid rows
    are aggregated into one row with a null record, which reduces them before the shuffle.
    """
    record = F.struct(*(name for name in deltas.columns if name not in LINEAGE_COLUMNS))
    violation = F.when(
        violates_any(rules),
        F.struct(
            record.alias("record"), F.array(*violated_rule_names(rules)).alias("names")
        ),
    )
    counts = deltas.groupBy(BATCH, violation.alias("bad")).agg(
        F.count("*").alias("copies")
    )
    return counts.select(
        BATCH, "bad.record", F.array_compact("bad.names").alias("reasons"), "copies"
    )


def gate_metrics(
    findings_df: DataFrame, rules: Sequence[Rule], threshold: float = MAX_REJECT_RATIO
) -> DataFrame:
    """Return each batch's row counts and ``blocked`` flag, with a violation count column named after each rule.

    A batch is blocked if ``reject_count``, the number of rows it would quarantine, divided by its total rows
    is strictly above ``threshold``. Unlike ``reject_count``, ``bad_rows`` includes duplicates and counts each
    row once, regardless of how many rules it violates.
    """
    is_invalid = F.isnotnull("record")
    counts = findings_df.groupBy(BATCH).agg(
        F.sum("copies").alias("total_rows"),
        *(
            sum_where(F.array_contains("reasons", rule.name), "copies").alias(rule.name)
            for rule in rules
        ),
        sum_where(is_invalid, "copies").alias("bad_rows"),
        sum_where(is_invalid, F.size("reasons")).alias("reject_count"),
    )
    ratio = share("reject_count", "total_rows")
    return counts.withColumns({"reject_ratio": ratio, "blocked": ratio > threshold})


def extract_rejects(findings_df: DataFrame) -> DataFrame:
    """Return one row per distinct batch, record and violated rule, with the rule name in ``reject_reason``."""
    return findings_df.select(
        "record.*", BATCH, F.explode("reasons").alias("reject_reason")
    )


def drop_rejected_keys(
    deltas: DataFrame,
    rejects: DataFrame,
    key: str = KEY,
    max_broadcast_bytes: int = MAX_BROADCAST_KEY_BYTES,
) -> DataFrame:
    """Drop rows whose key has a reject in the same batch.

    Null keys never match in the anti join, so those rows are kept. Filter out invalid rows first to remove them.
    """
    rejected_keys = rejects.select(key, BATCH).dropna().distinct()
    return lookup_join(
        deltas, rejected_keys, [key, BATCH], "left_anti", max_broadcast_bytes
    )


def valid_rows_dropped_by_key(deltas: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return the parties in each batch whose valid rows are dropped because another of their rows is rejected."""
    is_invalid = violates_any(rules)
    return (
        deltas.dropna(subset=[KEY])
        .groupBy(BATCH, KEY)
        .agg(
            F.count_if(is_invalid).alias("bad_rows"),
            F.count_if(~is_invalid).alias("lost_rows"),
            F.max(F.when(~is_invalid, F.col("source_updated_at"))).alias(
                "latest_lost_update"
            ),
        )
        .filter("bad_rows > 0 AND lost_rows > 0")
    )
