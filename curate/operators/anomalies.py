"""Anomaly detection: compare each file with earlier batches to catch feed failures that static rules miss."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from curate.defaults import ALLOWED_COUNTRIES
from curate.functions.compare import any_of, share
from curate.operators.gate import findings, gate_metrics
from curate.operators.rules import hard_rules, soft_rules
from curate.schema import BATCH, KEY, LINEAGE_COLUMNS
from curate.storage.scratch import materialize

ROW_COUNT_SIGNAL = "row_count"

# Columns expected to have many distinct values in a healthy feed.
HIGH_CARDINALITY_COLUMNS = (KEY, "source_updated_at", "name", "dob", "ingested_at")

# Converts median absolute deviation to standard deviation, assuming a normal distribution.
_MAD_TO_STDDEV = 1.4826


@dataclass(frozen=True)
class AnomalyConfig:
    """Lookback window and thresholds for flagging a file as anomalous.

    ``share_tolerance`` is the drift allowed even in a very large file, on the arcsine scale: 0.01 is about
    half a percentage point at a share of 5%. ``size_tolerance`` is the typical spread of log row counts.
    """

    history_batches: int = 28
    min_history_batches: int = 3
    max_score: float = 4.5
    share_tolerance: float = 0.01
    size_tolerance: float = 0.9


def customer_signals() -> dict[str, Column]:
    """Return named row predicates whose match rate per file is stable in a healthy feed."""
    updated_at = F.col("source_updated_at")
    ingested_at = F.col("ingested_at")
    return {
        **{rule.name.lower(): rule.broken for rule in (*hard_rules(), *soft_rules())},
        "irregular_key": ~F.col(KEY).rlike(r"\AP\d{10}\z"),
        "placeholder_name": F.trim("name").isin("", "N/A", "NULL"),
        "non_ascii_name": F.octet_length("name") > F.length("name"),
        "missing_dob": F.isnull("dob"),
        "implausible_dob": (F.col("dob") <= date(1900, 1, 1))
        | (F.col("dob") > F.col(BATCH)),
        "deleted": F.col("is_deleted"),
        "missing_arrival": ingested_at.isNull(),
        "update_at_midnight": updated_at == updated_at.cast("date"),
        "arrived_before_update": ingested_at < updated_at,
        "arrived_before_batch": ingested_at < F.col(BATCH),
        "arrived_a_day_late": ingested_at > updated_at + F.lit(timedelta(days=1)),
        **{
            f"country_{code.lower()}": F.col("country") == code
            for code in ALLOWED_COUNTRIES
        },
    }


def score_signals(counts: DataFrame, config: AnomalyConfig) -> DataFrame:
    """Compute ``observed``, ``expected`` and an anomaly ``score`` for each row of :func:`signal_counts`.

    The expected value is the median of the preceding batches, so a past outage does not distort the baseline
    and no batch is compared with itself or later ones. The score is a z-score whose variance combines the
    sampling noise for the file's size, the spread across preceding batches and the configured tolerance.
    Shares are compared on the arcsine scale, where sampling noise depends only on file size.
    The score is null until there is enough history.
    """
    is_row_count = F.col("signal") == ROW_COUNT_SIGNAL
    observed = F.when(is_row_count, F.col("total_rows")).otherwise(
        F.col("hits") / F.col("total_rows")
    )
    # Anscombe's offsets stabilize the variance for small files and rare signals.
    level = F.when(is_row_count, F.log("total_rows")).otherwise(
        _arcsine_transform(F.col("hits"), F.col("total_rows"))
    )
    share_variance = 1 / (4 * F.col("total_rows") + 2) + config.share_tolerance**2
    variance = F.when(is_row_count, config.size_tolerance**2).otherwise(share_variance)

    baseline = F.col("centre")
    score = (level - baseline) / F.sqrt(variance + F.col("spread") ** 2)
    return counts.join(_compute_baselines(counts, config), [BATCH, "signal"]).select(
        *LINEAGE_COLUMNS,
        "total_rows",
        "history_batches",
        "signal",
        observed.alias("observed"),
        F.when(is_row_count, F.exp(baseline))
        .otherwise(F.sin(baseline) ** 2)
        .alias("expected"),
        F.when(F.col("history_batches") >= config.min_history_batches, score).alias(
            "score"
        ),
    )


def file_anomalies(
    deltas: DataFrame,
    signals: Mapping[str, Column] | None = None,
    config: AnomalyConfig = AnomalyConfig(),
    varied_columns: Sequence[str] = (),
) -> DataFrame:
    """Return one row per delivered file with an ``anomalous`` flag, its anomalous signals and the most extreme one.

    ``missed_by_thresholds`` flags anomalous files in batches that triggered neither the gate nor a soft-rule
    alert. Each of ``varied_columns`` is also checked for a stuck value, as caused by a frozen clock or a
    repeatedly resent record. This check requires a shuffle of the column.
    """
    signals = {
        **(signals or customer_signals()),
        **{rule.name.lower(): rule.broken for rule in soft_rules()},
    }
    counts = materialize(signal_counts(deltas, signals, varied_columns), "signals")
    scored = score_signals(counts, config)
    abs_score = F.abs("score")
    top_signal = F.max(
        F.when(
            abs_score.isNotNull(),
            F.struct(abs_score, "signal", "observed", "expected", "score"),
        )
    )
    anomalous_signals = F.sort_array(
        F.collect_list(F.when(abs_score > config.max_score, F.col("signal")))
    )
    files = scored.groupBy(*LINEAGE_COLUMNS, "total_rows", "history_batches").agg(
        top_signal["signal"].alias("top_signal"),
        *(
            F.round(top_signal[name], 6).alias(name)
            for name in ("observed", "expected", "score")
        ),
        F.nullif(F.array_join(anomalous_signals, ","), F.lit("")).alias(
            "anomalous_signals"
        ),
        (F.size(anomalous_signals) > 0).alias("anomalous"),
    )
    flagged_dates = (
        _batches_over_thresholds(deltas, counts).agg(F.collect_set(BATCH)).scalar()
    )
    return files.withColumn(
        "missed_by_thresholds",
        F.col("anomalous") & ~F.array_contains(flagged_dates, F.col(BATCH)),
    )


def signal_counts(
    deltas: DataFrame, signals: Mapping[str, Column], varied_columns: Sequence[str] = ()
) -> DataFrame:
    """Count ``hits`` per file and ``signal``. ``stuck_<column>`` counts duplicates of the most frequent value."""
    dated_deltas = deltas.filter(F.isnotnull(BATCH))
    files = dated_deltas.groupBy(*LINEAGE_COLUMNS).agg(
        F.count("*").alias("total_rows"),
        F.count("*").alias(ROW_COUNT_SIGNAL),
        *(F.count_if(condition).alias(name) for name, condition in signals.items()),
    )
    counts = files.unpivot([*LINEAGE_COLUMNS, "total_rows"], None, "signal", "hits")
    if not varied_columns:
        return counts
    hashes = (
        F.when(F.isnotnull(name), F.xxhash64(name)).alias(f"stuck_{name}")
        for name in varied_columns
    )
    values = dated_deltas.select(*LINEAGE_COLUMNS, *hashes).unpivot(
        list(LINEAGE_COLUMNS), None, "signal", "value"
    )
    max_duplicates = F.zeroifnull(
        F.max(F.when(F.isnotnull("value"), F.col("count") - 1))
    )
    by_column = (
        values.groupBy(*values.columns).count().groupBy(*LINEAGE_COLUMNS, "signal")
    )
    return counts.unionByName(
        by_column.agg(F.sum("count").alias("total_rows"), max_duplicates.alias("hits"))
    )


def _compute_baselines(counts: DataFrame, config: AnomalyConfig) -> DataFrame:
    """Compute the median and scaled median absolute deviation of the preceding batches, per batch and signal."""
    pooled_level = _arcsine_transform(F.sum("hits"), F.sum("total_rows"))
    level = F.when(
        F.col("signal") == ROW_COUNT_SIGNAL, F.avg(F.log("total_rows"))
    ).otherwise(pooled_level)
    lookback_window = (
        Window.partitionBy("signal")
        .orderBy(BATCH)
        .rowsBetween(-config.history_batches, -1)
    )
    history = (
        counts.groupBy(BATCH, "signal")
        .agg(level.alias("level"))
        .withColumn("levels", F.collect_list("level").over(lookback_window))
        .withColumn("centre", _median(F.col("levels")))
    )
    deviations = F.transform("levels", lambda value: F.abs(value - F.col("centre")))
    spread = _MAD_TO_STDDEV * _median(deviations)
    return history.select(
        BATCH,
        "signal",
        F.size("levels").alias("history_batches"),
        "centre",
        spread.alias("spread"),
    )


def _batches_over_thresholds(deltas: DataFrame, counts: DataFrame) -> DataFrame:
    rules = hard_rules()
    blocked = gate_metrics(findings(deltas, rules), rules).filter("blocked")
    shares = counts.groupBy(BATCH, "signal").agg(
        share(F.sum("hits"), F.sum("total_rows")).alias("share")
    )
    alerts = (
        (F.col("signal") == rule.name.lower()) & (F.col("share") > rule.threshold)
        for rule in soft_rules()
    )
    alerted = shares.filter(any_of(alerts))
    return blocked.select(BATCH).union(alerted.select(BATCH))


def _arcsine_transform(hits: Column, total_rows: Column) -> Column:
    return F.asin(F.sqrt((hits + 0.375) / (total_rows + 0.75)))


def _median(values: Column) -> Column:
    sorted_values = F.sort_array(values)
    count = F.size(values)
    return (
        F.get(sorted_values, F.shiftright(count - 1, 1))
        + F.get(sorted_values, F.shiftright(count, 1))
    ) / 2
