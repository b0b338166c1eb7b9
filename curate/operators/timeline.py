"""Per-batch merge metrics, computed for all batches in one pass instead of replaying each merge.

Rows for a hot key are pre-aggregated to a few per batch so that no window processes all of them, and
unpartitioned windows process one row per day. The curated table is treated as a batch with a null date,
which sorts before all other batches.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from curate.defaults import MAX_REJECT_RATIO, ROWS_PER_SORTING_TASK
from curate.functions.compare import any_of, sum_where, version
from curate.operators.gate import findings, gate_metrics
from curate.operators.joins import salted_join
from curate.operators.latest import latest_per_key
from curate.operators.merge import combine, fill_ingested_at
from curate.operators.rules import Rule, violates_any
from curate.operators.skew import measure_skew
from curate.schema import BATCH, KEY, RECORD_COLUMNS, VERSION_ORDER
from curate.session import shuffle_partitions

_CURATED_DAY_SENTINEL = -(2**31)


def count_new_and_known_keys(deltas: DataFrame, curated: DataFrame) -> DataFrame:
    """Count each batch's new keys, its previously known keys, and the known keys absent from it."""
    batch_keys = combine(curated.select(KEY), deltas.select(KEY, BATCH)).distinct()
    is_new = F.isnotnull(KEY) & (
        F.row_number().over(Window.partitionBy(KEY).orderBy(BATCH)) == 1
    )
    batch_counts = (
        batch_keys.withColumn("is_new", is_new)
        .groupBy(BATCH)
        .agg(F.count(KEY).alias("batch_keys"), F.count_if("is_new").alias("new_keys"))
        .withColumn("known_keys_after", _running_total("new_keys"))
    )
    return batch_counts.dropna(subset=[BATCH]).select(
        BATCH,
        "batch_keys",
        "new_keys",
        (F.col("batch_keys") - F.col("new_keys")).alias("updated_keys"),
        (F.col("known_keys_after") - F.col("batch_keys")).alias("untouched_keys"),
        "known_keys_after",
    )


def measure_staleness(deltas: DataFrame, curated: DataFrame) -> DataFrame:
    """Count each batch's rows by how they compare with their key's latest update time before that batch."""
    updates = deltas.select(KEY, "source_updated_at", BATCH).dropna()
    high_watermarks = (
        combine(curated.select(KEY, "source_updated_at").dropna(), updates)
        .groupBy(KEY, BATCH)
        .agg(F.max("source_updated_at").alias("latest"))
        .select(
            KEY, BATCH, F.max("latest").over(_prior_batches_window()).alias("known")
        )
        .dropna()
    )
    updated_at = F.col("source_updated_at")
    high_watermark = F.col("known")
    return (
        salted_join(updates, high_watermarks, [KEY, BATCH], "left")
        .groupBy(BATCH)
        .agg(
            F.count("*").alias("compared_rows"),
            F.count_if(high_watermark.isNull()).alias("first_seen_rows"),
            F.count_if(updated_at > high_watermark).alias("newer_rows"),
            F.count_if(updated_at == high_watermark).alias("same_rows"),
            F.count_if(updated_at < high_watermark).alias("stale_rows"),
            F.count_distinct(F.when(updated_at < high_watermark, F.col(KEY))).alias(
                "stale_keys"
            ),
        )
    )


def counts_after_each_merge(
    deltas: DataFrame, curated: DataFrame, rows_per_task: int = ROWS_PER_SORTING_TASK
) -> DataFrame:
    """Return, per batch, the curated table's counts after merging that batch and all earlier ones.

    A record is counted from the first batch that contains it until a newer version of its party arrives. Finding
    both bounds takes one sort by party, partitioned so that each task gets about ``rows_per_task`` rows or fewer.
    """
    records = combine(curated, fill_ingested_at(deltas)).select(
        *RECORD_COLUMNS, _batch_day_number()
    )
    skew = measure_skew(records, [KEY])
    candidates = records.filter(~skew.is_hot([KEY])).withColumn(
        "records", F.lit(None).cast("long")
    )
    if skew.hot_slots:
        candidates = combine(
            candidates, _count_candidate_versions(records.filter(skew.is_hot([KEY])))
        )
    num_partitions = max(
        shuffle_partitions(records.sparkSession),
        math.ceil(skew.total_rows / rows_per_task),
    )
    intervals = _compute_validity_intervals(candidates.repartition(num_partitions, KEY))

    start_event = F.struct("day", "records", "is_new_key")
    end_event = F.struct(
        F.col("replaced_on").alias("day"),
        (-F.col("records")).alias("records"),
        F.lit(False).alias("is_new_key"),
    )
    count_changes = intervals.select(
        "is_deleted", F.inline(F.array(start_event, end_event))
    ).dropna(subset=["day"])

    deleted = F.col("is_deleted")
    statuses = {
        "active_records": ~deleted,
        "soft_deleted_records": deleted,
        "undecided_records": deleted.isNull(),
    }
    changes_with_batches = combine(
        count_changes, deltas.select(BATCH, _batch_day_number())
    )
    totals = (
        changes_with_batches.groupBy("day")
        .agg(
            F.max(BATCH).alias(BATCH),
            F.count_if("is_new_key").alias("curated_unique_keys"),
            *(
                sum_where(condition, "records").alias(name)
                for name, condition in statuses.items()
            ),
        )
        .withColumns(
            {name: _running_total(name) for name in ("curated_unique_keys", *statuses)}
        )
        .withColumn("curated_total", sum(map(F.col, statuses)))
        .withColumn(
            "curated_anomalies", F.col("curated_total") - F.col("curated_unique_keys")
        )
    )
    return totals.dropna(subset=[BATCH]).select(
        BATCH, "curated_total", "curated_unique_keys", "curated_anomalies", *statuses
    )


def reconcile_row_counts(
    deltas: DataFrame,
    curated: DataFrame,
    rules: Sequence[Rule],
    threshold: float = MAX_REJECT_RATIO,
) -> DataFrame:
    """Count each batch's rows by validation and merge outcome. The five categories sum to ``raw_total``."""
    flagged_deltas = fill_ingested_at(deltas).withColumn("is_bad", violates_any(rules))
    party_stats = (
        combine(curated, flagged_deltas)
        .groupBy(KEY, BATCH, *VERSION_ORDER)
        .agg(F.count("*").alias("rows"), F.count_if("is_bad").alias("bad_rows"))
        .groupBy(KEY, BATCH)
        .agg(
            F.sum("rows").alias("party_rows"),
            F.sum("bad_rows").alias("bad_rows"),
            F.max(F.struct(version().alias("version"), "rows")).alias("latest"),
        )
    )

    # The list of blocked batches has at most one entry per day.
    batch_metrics = gate_metrics(findings(deltas, rules), rules, threshold)
    blocked_batches = batch_metrics.filter("blocked").agg(F.collect_set(BATCH)).scalar()
    is_blocked = F.col("blocked")
    is_accepted = ~is_blocked & (F.col("bad_rows") == 0)
    current_version = F.max(F.when(is_accepted, F.col("latest.version"))).over(
        Window.partitionBy(KEY)
    )
    outcomes = party_stats.withColumn(
        "blocked", F.array_contains(blocked_batches, F.col(BATCH)).eqNullSafe(True)
    )
    outcomes = outcomes.withColumn(
        "wins", is_accepted & (F.col("latest.version") == current_version)
    )

    current_rows = sum_where(F.col("wins"), "latest.rows")
    valid_rows = F.col("party_rows") - F.col("bad_rows")
    return (
        outcomes.dropna(subset=[BATCH])
        .groupBy(BATCH)
        .agg(
            F.sum("party_rows").alias("raw_total"),
            sum_where(is_blocked, "party_rows").alias("blocked_rows"),
            sum_where(~is_blocked, "bad_rows").alias("rejected_rows"),
            sum_where(~is_blocked & ~is_accepted, valid_rows).alias(
                "dropped_with_key_rows"
            ),
            (sum_where(is_accepted, "party_rows") - current_rows).alias(
                "superseded_rows"
            ),
            current_rows.alias("current_rows"),
        )
    )


def _batch_day_number() -> Column:
    """Return the batch date as a non-null day number, so that ``min`` does not skip curated rows."""
    return F.coalesce(
        F.unix_date(F.col(BATCH).cast("date")), F.lit(_CURATED_DAY_SENTINEL)
    ).alias("day")


def _count_candidate_versions(df: DataFrame) -> DataFrame:
    """Return each party's latest version per day, with its count of new ``records`` per deletion flag."""
    return (
        latest_per_key(df, [KEY, "day"], ties="keep")
        .groupBy(*RECORD_COLUMNS)
        .agg(F.min("day").alias("day"))
        .groupBy(KEY, "day", *VERSION_ORDER, "is_deleted")
        .agg(F.count("*").alias("records"))
    )


def _compute_validity_intervals(candidates: DataFrame) -> DataFrame:
    """Return the candidates that become current on their ``day``, each with its ``replaced_on`` day, if any.

    A candidate with a null ``records`` count is a single record, counted unless it duplicates an earlier one.
    All windows share the same ordering, so each task needs one sort and no hash table of its rows.
    """
    value_columns = [
        name for name in RECORD_COLUMNS if name not in (KEY, *VERSION_ORDER)
    ]
    newest_first = Window.partitionBy(KEY).orderBy(
        *map(F.desc, VERSION_ORDER), *value_columns, "day"
    )

    def differs_from_previous(columns: Sequence[str]) -> Column:
        return any_of(
            ~F.lag(name).over(newest_first).eqNullSafe(F.col(name)) for name in columns
        )

    def window_min(column: Column, frame_end: int) -> Column:
        return F.min(column).over(
            newest_first.rowsBetween(Window.unboundedPreceding, frame_end)
        )

    day = F.col("day")
    min_preceding_day = window_min(day, -1)
    first_seen_day = window_min(day, Window.unboundedFollowing)
    is_version_start = min_preceding_day.isNull() | differs_from_previous(VERSION_ORDER)
    annotated = candidates.withColumns(
        {
            "records": F.coalesce(
                "records",
                (is_version_start | differs_from_previous(value_columns)).cast("long"),
            ),
            "is_new_key": F.isnotnull(KEY)
            & (day == first_seen_day)
            & ~day.eqNullSafe(min_preceding_day),
            "replaced_on": F.when(is_version_start, min_preceding_day),
        }
    )
    # Only a version's first row is preceded solely by newer versions, so propagate its replaced_on to tied rows.
    replaced_on = F.col("replaced_on")
    intervals = annotated.withColumn(
        "replaced_on", window_min(replaced_on, Window.currentRow)
    )
    return intervals.filter(replaced_on.isNull() | (day < replaced_on))


def _prior_batches_window() -> WindowSpec:
    return (
        Window.partitionBy(KEY)
        .orderBy(BATCH)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _running_total(column: str) -> Column:
    return F.sum(column).over(
        Window.orderBy(BATCH).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
