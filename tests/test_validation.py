"""Tests for hard validation, soft validation and declarative rule suites."""

import logging
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from curate.jobs.validation import (
    BatchBlockedError,
    report_passed,
    validate,
    validate_hard,
    validate_soft,
)
from curate.operators.gate import findings, extract_rejects, drop_rejected_keys
from curate.operators.rules import (
    Rule,
    Severity,
    hard_rules,
    filter_valid_rows,
    compute_rule_results,
)
from curate.session import using_settings
from tests.support import (
    DAY_1,
    DAY_2,
    collect_multiset,
    codes,
    delta,
    make_df,
    run_sql,
    valid_deltas,
)


def make_batch_with_rejects(reject_count: int, batch_date=DAY_1) -> list[dict]:
    """Build a batch of 100 rows, of which ``reject_count`` have a null ``is_deleted`` flag."""
    invalid_rows = [
        delta(f"bad{index}", is_deleted=None, batch_date=batch_date)
        for index in range(reject_count)
    ]
    return invalid_rows + valid_deltas(100 - reject_count, batch_date=batch_date)


@pytest.mark.parametrize("kind", ["timestamp_ntz", "timestamp"])
def test_source_updated_at_bounds_are_inclusive(spark, kind):
    timestamps = {
        "too early": "1999-12-31 23:59:59.999999",
        "earliest": "2000-01-01",
        "latest": "2024-03-02 06:00",
        "too late": "2024-03-02 06:00:00.000001",
        "missing": None,
    }
    deltas = make_df(spark, [delta(*case) for case in timestamps.items()])
    with using_settings(spark, {"spark.sql.session.timeZone": "UTC"}):
        typed_df = deltas.withColumn(
            "source_updated_at", F.col("source_updated_at").cast(kind)
        )
        assert set(
            collect_multiset(filter_valid_rows(typed_df, hard_rules()), "party_key")
        ) == {"earliest", "latest"}


def test_blocks_only_batches_with_reject_rate_above_five_percent(spark, notices):
    deltas = make_df(
        spark, make_batch_with_rejects(5, DAY_1) + make_batch_with_rejects(6, DAY_2)
    )
    validation = validate_hard(deltas, notify=notices.append)
    report_passed(validation, notices.append)

    assert collect_multiset(validation.clean, "batch_date") == {DAY_1: 95}
    assert collect_multiset(validation.rejects, "batch_date", "reject_reason") == {
        (DAY_1, "NULL_IS_DELETED"): 5
    }
    assert [
        (notice.level, notice.batch_date, notice.message) for notice in notices
    ] == [
        (logging.ERROR, DAY_2, "6 rejects in 100 rows; the threshold is 5.00%"),
        (logging.INFO, DAY_1, "95 rows passed, 5 rejected"),
    ]
    with pytest.raises(
        BatchBlockedError, match="2024-03-02 is blocked: 6 rejects in 100 rows"
    ):
        validation.raise_if_blocked()


@pytest.mark.parametrize(
    ("gate_on", "counted"), [("reject_count", 2), ("bad_rows", 10)]
)
def test_duplicates_violating_two_rules_are_counted_by_configured_metric(
    spark, gate_on, counted
):
    deltas = make_df(spark, [delta(None, is_deleted=None)] * 10 + valid_deltas(90))
    (verdict,) = validate_hard(deltas, gate_on=gate_on).verdicts
    assert (verdict.reject_count, verdict.blocked) == (counted, counted > 5)


@pytest.mark.parametrize(
    ("scope", "days"), [("key", {DAY_2: 1}), ("row", {DAY_1: 1, DAY_2: 1})]
)
def test_reject_scope_controls_whether_rows_with_same_key_are_dropped(
    spark, scope, days
):
    rows = [delta("A", None), delta("A"), delta(None), delta("A", batch_date=DAY_2)]
    assert (
        collect_multiset(
            validate_hard(make_df(spark, rows), threshold=1, scope=scope).clean,
            "batch_date",
        )
        == days
    )


def test_drop_rejected_keys_retains_null_keys(spark):
    deltas = make_df(spark, [delta("A", None), delta("A"), delta(None), delta("B")])
    filtered_df = drop_rejected_keys(
        deltas, extract_rejects(findings(deltas, hard_rules()))
    )
    assert collect_multiset(filtered_df, "party_key") == {None: 1, "B": 1}


def test_soft_rules_alert_and_flag_without_dropping_rows(spark, notices):
    rows = [
        delta("A", country="SG", name=None),
        delta("B", country="JP", name=None),
        delta("C", country="JP", name=""),
    ]
    flagged_df = validate_soft(make_df(spark, rows), ["JP"], notices.append)
    flags = dict(flagged_df.select("party_key", "quality_flag").collect())
    assert flags == {"A": "UNKNOWN_COUNTRY", "B": "MISSING_NAME", "C": None}
    assert codes(notices) == [
        ("SOFT_COUNTRY_ANOMALY", DAY_1),
        ("SOFT_NAME_NULL_HIGH", DAY_1),
    ]


def test_failure_rate_equal_to_threshold_does_not_alert(spark, notices):
    rows = [delta(country=None), *valid_deltas(10, name=None), *valid_deltas(89)]
    validate_soft(make_df(spark, rows), notify=notices.append)
    assert notices == []


def test_full_validation_alerts_only_on_clean_rows(spark, lake, notices):
    rows = [
        delta(f"bad{index}", None, country="XX") for index in range(4)
    ] + valid_deltas(96)
    validate(make_df(spark, rows), lake.quarantine, notify=notices.append)
    assert notices == []
    assert lake.quarantine.root.names() == ["reject_reason=INVALID_SOURCE_UPDATED_AT"]


def test_blocked_and_fully_valid_batches_do_not_write_to_quarantine(spark, lake):
    validate(
        make_df(
            spark, make_batch_with_rejects(6, DAY_1) + make_batch_with_rejects(0, DAY_2)
        ),
        lake.quarantine,
    )
    assert not lake.quarantine.root.exists()


def test_rule_suite_supports_arbitrary_tables(spark, generated_tables):
    orders = spark.read.parquet(str(Path(generated_tables, "orders.parquet")))
    rules = [Rule("TOO_DEAR", F.col("o_totalprice") > 400_000, Severity.SOFT, 0.5)]
    results = compute_rule_results(orders, rules, by=["o_orderstatus"])
    reference_sql = "SELECT o_orderstatus, count(*) FILTER (o_totalprice > 400000) FROM orders GROUP BY ALL"
    assert set(collect_multiset(results, "o_orderstatus", "failed_rows")) == set(
        run_sql(reference_sql, generated_tables)[1]
    )
