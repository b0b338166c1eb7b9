"""Check sketch estimates against exact results, within their documented error bounds."""

import math

import pytest

from curate.operators.sketches import estimate_hot_keys, estimate_distinct_keys
from curate.plans import audits_sql, profiling
from curate.sources.tables import Tables
from tests.support import collect_multiset, run_sql


def test_distinct_key_estimates_are_within_five_percent(spark, any_tables):
    sql = f"SELECT batch_date, batch_keys, known_keys_after FROM ({audits_sql.NEW_AND_KNOWN_KEY_COUNTS})"
    expected = {
        day: pytest.approx(counts, rel=0.05, abs=2)
        for day, *counts in run_sql(sql, any_tables)[1]
    }
    estimates = profiling.approx_unique_keys(spark, any_tables).collect()
    assert {
        row.batch_date: [row.batch_keys, row.known_keys] for row in estimates
    } == expected
    totals = run_sql(
        "SELECT batch_date, count(*) FROM customer_deltas GROUP BY ALL", any_tables
    )[1]
    assert {row.batch_date: row.raw_total for row in estimates} == dict(totals)


def test_distinct_key_estimates_ignore_duplicates_and_row_order(
    spark, generated_tables
):
    tables = Tables(spark, generated_tables)
    baseline, with_duplicates = (
        collect_multiset(
            estimate_distinct_keys(deltas_df, tables.curated),
            "batch_date",
            "batch_keys",
            "known_keys",
        )
        for deltas_df in (
            tables.deltas,
            tables.deltas.union(tables.deltas).repartition(7),
        )
    )
    assert baseline == with_duplicates


def test_detects_all_hot_keys_and_excludes_infrequent_keys(spark, any_tables):
    sql = "SELECT party_key, count(*) FROM customer_deltas WHERE party_key IS NOT NULL GROUP BY ALL"
    exact_counts = dict(run_sql(sql, any_tables)[1])
    total = sum(exact_counts.values())
    hot_keys = profiling.approx_hot_keys(spark, any_tables).collect()

    assert {key for key, count in exact_counts.items() if count >= 0.002 * total} <= {
        row.party_key for row in hot_keys
    }
    for row in hot_keys:
        assert row.keyed_rows == total
        assert exact_counts[row.party_key] >= 0.001 * total
        assert abs(row.estimated_rows - exact_counts[row.party_key]) <= math.ceil(
            0.001 * total
        )


def test_detects_keys_at_threshold_when_cardinality_exceeds_sketch_capacity(spark):
    keys_df = spark.range(0, 200_000, 1, 16).selectExpr(
        "string(if(id % 500 < 100, id % 500, id)) AS party_key"
    )
    assert set(collect_multiset(estimate_hot_keys(keys_df), "party_key")) == {
        str(i) for i in range(100)
    }


def test_lag_percentile_rank_error_is_within_half_a_percent(spark, any_tables):
    sql = """
        SELECT batch_date, list_sort(list(floor((epoch_us(ingested_at) - epoch_us(source_updated_at)) / 1e6)))
        FROM customer_deltas WHERE ingested_at IS NOT NULL AND source_updated_at IS NOT NULL GROUP BY ALL
    """
    exact_lags = dict(run_sql(sql, any_tables)[1])
    estimates = profiling.approx_arrival_lag(spark, any_tables).collect()

    assert {row.batch_date: row.measured_rows for row in estimates} == {
        day: len(lags) for day, lags in exact_lags.items()
    }
    for row in estimates:
        lags = exact_lags[row.batch_date]
        for percentile in (50, 90, 99):
            min_rank = max(math.floor((percentile - 0.5) * len(lags) / 100), 1)
            max_rank = math.ceil((percentile + 0.5) * len(lags) / 100)
            assert lags[min_rank - 1] <= row[f"lag_p{percentile}"] <= lags[max_rank - 1]
