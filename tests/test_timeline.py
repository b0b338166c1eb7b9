"""Tests for the curated table counts after each merge and the per-task memory use of their query plan."""

import re

import pytest

from curate.operators.skew import MIN_HOT_ROWS
from curate.operators.timeline import counts_after_each_merge
from curate.schema import RECORD_SCHEMA
from tests.support import (
    DAY_1,
    DAY_2,
    DAY_3,
    collect_multiset,
    delta,
    final_plan,
    make_df,
    valid_deltas,
)


def test_non_skewed_keys_are_sorted_once_without_hash_aggregation(spark):
    curated = make_df(spark, valid_deltas(20), RECORD_SCHEMA)
    plan = final_plan(
        counts_after_each_merge(make_df(spark, valid_deltas(50)), curated)
    )
    assert re.findall(r"(Sort|HashAggregate|Exchange)\W.*party_key", plan) == [
        "Sort",
        "Exchange",
    ]


@pytest.mark.parametrize(("parties", "tasks"), [(10, 8), (100, 10), (300, 30)])
def test_shuffle_partition_count_scales_with_row_count(spark, parties, tasks):
    deltas = make_df(spark, valid_deltas(parties))
    curated = make_df(spark, [], RECORD_SCHEMA)
    counts = counts_after_each_merge(deltas, curated, rows_per_task=10)
    assert re.findall(
        r"hashpartitioning\(party_key#\d+, (\d+)\)", final_plan(counts)
    ) == [str(tasks)]
    assert collect_multiset(counts) == {(DAY_1, parties, parties, 0, parties, 0, 0): 1}


@pytest.mark.parametrize("copies", [1, MIN_HOT_ROWS], ids=["ordinary", "hot"])
def test_record_is_counted_once_from_first_batch_until_superseded(spark, copies):
    old_timestamp = "2024-02-01"
    new_timestamp = "2024-02-02"
    curated = [delta("A", old_timestamp), delta("B", new_timestamp), {}]
    deltas = [
        delta("A", old_timestamp),
        delta("A", old_timestamp, is_deleted=True),
        delta("B", old_timestamp),
        delta("A", old_timestamp, is_deleted=True, batch_date=DAY_2),
        delta("A", old_timestamp, name=None, batch_date=DAY_2),
        delta("C", None, batch_date=DAY_2),
        delta("A", old_timestamp, name="Twin", batch_date=DAY_3),
        delta("A", new_timestamp, is_deleted=True, batch_date=DAY_3),
        delta(None, old_timestamp, batch_date=DAY_3),
    ]
    counts = counts_after_each_merge(
        make_df(spark, deltas * copies), make_df(spark, curated, RECORD_SCHEMA)
    )
    assert sorted(collect_multiset(counts).elements()) == [
        (DAY_1, 4, 2, 2, 2, 1, 1),
        (DAY_2, 6, 3, 3, 4, 1, 1),
        (DAY_3, 4, 3, 1, 3, 1, 0),
    ]
