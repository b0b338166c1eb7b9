"""Deduplication and merging: the latest record per key is kept, regardless of input order or retries."""

from collections import Counter
from functools import reduce
from itertools import permutations
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from curate.jobs.daily import stage_and_merge
from curate.jobs.merging import (
    CuratedCounts,
    merge_deliveries,
    merge_into_folder,
    merge_released,
    merge_with_changes,
    release_quarantined,
)
from curate.jobs.retraction import retract_batches
from curate.operators.history import versions_as_of, build_version_history
from curate.operators.latest import latest_per_key
from curate.operators.merge import merge_into_buckets, merge_latest, fill_ingested_at
from curate.operators.rules import hard_rules
from curate.schema import RECORD_COLUMNS, RECORD_SCHEMA, REJECT_SCHEMA
from curate.storage.buckets import read_buckets
from curate.storage.curated import CuratedTable
from curate.storage.versioned import SnapshotTable
from tests.support import (
    DAY_1,
    DAY_2,
    assert_matches_sql,
    at,
    collect_multiset,
    csv_line,
    write_landing_file,
    delta,
    executed_plans,
    fail,
    final_plan,
    make_df,
    largest_task_share,
    parquet_files,
    valid_deltas,
)

EARLY, LATE = "2024-02-01", "2024-02-02"

records_strategy = st.lists(
    st.builds(
        delta,
        st.sampled_from([None, "A", "a", "B"]),
        st.sampled_from([None, EARLY, LATE]),
        ingested_at=st.sampled_from([None, at(EARLY), at(LATE)]),
        name=st.sampled_from([None, "Jo"]),
    ),
    max_size=12,
)


def records(spark, *rows: dict):
    return make_df(spark, rows, RECORD_SCHEMA)


def expected_latest_records(rows: list[dict]) -> Counter:
    def recency(row: dict) -> tuple:
        return tuple(
            str(row[name] or "") for name in ("source_updated_at", "ingested_at")
        )

    latest = (
        a
        for a in rows
        if not any(
            b["party_key"] == a["party_key"] and recency(b) > recency(a) for b in rows
        )
    )
    return Counter({tuple(row[name] for name in RECORD_COLUMNS) for row in latest})


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(records_strategy, records_strategy)
def test_incremental_merge_with_retry_keeps_only_latest_records(spark, first, second):
    batches = (records(spark, *rows) for rows in (first, second, first))
    assert collect_multiset(reduce(merge_latest, batches)) == expected_latest_records(
        first + second
    )


@pytest.mark.parametrize(
    ("ties", "names"),
    [
        ("keep", {"Al": 2, "Bo": 1}),
        ("distinct", {"Al": 1, "Bo": 1}),
        ("one", {"Bo": 1}),
    ],
)
def test_tie_handling_is_independent_of_input_order(spark, ties, names):
    for order in set(permutations(["Al", "Al", "Bo"])):
        rows = [delta(updated=EARLY, name="Old"), *(delta(name=name) for name in order)]
        assert (
            collect_multiset(latest_per_key(records(spark, *rows), ties=ties), "name")
            == names
        )


@pytest.mark.usefixtures("large_table_plans")
def test_hot_key_keeps_all_tied_rows_without_task_skew(spark):
    tied_rows = [delta(name=f"Twin {i}") for i in range(3000)]
    latest_df = latest_per_key(
        records(spark, delta(updated=EARLY), *tied_rows), ties="keep"
    )
    assert latest_df.count() == 3000
    assert largest_task_share(latest_df) < 0.35


def test_deduplication_supports_custom_key_and_order_columns(spark, generated_tables):
    events_df = spark.read.parquet(str(Path(generated_tables, "events.parquet")))
    sql = "SELECT event_id FROM events QUALIFY rank() OVER (PARTITION BY user_id ORDER BY ts DESC) = 1"
    latest_df = latest_per_key(events_df, ["user_id"], ["ts"], ties="keep")
    assert_matches_sql(latest_df.select("event_id"), sql, generated_tables)


def test_fill_ingested_at_only_fills_nulls(spark):
    filled_df = fill_ingested_at(
        records(spark, delta(ingested_at=None), delta(ingested_at=at(EARLY))),
        as_of=at(LATE),
    )
    assert collect_multiset(filled_df, "ingested_at") == {at(EARLY): 1, at(LATE): 1}


def test_country_change_removes_party_from_old_partition(spark, lake):
    lake.curated.merge(records(spark, delta(updated=EARLY, country="SG")))
    lake.curated.merge(records(spark, delta(updated=LATE, country="MY")))
    assert [folder.names() for folder in lake.curated.data_folders()] == [
        ["country=MY"]
    ]


def test_merge_deliveries_reports_and_exposes_records_by_status(lake, notices):
    lines = [csv_line("live"), csv_line("gone").replace("false", "true"), "undecided"]
    write_landing_file(lake.landing, DAY_1, "part-0.csv", lines)
    assert merge_deliveries(
        lake.landing, lake.curated, notify=notices.append
    ) == CuratedCounts(3, 1, 1, 1)
    assert [notice.message for notice in notices] == [
        "3 records: 1 active, 1 soft-deleted"
    ]
    assert collect_multiset(lake.curated.active(), "party_key") == {"live": 1}
    assert collect_multiset(lake.curated.soft_deleted(), "party_key") == {"gone": 1}


def test_change_feed_is_complete_after_retrying_failed_publish(
    spark, lake, folder, monkeypatch
):
    lake.curated.merge(records(spark, delta("A", EARLY), delta("unchanged")))
    deltas_df = make_df(spark, [delta("A", LATE), delta("B")])
    change_feed = SnapshotTable(folder / "changes")
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(lake.curated, "publish", fail)
        merge_with_changes(deltas_df, lake.curated, change_feed)
    merge_with_changes(deltas_df, lake.curated, change_feed)
    expected = {("A", "REPLACED"), ("A", "UPDATED"), ("B", "INSERTED")}
    assert (
        set(collect_multiset(change_feed.read(), "party_key", "change_type"))
        == expected
    )


def test_change_feed_compares_only_keys_in_batch(spark, lake, folder, monkeypatch):
    lake.curated.merge(records(spark, *valid_deltas(100, updated=EARLY)))
    monkeypatch.setattr(
        "curate.jobs.merging.changes_between",
        lambda old_df, new_df: old_df.union(new_df),
    )
    merge_with_changes(
        make_df(spark, [delta("K1", LATE), delta("B")]),
        lake.curated,
        SnapshotTable(folder / "compared"),
    )
    assert collect_multiset(SnapshotTable(folder / "compared").read(), "party_key") == {
        "K1": 2,
        "B": 1,
    }


def test_bucketed_merge_matches_unbucketed_merge_under_schema_evolution(
    spark, folder, lake
):
    bucketed_table = CuratedTable(folder / "bucketed")
    bucketed_table.rewrite(buckets=8)
    history_df = records(
        spark,
        *valid_deltas(200, updated=EARLY),
        delta(None, country=""),
        delta("", country=None),
    )
    updates_df = records(
        spark, *valid_deltas(100, updated=LATE, country="060"), delta(None)
    ).withColumn("tier", F.lit(1))
    for table in (bucketed_table, lake.curated):
        for batch_df in (history_df, updates_df, history_df):
            table.merge(batch_df)
    assert bucketed_table.current().buckets and not lake.curated.current().buckets
    assert collect_multiset(bucketed_table.read()) == collect_multiset(
        lake.curated.read()
    )


def test_bucket_count_changes_only_on_request_even_with_many_tied_rows(spark, folder):
    table = CuratedTable(folder)
    tied_rows = [delta("K0", name=f"Twin {i}") for i in range(1500)]
    assert table.merge(records(spark, *valid_deltas(170, updated=EARLY))).buckets == 0
    assert table.rewrite(buckets=3).buckets == 3
    for batch in (tied_rows, [delta("K1")]):
        version = table.merge(records(spark, *batch))
        assert (version.buckets, len(version.folders), table.read().count()) == (
            3,
            2,
            1669,
        )
    assert (
        table.rewrite(buckets=5).buckets
        == table.merge(records(spark, delta("K0", "2024-03-02"))).buckets
        == 5
    )
    assert collect_multiset(table.read(), "party_key") == Counter(
        row["party_key"] for row in valid_deltas(170)
    )


@pytest.mark.parametrize("buckets", [0, 4])
def test_upsert_writes_only_deduplicated_batch_and_merges_on_read(spark, lake, buckets):
    history = [*valid_deltas(200, updated=EARLY), delta(None, EARLY)]
    updates = [delta("K1", EARLY, name="Old"), delta("K1", LATE, country="MY")]
    updates += [delta("K2", "2020-01-01"), delta(None, LATE)]
    lake.curated.rewrite(buckets)
    lake.curated.merge(records(spark, *history))
    files_before = parquet_files(lake.curated.root)
    with executed_plans(spark) as plans:
        lake.curated.upsert(records(spark, *updates))
    assert not any("Scan parquet" in plan for plan in plans)
    assert (
        sum(
            pq.read_metadata(path).num_rows
            for path in parquet_files(lake.curated.root) - files_before
        )
        == 3
    )

    assert collect_multiset(lake.curated.read()) == expected_latest_records(
        history + updates
    )
    assert "K1" not in collect_multiset(
        lake.curated.read(only={"country": ["SG"]}), "party_key"
    )
    assert not lake.curated.rewrite().increments
    assert collect_multiset(lake.curated.read()) == expected_latest_records(
        history + updates
    )


def test_merge_deliveries_scans_input_and_history_once(spark, lake):
    (history_folder,) = lake.curated.merge(records(spark, delta("A"))).folders
    write_landing_file(lake.landing, DAY_1, "part-0.csv", [csv_line("B")])
    with executed_plans(spark) as plans:
        merge_deliveries(lake.landing, lake.curated)
    assert (
        sum("Scan text" in plan for plan in plans)
        == sum(history_folder in plan for plan in plans)
        == 1
    )


def test_merge_into_folder_stays_compatible_with_external_readers(spark, folder):
    countries = ["SG", "sg", "060", "N/A", None]
    shared_folder = folder / "customer"
    history_df = records(
        spark, *(delta(str(country), EARLY, country=country) for country in countries)
    )
    history_df.withColumn("email", F.lit("a@example.com")).write.partitionBy(
        "country"
    ).parquet(shared_folder.path)
    for _attempt in range(2):
        merge_into_folder(
            make_df(spark, [delta("SG", country=""), delta("SG", country=None)]),
            shared_folder,
        )

    merged_df = spark.read.parquet(shared_folder.path)
    assert set(merged_df.columns) == {*RECORD_COLUMNS, "email"}
    unchanged = [(str(country), country, "a@example.com") for country in countries[1:]]
    assert collect_multiset(merged_df, "party_key", "country", "email") == Counter(
        [("SG", None, None), *unchanged]
    )


def test_retraction_persists_across_reruns_and_keeps_staged_rows(spark, lake, folder):
    records(spark, delta("A", "2020-01-01", name="first")).write.parquet(
        (folder / "history").path
    )
    lake.curated.adopt(folder / "history")
    rows = [
        delta("A", EARLY, name="second"),
        delta("B", name="only"),
        delta("A", name="third", batch_date=DAY_2),
    ]
    lake.staging.replace(make_df(spark, rows))
    stage_and_merge(lake, DAY_1, DAY_2)

    def retract_and_get_corrections(batch_date) -> set:
        retract_batches(lake, SnapshotTable(folder / "corrections"), batch_date)
        return set(
            collect_multiset(
                SnapshotTable(folder / "corrections").read(), "name", "correction"
            )
        )

    assert retract_and_get_corrections(DAY_1) == {("only", "REMOVED")}
    assert retract_and_get_corrections(DAY_2) == {
        ("third", "REMOVED"),
        ("first", "RESTORED"),
    }
    assert retract_and_get_corrections(DAY_2) == set()
    stage_and_merge(lake, DAY_1, DAY_2)
    assert (
        collect_multiset(lake.curated.read(), "name") == {"first": 1}
        and lake.staging.read().count() == 3
    )


def test_retraction_keeps_unstaged_updates_and_does_not_restore_rejects(
    spark, lake, folder
):
    lake.staging.replace(
        make_df(
            spark, [delta("A"), delta("B"), delta("B", "2099-01-01", batch_date=DAY_2)]
        )
    )
    lake.curated.merge(
        records(spark, delta("A", "2024-03-02", name="unstaged"), delta("B"))
    )
    retract_batches(
        lake, SnapshotTable(folder / "corrections"), DAY_1, rules=hard_rules()
    )
    assert collect_multiset(lake.curated.read(), "name") == {"unstaged": 1}


def test_bucketed_merge_shuffles_only_incoming_records(spark, folder):
    table = CuratedTable(folder)
    table.merge(records(spark, *valid_deltas(200)))
    version = table.rewrite(buckets=8)
    with read_buckets(
        *table.data_folders(), table.layout, version.schema, version.buckets
    ) as history_df:
        plan = final_plan(
            merge_into_buckets(
                history_df, records(spark, *valid_deltas(20)), version.buckets
            )
        )
    above_union, _, below_union = plan.partition("Union")
    assert "Bucketed: true" in below_union
    assert "Exchange" not in above_union + below_union.partition("LocalTableScan")[2]


def test_future_dated_record_is_released_from_quarantine_when_due(spark, lake, folder):
    rejects = [
        delta("due", "2024-03-05", ingested_at=None),
        delta("not yet", "2024-04-01"),
        delta(is_deleted=None),
    ]
    lake.quarantine.append(
        make_df(
            spark, [{**row, "reject_reason": "ANY"} for row in rejects], REJECT_SCHEMA
        )
    )
    released_table = SnapshotTable(folder / "released")
    release_quarantined(
        lake.quarantine.read(),
        lake.curated.read(),
        released_table,
        as_of=at("2024-03-05"),
    )
    assert collect_multiset(
        released_table.read(), "party_key", "newer_than_curated"
    ) == {("due", True): 1}
    assert lake.quarantine.read().count() == 3

    merge_released(released_table, lake.curated)
    assert collect_multiset(lake.curated.read()) == expected_latest_records(
        [delta("due", "2024-03-05", ingested_at=at("2024-03-02 06:00"))]
    )


def test_version_validity_interval_includes_start_and_excludes_end(spark):
    history_df = build_version_history(
        records(spark, delta(updated=EARLY), delta(updated=LATE))
    )
    timestamps = ("2024-01-31", EARLY, "2024-02-01 23:59:59", LATE)
    assert [
        list(collect_multiset(versions_as_of(history_df, at(ts)), "version_no"))
        for ts in timestamps
    ] == [[], [1], [1], [2]]
