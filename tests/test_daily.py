"""Tests for the daily job's outputs, notifications and recovery from a failure at any step."""

import os

import pytest

from curate.jobs.daily import STEPS, run_daily, stage_and_merge
from curate.jobs.staging import (
    StagingStatus,
    stage,
    stage_deliveries,
    stage_well_formed,
)
from curate.operators.deliveries import find_late_files
from tests.support import (
    DAY_1,
    DAY_2,
    DAY_3,
    at,
    collect_multiset,
    codes,
    csv_line,
    write_landing_file,
    fail,
    parquet_files,
    valid_lines,
)


def deliver_with_one_reject(lake, batch_date=DAY_1) -> None:
    write_landing_file(
        lake.landing,
        batch_date,
        "part-0.csv",
        [csv_line("K0", updated=""), *valid_lines(30)],
    )


def latest_steps(lake) -> set[tuple]:
    return set(
        collect_multiset(
            lake.ledger.latest(), "batch_date", "step", "status", "item_count"
        )
    )


def test_missing_or_blocked_batch_writes_no_data_and_does_not_block_others(
    lake, notices
):
    write_landing_file(
        lake.landing, DAY_2, "part-0.csv", [csv_line("blocked"), csv_line("")]
    )
    deliver_with_one_reject(lake, DAY_3)
    write_landing_file(
        lake.landing, DAY_3, "part-1.csv", [csv_line("abroad", country="XX")]
    )
    run_daily(lake, DAY_1, DAY_2, DAY_3, notify=notices.append)

    assert collect_multiset(lake.quarantine.read(), "batch_date", "party_key") == {
        (DAY_3, "K0"): 1
    }
    assert lake.staging.batch_dates() == lake.markers.marked() == {DAY_3}
    assert collect_multiset(lake.curated.read(), "ingested_at") == {
        at("2024-03-04 06:00"): 30
    }
    assert codes(notices) == [
        ("BATCH_BLOCKED", DAY_2),
        ("SOFT_COUNTRY_ANOMALY", DAY_3),
        ("RUN_FAILED", DAY_1),
        ("RUN_FAILED", DAY_2),
        ("RUN_SUCCEEDED", DAY_3),
    ]


def test_curated_table_is_untouched_when_no_batch_passes(lake):
    write_landing_file(lake.landing, DAY_2, "part-0.csv", [csv_line("")])
    run_daily(lake, DAY_1, DAY_2)
    stage_and_merge(lake, DAY_1)
    assert not any(
        layer.root.exists()
        for layer in (lake.staging, lake.markers, lake.quarantine, lake.curated)
    )


@pytest.mark.parametrize(
    ("layer", "step"),
    [("staging", "publish"), ("markers", "mark"), ("curated", "publish")],
)
def test_restart_completes_batch_without_duplicates(
    lake, notices, monkeypatch, layer, step
):
    deliver_with_one_reject(lake)
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(getattr(lake, layer), step, fail)
        run_daily(lake, DAY_1, notify=notices.append)
    assert lake.curated.read().isEmpty()
    assert (DAY_1, "ingest", "FAILED", None) in latest_steps(lake)

    run_daily(lake, DAY_1, notify=notices.append)
    assert [
        table.read().count() for table in (lake.quarantine, lake.staging, lake.curated)
    ] == [1, 29, 29]
    assert (DAY_1, "ingest", "SUCCEEDED", 29) in latest_steps(lake)
    assert lake.ledger.history().count() == 6
    assert codes(notices) == [("RUN_FAILED", DAY_1), ("RUN_SUCCEEDED", DAY_1)]


def test_only_restaging_ingests_late_file_and_clears_late_status(lake):
    early_file = write_landing_file(
        lake.landing, DAY_1, "part-0.csv", [csv_line("early")]
    )
    os.utime(early_file, (86_400, 86_400))
    stage(lake.landing.deltas(), lake.staging, [DAY_1])
    lake.markers.mark(DAY_1, at("2024-03-02 06:10"))
    write_landing_file(lake.landing, DAY_1, "part-1.csv", [csv_line("late")])

    def run_and_get_keys_and_late_files(restage: bool) -> tuple[set, set]:
        run_daily(lake, DAY_1, restage=restage)
        late_files_df = find_late_files(lake.landing.files(), lake.markers.read())
        return set(collect_multiset(lake.curated.read(), "party_key")), set(
            collect_multiset(late_files_df, "file_name")
        )

    assert run_and_get_keys_and_late_files(restage=False) == ({"early"}, {"part-1.csv"})
    assert run_and_get_keys_and_late_files(restage=True) == ({"early", "late"}, set())
    assert lake.staging.read().count() == 2


def test_reports_failure_when_ledger_write_fails(lake, notices, monkeypatch):
    deliver_with_one_reject(lake)
    monkeypatch.setattr(lake.ledger, "append", fail)
    with pytest.raises(OSError):
        run_daily(lake, DAY_1, notify=notices.append)
    assert codes(notices) == [("RUN_FAILED", DAY_1)]


def test_restart_between_staging_and_merge_reuses_staged_data(lake):
    path = write_landing_file(lake.landing, DAY_1, "part-0.csv", valid_lines(3))
    assert stage_deliveries(lake.landing, lake.staging, lake.markers, [DAY_1]) == {
        DAY_1: StagingStatus.STAGED
    }
    staged_files = parquet_files(lake.staging.root)
    path.write_text("")

    assert stage_and_merge(lake, DAY_1) == {DAY_1: StagingStatus.SKIPPED}
    assert parquet_files(lake.staging.root) == staged_files
    assert lake.curated.read().count() == 3


def test_restart_merges_staged_data_and_skips_late_files(lake, notices, monkeypatch):
    write_landing_file(lake.landing, DAY_1, "part-0.csv", valid_lines(30))
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(lake.curated, "publish", fail)
        run_daily(lake, DAY_1)
    os.utime(
        write_landing_file(
            lake.landing,
            DAY_1,
            "part-1.csv",
            [csv_line("", name=name) for name in "abc"],
        ),
        (86_400, 86_400),
    )

    monkeypatch.setattr(lake.landing, "deltas", fail)
    run_daily(lake, DAY_1, notify=notices.append)
    assert lake.curated.read().count() == 30 and not lake.quarantine.root.exists()
    assert codes(notices) == [("LATE_FILES", DAY_1), ("RUN_SUCCEEDED", DAY_1)]
    assert notices[0].message == "not loaded: part-1.csv"
    assert {step[1:] for step in latest_steps(lake)} == set(
        zip(STEPS, ["SUCCEEDED"] * 3, (1, 30, 30))
    )


def test_quarantines_malformed_lines_once_and_stages_valid_lines(lake):
    # The truncated line is synthetic test data.
    write_landing_file(lake.landing, DAY_1, "part-0.csv", [csv_line("A"), "B,2024-03"])
    for _attempt in range(2):
        stage_well_formed(lake.landing, lake.staging, lake.malformed, [DAY_1])
    assert collect_multiset(lake.staging.read(), "party_key") == {"A": 1}
    assert collect_multiset(lake.malformed.read()) == {
        (DAY_1, "part-0.csv", "B,2024-03", "TOO_FEW_FIELDS"): 1
    }


def test_malformed_lines_count_toward_quality_gate_and_are_stored_even_if_batch_is_blocked(
    lake,
):
    # The truncated lines are synthetic test data.
    write_landing_file(
        lake.landing,
        DAY_1,
        "part-0.csv",
        ["K0,2024-03", csv_line(""), *valid_lines(38)],
    )
    write_landing_file(
        lake.landing,
        DAY_2,
        "part-0.csv",
        ["K0,2024-03", csv_line(""), *valid_lines(37)],
    )
    write_landing_file(lake.landing, DAY_3, "part-0.csv", ["K0,2024-03"])
    run_daily(lake, DAY_1, DAY_2, DAY_3, distrust_files=True)
    assert lake.markers.marked() == {DAY_1} and lake.malformed.batch_dates() == {
        DAY_1,
        DAY_2,
        DAY_3,
    }
    assert (lake.curated.read().count(), lake.quarantine.read().count()) == (38, 1)
