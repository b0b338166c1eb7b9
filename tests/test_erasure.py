"""Tests that erasure nulls deleted parties' PII in every layer, resumes after failure and reports stale directories."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from curate.cli import main
from curate.jobs.erasure import erase_from_lake
from curate.operators.erasure import find_erasable_parties
from curate.schema import RECORD_SCHEMA, REJECT_SCHEMA
from tests.support import (
    DAY_1,
    DAY_2,
    DAY_3,
    collect_multiset,
    delta,
    fail,
    make_df,
    parquet_files,
)

RECORD_TO_ERASE = delta("A", name="Made-up Leaver")
DELETION = delta(
    "A", "2024-03-02 10:00", name=None, dob=None, is_deleted=True, batch_date=DAY_2
)


def find_files_with_erased_name(directory) -> set[Path]:
    return {
        file
        for file in parquet_files(directory)
        if RECORD_TO_ERASE["name"] in pq.ParquetFile(file).read()["name"].to_pylist()
    }


def test_party_is_erasable_only_if_all_latest_records_are_deleted(spark):
    rows = [
        RECORD_TO_ERASE,
        DELETION,
        delta(None, is_deleted=True),
        delta("back", None, is_deleted=True),
        delta("back"),
    ]
    rows += [delta("tied", is_deleted=flag) for flag in (True, False)]
    rows += [delta("unsure", is_deleted=flag) for flag in (True, None)]
    assert collect_multiset(
        find_erasable_parties(make_df(spark, rows)), "party_key"
    ) == {"A": 1}


def test_restart_completes_erasure_and_pii_remains_only_in_reported_directories(
    spark, lake, folder, monkeypatch
):
    lake.staging.replace(make_df(spark, [RECORD_TO_ERASE, DELETION]))
    lake.staging.replace(
        make_df(spark, [delta("B"), delta("C", is_deleted=True, batch_date=DAY_3)]),
        [DAY_1],
    )
    lake.withdrawn.mark(DAY_3, None)
    unaffected_files = set(lake.staging.read([DAY_1, DAY_3]).inputFiles())
    for record in (RECORD_TO_ERASE, DELETION):
        lake.curated.upsert(make_df(spark, [record], RECORD_SCHEMA))
    lake.quarantine.append(
        make_df(
            spark,
            [RECORD_TO_ERASE | {"reject_reason": "NULL_IS_DELETED"}] * 2,
            REJECT_SCHEMA,
        )
    )

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(lake.curated, "publish", fail)
        erase_from_lake(lake)
    raw, curated, quarantine = erase_from_lake(lake)

    assert (
        raw.old_folders,
        curated.old_folders,
        quarantine.parties,
        quarantine.rows,
    ) == ([], [], 1, 2)
    (stale_dir,) = quarantine.old_folders
    assert (
        find_files_with_erased_name(folder)
        == find_files_with_erased_name(stale_dir.removeprefix("file:"))
        != set()
    )
    assert collect_multiset(lake.quarantine.read(), "name", "dob") == {(None, None): 2}
    assert collect_multiset(lake.staging.read(), "name") == {None: 1, "Test Person": 2}
    assert set(lake.staging.read([DAY_1, DAY_3]).inputFiles()) == unaffected_files


def test_erase_command_is_idempotent_and_fails_while_adopted_history_remains(
    spark, lake, folder, capsys
):
    make_df(
        spark, [RECORD_TO_ERASE, RECORD_TO_ERASE, DELETION], RECORD_SCHEMA
    ).write.parquet((folder / "history").path)
    lake.curated.adopt(folder / "history")
    for _ in range(2):
        assert main(["erase", folder.path], spark) == 1
        assert capsys.readouterr().out.split() == [(folder / "history").uri()]
        assert lake.curated.current().number == 2
    assert collect_multiset(lake.curated.read(), "name") == {None: 3}
    assert (
        find_files_with_erased_name(folder)
        == find_files_with_erased_name(folder / "history")
        != set()
    )
