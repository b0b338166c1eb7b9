"""Storage layers preserve all values and never expose partial writes to readers."""

from collections import Counter
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from curate.schema import DELTA_SCHEMA, RECORD_SCHEMA, REJECT_SCHEMA
from curate.session import using_settings
from curate.storage.layout import BY_COUNTRY, Layout
from curate.storage.location import Location
from curate.storage.plain import PlainFolder
from curate.storage.quarantine import Quarantine
from curate.storage.scratch import (
    SHARED_FOLDER_SETTING,
    materialize,
    create_scratch_folder,
    store,
    workspace,
)
from curate.storage.versioned import ConcurrentWriteError, SnapshotTable
from tests.support import (
    DAY_1,
    DAY_2,
    at,
    collect_multiset,
    delta,
    fail,
    final_plan,
    make_df,
    parquet_files,
    valid_deltas,
)


def test_edge_case_partition_values_round_trip(spark, folder):
    countries = [
        "SG",
        "sg",
        " SG",
        "060",
        "N/A",
        "..",
        "",
        None,
        "odd-values",
        "日本",
        "x" * 300,
    ]
    BY_COUNTRY.write(
        make_df(spark, [delta(country=country) for country in countries]),
        (folder / "rows").path,
    )

    assert collect_multiset(
        BY_COUNTRY.read(spark, DELTA_SCHEMA, (folder / "rows").path), "country"
    ) == Counter(countries)
    filtered_df = BY_COUNTRY.read(
        spark, DELTA_SCHEMA, (folder / "rows").path, only={"country": ["SG", "060", ""]}
    )
    assert collect_multiset(filtered_df, "country") == {"SG": 1, "060": 1, "": 1}
    assert "PartitionFilters: [country" in final_plan(filtered_df)


def test_files_use_snappy_compression_and_respect_row_limit(spark, folder):
    with using_settings(spark, {"spark.sql.parquet.compression.codec": "gzip"}):
        Layout(("country",), max_rows_per_file=40).write(
            make_df(spark, valid_deltas(100)), (folder / "rows").path
        )
    footers = list(map(pq.read_metadata, parquet_files(folder)))
    assert sorted(footer.num_rows for footer in footers) == [20, 40, 40]
    assert {footer.row_group(0).column(0).compression for footer in footers} == {
        "SNAPPY"
    }


def test_large_partition_is_written_by_multiple_tasks(spark, folder):
    single_country_df = spark.range(0, 80_000, 1, 8).withColumn("country", F.lit("ID"))
    with using_settings(
        spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k"}
    ):
        BY_COUNTRY.write(single_country_df, (folder / "rows").path)
    assert len(parquet_files(folder)) >= 4


def test_task_failure_during_write_leaves_table_unchanged(spark, folder):
    table = SnapshotTable(folder)
    table.replace(spark.range(3))
    with pytest.raises(Exception, match="made-up outage"):
        table.replace(
            spark.range(100).selectExpr(
                "if(id = 99, raise_error('made-up outage'), id) AS id"
            )
        )
    assert collect_multiset(table.read(), "id") == Counter(range(3))


def test_overwriting_table_from_itself_preserves_snapshot_isolation(spark, folder):
    table = SnapshotTable(folder)
    table.replace(spark.range(3))
    snapshot_df = table.read()
    table.replace(snapshot_df.selectExpr("id + 10 AS id"))
    assert (
        set(collect_multiset(snapshot_df, "id")),
        set(collect_multiset(table.read(), "id")),
    ) == ({0, 1, 2}, {10, 11, 12})


def test_second_concurrent_write_from_same_version_fails(spark, folder):
    table = SnapshotTable(folder)
    first_draft, second_draft = (
        table.draft(spark.range(row_count), table.current()) for row_count in (1, 2)
    )
    table.publish(first_draft)
    with pytest.raises(ConcurrentWriteError):
        table.publish(second_draft)
    assert table.read().count() == 1


def test_rollback_leaves_reverted_version_folder_unused(spark, folder):
    table = SnapshotTable(folder)
    good_version = table.replace(spark.range(1))
    bad_version = table.replace(spark.range(2))
    table.roll_back(good_version.number)
    assert table.read().count() == 1
    assert table.unused_folders() == [
        folder.path for folder in table.data_folders(bad_version)
    ]
    assert table.unused_folders(keep_versions=2) == []


def test_direct_read_of_table_root_fails_instead_of_exposing_drafts_or_old_versions(
    spark, lake
):
    for _version in range(2):
        lake.staging.replace(make_df(spark, [delta()]))
        lake.curated.merge(make_df(spark, [delta()], RECORD_SCHEMA))
    for table in (lake.staging, lake.curated):
        with pytest.raises(AnalysisException, match="UNABLE_TO_INFER_SCHEMA"):
            spark.read.parquet(table.root.path)


def test_cleanup_deletes_expired_versions_from_current_run_and_only_lists_others(
    spark, folder
):
    previous_run_version = SnapshotTable(folder).replace(spark.range(1))
    table = SnapshotTable(folder)
    versions = [
        previous_run_version,
        *(table.replace(spark.range(row_count)) for row_count in (2, 3, 4)),
    ]
    table.retire_own_folders(keep_versions=2)
    assert [table.data_folders(version)[0].exists() for version in versions] == [
        True,
        False,
        True,
        True,
    ]
    assert table.unused_folders(keep_versions=2) == [
        table.data_folders(previous_run_version)[0].path
    ]


def test_plain_folder_recovers_from_failed_write_and_interrupted_swap(
    spark, folder, monkeypatch
):
    plain_folder = PlainFolder(folder / "numbers")
    original_move = Location.move_to
    plain_folder.replace(spark.range(1))
    with pytest.raises(Exception, match="made-up outage"):
        plain_folder.replace(
            spark.range(100).selectExpr(
                "if(id = 99, raise_error('made-up outage'), id) AS id"
            )
        )
    assert collect_multiset(spark.read.parquet(plain_folder.root.path), "id") == {0: 1}

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(
            Location,
            "move_to",
            lambda src, dst: (
                fail() if dst.name == "numbers" else original_move(src, dst)
            ),
        )
        plain_folder.replace(plain_folder.read().selectExpr("id + 1 AS id"))
    plain_folder.finish_interrupted_swap()
    assert collect_multiset(spark.read.parquet(plain_folder.root.path), "id") == {1: 1}
    assert collect_multiset(
        spark.read.parquet(plain_folder.unused_folders()[0]), "id"
    ) == {0: 1}


def test_missing_curated_table_reads_as_empty_with_record_schema(lake):
    assert lake.curated.read().schema == RECORD_SCHEMA
    assert lake.curated.read().isEmpty()


def test_corrupt_history_fails_merge_even_with_ignore_corrupt_files(spark, lake):
    records_df = make_df(spark, [delta()], RECORD_SCHEMA)
    published_version = lake.curated.merge(records_df)
    for path in parquet_files(lake.curated.root):
        path.write_bytes(b"damage that is made up for the test")
    with using_settings(spark, {"spark.sql.files.ignoreCorruptFiles": "true"}):
        with pytest.raises(Exception, match="FAILED_READ_FILE"):
            lake.curated.merge(records_df)
    assert lake.curated.current().number == published_version.number


def test_folder_with_unmanaged_files_is_not_treated_as_empty_table(spark, lake):
    records_df = make_df(spark, [delta()], RECORD_SCHEMA)
    records_df.write.parquet(lake.curated.root.path)
    with pytest.raises(FileExistsError, match="no published version"):
        lake.curated.merge(records_df)


def test_merge_reads_adopted_history_without_modifying_it(spark, lake, folder):
    history_folder = folder / "history"
    make_df(spark, [delta("A", country="060")], RECORD_SCHEMA).write.partitionBy(
        "country"
    ).parquet(history_folder.path)
    files_before = parquet_files(history_folder)
    lake.curated.adopt(history_folder)
    lake.curated.merge(make_df(spark, [delta("B")], RECORD_SCHEMA))
    assert set(collect_multiset(lake.curated.read(), "party_key", "country")) == {
        ("A", "060"),
        ("B", "SG"),
    }
    assert parquet_files(history_folder) == files_before


def test_merge_preserves_extra_columns_in_adopted_history(spark, lake, folder):
    history_df = make_df(spark, [delta("A")], RECORD_SCHEMA).withColumn(
        "email", F.lit("a@example.com")
    )
    history_df.write.parquet((folder / "history").path)
    lake.curated.adopt(folder / "history")
    lake.curated.merge(make_df(spark, [delta("B")], RECORD_SCHEMA))
    assert set(collect_multiset(lake.curated.read(), "party_key", "email")) == {
        ("A", "a@example.com"),
        ("B", None),
    }


def test_active_records_exclude_superseded_rows_in_adopted_history(spark, lake, folder):
    rows = [
        delta("A", "2024-01-01"),
        delta("A", is_deleted=True),
        delta("B"),
        delta("B"),
    ]
    make_df(spark, rows, RECORD_SCHEMA).write.parquet((folder / "history").path)
    lake.curated.adopt(folder / "history")
    assert collect_multiset(lake.curated.active(), "party_key") == {"B": 1}


def test_restaging_overwrites_all_countries_of_that_batch_only(spark, lake):
    lake.staging.replace(
        make_df(spark, [delta("old", country="MY"), delta("other", batch_date=DAY_2)])
    )
    lake.staging.replace(make_df(spark, [delta("new", country="SG")]))
    assert collect_multiset(lake.staging.read(), "party_key") == {"new": 1, "other": 1}
    lake.staging.replace(make_df(spark, []), [DAY_1])
    assert lake.staging.batch_dates() == {DAY_2}


def test_quarantine_retry_completes_partial_append(spark, lake):
    rejects = [
        delta(None, name=name, reject_reason="NULL_PARTY_KEY") for name in ("Jo", None)
    ]
    lake.quarantine.append(make_df(spark, rejects[1:], REJECT_SCHEMA))
    for _attempt in range(2):
        lake.quarantine.add_missing(make_df(spark, rejects, REJECT_SCHEMA), [DAY_1])
    assert collect_multiset(lake.quarantine.read(), "name") == {"Jo": 1, None: 1}


def test_quarantine_retry_does_not_commit_task_output_from_killed_append(spark, lake):
    rejects_df = make_df(
        spark, [delta(None, reject_reason="NULL_PARTY_KEY")], REJECT_SCHEMA
    )
    Quarantine(
        lake.quarantine.root / "_temporary/0/task_202403020600_0001_m_000000"
    ).append(rejects_df)
    lake.quarantine.add_missing(rejects_df, [DAY_1])
    assert lake.quarantine.read().count() == 1


def test_empty_marker_is_valid_and_partially_written_marker_is_ignored(lake):
    lake.markers.mark(DAY_1, None)
    Path(lake.markers.root.path, f"_{DAY_2}.1.done").touch()
    assert lake.markers.unmarked([DAY_1, DAY_2]) == [DAY_2]
    lake.markers.mark(DAY_2, at("2024-03-03 06:10"))
    assert set(collect_multiset(lake.markers.read())) == {
        (DAY_1, None),
        (DAY_2, at("2024-03-03 06:10")),
    }


def test_intermediate_results_are_materialized_in_shared_folder(spark):
    shared_folder = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    files = materialize(spark.range(3), "numbers").inputFiles()
    assert files and all(shared_folder.removeprefix("file:") in path for path in files)


def test_workspace_is_deleted_on_context_exit(spark):
    with workspace(spark, "numbers") as folder:
        assert store(spark.range(3), folder / "rows").count() == 3
    assert not folder.exists()


def test_scratch_folder_requires_shared_storage_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=SHARED_FOLDER_SETTING):
        create_scratch_folder(
            SimpleNamespace(conf={}, sparkContext=spark_context), "anything"
        )
