"""File compaction and Spark session settings derived from input size."""

from collections import Counter

import pyarrow.parquet as pq
import pytest

from curate.jobs.compaction import compact, compact_folder
from curate.jobs.sizing import size_archived_batches
from curate.session import settings_for_input_size, using_defaults, using_settings
from curate.sources.tables import Tables
from tests.support import collect_multiset, parquet_files

GIGABYTE = 1024**3


@pytest.mark.parametrize(
    ("partitions", "max_rows_per_file"), [(120, 500_000), (120, 300), (3, 70)]
)
def test_compaction_preserves_rows_and_respects_file_limits(
    spark, folder, partitions, max_rows_per_file
):
    spark.range(0, 1000, 1, 40).selectExpr("id % 900 AS id").write.parquet(
        (folder / "small").path
    )
    limits = {"partitions": partitions, "max_rows_per_file": max_rows_per_file}
    for _attempt in range(2):
        compact_folder(folder / "small", folder / "large", **limits)

    row_counts = [
        pq.read_metadata(path).num_rows for path in parquet_files(folder / "large")
    ]
    assert collect_multiset(spark.read.parquet((folder / "large").path)) == Counter(
        (i % 900,) for i in range(1000)
    )
    assert max(row_counts) <= max_rows_per_file
    assert len(row_counts) <= min(partitions + 1000 // max_rows_per_file, 20)


def test_in_place_compaction_reads_input_in_parallel(spark, folder):
    spark.range(0, 1000, 1, 40).write.parquet((folder / "rows").path)
    compacted = compact(
        spark.read.parquet((folder / "rows").path).selectExpr("spark_partition_id()"),
        folder / "rows",
    )
    rows_per_input_partition = collect_multiset(compacted.read())
    assert (
        rows_per_input_partition.total() == 1000 and len(rows_per_input_partition) > 1
    )
    assert len(parquet_files(folder / "rows")) == 1


def test_compaction_preserves_numeric_string_partition_values(spark, folder):
    spark.range(1).selectExpr("id", "'060' AS country").write.partitionBy(
        "country"
    ).parquet((folder / "small").path)
    assert collect_multiset(
        compact_folder(folder / "small", folder / "large").read()
    ) == {(0, "060"): 1}


@pytest.mark.parametrize(
    ("gigabytes", "partitions"), [(0, "200"), (60, "240"), (1000, "4000")]
)
def test_uses_one_shuffle_partition_per_256_mb_with_minimum_of_200(
    gigabytes, partitions
):
    assert (
        settings_for_input_size(gigabytes * GIGABYTE)["spark.sql.shuffle.partitions"]
        == partitions
    )


def test_recommended_settings_match_batch_sizing_metrics(
    spark, awkward_tables, notices
):
    sizing = size_archived_batches(Tables(spark, awkward_tables).lines, notices.append)
    recommended = {
        (day, int(settings["spark.sql.shuffle.partitions"]))
        for day, settings in sizing.settings.items()
    }
    assert recommended == set(
        collect_multiset(sizing.figures, "batch_date", "shuffle_partitions")
    )
    assert len(notices) == len(recommended)


def test_settings_are_restored_after_failure(spark):
    settings = {
        "spark.sql.shuffle.partitions": "999",
        "spark.sql.files.maxRecordsPerFile": "9",
    }
    original_values = [spark.conf.get(name, None) for name in settings]
    with pytest.raises(ZeroDivisionError), using_settings(spark, settings):
        raise ZeroDivisionError
    assert [spark.conf.get(name, None) for name in settings] == original_values


def test_explicit_session_setting_overrides_default(spark):
    defaults = {
        "spark.sql.shuffle.partitions": "999",
        "spark.sql.files.maxRecordsPerFile": "9",
    }
    with using_defaults(spark, defaults):
        assert [spark.conf.get(name) for name in defaults] == ["8", "9"]
