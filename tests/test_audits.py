"""Tests for audit report sort order and for registering lake layers in the SQL catalog."""

import pytest
from pyspark.sql import functions as F

from curate.jobs.merging import load_raw
from curate.plans import audits
from curate.schema import RECORD_SCHEMA
from curate.storage.catalog import LayerNames, register_layers
from curate.storage.lake import Lake
from tests.support import DAY_2, collect_multiset, delta, make_df, valid_deltas

SORT_KEYS = {
    audits.duplicate_party_keys: lambda row: -row.record_count,
    audits.reject_reason_summary: lambda row: -row.rejected_count,
    audits.rejected_records_lookup: lambda row: (
        row.reject_reason,
        row.party_key is not None,
        row.party_key or "",
    ),
}


@pytest.mark.parametrize("query", SORT_KEYS, ids=lambda query: query.__name__)
def test_report_is_sorted_within_each_batch(spark, generated_tables, query):
    rows = query(spark, generated_tables).collect()
    assert len(set(map(SORT_KEYS[query], rows))) > 2
    for batch_date in {row.batch_date for row in rows}:
        sort_values = [
            SORT_KEYS[query](row) for row in rows if row.batch_date == batch_date
        ]
        assert sort_values == sorted(sort_values)


def test_catalog_reflects_current_rows_and_schema_after_each_load(spark, lake, folder):
    names = LayerNames("lake.raw", "lake.curated", "lake.rejects")

    def assert_catalog_matches_lake() -> None:
        for name, layer in zip(
            vars(names).values(), (lake.staging, lake.curated, lake.quarantine)
        ):
            assert (spark.table(name).dtypes, collect_multiset(spark.table(name))) == (
                layer.read().dtypes,
                collect_multiset(layer.read()),
            )

    register_layers(lake, names)
    make_df(spark, [delta("K1", "2020-01-01")], RECORD_SCHEMA).write.parquet(
        (folder / "history").path
    )
    lake.curated.adopt(folder / "history")
    lake.curated.upsert(
        make_df(spark, [delta("K1", "2021-01-01")], RECORD_SCHEMA).withColumn(
            "tier", F.lit(1)
        )
    )
    assert_catalog_matches_lake()

    load_raw(
        make_df(
            spark,
            [*valid_deltas(30, country="060"), delta(None), delta(batch_date=DAY_2)],
        ),
        lake,
    )
    register_layers(lake, names)
    load_raw(
        make_df(spark, [*valid_deltas(40), delta(is_deleted=None)]), Lake.under(folder)
    )
    assert_catalog_matches_lake()
    assert [spark.table(name).count() for name in (names.raw, names.quarantine)] == [
        42,
        2,
    ]
