"""Tests that salted joins and size-aware lookup joins return the same rows as a plain join."""

import pytest
from pyspark.sql import functions as F

from curate.operators.joins import (
    lookup_join,
    measure_size_bytes,
    salted_join,
    two_sided_salted_join,
)
from curate.operators.skew import measure_skew
from curate.session import using_settings
from tests.support import collect_multiset, final_plan, largest_task_share

pytestmark = pytest.mark.usefixtures("large_table_plans")


@pytest.fixture
def large(spark):
    """Return a skewed DataFrame: half the rows have key 0, a quarter have null keys and the rest have unique keys."""
    return spark.range(8000).withColumn(
        "key", F.expr("CASE WHEN id < 4000 THEN 0 WHEN id >= 6000 THEN id END")
    )


@pytest.fixture
def small(spark):
    return spark.sql(
        "FROM VALUES (0L, 'a'), (0L, 'a'), (0L, NULL), (NULL, 'b'), (7000L, 'c'), (-1L, 'd') t(key, tag)"
    )


@pytest.mark.parametrize("join", [salted_join, lookup_join])
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_result_matches_plain_join(large, small, join, how):
    joined_df = join(large, small, "key", how)
    assert collect_multiset(joined_df) == collect_multiset(
        large.join(small, "key", how).select(joined_df.columns)
    )


def test_salting_spreads_hot_key_across_partitions(large, small):
    assert largest_task_share(large.join(small, "key")) > 0.99
    assert largest_task_share(salted_join(large, small, "key")) < 0.35


def test_two_sided_salting_spreads_right_side_hot_key(large, small):
    joined_df = two_sided_salted_join(small, large, "key")
    assert collect_multiset(joined_df) == collect_multiset(small.join(large, "key"))
    assert largest_task_share(joined_df) < 0.35


def test_hot_key_on_both_sides_joins_each_row_pair_once(spark):
    left = spark.range(1100).selectExpr("greatest(id, 1000) AS key", "id")
    right = left.withColumnRenamed("id", "other")
    agg_exprs = F.count("*"), F.bit_xor(F.xxhash64("id", "other"))
    assert (
        two_sided_salted_join(left, right, "key").agg(*agg_exprs).first()
        == left.join(right, "key").agg(*agg_exprs).first()
    )


def test_salting_spreads_duplicate_rows_across_partitions(spark, small):
    duplicates_df = spark.range(0, 8000, 1, 40).select(
        F.lit(0).cast("long").alias("key")
    )
    assert largest_task_share(salted_join(duplicates_df, small, "key")) < 0.5


def test_only_hot_keys_are_salted_and_salt_count_scales_with_shuffle_partitions(
    spark, large
):
    def get_salt_counts(num_partitions: int) -> dict:
        settings = {
            "spark.sql.shuffle.partitions": str(num_partitions),
            "spark.sql.adaptive.coalescePartitions.enabled": "true",
        }
        with using_settings(spark, settings):
            salt_count = measure_skew(large, ["key"]).salts(["key"], min_salts=20)
        return dict(
            large.filter("key IN (0, 7000)").select("key", salt_count).collect()
        )

    assert get_salt_counts(8) == {0: 20, 7000: 1}
    assert get_salt_counts(1000) == {0: 640, 7000: 1}


def test_lookup_join_broadcasts_only_within_size_limit(large, small):
    size_bytes = measure_size_bytes(small)
    assert "Exchange hashpartitioning" not in final_plan(
        lookup_join(large, small, "key", max_broadcast_bytes=size_bytes)
    )
    assert "Broadcast" not in final_plan(
        lookup_join(large, small, "key", max_broadcast_bytes=size_bytes - 1)
    )


def test_lookup_join_skips_broadcast_when_uncompressed_size_exceeds_limit(
    spark, folder, large
):
    spark.range(2000).selectExpr(
        "id AS key", "repeat('x', 10000) AS text"
    ).write.parquet((folder / "wide").path)
    wide_df = spark.read.parquet((folder / "wide").path)
    with using_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "10m"}):
        assert "Broadcast" in final_plan(
            large.join(wide_df, "key", "left").select(F.length("text"))
        )
        assert "Broadcast" not in final_plan(
            lookup_join(large, wide_df, "key", "left").select(F.length("text"))
        )


def test_salted_join_rejects_unsupported_join_type_and_mismatched_key_types(
    large, small
):
    with pytest.raises(ValueError, match="how must be"):
        salted_join(large, small, "key", "full")
    with pytest.raises(TypeError, match="same type"):
        salted_join(large, small.withColumn("key", F.col("key").cast("int")), "key")
