"""Detect schema drift in a feed and measure how merging it would affect curated values."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from curate.functions.compare import version
from curate.operators.latest import latest_per_key
from curate.operators.merge import combine
from curate.schema import BATCH, KEY, LINEAGE_COLUMNS, RECORD_SCHEMA, VERSION_ORDER


def detect_schema_drift(
    batches: Sequence[DataFrame], expected: StructType = RECORD_SCHEMA
) -> DataFrame:
    """Return the ``change`` from the expected schema and the non-null row count for each batch and column.

    Each DataFrame in ``batches`` holds one or more batches in their source files' schema. A column is ``ADDED``,
    ``DROPPED``, ``RETYPED``, ``MOVED`` (relative to the columns common to both schemas) or ``KEPT``.
    """
    return reduce(
        lambda acc, df: acc.union(df),
        (_diff_schema(deltas, expected) for deltas in batches),
    )


def _diff_schema(deltas: DataFrame, expected: StructType) -> DataFrame:
    actual = deltas.drop(*LINEAGE_COLUMNS).schema
    column_stats = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.lit(_classify_column_change(name, expected, actual)).alias("change"),
            F.count("*").alias("total_rows"),
            F.count(name if name in actual.names else F.lit(None)).alias("filled_rows"),
        )
        for name in dict.fromkeys([*expected.names, *actual.names])
    ]
    return (
        deltas.groupBy(BATCH)
        .agg(F.array(*column_stats).alias("columns"))
        .select(BATCH, F.inline("columns"))
    )


def _classify_column_change(name: str, expected: StructType, actual: StructType) -> str:
    if name not in expected.names:
        return "ADDED"
    if name not in actual.names:
        return "DROPPED"
    if actual[name].dataType != expected[name].dataType:
        return "RETYPED"
    common = set(actual.names) & set(expected.names)
    positions = {
        [column for column in schema.names if column in common].index(name)
        for schema in (actual, expected)
    }
    return "KEPT" if len(positions) == 1 else "MOVED"


def count_value_changes(curated: DataFrame, updates: DataFrame) -> DataFrame:
    """Count, per column, the existing parties whose value ``updates`` would change, populate or set to null.

    A newer record replaces the entire row, so a column dropped from the feed overwrites existing values with null.
    If records tie on version, only one is used per party.
    """
    combined = combine(
        curated.withColumn("_is_new", F.lit(False)),
        updates.withColumn("_is_new", F.lit(True)),
    )
    old, new = (
        _latest_per_party(combined.filter(condition))
        for condition in (~F.col("_is_new"), F.col("_is_new"))
    )
    replaced = (
        old.alias("old")
        .join(new.alias("new"), KEY)
        .filter(F.col("new._version") > F.col("old._version"))
    )
    column_stats = map(
        _column_change_counts, combined.drop(KEY, *VERSION_ORDER, "_is_new").columns
    )
    return replaced.agg(F.array(*column_stats).alias("columns")).select(
        F.inline("columns")
    )


def _latest_per_party(records: DataFrame) -> DataFrame:
    return latest_per_key(records.dropna(subset=[KEY]), ties="one").withColumn(
        "_version", version()
    )


def _column_change_counts(name: str) -> Column:
    old = F.col(f"old.{name}")
    new = F.col(f"new.{name}")
    return F.struct(
        F.lit(name).alias("column_name"),
        F.count("*").alias("replaced_parties"),
        F.count_if(old != new).alias("changed_values"),
        F.count_if(old.isNull() & new.isNotNull()).alias("filled_values"),
        F.count_if(old.isNotNull() & new.isNull()).alias("erased_values"),
    )
