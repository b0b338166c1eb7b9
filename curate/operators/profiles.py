"""Exact data profiling for columns, keys, countries and files."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from curate.defaults import ALLOWED_COUNTRIES
from curate.functions.compare import share, sum_where
from curate.operators.joins import lookup_join
from curate.operators.rules import Rule, violates_any, soft_rules
from curate.schema import BATCH, KEY, LINEAGE_COLUMNS, RECORD_COLUMNS


def value_counts(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Count value frequencies for several columns in one scan, returning ``by, column_name, value, row_count``.

    Values are grouped in their original type, so only the distinct values are cast to string.
    """
    column_name = F.coalesce(*(F.when(F.grouping(name) == 0, name) for name in columns))
    counts = df.groupingSets([[*by, name] for name in columns], *by, *columns).agg(
        column_name.alias("column_name"), F.count("*").alias("row_count")
    )
    value = F.coalesce(*(F.col(name).cast("string") for name in columns))
    return counts.select(*by, "column_name", value.alias("value"), "row_count")


def profile_columns(
    df: DataFrame, columns: Sequence[str] = RECORD_COLUMNS, by: Sequence[str] = (BATCH,)
) -> DataFrame:
    """Compute the null count, distinct count and top value frequency per batch and column."""
    is_null = F.isnull("value")
    total_rows = F.sum("row_count")
    null_rows = sum_where(is_null, "row_count")
    return (
        value_counts(df, columns, by)
        .groupBy(*by, "column_name")
        .agg(
            total_rows.alias("total_rows"),
            null_rows.alias("null_rows"),
            share(null_rows, total_rows).alias("null_ratio"),
            F.count_if(~is_null).alias("distinct_values"),
            F.max(F.when(is_null, 0).otherwise(F.col("row_count"))).alias(
                "top_value_rows"
            ),
        )
    )


def profile_skew(
    df: DataFrame, columns: Sequence[str] = (KEY, "country", BATCH), limit: int = 20
) -> DataFrame:
    """Return the ``limit`` most frequent values per column, with their row share and ratio to the mean frequency."""
    counts = value_counts(df, columns)
    frequency_window = Window.partitionBy("column_name").orderBy(
        F.desc("row_count"), "value"
    )
    top_values = counts.withColumn(
        "place", F.row_number().over(frequency_window)
    ).filter(F.col("place") <= limit)
    # Computing totals in the same window would stop Spark from applying the top-N limit before the shuffle.
    totals = counts.groupBy("column_name").agg(
        F.sum("row_count").alias("rows"), F.count("*").alias("values")
    )
    return top_values.join(totals, "column_name").select(
        "column_name",
        "place",
        F.col("value").alias("key_value"),
        "row_count",
        share("row_count", "rows").alias("row_share"),
        share("row_count", share("rows", "values")).alias("times_mean"),
    )


def find_unknown_countries(deltas: DataFrame, countries: DataFrame) -> DataFrame:
    """Return country values not allowed by ``countries``, with their row count, party count and batch date range."""
    allow_list = countries.select("country", "is_allowed")
    joined = lookup_join(
        deltas.select("country", KEY, BATCH), allow_list, "country", "left"
    )
    return (
        joined.filter(~F.col("is_allowed").eqNullSafe(True))
        .groupBy("country")
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct(KEY).alias("party_count"),
            F.min(BATCH).alias("first_batch_date"),
            F.max(BATCH).alias("last_batch_date"),
            F.some(F.isnotnull("is_allowed")).alias("is_listed"),
        )
    )


def profile_file_quality(
    deltas: DataFrame,
    rules: Sequence[Rule],
    allowed_countries: Sequence[str] = ALLOWED_COUNTRIES,
) -> DataFrame:
    """Count invalid and flagged rows per source file, with each file's share of its batch's invalid rows."""
    unknown_country, missing_name = soft_rules(allowed_countries)
    file_stats = deltas.groupBy(*LINEAGE_COLUMNS).agg(
        F.count("*").alias("total_rows"),
        F.count_if(violates_any(rules)).alias("bad_rows"),
        F.count_if(unknown_country.broken).alias("unknown_country_rows"),
        F.count_if(missing_name.broken).alias("null_name_rows"),
    )
    batch_bad_rows = F.sum("bad_rows").over(Window.partitionBy(BATCH))
    return file_stats.withColumns(
        {
            "bad_ratio": share("bad_rows", "total_rows"),
            "share_of_batch_bad": share("bad_rows", batch_bad_rows),
        }
    )
