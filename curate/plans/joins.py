"""Enrich the deltas by joining them to smaller tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from curate.operators.joins import lookup_join, two_sided_salted_join
from curate.schema import KEY
from curate.sources.tables import Tables


def country_lookup_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner join the deltas to the country lookup to add their market. Costs little more than a single scan."""
    tables = Tables(spark, data_dir)
    return lookup_join(tables.deltas, tables.countries, "country")


def hot_key_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the deltas to their party's segments, salting hot keys on either side to spread them across tasks."""
    tables = Tables(spark, data_dir)
    return two_sided_salted_join(tables.deltas, tables.segments, KEY)
