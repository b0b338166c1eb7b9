"""Data quality expectations learned from trusted data instead of written by hand."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from curate.functions.compare import share, sum_where
from curate.schema import BATCH


@dataclass(frozen=True, eq=False)
class Feature:
    """A column expression to profile, as either a ``set`` of common values or a ``range`` of typical ones.

    Ranges are computed exactly from the feature's histogram, so they require low-cardinality values such as
    dates or lengths.
    """

    name: str
    value: Column
    kind: Literal["set", "range"]


def customer_features() -> list[Feature]:
    """Return the customer features to profile: country, date of birth and name length."""
    return [
        Feature("country", F.col("country"), "set"),
        Feature("dob", F.col("dob"), "range"),
        Feature("name_length", F.length("name"), "range"),
    ]


def learn_expectations(
    trusted: DataFrame,
    features: Sequence[Feature],
    min_share: float = 0.005,
    tail_percent: int = 1,
) -> DataFrame:
    """Return one row per feature with its ``expectation`` name, ``learned`` values (as strings) and ``baseline_ratio``.

    A set contains the values that each cover at least ``min_share`` of the non-null rows. A range excludes
    ``tail_percent`` at each end. The baseline is the share of trusted values outside the set or range.
    """
    profiles = []
    for feature in features:
        histogram = (
            trusted.select(feature.value.alias("value"))
            .dropna()
            .groupBy("value")
            .count()
        )
        profile = (
            _learn_value_set(histogram, min_share)
            if feature.kind == "set"
            else _learn_range(histogram, tail_percent)
        )
        profiles.append(profile.select(F.lit(feature.name).alias("expectation"), "*"))
    return reduce(DataFrame.unionByName, profiles)


def _learn_value_set(histogram: DataFrame, min_share: float) -> DataFrame:
    total = histogram.agg(F.sum("count")).scalar()
    flagged = histogram.withColumn("is_usual", F.col("count") / total >= min_share)
    # The collected list is bounded: at most 1 / min_share values can meet the threshold.
    return _build_expectation(
        flagged, F.sort_array(F.collect_list(F.when(F.col("is_usual"), F.col("value"))))
    )


def _learn_range(histogram: DataFrame, tail_percent: int) -> DataFrame:
    cumulative_count = F.sum("count").over(Window.orderBy("value"))
    total = F.sum("count").over(Window.partitionBy())
    within_lower_bound = 100 * cumulative_count >= tail_percent * total
    within_upper_bound = (
        100 * (cumulative_count - F.col("count")) < (100 - tail_percent) * total
    )
    flagged = histogram.withColumn("is_usual", within_lower_bound & within_upper_bound)
    in_range_value = F.when(F.col("is_usual"), F.col("value"))
    return _build_expectation(
        flagged, F.array_compact(F.array(F.min(in_range_value), F.max(in_range_value)))
    )


def _build_expectation(histogram: DataFrame, learned_values: Column) -> DataFrame:
    baseline = share(sum_where(~F.col("is_usual"), "count"), F.sum("count"))
    return histogram.agg(
        learned_values.cast("array<string>").alias("learned"),
        baseline.alias("baseline_ratio"),
    )


def check_expectations(
    deltas: DataFrame, features: Sequence[Feature], expectations: DataFrame
) -> DataFrame:
    """Count the non-null values that violate each expectation per batch, in a single scan of ``deltas``."""
    profiles = {row.expectation: row for row in expectations.collect()}
    results = []
    for feature in features:
        profile = profiles[feature.name]
        checked_count = F.count(feature.value)
        unexpected_count = checked_count - F.count_if(
            _is_expected(deltas, feature, profile.learned)
        )
        results.append(
            F.struct(
                F.lit(feature.name).alias("expectation"),
                F.lit(",".join(profile.learned) if profile.learned else None)
                .cast("string")
                .alias("learned"),
                checked_count.alias("checked_rows"),
                unexpected_count.alias("unexpected_rows"),
                share(unexpected_count, checked_count).alias("unexpected_ratio"),
                F.lit(profile.baseline_ratio).cast("double").alias("baseline_ratio"),
            )
        )
    return (
        deltas.groupBy(BATCH)
        .agg(F.array(*results).alias("results"))
        .select(BATCH, F.inline("results"))
    )


def _is_expected(
    deltas: DataFrame, feature: Feature, learned_values: Sequence[str]
) -> Column:
    if not learned_values:
        return F.lit(False)
    data_type = deltas.select(feature.value).schema[0].dataType
    values = [F.lit(text).cast(data_type) for text in learned_values]
    return (
        feature.value.isin(values)
        if feature.kind == "set"
        else feature.value.between(*values)
    )
