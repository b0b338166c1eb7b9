"""Equi-joins between a large and a smaller table that handle key skew and avoid oversized broadcasts."""

from __future__ import annotations

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from curate.defaults import MAX_BROADCAST_BYTES, MIN_SALTS
from curate.operators.skew import SkewStats, measure_skew

# Join types where unmatched right rows do not affect the result, so the right side is safe to replicate.
_LEFT_DRIVEN_JOINS = ("inner", "left", "left_semi", "left_anti")

_NESTED_TYPES = (ArrayType, MapType, StructType)


def lookup_join(
    large: DataFrame,
    small: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
    *,
    nulls_match: bool = False,
) -> DataFrame:
    """Use a broadcast join if the measured size of ``small`` is within the limit, otherwise a salted join."""
    keys = _validate_join_keys(large, small, on, how)
    if measure_size_bytes(small) <= max_broadcast_bytes:
        return _join_preserving_column_order(
            large, F.broadcast(small), keys, how, nulls_match
        )
    # Without the hint, Spark could still auto-broadcast a side based on its compressed file size.
    return salted_join(large, small.hint("merge"), keys, how, nulls_match=nulls_match)


def salted_join(
    large: DataFrame,
    small: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    *,
    nulls_match: bool = False,
    min_salts: int = MIN_SALTS,
    skew: SkewStats | None = None,
) -> DataFrame:
    """Join two DataFrames, spreading each hot key of ``large`` over at least ``min_salts`` salt values.

    The result is the same as a regular join. Only rows of ``small`` with hot keys are replicated, once per salt;
    all other rows are shuffled once, as usual. Detecting hot keys requires a scan of the key columns of ``large``
    unless ``skew`` is provided. Set ``nulls_match`` to compare keys with null-safe equality.
    """
    keys = _validate_join_keys(large, small, on, how)
    skew = skew or measure_skew(large, keys)
    if not skew.hot_slots:
        return _join_preserving_column_order(large, small, keys, how, nulls_match)

    if how in ("inner", "left_semi") and not nulls_match:
        large = _drop_null_keys(large, keys)
    num_salts = skew.salts(keys, min_salts)
    salted = large.withColumn("_salt", _assign_salt(large, num_salts))
    replicated = small.withColumn("_salt", _explode_salts(num_salts))
    return _join_preserving_column_order(
        salted, replicated, [*keys, "_salt"], how, nulls_match
    ).drop("_salt")


def two_sided_salted_join(
    left: DataFrame,
    right: DataFrame,
    on: str | Sequence[str],
    min_salts: int = MIN_SALTS,
) -> DataFrame:
    """Perform an inner :func:`salted_join` that also salts the hot keys of ``right``.

    A key that is hot on both sides is joined on two salt columns, so each pair of rows matches exactly once.
    """
    keys = _validate_join_keys(left, right, on, "inner")
    left = _drop_null_keys(left, keys)
    right = _drop_null_keys(right, keys)
    left_skew = measure_skew(left, keys)
    right_skew = measure_skew(right, keys)
    if not right_skew.hot_slots:
        return salted_join(left, right, keys, min_salts=min_salts, skew=left_skew)
    num_left_salts = left_skew.salts(keys, min_salts)
    num_right_salts = right_skew.salts(keys, min_salts)
    left = left.withColumn("_across", _assign_salt(left, num_left_salts)).withColumn(
        "_down", _explode_salts(num_right_salts)
    )
    right = right.withColumn("_down", _assign_salt(right, num_right_salts)).withColumn(
        "_across", _explode_salts(num_left_salts)
    )
    return _join_preserving_column_order(
        left, right, [*keys, "_across", "_down"], "inner"
    ).drop("_across", "_down")


def measure_size_bytes(df: DataFrame) -> int:
    """Estimate the in-memory size of ``df``. Compressed file sizes can understate it by a factor of hundreds."""
    row_bytes = sum(map(_estimate_field_bytes, df.schema), F.lit(8).cast("long"))
    return df.agg(F.sum(row_bytes)).first()[0] or 0


def _estimate_field_bytes(field: StructField) -> Column:
    if isinstance(field.dataType, _NESTED_TYPES):
        return 8 + 4 * F.zeroifnull(F.octet_length(F.to_json(field.name)))
    if isinstance(field.dataType, (StringType, BinaryType)):
        return 8 + F.zeroifnull(F.octet_length(field.name))
    return F.lit(8)


def _drop_null_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Drop rows with null keys. Spark infers this filter for inner joins but cannot push it down past the salt."""
    return df.filter(reduce(operator.and_, map(F.isnotnull, keys)))


def _assign_salt(df: DataFrame, num_salts: Column) -> Column:
    # A random salt could change on task retry and drop or duplicate rows. A row hash is deterministic, and
    # including the partition ID also spreads identical rows across salts.
    flat_columns = [
        field.name
        for field in df.schema
        if not isinstance(field.dataType, _NESTED_TYPES)
    ]
    return F.when(
        num_salts > 1, F.pmod(F.hash(F.spark_partition_id(), *flat_columns), num_salts)
    ).otherwise(0)


def _explode_salts(num_salts: Column) -> Column:
    return F.explode(F.sequence(F.lit(0), num_salts - 1))


def _join_preserving_column_order(
    left: DataFrame,
    right: DataFrame,
    keys: list[str],
    how: str,
    nulls_match: bool = False,
) -> DataFrame:
    """Join on ``keys``, preserving the column order of ``left``."""
    right_aliases = {key: f"_right_{key}" for key in keys}
    equal = F.equal_null if nulls_match else operator.eq
    conditions = [
        equal(F.col(key), F.col(alias)) for key, alias in right_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(right_aliases), conditions, how).drop(
        *right_aliases.values()
    )


def _validate_join_keys(
    large: DataFrame, small: DataFrame, on: str | Sequence[str], how: str
) -> list[str]:
    if how not in _LEFT_DRIVEN_JOINS:
        raise ValueError(f"how must be one of {_LEFT_DRIVEN_JOINS}, not {how!r}")
    keys = [on] if isinstance(on, str) else list(on)
    for key in keys:
        # Equal values of different types hash differently, so hot key detection would differ between the sides.
        if (
            large.schema[key].dataType.simpleString()
            != small.schema[key].dataType.simpleString()
        ):
            raise TypeError(
                f"the join column {key} must have the same type on both sides"
            )
    return keys
