"""Null-safe comparisons and ratio helpers."""

from __future__ import annotations

import operator
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from curate.schema import VERSION_ORDER


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR. Evaluates to false if there are none."""
    return reduce(operator.or_, conditions, F.lit(False))


def version(order_by: Sequence[str] = VERSION_ORDER) -> Column:
    """Return a record's version as a comparable struct, in which nulls sort first and compare equal."""
    return F.struct(*order_by)


def share(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator / denominator``, or null if the denominator is zero."""
    return F.try_divide(numerator, denominator)


def percent(count: Column, total: Column) -> Column:
    """Return ``count`` as a percentage of ``total``, rounded half up to two decimals, or null if ``total`` is zero.

    Rounding uses integer arithmetic, because floating-point error can make an exact half round down.
    """
    return F.call_function("div", 20_000 * count + total, F.nullifzero(2 * total)) / 100


def sum_where(condition: Column, amount: Column | str) -> Column:
    """Aggregate function: sum ``amount`` over the rows matching ``condition``, or return 0 if none match."""
    value = F.col(amount) if isinstance(amount, str) else amount
    return F.coalesce(F.sum(F.when(condition, value)), F.lit(0))


def has_multiple_values(column: str) -> Column:
    """Aggregate function: check whether ``column`` has more than one distinct value, counting null as a value."""
    partly_null = F.count(column).between(1, F.count("*") - 1)
    return partly_null | ~F.min(column).eqNullSafe(F.max(column))
