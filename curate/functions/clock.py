"""Timestamp helpers. Expressions never read the wall clock or session time zone, so reruns are deterministic."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

from curate.defaults import RUN_DELAY
from curate.schema import BATCH

EPOCH = datetime(1970, 1, 1)

AsOf = datetime | Column | None


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime. For run metadata only; never written to data records."""
    return datetime.now(timezone.utc).replace(tzinfo=None)


def timestamp_ntz_literal(value: datetime) -> Column:
    """Build a ``timestamp_ntz`` literal, converting timezone-aware values to UTC first."""
    if value.tzinfo is not None:
        value = value.astimezone(timezone.utc).replace(tzinfo=None)
    return F.lit(value.isoformat()).cast("timestamp_ntz")


def resolve_as_of(as_of: AsOf = None) -> Column:
    """Return a row's reference time: ``as_of`` if given, otherwise the scheduled run time of its batch."""
    if as_of is None:
        return F.col(BATCH).cast("timestamp_ntz") + F.lit(RUN_DELAY)
    return timestamp_ntz_literal(as_of) if isinstance(as_of, datetime) else as_of


def to_utc_ntz(timestamp: Column) -> Column:
    """Convert a timezone-aware timestamp to ``timestamp_ntz`` in UTC."""
    return timestamp_ntz_literal(EPOCH) + F.unix_micros(timestamp) * F.lit(
        timedelta(microseconds=1)
    )


def hour_start(timestamp: Column) -> Column:
    """Truncate to the hour. Avoids ``date_trunc``, which is affected by the session time zone and its DST gaps."""
    midnight = timestamp.cast("date").cast("timestamp_ntz")
    return midnight + F.hour(timestamp) * F.lit(timedelta(hours=1))


def seconds_between(start: Column, end: Column) -> Column:
    """Return the seconds from ``start`` to ``end``, rounded down (so -0.5 becomes -1)."""
    return F.floor((end - start).cast("decimal(18,6)")).cast("long")
