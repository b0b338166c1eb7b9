"""Spark session creation and configuration tuning based on input size."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import SparkSession

from curate.defaults import BYTES_PER_SHUFFLE_PARTITION, MIN_SHUFFLE_PARTITIONS


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a UTC session with the Spark UI disabled. ``master`` defaults to the ``spark-submit`` value."""
    builder = SparkSession.builder.appName("curate").config(
        map={
            "spark.sql.session.timeZone": "UTC",
            "spark.ui.enabled": "false",
            **(settings or {}),
        }
    )
    return (builder.master(master) if master else builder).getOrCreate()


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's initial number of shuffle partitions."""
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


def settings_for_input_size(input_bytes: int) -> dict[str, str]:
    """Return Spark settings sized for ``input_bytes``: one shuffle partition per 256 MB, with a minimum of 200.

    The count is an upper bound, since adaptive query execution coalesces small partitions.
    """
    num_partitions = max(
        MIN_SHUFFLE_PARTITIONS, input_bytes // BYTES_PER_SHUFFLE_PARTITION
    )
    return {
        "spark.sql.shuffle.partitions": str(num_partitions),
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
    }


@contextmanager
def using_settings(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Apply session settings within a ``with`` block and restore the previous values on exit."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def using_defaults(
    spark: SparkSession, settings: Mapping[str, str]
) -> AbstractContextManager[None]:
    """Like :func:`using_settings`, but values already set on the session take precedence."""
    return using_settings(
        spark, {name: spark.conf.get(name, value) for name, value in settings.items()}
    )
