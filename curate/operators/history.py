"""Version history (SCD Type 2): the validity interval of each version of a party."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from curate.functions.clock import EPOCH, timestamp_ntz_literal
from curate.functions.compare import version
from curate.operators.joins import salted_join
from curate.operators.skew import measure_skew
from curate.schema import KEY, VERSION_ORDER
from curate.storage.scratch import materialize

_VALID_FROM, _TIE_BREAK = VERSION_ORDER


def build_version_history(records: DataFrame) -> DataFrame:
    """Return each party's versions with ``version_no``, ``valid_to`` and ``is_current``.

    For each party and update time, the version consists of the distinct records with the latest ingestion
    time. Records with a null key or update time cannot be sequenced and are dropped.

    Regular keys take one shuffle. Hot keys are partitioned by minute and numbered in parallel, so that
    no single task processes all versions of a key.
    """
    valid_records = records.dropna(subset=[KEY, _VALID_FROM])
    skew = measure_skew(valid_records, [KEY])
    versions = _regular_key_versions(valid_records.filter(~skew.is_hot([KEY])))
    if skew.hot_slots:
        hot_records = materialize(
            valid_records.filter(skew.is_hot([KEY])).distinct(), "hot-versions"
        )
        versions = versions.unionByName(_hot_key_versions(hot_records))
    return versions.withColumn("is_current", F.isnull("valid_to"))


def versions_as_of(history: DataFrame, as_of: datetime) -> DataFrame:
    """Return the rows of a version history that were valid at ``as_of``."""
    as_of_ts = timestamp_ntz_literal(as_of)
    return history.filter(
        (F.col(_VALID_FROM) <= as_of_ts)
        & (F.isnull("valid_to") | (F.col("valid_to") > as_of_ts))
    )


def _regular_key_versions(records: DataFrame) -> DataFrame:
    """Number and deduplicate versions using two windows that share one shuffle and one sort."""
    time_window = Window.partitionBy(KEY).orderBy(_VALID_FROM)
    record_window = Window.partitionBy(KEY).orderBy(
        _VALID_FROM, *records.drop(KEY, _VALID_FROM).columns
    )
    with_next_time = records.withColumns(
        {
            "_is_first_copy": F.rank().over(record_window)
            == F.row_number().over(record_window),
            "_next_time": F.lead(_VALID_FROM).over(record_window),
        }
    )
    # Among rows sharing an update time, only the last gets the next time from lead(). The range frame includes it.
    numbered = with_next_time.withColumns(
        {
            "version_no": F.dense_rank().over(time_window).cast("long"),
            "_next_time": F.max("_next_time").over(time_window),
            "_arrived_last": version() == F.max(version()).over(time_window),
        }
    )
    deduplicated = numbered.filter(F.col("_is_first_copy") & F.col("_arrived_last"))
    return deduplicated.select(
        *records.columns,
        "version_no",
        F.nullif("_next_time", _VALID_FROM).alias("valid_to"),
    )


def _hot_key_versions(distinct_records: DataFrame) -> DataFrame:
    """Number each key's distinct update times, then join back the last-ingested records for each time."""
    update_times = distinct_records.groupBy(KEY, _VALID_FROM).agg(
        F.max(_TIE_BREAK).alias(_TIE_BREAK)
    )
    return salted_join(
        distinct_records,
        _number_by_minute(update_times),
        update_times.columns,
        nulls_match=True,
    )


def _number_by_minute(update_times: DataFrame) -> DataFrame:
    """Sequence update times within one-minute buckets, then link buckets using one summary row per key and minute."""
    minute = (
        F.col(_VALID_FROM).cast("timestamp_ntz") - timestamp_ntz_literal(EPOCH)
    ).cast("interval minute")
    bucketed = update_times.withColumn("minute", minute)

    bucket_window = Window.partitionBy(KEY).orderBy("minute")
    bucket_stats = (
        bucketed.groupBy(KEY, "minute")
        .agg(F.count("*").alias("versions"), F.min(_VALID_FROM).alias("first_time"))
        .select(
            KEY,
            "minute",
            (F.sum("versions").over(bucket_window) - F.col("versions")).alias(
                "earlier_versions"
            ),
            F.lead("first_time").over(bucket_window).alias("next_time"),
        )
    )
    time_window = Window.partitionBy(KEY, "minute").orderBy(_VALID_FROM)
    return bucketed.join(bucket_stats, [KEY, "minute"]).select(
        *update_times.columns,
        (F.col("earlier_versions") + F.row_number().over(time_window)).alias(
            "version_no"
        ),
        F.coalesce(F.lead(_VALID_FROM).over(time_window), "next_time").alias(
            "valid_to"
        ),
    )
