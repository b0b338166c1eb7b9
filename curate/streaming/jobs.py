"""Streaming equivalents of the daily batch pipeline.

None of these jobs sets a watermark, because changes can arrive weeks late and must not be dropped.
Each returns its started queries; see :func:`curate.streaming.sinks.build_checkpointed_writer` for ``interval``.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import (
    BooleanType,
    LongType,
    StringType,
    StructType,
    TimestampNTZType,
)

from curate.defaults import ALLOWED_COUNTRIES, MAX_FILES_PER_INCREMENT
from curate.functions.clock import hour_start
from curate.functions.compare import share
from curate.operators.gate import findings, extract_rejects
from curate.operators.merge import to_merge_records, fill_ingested_at
from curate.operators.rules import (
    violates_any,
    first_violated_rule,
    hard_rules,
    violated_rule_names,
    filter_valid_rows,
    soft_rules,
)
from curate.schema import CHANGE_COLUMNS, DELTA_SCHEMA, RECORD_SCHEMA, build_schema
from curate.session import using_settings
from curate.sources.inbox import stream_versions
from curate.sources.landing import LandingZone
from curate.sources.tables import list_batch_dates
from curate.storage.curated import CuratedTable
from curate.storage.layout import Layout
from curate.storage.location import Location
from curate.storage.quarantine import Quarantine
from curate.storage.staging import StagingArea
from curate.storage.versioned import SnapshotTable
from curate.streaming.sinks import StreamOutput, build_checkpointed_writer

ROUTED_SCHEMA = build_schema(
    DELTA_SCHEMA,
    reject_reasons=StringType(),
    quality_flag=StringType(),
    route=StringType(),
)
CHANGE_SCHEMA = StructType([RECORD_SCHEMA[name] for name in CHANGE_COLUMNS])
HOURLY_SCHEMA = build_schema(
    hour_start=TimestampNTZType(),
    total_rows=LongType(),
    unknown_country_rows=LongType(),
    null_name_rows=LongType(),
    country_alert=BooleanType(),
    name_alert=BooleanType(),
)

_ROWS_PER_STATE_PARTITION = 20_000_000

# Retain recent versions of the hourly metrics so that slow readers can finish reading their snapshot.
_RETAINED_METRICS_VERSIONS = 10


class RoutedOutputs(StreamOutput):
    """The ``route=accepted`` and ``route=rejected`` partitions under ``root``, which are committed together."""

    def __init__(self, root: Location) -> None:
        super().__init__(root, ROUTED_SCHEMA, Layout(("route",), gather_folders=False))

    def accepted(self) -> DataFrame:
        """Return the rows that passed the hard rules, with their ``quality_flag``."""
        return (
            self.read()
            .filter(F.col("route") == "accepted")
            .drop("route", "reject_reasons")
        )

    def rejected(self) -> DataFrame:
        """Return the rows that violated a hard rule, with their ``reject_reasons``."""
        return (
            self.read()
            .filter(F.col("route") == "rejected")
            .drop("route", "quality_flag")
        )


def ingest_files(
    landing: LandingZone,
    staging: StagingArea,
    checkpoint: Location,
    interval: str | None = None,
    max_files: int = MAX_FILES_PER_INCREMENT,
) -> list[StreamingQuery]:
    """Stage each data file exactly once on arrival. Progress is tracked per file, so late files are ingested too."""

    def stage_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = staging.spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        staging.append_once(batch_df, query_id, batch_id)

    deltas = fill_ingested_at(landing.stream_deltas(max_files))
    return [
        build_checkpointed_writer(deltas, checkpoint, interval)
        .foreachBatch(stage_batch)
        .start()
    ]


def merge_continuously(
    deltas: DataFrame,
    curated: CuratedTable,
    checkpoint: Location,
    interval: str | None = None,
) -> list[StreamingQuery]:
    """Upsert the valid rows of each micro-batch into the curated table. The upsert is idempotent."""
    return [
        build_checkpointed_writer(deltas, checkpoint, interval)
        .foreachBatch(lambda df, _: _upsert(df, curated))
        .start()
    ]


def merge_staged_continuously(
    staging: StagingArea,
    curated: CuratedTable,
    quarantine: Quarantine,
    checkpoint: Location,
    interval: str | None = None,
    max_versions: int = MAX_FILES_PER_INCREMENT,
) -> list[StreamingQuery]:
    """Stream new rows from the staging area, quarantining invalid rows and upserting valid ones."""

    def merge_batch(versions_df: DataFrame, _batch_id: int) -> None:
        deltas = staging.added_by(version.number for version in versions_df.collect())
        rules = hard_rules()
        invalid_df = deltas.filter(violates_any(rules))
        quarantine.add_missing(
            extract_rejects(findings(invalid_df, rules)), list_batch_dates(invalid_df)
        )
        _upsert(deltas, curated)

    return [
        build_checkpointed_writer(
            stream_versions(staging, max_versions), checkpoint, interval
        )
        .foreachBatch(merge_batch)
        .start()
    ]


def _upsert(deltas: DataFrame, curated: CuratedTable) -> None:
    records_df = to_merge_records(filter_valid_rows(deltas, hard_rules()))
    if not records_df.isEmpty():
        curated.upsert(records_df)


def validate_and_route(
    deltas: DataFrame,
    outputs: RoutedOutputs,
    checkpoint: Location,
    interval: str | None = None,
    allowed_countries: Sequence[str] = ALLOWED_COUNTRIES,
) -> list[StreamingQuery]:
    """Route each row to the accepted or rejected output in a single pass over the input."""
    rules = hard_rules()
    is_invalid = violates_any(rules)
    validation_columns = {
        "reject_reasons": F.when(
            is_invalid, F.concat_ws(",", *violated_rule_names(rules))
        ),
        "quality_flag": F.when(
            ~is_invalid, first_violated_rule(soft_rules(allowed_countries))
        ),
        "route": F.when(is_invalid, "rejected").otherwise("accepted"),
    }
    return [outputs.start(deltas.withColumns(validation_columns), checkpoint, interval)]


def monitor_hourly_quality(
    deltas: DataFrame,
    metrics_table: SnapshotTable,
    checkpoint: Location,
    interval: str | None = None,
    allowed_countries: Sequence[str] = ALLOWED_COUNTRIES,
) -> list[StreamingQuery]:
    """Maintain soft-rule violation counts and alerts by ingestion hour. Streaming state is one row per hour."""
    country_rule, name_rule = soft_rules(allowed_countries)
    total = F.count("*")
    unknown_countries = F.count_if(country_rule.broken)
    null_names = F.count_if(name_rule.broken)
    hourly_df = (
        fill_ingested_at(deltas)
        .groupBy(hour_start(F.col("ingested_at")).alias("hour_start"))
        .agg(
            total.alias("total_rows"),
            unknown_countries.alias("unknown_country_rows"),
            null_names.alias("null_name_rows"),
            (share(unknown_countries, total) > country_rule.threshold).alias(
                "country_alert"
            ),
            (share(null_names, total) > name_rule.threshold).alias("name_alert"),
        )
    )

    def publish_metrics(metrics_df: DataFrame, _batch_id: int) -> None:
        metrics_table.replace(metrics_df.repartition(1))
        metrics_table.retire_own_folders(_RETAINED_METRICS_VERSIONS)

    # Each state partition writes a file per micro-batch. With one row per hour, a few are enough on any cluster.
    with using_settings(deltas.sparkSession, {"spark.sql.shuffle.partitions": "4"}):
        return [
            build_checkpointed_writer(hourly_df, checkpoint, interval)
            .outputMode("complete")
            .foreachBatch(publish_metrics)
            .start()
        ]


def drop_redeliveries(
    deltas: DataFrame,
    changes: StreamOutput,
    checkpoint: Location,
    interval: str | None = None,
    expected_rows: int | None = None,
) -> list[StreamingQuery]:
    """Deduplicate the stream, appending only the first occurrence of each change however late it is redelivered.

    The number of state partitions is permanently fixed on the first run. It is derived from ``expected_rows``, the
    row count over the stream's lifetime, and defaults to the session's shuffle partition count.
    """
    spark = deltas.sparkSession
    settings = _large_state_settings(keeps_running=interval is not None)
    if expected_rows is not None:
        num_partitions = max(
            spark.sparkContext.defaultParallelism,
            expected_rows // _ROWS_PER_STATE_PARTITION,
        )
        settings["spark.sql.shuffle.partitions"] = str(num_partitions)
    deduplicated_df = _deduplicate_arrow_batches(
        deltas.select(*changes.schema.names)
    ).dropDuplicates()
    with using_settings(spark, settings):
        return [changes.start(deduplicated_df, checkpoint, interval)]


def _deduplicate_arrow_batches(df: DataFrame) -> DataFrame:
    """Drop duplicate rows within each Arrow batch.

    Spark deduplicates a stream only after the shuffle, so a heavily duplicated change would skew a single task.
    """

    def deduplicate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from pa.table(batch).group_by(
                batch.schema.names, use_threads=False
            ).aggregate([]).to_batches()

    return df.mapInArrow(deduplicate, df.schema)


def _large_state_settings(keeps_running: bool) -> dict[str, str]:
    """Return RocksDB state store settings that keep unbounded state on disk.

    A long-running query uses changelog checkpointing and takes snapshots in the background. An ``availableNow``
    query stops before those background snapshots run, so it takes a snapshot on every commit instead.
    """
    prefix = "spark.sql.streaming.stateStore"
    return {
        f"{prefix}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        f"{prefix}.rocksdb.changelogCheckpointing.enabled": str(keeps_running).lower(),
        f"{prefix}.rocksdb.trackTotalNumberOfRows": "false",
    }
