"""Helpers to start and await streaming queries, and an exactly-once Parquet sink."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from curate.session import using_defaults
from curate.storage.layout import FLAT, Layout
from curate.storage.location import Location


def build_checkpointed_writer(
    df: DataFrame, checkpoint: Location, interval: str | None
) -> DataStreamWriter:
    """Build a writer that triggers every ``interval`` (e.g. ``"1 minute"``), or uses ``availableNow`` without one."""
    writer = df.writeStream.option("checkpointLocation", checkpoint.path)
    return (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )


def await_queries(queries: Sequence[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    try:
        while not all([query.awaitTermination(timeout=1) for query in queries]):
            pass
    finally:
        for query in queries:
            query.stop()


@dataclass(frozen=True)
class StreamOutput:
    """An append-only Parquet sink for a single streaming query.

    Spark reads only the files committed to the sink's metadata log, so partial output from a failed
    micro-batch is never visible.
    """

    root: Location
    schema: StructType
    layout: Layout = FLAT

    def start(
        self, df: DataFrame, checkpoint: Location, interval: str | None = None
    ) -> StreamingQuery:
        """Start a streaming query that appends ``df`` to this sink."""
        writer = build_checkpointed_writer(
            self.layout.arrange(df.select(*self.schema.names)), checkpoint, interval
        )
        writer = writer.format("parquet").options(**self.layout.write_options)
        with using_defaults(df.sparkSession, self.layout.task_settings):
            return writer.partitionBy(*self.layout.split_by).start(self.root.path)

    def read(self) -> DataFrame:
        """Read all rows committed so far."""
        return self.layout.read(self.root.spark, self.schema, self.root.path)
