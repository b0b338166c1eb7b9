"""Quarantine table that retains every rejected record and its reject reason for auditing."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from curate.schema import BATCH, REJECT_SCHEMA
from curate.sources.local import create_local_df
from curate.storage.layout import BY_REASON_AND_BATCH
from curate.storage.location import Location
from curate.storage.plain import PlainFolder
from curate.storage.watchers import notify_watchers


class Quarantine:
    """A Parquet table partitioned by reject reason and batch. Rows are never deleted."""

    def __init__(self, root: Location, schema: StructType = REJECT_SCHEMA) -> None:
        self.root = root
        self.schema = schema
        self.layout = BY_REASON_AND_BATCH

    def read(self, batch_dates: Sequence[date] | None = None) -> DataFrame:
        """Read the rejected records for the given batches (all batches by default)."""
        if not self.root.exists():
            self._folder().finish_interrupted_swap()
        if not self.root.exists():
            return create_local_df(self.root.spark, [], self.schema)
        partition_filter = None if batch_dates is None else {BATCH: batch_dates}
        return self.layout.read(
            self.root.spark, self.schema, self.root.path, only=partition_filter
        )

    def append(self, rejects_df: DataFrame) -> None:
        """Append rows without deduplicating, e.g. when migrating an existing quarantine."""
        self._folder().finish_interrupted_swap()
        self.layout.write(
            rejects_df.select(*self.schema.names), self.root.path, append=True
        )
        notify_watchers(self.root)

    def add_missing(self, rejects_df: DataFrame, batch_dates: Sequence[date]) -> None:
        """Append the rejected records for ``batch_dates`` that are not already stored.

        This is idempotent: a retry completes a partial append without adding duplicates. Only the partitions
        for these batches are compared, so the cost does not grow with the table's history.
        """
        if not batch_dates:
            return
        incoming_df = rejects_df.filter(
            rejects_df[BATCH].isin(list(batch_dates))
        ).select(*self.schema.names)
        self.append(incoming_df.subtract(self.read(batch_dates).distinct()))

    def revise(self, transform: Callable[[DataFrame], DataFrame]) -> None:
        """Rewrite the table with ``transform`` applied. Must not run concurrently with an append."""
        self._folder().finish_interrupted_swap()
        self._folder().replace(transform(self.read()))
        notify_watchers(self.root)

    def unused_folders(self) -> list[str]:
        """Return the directories that :meth:`revise` superseded or left incomplete."""
        return self._folder().unused_folders()

    def _folder(self) -> PlainFolder:
        return PlainFolder(self.root, self.layout)
