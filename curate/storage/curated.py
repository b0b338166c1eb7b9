"""The curated table: the latest record for each party, partitioned by country."""

from __future__ import annotations

import dataclasses
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from curate.operators.latest import (
    detect_tie_skew,
    split_latest_by_skew,
    latest_per_key,
)
from curate.operators.merge import (
    active,
    combine,
    merge_into_buckets,
    merge_latest,
    soft_deleted,
    split_by_party,
)
from curate.operators.skew import SkewStats
from curate.schema import KEY, RECORD_SCHEMA, merge_schemas
from curate.session import using_settings
from curate.storage.buckets import read_buckets
from curate.storage.layout import BY_COUNTRY
from curate.storage.location import Location
from curate.storage.plain import read_plain
from curate.storage.versioned import WRITE_PREFIX, SnapshotTable, Version


class CuratedTable(SnapshotTable):
    """Versioned table of curated records. A missing folder reads as empty; unreadable history raises an error.

    :meth:`merge` rewrites the table, while :meth:`upsert` only appends to it. Neither changes the storage layout,
    regardless of table size; only :meth:`rewrite` does.
    """

    def __init__(self, root: Location) -> None:
        super().__init__(root, BY_COUNTRY, RECORD_SCHEMA)

    def adopt(self, history: Location, schema: StructType | None = None) -> None:
        """Initialise a new table from existing Parquet data without copying or modifying it.

        If ``schema`` is omitted, use the record schema plus any additional columns found in the files.
        """
        if not history.exists():
            raise FileNotFoundError(history.path)
        if schema is None:
            history_df = read_plain(history).drop(
                *self.layout.stored_schema(StructType()).names
            )
            schema = merge_schemas(RECORD_SCHEMA, history_df.schema)
        self.publish(Version(1, schema, [history.uri()]))

    def adopted_history(self) -> DataFrame:
        """Return the initial rows registered by :meth:`adopt`, if any."""
        first = self.version(min(self.current().number, 1))
        return self._read(
            first.schema,
            [folder for folder in first.folders if not folder.startswith(WRITE_PREFIX)],
        )

    def read(
        self, version: Version | None = None, only: Mapping[str, Sequence] | None = None
    ) -> DataFrame:
        """Read a table version. Increments are merged on read, only for the parties they contain."""
        version = version or self.current()
        if not version.increments:
            return super().read(version, only)
        history_df = super().read(version)
        increments_df = self._read(version.schema, version.increments)
        if version.crowds:
            matched_df, unmatched_df = split_by_party(history_df, increments_df)
            df = unmatched_df.union(
                combine(
                    *split_latest_by_skew(
                        combine(matched_df, increments_df), version.crowds
                    )
                )
            )
        else:
            df = merge_latest(history_df, increments_df)
        for name, values in (only or {}).items():
            df = df.filter(df[name].isin(list(values)))
        return df

    def latest(self) -> DataFrame:
        """Return each party's latest records, deduplicating the stored history if it has never been merged."""
        version = self.current()
        return (
            self.read(version)
            if version.crowds or version.increments
            else latest_per_key(self.read(version))
        )

    def active(self) -> DataFrame:
        """Return the latest records of active parties."""
        return active(self.latest())

    def soft_deleted(self) -> DataFrame:
        """Return the latest records of soft-deleted parties."""
        return soft_deleted(self.latest())

    def merge(self, updates_df: DataFrame) -> Version:
        """Merge ``updates_df`` into the table. Merges are idempotent and order-independent.

        The history is read once. ``updates_df`` is read twice, so it should be materialised or cheap to compute.
        """
        return self.publish(self.draft_merge(updates_df, self.current()))

    def upsert(self, updates_df: DataFrame) -> Version:
        """Like :meth:`merge`, but store the latest records in ``updates_df`` as an increment without reading history.

        Increments add merge-on-read overhead until the next merge or :meth:`rewrite` compacts them.
        """
        base = self.current()
        skew_stats = detect_tie_skew(updates_df, base.crowds)
        latest_df = combine(
            self._read(base.schema, []),
            combine(*split_latest_by_skew(updates_df, skew_stats)),
        )
        increments = [*base.increments, self._write(latest_df)]
        is_merged = base.crowds or not base.folders
        return self.publish(
            base.successor(
                schema=latest_df.schema,
                increments=increments,
                crowds=skew_stats if is_merged else None,
            )
        )

    def rewrite(self, buckets: int | None = None) -> Version:
        """Compact the increments and, if ``buckets`` is given, set the table's bucket count; 0 disables bucketing.

        Merging into a table bucketed by party shuffles only the incoming records, but requires a session that
        can register tables in its catalog. About 1.5 million rows per bucket gives well-sized files.
        """
        base = self.current()
        return self.publish(
            self.draft_merge(self._read(base.schema, []), base, buckets)
        )

    def revise(self, transform: Callable[[DataFrame], DataFrame]) -> Version:
        """Update values other than keys and versions, compacting increments and preserving bucketing and skew stats."""
        base = self.current()
        if not base.crowds:
            return super().revise(transform)
        df = transform(self.read(base))
        is_skewed = base.crowds.is_hot([KEY])
        draft = self.draft_apart(
            df.filter(~is_skewed), df.filter(is_skewed), base.crowds, base, base.buckets
        )
        return self.publish(draft)

    def draft_merge(
        self, updates_df: DataFrame, base: Version, buckets: int | None = None
    ) -> Version:
        """Merge ``updates_df`` into ``base`` and write the result without publishing it."""
        buckets = base.buckets if buckets is None else buckets
        incoming_df = combine(self._read(base.schema, base.increments), updates_df)
        combined_df = combine(self._read(base.schema, base.folders), incoming_df)
        skew_stats = detect_tie_skew(
            updates_df if base.crowds else combined_df, base.crowds
        )
        regular_df, skewed_df = split_latest_by_skew(combined_df, skew_stats)
        if not buckets or buckets != base.buckets:
            return self.draft_apart(regular_df, skewed_df, skew_stats, base, buckets)
        with read_buckets(
            self.locate(base.folders[0]), self.layout, base.schema, buckets
        ) as bucketed_df:
            is_regular = ~skew_stats.is_hot([KEY])
            regular_df = merge_into_buckets(
                bucketed_df.filter(is_regular), incoming_df.filter(is_regular), buckets
            )
            return self.draft_apart(regular_df, skewed_df, skew_stats, base, buckets)

    def draft_apart(
        self,
        regular_df: DataFrame,
        skewed_df: DataFrame,
        skew_stats: SkewStats,
        base: Version,
        buckets: int,
    ) -> Version:
        """Write merged records. When bucketing, store hot keys separately so their tied rows do not skew a bucket."""
        if not buckets:
            return dataclasses.replace(
                self.draft(combine(regular_df, skewed_df), base), crowds=skew_stats
            )
        # With one shuffle partition per bucket, the write can reuse the merge's shuffle.
        with using_settings(self.spark, {"spark.sql.shuffle.partitions": str(buckets)}):
            version = self.draft(regular_df, base, buckets)
        skewed_folders = [self._write(skewed_df)] if skew_stats.hot_slots else []
        return dataclasses.replace(
            version, folders=[*version.folders, *skewed_folders], crowds=skew_stats
        )
