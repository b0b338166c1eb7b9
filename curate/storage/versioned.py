"""Versioned Parquet tables with atomic write-then-publish commits.

Overwriting in place deletes the old files before the new ones exist, so a failed run loses the table and a
job cannot read the directory it overwrites. Instead, each write goes to its own directory and is then
committed by a small pointer file::

    table/_data/write=w3f2a.../country=SG/part-....parquet
    table/_versions/00000007.json

Readers follow the latest pointer, so they always see a complete snapshot. Parquet readers skip directories
whose names start with an underscore, so reading the table root directly fails instead of mixing uncommitted
writes and old versions. For a directory that other tools can read, see :mod:`curate.storage.plain`.
"""

from __future__ import annotations

import dataclasses
import json
from collections.abc import Callable, Iterable, Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from curate.operators.skew import SkewStats
from curate.schema import BATCH, merge_schemas
from curate.sources.local import create_local_df
from curate.storage.buckets import write_buckets
from curate.storage.layout import BY_BATCH, FLAT, Layout
from curate.storage.location import Location, NewFolder
from curate.storage.watchers import notify_watchers

POINTER_FOLDER = "_versions"
WRITE_PREFIX = "write="


class ConcurrentWriteError(RuntimeError):
    """Raised when another writer published the same version first. Retry to build on its result."""


@dataclasses.dataclass(frozen=True)
class Version:
    """Metadata for one table version. Paths are relative to the data directory, or full URIs if external to it.

    If ``buckets`` is set, the first entry in ``folders`` is bucketed by party. ``increments`` hold records not yet
    merged into ``folders``. ``crowds`` holds skew statistics for keys with many tied rows, or None if the data was
    not produced by a merge. ``appended`` maps each stream that appends to the table to its last micro-batch ID.
    """

    number: int
    schema: StructType
    folders: Sequence[str] = ()
    buckets: int = 0
    increments: Sequence[str] = ()
    crowds: SkewStats | None = None
    appended: Mapping[str, int] = dataclasses.field(default_factory=dict)

    def successor(self, **changes) -> Version:
        """Return a copy with the next version number and the given fields replaced."""
        return dataclasses.replace(self, number=self.number + 1, **changes)

    def to_json(self) -> str:
        """Serialize this version to JSON for its pointer file."""
        skew_stats = self.crowds and [
            self.crowds.total_rows,
            self.crowds.slots,
            list(self.crowds.hot_slots.items()),
        ]
        return json.dumps(
            {**vars(self), "schema": self.schema.jsonValue(), "crowds": skew_stats}
        )

    @classmethod
    def from_json(cls, text: str) -> Version:
        """Deserialize a version from the contents of a pointer file."""
        fields = json.loads(text)
        skew_stats = fields["crowds"] and SkewStats(
            *fields["crowds"][:2], dict(fields["crowds"][2])
        )
        return cls(
            **{
                **fields,
                "schema": StructType.fromJson(fields["schema"]),
                "crowds": skew_stats,
            }
        )


class PublishedFolder:
    """Manages a table's version pointers, for one writer at a time. ``schema`` is used until the first write."""

    def __init__(
        self, root: Location, layout: Layout, schema: StructType | None = None
    ) -> None:
        self.spark = root.spark
        self.root = root
        self.layout = layout
        self.data = root / "_data"
        self.pointers = root / POINTER_FOLDER
        self._unwritten = Version(0, schema or StructType())
        self._own_folders: list[NewFolder] = []

    def current(self) -> Version:
        """Return the latest published version, or the empty version 0 if none has been published."""
        if pointer_files := self.pointers.names():
            return self.version(int(pointer_files[-1].removesuffix(".json")))
        if unexpected_entries := self.root.names():
            raise FileExistsError(
                f"{self.root} is not empty ({unexpected_entries[0]}) but has no published version"
            )
        return self._unwritten

    def version(self, number: int) -> Version:
        """Load the version with the given number."""
        return (
            Version.from_json((self.pointers / f"{number:08d}.json").read_text())
            if number
            else self._unwritten
        )

    def publish(self, version: Version) -> Version:
        """Commit an already written version, making it the current one."""
        try:
            self.pointers.create_file(f"{version.number:08d}.json", version.to_json())
        except FileExistsError as error:
            raise ConcurrentWriteError(
                f"{self.root} already has a version {version.number}"
            ) from error
        notify_watchers(self.root)
        return version

    def roll_back(self, number: int) -> Version:
        """Restore an earlier version by republishing it as the next one. No data is copied or deleted."""
        version = dataclasses.replace(
            self.version(number), number=self.current().number + 1
        )
        for folder in self.data_folders(version):
            if not folder.exists():
                raise FileNotFoundError(
                    f"version {number} needs {folder}, which is gone"
                )
        return self.publish(version)

    def data_folders(self, version: Version | None = None) -> list[Location]:
        """Return the Parquet directories referenced by a version (the current one by default)."""
        version = version or self.current()
        return [
            self.locate(folder) for folder in (*version.folders, *version.increments)
        ]

    def locate(self, folder: str) -> Location:
        """Resolve a path stored in version metadata to its location."""
        return (
            self.data / folder
            if folder.startswith(WRITE_PREFIX)
            else Location(self.spark, folder)
        )

    def unused_folders(self, keep_versions: int = 1) -> list[str]:
        """Return directories not referenced by the latest versions, for a retention policy to delete between runs."""
        if keep_versions < 1:
            raise ValueError("the current version must be kept")
        latest = self.current().number
        retained = (
            self.version(number)
            for number in range(latest, max(latest - keep_versions, 0), -1)
        )
        referenced = {
            _parse_write_folder(folder)
            for v in retained
            for folder in (*v.folders, *v.increments)
        }
        return [
            (self.data / name).path
            for name in self.data.names()
            if name not in referenced
        ]

    def superseded_history(self) -> list[str]:
        """Return the external directories that seeded the table and still exist but are no longer referenced."""
        current = self.current()
        superseded = set(self.version(min(current.number, 1)).folders) - set(
            current.folders
        )
        return sorted(
            name
            for name in superseded
            if not name.startswith(WRITE_PREFIX) and self.locate(name).exists()
        )

    def retire_own_folders(self, keep_versions: int = 1) -> None:
        """Delete unreferenced directories written by this instance so they do not accumulate in long-running jobs."""
        unused_paths = set(self.unused_folders(keep_versions))
        for folder in [
            folder for folder in self._own_folders if folder.path in unused_paths
        ]:
            folder.remove()
            self._own_folders.remove(folder)

    def _write(self, df: DataFrame, num_buckets: int = 0) -> str:
        folder = NewFolder(self.data, f"{WRITE_PREFIX}w")
        self._own_folders.append(folder)
        if num_buckets:
            write_buckets(df, folder, self.layout, num_buckets)
        else:
            self.layout.write(df, folder.path)
        return folder.name

    def _read(
        self,
        schema: StructType,
        folders: Sequence[str],
        only: Mapping[str, Sequence] | None = None,
    ) -> DataFrame:
        if not folders:
            return create_local_df(self.spark, [], schema)
        base_path = self.data.path if folders[0].startswith(WRITE_PREFIX) else None
        paths = (self.locate(folder).path for folder in folders)
        return self.layout.read(
            self.spark, schema, *paths, base_path=base_path, only=only
        )


class SnapshotTable(PublishedFolder):
    """A versioned table that is fully overwritten on each write."""

    def __init__(
        self, root: Location, layout: Layout = FLAT, schema: StructType | None = None
    ) -> None:
        super().__init__(root, layout, schema)

    def read(
        self, version: Version | None = None, only: Mapping[str, Sequence] | None = None
    ) -> DataFrame:
        """Read a version (the current one by default). ``only`` filters on partition column values."""
        version = version or self.current()
        return self._read(version.schema, version.folders, only)

    def draft(self, df: DataFrame, base: Version, num_buckets: int = 0) -> Version:
        """Write ``df`` as the version after ``base``. It can be read explicitly but is not current until published."""
        return Version(
            base.number + 1, df.schema, [self._write(df, num_buckets)], num_buckets
        )

    def replace(self, df: DataFrame) -> Version:
        """Write and publish ``df``, which may itself read from this table."""
        base = self.current()
        return self.publish(self.draft(df, base, base.buckets))

    def revise(self, transform: Callable[[DataFrame], DataFrame]) -> Version:
        """Apply ``transform`` and publish the result. It may change values, but not keys or record versions."""
        return self.replace(transform(self.read()))


class BatchTable(PublishedFolder):
    """A versioned table with per-batch overwrite and append. The layout must partition by batch first."""

    def __init__(
        self,
        root: Location,
        layout: Layout = BY_BATCH,
        schema: StructType | None = None,
    ) -> None:
        if layout.split_by[:1] != (BATCH,):
            raise ValueError(f"the layout must split by {BATCH} first")
        super().__init__(root, layout, schema)

    def batch_dates(self) -> set[date]:
        """Return the dates of all non-empty batches."""
        return set(map(_parse_batch_date, self.current().folders))

    def read(self, batch_dates: Iterable[date] | None = None) -> DataFrame:
        """Read the given batches (all batches by default)."""
        version = self.current()
        dates = set(
            map(_parse_batch_date, version.folders)
            if batch_dates is None
            else batch_dates
        )
        return self._read(
            version.schema,
            [
                folder
                for folder in version.folders
                if _parse_batch_date(folder) in dates
            ],
        )

    def added_by(self, version_numbers: Iterable[int]) -> DataFrame:
        """Read the rows added by the given versions."""
        added_folders = (
            set(self.version(n).folders) - set(self.version(n - 1).folders)
            for n in version_numbers
        )
        return self._read(self.current().schema, sorted(set().union(*added_folders)))

    def replace(self, df: DataFrame, batch_dates: Iterable[date] = ()) -> Version:
        """Overwrite the batches present in ``df`` in a single write, leaving all others unchanged.

        A batch listed in ``batch_dates`` that has no rows in ``df`` is cleared.
        """
        written = self._write_batches(df)
        replaced_dates = {*batch_dates, *map(_parse_batch_date, written)}
        base = self.current()
        retained = [
            folder
            for folder in base.folders
            if _parse_batch_date(folder) not in replaced_dates
        ]
        return self.publish(
            base.successor(
                schema=merge_schemas(base.schema, df.schema),
                folders=[*retained, *written],
            )
        )

    def revise(
        self, transform: Callable[[DataFrame], DataFrame], batch_dates: Iterable[date]
    ) -> Version:
        """Apply ``transform`` and publish the result. It must only modify rows in the given batches.

        A write directory is rewritten in full if it contains one of these batches or a superseded batch, so
        outdated rows remain only in :meth:`unused_folders`. Other write directories are neither read nor modified.
        """
        base = self.current()
        changed_dates = set(batch_dates)
        unchanged = {
            folder
            for folder in base.folders
            if _parse_batch_date(folder) not in changed_dates
        }
        stale_writes = {
            write
            for write in set(map(_parse_write_folder, base.folders))
            if not unchanged.issuperset(self._batches_in(write))
        }
        if not stale_writes:
            return base
        df = self._read(
            base.schema,
            [
                folder
                for folder in base.folders
                if _parse_write_folder(folder) in stale_writes
            ],
        )
        retained = [
            folder
            for folder in base.folders
            if _parse_write_folder(folder) not in stale_writes
        ]
        return self.publish(
            base.successor(folders=[*retained, *self._write_batches(transform(df))])
        )

    def append_once(self, df: DataFrame, query_id: str, micro_batch_id: int) -> Version:
        """Idempotently append a streaming micro-batch, skipping it if an earlier attempt already committed it."""
        base = self.current()
        if base.appended.get(query_id, -1) >= micro_batch_id:
            return base
        folders = [*base.folders, *self._write_batches(df)]
        last_batch_ids = {**base.appended, query_id: micro_batch_id}
        return self.publish(
            base.successor(
                schema=merge_schemas(base.schema, df.schema),
                folders=folders,
                appended=last_batch_ids,
            )
        )

    def _write_batches(self, df: DataFrame) -> list[str]:
        return self._batches_in(self._write(df))

    def _batches_in(self, write_folder: str) -> list[str]:
        return [f"{write_folder}/{name}" for name in self.locate(write_folder).names()]


def _parse_write_folder(folder: str) -> str:
    return folder.partition("/")[0]


def _parse_batch_date(folder: str) -> date:
    return date.fromisoformat(folder.rpartition("=")[2])
