"""The staging area and its batch completion markers."""

from __future__ import annotations

import itertools
import json
from collections.abc import Iterable, Mapping, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame

from curate.schema import DELTA_SCHEMA, MARKER_SCHEMA
from curate.sources.local import create_local_df
from curate.storage.layout import BY_BATCH_AND_COUNTRY, Layout
from curate.storage.location import Location
from curate.storage.versioned import BatchTable

_MARKER_SUFFIX = ".done"


class StagingArea(BatchTable):
    """Typed deltas with lineage columns, partitioned by batch and country."""

    def __init__(self, root: Location, layout: Layout = BY_BATCH_AND_COUNTRY) -> None:
        super().__init__(root, layout, DELTA_SCHEMA)


class BatchMarkers:
    """A directory of ``<batch date>.<number>.done`` marker files, one for each time a batch was completed.

    Each file has the completion timestamp on the first line and the batch's source file names on the second.
    """

    def __init__(self, root: Location) -> None:
        self.root = root

    def marked(self) -> set[date]:
        """Return the batch dates that have a marker, even an empty one."""
        return set(self._latest_numbers())

    def unmarked(self, batch_dates: Iterable[date]) -> list[date]:
        """Return the given batch dates that have no marker, oldest first."""
        return sorted(set(batch_dates) - self.marked())

    def mark(
        self, batch_date: date, completed_at: datetime | None, files: Sequence[str] = ()
    ) -> None:
        """Write a completion marker for a batch."""
        candidate_names = (
            _marker_name(batch_date, number) for number in itertools.count(1)
        )
        file_name = next(
            name for name in candidate_names if not (self.root / name).exists()
        )
        self.root.create_file(
            file_name,
            f"{completed_at.isoformat() if completed_at else ''}\n{json.dumps(files)}",
        )

    def late_files(
        self, batch_date: date, arrival_times: Mapping[str, datetime]
    ) -> list[str]:
        """Return the files of a completed batch that are not listed in its latest marker.

        If the marker lists no files, return those that arrived after its timestamp, or all if it has no timestamp.
        """
        completed_at, files = self._content(
            batch_date, self._latest_numbers()[batch_date]
        )
        if files:
            return sorted(arrival_times.keys() - files)
        return sorted(
            name
            for name, arrival in arrival_times.items()
            if completed_at is None or arrival > completed_at
        )

    def load(self, markers_df: DataFrame) -> None:
        """Import markers from a DataFrame of ``batch_date`` and ``completed_at`` with one row per day."""
        for marker in markers_df.select(*MARKER_SCHEMA.names).collect():
            self.mark(*marker)

    def read(self) -> DataFrame:
        """Return the latest marker for each batch as a DataFrame of ``batch_date`` and ``completed_at``."""
        rows = [
            (day, self._content(day, number)[0])
            for day, number in self._latest_numbers().items()
        ]
        return create_local_df(self.root.spark, rows, MARKER_SCHEMA)

    def _latest_numbers(self) -> dict[date, int]:
        name_parts = (
            name.split(".")
            for name in self.root.names()
            if name.endswith(_MARKER_SUFFIX)
        )
        return dict(
            sorted(
                (date.fromisoformat(day), int(number)) for day, number, _ in name_parts
            )
        )

    def _content(
        self, batch_date: date, number: int
    ) -> tuple[datetime | None, list[str]]:
        timestamp, _, files_json = (
            (self.root / _marker_name(batch_date, number)).read_text().partition("\n")
        )
        return (
            datetime.fromisoformat(timestamp.strip()) if timestamp.strip() else None
        ), json.loads(files_json or "[]")


def _marker_name(batch_date: date, number: int) -> str:
    return f"{batch_date}.{number}{_MARKER_SUFFIX}"
