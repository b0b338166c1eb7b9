"""Replay historical data through a streaming job to rebuild its output or backfill a new consumer.

Data is replayed in chunks called waves. The job processes each wave and stops, which limits the work lost to a
failure, then resumes from its checkpoint for the next wave.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from typing import TypeVar

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from curate.schema import BATCH
from curate.sources.archive import move_to_landing, unpack_archive
from curate.sources.inbox import stream_deltas
from curate.sources.landing import LandingZone
from curate.storage.location import Location, TemporaryFolder
from curate.streaming.sinks import await_queries

Item = TypeVar("Item")


def replay_deltas(
    deltas: DataFrame,
    inbox: Location,
    job: Callable[[DataFrame], Sequence[StreamingQuery]],
    num_waves: int = 2,
) -> None:
    """Deliver all batches of ``deltas`` to ``inbox``, oldest first, and run ``job`` on its stream after each wave."""
    pending_dir = TemporaryFolder(inbox, "_waiting") / "batches"
    deltas.write.partitionBy(BATCH).parquet(pending_dir.path)
    for wave in _split_into_waves(pending_dir.names(), num_waves):
        for name in wave:
            (pending_dir / name).move_to(inbox / name)
        await_queries(job(stream_deltas(inbox, deltas.schema)))


def replay_files(
    lines: DataFrame,
    landing: LandingZone,
    job: Callable[[LandingZone], Sequence[StreamingQuery]],
    num_waves: int = 2,
) -> None:
    """Restore all archived files, ordered by file name and then batch date, and run ``job`` after each wave."""
    file_parts = sorted(
        unpack_archive(lines, landing),
        key=lambda part: (part.name, part.batch_date, part.number),
    )
    for wave in _split_into_waves(file_parts, num_waves):
        move_to_landing(wave, landing)
        await_queries(job(landing))


def _split_into_waves(items: list[Item], num_waves: int) -> list[list[Item]]:
    wave_size = math.ceil(len(items) / num_waves)
    return [items[i * wave_size : (i + 1) * wave_size] for i in range(num_waves)]
