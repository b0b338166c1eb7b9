"""Restore source files from the line archive, a table that stores one row per line.

A text file can only be written by one task, so each file is restored as numbered chunks that are written in parallel.
A small file has one chunk. Chunks keep the original file name and, in order, reproduce the file line for line.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from datetime import date
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curate.functions.csv_fields import is_blank
from curate.schema import BATCH
from curate.sources.landing import CHUNK_PREFIX, LandingZone
from curate.storage.location import Location, TemporaryFolder

LINES_PER_CHUNK = 1_000_000

# Renames are I/O-bound, so many can run concurrently.
_PARALLEL_RENAMES = 16


@dataclass(frozen=True)
class UnpackedChunk:
    """A fully written file chunk in its own temporary ``folder``, ready to be moved into its batch folder."""

    batch_date: date
    name: str
    number: int
    folder: Location


def restore(
    lines_df: DataFrame, landing: LandingZone, lines_per_piece: int = LINES_PER_CHUNK
) -> None:
    """Restore archived files to a landing zone so that their batches can be reloaded."""
    move_to_landing(unpack_archive(lines_df, landing, lines_per_piece), landing)


def unpack_archive(
    lines_df: DataFrame, landing: LandingZone, lines_per_piece: int = LINES_PER_CHUNK
) -> list[UnpackedChunk]:
    """Write the archived files as chunks to a hidden temporary folder in the landing zone."""
    text = F.col("line_text")
    # Offset by the highest header line number so every header lands in its file's first chunk, where readers expect it.
    headers_df = (
        lines_df.filter(~is_blank(text))
        .groupBy(BATCH, "file_name")
        .agg(F.min("line_no").alias("line_no"))
    )
    ((max_header_line_no,),) = headers_df.agg(F.zeroifnull(F.max("line_no"))).collect()
    chunk_no = F.greatest(
        F.floor((F.col("line_no") - max_header_line_no) / lines_per_piece), F.lit(0)
    )
    # Double a trailing carriage return, because readers strip one as part of the line ending.
    escaped = F.when(text.endswith("\r"), F.concat(text, F.lit("\r"))).otherwise(text)

    temp_folder = TemporaryFolder(landing.root, "_unpacked") / "files"
    (
        lines_df.select(
            BATCH,
            F.concat_ws("-", chunk_no, "file_name").alias("piece"),
            "line_no",
            escaped.alias("text"),
        )
        .repartition(BATCH, "piece")
        .sortWithinPartitions(BATCH, "piece", "line_no")
        .drop("line_no")
        .write.partitionBy(BATCH, "piece")
        .option("maxRecordsPerFile", 0)
        .text(temp_folder.path)
    )
    return list(_list_written_chunks(temp_folder))


def move_to_landing(chunks: Sequence[UnpackedChunk], landing: LandingZone) -> None:
    """Move unpacked chunks into their batch folders without overwriting or duplicating existing files."""

    def move_chunk(chunk: UnpackedChunk) -> None:
        batch_folder = landing.folder(chunk.batch_date)
        if (batch_folder / chunk.name).exists():
            raise FileExistsError((batch_folder / chunk.name).path)
        target_folder = batch_folder / f"{CHUNK_PREFIX}{chunk.number}"
        target_folder.create_folder()
        (part_file_name,) = chunk.folder.names()
        (chunk.folder / part_file_name).move_to(target_folder / chunk.name)

    with ThreadPoolExecutor(_PARALLEL_RENAMES) as pool:
        list(pool.map(move_chunk, chunks))


def _list_written_chunks(root: Location) -> Iterator[UnpackedChunk]:
    for batch_folder in root.names():
        batch_date = date.fromisoformat(batch_folder.partition("=")[2])
        for chunk_folder in (root / batch_folder).names():
            chunk_no, _, file_name = unquote(chunk_folder.partition("=")[2]).partition(
                "-"
            )
            # Keep these characters escaped to prevent path traversal out of the batch folder.
            file_name = file_name.replace("/", "%2F").replace(":", "%3A")
            yield UnpackedChunk(
                batch_date, file_name, int(chunk_no), root / batch_folder / chunk_folder
            )
