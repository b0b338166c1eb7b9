"""The landing zone: raw CSV files from the source system, in one folder per batch date.

A file may also be split into consecutive chunks that each keep the original file name, as restored files are::

    2024-03-15/part-1.csv
    2024-03-15/piece-0/part-2.csv
    2024-03-15/piece-1/part-2.csv
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date, datetime
from fnmatch import fnmatchcase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from curate.defaults import DATA_FILE_PREFIX, DATA_FILE_SUFFIX, MAX_FILES_PER_INCREMENT
from curate.functions.clock import to_utc_ntz
from curate.functions.csv_fields import is_blank
from curate.operators.joins import lookup_join
from curate.operators.parsing import parse_header_layout, parse_lines
from curate.schema import BATCH, RECORD_SCHEMA
from curate.sources.inbox import file_stream_options, percent_decode
from curate.sources.lines import LINE_OPTIONS, line_text, mark_header_lines
from curate.storage.location import Location
from curate.storage.scratch import materialize

DATA_FILE_GLOB = f"{DATA_FILE_PREFIX}*{DATA_FILE_SUFFIX}"
BATCH_FOLDER_GLOB = "[0-9][0-9][0-9][0-9]-[0-1][0-9]-[0-3][0-9]"
CHUNK_PREFIX = "piece-"

_DATA_FILE_OPTIONS = {"pathGlobFilter": DATA_FILE_GLOB, "recursiveFileLookup": "true"}


def scan_csv(source: Location, schema: StructType = RECORD_SCHEMA) -> DataFrame:
    """Read the record lines of a CSV file, folder or glob, with their parsed values and a ``problem`` column."""
    text_df = source.spark.read.options(**LINE_OPTIONS).text(source.path)
    return parse_lines(_drop_headers(mark_header_lines(text_df)), schema)


class LandingZone:
    """Reads ``<root>/<batch date>/part-*.csv`` with a fixed schema and ignores all other files."""

    def __init__(self, root: Location, schema: StructType = RECORD_SCHEMA) -> None:
        self.spark = root.spark
        self.root = root
        self.schema = schema

    def folder(self, batch_date: date) -> Location:
        """Return the folder for a batch date."""
        return self.root / batch_date.isoformat()

    def batch_dates(self) -> list[date]:
        """List the dates of all batch folders, including those without data files, oldest first."""
        return [
            date.fromisoformat(name)
            for name in self.root.names()
            if fnmatchcase(name, BATCH_FOLDER_GLOB)
        ]

    def arrivals(self, batch_date: date) -> dict[str, datetime]:
        """Map each data file name in a batch to its UTC arrival time, without reading file contents."""
        folder = self.folder(batch_date)
        mtimes = (
            folder.modification_times()
            | (folder / f"{CHUNK_PREFIX}0").modification_times()
        )
        return {
            name: arrived_at
            for name, arrived_at in mtimes.items()
            if fnmatchcase(name, DATA_FILE_GLOB)
        }

    def data_files(self, batch_date: date) -> list[str]:
        """Return the sorted names of a batch's data files."""
        return sorted(self.arrivals(batch_date))

    def lines(self, batch_dates: Iterable[date] | None = None) -> DataFrame:
        """Read the record lines of the given batches (all by default), excluding headers and blank lines."""
        return _drop_headers(_extract_delivered_lines(self._text(batch_dates)))

    def scan(self, batch_dates: Iterable[date] | None = None) -> DataFrame:
        """Parse each record line by field position, setting ``problem`` for malformed lines."""
        return parse_lines(self.lines(batch_dates), self.schema)

    def scan_by_header(self, batch_dates: Iterable[date] | None = None) -> DataFrame:
        """Like :meth:`scan`, but map fields by header; see :func:`~curate.operators.parsing.parse_header_layout`."""
        text_df = self._text(batch_dates)
        layouts_df = _summarize_files(text_df).select(
            BATCH, "file_name", *parse_header_layout(F.col("header_line"), self.schema)
        )
        lines_df = lookup_join(
            _extract_delivered_lines(text_df),
            materialize(layouts_df, "layouts"),
            [BATCH, "file_name"],
        )
        records_df = lines_df.filter(~(F.col("is_header") & F.col("has_header")))
        parsed_df = parse_lines(
            records_df, self.schema, F.col("positions"), F.col("field_count")
        )
        return parsed_df.drop("is_header", "has_header", "positions", "field_count")

    def deltas(self, batch_dates: Iterable[date] | None = None) -> DataFrame:
        """Return one record per line, including malformed lines, with ``batch_date`` and ``source_file``."""
        return self.as_deltas(self.scan(batch_dates))

    def stream_deltas(self, max_files: int = MAX_FILES_PER_INCREMENT) -> DataFrame:
        """Stream the same rows as :meth:`deltas` as files arrive in any batch folder."""
        reader = self.spark.readStream.options(
            **LINE_OPTIONS | _DATA_FILE_OPTIONS | file_stream_options(max_files)
        )
        text_df = reader.text((self.root / BATCH_FOLDER_GLOB).path).filter(
            F.isnotnull(_batch_date())
        )
        return self.as_deltas(
            parse_lines(_drop_headers(_extract_delivered_lines(text_df)), self.schema)
        )

    def as_deltas(self, parsed_df: DataFrame) -> DataFrame:
        """Select the record and lineage columns from parsed lines."""
        return parsed_df.select(
            *self.schema.names, BATCH, F.col("file_name").alias("source_file")
        )

    def delivered_bytes(self, batch_dates: Iterable[date] | None = None) -> int:
        """Return the total size of the data files in bytes, using only file listings."""
        reader = self.spark.read.format("binaryFile").options(**_DATA_FILE_OPTIONS)
        return (
            reader.load(self._existing_folders(batch_dates))
            .agg(F.sum("length"))
            .first()[0]
            or 0
        )

    def files(self, batch_dates: Iterable[date] | None = None) -> DataFrame:
        """Return one row per non-empty data file, with ``arrived_at`` (UTC), ``header_line`` and ``record_lines``."""
        return _summarize_files(self._text(batch_dates))

    def _text(self, batch_dates: Iterable[date] | None) -> DataFrame:
        reader = self.spark.read.options(**LINE_OPTIONS | _DATA_FILE_OPTIONS)
        return reader.text(self._existing_folders(batch_dates)).filter(
            F.isnotnull(_batch_date())
        )

    def _existing_folders(self, batch_dates: Iterable[date] | None) -> list[str]:
        existing_dates = set(self.batch_dates())
        selected_dates = (
            existing_dates
            if batch_dates is None
            else existing_dates.intersection(batch_dates)
        )
        return [self.folder(batch_date).path for batch_date in sorted(selected_dates)]


def _extract_delivered_lines(text_df: DataFrame) -> DataFrame:
    return mark_header_lines(
        text_df, *_lineage_columns(), has_header=F.zeroifnull(_chunk_number()) == 0
    )


def _drop_headers(lines_df: DataFrame) -> DataFrame:
    return lines_df.filter(~F.col("is_header")).drop("is_header")


def _summarize_files(text_df: DataFrame) -> DataFrame:
    # Ordering by chunk number, split offset and row ID reproduces the original line order.
    position = F.struct(
        _chunk_number(), "_metadata.file_block_start", F.monotonically_increasing_id()
    )
    sort_key = F.when(~is_blank(line_text()), position)
    lines_df = text_df.select(
        *_lineage_columns(),
        line_text(),
        "_metadata.file_modification_time",
        sort_key.alias("place"),
    )
    return lines_df.groupBy(BATCH, "file_name").agg(
        to_utc_ntz(F.max("file_modification_time")).alias("arrived_at"),
        F.min_by("line_text", "place").alias("header_line"),
        F.greatest(F.count("place") - 1, F.lit(0)).alias("record_lines"),
    )


def _lineage_columns() -> list[Column]:
    return [
        _batch_date().alias(BATCH),
        percent_decode(F.col("_metadata.file_name")).alias("file_name"),
    ]


def _batch_date() -> Column:
    """Parse the batch date from the file path. Null for files in a batch subfolder that is not a chunk folder."""
    return (
        F.when(F.isnull(_chunk_number()), _folder_name(1))
        .otherwise(_folder_name(2))
        .try_cast("date")
    )


def _chunk_number() -> Column:
    folder = _folder_name(1)
    return F.when(
        folder.startswith(CHUNK_PREFIX),
        F.substr(folder, F.lit(len(CHUNK_PREFIX) + 1)).try_cast("long"),
    )


def _folder_name(levels_up: int) -> Column:
    return F.substring_index(
        F.substring_index("_metadata.file_path", "/", -1 - levels_up), "/", 1
    )
