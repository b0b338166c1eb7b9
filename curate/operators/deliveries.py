"""Arrival time, header and size checks for delivered files."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from curate.defaults import (
    BYTES_PER_SHUFFLE_PARTITION,
    FILE_WAIT_TIMEOUT,
    MAX_ROWS_PER_FILE,
    MIN_SHUFFLE_PARTITIONS,
)
from curate.functions.clock import resolve_as_of
from curate.functions.csv_fields import is_blank, is_data_file
from curate.operators.joins import lookup_join
from curate.operators.parsing import parse_lines
from curate.schema import BATCH, RECORD_COLUMNS


def data_files(lines: DataFrame) -> DataFrame:
    """Return one row per archived data file, with its ``arrived_at``, header and ``record_lines`` count."""
    has_text = ~is_blank(F.col("line_text"))
    return (
        lines.filter(is_data_file(F.col("file_name")))
        .groupBy(BATCH, "file_name")
        .agg(
            F.max("arrived_at").alias("arrived_at"),
            F.min_by("line_text", F.when(has_text, F.col("line_no"))).alias(
                "header_line"
            ),
            F.min(F.when(has_text, F.col("line_no"))).alias("header_line_no"),
            F.greatest(F.count_if(has_text) - 1, F.lit(0)).alias("record_lines"),
        )
    )


def validate_headers(
    files: DataFrame, expected_columns: Sequence[str] = RECORD_COLUMNS
) -> DataFrame:
    """Return each file's header ``verdict``: ``OK``, ``WRONG_ORDER``, ``MISMATCH`` or ``EMPTY``, ignoring case.

    Fields are read by position, so an unexpected header means values are silently loaded into the wrong columns.
    """
    return files.select(
        BATCH,
        "file_name",
        "header_line",
        _header_status(expected_columns).alias("verdict"),
        "record_lines",
    )


def parse_records_by_header(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Parse the archived ``lines`` of ``files`` into records, mapping reordered columns by header name.

    ``read_by_name`` flags rows from files whose header has the expected names in a different order. All other
    files are read by position, as usual.
    """
    is_reordered = _header_status(RECORD_COLUMNS) == "WRONG_ORDER"
    positions = [
        F.when(is_reordered, F.array_position(_header_names(), name) - 1)
        .otherwise(index)
        .cast("int")
        for index, name in enumerate(RECORD_COLUMNS)
    ]
    layouts = files.select(
        BATCH,
        "file_name",
        "header_line_no",
        is_reordered.alias("read_by_name"),
        F.array(*positions).alias("positions"),
    )
    is_record = (F.col("line_no") > F.col("header_line_no")) & ~is_blank(
        F.col("line_text")
    )
    record_lines = lookup_join(lines, layouts, [BATCH, "file_name"]).filter(is_record)
    parsed = parse_lines(record_lines, positions=F.col("positions"))
    return parsed.select(*RECORD_COLUMNS, BATCH, "file_name", "read_by_name", "problem")


def _header_names() -> Column:
    return F.split(F.lower("header_line"), ",")


def _header_status(expected_columns: Sequence[str]) -> Column:
    actual = _header_names()
    expected = F.lit([name.lower() for name in expected_columns])
    return (
        F.when(F.isnull("header_line"), "EMPTY")
        .when(actual == expected, "OK")
        .when(F.sort_array(actual) == F.sort_array(expected), "WRONG_ORDER")
        .otherwise("MISMATCH")
    )


def build_date_spine(df: DataFrame) -> DataFrame:
    """Return every date from the first to the last batch of ``df``, including dates without rows."""
    return df.agg(F.explode(F.sequence(F.min(BATCH), F.max(BATCH))).alias(BATCH))


def arrival_status(
    files: DataFrame, date_spine: DataFrame, timeout: timedelta = FILE_WAIT_TIMEOUT
) -> DataFrame:
    """Classify each date in ``date_spine`` as ``READY``, ``WAITED`` or ``TIMED_OUT`` by its first file arrival."""
    deadline = resolve_as_of() + F.lit(timeout)
    batches = files.groupBy(BATCH).agg(
        F.count("*").alias("file_count"),
        F.count_if(F.col("arrived_at") <= deadline).alias("files_in_time"),
        F.min("arrived_at").alias("first_arrival"),
        F.max("arrived_at").alias("last_arrival"),
    )
    earliest = F.col("first_arrival")
    status = (
        F.when(earliest <= resolve_as_of(), "READY")
        .when(earliest <= deadline, "WAITED")
        .otherwise("TIMED_OUT")
    )
    return (
        date_spine.join(batches, BATCH, "left").fillna(0).withColumn("status", status)
    )


def find_late_files(files: DataFrame, markers: DataFrame) -> DataFrame:
    """Return files that arrived after their batch completed, or whose batch marker has no completion time."""
    completed_at = F.col("completed_at")
    return files.join(markers, BATCH).filter(
        completed_at.isNull() | (F.col("arrived_at") > completed_at)
    )


def estimate_load_sizing(
    lines: DataFrame, max_rows_per_file: int = MAX_ROWS_PER_FILE
) -> DataFrame:
    """Return each batch's byte and record counts, and the shuffle partitions and staged files needed to load it."""
    has_text = ~is_blank(F.col("line_text"))
    per_file = (
        parse_lines(lines.filter(is_data_file(F.col("file_name"))))
        .groupBy(BATCH, "file_name", "country")
        .agg(
            F.sum(F.octet_length("line_text") + 1).alias("bytes"),
            F.count_if(has_text).alias("lines"),
            F.min(F.when(has_text, F.col("line_no"))).alias("first_line"),
        )
    )
    # The header was counted under the value in its country field. Subtracting it from that group avoids a second scan.
    has_header = F.col("first_line") == F.min("first_line").over(
        Window.partitionBy(BATCH, "file_name")
    )
    per_country = (
        per_file.withColumn(
            "records", F.col("lines") - F.when(has_header, 1).otherwise(0)
        )
        .groupBy(BATCH, "country")
        .agg(F.sum("bytes").alias("bytes"), F.sum("records").alias("records"))
    )
    num_partitions = F.floor(F.sum("bytes") / BYTES_PER_SHUFFLE_PARTITION)
    return per_country.groupBy(BATCH).agg(
        F.sum("bytes").alias("csv_bytes"),
        F.greatest(num_partitions, F.lit(MIN_SHUFFLE_PARTITIONS)).alias(
            "shuffle_partitions"
        ),
        F.sum("records").alias("record_count"),
        F.max("records").alias("largest_country_rows"),
        F.sum(F.ceil(F.col("records") / max_rows_per_file)).alias("min_staged_files"),
    )
