"""Read source text files line by line.

Spark's CSV source drops tab-only lines as blank, treats any carriage return as a line ending, and validates only the
columns that a query selects. Files are therefore read as plain text, which is still splittable across tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from curate.functions.csv_fields import is_blank
from curate.schema import build_schema

# Text source options: only a line feed ends a line.
LINE_OPTIONS = {"lineSep": "\n"}


def line_text() -> Column:
    """Return the text source's line without the trailing carriage return of a CRLF line ending."""
    value = F.col("value")
    return (
        F.when(value.endswith("\r"), F.left(value, F.length(value) - 1))
        .otherwise(value)
        .alias("line_text")
    )


def mark_header_lines(
    df: DataFrame, *columns: Column, has_header: Column | bool = True
) -> DataFrame:
    """Return ``columns``, ``line_text`` and an ``is_header`` flag for each non-blank line of a text source.

    The header is the first non-blank line in the first split of each file where ``has_header`` is true. The source has
    no line numbers, but each task reads its lines in order, so one vectorised pass finds headers without a shuffle.
    """
    is_header_split = (F.col("_metadata.file_block_start") == 0) & has_header
    lines_df = df.select(
        *columns,
        line_text(),
        F.when(is_header_split, F.xxhash64("_metadata.file_path")).alias("file"),
    )

    def flag_headers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        prev_id = pa.nulls(1, pa.int64())
        for batch in filter(len, batches):
            file_ids = batch["file"]
            is_header = pc.coalesce(
                pc.not_equal(file_ids, pa.concat_arrays([prev_id, file_ids[:-1]])),
                file_ids.is_valid(),
            )
            yield batch.drop_columns("file").append_column("is_header", is_header)
            prev_id = file_ids[-1:]

    schema = build_schema(lines_df.drop("file").schema, is_header=BooleanType())
    return lines_df.filter(~is_blank(F.col("line_text"))).mapInArrow(
        flag_headers, schema
    )
