"""CSV parsing expressions for delivered files: field splitting and strict type casting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    TimestampNTZType,
    TimestampType,
)

from curate.defaults import DATA_FILE_PREFIX, DATA_FILE_SUFFIX

# The only accepted formats: yyyy-MM-dd for dates and yyyy-MM-dd'T'HH:mm:ss for timestamps.
_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_TIMESTAMP_PATTERN = _DATE_PATTERN + r"T\d\d:\d\d:\d\d"
_PATTERNS_BY_TYPE = {
    DateType(): _DATE_PATTERN,
    TimestampNTZType(): _TIMESTAMP_PATTERN,
    TimestampType(): _TIMESTAMP_PATTERN,
}

# Matches a field and its trailing comma. Group 1 captures a quoted value and group 2 an unquoted one.
_FIELD_PATTERN = r'\G(?:"((?:\\"|[^"])*+)"|([^,]*+)),'


def is_data_file(file_name: Column) -> Column:
    """Check whether a file name matches the data file pattern, which excludes notes and partial uploads."""
    return file_name.startswith(DATA_FILE_PREFIX) & file_name.endswith(DATA_FILE_SUFFIX)


def is_blank(text: Column) -> Column:
    """Check whether a string is empty or contains only spaces."""
    return F.trim(text) == ""


def split_fields(line: Column) -> Column:
    """Split a CSV line into an array of fields. Quoted fields may contain commas and escaped quotes (``\\"``).

    For performance, the field regex only runs on lines that contain a quote. It rewrites the delimiters to
    newlines, which cannot occur within a line, so the fields can still be split after unquoting.
    """
    delimited = F.regexp_replace(F.concat(line, F.lit(",")), _FIELD_PATTERN, "$1$2\n")
    unquoted = F.replace(
        F.regexp_replace(delimited, r"\n\z", ""), F.lit('\\"'), F.lit('"')
    )
    return F.when(line.contains('"'), F.split(unquoted, "\n")).otherwise(
        F.split(line, ",")
    )


def get_field(fields: Column, index: int | Column) -> Column:
    """Return the field at a zero-based index, or null if it is empty or the index is out of range."""
    text = F.get(fields, index)
    return F.when(text != "", text)


def strict_cast(text: Column, data_type: DataType) -> Column:
    """Cast a string to ``data_type``, returning null unless it exactly matches the expected format.

    A plain cast is too lenient: it accepts ``2024-03`` as a timestamp and ``N`` as a boolean.
    """
    if data_type == BooleanType():
        lowered = F.lower(text)
        return F.when(lowered == "false", False).when(lowered == "true", True)
    if data_type in _PATTERNS_BY_TYPE:
        return F.when(
            text.rlike(rf"\A{_PATTERNS_BY_TYPE[data_type]}\z"), text.try_cast(data_type)
        )
    return text.try_cast(data_type)
