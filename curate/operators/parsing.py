"""Parse raw CSV lines into typed records without dropping malformed lines."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from curate.functions.csv_fields import get_field, strict_cast, split_fields
from curate.schema import RECORD_SCHEMA


def parse_lines(
    lines: DataFrame,
    schema: StructType = RECORD_SCHEMA,
    positions: Column | None = None,
    field_count: Column | None = None,
) -> DataFrame:
    """Parse ``line_text`` by position, adding the columns of ``schema`` and a ``problem`` column.

    Missing, empty or unparseable fields become null, and extra fields are ignored. ``problem`` is null for a
    well-formed line, otherwise ``TOO_FEW_FIELDS``, ``TOO_MANY_FIELDS`` or the name of the first unparseable column.
    If the fields are not in schema order, the ``positions`` array gives the zero-based field index of each column,
    and ``field_count`` gives the expected number of fields per line.
    """
    # The generator blocks predicate pushdown, so downstream filters on parsed values do not repeat the split.
    tokenized = lines.select(
        "*", F.explode(F.array(split_fields(F.col("line_text")))).alias("_fields")
    )
    raw_values = {
        name: get_field(
            F.col("_fields"), index if positions is None else positions[index]
        )
        for index, name in enumerate(schema.names)
    }
    parsed = tokenized.withColumns(
        {
            column.name: strict_cast(raw_values[column.name], column.dataType)
            for column in schema
        }
    )

    field_count_diff = F.size("_fields") - (
        len(schema) if field_count is None else field_count
    )
    parse_error = F.when(field_count_diff < 0, "TOO_FEW_FIELDS").when(
        field_count_diff > 0, "TOO_MANY_FIELDS"
    )
    for column in schema:
        if column.dataType != StringType():
            parse_error = parse_error.when(
                F.isnull(column.name) & raw_values[column.name].isNotNull(), column.name
            )
    return parsed.withColumn("problem", parse_error).drop("_fields")


def parse_header_layout(
    first_line: Column, schema: StructType = RECORD_SCHEMA
) -> list[Column]:
    """Infer the ``has_header``, ``positions`` and ``field_count`` columns from a file's first line.

    Header matching ignores ASCII case and surrounding spaces. Each column maps to its leftmost match, or is null
    if there is none. If no names match, the line is treated as data and fields are mapped by position.
    """
    lowercase_line = F.translate(
        first_line, string.ascii_uppercase, string.ascii_lowercase
    )
    header_names = F.transform(split_fields(lowercase_line), lambda name: F.trim(name))
    expected_names = F.lit([name.lower() for name in schema.names])
    positions = F.transform(
        expected_names,
        lambda name: F.array_position(header_names, name).cast("int") - 1,
    )
    has_header = F.arrays_overlap(header_names, expected_names)
    return [
        has_header.alias("has_header"),
        F.when(has_header, positions)
        .otherwise(F.lit(list(range(len(schema)))))
        .alias("positions"),
        F.when(has_header, F.size(header_names))
        .otherwise(len(schema))
        .alias("field_count"),
    ]
