"""Schemas for customer records in the raw, staging and quarantine layers."""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def build_schema(base: StructType | None = None, /, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``base``, appending ``columns`` as nullable fields."""
    base_fields = base.fields if base else []
    return StructType(
        [
            *base_fields,
            *(StructField(name, data_type) for name, data_type in columns.items()),
        ]
    )


def merge_schemas(schema: StructType, other: StructType) -> StructType:
    """Return ``schema`` extended with the fields of ``other`` whose names it does not already contain."""
    return StructType(
        [*schema, *(field for field in other if field.name not in schema.names)]
    )


# All fields are nullable on read: the hard rules, not the reader, enforce validity.
# Timestamps are timezone-naive and interpreted as UTC.
RECORD_SCHEMA = build_schema(
    party_key=StringType(),
    source_updated_at=TimestampNTZType(),
    name=StringType(),
    dob=DateType(),
    country=StringType(),
    is_deleted=BooleanType(),
    ingested_at=TimestampNTZType(),
)
DELTA_SCHEMA = build_schema(
    RECORD_SCHEMA, batch_date=DateType(), source_file=StringType()
)
REJECT_SCHEMA = build_schema(
    RECORD_SCHEMA, reject_reason=StringType(), batch_date=DateType()
)
LINE_SCHEMA = build_schema(
    batch_date=DateType(), file_name=StringType(), line_text=StringType()
)
MALFORMED_SCHEMA = build_schema(LINE_SCHEMA, problem=StringType())
ARCHIVE_SCHEMA = build_schema(
    LINE_SCHEMA, line_no=LongType(), arrived_at=TimestampNTZType()
)
MARKER_SCHEMA = build_schema(batch_date=DateType(), completed_at=TimestampNTZType())

KEY = "party_key"
BATCH = "batch_date"
RECORD_COLUMNS = tuple(RECORD_SCHEMA.names)

# Sort key for a party's versions: higher values are more recent, and nulls sort lowest.
VERSION_ORDER = ("source_updated_at", "ingested_at")

# The source payload, excluding the ingestion timestamp.
CHANGE_COLUMNS = tuple(name for name in RECORD_COLUMNS if name != "ingested_at")

# PII columns that are erased once a party is deleted.
PERSONAL_COLUMNS = ("name", "dob")

# Lineage metadata for a delta. These columns are not part of the record.
LINEAGE_COLUMNS = (BATCH, "source_file")
