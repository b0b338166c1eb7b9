"""Streaming sources for folders that receive typed deltas as Parquet files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, StructField, StructType

from curate.defaults import MAX_FILES_PER_INCREMENT
from curate.schema import BATCH, DELTA_SCHEMA
from curate.storage.layout import BY_BATCH_AND_COUNTRY, Layout
from curate.storage.location import Location
from curate.storage.versioned import POINTER_FOLDER, PublishedFolder

# The placeholder that Spark and Hive use for a null partition value.
_NULL_PARTITION_VALUE = "__HIVE_DEFAULT_PARTITION__"


def file_stream_options(max_files: int) -> dict[str, str]:
    """Return file stream options that accept late-arriving files and read at most ``max_files`` per trigger.

    By default Spark ignores files modified more than a week before the newest one it has seen, which would
    skip late uploads that preserve their modification time. Recursive lookup is enabled because otherwise
    a file name containing a glob character such as "[" causes Spark to read sibling files twice.
    """
    return {
        "maxFileAge": "36500d",
        "recursiveFileLookup": "true",
        "maxFilesPerTrigger": str(max_files),
    }


def stream_deltas(
    inbox: Location,
    schema: StructType = DELTA_SCHEMA,
    max_files: int = MAX_FILES_PER_INCREMENT,
    layout: Layout = BY_BATCH_AND_COUNTRY,
) -> DataFrame:
    """Stream the Parquet files in ``inbox`` and its subfolders with a fixed schema.

    Each column may come from the file or from a partition folder such as ``country=SG``, and this may vary by file.
    Unsafe partition values are decoded according to ``layout``. A row without a batch date fails the stream, since
    it can be neither timestamped nor checked for a future date.
    """
    if (inbox / POINTER_FOLDER).exists():
        raise ValueError(
            f"{inbox} is a published table, whose files are hidden; follow its versions instead"
        )
    stored_schema = layout.stored_schema(schema)
    df = (
        inbox.spark.readStream.schema(stored_schema)
        .options(**file_stream_options(max_files))
        .parquet(inbox.path)
    )
    columns = {
        field.name: _coalesce_with_partition_value(field)
        for field in schema
        if isinstance(field.dataType, AtomicType)
    }
    missing_batch_error = F.raise_error(
        F.concat(F.lit(f"a row has no {BATCH} in "), "_metadata.file_path")
    )
    columns[BATCH] = F.coalesce(columns[BATCH], missing_batch_error)
    return layout.decode(df.withColumns(columns), schema.names)


def stream_versions(
    table: PublishedFolder, max_versions: int = MAX_FILES_PER_INCREMENT
) -> DataFrame:
    """Stream the ``number`` of each table version as it is published."""
    table.pointers.create_folder()
    reader = table.spark.readStream.options(
        wholetext=True, **file_stream_options(max_versions)
    )
    return reader.text(table.pointers.path).select(
        F.get_json_object("value", "$.number").cast("int").alias("number")
    )


def percent_decode(text: Column) -> Column:
    """Decode percent escapes in a URI component or folder name, treating "+" as a literal character."""
    return F.when(
        text.contains("%"), F.url_decode(F.replace(text, F.lit("+"), F.lit("%2B")))
    ).otherwise(text)


def _coalesce_with_partition_value(field: StructField) -> Column:
    path = F.col("_metadata.file_path")
    prefix = f"/{field.name}="
    encoded = F.substring_index(F.substring_index(path, prefix, -1), "/", 1)
    # Decode twice: the value is escaped once in the partition folder name and again in the URI.
    value = F.when(
        path.contains(prefix) & (encoded != _NULL_PARTITION_VALUE),
        percent_decode(percent_decode(encoded)),
    )
    return F.coalesce(field.name, value.cast(field.dataType))
