"""Readers for the customer tables in a data folder, each stored as ``<name>.parquet``."""

from __future__ import annotations

from datetime import date
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DateType, StringType, StructType

from curate.schema import (
    ARCHIVE_SCHEMA,
    BATCH,
    DELTA_SCHEMA,
    MARKER_SCHEMA,
    RECORD_SCHEMA,
    REJECT_SCHEMA,
    build_schema,
)
from curate.storage.location import Location
from curate.storage.plain import read_plain

SEGMENT_SCHEMA = build_schema(
    party_key=StringType(), segment=StringType(), assigned_on=DateType()
)
COUNTRY_SCHEMA = build_schema(
    country=StringType(), market=StringType(), is_allowed=BooleanType()
)


class Tables:
    """Readers for the tables in ``data_dir``. Explicit schemas avoid the cost of schema inference."""

    def __init__(self, spark: SparkSession, data_dir: str) -> None:
        self.spark = spark
        self.root = Location(spark, data_dir)

    def location(self, name: str) -> Location:
        """Return the storage location of a table."""
        return self.root / f"{name}.parquet"

    @property
    def deltas(self) -> DataFrame:
        """The raw layer: typed change records that are not yet timestamped, validated or deduplicated."""
        return self._read("customer_deltas", DELTA_SCHEMA)

    @property
    def drifted_deltas(self) -> DataFrame:
        """Raw change records with schema drift. The schema is inferred by merging the file schemas."""
        return self.spark.read.option("mergeSchema", True).parquet(
            self.location("drifted_deltas").path
        )

    @property
    def monitored_deltas(self) -> DataFrame:
        """Raw change records from a feed monitored for anomalies that validation rules do not catch."""
        return self._read("monitored_deltas", DELTA_SCHEMA)

    @property
    def curated(self) -> DataFrame:
        """The curated records used as the baseline for merges."""
        return self._read("curated_customer", RECORD_SCHEMA)

    @property
    def rejects(self) -> DataFrame:
        """Records quarantined by earlier runs."""
        return self._read("customer_rejects", REJECT_SCHEMA)

    @property
    def lines(self) -> DataFrame:
        """The line archive: source files stored as one row per line."""
        return self._read("landing_lines", ARCHIVE_SCHEMA)

    @property
    def reshaped_lines(self) -> DataFrame:
        """The line archive for files with varying column layouts."""
        return self._read("reshaped_lines", ARCHIVE_SCHEMA)

    @property
    def markers(self) -> DataFrame:
        """Completion markers, one row per fully staged batch."""
        return self._read("batch_markers", MARKER_SCHEMA)

    @property
    def segments(self) -> DataFrame:
        """Assignments of parties to customer segments."""
        return self._read("party_segments", SEGMENT_SCHEMA)

    @property
    def countries(self) -> DataFrame:
        """The country lookup and allow-list."""
        return self._read("country_codes", COUNTRY_SCHEMA)

    def _read(self, name: str, schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self.location(name).path)


def list_batch_dates(df: DataFrame) -> list[date]:
    """Return the distinct batch dates in ``df``, oldest first."""
    return sorted(row[BATCH] for row in df.select(BATCH).distinct().collect())


def read_batches_with_stored_schemas(table: Location) -> list[DataFrame]:
    """Read each batch of a Parquet table with the schema stored in its own files.

    Batches that share exactly the same files are read together. Column types must match across a batch's files.
    """
    spark = table.spark
    dates_df = spark.read.schema(build_schema(batch_date=DateType())).parquet(
        table.path
    )
    files_df = (
        dates_df.groupBy(BATCH)
        .agg(F.sort_array(F.collect_set("_metadata.file_path")).alias("files"))
        .dropna()
    )
    batch_dfs = [dates_df.limit(0)]
    for uris, batch_dates in (
        files_df.groupBy("files").agg(F.collect_list(BATCH)).collect()
    ):
        batch_df = read_plain(*(Location(spark, unquote(uri)) for uri in uris))
        if BATCH not in batch_df.columns:
            batch_df = batch_df.withColumn(BATCH, F.lit(batch_dates[0]))
        batch_dfs.append(batch_df.filter(F.col(BATCH).isin(batch_dates)))
    return batch_dfs
