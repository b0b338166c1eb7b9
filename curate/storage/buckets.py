"""Parquet folders bucketed by party key, so that Spark can group by party without a shuffle.

Spark keeps bucketing metadata only in its catalog, so the folder is registered as an external table for the
duration of each read or write. Other readers see an ordinary Parquet folder.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from curate.schema import KEY
from curate.storage.layout import Layout
from curate.storage.location import Location


def write_buckets(
    df: DataFrame, folder: Location, layout: Layout, buckets: int
) -> None:
    """Write ``df`` to a new folder, with one task per bucket."""
    writer = (
        layout.encode(df)
        .repartition(buckets, KEY)
        .write.options(path=folder.uri(), **layout.write_options)
    )
    with _temporary_table_name(df.sparkSession) as table_name:
        writer.format("parquet").partitionBy(*layout.split_by).bucketBy(
            buckets, KEY
        ).saveAsTable(table_name)


@contextmanager
def read_buckets(
    folder: Location, layout: Layout, schema: StructType, buckets: int
) -> Iterator[DataFrame]:
    """Read a bucketed folder with one partition per bucket. The DataFrame is valid only inside the ``with`` block."""
    spark = folder.spark
    with _temporary_table_name(spark) as table_name:
        spark.sql(
            f"""
            CREATE TABLE {table_name} ({layout.stored_schema(schema).toNullable().toDDL()})
            USING parquet OPTIONS (ignoreCorruptFiles false, ignoreMissingFiles false)
            PARTITIONED BY ({", ".join(layout.split_by)})
            CLUSTERED BY ({KEY}) INTO {buckets} BUCKETS
            LOCATION :folder
            """,
            {"folder": folder.uri()},
        )
        spark.catalog.recoverPartitions(table_name)
        yield layout.decode(spark.table(table_name), schema.names)


@contextmanager
def _temporary_table_name(spark: SparkSession) -> Iterator[str]:
    table_name = f"curate_buckets_{uuid4().hex}"
    try:
        yield table_name
    finally:
        # Dropping an external table removes its catalog entry but keeps its files.
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
