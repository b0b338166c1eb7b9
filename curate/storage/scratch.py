"""Scratch space on shared storage for intermediate results that must survive executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from curate.session import using_defaults
from curate.storage.location import Location, TemporaryFolder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# Shuffle files are not reused once a table is materialized, so their cleanup need not wait for garbage collection.
_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def create_scratch_folder(spark: SparkSession, purpose: str) -> TemporaryFolder:
    """Create a directory under ``spark.checkpoint.dir`` that is deleted on application exit."""
    return TemporaryFolder(
        Location(spark, _get_shared_folder(spark)), f"curate-{purpose}"
    )


def materialize(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to a scratch table and read it back, so it is computed once and its lineage is truncated."""
    return store(df, create_scratch_folder(df.sparkSession, purpose) / "rows")


@contextmanager
def workspace(spark: SparkSession, purpose: str) -> Iterator[Location]:
    """Yield a scratch directory and delete it on exit. DataFrames used after the block must not depend on it."""
    scratch_dir = create_scratch_folder(spark, purpose)
    try:
        yield scratch_dir
    finally:
        scratch_dir.remove()


def store(df: DataFrame, target: Location) -> DataFrame:
    """Write ``df`` as Parquet to the new directory ``target`` and read it back."""
    spark = df.sparkSession
    with using_defaults(spark, _SHUFFLE_CLEANUP_SETTINGS):
        df.write.parquet(target.path)
    return spark.read.schema(df.schema).parquet(target.path)


def _get_shared_folder(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    master = spark.sparkContext.master
    if master == "local" or master.startswith("local["):
        return f"file://{tempfile.gettempdir()}"
    raise RuntimeError(
        f"set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
    )
