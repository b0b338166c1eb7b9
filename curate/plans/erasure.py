"""Erase the personal data of deleted parties from stored copies of the three layers."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curate.jobs.erasure import erase_deleted
from curate.operators.merge import combine, to_merge_records
from curate.plans.workspace import create_scratch_lake
from curate.sources.tables import Tables
from curate.storage.versioned import SnapshotTable


def erase_deleted_parties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Erase the name and date of birth of deleted parties and return all raw, curated and quarantine rows.

    All three layers are versioned tables written by this run, so their old versions are purged as well.
    """
    tables = Tables(spark, data_dir)
    lake = create_scratch_lake(tables)
    quarantine = SnapshotTable(lake.quarantine.root, lake.quarantine.layout)
    layers = {"RAW": lake.staging, "CURATED": lake.curated, "QUARANTINE": quarantine}
    for layer, df in zip(
        layers.values(), (tables.deltas, tables.curated, tables.rejects)
    ):
        layer.replace(df)
    erase_deleted(
        combine(lake.curated.read(), to_merge_records(lake.staging.read())), layers
    )
    return reduce(
        combine,
        (
            layer.read().select(F.lit(name).alias("layer"), "*")
            for name, layer in layers.items()
        ),
    )
