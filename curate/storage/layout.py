"""Partitioning and file sizing for Parquet tables."""

from __future__ import annotations

import secrets
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from curate.defaults import MAX_ROWS_PER_FILE
from curate.schema import BATCH, build_schema
from curate.session import using_defaults

UNSAFE_PARTITION_VALUES_FOLDER = "odd-values"

_SHUFFLED_BYTES_PER_ROW = 48
_COUNTRY_CODE = r"[A-Z]{2}"
_REASON_CODE = r"[A-Z][A-Z0-9_]{0,99}"


@dataclass(frozen=True)
class Layout:
    """Snappy-compressed Parquet, partitioned by the ``split_by`` columns.

    Source strings are unsafe as partition values: an empty string reads back as null, some file systems are
    case-insensitive, and a file with shifted fields creates a partition per birth date. ``plain_values`` therefore
    maps each string partition column to a regex of safe values. All other values share the ``odd-values`` partition
    and are preserved in a data column ``odd_<name>``, from which :meth:`read` restores them.

    If ``gather_folders`` is false, there is no shuffle and each task writes a file to every partition it has rows for.
    """

    split_by: tuple[str, ...] = ()
    plain_values: Mapping[str, str] = field(default_factory=dict)
    max_rows_per_file: int = MAX_ROWS_PER_FILE
    gather_folders: bool = True

    @property
    def write_options(self) -> dict[str, str]:
        """Options for a batch or stream writer."""
        return {
            "compression": "snappy",
            "maxRecordsPerFile": str(self.max_rows_per_file),
        }

    @property
    def task_settings(self) -> dict[str, str]:
        """Session settings that split a large partition into tasks of about one full file each."""
        task_bytes = self.max_rows_per_file * _SHUFFLED_BYTES_PER_ROW
        return (
            {"spark.sql.adaptive.advisoryPartitionSizeInBytes": str(task_bytes)}
            if self.split_by
            else {}
        )

    def encode(self, df: DataFrame) -> DataFrame:
        """Encode rows for storage by moving unsafe values out of the partition columns."""
        for name in self.plain_values:
            value = F.col(name)
            partition_value = self._folder_of(name, value)
            df = df.withColumn(f"odd_{name}", F.when(partition_value != value, value))
            df = df.withColumn(
                name,
                F.nvl2(f"odd_{name}", F.lit(UNSAFE_PARTITION_VALUES_FOLDER), value),
            )
        return df

    def arrange(self, df: DataFrame) -> DataFrame:
        """Encode the rows and rebalance by the partition columns to produce well-sized files.

        Unlike a repartition, a rebalance lets adaptive query execution spread a large partition across many tasks.
        """
        encoded_df = self.encode(df)
        return (
            encoded_df.hint("rebalance", *self.split_by)
            if self.split_by and self.gather_folders
            else encoded_df
        )

    def write(self, df: DataFrame, path: str, *, append: bool = False) -> None:
        """Write ``df`` to a new folder, or append it to an existing one."""
        writer = (
            self.arrange(df)
            .write.options(**self.write_options)
            .partitionBy(*self.split_by)
        )
        if append:
            # Use a random attempt ID: Hadoop commits all finished tasks under that ID, even those of a killed run.
            writer = writer.mode("append").option(
                "mapreduce.job.application.attempt.id", secrets.randbits(31)
            )
        with using_defaults(df.sparkSession, self.task_settings):
            writer.parquet(path)

    def stored_schema(self, schema: StructType) -> StructType:
        """Return the storage schema: ``schema`` plus the columns that hold unsafe partition values."""
        return build_schema(
            schema, **{f"odd_{name}": StringType() for name in self.plain_values}
        )

    def decode(
        self,
        encoded_df: DataFrame,
        columns: Sequence[str],
        only: Mapping[str, Sequence] | None = None,
    ) -> DataFrame:
        """Restore the original rows. ``only`` maps partition columns to values to read; other partitions are pruned."""
        partition_filters = only or {}
        for name, values in partition_filters.items():
            encoded_df = encoded_df.filter(
                F.col(name).isin([self._folder_of(name, F.lit(v)) for v in values])
            )
        decoded_df = encoded_df.withColumns(
            {name: F.coalesce(f"odd_{name}", name) for name in self.plain_values}
        )
        for name in partition_filters.keys() & self.plain_values.keys():
            decoded_df = decoded_df.filter(
                F.col(name).isin(list(partition_filters[name]))
            )
        return decoded_df.select(*columns)

    def read(
        self,
        spark: SparkSession,
        schema: StructType,
        *paths: str,
        base_path: str | None = None,
        only: Mapping[str, Sequence] | None = None,
    ) -> DataFrame:
        """Read and decode stored rows. Corrupt or missing files fail the read, regardless of session settings.

        The explicit schema prevents a partition value such as ``060`` from being inferred as a number.
        """
        reader = spark.read.schema(self.stored_schema(schema))
        reader = reader.options(ignoreCorruptFiles=False, ignoreMissingFiles=False)
        if base_path:
            reader = reader.option("basePath", base_path)
        return self.decode(reader.parquet(*paths), schema.names, only)

    def _folder_of(self, name: str, value: Column) -> Column:
        if name not in self.plain_values:
            return value
        is_unsafe = ~value.rlike(rf"\A(?:{self.plain_values[name]})\z")
        return F.when(is_unsafe, UNSAFE_PARTITION_VALUES_FOLDER).otherwise(value)


FLAT = Layout()
BY_BATCH = Layout((BATCH,))
BY_COUNTRY = Layout(("country",), {"country": _COUNTRY_CODE})
BY_BATCH_AND_COUNTRY = Layout((BATCH, "country"), {"country": _COUNTRY_CODE})
BY_REASON_AND_BATCH = Layout(("reject_reason", BATCH), {"reject_reason": _REASON_CODE})
