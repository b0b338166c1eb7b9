"""Small-file compaction for Parquet folders."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from curate.defaults import COMPACTION_PARTITIONS, MAX_ROWS_PER_FILE
from curate.session import using_settings
from curate.storage.layout import Layout
from curate.storage.location import Location
from curate.storage.plain import PlainFolder, read_plain

# Above this many output files, each task writes multiple files.
_MAX_TASKS = 20_000

# Target fraction of the per-file row limit. The headroom stops slightly larger tasks from writing an extra file.
_FILE_FILL_RATIO = 0.9

# Spark's default open cost adds 4 MB per file, so with small files a partition's size is a poor proxy for row count.
_PACK_BY_SIZE_CONF = {"spark.sql.files.openCostInBytes": "64k"}


def compact(
    rows: DataFrame,
    output: Location,
    partitions: int = COMPACTION_PARTITIONS,
    max_rows_per_file: int = MAX_ROWS_PER_FILE,
) -> PlainFolder:
    """Overwrite ``output`` with ``rows`` as compacted Snappy Parquet files.

    Writes at most ``partitions + row_count // max_rows_per_file`` files. Regardless of input size, rows are read
    in parallel and repartitioned evenly across the write tasks.
    """
    folder = PlainFolder(output, Layout(max_rows_per_file=max_rows_per_file))
    with using_settings(rows.sparkSession, _PACK_BY_SIZE_CONF):
        folder.replace(
            rows.repartition(
                _num_write_tasks(rows.count(), partitions, max_rows_per_file)
            )
        )
    return folder


def compact_folder(
    source: Location, output: Location, schema: StructType | None = None, **limits: int
) -> PlainFolder:
    """Run :func:`compact` on the Parquet folder ``source`` with the given ``limits``. ``output`` may equal ``source``.

    If ``schema`` is given, only its columns are kept. Otherwise the schemas of all files are merged.
    """
    PlainFolder(output).finish_interrupted_swap()
    if schema:
        return compact(
            source.spark.read.schema(schema).parquet(source.path).select(*schema.names),
            output,
            **limits,
        )
    return compact(read_plain(source), output, **limits)


def _num_write_tasks(rows: int, partitions: int, max_rows_per_file: int) -> int:
    target_files = max(1, math.ceil(rows / (_FILE_FILL_RATIO * max_rows_per_file)))
    num_files = min(target_files, partitions + rows // max_rows_per_file)
    # Cap the loss from rounding down, so half of the spare files remain as headroom for slightly larger tasks.
    files_per_task = min(math.ceil(num_files / _MAX_TASKS), math.ceil(partitions / 2))
    return num_files // files_per_task
