"""Helpers for running vectorised Python functions over a DataFrame in size-bounded batches."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from itertools import pairwise
from pathlib import Path
from threading import Lock
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import curate
from curate.llm.arrays import run_starts
from curate.session import shuffle_partitions
from curate.storage.scratch import create_scratch_folder

Columns = Mapping[str, pa.Array | np.ndarray]

# Working arrays use tens of bytes per byte of text, so this keeps worker memory at around 100 MB.
TEXT_BYTES_PER_CALL = 2**20

_contexts_with_package: WeakSet[SparkContext] = WeakSet()
_ship_package_lock = Lock()


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str | StructType,
) -> DataFrame:
    """Run ``mapInArrow`` with a function from this package that yields mappings of column name to array."""
    ship_package_to_executors(df.sparkSession)
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in func(batch for batch in batches if batch.num_rows):
            yield pa.record_batch(
                {name: columns[name] for name in arrow_schema.names}
            ).cast(arrow_schema)

    return df.mapInArrow(process_partition, schema)


def map_texts(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    result_schema: str,
    passthrough_cols: Sequence[str],
    max_bytes: int = TEXT_BYTES_PER_CALL,
) -> DataFrame:
    """Map each row to its ``passthrough_cols`` plus the columns that ``func`` computes from its ``text``."""
    schema = StructType(
        [
            *(df.schema[name] for name in passthrough_cols),
            *StructType.fromDDL(result_schema),
        ]
    ).toNullable()

    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for rows in split_by_text_size(batches, max_bytes):
            yield {name: rows[name] for name in passthrough_cols} | dict(func(rows))

    return map_partitions(df, process_partition, schema)


def split_by_text_size(
    batches: Iterable[pa.RecordBatch], max_bytes: int = TEXT_BYTES_PER_CALL
) -> Iterator[pa.RecordBatch]:
    """Yield batch slices containing roughly ``max_bytes`` of ``text`` each. A single text is never split."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        yield from split_batch(batch, run_starts(np.cumsum(sizes) // max_bytes))


def split_batch(batch: pa.RecordBatch, starts: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Split the batch into slices beginning at each row index in ``starts``."""
    for start, end in pairwise([*starts.tolist(), batch.num_rows]):
        yield batch.slice(start, end - start)


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.RecordBatch, np.ndarray], Iterable[Columns]],
    schema: str,
    order_by: Sequence[str] = (),
) -> DataFrame:
    """Call ``func`` with batches of complete groups and the starting row index of each group.

    Unlike ``applyInArrow``, this has no per-group overhead, which matters when most groups have two or three rows.
    Keys must be integers, and the caller is responsible for bounding the group size.
    """

    def group_starts(rows: pa.RecordBatch) -> np.ndarray:
        return run_starts(*(rows[key].to_numpy() for key in keys))

    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        pending = []
        for batch in batches:
            rows = pa.concat_batches([*pending, batch])
            starts = group_starts(rows)
            if len(starts) > 1:
                yield from func(rows.slice(0, starts[-1]), starts[:-1])
            pending = [rows.slice(starts[-1])]
        for rows in pending:
            yield from func(rows, group_starts(rows))

    # Compute cost per byte is high, so set the partition count explicitly to stop small partitions being coalesced.
    repartitioned = df.repartition(shuffle_partitions(df.sparkSession), *keys)
    return map_partitions(
        repartitioned.sortWithinPartitions(*keys, *order_by), process_partition, schema
    )


def ship_package_to_executors(spark: SparkSession) -> None:
    """Make this package importable on Python workers, even if it is only installed on the driver."""
    package_dir = Path(curate.__file__).parent
    with _ship_package_lock:
        if spark.sparkContext not in _contexts_with_package and package_dir.is_dir():
            folder = create_scratch_folder(spark, "code")
            folder.create_file("curate-code.zip", _zip_package(package_dir))
            spark.sparkContext.addPyFile((folder / "curate-code.zip").uri())
            _contexts_with_package.add(spark.sparkContext)


def _zip_package(package_dir: Path) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in sorted(package_dir.rglob("*.py")):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    return buffer.getvalue()
