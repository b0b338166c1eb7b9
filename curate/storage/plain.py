"""Unversioned Parquet directories that any tool can read directly by path."""

from __future__ import annotations

from pyspark.sql import DataFrame

from curate.session import using_settings
from curate.storage.layout import FLAT, Layout
from curate.storage.location import Location, NewFolder


def read_plain(*paths: Location) -> DataFrame:
    """Read Parquet with schema merging. Partition values stay strings, so ``060`` is not parsed as a number."""
    spark = paths[0].spark
    reader = spark.read.options(
        mergeSchema=True, ignoreCorruptFiles=False, ignoreMissingFiles=False
    )
    with using_settings(
        spark, {"spark.sql.sources.partitionColumnTypeInference.enabled": "false"}
    ):
        df = reader.parquet(*(path.path for path in paths))
    # An all-null partition column is inferred as void, so it needs an explicit type.
    return df.withColumns(
        {name: df[name].cast("string") for name, dtype in df.dtypes if dtype == "void"}
    )


class PlainFolder:
    """A Parquet directory that is fully overwritten using two renames. Supports one writer at a time.

    New data is written to a hidden sibling directory. When the write completes, the old directory is moved there and
    the new one is renamed into place::

        _customer.swaps/swap-3f2a.../draft  ->  .../ready  ->  customer
        customer  ->  _customer.swaps/swap-3f2a.../retired

    Readers see the old data, the new data or, briefly, no directory, but never a mix. This requires a file system
    with atomic directory renames. Retired directories are left for a retention policy to delete.
    """

    def __init__(self, root: Location, layout: Layout = FLAT) -> None:
        self.root = root
        self.layout = layout
        self._swaps = root.beside(f"_{root.name}.swaps")

    def read(self) -> DataFrame:
        """Read the directory as plain Parquet."""
        return read_plain(self.root)

    def replace(self, df: DataFrame) -> None:
        """Overwrite the directory with ``df``, which may itself read from it."""
        self.finish_interrupted_swap()
        swap_dir = NewFolder(self._swaps, "swap-")
        draft_dir = swap_dir / "draft"
        self.layout.write(df, draft_dir.path)
        if not draft_dir.names():
            # An empty partitioned write produces no data files, and readers need one to infer the schema.
            FLAT.write(df.limit(0), draft_dir.path, append=True)
        draft_dir.move_to(swap_dir / "ready")
        self.finish_interrupted_swap()

    def finish_interrupted_swap(self) -> None:
        """Move any fully written pending directory into place, such as one left by an interrupted run."""
        for swap_dir in self._swaps_holding("ready"):
            if self.root.exists():
                self.root.move_to(swap_dir / "retired")
            (swap_dir / "ready").move_to(self.root)

    def unused_folders(self) -> list[str]:
        """Return the paths of superseded directories and of drafts left by failed runs."""
        return [
            (swap_dir / name).path
            for name in ("retired", "draft")
            for swap_dir in self._swaps_holding(name)
        ]

    def _swaps_holding(self, name: str) -> list[Location]:
        swap_dirs = (self._swaps / swap_name for swap_name in self._swaps.names())
        return [swap_dir for swap_dir in swap_dirs if (swap_dir / name).exists()]
