"""Pairwise comparison within groups of any size, without creating a row per pair or sending a large group to one task.

Each group is split into *blocks* of bounded size, and each pair of blocks is a *tile* that one task compares in
memory. Most groups have one block and one tile. A tile reports its connected components rather than every edge.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curate.llm.tasks import Columns, map_groups, split_batch
from curate.operators.joins import salted_join
from curate.operators.linking import connected_components

TILE_KEY = ("group", "left_block", "right_block")


class Tile(NamedTuple):
    """The ``rows`` of two blocks, with the row indices of the ``left`` and ``right`` block, which may be the same."""

    rows: pa.RecordBatch
    left: np.ndarray
    right: np.ndarray

    def is_pair(self) -> np.ndarray:
        """Return a left-by-right mask that selects each pair of distinct members once."""
        return self.left[:, None] < self.right


def compare_tiles(
    members: DataFrame, compare: Callable[[Tile], Columns], schema: str
) -> DataFrame:
    """Apply ``compare`` to every tile and return its NumPy columns as a DataFrame.

    ``members`` must have a long ``group``, each member's ``block`` index, and the inclusive range of blocks to compare
    it with, from ``first_partner`` to ``last_partner``. Ranges must be symmetric: if A includes B, B must include A.
    """
    exploded = members.withColumn(
        "partner", F.explode(F.sequence("first_partner", "last_partner"))
    )
    block_cols = {
        "left_block": F.least("block", "partner"),
        "right_block": F.greatest("block", "partner"),
    }
    return map_tiles(
        exploded.withColumns(block_cols).drop(
            "first_partner", "last_partner", "partner"
        ),
        compare,
        schema,
    )


def map_tiles(
    members: DataFrame, compare: Callable[[Tile], Columns], schema: str
) -> DataFrame:
    """Like :func:`compare_tiles`, for input that has one row per member and tile, with ``TILE_KEY`` and ``block``."""

    def process_batch(rows: pa.RecordBatch, starts: np.ndarray) -> Iterator[Columns]:
        results = [
            compare(_build_tile(tile_rows)) for tile_rows in split_batch(rows, starts)
        ]
        yield {
            name: np.concatenate([result[name] for result in results])
            for name in results[0]
        }

    return map_groups(members, TILE_KEY, process_batch, schema, order_by=["block"])


def label_connected_components(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Label each linked ``node`` with its ``component`` and ``component_id``, the component's minimum ``first_id``."""
    components = connected_components(edges)
    labelled = components.join(nodes.select("node", "first_id"), "node")
    component_ids = labelled.groupBy("component").agg(
        F.min("first_id").alias("component_id")
    )
    return salted_join(components, component_ids, "component")


def component_roots(num_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return the smallest node index in each node's connected component, given edges between ``src`` and ``dst``."""
    roots = np.arange(num_nodes)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(roots, next_roots := roots[roots]):
            roots = next_roots
        is_unmerged = roots[src] != roots[dst]
        src = roots[src[is_unmerged]]
        dst = roots[dst[is_unmerged]]
    return roots


def _build_tile(rows: pa.RecordBatch) -> Tile:
    blocks = rows["block"].to_numpy()
    return Tile(
        rows,
        *(
            np.flatnonzero(blocks == rows[side][0].as_py())
            for side in ("left_block", "right_block")
        ),
    )
