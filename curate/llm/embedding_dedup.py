"""Embedding near-duplicate detection using binary quantization of random rotations (Gao and Long, "RaBitQ", 2024).

A vector's binary code is the sign of each coordinate after a rotation. It is stored with a correction factor: the
cosine similarity between the vector and its code. Rotating the code back and dividing by that factor gives an unbiased
estimate of the vector. Each vector is encoded under two independent rotations, so the inner product of one vector's
first estimate and another's second is an unbiased estimate of their cosine similarity. It requires neither original
vector, and the correction factors bound its error.

A label can have too many vectors for an all-pairs comparison. Each label is therefore partitioned several times into
cells (LSH buckets) of a fixed expected size using a few code bits, and a pair is evaluated only in the first cell it
shares. Only the codes are shuffled to all of these cells. Full vectors are joined in for exact verification where the
error bound leaves a candidate pair.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curate.llm.arrays import (
    GOLDEN_GAMMA,
    to_matrix,
    matrix_to_list_array,
    mix64,
    run_starts,
)
from curate.llm.tasks import Columns, map_partitions, split_batch
from curate.llm.tiles import (
    TILE_KEY,
    Tile,
    compare_tiles,
    component_roots,
    map_tiles,
    label_connected_components,
)
from curate.operators.joins import lookup_join, salted_join
from curate.storage.location import Location
from curate.storage.scratch import materialize, store, workspace

_DIGEST_COLUMNS = ["digest", "second_digest"]
_CANDIDATE_SCHEMA = (
    "group long, left_block int, right_block int, block int, cutting int, node long"
)
_MAX_PARTITIONINGS = 2**31 - 1


class QuantizedVectors(NamedTuple):
    """Quantized vectors of dimension ``length``. Each row has two packed ``codes`` and two correction ``factors``."""

    codes: np.ndarray
    factors: np.ndarray
    length: int

    def take(self, indices: np.ndarray) -> QuantizedVectors:
        """Return the vectors at the given indices."""
        return QuantizedVectors(self.codes[indices], self.factors[indices], self.length)

    def bits(self) -> np.ndarray:
        """Unpack the codes into a bit matrix."""
        return np.unpackbits(self.codes.view(np.uint8), axis=1)

    def cells(self, num_planes: int, num_partitionings: int) -> np.ndarray:
        """Return each vector's cell id per partitioning, built from ``num_planes`` randomly sampled code bits."""
        bits = self.bits()
        sampled_indices = (
            mix64(
                np.arange(1, num_partitionings * num_planes + 1, dtype=np.uint64)
                * GOLDEN_GAMMA
            )
            % bits.shape[1]
        )
        cells = np.zeros((len(bits), num_partitionings), np.int64)
        for bit_indices in sampled_indices.reshape(num_partitionings, num_planes).T:
            cells = cells << 1 | bits[:, bit_indices]
        return cells


@dataclass(frozen=True)
class RotationQuantizer:
    """Quantizes vectors and finds pairs whose cosine similarity is at least ``threshold``.

    The confidence bound is ``deviations`` standard errors wide. ``max_miss`` is the maximum probability that a pair at
    the threshold shares no cell. ``cell_rows`` is the expected size of a cell, and of each block of an oversized cell.
    Codes have one bit per dimension, and short vectors are zero-padded to ``min_bits`` dimensions.
    """

    threshold: float = 0.93
    deviations: float = 6.0
    max_miss: float = 1e-6
    cell_rows: int = 1024
    seed: int = 0
    min_bits: int = 256

    def __post_init__(self) -> None:
        if not 0 < self.threshold < 1:
            raise ValueError("the threshold must lie between 0 and 1")

    def encode(self, vectors: np.ndarray) -> QuantizedVectors:
        """Quantize unit vectors into binary codes and correction factors."""
        rotated = np.stack(
            [vectors @ self._rotation(vectors.shape[1], side) for side in (0, 1)],
            axis=1,
        )
        codes = (
            np.packbits(rotated > 0, axis=2).reshape(len(vectors), -1).view(np.int64)
        )
        factors = np.abs(rotated).sum(axis=2) / rotated.shape[2] ** 0.5
        return QuantizedVectors(codes, factors.astype(np.float32), vectors.shape[1])

    def estimates(self, left: QuantizedVectors, right: QuantizedVectors) -> np.ndarray:
        """Return unbiased estimates of the pairwise cosine similarity between left and right vectors."""
        return self._decoded(left, 0) @ self._decoded(right, 1).T

    def error_bounds(
        self, left: QuantizedVectors, right: QuantizedVectors
    ) -> np.ndarray:
        """Return each left vector's error bound for a pair at the threshold. More similar pairs have lower error."""
        factors = left.factors[:, 0], right.factors[:, 1].min()
        left_var, right_var = (
            (factor**-2 - 1).clip(0) / (self._width(left.length) - 1)
            for factor in factors
        )
        return self.deviations * np.sqrt(
            (left_var + right_var) * (1 - self.threshold**2)
            + left_var * right_var * left.length
        )

    def cuttings(self, num_planes: int, length: int) -> int:
        """Return the number of partitionings needed to keep the miss probability at the threshold within ``max_miss``.

        All partitionings sample from the same bits, so the probability is averaged over the Hamming distance.
        """
        num_bits = 2 * self._width(length)
        flip_prob = math.acos(self.threshold) / math.pi
        distances = np.arange(1, num_bits + 1)
        log_binomials = np.cumsum(np.log((num_bits + 1 - distances) / distances))
        pmf = np.exp(
            log_binomials
            + distances * math.log(flip_prob)
            + (num_bits - distances) * math.log1p(-flip_prob)
        )
        miss_probs = 1 - (1 - distances / num_bits) ** num_planes
        return bisect_left(
            range(_MAX_PARTITIONINGS),
            True,
            1,
            key=lambda count: pmf @ miss_probs**count <= self.max_miss,
        )

    def suspects(self, tile: Tile) -> Columns:
        """Return the tile members that belong to a candidate pair, using only their quantized codes."""
        left, right, is_candidate = self._open_pairs(tile)
        members = np.union1d(
            left[is_candidate.any(axis=1)], right[is_candidate.any(axis=0)]
        )
        return {
            name: tile.rows[name].to_numpy()[members]
            for name in (*TILE_KEY, "block", "cutting", "node")
        }

    def links(self, tile: Tile) -> Columns:
        """Verify a tile's candidate pairs and return each matched node's match count and local root (``partner``)."""
        vectors = _unit_vectors(tile.rows["embedding"])
        left, right, is_candidate = self._open_pairs(tile)
        is_match = np.zeros_like(is_candidate)
        for member, candidate_mask, match_mask in zip(left, is_candidate, is_match):
            match_mask[candidate_mask] = (
                vectors.take(right[candidate_mask], axis=0) @ vectors[member]
                >= self.threshold
            )
        match_indices = np.nonzero(is_match)
        src = left[match_indices[0]]
        dst = right[match_indices[1]]

        nodes = tile.rows["node"].to_numpy()
        copies = tile.rows["copies"].to_numpy()
        counts = np.bincount(src, copies[dst], len(nodes)) + np.bincount(
            dst, copies[src], len(nodes)
        )
        roots = component_roots(len(nodes), src, dst)
        matched = np.flatnonzero(counts)
        return {
            "node": nodes[matched],
            "partner": nodes[roots[matched]],
            "links": counts[matched].astype(np.int64),
        }

    def _open_pairs(self, tile: Tile) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return left indices, right indices and a candidate mask, excluding pairs from earlier partitionings."""
        rows, left, right = tile
        length, num_planes, partitioning_index = (
            rows[name][0].as_py() for name in ("length", "planes", "cutting")
        )
        quantized = QuantizedVectors(
            to_matrix(rows["codes"]), to_matrix(rows["factors"]), length
        )
        sides = quantized.take(left), quantized.take(right)
        is_candidate = (
            self.estimates(*sides)
            >= self.threshold - self.error_bounds(*sides)[:, None]
        ) & tile.is_pair()

        left_mask = is_candidate.any(axis=1)
        right_mask = is_candidate.any(axis=0)
        left, right, is_candidate = (
            left[left_mask],
            right[right_mask],
            is_candidate[np.ix_(left_mask, right_mask)],
        )
        for left_cells, right_cells in zip(
            *(
                quantized.take(side).cells(num_planes, partitioning_index).T
                for side in (left, right)
            )
        ):
            is_candidate &= left_cells[:, None] != right_cells
        return left, right, is_candidate

    def _decoded(self, quantized: QuantizedVectors, side: int) -> np.ndarray:
        rotation = self._rotation(quantized.length, side)
        signs = np.hsplit(quantized.bits(), 2)[side] * np.float32(2) - 1
        return (
            signs
            @ rotation.T
            / (quantized.factors[:, side, None] * rotation.shape[1] ** 0.5)
        )

    def _rotation(self, length: int, side: int) -> np.ndarray:
        return _random_rotation(length, self._width(length), (self.seed, side))

    def _width(self, length: int) -> int:
        return -(-max(length, self.min_bits) // 64) * 64


def near_duplicate_vectors(
    embeddings: DataFrame, quantizer: RotationQuantizer = RotationQuantizer()
) -> DataFrame:
    """Match vectors with the same ``label`` whose double-precision cosine similarity is at least the threshold.

    Returns ``vec_id``, ``n_links``, ``component_id`` (the smallest id in the connected component) and ``kept`` for each
    input row. A vector has no matches if its label is null, or if it is null, empty or zero, or has a null or
    non-finite element. Vectors of different dimensions never match. Each row counts as a vector, so duplicate rows
    match each other. Null ids are ignored when choosing the smallest id.
    """
    digests = (
        F.when(
            _is_valid_embedding(), F.xxhash64(F.lit(name), "label", "embedding")
        ).alias(name)
        for name in _DIGEST_COLUMNS
    )
    rows = embeddings.select(
        F.col("vec_id").cast("long"), "label", "embedding", *digests
    )
    with workspace(embeddings.sparkSession, "vectors") as scratch_dir:
        points = store(_deduplicate_vectors(rows), scratch_dir / "points")
        quantized = store(
            _quantize_points(points, quantizer, scratch_dir), scratch_dir / "codes"
        )
        candidates = store(
            compare_tiles(
                _cell_members(quantized, quantizer, scratch_dir),
                quantizer.suspects,
                _CANDIDATE_SCHEMA,
            ),
            scratch_dir / "open",
        )
        # Use a sort-merge join: both sides grow with the input, so neither should be broadcast.
        with_vectors = candidates.join(
            quantized.drop("space", "cells").hint("merge"), "node"
        )
        edges = store(
            map_tiles(
                with_vectors, quantizer.links, "node long, partner long, links long"
            ),
            scratch_dir / "links",
        )
        match_counts = edges.groupBy("node").agg(F.sum("links").alias("links"))
        components = label_connected_components(edges.select("node", "partner"), points)
        labels = (
            points.join(match_counts, "node", "left")
            .join(components, "node", "left")
            .select(
                *_DIGEST_COLUMNS,
                (F.zeroifnull("links") + F.col("copies") - 1).alias("n_links"),
                F.coalesce("component_id", "first_id").alias("component_id"),
            )
        )
        labels = materialize(labels, "components")

    component_id = F.coalesce("component_id", "vec_id")
    return salted_join(
        rows.select("vec_id", *_DIGEST_COLUMNS), labels, _DIGEST_COLUMNS, "left"
    ).select(
        "vec_id",
        F.zeroifnull("n_links").alias("n_links"),
        component_id.alias("component_id"),
        F.col("vec_id").eqNullSafe(component_id).alias("kept"),
    )


def _is_valid_embedding() -> Column:
    is_finite = F.forall("embedding", lambda x: F.abs(x) < math.inf)
    return (
        F.col("label").isNotNull() & is_finite & F.exists("embedding", lambda x: x != 0)
    )


def _deduplicate_vectors(df: DataFrame) -> DataFrame:
    """Collapse a label's identical vectors into one ``node`` and count ``copies``. Matches stay within a ``space``."""
    points = (
        df.filter(F.col("digest").isNotNull())
        .groupBy(*_DIGEST_COLUMNS)
        .agg(
            F.count("*").alias("copies"),
            F.min("vec_id").alias("first_id"),
            F.first(F.xxhash64("label", F.size("embedding"))).alias("space"),
            F.first("embedding").alias("embedding"),
        )
    )
    return points.withColumn("node", F.monotonically_increasing_id())


def _quantize_points(
    points: DataFrame, quantizer: RotationQuantizer, scratch_dir: Location
) -> DataFrame:
    """Add each point's binary codes, correction factors and cell id for every partitioning of its space."""
    num_planes = F.greatest(
        F.lit(0), F.ceil(F.log2(F.count("*") / quantizer.cell_rows))
    ).cast("int")
    spaces = store(
        points.groupBy("space").agg(num_planes.alias("planes")), scratch_dir / "spaces"
    )
    with_length = points.select(
        "node", "copies", "space", "embedding", F.size("embedding").alias("length")
    )
    with_planes = lookup_join(with_length, spaces, "space")

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            batch = batch.sort_by([("length", "ascending"), ("planes", "ascending")])
            for group in split_batch(
                batch,
                run_starts(batch["length"].to_numpy(), batch["planes"].to_numpy()),
            ):
                quantized = quantizer.encode(_unit_vectors(group["embedding"]))
                num_planes = group["planes"][0].as_py()
                cells = quantized.cells(
                    num_planes, quantizer.cuttings(num_planes, quantized.length)
                )
                new_columns = {
                    "codes": quantized.codes,
                    "factors": quantized.factors,
                    "cells": cells,
                }
                yield dict(zip(group.schema.names, group.columns)) | {
                    name: matrix_to_list_array(new_columns[name])
                    for name in new_columns
                }

    schema = f"{with_planes.schema.toDDL()}, codes array<long>, factors array<float>, cells array<long>"
    return map_partitions(with_planes, encode_batches, schema)


def _cell_members(
    quantized: DataFrame, quantizer: RotationQuantizer, scratch_dir: Location
) -> DataFrame:
    """Explode points by partitioning, dropping embeddings. Split cells over twice the expected size into blocks."""
    members = quantized.drop("embedding", "copies").select(
        "*", F.posexplode("cells").alias("cutting", "cell")
    )
    members = members.withColumn("group", F.xxhash64("space", "cutting", "cell")).drop(
        "space", "cells", "cell"
    )
    block_counts = members.groupBy("group").agg(
        F.ceil(F.count("*") / quantizer.cell_rows).cast("int").alias("blocks")
    )
    oversized_cells = store(
        block_counts.filter(F.col("blocks") > 2), scratch_dir / "crowded"
    )
    members = lookup_join(members, oversized_cells, "group", "left").fillna(
        {"blocks": 1}
    )
    partner_range = {"first_partner": F.lit(0), "last_partner": F.col("blocks") - 1}
    return members.withColumns(
        {"block": F.pmod(F.hash("node"), "blocks"), **partner_range}
    ).drop("blocks")


def _unit_vectors(column: pa.ListArray) -> np.ndarray:
    vectors = to_matrix(column).astype(np.float64)
    # Scaling by a power of two is exact and prevents overflow or underflow when squaring.
    vectors = np.ldexp(
        vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
    )
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


@lru_cache(maxsize=8)
def _random_rotation(length: int, width: int, seed: tuple[int, int]) -> np.ndarray:
    """Return a uniformly random rotation matrix for vectors zero-padded to ``width`` dimensions."""
    q, r = np.linalg.qr(np.random.default_rng(seed).standard_normal((width, length)))
    return (q * np.sign(np.diag(r))).T.astype(np.float32)
