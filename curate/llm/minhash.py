"""Near-duplicate document detection using b-bit MinHash (Li and König, "b-bit minwise hashing", 2010).

Each document is sketched as the minima of many hash functions over its shingles. LSH banding assigns candidates to
buckets, after which only the low bits of each minimum are kept, packed into a short signature. Similarity is estimated
by counting the matching bits of two signatures, and pairs that may reach the threshold are verified against their
full shingle sets.

Buckets are never exploded into all pairs. Identical sets are first deduplicated into one node. Each bucket member is
then compared with the bucket's centre, which resolves a large cluster of near-duplicates in linear time. Only members
that do not match the centre are compared with the rest of their bucket, in tiles.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from curate.llm.arrays import (
    GOLDEN_GAMMA,
    to_list_array,
    to_matrix,
    list_offsets,
    matrix_to_list_array,
    mix64,
    sizes_to_offsets,
    concat_ranges,
)
from curate.llm.documents import DOCUMENT_KEY, doc_id, select_with_key, text, row_struct
from curate.llm.tasks import Columns, map_texts
from curate.llm.texts import Texts
from curate.llm.tiles import Tile, compare_tiles, label_connected_components
from curate.operators.joins import lookup_join, salted_join
from curate.storage.location import Location
from curate.storage.scratch import materialize, store, workspace

_SET_DIGEST_COLUMNS = ["set_sum", "set_mixed_sum"]
_SKETCH_SCHEMA = "n_shingles long, set_sum long, set_mixed_sum long, buckets array<long>, signature array<long>"

# Target number of shingles per block. Each member adds a fixed overhead, which bounds the members per block.
_SHINGLES_PER_BLOCK = 2**18
_SHINGLES_PER_MEMBER = 2**10


@dataclass(frozen=True)
class MinHash:
    """Computes MinHash sketches and finds matching documents.

    Documents match if the Jaccard similarity of their shingle sets is at least ``threshold``. LSH bands are as long as
    possible while the probability that a pair at the threshold shares no band is at most ``max_miss``.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    hashes: int = 256
    bits: int = 2
    max_miss: float = 1e-5
    seed: int = 0

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1 or self.shingle_words < 1:
            raise ValueError(
                "the threshold must lie in (0, 1], and a shingle needs at least one word"
            )
        if self.bits not in (1, 2, 4, 8) or self.hashes * self.bits % 64:
            raise ValueError(
                "bits must be 1, 2, 4 or 8, and the signature must fill whole 64-bit words"
            )

    @cached_property
    def band_rows(self) -> int:
        """The number of MinHash values per LSH band."""
        miss_probs = {
            rows: (1 - self.threshold**rows) ** (self.hashes // rows)
            for rows in range(1, self.hashes + 1)
        }
        return max(
            (
                rows
                for rows, miss_prob in miss_probs.items()
                if miss_prob <= self.max_miss
            ),
            default=1,
        )

    @cached_property
    def lowest_estimate(self) -> float:
        """The minimum estimated similarity for a candidate pair: five standard deviations below the threshold."""
        collision_prob = 0.5**self.bits
        match_prob = collision_prob + (1 - collision_prob) * self.threshold
        return self.threshold - 5 * math.sqrt(
            match_prob * (1 - match_prob) / self.hashes
        ) / (1 - collision_prob)

    def shingles(self, texts: pa.Array) -> pa.ListArray:
        """Return each text's distinct shingles as sorted 64-bit hashes.

        A text shorter than ``shingle_words`` yields one shingle, and an empty text yields none.
        """
        words = Texts.of(texts).lower_case().words()
        word_counts = np.diff(words.offsets)
        padding = self.shingle_words - 1
        padded = np.insert(words.symbols(), np.repeat(words.offsets[1:], padding), 0)
        rolling = np.zeros(len(padded) - padding, np.uint64)
        for shift in range(self.shingle_words):
            rolling = rolling * GOLDEN_GAMMA + padded[shift : shift + len(rolling)]

        counts = np.maximum(word_counts - padding, word_counts > 0)
        offsets = sizes_to_offsets(counts)
        hashes = mix64(
            rolling[
                concat_ranges(
                    words.offsets[:-1] + padding * np.arange(len(counts)), counts
                )
            ]
        ).view(np.int64)
        for start, end in zip(offsets, offsets[1:]):
            hashes[start:end].sort()
        is_first = np.ones(len(hashes) + 1, bool)
        is_first[1:-1] = hashes[1:] != hashes[:-1]
        is_first[offsets] = True
        return to_list_array(
            sizes_to_offsets(is_first[:-1])[offsets], hashes[is_first[:-1]]
        )

    def sketch(self, batch: pa.RecordBatch) -> Columns:
        """Compute each text's shingle count, 128-bit shingle set digest, LSH buckets and packed signature."""
        shingle_sets = self.shingles(batch["text"])
        shingles = shingle_sets.flatten().to_numpy().view(np.uint64)
        offsets = list_offsets(shingle_sets)
        is_nonempty = np.diff(offsets) > 0
        starts = offsets[:-1][is_nonempty]

        multipliers = (
            np.random.default_rng(self.seed).integers(
                2**32, size=self.hashes, dtype=np.uint32
            )
            | 1
        )
        odd_hashes = shingles.astype(np.uint32) | 1
        minima = np.zeros((len(shingle_sets), self.hashes), np.uint64)
        minima[is_nonempty] = np.column_stack(
            [np.minimum.reduceat(odd_hashes * factor, starts) for factor in multipliers]
        )
        # The low bits of a product depend on only a few bits of the shingle, so mix the minima before truncating them.
        minima = mix64(minima | np.arange(self.hashes, dtype=np.uint64) << 32)

        num_bands = self.hashes // self.band_rows
        buckets = (
            minima[:, : num_bands * self.band_rows]
            .reshape(-1, num_bands, self.band_rows)
            .sum(axis=2)
        )
        low_bits = (minima & 2**self.bits - 1).reshape(
            len(shingle_sets), -1, 64 // self.bits
        )
        signatures = np.bitwise_or.reduce(
            low_bits << np.arange(0, 64, self.bits, dtype=np.uint64), axis=2
        )
        return {
            "n_shingles": np.diff(offsets),
            "set_sum": np.diff(sizes_to_offsets(shingles.view(np.int64))[offsets]),
            "set_mixed_sum": np.diff(
                sizes_to_offsets(mix64(shingles).view(np.int64))[offsets]
            ),
            "buckets": matrix_to_list_array(buckets.view(np.int64)),
            "signature": matrix_to_list_array(signatures.view(np.int64)),
        }

    def estimates(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Estimate pairwise Jaccard similarity from signatures, correcting for random collisions in the low bits."""
        diff_bits = left.view(np.uint64)[:, None] ^ right.view(np.uint64)
        for shift in (1, 2, 4)[: self.bits.bit_length() - 1]:
            diff_bits |= diff_bits >> shift
        diff_bits &= (2**64 - 1) // (2**self.bits - 1)
        return 1 - np.bitwise_count(diff_bits).sum(axis=2) / self.hashes / (
            1 - 0.5**self.bits
        )

    def links(self, tile: Tile) -> Columns:
        """Return edges that form the same connected components as all verified pairs in the tile."""
        nodes = tile.rows["node"].to_numpy()
        signatures = to_matrix(tile.rows["signature"])
        shingles = tile.rows["shingles"].values.to_numpy()
        offsets = tile.rows["shingles"].offsets.to_numpy()
        sizes = np.diff(offsets).astype(np.int64)
        is_candidate = (
            self.estimates(signatures[tile.left], signatures[tile.right])
            >= self.lowest_estimate
        )
        is_candidate &= tile.is_pair()

        roots = np.arange(len(nodes))
        for index in np.flatnonzero(is_candidate.any(axis=1)):
            member = tile.left[index]
            candidates = tile.right[
                is_candidate[index] & (roots[tile.right] != roots[member])
            ]
            left_shingles = shingles[offsets[member] : offsets[member + 1]]
            right_shingles = shingles[
                concat_ranges(offsets[candidates], sizes[candidates])
            ]
            is_common = (
                left_shingles.take(
                    np.searchsorted(left_shingles, right_shingles), mode="clip"
                )
                == right_shingles
            )
            intersection = np.add.reduceat(
                is_common, sizes_to_offsets(sizes[candidates])[:-1]
            )
            union = sizes[member] + sizes[candidates] - intersection
            should_merge = np.zeros(len(nodes), bool)
            should_merge[
                roots[
                    candidates[
                        intersection * self._ratio.denominator
                        >= union * self._ratio.numerator
                    ]
                ]
            ] = True
            roots[should_merge[roots]] = roots[member]
        non_roots = np.flatnonzero(roots != np.arange(len(nodes)))
        return {"node": nodes[non_roots], "partner": nodes[roots[non_roots]]}

    @cached_property
    def _ratio(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(10**6)


def find_near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` (the component's smallest id) and ``kept`` for each row.

    Text is split on ASCII whitespace, and only A to Z are lowercased. Documents with no words or null text have no
    matches. Duplicate rows get the same result. Null ids are ignored when choosing the smallest id, so a row with a
    null id is kept only if no document in its connected component has an id.
    """
    is_kept = F.col("doc_id").eqNullSafe(F.col("component_id"))
    return _assign_components(docs, minhash).select(
        "doc_id", "n_shingles", "component_id", is_kept.alias("kept")
    )


def drop_near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Keep exactly one unmodified row per cluster of near-duplicates, choosing the smallest id."""
    min_key = F.min(F.struct(*DOCUMENT_KEY)).alias("first")
    canonical_keys = (
        _assign_components(docs, minhash)
        .groupBy("component")
        .agg(min_key)
        .select("first.*")
    )
    unique_docs = select_with_key(docs, row_struct()).dropDuplicates(list(DOCUMENT_KEY))
    return unique_docs.join(canonical_keys.distinct(), list(DOCUMENT_KEY)).select(
        "row.*"
    )


def _assign_components(docs: DataFrame, minhash: MinHash) -> DataFrame:
    """Return each row's key with its ``component`` label and the smallest id in that component."""
    sketches = map_texts(
        select_with_key(docs, doc_id(), text()),
        minhash.sketch,
        _SKETCH_SCHEMA,
        [*DOCUMENT_KEY, "doc_id"],
    )
    sketches = materialize(
        sketches.withColumn("row", F.monotonically_increasing_id()), "sketches"
    )
    with workspace(docs.sparkSession, "minhash") as scratch_dir:
        unique_sets = sketches.filter(F.col("n_shingles") > 0).groupBy(
            *_SET_DIGEST_COLUMNS
        )
        unique_sets = store(
            unique_sets.agg(
                F.min("row").alias("node"), F.min("doc_id").alias("first_id")
            ),
            scratch_dir / "sets",
        )
        nodes = sketches.withColumnRenamed("row", "node").join(
            unique_sets, "node", "left_semi"
        )
        components = label_connected_components(
            _find_similarity_edges(docs, nodes, minhash, scratch_dir), unique_sets
        )
        labels = unique_sets.join(components, "node", "left").select(
            *_SET_DIGEST_COLUMNS,
            F.coalesce("component", "node").alias("component"),
            F.coalesce("component_id", "first_id").alias("component_id"),
        )
        labels = materialize(labels, "components")
    rows = sketches.select(
        "row", "doc_id", "n_shingles", *DOCUMENT_KEY, *_SET_DIGEST_COLUMNS
    )
    singleton_defaults = {
        "component": F.coalesce("component", "row"),
        "component_id": F.coalesce("component_id", "doc_id"),
    }
    return salted_join(rows, labels, _SET_DIGEST_COLUMNS, "left").withColumns(
        singleton_defaults
    )


def _find_similarity_edges(
    docs: DataFrame, nodes: DataFrame, minhash: MinHash, scratch_dir: Location
) -> DataFrame:
    members = store(_bucket_members(nodes, scratch_dir), scratch_dir / "members")
    candidates = nodes.join(members, "node", "left_semi").select(
        "node", *DOCUMENT_KEY, "signature"
    )
    # Candidates and their blocks grow with the corpus. Always use sort-merge joins so that cost scales smoothly
    # instead of jumping at the broadcast threshold.
    texts = (
        select_with_key(docs, text())
        .dropDuplicates(list(DOCUMENT_KEY))
        .join(candidates.hint("merge"), list(DOCUMENT_KEY))
    )
    shingle_sets = map_texts(
        texts,
        lambda batch: {"shingles": minhash.shingles(batch["text"])},
        "shingles array<long>",
        ["node", "signature"],
    )
    shingle_sets = store(shingle_sets, scratch_dir / "shingles")

    def verify_candidates(blocks: DataFrame, name: str) -> DataFrame:
        with_shingles = salted_join(
            store(blocks, scratch_dir / f"{name}-blocks"),
            shingle_sets.hint("merge"),
            "node",
        )
        return store(
            compare_tiles(with_shingles, minhash.links, "node long, partner long"),
            scratch_dir / name,
        )

    centre_edges = verify_candidates(_pairs_with_centre(members), "with-centre")
    return centre_edges.union(
        verify_candidates(_unresolved_buckets(members, centre_edges), "with-others")
    )


def _bucket_members(nodes: DataFrame, scratch_dir: Location) -> DataFrame:
    """Return the members of non-singleton buckets, each with its bucket's ``centre``.

    Buckets with identical members are deduplicated. The centre is the member with the largest total size across all
    its buckets, which is typically the original of many edited copies.
    """
    entries = store(
        nodes.select("node", "n_shingles", F.explode("buckets").alias("bucket")),
        scratch_dir / "entries",
    )
    buckets = entries.groupBy("bucket").agg(
        F.count("*").alias("size"), F.bit_xor(F.xxhash64("node")).alias("content")
    )
    unique_buckets = buckets.filter(F.col("size") > 1).groupBy("content", "size")
    unique_buckets = unique_buckets.agg(
        F.min("bucket").alias("bucket"), F.sum("size").alias("company")
    ).drop("content", "size")

    members = lookup_join(
        entries, store(unique_buckets, scratch_dir / "buckets"), "bucket"
    )
    centrality = F.sum("company").over(Window.partitionBy("node"))
    members = store(members.withColumn("company", centrality), scratch_dir / "company")
    centres = members.groupBy("bucket").agg(
        F.max(F.struct("company", "node"))["node"].alias("centre")
    )
    return salted_join(members.drop("company"), centres, "bucket")


def _pairs_with_centre(members: DataFrame) -> DataFrame:
    """Build one group per (centre, member) pair. The centre is the left block, so it becomes the edge's ``partner``."""
    pairs = (
        members.filter(F.col("node") != F.col("centre"))
        .select("centre", "node")
        .distinct()
    )
    sides = F.posexplode(F.array("centre", "node")).alias("block", "node")
    exploded = pairs.select(F.xxhash64("centre", "node").alias("group"), sides)
    return exploded.withColumns(
        {"first_partner": 1 - F.col("block"), "last_partner": 1 - F.col("block")}
    )


def _unresolved_buckets(members: DataFrame, centre_edges: DataFrame) -> DataFrame:
    """Split buckets with a member not linked to the centre into blocks. Blocks of linked members come first."""
    linked = centre_edges.select(
        "node", F.col("partner").alias("centre"), F.lit(True).alias("is_linked")
    )
    non_centres = members.filter(F.col("node") != F.col("centre")).join(
        linked, ["node", "centre"], "left"
    )
    is_linked = F.col("is_linked").isNotNull()

    def count_blocks(condition: Column) -> Column:
        cost = F.sum(F.when(condition, F.col("n_shingles") + _SHINGLES_PER_MEMBER))
        return F.least(F.ceil(cost / _SHINGLES_PER_BLOCK), F.count_if(condition)).cast(
            "int"
        )

    buckets = non_centres.groupBy("bucket").agg(
        count_blocks(is_linked).alias("settled"),
        count_blocks(~is_linked).alias("open"),
        F.count("*").alias("size"),
    )
    unresolved = salted_join(
        non_centres, buckets.filter((F.col("open") > 0) & (F.col("size") > 1)), "bucket"
    )
    node_hash = F.hash("node")
    return unresolved.select(
        F.col("bucket").alias("group"),
        "node",
        F.when(is_linked, F.pmod(node_hash, "settled"))
        .otherwise(F.col("settled") + F.pmod(node_hash, "open"))
        .alias("block"),
        F.when(is_linked, F.col("settled")).otherwise(0).alias("first_partner"),
        (F.col("settled") + F.col("open") - 1).alias("last_partner"),
    )
