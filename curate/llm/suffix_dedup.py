"""Byte-level substring deduplication using intervals of merged suffix arrays.

A single corpus-wide suffix array would require shuffling every byte on each merge pass. However, suffixes that
share their first hundred bytes also share a minimizer: the n-gram with the smallest hash among those bytes. Spark
uses the minimizer as the anchor to partition the suffix array into independent ranges, and each task builds only
its own: it shards their segments, computes each shard's Burrows-Wheeler transform (BWT), and merges the results.

Segments with the same anchor are spread across shards. The per-shard sorts then see few long common prefixes and
finish quickly, leaving the long prefixes to be found during the merge.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from curate.llm import bwt
from curate.llm.arrays import mix64, concat_ranges, run_starts
from curate.llm.repeats import (
    MAX_SEGMENTS_PER_ANCHOR,
    remove_repeats,
    enumerate_windows,
)
from curate.llm.texts import Texts, hash_spans

_NUM_SHARDS = 4
_BYTE_HASHES = mix64(np.arange(1, 257, dtype=np.uint64)).astype(np.uint32)


def remove_repeated_bytes(
    docs: DataFrame, length: int = 100, max_segments: int = MAX_SEGMENTS_PER_ANCHOR
) -> DataFrame:
    """Remove every UTF-8 byte covered by a ``length``-byte substring that also starts earlier in the corpus.

    Returns, per row: ``doc_id``, ``n_bytes``, ``n_removed``, the maximal removed byte ``spans``, and the ``kept``
    bytes, which may begin or end mid-character. Matches never cross document boundaries.
    See :func:`~curate.llm.repeats.remove_repeats` for edge cases such as nulls and duplicate ids.
    """
    return remove_repeats(docs, SuffixMerge(length), max_segments).withColumnRenamed(
        "n_units", "n_bytes"
    )


@dataclass(frozen=True)
class SuffixMerge:
    """A suffix-array :class:`~curate.llm.repeats.DedupMethod` for windows of ``width`` bytes."""

    width: int

    def __post_init__(self) -> None:
        if self.width < 1:
            raise ValueError("a repeat must hold at least one byte")

    def units(self, texts: Texts) -> Texts:
        """Return the texts unchanged, since the units are bytes."""
        return texts

    def anchors(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Anchor each window on its minimizer, the leftmost n-gram with the smallest hash.

        The n-gram spans up to a third of the window.
        """
        hashes, ngram_size = _BYTE_HASHES.take(symbols), 1
        while 2 * ngram_size <= self.width // 3:
            hashes = (
                hashes[:-ngram_size] * (_BYTE_HASHES[ngram_size.bit_length()] | 1)
                + hashes[ngram_size:]
            )
            ngram_size *= 2

        minimizers = hashes.astype(np.uint64) << 32 | np.arange(
            len(hashes), dtype=np.uint64
        )
        covered = 1
        while step := min(covered, self.width - ngram_size + 1 - covered):
            minimizers = np.minimum(minimizers[:-step], minimizers[step:])
            covered += step
        change_points = run_starts(minimizers)
        starts = (minimizers[change_points] & 0xFFFFFFFF).view(np.int64)
        return change_points, hash_spans(symbols, starts, starts + ngram_size)

    def repeated(self, segments: Texts) -> np.ndarray:
        """Mark all but the earliest window in each interval of suffixes that share a ``width``-byte prefix."""
        strings = _reserve_end_symbol(segments)
        starts = strings.offsets[:-1]
        sizes = np.diff(strings.offsets)
        transforms, positions = [], []
        for shard in range(min(_NUM_SHARDS, len(sizes))):
            indices = np.arange(shard, len(sizes), _NUM_SHARDS)
            symbols, suffixes = bwt.build_bwt(
                strings.excerpts(starts[indices], starts[indices] + sizes[indices])
            )
            transforms.append(symbols)
            positions.append(
                concat_ranges(starts[indices], sizes[indices] + 1)[suffixes]
            )

        interleave, lcp = bwt.merge(transforms, self.width)
        suffix_array = np.concatenate(positions)[interleave]
        is_interval_start = lcp < self.width
        earliest = np.minimum.reduceat(suffix_array, np.flatnonzero(is_interval_start))
        is_repeat = np.zeros(len(strings.data), bool)
        is_repeat[
            suffix_array[suffix_array > earliest[np.cumsum(is_interval_start) - 1]]
        ] = True
        return is_repeat[enumerate_windows(strings, self.width)[1]]


def _reserve_end_symbol(texts: Texts) -> Texts:
    """Remap bytes to dense ranks from 1, reserving 0 for the terminator. The ranks almost always still fit in a byte."""
    ranks = np.cumsum(np.bincount(texts.data, minlength=256) > 0)
    return Texts(
        ranks.astype(np.min_scalar_type(ranks[-1])).take(texts.data), texts.offsets
    )
