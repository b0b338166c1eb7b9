"""Build multi-string Burrows-Wheeler transforms (BWTs) and merge them without re-sorting their suffixes.

The merge uses the interleave refinement of Holt and McMillan ("Merging of multi-string BWTs with applications",
2014). As Egidi and Manzini showed ("Lightweight BWT and LCP merging via the Gap algorithm", 2017), it also yields
the longest common prefix (LCP) of adjacent suffixes.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from curate.llm.texts import Texts

# Sentinel that terminates every string. It sorts before all other symbols and matches nothing, including itself.
END_SYMBOL = 0

_SYMBOL_BITS = 9
_SYMBOLS_IN_FIRST_SORT = 5
_STRIDE_GROWTH = 5


class ShardBWT(NamedTuple):
    """A shard's BWT and suffix array: each sorted suffix's preceding symbol and start offset, counting sentinels."""

    symbols: np.ndarray
    suffixes: np.ndarray


class MergedBWT(NamedTuple):
    """For each suffix in merged order, its row in the concatenated BWTs and its LCP with the previous suffix."""

    interleave: np.ndarray
    common_prefix: np.ndarray


def build_bwt(strings: Texts) -> ShardBWT:
    """Build the BWT and suffix array of one shard by prefix doubling. Symbols must be between 1 and 256."""
    symbols = np.insert(strings.data, strings.offsets[1:], END_SYMBOL)
    num_symbols = len(symbols)
    keys = np.zeros(num_symbols, np.int64)
    unterminated = np.ones(num_symbols, bool)
    for shift in range(_SYMBOLS_IN_FIRST_SORT):
        shifted = np.roll(symbols, -shift)
        unterminated &= shifted != END_SYMBOL
        keys = keys << _SYMBOL_BITS | shifted * unterminated

    suffix_array, ranks = np.empty((2, num_symbols), np.int64)
    rows = starts = np.arange(num_symbols)
    prefix_len = _SYMBOLS_IN_FIRST_SORT
    while len(rows):
        order = _stable_argsort(keys)
        starts = starts.take(order)
        keys = keys.take(order)
        is_block_start = np.append(True, keys[1:] != keys[:-1]) | ~unterminated.take(
            starts
        )
        suffix_array[rows] = starts
        ranks[starts] = np.maximum.accumulate(rows * is_block_start)
        tied = np.flatnonzero(~(is_block_start & np.append(is_block_start[1:], True)))
        rows, starts = rows.take(tied), starts.take(tied)
        keys = ranks.take(starts) * num_symbols + ranks.take(starts + prefix_len)
        prefix_len *= 2
    return ShardBWT(symbols.take(suffix_array - 1), suffix_array)


def merge(bwts: Sequence[np.ndarray], depth: int) -> MergedBWT:
    """Sort the suffixes of all shards by their first ``depth`` symbols, using only the shards' BWTs.

    When the interleave is sorted up to some prefix length, rows that share that prefix form a block. Scanning the
    BWTs in interleave order and bucketing each row by its symbol extends the sorted prefix by one symbol.

    One pass per symbol is slow for long repeats, so after a few passes the current blocks become the buckets
    and each later pass advances by their prefix length. LCP values are exact up to ``depth``.
    """
    symbols = np.concatenate(bwts)
    lf_map = _lf_mapping(bwts)
    symbol_order = np.argsort(symbols, kind="stable")
    first_symbols = symbols[symbol_order]
    matches_prev = np.append(False, first_symbols[1:] == first_symbols[:-1]) & (
        first_symbols != END_SYMBOL
    )
    merged = MergedBWT(
        lf_map[symbol_order],
        np.where(matches_prev, depth, 0).astype(np.min_scalar_type(depth)),
    )

    prefix_len = 1
    while prefix_len < depth and merged.common_prefix.max() == depth:
        stride = min(prefix_len, depth - prefix_len)
        buckets = _row_block_ids(merged, depth)
        strided_lf_map = _permutation_power(lf_map, stride)
        for _ in range(min(_STRIDE_GROWTH - 1, (depth - prefix_len) // stride)):
            _refine_buckets(merged, buckets, strided_lf_map, prefix_len, stride)
            prefix_len += stride
    return merged


def _refine_buckets(
    merged: MergedBWT,
    buckets: np.ndarray,
    lf_map: np.ndarray,
    prefix_len: int,
    stride: int,
) -> None:
    """Run one in-place refinement pass. ``lf_map`` maps each row to the row starting ``stride`` symbols earlier."""
    interleave, lcp = merged
    rows = lf_map.take(interleave)
    order = np.argsort(buckets.take(rows), kind="stable")
    interleave[:] = rows.take(order)

    # For newly adjacent rows from different blocks, the LCP is the minimum between their source rows plus the stride.
    is_block_start = lcp < prefix_len
    block_ids = np.cumsum(is_block_start, dtype=np.int32).take(order)
    new_boundaries = (
        np.flatnonzero((block_ids[1:] != block_ids[:-1]) & ~is_block_start[1:]) + 1
    )
    min_lcp = (
        prefix_len - 1
        if stride == 1
        else _range_min(lcp, order[new_boundaries - 1], order[new_boundaries])
    )
    lcp[new_boundaries] = min_lcp + stride


def _lf_mapping(bwts: Sequence[np.ndarray]) -> np.ndarray:
    """Map each row to the row in the same shard whose suffix starts one symbol earlier (the LF mapping)."""
    lf_map = np.empty(sum(map(len, bwts)), np.int64)
    start = 0
    for symbols in bwts:
        lf_map[start + np.argsort(symbols, kind="stable")] = np.arange(
            start, start + len(symbols)
        )
        start += len(symbols)
    return lf_map


def _permutation_power(permutation: np.ndarray, exponent: int) -> np.ndarray:
    if exponent == 1:
        return permutation
    even_power = _permutation_power(permutation.take(permutation), exponent // 2)
    return even_power.take(permutation) if exponent % 2 else even_power


def _row_block_ids(merged: MergedBWT, depth: int) -> np.ndarray:
    sorted_ids = np.cumsum(merged.common_prefix < depth) - 1
    block_ids = np.empty(len(sorted_ids), np.min_scalar_type(sorted_ids[-1]))
    block_ids[merged.interleave] = sorted_ids
    return block_ids


def _range_min(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return the minimum of ``values`` over each index range, with ``starts`` exclusive and ``ends`` inclusive."""
    order = _stable_argsort(starts)
    minima = np.empty(len(starts), values.dtype)
    minima[order] = np.minimum.reduceat(
        np.roll(values, -1), np.column_stack((starts, ends))[order].ravel()
    )[::2]
    return minima


def _stable_argsort(keys: np.ndarray) -> np.ndarray:
    """Return a stable argsort. Sorting values is faster, so pack each index into its key's low bits when it fits."""
    index_bits = len(keys).bit_length()
    if keys.max(initial=0) >> 63 - index_bits:
        return np.argsort(keys, kind="stable")
    return np.sort(keys << index_bits | np.arange(len(keys))) & (1 << index_bits) - 1
