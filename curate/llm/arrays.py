"""Vectorised helpers for the NumPy and Arrow code that runs inside tasks."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The increment and the two multipliers of SplitMix64.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """A one-to-one hash of unsigned 64-bit values, in which every input bit affects every output bit."""
    mixed = values ^ (values >> 30)
    mixed *= _MULTIPLIERS[0]
    mixed ^= mixed >> 27
    mixed *= _MULTIPLIERS[1]
    mixed ^= mixed >> 31
    return mixed


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Where each of consecutive pieces starts, and then where the last one ends."""
    return np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """``arange(start, start + size)`` for each pair, joined."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def find_segment_indices(offsets: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """The piece in which each position lies."""
    return np.searchsorted(offsets, positions, side="right") - 1


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """The first index of each run of rows that are equal in all columns."""
    differs = np.ones(len(columns[0]), bool)
    differs[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(differs)


def to_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """An Arrow column of lists."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def list_offsets(lists: pa.ListArray) -> np.ndarray:
    """The offsets of the lists within ``lists.flatten()``. A null list is empty."""
    return sizes_to_offsets(pc.list_value_length(lists).fill_null(0).to_numpy())


def to_matrix(lists: pa.ListArray) -> np.ndarray:
    """One or more lists of equal length, as the rows of a matrix."""
    return lists.flatten().to_numpy().reshape(len(lists), -1)


def matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """The rows of a matrix, as a column of lists."""
    return to_list_array(np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel())
