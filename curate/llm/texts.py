"""Flat byte-level and word-level array views of a batch of texts, which avoid per-word Python loops.

Both views index their units across the whole batch; ``offsets`` holds the index of each text's first unit.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from curate.llm.arrays import (
    GOLDEN_GAMMA,
    mix64,
    sizes_to_offsets,
    concat_ranges,
    run_starts,
)

_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


@dataclass(frozen=True)
class Texts:
    """A batch of texts stored as a flat array of UTF-8 bytes."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> Texts:
        """Build a batch from a string or binary column, treating nulls as empty texts."""
        column = column.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64)[
            column.offset : column.offset + len(column) + 1
        ]
        return cls(
            np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    def to_arrow(self) -> pa.Array:
        """Return the texts as a zero-copy Arrow binary array."""
        buffers = [None, pa.py_buffer(self.offsets), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.large_binary(), len(self.offsets) - 1, buffers)

    def symbols(self) -> np.ndarray:
        """Return one integer per unit. Equal units map to the same integer."""
        return self.data

    def byte_spans(
        self, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Convert non-empty unit ranges to byte ranges in ``data``."""
        return starts, ends

    def excerpts(self, starts: np.ndarray, ends: np.ndarray) -> Texts:
        """Extract each unit range as a separate text."""
        return _copy_spans(self.data, starts, ends)

    def only(self, mask: np.ndarray) -> Texts:
        """Filter each text to the units selected by ``mask``."""
        sizes = [
            np.count_nonzero(mask[start:end])
            for start, end in zip(self.offsets, self.offsets[1:])
        ]
        return Texts(self.data[mask], sizes_to_offsets(sizes))

    def lower_case(self) -> Texts:
        """Return the texts with ASCII letters lowercased."""
        is_upper = self.data - np.uint8(ord("A")) < 26
        return Texts(self.data | (is_upper.view(np.uint8) << 5), self.offsets)

    def words(self) -> Words:
        """Split the texts into words on whitespace."""
        is_word_byte = ~is_white_space(self.data)
        is_boundary = np.ones(len(self.data) + 1, bool)
        is_boundary[1:-1] = is_word_byte[1:] != is_word_byte[:-1]
        is_boundary[self.offsets] = True
        starts = np.flatnonzero(is_boundary[:-1] & is_word_byte)
        ends = np.flatnonzero(is_boundary[1:] & is_word_byte) + 1
        return Words(self.data, starts, ends, np.searchsorted(starts, self.offsets))


@dataclass(frozen=True)
class Words:
    """The words of a batch of texts, stored as byte spans. The methods mirror those of :class:`Texts`."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    def symbols(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        return hash_spans(self.data, self.starts, self.ends)

    def byte_spans(
        self, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Convert non-empty word ranges to byte ranges in ``data``."""
        return self.starts[starts], self.ends[ends - 1]

    def excerpts(self, starts: np.ndarray, ends: np.ndarray) -> Texts:
        """Extract each word range as a separate text, with words joined by single spaces."""
        joined = self._joined(np.arange(len(self.starts)), self.offsets)
        return joined.excerpts(*joined.words().byte_spans(starts, ends))

    def only(self, mask: np.ndarray) -> Texts:
        """Filter each text to the words selected by ``mask``, joined by single spaces."""
        word_idx = np.flatnonzero(mask)
        return self._joined(word_idx, np.searchsorted(word_idx, self.offsets))

    def _joined(self, word_idx: np.ndarray, offsets: np.ndarray) -> Texts:
        is_first = np.zeros(len(word_idx) + 1, bool)
        is_first[offsets] = True
        needs_separator = ~is_first[:-1]
        # Copy every word after a text's first with its preceding byte, then overwrite that byte with a space.
        copied = _copy_spans(
            self.data, self.starts[word_idx] - needs_separator, self.ends[word_idx]
        )
        data = copied.data.copy()
        data[copied.offsets[:-1][needs_separator]] = ord(" ")
        return Texts(data, copied.offsets[offsets])


def is_white_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of ASCII whitespace: space, tab, line feed, vertical tab, form feed and carriage return."""
    return (data == ord(" ")) | (data - np.uint8(ord("\t")) < 5)


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each non-empty span of ``data``, reading eight bytes at a time."""
    padded = np.concatenate((data, np.zeros(8, np.uint8)))
    uint64_view = np.ndarray(len(data), "<u8", padded, strides=(1,))

    def hash_chunks(positions: np.ndarray, bytes_left: np.ndarray) -> np.ndarray:
        chunks = uint64_view[positions] & _LOW_BYTE_MASKS[np.minimum(bytes_left, 8)]
        return mix64(chunks ^ bytes_left.view(np.uint64) * GOLDEN_GAMMA)

    sizes = ends - starts
    hashes = hash_chunks(starts, sizes)
    long_spans = np.flatnonzero(sizes > 8)
    extra_chunks = (sizes[long_spans] - 1) // 8
    positions = np.repeat(starts[long_spans], extra_chunks) + 8 * concat_ranges(
        np.ones_like(extra_chunks), extra_chunks
    )
    hashes[long_spans] += np.add.reduceat(
        hash_chunks(positions, np.repeat(ends[long_spans], extra_chunks) - positions),
        sizes_to_offsets(extra_chunks)[:-1],
    )
    return hashes


def _copy_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> Texts:
    """Copy possibly overlapping spans into new texts. Spans of equal size are copied together as fixed-width items."""
    sizes = ends - starts
    offsets = sizes_to_offsets(sizes)
    output = np.empty(offsets[-1], np.uint8)
    by_size = np.argsort(
        sizes.astype(np.min_scalar_type(sizes.max(initial=0))), kind="stable"
    )
    for spans in np.split(by_size, run_starts(sizes[by_size]))[1:]:
        if size := sizes[spans[0]]:
            _sliding_byte_view(output, size)[offsets[spans]] = _sliding_byte_view(
                data, size
            )[starts[spans]]
    return Texts(output, offsets)


def _sliding_byte_view(data: np.ndarray, size: int) -> np.ndarray:
    return np.ndarray(len(data) - size + 1, f"V{size}", data, strides=(1,))
