"""Word-level substring deduplication using recompression (Jeż, "Recompression", 2016).

Each word starts as a symbol. Every round replaces runs of the same symbol, and then adjacent "left"/"right" pairs,
with new symbols. A new symbol's name is a hash of the names it replaces, and its side is derived from that hash.
All tasks therefore assign the same names and sides without a shared dictionary or a shuffle.

Two occurrences of a passage may be parsed differently at their boundaries, but get the same symbols inside. To make
this precise, each symbol tracks its *context*: the range of words it depends on. A symbol whose context lies within
a window is *interior* to it, and occurs at the same offset in every identical window. A window's anchor is its
top-scoring high-level interior symbol; windows with the same anchor are then compared word by word.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curate.llm.arrays import GOLDEN_GAMMA, mix64, run_starts
from curate.llm.repeats import (
    MAX_SEGMENTS_PER_ANCHOR,
    remove_repeats,
    enumerate_windows,
)
from curate.llm.texts import Texts, Words

_HIGH_LEVEL_MIN_WORDS = 3
_RARE_MIN_WORDS = 8

# The low 32 bits of a score hold the symbol's inverted index, which breaks ties in favour of the earliest symbol.
_ORDER_MASK = 2**32 - 1


def remove_repeated_words(
    docs: DataFrame, window: int = 20, max_segments: int = MAX_SEGMENTS_PER_ANCHOR
) -> DataFrame:
    """Remove every word covered by a span of ``window`` words that also starts earlier in the corpus.

    Returns, per row: ``doc_id``, ``n_words``, ``n_removed``, the removed ``spans`` as word offsets, and ``text`` with
    the remaining words joined by single spaces. See :func:`~curate.llm.repeats.remove_repeats` for edge cases.
    """
    return remove_repeats(docs, Recompression(window), max_segments).select(
        "doc_id",
        F.col("n_units").alias("n_words"),
        "n_removed",
        "spans",
        F.col("kept").cast("string").alias("text"),
    )


class Symbols(NamedTuple):
    """Columnar batch of symbols. Each covers the words ``start:end`` and depends on the context ``low:high``."""

    name: np.ndarray
    start: np.ndarray
    end: np.ndarray
    low: np.ndarray
    high: np.ndarray

    def take(self, indices: np.ndarray) -> Symbols:
        """Return the symbols at ``indices``."""
        return Symbols(*(column.take(indices) for column in self))


@dataclass(frozen=True)
class Recompression:
    """Recompression-based deduplication strategy for windows of ``width`` words."""

    width: int

    def __post_init__(self) -> None:
        if self.width < 1:
            raise ValueError("a window must hold at least one word")

    def units(self, texts: Texts) -> Words:
        """Split the texts into words."""
        return texts.words()

    def anchors(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Anchor each window on its top-scoring interior symbol, or on itself in the rare case that it has none."""
        n_windows = len(symbols) - self.width + 1
        starts = np.arange(n_windows, dtype=np.int32)
        fallbacks = Symbols(
            np.zeros(n_windows, np.uint64), starts, starts, starts, starts + self.width
        )
        candidates = _joined(interior_symbols(symbols, self.width))

        best_scores = _max_covering_score(
            self._merits(candidates),
            candidates.high - self.width,
            candidates.low,
            n_windows,
        )
        anchor_indices = np.where(
            best_scores > 0, ~best_scores & _ORDER_MASK, len(candidates.name) + starts
        )
        change_points = run_starts(anchor_indices)
        anchor = _joined([candidates, fallbacks]).take(anchor_indices[change_points])
        # Identical windows also share the context, so hash it in to spread common phrases across different anchors.
        prefix_sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(symbols)))
        return change_points, mix64(
            anchor.name + prefix_sums[anchor.high] - prefix_sums[anchor.low]
        )

    def repeated(self, segments: Texts) -> np.ndarray:
        """Dictionary-encode the windows in order of appearance, and flag those that reuse a code as duplicates."""
        words = segments.words()
        _, starts = enumerate_windows(words, self.width)
        codes = (
            words.excerpts(starts, starts + self.width)
            .to_arrow()
            .dictionary_encode()
            .indices.to_numpy()
        )
        return np.diff(np.maximum.accumulate(codes), prepend=-1) == 0

    def _merits(self, symbols: Symbols) -> np.ndarray:
        """Score anchor candidates. Prefer contexts just wide enough to be rare, as narrower ones fit more windows."""
        context_width = (symbols.high - symbols.low).astype(np.int64)
        scores = (
            np.where(
                context_width >= _RARE_MIN_WORDS,
                2 * self.width - context_width,
                context_width,
            )
            * 1023
            // (2 * self.width)
        )
        return (
            scores << 52
            | (symbols.name >> 44).view(np.int64) << 32
            | _ORDER_MASK - np.arange(len(scores))
        )


def interior_symbols(words: np.ndarray, width: int) -> Iterator[Symbols]:
    """Yield each round's new high-level symbols whose context fits in a window of ``width`` words."""
    position = np.arange(len(words), dtype=np.int32)
    symbols = Symbols(words, position, position + 1, position, position + 1)
    for round_number in range(2 * width.bit_length()):
        symbols, is_new = _compress_pairs(_compress_runs(symbols, words), round_number)
        fits_window = symbols.high - symbols.low <= width
        yield symbols.take(
            np.flatnonzero(
                is_new
                & fits_window
                & (symbols.end - symbols.start >= _HIGH_LEVEL_MIN_WORDS)
            )
        )


def _joined(parts: Iterable[Symbols]) -> Symbols:
    return Symbols(*map(np.concatenate, zip(*parts)))


def _compress_runs(symbols: Symbols, words: np.ndarray) -> Symbols:
    """Collapse each maximal run of a symbol, extending its context to the words that prove its neighbours differ."""
    first = run_starts(symbols.name)
    run_lengths = np.diff(first, append=len(symbols.name))
    name, start, end, low, high = symbols.take(first)
    runs = np.flatnonzero(run_lengths > 1)
    name[runs] = mix64(name[runs] + run_lengths[runs].view(np.uint64))
    end[runs] = symbols.end[first[runs] + run_lengths[runs] - 1]
    repeat_indices = np.flatnonzero(symbols.name[1:] == symbols.name[:-1]) + 1
    np.minimum.at(
        low, np.repeat(runs, run_lengths[runs] - 1), symbols.low[repeat_indices]
    )
    np.maximum.at(
        high, np.repeat(runs, run_lengths[runs] - 1), symbols.high[repeat_indices]
    )

    # One adjacent word is usually enough. If both symbols start or end with the same word, merge their full contexts.
    new_low = np.minimum(low, start - 1)
    new_high = np.maximum(high, end + 1)
    for boundary_words, side in ((words.take(end - 1), 1), (words.take(start), 0)):
        matches = np.flatnonzero(boundary_words[1:] == boundary_words[:-1])
        current = matches + side
        neighbour = matches + 1 - side
        new_low[current] = np.minimum(new_low[current], low[neighbour])
        new_high[current] = np.maximum(new_high[current], high[neighbour])
    return Symbols(name, start, end, new_low, new_high)


def _compress_pairs(symbols: Symbols, round_number: int) -> tuple[Symbols, np.ndarray]:
    """Merge adjacent left/right pairs. Return the resulting symbols and a mask of the newly merged ones."""
    n_symbols = len(symbols.name)
    is_left = (symbols.name & np.uint64(1 << round_number)) != 0
    is_pair_start = is_left & np.append(~is_left[1:], False)
    first = np.flatnonzero(np.append(True, ~is_pair_start[:-1]))
    is_pair = is_pair_start.take(first)

    # Merged or not, a left symbol depends on the next symbol and a right symbol on the previous one.
    neighbour = (first - 1 + 2 * is_left.take(first)).clip(0, n_symbols - 1)
    name, start, end, low, high = symbols.take(first)
    pairs = np.flatnonzero(is_pair)
    name[pairs] = mix64(name[pairs] * GOLDEN_GAMMA + symbols.name[neighbour[pairs]])
    end[pairs] = symbols.end[neighbour[pairs]]
    low = np.minimum(low, symbols.low.take(neighbour))
    high = np.maximum(high, symbols.high.take(neighbour))
    return Symbols(name, start, end, low, high), is_pair


def _max_covering_score(
    scores: np.ndarray, first: np.ndarray, last: np.ndarray, n_windows: int
) -> np.ndarray:
    """For each window, return the highest score whose inclusive range ``first..last`` covers it, or 0 if none does.

    Uses a reverse sparse table: each range updates two power-of-two blocks, whose values propagate to their halves.
    """
    first = first.clip(0)
    last = last.clip(None, n_windows - 1)
    sizes = last - first + 1
    best_scores = np.zeros(n_windows, np.int64)
    for level in reversed(range(int(sizes.max(initial=0)).bit_length())):
        block_size = 1 << level
        best_scores[block_size:] = np.maximum(
            best_scores[block_size:], best_scores[:-block_size]
        )
        range_indices = np.flatnonzero(sizes >> level == 1)
        np.maximum.at(best_scores, first[range_indices], scores[range_indices])
        np.maximum.at(
            best_scores, last[range_indices] + 1 - block_size, scores[range_indices]
        )
    return best_scores
