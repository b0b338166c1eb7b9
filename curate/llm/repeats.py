"""Exact substring deduplication: remove every text window that also starts earlier in the corpus.

A window is a fixed number of consecutive units (words or bytes) of one document. There are as many windows as
units, far too many to shuffle, so a :class:`DedupMethod` assigns each window an *anchor* that depends only on the
window's content. Adjacent windows usually share an anchor and form one *segment*. Equal windows have equal
anchors, so duplicates can only occur among segments with the same anchor.

1. Filter out exact duplicates of earlier documents, then extract segment metadata from the rest in one pass.
2. Skip segments whose anchor occurs only once.
3. Extract the text of the remaining segments. Identical segments are deduplicated map-side to their first
   occurrence, so even a passage shared by a third of all documents is shuffled only once per task.
4. Compare the distinct segments of each anchor to find the *first-seen* windows (the ``fresh`` column).
5. Treat every other window of a shared segment as a duplicate and remove its units.

Exact duplicate documents are identified by SHA-256. Other hashes only determine which segments are compared:
window equality is always checked on content.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from typing import Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from curate.defaults import MAX_BROADCAST_KEY_BYTES
from curate.llm.arrays import (
    to_list_array,
    list_offsets,
    sizes_to_offsets,
    find_segment_indices,
    concat_ranges,
    run_starts,
)
from curate.llm.documents import DOCUMENT_KEY, doc_id, select_with_key, text
from curate.llm.tasks import (
    TEXT_BYTES_PER_CALL,
    Columns,
    map_groups,
    map_partitions,
    map_texts,
    split_batch,
    split_by_text_size,
)
from curate.llm.texts import Texts, Words
from curate.operators.joins import lookup_join, salted_join
from curate.operators.skew import measure_skew
from curate.storage.location import Location
from curate.storage.scratch import materialize, store, workspace

# An anchor with more distinct segments than this is compared across multiple tasks.
MAX_SEGMENTS_PER_ANCHOR = 8192

# Chunk sizes that keep each step's working arrays in the CPU cache.
_WINDOWS_PER_PASS = 2**16
_BYTES_PER_COMPARISON = 2**16

_ALL_WINDOWS = 2**31 - 1

_KEY_SCHEMA = "place long, text_hash long"
_RESULT_SCHEMA = "n_units long, n_removed long, spans array<struct<start: long, end: long>>, kept binary"


class DedupMethod(Protocol):
    """A strategy for finding duplicate windows of ``width`` units."""

    width: int

    def units(self, texts: Texts) -> Texts | Words:
        """Split the texts into the units that make up a window."""

    def anchors(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the window indices where the anchor changes, starting at 0, and a 64-bit key for each anchor."""

    def repeated(self, segments: Texts) -> np.ndarray:
        """Return a mask over the segments' windows, in order, marking duplicates of an earlier window."""


def remove_repeats(
    docs: DataFrame, method: DedupMethod, max_segments: int = MAX_SEGMENTS_PER_ANCHOR
) -> DataFrame:
    """Remove duplicate windows from the corpus, keeping the first occurrence of each.

    Returns ``doc_id``, ``n_units``, ``n_removed``, the removed unit ``spans`` and the ``kept`` bytes for each row.

    Duplicates are detected on the original input, with occurrences ordered by document id and then start offset.
    Null texts and texts shorter than a window have nothing removed. Null ids sort last, different texts with the
    same id are ordered by hash, and duplicate rows count as one document, so they all get the same result.
    """
    spark = docs.sparkSession
    texts = select_with_key(docs, text())
    with workspace(spark, "repeats") as folder:
        duplicates = _find_exact_duplicates(texts, folder)
        originals = lookup_join(
            texts, duplicates, DOCUMENT_KEY, "left_anti", MAX_BROADCAST_KEY_BYTES
        )
        shared = _shared_segments(originals, method, folder / "shared")
        distinct = store(_distinct_segments(texts, shared), folder / "distinct")
        first_seen = _first_seen_windows(
            distinct, method, max_segments, folder / "crowded"
        )
        first_seen = first_seen.groupBy(*DOCUMENT_KEY).agg(
            F.collect_list(F.struct("start", "windows")).alias("fresh")
        )
        candidates = F.arrays_zip(
            F.col("segments.start").alias("start"),
            F.col("segments.windows").alias("windows"),
        )
        doc_runs = shared.select(*DOCUMENT_KEY, candidates.alias("suspect")).join(
            first_seen, list(DOCUMENT_KEY), "left"
        )
        all_windows = F.array(
            F.struct(F.lit(0).alias("start"), F.lit(_ALL_WINDOWS).alias("windows"))
        )
        doc_runs = materialize(
            doc_runs.unionByName(duplicates.withColumn("suspect", all_windows), True),
            "verdicts",
        )
    docs_with_runs = select_with_key(docs, doc_id(), text()).join(
        doc_runs, list(DOCUMENT_KEY), "left"
    )
    return map_texts(
        docs_with_runs, partial(_remove_spans, method), _RESULT_SCHEMA, ["doc_id"]
    )


def enumerate_windows(
    units: Texts | Words, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and first unit index of every window, in order."""
    counts = np.maximum(np.diff(units.offsets) - width + 1, 0)
    return np.repeat(np.arange(len(counts)), counts), concat_ranges(
        units.offsets[:-1], counts
    )


def _find_exact_duplicates(texts: DataFrame, folder: Location) -> DataFrame:
    """Return the keys of documents whose full text duplicates an earlier document."""
    digests = store(
        texts.select(*DOCUMENT_KEY, F.unhex(F.sha2("text", 256)).alias("digest")),
        folder / "digests",
    )
    groups = digests.groupBy("digest").agg(
        F.min("place").alias("first"), F.max("place").alias("last")
    )
    joined = salted_join(
        digests, groups.filter(F.col("first") < F.col("last")), "digest"
    )
    return store(
        joined.filter(F.col("place") > F.col("first")).select(*DOCUMENT_KEY).distinct(),
        folder / "copies",
    )


def _shared_segments(
    texts: DataFrame, method: DedupMethod, table: Location
) -> DataFrame:
    """Collect the ``segments`` whose anchor may also occur elsewhere, for each document that has any."""

    def extract_partition_segments(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[Columns]:
        return map(partial(_extract_segments, method), split_by_text_size(batches))

    schema = f"{_KEY_SCHEMA}, anchor long, start int, windows int, at int, size int, echoed boolean"
    with workspace(texts.sparkSession, "segments") as folder:
        segments = store(
            map_partitions(texts, extract_partition_segments, schema), folder / "rows"
        )
        # Hot anchors are already known to be shared, so skip counting them to avoid a skewed shuffle.
        is_hot = measure_skew(segments, ["anchor"]).is_hot(["anchor"])
        with_counts = segments.filter(~is_hot).withColumn(
            "sharers", F.count("*").over(Window.partitionBy("anchor"))
        )
        shared = (
            with_counts.filter(F.col("echoed") | (F.col("sharers") > 1))
            .drop("sharers")
            .union(segments.filter(is_hot))
        )
        segment_list = F.collect_list(
            F.struct("anchor", "start", "windows", "at", "size")
        )
        return store(
            shared.groupBy(*DOCUMENT_KEY).agg(segment_list.alias("segments")), table
        )


def _extract_segments(method: DedupMethod, rows: pa.RecordBatch) -> Columns:
    """Return each segment's first window (``start``), window count (``windows``) and byte range (``at``, ``size``).

    Periodic text produces consecutive identical segments. These are merged into the first by extending its
    ``windows`` and setting ``echoed``.
    """
    texts = Texts.of(rows["text"])
    units = method.units(texts)
    change_points, anchors = _find_anchor_changes(method, units.symbols())

    starts = np.sort(np.concatenate((change_points, units.offsets[:-1])))
    starts = starts[run_starts(starts)]
    row_idx = find_segment_indices(units.offsets[:-1], starts)
    ends = np.minimum(
        np.append(starts[1:], units.offsets[-1]),
        units.offsets[row_idx + 1] - method.width + 1,
    )
    row_idx, starts, ends = (
        values[starts < ends] for values in (row_idx, starts, ends)
    )
    anchors = anchors[find_segment_indices(change_points, starts)]
    byte_starts, byte_ends = units.byte_spans(starts, ends + method.width - 1)

    is_repeat = np.ones(len(starts), bool)
    is_repeat[run_starts(row_idx, anchors, byte_ends - byte_starts)] = False
    data = texts.data.tobytes()
    candidates = np.flatnonzero(is_repeat)
    pairs = zip(
        byte_starts[candidates - 1].tolist(),
        byte_starts[candidates].tolist(),
        byte_ends[candidates].tolist(),
    )
    is_repeat[candidates] = [
        data.startswith(data[start:end], prev_start) for prev_start, start, end in pairs
    ]
    first = np.flatnonzero(~is_repeat)
    last = np.append(first, len(starts))[1:] - 1
    return {name: rows[name].take(row_idx[first]) for name in DOCUMENT_KEY} | {
        "anchor": anchors[first].view(np.int64),
        "start": starts[first] - units.offsets[row_idx[first]],
        "windows": ends[last] - starts[first],
        "at": byte_starts[first] - texts.offsets[row_idx[first]],
        "size": byte_ends[first] - byte_starts[first],
        "echoed": last > first,
    }


def _find_anchor_changes(
    method: DedupMethod, symbols: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run ``method.anchors`` in chunks that overlap by one window, so chunk boundaries do not affect the result."""
    all_change_points = [np.empty(0, np.int64)]
    all_anchors = [np.empty(0, np.uint64)]
    for start in range(0, len(symbols) - method.width + 1, _WINDOWS_PER_PASS):
        change_points, anchors = method.anchors(
            symbols[start : start + _WINDOWS_PER_PASS + method.width]
        )
        overlap = min(start, 1)
        all_change_points.append(change_points[overlap:] + start)
        all_anchors.append(anchors[overlap:])
    return np.concatenate(all_change_points), np.concatenate(all_anchors)


def _distinct_segments(texts: DataFrame, shared: DataFrame) -> DataFrame:
    """Return the ``anchor``, ``text`` and first occurrence of each distinct shared segment."""

    def extract_segment_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for rows in split_by_text_size(batches):
            source = Texts.of(rows["text"])
            segments = pa.RecordBatch.from_struct_array(rows["segments"].flatten())
            segments = segments.append_column(
                "row", pc.list_parent_indices(rows["segments"])
            )
            for chunk in split_batch(
                segments,
                run_starts(
                    np.cumsum(segments["size"].to_numpy()) // TEXT_BYTES_PER_CALL
                ),
            ):
                byte_starts = (
                    source.offsets[chunk["row"].to_numpy()] + chunk["at"].to_numpy()
                )
                content = source.excerpts(
                    byte_starts, byte_starts + chunk["size"].to_numpy()
                ).to_arrow()
                key = {name: rows[name].take(chunk["row"]) for name in DOCUMENT_KEY}
                yield key | {
                    "start": chunk["start"],
                    "anchor": chunk["anchor"],
                    "text": content,
                }

    with_segments = texts.join(shared, list(DOCUMENT_KEY))
    segment_texts = map_partitions(
        with_segments,
        extract_segment_texts,
        f"{_KEY_SCHEMA}, start int, anchor long, text binary",
    )
    return _first_occurrences(segment_texts, "anchor", "text")


def _first_occurrences(occurrences: DataFrame, *keys: str) -> DataFrame:
    first = F.min(F.struct(*DOCUMENT_KEY, "start"))
    return occurrences.groupBy(*keys).agg(first.alias("first")).select(*keys, "first.*")


def _first_seen_windows(
    segments: DataFrame, method: DedupMethod, max_segments: int, table: Location
) -> DataFrame:
    """Return the runs of first-seen windows, each as a ``start`` offset and a count of ``windows``."""
    hot_anchors = store(
        segments.groupBy("anchor")
        .count()
        .filter(F.col("count") > max_segments)
        .select("anchor"),
        table,
    )
    first_seen = map_groups(
        lookup_join(segments, hot_anchors, "anchor", "left_anti"),
        ["anchor"],
        partial(_compare_segment_groups, method),
        f"{_KEY_SCHEMA}, start int, windows int",
        order_by=[*DOCUMENT_KEY, "start"],
    )

    # Explode the segments of hot anchors into windows and shuffle by content to spread them across all tasks.
    def explode_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for rows in split_by_text_size(
            batches, TEXT_BYTES_PER_CALL // method.width + 1
        ):
            units = method.units(Texts.of(rows["text"]))
            row_idx, starts = enumerate_windows(units, method.width)
            content = units.excerpts(starts, starts + method.width).to_arrow()
            yield _locate_windows(rows, row_idx, starts - units.offsets[row_idx]) | {
                "text": content
            }

    windows = map_partitions(
        lookup_join(segments, hot_anchors, "anchor"),
        explode_windows,
        f"{_KEY_SCHEMA}, start int, text binary",
    )
    return first_seen.unionByName(
        _first_occurrences(windows, "text").drop("text").withColumn("windows", F.lit(1))
    )


def _compare_segment_groups(
    method: DedupMethod, segments: pa.RecordBatch, anchor_starts: np.ndarray
) -> Iterator[Columns]:
    """Yield the runs of first-seen windows for a batch of complete anchor groups."""

    def first_seen_runs(
        rows: pa.RecordBatch, is_repeated: np.ndarray | bool
    ) -> Columns:
        units = method.units(Texts.of(rows["text"]))
        row_idx, starts = enumerate_windows(units, method.width)
        is_repeated = np.broadcast_to(is_repeated, len(row_idx))
        first = run_starts(row_idx, is_repeated)
        run_lengths = np.diff(first, append=len(row_idx))
        first, run_lengths = (
            first[~is_repeated[first]],
            run_lengths[~is_repeated[first]],
        )
        return _locate_windows(
            rows, row_idx[first], starts[first] - units.offsets[row_idx[first]]
        ) | {"windows": run_lengths}

    # Equal windows have their anchor at the same offset, so a single-segment group cannot contain duplicates.
    group_sizes = np.diff(anchor_starts, append=segments.num_rows)
    is_singleton = np.repeat(group_sizes == 1, group_sizes)
    yield first_seen_runs(segments.filter(is_singleton), False)

    candidates = segments.filter(~is_singleton)
    starts = sizes_to_offsets(group_sizes[group_sizes > 1])[:-1]
    byte_offsets = Texts.of(candidates["text"]).offsets[starts]
    for rows in split_batch(
        candidates, starts[run_starts(byte_offsets // _BYTES_PER_COMPARISON)]
    ):
        yield first_seen_runs(rows, method.repeated(Texts.of(rows["text"])))


def _locate_windows(
    segments: pa.RecordBatch, row_idx: np.ndarray, offsets: np.ndarray
) -> Columns:
    """Return the document key and ``start`` of the windows at unit ``offsets`` within the given segments."""
    key = {name: segments[name].take(row_idx) for name in DOCUMENT_KEY}
    return key | {"start": segments["start"].to_numpy()[row_idx] + offsets}


def _remove_spans(method: DedupMethod, rows: pa.RecordBatch) -> Columns:
    units = method.units(Texts.of(rows["text"]))
    candidates, first_seen = (
        _sorted_runs(rows[name], units.offsets, method.width)
        for name in ("suspect", "fresh")
    )
    bounds = np.sort(np.concatenate([*candidates, *first_seen]))
    is_repeated = (
        (bounds[:-1] < bounds[1:])
        & _in_intervals(*candidates, bounds[:-1])
        & ~_in_intervals(*first_seen, bounds[:-1])
    )
    starts = bounds[:-1][is_repeated]
    ends = bounds[1:][is_repeated] + method.width - 1

    row_idx = find_segment_indices(units.offsets, starts)
    is_boundary = np.ones(len(starts) + 1, bool)
    is_boundary[1:-1] = (starts[1:] > ends[:-1]) | (row_idx[1:] != row_idx[:-1])
    row_idx = row_idx[is_boundary[:-1]]
    starts = starts[is_boundary[:-1]]
    ends = ends[is_boundary[1:]]

    run_lengths = np.diff(
        np.column_stack((starts, ends)).ravel(), prepend=0, append=units.offsets[-1]
    )
    spans = pa.StructArray.from_arrays(
        [starts - units.offsets[row_idx], ends - units.offsets[row_idx]],
        ["start", "end"],
    )
    span_offsets = np.searchsorted(row_idx, np.arange(rows.num_rows + 1))
    return {
        "n_units": np.diff(units.offsets),
        "n_removed": np.diff(sizes_to_offsets(ends - starts)[span_offsets]),
        "spans": to_list_array(span_offsets, spans),
        "kept": units.only(
            np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths)
        ).to_arrow(),
    }


def _sorted_runs(
    run_lists: pa.ListArray, unit_offsets: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted starts and ends of each document's window runs, as batch-relative offsets."""
    runs = run_lists.flatten()
    row_idx = np.repeat(np.arange(len(run_lists)), np.diff(list_offsets(run_lists)))
    starts = runs.field("start").to_numpy() + unit_offsets[row_idx]
    max_windows = np.maximum(unit_offsets[row_idx + 1] - starts - width + 1, 0)
    return np.sort(starts), np.sort(
        starts + np.minimum(runs.field("windows").to_numpy(), max_windows)
    )


def _in_intervals(
    starts: np.ndarray, ends: np.ndarray, points: np.ndarray
) -> np.ndarray:
    return find_segment_indices(starts, points) > find_segment_indices(ends, points)
