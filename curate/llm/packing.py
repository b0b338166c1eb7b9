"""Pack documents into fixed-length training sequences, splitting only documents that exceed the sequence length."""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curate.llm import bin_completion
from curate.llm.arrays import list_offsets, concat_ranges
from curate.llm.documents import doc_id, text
from curate.llm.tasks import (
    Columns,
    map_groups,
    map_partitions,
    split_batch,
    split_by_text_size,
)
from curate.llm.texts import Texts
from curate.llm.tokenizer import BYTES_PER_ENCODING, Tokenizer
from curate.storage.scratch import materialize

_CHUNK_SCHEMA = "doc_id long, piece int, start long, length long, ids_crc32 long"


def pack_documents(
    docs: DataFrame,
    tokenizer: Tokenizer,
    capacity: int = 2048,
    eos_id: int = 0,
    *,
    with_ids: bool = False,
    pieces_per_shard: int = 8192,
    steps_per_piece: int = 200,
) -> DataFrame:
    """Tokenize and chunk documents, then assign each chunk a ``sequence_id`` and an ``offset`` in that sequence.

    ``eos_id`` is appended to each document's token ids, so empty or null text takes one token. Documents longer than
    ``capacity`` are split into full-length chunks, except that the first may be shorter. Output rows have ``doc_id``,
    ``piece``, ``start``, ``length`` and ``ids_crc32``, the checksum of the token ids as little-endian 32-bit integers;
    ``with_ids`` adds those bytes as ``ids``. Every input row is packed, including duplicates and rows with a null id.

    Chunks are hash-partitioned into shards of about ``pieces_per_shard``, so shards have similar length distributions.
    Each shard is packed by bin completion. ``steps_per_piece`` only limits the search; every chunk is still packed.
    """
    if capacity < 1:
        raise ValueError("capacity must be at least 1")
    chunk_schema = f"{_CHUNK_SCHEMA}, ids binary" if with_ids else _CHUNK_SCHEMA

    def tokenize_and_chunk(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in split_by_text_size(batches, BYTES_PER_ENCODING):
            yield _split_into_chunks(
                batch["doc_id"], tokenizer.encode(batch["text"]), capacity, eos_id
            )

    def pack_shards(batch: pa.RecordBatch, starts: np.ndarray) -> Iterator[Columns]:
        for shard in split_batch(batch, starts):
            sequences, offsets = _assign_sequence_offsets(
                shard["length"].to_pylist(), capacity, steps_per_piece * shard.num_rows
            )
            sequence_ids = shard["shard"].to_numpy() << 32 | sequences
            yield dict(
                zip(shard.schema.names, shard.columns),
                sequence_id=sequence_ids,
                offset=offsets,
            )

    chunks = materialize(
        map_partitions(docs.select(doc_id(), text()), tokenize_and_chunk, chunk_schema),
        "pieces",
    )
    num_shards = max(1, -(-chunks.count() // pieces_per_shard))
    # The row index in the materialized file spreads duplicate rows across shards and is stable across task retries.
    shard = F.pmod(
        F.xxhash64("doc_id", "piece", "_metadata.row_index"), F.lit(num_shards)
    )
    output_schema = f"{chunk_schema}, sequence_id long, offset long"
    return map_groups(
        chunks.withColumn("shard", shard),
        ["shard"],
        pack_shards,
        output_schema,
        ["doc_id", "piece", "ids_crc32"],
    )


def assemble_sequences(chunks: DataFrame) -> DataFrame:
    """Aggregate chunks packed using ``with_ids`` into one row per sequence: ``ids``, ``doc_ids`` and ``offsets``."""
    sorted_chunks = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    sequences = chunks.groupBy("sequence_id").agg(sorted_chunks.alias("pieces"))
    return sequences.select(
        "sequence_id",
        F.aggregate(
            "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
        ).alias("ids"),
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.offset").alias("offsets"),
    )


def _split_into_chunks(
    doc_ids: pa.Array, encoded: pa.ListArray, capacity: int, eos_id: int
) -> Columns:
    offsets = list_offsets(encoded)
    ids = np.insert(encoded.flatten().to_numpy(), offsets[1:], eos_id).astype(
        "<u4", copy=False
    )
    token_counts = np.diff(offsets) + 1
    chunk_counts = -(-token_counts // capacity)
    doc_indices = np.repeat(np.arange(len(chunk_counts)), chunk_counts)
    chunk_indices = concat_ranges(np.zeros_like(chunk_counts), chunk_counts)
    ends = (
        token_counts[doc_indices]
        - (chunk_counts[doc_indices] - 1 - chunk_indices) * capacity
    )
    lengths = np.minimum(ends, capacity)
    chunk_offsets = np.append(0, np.cumsum(lengths))
    return {
        "doc_id": doc_ids.take(doc_indices),
        "piece": chunk_indices,
        "start": ends - lengths,
        "length": lengths,
        "ids_crc32": np.array(
            [
                zlib.crc32(ids[start:end])
                for start, end in zip(chunk_offsets, chunk_offsets[1:])
            ]
        ),
        "ids": Texts(ids.view(np.uint8), chunk_offsets * ids.itemsize).to_arrow(),
    }


def _assign_sequence_offsets(
    lengths: list[int], capacity: int, max_steps: int
) -> tuple[np.ndarray, np.ndarray]:
    """Bin-pack chunks by length and return each chunk's sequence index and offset within that sequence."""
    rows_by_length = defaultdict(list)
    for row, length in enumerate(lengths):
        rows_by_length[length].append(row)
    sequences, offsets = np.empty((2, len(lengths)), np.int64)
    for sequence_index, sequence in enumerate(
        bin_completion.pack_bins(lengths, capacity, max_steps)
    ):
        offset = 0
        for length in sequence:
            row = rows_by_length[length].pop()
            sequences[row], offsets[row] = sequence_index, offset
            offset += length
    return sequences, offsets
