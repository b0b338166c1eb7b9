"""Test that packing preserves all tokens, respects sequence capacity and finds optima that best fit misses."""

import random
import struct
import zlib
from collections import Counter, defaultdict
from functools import cache
from itertools import accumulate, chain

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from curate.llm import queries
from curate.llm.bin_completion import (
    best_fit_decreasing,
    bin_count_lower_bound,
    pack_bins,
)
from curate.llm.packing import assemble_sequences, pack_documents
from curate.llm.tokenizer import Tokenizer
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    reference_token_ids,
    generate_text,
)


def optimal_bin_count(lengths: list[int], capacity: int) -> int:
    @cache
    def min_bins_and_last_fill(remaining: tuple[int, ...]) -> tuple[int, int]:
        def pack_item_last(index: int) -> tuple[int, int]:
            num_bins, fill = min_bins_and_last_fill(
                remaining[:index] + remaining[index + 1 :]
            )
            return (
                (num_bins, fill + remaining[index])
                if fill + remaining[index] <= capacity
                else (num_bins + 1, remaining[index])
            )

        return min(map(pack_item_last, range(len(remaining))), default=(0, capacity))

    return min_bins_and_last_fill(tuple(sorted(lengths)))[0]


def expected_chunks(rows: list[tuple], capacity: int) -> Counter:
    chunks = Counter()
    for (doc_id, _), token_ids in zip(
        rows, reference_token_ids(text for _, text in rows)
    ):
        token_ids.append(0)
        for chunk_index, end in enumerate(
            reversed(range(len(token_ids), 0, -capacity))
        ):
            chunk = token_ids[max(end - capacity, 0) : end]
            chunks[
                doc_id,
                chunk_index,
                end - len(chunk),
                len(chunk),
                zlib.crc32(struct.pack(f"<{len(chunk)}I", *chunk)),
            ] += 1
    return chunks


def validate_and_count_sequences(chunks: list, capacity: int) -> int:
    """Assert that each sequence is contiguous and within capacity, and return the sequence count."""
    sequences = defaultdict(list)
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        sequences[chunk.sequence_id].append(chunk)
    for sequence in sequences.values():
        *offsets, end = accumulate((chunk.length for chunk in sequence), initial=0)
        assert [chunk.offset for chunk in sequence] == offsets and end <= capacity
    return len(sequences)


@settings(max_examples=200, deadline=None, derandomize=True, database=None)
@given(st.lists(st.integers(1, 30) | st.integers(6, 15), max_size=11))
def test_completed_search_is_optimal(lengths):
    bins = pack_bins(lengths, 30, max_steps=10**7)
    assert sorted(chain(*bins)) == sorted(lengths) and all(
        sum(items) <= 30 for items in bins
    )
    assert (
        bin_count_lower_bound(lengths, 30)
        <= len(bins)
        == optimal_bin_count(lengths, 30)
    )


@pytest.mark.parametrize("seed", range(5))
def test_search_beats_best_fit_and_falls_back_when_max_steps_is_zero(seed):
    rng = random.Random(seed)
    pairs = [(rng.randint(38, 49), rng.randint(25, 30)) for _ in range(8)]
    lengths = [
        length
        for first, second in pairs
        for length in (first, second, 100 - first - second)
    ]
    assert (
        len(pack_bins(lengths, 100, max_steps=10**6))
        == 8
        < len(best_fit_decreasing(lengths, 100))
    )
    assert pack_bins(lengths, 100, max_steps=0) == best_fit_decreasing(lengths, 100)


def test_edge_case_rows_round_trip_through_packed_sequences(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        " a" * 63,
        " a" * 64,
        " a" * 127,
        generate_text(1, 20_000),
        *(generate_text(n, n) for n in range(40)),
    ]
    rows = [*enumerate(texts), *[(3, "one")] * 200, (None, "no id")]
    tokenizer = Tokenizer.load("byte_bpe_50k.json")
    packed_df = pack_documents(
        documents(spark, rows), tokenizer, 64, with_ids=True, pieces_per_shard=100
    )
    chunks = packed_df.collect()
    assert Counter(chunk[:5] for chunk in chunks) == expected_chunks(rows, 64)
    assert len({chunk.sequence_id >> 32 for chunk in chunks if chunk.doc_id == 3}) > 5

    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }
    assert len(sequences) == validate_and_count_sequences(chunks, 64)
    for chunk in chunks:
        assert (
            zlib.crc32(
                sequences[chunk.sequence_id][4 * chunk.offset :][: 4 * chunk.length]
            )
            == chunk.ids_crc32
        )
    assert pack_documents(documents(spark, []), tokenizer).collect() == []


def test_query_uses_no_more_sequences_than_best_fit(spark, generated_tables):
    rows = (
        queries.read_corpus_table(spark, generated_tables)
        .select("doc_id", "text")
        .collect()
    )
    chunks = queries.packed_sequences(spark, generated_tables).collect()
    assert Counter(chunk[:5] for chunk in chunks) == expected_chunks(rows, 2048)
    assert validate_and_count_sequences(chunks, 2048) <= len(
        best_fit_decreasing([chunk.length for chunk in chunks], 2048)
    )
