"""Test word- and byte-level substring deduplication against a brute-force sliding-window reference."""

import hashlib
import os
import random
from collections import Counter
from itertools import compress, groupby

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from curate.llm import bwt, queries
from curate.llm.arrays import mix64, find_segment_indices
from curate.llm.recompression import Recompression, remove_repeated_words
from curate.llm.suffix_dedup import SuffixMerge, remove_repeated_bytes
from curate.llm.texts import Texts
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    apply_random_edits,
    generate_text,
    expected_repeat_masks,
    split_words,
)
from tests.support import collect_multiset


def make_edge_case_texts() -> list[str | None]:
    rng = random.Random(1)
    passage = generate_text(1, 80)
    line = generate_text(2, 14)
    return [
        *EDGE_CASE_TEXTS,
        *(
            f"{generate_text(seed, 10)} {passage} {generate_text(-seed, 10)}"
            for seed in range(3, 9)
        ),
        *(apply_random_edits(passage, seed, 2) for seed in range(8)),
        *(
            f"{generate_text(seed + 20, 20)} {line} {generate_text(seed + 40, 20)}"
            for seed in range(12)
        ),
        *(" ".join(rng.choices("ab", (9, 1), k=150)) for _ in range(10)),
        *[
            passage,
            passage.replace(" ", " \n"),
            passage[:99],
            passage[:100],
            " ".join(passage.split()[:19]),
        ],
        *[
            "a" * 400,
            "é" * 200,
            "ab " * 300,
            "x y z " * 100,
            f"{generate_text(9, 30)} " * 5,
        ],
        *[
            generate_text(10, 60)[:70],
            generate_text(10, 60)[70:],
            generate_text(10, 60),
        ],
    ]


def mask_to_spans(mask: list[bool]) -> list[tuple[int, int]]:
    runs = (
        list(indices)
        for is_removed, indices in groupby(range(len(mask)), mask.__getitem__)
        if is_removed
    )
    return [(indices[0], indices[-1] + 1) for indices in runs]


def without_words(texts: list[str | None], width: int) -> dict[int, tuple]:
    words_per_doc = [tuple(split_words(text)) for text in texts]
    return {
        doc_id: (
            doc_id,
            len(words),
            sum(mask),
            mask_to_spans(mask),
            " ".join(compress(words, (not is_removed for is_removed in mask))),
        )
        for doc_id, (words, mask) in enumerate(
            zip(words_per_doc, expected_repeat_masks(words_per_doc, width))
        )
    }


def without_bytes(texts: list[str | None], width: int) -> dict[int, tuple]:
    bytes_per_doc = [(text or "").encode() for text in texts]
    return {
        doc_id: (
            doc_id,
            len(data),
            sum(mask),
            mask_to_spans(mask),
            bytes(compress(data, (not is_removed for is_removed in mask))),
        )
        for doc_id, (data, mask) in enumerate(
            zip(bytes_per_doc, expected_repeat_masks(bytes_per_doc, width))
        )
    }


WORD_AND_TOKEN_CASES = pytest.mark.parametrize(
    ("remove", "brute_force", "width"),
    [
        (remove_repeated_words, without_words, 20),
        (remove_repeated_bytes, without_bytes, 100),
    ],
    ids=["words", "bytes"],
)


@WORD_AND_TOKEN_CASES
@pytest.mark.parametrize("max_segments", [3, 8192])
def test_removes_repeats_with_and_without_hot_anchors(
    spark, remove, brute_force, width, max_segments
):
    texts = make_edge_case_texts()
    docs_df = documents(spark, reversed(list(enumerate(texts))))
    assert collect_by_id(remove(docs_df, width, max_segments)) == brute_force(
        texts, width
    )


@WORD_AND_TOKEN_CASES
def test_finds_repeats_at_end_of_very_long_text(spark, remove, brute_force, width):
    long_text = generate_text(1, 250_000)
    texts = [f"{long_text} {long_text[:5000]}", long_text[-900:], "ha " * 200_000]
    assert collect_by_id(
        remove(documents(spark, enumerate(texts)), width)
    ) == brute_force(texts, width)


@pytest.mark.parametrize("remove", [remove_repeated_words, remove_repeated_bytes])
def test_duplicate_rows_get_same_result_and_null_ids_sort_last(spark, remove):
    rows = [(None, "a b"), (7, "a b"), (7, "a b"), (7, "c,d e"), (None, None)]
    result_df = remove(documents(spark, rows), 2).selectExpr("doc_id", "n_removed > 0")
    assert collect_multiset(result_df) == {
        (None, True): 1,
        (7, False): 3,
        (None, False): 1,
    }


@WORD_AND_TOKEN_CASES
@pytest.mark.parametrize("texts", [[], [None, ""]], ids=["no rows", "no text"])
def test_removes_nothing_from_input_without_text(
    spark, remove, brute_force, width, texts
):
    assert collect_by_id(
        remove(documents(spark, enumerate(texts)), width)
    ) == brute_force(texts, width)


@pytest.mark.parametrize(
    "method",
    [Recompression(w) for w in (1, 5, 20, 50)] + [SuffixMerge(w) for w in (1, 7, 100)],
)
@pytest.mark.parametrize("alphabet", [2, 3, 200])
def test_equal_windows_have_equal_anchors_regardless_of_context(method, alphabet):
    rng = np.random.default_rng(alphabet)
    passages = rng.integers(alphabet, size=(20, method.width + 10))
    values = np.concatenate(
        [
            np.append(rng.integers(alphabet, size=6), rng.choice(passages))
            for _ in range(300)
        ]
    )
    symbols = (
        mix64(values.astype(np.uint64) + 1)
        if isinstance(method, Recompression)
        else values.astype(np.uint8)
    )

    segment_starts, anchors = method.anchors(symbols)
    window_anchors = anchors[
        find_segment_indices(segment_starts, np.arange(len(values) - method.width + 1))
    ]
    window_anchor_pairs = {
        (values[start : start + method.width].tobytes(), anchor)
        for start, anchor in enumerate(window_anchors)
    }
    assert max(Counter(window for window, _ in window_anchor_pairs).values()) == 1


def test_anchors_are_shared_across_many_windows():
    texts = Texts.of(pa.array([generate_text(1, 5000)]))
    assert len(Recompression(20).anchors(texts.words().symbols())[0]) < 5000 / 5
    assert len(SuffixMerge(100).anchors(texts.symbols())[0]) < len(texts.data) / 25


@settings(max_examples=150, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.lists(st.text("ab", max_size=30), min_size=1, max_size=4),
        min_size=1,
        max_size=4,
    ),
    st.integers(1, 30),
)
def test_bwt_merge_returns_suffix_order_and_lcp_array(shards, depth):
    shards = [*shards, [string[1:] + "a" for string in shards[0]]]
    transforms = [bwt.build_bwt(Texts.of(pa.array(strings))) for strings in shards]
    suffixes = []
    for strings, (_, starts) in zip(shards, transforms):
        shard_suffixes = [
            "$".join(strings)[start:].partition("$")[0] for start in starts
        ]
        assert shard_suffixes == sorted(shard_suffixes)
        suffixes += [suffix[:depth] for suffix in shard_suffixes]

    interleave, lcp = bwt.merge([transform.symbols for transform in transforms], depth)
    sorted_suffixes = sorted(suffixes)
    assert sorted(interleave) == list(range(len(suffixes)))
    assert [suffixes[row] for row in interleave] == sorted_suffixes
    assert list(lcp) == [
        len(os.path.commonprefix(pair))
        for pair in zip(["", *sorted_suffixes], sorted_suffixes)
    ]


def test_queries_match_brute_force(spark, generated_tables):
    texts = [
        doc.text
        for doc in queries.read_corpus_table(spark, generated_tables)
        .orderBy("doc_id")
        .collect()
    ]
    assert collect_by_id(queries.repeated_word_runs(spark, generated_tables)) == {
        doc_id: (
            doc_id,
            num_words,
            num_removed,
            hashlib.sha256(deduped_text.encode()).hexdigest(),
        )
        for doc_id, num_words, num_removed, _, deduped_text in without_words(
            texts, 20
        ).values()
    }
    assert collect_by_id(queries.repeated_byte_runs(spark, generated_tables)) == {
        doc_id: (
            doc_id,
            num_bytes,
            num_removed,
            len(spans),
            hashlib.sha256(deduped_bytes).hexdigest(),
        )
        for doc_id, num_bytes, num_removed, spans, deduped_bytes in without_bytes(
            texts, 100
        ).values()
    }
