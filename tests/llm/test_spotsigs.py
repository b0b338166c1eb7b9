"""Tests that SpotSigs signatures match a pure-Python reference and that pruning drops no matching pairs."""

import re
from itertools import combinations

import pytest

from curate.llm.spotsigs import COMMON_WORDS, SpotSigs, compare_texts, match_documents
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    generate_text,
    uses_python_workers,
)
from tests.support import collect_multiset

TEXTS = [
    *EDGE_CASE_TEXTS,
    *["the", "The of", "?!", " | ".join(f"item{i}" for i in range(30))],
    *(apply_random_edits(generate_text(1, 120), seed, seed) for seed in range(12)),
    *(generate_text(1, count) for count in range(40, 160, 10)),
    generate_text(1, 120).upper(),
]


def reference_spot_signatures(text: str | None, spots: SpotSigs) -> set[tuple]:
    words = re.findall(r"(?:[^\W_]|́)+", (text or "").lower())
    if not words:
        return {(text,)} if text else set()

    def build_signature(anchor: str, following_words: list[str]) -> tuple:
        content_words = [word for word in following_words if word not in COMMON_WORDS]
        return (
            anchor,
            *content_words[spots.distance - 1 :: spots.distance][: spots.chain],
        )

    signatures = {build_signature(words[0], words)}
    for index, word in enumerate(words):
        max_gap_reached = index >= spots.max_gap and not set(
            words[index - spots.max_gap : index]
        ) & set(COMMON_WORDS)
        if word in COMMON_WORDS or max_gap_reached:
            signatures.add(build_signature(word, words[index + 1 :]))
    return signatures


def jaccard(left: str | None, right: str | None, spots: SpotSigs = SpotSigs()) -> float:
    left_sigs = reference_spot_signatures(left, spots)
    right_sigs = reference_spot_signatures(right, spots)
    return (
        1.0
        if left_sigs == right_sigs
        else len(left_sigs & right_sigs) / len(left_sigs | right_sigs)
    )


@pytest.mark.parametrize(
    "spots", [SpotSigs(), SpotSigs(chain=3, distance=2, max_gap=3)]
)
def test_similarity_matches_jaccard_of_reference_signatures(spark, spots):
    pairs_df = documents(spark, combinations(TEXTS, 2), "text string, other string")
    result_df = compare_texts(pairs_df, ["other"], 0.5, spots)
    assert result_df.columns[
        : len(pairs_df.columns)
    ] == pairs_df.columns and not uses_python_workers(result_df)
    for row in result_df.collect():
        expected = jaccard(row.text, row.other, spots)
        assert row.near_other == (expected if expected >= 0.5 else 0)
        assert len(row.fingerprint.split()) == len(
            reference_spot_signatures(row.text, spots)
        )
        assert (row.fingerprint == row.other_fingerprint) == (expected == 1)


def test_long_text_is_not_truncated(spark):
    text = generate_text(1, 200_000)
    pair_df = documents(spark, [(text, f"{text} the end")], "text string, other string")
    (row,) = compare_texts(pair_df, ["other"], 0.5).collect()
    assert 0.99 < row.near_other < 1


@pytest.mark.parametrize("threshold", [0.4, 0.8])
def test_match_documents_finds_all_pairs_at_or_above_threshold(spark, threshold):
    canonical_ids = [
        min(doc_id for doc_id, other in enumerate(TEXTS) if jaccard(text, other) == 1)
        for text in TEXTS
    ]
    pairs = (
        (i, j, jaccard(TEXTS[i], TEXTS[j]))
        for i, j in combinations(sorted(set(canonical_ids)), 2)
    )

    members_df, edges_df = match_documents(
        documents(spark, [*enumerate(TEXTS), (3, "one"), (None, "one")]), threshold
    )
    assert collect_multiset(members_df) == {
        **dict.fromkeys(enumerate(canonical_ids), 1),
        (3, 3): 2,
        (None, 3): 1,
    }
    assert collect_multiset(edges_df) == {
        pair: 1 for pair in pairs if pair[2] >= threshold
    }


def test_empty_input_returns_no_matches(spark):
    assert [df.collect() for df in match_documents(documents(spark, []))] == [[], []]
