"""Test MinHash near-duplicate clusters against a brute-force all-pairs comparison."""

import pyarrow as pa
import pytest

from curate.llm import queries
from curate.llm.arrays import to_matrix
from curate.llm.minhash import MinHash, drop_near_duplicates, find_near_duplicates
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    apply_random_edits,
    expected_near_duplicate_rows,
    generate_text,
    shingle_set,
)
from tests.support import collect_multiset


def numbered_words(start: int, end: int) -> str:
    return " ".join(f"n{i}" for i in range(start, end))


@pytest.mark.parametrize("bits", [1, 2, 4, 8])
def test_bias_corrected_estimate_approximates_jaccard_similarity(bits):
    texts = [
        apply_random_edits(generate_text(1, 400), num_edits, num_edits)
        for num_edits in (0, 3, 10, 30, 400)
    ]
    minhash = MinHash(hashes=4096, bits=bits)
    signatures = to_matrix(
        minhash.sketch(pa.record_batch({"text": texts}))["signature"]
    )
    first, *_ = shingle_sets = list(map(shingle_set, texts))
    assert signatures.nbytes == len(texts) * 4096 * bits / 8
    assert minhash.estimates(signatures[:1], signatures)[0] == pytest.approx(
        [len(first & other) / len(first | other) for other in shingle_sets], abs=0.05
    )


def test_transitive_matches_large_clusters_and_threshold_pairs_match_brute_force(
    spark, monkeypatch
):
    monkeypatch.setattr("curate.llm.minhash._SHINGLES_PER_BLOCK", 20_000)
    similar_texts = [
        apply_random_edits(generate_text(1, 150), seed, 1 + seed % 5)
        for seed in range(200)
    ]
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *["ONE", "Éa b", "éa  B", "a b c d", "a b c d e", "a a a a a", "a a a a a a"],
        *[
            numbered_words(0, 21),
            numbered_words(0, 24),
            numbered_words(100, 120),
            numbered_words(100, 123),
        ],
        *(numbered_words(start, start + 100) for start in range(1000, 1100, 5)),
        *[
            *similar_texts,
            *(f"{text} more" for text in similar_texts[::7]),
            generate_text(1, 150),
        ],
        *[
            generate_text(2, 60_000),
            apply_random_edits(generate_text(2, 60_000), 1, 100),
        ],
    ]
    result_df = find_near_duplicates(
        documents(spark, enumerate(texts)), MinHash(threshold=0.85)
    )
    assert collect_by_id(result_df) == expected_near_duplicate_rows(
        dict(enumerate(texts)), 85
    )


def test_keeps_one_complete_row_per_cluster(spark):
    text = generate_text(1, 100)
    expected = [
        (2, text),
        (2, generate_text(2, 50)),
        (None, generate_text(3, 50)),
        (5, None),
        (6, ""),
    ]
    duplicates = [
        (2, text),
        (3, apply_random_edits(text, 1, 1)),
        (None, text),
        (5, None),
        (None, generate_text(3, 50)),
    ]
    assert collect_multiset(
        drop_near_duplicates(documents(spark, duplicates + expected))
    ) == collect_multiset(documents(spark, expected))


@pytest.mark.parametrize(
    "rows", [[], [(1, None), (None, "")]], ids=["no rows", "no words"]
)
def test_input_without_words_has_no_near_duplicates(spark, rows):
    assert collect_multiset(find_near_duplicates(documents(spark, rows))) == {
        (doc_id, 0, doc_id, True): 1 for doc_id, _ in rows
    }


def test_query_matches_brute_force(spark, generated_tables):
    texts = dict(
        queries.read_corpus_table(spark, generated_tables)
        .select("doc_id", "text")
        .collect()
    )
    assert collect_by_id(
        queries.near_duplicate_documents(spark, generated_tables)
    ) == expected_near_duplicate_rows(texts, 85)
