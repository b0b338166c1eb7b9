"""Test embedding deduplication against exact all-pairs cosine similarity."""

import math

import numpy as np
import pytest

from curate.llm import queries
from curate.llm.embedding_dedup import RotationQuantizer, near_duplicate_vectors
from curate.llm.tiles import map_tiles
from tests.llm.support import (
    collect_by_id,
    documents,
    expected_embedding_duplicate_rows,
)
from tests.support import collect_multiset

SCHEMA = "vec_id long, label int, embedding array<double>"


def make_pairs_at_threshold(num_pairs: int, dim: int) -> tuple[np.ndarray, np.ndarray]:
    base, orthogonal = np.linalg.qr(
        np.random.default_rng(1).standard_normal((num_pairs, dim, 2))
    ).Q.transpose(2, 0, 1)
    return base, 0.93 * base + math.sqrt(1 - 0.93**2) * orthogonal


def test_estimates_are_unbiased_and_within_error_bounds():
    left = np.eye(40)[:1]
    right = np.array([[0.93, math.sqrt(1 - 0.93**2), *[0] * 38]])
    errors = []
    for quantizer in (RotationQuantizer(seed=seed) for seed in range(500)):
        encoded_pair = quantizer.encode(left), quantizer.encode(right)
        errors.append(quantizer.estimates(*encoded_pair).item() - 0.93)
        assert abs(errors[-1]) < quantizer.error_bounds(*encoded_pair).item() < 0.2
    assert np.mean(errors) == pytest.approx(0, abs=0.005)


@pytest.mark.parametrize("length", [2, 64, 768])
def test_pairs_at_threshold_remain_candidates_and_share_a_cell_at_billion_vector_scale(
    length,
):
    quantizer = RotationQuantizer()
    left, right = map(quantizer.encode, make_pairs_at_threshold(2000, length))
    assert (
        abs(quantizer.estimates(left, right).diagonal() - 0.93)
        < quantizer.error_bounds(left, right)
    ).all()
    lsh_params = 20, quantizer.cuttings(20, length)
    assert (left.cells(*lsh_params) == right.cells(*lsh_params)).any(axis=1).all()


def test_only_candidate_vectors_are_sent_to_tiles_once_each(spark, monkeypatch):
    input_counts = []

    def map_tiles_spy(members_df, *args):
        input_counts.append(members_df.count())
        return map_tiles(members_df, *args)

    monkeypatch.setattr("curate.llm.embedding_dedup.map_tiles", map_tiles_spy)
    vectors = np.random.default_rng(1).standard_normal((600, 128))
    rows = [
        (vec_id, 1, vector.tolist())
        for vec_id, vector in enumerate([*vectors, *vectors[:10] + 0.1])
    ]
    result_df = near_duplicate_vectors(
        documents(spark, rows, SCHEMA), RotationQuantizer(cell_rows=64)
    )
    assert collect_by_id(result_df) == expected_embedding_duplicate_rows(rows)
    assert input_counts == [20]


@pytest.mark.parametrize("cell_rows", [64, 1024])
def test_clusters_near_threshold_match_brute_force_without_double_counting(
    spark, cell_rows
):
    rng = np.random.default_rng(1)
    centroids = rng.standard_normal((30, 24))[
        np.minimum(rng.integers(45, size=800), 29)
    ]
    vectors = centroids + 0.27 * rng.standard_normal(centroids.shape)
    rows = [
        (vec_id, vec_id % 2, vector.tolist())
        for vec_id, vector in enumerate([*vectors, *vectors[:100]])
    ]
    result_df = near_duplicate_vectors(
        documents(spark, rows, SCHEMA), RotationQuantizer(cell_rows=cell_rows)
    )
    assert collect_by_id(result_df) == expected_embedding_duplicate_rows(rows)


def test_invalid_vectors_have_no_matches(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    singletons = [(1, vector) for vector in invalid_vectors * 2]
    singletons += [
        (None, [1.0, 2.0]),
        (None, [1.0, 2.0]),
        (2, [1.0, 2.0]),
        (1, [1.0, 2.0, 0.0]),
    ]
    duplicates = [
        (100, [1.0, 2.0]),
        (100, [1.0, 2.0]),
        (101, [1e300, 2e300]),
        (None, [1e-300, 2e-300]),
    ]
    rows = [
        *((vec_id, *row) for vec_id, row in enumerate(singletons)),
        *((vec_id, 1, vector) for vec_id, vector in duplicates),
    ]
    assert collect_multiset(near_duplicate_vectors(documents(spark, rows, SCHEMA))) == {
        **{(vec_id, 0, vec_id, True): 1 for vec_id in range(len(singletons))},
        (100, 3, 100, True): 2,
        (101, 3, 100, False): 1,
        (None, 3, 100, False): 1,
    }
    assert near_duplicate_vectors(documents(spark, [], SCHEMA)).collect() == []


def test_query_matches_brute_force_cosine_similarity(spark, generated_tables):
    rows = (
        queries.read_corpus_table(spark, generated_tables, "embeddings")
        .select("vec_id", "label", "embedding")
        .collect()
    )
    assert collect_by_id(
        queries.near_duplicate_embeddings(spark, generated_tables)
    ) == expected_embedding_duplicate_rows(rows)
