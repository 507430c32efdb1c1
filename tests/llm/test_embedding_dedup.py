"""Tests for spherical cap filters and embedding deduplication, checked against an all-pairs comparison."""

import math

import numpy as np
import pytest

from ledgersift.llm import embedding_dedup
from ledgersift.llm.cap_filters import SphericalCapFilters, codebooks
from ledgersift.llm.embedding_dedup import group_similar_embeddings
from tests.comparing import assert_same_rows
from tests.llm.made_up import connected_components, with_conflicting_columns


def normalize_rows(matrix):
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def make_vectors_at_cosine(vectors, cosine, rng):
    noise = rng.standard_normal(vectors.shape)
    orthogonal = normalize_rows(
        noise - (noise * vectors).sum(axis=1, keepdims=True) * vectors
    )
    return cosine * vectors + math.sqrt(1 - cosine**2) * orthogonal


def embeddings(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")
    )


def test_filter_decoding_matches_brute_force():
    filters = SphericalCapFilters.tuned(0.005, 0.9, 0.9)
    vectors = normalize_rows(np.random.default_rng(1).standard_normal((50, 16)))
    codewords = codebooks(filters, 16)
    directions = (codewords[:, 0, :, None] + codewords[:, 1, None, :]).reshape(-1, 16)
    assert np.array_equal(
        filters.passed(vectors), np.nonzero(vectors @ directions.T >= filters.threshold)
    )


@pytest.mark.parametrize(
    "share, dimension", [(0.01, 64), (1e-4, 64), (1e-3, 768), (1e-4, 8)]
)
def test_meets_recall_target_at_similarity_threshold(share, dimension):
    rng = np.random.default_rng(2)
    filters = SphericalCapFilters.tuned(share, 0.9, 0.995)
    vectors = normalize_rows(rng.standard_normal((1_000, dimension)))
    left_hits, right_hits = (
        set(zip(*filters.passed(side)))
        for side in (vectors, make_vectors_at_cosine(vectors, 0.9, rng))
    )
    assert len({row for row, _ in left_hits & right_hits}) >= 975


@pytest.mark.parametrize(
    "block_vectors, sampled", [(1_024, 2_048), (16, 2_048), (32, 1)]
)
def test_groups_match_brute_force_across_block_and_sample_sizes(
    spark, monkeypatch, block_vectors, sampled
):
    monkeypatch.setattr(embedding_dedup, "BLOCK_VECTORS", block_vectors)
    monkeypatch.setattr(embedding_dedup, "SAMPLED_VECTORS", sampled)
    rng = np.random.default_rng(3)
    base = normalize_rows(rng.standard_normal((40, 32)))
    clusters = [
        make_vectors_at_cosine(base[[0] * size], cosine, rng)
        for size, cosine in ((60, 0.995), (25, 0.94))
    ]
    near_threshold = [
        make_vectors_at_cosine(base[1:11], 0.9001, rng),
        make_vectors_at_cosine(base[11:21], 0.8999, rng),
    ]
    vectors = np.vstack(
        [base, *clusters, *near_threshold, base[[0, 0, 1, 30]], 3 * base[[31]]]
    )
    vectors = vectors[rng.permutation(len(vectors))]

    adjacency = (normalize_rows(vectors) @ normalize_rows(vectors).T >= 0.9) & ~np.eye(
        len(vectors), dtype=bool
    )
    component_ids = [
        min(component)
        for component in connected_components(
            len(vectors), np.argwhere(adjacency).tolist()
        )
    ]
    expected = [
        (i, int(adjacency[i].sum()), component_id, i == component_id)
        for i, component_id in enumerate(component_ids)
    ]
    assert_same_rows(
        group_similar_embeddings(
            embeddings(spark, list(enumerate(vectors.tolist()))), recall=0.99999
        ),
        expected,
    )


def test_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
        [-math.inf, 1.0],
    ]
    rows = [
        *enumerate(invalid_vectors),
        (10, [1.0, 1.0]),
        (10, [1.0, 1.0]),
        (None, [1e300, 1e300]),
        (11, [1e-300, 1e-300]),
    ]
    rows += [(12, [1.0, 1.0, 0.0]), (13, [-1.0, -1.0]), (None, None)]
    expected = [
        (vec_id, 0, vec_id, True)
        for vec_id in [*range(len(invalid_vectors)), 12, 13, None]
    ]
    expected += [
        (10, 3, 10, True),
        (10, 3, 10, True),
        (None, 3, 10, False),
        (11, 3, 10, False),
    ]
    assert_same_rows(group_similar_embeddings(embeddings(spark, rows)), expected)


def test_empty_input_returns_no_groups(spark):
    groups_df = group_similar_embeddings(embeddings(spark, []))
    assert (
        groups_df.schema.simpleString()
        == "struct<vec_id:bigint,n_links:bigint,component_id:bigint,kept:boolean>"
    )
    assert groups_df.collect() == []
