"""Tests DartMinHash against weighted Jaccard similarity, and duplicate classes against an all-pairs comparison."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ledgersift.llm import linking, near_dedup
from ledgersift.llm.arrays import mix64
from ledgersift.llm.darts import WeightedSets
from ledgersift.llm.linking import label_components
from ledgersift.llm.near_dedup import NearDuplicateDetector
from ledgersift.llm.tiles import TILE_KEY, plan_tiles
from tests.comparing import assert_same_rows
from tests.llm.made_up import (
    connected_components,
    documents,
    make_edge_case_documents,
    generate_text,
    words,
)


def brute_force_near_dedup(rows):
    """Return `(doc_id, class_id, class_size)` for each row by comparing all pairs."""
    tokenized = [(text or "").lower().split() for _, text in rows]
    shingle_counts = [
        Counter(
            tuple(tokens[start : start + 5]) for start in range(max(len(tokens) - 4, 1))
        )
        for tokens in tokenized
    ]
    sizes = [counts.total() for counts in shingle_counts]

    def is_similar(i, j):
        smaller, larger = sorted((shingle_counts[i], shingle_counts[j]), key=len)
        intersection_size = (smaller & larger).total()
        return intersection_size / (sizes[i] + sizes[j] - intersection_size) >= 0.8

    components = connected_components(
        len(rows),
        (pair for pair in combinations(range(len(rows)), 2) if is_similar(*pair)),
    )
    class_ids = [
        min({rows[member][0] for member in component} - {None}, default=None)
        for component in components
    ]
    return [
        (doc_id, class_id, len(component))
        for (doc_id, _), class_id, component in zip(rows, class_ids, components)
    ]


def apply_random_edits(original, num_edits, rng):
    edited = list(original)
    for pos in rng.sample(range(len(edited)), num_edits):
        edited[pos] = f"new{rng.random()}"
    return edited


def make_weighted_set_pair(left_weights, right_weights):
    elements = mix64(np.arange(1, len(left_weights) + 1, dtype=np.uint64))
    return WeightedSets(
        2,
        np.repeat([0, 1], len(left_weights)),
        np.tile(elements, 2),
        np.array([*left_weights, *right_weights]),
    )


@pytest.mark.parametrize(
    "first, second",
    [
        ([1], [4]),
        ([5, 1, 1], [1, 1, 5]),
        ([0.3, 2.5], [0.2, 2.75]),
        ([1] * 9_000, [2] * 9_000),
    ],
)
def test_signature_match_rate_approximates_weighted_jaccard(first, second):
    left_signature, right_signature = make_weighted_set_pair(first, second).signatures(
        4_000
    )
    similarity = np.minimum(first, second).sum() / np.maximum(first, second).sum()
    assert np.mean(left_signature == right_signature) == pytest.approx(
        similarity, abs=0.03
    )


def test_signature_is_independent_of_other_sets_in_batch():
    assert (
        make_weighted_set_pair([2, 1], [1, 1]).signatures(125)[0]
        == make_weighted_set_pair([900, 7], [2, 1]).signatures(125)[1]
    ).all()


@given(st.lists(st.tuples(st.integers(0, 19), st.integers(0, 19)), max_size=25))
def test_labels_components_with_min_node_id(edges):
    roots = label_components(20, *np.array(edges, np.int64).reshape(-1, 2).T)
    assert roots.tolist() == list(map(min, connected_components(20, edges)))


def test_large_settled_group_has_bounded_tile_size_and_linear_row_count(spark):
    members_df = spark.range(20_000).selectExpr(
        "7L AS bucket", "id AS node", "1 AS load", "id >= 10 AS settled"
    )
    tiles = (
        plan_tiles(members_df, 200)
        .groupBy(*TILE_KEY)
        .agg(F.count("*"), F.count_if(F.col("node") < 10))
        .collect()
    )
    assert {unsettled_count for *_, unsettled_count in tiles} == {10}
    assert max(row_count for *_, row_count, _ in tiles) < 300
    assert sum(row_count for *_, row_count, _ in tiles) == 19_990 + 10 * len(tiles)


@pytest.mark.parametrize("block_shingles", [near_dedup.BLOCK_SHINGLES, 4_000])
def test_classes_match_brute_force_across_block_sizes(
    spark, monkeypatch, block_shingles
):
    monkeypatch.setattr(near_dedup, "BLOCK_SHINGLES", block_shingles)
    monkeypatch.setattr(linking, "LINKS_PER_TASK", block_shingles // 10)
    rng = random.Random(3)
    edit_chain = [words(1, 104)]
    for _ in range(12):
        edit_chain.append(apply_random_edits(edit_chain[-1], 2, rng))
    cluster = [
        apply_random_edits(words(2, 150), rng.randint(1, 7), rng) for _ in range(90)
    ]
    near_threshold = [words(3, 104), words(3, 84), words(4, 104), words(4, 83)]
    texts = [" ".join(tokens) for tokens in edit_chain + cluster + near_threshold]
    texts += [
        generate_text(5, 50),
        generate_text(5, 50),
        generate_text(5, 50).upper().replace(" ", "\n"),
        "la " * 100,
        "la " * 30,
    ]
    rows = list(
        zip(rng.sample(range(500), len(texts)), texts)
    ) + make_edge_case_documents(600)

    classes = NearDuplicateDetector().classes(documents(spark, rows)).collect()
    assert_same_rows([row[:3] for row in classes], brute_force_near_dedup(rows))
    assert all(row.doc_id == row.class_id for row in classes if row.kept)
    assert sum(row.class_size for row in classes if row.kept) == len(rows)


def test_keeps_one_unmodified_row_per_class(spark):
    text = generate_text(1, 100)
    other_text = generate_text(2, 100)
    rows = [
        (4, text),
        (2, text + " more"),
        (None, text),
        (7, other_text),
        (7, other_text),
        (9, None),
        (8, ""),
    ]
    deduplicated_df = NearDuplicateDetector().drop_copies(documents(spark, rows))
    expected_df = documents(spark, [(2, text + " more"), (7, other_text), (8, "")])
    assert deduplicated_df.dtypes == expected_df.dtypes
    assert_same_rows(deduplicated_df, expected_df)


def test_empty_input_returns_no_classes(spark):
    assert NearDuplicateDetector().classes(documents(spark, [])).collect() == []
