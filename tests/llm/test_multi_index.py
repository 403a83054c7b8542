"""Tests for multi-sequence traversal and near-duplicate vector detection against brute force."""

from dataclasses import replace

import numpy as np

from ledgerstar.llm import multi_index, vectors
from ledgerstar.llm.multi_index import MultiIndex, find_near_duplicate_vectors
from tests.llm.corpus import expected_components, count_grouped_rows, embeddings
from tests.llm.test_neighbours import INVALID_VECTORS
from tests.support import to_sorted_tuples


def normalize_rows(matrix):
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def test_cells_are_visited_in_order_of_distance():
    unit_vectors = normalize_rows(np.random.default_rng(0).normal(size=(300, 9)))
    index = replace(
        MultiIndex.fit(unit_vectors, centroids=6, threshold=0.95), visits=20
    )
    left_codebook, right_codebook = index.codebooks
    centroids = np.array(
        [np.append(left, right) for left in left_codebook for right in right_codebook]
    )
    distances = np.linalg.norm(unit_vectors[:, None] - centroids, axis=2)
    assert (index.traverse(unit_vectors) == np.argsort(distances, axis=1)[:, :20]).all()


def test_links_have_high_recall_and_are_not_overcounted(spark):
    rng = np.random.default_rng(2)
    base_vectors = rng.normal(size=(500, 32))
    near_threshold = base_vectors + 0.3 * rng.normal(size=base_vectors.shape)
    dense_cluster = base_vectors[0] + 0.05 * rng.normal(size=(400, 32))
    matrix = np.vstack(
        [
            base_vectors,
            near_threshold,
            dense_cluster,
            np.tile(base_vectors[1], (100, 1)),
        ]
    ).astype("f4")
    unit_vectors = normalize_rows(matrix.astype(float))
    edges = np.argwhere(np.triu(unit_vectors @ unit_vectors.T >= 0.95, 1)).tolist()
    expected = expected_components(range(len(matrix)), edges)

    df = embeddings(spark, enumerate(matrix.tolist()))
    actual = to_sorted_tuples(
        find_near_duplicate_vectors(df, vectors_per_cell=16, tile_size=150)
    )
    assert all(
        row[1] <= expected_row[1]
        for row, expected_row in zip(actual, expected, strict=True)
    )
    assert len(set(actual) - set(expected)) <= 0.02 * len(expected)
    assert actual[1000:] == expected[1000:]


def test_counts_near_duplicate_cluster_without_pairwise_comparison(spark, monkeypatch):
    rng = np.random.default_rng(3)
    noise = np.repeat([0.05, 0.3], [3000, 20])[:, None] * rng.normal(size=(3020, 32))
    matrix = (rng.normal(size=32) + noise).astype("f4")
    matrix[1] = matrix[0]
    unit_vectors = normalize_rows(matrix.astype(float))
    rows_read = count_grouped_rows(monkeypatch, multi_index)
    df = embeddings(spark, enumerate(matrix.tolist()))
    actual = to_sorted_tuples(
        find_near_duplicate_vectors(df, target_recall=1, tile_size=50)
    )
    assert [row[1] for row in actual] == (
        (unit_vectors @ unit_vectors.T >= 0.95).sum(axis=1) - 1
    ).tolist()
    assert {row[2] for row in actual[:3000]} == {0}
    assert sum(rows_read) < 15 * len(matrix)


def test_multi_pass_search_matches_single_pass_with_smaller_shuffles(
    spark, monkeypatch
):
    rng = np.random.default_rng(5)
    base_vectors = rng.normal(size=(400, 32))
    matrix = np.vstack(
        [base_vectors, base_vectors + 0.3 * rng.normal(size=base_vectors.shape)]
    )
    df = embeddings(spark, enumerate(matrix.tolist()))
    rows_read = count_grouped_rows(monkeypatch, multi_index)
    single_pass_result = to_sorted_tuples(
        find_near_duplicate_vectors(df, vectors_per_cell=16)
    )
    monkeypatch.setattr(vectors, "SMALLEST_PASS", 1)
    assert (
        to_sorted_tuples(find_near_duplicate_vectors(df, vectors_per_cell=16))
        == single_pass_result
    )
    single_pass_count, *multi_pass_counts = rows_read
    assert sum(multi_pass_counts) == single_pass_count
    assert max(multi_pass_counts) < 3 * len(matrix) < single_pass_count


def test_invalid_vectors_are_isolated_and_transitive_matches_form_one_component(spark):
    valid_rows = [
        (5, [1.0, 0.0]),
        (6, [10.0, 3.0]),
        (4, [10.0, 6.5]),
        (4, [10.0, 6.5]),
        (8, [2.0]),
    ]
    df = embeddings(
        spark, [*valid_rows, (None, [1.0, 0.0]), *enumerate(INVALID_VECTORS * 2, 100)]
    )
    ids = [4, 5, 6, 8, *range(100, 100 + 2 * len(INVALID_VECTORS))]
    assert to_sorted_tuples(find_near_duplicate_vectors(df)) == expected_components(
        ids, [(5, 6), (6, 4), (5, 8), (6, 8)]
    )


def test_empty_input_returns_no_rows(spark):
    assert to_sorted_tuples(find_near_duplicate_vectors(embeddings(spark, []))) == []
