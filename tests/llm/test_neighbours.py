"""Tests for Hilbert keys, and for nearest-neighbour search against brute force."""

import math
from itertools import product

import numpy as np
import pytest

from ledgerstar.llm import neighbours, vectors
from ledgerstar.llm.neighbours import hilbert_keys, find_nearest_neighbours
from ledgerstar.operators.ordering import ROWS_PER_SLICE_SETTING
from tests.llm.corpus import count_grouped_rows, embeddings
from tests.support import to_sorted_tuples

INVALID_VECTORS = [None, [], [0.0, 0.0], [1.0, None], [math.nan, 1.0], [1.0, -math.inf]]


@pytest.mark.parametrize(("axes", "bits"), [(1, 4), (2, 4), (3, 3), (5, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(axes, bits):
    grid = np.array(list(product(range(1 << bits), repeat=axes)))
    keys = hilbert_keys(grid, bits)
    assert sorted(keys) == list(range(len(grid)))
    assert (np.abs(np.diff(grid[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_narrow_windows_reach_target_recall_with_many_duplicates(
    spark, setting, caplog, monkeypatch
):
    setting(ROWS_PER_SLICE_SETTING, "15000")
    monkeypatch.setattr(neighbours, "QUERIES_PER_TILE", 8)
    rng = np.random.default_rng(1)
    matrix = (rng.normal(size=(6000, 5)) @ rng.normal(size=(5, 24))).astype(np.float32)
    matrix[::3] = matrix[0]
    df = embeddings(spark, enumerate(matrix.tolist()))
    with caplog.at_level("INFO", neighbours.__name__):
        actual = to_sorted_tuples(
            find_nearest_neighbours(df, df.filter("vec_id % 100 = 0"))
        )

    hits = 0
    for query_id in range(0, len(matrix), 100):
        distances = np.linalg.norm(matrix.astype(float) - matrix[query_id], axis=1)
        expected_ids = [
            n for n in np.argsort(distances, kind="stable") if n != query_id
        ][:10]
        _, ranks, ids, scores = zip(
            *(row for row in actual if row[0] == query_id), strict=True
        )
        assert ranks == tuple(range(1, 11))
        assert scores == pytest.approx(distances[list(ids)], rel=1e-12)
        assert sorted(zip(scores, ids)) == list(zip(scores, ids))
        assert query_id % 3 or list(ids) == expected_ids
        hits += len(set(ids) & set(expected_ids))
    assert hits >= 0.95 * len(actual)
    window_radius = next(
        record.args[0]
        for record in caplog.records
        if record.name == neighbours.__name__
    )
    assert window_radius < len(matrix) / 50


def test_multi_pass_search_matches_single_pass_with_smaller_shuffles(
    spark, monkeypatch
):
    matrix = np.random.default_rng(4).normal(size=(600, 8))
    df = embeddings(spark, enumerate(matrix.tolist()))
    queries_df = df.filter("vec_id % 20 = 0")
    rows_read = count_grouped_rows(monkeypatch, neighbours)
    single_pass_result = to_sorted_tuples(
        find_nearest_neighbours(df, queries_df, curves=4)
    )
    monkeypatch.setattr(vectors, "SMALLEST_PASS", 1)
    assert (
        to_sorted_tuples(find_nearest_neighbours(df, queries_df, curves=4))
        == single_pass_result
    )
    single_pass_count, *multi_pass_counts = rows_read
    assert sum(multi_pass_counts) == single_pass_count
    assert max(multi_pass_counts) < 3 * len(matrix) < single_pass_count


def test_ignores_invalid_vectors_and_breaks_ties_by_smallest_id(spark):
    valid_rows = [
        (0, [1.0, 0.0]),
        (7, [1.0, 1.0]),
        (3, [1.0, -1.0]),
        (3, [1.0, -1.0]),
        (9, [4.0]),
    ]
    df = embeddings(
        spark, [*valid_rows, (None, [1.0, 0.0]), *enumerate(INVALID_VECTORS, 100)]
    )
    result_df = find_nearest_neighbours(df, df.filter("vec_id = 0 OR vec_id >= 100"))
    assert to_sorted_tuples(result_df) == [
        (0, 1, 3, 1.0),
        (0, 2, 7, 1.0),
        (0, 3, 9, 3.0),
    ]
    assert [dtype for _, dtype in result_df.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "double",
    ]


@pytest.mark.parametrize("rows", [[], [(0, [1.0, 2.0])]])
def test_returns_no_neighbours_without_other_vectors(spark, rows):
    df = embeddings(spark, rows)
    assert to_sorted_tuples(find_nearest_neighbours(df, df)) == []
