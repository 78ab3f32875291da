"""Tests that block-wise nearest-neighbour search matches brute force without shuffling row pairs."""

from functools import partial

import numpy as np

from tests.comparing import assert_same_rows, get_shuffle_row_counts
from tests.made_up import make_cells_df
from tunemill.operators import neighbours, row_blocks

COLUMNS = ["a", "place", "b", "squared_distance", "n_shared"]


def make_matrix_with_hot_column(n_rows):
    rng = np.random.default_rng(0)
    return rng.choice([-2, 1, 2, 3, 40], (n_rows, 41)) * (
        rng.random((n_rows, 41)) < [0.7, *[0.03] * 40]
    )


def dense_to_cells_df(spark, dense):
    return make_cells_df(
        spark, [(*index, int(dense[*index])) for index in np.argwhere(dense).tolist()]
    )


def brute_force_nearest(dense, k):
    for a, query_row in enumerate(dense):
        is_shared = (dense != 0) & (query_row != 0)
        distances, n_shared = ((dense - query_row) ** 2 * is_shared).sum(
            axis=1
        ), is_shared.sum(axis=1)
        nearest = [
            b
            for b in np.lexsort((-n_shared, distances)).tolist()
            if n_shared[b] and b != a
        ][:k]
        yield from (
            (a, rank, b, int(distances[b]), int(n_shared[b]))
            for rank, b in enumerate(nearest, start=1)
        )


def test_hot_column_pairs_are_not_shuffled(spark):
    dense = make_matrix_with_hot_column(1_500)
    neighbours_df = neighbours.top_k_by_euclidean(
        dense_to_cells_df(spark, dense), 3
    ).select(*COLUMNS)
    assert_same_rows(neighbours_df, brute_force_nearest(dense, 3))
    assert max(get_shuffle_row_counts(neighbours_df)) <= np.count_nonzero(dense)


def test_segmented_columns_and_oversized_rows_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(row_blocks, "_SEGMENT_SIZE", 16)
    monkeypatch.setattr(
        neighbours, "best_in_blocks", partial(row_blocks.best_in_blocks, block_size=250)
    )
    dense = make_matrix_with_hot_column(200)
    dense[7] = 1
    neighbours_df = neighbours.top_k_by_euclidean(
        dense_to_cells_df(spark, dense), 3
    ).select(*COLUMNS)
    assert_same_rows(neighbours_df, brute_force_nearest(dense, 3))
