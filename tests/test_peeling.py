"""Test the k-core against a brute-force reference that iteratively removes low-degree rows and columns."""

import random
from collections import Counter

from tests.comparing import assert_same_rows
from tests.made_up import make_cells_df
from tunemill.operators.peeling import k_core_cells, compute_k_core
from tunemill.sources import key_index

DENSE_BLOCK = [(-row, -col) for row in range(1, 31) for col in range(1, 31)]


def make_chain(length):
    """Build a path in which each row links two adjacent columns, with only one end attached to ``DENSE_BLOCK``."""
    return [(row, col) for row in range(length) for col in (row - 1, row)]


def brute_force_k_core(pairs, min_degree):
    while True:
        row_degrees, col_degrees = Counter(row for row, _ in pairs), Counter(
            col for _, col in pairs
        )
        remaining = [
            (row, col)
            for row, col in pairs
            if min(row_degrees[row], col_degrees[col]) >= min_degree
        ]
        if len(remaining) == len(pairs):
            return [
                (row, col, 1, row_degrees[row], col_degrees[col]) for row, col in pairs
            ]
        pairs = remaining


def get_core_degrees(core):
    return {((True, row), degree) for row, _, _, degree, _ in core} | {
        ((False, col), degree) for _, col, _, _, degree in core
    }


def random_pairs(seed):
    rng = random.Random(seed)
    return sorted({(rng.randrange(150), rng.randrange(150)) for _ in range(560)})


def make_matrix_df(spark, pairs):
    return make_cells_df(spark, [(*pair, 1) for pair in pairs])


def test_long_chain_is_removed_in_few_passes_that_write_only_changes(spark):
    result = compute_k_core(make_matrix_df(spark, DENSE_BLOCK + make_chain(200)), 2)
    assert_same_rows(
        result.survivors, get_core_degrees(brute_force_k_core(DENSE_BLOCK, 2))
    )
    assert result.n_written == [1] * 13


def test_k_core_of_random_matrix_matches_brute_force(spark):
    expected = brute_force_k_core(pairs := random_pairs(1), 3)
    assert 0 < len(expected) < len(pairs)
    assert_same_rows(k_core_cells(make_matrix_df(spark, pairs), 3), expected)


def test_early_chain_removal_keeps_core_nodes_with_minimum_degree(spark):
    result = compute_k_core(
        make_matrix_df(spark, pairs := random_pairs(1)), 3, passes_before_chains=2
    )
    assert_same_rows(result.survivors, get_core_degrees(brute_force_k_core(pairs, 3)))


def test_small_frontier_uses_index_lookups(spark, monkeypatch):
    monkeypatch.setattr(key_index, "SMALL_TABLE_ROWS", 3)
    monkeypatch.setattr(key_index, "PAGE_ROWS", 1)
    assert_same_rows(
        k_core_cells(make_matrix_df(spark, DENSE_BLOCK + make_chain(3)), 2),
        brute_force_k_core(DENSE_BLOCK, 2),
    )
