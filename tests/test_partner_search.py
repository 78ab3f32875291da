"""Test that skew-aware similarity searches exactly match a brute-force comparison of all rows."""

import math
import random
from itertools import combinations, combinations_with_replacement

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.comparing import (
    assert_matches_sql,
    assert_same_rows,
    get_physical_plan,
    get_shuffle_row_counts,
)
from tests.made_up import (
    make_cells_df,
    make_df,
    rank,
    make_rank_body,
    make_ranked_song,
    make_weekly_scores,
    write_tables,
)
from tunemill.operators import neighbours, recommenders, thresholds
from tunemill.operators.crowds import (
    all_pair_sums,
    should_split_dense_columns,
    pairs_sharing_two_tokens,
    top_pairs_sharing_two_columns,
    cross_pair_sums,
)
from tunemill.operators.meetings import DOT_PRODUCT, PairAggregates, canonicalize_pairs
from tunemill.operators.threshold_search import top_k_inner_products
from tunemill.operators.tiles import TileOverlap
from tunemill.operators.votes import compute_correlation_votes
from tunemill.plans import similarities, similarities_sql

HOT_KEY_THRESHOLD = 6
K = 2

with_two_seeds = pytest.mark.parametrize("seed", [1, 2])


def make_skewed_rows(seed):
    """Generate sparse rows with a few hot columns, many rare ones, one nearly full row and some identical rows."""
    rng = random.Random(seed)
    values = [1, 1, 1, 2, 2, 3, 40, -2]
    densities = [0.9, 0.4, *[0.1] * 8, *[0.015] * 80]
    rows = {
        row: {
            col: rng.choice(values)
            for col, density in enumerate(densities)
            if rng.random() < density
        }
        for row in rng.sample(range(-200, 200), 150)
    }
    rows[-300] = {col: rng.choice(values) for col in range(85)}
    rows |= {row: {0: 2, 1: 3, 5: 1} for row in rng.sample(range(-200, 200), 12)}
    rows |= {300: {0: 77}, 301: {500: 1}}
    return {row: vector for row, vector in sorted(rows.items()) if vector}


def make_skewed_matrix(spark, seed):
    rows = make_skewed_rows(seed)
    matrix_df = make_cells_df(
        spark,
        [
            (row, col, value)
            for row, vector in rows.items()
            for col, value in vector.items()
        ],
    )
    assert should_split_dense_columns(matrix_df, HOT_KEY_THRESHOLD)
    return matrix_df, rows


def get_shared_values(rows, a, b):
    return [(rows[a][col], rows[b][col]) for col in rows[a].keys() & rows[b].keys()]


def brute_force_top_k(rows, sort_key):
    for a in rows:
        keys = sorted(
            (*sort_key(get_shared_values(rows, a, b)), b)
            for b in rows
            if b != a and get_shared_values(rows, a, b)
        )
        yield from (
            (a, position, *key) for position, key in enumerate(keys[:K], start=1)
        )


@with_two_seeds
def test_top_k_by_euclidean(spark, seed):
    matrix_df, rows = make_skewed_matrix(spark, seed)
    actual_df = neighbours.top_k_by_euclidean(
        matrix_df, K, HOT_KEY_THRESHOLD
    ).selectExpr("a", "place", "squared_distance", "-n_shared", "b")
    assert_same_rows(
        actual_df,
        brute_force_top_k(
            rows, lambda shared: (sum((x - y) ** 2 for x, y in shared), -len(shared))
        ),
    )


@with_two_seeds
def test_top_k_by_dot_product(spark, seed):
    matrix_df, rows = make_skewed_matrix(spark, seed)
    actual_df = neighbours.top_k_by_dot_product(
        matrix_df, K, HOT_KEY_THRESHOLD
    ).selectExpr("a", "place", "-affinity", "b")
    assert_same_rows(
        actual_df,
        brute_force_top_k(rows, lambda shared: (-sum(x * y for x, y in shared),)),
    )


def test_values_too_large_for_double_precision_tiles_are_compared_as_integers(spark):
    matrix_df, rows = make_skewed_matrix(spark, 1)
    actual_df = neighbours.top_k_by_euclidean(
        matrix_df.withColumn("value", F.col("value") + 2**30), K, HOT_KEY_THRESHOLD
    )
    expected = brute_force_top_k(
        rows, lambda shared: (sum((x - y) ** 2 for x, y in shared), -len(shared))
    )
    assert_same_rows(
        actual_df.selectExpr("a", "place", "squared_distance", "-n_shared", "b"),
        expected,
    )


@with_two_seeds
def test_all_pair_sums(spark, seed):
    matrix_df, rows = make_skewed_matrix(spark, seed)
    labelled_df = matrix_df.withColumn("value", F.struct("value", "row_id"))
    aggregates = PairAggregates(
        {"lopsided": "x.value * (y.value + 1)"}, constants={"label": "y.row_id"}
    )
    pairs = (
        (a, b, get_shared_values(rows, a, b))
        for a, b in combinations_with_replacement(rows, 2)
    )
    expected = [
        (a, b, len(shared), sum(x * (y + 1) for x, y in shared), b)
        for a, b, shared in pairs
        if shared
    ]
    assert_same_rows(
        all_pair_sums(
            labelled_df, aggregates, diagonal=True, crowd_size=HOT_KEY_THRESHOLD
        ),
        expected,
    )


@with_two_seeds
@pytest.mark.parametrize("tile_size", [16, 1024])
def test_correlation_votes(spark, seed, tile_size):
    matrix_df, rows = make_skewed_matrix(spark, seed)
    query_cells = [(a, col) for a in [*rows, 999] for col in (0, 1, 2, 20, 30, 999)]
    expected = []
    for a in rows:
        weights = {}
        for b in rows.keys() - {a}:
            x, y = np.array(get_shared_values(rows, a, b)).reshape(-1, 2).T
            if len(x) * (x @ y) > x.sum() * y.sum():
                weights[b] = np.corrcoef(x, y)[0, 1]
        for col in (0, 1, 2, 20, 30):
            if voters := [b for b in weights if col in rows[b]]:
                deviations = [
                    rows[b][col] - np.mean(list(rows[b].values())) for b in voters
                ]
                mean_deviation = np.average(
                    deviations, weights=[weights[b] for b in voters]
                )
                expected.append((a, col, len(voters), float(mean_deviation)))
    actual_df = compute_correlation_votes(
        matrix_df,
        make_df(spark, "row_id bigint, col_id bigint", query_cells),
        tile_size,
        long_row=5,
    )
    assert_same_rows(actual_df, expected)


def test_correlation_votes_on_hot_columns_do_not_shuffle_row_pairs(spark):
    matrix_df = make_cells_df(spark, make_matrix_with_five_hot_columns(12_000))
    votes_df = compute_correlation_votes(
        matrix_df.filter("row_id % 5 != col_id"),
        matrix_df.filter("row_id % 5 = col_id"),
    )
    n_votes = sum(row.n_voters for row in votes_df.collect())
    assert n_votes > 100_000
    assert max(get_shuffle_row_counts(votes_df)) < 3 * 12_000


def test_tile_sums_match_dense_products_for_hot_and_rare_columns():
    rng = np.random.default_rng(0)
    densities = [0.9, 0.5, *[0.02] * 300]
    tiles = [
        rng.integers(-9, 9, (n_rows, 302)) * (rng.random((n_rows, 302)) < densities)
        for n_rows in (150, 220)
    ]

    def to_arrow_array(tile):
        rows = [
            [{"col_id": col, "value": float(row[col])} for col in np.flatnonzero(row)]
            for row in tile
        ]
        return pa.array([{"cells": row} for row in [rows[0], *rows]])[1:]

    overlap = TileOverlap(*map(to_arrow_array, tiles))
    for x_power, y_power in ((0, 0), (1, 0), (1, 1), (0, 2)):
        x, y = (
            (tile != 0) * tile**power for tile, power in zip(tiles, (x_power, y_power))
        )
        assert (overlap.sums(x_power, y_power) == x @ y.T).all()


def make_matrix_with_twenty_hot_columns(n_rows, sample_values):
    """Generate a matrix in which every row has values in 20 of the 30 columns."""
    rng = np.random.default_rng(n_rows)
    return sample_values(rng, (n_rows, 30)) * (
        rng.random((n_rows, 30)).argsort(axis=1) < 20
    )


def skewed(rng, shape):
    return np.ceil(rng.pareto(1.2, shape)).astype(int)


def dense_to_cells_df(spark, dense):
    return make_cells_df(
        spark, [(*idx, int(dense[*idx])) for idx in np.argwhere(dense).tolist()]
    )


def brute_force_top_products(dense, k, itself):
    products = dense.astype(float) @ dense.T
    if not itself:
        np.fill_diagonal(products, 0)
    top_k = np.argsort(-products, axis=1, kind="stable")[:, :k].tolist()
    return [
        (a, b, float(products[a, b]), idx + 1)
        for a, neighbour_ids in enumerate(top_k)
        for idx, b in enumerate(neighbour_ids)
    ]


def test_top_k_by_dot_product_with_twenty_hot_columns_per_row(spark):
    dense = make_matrix_with_twenty_hot_columns(
        500, lambda rng, shape: rng.integers(1, 4, shape)
    )
    actual_df = neighbours.top_k_by_dot_product(
        dense_to_cells_df(spark, dense), K, HOT_KEY_THRESHOLD
    ).select("a", "b", "affinity", "place")
    assert_same_rows(actual_df, brute_force_top_products(dense, K, itself=False))


def test_threshold_search_stops_after_first_block_when_all_values_tie(spark):
    dense = np.ones((300, 20), int)
    result = top_k_inner_products(
        dense_to_cells_df(spark, dense), 3, first_block=8, tile_size=64
    )
    assert_same_rows(result.rows, brute_force_top_products(dense, 3, itself=True))
    assert result.n_pairs == 300 * 20 * 8


def test_threshold_search_pair_count_scales_near_linearly_for_skewed_values(spark):
    n_pairs = []
    for n_rows in (1_500, 3_000):
        dense = make_matrix_with_twenty_hot_columns(n_rows, skewed)
        result = top_k_inner_products(
            dense_to_cells_df(spark, dense), 11, first_block=16
        )
        assert_same_rows(result.rows, brute_force_top_products(dense, 11, itself=True))
        n_pairs.append(result.n_pairs)
    assert n_pairs[1] < 2.5 * n_pairs[0]
    assert n_pairs[1] < 0.03 * (np.count_nonzero(dense, axis=0) ** 2).sum()


@with_two_seeds
def test_cosine_pairs(spark, seed):
    matrix_df, rows = make_skewed_matrix(spark, seed)
    norms = {row: math.hypot(*vector.values()) for row, vector in rows.items()}
    cosines = [
        (
            a,
            b,
            sum(x * y for x, y in get_shared_values(rows, a, b)) / norms[a] / norms[b],
        )
        for a, b in combinations(rows, 2)
    ]
    actual_df = thresholds.cosine_pairs(
        thresholds.normalize_rows(matrix_df), 0.55, HOT_KEY_THRESHOLD
    )
    assert_same_rows(actual_df, [pair for pair in cosines if pair[2] >= 0.55])


@pytest.mark.parametrize("threshold", [0.25, 0.5, 1.0])
@with_two_seeds
def test_jaccard_pairs(spark, seed, threshold):
    matrix_df, rows = make_skewed_matrix(spark, seed)
    pairs = [
        (
            a,
            b,
            len(get_shared_values(rows, a, b)),
            len(get_shared_values(rows, a, b)) / len(rows[a] | rows[b]),
        )
        for a, b in combinations(rows, 2)
    ]
    assert_same_rows(
        thresholds.jaccard_pairs(matrix_df, threshold),
        [pair for pair in pairs if pair[3] >= threshold],
    )


def test_pruning_long_neighbour_rating_lists_does_not_change_recommendations(spark):
    rng = random.Random(0)
    songs_by_user = {
        user: rng.sample(range(150), rng.randint(1, 5)) for user in range(60)
    } | {-1: range(150), -2: range(40)}
    triples = [
        (user, song, rng.choice([-1, 1, 2, 3, 90, 100]))
        for user, songs in songs_by_user.items()
        for song in songs
    ]
    ratings_df = make_cells_df(spark, triples).toDF("user_id", "song_id", "score")
    pruned_df, unpruned_df = (
        recommenders.from_similar_users(ratings_df, 3, 10, length_threshold)
        for length_threshold in (20, 1_000)
    )
    assert_same_rows(pruned_df, unpruned_df)


@pytest.mark.parametrize("density", [0.08, 0.9], ids=["by_combinations", "by_counting"])
def test_pairs_sharing_two_tokens(spark, density):
    mask = np.random.default_rng(0).random((60, 12)) < density
    mask[0] = True
    matrix_df = make_cells_df(
        spark, [(row, col, 1) for row, col in np.argwhere(mask).tolist()]
    )
    actual_df = canonicalize_pairs(
        pairs_sharing_two_tokens(matrix_df, F.col("col_id"), row_size=11)
    ).distinct()
    assert_same_rows(
        actual_df, np.argwhere(np.triu(mask.astype(int) @ mask.T, 1) >= 2).tolist()
    )


def test_cross_pair_sums_with_one_hot_key_column(spark):
    rng = np.random.default_rng(0)
    densities = [0.9, *[0.08] * 10]
    dense = [
        rng.integers(1, 9, (n_rows, 11)) * (rng.random((n_rows, 11)) < densities)
        for n_rows in (50, 70)
    ]
    left_df, right_df = (
        make_cells_df(
            spark, [(*idx, int(side[*idx])) for idx in np.argwhere(side).tolist()]
        )
        for side in dense
    )
    actual_df = cross_pair_sums(left_df, right_df, DOT_PRODUCT, HOT_KEY_THRESHOLD)
    assert "inline(members" in get_physical_plan(actual_df)
    product = dense[0] @ dense[1].T
    n_shared = np.sign(dense[0]) @ np.sign(dense[1]).T
    assert_same_rows(
        actual_df,
        [
            (*idx, int(n_shared[*idx]), int(product[*idx]))
            for idx in np.argwhere(product).tolist()
        ],
    )


@with_two_seeds
def test_top_k_by_dot_product_with_only_positive_values(spark, seed):
    matrix_df, rows = make_skewed_matrix(spark, seed)
    actual_df = neighbours.top_k_by_dot_product(
        matrix_df.withColumn("value", F.abs("value")), K, HOT_KEY_THRESHOLD
    )
    expected = brute_force_top_k(
        rows, lambda shared: (-sum(abs(x * y) for x, y in shared),)
    )
    assert_same_rows(actual_df.selectExpr("a", "place", "-affinity", "b"), expected)


def make_matrix_with_five_hot_columns(n_rows):
    """Generate cells for five hot columns, each in about a third of the rows, plus one rare column per row."""
    rng = random.Random(n_rows)
    hot_cells = [
        (row, col) for row in range(n_rows) for col in range(5) if rng.random() < 1 / 3
    ]
    return [
        (*cell, rng.randint(1, 100))
        for cell in hot_cells + [(row, 5 + row // 3) for row in range(n_rows)]
    ]


def test_dot_product_candidate_count_scales_near_linearly(spark):
    hot_cell_dfs = (
        make_cells_df(spark, make_matrix_with_five_hot_columns(n_rows)).filter(
            "col_id < 5"
        )
        for n_rows in (8_000, 16_000)
    )
    small_count, large_count = (
        top_pairs_sharing_two_columns(df, 11).count() for df in hot_cell_dfs
    )
    assert large_count < 2.5 * small_count


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        (
            similarities.user_nearest_neighbours,
            similarities_sql.USER_NEAREST_NEIGHBOURS,
        ),
        (similarities.recommend_song_based, similarities_sql.RECOMMEND_SONG_BASED),
        (similarities.approx_similar_listeners, similarities_sql.SIMILAR_LISTENERS),
        (similarities.similarity_refresh, similarities_sql.SIMILARITY_REFRESH),
    ],
    ids=lambda job: getattr(job, "__name__", ""),
)
def test_jobs_match_sql_on_skewed_data_with_default_hot_key_threshold(
    spark, tmp_path, job, statement
):
    rng = random.Random(0)
    cells = [
        (row, col)
        for row in range(4_200)
        for col, density in enumerate([1, 0.1, 0.1])
        if rng.random() < density
    ]
    cells += [
        (row, 10 * (row // step) + step) for row in range(4_200) for step in (3, 4, 5)
    ]
    triples = [(*cell, rng.randint(1, 100)) for cell in cells]
    assert should_split_dense_columns(make_cells_df(spark, triples))
    if job is similarities.recommend_song_based:
        triples = [(user, song, score) for song, user, score in triples]
    responses = [
        rank(1, make_rank_body([make_ranked_song(0, 7)]), user_id=5),
        rank(2, make_rank_body([make_ranked_song(3, 0), make_ranked_song(1, 9)])),
    ]
    data_dir = write_tables(
        tmp_path,
        user_song_relation=make_weekly_scores(triples),
        rank_responses=responses,
    )
    assert assert_matches_sql(job(spark, data_dir), data_dir, statement)
