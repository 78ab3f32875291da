"""Test models against dense linear algebra and held-out ratings, and approximate aggregates against exact results."""

import math
import tracemalloc
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from tests.comparing import (
    assert_same_rows,
    load_dense_ratings,
    fetch_rating_rows,
    fetch_sql_rows,
)
from tests.made_up import make_cells_df, make_df, make_weekly_scores, write_tables
from tunemill.operators import factors, retrieval
from tunemill.operators.least_squares import (
    ALSParams,
    _make_normal_equation_solver,
    factorize,
)
from tunemill.operators.skew import HotKeys
from tunemill.operators.spectrum import truncated_svd
from tunemill.plans import models, reports, reports_sql
from tunemill.sources.outputs import Outputs

HOLDOUT_CONDITION = "(user_id::HUGEINT - song_id) % 5 = 0"

on_sample_and_edge_case_tables = pytest.mark.parametrize("name", ["sample", "odd"])
on_large_and_edge_case_tables = pytest.mark.parametrize("name", ["large", "odd"])


@on_sample_and_edge_case_tables
def test_singular_values_and_embeddings_match_dense_svd(spark, tables, name, tmp_path):
    data_dir = tables[name]
    users, songs, scores = load_dense_ratings(data_dir)
    actual = models.matrix_singular_values(spark, data_dir, tmp_path).collect()
    singular_values = np.array([row.singular_value for row in actual])
    assert [row.place for row in actual] == list(range(1, 11))
    assert singular_values == pytest.approx(
        np.linalg.svd(scores, compute_uv=False)[:10], rel=0.01
    )

    output_dir = Outputs(spark, tmp_path).versions("taste_directions").latest_folder()
    user_vectors, song_vectors = (
        dict(spark.read.parquet(f"{output_dir}/{part}").collect())
        for part in ("users", "songs")
    )
    left_vectors = np.array([user_vectors[user] for user in users]) / singular_values
    assert left_vectors.T @ left_vectors == pytest.approx(np.eye(10), abs=1e-6)
    assert np.array([song_vectors[song] for song in songs]) == pytest.approx(
        scores.T @ left_vectors, abs=1e-6
    )


@pytest.mark.parametrize(
    "dense",
    [
        np.outer([1, 2, 3], [4, 5]),
        np.array([[100, 99], [99, 98]]),
        7 * np.eye(40, dtype=int),
        np.diag([10**6, *range(1, 60)]),
    ],
    ids=["rank_one", "nearly_singular", "repeated", "one_dominant"],
)
def test_singular_values_of_edge_case_matrices(spark, dense):
    triples = [
        (int(row), int(col), int(dense[row, col])) for row, col in np.argwhere(dense)
    ]
    expected = np.linalg.svd(dense, compute_uv=False)[
        : min(10, np.linalg.matrix_rank(dense))
    ]
    assert truncated_svd(
        make_cells_df(spark, triples), 10
    ).singular_values == pytest.approx(expected, rel=0.01)


@on_sample_and_edge_case_tables
def test_taste_clusters_converge_to_their_centroids(spark, tables, name, tmp_path):
    data_dir = tables[name]
    users, songs, scores = load_dense_ratings(data_dir)
    vectors = scores / np.linalg.norm(scores, axis=1, keepdims=True)

    def compute_centroid_distances(segments):
        centroids = {
            segment: vectors[segments == segment].mean(axis=0)
            for segment in set(segments)
        }
        assigned_dist = np.linalg.norm(
            vectors - [centroids[segment] for segment in segments], axis=1
        )
        return (
            centroids,
            assigned_dist,
            np.min(
                [
                    np.linalg.norm(vectors - centroid, axis=1)
                    for centroid in centroids.values()
                ],
                axis=0,
            ),
        )

    actual = (
        models.listener_taste_clusters(spark, data_dir, tmp_path)
        .orderBy("user_id")
        .collect()
    )
    centroids, assigned_dist, nearest_dist = compute_centroid_distances(
        np.array([row.segment for row in actual])
    )
    assert [row.user_id for row in actual] == users
    assert set(centroids) == set(range(8))
    assert [row.distance for row in actual] == pytest.approx(assigned_dist, abs=1e-6)
    assert np.mean(assigned_dist <= nearest_dist + 1e-9) >= 0.95
    assert np.sum(assigned_dist**2) < np.sum(
        compute_centroid_distances(np.array([user % 8 for user in users]))[1] ** 2
    )
    saved_centroids_df = Outputs(spark, tmp_path).versions("segment_centres").read()
    weights = [
        (int(segment), song, float(weight))
        for segment, centroid in centroids.items()
        for song, weight in zip(songs, centroid)
    ]
    assert_same_rows(saved_centroids_df, [entry for entry in weights if entry[2]])


def test_score_model_beats_training_mean_baseline(spark, sample_dir, tmp_path):
    predictions = models.factor_score_prediction(spark, sample_dir, tmp_path).collect()
    assert_same_rows(
        [row[:3] for row in predictions],
        fetch_rating_rows(sample_dir, HOLDOUT_CONDITION),
    )
    training_mean = np.mean(
        [
            score
            for *_, score in fetch_rating_rows(sample_dir, f"NOT {HOLDOUT_CONDITION}")
        ]
    )
    errors = {
        "model_rmse": math.sqrt(
            np.mean([(row.predicted - row.actual) ** 2 for row in predictions])
        ),
        "training_mean_rmse": math.sqrt(
            np.mean([(training_mean - row.actual) ** 2 for row in predictions])
        ),
    }
    assert errors["model_rmse"] <= 0.8 * errors["training_mean_rmse"]
    assert Outputs(spark, tmp_path).last_report(
        "factor_score_prediction"
    ) == pytest.approx(errors)


def test_score_model_has_no_holdout_leakage_and_handles_cold_start(
    spark, odd_dir, tmp_path
):
    training = fetch_rating_rows(odd_dir, f"NOT {HOLDOUT_CONDITION}")
    holdout_pairs = [
        (user, song) for user, song, _ in fetch_rating_rows(odd_dir, HOLDOUT_CONDITION)
    ] + [(5_000, 5_005)]
    predictions = []
    for score in (1, 100):
        scores = make_weekly_scores(
            training + [(*pair, score) for pair in holdout_pairs]
        )
        predictions_df = models.factor_score_prediction(
            spark, write_tables(tmp_path / str(score), user_song_relation=scores)
        )
        predictions.append(
            {
                (row.user_id, row.song_id): row.predicted
                for row in predictions_df.collect()
            }
        )
    assert set(predictions[0]) == set(holdout_pairs)
    assert all(map(math.isfinite, predictions[0].values()))
    assert predictions[0] == pytest.approx(predictions[1], abs=1e-3)


@on_sample_and_edge_case_tables
def test_recommendations_are_unheard_ranked_and_evaluated_against_popularity_baseline(
    spark, tables, name, tmp_path
):
    data_dir = tables[name]
    heard = defaultdict(set)
    recommendations = defaultdict(list)
    for user, song, _ in fetch_rating_rows(
        data_dir, f"score > 0 AND NOT {HOLDOUT_CONDITION}"
    ):
        heard[user].add(song)
    listener_counts = Counter(song for songs in heard.values() for song in songs)
    for row in (
        models.factor_recommendations(spark, data_dir, tmp_path)
        .orderBy("place")
        .collect()
    ):
        recommendations[row.user_id].append(row)

    songs_by_popularity = sorted(
        listener_counts, key=lambda song: (-listener_counts[song], song)
    )
    held_out = {
        (user, song)
        for user, song, _ in fetch_rating_rows(
            data_dir, f"score > 0 AND {HOLDOUT_CONDITION}"
        )
    }
    hits = Counter()
    assert recommendations.keys() == heard.keys()
    for user, rows in recommendations.items():
        eligible = [song for song in songs_by_popularity if song not in heard[user]]
        assert [row.place for row in rows] == list(range(1, min(10, len(eligible)) + 1))
        assert len({row.song_id for row in rows} & set(eligible)) == len(rows)
        assert [row.preference for row in rows] == sorted(
            (row.preference for row in rows), reverse=True
        )
        hits["model_hits"] += sum((user, row.song_id) in held_out for row in rows)
        hits["popularity_hits"] += sum(
            (user, song) in held_out for song in eligible[:10]
        )
    assert Outputs(spark, tmp_path).last_report("factor_recommendations") == hits
    if name == "sample":
        assert hits["model_hits"] > 1.5 * hits["popularity_hits"]


def test_recommendations_without_holdout_exclude_all_rated_songs(spark, odd_dir):
    actual = (
        models.factor_recommendations(spark, odd_dir, folds=0)
        .select("user_id", "song_id")
        .collect()
    )
    assert actual
    assert not set(actual) & {
        (user, song) for user, song, _ in fetch_rating_rows(odd_dir, "score > 0")
    }


def test_pruned_search_matches_brute_force(spark):
    rng = np.random.default_rng(0)
    user_factors = rng.normal(size=(30, 3)).astype(np.float32)
    song_factors = (rng.normal(size=(200, 3)) * rng.exponential(size=(200, 1))).astype(
        np.float32
    )
    offsets = rng.random(200)
    heard = rng.random((30, 200)) < np.linspace(0, 1, 30)[:, None]
    model = factors.FactorModel(
        make_df(
            spark,
            "user_id bigint, features array<float>",
            enumerate(user_factors.tolist()),
        ),
        make_df(
            spark,
            "song_id bigint, features array<float>, offset double",
            zip(range(200), song_factors.tolist(), offsets),
        ),
    )
    actual_df = retrieval.recommend_top_k(
        model,
        make_df(spark, "user_id bigint, song_id bigint", np.argwhere(heard).tolist()),
        10,
        tile_size=8,
    )

    expected = []
    for user, preferences in enumerate(
        user_factors.astype(float) @ song_factors.astype(float).T + offsets
    ):
        top_songs = [
            int(song) for song in np.argsort(-preferences) if not heard[user, song]
        ][:10]
        expected += [
            (user, position, song, float(preferences[song]))
            for position, song in enumerate(top_songs, start=1)
        ]
    assert_same_rows(actual_df, expected)


def test_search_prunes_most_tiles_for_clustered_unit_norm_factors(spark):
    rng = np.random.default_rng(1)
    centroids = rng.normal(size=(24, 16))

    def sample_clustered_factors(n):
        vectors = centroids[rng.integers(24, size=n)] + 0.15 * rng.normal(size=(n, 16))
        return (vectors / np.linalg.norm(vectors, axis=1, keepdims=True)).astype(
            np.float32
        )

    user_factors = sample_clustered_factors(400)
    song_factors = sample_clustered_factors(4_000)
    user_factors[0], song_factors[1] = 0, 0
    heard = rng.random((400, 4_000)) < 0.01
    model = factors.FactorModel(
        make_df(
            spark,
            "user_id bigint, features array<float>",
            enumerate(user_factors.tolist()),
        ),
        make_df(
            spark,
            "song_id bigint, features array<float>",
            enumerate(song_factors.tolist()),
        ).selectExpr("*", "0D offset"),
    )
    heard_df = make_df(
        spark, "user_id bigint, song_id bigint", np.argwhere(heard).tolist()
    )
    result = retrieval.search_top_k_unheard(model, heard_df, 10, tile_size=64)

    preferences = np.where(
        heard, -np.inf, user_factors.astype(float) @ song_factors.astype(float).T
    )
    top_songs = np.argsort(-preferences, axis=1, kind="stable")[:, :10]
    expected = [
        (user, int(song), float(preferences[user, song]), idx + 1)
        for (user, idx), song in np.ndenumerate(top_songs)
    ]
    assert_same_rows(result.rows, expected)
    assert result.n_pairs < 0.15 * preferences.size


def test_users_are_shuffled_per_tile_group_not_per_tile_when_nothing_is_pruned(
    spark, monkeypatch
):
    rng = np.random.default_rng(2)
    shuffled_row_counts = []
    map_tiles = retrieval.map_tiles

    def map_tiles_spy(queries_df, *args):
        shuffled_row_counts.append(queries_df.count())
        return map_tiles(queries_df, *args)

    monkeypatch.setattr(retrieval, "map_tiles", map_tiles_spy)
    user_factors, song_factors = (
        rng.choice([-1.0, 1.0], size=(n, 16)) for n in (200, 2_500)
    )
    heard = rng.random((200, 2_500)) < 0.05
    model = factors.FactorModel(
        make_df(
            spark,
            "user_id bigint, features array<float>",
            enumerate(user_factors.tolist()),
        ),
        make_df(
            spark,
            "song_id bigint, features array<float>",
            enumerate(song_factors.tolist()),
        ).selectExpr("*", "0D offset"),
    )
    heard_df = make_df(
        spark, "user_id bigint, song_id bigint", np.argwhere(heard).tolist()
    )
    actual_df = retrieval.recommend_top_k(model, heard_df, 10, tile_size=8)

    preferences = np.where(heard, -np.inf, user_factors @ song_factors.T)
    top_songs = np.argsort(-preferences, axis=1, kind="stable")[:, :10]
    expected = [
        (user, idx + 1, int(song), float(preferences[user, song]))
        for (user, idx), song in np.ndenumerate(top_songs)
    ]
    assert_same_rows(actual_df, expected)
    assert sum(shuffled_row_counts) <= 10 * len(user_factors)


def fit_factors(spark, dense, params):
    triples = [
        (2**40 + user, song, int(score))
        for (user, song), score in np.ndenumerate(dense)
        if score
    ]
    ratings_df = make_df(spark, "user_id bigint, song_id bigint, score int", triples)
    factor_dfs = factorize(ratings_df, params)
    return ratings_df, *(
        np.array([features for _, features in sorted(df.collect())])
        for df in factor_dfs
    )


def test_als_reconstructs_low_rank_matrix(spark):
    rng = np.random.default_rng(0)
    dense = rng.integers(1, 9, (300, 2)) @ rng.integers(1, 9, (2, 6))
    _, user_factors, song_factors = fit_factors(
        spark, dense, ALSParams(rank=2, iterations=2, penalty=1e-4)
    )
    assert user_factors @ song_factors.T == pytest.approx(dense, rel=0.01)


def test_hot_key_aggregated_across_tasks_matches_exact_solve(spark):
    rng = np.random.default_rng(0)
    dense = rng.integers(1, 100, (24_000, 21)) * (
        rng.random((24_000, 21)) < [1, *[0.06] * 20]
    )
    ratings_df, user_factors, song_factors = fit_factors(
        spark, dense, ALSParams(rank=3, iterations=1, penalty=25, confidence=0.1)
    )
    assert (
        dict(
            HotKeys.of(ratings_df, "song_id", np.count_nonzero(dense)).pieces.collect()
        )[0]
        > 1
    )
    for scores, features in zip(dense.T, song_factors):
        weighted = user_factors.T * (1 + 0.1 * scores)
        expected = np.linalg.solve(
            weighted @ user_factors + 25 * np.eye(3), weighted @ (scores > 0)
        )
        assert np.abs(user_factors @ (features - expected)).max() < 1e-5


# tracemalloc traces the whole process, so use this fixture to run the test in isolation.
@pytest.mark.usefixtures("configure")
def test_normal_equations_accumulate_across_batches_in_bounded_memory():
    rng, rank = np.random.default_rng(0), 8
    songs = np.repeat(np.arange(5), [3, 9_997, 600_000, 1, 4])
    features = rng.normal(size=(len(songs), rank)).astype(np.float32)
    scores = rng.normal(size=len(songs))
    feature_lists = pa.ListArray.from_arrays(
        np.arange(0, features.size + 1, rank, dtype=np.int32), features.ravel()
    )
    batches = pa.table(
        {"song_id": songs, "score": scores, "features": feature_lists}
    ).to_batches(10_000)
    solver = _make_normal_equation_solver("song_id", rank, None, np.eye(rank))

    tracemalloc.start()
    try:
        solutions = pa.Table.from_batches(solver(iter(batches))).to_pydict()
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()

    assert peak_bytes < features.nbytes / 2
    assert solutions["song_id"] == list(range(5))
    for song, actual in enumerate(solutions["features"]):
        design_matrix = features[songs == song].astype(float)
        expected = np.linalg.solve(
            design_matrix.T @ design_matrix + np.eye(rank),
            design_matrix.T @ scores[songs == song],
        )
        assert actual == pytest.approx(expected, rel=1e-5)


@pytest.mark.parametrize(
    "job",
    [
        models.matrix_singular_values,
        models.listener_taste_clusters,
        models.factor_score_prediction,
        models.factor_recommendations,
        reports.approx_distinct_commenters,
        reports.approx_like_quantiles,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dir, job):
    assert job(spark, empty_dir).isEmpty()


@on_large_and_edge_case_tables
def test_approx_distinct_commenters_are_close_to_exact_counts(spark, tables, name):
    actual = {
        row[:3]: row.n_users
        for row in reports.approx_distinct_commenters(spark, tables[name]).collect()
    }
    assert actual == pytest.approx(
        {
            row[:3]: row[3]
            for row in fetch_sql_rows(tables[name], reports_sql.DISTINCT_COMMENTERS)
        },
        rel=0.03,
    )


@on_large_and_edge_case_tables
def test_approx_like_quantiles_are_within_rank_error(spark, tables, name):
    likes = dict(fetch_sql_rows(tables[name], reports_sql.SORTED_LIKES))
    actual = reports.approx_like_quantiles(spark, tables[name]).collect()
    assert {row.song_id: row.n_comments for row in actual} == {
        song: len(values) for song, values in likes.items()
    }
    for song, n, *estimates in actual:
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            assert estimate in {
                value
                for rank, value in enumerate(likes[song], start=1)
                if abs(rank - quantile * n) <= 0.002 * n + 1
            }
