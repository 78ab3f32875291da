"""Test user-based nearest-neighbour recommendations against a plain Python reference."""

import random
from collections import defaultdict

import numpy as np

from tests.comparing import assert_same_rows, get_shuffle_row_counts
from tests.made_up import make_cells_df
from tunemill.operators.neighbours import top_k_by_euclidean
from tunemill.operators.recommenders import from_similar_users


def test_votes_are_aggregated_without_shuffling_individual_votes(spark):
    rng = random.Random(0)
    ratings = {
        user: {song: rng.randint(1, 100) for song in rng.sample(range(900), 40)}
        for user in range(200)
    }
    matrix_df = make_cells_df(
        spark,
        [
            (user, song, score)
            for user, user_ratings in ratings.items()
            for song, score in user_ratings.items()
        ],
    )
    votes = defaultdict(lambda: defaultdict(list))
    for pair in top_k_by_euclidean(matrix_df, 5).collect():
        for song in ratings[pair.b].keys() - ratings[pair.a].keys():
            votes[pair.a][song].append((ratings[pair.b][song], pair.similarity))

    def weighted_mean(song_votes):
        scores, weights = zip(*song_votes)
        return float(np.average(scores, weights=weights))

    expected = []
    for user, votes_by_song in votes.items():
        candidates = [
            (song, weighted_mean(song_votes), len(song_votes))
            for song, song_votes in votes_by_song.items()
        ]
        candidates.sort(
            key=lambda candidate: (-round(candidate[1], 6), -candidate[2], candidate[0])
        )
        expected += [
            (user, position, *candidate)
            for position, candidate in enumerate(candidates[:10], start=1)
        ]

    actual_df = from_similar_users(matrix_df.toDF("user_id", "song_id", "score"), 5, 10)
    assert_same_rows(actual_df, expected)
    assert max(get_shuffle_row_counts(actual_df)) <= (5 + 1) * len(ratings)
