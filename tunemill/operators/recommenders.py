"""Neighbourhood-based recommenders over materialized ratings (``user_id``, ``song_id``, ``score``)."""

from __future__ import annotations

import math
from collections.abc import Mapping
from functools import reduce
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tunemill.operators.neighbours import top_k_by_euclidean, top_k_by_dot_product
from tunemill.operators.ordering import number_rows, top_per_group
from tunemill.operators.ratings import (
    USER_SONG_KEY,
    to_song_user_matrix,
    to_user_song_matrix,
)
from tunemill.operators.skew import salted_join, task_count, tiled_join
from tunemill.operators.votes import compute_correlation_votes
from tunemill.scratch import materialize, materialize_measured
from tunemill.sources.tables import single_row_df

# Neighbours with more ratings than this have them pruned where possible. Affects performance only, never the result.
LONG_RANK_THRESHOLD = 1_000

_RANK_ENTRIES_PER_ROW = 2**16
# Votes are aggregated and sorted in memory, so each counts as several streamed rows when sizing tasks.
_ROWS_PER_VOTE = 8


def from_similar_users(
    ratings: DataFrame,
    n_neighbours: int,
    n_songs: int,
    long_rank: int = LONG_RANK_THRESHOLD,
) -> DataFrame:
    """Recommend each user's top unrated songs by similarity-weighted mean score among their nearest neighbours."""
    neighbours = top_k_by_euclidean(
        to_user_song_matrix(ratings), n_neighbours
    ).selectExpr("a AS user_id", "b AS neighbour_id", "similarity")
    rating_counts = materialize(ratings.groupBy("user_id").count())
    neighbours_with_counts, metrics = materialize_measured(
        salted_join(
            materialize(neighbours),
            rating_counts.toDF("neighbour_id", "length"),
            "neighbour_id",
        ).join(rating_counts.toDF("user_id", "own_length"), "user_id"),
        n_votes=F.sum(F.least("length", F.lit(long_rank))),
    )
    neighbour_ratings = ratings.withColumnRenamed("user_id", "neighbour_id")
    n_tasks = task_count(
        ratings.sparkSession, _ROWS_PER_VOTE * (metrics["n_votes"] or 0)
    )
    heavy_users = rating_counts.filter(F.col("count") > long_rank).selectExpr(
        "user_id AS neighbour_id"
    )
    if heavy_users.isEmpty():
        return _top_n_songs(
            _candidates_by_user(neighbours_with_counts, neighbour_ratings, n_tasks),
            n_songs,
        )

    skewed_users = neighbours_with_counts.filter(
        F.greatest("length", "own_length") > long_rank
    ).select("user_id")
    light_user_ratings = salted_join(
        neighbour_ratings, heavy_users, "neighbour_id", "left_anti"
    )
    regular_candidates = _candidates_by_user(
        neighbours_with_counts.join(skewed_users, "user_id", "left_anti"),
        light_user_ratings,
        n_tasks,
    )
    votes = _pruned_neighbour_scores(
        neighbours_with_counts.join(skewed_users, "user_id", "left_semi"),
        neighbour_ratings,
        n_songs,
        long_rank,
    )
    skewed_candidates = (
        votes.groupBy(*USER_SONG_KEY)
        .agg(*_prediction_aggregates())
        .join(ratings, USER_SONG_KEY, "left_anti")
    )
    return _top_n_songs(regular_candidates, n_songs).union(
        _top_n_songs(skewed_candidates, n_songs)
    )


def _prediction_aggregates() -> list[Column]:
    return [
        F.expr("try_divide(sum(similarity * score), sum(similarity)) AS predicted"),
        F.expr("count(*) AS support"),
    ]


def _candidates_by_user(
    neighbours: DataFrame, neighbour_ratings: DataFrame, n_tasks: int
) -> DataFrame:
    """Aggregate neighbour scores for the songs each user has not rated. All rating lists must be short.

    Rating lists, including the user's own, are shuffled as arrays and only exploded into votes after the last shuffle.
    """
    rating_arrays = neighbour_ratings.groupBy("neighbour_id").agg(
        F.collect_list(F.struct("song_id", "score")).alias("rank")
    )
    self_pairs = (
        neighbours.select("user_id")
        .distinct()
        .selectExpr("user_id", "user_id", "double(NULL)")
    )
    return (
        salted_join(
            neighbours.select("user_id", "neighbour_id", "similarity").union(
                self_pairs
            ),
            rating_arrays,
            "neighbour_id",
        )
        .select("user_id", "similarity", "rank.song_id", "rank.score")
        .repartition(n_tasks, "user_id")
        .select("user_id", "similarity", F.inline(F.arrays_zip("song_id", "score")))
        .groupBy(*USER_SONG_KEY)
        .agg(
            *_prediction_aggregates(),
            F.bool_or(F.col("similarity").isNull()).alias("is_rated"),
        )
        .filter("NOT is_rated")
    )


def _top_n_songs(candidates: DataFrame, n_songs: int) -> DataFrame:
    # Round to six decimals so that floating-point noise does not affect the ordering.
    order = [F.round("predicted", 6).desc(), F.desc("support"), "song_id"]
    return top_per_group(candidates, ["user_id"], order, n_songs).select(
        "user_id", "place", "song_id", "predicted", "support"
    )


def _pruned_neighbour_scores(
    neighbours: DataFrame, neighbour_ratings: DataFrame, n_songs: int, long_rank: int
) -> DataFrame:
    """Join each user's neighbours to their scores, pruning songs that cannot reach the user's top ``n_songs``.

    If only one neighbour rated a song, its prediction equals that score. So when a neighbour has far more
    ratings than the user and the other neighbours combined, only that neighbour's top-scored songs and the
    songs rated by the other neighbours are needed.
    """
    depth = (
        n_songs
        + F.col("own_length")
        + F.sum("length").over(Window.partitionBy("user_id"))
        - F.col("length")
    )
    should_prune = F.col("length") > F.greatest(2 * depth, F.lit(long_rank))
    neighbours_with_depth = materialize(
        neighbours.withColumn("depth", F.when(should_prune, depth)).drop(
            "length", "own_length"
        )
    )
    neighbours_to_prune = neighbours_with_depth.filter("depth IS NOT NULL")
    unpruned_scores = tiled_join(
        neighbours_with_depth.filter("depth IS NULL"),
        neighbour_ratings,
        ["neighbour_id"],
    )

    ratings_to_prune = salted_join(
        neighbour_ratings,
        neighbours_to_prune.select("neighbour_id").distinct(),
        "neighbour_id",
    )
    ranked_ratings = number_rows(
        ratings_to_prune, ["neighbour_id", F.desc("score"), "song_id"]
    ).rows
    start_offsets = ranked_ratings.groupBy("neighbour_id").agg(
        F.min("ix").alias("start")
    )
    top_scored_songs = (
        salted_join(neighbours_to_prune, start_offsets, "neighbour_id")
        .selectExpr("user_id", "explode(sequence(start, start + depth - 1)) AS ix")
        .join(ranked_ratings, "ix")
    )
    other_neighbour_songs = unpruned_scores.join(
        neighbours_to_prune, "user_id", "left_semi"
    )
    candidate_keys = (
        top_scored_songs.select(*USER_SONG_KEY)
        .union(other_neighbour_songs.select(*USER_SONG_KEY))
        .distinct()
    )
    return unpruned_scores.unionByName(
        candidate_keys.join(neighbours_to_prune, "user_id").join(
            neighbour_ratings, ["neighbour_id", "song_id"]
        )
    )


def from_similar_songs(
    ratings: DataFrame, n_neighbours: int, n_songs: int
) -> DataFrame:
    """Recommend each user's top unrated songs by the sum of score times affinity over the songs they rated."""
    similar_songs = top_k_by_dot_product(
        to_song_user_matrix(ratings), n_neighbours
    ).selectExpr("a AS song_id", "b AS neighbour_id", "affinity")
    candidates = (
        salted_join(ratings, similar_songs, "song_id")
        .groupBy("user_id", F.col("neighbour_id").alias("song_id"))
        .agg(
            F.expr("sum(score * affinity)").alias("strength"),
            F.count("*").alias("support"),
        )
        .join(ratings, USER_SONG_KEY, "left_anti")
    )
    top_songs = top_per_group(
        candidates, ["user_id"], [F.desc("strength"), "song_id"], n_songs
    )
    return top_songs.select("user_id", "place", "song_id", "strength", "support")


def most_popular(ratings: DataFrame, n_songs: int) -> DataFrame:
    """Recommend the most-rated songs that each user has not rated.

    Only the top ``n_songs`` plus the user's rating count need to be considered.
    """
    popularity_ranks = number_rows(
        ratings.groupBy("song_id").count(), [F.desc("count"), "song_id"]
    ).rows.select("song_id", "ix")
    candidate_ranks = (
        ratings.groupBy("user_id")
        .agg((F.count("*") + n_songs - 1).alias("last"))
        .selectExpr(
            "*", f"explode(sequence(0, last, {_RANK_ENTRIES_PER_ROW})) AS first"
        )
        .selectExpr(
            "user_id",
            f"explode(sequence(first, least(first + {_RANK_ENTRIES_PER_ROW - 1}, last))) AS ix",
        )
    )
    unrated = salted_join(candidate_ranks, popularity_ranks, "ix").join(
        ratings, USER_SONG_KEY, "left_anti"
    )
    return top_per_group(unrated, ["user_id"], ["ix"], n_songs).select(
        "user_id", "place", "song_id"
    )


def evaluate_recommendations(
    recommendations: Mapping[str, DataFrame],
    training: DataFrame,
    held_out: DataFrame,
    n_songs: int,
) -> DataFrame:
    """Compute ranking metrics per ``method`` against the held-out ratings of users who also have training ratings.

    Returns ``n_users``, ``n_hits``, ``n_songs`` and the mean ``precision``, ``recall`` and ``ndcg`` over those
    users. A user without recommendations counts as a miss. The means are null if there are no users.
    """
    held_out_counts = held_out.groupBy("user_id").agg(F.count("*").alias("n_held_out"))
    users, metrics = materialize_measured(
        held_out_counts.join(training.select("user_id").distinct(), "user_id"),
        n_users=F.count("*"),
    )
    all_recommendations = reduce(
        DataFrame.union,
        (
            df.select(F.lit(name).alias("method"), *USER_SONG_KEY, "place")
            for name, df in recommendations.items()
        ),
    )
    labelled = all_recommendations.join(users, "user_id").join(
        held_out.select(*USER_SONG_KEY, F.lit(1.0).alias("hit")), USER_SONG_KEY, "left"
    )

    ideal_dcgs = F.lit(
        list(accumulate(1 / math.log2(rank + 1) for rank in range(1, n_songs + 1)))
    )
    ideal_dcg = F.element_at(
        ideal_dcgs, F.least("n_held_out", F.lit(n_songs)).cast("int")
    )
    divisors = {
        "precision": n_songs,
        "recall": F.col("n_held_out"),
        "ndcg": F.log2(F.col("place") + 1) * ideal_dcg,
    }
    n_users = F.lit(metrics["n_users"]).cast("bigint")
    means = (
        F.try_divide(
            F.coalesce(F.sum(F.col("hit") / divisor), F.lit(0.0)), n_users
        ).alias(name)
        for name, divisor in divisors.items()
    )
    # Add a placeholder row per method so that methods without recommendations still appear in the result.
    methods = single_row_df(training.sparkSession, names=list(recommendations)).select(
        F.explode("names").alias("method")
    )
    counts = [
        n_users.alias("n_users"),
        F.count("hit").alias("n_hits"),
        F.count_distinct("song_id").alias("n_songs"),
    ]
    return (
        labelled.unionByName(methods, allowMissingColumns=True)
        .groupBy("method")
        .agg(*counts, *means)
    )


def predict_from_correlations(
    training: DataFrame, target_pairs: DataFrame
) -> DataFrame:
    """Add ``predicted`` and ``n_neighbours`` to the user-song pairs in ``target_pairs``.

    The prediction is the user's mean score, adjusted by the mean-centred scores of the positively
    correlated users who rated the song. It is null for a user without training ratings.
    """
    user_means = training.groupBy("user_id").agg(F.avg("score").alias("mean_score"))
    target_cells = target_pairs.selectExpr("user_id AS row_id", "song_id AS col_id")
    adjustments = compute_correlation_votes(
        to_user_song_matrix(training), target_cells
    ).toDF(*USER_SONG_KEY, "n_neighbours", "shift")
    return (
        salted_join(target_pairs, user_means, "user_id", "left")
        .join(adjustments, USER_SONG_KEY, "left")
        .selectExpr(
            *target_pairs.columns,
            "mean_score + coalesce(shift, 0D) AS predicted",
            "coalesce(n_neighbours, 0) AS n_neighbours",
        )
    )
