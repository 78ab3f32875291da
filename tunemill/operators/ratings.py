"""Derive current scores from the append-only user-song table.

Re-fetching a user appends additional scores for the same song. The score with the latest
``create_date`` is used (nulls sort oldest; ties go to the higher score), and 0 means not rated.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunemill.sources.schemas import LAST_WEEK

USER_SONG_KEY = ["user_id", "song_id"]


def filter_complete_rows(user_songs: DataFrame) -> DataFrame:
    """Return the rows with a non-null user, song and score."""
    return user_songs.filter(
        F.col("user_id").isNotNull()
        & F.col("song_id").isNotNull()
        & F.col("score").isNotNull()
    )


def filter_by_category(user_songs: DataFrame, category: str = LAST_WEEK) -> DataFrame:
    """Return the complete rows in the given category."""
    return filter_complete_rows(user_songs.filter(F.col("category") == category))


def distinct_triples(user_songs: DataFrame, category: str = LAST_WEEK) -> DataFrame:
    """Return the distinct (user, song, score) triples in a category, including nulls and zeros."""
    return (
        user_songs.filter(F.col("category") == category)
        .select(*USER_SONG_KEY, "score")
        .distinct()
    )


def _recency_key() -> Column:
    return F.struct("create_date", "score")


def latest_scores(scores: DataFrame, *extra_keys: str) -> DataFrame:
    """Return the latest score per user and song, including zeros, with its date and the number of rows merged."""
    keys = [*USER_SONG_KEY, *extra_keys]
    merged = (
        filter_complete_rows(scores)
        .groupBy(*keys)
        .agg(F.max(_recency_key()).alias("latest"), F.count("*").alias("n_rows"))
    )
    return merged.select(*keys, "latest.score", "latest.create_date", "n_rows")


def latest_scores_by_category(user_songs: DataFrame) -> DataFrame:
    """Apply :func:`latest_scores` to every non-null category."""
    return latest_scores(user_songs.filter(F.col("category").isNotNull()), "category")


def get_scores_to_upsert(incoming: DataFrame, existing: DataFrame) -> DataFrame:
    """Return the incoming scores that are new or supersede an existing score, which is added as ``old_score``.

    Both inputs must have one row per user and song.
    """
    joined = incoming.join(
        existing.select(*USER_SONG_KEY, _recency_key().alias("old")),
        USER_SONG_KEY,
        "left",
    )
    upserts = joined.filter(F.col("old").isNull() | (_recency_key() > F.col("old")))
    return upserts.select(*incoming.columns, F.col("old.score").alias("old_score"))


def filter_nonzero_scores(scores: DataFrame) -> DataFrame:
    """Return the non-zero scores, since zero means not rated."""
    return scores.filter(F.col("score") != 0)


def current_ratings(user_songs: DataFrame, category: str = LAST_WEEK) -> DataFrame:
    """Return ``user_id``, ``song_id`` and the latest ``score`` in a category, where that score is non-zero."""
    return filter_nonzero_scores(
        latest_scores(filter_by_category(user_songs, category))
    ).select(*USER_SONG_KEY, "score")


def train_test_split(ratings: DataFrame, folds: int = 5) -> tuple[DataFrame, DataFrame]:
    """Split ratings into training and held-out sets.

    A rating is held out if its user and song ids are congruent modulo ``folds``. With ``folds=0``, nothing is held out.
    """
    is_held_out = (
        F.pmod("user_id", F.lit(folds)) == F.pmod("song_id", F.lit(folds))
        if folds
        else F.lit(False)
    )
    return ratings.filter(~is_held_out), ratings.filter(is_held_out)


def to_user_song_matrix(ratings: DataFrame) -> DataFrame:
    """Convert ratings to a sparse user-by-song matrix of ``row_id``, ``col_id`` and a 64-bit ``value``."""
    return ratings.selectExpr(
        "user_id AS row_id", "song_id AS col_id", "CAST(score AS bigint) AS value"
    )


def to_song_user_matrix(ratings: DataFrame) -> DataFrame:
    """Convert ratings to a sparse song-by-user matrix."""
    return ratings.selectExpr(
        "song_id AS row_id", "user_id AS col_id", "CAST(score AS bigint) AS value"
    )
