"""Jobs that fuzzy-match song, user and artist names.

Each distinct name is matched once, regardless of how many ids share it. Matching is case- and whitespace-sensitive.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunemill.functions.text import integer, split_list
from tunemill.operators import graphs, records
from tunemill.operators.fuzzy import (
    EditTolerance,
    fuzzy_join,
    fuzzy_self_join,
    fuzzy_self_join_in_blocks,
)
from tunemill.operators.responses import RANKS, usable
from tunemill.operators.skew import salted_join, tiled_join
from tunemill.plans import inputs
from tunemill.scratch import materialize
from tunemill.session import run_concurrently
from tunemill.sources.tables import DataDir, read_table

SONG_NAME_TOLERANCE = EditTolerance(max_edits=3, chars_per_edit=3)
ARTIST_NAME_TOLERANCE = EditTolerance(max_edits=2, chars_per_edit=3)
USER_NAME_TOLERANCE = EditTolerance(max_edits=1)


def _match_song_titles(
    spark: SparkSession, data_dir: DataDir
) -> tuple[DataFrame, DataFrame]:
    """Return the songs with their ``title_id``, and the matches (``a``, ``b``, ``distance``) between distinct titles.

    A title is a distinct (artist list, song name) pair, identified by its smallest song id. A song with
    no name or no artists is treated as its own title.
    """
    is_comparable = (F.col("artist_ids") != "") & (F.col("song_name") != "")
    title = F.when(
        is_comparable,
        F.struct(F.col("artist_ids").alias("block"), F.col("song_name").alias("text")),
    )
    songs = materialize(
        inputs.songs(spark, data_dir).select("song_id", title.alias("title"))
    )
    titles = materialize(
        songs.dropna().groupBy("title").agg(F.min("song_id").alias("title_id"))
    )

    def assign_title_ids() -> DataFrame:
        joined = salted_join(songs, titles, "title", "left").withColumn(
            "name", F.col("title.text")
        )
        return materialize(
            joined.select(
                "song_id", "name", F.coalesce("title_id", "song_id").alias("title_id")
            )
        )

    def find_title_matches() -> DataFrame:
        matches = fuzzy_self_join_in_blocks(
            titles.select("title.*", "title_id"), SONG_NAME_TOLERANCE
        )
        return materialize(
            matches.selectExpr("a.title_id AS a", "b.title_id AS b", "distance")
        )

    songs_with_title_id, title_matches = run_concurrently(
        spark, assign_title_ids, find_title_matches
    )
    return songs_with_title_id, title_matches


def song_name_matches(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Find pairs of songs with the same artists and equal or similar names: likely duplicates or re-releases."""
    songs, title_matches = _match_song_titles(spark, data_dir)
    exact_matches = (
        songs.filter("song_id != title_id")
        .selectExpr("title_id AS a", "title_id AS b", "0 AS distance")
        .distinct()
    )
    song = F.struct("song_id", "name")
    with_song_a = tiled_join(
        title_matches.union(exact_matches),
        songs.select(F.col("title_id").alias("a"), song.alias("one")),
        ["a"],
    )
    pairs = tiled_join(
        materialize(with_song_a),
        songs.select(F.col("title_id").alias("b"), song.alias("other")),
        ["b"],
    )
    first = F.least("one", "other")
    second = F.greatest("one", "other")
    return pairs.filter("a != b OR one.song_id < other.song_id").select(
        first["song_id"].alias("song_a"),
        second["song_id"].alias("song_b"),
        first["name"].alias("name_a"),
        second["name"].alias("name_b"),
        "distance",
    )


def song_duplicate_groups(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Group songs into connected components of name matches, using each group's smallest id as the canonical id."""
    songs, title_matches = _match_song_titles(spark, data_dir)
    labels = graphs.connected_components(title_matches).withColumnRenamed(
        "node", "title_id"
    )
    members = salted_join(songs, labels, "title_id", "left").selectExpr(
        "song_id AS node", "coalesce(label, title_id) AS label"
    )
    return graphs.assign_group_ids(materialize(members)).toDF(
        "song_id", "canonical_id", "group_size"
    )


def user_name_lookalikes(
    spark: SparkSession, data_dir: DataDir, *, min_length: int = 5
) -> DataFrame:
    """Find all pairs of user names at edit distance 1: possible impersonations or duplicate accounts."""
    eligible_users = inputs.users(spark, data_dir).filter(
        F.length("user_name") >= min_length
    )
    name_counts = materialize(
        eligible_users.groupBy(F.col("user_name").alias("text")).count()
    )
    pairs = fuzzy_self_join(name_counts, USER_NAME_TOLERANCE)
    return pairs.selectExpr(
        "a.text AS name_a",
        "b.text AS name_b",
        "a.count AS users_a",
        "b.count AS users_b",
    )


def _get_known_artists(song_info: DataFrame) -> DataFrame:
    # A name containing the separator misaligns the id and name lists, so skip those rows as ambiguous.
    ids = split_list(F.col("artist_ids"))
    names = split_list(F.col("artist_names"))
    artists = song_info.filter(F.size(ids) == F.size(names)).select(
        F.inline(F.arrays_zip(ids.alias("id"), names.alias("text")))
    )
    return (
        artists.select(integer(F.col("id")).alias("artist_id"), "text")
        .dropna()
        .distinct()
    )


def new_artist_matches(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Match each new artist in the landed rankings to the known artist with the closest name within tolerance, if any."""
    ranked_songs = records.extract_ranked_songs(
        usable(read_table(spark, data_dir, RANKS.table), RANKS, repeats=True)
    )
    song_artists = ranked_songs.select(F.inline_outer("artists")).selectExpr(
        "id AS artist_id", "name AS text"
    )
    landed_artists, known_artists = run_concurrently(
        spark,
        partial(
            materialize,
            song_artists.filter("artist_id IS NOT NULL AND text != ''").distinct(),
        ),
        partial(
            materialize, _get_known_artists(read_table(spark, data_dir, "song_info"))
        ),
    )
    new_artists, known_names = run_concurrently(
        spark,
        partial(
            materialize,
            landed_artists.join(
                known_artists.select("artist_id").distinct(), "artist_id", "left_anti"
            ),
        ),
        partial(
            materialize,
            known_artists.groupBy("text").agg(F.min("artist_id").alias("known_id")),
        ),
    )
    best_matches = (
        fuzzy_join(
            materialize(new_artists.select("text").distinct()),
            known_names,
            ARTIST_NAME_TOLERANCE,
        )
        .groupBy("a.text")
        .agg(F.min(F.struct("distance", "b.known_id")).alias("nearest"))
    )
    matched = salted_join(new_artists, best_matches, "text", "left")
    return matched.select(
        "artist_id",
        F.col("text").alias("artist_name"),
        "nearest.known_id",
        "nearest.distance",
    )
