"""Readers for the stored tables that most jobs use as input, deduplicated by key where applicable."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunemill.operators.first_copy import deduplicate_by_key, deduplicate_non_null_keys
from tunemill.operators.ratings import current_ratings
from tunemill.sources.tables import DataDir, read_table


def read_relation(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Read the append-only user-song relation table."""
    return read_table(spark, data_dir, "user_song_relation")


def read_ratings(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Read the current, non-zero weekly score for each user and song."""
    return current_ratings(read_relation(spark, data_dir))


def read_positive_ratings(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Read the ratings with a positive score, which can be used as weights."""
    return read_ratings(spark, data_dir).filter(F.col("score") > 0)


def read_comments(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Read the stored comments, keeping the first row per ``comment_id`` and all rows where it is null."""
    return deduplicate_by_key(read_table(spark, data_dir, "comment_info"), "comment_id")


def users(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Read the stored users, keeping the first row per non-null ``user_id``."""
    return deduplicate_non_null_keys(
        read_table(spark, data_dir, "user_info"), "user_id"
    )


def songs(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Read the stored songs, keeping the first row per non-null ``song_id``."""
    return deduplicate_non_null_keys(
        read_table(spark, data_dir, "song_info"), "song_id"
    )
