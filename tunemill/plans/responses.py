"""Jobs that inspect landed responses without loading them: triage, quarantine and flattened extracts."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tunemill.functions.text import join_texts
from tunemill.functions.times import time_text
from tunemill.operators import records
from tunemill.operators.responses import (
    COMMENTS,
    PLAY_LISTS,
    RANKS,
    RANKS_WITH_WEEK,
    find_invalid_elements,
    deduplicate_responses,
    classify_responses,
    usable,
)
from tunemill.operators.skew import ensure_parallelism
from tunemill.plans.loads import parsed_batch
from tunemill.session import run_concurrently
from tunemill.sources.outputs import Outputs
from tunemill.sources.store import Store
from tunemill.sources.tables import DataDir, read_table


def _zero_unless_ok(count: Column) -> Column:
    return F.when(F.col("reason") == "ok", count).otherwise(0)


def comment_response_triage(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return each comment response's route (parse, retry, reject or drop) and the reason for it."""
    classified = classify_responses(
        ensure_parallelism(read_table(spark, data_dir, COMMENTS.table)), COMMENTS
    )
    count_cols = [
        _zero_unless_ok(F.col("total")).alias("total"),
        _zero_unless_ok(F.size("problems")).alias("n_comments"),
    ]
    return deduplicate_responses(
        classified.select(
            "arrival_seq", "song_id", "page", "reason", "route", *count_cols
        )
    )


def rank_response_triage(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return each rank response's route and reason, with its counts of valid and skipped songs."""
    classified = classify_responses(
        ensure_parallelism(read_table(spark, data_dir, RANKS.table)), RANKS
    )
    n_skipped = F.size(F.array_compact("problems"))
    count_cols = [
        _zero_unless_ok(F.size("problems") - n_skipped).alias("n_songs"),
        _zero_unless_ok(n_skipped).alias("n_skipped"),
    ]
    return deduplicate_responses(
        classified.select("arrival_seq", "user_id", "reason", "route", *count_cols)
    )


def playlist_response_triage(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return each playlist response's route and reason, with its playlist count."""
    classified = classify_responses(
        ensure_parallelism(read_table(spark, data_dir, PLAY_LISTS.table)), PLAY_LISTS
    )
    n_lists = _zero_unless_ok(F.size("problems")).alias("n_lists")
    return deduplicate_responses(
        classified.select("arrival_seq", "user_id", "reason", "route", n_lists)
    )


def bad_element_quarantine(
    spark: SparkSession, data_dir: DataDir, out_dir: str | None = None
) -> DataFrame:
    """Write every malformed array element to a quarantine table, with its JSON and validation error."""
    invalid_dfs = (
        find_invalid_elements(read_table(spark, data_dir, kind.table), kind)
        for kind in (COMMENTS, RANKS, PLAY_LISTS)
    )
    return (
        Outputs(spark, out_dir)
        .versions("quarantine")
        .write(reduce(DataFrame.union, invalid_dfs))
        .drop("json")
    )


def comments_flatten(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return one row per comment occurrence, with its author and page. Timestamps are formatted as strings."""
    comments = records.extract_comments(
        usable(read_table(spark, data_dir, COMMENTS.table), COMMENTS)
    )
    return comments.withColumns(
        {name: time_text(F.col(name)) for name in ("publish_time", "create_date")}
    )


def ranked_songs_flatten_weekly(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return one row per ranked song, taking the 'last_week' category from the site's own weekly list."""
    ranks = usable(read_table(spark, data_dir, RANKS.table), RANKS_WITH_WEEK)
    return records.extract_ranked_songs_by_category(ranks, weekly_list="weekData").drop(
        "copy", "artists", "create_date"
    )


def playlist_extract(
    spark: SparkSession, data_dir: DataDir, out_dir: str | None = None
) -> DataFrame:
    """Write one flattened row per playlist snapshot, including its creator's profile.

    Timestamps and arrays are formatted as strings. Unusable responses are quarantined with their reason.
    """
    store = Store(spark, data_dir, out_dir)
    formatted_cols = {
        **{name: time_text(F.col(name)) for name in ("user_birth", "list_create_time")},
        **{name: join_texts(F.col(name)) for name in ("list_tags", "list_followers")},
    }
    with parsed_batch(
        deduplicate_responses(read_table(spark, data_dir, PLAY_LISTS.table)), PLAY_LISTS
    ) as batch:
        playlists = (
            records.extract_play_lists(batch.usable())
            .withColumns(formatted_cols)
            .drop("fetched_at")
        )
        written, _ = run_concurrently(
            spark,
            partial(store.outputs.versions("play_lists").write, playlists),
            partial(store.append, "unusable_responses", batch.unusable(), batch.since),
        )
    return written
