"""Reports on songs, artists, comments and playlists."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tunemill.functions.text import integer, split_list
from tunemill.functions.times import date_text, month_text, null_if_epoch
from tunemill.operators import ratings, records
from tunemill.operators.ordering import first_per_group, top_per_group
from tunemill.operators.responses import PLAY_LISTS, usable
from tunemill.operators.skew import salted_join
from tunemill.plans import inputs
from tunemill.scratch import materialize
from tunemill.session import run_concurrently
from tunemill.sources.tables import DataDir, read_table


def _total(column: str) -> Column:
    return F.coalesce(F.sum(column), F.lit(0))


def song_chart(
    spark: SparkSession, data_dir: DataDir, *, length: int = 100
) -> DataFrame:
    """Return the top songs by total score in each category, with their names and artists."""
    scores = ratings.filter_nonzero_scores(
        ratings.latest_scores_by_category(inputs.read_relation(spark, data_dir))
    )
    totals = scores.groupBy("category", "song_id").agg(
        F.sum("score").alias("total_score"), F.count("*").alias("n_listeners")
    )
    chart = top_per_group(
        totals, ["category"], [F.desc("total_score"), "song_id"], length
    )
    return chart.join(inputs.songs(spark, data_dir), "song_id", "left").select(
        "category",
        "place",
        "song_id",
        "song_name",
        "artist_names",
        "total_score",
        "n_listeners",
    )


def _get_credits_and_artist_scores(
    spark: SparkSession, data_dir: DataDir
) -> tuple[DataFrame, DataFrame]:
    """Return the distinct song-artist pairs, and the ``total_score`` and ``n_songs`` rated per user and artist."""
    artist_ids = F.array_distinct(F.transform(split_list(F.col("artist_ids")), integer))
    song_artists = (
        inputs.songs(spark, data_dir)
        .select("song_id", F.explode(artist_ids).alias("artist_id"))
        .dropna()
    )
    credits, user_ratings = run_concurrently(
        spark,
        partial(materialize, song_artists),
        partial(materialize, inputs.read_ratings(spark, data_dir)),
    )
    artist_scores = (
        salted_join(user_ratings, credits, "song_id")
        .groupBy("user_id", "artist_id")
        .agg(F.sum("score").alias("total_score"), F.count("*").alias("n_songs"))
    )
    return credits, artist_scores


def artist_audience(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return song count, distinct listeners and total score per artist. Collaborations count fully for each artist."""
    credits, artist_scores = _get_credits_and_artist_scores(spark, data_dir)
    song_counts = credits.groupBy("artist_id").agg(F.count("*").alias("n_songs"))
    audience = artist_scores.groupBy("artist_id").agg(
        F.count("*").alias("n_listeners"), F.sum("total_score").alias("total_score")
    )
    return song_counts.join(audience, "artist_id", "left").fillna(0)


def user_top_artists(
    spark: SparkSession, data_dir: DataDir, *, k: int = 5
) -> DataFrame:
    """Return each user's top ``k`` artists, ranked by the sum of the user's scores for the artist's songs."""
    _, artist_scores = _get_credits_and_artist_scores(spark, data_dir)
    top_artists = top_per_group(
        artist_scores, ["user_id"], [F.desc("total_score"), "artist_id"], k
    )
    return top_artists.select("user_id", "place", "artist_id", "total_score", "n_songs")


def song_engagement(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return comment and listener metrics per song, including the number of users who both commented and listened."""
    comments = inputs.read_comments(spark, data_dir).selectExpr(
        "user_id", "song_id", "like_num", "publish_time", "1 AS comment"
    )
    user_ratings = inputs.read_ratings(spark, data_dir)
    user_activity = (
        comments.unionByName(user_ratings, allowMissingColumns=True)
        .filter(F.col("song_id").isNotNull())
        .groupBy("song_id", "user_id")
        .agg(
            F.count("comment").alias("n_comments"),
            F.sum("like_num").alias("likes"),
            F.max("publish_time").alias("last_comment"),
            (F.count("score") > 0).alias("listens"),
        )
    )
    is_commenter = (F.col("n_comments") > 0) & F.col("user_id").isNotNull()
    return user_activity.groupBy("song_id").agg(
        F.sum("n_comments").alias("n_comments"),
        F.count_if(is_commenter).alias("n_commenters"),
        _total("likes").alias("likes"),
        F.max("last_comment").alias("last_comment"),
        F.count_if("listens").alias("n_listeners"),
        F.count_if(is_commenter & F.col("listens")).alias("n_both"),
    )


def top_comments_per_song(
    spark: SparkSession, data_dir: DataDir, *, k: int = 10
) -> DataFrame:
    """Return the ``k`` most liked comments per song, with their authors' names.

    Comments are ranked without their text, which is joined back to the top ``k`` rows at the end.
    """
    comments = inputs.read_comments(spark, data_dir).select(
        "id", "song_id", "comment_id", "user_id", "like_num"
    )
    order_by = [F.desc_nulls_last("like_num"), "id"]
    top_comments = materialize(
        top_per_group(
            comments.filter(F.col("song_id").isNotNull()), ["song_id"], order_by, k
        )
    )
    enriched = salted_join(
        top_comments,
        inputs.users(spark, data_dir).select("user_id", "user_name"),
        "user_id",
        "left",
    )
    comment_texts = read_table(spark, data_dir, "comment_info").select("id", "content")
    return enriched.join(comment_texts, "id").select(
        "song_id", "place", "comment_id", "user_id", "user_name", "like_num", "content"
    )


def daily_comment_activity(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Count comments, commenters, songs and first-time commenters per publish date; undated comments go under ''."""
    day = null_if_epoch(F.col("publish_time")).cast("date")
    comments = inputs.read_comments(spark, data_dir).select(
        day.alias("day"), "user_id", "song_id"
    )
    # Count each day's comments by user (axis 0) and by song (axis 1) in a single pass.
    daily_counts = materialize(
        comments.select(
            "day", F.posexplode(F.array("user_id", "song_id")).alias("axis", "key_id")
        )
        .groupBy("day", "axis", "key_id")
        .count()
    )
    is_user = F.col("axis") == 0
    first_comment_days = (
        daily_counts.filter(is_user)
        .dropna()
        .groupBy("key_id")
        .agg(F.min("day").alias("day"))
    )
    return (
        daily_counts.unionByName(first_comment_days, allowMissingColumns=True)
        .groupBy("day")
        .agg(
            F.sum(F.when(is_user, F.col("count"))).alias("n_comments"),
            F.count(F.when(is_user, F.col("key_id"))).alias("n_users"),
            F.count(F.when(~is_user, F.col("key_id"))).alias("n_songs"),
            F.count_if(F.col("axis").isNull()).alias("n_new_users"),
        )
        .select(
            date_text(F.col("day")).alias("publish_day"),
            "n_comments",
            "n_users",
            "n_songs",
            "n_new_users",
        )
    )


def approx_distinct_commenters(
    spark: SparkSession, data_dir: DataDir, *, sketch_bits: int = 14
) -> DataFrame:
    """Estimate distinct commenters per song and month, per song, per month and overall.

    One HyperLogLog sketch is built per song and month and merged for the coarser levels, so the comments are
    scanned once. The standard error is about ``1 / sqrt(2 ** sketch_bits)``, and small counts are exact.
    """
    comments = read_table(spark, data_dir, "comment_info").dropna(
        subset=["song_id", "user_id", "publish_time"]
    )
    sketches = comments.groupBy(
        "song_id", F.trunc(F.col("publish_time").cast("date"), "month").alias("month")
    ).agg(F.hll_sketch_agg("user_id", sketch_bits).alias("sketch"))
    level = F.lit(["song_month", "song", "month", "all"])[F.grouping_id().cast("int")]
    return (
        sketches.cube("song_id", "month")
        .agg(
            level.alias("level"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("n_users"),
        )
        .select(
            "level",
            "song_id",
            month_text(F.col("month")).alias("publish_month"),
            "n_users",
        )
    )


def approx_like_quantiles(
    spark: SparkSession, data_dir: DataDir, *, accuracy: int = 2_000
) -> DataFrame:
    """Estimate the p50, p90 and p99 of comment likes per song, with a relative rank error of up to ``1 / accuracy``."""
    comments = inputs.read_comments(spark, data_dir).dropna(
        subset=["song_id", "like_num"]
    )
    probabilities = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    quantiles = F.percentile_approx("like_num", list(probabilities.values()), accuracy)
    return comments.groupBy("song_id").agg(
        F.count("*").alias("n_comments"),
        *(quantiles[i].alias(name) for i, name in enumerate(probabilities)),
    )


def _get_latest_play_lists(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    snapshots = records.extract_play_lists(
        usable(read_table(spark, data_dir, PLAY_LISTS.table), PLAY_LISTS, repeats=True)
    )
    latest_first = [F.desc(name) for name in ("fetched_at", "arrival_seq", "position")]
    return first_per_group(
        snapshots.filter(F.col("list_id").isNotNull()), ["list_id"], latest_first
    )


def playlist_tag_stats(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Aggregate the latest playlist snapshots by tag: playlist count, plays, followers and the most played playlist."""
    playlist_tags = _get_latest_play_lists(spark, data_dir).withColumn(
        "tag", F.explode(F.array_distinct("list_tags"))
    )
    popularity_key = F.struct(
        F.coalesce("list_play_count", F.lit(0)), F.bitwise_not("list_id")
    )
    return playlist_tags.groupBy("tag").agg(
        F.count("*").alias("n_lists"),
        _total("list_play_count").alias("plays"),
        _total("list_followers_num").alias("followers"),
        F.max_by("list_id", popularity_key).alias("top_list_id"),
    )


def playlist_creator_groups(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Aggregate the latest playlist snapshots by creator province, gender and birth decade."""
    birth_year = F.year("user_birth")
    group_cols = [
        F.col("user_province").alias("province"),
        F.col("user_gender").alias("gender"),
        (birth_year - birth_year % 10).alias("birth_decade"),
    ]
    return (
        _get_latest_play_lists(spark, data_dir)
        .groupBy(*group_cols)
        .agg(
            F.count("*").alias("n_lists"),
            _total("list_play_count").alias("plays"),
            _total("list_song_num").alias("tracks"),
        )
    )
