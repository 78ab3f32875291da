"""Jobs that audit and repair the stored tables, and recover updates dropped by keep-first deduplication."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunemill.operators import history, records
from tunemill.operators.first_copy import (
    deduplicate_by_key,
    deduplicate_non_null_keys,
    find_duplicate_keys,
)
from tunemill.operators.responses import COMMENTS, usable
from tunemill.plans import inputs
from tunemill.scratch import materialize
from tunemill.session import run_concurrently
from tunemill.sources.outputs import Outputs
from tunemill.sources.schemas import NATURAL_KEYS
from tunemill.sources.tables import DataDir, read_table

PROFILE_COLUMNS = ["user_name", "user_type", "vip_type", "image_url"]


def duplicate_key_repair(
    spark: SparkSession, data_dir: DataDir, out_dir: str | None = None
) -> DataFrame:
    """Write the comment, user and song tables with only the first row per key, and return the duplicate keys."""
    tables = {name: read_table(spark, data_dir, name) for name in NATURAL_KEYS}
    deduped_tables = {
        f"{name}.parquet": deduplicate_by_key(df, NATURAL_KEYS[name])
        for name, df in tables.items()
    }
    Outputs(spark, out_dir).versions("repaired").write_tables(deduped_tables)
    duplicate_key_dfs = (
        find_duplicate_keys(df, NATURAL_KEYS[name]).select(
            F.lit(name).alias("target"), "*"
        )
        for name, df in tables.items()
    )
    return reduce(DataFrame.union, duplicate_key_dfs)


def orphan_key_audit(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return the user and song ids referenced by stored comments or scores but missing from their parent tables."""
    parent_tables = {"user_id": "user_info", "song_id": "song_info"}

    def read_foreign_keys(source_table: str) -> DataFrame:
        keys_df = read_table(spark, data_dir, source_table).unpivot(
            "id", list(parent_tables), "key_name", "key_id"
        )
        return keys_df.withColumn("source", F.lit(source_table))

    parent_key_dfs = (
        read_table(spark, data_dir, table).select(
            F.lit(key).alias("key_name"), F.col(key).alias("key_id")
        )
        for key, table in parent_tables.items()
    )
    return (
        read_foreign_keys("comment_info")
        .union(read_foreign_keys("user_song_relation"))
        .filter(F.col("key_id").isNotNull())
        .groupBy("source", "key_name", "key_id")
        .agg(F.count("*").alias("n_rows"), F.min("id").alias("first_id"))
        .join(
            reduce(DataFrame.union, parent_key_dfs).distinct(),
            ["key_name", "key_id"],
            "left_anti",
        )
        .select("source", "key_name", "key_id", "n_rows", "first_id")
    )


def comment_likes_upsert(
    spark: SparkSession, data_dir: DataDir, out_dir: str | None = None
) -> DataFrame:
    """Upsert each comment's latest like count into the table of current like counts.

    An incoming count overwrites the stored count, even a higher one, unless the stored ``read_at`` is later.
    Returns every comment with its current and previous count.
    """
    schema = "comment_id bigint, like_num bigint, read_at timestamp_ntz"
    table = Outputs(spark, out_dir).keyed_table("comment_likes", schema, ["comment_id"])
    stored_df = deduplicate_non_null_keys(
        read_table(spark, data_dir, "comment_info"), "comment_id"
    )
    landed_df = records.extract_comments(
        usable(read_table(spark, data_dir, COMMENTS.table), COMMENTS, repeats=True)
    )
    latest = F.max(F.struct("create_date", "arrival_seq", "position", "like_num"))
    updates_df = (
        landed_df.dropna(subset=["comment_id", "like_num"])
        .groupBy("comment_id")
        .agg(
            latest["like_num"].alias("like_num"), latest["create_date"].alias("read_at")
        )
    )
    updates_df, _ = run_concurrently(
        spark,
        partial(materialize, updates_df),
        partial(
            table.create_if_missing,
            stored_df.selectExpr("comment_id", "like_num", "create_date AS read_at"),
        ),
    )

    pre_merge_df = table.read()
    matched_df = table.rows_matching(updates_df.select("comment_id")).select(
        "comment_id", F.struct("like_num", "read_at").alias("old")
    )
    action = (
        F.when(F.col("old").isNull(), "inserted")
        .when(F.col("like_num").eqNullSafe(F.col("old.like_num")), "unchanged")
        .otherwise("updated")
    )
    changes_df = table.merge(
        updates_df.join(matched_df, "comment_id", "left")
        .filter(
            "(old.read_at > read_at) IS NOT TRUE AND old IS DISTINCT FROM struct(like_num, read_at)"
        )
        .select(
            *updates_df.columns,
            F.col("old.like_num").alias("old_like_num"),
            action.alias("action"),
        )
    )
    unchanged_df = pre_merge_df.join(changes_df, "comment_id", "left_anti").selectExpr(
        "*", "like_num", "'unchanged'"
    )
    return changes_df.drop("deleted").union(unchanged_df)


def user_profile_history(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Build an SCD Type 2 history of each user's name, type and picture, starting from the stored profile."""
    pages_df = usable(
        read_table(spark, data_dir, COMMENTS.table), COMMENTS, repeats=True
    )
    comments_df = records.cast_type_codes_to_string(
        records.extract_comments(pages_df)
    ).filter(F.col("user_id").isNotNull())
    landed_df = comments_df.select(
        "user_id",
        *PROFILE_COLUMNS,
        "create_date",
        "arrival_seq",
        "position",
        F.lit(True).alias("is_landed"),
    )
    stored_df = inputs.users(spark, data_dir).select(
        "user_id", *PROFILE_COLUMNS, "create_date", F.lit(False).alias("is_landed")
    )
    snapshots_df = landed_df.unionByName(stored_df, allowMissingColumns=True)
    order_columns = ["is_landed", "create_date", "arrival_seq", "position"]
    return history.versions(
        snapshots_df, "user_id", order_columns, PROFILE_COLUMNS, "create_date"
    )
