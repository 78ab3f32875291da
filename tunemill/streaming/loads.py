"""Streaming jobs that incrementally update the stored tables, the ratings and the rank worklist.

Each ``start_*`` function starts a streaming query over a landing zone. The corresponding ``stream_*`` job
backfills that query from the archived responses in ``data_dir`` and returns the resulting table. The stored
tables are the only state, so late-arriving responses are never dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tunemill.operators import ratings, records
from tunemill.operators.first_copy import get_rows_to_insert
from tunemill.operators.responses import COMMENTS, RANKS, usable
from tunemill.plans.loads import RELATION_TABLE, load_responses
from tunemill.plans.similarities import get_current_scores_table, extract_latest_scores
from tunemill.scratch import Workspace, temporary_table
from tunemill.sources.outputs import KeyedTable
from tunemill.sources.schemas import STORED_COLUMNS
from tunemill.sources.store import Store
from tunemill.sources.tables import DataDir
from tunemill.streaming.landing import Landing, backfill


def start_comment_load(landing: Landing) -> StreamingQuery:
    """Run the comment load on each micro-batch of comment pages."""
    return landing.start(
        "comment_load",
        landing.stream(COMMENTS),
        lambda batch_df: load_responses(landing.store, (batch_df, COMMENTS)),
    )


def stream_comment_load(
    spark: SparkSession, data_dir: DataDir, out_dir: str | None = None
) -> DataFrame:
    """Load comment pages as a stream, deduplicating comments and users, and return the inserted comments."""
    store = Store(spark, data_dir, out_dir)
    backfill(store, data_dir, [COMMENTS], start_comment_load)
    return store.inserted("comment_info")


def start_rank_load(landing: Landing) -> StreamingQuery:
    """Run the rank load on each micro-batch of rank responses."""
    return landing.start(
        "rank_load",
        landing.stream(RANKS),
        lambda batch_df: load_responses(landing.store, (batch_df, RANKS)),
    )


def stream_rank_load(
    spark: SparkSession, data_dir: DataDir, out_dir: str | None = None
) -> DataFrame:
    """Load listening ranks as a stream, appending each response's scores exactly once, and return the appended rows."""
    store = Store(spark, data_dir, out_dir)
    backfill(store, data_dir, [RANKS], start_rank_load)
    return store.appended(RELATION_TABLE).select(
        "arrival_seq", "position", *STORED_COLUMNS[RELATION_TABLE]
    )


def start_user_frontier(landing: Landing) -> StreamingQuery:
    """Append the first occurrence of each commenter with no stored rank to the ``queued_users`` table."""
    store = landing.store

    def enqueue_new_commenters(batch_df: DataFrame) -> None:
        comments_df = records.extract_comments(
            usable(batch_df, COMMENTS, repeats=True)
        ).filter(F.col("user_id").isNotNull())
        commenters_df = comments_df.selectExpr(
            "user_id", "arrival_seq", "song_id", "create_date AS fetched_at"
        )
        with Workspace(store.spark) as workspace:
            candidates_df, metrics = workspace.measured(
                commenters_df, since=F.min("arrival_seq")
            )
            ranked_df = store.keys(RELATION_TABLE, near=candidates_df)
            queued_df = store.history("queued_users", near=candidates_df)
            existing_users_df = ranked_df.select("user_id").union(
                queued_df.select("user_id")
            )
            new_users_df = get_rows_to_insert(
                candidates_df, existing_users_df, ["user_id"], ["arrival_seq"]
            )
            store.append(
                "queued_users",
                new_users_df.withColumn("source", F.lit(COMMENTS.name)),
                metrics["since"],
            )

    return landing.start(
        "user_frontier", landing.stream(COMMENTS), enqueue_new_commenters
    )


def stream_user_frontier(
    spark: SparkSession, data_dir: DataDir, out_dir: str | None = None
) -> DataFrame:
    """Enqueue each commenter with no stored rank exactly once, on their first occurrence."""
    store = Store(spark, data_dir, out_dir)
    backfill(store, data_dir, [COMMENTS], start_user_frontier)
    return store.appended("queued_users").select(
        "user_id", "arrival_seq", "song_id", "fetched_at"
    )


def get_scores_table(store: Store) -> KeyedTable:
    """Return the table of current weekly scores maintained by the stream, including zero scores."""
    return get_current_scores_table(
        store.outputs, "current_scores", store.table(RELATION_TABLE)
    )


def start_ratings_upsert(landing: Landing) -> StreamingQuery:
    """Upsert the scores from each micro-batch of rank responses into the ``current_scores`` table."""
    scores_table = get_scores_table(landing.store)

    def upsert_scores(batch_df: DataFrame) -> None:
        with temporary_table(extract_latest_scores(batch_df)) as incoming_df:
            scores_table.merge(
                ratings.get_scores_to_upsert(
                    incoming_df,
                    scores_table.rows_matching(
                        incoming_df.select(*ratings.USER_SONG_KEY)
                    ),
                )
            )

    return landing.start("ratings_upsert", landing.stream(RANKS), upsert_scores)


def stream_ratings_upsert(
    spark: SparkSession, data_dir: DataDir, out_dir: str | None = None
) -> DataFrame:
    """Maintain the latest rating for each user and song; an older score never overwrites a newer one."""
    store = Store(spark, data_dir, out_dir)
    backfill(store, data_dir, [RANKS], start_ratings_upsert)
    return ratings.filter_nonzero_scores(get_scores_table(store).read())
