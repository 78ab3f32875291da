"""Jobs that plan the next crawl requests and report missing data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunemill.operators import pages, worklists
from tunemill.operators.ordering import number_rows
from tunemill.operators.responses import (
    COMMENTS,
    RANKS,
    ResponseSpec,
    deduplicate_responses,
    build_request_log,
    classify_responses,
    usable,
)
from tunemill.operators.skew import ensure_parallelism
from tunemill.scratch import materialize
from tunemill.sources.outputs import Outputs
from tunemill.sources.schemas import QUEUE_NAMES
from tunemill.sources.store import Store
from tunemill.sources.tables import DataDir, single_row_df, read_table


def _seed_worklist(
    store: Store, name: str, kind: ResponseSpec, pending: DataFrame, frontier: DataFrame
) -> DataFrame:
    """Write a crawl's initial worklist from pending jobs, falling back to an incomplete worklist, then the frontier."""
    worklist = store.outputs.versions(name)
    pending_jobs = pending.select(F.lit("pending").alias("origin"), "*")
    if not pending_jobs.isEmpty():
        jobs = pending_jobs
    elif worklist.latest() and _has_incomplete_job(
        store,
        remaining_jobs := _filter_jobs_on_frontier(worklist.read(), frontier, kind),
        kind,
    ):
        jobs = remaining_jobs
    else:
        jobs = frontier.select(
            F.lit("frontier").alias("origin"),
            F.lit(None).cast("bigint").alias("item_seq"),
            "*",
        )
    written = worklist.write(jobs)
    store.outputs.report(name, n_jobs=written.count())
    return written


def _filter_jobs_on_frontier(
    previous_jobs: DataFrame, frontier: DataFrame, kind: ResponseSpec
) -> DataFrame:
    """Return the previous jobs whose key is still on the frontier, regardless of how the other keys were loaded.

    Only jobs that originated from the frontier are kept: a queued job that has left the queue was already consumed.
    """
    frontier_keys = frontier.select(F.col(kind.key).alias("wanted"))
    return previous_jobs.filter(F.col("origin") == "frontier").join(
        frontier_keys, F.expr(f"{kind.key} <=> wanted"), "left_semi"
    )


def _has_incomplete_job(store: Store, jobs: DataFrame, kind: ResponseSpec) -> bool:
    keys = jobs.select(F.col(kind.key).alias("key_id")).dropna()
    fetch_log = store.history("fetch_log").filter(
        (F.col("source") == kind.name) & (F.col("page") == 1)
    )
    return not keys.join(
        worklists.get_completed_jobs(fetch_log), "key_id", "left_anti"
    ).isEmpty()


def comment_worklist_seed(
    spark: SparkSession, data_dir: DataDir, out_dir: str | None = None
) -> DataFrame:
    """Start or resume the comment crawl: keep the pending pages, or enqueue page 1 of each song without comments."""
    store = Store(spark, data_dir, out_dir)
    pending = worklists.get_pending_comment_jobs(
        read_table(spark, data_dir, "queue_items")
    )
    songs = worklists.get_frontier(
        store.table("user_song_relation"), store.table("comment_info"), "song_id"
    )
    return _seed_worklist(
        store, "comment_worklist", COMMENTS, pending, songs.withColumn("page", F.lit(1))
    )


def user_worklist_seed(
    spark: SparkSession, data_dir: DataDir, out_dir: str | None = None
) -> DataFrame:
    """Start or resume the rank crawl: keep the pending users, or enqueue each commenter without a rank."""
    store = Store(spark, data_dir, out_dir)
    pending = worklists.get_pending_user_jobs(
        read_table(spark, data_dir, "queue_items")
    )
    users = worklists.get_frontier(
        store.table("comment_info"), store.table("user_song_relation"), "user_id"
    )
    return _seed_worklist(store, "user_worklist", RANKS, pending, users)


def user_frontier(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return commenters with no stored listening rank, along with their stored comment counts."""
    commenters = (
        read_table(spark, data_dir, "comment_info")
        .groupBy("user_id")
        .agg(F.count("*").alias("n_comment_rows"))
    )
    return worklists.filter_unfetched(
        commenters, read_table(spark, data_dir, "user_song_relation"), "user_id"
    )


def song_frontier(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return ranked songs with no stored comments, along with their listener counts."""
    relation = read_table(spark, data_dir, "user_song_relation")
    songs = relation.groupBy("song_id").agg(
        F.count_distinct("user_id").alias("n_users")
    )
    return worklists.filter_unfetched(
        songs, read_table(spark, data_dir, "comment_info"), "song_id"
    )


def _read_request_log(
    spark: SparkSession, data_dir: DataDir, kind: ResponseSpec
) -> DataFrame:
    return deduplicate_responses(
        build_request_log(
            classify_responses(
                ensure_parallelism(read_table(spark, data_dir, kind.table)), kind
            ),
            kind,
        )
    )


def comment_page_fanout(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Expand each usable first comment page into requests for the song's remaining pages, plus one past the end."""
    first_pages = usable(
        read_table(spark, data_dir, COMMENTS.table).filter(F.col("page") == 1),
        COMMENTS,
        repeats=True,
    )
    requests = pages.generate_remaining_pages(
        deduplicate_responses(
            first_pages.select("arrival_seq", "page", "song_id", "uri", "total")
        )
    )
    return requests.drop("total").withColumns(pages.request_parameters(F.col("page")))


def comment_request_plan(
    spark: SparkSession, data_dir: DataDir, *, uri_template: str = "/comments/{song_id}"
) -> DataFrame:
    """Build the outstanding comment requests from the landed responses: retries and pages not yet requested.

    Each page appears once with its URI and pagination parameters, even if several first-page responses imply it.
    """
    spans = worklists.get_open_spans(
        materialize(_read_request_log(spark, data_dir, COMMENTS))
    ).filter("key_id IS NOT NULL")
    requests = pages.explode_page_spans(
        spans.selectExpr("key_id AS song_id", "page", "last_page", "reason")
    )
    uri = pages.request_uri(uri_template, F.col("song_id"))
    return requests.withColumns({"uri": uri, **pages.request_parameters(F.col("page"))})


def retry_worklist(
    spark: SparkSession, data_dir: DataDir, out_dir: str | None = None
) -> DataFrame:
    """Requeue the comment pages and users whose latest response failed, in order of failure."""
    comment_log, rank_log = (
        _read_request_log(spark, data_dir, kind) for kind in (COMMENTS, RANKS)
    )
    failed_jobs = number_rows(
        worklists.get_failed_jobs(comment_log.union(rank_log)),
        ["arrival_seq"],
        kind="source",
    ).rows
    jobs = failed_jobs.selectExpr(
        "source AS kind",
        "arrival_seq AS last_seq",
        "key_id",
        "page",
        "attempt",
        "ix + 1 AS place",
    )
    return Outputs(spark, out_dir).versions("retries").write(jobs)


def queue_depths(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return the depth, distinct message count and next item of each of the four job and result queues."""
    items = read_table(spark, data_dir, "queue_items").filter(
        F.col("queue_name").isin(*QUEUE_NAMES)
    )
    # One placeholder row per queue keeps empty queues in the report. Messages are long, so count their hashes instead.
    placeholders = single_row_df(spark, names=list(QUEUE_NAMES)).select(
        F.explode("names").alias("queue_name")
    )
    return (
        items.unionByName(placeholders, allowMissingColumns=True)
        .groupBy("queue_name")
        .agg(
            F.count("item_seq").alias("n_items"),
            F.count_distinct(F.unhex(F.sha2("message", 256))).alias("n_distinct"),
            F.min("item_seq").alias("next_item_seq"),
        )
    )


def comment_page_gaps(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return the ranges of comment pages that are neither stored nor landed, so they can be refetched."""
    landed = usable(read_table(spark, data_dir, COMMENTS.table), COMMENTS, repeats=True)
    stored = read_table(spark, data_dir, "comment_info")
    return pages.find_missing_page_ranges(
        stored.select("song_id", "page").union(landed.select("song_id", "page"))
    )


def comment_coverage(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Compare each song's latest site-reported comment total with the stored and collected counts."""
    responses = read_table(spark, data_dir, COMMENTS.table).filter(
        F.col("song_id").isNotNull()
    )
    reported_total = F.struct("fetched_at", "arrival_seq", "total").alias("claim")
    landed = materialize(
        usable(responses, COMMENTS, repeats=True).select(
            "song_id", reported_total, "elements.commentId"
        )
    )
    latest_totals = landed.groupBy("song_id").agg(
        F.max("claim")["total"].alias("claimed")
    )

    stored = read_table(spark, data_dir, "comment_info").select(
        "song_id", "comment_id", F.lit(True).alias("is_stored")
    )
    counts = (
        stored.union(
            landed.select("song_id", F.explode_outer("commentId"), F.lit(False))
        )
        .groupBy("song_id", "comment_id")
        .agg(F.bool_or("is_stored").alias("is_stored"))
        .groupBy("song_id")
        .agg(
            F.count(F.when(F.col("is_stored"), F.col("comment_id"))).alias("n_stored"),
            F.count("comment_id").alias("n_collected"),
        )
    )
    n_missing = F.greatest("claimed", "n_collected") - F.col("n_collected")
    return latest_totals.join(counts, "song_id").withColumn("n_missing", n_missing)
