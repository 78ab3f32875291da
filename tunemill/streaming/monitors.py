"""Streaming jobs that monitor the crawl: progress per song and fetcher health per hour.

Each ``start_*`` function starts a streaming query over a landing zone. The corresponding ``stream_*`` job
backfills that query from the archived responses in ``data_dir`` and returns the resulting table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tunemill.functions.times import truncate_to_hour
from tunemill.operators.pages import crawl_progress
from tunemill.operators.responses import (
    COMMENTS,
    RANKS,
    transport_failure_reason,
    usable,
)
from tunemill.scratch import Workspace, temporary_table
from tunemill.sources.outputs import KeyedTable
from tunemill.sources.store import Store
from tunemill.sources.tables import DataDir
from tunemill.streaming.landing import Landing, backfill

# Maps each request outcome to the name of its count column.
_OUTCOME_COUNTS = {
    "not_found": "n_not_found",
    "denied": "n_denied",
    "http_error": "n_errors",
    "answered": "n_answered",
}


def get_progress_table(store: Store) -> KeyedTable:
    """Return the table of crawl progress per song."""
    schema = "song_id bigint, pages_landed bigint, pages_needed bigint, first_missing bigint, is_complete boolean"
    return store.outputs.keyed_table("page_progress", schema, ["song_id"])


def start_page_progress(landing: Landing) -> StreamingQuery:
    """Incrementally update the ``page_progress`` table, recomputing only the songs in each micro-batch."""
    schema = "song_id bigint, page int, reading struct<fetched_at timestamp_ntz, arrival_seq bigint, total bigint>"
    key_cols = ["song_id", "page"]
    pages_table = landing.store.outputs.keyed_table("landed_pages", schema, key_cols)
    progress_table = get_progress_table(landing.store)

    def update_progress(batch_df: DataFrame) -> None:
        pages_df = usable(
            batch_df.filter(F.col("song_id").isNotNull()), COMMENTS, repeats=True
        )
        snapshot_col = F.struct("fetched_at", "arrival_seq", "total").alias("reading")
        with temporary_table(pages_df.select(*key_cols, snapshot_col)) as incoming_df:
            combined_df = incoming_df.unionByName(
                pages_table.rows_matching(incoming_df.select(*key_cols))
            )
            pages_table.merge(
                combined_df.groupBy(*key_cols).agg(F.max("reading").alias("reading"))
            )
            progress_table.merge(
                crawl_progress(
                    pages_table.rows_matching(incoming_df.select("song_id")).select(
                        *key_cols, "reading.total"
                    )
                )
            )

    return landing.start("page_progress", landing.stream(COMMENTS), update_progress)


def stream_page_progress(
    spark: SparkSession, data_dir: DataDir, out_dir: str | None = None
) -> DataFrame:
    """Track whether each song's comment crawl is complete as its pages arrive."""
    store = Store(spark, data_dir, out_dir)
    backfill(store, data_dir, [COMMENTS], start_page_progress)
    return get_progress_table(store).read()


def get_health_table(store: Store) -> KeyedTable:
    """Return the table of response counts per source and hour, broken down by request outcome."""
    counts_ddl = ", ".join(
        f"{name} bigint" for name in ("n_responses", *_OUTCOME_COUNTS.values())
    )
    return store.outputs.keyed_table(
        "fetch_health",
        f"source string, hour_start timestamp_ntz, {counts_ddl}",
        ["hour_start", "source"],
    )


def start_fetch_health(landing: Landing) -> StreamingQuery:
    """Incrementally update the ``fetch_health`` table, recomputing only the hours in each micro-batch.

    Late responses must not be dropped and duplicates must not be double-counted, so the query itself is stateless.
    It appends each response once to the ``fetch_outcomes`` table and aggregates from there.
    """
    store = landing.store
    health_table = get_health_table(landing.store)
    count_exprs = [
        F.count_if(F.col("outcome") == outcome).alias(name)
        for outcome, name in _OUTCOME_COUNTS.items()
    ]

    def update_health(batch_df: DataFrame) -> None:
        with Workspace(store.spark) as workspace:
            incoming_df, metrics = workspace.measured(
                batch_df.distinct(), since=F.min("arrival_seq")
            )
            store.append("fetch_outcomes", incoming_df, metrics["since"])
            hours_df = incoming_df.select(*health_table.keys).distinct()
            outcomes_df = store.history("fetch_outcomes", near=incoming_df).join(
                hours_df, hours_df.columns, "left_semi"
            )
            health_table.merge(
                outcomes_df.groupBy(*health_table.keys).agg(
                    F.count("*").alias("n_responses"), *count_exprs
                )
            )

    comments_df, ranks_df = (
        landing.stream(kind).select(
            F.lit(kind.name).alias("source"),
            "arrival_seq",
            truncate_to_hour(F.col("fetched_at")).alias("hour_start"),
            transport_failure_reason(kind).otherwise("answered").alias("outcome"),
        )
        for kind in (COMMENTS, RANKS)
    )
    return landing.start("fetch_outcomes", comments_df.union(ranks_df), update_health)


def stream_fetch_health(
    spark: SparkSession, data_dir: DataDir, out_dir: str | None = None
) -> DataFrame:
    """Count answered, errored, denied and not-found requests per fetch hour for the comment and rank crawls."""
    store = Store(spark, data_dir, out_dir)
    backfill(store, data_dir, [COMMENTS, RANKS], start_fetch_health)
    return get_health_table(store).read()
