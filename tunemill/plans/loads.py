"""Jobs that load landed responses and leftover results into the stored tables.

Responses are parsed once, before deduplication, into a staging table with one row per element. All target tables are
loaded from it concurrently, each reading only its own columns and dropping duplicate deliveries in a shuffle that
it already needs. Every append is idempotent (see :mod:`tunemill.sources.store`), so rerunning a load, after an
interruption or with more responses, never inserts a row twice.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass
from decimal import Decimal
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunemill.operators import records, worklists
from tunemill.operators.first_copy import get_rows_to_insert, count_insert_outcomes
from tunemill.operators.ordering import running_sums
from tunemill.operators.pages import span_length
from tunemill.operators.responses import (
    COMMENTS,
    RANKS,
    ResponseSpec,
    arrival_partition_id,
    deduplicate_responses,
    build_request_log,
    classify_responses,
    usable,
)
from tunemill.operators.skew import ensure_parallelism
from tunemill.scratch import materialize, temporary_folder, write_with_metrics
from tunemill.session import run_concurrently
from tunemill.sources.outputs import KeyedTable
from tunemill.sources.schemas import CATEGORIES, NATURAL_KEYS, STORED_COLUMNS
from tunemill.sources.store import KEY_COLUMNS, INSERT_ORDER, Store
from tunemill.sources.tables import DataDir, single_row_df, read_table

log = logging.getLogger(__name__)

RELATION_TABLE = "user_song_relation"

# Target tables for each crawl and for its result list.
TARGET_TABLES = {
    **dict.fromkeys(
        [COMMENTS.name, records.COMMENT_RESULTS.name], ("comment_info", "user_info")
    ),
    **dict.fromkeys(
        [RANKS.name, records.SONG_RESULTS.name], (RELATION_TABLE, "song_info")
    ),
}

# Why a completed request stored no rows, keyed by the route of its latest response.
_DEAD_END_CAUSES = {
    "drop": "not_found",
    "denied": "denied",
    "reject": "rejected",
    "parse": "nothing_stored",
}


@dataclass(frozen=True)
class ParsedBatch:
    """Classified responses of one kind, one row per element and delivery. ``since`` is the minimum ``arrival_seq``."""

    kind: ResponseSpec
    elements: DataFrame
    since: int | None

    def usable(self) -> DataFrame:
        """Return the elements of the responses that can be loaded."""
        return self.elements.filter(F.col("reason") == "ok")

    def unusable(self) -> DataFrame:
        """Return the deduplicated responses that cannot be loaded, with their reason and raw body."""
        return deduplicate_responses(
            build_request_log(
                self.elements.filter(F.col("reason") != "ok"),
                self.kind,
                "status",
                "body",
            )
        )

    def log(self) -> DataFrame:
        """Return the request log: one row per response, with the request and its outcome."""
        deliveries = self.elements.filter("position IS NULL OR position = 0")
        return build_request_log(deliveries, self.kind, "fetched_at").distinct()

    def offers(self) -> DataFrame:
        """Return the candidate rows for the stored tables from each usable delivery, with their lineage columns."""
        if self.kind is COMMENTS:
            rows = records.cast_type_codes_to_string(
                records.extract_comments(self.usable())
            ).withColumn("copy", F.lit(0))
        else:
            rows = records.extract_ranked_songs_by_category(self.usable())
        return rows.withColumn("source", F.lit(self.kind.name))


@contextmanager
def parsed_batch(responses: DataFrame, kind: ResponseSpec) -> Iterator[ParsedBatch]:
    """Parse responses into a staging table scoped to the ``with`` block. Only unusable responses keep their body."""
    is_usable = F.col("reason") == "ok"
    classified = classify_responses(ensure_parallelism(responses), kind).drop(
        "document", "problems"
    )
    pruned = classified.withColumns(
        {
            "body": F.when(~is_usable, F.col("body")),
            "elements": F.when(is_usable, F.col("elements")),
        }
    )
    with temporary_folder(responses.sparkSession) as staging_dir:
        staged, metrics = write_with_metrics(
            records.explode_elements(pruned), staging_dir, since=F.min("arrival_seq")
        )
        yield ParsedBatch(kind, staged, metrics["since"])


def insert(
    store: Store,
    target: str,
    offers: DataFrame,
    since: int | None = None,
    keys: Sequence[str] | None = None,
) -> None:
    """Append the candidate rows (``offers``) whose key is not in the target table, or all of them if it has no key.

    Rows with the same lineage are duplicates and are inserted only once.
    """
    keys = keys or ([NATURAL_KEYS[target]] if target in NATURAL_KEYS else [])
    rows = offers.select(*STORED_COLUMNS[target], *INSERT_ORDER)
    if keys:
        new_rows = get_rows_to_insert(
            rows, store.keys(target, rows), keys, INSERT_ORDER
        )
    else:
        # Range partitioning co-locates duplicates and also serves the sort into insert order.
        new_rows = rows.repartitionByRange(
            "arrival_seq", "copy", "position"
        ).dropDuplicates(INSERT_ORDER)
    store.append(target, new_rows, since)


def worklist(store: Store) -> KeyedTable:
    """Return the table of open page spans. Each change set lists the spans one load queued, shortened or completed."""
    return store.outputs.keyed_table(
        "worklist", worklists.OPEN_SPAN_SCHEMA, ["key_id", "source", "page"]
    )


def get_open_jobs(store: Store) -> DataFrame:
    """Return the worklist with one row per job, the format that fetchers consume."""
    return worklists.explode_spans(worklist(store).read())


def get_related_requests(store: Store, requests: DataFrame) -> DataFrame:
    """Return all logged requests for the songs and users (``source``, ``key_id``) that appear in ``requests``."""
    join_key = F.struct("key_id", "source").alias("subject")
    logged = store.history("fetch_log", near=requests).select("*", join_key)
    return logged.join(
        requests.select(join_key).distinct(), "subject", "left_semi"
    ).drop("subject")


def record_requests(store: Store, batches: Sequence[ParsedBatch]) -> None:
    """Log the batches' requests and update the worklist for the affected songs and users.

    Open jobs are recomputed from all logged responses for a key, so a rerun after an interruption gives the same list.
    """
    requests = reduce(DataFrame.union, (batch.log() for batch in batches))
    worklist_table = worklist(store)
    store.append("fetch_log", requests, _min_arrival_seq(batches))
    if not worklist_table.has_base():
        worklist_table.create_if_missing(
            worklists.get_open_spans(store.history("fetch_log"))
        )
        return
    open_spans = worklists.get_open_spans(get_related_requests(store, requests))
    worklist_table.merge(
        worklists.diff_spans(
            worklist_table.rows_matching(requests.select("key_id", "source")),
            open_spans,
        )
    )


def _report_job_counts(store: Store, job_name: str, spans: DataFrame) -> None:
    """Report the job count per crawl, and how many jobs cannot be listed because their page number overflows."""
    overflow = worklists.get_overflow_spans(spans).withColumn(
        "source", F.lit("unlisted")
    )
    n_jobs = {
        COMMENTS.name: 0,
        RANKS.name: 0,
        **worklists.count_jobs(spans.union(overflow)),
    }
    if "unlisted" in n_jobs:
        log.warning(
            "%s: %d pages are beyond 32-bit page numbers and are kept only as spans",
            job_name,
            n_jobs["unlisted"],
        )
    store.outputs.report(
        job_name,
        **{f"{source}_jobs": Decimal(count) for source, count in n_jobs.items()},
    )


def _min_arrival_seq(batches: Sequence[ParsedBatch]) -> int | None:
    return min(
        (batch.since for batch in batches if batch.since is not None), default=None
    )


@contextmanager
def _parse_batches(
    spark: SparkSession, landed: Sequence[tuple[DataFrame, ResponseSpec]]
) -> Iterator[list[ParsedBatch]]:
    with ExitStack() as stack:
        yield run_concurrently(
            spark,
            *(partial(stack.enter_context, parsed_batch(*pair)) for pair in landed),
        )


def load_responses(store: Store, *landed: tuple[DataFrame, ResponseSpec]) -> None:
    """Load comment pages, listening ranks or both into their tables, and queue the follow-up jobs."""
    with _parse_batches(store.spark, landed) as batches:
        unusable = reduce(DataFrame.union, (batch.unusable() for batch in batches))
        tasks = [partial(record_requests, store, batches)]
        for batch in batches:
            candidates = batch.offers()
            tasks += [
                partial(insert, store, target, candidates, batch.since)
                for target in TARGET_TABLES[batch.kind.name]
            ]
        run_concurrently(
            store.spark,
            *tasks,
            partial(
                store.append, "unusable_responses", unusable, _min_arrival_seq(batches)
            ),
        )


def load_results(
    store: Store, queue_items: DataFrame, *specs: records.ResultListSpec
) -> None:
    """Load the parsed batches pending in the given result lists, and quarantine malformed messages."""

    def load_result_list(spec: records.ResultListSpec) -> None:
        candidates = materialize(
            records.parse_result_records(queue_items, spec).withColumn("copy", F.lit(0))
        )
        if spec is records.COMMENT_RESULTS:
            candidates = records.cast_type_codes_to_string(candidates)
        run_concurrently(
            store.spark,
            *(
                partial(insert, store, target, candidates)
                for target in TARGET_TABLES[spec.name]
            ),
        )

    malformed = reduce(
        DataFrame.union,
        (records.find_malformed_messages(queue_items, spec) for spec in specs),
    )
    tasks = (partial(load_result_list, spec) for spec in specs)
    run_concurrently(
        store.spark, *tasks, partial(store.append, "skipped_messages", malformed)
    )


def _load_target_table(
    store: Store,
    responses: DataFrame,
    kind: ResponseSpec,
    target: str,
    keys: Sequence[str] | None = None,
) -> DataFrame:
    with parsed_batch(responses.filter(F.col("status") == 200), kind) as batch:
        insert(store, target, batch.offers(), batch.since, keys)
    return store.inserted(target)


def comment_load(
    spark: SparkSession, data_dir: DataDir, out_dir: str | None = None
) -> DataFrame:
    """Load comment pages into the comment and user tables and return the inserted comments.

    The first occurrence of each comment or user is kept. Unusable responses are quarantined with their reason, and
    pages to retry or still to fetch are added to the worklist.
    """
    store = Store(spark, data_dir, out_dir)
    load_responses(store, (read_table(spark, data_dir, COMMENTS.table), COMMENTS))
    return store.inserted("comment_info")


def commenter_load(
    spark: SparkSession, data_dir: DataDir, out_dir: str | None = None
) -> DataFrame:
    """Load only the user table from comment pages and return the inserted users, each as first seen."""
    return _load_target_table(
        Store(spark, data_dir, out_dir),
        read_table(spark, data_dir, COMMENTS.table),
        COMMENTS,
        "user_info",
    )


def rank_load(
    spark: SparkSession, data_dir: DataDir, out_dir: str | None = None
) -> DataFrame:
    """Load listening ranks into the relation and song tables and return the appended scores.

    Scores are appended under both categories without checking for existing rows. Unusable responses are
    quarantined with their reason, and users to retry are added to the worklist.
    """
    store = Store(spark, data_dir, out_dir)
    load_responses(store, (read_table(spark, data_dir, RANKS.table), RANKS))
    return store.inserted(RELATION_TABLE)


def song_catalog_load(
    spark: SparkSession, data_dir: DataDir, out_dir: str | None = None
) -> DataFrame:
    """Load only the song table from listening ranks and return the inserted songs, each as first seen."""
    return _load_target_table(
        Store(spark, data_dir, out_dir),
        read_table(spark, data_dir, RANKS.table),
        RANKS,
        "song_info",
    )


def relation_insert_if_absent(
    spark: SparkSession, data_dir: DataDir, out_dir: str | None = None
) -> DataFrame:
    """Load listening ranks with deduplication, inserting only the first score per user, song and category."""
    responses = read_table(spark, data_dir, RANKS.table)
    return _load_target_table(
        Store(spark, data_dir, out_dir),
        responses,
        RANKS,
        RELATION_TABLE,
        KEY_COLUMNS[RELATION_TABLE],
    )


def leftover_results_load(
    spark: SparkSession, data_dir: DataDir, out_dir: str | None = None
) -> DataFrame:
    """Load the parsed batches that were still pending in the result lists when the crawl stopped.

    Returns one row per inserted row, with its target table, source message and position, and key.
    """
    store = Store(spark, data_dir, out_dir)
    specs = (records.COMMENT_RESULTS, records.SONG_RESULTS)
    load_results(store, read_table(spark, data_dir, "queue_items"), *specs)

    def get_inserted_rows(target: str) -> DataFrame:
        result_rows = store.appended(target).filter(
            F.col("source").isin([spec.name for spec in specs])
        )
        key = NATURAL_KEYS.get(target, "song_id")
        return result_rows.select(
            F.lit(target).alias("target"),
            F.col("arrival_seq").alias("item_seq"),
            "position",
            F.col(key).alias("key_id"),
            "create_date",
        )

    return reduce(DataFrame.union, map(get_inserted_rows, STORED_COLUMNS))


def crawl_round(
    spark: SparkSession, data_dir: DataDir, out_dir: str | None = None
) -> DataFrame:
    """Load all landed comment pages and ranks, then write the worklists of both crawls.

    Each crawl seeds the other: commenters need a rank and ranked songs need comments ('frontier'). The worklists also
    include announced pages ('next_page') and failed requests ('retry'). They are written as page spans and returned
    with one row per job. Pages beyond the 32-bit range are written but not returned, and reported as ``unlisted_jobs``.
    """
    store = _build_loaded_store(spark, data_dir, out_dir)
    queued = (
        worklist(store)
        .read()
        .filter(F.col("key_id").isNotNull())
        .select(*worklists.JOB, "last_page", "reason")
    )
    spans = queued.union(
        _get_frontier_jobs(store).selectExpr("*", "page AS last_page", "'frontier'")
    )
    next_jobs = store.outputs.versions("next_jobs")
    written = next_jobs.write(
        spans.withColumnRenamed("source", "kind"), partition_by=["kind"]
    )
    _report_job_counts(
        store, "crawl_round", written.withColumnRenamed("kind", "source")
    )
    return worklists.explode_spans(written)


def _build_loaded_store(
    spark: SparkSession, data_dir: DataDir, out_dir: str | None
) -> Store:
    store = Store(spark, data_dir, out_dir)
    load_responses(
        store,
        *(
            (read_table(spark, data_dir, kind.table), kind)
            for kind in (COMMENTS, RANKS)
        ),
    )
    return store


def _get_frontier_jobs(store: Store) -> DataFrame:
    def build_jobs(kind: ResponseSpec, seen: str, fetched: str) -> DataFrame:
        keys = worklists.get_frontier(
            store.table(seen), store.table(fetched), kind.key
        ).dropna()
        return keys.select(F.lit(kind.name), kind.key, F.lit(1)).toDF(*worklists.JOB)

    return build_jobs(COMMENTS, seen=RELATION_TABLE, fetched="comment_info").union(
        build_jobs(RANKS, seen="comment_info", fetched=RELATION_TABLE)
    )


def crawl_dead_ends(
    spark: SparkSession, data_dir: DataDir, out_dir: str | None = None
) -> DataFrame:
    """Find the songs and users that every seeding run would requeue even though their request has completed.

    They stay on the frontier because their response stored no rows. Loads all landed responses, writes the rest of
    the frontier as ``live_frontier``, and returns the dead ends with their cause and latest response.
    """
    store = _build_loaded_store(spark, data_dir, out_dir)
    completed = worklists.get_completed_jobs(
        store.history("fetch_log").filter(F.col("page") == 1)
    )
    with_responses = _get_frontier_jobs(store).join(completed, worklists.JOB, "left")
    frontier = materialize(
        with_responses.withColumnsRenamed({"source": "kind", "arrival_seq": "last_seq"})
    )
    live_frontier = frontier.filter(F.col("route").isNull()).select(
        "kind", "key_id", "page"
    )
    store.outputs.versions("live_frontier").write(live_frontier, partition_by=["kind"])
    dead_ends = frontier.filter(F.col("route").isNotNull()).replace(
        _DEAD_END_CAUSES, subset="route"
    )
    return dead_ends.selectExpr(
        "kind", "key_id", "route AS cause", "last_seq", "fetched_at", "n_responses"
    )


def open_worklist(
    spark: SparkSession,
    data_dir: DataDir,
    out_dir: str | None = None,
    *,
    n_loads: int = 3,
) -> DataFrame:
    """Maintain the worklist of outstanding retries and follow-up pages, and return each job with its queue position.

    Responses are ingested in ``n_loads`` incremental loads, which update only the request log and the worklist.
    Pages beyond the 32-bit range stay in the worklist, keep their positions, and are reported as ``unlisted_jobs``.
    """
    store = Store(spark, data_dir, out_dir)
    landed = [
        (read_table(spark, data_dir, kind.table), kind) for kind in (COMMENTS, RANKS)
    ]
    partitioned = [
        (responses, kind, arrival_partition_id(responses, n_loads))
        for responses, kind in landed
    ]
    for load_index in range(n_loads):
        with _parse_batches(
            spark,
            [
                (df.filter(partition_id == load_index), kind)
                for df, kind, partition_id in partitioned
            ],
        ) as batches:
            record_requests(store, batches)

    spans = worklist(store).read().withColumn("n_jobs", span_length())
    queued = running_sums(
        spans, ["arrival_seq", "page"], ["n_jobs"], kind="source"
    ).rows
    _report_job_counts(store, "open_worklist", queued)
    with_offsets = queued.withColumn(
        "shift", F.col("n_jobs_so_far") - F.col("last_page")
    ).drop("n_jobs", "n_jobs_so_far")
    queue_position = "bigint(shift) + page AS place"
    return worklists.explode_spans(with_offsets).selectExpr(
        "source AS kind",
        "key_id",
        "page",
        "reason",
        "arrival_seq AS queued_seq",
        "attempt",
        queue_position,
    )


def load_outcome_counts(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Dry-run both loads and count, per table, the candidate rows, the inserts and the rows that already exist."""
    pages, ranks = (
        usable(read_table(spark, data_dir, kind.table), kind, repeats=True)
        for kind in (COMMENTS, RANKS)
    )

    def get_candidate_keys(
        elements: DataFrame, rows_per_element: int, **keys: str
    ) -> DataFrame:
        key_exprs = (f"{key} AS {target}" for target, key in keys.items())
        deduplicated = elements.selectExpr(
            "arrival_seq", "position", *key_exprs
        ).distinct()
        return deduplicated.unpivot([], list(keys), "target", "key_id").withColumn(
            "n_offers", F.lit(rows_per_element)
        )

    candidate_keys = [
        get_candidate_keys(
            records.extract_comments(pages),
            1,
            comment_info="comment_id",
            user_info="user_id",
        ),
        get_candidate_keys(
            records.extract_ranked_songs(ranks),
            len(CATEGORIES),
            song_info="song_id",
            user_song_relation="bigint(NULL)",
        ),
        # Placeholder rows ensure that tables with no candidates are still reported.
        *(
            single_row_df(spark, target=target, key_id=None, n_offers=0)
            for target in STORED_COLUMNS
        ),
    ]
    existing_keys = (
        read_table(spark, data_dir, target).select(
            F.lit(target).alias("target"), F.col(key).alias("key_id")
        )
        for target, key in NATURAL_KEYS.items()
    )
    return count_insert_outcomes(
        reduce(DataFrame.union, candidate_keys), reduce(DataFrame.union, existing_keys)
    )
