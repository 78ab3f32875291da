"""Operators that determine what the crawl should fetch next.

A job is identified by ``source`` (the request type), ``key_id`` and ``page``. A request log has one row per
response and is built by :func:`tunemill.operators.responses.build_request_log`. Open jobs are stored as page spans
(see :mod:`tunemill.operators.pages`).
"""

from __future__ import annotations

from collections import Counter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunemill.functions import strict_json
from tunemill.functions.text import padded_integer
from tunemill.operators.ordering import WIDE_INTEGER, with_running_extrema
from tunemill.operators.pages import (
    MAX_PAGE,
    explode_page_spans,
    last_page_to_fetch,
    span_length,
)
from tunemill.sources import schemas

JOB = ["source", "key_id", "page"]
OPEN_SPAN_SCHEMA = "source string, key_id bigint, page bigint, last_page bigint, reason string, arrival_seq bigint, attempt bigint"


def filter_unfetched(candidates: DataFrame, fetched: DataFrame, key: str) -> DataFrame:
    """Anti-join the candidates (one per key) against ``fetched``. Null keys never match, so they are kept."""
    return candidates.join(fetched.select(key).distinct(), key, "left_anti")


def get_frontier(seen: DataFrame, fetched: DataFrame, key: str) -> DataFrame:
    """Return the distinct keys that one crawl has seen and the other has not fetched."""
    return filter_unfetched(seen.select(key).distinct(), fetched, key)


def get_pending_comment_jobs(queue_items: DataFrame) -> DataFrame:
    """Return ``item_seq``, ``song_id`` and ``page`` of the pending comment jobs. Unparseable values are null."""
    parsed = strict_json.with_document(
        queue_items.filter(F.col("queue_name") == "comment_jobs"), F.col("message")
    )
    return parsed.select(
        "item_seq",
        *strict_json.extract_scalar_fields(
            F.col("document"), F.col("message"), schemas.COMMENT_JOB_SCHEMA
        ),
    )


def get_pending_user_jobs(queue_items: DataFrame) -> DataFrame:
    """Return ``item_seq`` and ``user_id`` of the pending rank jobs. Unparseable values are null."""
    pending = queue_items.filter(F.col("queue_name") == "user_jobs")
    return pending.select("item_seq", padded_integer(F.col("message")).alias("user_id"))


def get_failed_jobs(request_log: DataFrame) -> DataFrame:
    """Return the jobs whose latest response (``arrival_seq``) requires a retry, with the next ``attempt`` number."""
    per_job = request_log.groupBy(*JOB).agg(
        F.max("arrival_seq").alias("arrival_seq"),
        F.max(F.when(F.col("route") == "retry", F.col("arrival_seq"))).alias(
            "last_failure"
        ),
        (F.count("*") + 1).alias("attempt"),
    )
    return per_job.filter(F.col("last_failure") == F.col("arrival_seq")).drop(
        "last_failure"
    )


def _get_announced_spans(request_log: DataFrame) -> DataFrame:
    """Return all announced pages as spans, split after each fetched page and after the last page of each total.

    ``announced_seq`` is the response whose total first announced the span's pages. Only the last page of a span can
    have responses; ``answered_seq`` is the earliest of them.
    """
    fetched_page = F.struct(
        F.col("page").cast("bigint").alias("page"), F.lit(True).alias("is_answer")
    )
    last_page = F.when(F.col("page") == 1, last_page_to_fetch(F.col("total")))
    announced_page = F.struct(last_page.alias("page"), F.lit(False).alias("is_answer"))
    boundaries = (
        request_log.select(
            "source",
            "key_id",
            "arrival_seq",
            F.inline(F.array(fetched_page, announced_page)),
        )
        .filter(F.col("page") > 1)
        .groupBy(*JOB)
        .agg(
            F.expr("min(arrival_seq) FILTER (WHERE is_answer) AS answered_seq"),
            F.expr("min(arrival_seq) FILTER (WHERE NOT is_answer) AS ending_here"),
        )
    )
    preceding = {"previous": F.col("page")}
    following = {"ending_later": F.col("ending_here")}
    spans = with_running_extrema(
        boundaries, ["source", "key_id"], "page", preceding, following
    ).selectExpr(
        "source",
        "key_id",
        "coalesce(previous, 1) + 1 AS page",
        "page AS last_page",
        "least(ending_here, ending_later) AS announced_seq",
        "answered_seq",
    )
    return spans.filter(F.col("announced_seq").isNotNull())


def get_open_spans(request_log: DataFrame) -> DataFrame:
    """Return the retries and the announced pages that have no response, as non-overlapping spans.

    Each span includes its ``reason``, its ``attempt`` number and the ``arrival_seq`` that queued it.
    """
    retries = get_failed_jobs(request_log).selectExpr(
        *JOB, "page AS last_page", "'retry' AS reason", "arrival_seq", "attempt"
    )
    last_unfetched = "last_page - int(answered_seq IS NOT NULL) AS last_page"
    unfetched = _get_announced_spans(request_log).selectExpr(
        *JOB, last_unfetched, "'next_page'", "announced_seq", "1L"
    )
    return retries.union(unfetched.filter("page <= last_page"))


def compute_job_deltas(request_log: DataFrame) -> DataFrame:
    """Return ``jobs_left`` deltas that sum, per ``source`` and ``arrival_seq``, to that response's change in open jobs.

    A page opens when it is announced and closes on its first response, or immediately if it already has one. A retry
    is open from a failure until the job's next response.
    """
    opened = F.struct(
        F.col("announced_seq").alias("arrival_seq"), span_length().alias("jobs_left")
    )
    n_closed = F.col("answered_seq").isNotNull().cast("bigint")
    closed = F.struct(
        F.greatest("announced_seq", "answered_seq").alias("arrival_seq"),
        (-n_closed).alias("jobs_left"),
    )
    page_deltas = _get_announced_spans(request_log).select(
        "source", F.inline(F.array(opened, closed))
    )

    is_failure = F.col("route") == "retry"
    preceding = {
        "previous": F.col("arrival_seq"),
        "previous_failure": F.when(is_failure, F.col("arrival_seq")),
    }
    was_open = F.coalesce(F.col("previous") == F.col("previous_failure"), F.lit(False))
    attempts = with_running_extrema(
        request_log.select(*JOB, "arrival_seq", "route"), JOB, "arrival_seq", preceding
    )
    return page_deltas.union(
        attempts.select(
            "source", "arrival_seq", is_failure.cast("bigint") - was_open.cast("bigint")
        )
    )


def count_jobs(spans: DataFrame) -> Counter:
    """Count the jobs per source."""
    totals = (
        spans.groupBy("source").agg(F.sum(span_length().cast(WIDE_INTEGER))).collect()
    )
    return Counter({source: int(n_jobs) for source, n_jobs in totals})


def get_overflow_spans(spans: DataFrame) -> DataFrame:
    """Return the parts of the spans beyond ``MAX_PAGE``, the highest page number a response can have."""
    return spans.withColumn("page", F.greatest("page", F.lit(MAX_PAGE + 1))).filter(
        "page <= last_page"
    )


def explode_spans(spans: DataFrame) -> DataFrame:
    """Return one row per job, with a 32-bit ``page`` as in the responses. Omits :func:`get_overflow_spans` pages."""
    clipped = spans.withColumn(
        "last_page", F.least("last_page", F.lit(MAX_PAGE))
    ).filter("page <= last_page")
    return explode_page_spans(clipped).withColumn("page", F.col("page").cast("int"))


def get_completed_jobs(request_log: DataFrame) -> DataFrame:
    """Return the jobs whose latest response needs no retry, with that response's columns and ``n_responses``."""
    response = F.struct("arrival_seq", *request_log.drop(*JOB, "arrival_seq").columns)
    per_job = request_log.groupBy(*JOB).agg(
        F.max(response).alias("last"), F.count("*").alias("n_responses")
    )
    return per_job.select(*JOB, "last.*", "n_responses").filter(
        F.col("route") != "retry"
    )


def diff_spans(old_spans: DataFrame, new_spans: DataFrame) -> DataFrame:
    """Return the new and changed open spans, plus those that are no longer open, flagged as ``deleted``.

    ``is_queued`` distinguishes newly queued spans from the remainders of existing spans that responses have split.
    """
    state = F.struct(*new_spans.drop(*JOB).columns)
    combined = old_spans.select(*JOB, state.alias("old")).unionByName(
        new_spans.select(*JOB, state.alias("new")), True
    )
    compared = combined.groupBy(*JOB).agg(
        F.max("old").alias("old"), F.max("new").alias("new")
    )
    changed = compared.filter("old IS DISTINCT FROM new").select(
        *JOB, "new.*", F.col("new").isNull().alias("deleted")
    )
    previously_queued = old_spans.selectExpr(
        "source", "arrival_seq", "true AS is_known"
    ).distinct()
    flagged = changed.join(previously_queued, ["source", "arrival_seq"], "left")
    return flagged.selectExpr(
        *changed.columns, "NOT deleted AND is_known IS NULL AS is_queued"
    )
