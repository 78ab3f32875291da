"""Run the comment and rank loaders as one stream, with running totals of rows stored and fetch jobs remaining.

Each micro-batch appends one row per response to ``crawl_backlog``, holding its crawl's running totals at that response.
A batch computes per-response deltas and accumulates them on top of the totals in the previous batch's report. The
report is written last, so a batch that is retried after a failure starts from the same totals.
"""

from __future__ import annotations

from decimal import Decimal
from functools import partial, reduce
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tunemill.operators import worklists
from tunemill.operators.ordering import running_sums
from tunemill.operators.responses import COMMENTS, RANKS, ResponseSpec
from tunemill.plans.loads import (
    TARGET_TABLES,
    load_responses,
    get_related_requests,
    worklist,
)
from tunemill.scratch import Workspace
from tunemill.sources.schemas import INPUT_TABLES
from tunemill.sources.store import BACKLOG_COUNTS, Store
from tunemill.sources.tables import DataDir
from tunemill.streaming.landing import Landing, backfill

BACKLOG_TABLE = "crawl_backlog"
_KINDS = (COMMENTS, RANKS)
_RESPONSE_KEY = ["source", "arrival_seq"]

# Counts keyed by response type, then by metric name.
Totals = dict[str, dict[str, int]]


def _total(totals: Totals, name: str) -> Column:
    """Return a column that looks up the total ``name`` for each row's ``source``."""
    return F.coalesce(
        *(
            F.when(F.col("source") == source, F.lit(Decimal(counts[name])))
            for source, counts in totals.items()
        )
    )


def _compute_count_deltas(
    store: Store, new: DataFrame, since: dict[str, int]
) -> DataFrame:
    """Compute each count's delta per response in ``new``. The responses must already be loaded."""
    delta_dfs = [
        new.selectExpr(*_RESPONSE_KEY, "1L AS n_responses"),
        worklists.compute_job_deltas(get_related_requests(store, new)),
    ]
    for source, min_seq in since.items():
        for target_table, count_col in zip(
            TARGET_TABLES[source], ("n_records", "n_entities")
        ):
            delta_dfs.append(
                store.history(target_table, since=min_seq).selectExpr(
                    *_RESPONSE_KEY, f"1L AS {count_col}"
                )
            )
    combined_df = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), delta_dfs
    )
    sum_exprs = (
        (F.sum(name) if name in combined_df.columns else F.lit(0)).alias(name)
        for name in BACKLOG_COUNTS
    )
    return (
        combined_df.groupBy(*_RESPONSE_KEY)
        .agg(*sum_exprs)
        .filter("n_responses IS NOT NULL")
        .fillna(0)
    )


def _append_running_totals(
    store: Store, batch: DataFrame, previous_totals: Totals
) -> Totals:
    """Append running totals for responses not yet counted by a committed batch, and return their summed deltas."""
    with Workspace(store.spark) as workspace:
        min_seqs = {
            spec.name: F.min(F.when(F.col("source") == spec.name, F.col("arrival_seq")))
            for spec in _KINDS
        }
        landed_df, min_seqs = workspace.measured(
            batch.select(*_RESPONSE_KEY, "key_id").distinct(), **min_seqs
        )
        since = {
            source: min_seq
            for source, min_seq in min_seqs.items()
            if min_seq is not None
        }
        earliest_seq = min(since.values(), default=None)
        counted_df = store.history(BACKLOG_TABLE, landed_df, earliest_seq).filter(
            F.col("n_responses") <= _total(previous_totals, "n_responses")
        )
        new_df = landed_df.join(counted_df, _RESPONSE_KEY, "left_anti")

        deltas_df = workspace.table(_compute_count_deltas(store, new_df, since))
        cumulative = running_sums(
            deltas_df, ["arrival_seq"], list(BACKLOG_COUNTS), "source", workspace.table
        )
        total_exprs = {
            name: (F.col(f"{name}_so_far") + _total(previous_totals, name)).cast(
                data_type
            )
            for name, data_type in BACKLOG_COUNTS.items()
        }
        store.append(
            BACKLOG_TABLE, cumulative.rows.withColumns(total_exprs), earliest_seq
        )
    return {
        source: {name: cumulative.totals[source][name] for name in BACKLOG_COUNTS}
        for source in previous_totals
    }


def _get_remaining_work(landing: Landing) -> dict[str, Any]:
    """Count the pending jobs and the landed but not yet loaded responses, per response type."""
    store = landing.store
    landed_dfs = (
        landing.landed(spec).select(F.lit(spec.name).alias("source"), "arrival_seq")
        for spec in _KINDS
    )
    unloaded_df = (
        reduce(DataFrame.union, landed_dfs)
        .distinct()
        .join(store.history(BACKLOG_TABLE), _RESPONSE_KEY, "left_anti")
    )
    unloaded_counts = dict(unloaded_df.groupBy("source").count().collect())
    job_counts = worklists.count_jobs(worklist(store).read())
    return {
        spec.name: {
            "jobs_left": job_counts[spec.name],
            "not_loaded": unloaded_counts.get(spec.name, 0),
        }
        for spec in _KINDS
    }


def start_crawl_backlog(landing: Landing) -> StreamingQuery:
    """Start a stream that loads comment pages and ranks as they land, tracking rows stored and jobs remaining.

    Each micro-batch reports its deltas (``added``) and running ``totals``. The shutdown report lists remaining work.
    """
    store = landing.store

    def read_labeled_stream(spec: ResponseSpec) -> DataFrame:
        return landing.stream(spec).withColumns(
            {"source": F.lit(spec.name), "key_id": F.col(spec.key)}
        )

    def process_batch(batch: DataFrame) -> dict[str, Totals]:
        response_dfs = (
            batch.filter(F.col("source") == spec.name).select(*INPUT_TABLES[spec.table])
            for spec in _KINDS
        )
        load_responses(store, *zip(response_dfs, _KINDS))
        zero_totals = {spec.name: dict.fromkeys(BACKLOG_COUNTS, 0) for spec in _KINDS}
        previous_totals = (
            landing.batches(BACKLOG_TABLE).last().get("totals", zero_totals)
        )
        deltas = _append_running_totals(store, batch, previous_totals)
        totals = {
            source: {name: counts[name] + deltas[source][name] for name in counts}
            for source, counts in previous_totals.items()
        }
        return {"added": deltas, "totals": totals}

    landing.at_stop[BACKLOG_TABLE] = partial(_get_remaining_work, landing)
    return landing.start(
        BACKLOG_TABLE,
        read_labeled_stream(COMMENTS).unionByName(read_labeled_stream(RANKS), True),
        process_batch,
    )


def stream_crawl_backlog(
    spark: SparkSession, data_dir: DataDir, out_dir: str | None = None
) -> DataFrame:
    """Run both loaders as a stream and return the running totals of rows stored and jobs remaining at each response.

    ``n_records`` counts comments or scores, and ``n_entities`` counts users or songs.
    """
    store = Store(spark, data_dir, out_dir)
    backfill(store, data_dir, _KINDS, start_crawl_backlog)
    backlog_df = store.appended(BACKLOG_TABLE).withColumnRenamed("source", "kind")
    return backlog_df.withColumn("jobs_left", F.col("jobs_left").cast("bigint"))
