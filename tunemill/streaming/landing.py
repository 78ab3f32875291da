"""Read landing directories as streams and backfill them from archived response tables.

A landing zone has one directory per response type, such as ``comment_responses``. The fetchers move
completed Parquet files into it in ``arrival_seq`` order.
"""

from __future__ import annotations

import logging
import time
import uuid
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tunemill.operators.responses import ResponseSpec, arrival_partition_id
from tunemill.session import run_concurrently
from tunemill.sources import folders
from tunemill.sources.outputs import Journal, Outputs
from tunemill.sources.schemas import INPUT_TABLES, to_ddl
from tunemill.sources.store import Store
from tunemill.sources.tables import DataDir, read_table

log = logging.getLogger(__name__)

BACKFILL_BATCHES = 3
_HEARTBEAT_INTERVAL_SECONDS = 60

# Moved files keep their modification time, and Spark's default maxFileAge skips files that are over a week old.
_SOURCE_OPTIONS = {"recursiveFileLookup": "true", "maxFileAge": "365000d"}


@dataclass(frozen=True)
class Landing:
    """A landing zone and the store that its streaming queries read from and write to.

    Without a trigger ``interval`` such as '1 minute', a query processes the available files and stops. ``at_stop``
    maps names to callbacks whose metrics :meth:`run` adds to the stop report.
    """

    store: Store
    folder: str
    interval: str | None = None
    max_files_per_batch: int | None = None
    at_stop: dict[str, Callable[[], Mapping[str, Any]]] = field(default_factory=dict)

    def path(self, kind: ResponseSpec) -> str:
        """Return the landing directory for this response type."""
        return folders.join_path(self.folder, kind.table)

    def stream(self, kind: ResponseSpec) -> DataFrame:
        """Read responses of this type as a streaming DataFrame with their declared schema."""
        folders.make_dirs(self.store.spark, self.path(kind))
        reader = self.store.spark.readStream.schema(
            to_ddl(INPUT_TABLES[kind.table])
        ).options(**_SOURCE_OPTIONS)
        if self.max_files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.max_files_per_batch)
        return reader.parquet(self.path(kind))

    def landed(self, kind: ResponseSpec) -> DataFrame:
        """Read all landed responses of this type as a batch DataFrame."""
        reader = self.store.spark.read.schema(to_ddl(INPUT_TABLES[kind.table]))
        return reader.parquet(self.path(kind), recursiveFileLookup=True)

    def batches(self, name: str) -> Journal:
        """Return the journal with one report per completed batch: ``batch_id``, input ``n_rows``, ``seconds``, etc."""
        return self.store.outputs.journal("batches", name)

    def stops(self) -> Journal:
        """Return the journal with one report per termination of a query started by :meth:`run`."""
        return self.store.outputs.journal("stops")

    def start(
        self,
        name: str,
        stream_df: DataFrame,
        batch_handler: Callable[[DataFrame], Mapping[str, Any] | None],
        mode: str = "append",
    ) -> StreamingQuery:
        """Run ``batch_handler`` on each micro-batch, resuming from the checkpoint ``name`` in the output directory.

        Spark replays the last batch after a failure, so ``batch_handler`` must be idempotent. Any metrics it returns
        are added to the batch report. The report is written exactly once, before Spark commits the batch, whereas a
        progress event is emitted after the commit and is lost if the driver dies in between.
        """
        journal = self.batches(name)

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            start_time = time.monotonic()
            query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
                "sql.streaming.queryId"
            )
            batch_key = {"query_id": query_id, "batch_id": batch_id}
            metrics = batch_handler(batch_df) or {}
            if not batch_key.items() <= journal.last().items():
                journal.add(
                    {
                        **batch_key,
                        "n_rows": batch_df.count(),
                        "seconds": time.monotonic() - start_time,
                        **metrics,
                    }
                )

        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        return (
            stream_df.writeStream.outputMode(mode)
            .foreachBatch(process_batch)
            .option("checkpointLocation", self.store.outputs.path("checkpoints", name))
            .trigger(**trigger)
            .start()
        )

    def run(self, start_query: Callable[[Landing], StreamingQuery]) -> None:
        """Run a query until it finishes, fails or is interrupted, logging its progress, then write a stop report."""
        query = start_query(self)
        try:
            while not query.awaitTermination(_HEARTBEAT_INTERVAL_SECONDS):
                log.info(
                    "%s; last trigger: %s",
                    query.status["message"],
                    _get_last_trigger_timing(query),
                )
        finally:
            query.stop()
            report = {
                "query_id": query.id,
                "failed": query.exception() is not None,
                **_get_last_trigger_timing(query),
            }
            report["last_reported"] = _get_last_batch_ids(self.store.outputs)
            self.stops().add(
                report
                | {name: get_metrics() for name, get_metrics in self.at_stop.items()}
            )


def _get_last_trigger_timing(query: StreamingQuery) -> dict[str, Any]:
    """Return Spark's reported durations for the last batch, which include file listing and checkpoint writes."""
    progress = query.lastProgress
    return (
        {}
        if progress is None
        else {"batch_id": progress.batchId, "milliseconds": dict(progress.durationMs)}
    )


def get_stream_status(outputs: Outputs) -> dict[str, dict[str, Any]]:
    """Map each stream name in an output directory to its ``last_batch`` and, if no batch has run since, its ``stop``.

    Only reports are read, so this is safe to call while the streams are running. A killed driver writes no stop report.
    """
    last_stops = {stop["query_id"]: stop for stop in outputs.journal("stops")}

    def get_status(name: str) -> dict[str, Any]:
        last_batch = outputs.journal("batches", name).last()
        stop = last_stops.get(
            folders.read_json(outputs.spark, get_metadata_path(name))["id"], {}
        )
        is_stopped = stop.get("last_reported", {}).get(name) == last_batch.get(
            "batch_id"
        )
        return {
            "last_batch": last_batch or None,
            "stop": stop if stop and is_stopped else None,
        }

    def get_metadata_path(name: str) -> str:
        return outputs.path("checkpoints", name, "metadata")

    return {
        name: get_status(name)
        for name in _list_stream_names(outputs)
        if folders.exists(outputs.spark, get_metadata_path(name))
    }


def _list_stream_names(outputs: Outputs) -> list[str]:
    return folders.entries(outputs.spark, outputs.path("checkpoints"))


def _get_last_batch_ids(outputs: Outputs) -> dict[str, int | None]:
    return {
        name: outputs.journal("batches", name).last().get("batch_id")
        for name in _list_stream_names(outputs)
    }


def backfill(
    store: Store,
    data_dir: DataDir,
    kinds: Sequence[ResponseSpec],
    start_query: Callable[[Landing], StreamingQuery],
    n_batches: int = BACKFILL_BATCHES,
) -> None:
    """Replay archived responses, unchanged, through a streaming job in consecutive ``arrival_seq`` ranges.

    Each range is moved into a landing zone under the output directory, and the job is resumed to process it.
    Responses already landed by an earlier backfill are skipped.
    """
    landing = Landing(store, store.outputs.path("landing"))
    staging = store.outputs.path("landing", f"_staging-{uuid.uuid4().hex}")
    archive_dfs = {
        kind.table: read_table(store.spark, data_dir, kind.table) for kind in kinds
    }
    run_concurrently(
        store.spark,
        *(
            partial(
                _stage_batches,
                archive_dfs[kind.table],
                landing,
                kind,
                staging,
                n_batches,
            )
            for kind in kinds
        ),
    )
    for batch_index in range(n_batches):
        for kind in kinds:
            staged_path = folders.join_path(staging, kind.table, f"batch={batch_index}")
            if folders.exists(store.spark, staged_path):
                folders.move(
                    store.spark,
                    staged_path,
                    folders.join_path(
                        landing.path(kind), f"backfill-{uuid.uuid4().hex}"
                    ),
                )
        landing.run(start_query)


def _stage_batches(
    responses: DataFrame,
    landing: Landing,
    kind: ResponseSpec,
    staging: str,
    n_batches: int,
) -> None:
    if folders.entries(responses.sparkSession, landing.path(kind)):
        responses = responses.join(
            landing.landed(kind).select("arrival_seq").distinct(),
            "arrival_seq",
            "left_anti",
        )
    batched_df = responses.withColumn(
        "batch", arrival_partition_id(responses, n_batches)
    )
    batched_df.write.partitionBy("batch").parquet(
        folders.join_path(staging, kind.table)
    )
