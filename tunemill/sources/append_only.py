"""An append-only table whose per-batch cost is independent of the number of previous appends.

Each append writes a ``load=N`` partition, so the table can be read as plain Parquet. Loads are also compacted into a
few indexed runs (:mod:`tunemill.sources.key_index`), each over twice as large as all smaller runs combined, which keeps
write amplification logarithmic. A small manifest lists the runs and uncompacted loads, with their row counts and serial
column maxima. Each batch reads the manifest instead of listing folders or scanning for the maximum id.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import asdict, replace
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tunemill.scratch import write_with_metrics
from tunemill.sources import folders, key_index
from tunemill.sources.key_index import TablePart, LookupKeys

MAX_PARTS = 16

# Spark's readers skip underscore-prefixed names, so reading the table's folder directly returns each row once.
_RUNS, _MANIFESTS = "_runs", "_manifests"
_LOAD_PREFIX = "load="


def is_append_only_table(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is empty or was written only by an :class:`AppendOnlyTable`."""
    if folders.exists(spark, folders.join_path(path, _MANIFESTS)):
        return True
    return all(name.startswith(_LOAD_PREFIX) for name in folders.entries(spark, path))


class AppendOnlyTable:
    """A single-writer table indexed by ``key`` and compacted into at most ``max_parts`` folders.

    ``serial_columns`` are integer columns whose maxima are tracked in the manifest. If ``eager`` is set, each load is
    indexed immediately. Otherwise indexing is deferred until further loads make it worthwhile, so a single bulk load
    has no indexing overhead.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        columns: Mapping[str, str],
        key: str,
        serial_columns: Sequence[str] = (),
        max_parts: int = MAX_PARTS,
        eager: bool = False,
    ):
        self.spark = spark
        self.path = path
        self.columns = columns
        self.key = key
        self._max_parts = max(max_parts, 1)
        self._eager = eager
        self._serials = serial_columns
        self._manifests = folders.NumberedEntries(
            spark, folders.join_path(path, _MANIFESTS), suffix=".json"
        )

    def read(
        self, lookup_keys: LookupKeys | None = None, **min_values: int | None
    ) -> DataFrame:
        """Read rows whose serial columns are at least ``min_values``. Rows not in ``lookup_keys`` may be pruned."""
        bounds = {
            name: bound for name, bound in min_values.items() if bound is not None
        }

        def can_prune(part: TablePart) -> bool:
            return any(
                part.greatest.get(name) is not None
                and part.greatest[name] < bounds[name]
                for name in bounds
            )

        df = self._scan(
            [part for part in self._state()[0] if not can_prune(part)], lookup_keys
        )
        for name, bound in bounds.items():
            df = df.filter(F.col(name) >= bound)
        return df

    def greatest(self, serial_column: str) -> int | None:
        """Return the maximum value of a serial column, or None if the table is empty."""
        return _get_max_serial(
            [self._measured(part) for part in self._state()[0]], serial_column
        )

    def append(
        self, df: DataFrame, **aggregates: Column
    ) -> tuple[DataFrame, dict[str, Any]]:
        """Append ``df`` as the next load. Return the written rows with their ``n_rows`` and ``aggregates`` metrics."""
        parts, last_load = self._state()
        # Appending to a shared folder would also commit any task output left there by a killed job.
        name = f"{_LOAD_PREFIX}{last_load + 1}"
        path = folders.join_path(self.path, name)
        written_df, metrics = write_with_metrics(
            df.select(*self.columns), path, **self._measures(), **aggregates
        )
        parts = [
            part
            for part in (*map(self._measured, parts), self._part(name, metrics))
            if part.n_rows
        ]
        if parts_to_merge := self._to_merge(parts):
            parts = [part for part in parts if part not in parts_to_merge] + [
                self._merged(parts_to_merge, last_load + 1)
            ]
        manifest = {"last_load": last_load + 1, "parts": list(map(asdict, parts))}
        folders.write_json(
            self.spark, self._manifests.folder, self._manifests.next_name(), manifest
        )
        return written_df, metrics

    def _state(self) -> tuple[list[TablePart], int]:
        """Return the parts and last load number, including any data from loads interrupted before their manifest."""
        if not (manifest_number := self._manifests.last()):
            names = folders.entries(self.spark, self.path)
            return [TablePart(name) for name in names], folders.NumberedEntries(
                self.spark, self.path, _LOAD_PREFIX
            ).last()
        manifest = folders.read_json(self.spark, self._manifests.path(manifest_number))
        parts = [TablePart(**part) for part in manifest["parts"]]
        last_load = manifest["last_load"]
        while folders.exists(
            self.spark,
            folders.join_path(self.path, name := f"{_LOAD_PREFIX}{last_load + 1}"),
        ):
            parts.append(TablePart(name))
            last_load += 1
        return parts, last_load

    def _scan(
        self, parts: Sequence[TablePart], lookup_keys: LookupKeys | None = None
    ) -> DataFrame:
        return key_index.read_candidate_rows(
            self.spark, self.path, parts, self.columns, lookup_keys
        )

    def _measures(self) -> dict[str, Column]:
        return {
            "n_rows": F.count("*"),
            **{column: F.max(column) for column in self._serials},
        }

    def _part(self, name: str, metrics: Mapping[str, Any]) -> TablePart:
        return TablePart(
            name,
            metrics["n_rows"],
            {column: metrics[column] for column in self._serials},
        )

    def _measured(self, part: TablePart) -> TablePart:
        if part.n_rows is not None:
            return part
        agg_exprs = (column.alias(name) for name, column in self._measures().items())
        return self._part(
            part.name, self._scan([part]).agg(*agg_exprs).first().asDict()
        )

    def _to_merge(self, parts: list[TablePart]) -> list[TablePart]:
        """Select the parts to compact: loads due for indexing, plus undersized runs if there are too many parts."""
        loads = [part for part in parts if part.bucket_bits is None]
        if len(parts) <= self._max_parts:
            exceeds_index_threshold = (
                len(loads) > 1 and _n_rows(loads) > key_index.SMALL_TABLE_ROWS
            )
            return loads if self._eager or exceeds_index_threshold else []
        ordered = (
            sorted(
                (part for part in parts if part not in loads),
                key=lambda run: -run.n_rows,
            )
            + loads
        )
        max_retained_runs = min(len(parts) - len(loads), self._max_parts - 1)
        undersized_indices = (
            i
            for i in range(max_retained_runs)
            if ordered[i].n_rows <= 2 * _n_rows(ordered[i + 1 :])
        )
        return ordered[next(undersized_indices, max_retained_runs) :]

    def _merged(self, parts: list[TablePart], last_load: int) -> TablePart:
        name = folders.join_path(_RUNS, f"at-{last_load}")
        run = key_index.write_indexed(
            self._scan(parts), _n_rows(parts), self.key, self.path, name
        )
        return replace(
            run,
            greatest={
                column: _get_max_serial(parts, column) for column in self._serials
            },
        )


def _n_rows(parts: Sequence[TablePart]) -> int:
    return sum(part.n_rows for part in parts)


def _get_max_serial(parts: Sequence[TablePart], column: str) -> int | None:
    return max(
        (part.greatest[column] for part in parts if part.greatest[column] is not None),
        default=None,
    )
