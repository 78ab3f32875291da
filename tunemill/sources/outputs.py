"""Versioned job outputs: exports, worklists, reports and current-state tables.

Nothing is overwritten. Each write goes to the next ``version=N`` directory and is committed once Spark
writes its ``_SUCCESS`` marker, so readers never see partial output and an interrupted run is harmless.
An output directory supports only one writer at a time.
"""

from __future__ import annotations

import json
import logging
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from functools import cached_property, partial, reduce
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tunemill.scratch import new_scratch_path
from tunemill.session import run_concurrently
from tunemill.sources import folders
from tunemill.sources.key_index import LazyIndex, LookupKeys
from tunemill.sources.tables import empty_df, single_row_df

log = logging.getLogger(__name__)

# Marker file for a compacted change set, which supersedes all earlier ones.
_SUMMARY = "_SUMMARY"
# Versions up to this size are never indexed, which avoids counting their rows to decide.
_TINY_BYTES = 2**18


@dataclass(frozen=True)
class VersionedOutput:
    """An output stored as a sequence of numbered versions."""

    spark: SparkSession
    path: str

    @cached_property
    def _series(self) -> folders.NumberedEntries:
        return folders.NumberedEntries(self.spark, self.path, "version=")

    def folder(self, number: int) -> str:
        """Return the path of the given version."""
        return self._series.path(number)

    def _newest_first(self) -> Iterator[int]:
        versions = range(self._series.last(), 0, -1)
        return (
            version
            for version in versions
            if folders.is_complete(self.spark, self.folder(version))
        )

    def complete(self) -> list[int]:
        """Return the committed version numbers, oldest first."""
        return sorted(self._newest_first())

    def since_marked(self, marker: str) -> list[str]:
        """Return committed version paths, newest first, up to and including the latest one containing ``marker``."""
        paths = []
        for version in self._newest_first():
            paths.append(self.folder(version))
            if folders.exists(self.spark, folders.join_path(paths[-1], marker)):
                break
        return paths

    def latest(self) -> int | None:
        """Return the latest committed version number, or None if there is none."""
        return next(self._newest_first(), None)

    def latest_folder(self) -> str:
        """Return the path of the latest committed version."""
        version = self.latest()
        if version is None:
            raise FileNotFoundError(f"No finished version in {self.path}")
        return self.folder(version)

    def next_folder(self) -> str:
        """Return the path for the next version, skipping past any uncommitted ones."""
        return self.folder(self._series.last() + 1)

    def mark_complete(self, folder: str) -> None:
        """Commit a multi-table version by writing its ``_SUCCESS`` marker."""
        folders.write_marker(self.spark, folder, "_SUCCESS")

    def write(
        self,
        rows: DataFrame,
        file_format: str = "parquet",
        partition_by: Sequence[str] = (),
    ) -> DataFrame:
        """Write the next version and return a DataFrame that reads it back."""
        folder = self.next_folder()
        rows.write.format(file_format).partitionBy(*partition_by).save(folder)
        return (
            self.spark.read.format(file_format)
            .schema(rows.schema)
            .load(folder)
            .select(*rows.columns)
        )

    def write_tables(self, tables: Mapping[str, DataFrame]) -> None:
        """Write the next version as several named Parquet tables, committing only after all are written."""
        folder = self.next_folder()
        run_concurrently(
            self.spark,
            *(
                partial(df.write.parquet, folders.join_path(folder, name))
                for name, df in tables.items()
            ),
        )
        self.mark_complete(folder)

    def read(
        self, schema: StructType | str | None = None, file_format: str = "parquet"
    ) -> DataFrame:
        """Read the latest committed version."""
        return self.spark.read.load(self.latest_folder(), file_format, schema)


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table of the current row per key, stored as a base snapshot plus change sets.

    A merge writes only the changed rows. After ``max_change_sets`` merges, the change sets are compacted into one, or
    into a new base if they have reached a quarter of the base's size. A large base or change set is indexed by the
    first key column on its first selective lookup. Key comparisons are null-safe.
    """

    spark: SparkSession
    path: str
    schema: str
    keys: Sequence[str]
    max_change_sets: int = 32
    _versions: dict[str, VersionedOutput] = field(
        default_factory=dict, init=False, repr=False, compare=False
    )
    _indexes: dict[str, LazyIndex | None] = field(
        default_factory=dict, init=False, repr=False, compare=False
    )

    def _versions_of(self, *names: str) -> VersionedOutput:
        path = folders.join_path(self.path, *names)
        return self._versions.setdefault(path, VersionedOutput(self.spark, path))

    @property
    def _bases(self) -> VersionedOutput:
        return self._versions_of("base")

    @property
    def _change_sets(self) -> VersionedOutput:
        return self._versions_of("changes", f"base={self._bases.latest() or 0}")

    def has_base(self) -> bool:
        """Return whether the table has a committed base snapshot."""
        return self._bases.latest() is not None

    def create_if_missing(self, rows: DataFrame) -> KeyedTable:
        """Write ``rows`` as the initial base snapshot, unless one already exists."""
        if not self.has_base():
            self._bases.write(rows)
        return self

    def read(self, lookup_keys: LookupKeys | None = None) -> DataFrame:
        """Read the current rows. Given ``lookup_keys`` for the first key column, other rows may be missing or stale."""
        base_df = empty_df(self.spark, self.schema)
        if self.has_base():
            base_df = self._scan(
                self._bases, [self._bases.latest_folder()], lookup_keys
            ).select(*base_df.columns)
        paths = self._change_sets.since_marked(_SUMMARY)
        if not paths:
            return base_df
        changes_df = self._newest_changes(paths, lookup_keys)
        return _null_safe_join(
            base_df, changes_df.select(*self.keys), "left_anti"
        ).union(changes_df.filter("NOT deleted").select(*base_df.columns))

    def _scan(
        self,
        versions: VersionedOutput,
        paths: Sequence[str],
        lookup_keys: LookupKeys | None,
    ) -> DataFrame:
        reader = self.spark.read.schema(
            f"{self.schema}, deleted boolean, version int"
        ).options(basePath=versions.path)
        if lookup_keys is None:
            return reader.parquet(*paths)
        for path in set(paths).difference(self._indexes):
            self._indexes[path] = None
            if folders.size(self.spark, path) > _TINY_BYTES:
                self._indexes[path] = LazyIndex(
                    reader.parquet(path),
                    self.keys[0],
                    folders.join_path(path, "_index"),
                )
        unindexed_paths = [path for path in paths if self._indexes[path] is None]
        scans = [
            self._indexes[path].near(lookup_keys)
            for path in paths
            if path not in unindexed_paths
        ]
        return reduce(
            DataFrame.union,
            scans + ([reader.parquet(*unindexed_paths)] if unindexed_paths else []),
        )

    def _newest_changes(
        self, paths: Sequence[str], lookup_keys: LookupKeys | None = None
    ) -> DataFrame:
        changes_df = self._scan(self._change_sets, paths, lookup_keys)
        value_struct = F.struct(*changes_df.drop(*self.keys, "version").columns)
        return (
            changes_df.groupBy(*self.keys)
            .agg(F.max_by(value_struct, "version").alias("new"))
            .select(*self.keys, "new.*")
        )

    def rows_matching(self, lookup_df: DataFrame) -> DataFrame:
        """Semi-join the current rows with ``lookup_df`` on all its columns, which must include the first key column."""
        return _null_safe_join(
            self.read(LookupKeys(lookup_df, self.keys[0])),
            lookup_df.distinct(),
            "left_semi",
        )

    def merge(self, changes_df: DataFrame) -> DataFrame:
        """Upsert rows by key, or delete them where the optional ``deleted`` column is true.

        Changes are full rows, so the merge is idempotent. Extra columns are kept in the change
        set as an audit trail. Returns the change set as written.
        """
        if "deleted" not in changes_df.columns:
            changes_df = changes_df.withColumn("deleted", F.lit(False))
        change_sets = self._change_sets
        written_df = change_sets.write(changes_df)
        if len(paths := change_sets.since_marked(_SUMMARY)) >= self.max_change_sets:
            base_bytes = (
                folders.size(self.spark, self._bases.latest_folder())
                if self.has_base()
                else 0
            )
            if 4 * sum(folders.size(self.spark, path) for path in paths) >= base_bytes:
                self._bases.write(self.read().hint("rebalance"))
            else:
                change_sets.write(self._newest_changes(paths))
                folders.write_marker(self.spark, change_sets.latest_folder(), _SUMMARY)
        return written_df


def _null_safe_join(rows: DataFrame, values: DataFrame, how: str) -> DataFrame:
    """Semi- or anti-join on all columns of ``values`` using null-safe equality."""
    conditions = [
        F.col(f"rows.{name}").eqNullSafe(F.col(f"others.{name}"))
        for name in values.columns
    ]
    return rows.alias("rows").join(values.alias("others"), conditions, how)


class Journal:
    """An append-only log of small records (e.g. one per micro-batch), each an atomically written numbered JSON file."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._files = folders.NumberedEntries(spark, folder, suffix=".json")

    def add(self, record: Mapping[str, Any]) -> None:
        """Log a record and append it to the journal."""
        log.info("%s: %s", self._files.folder, json.dumps(record))
        folders.write_json(
            self._spark, self._files.folder, self._files.next_name(), record
        )

    def last(self) -> dict[str, Any]:
        """Return the latest record, or an empty dict if there is none."""
        number = self._files.last()
        return (
            folders.read_json(self._spark, self._files.path(number)) if number else {}
        )

    def __iter__(self) -> Iterator[dict[str, Any]]:
        return (
            folders.read_json(self._spark, self._files.path(i + 1))
            for i in range(self._files.last())
        )


class Outputs:
    """The output folder of a job: ``out_dir``, or else a new folder under ``spark.checkpoint.dir``."""

    def __init__(self, spark: SparkSession, out_dir: str | None = None):
        self.spark = spark
        self.folder = str(out_dir) if out_dir else new_scratch_path(spark, "output")
        self._keyed_tables: dict[str, KeyedTable] = {}
        self._journals: dict[tuple[str, ...], Journal] = {}

    def path(self, *names: str) -> str:
        """Return the path of an entry in the output directory."""
        return folders.join_path(self.folder, *names)

    def versions(self, *names: str) -> VersionedOutput:
        """Return the versioned output with this name."""
        return VersionedOutput(self.spark, self.path(*names))

    def keyed_table(self, name: str, schema: str, keys: Sequence[str]) -> KeyedTable:
        """Return the keyed table with this name."""
        return self._keyed_tables.setdefault(
            name, KeyedTable(self.spark, self.path(name), schema, keys)
        )

    def journal(self, *names: str) -> Journal:
        """Return the journal with this name under ``reports``."""
        return self._journals.setdefault(
            names, Journal(self.spark, self.path("reports", *names))
        )

    def report(self, job: str, **metrics: Any) -> None:
        """Log a job's metrics and write them as JSON under ``reports/<job>``."""
        log.info(
            "%s: %s",
            job,
            ", ".join(f"{name}={value}" for name, value in metrics.items()),
        )
        self.versions("reports", job).write(
            single_row_df(self.spark, **metrics), "json"
        )

    def last_report(self, job: str) -> dict[str, Any]:
        """Return the job's most recently reported metrics."""
        return self.versions("reports", job).read(file_format="json").first().asDict()
