"""The crawl's append-only tables: the input data plus the rows appended by later loads.

Every appended row carries lineage columns, and an append skips rows whose lineage is already in the
table. Each append is therefore idempotent, and a load that was interrupted at any point, even with
only some of its files written, can be completed by rerunning it.

A small batch scans only a fraction of a large table. Appended rows are stored in indexed parts
(:mod:`tunemill.sources.append_only`), and the keys of an external input table are indexed once, under
``indexes`` in the output directory.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunemill.sources import folders
from tunemill.sources.append_only import (
    MAX_PARTS,
    AppendOnlyTable,
    is_append_only_table,
)
from tunemill.sources.key_index import LazyIndex, LookupKeys
from tunemill.sources.outputs import Outputs
from tunemill.sources.schemas import INPUT_TABLES, NATURAL_KEYS, STORED_COLUMNS
from tunemill.sources.tables import (
    DataDir,
    to_folder_list,
    find_table_paths,
    read_paths,
    union_tables,
    table_path,
)

# ``source`` is a response type or a queue name, and ``arrival_seq`` is the sequence number within that source.
_DELIVERY_COLUMNS = {"source": "string", "arrival_seq": "bigint"}
# A listening rank is stored once per category; ``copy`` distinguishes these rows.
_ELEMENT_COLUMNS = {**_DELIVERY_COLUMNS, "copy": "int", "position": "int"}
_REQUEST_COLUMNS = {
    **_DELIVERY_COLUMNS,
    "key_id": "bigint",
    "page": "int",
    "reason": "string",
    "route": "string",
}

INSERT_ORDER = list(_ELEMENT_COLUMNS)

# ``jobs_left`` is a decimal because a few bogus totals can overflow a bigint, which must not fail the stream.
BACKLOG_COUNTS = {
    "n_responses": "bigint",
    "n_records": "bigint",
    "n_entities": "bigint",
    "jobs_left": "decimal(38, 0)",
}

APPENDED_COLUMNS = {
    **{name: {**INPUT_TABLES[name], **_ELEMENT_COLUMNS} for name in STORED_COLUMNS},
    "fetch_log": {**_REQUEST_COLUMNS, "total": "bigint", "fetched_at": "timestamp_ntz"},
    "unusable_responses": {**_REQUEST_COLUMNS, "status": "int", "body": "string"},
    "skipped_messages": {**_DELIVERY_COLUMNS, "reason": "string", "message": "string"},
    "fetch_outcomes": {
        **_DELIVERY_COLUMNS,
        "hour_start": "timestamp_ntz",
        "outcome": "string",
    },
    "queued_users": {
        **_DELIVERY_COLUMNS,
        "user_id": "bigint",
        "song_id": "bigint",
        "fetched_at": "timestamp_ntz",
    },
    "crawl_backlog": {**_DELIVERY_COLUMNS, **BACKLOG_COUNTS},
}

_LINEAGE_COLUMNS = {
    **dict.fromkeys(APPENDED_COLUMNS, list(_DELIVERY_COLUMNS)),
    **dict.fromkeys(STORED_COLUMNS, INSERT_ORDER),
    "queued_users": [*_DELIVERY_COLUMNS, "user_id"],
}

# Key columns used to look up existing rows. Each table is indexed by its first key column.
KEY_COLUMNS = {
    **dict.fromkeys(APPENDED_COLUMNS, ["arrival_seq"]),
    **{name: [key] for name, key in NATURAL_KEYS.items()},
    "user_song_relation": ["user_id", "song_id", "category"],
    "queued_users": ["user_id"],
    "fetch_log": ["key_id"],
    "fetch_outcomes": ["hour_start"],
}


class _InputTable:
    """An externally written stored table. Its row count, max id and key index are computed once and cached on disk.

    The cache is keyed by a fingerprint of the table's files, so a job that starts after the table changed rebuilds it.
    """

    def __init__(self, outputs: Outputs, name: str, path: str):
        self._outputs = outputs
        self._name = name
        self._path = path

    def read(self) -> DataFrame:
        return read_paths(self._outputs.spark, [self._path], INPUT_TABLES[self._name])

    @cached_property
    def _folder(self) -> str:
        fingerprint = repr(
            (self._path, folders.get_fingerprint(self._outputs.spark, self._path))
        )
        return self._outputs.path(
            "indexes", self._name, hashlib.sha256(fingerprint.encode()).hexdigest()[:16]
        )

    @cached_property
    def _figures(self) -> dict[str, int | None]:
        spark = self._outputs.spark
        stats_file = "figures.json"
        if not folders.exists(spark, folders.join_path(self._folder, stats_file)):
            stats = (
                self.read()
                .selectExpr("count(*) AS n_rows", "max(id) AS id")
                .first()
                .asDict()
            )
            folders.write_json(spark, self._folder, stats_file, stats)
        return folders.read_json(spark, folders.join_path(self._folder, stats_file))

    @cached_property
    def keys(self) -> LazyIndex:
        key_cols = KEY_COLUMNS[self._name]
        return LazyIndex(
            self.read().select(*key_cols),
            key_cols[0],
            self._folder,
            self._figures["n_rows"],
        )

    def greatest(self, column: str) -> int | None:
        return self._figures[column]


class Store:
    """Reads from the input directories and appends under the output directory. Supports one writer at a time.

    Externally written input tables must not change while a store is in use.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: DataDir,
        out_dir: str | None = None,
        max_parts: int = MAX_PARTS,
    ):
        for folder in to_folder_list(data_dir):
            if not folders.exists(spark, folder):
                raise FileNotFoundError(f"No input folder {folder}")
        self.spark = spark
        self.outputs = Outputs(spark, out_dir)
        self._folders = [*to_folder_list(data_dir), self.outputs.folder]
        self._max_parts = max_parts
        self._opened: dict[str, AppendOnlyTable | _InputTable] = {}

    def table(self, name: str) -> DataFrame:
        """Read a stored table, including appended rows. The result is empty before the initial load."""
        return union_tables(
            self.spark,
            [table.read() for table in self._tables(name)],
            INPUT_TABLES[name],
        )

    def keys(self, name: str, near: DataFrame) -> DataFrame:
        """Read a stored table's ``KEY_COLUMNS`` for at least the rows whose first key occurs in the batch ``near``."""
        key_cols = KEY_COLUMNS[name]
        lookup_keys = LookupKeys(
            near.filter(F.col(key_cols[0]).isNotNull()), key_cols[0]
        )
        candidate_dfs = [
            (
                table.keys.near(lookup_keys)
                if isinstance(table, _InputTable)
                else table.read(lookup_keys)
            )
            for table in self._tables(name)
        ]
        return union_tables(
            self.spark,
            candidate_dfs,
            {column: INPUT_TABLES[name][column] for column in key_cols},
        )

    def history(
        self, name: str, near: DataFrame | None = None, since: int | None = None
    ) -> DataFrame:
        """Read appended rows with lineage columns, from this output directory and earlier ones passed as input.

        If ``near`` is given, rows whose key does not occur in that batch may be pruned. ``since`` is the minimum
        ``arrival_seq`` to read.
        """
        lookup_keys = None if near is None else LookupKeys(near, KEY_COLUMNS[name][0])
        tables = [
            table for table in self._tables(name) if isinstance(table, AppendOnlyTable)
        ]
        return union_tables(
            self.spark,
            [table.read(lookup_keys, arrival_seq=since) for table in tables],
            APPENDED_COLUMNS[name],
        )

    def appended(self, name: str) -> DataFrame:
        """Read appended rows with lineage columns, from this output directory only."""
        return self._own(name).read()

    def inserted(self, name: str) -> DataFrame:
        """Read the rows added to a stored table in this output directory, without surrogate keys or lineage columns."""
        return self.appended(name).select(*STORED_COLUMNS[name])

    def append(self, name: str, df: DataFrame, since: int | None = None) -> None:
        """Append the rows not already present. Stored tables are assigned surrogate keys in insert order.

        ``since`` is a lower bound on the rows' ``arrival_seq``; if given, the duplicate check skips older loads.
        """
        target_table = self._own(name)
        new_df = df.join(
            self.history(name, df, since), _LINEAGE_COLUMNS[name], "left_anti"
        )
        if name not in STORED_COLUMNS:
            target_table.append(new_df.hint("rebalance"))
            return
        max_ids = (table.greatest("id") for table in self._tables(name))
        max_id = max((value for value in max_ids if value is not None), default=0)
        target_table.append(
            new_df.orderBy(*INSERT_ORDER).withColumn(
                "id", max_id + 1 + F.monotonically_increasing_id()
            )
        )

    def _open(self, name: str, path: str) -> AppendOnlyTable | _InputTable:
        if path not in self._opened and is_append_only_table(self.spark, path):
            columns = APPENDED_COLUMNS[name]
            key = KEY_COLUMNS[name][0]
            sequence_cols = [
                column for column in ("id", "arrival_seq") if column in columns
            ]
            self._opened[path] = AppendOnlyTable(
                self.spark, path, columns, key, sequence_cols, self._max_parts
            )
        return self._opened.setdefault(path, _InputTable(self.outputs, name, path))

    def _tables(self, name: str) -> Sequence[AppendOnlyTable | _InputTable]:
        return [
            self._open(name, path)
            for path in find_table_paths(self.spark, self._folders, name)
        ]

    def _own(self, name: str) -> AppendOnlyTable:
        path = folders.qualify_path(self.spark, table_path(self.outputs.folder, name))
        if not isinstance(table := self._open(name, path), AppendOnlyTable):
            raise ValueError(
                f"{path} was not written by a load; choose another output folder."
            )
        return table
