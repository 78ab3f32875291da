"""A stored table with secondary indexes for point lookups by song, user or comment."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunemill.operators.skew import HotKeys, salted_join
from tunemill.scratch import Workspace
from tunemill.session import run_concurrently
from tunemill.sources.append_only import AppendOnlyTable
from tunemill.sources.key_index import LookupKeys, count_scanned_rows
from tunemill.sources.schemas import INPUT_TABLES
from tunemill.sources.tables import table_path


@dataclass(frozen=True)
class LookupResult:
    """A lookup's ``rows``, with counts of distinct keys requested and found, and of index and table rows scanned."""

    rows: DataFrame
    keys_asked: int
    keys_found: int
    rows_read: int


class IndexedTable:
    """A table keyed by ``id``, with a secondary index mapping each column in ``keys`` to ``id``.

    The table and its indexes are appended to independently, each skipping the ids it already contains. Appends are
    therefore idempotent, and one interrupted at any point can be completed by retrying it.
    """

    def __init__(
        self, spark: SparkSession, folder: str, name: str, keys: Sequence[str]
    ):
        def open_table(key: str, table_name: str, *columns: str) -> AppendOnlyTable:
            column_types = {column: INPUT_TABLES[name][column] for column in columns}
            return AppendOnlyTable(
                spark,
                table_path(folder, table_name),
                column_types,
                key,
                ["id"],
                eager=True,
            )

        self._rows = open_table("id", name, *INPUT_TABLES[name])
        self._indexes = {
            key: open_table(key, f"{name}_by_{key}", key, "id") for key in keys
        }

    def append(self, df: DataFrame) -> None:
        """Append and index the rows whose ``id`` is new. Null keys are not indexed."""
        min_id = df.agg(F.min("id")).first()[0]

        def append_new_rows(table: AppendOnlyTable) -> None:
            incoming_df = df.select(*table.columns).filter(F.col(table.key).isNotNull())
            existing_df = table.read(LookupKeys(incoming_df, table.key), id=min_id)
            table.append(incoming_df.join(existing_df, "id", "left_anti"))

        if min_id is not None:
            run_concurrently(
                df.sparkSession,
                *(
                    partial(append_new_rows, table)
                    for table in (self._rows, *self._indexes.values())
                ),
            )

    def lookup(self, key: str, keys_df: DataFrame) -> LookupResult:
        """Return all stored rows whose ``key`` is in ``keys_df``, plus a null-padded row per unmatched non-null key.

        The index resolves keys to ids, and only the table pages containing those ids are read. While an append is
        incomplete, a row is visible only once it is in both the table and this index.
        """
        with Workspace(keys_df.sparkSession) as workspace:
            requested_df, n_requested = workspace.counted(
                keys_df.select(key).dropna().distinct()
            )
            index_df = self._indexes[key].read(LookupKeys(requested_df, key))
            n_index_rows_read = count_scanned_rows(index_df)
            hot_keys = HotKeys.of(index_df, key, n_index_rows_read)
            index_hits_df = workspace.table(
                salted_join(index_df, requested_df, key, "left_semi", hot_keys)
            )

            candidates_df = self._rows.read(LookupKeys(index_hits_df, "id"))
            matched_df = workspace.table(
                candidates_df.join(index_hits_df.select("id"), "id", "left_semi")
            )
            unmatched_df, n_unmatched = workspace.counted(
                requested_df.join(matched_df.select(key).distinct(), key, "left_anti")
            )
            result_df = workspace.keep(matched_df).unionByName(
                workspace.keep(unmatched_df), allowMissingColumns=True
            )
            return LookupResult(
                result_df,
                n_requested,
                n_requested - n_unmatched,
                n_index_rows_read + count_scanned_rows(candidates_df),
            )
