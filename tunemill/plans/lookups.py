"""Look up stored rows by key using incrementally maintained indexes."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunemill.operators.ordering import range_partition_id
from tunemill.operators.responses import COMMENTS, arrival_partition_id, usable
from tunemill.scratch import materialize
from tunemill.session import run_concurrently
from tunemill.sources import folders
from tunemill.sources.indexed_table import IndexedTable, LookupResult
from tunemill.sources.outputs import Outputs
from tunemill.sources.tables import DataDir, read_table, table_path

INDEXED_KEYS = {"comment_info": ("comment_id", "song_id"), "user_info": ("user_id",)}
TABLE_OF_KEY = {key: name for name, keys in INDEXED_KEYS.items() for key in keys}
_DISPLAY_COLUMNS = {"comment_info": "content", "user_info": "user_name"}
# SQL expressions that extract the values of each indexed key from a valid comment page.
_LOOKUP_KEY_EXPRS = {
    "comment_id": "elements.commentId",
    "song_id": "array(song_id)",
    "user_id": "elements.user.userId",
}


def get_indexed_table(outputs: Outputs, name: str) -> IndexedTable:
    """Return the indexed copy of the comment or user table in the output folder."""
    return IndexedTable(
        outputs.spark, outputs.path("indexed"), name, INDEXED_KEYS[name]
    )


def lookup_rows(outputs: Outputs, key: str, keys_df: DataFrame) -> LookupResult:
    """Fetch the full rows matching the ``key`` column of ``keys_df``, using the indexes from :func:`stored_key_lookup`.

    Nothing is written to the output folder, so any number of readers can run concurrently with its single writer.
    """
    if not folders.exists(
        outputs.spark, table_path(outputs.path("indexed"), TABLE_OF_KEY[key])
    ):
        raise FileNotFoundError(
            f"No index of {key} in {outputs.path('indexed')}; stored_key_lookup builds it."
        )
    return get_indexed_table(outputs, TABLE_OF_KEY[key]).lookup(
        key, keys_df.select(F.col(key).cast("bigint"))
    )


def _populate_table(table: IndexedTable, stored: DataFrame, n_appends: int) -> None:
    partition_id = range_partition_id(stored, "id", n_appends)
    for append_index in range(n_appends):
        table.append(stored.filter(partition_id == append_index))


def _lookup_batch(
    outputs: Outputs, tables: dict[str, IndexedTable], pages: DataFrame, batch: int
) -> list[DataFrame]:
    """Look up one batch in every index and report the number of keys requested, keys found and rows read."""
    indexes = [(name, key) for name, keys in INDEXED_KEYS.items() for key in keys]
    lookups = run_concurrently(
        outputs.spark,
        *(
            partial(tables[name].lookup, key, pages.select(F.explode(key).alias(key)))
            for name, key in indexes
        ),
    )
    outputs.report(
        "stored_key_lookup",
        batch=batch,
        keys_asked=sum(lookup.keys_asked for lookup in lookups),
        keys_found=sum(lookup.keys_found for lookup in lookups),
        rows_read=sum(lookup.rows_read for lookup in lookups),
    )
    return [
        lookup.rows.select(F.lit(key), key, "id", "create_date", _DISPLAY_COLUMNS[name])
        for (name, key), lookup in zip(indexes, lookups)
    ]


def stored_key_lookup(
    spark: SparkSession,
    data_dir: DataDir,
    out_dir: str | None = None,
    *,
    n_appends: int = 3,
    n_batches: int = 3,
) -> DataFrame:
    """Index the stored comments and users, then look up the song, comment and author ids found in landed pages.

    Each table is loaded in ``n_appends`` appends, skipping rows that an earlier run already indexed.
    The pages are looked up in ``n_batches`` batches and are not stored. Returns every stored row matching a requested
    key, labelled with its index name. An unmatched key yields one row with nulls in the remaining columns.
    """
    outputs = Outputs(spark, out_dir)
    responses = read_table(spark, data_dir, COMMENTS.table)
    tables = {name: get_indexed_table(outputs, name) for name in INDEXED_KEYS}

    def extract_page_keys() -> DataFrame:
        key_cols = (F.expr(expr).alias(key) for key, expr in _LOOKUP_KEY_EXPRS.items())
        batch = arrival_partition_id(responses, n_batches).alias("batch")
        return materialize(
            usable(responses, COMMENTS, repeats=True).select(batch, *key_cols)
        )

    load_tasks = (
        partial(_populate_table, table, read_table(spark, data_dir, name), n_appends)
        for name, table in tables.items()
    )
    pages, *_ = run_concurrently(spark, extract_page_keys, *load_tasks)
    results = [
        rows
        for batch in range(n_batches)
        for rows in _lookup_batch(
            outputs, tables, pages.filter(f"batch = {batch}"), batch
        )
    ]
    combined = reduce(DataFrame.union, results).toDF(
        "index_name", "key_id", "row_id", "create_date", "row_text"
    )
    return combined.distinct()
