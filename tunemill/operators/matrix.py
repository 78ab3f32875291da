"""The sparse user-song matrix: contiguous id indices, coordinate (COO) and compressed sparse row (CSR) formats."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunemill.operators.ordering import NumberedRows, number_rows
from tunemill.operators.skew import HotKeys, salted_join

USER, SONG = "user", "song"

# Maximum number of cells in one segment of a CSR row.
SEGMENT_CELLS = 65_536


def _explode_entity_ids(rows: DataFrame, *extra_columns: str) -> DataFrame:
    ids_by_kind = F.create_map(F.lit(USER), "user_id", F.lit(SONG), "song_id")
    return rows.select(
        F.explode(ids_by_kind).alias("kind", "entity_id"), *extra_columns
    )


def index_by_id(rows: DataFrame) -> NumberedRows:
    """Build an index (``kind``, ``entity_id``, ``ix``) that numbers users and songs separately by ascending id."""
    return number_rows(_explode_entity_ids(rows).distinct(), ["entity_id"], kind="kind")


def index_by_appearance(
    rows: DataFrame, order: Sequence[str], known: DataFrame | None = None
) -> NumberedRows:
    """Build an index that numbers users and songs separately by their first occurrence in ``order``.

    If an existing index is passed as ``known``, only new ids are returned and their numbering continues from it.
    """
    first_seen = F.min(order[0] if len(order) == 1 else F.struct(*order))
    entities = (
        _explode_entity_ids(rows, *order)
        .groupBy("kind", "entity_id")
        .agg(first_seen.alias("first"))
    )
    if known is not None:
        entities = entities.join(known, ["kind", "entity_id"], "left_anti")
    numbered = number_rows(entities, ["first"], kind="kind")
    index = numbered.rows.drop("first")
    if known is not None:
        offsets = known.agg(
            *(F.count_if(F.col("kind") == kind).alias(kind) for kind in (USER, SONG))
        ).first()
        index = index.withColumn(
            "ix",
            F.col("ix")
            + F.when(F.col("kind") == USER, offsets[USER]).otherwise(offsets[SONG]),
        )
    return NumberedRows(index, numbered.sizes)


def get_index_entries(index: DataFrame, kind: str) -> DataFrame:
    """Return the index entries of one kind as ``<kind>_id`` and ``<kind>_ix``."""
    return index.filter(F.col("kind") == kind).select(
        F.col("entity_id").alias(f"{kind}_id"), F.col("ix").alias(f"{kind}_ix")
    )


def with_matrix_indices(scores: DataFrame, index: DataFrame) -> DataFrame:
    """Add ``user_ix`` and ``song_ix`` to rows that have a ``user_id`` and a ``song_id``."""
    indexed = scores
    for kind in (SONG, USER):
        join_key = f"{kind}_id"
        indexed = salted_join(
            indexed,
            get_index_entries(index, kind),
            join_key,
            hot=HotKeys.of(scores, join_key),
        )
    return indexed


def to_cells(scores: DataFrame, index: DataFrame) -> DataFrame:
    """Convert scores to COO triples: ``row_ix`` for the user, ``col_ix`` for the song, and ``score``."""
    return with_matrix_indices(scores, index).selectExpr(
        "user_ix AS row_ix", "song_ix AS col_ix", "score"
    )


def coo_to_csr(
    cells: DataFrame, n_rows: int, segment_cells: int = SEGMENT_CELLS
) -> DataFrame:
    """Convert COO triples to CSR format, splitting long rows into segments.

    Each segment has a ``row_ix``, ascending ``col_ixs`` with their ``scores``, and the offsets ``cell_start``
    and ``cell_end`` into the matrix's cells in row-major order. An empty row has one empty segment.
    """
    # A sentinel entry sorts before the cells of each row, so empty rows also get offsets.
    sentinels = cells.sparkSession.range(n_rows).select(F.col("id").alias("row_ix"))
    entries = number_rows(
        cells.unionByName(sentinels, allowMissingColumns=True), ["row_ix", "col_ix"]
    ).rows
    running_cell_count = F.col("ix") - F.col("row_ix")
    cell = F.when(F.col("col_ix").isNotNull(), F.struct("col_ix", "score"))
    segments = entries.groupBy("row_ix", F.floor(F.col("ix") / segment_cells)).agg(
        F.sort_array(F.collect_list(cell)).alias("cells"),
        F.max(running_cell_count).alias("cell_end"),
    )
    return segments.selectExpr(
        "row_ix",
        "cells.col_ix AS col_ixs",
        "cells.score AS scores",
        "cell_end - size(cells) AS cell_start",
        "cell_end",
    )


def csr_to_coo(segments: DataFrame) -> DataFrame:
    """Convert CSR segments to COO triples."""
    cells = F.arrays_zip(
        F.col("col_ixs").alias("col_ix"), F.col("scores").alias("score")
    )
    return segments.select("row_ix", F.inline(cells))


def merge_row_segments(segments: DataFrame) -> DataFrame:
    """Merge segments into one record per row, with ``row_start`` and ``row_end``, for consumers of whole rows."""
    sorted_segments = F.sort_array(
        F.collect_list(F.struct("cell_start", "col_ixs", "scores"))
    )
    return segments.groupBy("row_ix").agg(
        F.flatten(sorted_segments["col_ixs"]).alias("col_ixs"),
        F.flatten(sorted_segments["scores"]).alias("scores"),
        F.min("cell_start").alias("row_start"),
        F.max("cell_end").alias("row_end"),
    )


def collect_sparse_rows(cells: DataFrame) -> DataFrame:
    """Group COO triples into one record per non-empty row, with ascending ``col_ixs`` and their ``scores``."""
    sorted_cells = F.sort_array(F.collect_list(F.struct("col_ix", "score")))
    return cells.groupBy("row_ix").agg(
        sorted_cells["col_ix"].alias("col_ixs"), sorted_cells["score"].alias("scores")
    )
