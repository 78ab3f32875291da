"""Neighborhood votes on the missing cells of a sparse matrix, weighted by positive correlation between rows.

Each row that queries a column is compared with every row that has a value in it, so a popular column yields a
quadratic number of votes. Votes are therefore computed in tiles (:mod:`tunemill.operators.tiles`): a tile correlates
a block of one column's query rows with a block of its candidate neighbors and emits one partial sum per query row.
Only row pairs that involve a long row are ever shuffled or written.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunemill.operators.crowds import split_by_count
from tunemill.operators.meetings import (
    symmetrize_pairs,
    canonicalize_pairs,
    meetings,
    cooccurrences_for_pairs,
)
from tunemill.operators.similarity import CORRELATION_SUMS, pearson_from_sums
from tunemill.operators.skew import salted_join
from tunemill.operators.tiles import (
    LONG_ROW_THRESHOLD,
    TILE_SIZE,
    TileOverlap,
    map_tiles,
    pack_rows,
)
from tunemill.scratch import materialize

_VOTE_TOTALS_SCHEMA = (
    "row_id bigint, col_id bigint, weighted double, weight double, n_voters bigint"
)


def compute_correlation_votes(
    cells: DataFrame,
    query_cells: DataFrame,
    tile_size: int = TILE_SIZE,
    long_row: int = LONG_ROW_THRESHOLD,
) -> DataFrame:
    """Return ``n_voters`` and ``shift`` for each distinct query cell (``row_id``, ``col_id``) that has any voters.

    Voters are the other rows that have a value in the column and a positive Pearson correlation with the query row
    over their shared columns. ``shift`` is the correlation-weighted average of their deviations from their own means.
    """
    short_rows, long_rows, n_long = split_by_count(cells, "row_id", long_row)
    partial_sums = _compute_tiled_votes(
        materialize(pack_rows(short_rows)), query_cells, tile_size
    )
    if n_long:
        partial_sums = partial_sums.union(
            _compute_long_row_votes(long_rows, short_rows.union(long_rows), query_cells)
        )
    shift = (F.sum("weighted") / F.sum("weight")).alias("shift")
    return partial_sums.groupBy("row_id", "col_id").agg(
        F.sum("n_voters").alias("n_voters"), shift
    )


def _compute_tiled_votes(
    packed_rows: DataFrame, query_cells: DataFrame, tile_size: int
) -> DataFrame:
    def aggregate_tile(
        col_id: int, queries: pa.StructArray, candidates: pa.StructArray
    ) -> dict[str, np.ndarray]:
        overlap = TileOverlap(queries, candidates)
        row_ids = queries.field("row_id").to_numpy()
        n_shared = overlap.sums(0, 0)
        sum_x = overlap.sums(1, 0)
        sum_y = overlap.sums(0, 1)
        covariances = n_shared * overlap.sums(1, 1) - sum_x * sum_y
        variances = (n_shared * overlap.sums(2, 0) - sum_x**2) * (
            n_shared * overlap.sums(0, 2) - sum_y**2
        )
        is_voter = (
            (covariances > 0)
            & (variances > 0)
            & (row_ids[:, None] != candidates.field("row_id").to_numpy())
        )
        weights = np.zeros(is_voter.shape)
        weights[is_voter] = covariances[is_voter] / np.sqrt(variances[is_voter])
        rows_with_votes = np.flatnonzero(is_voter.any(axis=1))
        return {
            "row_id": row_ids[rows_with_votes],
            "col_id": np.full(len(rows_with_votes), col_id, np.int64),
            "weighted": weights[rows_with_votes]
            @ candidates.field("departure").to_numpy(),
            "weight": weights[rows_with_votes].sum(axis=1),
            "n_voters": is_voter[rows_with_votes].sum(axis=1),
        }

    queries = salted_join(query_cells.select("row_id", "col_id"), packed_rows, "row_id")
    with_means = packed_rows.selectExpr(
        "*",
        "aggregate(cells, 0D, (sum, cell) -> sum + cell.value) / size(cells) AS mean",
    )
    candidates = with_means.select("*", F.inline("cells")).selectExpr(
        *queries.columns, "value - mean AS departure"
    )
    return map_tiles(
        queries, candidates, "col_id", aggregate_tile, _VOTE_TOTALS_SCHEMA, tile_size
    ).rows


def _compute_long_row_votes(
    long_rows: DataFrame, cells: DataFrame, query_cells: DataFrame
) -> DataFrame:
    """Return the individual votes received or cast by long rows. Each long row joins with each cell at most once."""
    sums = CORRELATION_SUMS.over(meetings(long_rows, cells))
    correlated = canonicalize_pairs(
        sums.select("a", "b", pearson_from_sums().alias("weight"))
    ).filter("weight > 0")
    means = cells.groupBy("row_id").agg(F.avg("value").alias("mean"))
    deviations = salted_join(cells, means, "row_id").selectExpr(
        "row_id", "col_id", "value - mean AS value"
    )
    queries = query_cells.selectExpr("row_id", "col_id", "0D AS value")
    votes = cooccurrences_for_pairs(
        symmetrize_pairs(correlated.dropDuplicates(["a", "b"])),
        queries,
        materialize(deviations),
    )
    return votes.selectExpr("a", "col_id", "weight * y", "weight", "1L")
