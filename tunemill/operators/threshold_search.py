"""Top-k inner product search using the threshold algorithm over sorted columns (Fagin et al., 2003).

Each column is sorted by descending value and split into blocks of increasing size, and the block maxima are stored.
Each iteration scores a query row, in tiles, against the next block of each of its columns. Any unseen candidate lies
in later blocks, so their maxima give an upper bound on its product, and the row's search terminates once its k-th best
product exceeds that bound. Short columns are exhausted early, and skewed values tighten the bound quickly. Only each
tile's top results are shuffled.
"""

from __future__ import annotations

from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunemill.operators.ordering import number_rows, top_per_group
from tunemill.operators.skew import salted_join
from tunemill.operators.tiles import (
    TILE_SIZE,
    ComparisonResult,
    TileOverlap,
    top_k_in_tile,
    map_tiles,
    pack_rows,
)
from tunemill.scratch import Workspace

FIRST_BLOCK_SIZE = 256
_BLOCK_GROWTH_FACTOR = 2
# Norms are subject to rounding error, so bounds derived from them need this safety margin.
_BOUND_MARGIN = 1 + 1e-9


def top_k_inner_products(
    cells: DataFrame,
    k: int,
    first_block: int = FIRST_BLOCK_SIZE,
    tile_size: int = TILE_SIZE,
) -> ComparisonResult:
    """For each row ``a``, find the ``k`` rows ``b`` with the largest ``product``, ranked by ``place``.

    A row can match itself, and ties go to the smaller id. Values must be positive, and rows short enough to be
    packed. Products are doubles, so integer products are exact up to 2^53.
    """

    def score_tile(
        _: int, queries: pa.StructArray, candidates: pa.StructArray
    ) -> dict[str, np.ndarray]:
        products = TileOverlap(queries, candidates).sums(1, 1)
        candidate_ids = candidates.field("row_id").to_numpy()
        row_idx, col_idx = top_k_in_tile(
            products, candidate_ids, k, queries.field("to_reach").to_numpy()
        )
        return {
            "a": queries.field("row_id").to_numpy()[row_idx],
            "b": candidate_ids[col_idx],
            "product": products[row_idx, col_idx],
        }

    with Workspace(cells.sparkSession) as workspace:
        norm_expr = "sqrt(aggregate(cells, 0D, (sum, cell) -> sum + cell.value * cell.value)) AS length"
        packed_rows = workspace.table(pack_rows(cells).selectExpr("*", norm_expr))
        blocked_cells = workspace.table(_assign_blocks(packed_rows, first_block))
        block_maxima = workspace.table(
            blocked_cells.groupBy("col_id", "block").agg(
                F.max("value").alias("top"),
                F.min_by("row_id", "ix").alias("top_id"),
                F.max("length").alias("longest"),
            )
        )

        active_rows, top_k, n_pairs = (
            packed_rows.withColumn("to_reach", F.lit(0.0)),
            None,
            0,
        )
        for block in count():
            queries = active_rows.withColumn("col_id", F.explode("cells.col_id")).drop(
                "length"
            )
            candidates = (
                blocked_cells.filter(F.col("block") == block)
                .select("row_id", "col_id")
                .join(packed_rows, "row_id")
            )
            tile_result = map_tiles(
                queries,
                candidates,
                "col_id",
                score_tile,
                "a bigint, b bigint, product double",
                tile_size,
            )
            scored_pairs = (
                tile_result.rows
                if top_k is None
                else tile_result.rows.union(top_k.drop("place"))
            )
            deduplicated_pairs = scored_pairs.groupBy("a", "b").agg(
                F.max("product").alias("product")
            )
            updated_top_k = workspace.table(
                top_per_group(deduplicated_pairs, ["a"], [F.desc("product"), "b"], k)
            )
            kth_best, remaining_blocks = updated_top_k.filter(
                F.col("place") == k
            ), block_maxima.filter(F.col("block") > block)
            unresolved_rows, n_unresolved = workspace.counted(
                _filter_unresolved_rows(active_rows, kth_best, remaining_blocks)
            )
            workspace.release(active_rows, top_k)
            active_rows, top_k, n_pairs = (
                unresolved_rows,
                updated_top_k,
                n_pairs + tile_result.n_pairs,
            )
            if not n_unresolved:
                return ComparisonResult(workspace.keep(top_k), n_pairs)


def _assign_blocks(packed_rows: DataFrame, first_block: int) -> DataFrame:
    """Return each cell with its row's norm (``length``), its index ``ix`` in the sorted columns and its ``block``."""
    cells = packed_rows.select("row_id", "length", F.inline("cells"))
    sorted_cells = number_rows(cells, ["col_id", F.desc("value"), "row_id"]).rows
    column_offsets = sorted_cells.groupBy("col_id").agg(F.min("ix").alias("start"))
    block = F.ceil(
        F.log(
            float(_BLOCK_GROWTH_FACTOR),
            F.floor((F.col("ix") - F.col("start")) / first_block) + 1,
        )
    )
    return (
        salted_join(sorted_cells, column_offsets, "col_id")
        .withColumn("block", block)
        .drop("start")
    )


def _filter_unresolved_rows(
    active_rows: DataFrame, kth_best: DataFrame, remaining_blocks: DataFrame
) -> DataFrame:
    """Return the rows whose k-th best match, with product ``to_reach``, could still lose to an unseen candidate.

    A candidate that exactly reaches the upper bound has the maximum remaining value in every column. Its id is
    therefore at least every column's ``top_id``, so it loses the tie if the k-th best id is smaller than any of them.
    """
    column_maxima = remaining_blocks.groupBy("col_id").agg(
        F.max("top").alias("top"),
        F.min_by("top_id", "block").alias("top_id"),
        F.max("longest").alias("longest"),
    )
    upper_bounds = (
        salted_join(
            active_rows.select("row_id", F.inline("cells")), column_maxima, "col_id"
        )
        .groupBy("row_id")
        .agg(
            F.expr("sum(value * top) AS bound"),
            F.max("top_id").alias("top_id"),
            F.max("longest").alias("longest"),
        )
    )
    is_resolved = f"product > least(bound, length * longest * {_BOUND_MARGIN}D) OR (product = bound AND b < top_id)"
    rows_with_bounds = active_rows.join(upper_bounds, "row_id").join(
        kth_best.withColumnRenamed("a", "row_id"), "row_id", "left"
    )
    unresolved_rows = rows_with_bounds.filter(
        f"({is_resolved}) IS NOT TRUE"
    ).withColumn("to_reach", F.coalesce("product", "to_reach"))
    return unresolved_rows.select(*active_rows.columns)
