"""Top-k candidate generation for rows that share a few dense columns with positive values.

Among the rows that have a given set of columns, a row that ``k`` others equal or exceed in every column is dominated
and cannot reach any row's top ``k`` through that set. The remaining rows form the k-skyband (Papadias et al., 2005),
which grows only logarithmically with the number of rows unless their values are anti-correlated.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunemill.operators.skew import salted_join, tiled_join
from tunemill.scratch import materialize

# Column sets with at most this many times k rows are not worth pruning.
_ROWS_PER_PLACE = 4
_ROWS_PER_CHUNK = 2**16
_ROWS_AT_ONCE = 256
_PRUNING_PASSES = 2


def skyband_candidate_pairs(cells: DataFrame, k: int) -> DataFrame:
    """Pair each row ``a`` with the k-skyband rows ``b`` of every subset of two or more of its columns.

    A row with m cells has 2^m subsets, so rows must be short.
    """
    packed_rows = cells.groupBy("row_id").agg(
        F.sort_array(F.collect_list(F.struct("col_id", "value"))).alias("cells")
    )
    subset_cells = F.filter("cells", lambda _, i: F.bit_get("choice", i) == 1)
    entries = materialize(
        packed_rows.selectExpr(
            "*", "explode(sequence(1, shiftleft(1, size(cells)) - 1)) AS choice"
        )
        .filter(F.bit_count("choice") > 1)
        .select(
            "row_id",
            subset_cells["col_id"].alias("col_ids"),
            subset_cells["value"].alias("point"),
        )
        .select("row_id", F.xxhash64("col_ids").alias("column_set"), "point")
    )
    # A row dominated within its chunk is also dominated in the whole set, so the remaining rows can be pruned again.
    candidates = entries
    for _ in range(_PRUNING_PASSES):
        candidates = materialize(_prune_dominated(candidates, k))
    return tiled_join(
        entries.selectExpr("column_set", "row_id AS a"),
        candidates.selectExpr("column_set", "row_id AS b"),
        ["column_set"],
    ).select("a", "b")


def _prune_dominated(entries: DataFrame, k: int) -> DataFrame:
    """Reduce each chunk of a large column set to its k-skyband. Chunks stay bounded even if nothing can be pruned."""
    large_set_sizes = (
        entries.groupBy("column_set")
        .count()
        .filter(F.col("count") > _ROWS_PER_PLACE * k)
    )
    entries_with_size = salted_join(entries, large_set_sizes, "column_set", "left")
    chunked = entries_with_size.withColumn(
        "piece", F.pmod(F.xxhash64("row_id"), F.ceil(F.col("count") / _ROWS_PER_CHUNK))
    )
    large_set_chunks = chunked.filter(F.col("piece").isNotNull()).groupBy(
        "column_set", "piece"
    )
    pruned = large_set_chunks.applyInArrow(_make_skyband_filter(k), chunked.schema)
    return (
        chunked.filter(F.col("piece").isNull()).union(pruned).select(*entries.columns)
    )


def _make_skyband_filter(k: int) -> Callable[[pa.Table], pa.Table]:
    """Build a function that drops rows dominated by at least ``k`` others. Ties go to the smaller id."""

    def filter_skyband(table: pa.Table) -> pa.Table:
        points = (
            table["point"].combine_chunks().flatten().to_numpy().reshape(len(table), -1)
        )
        # This order puts each row after all rows that dominate it, and usually after the skyband rows.
        order = np.lexsort((table["row_id"].to_numpy(), -points.sum(axis=1)))
        skyband_idx = order[:0]
        for start in range(0, len(order), _ROWS_AT_ONCE):
            batch_idx = order[start : start + _ROWS_AT_ONCE]
            is_dominated = (
                points[batch_idx][:, None]
                <= points[np.concatenate([skyband_idx, batch_idx])]
            ).all(axis=2)
            skyband_idx = np.concatenate(
                [
                    skyband_idx,
                    batch_idx[
                        np.tril(is_dominated, len(skyband_idx) - 1).sum(axis=1) < k
                    ],
                ]
            )
        return table.take(skyband_idx)

    return filter_skyband
