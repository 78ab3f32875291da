"""Find each matrix row's top-k neighbours block by block, so that row pairs are never shuffled.

Rows are hash-partitioned into blocks with a bounded number of co-occurrences. Each column is sent once, as array
segments, to every block that has a row in it, however many such rows there are. NumPy aggregates the co-occurrences
for a small batch of rows at a time and emits only their top-k neighbours.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunemill.operators.skew import (
    MAX_TASKS,
    HotKeys,
    salted_join,
    task_count,
    tiled_join,
)
from tunemill.scratch import materialize, materialize_measured

# Pickle this module by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Target number of co-occurrences per block; a row with more is not assigned to any block. Does not affect results.
BLOCK_SIZE = 2**20

_COOCCURRENCES_PER_BATCH = 2**16
_SEGMENT_SIZE = 4096


@dataclass(frozen=True)
class RankingSpec:
    """Defines how row pairs are scored and ranked.

    ``term(x, y)`` is summed over a pair's shared columns and output as ``name``. Pairs are sorted by
    ``keys(sum, n_shared)`` in ascending order, with ties going to the smaller id.
    """

    name: str
    term: Callable[[np.ndarray, np.ndarray], np.ndarray]
    keys: Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, ...]]


def best_in_blocks(
    cells: DataFrame, k: int, ranking: RankingSpec, block_size: int = BLOCK_SIZE
) -> tuple[DataFrame, DataFrame | None]:
    """Return the top ``k`` neighbours ``b`` of each row ``a`` that fits in a block, and any oversized rows' cells.

    Each neighbour has ``n_shared``, the ranking's sum and its rank as ``place``. Integer sums must fit in 64 bits.
    """
    value_type = (
        "double" if dict(cells.dtypes)["value"] in ("float", "double") else "bigint"
    )
    column_sizes = materialize(cells.groupBy("col_id").agg(F.count("*").alias("size")))
    hot_keys = HotKeys.from_counts(column_sizes.toDF("hot_key", "n_rows"))
    sized_cells, metrics = materialize_measured(
        salted_join(cells, column_sizes, "col_id", hot=hot_keys),
        n_meetings=F.sum("size"),
        largest=F.max("size"),
    )
    oversized_rows, oversized_metrics = materialize_measured(
        sized_cells.groupBy("row_id")
        .agg(F.sum("size").alias("n_meetings"))
        .filter(F.col("n_meetings") > block_size),
        n_meetings=F.sum("n_meetings"),
    )
    n_cooccurrences = (metrics["n_meetings"] or 0) - (
        oversized_metrics["n_meetings"] or 0
    )
    n_tasks = task_count(cells.sparkSession, n_cooccurrences)
    n_blocks = max(n_tasks, math.ceil(n_cooccurrences / block_size))

    block_id = F.pmod(F.xxhash64("row_id"), F.lit(n_blocks))
    oversized_cells = None
    if oversized_metrics["n_meetings"]:
        sized_cells = materialize(
            salted_join(sized_cells, oversized_rows, "row_id", "left")
        )
        block_id = F.when(F.col("n_meetings").isNull(), block_id)
        oversized_cells = sized_cells.filter("n_meetings IS NOT NULL")
    member = F.struct(
        "row_id", F.col("value").cast(value_type).alias("value"), block_id.alias("home")
    )
    is_in_block = F.transform(
        "members.home", lambda member_block: member_block.eqNullSafe(F.col("block"))
    ).alias("is_own")
    blocks = (
        _segments_by_block(
            sized_cells.filter("size > 1").withColumn("member", member),
            metrics["largest"] or 0,
        )
        .filter("block IS NOT NULL")
        .select("block", "col_id", "members.row_id", "members.value", is_in_block)
        .repartition(max(n_tasks, min(n_blocks // 2, MAX_TASKS)), "block")
        .groupBy("block")
    )
    schema = (
        f"a bigint, b bigint, n_shared bigint, {ranking.name} {value_type}, place int"
    )
    top_k = blocks.applyInArrow(
        lambda segments: pa.concat_tables(_top_k_in_block(segments, k, ranking)), schema
    )
    return top_k, (
        None if oversized_cells is None else oversized_cells.select(*cells.columns)
    )


def _segments_by_block(cells: DataFrame, largest: int) -> DataFrame:
    """Collect each column's ``members`` into bounded segments, replicated to every ``block`` that has a row in it."""
    members = F.collect_list("member").alias("members")
    is_large_column = F.col("size") > _SEGMENT_SIZE
    small_columns = cells.filter(~is_large_column).groupBy("col_id").agg(members)
    small_columns = small_columns.withColumn(
        "block", F.explode(F.array_distinct("members.home"))
    )
    if largest <= _SEGMENT_SIZE:
        return small_columns
    segment = F.pmod(F.xxhash64("row_id"), F.ceil(F.col("size") / _SEGMENT_SIZE)).alias(
        "segment"
    )
    segments = cells.filter(is_large_column).groupBy("col_id", segment).agg(members)
    column_block_pairs = (
        cells.filter(is_large_column)
        .selectExpr("col_id", "member.home AS block")
        .distinct()
    )
    return small_columns.unionByName(
        tiled_join(segments, column_block_pairs, ["col_id"]).drop("segment")
    )


def _top_k_in_block(
    segments: pa.Table, k: int, ranking: RankingSpec
) -> Iterator[pa.Table]:
    segments = segments.sort_by("col_id")
    row_ids, values, is_in_block = (
        segments[name].combine_chunks().flatten().to_numpy(zero_copy_only=False)
        for name in ("row_id", "value", "is_own")
    )
    unique_ids, rows = np.unique(row_ids.astype(np.int64), return_inverse=True)
    segment_lengths = segments["row_id"].combine_chunks().value_lengths().to_numpy()
    columns = np.repeat(
        np.unique(segments["col_id"].to_numpy(), return_inverse=True)[1],
        segment_lengths,
    )
    column_sizes = np.bincount(columns)

    block_cell_idx = np.flatnonzero(is_in_block)
    block_cell_idx = block_cell_idx[np.argsort(rows[block_cell_idx], kind="stable")]
    n_cooccurrences = column_sizes[columns[block_cell_idx]]
    column_starts = (column_sizes.cumsum() - column_sizes)[columns[block_cell_idx]]
    row_starts = _run_starts(rows[block_cell_idx])
    batch_starts = row_starts[
        _run_starts(
            (n_cooccurrences.cumsum() - n_cooccurrences)[row_starts]
            // _COOCCURRENCES_PER_BATCH
        )
    ]
    for start, end in pairwise([*batch_starts, len(block_cell_idx)]):
        counts = n_cooccurrences[start:end]
        left_idx = np.repeat(block_cell_idx[start:end], counts)
        right_idx = np.repeat(
            column_starts[start:end] - (counts.cumsum() - counts), counts
        ) + np.arange(len(left_idx))
        left_idx, right_idx = (
            left_idx[left_idx != right_idx],
            right_idx[left_idx != right_idx],
        )
        pair_keys = rows[left_idx] * len(unique_ids) + rows[right_idx]
        # The stable sort adds terms in column order, so identical neighbours get identical sums.
        order = np.argsort(pair_keys, kind="stable")
        pair_starts = _run_starts(pair_keys[order])
        sums = np.add.reduceat(
            ranking.term(values[left_idx], values[right_idx])[order], pair_starts
        )
        n_shared = np.diff(pair_starts, append=len(pair_keys))
        a = rows[left_idx[order[pair_starts]]]
        b = rows[right_idx[order[pair_starts]]]
        top_idx, ranks = _top_k_per_row(a, ranking.keys(sums, n_shared), k)
        neighbours = {
            "a": unique_ids[a[top_idx]],
            "b": unique_ids[b[top_idx]],
            "n_shared": n_shared[top_idx],
            ranking.name: sums[top_idx],
        }
        yield pa.table({**neighbours, "place": ranks})


def _top_k_per_row(
    rows: np.ndarray, keys: tuple[np.ndarray, ...], k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and ranks of each row's ``k`` smallest keys.

    ``rows`` must be sorted. Ties go to the earlier entry.
    """
    starts = _run_starts(rows)
    thresholds = [
        np.partition(row_keys, k - 1)[k - 1] if len(row_keys) > k else row_keys.max()
        for row_keys in np.split(keys[0], starts[1:])
    ]
    candidate_idx = np.flatnonzero(
        keys[0] <= np.repeat(thresholds, np.diff(starts, append=len(rows)))
    )
    candidate_idx = candidate_idx[
        np.lexsort([key[candidate_idx] for key in (*reversed(keys), rows)])
    ]
    ranks = np.arange(1, len(candidate_idx) + 1) - np.searchsorted(
        rows[candidate_idx], rows[candidate_idx]
    )
    return candidate_idx[ranks <= k], ranks[ranks <= k].astype(np.int32)


def _run_starts(sorted_values: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.append(True, sorted_values[1:] != sorted_values[:-1]))
