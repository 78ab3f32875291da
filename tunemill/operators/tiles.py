"""Pairwise comparison of two groups of rows in dense tiles, without shuffling the individual pairs.

For each key, both sides are split into chunks of bounded size, and each chunk is shuffled as a single row. A tile pairs
a left chunk with a right chunk. NumPy compares all its pairs at once and reduces them locally to a few rows per left row.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunemill.operators.skew import HotKeys, salted_join, task_count
from tunemill.scratch import materialize_measured

# Pickle this module by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Approximate number of rows on each side of a tile; fewer if the rows are long.
TILE_SIZE = 1024
# Rows with more cells are joined cell by cell instead of packed into tiles. None of these limits affect the results.
LONG_ROW_THRESHOLD = 512

_DENSE_CELLS_PER_ROW = 128
# If at least one in this many pairs co-occurs in a column, dense multiplication is cheaper than enumerating the pairs.
_DENSE_THRESHOLD_DIVISOR = 400
_PAIRS_PER_SHUFFLED_ROW = 16

TileKernel = Callable[
    [int, pa.StructArray, pa.StructArray], Mapping[str, np.ndarray | pa.Array]
]


@dataclass(frozen=True)
class ComparisonResult:
    """The output ``rows`` of a comparison and the total number of pairs in its tiles."""

    rows: DataFrame
    n_pairs: int


def map_tiles(
    left: DataFrame,
    right: DataFrame,
    key: str,
    kernel: TileKernel,
    schema: str,
    tile_size: int = TILE_SIZE,
) -> ComparisonResult:
    """Call ``kernel(key, left rows, right rows)`` on tiles that cover each pair with a matching ``key`` exactly once.

    Both sides need a ``row_id`` that is unique within a key, and a ``weight``: the row's size relative to a typical row.
    A hot key is split into a grid of tiles across many tasks. Both sides are scanned twice.
    """
    row_weights = left.select(key, F.col("weight").alias("left")).unionByName(
        right.select(key, F.col("weight").alias("right")), allowMissingColumns=True
    )
    grids, metrics = materialize_measured(
        row_weights.groupBy(key).agg(
            *(
                F.ceil(F.sum(side) / tile_size).alias(f"n_{side}")
                for side in ("left", "right")
            ),
            (F.count("left").cast("double") * F.count("right")).alias("n_pairs"),
            F.count("*").alias("n_rows"),
        ),
        n_pairs=F.coalesce(F.sum("n_pairs"), F.lit(0.0)),
        n_rows=F.coalesce(F.sum("n_rows"), F.lit(0)),
    )
    hot_keys = HotKeys.from_counts(grids.withColumnRenamed(key, "hot_key"))
    n_tasks = task_count(
        left.sparkSession,
        metrics["n_rows"] + metrics["n_pairs"] / _PAIRS_PER_SHUFFLED_ROW,
    )
    tile_keys = [key, "left_piece", "right_piece"]

    def build_chunks(df: DataFrame, side: str, other_side: str) -> DataFrame:
        return (
            salted_join(
                df,
                grids.filter("n_pairs > 0").select(key, "n_left", "n_right"),
                key,
                hot=hot_keys,
            )
            .groupBy(
                key,
                F.pmod(F.xxhash64("row_id"), f"n_{side}").alias(f"{side}_piece"),
                f"n_{other_side}",
            )
            .agg(F.collect_list(F.struct(*df.drop(key, "weight").columns)).alias(side))
            .withColumn(
                f"{other_side}_piece",
                F.explode(F.sequence(F.lit(0), F.col(f"n_{other_side}") - 1)),
            )
            .repartition(n_tasks, *tile_keys)
        )

    def apply_kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            results = [
                kernel(key_value.as_py(), left_rows.values, right_rows.values)
                for key_value, left_rows, right_rows in zip(*batch.columns)
            ]
            columns = {
                name: pa.concat_arrays([pa.array(result[name]) for result in results])
                for name in results[0]
            }
            yield pa.record_batch(columns)

    tiles = build_chunks(left, "left", "right").join(
        build_chunks(right, "right", "left").hint("merge"), tile_keys
    )
    return ComparisonResult(
        tiles.select(key, "left", "right").mapInArrow(apply_kernel, schema),
        int(metrics["n_pairs"]),
    )


def pack_rows(cells: DataFrame) -> DataFrame:
    """Collect each row's ``cells`` into an array and add its tile ``weight``. Rows must fit ``LONG_ROW_THRESHOLD``."""
    cells_array = F.collect_list(
        F.struct("col_id", F.col("value").cast("double").alias("value"))
    ).alias("cells")
    return cells.groupBy("row_id").agg(
        cells_array, F.ceil(F.count("*") / _DENSE_CELLS_PER_ROW).alias("weight")
    )


def top_k_in_tile(
    scores: np.ndarray, ids: np.ndarray, k: int, min_scores: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of each row's top ``k`` scores at or above ``min_scores``; ties go to smaller ``ids``."""
    eligible_rows = np.flatnonzero(scores.max(axis=1) >= min_scores)
    id_order = np.argsort(ids)
    scores = scores[np.ix_(eligible_rows, id_order)]
    k = min(k, len(ids))
    cutoff = np.maximum(
        np.partition(scores, -k, axis=1)[:, -k], min_scores[eligible_rows]
    )[:, None]
    is_above = scores > cutoff
    is_tied = scores == cutoff
    row_idx, col_idx = np.nonzero(
        is_above
        | (is_tied & (is_tied.cumsum(axis=1) + is_above.sum(axis=1)[:, None] <= k))
    )
    return eligible_rows[row_idx], id_order[col_idx]


class TileOverlap:
    """The co-occurrences between the packed rows on the left and right sides of a tile.

    Frequent columns use dense matrix multiplication. For the other columns, the co-occurrences are enumerated.
    """

    def __init__(self, left: pa.StructArray, right: pa.StructArray):
        self._shape = len(left), len(right)
        cell_lists = [side.field("cells") for side in (left, right)]
        row_idx = [
            np.repeat(np.arange(len(side_cells)), side_cells.value_lengths().to_numpy())
            for side_cells in cell_lists
        ]
        col_ids, values = zip(
            *(
                [field.to_numpy() for field in side_cells.flatten().flatten()]
                for side_cells in cell_lists
            )
        )
        unique_col_ids, inverse_idx = np.unique(
            np.concatenate(col_ids), return_inverse=True
        )
        col_idx = np.split(inverse_idx, [len(row_idx[0])])
        n_left, n_right = (
            np.bincount(side_cols, minlength=len(unique_col_ids))
            for side_cols in col_idx
        )

        is_dense = n_left * n_right * _DENSE_THRESHOLD_DIVISOR >= len(left) * len(right)
        self._dense = []
        for n_rows, side_rows, side_cols, side_values in zip(
            self._shape, row_idx, col_idx, values
        ):
            dense_mask = is_dense[side_cols]
            powers = np.zeros((3, n_rows, is_dense.sum()))
            powers[
                :, side_rows[dense_mask], is_dense.cumsum()[side_cols[dense_mask]] - 1
            ] = _stack_powers(side_values[dense_mask])
            self._dense.append(powers)

        n_matches = np.where(is_dense, 0, n_right)[col_idx[0]]
        offsets = (n_right.cumsum() - n_right)[col_idx[0]] - (
            n_matches.cumsum() - n_matches
        )
        left_idx = np.repeat(np.arange(len(n_matches)), n_matches)
        right_idx = np.argsort(col_idx[1])[offsets[left_idx] + np.arange(len(left_idx))]
        self._pairs = row_idx[0][left_idx] * len(right) + row_idx[1][right_idx]
        self._listed = _stack_powers(values[0][left_idx]), _stack_powers(
            values[1][right_idx]
        )

    def sums(self, x_power: int, y_power: int) -> np.ndarray:
        """Sum ``x ** x_power * y ** y_power`` over the shared columns of each left/right row pair. Powers are 0 to 2."""
        pair_sums = self._dense[0][x_power] @ self._dense[1][y_power].T
        np.add.at(
            pair_sums.reshape(-1),
            self._pairs,
            self._listed[0][x_power] * self._listed[1][y_power],
        )
        return pair_sums


def _stack_powers(values: np.ndarray) -> np.ndarray:
    return np.stack([np.ones(len(values)), values, values * values])
