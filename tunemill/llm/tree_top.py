"""The top level shared by the cover trees of all blocks, used to prune entire block pairs.

A bounded number of well-separated centres partitions the space into Voronoi cells. Queries and data are sorted by cell
and split into blocks of equal size, so a block covers few cells and a dense cell spans several blocks. The radii of a
query cell and a data cell bound all scores between them, just as node radii do at lower levels of the tree.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunemill.llm.vector_blocks import Block, Vectors, pack_blocks, to_padded_matrix
from tunemill.operators.ordering import number_rows
from tunemill.scratch import materialize

# Limits the data collected to the driver and sent to tasks. The sample affects only pruning, never the results.
MAX_CELLS = 1024
_CELLS_PER_BLOCK = 4
_SAMPLES_PER_CELL = 16
_EPSILON = 1e-9


def choose_centres(vectors: Vectors, block_size: int, width: int) -> np.ndarray:
    """Select centres from a sample by farthest-first traversal, as on one level of a cover tree.

    Each centre is inserted right after the nearest earlier one, so cells with adjacent IDs lie close together.
    """
    n_cells = min(math.ceil(_CELLS_PER_BLOCK * vectors.at_most / block_size), MAX_CELLS)
    sample = (
        vectors.rows.orderBy(F.xxhash64("id"))
        .limit(n_cells * _SAMPLES_PER_CELL)
        .toArrow()
    )
    points = to_padded_matrix(sample["vector"], width).astype(float)
    centre_indices = [0]
    parents = np.zeros(len(points), int)
    distances = np.linalg.norm(points - points[0], axis=1)
    while len(centre_indices) < n_cells and distances.any():
        farthest = distances.argmax()
        centre_indices.insert(centre_indices.index(parents[farthest]) + 1, farthest)
        new_distances = np.linalg.norm(points - points[farthest], axis=1)
        parents[new_distances < distances] = farthest
        distances = np.minimum(distances, new_distances)
    return points[centre_indices]


@dataclass(frozen=True)
class VoronoiCells:
    """The query or data side: its ``members`` (``id``, ``cell``), packed ``blocks`` and non-empty cell statistics."""

    members: DataFrame
    blocks: DataFrame
    centres: np.ndarray
    numbers: np.ndarray
    sizes: np.ndarray
    radii: np.ndarray
    first_blocks: np.ndarray
    last_blocks: np.ndarray

    @classmethod
    def of(
        cls,
        vectors: Vectors,
        centres: np.ndarray,
        block_size: int,
        build_index: Callable[[np.ndarray], Block],
    ) -> VoronoiCells:
        """Assign each vector to the cell of its nearest centre and pack the vectors into blocks."""
        width = centres.shape[1]
        half_squared_norms = np.square(centres).sum(axis=1) / 2

        @F.arrow_udf("cell long, distance double")
        def find_nearest_centre(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for batch in batches:
                points = to_padded_matrix(batch, width).astype(float)
                cells = (points @ centres.T - half_squared_norms).argmax(axis=1)
                distances = np.linalg.norm(points - centres[cells], axis=1)
                yield pa.StructArray.from_arrays(
                    [cells, distances], ["cell", "distance"]
                )

        with_cell = vectors.rows.withColumn(
            "nearest", find_nearest_centre("vector")
        ).select("id", "vector", "nearest.*")
        with_block = number_rows(with_cell, ["cell", "id"]).rows.withColumn(
            "block", F.expr(f"ix div {block_size}")
        )
        cell_stats = with_block.groupBy("cell").agg(
            F.count("*"), F.max("distance"), F.min("block"), F.max("block")
        )
        cell_ids, *stat_arrays = (
            column.to_numpy() for column in cell_stats.toArrow().sort_by("cell").columns
        )
        blocks = materialize(
            pack_blocks(
                with_block, math.ceil(vectors.at_most / block_size), width, build_index
            )
        )
        return cls(
            with_block.select("id", "cell"),
            blocks,
            centres[cell_ids],
            cell_ids,
            *stat_arrays,
        )

    def bounds(self, data: VoronoiCells) -> np.ndarray:
        """Return an upper bound on the score for each pair of a query cell and a ``data`` cell."""
        query_norms, data_norms = (
            np.linalg.norm(side.centres, axis=1) for side in (self, data)
        )
        max_norm_products = np.outer(query_norms + self.radii, data_norms + data.radii)
        return (
            self.centres @ data.centres.T
            + max_norm_products * (1 + _EPSILON)
            - np.outer(query_norms, data_norms)
        )

    def worst_scores(self, kth_matches: DataFrame) -> np.ndarray:
        """Return each cell's minimum ``score``, given one match per ``query_id``; -inf if any of its queries has none."""
        matched = self.members.join(kth_matches, F.col("id") == F.col("query_id"))
        cell_stats = matched.groupBy("cell").agg(F.count("*"), F.min("score")).toArrow()
        cell_ids, n_matched, min_scores = (
            column.to_numpy() for column in cell_stats.columns
        )
        thresholds = np.full(len(self.numbers), -np.inf)
        indices = np.searchsorted(self.numbers, cell_ids)
        thresholds[indices] = np.where(
            n_matched == self.sizes[indices], min_scores, -np.inf
        )
        return thresholds

    def block_pairs(
        self, data: VoronoiCells, is_candidate: np.ndarray, thresholds: np.ndarray
    ) -> DataFrame:
        """Return the (``query_block``, ``data_block``) pairs covering candidate cell pairs, with their minimum ``floor``."""
        query_cells, data_cells = np.nonzero(is_candidate)
        endpoints = [
            self.first_blocks[query_cells],
            self.last_blocks[query_cells],
            data.first_blocks[data_cells],
            data.last_blocks[data_cells],
        ]
        block_ranges = pa.table(
            [*endpoints, thresholds[query_cells]],
            ["first", "last", "data_first", "data_last", "floor"],
        )
        return (
            self.blocks.sparkSession.createDataFrame(block_ranges)
            .withColumn("query_block", F.explode(F.sequence("first", "last")))
            .repartition("query_block")
            .withColumn("data_block", F.explode(F.sequence("data_first", "data_last")))
            .groupBy("query_block", "data_block")
            .agg(F.min("floor").alias("floor"))
        )
