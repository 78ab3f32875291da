"""Blockwise inner-product search of a query set against all vectors.

Both sides are partitioned into blocks of bounded size, so duplicate vectors cannot cause skew. Each block is indexed
once and serialized as a single row. Each block pair is searched in one call, and only its top matches are shuffled.
"""

from __future__ import annotations

import io
import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunemill.llm.arrays import lengths_to_parent_indices, concat_ranges
from tunemill.operators.ordering import top_per_group
from tunemill.operators.skew import MAX_TASKS

# A block is a set of named arrays: ``ids``, ``vectors`` and any arrays added by its index.
Block = dict[str, np.ndarray]
# Parallel arrays of query block row indices, data block row indices, and scores.
Matches = tuple[np.ndarray, np.ndarray, np.ndarray]

_PRODUCTS_PER_BATCH = 2**17


def is_finite(vector: Column) -> Column:
    """Check that a vector is non-null and all its components are finite numbers."""
    return F.coalesce(
        F.forall(vector, lambda x: F.abs(x.cast("double")) < math.inf), F.lit(False)
    )


@dataclass(frozen=True)
class Vectors:
    """One ``vector`` per ``id``, with an upper bound on the row count and the maximum vector dimension."""

    rows: DataFrame
    at_most: int
    width: int

    @classmethod
    def of(cls, df: DataFrame, element_type: str) -> Vectors:
        """Select rows with a non-null ``vec_id`` and a finite ``embedding``, keeping the greatest embedding per ID."""
        valid_df = df.filter(
            F.col("vec_id").isNotNull() & is_finite(F.col("embedding"))
        )
        n_rows, width = valid_df.agg(F.count("*"), F.max(F.size("embedding"))).first()
        vector = F.max(F.col("embedding").cast(f"array<{element_type}>")).alias(
            "vector"
        )
        return cls(
            valid_df.groupBy(F.col("vec_id").cast("long").alias("id")).agg(vector),
            n_rows,
            width or 1,
        )

    def blocks(
        self, block_size: int, width: int, build_index: Callable[[np.ndarray], Block]
    ) -> Blocks:
        """Hash-partition the vectors by ID into blocks of about ``block_size``, zero-padding each to ``width``."""
        n_blocks = max(1, math.ceil(self.at_most / block_size))
        with_block = self.rows.withColumn("block", assign_block("id", n_blocks))
        return Blocks(pack_blocks(with_block, n_blocks, width, build_index), n_blocks)


def assign_block(id_col: str, n_blocks: int) -> Column:
    """Return the block number that :meth:`Vectors.blocks` assigns to each ID."""
    return F.pmod(F.xxhash64(id_col), F.lit(n_blocks))


def to_padded_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert vectors to a matrix, zero-padding each row to ``width``."""
    lengths = pc.list_value_length(vectors).to_numpy()
    components = pc.list_flatten(vectors).to_numpy()
    matrix = np.zeros((len(lengths), width), components.dtype)
    matrix[lengths_to_parent_indices(lengths), concat_ranges(0, lengths)] = components
    return matrix


def pack_blocks(
    df: DataFrame, n_blocks: int, width: int, build_index: Callable[[np.ndarray], Block]
) -> DataFrame:
    """Index each ``block`` and serialize it into one row of ``arrays``, with its vectors sorted by ascending ID."""

    def pack_block(key: tuple[pa.Scalar], group: pa.Table) -> pa.Table:
        group, buffer = group.sort_by("id"), io.BytesIO()
        vectors = to_padded_matrix(group["vector"], width)
        np.savez(
            buffer, ids=group["id"].to_numpy(), vectors=vectors, **build_index(vectors)
        )
        return pa.table({"block": [key[0].as_py()], "arrays": [buffer.getvalue()]})

    grouped = (
        df.select("block", "id", "vector")
        .repartition(min(2 * n_blocks, MAX_TASKS), "block")
        .groupBy("block")
    )
    return grouped.applyInArrow(pack_block, "block long, arrays binary")


@dataclass(frozen=True)
class Blocks:
    """Packed blocks, numbered from 0 to ``count - 1``."""

    rows: DataFrame
    count: int

    def facing(self, other: Blocks) -> DataFrame:
        """Replicate each block once per block number of the ``other`` side."""
        return self.rows.select(
            "*", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(other.count - 1)))
        )


def search_blocks(
    queries: Blocks,
    data: Blocks,
    k: int,
    search: Callable[[Block, Block], Iterator[Matches]],
    score_type: str,
) -> DataFrame:
    """Return each query's top ``k`` matches, excluding itself, as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    ``search`` must yield a query's top ``k + 1`` matches per block, since one of them may be the query itself.
    """
    left = queries.facing(data).toDF("query_block", "queries", "data_block")
    right = data.facing(queries).toDF("data_block", "data", "query_block")
    return top_k_matches(
        search_pairs(left, right, queries.count * data.count, search, score_type), k
    )


def search_pairs(
    left: DataFrame,
    right: DataFrame,
    n_pairs: int,
    search: Callable[..., Iterator[Matches]],
    score_type: str,
) -> DataFrame:
    """Join both sides on ``query_block`` and ``data_block``, and return the matches found in each block pair.

    One side holds the packed ``queries`` and the other the packed ``data``. Any additional columns are passed to
    ``search`` as keyword arguments.
    """

    def search_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for record in (
            batch.slice(i, 1).to_pylist()[0]
            for batch in batches
            for i in range(len(batch))
        ):
            query_block, data_block = (
                dict(np.load(io.BytesIO(record.pop(side))))
                for side in ("queries", "data")
            )
            for rows, columns, scores in search(query_block, data_block, **record):
                matches = {
                    "query_id": query_block["ids"][rows],
                    "vec_id": data_block["ids"][columns],
                    "score": scores,
                }
                yield pa.record_batch(matches)

    join_keys = ["query_block", "data_block"]
    n_tasks = min(2 * n_pairs, MAX_TASKS)
    pairs = (
        left.repartition(n_tasks, *join_keys)
        .join(right.repartition(n_tasks, *join_keys).hint("merge"), join_keys)
        .drop(*join_keys)
    )
    return pairs.mapInArrow(
        search_batches, f"query_id long, vec_id long, score {score_type}"
    )


def top_k_matches(matches: DataFrame, k: int) -> DataFrame:
    """Return each query's top ``k`` matches with their ``rank``, excluding self-matches."""
    if k < 1:
        raise ValueError("k must be at least 1.")
    top_k = top_per_group(
        matches.filter("query_id <> vec_id"),
        ["query_id"],
        [F.desc("score"), "vec_id"],
        k,
    )
    return top_k.select("query_id", F.col("place").alias("rank"), "vec_id", "score")


def exact_scores(
    queries: np.ndarray, data: np.ndarray, rows: np.ndarray, columns: np.ndarray
) -> np.ndarray:
    """Compute the inner products of the given pairs, summing from left to right so that equal vectors always tie."""
    scores = np.zeros(len(rows), data.dtype)
    batch_size = max(1, _PRODUCTS_PER_BATCH // data.shape[1])
    for start in range(0, len(rows), batch_size):
        batch = slice(start, start + batch_size)
        scores[batch] += np.cumsum(queries[rows[batch]] * data[columns[batch]], axis=1)[
            :, -1
        ]
    return scores


def top_n_per_row(
    rows: np.ndarray, columns: np.ndarray, scores: np.ndarray, n: int
) -> Matches:
    """Return the ``n`` highest-scoring matches per row, breaking ties by the smaller column index."""
    order = np.lexsort((columns, -scores, rows))
    top_indices = order[concat_ranges(0, np.bincount(rows)) < n]
    return rows[top_indices], columns[top_indices], scores[top_indices]
