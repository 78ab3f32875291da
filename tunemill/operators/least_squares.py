"""Alternating least squares (ALS) over ratings (``user_id``, ``song_id``, ``score``) with 64-bit ids.

Each half step fixes one side's factors and solves a small linear system per user or song on the other side.
The system is a sum over that key's ratings, so hot keys are partially aggregated in several tasks and merged
before solving. The model therefore depends on neither the data size nor the number of cores. Each task streams
its ratings sorted by key, so it holds only a bounded batch in memory.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunemill.operators.ratings import USER_SONG_KEY
from tunemill.operators.skew import HotKeys, repeated_lookups, task_count
from tunemill.scratch import Workspace

# Approximate limit on the number of values in the normal equations that a task processes at once.
_VALUES_PER_BATCH = 2**20


@dataclass(frozen=True)
class ALSParams:
    """ALS hyperparameters: factor length ``rank``, number of ``iterations`` and L2 regularization ``penalty``.

    Without ``confidence`` (explicit feedback), the factors' dot products approximate the scores. With it (implicit
    feedback), they approximate 1 for a rated pair, weighted by 1 + confidence * score, and 0 for every other pair
    (Hu, Koren and Volinsky, 2008).
    """

    rank: int
    iterations: int
    penalty: float
    confidence: float | None = None

    def __post_init__(self) -> None:
        if self.rank < 1 or self.iterations < 1 or self.penalty <= 0:
            raise ValueError(
                "The rank, the iterations and the penalty must be positive."
            )


def factorize(ratings: DataFrame, params: ALSParams) -> tuple[DataFrame, DataFrame]:
    """Fit ALS on materialized ratings and return the ``features`` per ``user_id`` and per ``song_id``."""
    spark, rank = ratings.sparkSession, params.rank
    n_ratings = ratings.count()
    hot_keys = {key: HotKeys.of(ratings, key, n_ratings) for key in USER_SONG_KEY}
    n_tasks = task_count(spark, n_ratings)
    init_features = F.transform(
        F.sequence(F.lit(1), F.lit(rank)), lambda i: F.xxhash64("song_id", i) / 2.0**63
    )
    factors = {
        "song_id": ratings.select("song_id")
        .distinct()
        .withColumn("features", init_features),
        "user_id": None,
    }

    with (
        Workspace(spark) as workspace,
        repeated_lookups(ratings, "user_id") as join_on_user,
        repeated_lookups(ratings, "song_id") as join_on_song,
    ):
        half_steps = [
            ("user_id", "song_id", join_on_song),
            ("song_id", "user_id", join_on_user),
        ]
        for key, fixed_key, join in half_steps * params.iterations:
            shared_term = params.penalty * np.eye(rank)
            if params.confidence is not None:
                shared_term += _gram_matrix(factors[fixed_key], rank)
            solved = workspace.table(
                _solve_factors(
                    join(factors[fixed_key]),
                    key,
                    hot_keys[key],
                    n_tasks,
                    params,
                    shared_term,
                )
            )
            workspace.release(factors[key])
            factors[key] = solved
        return workspace.keep(factors["user_id"]), workspace.keep(factors["song_id"])


def _solve_factors(
    ratings: DataFrame,
    key: str,
    hot_keys: HotKeys,
    n_tasks: int,
    params: ALSParams,
    shared_term: np.ndarray,
) -> DataFrame:
    """Solve for the factors of each ``key``, given its ratings joined with the fixed side's ``features``."""

    def aggregate_equations(
        df: DataFrame, partition_keys: list[str], columns: list[str], solve: bool
    ) -> DataFrame:
        partitioned = (
            df.repartition(n_tasks, *partition_keys)
            .select(key, *columns)
            .sortWithinPartitions(key)
        )
        output_field = "features array<float>" if solve else "equations array<double>"
        solver = _make_normal_equation_solver(
            key, params.rank, params.confidence, shared_term if solve else None
        )
        return partitioned.mapInArrow(solver, f"{key} bigint, {output_field}")

    regular_ratings, hot_ratings = hot_keys.split(ratings, key)
    solved = aggregate_equations(
        regular_ratings, [key], ["score", "features"], solve=True
    )
    if hot_ratings is None:
        return solved
    partial_sums = aggregate_equations(
        hot_keys.scatter(hot_ratings, key),
        hot_keys.join_columns(key),
        ["score", "features"],
        solve=False,
    )
    return solved.union(
        aggregate_equations(partial_sums, [key], ["equations"], solve=True)
    )


def _make_normal_equation_solver(
    key: str, rank: int, confidence: float | None, shared_term: np.ndarray | None
) -> Callable:
    """Build a ``mapInArrow`` function that sums each key's normal equations from ratings or partial sums.

    The input must be sorted by key. If ``shared_term``, the matrix added to every system, is given, the function
    also solves the equations.
    """
    chunk_size = max(_VALUES_PER_BATCH // (rank * (rank + 1)), 1)

    def to_matrix(column: pa.ListArray) -> np.ndarray:
        return column.flatten().to_numpy().astype(float).reshape(len(column), -1)

    def sum_equations(chunk: pa.RecordBatch, starts: np.ndarray) -> np.ndarray:
        if "equations" in chunk.column_names:
            return np.add.reduceat(to_matrix(chunk["equations"]), starts).reshape(
                -1, rank, rank + 1
            )
        features = to_matrix(chunk["features"])
        scores = chunk["score"].to_numpy().astype(float)[:, None]
        weights, targets = (
            (1, scores)
            if confidence is None
            else (confidence * scores, 1 + confidence * scores)
        )
        weighted = np.hstack([weights * features, targets])
        key_ranges = pairwise([*starts.tolist(), len(chunk)])
        return np.array(
            [features[start:end].T @ weighted[start:end] for start, end in key_ranges]
        )

    def build_output_batch(ids: np.ndarray, values: np.ndarray) -> pa.RecordBatch:
        if shared_term is not None:
            values = np.linalg.solve(
                values[:, :, :rank] + shared_term, values[:, :, rank:]
            ).astype(np.float32)
        offsets = np.arange(0, values.size + 1, values[0].size, dtype=np.int32)
        output_column = "equations" if shared_term is None else "features"
        return pa.record_batch(
            {key: ids, output_column: pa.ListArray.from_arrays(offsets, values.ravel())}
        )

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        # Carry over the last key of each chunk, since its rows may continue in the next one.
        pending_id = np.empty(0, np.int64)
        pending_sum = np.empty((0, rank, rank + 1))
        for chunk in (
            batch.slice(start, chunk_size)
            for batch in batches
            for start in range(0, len(batch), chunk_size)
        ):
            ids, starts = np.unique(chunk[key].to_numpy(), return_index=True)
            sums = sum_equations(chunk, starts)
            if ids[0] in pending_id:
                sums[:1] += pending_sum
            else:
                ids = np.concatenate([pending_id, ids])
                sums = np.concatenate([pending_sum, sums])
            pending_id, pending_sum = ids[-1:], sums[-1:]
            if len(ids) > 1:
                yield build_output_batch(ids[:-1], sums[:-1])
        if len(pending_id):
            yield build_output_batch(pending_id, pending_sum)

    return process_partition


def _gram_matrix(factors: DataFrame, rank: int) -> np.ndarray:
    """Compute the Gram matrix: the sum of each factor vector's outer product with itself."""

    def compute_partial_sum(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        total = np.zeros((rank, rank))
        for batch in batches:
            features = (
                batch["features"].flatten().to_numpy().astype(float).reshape(-1, rank)
            )
            total += features.T @ features
        yield pa.record_batch({"cell": np.arange(total.size), "value": total.ravel()})

    partial_sums = factors.select("features").mapInArrow(
        compute_partial_sum, "cell bigint, value double"
    )
    sums = dict(partial_sums.groupBy("cell").sum("value").collect())
    return np.array([sums.get(cell, 0.0) for cell in range(rank * rank)]).reshape(
        rank, rank
    )
