"""k-means clustering for sparse, unit-norm rows.

A centroid has one dimension per catalogue item, so the centroids are stored as a table with one row per matrix
column and joined to the matrix entries. They are never collected or broadcast in full.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunemill.operators.skew import repeated_lookups
from tunemill.scratch import Workspace

# In sparse data, a row's own contribution to its centroid biases it towards its current cluster. The first iterations
# discount that contribution, as in Hartigan's method; later ones are standard Lloyd iterations, which always converge.
_RELAXED_PASSES = 3


@dataclass(frozen=True)
class KMeansResult:
    """``members``: each ``row_id``'s ``segment`` and ``distance``. ``centres``: ``segment``, ``col_id``, ``weight``."""

    members: DataFrame
    centres: DataFrame


def k_means(
    normalized_entries: DataFrame, k: int, unsettled_share: float = 0.025
) -> KMeansResult:
    """Cluster the rows, iterating until at most ``unsettled_share`` of them are closer to another cluster's centroid."""
    next_sizes_expr = _array_expr(
        f"count_if(next_segment = {cluster})" for cluster in range(k)
    )
    squared_norms_expr = _array_expr(
        f"coalesce(sum(pow(weights[{cluster}], 2)), 0D)" for cluster in range(k)
    )

    with (
        Workspace(normalized_entries.sparkSession) as workspace,
        repeated_lookups(normalized_entries, "row_id") as join_by_row,
        repeated_lookups(normalized_entries, "col_id") as join_by_column,
    ):
        column_sums = normalized_entries.groupBy("col_id").agg(
            F.sum("value").alias("mass")
        )
        members, metrics = workspace.measured(
            _init_clusters(join_by_column(column_sums), k), sizes=next_sizes_expr
        )
        for iteration in count():
            sizes, previous_members = list(metrics["sizes"]), members
            assignments = members.selectExpr("row_id", "next_segment AS segment")
            centroids, centroid_metrics = workspace.measured(
                _compute_centroids(join_by_row(assignments), sizes),
                squares=squared_norms_expr,
            )
            distances = _squared_distances(
                join_by_column(centroids), sizes, list(centroid_metrics["squares"])
            )
            reassigned = _reassign_clusters(
                distances.join(assignments, "row_id"),
                sizes,
                loosened=iteration < _RELAXED_PASSES,
            )
            members, metrics = workspace.measured(
                reassigned,
                sizes=next_sizes_expr,
                n_unsettled=F.count_if("is_unsettled"),
            )
            if metrics["n_unsettled"] <= unsettled_share * sum(sizes):
                members, centroids = workspace.keep(members), workspace.keep(centroids)
                break
            workspace.release(previous_members, centroids)

    weights = centroids.select(
        F.posexplode("weights").alias("segment", "weight"), "col_id"
    ).filter(F.col("weight") != 0)
    return KMeansResult(
        members.select("row_id", "segment", "distance"),
        weights.select("segment", "col_id", "weight"),
    )


def _array_expr(element_exprs: Iterable[str]) -> Column:
    return F.expr(f"array({', '.join(element_exprs)})")


def _init_clusters(entries: DataFrame, k: int) -> DataFrame:
    """Assign initial clusters by hashing each row's dominant column, the one with the largest ``value * mass``.

    That column contributes most to the row's similarity to the other rows, so rows that share it start in one cluster.
    """
    dominant_column = F.max(
        F.struct(F.round(F.col("value") * F.col("mass"), 6), "col_id")
    )["col_id"]
    return entries.groupBy("row_id").agg(
        F.pmod(F.xxhash64(dominant_column), F.lit(k)).cast("int").alias("next_segment")
    )


def _compute_centroids(entries: DataFrame, sizes: list[int]) -> DataFrame:
    """Compute each column's mean value in every cluster, as the array ``weights``."""
    means = (
        f"sum(IF(segment = {cluster}, value, 0D)) / {max(size, 1)}"
        for cluster, size in enumerate(sizes)
    )
    return entries.groupBy("col_id").agg(_array_expr(means).alias("weights"))


def _squared_distances(
    entries: DataFrame, sizes: list[int], squared_norms: list[float]
) -> DataFrame:
    """Compute each row's squared distances to the centroids, as ``squares``. Empty clusters get an infinite distance."""
    distance_exprs = (
        (
            f"greatest(1 - 2 * sum(value * weights[{cluster}]) + {squared_norm}D, 0D)"
            if size
            else "double('inf')"
        )
        for cluster, (size, squared_norm) in enumerate(zip(sizes, squared_norms))
    )
    return entries.groupBy("row_id").agg(_array_expr(distance_exprs).alias("squares"))


def _reassign_clusters(df: DataFrame, sizes: list[int], loosened: bool) -> DataFrame:
    """Return each row's ``distance`` to its current centroid, whether another is closer, and its ``next_segment``."""
    costs = F.col("squares")
    if loosened:
        costs = _array_expr(
            f"squares[{cluster}] * {max(size, 1)} / IF(segment = {cluster}, {max(size - 1, 1)}, {size + 1})"
            for cluster, size in enumerate(sizes)
        )
    return df.select(
        "row_id",
        "segment",
        F.expr("sqrt(squares[segment]) AS distance"),
        F.expr("array_min(squares) < squares[segment] - 1e-12 AS is_unsettled"),
        (F.array_position(costs, F.array_min(costs)) - 1)
        .cast("int")
        .alias("next_segment"),
    )
