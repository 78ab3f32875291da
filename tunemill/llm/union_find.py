"""Union-find over an edge table, using only DataFrame operations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunemill.operators.skew import HotKeys, salted_join, task_count
from tunemill.scratch import Workspace


def find_component_roots(edges: DataFrame) -> DataFrame:
    """Map each ``node`` with an edge (``a``, ``b``) to another node to its ``root``, its component's smallest node.

    The forest is a table of parent pointers. Each iteration hooks every root to its smallest adjacent root
    (union), flattens the trees by pointer jumping (find) and contracts the edges onto the remaining roots. Any two
    iterations at least halve the number of roots in a component. Each step is checkpointed to shared storage, so
    losing an executor requires recomputing at most that step.
    """
    with Workspace(edges.sparkSession) as workspace:
        edges, n_edges = workspace.counted(_normalize_edges(edges).hint("rebalance"))
        forest, n_pointers = edges.toDF("node", "root").filter("false"), 0
        while n_edges:
            new_pointers = edges.groupBy("a").agg(F.min("b"))
            flattened, n_pointers = flatten(
                workspace,
                forest.select("node", "root").union(new_pointers),
                n_pointers + n_edges,
            )
            contracted = edges
            for endpoint in "ab":
                contracted = _replace_with_parent(
                    contracted,
                    endpoint,
                    flattened,
                    HotKeys.of(edges, endpoint, n_edges),
                ).drop("moved")
            contracted, n_edges = workspace.counted(
                _coalesce_for_rows(_normalize_edges(contracted).distinct(), n_edges)
            )
            workspace.release(forest, edges)
            forest, edges = flattened, contracted
        members = workspace.keep(forest).select("node", "root")
    return members.union(members.select("root").distinct().select("root", "root"))


def _normalize_edges(edges: DataFrame) -> DataFrame:
    return edges.filter(F.col("a") != F.col("b")).select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    )


def _coalesce_for_rows(df: DataFrame, max_rows: int) -> DataFrame:
    return df.coalesce(task_count(df.sparkSession, max_rows))


def _replace_with_parent(
    df: DataFrame, column: str, forest: DataFrame, hot_keys: HotKeys
) -> DataFrame:
    """Replace the node in ``column`` with its parent, if any; ``moved`` flags the rows that were updated."""
    joined = salted_join(
        df,
        forest.select("node", "root").toDF(column, "parent"),
        column,
        "left",
        hot_keys,
    )
    updated = joined.withColumn(column, F.coalesce("parent", column))
    return updated.select(*df.columns, F.col("parent").isNotNull().alias("moved"))


def flatten(
    workspace: Workspace, pointers: DataFrame, max_rows: int
) -> tuple[DataFrame, int]:
    """Compress paths so that each ``node`` points directly to its ``root``; return the forest and its row count.

    ``max_rows`` is an upper bound on the number of parent pointers. Each round of pointer jumping halves the tree depth.
    """
    forest, n_pointers = workspace.counted(
        _coalesce_for_rows(pointers.toDF("node", "root"), max_rows)
    )
    n_moved = n_pointers
    while n_moved:
        pointers = forest.select("node", "root")
        jumped = _replace_with_parent(
            pointers, "root", pointers, HotKeys.of(pointers, "root", n_pointers)
        )
        next_forest, metrics = workspace.measured(
            _coalesce_for_rows(jumped, n_pointers), n_moved=F.count_if("moved")
        )
        workspace.release(forest)
        forest, n_moved = next_forest, metrics["n_moved"]
    return forest, n_pointers
