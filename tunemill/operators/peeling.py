"""The k-core of a sparse matrix, computed by iteratively removing rows and columns with too few cells.

Rows and columns are the nodes of a bipartite graph whose edges are the cells. Degrees are counted once. Each pass
follows only the edges of the nodes removed in the previous pass and appends their neighbours' updated degrees. Edges
and degrees are looked up through key indexes, so a pass with a small frontier does little I/O. The matrix
itself is filtered once, at the end.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunemill.operators.graphs import connected_components
from tunemill.operators.meetings import symmetrize_pairs
from tunemill.operators.skew import HotKeys, salted_join
from tunemill.scratch import Workspace, materialize, temporary_folder
from tunemill.sources import folders
from tunemill.sources.append_only import AppendOnlyTable
from tunemill.sources.key_index import LazyIndex, LookupKeys

# Remove whole chains of cascading nodes after this many passes, and again each time the pass count doubles.
PASSES_BEFORE_CHAIN_REMOVAL = 12


@dataclass(frozen=True)
class KCoreResult:
    """Each ``node`` of the k-core with its ``degree`` in the core, and the number of degree updates per pass."""

    survivors: DataFrame
    n_written: list[int]


def _node_struct(key: str) -> Column:
    return F.struct(F.lit(key == "row_id").alias("is_row"), F.col(key).alias("id"))


def k_core_cells(cells: DataFrame, min_degree: int) -> DataFrame:
    """Return the largest subset of cells in which every row and column has at least ``min_degree`` cells.

    Adds the cell counts within that subset as ``n_in_row`` and ``n_in_col``. ``cells`` should be materialized.
    """
    core_nodes = compute_k_core(cells, min_degree).survivors
    core_cells = cells
    for key, node_filter, degree_column in (
        ("row_id", "node.is_row", "n_in_row"),
        ("col_id", "NOT node.is_row", "n_in_col"),
    ):
        degrees = (
            core_nodes.filter(node_filter)
            .select("node.id", "degree")
            .toDF(key, degree_column)
        )
        core_cells = salted_join(core_cells, degrees, key, hot=HotKeys.of(cells, key))
    return core_cells.select(*cells.columns, "n_in_row", "n_in_col")


def compute_k_core(
    cells: DataFrame,
    min_degree: int,
    passes_before_chains: int = PASSES_BEFORE_CHAIN_REMOVAL,
) -> KCoreResult:
    """Remove nodes below ``min_degree`` until none remain. A node's current degree is the minimum written for it."""
    spark = cells.sparkSession
    is_removed = F.col("degree") < min_degree
    edges = symmetrize_pairs(
        cells.select(
            _node_struct("row_id").alias("a"), _node_struct("col_id").alias("b")
        )
    ).toDF("node", "other")
    with Workspace(spark) as workspace, temporary_folder(spark) as temp_dir:
        initial_degrees = edges.groupBy("node").agg(F.count("*").alias("degree"))
        initial_degrees, metrics = workspace.measured(
            initial_degrees, n_nodes=F.count("*"), n_fallen=F.count_if(is_removed)
        )
        hot_keys = HotKeys.from_counts(initial_degrees.toDF("hot_key", "n_rows"))
        edge_index = LazyIndex(
            edges, "node", folders.join_path(temp_dir, "links"), hot_keys.n_rows
        )
        degree_index = LazyIndex(
            initial_degrees,
            "node",
            folders.join_path(temp_dir, "degrees"),
            metrics["n_nodes"],
        )
        degree_log = AppendOnlyTable(
            spark,
            folders.join_path(temp_dir, "lowered"),
            dict(initial_degrees.dtypes),
            "node",
        )

        def get_current_degrees() -> DataFrame:
            return (
                initial_degrees.union(degree_log.read())
                .groupBy("node")
                .agg(F.min("degree").alias("degree"))
            )

        frontier, n_written = initial_degrees.filter(is_removed).select("node"), []
        while metrics["n_fallen"]:
            if len(n_written) >= passes_before_chains:
                passes_before_chains *= 2
                threshold_nodes = (
                    get_current_degrees()
                    .filter(F.col("degree") == min_degree)
                    .select("node")
                )
                cascading_nodes = _find_cascading_nodes(
                    frontier, threshold_nodes, edges, hot_keys
                ).selectExpr("node", "0L AS degree")
                frontier = frontier.union(
                    degree_log.append(cascading_nodes)[0].select("node")
                )

            removed_edges = salted_join(
                edge_index.near(LookupKeys(frontier, "node")),
                frontier,
                "node",
                "left_semi",
                hot_keys,
            )
            decrements = removed_edges.groupBy(F.col("other").alias("node")).agg(
                F.count("*").alias("n_lost")
            )
            affected_keys = LookupKeys(decrements, "node")
            degree_updates = (
                degree_index.near(affected_keys)
                .union(degree_log.read(affected_keys))
                .join(decrements, "node")
                .groupBy("node", "n_lost")
                .agg(F.min("degree").alias("degree"))
                .filter(~is_removed)
                .selectExpr("node", "degree - n_lost AS degree")
            )
            appended, metrics = degree_log.append(
                degree_updates, n_fallen=F.count_if(is_removed)
            )
            frontier = appended.filter(is_removed).select("node")
            n_written.append(metrics["n_rows"])
        return KCoreResult(
            materialize(get_current_degrees().filter(~is_removed)), n_written
        )


def _find_cascading_nodes(
    frontier: DataFrame, threshold_nodes: DataFrame, edges: DataFrame, hot_keys: HotKeys
) -> DataFrame:
    """Return the nodes at exactly the minimum degree that are reachable from the frontier through such nodes.

    Losing a single edge removes any of them, so later passes would remove them all.
    """
    candidates = materialize(frontier.union(threshold_nodes))
    outgoing_edges = salted_join(
        edges.filter("node.is_row"), candidates, "node", "left_semi", hot_keys
    )
    subgraph_edges = salted_join(
        outgoing_edges, candidates.toDF("other"), "other", "left_semi", hot_keys
    )
    components = connected_components(
        subgraph_edges.selectExpr("node AS a", "other AS b")
    )
    frontier_labels = (
        components.join(frontier, "node", "left_semi").select("label").distinct()
    )
    return salted_join(components, frontier_labels, "label", "left_semi").join(
        frontier, "node", "left_anti"
    )
