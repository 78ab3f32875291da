"""Iterative graph algorithms on DataFrames. Each iteration checkpoints to shared storage and frees the previous state."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import count, islice

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunemill.operators.meetings import symmetrize_pairs, canonicalize_pairs
from tunemill.operators.skew import HotKeys, salted_join, repeated_lookups
from tunemill.scratch import Workspace, materialize, materialize_measured


def connected_components(edges: DataFrame) -> DataFrame:
    """Assign each ``node`` with an edge (``a``, ``b``) to another node a ``label``: an arbitrary node of its component.

    Each iteration contracts every node into whichever of itself and its neighbours has the smallest hash. This removes
    a constant fraction of the nodes regardless of topology, so long chains converge quickly (Boegeholz, Brand and
    Todor, "In-database connected component analysis", 2020). Only the labels stay materialized after the call.
    """
    contractions, previous_edges = [], None
    with Workspace(edges.sparkSession) as workspace:
        for seed in count():
            edges, n_edges = workspace.counted(
                canonicalize_pairs(edges).select("a", "b").distinct()
            )
            workspace.release(previous_edges)
            previous_edges, n_directed_edges = edges, 2 * n_edges
            if not n_directed_edges:
                break
            directed_edges = symmetrize_pairs(edges)
            node_hash, neighbour_hash = (
                F.xxhash64(F.lit(seed), endpoint) for endpoint in "ab"
            )
            representative = F.when(
                node_hash < F.min(neighbour_hash), F.col("a")
            ).otherwise(F.min_by("b", neighbour_hash))
            contraction = workspace.table(
                directed_edges.groupBy("a").agg(representative).toDF("node", "label")
            )
            contractions.append((contraction, n_directed_edges))
            hot_keys = HotKeys.of(directed_edges, "a", at_most=n_directed_edges)
            for endpoint in "ab":
                relabelled = salted_join(
                    edges,
                    contraction.withColumnRenamed("node", endpoint),
                    endpoint,
                    hot=hot_keys,
                )
                edges = relabelled.drop(endpoint).withColumnRenamed("label", endpoint)

        labels = edges.toDF("node", "label").filter("false")
        for contraction, n_directed_edges in reversed(contractions):
            hot_keys = HotKeys.of(contraction, "label", at_most=n_directed_edges)
            resolved = salted_join(
                contraction, labels.toDF("label", "final"), "label", "left", hot_keys
            )
            labels = resolved.select(
                "node", F.coalesce("final", "label").alias("label")
            )
        return materialize(labels)


def assign_group_ids(members: DataFrame, **sum_columns: str) -> DataFrame:
    """Group nodes by ``label`` and return each ``node`` with its ``group_id`` (the smallest node) and ``group_size``.

    Each ``name=column`` argument adds that column's sum over the group. ``members`` should be materialized.
    """
    groups = members.groupBy("label").agg(
        F.min("node").alias("group_id"),
        F.count("*").alias("group_size"),
        *(F.sum(column).alias(name) for name, column in sum_columns.items()),
    )
    return salted_join(members.select("node", "label"), groups, "label").drop("label")


def bipartite_bfs(
    sources: DataFrame, forward_edges: DataFrame, backward_edges: DataFrame
) -> DataFrame:
    """Run breadth-first search on a directed bipartite graph, returning every reachable ``node`` with its ``depth``.

    Edges are (``node``, ``target``). ``forward_edges`` lead from the side of ``sources``, which has the even depths,
    and ``backward_edges`` lead back to it. Each iteration follows only the edges of the current frontier.
    """
    frontier = materialize(sources.select("node", F.lit(0).alias("depth")))
    # Visited nodes on each side of the graph, stored as a few DataFrames per side.
    visited_by_side: list[list[DataFrame]] = [[frontier], []]
    with (
        repeated_lookups(forward_edges, "node") as lookup_forward,
        repeated_lookups(backward_edges, "node") as lookup_backward,
    ):
        for depth in count(1):
            lookup_edges, visited = (lookup_backward, lookup_forward)[
                depth % 2
            ], visited_by_side[depth % 2]
            neighbours = (
                lookup_edges(frontier.select("node"))
                .select(F.col("target").alias("node"))
                .distinct()
            )
            if visited:
                neighbours = neighbours.join(
                    reduce(DataFrame.union, visited), "node", "left_anti"
                )
            frontier, metrics = materialize_measured(
                neighbours.withColumn("depth", F.lit(depth)), n_nodes=F.count("*")
            )
            if not metrics["n_nodes"]:
                return reduce(DataFrame.union, visited_by_side[0] + visited_by_side[1])
            visited.append(frontier)
            if len(visited) > 16:
                visited[:] = [
                    materialize(reduce(DataFrame.union, visited).hint("rebalance"))
                ]


def bipartite_pagerank(
    cells: DataFrame,
    damping: float = 0.85,
    tolerance: float = 0.005,
    max_passes: int = 500,
) -> DataFrame:
    """Compute the PageRank (``share``) of each ``row_id`` in a matrix of positive values.

    With probability ``damping`` the random walk moves from a row to a column and on to a row, weighted by the
    values; otherwise it teleports to a random row. The row-to-row transition matrix is never built. Its eigenvalues
    lie in [0, 1], so Chebyshev iteration applies and needs far fewer iterations than power iteration.
    Iteration stops once the residuals guarantee that every share is within the relative ``tolerance``.
    """
    row_totals, metrics = materialize_measured(
        cells.groupBy("row_id").agg(F.sum("value").alias("total")),
        n_rows=F.count("*"),
        grand_total=F.sum("total"),
    )
    if not metrics["n_rows"]:
        return row_totals.select("row_id", F.lit(0.0).alias("share"))
    teleport_prob = (1 - damping) / metrics["n_rows"]
    state = row_totals.withColumns(
        {
            "share": teleport_prob + damping * F.col("total") / metrics["grand_total"],
            "move": F.lit(0.0),
        }
    )

    # If the residuals are at most c times the teleport probability, the errors are at most c times the shares.
    # The row totals are also stationary under the walk, giving a second bound that is tighter for high-rank rows.
    teleport_bound = F.max(F.abs("residual")) / teleport_prob
    row_total_bound = F.expr(
        "max(abs(residual) / total) * max(total / greatest(share, 1e-200))"
    ) / (1 - damping)
    error_bound = F.least(teleport_bound, row_total_bound * (1 + tolerance))

    with (
        Workspace(cells.sparkSession) as workspace,
        repeated_lookups(cells, "row_id") as lookup_by_row,
        repeated_lookups(cells, "col_id") as lookup_by_column,
    ):
        for momentum, step_size in islice(_chebyshev_steps(1 - damping, 1), max_passes):
            outflows = lookup_by_row(
                state.selectExpr("row_id", "share / total AS density")
            )
            column_densities = outflows.groupBy("col_id").agg(
                F.expr("sum(value * density) / sum(value)").alias("density")
            )
            inflows = (
                lookup_by_column(column_densities)
                .groupBy("row_id")
                .agg(F.expr("sum(value * density)").alias("inflow"))
            )
            with_residuals = state.join(inflows, "row_id").withColumn(
                "residual", teleport_prob + damping * F.col("inflow") - F.col("share")
            )
            state, metrics = workspace.advance(
                with_residuals.drop("inflow"), error=error_bound
            )
            if metrics["error"] <= tolerance:
                return workspace.keep(state).select("row_id", "share")
            update = momentum * F.col("move") + step_size * F.col("residual")
            state = state.withColumns(
                {"move": update, "share": F.col("share") + update}
            )
    raise RuntimeError(f"The walk did not settle in {max_passes} passes.")


def _chebyshev_steps(
    min_eigenvalue: float, max_eigenvalue: float
) -> Iterator[tuple[float, float]]:
    """Yield each iteration's momentum and step size: the weights of the previous update and of the residual."""
    centre = (max_eigenvalue + min_eigenvalue) / 2
    radius = (max_eigenvalue - min_eigenvalue) / 2
    yield 0.0, 1 / centre
    ratio = radius / centre
    while True:
        step_size = 2 / (2 * centre - radius * ratio)
        yield ratio * step_size * radius / 2, step_size
        ratio = step_size * radius / 2


@dataclass(frozen=True)
class Communities:
    """Community detection result: each ``node``'s ``label``, the modularity and the number of iterations run."""

    labels: DataFrame
    modularity: float
    n_passes: int


def propagate_labels(
    edges: DataFrame, max_passes: int = 1_000, warmup_passes: int = 40
) -> Communities:
    """Detect communities in an undirected graph whose materialized edges (``a``, ``b``) are each listed once.

    Every node repeatedly adopts the most frequent label among its neighbours (Raghavan, Albert and Kumara, 2007),
    until no node's label is outvoted. During the first ``warmup_passes``, ties are broken at random, since small
    communities get stuck if nodes prefer their current label. After that a tied node keeps its label; otherwise, in a
    large graph, some tie-break would always destabilize a neighbour. Half of the nodes, chosen by hash, skip each
    warm-up iteration and an eighth skip each later one, which prevents two nodes from swapping labels indefinitely.
    Vote counts are updated incrementally: only nodes that change label or are outvoted send deltas.
    """
    votes = symmetrize_pairs(edges).selectExpr(
        "a AS voter", "b AS node", "1L AS n_votes", "0L AS is_own"
    )
    # A zero-vote self-loop marks each node's current label in its vote counts.
    vote_edges = votes.union(
        votes.select("node").distinct().selectExpr("node", "node", "0L", "1L")
    )
    sum_exprs = [F.sum(name).alias(name) for name in ("n_votes", "is_own")]
    with (
        Workspace(edges.sparkSession) as workspace,
        repeated_lookups(vote_edges, "voter") as lookup_by_voter,
    ):
        vote_counts = workspace.table(
            vote_edges.groupBy("node", F.col("voter").alias("label")).agg(*sum_exprs)
        )
        for iteration in range(max_passes):
            is_warmup = iteration < warmup_passes
            vote_summary = _summarize_label_votes(
                vote_counts, iteration, keep_ties=not is_warmup
            )
            label_updates = vote_summary.selectExpr(
                "node AS voter",
                "label AS given_up",
                f"IF(xxhash64(node, {iteration}) < {0 if is_warmup else 3 * 2**61}, best.label, label) AS chosen",
                "n_inside < best.n_votes AS is_outvoted",
            )
            vote_deltas = (
                lookup_by_voter(
                    label_updates.filter("is_outvoted OR chosen != given_up")
                )
                .selectExpr("*", "stack(2, given_up, -1, chosen, 1) AS (label, sign)")
                .selectExpr(
                    "node",
                    "label",
                    "sign * n_votes AS n_votes",
                    "sign * is_own AS is_own",
                    "is_outvoted",
                )
            )
            updated_counts, metrics = workspace.measured(
                vote_deltas.union(
                    vote_counts.selectExpr(
                        "node", "label", "n_votes", "is_own", "false"
                    )
                )
                .groupBy("node", "label")
                .agg(*sum_exprs, F.bool_or("is_outvoted").alias("is_contested"))
                .filter("n_votes > 0 OR is_own > 0"),
                n_contested=F.count_if("is_contested"),
                n_links=F.sum("n_votes"),
            )
            if not metrics["n_contested"]:
                final_summary = materialize(vote_summary)
                return Communities(
                    final_summary.select("node", "label"),
                    _modularity(final_summary, metrics["n_links"]),
                    iteration + 1,
                )
            workspace.release(vote_counts)
            vote_counts = updated_counts
    raise RuntimeError(f"The labels did not settle in {max_passes} passes.")


def _summarize_label_votes(
    vote_counts: DataFrame, iteration: int, keep_ties: bool
) -> DataFrame:
    """Return each ``node``'s ``degree``, current ``label``, votes for it (``n_inside``) and top candidate (``best``)."""
    ranking_columns = "n_votes, is_own" if keep_ties else "n_votes"
    return vote_counts.groupBy("node").agg(
        F.expr(
            f"max(struct({ranking_columns}, xxhash64(node, label, {iteration}) AS luck, label)) AS best"
        ),
        F.expr("sum(n_votes) AS degree"),
        F.expr("max_by(label, is_own) AS label"),
        F.expr("max_by(n_votes, is_own) AS n_inside"),
    )


def _modularity(vote_summary: DataFrame, n_directed_edges: int | None) -> float:
    """Compute the fraction of edges that lie within communities, minus the fraction expected by chance."""
    internal_fraction, degree_fraction = (
        F.sum(name) / n_directed_edges for name in ("n_inside", "degree")
    )
    contributions = vote_summary.groupBy("label").agg(
        (internal_fraction - degree_fraction * degree_fraction).alias("gain")
    )
    return contributions.agg(F.sum("gain")).first()[0] or 0.0
