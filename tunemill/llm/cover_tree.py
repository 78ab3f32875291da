"""Exact top-k inner product search, using one cover tree over the queries and one over the data.

The traversal is the dual-tree max-kernel search of Curtin and Ram (2014). The covering radii of a query node and
a data node give an upper bound on all scores between their points, and the pair is pruned once that falls below
the lower bound on the k-th score of the node's queries. The top level is shared by all blocks
(:mod:`tunemill.llm.tree_top`): queries first search their highest-scoring cell, and then only the blocks that the
same bound cannot prune. The speedup depends on how clustered the data is.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunemill.llm.arrays import concat_ranges
from tunemill.llm.tree_top import VoronoiCells, choose_centres
from tunemill.llm.vector_blocks import (
    Block,
    Matches,
    Vectors,
    top_k_matches,
    top_n_per_row,
    exact_scores,
    is_finite,
    search_pairs,
)
from tunemill.scratch import materialize, materialize_measured
from tunemill.sources.tables import empty_df

# The covering radius shrinks by this factor at each tree level.
SCALE_BASE = 1.3

_SIBLING_BATCH_SIZE = 128
# Radii are padded by this fraction of the vector norm, which far exceeds any rounding error.
_EPSILON = 1e-9


def quantize(table: DataFrame, scale: int) -> DataFrame:
    """Quantize each component x of ``embedding`` to floor(scale * x). Non-finite vectors become null."""
    vector = F.col("embedding")
    quantized = F.transform(vector, lambda x: F.floor(x.cast("double") * scale))
    return table.withColumn("embedding", F.when(is_finite(vector), quantized))


def exact_top_k(
    queries: DataFrame, data: DataFrame, k: int, block_size: int = 8192
) -> DataFrame:
    """Return each query's top ``k`` inner products as ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

    Both tables need a ``vec_id`` and an integer ``embedding`` (see :func:`quantize`); other columns are ignored.
    Ties are broken by the smaller id, and self-matches are excluded. Rows with a null id, vector or component are
    dropped, duplicate ids are deduplicated by keeping the greatest vector, and shorter vectors are zero-padded. With
    fewer than ``k`` candidates all are returned, so an empty table gives no rows. Raises an error if vector norms
    are large enough for a score to overflow 64 bits.
    """
    query_side, data_side = Vectors.of(queries, "long"), Vectors.of(data, "long")
    top_k_df = top_k_matches(
        empty_df(data.sparkSession, "query_id bigint, vec_id bigint, score bigint"), k
    )
    if not query_side.at_most or not data_side.at_most:
        return top_k_df
    centres = choose_centres(
        data_side, block_size, max(query_side.width, data_side.width)
    )
    query_side, data_side = (
        VoronoiCells.of(side, centres, block_size, build_tree)
        for side in (query_side, data_side)
    )

    def update_top_k(current_df: DataFrame, pairs_df: DataFrame) -> DataFrame:
        pairs_df, metrics = materialize_measured(pairs_df, n_pairs=F.count("*"))
        if not metrics["n_pairs"]:
            return current_df
        left_df = pairs_df.join(
            query_side.blocks.toDF("query_block", "queries").hint("merge"),
            "query_block",
        )
        right_df = pairs_df.drop("floor").join(
            data_side.blocks.toDF("data_block", "data").hint("merge"), "data_block"
        )
        matches_df = search_pairs(
            left_df,
            right_df,
            metrics["n_pairs"],
            partial(search_trees, n_best=k + 1),
            "long",
        )
        return top_k_matches(matches_df.union(current_df.drop("rank")), k)

    centre_scores = query_side.centres @ data_side.centres.T
    is_best_cell = centre_scores.argmax(axis=1)[:, None] == np.arange(
        centre_scores.shape[1]
    )
    initial_pairs_df = query_side.block_pairs(
        data_side, is_best_cell, np.full(len(centre_scores), -np.inf)
    )
    top_k_df = materialize(update_top_k(top_k_df, initial_pairs_df))
    lower_bounds = query_side.worst_scores(top_k_df.filter(F.col("rank") == k))
    candidate_pairs_df = query_side.block_pairs(
        data_side, query_side.bounds(data_side) >= lower_bounds[:, None], lower_bounds
    )
    return update_top_k(
        top_k_df,
        candidate_pairs_df.join(
            initial_pairs_df, ["query_block", "data_block"], "left_anti"
        ),
    )


def build_tree(vectors: np.ndarray) -> Block:
    """Build a cover tree stored as arrays indexed by node, with node 0 as the root.

    All points in a node's subtree lie within ``radius`` of its ``centre``, which is one of them. A leaf holds one
    point and its duplicates: ``n_members`` entries of ``members`` starting at ``first_member``.
    """
    points = vectors.astype(float)
    # Each entry is (centre, indices of the subtree's points, their distances from the centre).
    nodes = [(0, np.arange(len(points)), _euclidean_distances(points, 0))]
    first_child = []
    n_children = []
    radii = []
    leaf_members = []
    while len(radii) < len(nodes):
        centre, point_indices, distances = nodes[len(radii)]
        radii.append(distances.max())
        children = (
            _build_children(points, centre, point_indices, distances)
            if radii[-1]
            else []
        )
        leaf_members.append(point_indices[:0] if children else point_indices)
        first_child.append(len(nodes))
        n_children.append(len(children))
        nodes += children

    centres = np.array([centre for centre, _, _ in nodes])
    norms = np.linalg.norm(points, axis=1)[centres]
    n_members = np.array([len(members) for members in leaf_members])
    return {
        "centre": centres,
        "norm": norms,
        "radius": radii + _EPSILON * (norms + radii),
        "first_child": np.array(first_child),
        "n_children": np.array(n_children),
        "members": np.concatenate(leaf_members),
        "first_member": np.cumsum(n_members) - n_members,
        "n_members": n_members,
    }


def _euclidean_distances(points: np.ndarray, centre: int) -> np.ndarray:
    differences = points - points[centre]
    return np.sqrt(np.einsum("ij,ij->i", differences, differences))


def _build_children(
    points: np.ndarray, centre: int, point_indices: np.ndarray, distances: np.ndarray
) -> list[tuple]:
    """Build a node's children at the next scale: its own centre, plus other centres more than that scale apart."""
    scale = SCALE_BASE ** (
        math.ceil(math.log(distances.max(), SCALE_BASE) - _EPSILON) - 1
    )
    subtree_points = points[point_indices]
    centres = [centre]
    nearest, distances = np.zeros(len(point_indices), int), distances.copy()
    while distances[farthest := distances.argmax()] > scale:
        new_distances = _euclidean_distances(subtree_points, farthest)
        nearest[new_distances < distances] = len(centres)
        np.minimum(distances, new_distances, out=distances)
        centres.append(point_indices[farthest])
    return [
        (child, point_indices[nearest == i], distances[nearest == i])
        for i, child in enumerate(centres)
    ]


def search_trees(
    queries: Block, data: Block, n_best: int, floor: float = -math.inf
) -> Iterator[Matches]:
    """Yield each query's top ``n_best`` matches by dual-tree traversal; those scoring below ``floor`` may be pruned."""
    if queries["norm"].max() * data["norm"].max() >= 2.0**63:
        raise OverflowError(
            "The vectors are too long for 64-bit inner products; quantize them more coarsely."
        )
    query_points = queries["vectors"].astype(float)
    data_points = data["vectors"].astype(float)
    root = np.zeros(1, int)
    # Each entry is a batch of sibling query nodes and the data nodes not yet pruned for them.
    stack = [(root, root)]
    while stack:
        query_nodes, data_nodes = stack.pop()
        scores = (
            query_points[queries["centre"][query_nodes]]
            @ data_points[data["centre"][data_nodes]].T
        )
        is_candidate = _may_hold_matches(
            queries, data, query_nodes, data_nodes, scores, n_best, floor
        )
        is_leaf = queries["n_children"][query_nodes] == 0
        for row in np.flatnonzero(~is_leaf):
            query_children, data_children = _expand_nodes(
                queries, query_nodes[[row]]
            ), _expand_nodes(data, data_nodes[is_candidate[row]])
            starts = range(0, len(query_children), _SIBLING_BATCH_SIZE)
            stack += [
                (query_children[start : start + _SIBLING_BATCH_SIZE], data_children)
                for start in starts
            ]

        candidate_nodes = data_nodes[is_candidate[is_leaf].any(axis=0)]
        if data["n_children"][candidate_nodes].any():
            stack.append((query_nodes[is_leaf], _expand_nodes(data, candidate_nodes)))
        elif len(candidate_nodes):
            rows, columns = np.nonzero(is_candidate[is_leaf])
            yield _score_leaf_pairs(
                queries, data, query_nodes[is_leaf][rows], data_nodes[columns], n_best
            )


def _may_hold_matches(
    queries: Block,
    data: Block,
    groups: np.ndarray,
    nodes: np.ndarray,
    scores: np.ndarray,
    n_best: int,
    floor: float,
) -> np.ndarray:
    """Return a mask of the query ``groups`` and data ``nodes`` pairs that their centre ``scores`` cannot prune."""
    radius = queries["radius"][groups]
    kth_lower_bound = floor
    # Against any data centre, a query's score differs from that of its group's centre by at most this margin.
    margin = np.outer(radius, data["norm"][nodes])
    if len(nodes) >= n_best:
        kth_lower_bound = np.maximum(
            np.partition(scores - margin, -n_best, axis=1)[:, [-n_best]], floor
        )
    return (
        scores
        + margin
        + np.outer(queries["norm"][groups] + radius, data["radius"][nodes])
        >= kth_lower_bound
    )


def _expand_nodes(tree: Block, nodes: np.ndarray) -> np.ndarray:
    """Replace internal nodes with their children, keeping leaves."""
    n_children = tree["n_children"][nodes]
    return np.concatenate(
        [nodes[n_children == 0], concat_ranges(tree["first_child"][nodes], n_children)]
    )


def _score_leaf_pairs(
    queries: Block, data: Block, groups: np.ndarray, leaves: np.ndarray, n_best: int
) -> Matches:
    """Score candidate leaf pairs with integer arithmetic, and return the top matches for every duplicate of each query."""
    # Duplicates have equal scores and are sorted by id, so only the first n_best members of a data leaf can qualify.
    n_candidates = np.minimum(data["n_members"][leaves], n_best)
    groups = np.repeat(groups, n_candidates)
    columns = data["members"][concat_ranges(data["first_member"][leaves], n_candidates)]
    scores = exact_scores(
        queries["vectors"], data["vectors"], queries["centre"][groups], columns
    )
    groups, columns, scores = top_n_per_row(groups, columns, scores, n_best)
    n_copies = queries["n_members"][groups]
    rows = queries["members"][concat_ranges(queries["first_member"][groups], n_copies)]
    return rows, np.repeat(columns, n_copies), np.repeat(scores, n_copies)
