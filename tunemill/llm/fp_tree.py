"""A frequent-pattern tree (Han, Pei and Yin, 2000) over one batch of documents, with branch-and-bound top-k search.

A document's path lists its terms in descending order of frequency, so documents with the same common terms share a
prefix. The tree is path-compressed: only branching nodes are stored, and each document is a leaf at the end of its
path. A score increases with every term count and decreases with the length norm. The maximum counts and minimum norm
in a subtree therefore give an upper bound on its scores, and at a leaf the bound is the exact score.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tunemill.llm.arrays import (
    lengths_to_offsets,
    lengths_to_parent_indices,
    iter_chunk_slices,
    concat_ranges,
)

# The field order is the sort key: an ascending sort puts the best hit first.
HIT_DTYPE = np.dtype([("loss", np.int64), ("doc_id", np.int64), ("lacks_id", bool)])

_TERMS_PER_STEP = 2**15


@dataclass(frozen=True)
class Bm25:
    """BM25 in integer arithmetic, so that scores do not depend on summation order. ``k1`` and ``b`` are scaled."""

    k1_tenths: int = 8
    b_percent: int = 90

    def __post_init__(self) -> None:
        if self.k1_tenths < 0 or not 0 <= self.b_percent <= 100:
            raise ValueError(
                "k1 must not be negative, and b must lie between 0 and 100 percent."
            )

    def saturation(self, counts: np.ndarray, norms: np.ndarray) -> np.ndarray:
        """Return the saturated term frequency, from 0 to 1,000,000. An average-length document has a norm of 100."""
        return 10**9 * counts // np.maximum(1000 * counts + self.k1_tenths * norms, 1)


class QueryBatch(NamedTuple):
    """Queries stored as flat ``terms`` and ``weights``, delimited by ``offsets``. Every query has at least one term."""

    offsets: np.ndarray
    terms: np.ndarray
    weights: np.ndarray


class TopKHits:
    """The running top ``k`` hits for each query. An empty slot has a ``loss`` (negated score) of 0."""

    def __init__(self, n_queries: int, k: int):
        self.hits = np.zeros((n_queries, k), HIT_DTYPE)

    def admit(
        self, query_ids: np.ndarray, bounds: np.ndarray, min_doc_ids: np.ndarray
    ) -> np.ndarray:
        """Return whether a document with this score upper bound and minimum id could enter the query's top k."""
        kth = self.hits[query_ids, -1]
        return (bounds > -kth["loss"]) | (
            (bounds == -kth["loss"]) & (bounds > 0) & (min_doc_ids <= kth["doc_id"])
        )

    def add(self, query_ids: np.ndarray, hits: np.ndarray) -> None:
        """Merge new hits into each query's results and keep the top k."""
        updated = np.unique(query_ids)
        k = self.hits.shape[1]
        keys = np.concatenate([updated.repeat(k), query_ids])
        merged = np.concatenate([self.hits[updated].ravel(), hits])
        order = np.lexsort(
            (*(merged[name] for name in reversed(HIT_DTYPE.names)), keys)
        )
        self.hits[updated] = merged[
            order[np.searchsorted(keys[order], updated)[:, None] + np.arange(k)]
        ]


class FpTree:
    """An FP-tree over documents given as flat ``terms`` and ``counts``, with ``lengths`` entries per document.

    Lower term ids denote more frequent terms. Node ids start with the documents in input order, followed by the root
    and the other internal nodes.
    """

    def __init__(
        self,
        doc_ids: pa.Array,
        norms: np.ndarray,
        lengths: np.ndarray,
        terms: np.ndarray,
        counts: np.ndarray,
    ):
        self._root = len(lengths)
        self._owners = lengths_to_parent_indices(lengths)
        path_order = np.argsort(self._owners << 32 | terms)
        self._terms = terms[path_order]
        self._counts = counts[path_order]
        self._lacks_id = doc_ids.is_null().to_numpy(zero_copy_only=False)
        self._edges = _build_trie_edges(*_sort_paths(self._terms, lengths))

        children, parents = np.array(self._edges).T
        self._children = children[np.argsort(parents, kind="stable")]
        self._n_children = np.bincount(parents)
        self._first_child = lengths_to_offsets(self._n_children)
        self._smallest_norms = self._minima(norms)
        self._smallest_ids = self._minima(
            doc_ids.fill_null(np.iinfo(np.int64).max).to_numpy()
        )

    def _minima(self, values: np.ndarray) -> np.ndarray:
        subtree_min = values.tolist() + [int(values.max())] * (
            len(self._n_children) - self._root
        )
        for child, parent in self._edges:
            subtree_min[parent] = min(subtree_min[parent], subtree_min[child])
        return np.array(subtree_min, np.int64)

    def _greatest_counts(self, terms: np.ndarray) -> np.ndarray:
        """Return a node-by-term matrix of the maximum count in each subtree. ``terms`` must be sorted ascending."""
        matches = np.flatnonzero(np.isin(self._terms, terms, kind="table"))
        max_counts = np.zeros(
            (len(self._n_children), len(terms)), np.min_scalar_type(self._counts.max())
        )
        max_counts[
            self._owners[matches], np.searchsorted(terms, self._terms[matches])
        ] = self._counts[matches]
        for child, parent in self._edges:
            np.maximum(max_counts[parent], max_counts[child], out=max_counts[parent])
        return max_counts

    def search(
        self, queries: QueryBatch, query_slice: slice, top_k: TopKHits, bm25: Bm25
    ) -> int:
        """Update ``top_k`` with this tree's hits for the selected queries and return the number of bounds computed.

        Each query is searched depth-first, highest bound first, pruning subtrees that cannot beat its k-th hit.
        All queries share one stack, so that each step vectorizes many node visits.
        """
        lengths = np.diff(queries.offsets)
        base_offset = queries.offsets[query_slice.start]
        terms, columns = np.unique(
            queries.terms[base_offset : queries.offsets[query_slice.stop]],
            return_inverse=True,
        )
        max_counts = self._greatest_counts(terms)

        def compute_upper_bounds(
            query_ids: np.ndarray, nodes: np.ndarray
        ) -> np.ndarray:
            entries = concat_ranges(queries.offsets[query_ids], lengths[query_ids])
            rows = nodes.repeat(lengths[query_ids])
            counts = max_counts[rows, columns[entries - base_offset]].astype(np.int64)
            term_scores = queries.weights[entries] * bm25.saturation(
                counts, self._smallest_norms[rows]
            )
            return np.add.reduceat(
                term_scores, lengths_to_offsets(lengths[query_ids])[:-1]
            )

        selected_query_ids = np.arange(query_slice.start, query_slice.stop)
        stack = [
            np.stack(
                np.broadcast_arrays(
                    selected_query_ids, self._root, np.iinfo(np.int64).max
                )
            )
        ]
        n_bounds_computed = 0
        while stack:
            # A visit is (query, node, parent's bound). Recheck it, as the k-th hit may have improved since the push.
            query_ids, nodes, bounds = visits = stack.pop()
            query_ids, nodes, _ = visits[
                :, top_k.admit(query_ids, bounds, self._smallest_ids[nodes])
            ]
            bounds = compute_upper_bounds(query_ids, nodes)
            n_bounds_computed += len(nodes)
            is_candidate = top_k.admit(query_ids, bounds, self._smallest_ids[nodes])

            if len(leaves := np.flatnonzero(is_candidate & (nodes < self._root))):
                fields = [
                    -bounds[leaves],
                    self._smallest_ids[nodes[leaves]],
                    self._lacks_id[nodes[leaves]],
                ]
                top_k.add(query_ids[leaves], np.rec.fromarrays(fields, dtype=HIT_DTYPE))
            internal = np.flatnonzero(is_candidate & (nodes >= self._root))
            internal = internal[np.argsort(bounds[internal], kind="stable")]
            fan_outs = self._n_children[nodes[internal]]
            children = self._children[
                concat_ranges(self._first_child[nodes[internal]], fan_outs)
            ]
            next_visits = np.stack(
                [
                    query_ids[internal].repeat(fan_outs),
                    children,
                    bounds[internal].repeat(fan_outs),
                ]
            )
            stack.extend(
                next_visits[:, chunk]
                for chunk in iter_chunk_slices(lengths[next_visits[0]], _TERMS_PER_STEP)
            )
        return n_bounds_computed


def _sort_paths(
    terms: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return document indices sorted by path, and each path's longest common prefix (LCP) length with the next."""
    offsets = lengths_to_offsets(lengths)
    buffers = [
        None,
        pa.py_buffer(4 * offsets),
        pa.py_buffer(terms.astype(">u4").tobytes()),
    ]
    order = pc.sort_indices(
        pa.Array.from_buffers(pa.large_binary(), len(lengths), buffers)
    ).to_numpy()
    max_lcp = np.minimum(lengths[order[:-1]], lengths[order[1:]])
    left, right = (
        terms[concat_ranges(offsets[docs], max_lcp)] for docs in (order[:-1], order[1:])
    )
    mismatches = np.append(np.flatnonzero(left != right), len(left))
    starts = lengths_to_offsets(max_lcp)[:-1]
    return order, np.append(
        np.minimum(mismatches[np.searchsorted(mismatches, starts)] - starts, max_lcp), 0
    )


def _build_trie_edges(
    order: np.ndarray, lcp_lengths: np.ndarray
) -> list[tuple[int, int]]:
    """Return the (child, parent) edges of the compressed trie in post-order."""
    root, edges = len(order), []
    n_nodes, stack = root + 1, [(0, root)]
    for node, depth in zip(order.tolist(), lcp_lengths.tolist()):
        while stack[-1][0] > depth:
            edges.append((node, node := stack.pop()[1]))
        if stack[-1][0] < depth:
            stack.append((depth, n_nodes))
            n_nodes += 1
        edges.append((node, stack[-1][1]))
    return edges
