"""Approximate nearest neighbour search by inner product, using randomly rotated one-bit codes (Gao and Long, 2024).

Each vector is quantized to the sign bits of its randomly rotated residual from the block centroid, plus two
scalars: a correction factor that makes the estimated inner product with a query unbiased, and a standard deviation
that bounds the estimation error.

Queries are scanned against the codes only, which are shuffled in index shards ("shelves") of several blocks. The first
pass merges each query's lower bounds across all shards into a score threshold ("bar"), and the second selects the
vectors whose upper bound reaches it. These candidates are reranked grouped by data block, so the full vectors are not
replicated for every query block.
"""

from __future__ import annotations

import io
import math
from collections.abc import Callable, Iterator
from dataclasses import replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunemill.llm.arrays import (
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
)
from tunemill.llm.vector_blocks import (
    Block,
    Blocks,
    Matches,
    Vectors,
    top_k_matches,
    top_n_per_row,
    assign_block,
    exact_scores,
    search_blocks,
)
from tunemill.operators.skew import MAX_TASKS, salted_join
from tunemill.scratch import Workspace, materialize

Estimator = Callable[[np.ndarray, Block], Iterator[tuple[int, np.ndarray, np.ndarray]]]

_QUERY_BATCH_SIZE = 128
_BLOCKS_PER_SHARD = 16
# Reranking a block is split across several tasks when its requests exceed this size.
_REQUEST_BYTES_PER_TASK = 2**26
# Estimates are computed in single precision, so their error is taken to be at least this fraction of the vector norm.
_ROUNDING_TOLERANCE = 1e-6
_PER_VECTOR_FIELDS = ("ids", "bits", "correction", "deviation", "n_earlier_copies")


def approximate_neighbours(
    queries: DataFrame,
    data: DataFrame,
    k: int,
    n_bits: int = 256,
    confidence: float = 2.0,
    block_size: int = 8192,
    seed: int = 0,
) -> DataFrame:
    """Return each query's approximate top ``k``: ``query_id``, 1-based ``rank``, ``vec_id`` and the exact ``score``.

    Both inputs need ``vec_id`` and ``embedding`` columns; other columns are ignored. Every row is indexed with
    ``n_bits`` bits, or one per dimension if that is more. Error bounds are ``confidence`` standard deviations wide,
    so at 2 a borderline neighbour is missed at most about 1 time in 40.

    Ties are broken by the smaller id, and a query never matches its own id. Rows with a null id are dropped, as are
    null, empty, zero and non-finite vectors. Duplicate ids are deduplicated to their greatest vector, and shorter
    vectors are zero-padded. With fewer than ``k`` candidates all are returned; an empty input yields no rows.
    """
    is_nonzero = F.exists("embedding", lambda x: x != 0)
    query_vectors, data_vectors = (
        Vectors.of(df.filter(is_nonzero), "double") for df in (queries, data)
    )
    width = max(query_vectors.width, data_vectors.width)
    rotation = random_rotation(width, max(n_bits, width, 2), seed)
    bounds = partial(_estimate_bounds, rotation=rotation, confidence=confidence, k=k)
    with Workspace(data.sparkSession) as workspace:
        partitioned = (
            side.blocks(block_size, width, lambda vectors: {})
            for side in (query_vectors, data_vectors)
        )
        query_blocks, data_blocks = (
            replace(blocks, rows=workspace.table(blocks.rows)) for blocks in partitioned
        )
        shards = _build_index_shards(workspace, data_blocks, rotation)
        lower_bounds = search_blocks(
            query_blocks,
            shards,
            k,
            partial(_top_lower_bounds, bounds=bounds, n_best=k + 1),
            "double",
        )
        requests = workspace.table(
            _requests(
                query_blocks, shards, lower_bounds.filter(F.col("rank") == k), bounds
            )
        )
        return materialize(
            top_k_matches(_rerank_candidates(requests, data_blocks, k + 1), k)
        )


def random_rotation(width: int, n_bits: int, seed: int) -> np.ndarray:
    """Return the first ``width`` rows of a random orthogonal matrix, which pad a vector to ``n_bits`` and rotate it."""
    orthogonal, triangular = np.linalg.qr(
        np.random.default_rng(seed).normal(size=(n_bits, width))
    )
    return (orthogonal * np.sign(np.diag(triangular))).T


def _normalize_and_rotate(
    vectors: np.ndarray, rotation: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the rotated unit vectors and the original norms."""
    norms = np.linalg.norm(vectors, axis=1)
    return (vectors / np.where(norms > 0, norms, 1)[:, None]) @ rotation, norms


def encode(vectors: np.ndarray, rotation: np.ndarray) -> Block:
    """Quantize a block into its ``centroid`` and each vector's packed ``bits``, ``correction`` and ``deviation``.

    ``n_earlier_copies`` counts the duplicates that precede a vector and therefore win every tie against it.
    """
    n_bits = rotation.shape[1]
    centroid = vectors.mean(axis=0)
    directions, norms = _normalize_and_rotate(vectors - centroid, rotation)
    # Cosine similarity between a direction and its sign vector; about 0.8 after a random rotation.
    cosine = np.where(norms > 0, np.abs(directions).sum(axis=1) / np.sqrt(n_bits), 1)
    deviation = norms * np.sqrt(np.maximum(cosine**-2 - 1, 0) / (n_bits - 1))
    _, group_ids, n_copies = np.unique(
        vectors, axis=0, return_inverse=True, return_counts=True
    )
    n_earlier_copies = np.empty(len(vectors), np.int32)
    n_earlier_copies[np.argsort(group_ids.ravel(), kind="stable")] = concat_ranges(
        0, n_copies
    )
    return {
        "centroid": centroid,
        "bits": np.packbits(directions > 0, axis=1),
        "correction": norms / (cosine * np.sqrt(n_bits)),
        "deviation": deviation + _ROUNDING_TOLERANCE * np.linalg.norm(vectors, axis=1),
        "n_earlier_copies": n_earlier_copies,
    }


def estimate_inner_products(
    queries: np.ndarray, codes: Block, rotation: np.ndarray
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield the start row, estimated inner products and their standard deviations for each batch of queries."""
    signs = (
        np.unpackbits(codes["bits"], axis=1, count=rotation.shape[1]).astype(np.float32)
        * 2
        - 1
    )
    for start in range(0, len(queries), _QUERY_BATCH_SIZE):
        batch = queries[start : start + _QUERY_BATCH_SIZE]
        directions, norms = _normalize_and_rotate(batch, rotation)
        residual_scores = (directions.astype(np.float32) @ signs.T) * np.outer(
            norms, codes["correction"]
        )
        yield start, residual_scores + (batch @ codes["centroid"])[:, None], np.outer(
            norms, codes["deviation"]
        )


def _estimate_bounds(
    queries: np.ndarray, codes: Block, rotation: np.ndarray, confidence: float, k: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield lower and upper bounds around :func:`estimate_inner_products`.

    Both bounds are minus infinity for duplicates with too many earlier copies to reach any top ``k``.
    """
    is_excess_duplicate = codes["n_earlier_copies"] > k
    for start, estimate, margin in estimate_inner_products(queries, codes, rotation):
        estimate[:, is_excess_duplicate] = -np.inf
        margin *= confidence
        yield start, estimate - margin, estimate + margin


def _serialize_arrays(**arrays: np.ndarray) -> bytes:
    np.savez(buffer := io.BytesIO(), **arrays)
    return buffer.getvalue()


def _deserialize_arrays(payload: bytes) -> Block:
    return dict(np.load(io.BytesIO(payload)))


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    return (
        batch.slice(i, 1).to_pylist()[0] for batch in batches for i in range(len(batch))
    )


def _build_index_shards(
    workspace: Workspace, data: Blocks, rotation: np.ndarray
) -> Blocks:
    """Build the index: one row per shard, holding the codes of consecutive blocks without their full vectors."""

    def encode_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _iter_rows(batches):
            block = _deserialize_arrays(row["arrays"])
            codes = _serialize_arrays(
                ids=block["ids"], **encode(block["vectors"], rotation)
            )
            yield pa.record_batch({"block": [row["block"]], "codes": [codes]})

    def build_shard(key: tuple[pa.Scalar], group: pa.Table) -> pa.Table:
        blocks = [_deserialize_arrays(codes) for codes in group["codes"].to_pylist()]
        shard = _serialize_arrays(
            blocks=group["block"].to_numpy(),
            offsets=lengths_to_offsets([len(codes["ids"]) for codes in blocks]),
            centroids=np.stack([codes["centroid"] for codes in blocks]),
            **{
                name: np.concatenate([codes[name] for codes in blocks])
                for name in _PER_VECTOR_FIELDS
            },
        )
        return pa.table({"shelf": [key[0].as_py()], "arrays": [shard]})

    encoded = data.rows.mapInArrow(encode_blocks, "block long, codes binary")
    by_shard = encoded.withColumn(
        "shelf", F.expr(f"block div {_BLOCKS_PER_SHARD}")
    ).groupBy("shelf")
    shards = workspace.table(
        by_shard.applyInArrow(build_shard, "shelf long, arrays binary")
    )
    return Blocks(shards, math.ceil(data.count / _BLOCKS_PER_SHARD))


def _iter_shard_blocks(shelf: Block) -> Iterator[tuple[int, int, Block]]:
    """Yield each block's id, its offset within the shard and its codes."""
    offsets = shelf["offsets"]
    for block_id, centroid, start, end in zip(
        shelf["blocks"].tolist(), shelf["centroids"], offsets, offsets[1:]
    ):
        yield block_id, start, {
            "centroid": centroid,
            **{name: shelf[name][start:end] for name in _PER_VECTOR_FIELDS},
        }


def _top_lower_bounds(
    queries: Block, shelf: Block, bounds: Estimator, n_best: int
) -> Iterator[Matches]:
    """Yield each query's ``n_best`` highest lower bounds within a shard."""
    matches = []
    for _, offset, codes in _iter_shard_blocks(shelf):
        n = min(n_best, len(codes["ids"]))
        for start, lower, _ in bounds(queries["vectors"], codes):
            rows = np.repeat(np.arange(len(lower)), n)
            columns = np.argpartition(lower, -n, axis=1)[:, -n:].ravel()
            matches.append((start + rows, offset + columns, lower[rows, columns]))
    yield top_n_per_row(*map(np.concatenate, zip(*matches)), n_best)


def _requests(
    queries: Blocks, shelves: Blocks, bars: DataFrame, bounds: Estimator
) -> DataFrame:
    """Build a rerank ``request`` for each ``query_block`` and data ``block`` pair that has candidates.

    A vector is a candidate if its upper bound reaches the query's threshold, given by ``score`` in ``bars``.
    """

    def scan_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _iter_rows(batches):
            query_block, threshold_by_id = _deserialize_arrays(row["queries"]), dict(
                row["bars"] or []
            )
            thresholds = np.array(
                [
                    threshold_by_id.get(query_id, -np.inf)
                    for query_id in query_block["ids"].tolist()
                ]
            )
            for block_id, _, codes in _iter_shard_blocks(
                _deserialize_arrays(row["codes"])
            ):
                if request := _build_rerank_request(
                    query_block, thresholds, codes, bounds
                ):
                    yield pa.record_batch(
                        {
                            "query_block": [row["query_block"]],
                            "block": [block_id],
                            "request": [request],
                        }
                    )

    thresholds_by_block = bars.groupBy(
        assign_block("query_id", queries.count).alias("block")
    ).agg(F.map_from_entries(F.collect_list(F.struct("query_id", "score"))))
    with_thresholds = replace(
        queries,
        rows=queries.rows.join(thresholds_by_block.hint("merge"), "block", "left"),
    )
    join_keys = ["query_block", "shelf"]
    n_tasks = min(2 * queries.count * shelves.count, MAX_TASKS)
    left = (
        with_thresholds.facing(shelves)
        .toDF("query_block", "queries", "bars", "shelf")
        .repartition(n_tasks, *join_keys)
    )
    right = (
        shelves.facing(queries)
        .toDF("shelf", "codes", "query_block")
        .repartition(n_tasks, *join_keys)
    )
    return left.join(right.hint("merge"), join_keys).mapInArrow(
        scan_shards, "query_block long, block long, request binary"
    )


def _build_rerank_request(
    queries: Block, bars: np.ndarray, codes: Block, bounds: Estimator
) -> bytes | None:
    """Serialize the queries that have candidates in a block, with the candidate indices. Return None if none do."""
    n_candidates = np.zeros(len(bars), np.int64)
    candidate_indices = []
    block_size = len(codes["ids"])
    for start, _, upper in bounds(queries["vectors"], codes):
        batch_slice = slice(start, start + len(upper))
        rows, columns = np.nonzero(~(upper < bars[batch_slice, None]))
        n_candidates[batch_slice] = np.bincount(rows, minlength=len(upper))
        candidate_indices.append(columns.astype(np.min_scalar_type(block_size)))
    if not (has_candidates := n_candidates > 0).any():
        return None
    matched_queries = {name: values[has_candidates] for name, values in queries.items()}
    return _serialize_arrays(
        **matched_queries,
        n_places=n_candidates[has_candidates],
        places=np.concatenate(candidate_indices),
    )


def _rerank_candidates(requests: DataFrame, data: Blocks, n_best: int) -> DataFrame:
    """Return each query's top ``n_best`` exact scores in every block where it has candidates.

    A block is shuffled once, plus once for each additional task its requests need. This handles skew, such as a
    block holding a vector that is close to every query.
    """

    def rerank(request_group: pa.Table, block_group: pa.Table) -> pa.Table:
        block = _deserialize_arrays(block_group["arrays"][0].as_py())
        matches = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
        for request in (
            _deserialize_arrays(payload.as_py()) for payload in request_group["request"]
        ):
            rows = lengths_to_parent_indices(request["n_places"])
            columns = request["places"]
            scores = exact_scores(request["vectors"], block["vectors"], rows, columns)
            rows, columns, scores = top_n_per_row(rows, columns, scores, n_best)
            matches.append((request["ids"][rows], block["ids"][columns], scores))
        return pa.table(
            list(map(np.concatenate, zip(*matches))), ["query_id", "vec_id", "score"]
        )

    n_salts = F.ceil(F.sum(F.length("request")) / _REQUEST_BYTES_PER_TASK).alias(
        "n_lanes"
    )
    salt_counts = requests.groupBy("block").agg(n_salts)
    salted_requests = salted_join(requests, salt_counts, "block").withColumn(
        "lane", F.col("query_block") % F.col("n_lanes")
    )
    replicated_blocks = data.rows.join(salt_counts, "block").withColumn(
        "lane", F.expr("explode(sequence(0L, n_lanes - 1))")
    )
    keyed_requests = salted_requests.selectExpr(
        "block AS asked_block", "lane AS asked_lane", "request"
    )
    cogrouped = keyed_requests.groupBy("asked_block", "asked_lane").cogroup(
        replicated_blocks.drop("n_lanes").groupBy("block", "lane")
    )
    return cogrouped.applyInArrow(rerank, "query_id long, vec_id long, score double")
