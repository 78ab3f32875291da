"""Exact top-k neighbour search among rows that share at least one column.

By default, all co-occurrences are aggregated and ranked within row blocks (see :mod:`tunemill.operators.row_blocks`).
When dense columns produce nearly all of them (see :mod:`tunemill.operators.crowds`), the search has four steps:

1. Duplicate rows beyond the first ``k + 1`` are excluded, since they cannot be in any row's top k.
2. The metric generates candidates from the dense columns, along with a per-row lower bound on the
   sort key of any non-candidate.
3. Rows whose k-th neighbour is within that bound are resolved. The rest are compared with every row in dense
   tiles, each of which emits only its top results (see :mod:`tunemill.operators.tiles`).
4. Each excluded row copies the neighbours of its last retained duplicate.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunemill.functions.hashing import fingerprint
from tunemill.operators.crowds import (
    DENSE_COLUMN_THRESHOLD,
    DenseColumnSplit,
    should_split_dense_columns,
    pairs_sharing_two_tokens,
    split_by_count,
    top_pairs_sharing_two_columns,
)
from tunemill.operators.meetings import (
    PairAggregates,
    symmetrize_pairs,
    meetings,
    cooccurrences_for_pairs,
    self_cooccurrences,
)
from tunemill.operators.ordering import top_per_group
from tunemill.operators.row_blocks import RankingSpec, best_in_blocks
from tunemill.operators.similarity import DISTANCE_SUMS, euclidean_similarity
from tunemill.operators.skew import salted_join
from tunemill.operators.tiles import (
    LONG_ROW_THRESHOLD,
    TileOverlap,
    top_k_in_tile,
    map_tiles,
    pack_rows,
)
from tunemill.scratch import materialize, materialize_measured

_MIN_ID = -(2**63)
# Up to this cell value, a tile's doubles represent the score of any two integer rows exactly.
_MAX_TILE_VALUE = 2**16
# The dense split shuffles every sparse-column co-occurrence, each costing as much as summing at least this many
# in blocks.
_DENSE_SPLIT_COST_FACTOR = 16


@dataclass(frozen=True)
class _Metric:
    """A metric for ranking neighbours. ``sort_key`` is SQL over the aggregates and ``b``; the smallest key is best.

    ``merit`` gives the same order within a tile, as one score per pair where higher is better, and
    ``ranking`` gives it within a block.
    """

    sums: PairAggregates
    sort_key: tuple[str, ...]
    propose: Callable[[DenseColumnSplit, int, int], tuple[DataFrame, DataFrame]]
    merit: Callable[[TileOverlap], np.ndarray]
    ranking: RankingSpec

    def best(self, pairs: DataFrame, k: int) -> DataFrame:
        return top_per_group(pairs, ["a"], [F.expr(part) for part in self.sort_key], k)


def _key(*parts: str) -> Column:
    return F.struct(*(F.expr(part).alias(f"part_{i}") for i, part in enumerate(parts)))


def _nearest_candidates(
    split: DenseColumnSplit, k: int, crowd_size: int
) -> tuple[DataFrame, DataFrame]:
    """Return candidate pairs and sort key bounds for Euclidean distance.

    Candidates are rows that match in two dense columns, plus the lowest ids among those that match in one.
    Any other neighbour differs in some column, or matches in a single column and has a higher id. Some of the
    lowest ids will differ from a row in other columns, so a multiple of ``k`` of them is taken.
    """
    dense_cells = split.crowded
    n_top_rows = 4 * (k + 1)
    token = F.struct("col_id", "value")
    top_rows = (
        top_per_group(dense_cells, ["col_id", "value"], ["row_id"], n_top_rows)
        .groupBy(token.alias("token"))
        .agg(F.collect_list("row_id").alias("leaders"))
    )
    joined = salted_join(
        dense_cells.select(F.col("row_id").alias("a"), token.alias("token")),
        materialize(top_rows),
        "token",
    )
    higher_id_bound = _key("0L", "-1L", "array_max(leaders)")
    mismatch_bound = _key("1L", f"{_MIN_ID}L", f"{_MIN_ID}L")
    bounds = joined.select(
        "a",
        F.when(F.size("leaders") == n_top_rows, higher_id_bound)
        .otherwise(mismatch_bound)
        .alias("bound"),
    )
    matching_pairs = pairs_sharing_two_tokens(
        dense_cells, F.xxhash64(token), crowd_size
    )
    return (
        joined.select("a", F.explode("leaders").alias("b")).union(matching_pairs),
        bounds,
    )


def _dot_product_candidates(
    split: DenseColumnSplit, k: int, crowd_size: int
) -> tuple[DataFrame, DataFrame]:
    """Return candidate pairs and sort key bounds for the dot product.

    Candidates are rows that share two dense columns, plus the top rows by value in each dense column.
    Any other neighbour shares one column, in which it ranks below those top rows. If all values are
    positive, a row that ``k + 1`` others equal or exceed in all the shared columns is also pruned.
    """
    dense_cells = split.crowded
    top_rows = (
        top_per_group(dense_cells, ["col_id"], [F.desc("value"), "row_id"], k + 1)
        .groupBy("col_id")
        .agg(
            F.collect_list("row_id").alias("leaders"),
            F.max_by(F.struct("value", "row_id"), "place").alias("last"),
        )
        .join(
            dense_cells.groupBy("col_id").agg(F.min("value").alias("lowest")), "col_id"
        )
    )
    joined = salted_join(
        dense_cells.withColumnRenamed("row_id", "a"), materialize(top_rows), "col_id"
    )
    positive_bound = _key("-value * last.value", "last.row_id")
    non_positive_bound = _key("-value * lowest", f"{_MIN_ID}L")
    bounds = joined.select(
        "a",
        F.when(F.col("value") > 0, positive_bound)
        .otherwise(non_positive_bound)
        .alias("bound"),
    )
    if dense_cells.union(split.ordinary).filter("value <= 0").isEmpty():
        overlapping_pairs = top_pairs_sharing_two_columns(dense_cells, k + 1)
    else:
        overlapping_pairs = pairs_sharing_two_tokens(
            dense_cells, F.col("col_id"), crowd_size
        )
    return (
        joined.select("a", F.explode("leaders").alias("b")).union(overlapping_pairs),
        bounds,
    )


_DISTANCE = _Metric(
    DISTANCE_SUMS,
    ("squared_distance", "-n_shared", "b"),
    _nearest_candidates,
    lambda tile: (2 * tile.sums(1, 1) - tile.sums(2, 0) - tile.sums(0, 2))
    * (LONG_ROW_THRESHOLD + 1)
    + tile.sums(0, 0),
    RankingSpec(
        "squared_distance",
        lambda x, y: (x - y) * (x - y),
        lambda distance, n_shared: (distance, -n_shared),
    ),
)
_AFFINITY = _Metric(
    PairAggregates({"affinity": "x * y"}),
    ("-affinity", "b"),
    _dot_product_candidates,
    lambda tile: tile.sums(1, 1),
    RankingSpec("affinity", lambda x, y: x * y, lambda affinity, _: (-affinity,)),
)


def top_k_by_euclidean(
    cells: DataFrame, k: int, crowd_size: int = DENSE_COLUMN_THRESHOLD
) -> DataFrame:
    """Return the top ``k`` neighbours ``b`` of each row ``a`` of an integer matrix by Euclidean ``similarity``.

    Ties are broken by higher ``n_shared``, then by lower id. ``place`` is the 1-based rank.
    """
    return _top_k_neighbours(cells, k, _DISTANCE, crowd_size).withColumn(
        "similarity", euclidean_similarity()
    )


def top_k_by_dot_product(
    cells: DataFrame, k: int, crowd_size: int = DENSE_COLUMN_THRESHOLD
) -> DataFrame:
    """Return the top ``k`` neighbours ``b`` of each row ``a`` by dot product (``affinity``), then by lower id."""
    return _top_k_neighbours(cells, k, _AFFINITY, crowd_size)


def _top_k_neighbours(
    cells: DataFrame, k: int, metric: _Metric, crowd_size: int
) -> DataFrame:
    if not should_split_dense_columns(cells, crowd_size, _DENSE_SPLIT_COST_FACTOR):
        return _search_exhaustive(cells, k, metric)

    duplicates, counts = materialize_measured(
        _find_excess_duplicates(cells, k + 1), n_spares=F.count("*")
    )
    if not counts["n_spares"]:
        return _search_with_dense_split(cells, k, metric, crowd_size)
    retained_cells = materialize(
        salted_join(cells, duplicates.select("row_id"), "row_id", "left_anti")
    )
    top_k = materialize(_search_with_dense_split(retained_cells, k, metric, crowd_size))
    duplicate_top_k = (
        salted_join(duplicates, top_k, "a").drop("a").withColumnRenamed("row_id", "a")
    )
    return top_k.unionByName(duplicate_top_k)


def _search_exhaustive(cells: DataFrame, k: int, metric: _Metric) -> DataFrame:
    """Rank all co-occurring rows, using row blocks where possible.

    Falls back to a cell-level join for rows that fit in no block, and for matrices with large values, which
    could overflow silently in NumPy.
    """
    if not _has_small_values(cells):
        return metric.best(
            symmetrize_pairs(metric.sums.over(self_cooccurrences(cells))), k
        )
    top_k, remaining_cells = best_in_blocks(cells, k, metric.ranking)
    if remaining_cells is None:
        return top_k
    return top_k.unionByName(
        metric.best(
            metric.sums.over(meetings(remaining_cells, cells).filter("a != b")), k
        )
    )


def _has_small_values(cells: DataFrame) -> bool:
    return cells.filter(F.abs("value") > _MAX_TILE_VALUE).isEmpty()


def _find_excess_duplicates(cells: DataFrame, n_retained: int) -> DataFrame:
    """Return each duplicate ``row_id`` beyond the first ``n_retained``, with the last retained duplicate as ``a``."""
    digest = F.struct(*map(F.bit_xor, fingerprint("col_id", "value")))
    row_digests = materialize(cells.groupBy("row_id").agg(digest.alias("digest")))
    last_retained = top_per_group(
        row_digests, ["digest"], ["row_id"], n_retained
    ).filter(F.col("place") == n_retained)
    return (
        salted_join(
            row_digests, last_retained.selectExpr("digest", "row_id AS a"), "digest"
        )
        .filter("row_id > a")
        .drop("digest")
    )


def _search_with_dense_split(
    cells: DataFrame, k: int, metric: _Metric, crowd_size: int
) -> DataFrame:
    split = DenseColumnSplit.of(cells, crowd_size)
    candidates, bounds = metric.propose(split, k, crowd_size)
    top_k = materialize(
        metric.best(symmetrize_pairs(split.sums(candidates, metric.sums)), k)
    )

    kth_keys = top_k.filter(F.col("place") == k).select(
        "a", _key(*metric.sort_key).alias("reached")
    )
    row_bounds = (
        bounds.groupBy("a")
        .agg(F.min("bound").alias("bound"))
        .join(kth_keys, "a", "left")
    )
    unresolved_rows = row_bounds.filter("reached IS NULL OR reached > bound").select(
        "a"
    )
    unresolved_rows, counts = materialize_measured(unresolved_rows, n_open=F.count("*"))
    if not counts["n_open"]:
        return top_k
    recomputed = metric.best(
        metric.sums.over(
            _candidate_cooccurrences(unresolved_rows.toDF("row_id"), cells, k, metric)
        ),
        k,
    )
    return top_k.join(unresolved_rows, "a", "left_anti").unionByName(recomputed)


def _candidate_cooccurrences(
    unresolved_rows: DataFrame, cells: DataFrame, k: int, metric: _Metric
) -> DataFrame:
    """Return unresolved rows' co-occurrences with their top ``k`` neighbours that fit in a tile and all that do not."""
    score_fn = metric.merit

    def rank_tile(
        _: int, queries: pa.StructArray, targets: pa.StructArray
    ) -> dict[str, np.ndarray]:
        scores = score_fn(TileOverlap(queries, targets))
        ids = targets.field("row_id").to_numpy()
        rows, columns = top_k_in_tile(
            scores, ids, k + 1, np.full(len(queries), -np.inf)
        )
        return {
            "a": queries.field("row_id").to_numpy()[rows],
            "b": ids[columns],
            "merit": scores[rows, columns],
        }

    short_rows, long_rows, n_long = split_by_count(
        cells, "row_id", LONG_ROW_THRESHOLD if _has_small_values(cells) else 0
    )
    packed = materialize(pack_rows(short_rows))
    join_sides = (
        df.withColumn("col_id", F.explode("cells.col_id"))
        for df in (packed.join(unresolved_rows, "row_id"), packed)
    )
    candidates = map_tiles(
        *join_sides, "col_id", rank_tile, "a bigint, b bigint, merit double"
    ).rows.filter("a != b")
    deduplicated = candidates.groupBy("a", "b").agg(F.max("merit").alias("merit"))
    cooccurrences = cooccurrences_for_pairs(
        top_per_group(deduplicated, ["a"], [F.desc("merit"), "b"], k).select("a", "b"),
        short_rows,
        short_rows,
    )
    for query_cells, target_cells in (
        ((long_rows, cells), (short_rows, long_rows)) if n_long else ()
    ):
        unresolved_cells = materialize(
            salted_join(query_cells, unresolved_rows, "row_id", "left_semi")
        )
        cooccurrences = cooccurrences.unionByName(
            meetings(unresolved_cells, target_cells).filter("a != b")
        )
    return cooccurrences
