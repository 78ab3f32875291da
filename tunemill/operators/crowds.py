"""Exact aggregates over row pairs, without shuffling every pair in a dense column.

A dense column, such as a hit song or a very active user, produces a quadratic number of row pairs.
The matrix is therefore split. Sparse columns are self-joined directly, at a cost linear in the number of cells.
For dense columns, a search generates the few candidate pairs that could still qualify. The dense cells
are then looked up for the pairs found by either method.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from tunemill.operators.meetings import (
    PairAggregates,
    canonicalize_pairs,
    meetings,
    cooccurrences_for_pairs,
    self_cooccurrences,
)
from tunemill.operators.skew import join_key_stats, salted_join, task_count, tiled_join
from tunemill.operators.skyband import skyband_candidate_pairs
from tunemill.operators.threshold_search import top_k_inner_products
from tunemill.operators.tiles import LONG_ROW_THRESHOLD
from tunemill.scratch import materialize, materialize_measured

# A column with more cells than this is dense. The threshold affects performance, never the result.
DENSE_COLUMN_THRESHOLD = 256
# All subsets of a row's dense columns are enumerated if it has at most this many of them.
MAX_SHORT_ROW_CELLS = 8
# Splitting processes the sparse co-occurrences about this many times, on top of a fixed overhead.
_SPLIT_COST_FACTOR = 3


@dataclass(frozen=True)
class DenseColumnSplit:
    """Matrix cells split into sparse (``ordinary``) and dense (``crowded``) columns."""

    ordinary: DataFrame
    crowded: DataFrame

    @classmethod
    def of(
        cls, cells: DataFrame, crowd_size: int = DENSE_COLUMN_THRESHOLD
    ) -> DenseColumnSplit:
        """Split the matrix, treating columns with more than ``crowd_size`` cells as dense."""
        sparse_cells, dense_cells, _ = split_by_count(cells, "col_id", crowd_size)
        return cls(sparse_cells, dense_cells)

    def sums(self, candidates: DataFrame, aggregates: PairAggregates) -> DataFrame:
        """Aggregate over all shared columns for pairs ``a < b`` that are candidates or share a sparse column."""
        sparse_cooccurrences, dense_cooccurrences = self.meetings(candidates)
        return aggregates.over(sparse_cooccurrences.unionByName(dense_cooccurrences))

    def meetings(self, candidates: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return the sparse-column and dense-column co-occurrences that :meth:`sums` aggregates."""
        sparse_cooccurrences = self_cooccurrences(self.ordinary)
        pairs = (
            sparse_cooccurrences.select("a", "b")
            .union(canonicalize_pairs(candidates).select("a", "b"))
            .distinct()
        )
        return sparse_cooccurrences, cooccurrences_for_pairs(
            pairs, self.crowded, self.crowded
        )


def all_pair_sums(
    cells: DataFrame,
    aggregates: PairAggregates,
    diagonal: bool = False,
    crowd_size: int = DENSE_COLUMN_THRESHOLD,
) -> DataFrame:
    """Compute aggregates for every pair ``a < b`` that shares a column, or ``a <= b`` with ``diagonal``.

    When there are dense columns, nearly all pairs share one dense column and nothing else. These pairs need no
    aggregation, so they are emitted directly and only the remaining pairs are shuffled.
    """
    if not should_split_dense_columns(cells, crowd_size):
        return aggregates.over(self_cooccurrences(cells, diagonal))
    split = DenseColumnSplit.of(cells, crowd_size)
    sparse_cooccurrences, dense_cooccurrences = split.meetings(
        pairs_sharing_two_tokens(split.crowded, F.col("col_id"), crowd_size)
    )
    dense_cooccurrences = materialize(dense_cooccurrences)
    cooccurrences = sparse_cooccurrences.unionByName(dense_cooccurrences)
    if diagonal:
        cooccurrences = cooccurrences.unionByName(
            cells.selectExpr(
                "col_id", "row_id AS a", "row_id AS b", "value AS x", "value AS y"
            )
        )
    single_cooccurrences = _cooccurrences_except(
        split.crowded, split.crowded, dense_cooccurrences, crowd_size
    ).filter("a < b")
    return aggregates.over(cooccurrences).union(
        aggregates.of_only(single_cooccurrences)
    )


def cross_pair_sums(
    left: DataFrame,
    right: DataFrame,
    aggregates: PairAggregates,
    crowd_size: int = DENSE_COLUMN_THRESHOLD,
) -> DataFrame:
    """Compute aggregates for every row ``a`` of ``left`` and row ``b`` of ``right`` that share a column.

    If one hot column produces most of the co-occurrences, pairs that share only that column are not shuffled.
    """
    key_stats = join_key_stats(left, right, ["col_id"])
    total_work, max_work, hot_col_id = key_stats.agg(
        F.sum("work"), F.max("work"), F.max_by("col_id", "work")
    ).first()
    if not total_work or not _is_split_cheaper(
        max_work, total_work - max_work, crowd_size
    ):
        return aggregates.over(meetings(left, right))
    is_hot = F.col("col_id") == hot_col_id
    other_cooccurrences = meetings(left.filter(~is_hot), right.filter(~is_hot))
    left = left.filter(is_hot)
    right = right.filter(is_hot)
    hot_cooccurrences = materialize(
        cooccurrences_for_pairs(
            other_cooccurrences.select("a", "b").distinct(), left, right
        )
    )
    return aggregates.over(other_cooccurrences.unionByName(hot_cooccurrences)).union(
        aggregates.of_only(
            _cooccurrences_except(left, right, hot_cooccurrences, crowd_size)
        )
    )


def _cooccurrences_except(
    left: DataFrame, right: DataFrame, excluded: DataFrame, segment_size: int
) -> DataFrame:
    """Return the co-occurrences of two matrices that are not in ``excluded``, generated after the last shuffle.

    Each column of ``right`` is hashed into small segments. Each cell of ``left`` is replicated to every segment of
    its column, along with the list of rows to exclude from that segment.
    """
    key_stats, metrics = materialize_measured(
        join_key_stats(left, right, ["col_id"]).filter("n_right > 0"),
        work=F.sum("work"),
    )
    n_segments = F.ceil(F.col("n_right") / segment_size)
    join_keys = ["col_id", "segment"]

    def group_by_segment(df: DataFrame, *extra_keys: str) -> GroupedData:
        segment = F.pmod(F.xxhash64("b"), n_segments).alias("segment")
        return salted_join(df, key_stats, "col_id").groupBy(
            "col_id", segment, *extra_keys
        )

    right_cells = right.selectExpr("col_id", "row_id AS b", "value AS y")
    segments = group_by_segment(right_cells).agg(
        F.collect_list(F.struct("b", "y")).alias("members")
    )
    exclusions = group_by_segment(excluded, "a").agg(F.collect_list("b").alias("met"))
    exploded_segment = F.explode(F.sequence(F.lit(0), n_segments - 1)).alias("segment")
    left_cells = salted_join(
        left.selectExpr("col_id", "row_id AS a", "value AS x"), key_stats, "col_id"
    )

    n_tasks = task_count(left.sparkSession, metrics["work"] or 0)
    return (
        left_cells.select("col_id", exploded_segment, "a", "x")
        .join(exclusions, [*join_keys, "a"], "left")
        .repartition(n_tasks, *join_keys)
        .join(segments.repartition(n_tasks, *join_keys).hint("shuffle_hash"), join_keys)
        .select("a", "x", "met", F.inline("members"))
        .filter("array_contains(met, b) IS NOT TRUE")
    )


def should_split_dense_columns(
    cells: DataFrame,
    crowd_size: int = DENSE_COLUMN_THRESHOLD,
    cost_factor: int = _SPLIT_COST_FACTOR,
) -> bool:
    """Return whether splitting off dense columns pays off if it multiplies the sparse work by ``cost_factor``."""
    column_size = F.col("count").cast("double")
    work_if_dense = F.when(
        column_size > crowd_size, column_size * column_size
    ).otherwise(0)
    total_work, dense_work = (
        cells.groupBy("col_id")
        .count()
        .agg(F.sum(column_size * column_size), F.sum(work_if_dense))
        .first()
    )
    return bool(total_work) and _is_split_cheaper(
        dense_work, total_work - dense_work, crowd_size, cost_factor
    )


def _is_split_cheaper(
    dense_work: float,
    sparse_work: float,
    crowd_size: int,
    cost_factor: int = _SPLIT_COST_FACTOR,
) -> bool:
    return dense_work > cost_factor * sparse_work + crowd_size**3


def pairs_sharing_two_tokens(
    cells: DataFrame, token: Column, row_size: int = DENSE_COLUMN_THRESHOLD
) -> DataFrame:
    """Return the row pairs (``a``, ``b``) that share at least two tokens. The result may contain duplicates.

    ``token`` is a 64-bit value per cell. Rows are joined on two-token combinations, which are selective
    even when each token is common. Rows with more than ``row_size`` tokens have too many combinations,
    so they fall back to counting the tokens they share with other rows. All rows use that fallback if they
    are so similar that the join on combinations would be larger than the join on single tokens.
    """
    tokens = cells.select("row_id", token.alias("token"))
    short_rows, long_rows, n_long = split_by_count(tokens, "row_id", row_size)
    token_lists = short_rows.groupBy("row_id").agg(
        F.sort_array(F.collect_list("token")).alias("tokens")
    )
    combinations = materialize(
        token_lists.select(
            "row_id", "tokens", F.posexplode("tokens").alias("at", "first")
        )
        .select(
            "row_id",
            "first",
            F.explode(F.slice("tokens", F.col("at") + 2, F.size("tokens"))).alias(
                "second"
            ),
        )
        .select("row_id", F.xxhash64("first", "second").alias("token"))
    )

    if _estimate_join_size(combinations) > _estimate_join_size(tokens):
        return _pairs_by_token_count(tokens, tokens).filter("a < b")
    pairs = _join_on_token(combinations, combinations).filter("a < b")
    return pairs.union(_pairs_by_token_count(long_rows, tokens)) if n_long else pairs


def top_pairs_sharing_two_columns(cells: DataFrame, k: int) -> DataFrame:
    """Return candidate pairs covering all those that share two columns and have ``b`` in the top ``k`` for ``a``.

    Values must be positive. If all rows are short, each is paired only with the skyband of its column subsets.
    Otherwise a top-k threshold search is used. The few rows too long to pack for it are compared with all other rows.
    """
    packable_rows, long_rows, n_long = split_by_count(
        cells, "row_id", LONG_ROW_THRESHOLD
    )
    if (
        packable_rows.groupBy("row_id")
        .count()
        .filter(F.col("count") > MAX_SHORT_ROW_CELLS)
        .isEmpty()
    ):
        pairs = skyband_candidate_pairs(packable_rows, k)
    else:
        pairs = top_k_inner_products(packable_rows, k).rows.select("a", "b")
    token_dfs = (
        df.selectExpr("row_id", "col_id AS token") for df in (long_rows, cells)
    )
    return pairs.union(_pairs_by_token_count(*token_dfs)) if n_long else pairs


def _pairs_by_token_count(left: DataFrame, right: DataFrame) -> DataFrame:
    return (
        _join_on_token(left, right)
        .groupBy("a", "b")
        .count()
        .filter("count >= 2")
        .drop("count")
    )


def _estimate_join_size(tokens: DataFrame) -> float:
    return (
        tokens.groupBy("token").count().agg(F.sum(F.pow("count", 2))).first()[0] or 0.0
    )


def _join_on_token(left: DataFrame, right: DataFrame) -> DataFrame:
    joined = tiled_join(
        left.withColumnRenamed("row_id", "a"),
        right.withColumnRenamed("row_id", "b"),
        ["token"],
    )
    return joined.select("a", "b")


def split_by_count(
    df: DataFrame, key: str, threshold: int
) -> tuple[DataFrame, DataFrame, int]:
    """Return the rows whose key occurs at most ``threshold`` times, the remaining rows, and the count of the latter."""
    large_keys = df.groupBy(key).count().filter(F.col("count") > threshold)
    flagged, metrics = materialize_measured(
        salted_join(df, large_keys, key, "left"), n_large=F.count("count")
    )
    is_large = F.col("count").isNotNull()
    small_rows, large_rows = (
        flagged.filter(condition).select(*df.columns)
        for condition in (~is_large, is_large)
    )
    return small_rows, large_rows, metrics["n_large"]
