"""Similarity joins that use prefix filtering to find all row pairs meeting a Jaccard or cosine threshold.

With columns ordered by increasing frequency, two rows can be similar only if both have enough suffix weight left
at their first shared column (Bayardo, Ma and Srikant, "Scaling up all pairs similarity search", 2007). Frequent
columns come last, so they rarely generate candidate pairs. There are no false negatives.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tunemill.functions.hashing import fingerprint
from tunemill.operators.crowds import (
    DENSE_COLUMN_THRESHOLD,
    DenseColumnSplit,
    should_split_dense_columns,
)
from tunemill.operators.meetings import (
    DOT_PRODUCT,
    PairAggregates,
    canonicalize_pairs,
    cooccurrences_for_pairs,
    self_cooccurrences,
)
from tunemill.operators.skew import salted_join, tiled_join
from tunemill.scratch import materialize

# Filters are relaxed by this tolerance so that floating-point error cannot drop a pair exactly at the threshold.
_EPSILON = 1e-9
_BITMAP_WORDS = 4


def normalize_rows(cells: DataFrame, min_cells: int = 1) -> DataFrame:
    """Scale rows to unit L2 norm, dropping those with fewer than ``min_cells`` cells."""
    row_norms = cells.groupBy("row_id").agg(
        F.count("*").alias("n_cells"),
        F.expr("sqrt(sum(double(value) * value))").alias("length"),
    )
    cells_with_norms = salted_join(
        cells, row_norms.filter(F.col("n_cells") >= min_cells), "row_id"
    )
    return cells_with_norms.selectExpr("row_id", "col_id", "value / length AS value")


def cosine_pairs(
    normalized_cells: DataFrame,
    threshold: float,
    dense_threshold: int = DENSE_COLUMN_THRESHOLD,
) -> DataFrame:
    """Return the pairs ``a < b`` of unit-norm rows whose ``cosine`` is at least ``threshold``, which must be positive."""
    if should_split_dense_columns(normalized_cells, dense_threshold):
        split = DenseColumnSplit.of(normalized_cells, dense_threshold)
        # The cosine is bounded by the product of the two suffix norms at the first shared column.
        prefix_entries = _with_suffix_weight(
            split.crowded, F.col("value") * F.col("value")
        )
        prefix_entries = materialize(
            prefix_entries.filter(F.col("remaining") >= threshold**2 - _EPSILON)
        )
        short_prefix_entries = prefix_entries.filter(
            F.col("remaining") >= threshold - _EPSILON
        )
        candidates = tiled_join(
            _rename_for_join_side(short_prefix_entries, "a"),
            _rename_for_join_side(prefix_entries, "b"),
            ["col_id"],
        )
        pairs = split.sums(
            candidates.filter(
                F.expr("remaining_a * remaining_b") >= threshold**2 - _EPSILON
            ),
            DOT_PRODUCT,
        )
    else:
        pairs = DOT_PRODUCT.over(self_cooccurrences(normalized_cells))
    # Round to ten decimals so that the result does not depend on summation order.
    prefiltered_pairs = pairs.filter(F.col("product") >= threshold - _EPSILON)
    return prefiltered_pairs.select(
        "a", "b", F.round("product", 10).alias("cosine")
    ).filter(F.col("cosine") >= threshold)


def jaccard_pairs(cells: DataFrame, threshold: float) -> DataFrame:
    """Return the pairs ``a < b`` whose Jaccard similarity, ``n_shared`` over the union size, is at least ``threshold``.

    Rows with identical column sets are deduplicated before the search and expanded again only in the final joins.
    """
    column_set = F.struct(
        F.count("*").alias("size"), *map(F.bit_xor, fingerprint("col_id"))
    )
    row_fingerprints = materialize(
        cells.groupBy("row_id").agg(column_set.alias("column_set"))
    )
    representative_ids = row_fingerprints.groupBy("column_set").agg(
        F.min("row_id").alias("first")
    )
    members = materialize(
        salted_join(row_fingerprints, representative_ids, "column_set").select(
            "row_id", "first", "column_set.size"
        )
    )
    representatives = members.filter("row_id = first")

    deduplicated_cells = materialize(
        salted_join(cells, representatives.select("row_id"), "row_id", "left_semi")
    )
    self_pairs = representatives.selectExpr("first", "first", "size", "1D")
    pairs = (
        _jaccard_by_prefix_filter(deduplicated_cells, threshold)
        .union(self_pairs)
        .filter(F.col("jaccard") >= threshold)
    )
    left_expanded = tiled_join(
        materialize(pairs), members.selectExpr("first AS a", "row_id AS one"), ["a"]
    )
    expanded_pairs = tiled_join(
        materialize(left_expanded),
        members.selectExpr("first AS b", "row_id AS other"),
        ["b"],
    )
    return canonicalize_pairs(
        expanded_pairs.filter("a != b OR one < other").selectExpr(
            "one AS a", "other AS b", "n_shared", "jaccard"
        )
    )


def _jaccard_by_prefix_filter(cells: DataFrame, threshold: float) -> DataFrame:
    bit = F.pmod(F.xxhash64("col_id"), F.lit(64 * _BITMAP_WORDS)).cast("int")
    mask = F.call_function("shiftleft", F.lit(1).cast("bigint"), bit % 64)
    words = (
        F.bit_or(F.when(F.floor(bit / 64) == word, mask).otherwise(0))
        for word in range(_BITMAP_WORDS)
    )
    row_summaries = cells.groupBy("row_id").agg(
        F.count("*").alias("size"), F.array(*words).alias("bitmap")
    )

    # A qualifying pair overlaps in at least this fraction of its combined size.
    min_overlap_ratio = threshold / (1 + threshold) - _EPSILON
    prefix_entries = _with_suffix_weight(cells, F.lit(1), row_summaries)
    prefix_entries = materialize(
        prefix_entries.filter(
            F.col("remaining") >= (threshold - _EPSILON) * F.col("size")
        )
    )
    short_prefix_entries = prefix_entries.filter(
        F.col("remaining") >= 2 * min_overlap_ratio * F.col("size")
    )

    combined_size = F.col("size_a") + F.col("size_b")
    # Each bit that differs between the bitmaps implies a column present in only one of the rows.
    hamming_distance = sum(
        F.bit_count(F.col("bitmap_a")[word].bitwiseXOR(F.col("bitmap_b")[word]))
        for word in range(_BITMAP_WORDS)
    )
    candidates = (
        tiled_join(
            _rename_for_join_side(short_prefix_entries, "a"),
            _rename_for_join_side(prefix_entries, "b"),
            ["col_id"],
        )
        .filter("size_a < size_b OR (size_a = size_b AND a < b)")
        .filter(
            F.least(
                "remaining_a", "remaining_b", (combined_size - hamming_distance) / 2
            )
            >= min_overlap_ratio * combined_size
        )
        .select("a", "b", combined_size.alias("sizes"))
        .distinct()
    )
    pairs = PairAggregates({}, constants={"sizes": "sizes"}).over(
        cooccurrences_for_pairs(candidates, cells, cells)
    )
    scored_pairs = pairs.selectExpr(
        "a", "b", "n_shared", "n_shared / (sizes - n_shared) AS jaccard"
    )
    return canonicalize_pairs(scored_pairs.filter(F.col("jaccard") >= threshold))


def _with_suffix_weight(
    cells: DataFrame, weight: Column, row_summaries: DataFrame | None = None
) -> DataFrame:
    """Return each cell's ids with ``remaining``, its row's total weight in columns that are at least as frequent.

    Column frequencies are bucketed on a log scale with base 1.2, so even the longest row needs only about
    a hundred buckets. ``row_summaries`` supplies additional per-row columns.
    """
    frequency_buckets = cells.groupBy("col_id").agg(
        F.floor(F.log(1.2, F.count("*"))).alias("grade")
    )
    bucketed_cells = materialize(
        salted_join(cells, frequency_buckets, "col_id").select(
            "row_id", "col_id", "grade", weight.alias("weight")
        )
    )
    suffix_window = Window.partitionBy("row_id").orderBy(F.desc("grade"))
    suffix_weights = (
        bucketed_cells.groupBy("row_id", "grade")
        .agg(F.sum(F.sum("weight")).over(suffix_window).alias("remaining"))
        .groupBy("row_id")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("grade", "remaining"))).alias(
                "by_grade"
            )
        )
    )
    if row_summaries is not None:
        suffix_weights = suffix_weights.join(row_summaries, "row_id")
    joined = salted_join(bucketed_cells, suffix_weights, "row_id")
    return joined.withColumn("remaining", F.col("by_grade")[F.col("grade")]).drop(
        "by_grade", "grade", "weight"
    )


def _rename_for_join_side(entries: DataFrame, side: str) -> DataFrame:
    rename_map = {
        name: f"{name}_{side}" for name in entries.columns if name != "col_id"
    }
    return entries.withColumnsRenamed({**rename_map, "row_id": side})
