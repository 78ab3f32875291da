"""Similarities and products for all pairs of rows that share a column. Missing pairs are implicitly 0."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunemill.operators.crowds import (
    DENSE_COLUMN_THRESHOLD,
    DenseColumnSplit,
    all_pair_sums,
    should_split_dense_columns,
    cross_pair_sums,
)
from tunemill.operators.meetings import (
    DOT_PRODUCT,
    PairAggregates,
    symmetrize_pairs,
    canonicalize_pairs,
    meetings,
    cooccurrences_for_pairs,
    transpose,
)
from tunemill.operators.skew import HotKeys, salted_join
from tunemill.scratch import materialize

DISTANCE_SUMS = PairAggregates({"squared_distance": "(x - y) * (x - y)"})
CORRELATION_SUMS = PairAggregates(
    {
        "sum_x": "x",
        "sum_y": "y",
        "sum_xx": "x * x",
        "sum_yy": "y * y",
        "sum_xy": "x * y",
    }
)
_WHOLE_ROW_SUMS = PairAggregates(
    {"sum_xy": "x.value * y.value"},
    constants={
        "sum_x": "x.total",
        "sum_y": "y.total",
        "sum_xx": "x.squares",
        "sum_yy": "y.squares",
    },
)
_OLD_AND_NEW_DISTANCE = PairAggregates(
    {
        "old": "(x.old - y.old) * (x.old - y.old)",
        "new": "(x.new - y.new) * (x.new - y.new)",
    }
)
_TRANSITION_SUMS = PairAggregates(
    {"probability": "x.leaving * y.entering", "backwards": "y.leaving * x.entering"}
)


def euclidean_similarity(squared_distance_col: str = "squared_distance") -> Column:
    """Convert a squared distance to a Euclidean similarity in (0, 1]."""
    return 1 / (1 + F.sqrt(squared_distance_col))


def pearson_from_sums() -> Column:
    """Compute Pearson correlation from ``n_shared`` and the five sums, or 0 if the denominator is not positive."""

    def scaled_covariance(
        product_sum_col: str, left_sum_col: str, right_sum_col: str
    ) -> Column:
        # Scaling by n makes the result exactly 0 for constant scores. Cast to double to avoid overflow.
        return F.col("n_shared").cast("double") * F.col(product_sum_col) - F.col(
            left_sum_col
        ).cast("double") * F.col(right_sum_col)

    variance_product = scaled_covariance(
        "sum_xx", "sum_x", "sum_x"
    ) * scaled_covariance("sum_yy", "sum_y", "sum_y")
    return F.when(
        variance_product > 0,
        scaled_covariance("sum_xy", "sum_x", "sum_y") / F.sqrt(variance_product),
    ).otherwise(0.0)


def _clamped_correlation() -> Column:
    return F.greatest(F.least(pearson_from_sums(), F.lit(1.0)), F.lit(-1.0))


def multiply(left: DataFrame, right: DataFrame) -> DataFrame:
    """Multiply the sparse matrices ``left`` and ``right``; ``n_terms`` counts the products summed into each cell."""
    pair_sums = cross_pair_sums(left, transpose(right), DOT_PRODUCT)
    return pair_sums.selectExpr(
        "a AS row_id", "b AS col_id", "product AS value", "n_shared AS n_terms"
    )


def gram_matrix(cells: DataFrame) -> DataFrame:
    """Multiply a matrix by its transpose, computing only the upper triangle and mirroring it."""
    upper_triangle = all_pair_sums(cells, DOT_PRODUCT, diagonal=True)
    return symmetrize_pairs(upper_triangle).selectExpr(
        "a AS row_id", "b AS col_id", "product AS value"
    )


def euclidean(cells: DataFrame) -> DataFrame:
    """Compute ``1 / (1 + distance)`` over the shared columns for all pairs ``a < b``."""
    return all_pair_sums(cells, DISTANCE_SUMS).select(
        "a", "b", "n_shared", euclidean_similarity().alias("similarity")
    )


def euclidean_changes(
    cells: DataFrame, changes: DataFrame, dense_threshold: int = DENSE_COLUMN_THRESHOLD
) -> DataFrame:
    """Return the pairs ``a < b`` whose distance changes after upserting ``changes``; a null value deletes its cell.

    ``old_similarity`` and ``similarity`` are null when the pair shares no columns. Only updated rows are joined to
    the others, and each co-occurrence feeds both the old and the new distance. In a dense column, only the changed
    cells are joined to the whole column; its unchanged cells are looked up for the affected pairs.
    """
    join_keys = ["row_id", "col_id"]
    merged_cells = cells.withColumnRenamed("value", "old").join(
        changes.select(*join_keys, F.struct("value").alias("change")), join_keys, "full"
    )
    updated_rows = changes.select("row_id").distinct().withColumn("visits", F.lit(True))
    value_expr = (
        "struct(old, IF(change IS NULL, old, change.value) AS new, visits) AS value"
    )
    hot_keys = HotKeys.of(cells.union(changes), "row_id")
    flagged_cells = materialize(
        salted_join(merged_cells, updated_rows, "row_id", "left", hot_keys).selectExpr(
            *join_keys, value_expr
        )
    )

    def join_flagged_cells(df: DataFrame) -> DataFrame:
        # Two flagged cells match in both directions, so keep only one to avoid double counting.
        return meetings(df.filter("value.visits"), df).filter(
            "y.visits IS NOT TRUE OR a < b"
        )

    if should_split_dense_columns(flagged_cells, dense_threshold):
        split = DenseColumnSplit.of(flagged_cells, dense_threshold)
        dense_cells = split.crowded.withColumn(
            "value", F.col("value").withField("visits", _has_changed("value"))
        )
        cooccurrences = materialize(
            join_flagged_cells(split.ordinary.union(dense_cells))
        )
        unchanged_cells = dense_cells.filter("NOT value.visits")
        affected_pairs = (
            canonicalize_pairs(
                cooccurrences.filter(_has_changed("x") | _has_changed("y"))
            )
            .select("a", "b")
            .distinct()
        )
        cooccurrences = cooccurrences.unionByName(
            cooccurrences_for_pairs(affected_pairs, unchanged_cells, unchanged_cells)
        )
    else:
        cooccurrences = join_flagged_cells(flagged_cells)
    changed_pairs = _OLD_AND_NEW_DISTANCE.over(
        canonicalize_pairs(cooccurrences)
    ).filter("old IS DISTINCT FROM new")
    return changed_pairs.select(
        "a",
        "b",
        euclidean_similarity("old").alias("old_similarity"),
        euclidean_similarity("new").alias("similarity"),
    )


def _has_changed(struct_col: str) -> Column:
    return ~F.col(struct_col)["old"].eqNullSafe(F.col(struct_col)["new"])


def pearson(cells: DataFrame) -> DataFrame:
    """Compute the Pearson correlation over the shared columns, in [-1, 1], for all pairs ``a < b``."""
    pair_sums = all_pair_sums(cells, CORRELATION_SUMS)
    return pair_sums.select(
        "a", "b", "n_shared", _clamped_correlation().alias("similarity")
    )


def similarities_for_pairs(
    pairs: DataFrame, left: DataFrame, right: DataFrame
) -> DataFrame:
    """Compute ``n_shared``, ``euclidean`` and ``pearson`` for the given distinct pairs.

    ``a`` is a row of ``left`` and ``b`` a row of ``right``. Unlike the all-pairs functions, this also returns
    pairs with no shared columns, filled with zeros.
    """
    pair_sums = PairAggregates({**DISTANCE_SUMS.terms, **CORRELATION_SUMS.terms}).over(
        cooccurrences_for_pairs(pairs, left, right)
    )
    metrics = {
        "n_shared": F.col("n_shared"),
        "euclidean": euclidean_similarity(),
        "pearson": _clamped_correlation(),
    }
    scored_pairs = pair_sums.withColumns(metrics).select("a", "b", *metrics)
    return pairs.join(scored_pairs, ["a", "b"], "left").fillna(0, list(metrics))


def pearson_whole_rows(cells: DataFrame) -> DataFrame:
    """Apply Pearson's formula to all pairs ``a < b``, taking each row's sums over all of its cells.

    Only the products and their count come from the shared columns, so the result is not a true correlation and
    can fall outside [-1, 1]. The row sums are attached to the cells up front, which avoids two joins on the pairs.
    """
    row_totals = cells.groupBy("row_id").agg(
        F.sum("value").alias("total"), F.expr("sum(value * value)").alias("squares")
    )
    cells_with_totals = salted_join(cells, row_totals, "row_id").withColumn(
        "value", F.struct("value", "total", "squares")
    )
    pair_sums = all_pair_sums(
        materialize(cells_with_totals.select(*cells.columns)), _WHOLE_ROW_SUMS
    )
    return pair_sums.select(
        "a", "b", "n_shared", pearson_from_sums().alias("similarity")
    )


def transition_probabilities(cells: DataFrame) -> DataFrame:
    """Compute the ``probability`` of a random walk from row ``a`` via a column to row ``b``, weighted by cell value.

    Values must be positive. Both directions of a pair are computed in one aggregation and mirrored afterwards.
    """
    cells_with_totals = cells
    for key in ("row_id", "col_id"):
        totals = cells.groupBy(key).agg(F.sum("value").alias(f"{key}_total"))
        cells_with_totals = salted_join(
            cells_with_totals, totals, key, hot=HotKeys.of(cells, key)
        )
    step_probabilities = cells_with_totals.selectExpr(
        "row_id",
        "col_id",
        "struct(value / row_id_total AS leaving, value / col_id_total AS entering) AS value",
    )
    upper_triangle = all_pair_sums(
        materialize(step_probabilities), _TRANSITION_SUMS, diagonal=True
    )
    return symmetrize_pairs(upper_triangle, probability="backwards").select(
        "a", "b", "probability"
    )
