"""Co-occurrence joins for multiplying sparse matrices stored as cells (``row_id``, ``col_id``, ``value``).

Two rows *co-occur* in every column they share. A co-occurrence holds the row ids ``a`` and ``b`` and their
values ``x`` and ``y``; every product and similarity is a sum over co-occurrences. Only co-occurring rows are
paired, and skewed columns are spread across tasks by :func:`tunemill.operators.skew.tiled_join`.
Inputs are read several times, so they should be materialized.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunemill.operators.skew import HotKeys, salted_join, tiled_join
from tunemill.scratch import materialize, materialize_measured
from tunemill.session import run_concurrently


def transpose(cells: DataFrame) -> DataFrame:
    """Swap rows and columns."""
    return cells.selectExpr("col_id AS row_id", "row_id AS col_id", "value")


def meetings(left: DataFrame, right: DataFrame) -> DataFrame:
    """Join on ``col_id`` to return every co-occurrence of a row ``a`` of ``left`` with a row ``b`` of ``right``."""
    return tiled_join(
        left.selectExpr("col_id", "row_id AS a", "value AS x"),
        right.selectExpr("col_id", "row_id AS b", "value AS y"),
        ["col_id"],
    )


def self_cooccurrences(cells: DataFrame, include_diagonal: bool = False) -> DataFrame:
    """Return each co-occurrence within a matrix once, with ``a < b``, or ``a <= b`` if ``include_diagonal``."""
    return meetings(cells, cells).filter("a <= b" if include_diagonal else "a < b")


@dataclass(frozen=True)
class PairAggregates:
    """Aggregates to compute per pair of rows, as SQL expressions over ``x`` and ``y``.

    ``terms`` are summed over the pair's co-occurrences, which are counted in ``n_shared``. ``constants`` have
    the same value in all of a pair's co-occurrences and are passed through.
    """

    terms: Mapping[str, str]
    constants: Mapping[str, str] = field(default_factory=dict)

    def over(self, cooccurrences: DataFrame) -> DataFrame:
        """Aggregate co-occurrences into one row per pair."""
        sums = (F.expr(f"sum({term}) AS {name}") for name, term in self.terms.items())
        constants = (
            F.expr(f"max({expr}) AS {name}") for name, expr in self.constants.items()
        )
        return cooccurrences.groupBy("a", "b").agg(
            F.count("*").alias("n_shared"), *sums, *constants
        )

    def of_only(self, cooccurrences: DataFrame) -> DataFrame:
        """Compute the same result as :meth:`over` without a shuffle, assuming each pair co-occurs only once."""
        projections = (
            f"{expr} AS {name}"
            for name, expr in {**self.terms, **self.constants}.items()
        )
        return cooccurrences.selectExpr("a", "b", "1L AS n_shared", *projections)


DOT_PRODUCT = PairAggregates({"product": "x * y"})


def canonicalize_pairs(pairs: DataFrame) -> DataFrame:
    """Drop self-pairs and order the ids of each remaining pair so that ``a < b``."""
    return pairs.filter("a != b").withColumns(
        {"a": F.least("a", "b"), "b": F.greatest("a", "b")}
    )


def symmetrize_pairs(pairs: DataFrame, **reversed_columns: str) -> DataFrame:
    """Emit each pair as (a, b) and (b, a) in one pass. ``name=source`` sets ``name`` from ``source`` when reversed."""
    directions = F.when(F.col("a") == F.col("b"), F.lit([False])).otherwise(
        F.lit([False, True])
    )
    swaps = {"a": "b", "b": "a", **reversed_columns}
    columns = {
        name: F.when(F.col("is_reversed"), F.col(source)).otherwise(F.col(name))
        for name, source in swaps.items()
    }
    return (
        pairs.withColumn("is_reversed", F.explode(directions))
        .withColumns(columns)
        .drop("is_reversed")
    )


def cooccurrences_for_pairs(
    pairs: DataFrame, left: DataFrame, right: DataFrame
) -> DataFrame:
    """Return the co-occurrences of the given pairs only, preserving the pairs' other columns.

    Each pair probes its longer row with the cells of its shorter row, so the longer row's length adds no
    cost. A row that appears in many pairs is split across tasks in every join, as is a long row that is
    still the shorter one of its pair.
    """
    pairs, metrics = materialize_measured(pairs, n_pairs=F.count("*"))
    all_cells = left.withColumn("in_left", F.lit(True)).unionByName(
        right.withColumn("in_left", F.lit(False))
    )
    row_lengths, hot_rows = run_concurrently(
        pairs.sparkSession,
        partial(materialize, all_cells.groupBy("row_id", "in_left").count()),
        partial(
            HotKeys.of,
            pairs.selectExpr("explode(array(a, b)) AS row_id"),
            "row_id",
            2 * metrics["n_pairs"],
        ),
    )
    with_lengths = pairs
    for join_key, side_filter in (("a", "in_left"), ("b", "NOT in_left")):
        side_lengths = row_lengths.filter(side_filter).selectExpr(
            f"row_id AS {join_key}", f"count AS length_{join_key}"
        )
        with_lengths = salted_join(with_lengths, side_lengths, join_key, hot=hot_rows)
    oriented = with_lengths.selectExpr(
        *pairs.columns, "length_a <= length_b AS in_left"
    ).selectExpr("*", "IF(in_left, a, b) AS row_id", "IF(in_left, b, a) AS longer")
    lookup_key = F.struct("longer", "col_id", "in_left")
    probes = tiled_join(oriented, all_cells, ["row_id", "in_left"]).withColumn(
        "cell", lookup_key
    )
    lookup = all_cells.selectExpr(
        "struct(row_id AS longer, col_id, NOT in_left AS in_left) AS cell",
        "value AS other",
    )
    # Each cell is looked up at most once per pair, so only cells of hot rows can be hot keys.
    hot_cells = hot_rows if hot_rows.pieces is None else HotKeys.of(probes, "cell")
    return salted_join(probes, lookup, "cell", hot=hot_cells).selectExpr(
        *pairs.columns,
        "col_id",
        "IF(in_left, value, other) AS x",
        "IF(in_left, other, value) AS y",
    )
