"""Ranking and row numbering without moving a whole group or table into a single partition."""

from __future__ import annotations

import json
from collections import Counter, defaultdict
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tunemill.scratch import materialize

# Wide enough to sum 64-bit integers without overflow.
WIDE_INTEGER = "decimal(38, 0)"

_BUCKET_BITS = 16
_Writer = Callable[[DataFrame], DataFrame]


def top_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the first ``k`` rows of each group, with their 1-based rank as ``place``.

    Spark limits every group to ``k`` rows per task before the shuffle (for ``k`` up to
    ``spark.sql.optimizer.windowGroupLimitThreshold``), so large groups do not cause skew.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(F.col("place") <= k)


def first_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row of each group."""
    return top_per_group(df, keys, order_by, 1).drop("place")


def range_partition_id(df: DataFrame, column: str, n_ranges: int) -> Column:
    """Assign each row to one of ``n_ranges`` consecutive ranges of ``column`` with roughly equal row counts."""
    probabilities = [i / n_ranges for i in range(1, n_ranges)]
    boundaries = df.approxQuantile(column, probabilities, 0.01) if probabilities else []
    return sum(
        ((F.col(column) > boundary).cast("int") for boundary in boundaries), F.lit(0)
    )


def write_sorted_slices(
    df: DataFrame, order_by: Sequence[Column | str], writer: _Writer = materialize
) -> DataFrame:
    """Sort rows into evenly sized range partitions and materialize them so that the boundaries stay fixed.

    Adds ``slice``, the partition id, which follows the sort order, and ``serial``, which increments within a partition.
    """
    position_columns = {
        "slice": F.spark_partition_id(),
        "serial": F.monotonically_increasing_id(),
    }
    return writer(df.orderBy(*order_by).withColumns(position_columns))


@dataclass(frozen=True)
class NumberedRows:
    """Rows with their index ``ix``, and the row count per kind."""

    rows: DataFrame
    sizes: Counter


def number_rows(
    df: DataFrame, order_by: Sequence[Column | str], kind: str | None = None
) -> NumberedRows:
    """Number rows consecutively from 0 in a total order, separately for each value of the optional ``kind`` column.

    ``kind`` must have low cardinality, since one count per partition and kind is collected to the driver.
    """
    kind_columns = [kind] if kind else []
    sorted_df = write_sorted_slices(df, [*kind_columns, *order_by])
    partition_stats = (
        sorted_df.groupBy("slice", *kind_columns)
        .agg(F.min("serial").alias("first"), F.count("*").alias("size"))
        .collect()
    )

    sizes: Counter = Counter()
    n_partitions = max((row["slice"] for row in partition_stats), default=0) + 1
    offsets: dict[str, list[int]] = {}
    for row in sorted(partition_stats, key=lambda row: row["slice"]):
        kind_value = row[kind] if kind else ""
        offsets.setdefault(kind_value, [0] * n_partitions)[row["slice"]] = (
            sizes[kind_value] - row["first"]
        )
        sizes[kind_value] += row["size"]

    offsets_by_kind = F.from_json(
        F.lit(json.dumps(offsets)), "map<string, array<bigint>>"
    )
    offset = offsets_by_kind[F.col(kind) if kind else F.lit("")][F.col("slice")]
    return NumberedRows(
        sorted_df.withColumn("ix", F.col("serial") + offset).drop("slice", "serial"),
        sizes,
    )


@dataclass(frozen=True)
class RunningSumResult:
    """Rows with their running sums, and the totals by kind and column."""

    rows: DataFrame
    totals: Mapping[str, Counter]


def running_sums(
    df: DataFrame,
    order_by: Sequence[Column | str],
    columns: Sequence[str],
    kind: str | None = None,
    writer: _Writer = materialize,
) -> RunningSumResult:
    """Add ``<column>_so_far`` for each integer column: its inclusive running sum in a total order.

    Sums are computed within each partition of a single sort and offset by the total of the preceding partitions.
    ``kind`` is as in :func:`number_rows`, and ``writer`` determines the lifetime of the sorted table.
    """
    kind_columns, kind_expr = ([kind], F.col(kind)) if kind else ([], F.lit(""))
    sorted_df = write_sorted_slices(df, [*kind_columns, *order_by], writer)
    sum_exprs = {name: F.sum(F.col(name).cast(WIDE_INTEGER)) for name in columns}
    partition_stats = sorted(
        sorted_df.groupBy("slice", kind_expr).agg(*sum_exprs.values()).collect()
    )

    totals: dict[str, Counter] = defaultdict(Counter)
    n_partitions = partition_stats[-1]["slice"] + 1 if partition_stats else 0
    offsets: dict[str, dict[str, list[int]]] = {
        name: defaultdict(lambda: [0] * n_partitions) for name in columns
    }
    for partition_id, kind_value, *subtotals in partition_stats:
        for name, subtotal in zip(columns, subtotals):
            offsets[name][kind_value][partition_id] = totals[kind_value][name]
            totals[kind_value][name] += int(subtotal)

    window = (
        Window.partitionBy("slice", *kind_columns)
        .orderBy("serial")
        .rowsBetween(Window.unboundedPreceding, 0)
    )

    def build_running_sum(name: str) -> Column:
        offsets_by_kind = F.from_json(
            F.lit(json.dumps(offsets[name])), f"map<string, array<{WIDE_INTEGER}>>"
        )
        return offsets_by_kind[kind_expr][F.col("slice")] + sum_exprs[name].over(window)

    with_sums = sorted_df.withColumns(
        {f"{name}_so_far": build_running_sum(name) for name in columns}
    )
    return RunningSumResult(with_sums.drop("slice", "serial"), totals)


def with_running_extrema(
    df: DataFrame,
    keys: Sequence[str],
    position: str,
    max_before: Mapping[str, Column],
    min_after: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add a value's maximum over a group's preceding rows, or its minimum over the following rows; null if none.

    ``position`` is an integer column that is unique within a group. Null keys are grouped like any other value.
    Groups are split into buckets of 65,536 positions, so one window holds a single bucket and the other holds one
    row per bucket.
    """
    specs = [
        (name, value, F.max, F.greatest, F.asc) for name, value in max_before.items()
    ]
    specs += [
        (name, value, F.min, F.least, F.desc)
        for name, value in (min_after or {}).items()
    ]
    bucket = F.struct(
        F.struct(*keys).alias("group"),
        F.shiftright(position, _BUCKET_BITS).alias("number"),
    )
    bucketed = df.withColumn("stretch", bucket)

    bucket_aggs = []
    cross_bucket_columns = {}
    output_columns = {}
    for name, value, agg_fn, combine_fn, direction in specs:
        within_bucket, across_buckets = (
            Window.partitionBy(partition_key)
            .orderBy(direction(sort_key))
            .rowsBetween(Window.unboundedPreceding, -1)
            for partition_key, sort_key in (
                ("stretch", position),
                ("stretch.group", "stretch.number"),
            )
        )
        bucket_aggs.append(agg_fn(value).alias(name))
        cross_bucket_columns[name] = agg_fn(name).over(across_buckets)
        output_columns[name] = combine_fn(
            agg_fn(value).over(within_bucket), F.col(name)
        )
    cross_bucket_extrema = (
        bucketed.groupBy("stretch").agg(*bucket_aggs).withColumns(cross_bucket_columns)
    )
    return (
        bucketed.join(cross_bucket_extrema, "stretch")
        .withColumns(output_columns)
        .drop("stretch")
    )
