"""Slowly changing dimension (SCD Type 2) history built from observations of each record."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tunemill.operators.ordering import write_sorted_slices
from tunemill.operators.skew import HotKeys
from tunemill.scratch import materialize


def versions(
    observations: DataFrame,
    key: str,
    order_by: Sequence[str],
    tracked_columns: Sequence[str],
    date_column: str,
) -> DataFrame:
    """Return one row per run of unchanged ``tracked_columns``, with its ``version``, ``valid_from`` and ``valid_to``.

    A regular key is processed in a single window. A hot key's observations are sorted into many slices; changes are
    detected within each slice and then merged across slices, so no task holds that key's entire history.
    """
    struct_fields = {"at": order_by, "state": tracked_columns, "dated": [date_column]}
    packed = materialize(
        observations.select(
            key,
            *(F.struct(*fields).alias(name) for name, fields in struct_fields.items()),
        )
    )
    regular_rows, hot_rows = HotKeys.of(packed, key).split(packed, key)
    runs = _detect_state_changes(regular_rows, [key])
    if hot_rows is not None:
        runs = runs.union(
            _merge_runs_across_slices(
                _detect_state_changes(
                    write_sorted_slices(hot_rows, [key, "at"]), [key, "slice"]
                ),
                key,
            ).select(*runs.columns)
        )
    return runs.selectExpr(
        key,
        "version",
        "state.*",
        f"dated.{date_column} AS valid_from",
        f"next_dated.{date_column} AS valid_to",
    )


def _detect_state_changes(
    observations: DataFrame, partition_by: list[str]
) -> DataFrame:
    """Return the rows where the state changes within a partition, with a version number and the next change's date."""
    window = Window.partitionBy(*partition_by).orderBy("at")
    return (
        observations.withColumn(
            "is_change", ~F.lag("state").over(window).eqNullSafe(F.col("state"))
        )
        .filter("is_change")
        .withColumns(
            {
                "version": F.row_number().over(window),
                "next_dated": F.lead("dated").over(window),
            }
        )
    )


def _merge_runs_across_slices(runs: DataFrame, key: str) -> DataFrame:
    """Merge the runs of consecutive slices. A slice's first run may just continue the previous slice's last run."""
    slice_summaries = runs.groupBy(key, "slice").agg(
        F.count("*").alias("n_runs"),
        F.min_by(F.struct("state", "dated", "next_dated"), "version").alias("first"),
        F.max_by("state", "version").alias("last_state"),
    )
    slice_window = Window.partitionBy(key).orderBy("slice")
    later_slices_window = (
        Window.partitionBy(key)
        .orderBy(F.desc("slice"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    is_continuation = (
        F.lag("last_state").over(slice_window).eqNullSafe(F.col("first.state"))
    )
    first_change_date = F.expr("IF(n_carried = 1, first.next_dated, first.dated)")
    slice_adjustments = slice_summaries.withColumn(
        "n_carried", is_continuation.cast("int")
    ).select(
        key,
        "slice",
        "n_carried",
        (F.expr("sum(n_runs - n_carried)").over(slice_window) - F.col("n_runs")).alias(
            "shift"
        ),
        F.last(first_change_date, ignorenulls=True)
        .over(later_slices_window)
        .alias("later_dated"),
    )
    adjusted_columns = {
        "version": F.expr("int(version + shift)"),
        "next_dated": F.coalesce("next_dated", "later_dated"),
    }
    return (
        runs.join(slice_adjustments, [key, "slice"])
        .filter("version > n_carried")
        .withColumns(adjusted_columns)
    )
