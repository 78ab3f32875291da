"""Test running sums and extrema against plain window functions, with rows spread over many partitions and buckets."""

import random

from pyspark.sql import functions as F

from tests.comparing import assert_distributed, assert_same_rows
from tests.made_up import make_df
from tunemill.operators.ordering import with_running_extrema, running_sums


def make_scattered_df(spark, kinds):
    rng = random.Random(0)
    positions = [-(2**63), 2**63 - 1, *rng.sample(range(-(2**19), 2**19), 300)]
    rows = [
        (rng.choice(kinds), position, rng.choice([-3, 0, 5, 2**63 - 1, position]))
        for position in positions
    ]
    return make_df(spark, "kind string, position bigint, value bigint", rows)


def test_running_sums_span_partitions_without_64_bit_overflow(spark, like_a_cluster):
    df = make_scattered_df(spark, ["a", "b"])
    result = running_sums(df, ["position"], ["value"], "kind")
    assert_distributed(result.rows)
    window_sum_expr = (
        "sum(CAST(value AS decimal(38, 0))) OVER (PARTITION BY kind ORDER BY position)"
    )
    assert_same_rows(result.rows, df.selectExpr("*", window_sum_expr))
    assert result.totals["a"]["value"] == sum(
        row.value for row in df.collect() if row.kind == "a"
    )


def test_running_extrema_span_buckets_but_not_groups(spark):
    df = make_scattered_df(spark, ["a", None])
    actual_df = with_running_extrema(
        df,
        ["kind"],
        "position",
        {"previous": F.col("position")},
        {"lowest": F.col("value")},
    )
    lag_expr = "lag(position) OVER (PARTITION BY kind ORDER BY position)"
    following_window = "PARTITION BY kind ORDER BY position ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING"
    assert_same_rows(
        actual_df, df.selectExpr("*", lag_expr, f"min(value) OVER ({following_window})")
    )
