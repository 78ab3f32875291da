"""Tests that skew joins return the same rows as a plain join and spread hot keys across partitions."""

import pytest
from pyspark.sql import functions as F

from tests.comparing import assert_same_rows
from tests.made_up import make_df
from tunemill.operators import skew


@pytest.fixture(autouse=True)
def small_tasks(monkeypatch, like_a_cluster):
    monkeypatch.setattr(skew, "ROWS_PER_TASK", 6_000)


def max_partition_share(df):
    partition_sizes = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_splits_hot_and_null_keys(spark, how):
    keys = [1] * 30_000 + [None] * 20_000 + list(range(2, 500))
    skewed_df = make_df(spark, "serial bigint, key bigint", enumerate(keys))
    lookup_df = make_df(
        spark,
        "key bigint, label string",
        [(1, "a"), (1, "b"), (2, "c"), (None, "d"), (900, "e")],
    )
    joined_df = skew.salted_join(skewed_df, lookup_df, "key", how)
    assert_same_rows(joined_df, skewed_df.join(lookup_df, "key", how))
    assert max_partition_share(joined_df) < 0.3


def test_repeated_lookups_split_hot_keys(spark):
    skewed_df = make_df(
        spark, "serial bigint, key bigint", enumerate([1] * 50_000 + list(range(500)))
    )
    lookup_df = make_df(spark, "key bigint, label string", [(1, "a"), (2, "b")])
    with skew.repeated_lookups(skewed_df, "key") as join:
        assert_same_rows(join(lookup_df), skewed_df.join(lookup_df, "key"))
        assert max_partition_share(join(lookup_df)) < 0.3


@pytest.mark.parametrize(("n_left", "n_right"), [(250, 250), (30_000, 2), (1, 30_000)])
def test_tiled_join_emits_each_match_once(spark, n_left, n_right):
    left_df = make_df(
        spark, "one bigint, key bigint", enumerate([1] * n_left + [None, 2, 2, 3])
    )
    right_df = make_df(
        spark, "other bigint, key bigint", enumerate([1] * n_right + [None, 2, 2, 4])
    )
    joined_df = skew.tiled_join(left_df, right_df, ["key"])
    assert_same_rows(joined_df, left_df.join(right_df, "key"))
    assert max_partition_share(joined_df) < 0.3
