"""Test co-occurrence lookups under skew, where one row appears in every requested pair."""

import pytest
from pyspark.sql import functions as F

from tunemill.operators.meetings import cooccurrences_for_pairs

N_PARTNERS = 30_000


@pytest.mark.parametrize(
    "own_length", [1, 5], ids=["busy row is shorter", "busy row is longer"]
)
def test_hot_row_is_distributed_across_partitions(spark, like_a_cluster, own_length):
    hot_row_df = spark.range(own_length).selectExpr(
        "0L AS row_id", "-id AS col_id", "7L AS value"
    )
    partners_df = spark.range(1, N_PARTNERS + 1)
    cells_df = hot_row_df.union(
        partners_df.selectExpr(
            "id AS row_id", "explode(array(0L, id)) AS col_id", "2 * id AS value"
        )
    )

    cooccurrences_df = cooccurrences_for_pairs(
        partners_df.selectExpr("0L AS a", "id AS b"), cells_df, cells_df
    )
    result_pdf = cooccurrences_df.withColumn("task", F.spark_partition_id()).toPandas()

    rows = sorted(
        result_pdf[["a", "b", "col_id", "x", "y"]].itertuples(index=False, name=None)
    )
    assert rows == [
        (0, partner, 0, 7, 2 * partner) for partner in range(1, N_PARTNERS + 1)
    ]
    assert result_pdf["task"].value_counts().max() < N_PARTNERS / 2
