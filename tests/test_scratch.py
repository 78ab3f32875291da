"""Tests that intermediate tables are deleted once a job no longer needs them, and that other data is left intact."""

import random
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from tests.made_up import make_cells_df
from tunemill import scratch
from tunemill.operators import graphs
from tunemill.operators.clustering import k_means
from tunemill.operators.spectrum import truncated_svd
from tunemill.operators.thresholds import normalize_rows

ITERATIVE_ALGORITHMS = {
    "singular_values": lambda matrix: truncated_svd(matrix, 2, tolerance=1e-3),
    "walk": lambda matrix: graphs.bipartite_pagerank(matrix, tolerance=1e-3),
    "k_means": lambda matrix: k_means(normalize_rows(matrix), 3, unsettled_share=0),
    "labels": lambda matrix: graphs.propagate_labels(
        matrix.selectExpr("row_id + 20 AS a", "col_id AS b")
    ),
}


def get_table_dir(df):
    return Path(urlparse(df.inputFiles()[0]).path).parent


def test_workspace_deletes_only_its_own_tables_unless_kept(spark, tmp_path):
    spark.range(1).write.parquet(str(tmp_path / "theirs"))
    with scratch.Workspace(spark) as workspace:
        released_df, unreleased_df, kept_df = (
            workspace.table(spark.range(n, numPartitions=1)) for n in (1, 2, 3)
        )
        workspace.release(
            released_df, spark.read.parquet(str(tmp_path / "theirs")), None
        )
        workspace.keep(kept_df)
        assert [
            get_table_dir(df).exists() for df in (released_df, unreleased_df, kept_df)
        ] == [False, True, True]
    assert [get_table_dir(df).exists() for df in (unreleased_df, kept_df)] == [
        False,
        True,
    ]
    assert (tmp_path / "theirs").exists()


def test_failed_write_leaves_no_directory(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(scratch, "shared_folder", lambda _: str(tmp_path))
    with pytest.raises(Exception, match="on purpose"), scratch.Workspace(
        spark
    ) as workspace:
        workspace.table(
            spark.range(1, numPartitions=1).select(
                F.raise_error("on purpose").cast("int").alias("n")
            )
        )
    assert not list(tmp_path.iterdir())


@pytest.mark.parametrize("name", ITERATIVE_ALGORITHMS)
def test_live_table_count_stays_bounded_across_iterations(
    spark, tmp_path, monkeypatch, name
):
    live_table_counts = []

    def count_live_tables(_):
        live_table_counts.append(len(list(tmp_path.iterdir())))
        return str(tmp_path)

    monkeypatch.setattr(scratch, "shared_folder", count_live_tables)
    rng = random.Random(0)
    triples = [
        (row, col, rng.randint(1, 9))
        for row in range(90)
        for col in rng.sample(range(20), 4)
    ]
    ITERATIVE_ALGORITHMS[name](make_cells_df(spark, triples))
    assert len(live_table_counts) > 5
    assert max(live_table_counts) <= 2


def test_connected_components_keeps_only_the_labels_table(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(scratch, "shared_folder", lambda _: str(tmp_path))
    labels_df = graphs.connected_components(
        spark.range(30, numPartitions=1).selectExpr("id AS a", "id + 1 AS b")
    )
    assert list(tmp_path.iterdir()) == [get_table_dir(labels_df)]
    assert [row["count"] for row in labels_df.groupBy("label").count().collect()] == [
        31
    ]
