"""Test versioned outputs, keyed tables and the jobs that merge into them."""

from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from tests.comparing import assert_same_rows, fetch_sql_rows
from tests.made_up import make_df
from tunemill import scratch
from tunemill.plans import loads, matrices, similarities, upkeep
from tunemill.sources.outputs import KeyedTable, Outputs, VersionedOutput
from tunemill.sources.schemas import NATURAL_KEYS
from tunemill.sources.tables import read_table

KEY_VALUE_SCHEMA = "key bigint, value string"


def test_incomplete_version_is_neither_read_nor_reused(spark, tmp_path):
    versions = VersionedOutput(spark, str(tmp_path))
    versions.write(make_df(spark, KEY_VALUE_SCHEMA, [(1, "first")]))
    (tmp_path / "version=2").mkdir()
    assert versions.read().collect() == [(1, "first")]
    versions.write(make_df(spark, KEY_VALUE_SCHEMA, [(1, "second")]))
    assert versions.complete() == [1, 3]
    assert versions.read().collect() == [(1, "second")]


def test_keyed_table_keeps_latest_row_across_compaction(spark, tmp_path):
    table = KeyedTable(
        spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"], max_change_sets=3
    )
    assert table.read().isEmpty()
    expected = {}
    for changes in (
        {1: "a", 2: "b"},
        {1: "c", 2: None},
        {3: "d"},
        {2: "e", 3: None},
        {2: "e", 3: None},
    ):
        table.merge(
            make_df(spark, KEY_VALUE_SCHEMA, changes.items()).withColumn(
                "deleted", F.col("value").isNull()
            )
        )
        expected = {key: value for key, value in (expected | changes).items() if value}
        assert_same_rows(table.read(), expected.items())
    assert table.has_base()


def test_small_change_sets_are_compacted_without_rewriting_large_base(spark, tmp_path):
    table = KeyedTable(
        spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"], max_change_sets=2
    )
    table.create_if_missing(
        spark.range(5_000).selectExpr("id AS key", "sha1(string(id)) AS value")
    )
    for changes in ({1: "a", 2: None, None: "b"}, {None: "c"}, {1: "d"}):
        table.merge(
            make_df(spark, KEY_VALUE_SCHEMA, changes.items()).withColumn(
                "deleted", F.col("value").isNull()
            )
        )
    assert_same_rows(
        table.rows_matching(make_df(spark, "key bigint", [(1,), (2,), (None,)])),
        [(1, "d"), (None, "c")],
    )
    assert table.read().count() == 5_000
    assert {Path(file).parent.name for file in table.read().inputFiles()} == {
        "version=1",
        "version=5",
    }


def test_temporary_table_uses_checkpoint_dir_and_is_deleted_on_exit(spark):
    with scratch.temporary_table(spark.range(3)) as temp_df:
        assert temp_df.count() == 3
        table_dir = Path(urlparse(temp_df.inputFiles()[0]).path).parent
        assert table_dir.parent == Path(spark.conf.get("spark.checkpoint.dir"))
    assert not table_dir.exists()


def test_missing_table_error_includes_table_name(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="song_info"):
        read_table(spark, tmp_path, "song_info")


def test_comment_likes_upsert_is_idempotent(spark, odd_dir, tmp_path):
    first_run_rows = upkeep.comment_likes_upsert(spark, odd_dir, tmp_path).collect()
    assert {row.action for row in first_run_rows} == {
        "inserted",
        "updated",
        "unchanged",
    }
    second_run_df = upkeep.comment_likes_upsert(spark, odd_dir, tmp_path)
    assert_same_rows(
        second_run_df, [(*row[:3], row.like_num, "unchanged") for row in first_run_rows]
    )


def test_incremental_similarity_refresh_matches_full_rebuild(spark, odd_dir, tmp_path):
    changes = similarities.similarity_refresh(spark, odd_dir, tmp_path).collect()
    assert {row.action for row in changes} == {"inserted", "updated", "deleted"}
    assert similarities.similarity_refresh(spark, odd_dir, tmp_path).isEmpty()

    loads.rank_load(spark, odd_dir, tmp_path)
    rebuilt_df = similarities.user_similarity_euclidean(
        spark, [odd_dir, tmp_path]
    ).drop("n_shared")
    assert_same_rows(
        similarities.get_similarity_table(Outputs(spark, tmp_path))
        .read()
        .select(*rebuilt_df.columns),
        rebuilt_df,
    )


def test_matrix_index_extend_is_idempotent(spark, odd_dir, tmp_path):
    first_run_rows = matrices.matrix_index_extend(spark, odd_dir, tmp_path).collect()
    assert_same_rows(
        matrices.matrix_index_extend(spark, odd_dir, tmp_path), first_run_rows
    )
    assert Outputs(spark, tmp_path).versions("growing_index").complete() == [1, 2]


def test_duplicate_key_repair_keeps_first_row_per_key_and_all_null_keys(
    spark, odd_dir, tmp_path
):
    upkeep.duplicate_key_repair(spark, odd_dir, tmp_path)
    repaired_dir = Outputs(spark, tmp_path).versions("repaired").latest_folder()
    for name, key in NATURAL_KEYS.items():
        dedup_sql = f"SELECT * FROM {name} QUALIFY {key} IS NULL OR id = min(id) OVER (PARTITION BY {key})"
        assert_same_rows(
            read_table(spark, repaired_dir, name), fetch_sql_rows(odd_dir, dedup_sql)
        )


def test_compacted_relation_is_partitioned_by_category(spark, odd_dir, tmp_path):
    compacted_df = matrices.relation_compact(spark, odd_dir, tmp_path)
    output_dir = Outputs(spark, tmp_path).versions("compact_relation").latest_folder()
    assert_same_rows(
        spark.read.parquet(f"{output_dir}/category=last_week"),
        compacted_df.filter("category = 'last_week'").drop("category"),
    )
