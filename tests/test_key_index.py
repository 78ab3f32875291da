"""Test that small lookups scan a fraction of a large table and that batch cost stays constant as loads accumulate."""

import random
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.comparing import assert_matches_sql, assert_same_rows
from tests.made_up import make_df, write_table
from tunemill.plans import lookups, lookups_sql
from tunemill.sources import folders, key_index
from tunemill.sources.append_only import MAX_PARTS, AppendOnlyTable
from tunemill.sources.indexed_table import IndexedTable
from tunemill.sources.key_index import (
    PAGE_ROWS,
    LazyIndex,
    TablePart,
    LookupKeys,
    count_scanned_rows,
)
from tunemill.sources.outputs import KeyedTable, Outputs
from tunemill.sources.schemas import INPUT_TABLES
from tunemill.sources.store import APPENDED_COLUMNS, Store

LARGE_ROW_COUNT = 1_200_000


def conform_to_schema(df, columns):
    return df.select(
        *(
            F.expr(name if name in df.columns else "NULL").cast(dtype)
            for name, dtype in columns.items()
        )
    )


def users(spark, start, stop, columns=INPUT_TABLES["user_info"]):
    """Generate user rows with user_id = 3 * id."""
    df = spark.range(start, stop, numPartitions=1 + (stop - start) // 200_000)
    lineage_exprs = [
        "'comment' AS source",
        "id AS arrival_seq",
        "0 AS copy",
        "0 AS position",
    ]
    return conform_to_schema(
        df.selectExpr("id", "3 * id AS user_id", *lineage_exprs), columns
    ).toDF(*columns)


def make_scattered_keys(spark, n_keys, key_col="user_id"):
    keys = random.Random(n_keys).sample(range(3 * LARGE_ROW_COUNT), n_keys)
    return make_df(spark, f"{key_col} bigint", [(key,) for key in keys]), [
        (key,) for key in keys if key % 3 == 0
    ]


def test_large_input_is_indexed_once_and_lookup_scans_one_page_per_key(spark, tmp_path):
    users(spark, 0, LARGE_ROW_COUNT).write.parquet(
        str(tmp_path / "in" / "user_info.parquet")
    )
    for n_keys in (100, 20, 700):
        batch_df, stored_keys = make_scattered_keys(spark, n_keys)
        candidates_df = Store(spark, tmp_path / "in", tmp_path / "out").keys(
            "user_info", near=batch_df
        )
        assert_same_rows(candidates_df.join(batch_df, "user_id"), stored_keys)
        assert 0 < count_scanned_rows(candidates_df) <= 1.05 * n_keys * PAGE_ROWS
    assert len(list((tmp_path / "out" / "indexes").glob("*/*/*/_SUCCESS"))) == 1
    single_key_df = Store(spark, tmp_path / "in", tmp_path / "out").keys(
        "user_info", near=batch_df.limit(1)
    )
    assert len({Path(file).parent for file in single_key_df.inputFiles()}) == 1


def test_scattered_key_lookup_scans_small_fraction_of_large_loads(spark, empty_dir):
    store, (batch_df, stored_keys) = Store(spark, empty_dir), make_scattered_keys(
        spark, 100
    )
    for start, stop in (
        (0, LARGE_ROW_COUNT - 20),
        (LARGE_ROW_COUNT - 20, LARGE_ROW_COUNT - 10),
        (LARGE_ROW_COUNT - 10, LARGE_ROW_COUNT),
    ):
        store.append(
            "user_info", users(spark, start, stop, APPENDED_COLUMNS["user_info"]), start
        )
    candidates_df = store.keys("user_info", near=batch_df)
    assert_same_rows(candidates_df.join(batch_df, "user_id"), stored_keys)
    assert count_scanned_rows(candidates_df) < 0.05 * LARGE_ROW_COUNT


def test_lookup_scans_small_fraction_of_indexed_table_and_index(spark, tmp_path):
    table, (batch_df, stored_keys) = IndexedTable(
        spark, tmp_path, "user_info", ["user_id"]
    ), make_scattered_keys(spark, 30)
    table.append(users(spark, 0, LARGE_ROW_COUNT // 2))
    initial_files = set(tmp_path.glob("*/_runs/*/*/*.parquet"))
    table.append(users(spark, LARGE_ROW_COUNT // 2 - 5, LARGE_ROW_COUNT))
    result = IndexedTable(spark, tmp_path, "user_info", ["user_id"]).lookup(
        "user_id", batch_df
    )
    expected = [
        (key, key // 3 if key % 3 == 0 else None) for (key,) in batch_df.collect()
    ]
    assert_same_rows(result.rows.select("user_id", "id"), expected)
    assert (result.keys_asked, result.keys_found) == (30, len(stored_keys))
    assert 0 < result.rows_read < 0.05 * LARGE_ROW_COUNT
    new_files = set(tmp_path.glob("*/_runs/*/*/*.parquet")) - initial_files
    assert (
        spark.read.schema("id bigint").parquet(*map(str, new_files)).count()
        == LARGE_ROW_COUNT
    )


def test_key_present_only_in_index_is_reported_as_missing(spark, tmp_path):
    table = IndexedTable(spark, tmp_path, "user_info", ["user_id"])
    table.append(users(spark, 1, 2))
    table._indexes["user_id"].append(users(spark, 2, 3))
    result = table.lookup("user_id", make_df(spark, "user_id bigint", [(3,), (6,)]))
    assert_same_rows(result.rows.select("user_id", "id"), [(3, 1), (6, None)])
    assert (result.keys_asked, result.keys_found) == (2, 1)


def test_keyed_table_looks_up_current_rows_via_base_index(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), "key bigint, value bigint", ["key"])
    table.create_if_missing(spark.range(300_000).selectExpr("id AS key", "id AS value"))
    changes_df = make_df(
        spark, "key bigint, value bigint", [(1, None), (2, -2), (None, 0)]
    )
    table.merge(changes_df.withColumn("deleted", F.col("value").isNull()))
    matched_df = table.rows_matching(
        make_df(spark, "key bigint", [(1,), (2,), (None,), (299_999,), (300_000,)])
    )
    assert_same_rows(matched_df, [(2, -2), (None, 0), (299_999, 299_999)])
    assert all(
        "/_index/" in file for file in matched_df.inputFiles() if "/base/" in file
    )
    assert table.read().count() == 300_000


def test_index_handles_null_keys_hot_keys_empty_buckets_and_too_many_keys(
    spark, tmp_path, monkeypatch
):
    for name, limit in {
        "SMALL_TABLE_ROWS": 0,
        "BUCKET_ROWS": 1_000,
        "MAX_LISTED_KEYS": 12,
    }.items():
        monkeypatch.setattr(key_index, name, limit)
    index = LazyIndex(
        spark.range(9_000).selectExpr("id", "nullif(id % 3, 0) AS key"),
        "key",
        str(tmp_path),
    )

    def count_candidates(*keys):
        return index.near(
            LookupKeys(make_df(spark, "key int", [(key,) for key in keys]), "key")
        ).count()

    assert [
        count_candidates(None),
        count_candidates(1, 2, *range(5, 15)),
        count_candidates(),
        count_candidates(*range(5, 18)),
    ] == [3_000, 6_000, 0, 9_000]


def test_lookup_over_key_limit_still_prunes_buckets_of_large_parts(
    spark, tmp_path, monkeypatch
):
    for name, limit in {
        "SMALL_TABLE_ROWS": 0,
        "BUCKET_ROWS": 100,
        "MAX_LISTED_KEYS": 3,
    }.items():
        monkeypatch.setattr(key_index, name, limit)
    sizes = {"fine": 6_400, "coarse": 3_200, "small": 200}
    tables = {
        name: spark.range(n_rows).selectExpr("nullif(id, 0) AS key")
        for name, n_rows in sizes.items()
    }
    parts = [
        key_index.write_indexed(tables[name], sizes[name], "key", str(tmp_path), name)
        for name in sizes
    ]
    batch_df = make_df(
        spark, "key bigint", [(None,), (7,), (7,), (3_000,), (6_000,), (-1,)]
    )

    candidates_df = key_index.read_candidate_rows(
        spark, str(tmp_path), parts, {"key": "bigint"}, LookupKeys(batch_df, "key")
    )
    matched_df = candidates_df.join(
        batch_df.toDF("wanted"), F.expr("key <=> wanted"), "left_semi"
    )
    assert_same_rows(matched_df, [(None,), (7,)] * 3 + [(3_000,)] * 2 + [(6_000,)])
    assert len({Path(file).parent for file in candidates_df.inputFiles()}) <= 5 + 5 + 2
    assert count_scanned_rows(candidates_df) < 0.15 * sum(sizes.values())


def test_max_id_is_recomputed_when_input_changes(spark, tmp_path):
    for seq, stored_ids in enumerate(([5], [5, 70])):
        write_table(
            tmp_path / "in" / "user_info.parquet",
            "user_info",
            [{"id": row_id} for row_id in stored_ids],
        )
        store = Store(spark, tmp_path / "in", tmp_path / "out")
        store.append(
            "user_info", users(spark, seq, seq + 1, APPENDED_COLUMNS["user_info"])
        )
    assert_same_rows(store.appended("user_info").select("id"), [(6,), (71,)])


def test_compaction_keeps_each_row_once_after_crash_before_manifest_write(
    spark, empty_dir, tmp_path
):
    def append(seq):
        row_df = users(spark, seq, seq + 1, APPENDED_COLUMNS["user_info"])
        Store(spark, empty_dir, tmp_path, max_parts=2).append("user_info", row_df, seq)

    for seq in (1, 2, 3):
        append(seq)
    # Simulate a crash: the third load and its compacted run exist, but no manifest references them.
    (tmp_path / "user_info.parquet" / "_manifests" / "3.json").unlink()
    for seq in (3, 4):
        append(seq)
    stored_df = Store(spark, empty_dir, tmp_path).appended("user_info")
    assert {
        file.split("user_info.parquet/")[1].split("/part-")[0]
        for file in stored_df.inputFiles()
    } == {
        "_runs/at-4/bucket=0",
        "load=5",
    }
    for df in (stored_df, spark.read.parquet(str(tmp_path / "user_info.parquet"))):
        assert_same_rows(
            df.select("id", "user_id"), [(seq, 3 * seq) for seq in (1, 2, 3, 4)]
        )


@pytest.mark.parametrize("eager", [False, True])
def test_compaction_bounds_part_count_and_write_amplification(spark, eager):
    table, parts, part_counts, n_rewritten = (
        AppendOnlyTable(spark, "unused", {}, "key", eager=eager),
        [],
        [],
        0,
    )
    for load in range(1_000):
        parts.append(TablePart(f"load={load}", 100))
        if parts_to_merge := table._to_merge(parts):
            run = TablePart(
                f"run {load}",
                sum(part.n_rows for part in parts_to_merge),
                bucket_bits=0,
            )
            parts, n_rewritten = [
                part for part in parts if part not in parts_to_merge
            ] + [run], n_rewritten + run.n_rows
        part_counts.append(len(parts))
    assert max(part_counts) == max(part_counts[:20]) == MAX_PARTS
    assert n_rewritten < 7 * sum(part.n_rows for part in parts) == 700_000


def test_append_after_many_loads_avoids_directory_listing_and_max_id_scan(
    spark, empty_dir, tmp_path, monkeypatch
):
    for load in range(1, 1_001):
        (tmp_path / "user_info.parquet" / f"load={load}").mkdir(parents=True)
    manifest_dir = str(tmp_path / "user_info.parquet" / "_manifests")
    old_part = {
        "name": "_runs/never-opened",
        "n_rows": 9,
        "greatest": {"id": 40, "arrival_seq": 0},
        "bucket_bits": 0,
    }
    folders.write_json(
        spark, manifest_dir, "1000.json", {"last_load": 1_000, "parts": [old_part]}
    )
    store = Store(spark, empty_dir, tmp_path)
    store.append("user_info", users(spark, 1, 2, APPENDED_COLUMNS["user_info"]), 1)
    monkeypatch.delattr(folders, "entries")
    store.append("user_info", users(spark, 1, 3, APPENDED_COLUMNS["user_info"]), 1)
    recent_df = store.history("user_info", since=1)
    assert_same_rows(recent_df.select("id", "user_id"), [(41, 3), (42, 6)])
    assert {Path(file).parent.name for file in recent_df.inputFiles()} == {
        "load=1001",
        "load=1002",
    }


def test_interrupted_indexing_is_completed_by_next_run(
    spark, odd_dir, tmp_path, monkeypatch
):
    original_append = AppendOnlyTable.append

    def append_partially_then_fail(table, rows):
        if table.key != "song_id":
            original_append(table, rows.filter(F.xxhash64(*rows.columns) > 0))
        raise OSError("the cluster went away")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="went away"):
        patch.setattr(AppendOnlyTable, "append", append_partially_then_fail)
        lookups.stored_key_lookup(spark, odd_dir, tmp_path)
    result_df = lookups.stored_key_lookup(
        spark, odd_dir, tmp_path, n_appends=1, n_batches=1
    )
    assert_matches_sql(result_df, odd_dir, lookups_sql.STORED_KEY_LOOKUP)
    assert_matches_sql(
        spark.read.parquet(
            str(tmp_path / "indexed" / "user_info_by_user_id.parquet")
        ).drop("load"),
        odd_dir,
        "SELECT user_id, id FROM user_info WHERE user_id IS NOT NULL",
    )
    found_by_key = {
        (row.index_name, row.key_id): row.row_id is not None
        for row in result_df.collect()
    }
    report = Outputs(spark, tmp_path).last_report("stored_key_lookup")
    assert (report["keys_asked"], report["keys_found"]) == (
        len(found_by_key),
        sum(found_by_key.values()),
    )
