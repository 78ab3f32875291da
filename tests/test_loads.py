"""Test that loads produce the same tables whether run once, incrementally, twice, or after a failure."""

import json
import re
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from tests.comparing import (
    assert_matches_sql,
    assert_same_rows,
    get_physical_plan,
    fetch_sql_rows,
)
from tests.made_up import (
    START_TIME,
    make_comment,
    make_comment_body,
    make_comment_response,
    make_df,
    rank,
    make_rank_body,
    make_ranked_song,
    make_weekly_scores,
    write_tables,
)
from tunemill.operators.first_copy import get_rows_to_insert
from tunemill.operators.responses import COMMENTS, RANKS
from tunemill.plans import loads, loads_sql, matrices, planning
from tunemill.sources import key_index, outputs
from tunemill.sources.schemas import STORED_COLUMNS
from tunemill.sources.store import INSERT_ORDER, Store
from tunemill.sources.tables import read_table

INSERTED_ROWS_SQL = {
    "comment_info": loads_sql.COMMENT_LOAD,
    "user_info": loads_sql.COMMENTER_LOAD,
    "user_song_relation": loads_sql.RANK_LOAD,
    "song_info": loads_sql.SONG_CATALOG_LOAD,
}


def test_inserts_first_row_per_new_key_and_all_null_keys(spark):
    incoming_df = make_df(
        spark, "key bigint, turn int", [(None, 1), (None, 2), (1, 3), (7, 5), (7, 4)]
    )
    stored_df = make_df(spark, "key bigint", [(1,), (1,), (None,)])
    assert_same_rows(
        get_rows_to_insert(incoming_df, stored_df, ["key"], ["turn"]),
        [(None, 1), (None, 2), (7, 4)],
    )


def test_deduplicates_redelivered_responses_even_without_keys(
    spark, empty_dir, tmp_path
):
    pages = [
        make_comment_response(
            1,
            make_comment_body(
                [make_comment(None), make_comment(None), make_comment(4)]
            ),
        ),
        make_comment_response(2, "{}", page=2),
    ]
    ranks = [
        rank(1, make_rank_body(["no song", make_ranked_song(8), make_ranked_song(8)])),
        rank(2, make_rank_body([])),
    ]
    store = Store(spark, empty_dir, tmp_path)
    loads.load_responses(
        store,
        (make_df(spark, COMMENTS.table, 2 * pages), COMMENTS),
        (make_df(spark, RANKS.table, 3 * ranks), RANKS),
    )
    assert_same_rows(
        store.appended("comment_info").select("position", "comment_id"),
        [(0, None), (1, None), (2, 4)],
    )
    scores_df = (
        store.appended(loads.RELATION_TABLE).orderBy("id").select("copy", "position")
    )
    assert scores_df.collect() == [(0, 1), (0, 2), (1, 1), (1, 2)]
    requests = [("comment", 1), ("comment", 2), ("rank", 1), ("rank", 2)]
    assert_same_rows(
        store.appended("fetch_log").select("source", "arrival_seq"), requests
    )
    assert store.appended("unusable_responses").select("body").collect() == [("{}",)]


def test_load_avoids_shuffling_valid_bodies_and_prunes_columns_per_table(
    spark, odd_dir, empty_dir, tmp_path, monkeypatch, configure
):
    inputs = []
    plans = {}
    original_write = DataFrameWriter.parquet
    for kind in (COMMENTS, RANKS):
        responses_df = read_table(spark, odd_dir, kind.table).repartition(
            spark.sparkContext.defaultParallelism
        )
        responses_df.write.parquet(str(tmp_path / "in" / f"{kind.table}.parquet"))
        inputs.append((read_table(spark, tmp_path / "in", kind.table), kind))

    def capture_plan_and_write(writer, path):
        plans[path] = get_physical_plan(writer._df)
        original_write(writer, path)

    def get_plans(table_name):
        return [plan for path, plan in plans.items() if table_name in path]

    configure("spark.sql.maxMetadataStringLength", "2000")
    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    loads.load_responses(Store(spark, empty_dir, tmp_path / "out"), *inputs)

    assert [
        plan.count("Exchange")
        for plan in plans.values()
        if "_responses.parquet]" in plan
    ] == [0, 0]
    (users_plan,), (scores_plan,) = get_plans("user_info"), get_plans(
        loads.RELATION_TABLE
    )
    assert "nickname" in (
        read_schema := "".join(re.findall(r"ReadSchema: (\S+)", users_plan))
    )
    assert "content" not in read_schema
    assert scores_plan.count("Exchange") == 1


def test_incremental_loads_match_single_load_and_assign_increasing_ids(
    spark, odd_dir, tmp_path
):
    store = Store(spark, odd_dir, tmp_path)
    pages_df = read_table(spark, odd_dir, COMMENTS.table)
    for predicate in ("arrival_seq < 200", "arrival_seq >= 150"):
        loads.load_responses(store, (pages_df.filter(predicate), COMMENTS))

    for target in loads.TARGET_TABLES[COMMENTS.name]:
        assert_matches_sql(store.inserted(target), odd_dir, INSERTED_ROWS_SQL[target])
        row_ids = [
            row.id for row in store.appended(target).orderBy(*INSERT_ORDER).collect()
        ]
        assert row_ids == sorted(set(row_ids))
        assert (
            row_ids[0] > fetch_sql_rows(odd_dir, f"SELECT max(id) FROM {target}")[0][0]
        )


def test_interrupted_load_is_completed_by_next_run(
    spark, odd_dir, tmp_path, monkeypatch
):
    original_append = Store.append

    def append_partially_then_fail(store, name, rows, since=None):
        if name != "user_info":
            original_append(
                store,
                name,
                (
                    rows
                    if name == "song_info"
                    else rows.filter(F.xxhash64(*rows.columns) > 0)
                ),
                since,
            )
        raise OSError("the cluster went away")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="went away"):
        patch.setattr(Store, "append", append_partially_then_fail)
        loads.crawl_round(spark, odd_dir, tmp_path)

    store = Store(spark, odd_dir, tmp_path)
    for _ in range(2):
        assert_matches_sql(
            loads.crawl_round(spark, odd_dir, tmp_path), odd_dir, loads_sql.CRAWL_ROUND
        )
        for target, query in INSERTED_ROWS_SQL.items():
            assert_matches_sql(store.inserted(target), odd_dir, query)
    for df in (
        store.appended("fetch_log"),
        store.appended("unusable_responses"),
        loads.get_open_jobs(store),
    ):
        assert 0 < df.count() == df.distinct().count()
    expected = fetch_sql_rows(
        odd_dir,
        f"SELECT kind || '_jobs', count(*) FROM ({loads_sql.CRAWL_ROUND}) GROUP BY kind",
    )
    assert store.outputs.last_report("crawl_round") == dict(expected)


@pytest.mark.parametrize(
    "job", [loads.relation_insert_if_absent, loads.leftover_results_load]
)
def test_load_is_idempotent(spark, odd_dir, tmp_path, job):
    first_run_rows = job(spark, odd_dir, tmp_path).collect()
    assert first_run_rows
    assert_same_rows(job(spark, odd_dir, tmp_path), first_run_rows)


def test_leftover_results_load_stores_all_fields(spark, tmp_path):
    date_fields = {"create_date": str(START_TIME)}
    author = {
        "user_id": 2,
        "user_name": "ada",
        "vip_type": 11,
        "user_type": 0,
        "image_url": "a.jpg",
    }
    comment = (
        {"comment_id": 1, "like_num": "many", "publish_time": "", "content": "好听😀"}
        | author
        | date_fields
    )
    song = {
        "cate": "all_time",
        "score": 9,
        "song_name": "tune",
        "song_id": 7,
        "artist_id": "3",
        "artist_name": "Trio",
    }
    items = [
        (
            1,
            "comment_results",
            json.dumps({"song_id": 7, "page": 3, "uri": "u", "comments": [5, comment]}),
        ),
        (
            2,
            "song_results",
            json.dumps(
                {
                    "user_id": 2,
                    "songs": [
                        song | {"album_id": 4, "album_name": "Album"} | date_fields
                    ],
                }
            ),
        ),
        (3, "song_results", '{"user_id": 2, "so'),
    ]
    data_dir = write_tables(tmp_path / "in", queue_items=items)
    loads.leftover_results_load(spark, data_dir, tmp_path / "out")

    store = Store(spark, data_dir, tmp_path / "out")
    assert {name: store.inserted(name).collect() for name in STORED_COLUMNS} == {
        "comment_info": [("u", 3, 7, 1, 2, None, "好听😀", None, START_TIME)],
        "user_info": [(2, "ada", "0", "11", "a.jpg", START_TIME)],
        "user_song_relation": [(2, 7, "all_time", 9, START_TIME)],
        "song_info": [(7, "tune", "3", "Trio", 4, "Album", START_TIME)],
    }
    assert store.appended("skipped_messages").collect() == [
        ("song_results", 3, "bad_json", items[2][2])
    ]


def test_later_responses_resolve_queued_jobs(spark, empty_dir, tmp_path):
    store = Store(spark, empty_dir, tmp_path)

    def load_and_get_open_jobs(*pages):
        loads.load_responses(store, (make_df(spark, COMMENTS.table, pages), COMMENTS))
        return sorted(loads.get_open_jobs(store).select("page", "reason").collect())

    first_batch = [
        make_comment_response(1, make_comment_body([make_comment(1)], total=41)),
        make_comment_response(2, "", page=2, status=503),
    ]
    assert load_and_get_open_jobs(*first_batch) == [
        (2, "retry"),
        (3, "next_page"),
        (4, "next_page"),
    ]
    second_batch = [
        make_comment_response(3, make_comment_body([]), page=2),
        make_comment_response(4, "{}", page=3),
    ]
    assert load_and_get_open_jobs(*second_batch) == [(3, "retry"), (4, "next_page")]
    assert sorted(
        store.appended("unusable_responses").select("reason", "body").collect()
    ) == [
        ("http_error", ""),
        ("missing_code", "{}"),
    ]


def test_loaded_rows_are_visible_to_downstream_jobs(spark, tmp_path):
    input_tables = {
        "user_song_relation": make_weekly_scores([(9, 70, 5)]),
        "rank_responses": [
            rank(1, make_rank_body([make_ranked_song(8), make_ranked_song(70, 6)]))
        ],
    }
    data_dir = write_tables(tmp_path / "in", **input_tables)
    out_dir = str(tmp_path / "out")
    loads.rank_load(spark, data_dir, out_dir)
    matrix_df = matrices.rating_matrix_build(spark, [data_dir, out_dir])
    assert_same_rows(matrix_df, [(0, 9, [0], [5], 0, 1), (1, 1, [0, 1], [6, 50], 1, 3)])


def test_load_refuses_to_modify_externally_written_tables(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, rank_responses=[rank(1, make_rank_body([make_ranked_song(8)]))]
    )
    original_bytes = Path(data_dir, "song_info.parquet").read_bytes()
    with pytest.raises(ValueError, match="another output folder"):
        loads.song_catalog_load(spark, data_dir, data_dir)
    assert Path(data_dir, "song_info.parquet").read_bytes() == original_bytes


def test_missing_input_directory_raises(spark, odd_dir, tmp_path):
    with pytest.raises(FileNotFoundError, match="mistyped"):
        loads.comment_load(spark, [odd_dir, tmp_path / "mistyped"])


def test_worklist_is_reseeded_only_after_completion(spark, tmp_path):
    out_dir = tmp_path / "out"
    one_song_dir = write_tables(
        tmp_path / "one", user_song_relation=make_weekly_scores([(1, 7, 5)])
    )
    two_songs_dir = write_tables(
        tmp_path / "two",
        user_song_relation=make_weekly_scores([(1, 7, 5), (1, 8, 5)]),
        comment_responses=[
            make_comment_response(1, make_comment_body([make_comment(1)]), song_id=7)
        ],
    )
    for data_dir in (one_song_dir, two_songs_dir):
        assert planning.comment_worklist_seed(spark, data_dir, out_dir).collect() == [
            ("frontier", None, 7, 1)
        ]
    assert Store(spark, one_song_dir, out_dir).outputs.last_report(
        "comment_worklist"
    ) == {"n_jobs": 1}

    loads.comment_load(spark, two_songs_dir, out_dir)
    assert planning.comment_worklist_seed(spark, two_songs_dir, out_dir).collect() == [
        ("frontier", None, 8, 1)
    ]


def test_loads_with_forced_index_lookups_produce_same_tables(
    spark, odd_dir, monkeypatch
):
    monkeypatch.setattr(key_index, "SMALL_TABLE_ROWS", 0)
    monkeypatch.setattr(key_index, "BUCKET_ROWS", 40)
    monkeypatch.setattr(key_index.LookupKeys, "are_few_for", lambda *_: True)
    monkeypatch.setattr(outputs, "_TINY_BYTES", 0)
    store = Store(spark, odd_dir)
    batch_df = make_df(spark, "song_id bigint", [(9,), (11,)])
    assert "PushedFilters: [In(key_hash" in get_physical_plan(
        store.keys("song_info", near=batch_df)
    )
    pages_df = read_table(spark, odd_dir, COMMENTS.table)
    for predicate in ("arrival_seq < 100", "arrival_seq < 200", "arrival_seq >= 150"):
        loads.load_responses(store, (pages_df.filter(predicate), COMMENTS))
    assert_matches_sql(store.inserted("comment_info"), odd_dir, loads_sql.COMMENT_LOAD)
    open_jobs_sql = f"SELECT * EXCLUDE (place) FROM ({loads_sql.OPEN_WORKLIST}) WHERE kind = 'comment'"
    assert_same_rows(loads.get_open_jobs(store), fetch_sql_rows(odd_dir, open_jobs_sql))
