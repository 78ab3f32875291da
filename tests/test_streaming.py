"""Streaming tests against a real landing directory: checkpoint recovery, batch replay and late responses."""

import os
import time
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tests.comparing import assert_matches_sql, assert_same_rows
from tests.made_up import (
    make_comment,
    make_comment_body,
    make_comment_response,
    hours_after_start,
    rank,
    make_rank_body,
    make_ranked_song,
    write_table,
)
from tunemill.operators.responses import COMMENTS, RANKS
from tunemill.sources.store import Store
from tunemill.streaming import backlog, loads, loads_sql, monitors
from tunemill.streaming.landing import Landing


class FailBeforeCommitLanding(Landing):
    """A landing zone whose streams fail after processing a batch but before Spark commits it."""

    def start(self, name, stream, handle, mode="append"):
        def handle_and_fail(batch_df):
            handle(batch_df)
            raise OSError("the cluster went away")

        return super().start(name, stream, handle_and_fail, mode)


def land_and_process(store, start_stream, kind, responses, twice=False):
    """Write responses to the landing zone and run a stream. With ``twice``, the batch fails once and is replayed."""
    landing_dir = store.outputs.path("arrivals")
    write_table(
        f"{landing_dir}/{kind.table}/{responses[-1][0]}.parquet", kind.table, responses
    )
    if twice:
        with pytest.raises(StreamingQueryException, match="went away"):
            start_stream(FailBeforeCommitLanding(store, landing_dir)).awaitTermination()
    start_stream(Landing(store, landing_dir)).awaitTermination()


def with_seq(response, seq):
    return seq, *response[1:]


def test_scores_are_appended_once_despite_replays_and_duplicates(spark, empty_dir):
    store = Store(spark, empty_dir)
    first_response = rank(
        1, make_rank_body([make_ranked_song(7), make_ranked_song(None)])
    )
    land_and_process(store, loads.start_rank_load, RANKS, [first_response], twice=True)
    land_and_process(
        store,
        loads.start_rank_load,
        RANKS,
        [
            first_response,
            rank(2, make_rank_body([make_ranked_song(7, name="renamed")])),
        ],
    )
    appended_df = store.appended("user_song_relation").select("arrival_seq", "song_id")
    assert_same_rows(appended_df, [(1, 7), (1, None), (2, 7)] * 2)
    assert_same_rows(
        store.appended("song_info").select("song_id", "song_name"),
        [(7, "tune"), (None, "tune"), (None, "tune")],
    )


def test_each_commenter_is_queued_once(spark, empty_dir):
    store = Store(spark, empty_dir)
    land_and_process(
        store,
        loads.start_user_frontier,
        COMMENTS,
        [
            make_comment_response(
                1, make_comment_body([make_comment(1, 5), make_comment(2, 5)])
            )
        ],
        twice=True,
    )
    land_and_process(
        store,
        loads.start_user_frontier,
        COMMENTS,
        [
            make_comment_response(
                900, make_comment_body([make_comment(3, 5), make_comment(4, 6)])
            )
        ],
    )
    assert_same_rows(
        store.appended("queued_users").select("user_id", "arrival_seq"),
        [(5, 1), (6, 900)],
    )


def test_late_score_does_not_overwrite_newer_zero_score(spark, empty_dir):
    store = Store(spark, empty_dir)
    land_and_process(
        store,
        loads.start_ratings_upsert,
        RANKS,
        [rank(5, make_rank_body([make_ranked_song(7, 0), make_ranked_song(8, 10)]))],
        twice=True,
    )
    land_and_process(
        store,
        loads.start_ratings_upsert,
        RANKS,
        [
            with_seq(
                rank(
                    1,
                    make_rank_body([make_ranked_song(7, 90), make_ranked_song(9, 30)]),
                ),
                6,
            )
        ],
    )
    assert_same_rows(
        loads.get_scores_table(store).read().select("song_id", "score"),
        [(7, 0), (8, 10), (9, 30)],
    )


def test_page_progress_is_updated_after_each_batch(spark, empty_dir):
    store = Store(spark, empty_dir)
    land_and_process(
        store,
        monitors.start_page_progress,
        COMMENTS,
        [make_comment_response(5, make_comment_body([], total=99), page=2)],
        twice=True,
    )
    assert monitors.get_progress_table(store).read().collect() == [
        (7, 1, None, 1, False)
    ]
    land_and_process(
        store,
        monitors.start_page_progress,
        COMMENTS,
        [make_comment_response(6, make_comment_body([], total=40))],
    )
    land_and_process(
        store,
        monitors.start_page_progress,
        COMMENTS,
        [with_seq(make_comment_response(1, make_comment_body([], total=500)), 7)],
    )
    assert monitors.get_progress_table(store).read().collect() == [(7, 2, 2, 3, True)]


def test_late_response_is_counted_in_its_event_time_hour(spark, empty_dir):
    store = Store(spark, empty_dir)
    first_response = rank(0, "")
    land_and_process(
        store,
        monitors.start_fetch_health,
        RANKS,
        [first_response, rank(500, "", status=404)],
        twice=True,
    )
    land_and_process(
        store,
        monitors.start_fetch_health,
        RANKS,
        [first_response, with_seq(rank(0, None, status=None), 501)],
    )
    expected = [
        ("rank", hours_after_start(0), 2, 0, 0, 1, 1),
        ("rank", hours_after_start(500), 1, 1, 0, 0, 0),
    ]
    assert_same_rows(monitors.get_health_table(store).read(), expected)


STREAM_OUTPUT_CASES = {
    loads.start_comment_load: (COMMENTS, lambda store: store.inserted("comment_info")),
    loads.start_rank_load: (
        RANKS,
        lambda store: store.inserted("user_song_relation").filter(
            "category = 'all_time'"
        ),
    ),
    loads.start_user_frontier: (COMMENTS, lambda store: store.appended("queued_users")),
    loads.start_ratings_upsert: (
        RANKS,
        lambda store: loads.get_scores_table(store).read(),
    ),
    monitors.start_page_progress: (
        COMMENTS,
        lambda store: monitors.get_progress_table(store).read(),
    ),
    monitors.start_fetch_health: (
        RANKS,
        lambda store: monitors.get_health_table(store).read().filter("n_responses = 1"),
    ),
}


@pytest.mark.parametrize("start", STREAM_OUTPUT_CASES, ids=lambda start: start.__name__)
def test_file_with_month_old_mtime_is_processed_once(spark, empty_dir, tmp_path, start):
    store, (kind, read_output) = Store(spark, empty_dir), STREAM_OUTPUT_CASES[start]
    for seq, age_in_days in ((1, 0), (2, 30)):
        comment_response = make_comment_response(
            seq, make_comment_body([make_comment(seq, seq)]), song_id=seq
        )
        path = tmp_path / kind.table / f"{seq}.parquet"
        mtime = time.time() - age_in_days * 86_400
        write_table(
            path,
            kind.table,
            [
                (
                    comment_response
                    if kind is COMMENTS
                    else rank(seq, make_rank_body([make_ranked_song(seq)]))
                )
            ],
        )
        os.utime(path, (mtime, mtime))
        start(Landing(store, str(tmp_path))).awaitTermination()
    assert read_output(store).count() == 2


def test_running_stream_picks_up_new_files(spark, empty_dir, tmp_path):
    store = Store(spark, empty_dir)
    query = loads.start_user_frontier(
        Landing(
            store, str(tmp_path), interval="200 milliseconds", max_files_per_batch=1
        )
    )
    try:
        for seq in (1, 2):
            write_table(
                tmp_path / "unfinished",
                COMMENTS.table,
                [
                    make_comment_response(
                        seq, make_comment_body([make_comment(seq, seq)])
                    )
                ],
            )
            (tmp_path / "unfinished").rename(
                tmp_path / COMMENTS.table / f"{seq}.parquet"
            )
            query.processAllAvailable()
            assert store.appended("queued_users").count() == seq
    finally:
        query.stop()


def test_backfill_runs_in_multiple_batches_and_is_idempotent(spark, odd_dir, tmp_path):
    for _ in range(2):
        assert_matches_sql(
            loads.stream_user_frontier(spark, odd_dir, tmp_path),
            odd_dir,
            loads_sql.STREAM_USER_FRONTIER,
        )
        assert (
            len(
                list(
                    (tmp_path / "checkpoints" / "user_frontier" / "commits").glob(
                        "[0-9]*"
                    )
                )
            )
            == 3
        )


def test_batch_is_reported_once_whether_it_fails_before_or_after_reporting(
    spark, empty_dir
):
    store = Store(spark, empty_dir)
    responses = [
        make_comment_response(seq, make_comment_body([make_comment(seq, seq)]))
        for seq in range(3)
    ]
    land_and_process(
        store, loads.start_user_frontier, COMMENTS, responses[:2], twice=True
    )
    # Delete the commit log so that Spark replays a batch that has already been reported.
    for commit_file in Path(
        store.outputs.path("checkpoints", "user_frontier", "commits")
    ).iterdir():
        commit_file.unlink()
    land_and_process(store, loads.start_user_frontier, COMMENTS, responses[2:])
    reports = list(Landing(store, "").batches("user_frontier"))
    assert [(report["batch_id"], report["n_rows"]) for report in reports] == [
        (0, 2),
        (1, 1),
    ]
    assert all(report["seconds"] > 0 and report["query_id"] for report in reports)


def test_backlog_is_counted_once_despite_failures_and_duplicate_deliveries(
    spark, empty_dir, tmp_path
):
    class FailBeforeLoadLanding(Landing):
        def start(self, name, stream, handle, mode="append"):
            return super().start(name, stream, lambda batch_df: 1 / 0, mode)

    store = Store(spark, empty_dir, tmp_path)
    landing = Landing(store, store.outputs.path("arrivals"))
    first_page = make_comment_response(
        1, make_comment_body([make_comment(1, 5), make_comment(2, 5)], total=41)
    )
    write_table(
        f"{landing.path(RANKS)}/1.parquet", RANKS.table, [rank(1, "", status=503)]
    )
    land_and_process(
        store,
        backlog.start_crawl_backlog,
        COMMENTS,
        [first_page, make_comment_response(2, "", page=2, status=503)],
        twice=True,
    )

    second_page = make_comment_response(
        4, make_comment_body([make_comment(2, 5), make_comment(3, 6)]), page=2
    )
    write_table(
        f"{landing.path(COMMENTS)}/4.parquet", COMMENTS.table, [first_page, second_page]
    )
    write_table(
        f"{landing.path(RANKS)}/2.parquet",
        RANKS.table,
        [rank(2, make_rank_body([make_ranked_song(7)]))] * 2,
    )
    with pytest.raises(StreamingQueryException):
        FailBeforeLoadLanding(store, landing.folder).run(backlog.start_crawl_backlog)
    Landing(Store(spark, empty_dir, tmp_path), landing.folder).run(
        backlog.start_crawl_backlog
    )

    expected = [
        ("comment", 1, 1, 2, 1, 3),
        ("comment", 2, 2, 2, 1, 3),
        ("comment", 4, 3, 3, 2, 2),
    ]
    assert_same_rows(
        store.appended(backlog.BACKLOG_TABLE),
        [*expected, ("rank", 1, 1, 0, 0, 1), ("rank", 2, 2, 2, 1, 0)],
    )
    batch_deltas = [
        [list(counts.values()) for counts in report["added"].values()]
        for report in landing.batches(backlog.BACKLOG_TABLE)
    ]
    assert batch_deltas == [
        [[2, 2, 1, 3], [1, 0, 0, 1]],
        [[1, 1, 1, -1], [1, 2, 1, -1]],
    ]
    failure_report, success_report = landing.stops()
    assert failure_report["failed"]
    assert success_report["milliseconds"]["triggerExecution"] > 0
    for stop_report, expected_backlog in (
        (failure_report, [(3, 1), (1, 1)]),
        (success_report, [(2, 0), (0, 0)]),
    ):
        assert [
            (counts["jobs_left"], counts["not_loaded"])
            for counts in stop_report[backlog.BACKLOG_TABLE].values()
        ] == expected_backlog
