"""Tests for worklist seeding, open jobs and dead ends, using small crawls with hand-computed results."""

import json
import random
from itertools import accumulate

import pytest

from tests.comparing import assert_matches_sql, assert_same_rows, fetch_sql_rows
from tests.made_up import (
    make_comment,
    make_comment_body,
    make_comment_response,
    make_df,
    hours_after_start,
    rank,
    make_rank_body,
    make_ranked_song,
    make_weekly_scores,
    write_tables,
)
from tunemill.operators import worklists
from tunemill.operators.responses import COMMENTS, ACCESS_DENIED_TEXT
from tunemill.plans import loads, loads_sql, planning
from tunemill.sources.outputs import KeyedTable
from tunemill.sources.store import Store
from tunemill.streaming.loads import stream_comment_load


class CommentCrawl:
    seed, load, page = (
        staticmethod(planning.comment_worklist_seed),
        staticmethod(loads.comment_load),
        (1,),
    )

    @staticmethod
    def result(song_id):
        return (
            song_id,
            "comment_results",
            json.dumps({"song_id": song_id, "comments": [{"comment_id": song_id}]}),
        )

    @staticmethod
    def tables(unfetched_ids, queued_jobs, statuses):
        return {
            "user_song_relation": make_weekly_scores(
                [(1, song_id, 5) for song_id in unfetched_ids]
            ),
            "queue_items": [
                (seq, "comment_jobs", f'{{"song_id": {song_id}, "page": 1}}')
                for seq, song_id in queued_jobs
            ],
            "comment_responses": [
                make_comment_response(
                    seq, make_comment_body([make_comment(1)]), song_id=7, status=status
                )
                for seq, status in statuses
            ],
        }


class RankCrawl:
    seed, load, page = (
        staticmethod(planning.user_worklist_seed),
        staticmethod(loads.rank_load),
        (),
    )

    @staticmethod
    def result(user_id):
        return (
            user_id,
            "song_results",
            json.dumps({"user_id": user_id, "songs": [{"song_id": 1}]}),
        )

    @staticmethod
    def tables(unfetched_ids, queued_jobs, statuses):
        return {
            "comment_info": [
                {"id": user_id, "user_id": user_id} for user_id in unfetched_ids
            ],
            "queue_items": [
                (seq, "user_jobs", f" {user_id}\n") for seq, user_id in queued_jobs
            ],
            "rank_responses": [
                rank(
                    seq, make_rank_body([make_ranked_song(1)]), user_id=7, status=status
                )
                for seq, status in statuses
            ],
        }


@pytest.mark.parametrize("crawl", [CommentCrawl, RankCrawl])
def test_reseeding_into_the_same_output_dir(spark, tmp_path, crawl):
    def assert_seeds(step, unfetched_ids, expected, queued_jobs=(), statuses=()):
        data_dir = write_tables(
            tmp_path / step, **crawl.tables(unfetched_ids, queued_jobs, statuses)
        )
        if statuses:
            crawl.load(spark, data_dir, tmp_path / "out")
        assert_same_rows(
            crawl.seed(spark, data_dir, tmp_path / "out"),
            [(*job, *crawl.page) for job in expected],
        )

    assert_seeds("first start", [7], [("frontier", None, 7)])
    assert_seeds(
        "new items wait",
        [7],
        [("pending", 4, 9), ("pending", 5, 9)],
        queued_jobs=[(4, 9), (5, 9)],
    )
    assert_seeds("those are taken", [7], [("frontier", None, 7)])
    assert_seeds(
        "an error settles nothing", [7, 8], [("frontier", None, 7)], statuses=[(1, 503)]
    )
    assert_seeds("an answer does", [7, 8], [("frontier", None, 8)], statuses=[(2, 200)])


@pytest.mark.parametrize("crawl", [CommentCrawl, RankCrawl])
def test_job_with_stored_rows_but_no_response_is_no_longer_pending(
    spark, tmp_path, crawl
):
    def collect_seeded_ids(unfetched_ids, stored_ids):
        tables = crawl.tables(unfetched_ids, (), ()) | {
            "queue_items": list(map(crawl.result, stored_ids))
        }
        data_dir = write_tables(tmp_path / str(len(stored_ids)), **tables)
        loads.leftover_results_load(spark, data_dir, tmp_path / "out")
        return sorted(
            job[2] for job in crawl.seed(spark, data_dir, tmp_path / "out").collect()
        )

    assert collect_seeded_ids([10, 12], stored_ids=[]) == [10, 12]
    assert collect_seeded_ids([10, 11, 12], stored_ids=[10]) == [12]
    assert collect_seeded_ids([10, 11, 12], stored_ids=[10, 12]) == [11]


def test_unparseable_user_jobs_are_kept_with_null_id(spark, tmp_path):
    messages = ["+12", "0", "None", "", "12.0", str(2**63)]
    data_dir = write_tables(
        tmp_path,
        queue_items=[
            (seq, "user_jobs", message) for seq, message in enumerate(messages)
        ],
    )
    expected = [
        ("pending", seq, user_id)
        for seq, user_id in enumerate([12, 0, None, None, None, None])
    ]
    assert_same_rows(planning.user_worklist_seed(spark, data_dir), expected)


def write_small_crawl_tables(data_dir):
    comment_responses = [
        make_comment_response(
            1,
            make_comment_body(
                [
                    make_comment(1, 20),
                    make_comment(2, 21),
                    make_comment(3, 22),
                    make_comment(4, 23),
                ],
                total=21,
            ),
        ),
        make_comment_response(2, "", page=2, status=503),
        make_comment_response(2, "", page=2, status=503),
        make_comment_response(3, make_comment_body([], total=61)),
        make_comment_response(4, "{}", page=2),
        make_comment_response(5, None, page=4, status=404),
        make_comment_response(6, make_comment_body([], total=40), song_id=None),
        make_comment_response(7, make_comment_body([]), song_id=None, page=2),
        make_comment_response(8, "", song_id=8, status=None),
        make_comment_response(9, make_comment_body([], total=0), song_id=8),
        make_comment_response(10, "<html>", song_id=9),
    ]
    rank_responses = [
        rank(1, make_rank_body([]), user_id=20),
        rank(2, "", user_id=20, status=500),
        rank(3, ACCESS_DENIED_TEXT, user_id=21),
        rank(4, "", user_id=22, status=404),
    ]
    scores = make_weekly_scores([(1, song_id, 5) for song_id in (7, 8, 9, 10)])
    return write_tables(
        data_dir,
        comment_responses=comment_responses,
        rank_responses=rank_responses,
        user_song_relation=scores,
    )


OPEN_JOBS = [
    ("comment", 7, 3, "next_page", 1, 1, 1),
    ("comment", 7, 5, "next_page", 3, 1, 2),
    ("comment", 7, 2, "retry", 4, 3, 3),
    ("comment", None, 3, "next_page", 6, 1, 4),
    ("rank", 20, 1, "retry", 2, 3, 1),
]


@pytest.mark.parametrize("n_loads", [1, 4])
def test_open_jobs_for_small_crawl(spark, tmp_path, n_loads):
    data_dir = write_small_crawl_tables(tmp_path / "in")
    assert_same_rows(
        loads.open_worklist(spark, data_dir, tmp_path / "out", n_loads=n_loads),
        OPEN_JOBS,
    )
    report = Store(spark, data_dir, tmp_path / "out").outputs.last_report(
        "open_worklist"
    )
    assert report == {"comment_jobs": 4, "rank_jobs": 1}


def test_failure_between_logging_and_queueing_loses_no_jobs(
    spark, tmp_path, monkeypatch
):
    def fail_merge(*_):
        raise OSError("the cluster went away")

    data_dir = write_small_crawl_tables(tmp_path / "in")
    with monkeypatch.context() as patch, pytest.raises(OSError, match="went away"):
        patch.setattr(KeyedTable, "merge", fail_merge)
        loads.open_worklist(spark, data_dir, tmp_path / "out", n_loads=2)
    assert_same_rows(
        loads.open_worklist(spark, data_dir, tmp_path / "out", n_loads=2), OPEN_JOBS
    )


def test_retry_worklist_and_request_plan_for_small_crawl(spark, tmp_path):
    data_dir = write_small_crawl_tables(tmp_path)
    assert_same_rows(
        planning.retry_worklist(spark, data_dir),
        [("comment", 4, 7, 2, 3, 1), ("rank", 2, 20, 1, 3, 1)],
    )
    requests = [(2, "retry", 20), (3, "next_page", 40), (5, "next_page", 80)]
    expected = [
        (7, page, reason, "/comments/7", offset, 20, False)
        for page, reason, offset in requests
    ]
    assert_same_rows(planning.comment_request_plan(spark, data_dir), expected)


def test_dead_ends_for_small_crawl(spark, tmp_path):
    data_dir = write_small_crawl_tables(tmp_path / "in")
    dead_ends_df = loads.crawl_dead_ends(spark, data_dir, tmp_path / "out")
    expected = [
        ("comment", 8, "nothing_stored", 9, 2),
        ("comment", 9, "rejected", 10, 1),
    ]
    expected += [("rank", 21, "denied", 3, 1), ("rank", 22, "not_found", 4, 1)]
    assert_same_rows(
        dead_ends_df,
        [(*job, seq, hours_after_start(seq), n) for *job, seq, n in expected],
    )
    assert_matches_sql(dead_ends_df, data_dir, loads_sql.CRAWL_DEAD_ENDS)
    frontier_df = (
        Store(spark, data_dir, tmp_path / "out")
        .outputs.versions("live_frontier")
        .read()
    )
    assert_same_rows(
        frontier_df.select("kind", "key_id"),
        [("comment", 10), ("rank", 20), ("rank", 23)],
    )


def test_batch_and_streaming_loads_publish_same_jobs_without_duplicate_pages(
    spark, sample_dir, tmp_path
):
    expected = fetch_sql_rows(
        sample_dir,
        f"SELECT * EXCLUDE (place) FROM ({loads_sql.OPEN_WORKLIST}) WHERE kind = 'comment'",
    )
    for job in (loads.comment_load, stream_comment_load):
        job(spark, sample_dir, tmp_path / job.__name__)
        assert_same_rows(
            loads.get_open_jobs(Store(spark, sample_dir, tmp_path / job.__name__)),
            expected,
        )
    worklist_dir = str(tmp_path / "stream_comment_load" / "worklist")
    queue_history_df = spark.read.parquet(
        worklist_dir, recursiveFileLookup=True, mergeSchema=True
    ).filter("is_queued IS NOT FALSE")
    pages_df = worklists.explode_spans(
        queue_history_df.filter("reason = 'next_page'")
    ).select("key_id", "page")
    assert (
        sum("next_page" in job for job in expected)
        < pages_df.count()
        == pages_df.distinct().count()
    )


def test_huge_total_is_stored_as_one_span_and_split_by_later_responses(
    spark, empty_dir
):
    store = Store(spark, empty_dir)
    last_page = 2**63 // 20 + 2

    def load_and_collect_spans(*responses):
        loads.load_responses(
            store, (make_df(spark, COMMENTS.table, responses), COMMENTS)
        )
        return sorted(
            loads.worklist(store).read().select("page", "last_page", "reason").collect()
        )

    assert load_and_collect_spans(
        make_comment_response(1, make_comment_body([make_comment(5)], total=2**63 - 1))
    ) == [(2, last_page, "next_page")]
    assert store.inserted("comment_info").select("comment_id").collect() == [(5,)]
    later_responses = [
        make_comment_response(2, make_comment_body([]), page=2),
        make_comment_response(3, "", page=70_000, status=503),
    ]
    expected = [
        (3, 69_999, "next_page"),
        (70_000, 70_000, "retry"),
        (70_001, last_page, "next_page"),
    ]
    assert load_and_collect_spans(*later_responses) == expected


@pytest.mark.parametrize(
    "job", [loads.open_worklist, loads.crawl_round], ids=lambda job: job.__name__
)
def test_pages_beyond_int32_range_are_counted_and_reported(spark, tmp_path, job):
    first_pages = [
        make_comment_response(
            song_id, make_comment_body([], total=2**63 - 1), song_id=song_id
        )
        for song_id in range(30)
    ]
    data_dir = write_tables(tmp_path / "in", comment_responses=first_pages)
    n_pages = 2**63 // 20 + 1
    job(spark, data_dir, tmp_path / "out")
    report = Store(spark, data_dir, tmp_path / "out").outputs.last_report(job.__name__)
    assert report == {
        "comment_jobs": 30 * n_pages,
        "rank_jobs": 0,
        "unlisted_jobs": 30 * (n_pages - (2**31 - 2)),
    }


def test_spans_and_running_counts_match_sequential_replay(spark):
    rng, bucket_size = random.Random(0), 2**16
    page_numbers = [
        -1,
        0,
        1,
        1,
        1,
        2,
        3,
        4,
        bucket_size - 1,
        bucket_size,
        bucket_size + 1,
        3 * bucket_size,
    ]
    request_log = []
    expected_counts = []
    discovery_seqs = {}
    retry_seqs = {}
    for seq in sorted(rng.sample(range(-5 * bucket_size, 5 * bucket_size), 120)):
        song_id, page, is_failure = (
            rng.choice([None, 7, 8]),
            rng.choice(page_numbers),
            rng.random() < 0.4,
        )
        total = (
            None
            if is_failure
            else 20 * rng.choice(page_numbers[: 6 + len(request_log) // 20])
            - rng.choice([0, 19])
        )
        request_log.append(
            ("comment", seq, song_id, page, "retry" if is_failure else "parse", total)
        )
        retry_seqs[song_id, page] = seq if is_failure else None
        for next_page in (
            range(2, -(-total // 20) + 2) if page == 1 and (total or 0) > 20 else ()
        ):
            discovery_seqs.setdefault((song_id, next_page), seq)
        n_retries = sum(retry_seq is not None for retry_seq in retry_seqs.values())
        expected_counts.append(
            len(discovery_seqs)
            - sum(job in discovery_seqs for job in retry_seqs)
            + n_retries
        )

    schema = "source string, arrival_seq bigint, key_id bigint, page int, route string, total bigint"
    requests_df = make_df(spark, schema, request_log)
    spans = worklists.get_open_spans(requests_df).collect()
    open_jobs = [
        ((span.key_id, page), span.arrival_seq)
        for span in spans
        for page in range(span.page, span.last_page + 1)
    ]
    assert dict(open_jobs) == {
        job: seq
        for job, seq in (discovery_seqs | retry_seqs).items()
        if seq is not None
    }
    assert len(spans) < 50 < bucket_size < len(open_jobs) == expected_counts[-1]
    deltas = sorted(
        worklists.compute_job_deltas(requests_df)
        .groupBy("arrival_seq")
        .sum("jobs_left")
        .collect()
    )
    assert list(accumulate(delta for _, delta in deltas)) == expected_counts
