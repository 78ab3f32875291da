"""Test the pipeline from listening rankings to published recommendations against hand-computed results."""

import json

import pytest
from pyspark.sql import functions as F

from tests.comparing import assert_same_rows
from tests.made_up import (
    hours_after_start,
    rank,
    make_rank_body,
    make_ranked_song,
    make_weekly_scores,
    write_tables,
)
from tunemill.operators import matrix
from tunemill.plans import release
from tunemill.sources.store import Store


def write_small_site_tables(data_dir):
    def make_queued_song(song_id, score, hour):
        name_fields = {"song_name": "waiting", "artist_name": "Duo"}
        return {
            "cate": "last_week",
            "song_id": song_id,
            "score": score,
            "create_date": str(hours_after_start(hour)),
        } | name_fields

    payload = json.dumps(
        {
            "user_id": 1,
            "songs": [make_queued_song(11, 99, -5), make_queued_song(12, 30, 1)],
        }
    )
    return write_tables(
        data_dir,
        user_song_relation=make_weekly_scores([(1, 10, 50), (1, 11, 20), (1, 14, 5)]),
        song_info=[{"id": 1, "song_id": 11, "song_name": "stored"}],
        queue_items=[
            (1, "song_results", payload),
            (2, "song_results", "cut o"),
            (3, "comment_results", "cut o"),
        ],
        rank_responses=[
            rank(
                1,
                make_rank_body(
                    [
                        make_ranked_song(10),
                        make_ranked_song(12, 0),
                        make_ranked_song(13, 70),
                    ]
                ),
                user_id=2,
            ),
            rank(2, "<html>"),
        ],
    )


def test_corrupt_matrix_blocks_publishing_and_rerun_writes_no_duplicates(
    spark, tmp_path, monkeypatch
):
    data_dir = write_small_site_tables(tmp_path / "in")
    to_cells = matrix.to_cells
    store = Store(spark, data_dir, tmp_path / "out")
    with monkeypatch.context() as patch, pytest.raises(
        release.MatrixMismatchError, match="differ in 2 ratings"
    ):
        patch.setattr(
            matrix,
            "to_cells",
            lambda *args: to_cells(*args).withColumn("score", F.expr("score % 60")),
        )
        release.recommendation_release(spark, data_dir, tmp_path / "out")
    assert store.outputs.versions("recommendations").latest() is None

    published_df = release.recommendation_release(spark, data_dir, tmp_path / "out")
    expected = [
        (1, 1, 13, "tune", "Trio", 70.0, 1),
        (2, 1, 12, "waiting", "Duo", 30.0, 1),
    ]
    expected += [(2, 2, 11, "stored", None, 20.0, 1), (2, 3, 14, None, None, 5.0, 1)]
    for df in (published_df, store.outputs.versions("recommendations").read()):
        assert_same_rows(df, expected)
    expected_counts = {
        "user_song_relation": 8,
        "song_info": 3,
        "skipped_messages": 1,
        "unusable_responses": 1,
    }
    assert {
        name: store.appended(name).count() for name in expected_counts
    } == expected_counts
