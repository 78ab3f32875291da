"""Test the command-line interface."""

import json

import pytest
from pyspark.errors import StreamingQueryException

from tests.comparing import assert_same_rows
from tests.made_up import (
    make_df,
    rank,
    make_rank_body,
    make_ranked_song,
    make_weekly_scores,
    write_table,
    write_tables,
)
from tunemill import cli
from tunemill.operators.responses import RANKS
from tunemill.plans import lookups
from tunemill.sources.outputs import Outputs
from tunemill.sources.store import Store
from tunemill.sources.tables import read_table
from tunemill.streaming.landing import Landing


def run(spark, *args):
    cli.run(spark, cli.build_parser().parse_args(list(map(str, args))))


def test_help_lists_every_job():
    help_text = cli.build_parser().format_help()
    assert {"crawl_round", "stream_rank_load", "start_rank_load"} < (
        cli.JOBS | cli.STREAMS
    ).keys()
    assert all(name in help_text for name in cli.JOBS | cli.STREAMS)


def test_job_accepts_options_and_multiple_inputs_and_saves_result(spark, tmp_path):
    old_dir = write_tables(
        tmp_path / "old", user_song_relation=make_weekly_scores([(1, 7, 5), (1, 8, 6)])
    )
    new_dir = write_tables(
        tmp_path / "new", user_song_relation=make_weekly_scores([(2, 7, 5)])
    )
    run(
        spark,
        "song_chart",
        "--input",
        old_dir,
        "--input",
        new_dir,
        "--output",
        tmp_path / "out",
        "--length",
        1,
    )
    saved_df = Outputs(spark, tmp_path / "out").versions("results", "song_chart").read()
    assert saved_df.collect() == [("last_week", 1, 7, None, None, 10, 2)]


def test_stream_ingests_files_from_landing_zone(spark, empty_dir, tmp_path):
    write_table(
        tmp_path / "landing" / "rank_responses" / "1.parquet",
        "rank_responses",
        [rank(1, make_rank_body([make_ranked_song(7)]))],
    )
    run(
        spark,
        "start_rank_load",
        "--input",
        empty_dir,
        "--landing",
        tmp_path / "landing",
        "--output",
        tmp_path / "out",
    )
    assert_same_rows(
        Store(spark, empty_dir, tmp_path / "out").table("song_info").select("song_id"),
        [(7,)],
    )


def test_lookup_accepts_inline_and_file_keys_without_modifying_indexes(spark, tmp_path):
    user_rows = [
        (1, 50, "Ann"),
        (2, 2**40, "Bo"),
        (3, 50, "Ann again"),
        (4, None, "nobody"),
        (5, 60, "Cy"),
    ]
    data_dir = write_tables(
        tmp_path / "in",
        user_info=[dict(zip(("id", "user_id", "user_name"), row)) for row in user_rows],
    )
    command = ["lookup", "--output", tmp_path / "out", "--by", "user_id"]
    with pytest.raises(FileNotFoundError, match="No index of user_id"):
        run(spark, *command, "--keys", 50)

    lookups.get_indexed_table(Outputs(spark, tmp_path / "out"), "user_info").append(
        read_table(spark, data_dir, "user_info")
    )
    files_before = set((tmp_path / "out").rglob("*"))
    keys_df = make_df(
        spark, "user_id double", [(50.0,), (50.0,), (None,), (2.0**40,), (7.0,)]
    )
    keys_df.write.parquet(str(tmp_path / "keys"))
    for name, key_args in {
        "listed": ["--keys", 50, 2**40, 7],
        "stored": ["--keys-from", tmp_path / "keys"],
    }.items():
        run(spark, *command, *key_args, "--save", tmp_path / name)
        result_df = spark.read.parquet(str(tmp_path / name)).select(
            "id", "user_id", "user_name"
        )
        assert_same_rows(result_df, [*user_rows[:3], (None, 7, None)])
    assert set((tmp_path / "out").rglob("*")) == files_before


def test_status_reports_stream_failure_restart_and_stop(
    spark, empty_dir, tmp_path, capsys
):
    landing = Landing(
        Store(spark, empty_dir, tmp_path / "out"), str(tmp_path / "landing")
    )

    def get_status():
        run(spark, "status", "--output", tmp_path / "out")
        return json.loads(capsys.readouterr().out)

    def start_query(
        landing, process_batch=lambda batch_df: {"n_seen": batch_df.count()}
    ):
        return landing.start("counter", landing.stream(RANKS), process_batch)

    assert get_status() == {}
    write_table(
        f"{landing.path(RANKS)}/1.parquet",
        RANKS.table,
        [rank(1, make_rank_body([make_ranked_song(7)]))],
    )
    with pytest.raises(StreamingQueryException):
        landing.run(lambda landing: start_query(landing, lambda batch_df: 1 / 0))
    assert (
        get_status()["counter"]["last_batch"],
        get_status()["counter"]["stop"]["failed"],
    ) == (None, True)
    start_query(landing).awaitTermination()
    assert (
        get_status()["counter"]["last_batch"]["n_seen"],
        get_status()["counter"]["stop"],
    ) == (1, None)
    landing.run(start_query)
    assert get_status()["counter"]["stop"]["failed"] is False


def test_shuffle_partitions_scale_with_largest_table(spark, tmp_path, monkeypatch):
    assert (
        cli.estimate_shuffle_partitions(spark, write_tables(tmp_path))
        == spark.sparkContext.defaultParallelism
    )
    monkeypatch.setattr(cli, "INPUT_BYTES_PER_PARTITION", 1)
    assert cli.estimate_shuffle_partitions(spark, tmp_path) == max(
        path.stat().st_size for path in tmp_path.iterdir()
    )
