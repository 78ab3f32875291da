"""Test JDBC reads against a stub of Spark's JDBC source. The URL and credentials are dummy values."""

import pytest
from pyspark.sql import DataFrameReader

from tests.made_up import START_TIME, make_df, make_weekly_scores
from tunemill import cli
from tunemill.sources.database import import_database, read_database_table
from tunemill.sources.schemas import INPUT_TABLES
from tunemill.sources.tables import find_table_paths, read_table

JDBC_URL = "jdbc:mysql://db.example/crawl"


def test_read_partitions_by_id_range_and_applies_declared_schema(spark, monkeypatch):
    source_schema = "score int, id int, user_id int, song_id int, category string, create_date timestamp_ntz, note string"
    reads = []

    def fake_jdbc(reader, url, table, *partition_args, properties):
        if not partition_args:
            return make_df(spark, "lowest int, highest int", [(5, 2_500_000)])
        reads.append((table, *partition_args))
        return make_df(
            spark, source_schema, [(90, 5, 1, 7, "last_week", START_TIME, "")]
        )

    monkeypatch.setattr(DataFrameReader, "jdbc", fake_jdbc)
    result_df = read_database_table(
        spark, JDBC_URL, "user_song_relation", "old_relation"
    )
    assert reads == [("old_relation", "id", 5, 2_500_000, 3)]
    assert result_df.dtypes == list(INPUT_TABLES["user_song_relation"].items())
    assert result_df.collect() == [(5, 1, 7, "last_week", 90, START_TIME)]


def test_import_command_copies_renamed_table_using_given_credentials(
    spark, monkeypatch, tmp_path
):
    scores = make_weekly_scores([(1, 7, 5), (2, 7, 9)])
    reads = []

    def fake_jdbc(reader, url, table, *partition_args, properties):
        if not partition_args:
            return make_df(spark, "lowest int, highest int", [(0, 1)])
        reads.append((url, table, properties["user"]))
        return make_df(spark, "user_song_relation", scores)

    monkeypatch.setattr(DataFrameReader, "jdbc", fake_jdbc)
    credentials_path = tmp_path / "login.json"
    out_dir = str(tmp_path / "crawl")
    credentials_path.write_text('{"user": "reader"}')
    args = [
        "--url",
        JDBC_URL,
        "--output",
        out_dir,
        "--table",
        "user_song_relation=scores",
        "--properties",
        str(credentials_path),
    ]
    cli.run(spark, cli.build_parser().parse_args(["import_database", *args]))
    assert reads == [(JDBC_URL, "scores", "reader")]
    assert sorted(read_table(spark, out_dir, "user_song_relation").collect()) == scores


def test_failed_import_exposes_no_partial_table_and_resumes(
    spark, monkeypatch, tmp_path
):
    failing_tables = {"user_song_relation"}

    def fake_jdbc(reader, url, table, *partition_args, properties):
        if not partition_args:
            return make_df(spark, "lowest int, highest int", [(1, 1)])
        df = make_df(spark, table, [{"id": 1}])
        return (
            df.repartition(1).filter("assert_true(id < rand(), 'line lost') IS NULL")
            if table in failing_tables
            else df
        )

    monkeypatch.setattr(DataFrameReader, "jdbc", fake_jdbc)
    with pytest.raises(Exception, match="line lost"):
        import_database(spark, JDBC_URL, str(tmp_path))
    assert not find_table_paths(spark, tmp_path, "user_song_relation")
    failing_tables.clear()
    assert import_database(spark, JDBC_URL, str(tmp_path)) == {
        "user_song_relation": 1,
        "song_info": 1,
    }


def test_import_rejects_non_database_tables(spark, tmp_path):
    with pytest.raises(ValueError, match="queue_items"):
        import_database(spark, JDBC_URL, str(tmp_path), {"queue_items": "queue_items"})
