"""Test the physical plan properties that determine performance at scale."""

import re

import pytest

from tests.comparing import get_physical_plan
from tunemill.operators.responses import COMMENTS, classify_responses
from tunemill.plans import inputs, planning, reports
from tunemill.sources.tables import read_table


@pytest.fixture(autouse=True)
def whole_plan_texts(configure):
    configure("spark.sql.maxMetadataStringLength", "1000")


def get_scanned_columns(df):
    return sorted(
        re.findall(r"(\w+):", schema)
        for schema in re.findall(r"ReadSchema: (\S+)", get_physical_plan(df))
    )


def test_read_ratings_pushes_down_category_filter_and_shuffles_once(spark, sample_dir):
    plan = get_physical_plan(inputs.read_ratings(spark, sample_dir))
    assert "EqualTo(category,last_week)" in plan
    assert "partial_max" in plan
    assert plan.count("Exchange") == 1


def test_user_frontier_scans_only_key_column(spark, sample_dir):
    assert get_scanned_columns(planning.user_frontier(spark, sample_dir)) == [
        ["user_id"],
        ["user_id"],
    ]


def test_deduplication_prunes_unused_text_columns(spark, sample_dir):
    assert get_scanned_columns(reports.approx_like_quantiles(spark, sample_dir)) == [
        ["id", "song_id", "comment_id", "like_num"]
    ]


def test_filtering_classified_responses_does_not_shuffle_or_reparse_json(
    spark, sample_dir
):
    classified_df = classify_responses(
        read_table(spark, sample_dir, COMMENTS.table), COMMENTS
    )
    plan = get_physical_plan(
        classified_df.filter("reason = 'ok' AND total > 20").select("song_id", "route")
    )
    assert (
        plan.count("from_json("),
        plan.count("parseJson("),
        plan.count("Exchange"),
    ) == (1, 1, 0)


def test_comment_page_gaps_scans_each_table_once(spark, sample_dir):
    assert len(get_scanned_columns(planning.comment_page_gaps(spark, sample_dir))) == 2


def test_song_chart_applies_window_group_limit_before_shuffle(spark, sample_dir):
    assert re.search(
        r"WindowGroupLimit .* 100, Partial",
        get_physical_plan(reports.song_chart(spark, sample_dir)),
    )
