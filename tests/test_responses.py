"""Tests for classifying and flattening landed responses. The malformed bodies are synthetic."""

import json

import pytest

from tests.comparing import assert_matches_sql, assert_same_rows
from tests.made_up import (
    make_comment,
    make_comment_body,
    make_comment_response,
    make_df,
    make_play_list,
    rank,
    make_rank_body,
    make_ranked_song,
    write_tables,
)
from tunemill.operators import pages, records
from tunemill.operators.responses import (
    COMMENTS,
    RANKS,
    RANKS_WITH_WEEK,
    ACCESS_DENIED_TEXT,
    classify_responses,
    usable,
)
from tunemill.plans import responses, responses_sql
from tunemill.sources.outputs import Outputs
from tunemill.sources.store import Store

REFUSAL_BODY = json.dumps({"msg": ACCESS_DENIED_TEXT, "code": -2}, ensure_ascii=False)
VALID_BODY = make_comment_body([make_comment(1)])


def collect_reasons_and_routes(spark, kind, rows):
    classified_df = classify_responses(make_df(spark, kind.table, rows), kind).orderBy(
        "arrival_seq"
    )
    return [tuple(row) for row in classified_df.select("reason", "route").collect()]


def test_classifies_each_body_by_reason_and_route(spark):
    expected = {
        None: ("empty", "reject"),
        "": ("empty", "reject"),
        " \n": ("bad_json", "reject"),
        "{bad": ("bad_json", "reject"),
        "{'code': 200}": ("bad_json", "reject"),
        '{"code": 200,}': ("bad_json", "reject"),
        VALID_BODY + "<!-- cached -->": ("bad_json", "reject"),
        VALID_BODY + "]": ("bad_json", "reject"),
        VALID_BODY + ",1": ("bad_json", "reject"),
        VALID_BODY + '],"more":[1': ("bad_json", "reject"),
        VALID_BODY + VALID_BODY: ("bad_json", "reject"),
        "[]": ("not_object", "retry"),
        "null": ("not_object", "retry"),
        json.dumps(VALID_BODY): ("not_object", "retry"),
        "{}": ("missing_code", "retry"),
        '{"Code": 200}': ("missing_code", "retry"),
        '{"code": null}': ("wrong_code", "reject"),
        '{"code": "200"}': ("wrong_code", "reject"),
        REFUSAL_BODY: ("wrong_code", "reject"),
        '{"code": 200, "total": 0}': ("missing_array", "retry"),
        '{"code": 200, "total": 0, "comments": "[]"}': ("missing_array", "retry"),
        '{"code": 200, "comments": [null]}': ("bad_element", "retry"),
        VALID_BODY.replace('"content": "hi"', r'"\u0063ontent": 5'): (
            "bad_element",
            "retry",
        ),
        make_comment_body([], total="3"): ("missing_total", "retry"),
        make_comment_body([], total=3.0): ("missing_total", "retry"),
        '{"code": 500, "code": 200, "total": 0, "comments": []}': ("ok", "parse"),
        f"\n {VALID_BODY}\r\n": ("ok", "parse"),
    }
    actual = collect_reasons_and_routes(
        spark,
        COMMENTS,
        [make_comment_response(seq, body) for seq, body in enumerate(expected)],
    )
    assert dict(zip(expected, actual)) == expected


def test_one_invalid_comment_fails_the_whole_page(spark):
    invalid_fields = [
        {"commentId": "1"},
        {"commentId": 1.0},
        {"commentId": 2**63},
        {"content": 5},
        {"content": ["hi"]},
        {"likedCount": True},
        {"time": None},
        {"time": 253_402_300_800_000},
        {"time": -62_135_596_800_001},
        {"user": None},
        {"user": []},
        {"user": {"vipType": 2**31}},
    ]
    valid_fields = [
        {"commentId": None},
        {"user": {}},
        {"time": -1},
        {"extra": {"time": "x"}},
    ]
    rows = [
        make_comment_response(
            seq, make_comment_body([make_comment(1), make_comment(2, **fields)])
        )
        for seq, fields in enumerate(invalid_fields + valid_fields)
    ]
    assert collect_reasons_and_routes(spark, COMMENTS, rows) == [
        ("bad_element", "retry")
    ] * len(invalid_fields) + [("ok", "parse")] * len(valid_fields)


def test_only_rank_responses_are_routed_as_denied(spark):
    cases = [
        (404, REFUSAL_BODY),
        (200, REFUSAL_BODY),
        (500, REFUSAL_BODY),
        (500, ""),
        (None, None),
        (200, json.dumps(ACCESS_DENIED_TEXT)),
    ]
    rank_rows = [
        rank(seq, body, status=status) for seq, (status, body) in enumerate(cases)
    ]
    comment_rows = [
        make_comment_response(seq, body, status=status)
        for seq, (status, body) in enumerate(cases)
    ]
    assert [
        route for _, route in collect_reasons_and_routes(spark, RANKS, rank_rows)
    ] == [
        "drop",
        "denied",
        "denied",
        "retry",
        "retry",
        "retry",
    ]
    assert [
        route for _, route in collect_reasons_and_routes(spark, COMMENTS, comment_rows)
    ] == [
        "drop",
        "reject",
        "retry",
        "retry",
        "retry",
        "retry",
    ]


def test_skips_invalid_song_without_shifting_positions(spark):
    body = make_rank_body(
        [
            make_ranked_song(1, artists=[(1, "A"), (None, "B")]),
            make_ranked_song("x"),
            make_ranked_song(3, artists=[]),
        ],
        weekData=[0, make_ranked_song(4)],
    )
    ranks_df = usable(make_df(spark, RANKS.table, [rank(1, body)] * 2), RANKS_WITH_WEEK)

    def collect_songs(weekly_field):
        songs_df = records.extract_ranked_songs_by_category(ranks_df, weekly_field)
        return sorted(
            map(
                tuple,
                songs_df.select(
                    "category", "position", "song_id", "artist_ids", "artist_names"
                ).collect(),
            )
        )

    all_time = [(0, 1, "1;None", "A;B"), (2, 3, "", "")]
    assert collect_songs(None) == [
        (category, *song) for category in ("all_time", "last_week") for song in all_time
    ]
    assert collect_songs("weekData") == [
        *(("all_time", *song) for song in all_time),
        ("last_week", 1, 4, "3", "Trio"),
    ]


@pytest.mark.parametrize(
    ("spare_pages", "expected"),
    [(1, {21: [2, 3], 40: [2, 3], 41: [2, 3, 4]}), (0, {21: [2], 40: [2], 41: [2, 3]})],
)
def test_generates_remaining_pages_from_first_page_total(spark, spare_pages, expected):
    fetched_df = make_df(
        spark,
        "page int, total bigint",
        [(1, 20), (1, 21), (1, 40), (1, 41), (2, 99), (1, None), (1, -50)],
    )
    actual = sorted(
        pages.generate_remaining_pages(fetched_df, spare_pages=spare_pages)
        .select("total", "page")
        .collect()
    )
    assert actual == [
        (total, page)
        for total, page_numbers in expected.items()
        for page in page_numbers
    ]


@pytest.mark.parametrize("first", [2**31 - 2, 2**48 - 1, 2**63 // 20 - 1])
def test_explodes_page_spans_beyond_int32_range(spark, first):
    pages_df = pages.explode_page_spans(
        make_df(spark, "page bigint, last_page bigint", [(first, first + 3)])
    )
    assert_same_rows(pages_df, [(page,) for page in range(first, first + 4)])


def test_generates_pages_when_page_count_exceeds_int32(spark):
    assert (
        pages.generate_remaining_pages(
            make_df(spark, "page int, total bigint", [(1, 20 * 2**32)])
        )
        .first()
        .page
        > 1
    )


def test_large_total_generates_pages_without_gaps_or_duplicates(spark):
    pages_df = pages.generate_remaining_pages(
        make_df(spark, "page int, total bigint", [(1, 4_000_000)])
    )
    assert pages_df.selectExpr(
        "min(page)", "max(page)", "count(*)", "count(DISTINCT page)"
    ).first() == (2, 200_001, 200_000, 200_000)


@pytest.mark.parametrize("name", ["sample", "odd", "empty"])
def test_quarantine_finds_every_invalid_element(spark, tables, name):
    data_dir = tables[name]
    quarantine_df = responses.bad_element_quarantine(spark, data_dir)
    assert_matches_sql(
        quarantine_df.filter("problem != ''").drop("problem"),
        data_dir,
        responses_sql.BAD_ELEMENT_POSITIONS,
    )


def generate_json_mutations(value):
    """Yield variants of a JSON value, each with one field removed, one value replaced or one array element appended."""
    yield from (
        None,
        "",
        "7",
        7,
        -(2**31) - 1,
        2**63,
        7.0,
        1e3,
        False,
        [],
        ["7"],
        [7],
        [None],
        [{}],
        {},
        {"id": 1},
    )
    if isinstance(value, dict):
        for key in value:
            yield {
                other_key: child
                for other_key, child in value.items()
                if other_key != key
            }
            yield from (
                value | {key: mutation}
                for mutation in generate_json_mutations(value[key])
            )
    elif isinstance(value, list):
        yield from (
            [*value, mutation] for mutation in generate_json_mutations(value[0])
        )


def test_quarantine_matches_sql_for_every_json_mutation(spark, tmp_path):
    playlist = make_play_list(1, tags=['a"]'], subscribers=["b\\"], commentThreadId="t")
    playlist_bodies = (
        json.dumps({"code": 200, "playlist": [element]}, indent=1)
        for element in generate_json_mutations(playlist)
    )
    data_dir = write_tables(
        tmp_path,
        comment_responses=[
            make_comment_response(seq, make_comment_body([element]))
            for seq, element in enumerate(generate_json_mutations(make_comment(1)))
        ],
        rank_responses=[
            rank(seq, make_rank_body([element]))
            for seq, element in enumerate(generate_json_mutations(make_ranked_song(1)))
        ],
        playlist_responses=[
            rank(seq, body) for seq, body in enumerate(playlist_bodies)
        ],
    )
    quarantine_df = responses.bad_element_quarantine(spark, data_dir).drop("problem")
    assert_matches_sql(quarantine_df, data_dir, responses_sql.BAD_ELEMENT_POSITIONS)


def test_quarantine_stores_element_json_and_reports_invalid_field(spark, tmp_path):
    elements = [
        make_ranked_song(1),
        make_ranked_song(2, name="歌😀", artists=[(3, None)]),
        None,
        '["歌"]\n',
        json.dumps(make_ranked_song(3)),
        5,
    ]
    data_dir = write_tables(
        tmp_path / "in", rank_responses=[rank(1, make_rank_body(elements))]
    )
    responses.bad_element_quarantine(spark, data_dir, tmp_path / "out")
    quarantined_rows = (
        Outputs(spark, tmp_path / "out")
        .versions("quarantine")
        .read()
        .orderBy("position")
        .collect()
    )
    assert [json.loads(row.json) for row in quarantined_rows] == elements[1:]
    assert [row.problem for row in quarantined_rows] == [
        "element.song.ar[].name is null or missing",
        *["element is not an object"] * 4,
    ]


def test_long_arrays_and_strings_are_not_truncated(spark, tmp_path):
    playlist = make_play_list(
        1,
        subscribers=[f'fan "{number}"' for number in range(100_000)],
        tags=["\\\n" * 100_000],
    )
    playlist["creator"]["signature"] = " a" + " " * 500_000 + "b\n"
    data_dir = write_tables(
        tmp_path,
        playlist_responses=[rank(1, json.dumps({"code": 200, "playlist": [playlist]}))],
    )
    actual = (
        responses.playlist_extract(spark, data_dir)
        .select("list_followers", "list_tags", "user_sign")
        .first()
    )
    assert actual == (
        ";".join(playlist["subscribers"]),
        playlist["tags"][0],
        playlist["creator"]["signature"].strip(),
    )


def test_playlist_extract_quarantines_unusable_responses(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "in",
        playlist_responses=[
            rank(1, REFUSAL_BODY),
            rank(2, '{"code": 200, "playlist": []}'),
        ],
    )
    assert responses.playlist_extract(spark, data_dir, tmp_path / "out").isEmpty()
    unusable_df = Store(spark, data_dir, tmp_path / "out").appended(
        "unusable_responses"
    )
    assert unusable_df.select("source", "arrival_seq", "reason", "body").collect() == [
        ("playlist", 1, "denied", REFUSAL_BODY)
    ]
