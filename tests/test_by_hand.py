"""Test jobs on small inputs against hand-computed results rather than a reference query."""

import json
from datetime import datetime
from math import log2, sqrt

import pytest

from tests.comparing import assert_same_rows
from tests.made_up import (
    START_TIME,
    make_comment,
    make_comment_body,
    make_comment_response,
    hours_after_start,
    make_play_list,
    rank,
    make_rank_body,
    make_ranked_song,
    make_weekly_scores,
    write_tables,
)
from tunemill.plans import (
    loads,
    matching,
    matrices,
    networks,
    planning,
    reports,
    responses,
    similarities,
    upkeep,
)

MAY_1 = datetime(2024, 5, 1, 23)
MAY_2 = datetime(2024, 5, 2)

# Weekly rating matrix. Only (1, 11) has user and song ids that are congruent modulo 5:
#
#              song 10   song 11   song 15   song 19
#     user 1      1         2         3
#     user 2      2         9         4
#     user 3                          5         1
USER_SONG_ROWS = [
    *make_weekly_scores(
        [
            (1, 10, 1),
            (1, 11, 2),
            (1, 15, 3),
            (2, 10, 2),
            (2, 11, 9),
            (2, 15, 4),
            (3, 15, 5),
            (3, 19, 1),
        ]
    ),
    (20, 3, 10, "last_week", 50, START_TIME),
    (21, 3, 10, "last_week", 0, hours_after_start(1)),
    (22, 1, 10, "all_time", 4, START_TIME),
    (23, 1, 15, "all_time", 7, START_TIME),
]


def make_comment_row(row_id, song_id, page, comment_id, user_id, likes, published_at):
    return (
        row_id,
        "uri",
        page,
        song_id,
        comment_id,
        user_id,
        likes,
        f"said {row_id}",
        published_at,
        START_TIME,
    )


def make_play_lists_body(*playlists):
    return json.dumps({"code": 200, "playlist": playlists})


THIRD_PAGE_RESPONSE = make_comment_response(
    1,
    make_comment_body(
        [make_comment(101, 1), make_comment(102, 6), make_comment(102, 6)], total=9
    ),
    10,
    page=3,
)
PROFILE_BORN_1985 = {
    "birthday": 500_000_000_000,
    "province": 9,
    "gender": 2,
    "signature": "",
}

TABLES = {
    "user_song_relation": USER_SONG_ROWS,
    "song_info": [
        (1, 10, "Ten", "5;6;5", "A;B;A", 0, "", START_TIME),
        (2, 10, "Ten again", "7", "C", 0, "", START_TIME),
        (3, 15, "Fifteen", "5;None", "A;?", 0, "", START_TIME),
        (4, 30, "Unheard", "8", "D", 0, "", START_TIME),
    ],
    "user_info": [
        (1, 1, "ann", "0", "0", "", START_TIME),
        (2, 1, "renamed", "0", "0", "", START_TIME),
    ],
    "comment_info": [
        make_comment_row(1, 10, 2, 100, 1, 3, MAY_1),
        make_comment_row(2, 10, 2, 100, 1, 99, MAY_1),
        make_comment_row(3, 10, 6, 101, 4, None, MAY_2),
        make_comment_row(4, 15, 1, None, 1, 8, MAY_2),
        make_comment_row(5, 15, None, None, None, 8, None),
    ],
    "comment_responses": [THIRD_PAGE_RESPONSE, THIRD_PAGE_RESPONSE],
    "rank_responses": [
        rank(
            1,
            make_rank_body(
                [make_ranked_song(10), {}, make_ranked_song(40, artists=())],
                weekData=[5, make_ranked_song(41, 7)],
            ),
        )
    ],
    "playlist_responses": [
        rank(
            1,
            make_play_lists_body(
                make_play_list(1, tags=["old"]),
                make_play_list(2, tags=["rock"], creator=PROFILE_BORN_1985),
            ),
        ),
        rank(
            2,
            make_play_lists_body(
                make_play_list(1, tags=["rock", "Rock", "rock"], playCount=8)
            ),
        ),
    ],
    "queue_items": [
        (5, "user_jobs", "1"),
        (3, "user_jobs", "1"),
        (4, "song_results", "{"),
        (1, "other", ""),
    ],
}

# Ratings sum to 6, 15 and 6 per user, and to 3, 11, 12 and 1 per song.
TRANSITION_PROBABILITIES = {
    10: {10: 1 / 18 + 4 / 45, 11: 2 / 18 + 18 / 45, 15: 3 / 18 + 8 / 45},
    11: {10: 2 / 66 + 18 / 165, 11: 4 / 66 + 81 / 165, 15: 6 / 66 + 36 / 165},
    15: {
        10: 3 / 72 + 8 / 180,
        11: 6 / 72 + 36 / 180,
        15: 9 / 72 + 16 / 180 + 25 / 72,
        19: 5 / 72,
    },
    19: {15: 5 / 6, 19: 1 / 6},
}

EXPECTED = {
    # The per-user sums of squares are 14, 101 and 26.
    similarities.user_similarity_pearson_raw: [
        (1, 2, 3, (3 * 32 - 6 * 15) / sqrt((42 - 36) * (303 - 225))),
        (1, 3, 1, (15 - 6 * 6) / sqrt((14 - 36) * (26 - 36))),
        (2, 3, 1, (20 - 15 * 6) / sqrt((101 - 225) * (26 - 36))),
    ],
    similarities.user_taste_drift: [
        (1, 2, 1 / 6, 1.0),
        (2, 0, 0.0, 0.0),
        (3, 0, 0.0, 0.0),
    ],
    # User 1's training mean is 2. User 2 is perfectly correlated and rates song 11 at 4 above their own mean.
    similarities.neighbour_score_prediction: [(1, 11, 2, 6.0, 1)],
    # Song 15 has affinities of 11, 42 and 5 with songs 10, 11 and 19 respectively.
    similarities.recommend_song_based: [
        (1, 1, 19, 15, 1),
        (2, 1, 19, 20, 1),
        (3, 1, 11, 210, 1),
        (3, 2, 10, 55, 1),
    ],
    # User 3 is at distance 2 from user 1 and distance 1 from user 2, giving weights of 1/3 and 1/2.
    similarities.recommend_user_based: [
        *((user, 1, 19, 1.0, 1) for user in (1, 2)),
        (3, 1, 11, 6.2, 2),
        (3, 2, 10, 1.6, 2),
    ],
    # User 1 is the only listener with comments: one each on songs 10 and 15.
    matrices.listen_comment_product: [
        (a, b, score, 1) for a, score in {10: 1, 11: 2, 15: 3}.items() for b in (10, 15)
    ],
    networks.listening_components: [(user, 1, 3, 4) for user in (1, 2, 3)],
    networks.crawl_reach_depth: [
        ("song", 10, 0),
        ("user", 1, 1),
        ("user", 4, 1),
        ("song", 11, 2),
        ("song", 15, 2),
    ],
    loads.commenter_load: [(6, "ada", "0", "0", "a.jpg", hours_after_start(1))],
    responses.comments_flatten: [
        (
            1,
            pos,
            THIRD_PAGE_RESPONSE[4],
            3,
            10,
            9,
            *ids,
            "ada",
            0,
            0,
            "a.jpg",
            1,
            "2023-11-14 22:13:20",
            "hi",
            str(hours_after_start(1)),
        )
        for pos, ids in enumerate([(101, 1), (102, 6), (102, 6)])
    ],
    matrices.song_transition_matrix: [
        (a, b, p) for a, row in TRANSITION_PROBABILITIES.items() for b, p in row.items()
    ],
    matrices.matrix_stats: [
        ("last_week", 3, 4, 8, 8 / 12, 3, 3),
        ("all_time", 1, 2, 2, 1.0, 2, 1),
    ],
    matrices.user_vector_stats: [
        (1, 3, 6, 14, 2.0, sqrt(14)),
        (2, 3, 15, 101, 5.0, sqrt(101)),
        (3, 2, 6, 26, 3.0, sqrt(26)),
    ],
    loads.load_outcome_counts: [
        ("comment_info", 3, 1, 1, 1),
        ("user_info", 3, 1, 1, 1),
        ("song_info", 4, 1, 2, 1),
        ("user_song_relation", 4, 4, 0, 0),
    ],
    planning.queue_depths: [
        ("comment_jobs", 0, 0, None),
        ("comment_results", 0, 0, None),
        ("user_jobs", 2, 1, 3),
        ("song_results", 1, 1, 4),
    ],
    planning.song_frontier: [(11, 2), (19, 1)],
    planning.comment_page_gaps: [(10, 1, 1), (10, 4, 5)],
    planning.comment_coverage: [(10, 9, 2, 3, 6)],
    responses.ranked_songs_flatten_weekly: [
        (1, "all_time", 0, 1, 50, 10, "tune", "3", "Trio", 4, "Album"),
        (1, "all_time", 2, 1, 50, 40, "tune", "", "", 4, "Album"),
        (1, "last_week", 1, 1, 7, 41, "tune", "3", "Trio", 4, "Album"),
    ],
    upkeep.orphan_key_audit: [
        ("comment_info", "user_id", 4, 1, 3),
        ("user_song_relation", "user_id", 2, 3, 3),
        ("user_song_relation", "user_id", 3, 4, 6),
        ("user_song_relation", "song_id", 11, 2, 1),
        ("user_song_relation", "song_id", 19, 1, 7),
    ],
    reports.song_chart: [
        ("all_time", 1, 15, "Fifteen", "A;?", 7, 1),
        ("all_time", 2, 10, "Ten", "A;B;A", 4, 1),
        ("last_week", 1, 15, "Fifteen", "A;?", 12, 3),
        ("last_week", 2, 11, None, None, 11, 2),
        ("last_week", 3, 10, "Ten", "A;B;A", 3, 2),
        ("last_week", 4, 19, None, None, 1, 1),
    ],
    reports.artist_audience: [(5, 2, 3, 15), (6, 1, 2, 3), (8, 1, 0, 0)],
    reports.user_top_artists: [
        (1, 1, 5, 4, 2),
        (1, 2, 6, 1, 1),
        (2, 1, 5, 6, 2),
        (2, 2, 6, 2, 1),
        (3, 1, 5, 5, 1),
    ],
    reports.song_engagement: [
        (10, 2, 2, 3, MAY_2, 2, 1),
        (11, 0, 0, 0, None, 2, 0),
        (15, 2, 1, 16, MAY_2, 3, 1),
        (19, 0, 0, 0, None, 1, 0),
    ],
    reports.top_comments_per_song: [
        (10, 1, 100, 1, "ann", 3, "said 1"),
        (10, 2, 101, 4, None, None, "said 3"),
        (15, 1, None, 1, "ann", 8, "said 4"),
        (15, 2, None, None, None, 8, "said 5"),
    ],
    reports.daily_comment_activity: [
        ("", 1, 0, 1, 0),
        ("2024-05-01", 1, 1, 1, 1),
        ("2024-05-02", 2, 2, 2, 1),
    ],
    reports.playlist_tag_stats: [("rock", 2, 13, 14, 1), ("Rock", 1, 8, 7, 1)],
    reports.playlist_creator_groups: [
        (2, "male", None, 1, 8, 6),
        (9, "female", 1980, 1, 5, 6),
    ],
}


@pytest.mark.parametrize("job", EXPECTED, ids=lambda job: job.__name__)
def test_job_matches_hand_computed_result(spark, tmp_path, job):
    assert_same_rows(job(spark, write_tables(tmp_path, **TABLES)), EXPECTED[job])


SONG_NAMES = {1: "Moonlight", 2: "Moonlit", 3: "Moon", 4: "Sun"}
USER_NAMES = {1: "maria", 2: "maria", 3: "mario", 4: "marios", 5: "mari"}
FUZZY_MATCH_TABLES = {
    "song_info": [
        (song, song, name, "5", "Quartet", 0, "", START_TIME)
        for song, name in SONG_NAMES.items()
    ]
    + [(5, 5, "Moonlight", "6", "Quintet", 0, "", START_TIME)],
    "user_info": [
        (user, user, name, "0", "0", "a.jpg", START_TIME)
        for user, name in USER_NAMES.items()
    ],
    "comment_responses": [
        make_comment_response(
            seq, make_comment_body([make_comment(seq, 1, name)], total)
        )
        for seq, name, total in [
            (1, "maria", 20),
            (2, "mia", 21),
            (3, "mia", 0),
            (4, "maria", 41),
        ]
    ],
    "rank_responses": [
        rank(
            1,
            make_rank_body(
                [
                    make_ranked_song(
                        9, artists=[(5, "Renamed"), (7, "Quintett"), (8, "Choir")]
                    )
                ]
            ),
        )
    ],
}
EXPECTED_FUZZY_MATCHES = {
    matching.song_name_matches: [(1, 2, "Moonlight", "Moonlit", 2)],
    matching.song_duplicate_groups: [
        (1, 1, 2),
        (2, 1, 2),
        (3, 3, 1),
        (4, 4, 1),
        (5, 5, 1),
    ],
    matching.user_name_lookalikes: [
        ("maria", "mario", 2, 1),
        ("mario", "marios", 1, 1),
    ],
    matching.new_artist_matches: [(7, "Quintett", 6, 1), (8, "Choir", None, None)],
    upkeep.user_profile_history: [
        (1, 1, "maria", "0", "0", "a.jpg", START_TIME, hours_after_start(2)),
        (1, 2, "mia", "0", "0", "a.jpg", hours_after_start(2), hours_after_start(4)),
        (1, 3, "maria", "0", "0", "a.jpg", hours_after_start(4), None),
        *(
            (user, 1, name, "0", "0", "a.jpg", START_TIME, None)
            for user, name in USER_NAMES.items()
            if user > 1
        ),
    ],
    planning.comment_page_fanout: [
        (seq, page, 7, "https://music.example/7", offset, 20, False)
        for seq, page, offset in [
            (2, 2, 20),
            (2, 3, 40),
            (4, 2, 20),
            (4, 3, 40),
            (4, 4, 60),
        ]
    ],
}


@pytest.mark.parametrize("job", EXPECTED_FUZZY_MATCHES, ids=lambda job: job.__name__)
def test_job_matches_hand_computed_result_with_changing_names_and_totals(
    spark, tmp_path, job
):
    assert_same_rows(
        job(spark, write_tables(tmp_path, **FUZZY_MATCH_TABLES)),
        EXPECTED_FUZZY_MATCHES[job],
    )


def test_recommenders_are_evaluated_on_users_with_training_and_holdout_ratings(
    spark, tmp_path
):
    training = [(1, 10, 5), (2, 10, 5), (2, 11, 1), (2, 13, 9), (4, 20, 5)]
    holdout = [(1, 11, 5), (1, 16, 5), (4, 14, 5), (5, 10, 5)]
    data_dir = write_tables(
        tmp_path, user_song_relation=make_weekly_scores(training + holdout)
    )
    # For user 1, song 11 is ranked second by both recommenders and first by popularity. User 4 has no neighbours.
    ideal_dcg = 1 + 1 / log2(3)
    expected = [
        (method, 2, 1, 2, 0.05, 0.25, 1 / log2(3) / ideal_dcg / 2)
        for method in ("user_based", "song_based")
    ]
    expected += [("popular", 2, 1, 4, 0.05, 0.25, 1 / ideal_dcg / 2)]
    assert_same_rows(similarities.recommender_evaluation(spark, data_dir), expected)


def test_k_core_iteratively_prunes_chain_of_users(spark, tmp_path):
    core_ratings = [(user, song, 7) for user in (0, 1) for song in (0, 1)]
    chain_ratings = [
        (user, user - offset, 1) for user in range(2, 7) for offset in (0, 1)
    ]
    data_dir = write_tables(
        tmp_path, user_song_relation=make_weekly_scores(core_ratings + chain_ratings)
    )
    assert_same_rows(
        matrices.rating_matrix_core(spark, data_dir, min_ratings=2),
        [(*rating, 2, 2) for rating in core_ratings],
    )
