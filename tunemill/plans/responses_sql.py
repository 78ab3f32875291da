"""DuckDB SQL equivalents of the jobs in :mod:`tunemill.plans.responses`."""

from tunemill.plans.inputs_sql import (
    LANDED_COMMENTS,
    LANDED_PLAY_LISTS,
    LANDED_RANKS,
    LANDED_WEEKLY_RANKS,
    time_text,
)

COMMENT_RESPONSE_TRIAGE = f"""WITH {LANDED_COMMENTS}
SELECT arrival_seq, song_id, page, reason, route,
    if(reason = 'ok', total, 0) AS total, if(reason = 'ok', n_sound, 0) AS n_comments
FROM comment_triage"""

RANK_RESPONSE_TRIAGE = f"""WITH {LANDED_RANKS}
SELECT arrival_seq, user_id, reason, route,
    if(reason = 'ok', n_sound, 0) AS n_songs, if(reason = 'ok', n_bad, 0) AS n_skipped
FROM rank_triage"""

PLAYLIST_RESPONSE_TRIAGE = f"""WITH {LANDED_PLAY_LISTS}
SELECT arrival_seq, user_id, reason, route, if(reason = 'ok', n_sound, 0) AS n_lists FROM playlist_triage"""

# The quarantined elements, without their validation error messages.
BAD_ELEMENT_POSITIONS = (
    f"WITH {LANDED_COMMENTS}, {LANDED_RANKS}, {LANDED_PLAY_LISTS}\n"
    + "\nUNION ALL\n".join(
        f"""SELECT '{kind}' AS source, arrival_seq, position, '{effect}' AS effect
    FROM {kind}_triage JOIN {kind}_elements USING (arrival_seq)
    WHERE reason IN ('ok', 'bad_element') AND NOT is_sound"""
        for kind, effect in {
            "comment": "fails_response",
            "rank": "skipped",
            "playlist": "fails_response",
        }.items()
    )
)

COMMENTS_FLATTEN = f"""WITH {LANDED_COMMENTS}
SELECT * REPLACE ({time_text("publish_time")} AS publish_time, {time_text("create_date")} AS create_date)
FROM sightings"""

RANKED_SONGS_FLATTEN_WEEKLY = f"""WITH {LANDED_WEEKLY_RANKS}
SELECT arrival_seq, 'all_time' AS category, * EXCLUDE (arrival_seq, create_date) FROM ranked
UNION ALL
SELECT arrival_seq, 'last_week', * EXCLUDE (arrival_seq) FROM weekly"""

PLAYLIST_EXTRACT = rf"""WITH {LANDED_PLAY_LISTS}
SELECT * EXCLUDE (fetched_at) REPLACE (
    {time_text("user_birth")} AS user_birth,
    {time_text("list_create_time")} AS list_create_time,
    regexp_replace(user_sign, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') AS user_sign,
    coalesce(array_to_string(list_tags, ';'), '') AS list_tags,
    coalesce(array_to_string(list_followers, ';'), '') AS list_followers)
FROM play_lists"""
