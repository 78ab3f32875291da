"""DuckDB SQL equivalents of the jobs in :mod:`tunemill.plans.loads`."""

from tunemill.plans.inputs_sql import (
    LANDED_COMMENTS,
    LANDED_RANKS,
    json_integer,
    json_text,
)
from tunemill.plans.planning_sql import ANNOUNCED_PAGES, FAILED_JOBS


def insert_if_absent_subquery(source_table: str, target_table: str, *keys: str) -> str:
    """Build a subquery for the first source row of each key missing from the target, plus all rows with a null key."""
    join_condition = " AND ".join(f"stored.{key} = offer.{key}" for key in keys)
    return f"""(SELECT * FROM {source_table} offer WHERE NOT EXISTS (SELECT 1 FROM {target_table} stored WHERE {join_condition})
    QUALIFY {" OR ".join(f"{key} IS NULL" for key in keys)}
        OR row_number() OVER (PARTITION BY {", ".join(keys)} ORDER BY arrival_seq, position) = 1)"""


COMMENT_LOAD = f"""WITH {LANDED_COMMENTS}
SELECT uri, page, song_id, comment_id, user_id, like_num, content, publish_time, create_date
FROM {insert_if_absent_subquery("sightings", "comment_info", "comment_id")}"""

COMMENTER_LOAD = f"""WITH {LANDED_COMMENTS}
SELECT user_id, user_name, user_type::VARCHAR AS user_type, vip_type::VARCHAR AS vip_type, image_url, create_date
FROM {insert_if_absent_subquery("sightings", "user_info", "user_id")}"""

RANK_LOAD = f"""WITH {LANDED_RANKS}
SELECT user_id, song_id, category, score, create_date FROM ranked_twice"""

SONG_CATALOG_LOAD = f"""WITH {LANDED_RANKS}
SELECT song_id, song_name, artist_ids, artist_names, album_id, album_name, create_date
FROM {insert_if_absent_subquery("ranked_twice", "song_info", "song_id")}"""

RELATION_INSERT_IF_ABSENT = f"""WITH {LANDED_RANKS}
SELECT user_id, song_id, category, score, create_date
FROM {insert_if_absent_subquery("ranked_twice", "user_song_relation", "user_id", "song_id", "category")}"""


def _build_results_cte(queue_name: str, array_field: str) -> str:
    key_columns = ", ".join(
        f"{json_integer('e', key)} AS {key}"
        for key in ("comment_id", "user_id", "song_id")
    )
    return f"""{queue_name} AS (
    SELECT arrival_seq, position, {key_columns},
        try_strptime({json_text("e", "create_date")}, '%Y-%m-%d %H:%M:%S') AS create_date
    FROM (
        SELECT item_seq AS arrival_seq, (generate_subscripts(items, 1) - 1)::INTEGER AS position, unnest(items) AS e
        FROM (SELECT item_seq, json_extract(CASE WHEN json_valid(message) THEN message END, '$.{array_field}[*]') AS items
              FROM queue_items WHERE queue_name = '{queue_name}'))
    WHERE json_type(e) = 'OBJECT'
)"""


LEFTOVER_RESULTS_LOAD = f"""WITH {_build_results_cte("comment_results", "comments")}, {_build_results_cte("song_results", "songs")}
SELECT 'comment_info' AS target, arrival_seq AS item_seq, position, comment_id AS key_id, create_date
FROM {insert_if_absent_subquery("comment_results", "comment_info", "comment_id")}
UNION ALL
SELECT 'user_info', arrival_seq, position, user_id, create_date
FROM {insert_if_absent_subquery("comment_results", "user_info", "user_id")}
UNION ALL
SELECT 'song_info', arrival_seq, position, song_id, create_date
FROM {insert_if_absent_subquery("song_results", "song_info", "song_id")}
UNION ALL
SELECT 'user_song_relation', arrival_seq, position, song_id, create_date FROM song_results"""

_FRONTIER = f"""all_comments AS (
    SELECT song_id, user_id FROM comment_info
    UNION ALL SELECT song_id, user_id FROM {insert_if_absent_subquery("sightings", "comment_info", "comment_id")}
),
all_scores AS (SELECT song_id, user_id FROM user_song_relation UNION ALL SELECT song_id, user_id FROM ranked),
frontier AS (
    SELECT 'comment' AS kind, song_id AS key_id FROM all_scores ANTI JOIN all_comments USING (song_id)
    UNION SELECT 'rank', user_id FROM all_comments ANTI JOIN all_scores USING (user_id)
)"""

CRAWL_ROUND = f"""WITH {LANDED_COMMENTS}, {LANDED_RANKS}, {ANNOUNCED_PAGES}, {FAILED_JOBS}, {_FRONTIER}
SELECT DISTINCT * FROM (
    SELECT *, 1 AS page, 'frontier' AS reason FROM frontier
    UNION ALL SELECT 'comment', song_id, page, 'next_page'
    FROM announced ANTI JOIN comment_responses USING (song_id, page)
    UNION ALL SELECT kind, key_id, page, 'retry' FROM failed)
WHERE key_id IS NOT NULL"""

CRAWL_DEAD_ENDS = f"""WITH {LANDED_COMMENTS}, {LANDED_RANKS}, {_FRONTIER},
last_answers AS (
    SELECT *, count(*) OVER job AS n_responses
    FROM (SELECT 'comment' AS kind, song_id AS key_id, arrival_seq, fetched_at, route FROM comment_triage WHERE page = 1
          UNION ALL SELECT 'rank', user_id, arrival_seq, fetched_at, route FROM rank_triage)
    WINDOW job AS (PARTITION BY kind, key_id)
    QUALIFY arrival_seq = max(arrival_seq) OVER job
)
SELECT kind, key_id,
    CASE route WHEN 'drop' THEN 'not_found' WHEN 'denied' THEN 'denied' WHEN 'reject' THEN 'rejected'
               ELSE 'nothing_stored' END AS cause,
    arrival_seq AS last_seq, fetched_at, n_responses
FROM frontier JOIN last_answers USING (kind, key_id) WHERE route <> 'retry'"""

OPEN_WORKLIST = f"""WITH {LANDED_COMMENTS}, {LANDED_RANKS}, {ANNOUNCED_PAGES}, {FAILED_JOBS}
SELECT *, row_number() OVER (PARTITION BY kind ORDER BY queued_seq, page) AS place FROM (
    SELECT kind, key_id, page, 'retry' AS reason, last_seq AS queued_seq, attempt FROM failed
    UNION ALL SELECT 'comment', song_id, page, 'next_page', min(arrival_seq), 1
    FROM announced ANTI JOIN comment_responses landed
        ON announced.song_id IS NOT DISTINCT FROM landed.song_id AND announced.page = landed.page
    GROUP BY song_id, page)"""

LOAD_OUTCOME_COUNTS = f"""WITH {LANDED_COMMENTS}, {LANDED_RANKS},
offers AS (
    SELECT 'comment_info' AS target, comment_id AS key_id,
        comment_id IN (SELECT comment_id FROM comment_info) AS is_stored
    FROM sightings
    UNION ALL SELECT 'user_info', user_id, user_id IN (SELECT user_id FROM user_info) FROM sightings
    UNION ALL SELECT 'song_info', song_id, song_id IN (SELECT song_id FROM song_info) FROM ranked_twice
    UNION ALL SELECT 'user_song_relation', NULL, false FROM ranked_twice
),
outcomes AS (
    SELECT target,
        CASE WHEN is_stored THEN 'stored'
             WHEN key_id IS NOT NULL AND row_number() OVER (PARTITION BY target, key_id) > 1 THEN 'earlier'
             ELSE 'inserted' END AS outcome
    FROM offers
)
SELECT target, count(outcome) AS offered, count(*) FILTER (outcome = 'inserted') AS inserted,
    count(*) FILTER (outcome = 'stored') AS existed_stored, count(*) FILTER (outcome = 'earlier') AS existed_earlier
FROM (SELECT unnest(['comment_info', 'user_info', 'song_info', 'user_song_relation']) AS target)
LEFT JOIN outcomes USING (target) GROUP BY target"""
