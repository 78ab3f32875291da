"""DuckDB SQL equivalents of the jobs in :mod:`tunemill.plans.planning`."""

from tunemill.plans.inputs_sql import LANDED_COMMENTS, LANDED_RANKS, json_integer

ANNOUNCED_PAGES = """announced AS (
    SELECT arrival_seq, unnest(generate_series(2, ceil(total / 20)::BIGINT + 1))::INTEGER AS page, song_id, uri
    FROM comment_triage WHERE reason = 'ok' AND comment_triage.page = 1 AND total > 20
)"""

FAILED_JOBS = """failed AS (
    SELECT kind, max(arrival_seq) AS last_seq, key_id, page, count(*) + 1 AS attempt
    FROM (SELECT 'comment' AS kind, song_id AS key_id, page, arrival_seq, route FROM comment_triage
          UNION ALL SELECT 'rank', user_id, 1, arrival_seq, route FROM rank_triage)
    GROUP BY kind, key_id, page HAVING arg_max(route, arrival_seq) = 'retry'
)"""

COMMENT_WORKLIST_SEED = f"""WITH pending AS (
    SELECT item_seq, CASE WHEN json_valid(message) THEN message END AS doc
    FROM queue_items WHERE queue_name = 'comment_jobs'
)
SELECT 'pending' AS origin, item_seq, {json_integer("doc", "song_id")} AS song_id,
    {json_integer("doc", "page", "INTEGER")} AS page
FROM pending
UNION ALL
SELECT DISTINCT 'frontier', NULL::BIGINT, song_id, 1 FROM user_song_relation ANTI JOIN comment_info USING (song_id)
WHERE NOT EXISTS (SELECT 1 FROM pending)"""

USER_WORKLIST_SEED = r"""WITH pending AS (SELECT * FROM queue_items WHERE queue_name = 'user_jobs')
SELECT 'pending' AS origin, item_seq,
    try_cast(regexp_extract(message, '^[ \t-\r]*([+-]?[0-9]+)[ \t-\r]*$', 1) AS BIGINT) AS user_id
FROM pending
UNION ALL
SELECT DISTINCT 'frontier', NULL::BIGINT, user_id FROM comment_info ANTI JOIN user_song_relation USING (user_id)
WHERE NOT EXISTS (SELECT 1 FROM pending)"""

USER_FRONTIER = """SELECT user_id, count(*) AS n_comment_rows
FROM comment_info ANTI JOIN user_song_relation USING (user_id) GROUP BY user_id"""

SONG_FRONTIER = """SELECT song_id, count(DISTINCT user_id) AS n_users
FROM user_song_relation ANTI JOIN comment_info USING (song_id) GROUP BY song_id"""

COMMENT_PAGE_FANOUT = f"""WITH {LANDED_COMMENTS}, {ANNOUNCED_PAGES}
SELECT * REPLACE (page::BIGINT AS page), (page - 1)::BIGINT * 20 AS page_offset, 20 AS page_limit, false AS ask_total
FROM announced"""

COMMENT_REQUEST_PLAN = f"""WITH {LANDED_COMMENTS}, {LANDED_RANKS}, {ANNOUNCED_PAGES}, {FAILED_JOBS}
SELECT *, '/comments/' || song_id AS uri, (page::BIGINT - 1) * 20 AS page_offset, 20 AS page_limit,
    page = 1 AS ask_total
FROM (SELECT song_id, page::BIGINT AS page, 'next_page' AS reason
      FROM announced ANTI JOIN comment_responses USING (song_id, page)
      UNION SELECT key_id, page, 'retry' FROM failed WHERE kind = 'comment')
WHERE song_id IS NOT NULL"""

RETRY_WORKLIST = f"""WITH {LANDED_COMMENTS}, {LANDED_RANKS}, {FAILED_JOBS}
SELECT *, row_number() OVER (PARTITION BY kind ORDER BY last_seq) AS place FROM failed"""

QUEUE_DEPTHS = """SELECT queue_name, count(item_seq) AS n_items, count(DISTINCT message) AS n_distinct,
    min(item_seq) AS next_item_seq
FROM (SELECT unnest(['comment_jobs', 'comment_results', 'user_jobs', 'song_results']) AS queue_name)
LEFT JOIN queue_items USING (queue_name) GROUP BY queue_name"""

COMMENT_PAGE_GAPS = f"""WITH {LANDED_COMMENTS},
held AS (SELECT song_id, page FROM comment_info UNION SELECT song_id, page FROM comment_triage WHERE reason = 'ok')
SELECT song_id, lag(page, 1, 0) OVER (PARTITION BY song_id ORDER BY page) + 1 AS first_page, page - 1 AS last_page
FROM held WHERE song_id IS NOT NULL AND page > 0 QUALIFY first_page <= last_page"""

COMMENT_COVERAGE = f"""WITH {LANDED_COMMENTS},
claims AS (
    SELECT song_id, total AS claimed FROM comment_triage WHERE reason = 'ok' AND song_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY song_id ORDER BY fetched_at DESC, arrival_seq DESC) = 1
),
known AS (
    SELECT song_id, comment_id, true AS is_stored FROM comment_info
    UNION ALL SELECT song_id, comment_id, false FROM sightings
)
SELECT song_id, claimed, count(DISTINCT comment_id) FILTER (is_stored) AS n_stored,
    count(DISTINCT comment_id) AS n_collected, greatest(claimed - n_collected, 0) AS n_missing
FROM claims LEFT JOIN known USING (song_id) GROUP BY song_id, claimed"""
