"""DuckDB SQL batch queries equivalent to the final results of :mod:`tunemill.streaming.monitors`."""

from tunemill.plans.inputs_sql import LANDED_COMMENTS, LANDED_RANKS

STREAM_PAGE_PROGRESS = f"""WITH {LANDED_COMMENTS},
per_song AS (
    SELECT song_id, list(DISTINCT page) AS pages,
        first(greatest(ceil(total / 20)::BIGINT, 1) ORDER BY fetched_at DESC, arrival_seq DESC)
            FILTER (page = 1) AS pages_needed
    FROM comment_triage WHERE reason = 'ok' AND song_id IS NOT NULL GROUP BY song_id
)
SELECT song_id, len(pages) AS pages_landed, pages_needed,
    list_filter(generate_series(1, len(pages) + 1), lambda page: NOT list_contains(pages, page))[1] AS first_missing,
    coalesce(first_missing > pages_needed, false) AS is_complete
FROM per_song"""

STREAM_FETCH_HEALTH = f"""WITH {LANDED_COMMENTS}, {LANDED_RANKS}
SELECT source, date_trunc('hour', fetched_at) AS hour_start, count(*) AS n_responses,
    count(*) FILTER (reason = 'not_found') AS n_not_found, count(*) FILTER (reason = 'denied') AS n_denied,
    count(*) FILTER (reason = 'http_error') AS n_errors, n_responses - n_not_found - n_denied - n_errors AS n_answered
FROM (SELECT 'comment' AS source, fetched_at, reason FROM comment_triage
      UNION ALL SELECT 'rank', fetched_at, reason FROM rank_triage)
GROUP BY source, hour_start"""
