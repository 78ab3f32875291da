"""DuckDB SQL equivalent of :mod:`tunemill.streaming.backlog`, computed from the interval in which each job is open."""

from tunemill.plans.inputs_sql import LANDED_COMMENTS, LANDED_RANKS
from tunemill.plans.loads_sql import insert_if_absent_subquery
from tunemill.plans.planning_sql import ANNOUNCED_PAGES

STREAM_CRAWL_BACKLOG = f"""WITH {LANDED_COMMENTS}, {LANDED_RANKS}, {ANNOUNCED_PAGES},
answers AS (
    SELECT 'comment' AS kind, arrival_seq, song_id AS key_id, page, route FROM comment_triage
    UNION ALL SELECT 'rank', arrival_seq, user_id, 1, route FROM rank_triage
),
added AS (
    SELECT 'comment' AS kind, arrival_seq, true AS is_record FROM {insert_if_absent_subquery("sightings", "comment_info", "comment_id")}
    UNION ALL SELECT 'comment', arrival_seq, false FROM {insert_if_absent_subquery("sightings", "user_info", "user_id")}
    UNION ALL SELECT 'rank', arrival_seq, true FROM ranked_twice
    UNION ALL SELECT 'rank', arrival_seq, false FROM {insert_if_absent_subquery("ranked_twice", "song_info", "song_id")}
),
stored_so_far AS (
    SELECT kind, arrival_seq, count(*) OVER so_far AS n_responses,
        (sum(count(*) FILTER (is_record)) OVER so_far)::BIGINT AS n_records,
        (sum(count(*) FILTER (NOT is_record)) OVER so_far)::BIGINT AS n_entities
    FROM answers LEFT JOIN added USING (kind, arrival_seq) GROUP BY kind, arrival_seq
    WINDOW so_far AS (PARTITION BY kind ORDER BY arrival_seq)
),
open_spans AS (
    SELECT kind AS job_kind, arrival_seq AS opened,
        lead(arrival_seq) OVER (PARTITION BY kind, key_id, page ORDER BY arrival_seq) AS closed
    FROM answers QUALIFY route = 'retry'
    UNION ALL
    SELECT 'comment', min(announced.arrival_seq), min(answers.arrival_seq)
    FROM announced LEFT JOIN answers
        ON kind = 'comment' AND key_id IS NOT DISTINCT FROM song_id AND answers.page = announced.page
    GROUP BY song_id, announced.page
)
SELECT stored_so_far.*, count(opened) AS jobs_left
FROM stored_so_far LEFT JOIN open_spans
    ON kind = job_kind AND opened <= arrival_seq AND coalesce(arrival_seq < closed, true)
GROUP BY ALL"""
