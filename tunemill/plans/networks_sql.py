"""DuckDB reference queries for the jobs in :mod:`tunemill.plans.networks` that have exact results."""

from tunemill.plans.inputs_sql import RATINGS

CRAWL_REACH_DEPTH = """WITH RECURSIVE links AS (
    SELECT 'song' AS kind, song_id AS entity_id, 'user' AS next_kind, user_id AS next_id FROM comment_info
    UNION SELECT 'user', user_id, 'song', song_id FROM user_song_relation
),
origin AS (
    SELECT song_id FROM comment_info WHERE song_id IS NOT NULL GROUP BY song_id ORDER BY count(*) DESC, song_id LIMIT 1
),
reached(kind, entity_id, depth) USING KEY (kind, entity_id) AS (
    SELECT 'song', song_id, 0 FROM origin
    UNION ALL
    SELECT DISTINCT next_kind, next_id, depth + 1 FROM reached JOIN links USING (kind, entity_id)
    WHERE next_id IS NOT NULL
        AND NOT EXISTS (SELECT 1 FROM recurring.reached seen WHERE seen.kind = next_kind AND seen.entity_id = next_id)
)
SELECT * FROM reached"""

LISTENING_COMPONENTS = f"""WITH RECURSIVE {RATINGS},
links AS (SELECT DISTINCT a.user_id, b.user_id AS other FROM ratings a JOIN ratings b USING (song_id)),
lowest(user_id, component_id) USING KEY (user_id) AS (
    SELECT DISTINCT user_id, user_id FROM ratings
    UNION ALL
    SELECT other, min(changed.component_id)
    FROM lowest changed JOIN links USING (user_id) JOIN recurring.lowest known ON known.user_id = other
    WHERE changed.component_id < known.component_id GROUP BY other
),
sizes AS (
    SELECT component_id, count(DISTINCT user_id) AS n_users, count(DISTINCT song_id) AS n_songs
    FROM lowest JOIN ratings USING (user_id) GROUP BY component_id
)
SELECT user_id, component_id, n_users, n_songs FROM lowest JOIN sizes USING (component_id)"""
