"""DuckDB reference query for :mod:`tunemill.plans.lookups`."""

from tunemill.plans.inputs_sql import LANDED_COMMENTS

STORED_KEY_LOOKUP = f"""WITH {LANDED_COMMENTS},
asked AS (
    SELECT 'song_id' AS index_name, song_id AS key_id FROM comment_triage WHERE reason = 'ok'
    UNION SELECT 'comment_id', comment_id FROM sightings
    UNION SELECT 'user_id', user_id FROM sightings
),
indexed AS (
    SELECT 'song_id' AS index_name, song_id AS key_id, id AS row_id, create_date, content AS row_text FROM comment_info
    UNION ALL SELECT 'comment_id', comment_id, id, create_date, content FROM comment_info
    UNION ALL SELECT 'user_id', user_id, id, create_date, user_name FROM user_info
)
SELECT * FROM asked LEFT JOIN indexed USING (index_name, key_id) WHERE key_id IS NOT NULL"""
