"""DuckDB SQL batch queries equivalent to the final results of :mod:`tunemill.streaming.loads`."""

from tunemill.plans.inputs_sql import LANDED_COMMENTS, LANDED_RANKS
from tunemill.plans.loads_sql import COMMENT_LOAD

STREAM_COMMENT_LOAD = COMMENT_LOAD

STREAM_RANK_LOAD = f"""WITH {LANDED_RANKS}
SELECT arrival_seq, position, user_id, song_id, category, score, create_date FROM ranked_twice"""

STREAM_USER_FRONTIER = f"""WITH {LANDED_COMMENTS}
SELECT user_id, arrival_seq, song_id, create_date AS fetched_at
FROM sightings ANTI JOIN user_song_relation USING (user_id) WHERE user_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY arrival_seq) = 1"""

STREAM_RATINGS_UPSERT = f"""WITH {LANDED_RANKS}
SELECT * FROM (
    SELECT user_id, song_id, score, create_date FROM user_song_relation WHERE category = 'last_week'
    UNION ALL SELECT user_id, song_id, score, create_date FROM ranked)
WHERE user_id IS NOT NULL AND song_id IS NOT NULL AND score IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY user_id, song_id ORDER BY create_date DESC NULLS LAST, score DESC) = 1
    AND score <> 0"""
