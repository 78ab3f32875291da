"""DuckDB SQL equivalent of the job in :mod:`tunemill.plans.release`."""

from tunemill.plans.inputs_sql import LANDED_RANKS, json_integer, json_text
from tunemill.plans.similarities_sql import RECOMMEND_USER_BASED

RECOMMENDATION_RELEASE = f"""WITH {LANDED_RANKS},
waiting AS (
    SELECT item_seq, position, user_id, {json_integer("e", "song_id")} AS song_id, {json_text("e", "cate")} AS category,
        {json_integer("e", "score", "INTEGER")} AS score, {json_text("e", "song_name")} AS song_name,
        {json_text("e", "artist_name")} AS artist_names,
        try_strptime({json_text("e", "create_date")}, '%Y-%m-%d %H:%M:%S') AS create_date
    FROM (
        SELECT item_seq, {json_integer("doc", "user_id")} AS user_id,
            generate_subscripts(json_extract(doc, '$.songs[*]'), 1) AS position,
            unnest(json_extract(doc, '$.songs[*]')) AS e
        FROM (SELECT item_seq, CASE WHEN json_valid(message) THEN message END AS doc
              FROM queue_items WHERE queue_name = 'song_results'))
    WHERE json_type(e) = 'OBJECT'
),
extended AS MATERIALIZED (
    SELECT user_id, song_id, category, score, create_date FROM user_song_relation
    UNION ALL SELECT user_id, song_id, category, score, create_date FROM waiting
    UNION ALL SELECT user_id, song_id, category, score, create_date FROM ranked_twice
),
first_names AS (
    SELECT * FROM (
        SELECT song_id, song_name, artist_names, [0, id] AS turn FROM song_info
        UNION ALL SELECT song_id, song_name, artist_names, [1, item_seq, position] FROM waiting
        UNION ALL SELECT song_id, song_name, artist_names, [2, arrival_seq, position] FROM ranked)
    QUALIFY row_number() OVER (PARTITION BY song_id ORDER BY turn) = 1
)
SELECT user_id, place, song_id, song_name, artist_names, predicted, support
FROM (WITH user_song_relation AS (FROM extended) FROM ({RECOMMEND_USER_BASED}))
LEFT JOIN first_names USING (song_id)"""
