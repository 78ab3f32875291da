"""DuckDB SQL equivalents of the jobs in :mod:`tunemill.plans.upkeep`."""

from tunemill.plans.inputs_sql import DEDUPED_COMMENTS, DEDUPED_USERS, LANDED_COMMENTS

DUPLICATE_KEY_REPAIR = "\nUNION ALL\n".join(
    f"""SELECT '{table}' AS target, {key} AS key_id, count(*) AS n_copies, min(id) AS kept_id,
        count(DISTINCT row({value_columns})) AS n_versions
    FROM {table} WHERE {key} IS NOT NULL GROUP BY {key} HAVING n_copies > 1"""
    for table, key, value_columns in [
        (
            "comment_info",
            "comment_id",
            "uri, page, song_id, user_id, like_num, content, publish_time",
        ),
        ("user_info", "user_id", "user_name, user_type, vip_type, image_url"),
        (
            "song_info",
            "song_id",
            "song_name, artist_ids, artist_names, album_id, album_name",
        ),
    ]
)

ORPHAN_KEY_AUDIT = "\nUNION ALL\n".join(
    f"""SELECT '{source_table}' AS source, '{key}' AS key_name, {key} AS key_id, count(*) AS n_rows, min(id) AS first_id
    FROM {source_table} ANTI JOIN {parent_table} USING ({key}) WHERE {key} IS NOT NULL GROUP BY {key}"""
    for source_table in ("comment_info", "user_song_relation")
    for key, parent_table in (("user_id", "user_info"), ("song_id", "song_info"))
)

COMMENT_LIKES_UPSERT = f"""WITH {DEDUPED_COMMENTS}, {LANDED_COMMENTS},
readings AS (
    SELECT * FROM sightings WHERE comment_id IS NOT NULL AND like_num IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY comment_id ORDER BY create_date DESC, arrival_seq DESC, position DESC) = 1
),
merged AS (
    SELECT comment_id, s.id, s.like_num AS old_like_num,
        r.create_date IS NOT NULL AND NOT coalesce(s.create_date > r.create_date, false) AS is_replaced,
        if(is_replaced, r.like_num, s.like_num) AS likes, if(is_replaced, r.create_date, s.create_date) AS read_at
    FROM comments s FULL JOIN readings r USING (comment_id) WHERE comment_id IS NOT NULL
)
SELECT comment_id, likes AS like_num, read_at, old_like_num,
    CASE WHEN id IS NULL THEN 'inserted' WHEN likes IS DISTINCT FROM old_like_num THEN 'updated'
         ELSE 'unchanged' END AS action
FROM merged"""

USER_PROFILE_HISTORY = f"""WITH {DEDUPED_USERS}, {LANDED_COMMENTS},
seen AS (
    SELECT *, row_number() OVER (ORDER BY is_landed, create_date, arrival_seq, position) AS turn,
        [user_name, user_type, vip_type, image_url] AS profile
    FROM (SELECT user_id, user_name, user_type, vip_type, image_url, create_date, false AS is_landed,
              0 AS arrival_seq, 0 AS position
          FROM users
          UNION ALL
          SELECT user_id, user_name, user_type::VARCHAR, vip_type::VARCHAR, image_url, create_date, true,
              arrival_seq, position
          FROM sightings WHERE user_id IS NOT NULL)
),
changes AS (SELECT * FROM seen QUALIFY profile IS DISTINCT FROM lag(profile) OVER (PARTITION BY user_id ORDER BY turn))
SELECT user_id, (row_number() OVER history)::INTEGER AS version, user_name, user_type, vip_type, image_url,
    create_date AS valid_from, lead(create_date) OVER history AS valid_to
FROM changes WINDOW history AS (PARTITION BY user_id ORDER BY turn)"""
