"""DuckDB SQL equivalents of the jobs in :mod:`tunemill.plans.reports`."""

from tunemill.plans.inputs_sql import (
    CURRENT_SCORES,
    DEDUPED_COMMENTS,
    DEDUPED_SONGS,
    DEDUPED_USERS,
    LANDED_PLAY_LISTS,
    RATINGS,
)

_CREDITS = f"""{DEDUPED_SONGS},
credits AS (
    SELECT DISTINCT song_id, try_cast(entry AS BIGINT) AS artist_id
    FROM (SELECT song_id, unnest(string_split(artist_ids, ';')) AS entry FROM songs)
    WHERE regexp_full_match(entry, '[+-]?[0-9]+') AND artist_id IS NOT NULL
)"""

_LATEST_PLAY_LISTS = f"""{LANDED_PLAY_LISTS},
current_lists AS (
    SELECT * FROM play_lists WHERE list_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY list_id ORDER BY fetched_at DESC, arrival_seq DESC, position DESC) = 1
)"""

SONG_CHART = f"""WITH {CURRENT_SCORES}, {DEDUPED_SONGS},
totals AS (
    SELECT category, song_id, sum(score)::BIGINT AS total_score, count(*) AS n_listeners
    FROM current_scores WHERE score <> 0 GROUP BY ALL
)
SELECT category, (row_number() OVER (PARTITION BY category ORDER BY total_score DESC, song_id))::INTEGER AS place,
    song_id, song_name, artist_names, total_score, n_listeners
FROM totals LEFT JOIN songs USING (song_id) QUALIFY place <= 100"""

ARTIST_AUDIENCE = f"""WITH {RATINGS}, {_CREDITS}
SELECT artist_id, count(DISTINCT song_id) AS n_songs, count(DISTINCT user_id) AS n_listeners,
    coalesce(sum(score), 0)::BIGINT AS total_score
FROM credits LEFT JOIN ratings USING (song_id) GROUP BY artist_id"""

USER_TOP_ARTISTS = f"""WITH {RATINGS}, {_CREDITS}
SELECT user_id, (row_number() OVER (PARTITION BY user_id ORDER BY sum(score) DESC, artist_id))::INTEGER AS place,
    artist_id, sum(score)::BIGINT AS total_score, count(*) AS n_songs
FROM ratings JOIN credits USING (song_id) GROUP BY user_id, artist_id QUALIFY place <= 5"""

SONG_ENGAGEMENT = f"""WITH {RATINGS}, {DEDUPED_COMMENTS},
talk AS (
    SELECT song_id, count(*) AS n_comments, count(DISTINCT user_id) AS n_commenters, sum(like_num) AS likes,
        max(publish_time) AS last_comment
    FROM comments WHERE song_id IS NOT NULL GROUP BY song_id
),
listening AS (
    SELECT song_id, count(*) AS n_listeners, count(has_commented) AS n_both
    FROM ratings
    LEFT JOIN (SELECT DISTINCT song_id, user_id, true AS has_commented FROM comments) USING (song_id, user_id)
    GROUP BY song_id
)
SELECT song_id, coalesce(n_comments, 0) AS n_comments, coalesce(n_commenters, 0) AS n_commenters,
    coalesce(likes, 0)::BIGINT AS likes, last_comment,
    coalesce(n_listeners, 0) AS n_listeners, coalesce(n_both, 0) AS n_both
FROM talk FULL JOIN listening USING (song_id)"""

TOP_COMMENTS_PER_SONG = f"""WITH {DEDUPED_COMMENTS}, {DEDUPED_USERS}
SELECT song_id,
    (row_number() OVER (PARTITION BY song_id ORDER BY like_num DESC NULLS LAST, comments.id))::INTEGER AS place,
    comment_id, user_id, user_name, like_num, content
FROM comments LEFT JOIN users USING (user_id) WHERE song_id IS NOT NULL QUALIFY place <= 10"""

DAILY_COMMENT_ACTIVITY = f"""WITH {DEDUPED_COMMENTS},
dated AS (SELECT *, strftime(nullif(publish_time, TIMESTAMP '1970-01-01'), '%Y-%m-%d') AS day FROM comments)
SELECT coalesce(day, '') AS publish_day, count(*) AS n_comments, count(DISTINCT user_id) AS n_users,
    count(DISTINCT song_id) AS n_songs, count(DISTINCT user_id) FILTER (day = first_day) AS n_new_users
FROM (SELECT *, min(day) OVER (PARTITION BY user_id) AS first_day FROM dated) GROUP BY day"""

# Exact distinct counts, which the HyperLogLog sketches approximate.
DISTINCT_COMMENTERS = """SELECT ['song_month', 'song', 'month', 'all'][grouping(song_id, publish_month) + 1] AS level,
    song_id, publish_month, count(DISTINCT user_id) AS n_users
FROM (SELECT *, strftime(publish_time, '%Y-%m') AS publish_month FROM comment_info
      WHERE song_id IS NOT NULL AND user_id IS NOT NULL AND publish_time IS NOT NULL)
GROUP BY CUBE (song_id, publish_month) HAVING n_users > 0"""

# Sorted like counts per song, from which the approximate quantiles are drawn.
SORTED_LIKES = f"""WITH {DEDUPED_COMMENTS}
SELECT song_id, list(like_num ORDER BY like_num) AS likes
FROM comments WHERE song_id IS NOT NULL AND like_num IS NOT NULL GROUP BY song_id"""

PLAYLIST_TAG_STATS = f"""WITH {_LATEST_PLAY_LISTS}
SELECT tag, count(*) AS n_lists, sum(coalesce(list_play_count, 0))::BIGINT AS plays,
    sum(coalesce(list_followers_num, 0))::BIGINT AS followers,
    first(list_id ORDER BY coalesce(list_play_count, 0) DESC, list_id) AS top_list_id
FROM (SELECT *, unnest(list_distinct(list_tags)) AS tag FROM current_lists) GROUP BY tag"""

PLAYLIST_CREATOR_GROUPS = f"""WITH {_LATEST_PLAY_LISTS}
SELECT user_province AS province, user_gender AS gender, (year(user_birth) // 10 * 10)::INTEGER AS birth_decade,
    count(*) AS n_lists, sum(coalesce(list_play_count, 0))::BIGINT AS plays,
    sum(coalesce(list_song_num, 0))::BIGINT AS tracks
FROM current_lists GROUP BY ALL"""
