"""DuckDB reference queries for :mod:`tunemill.plans.matrices`."""

from tunemill.plans.inputs_sql import (
    CURRENT_SCORES,
    DEDUPED_COMMENTS,
    LANDED_RANKS,
    RATINGS,
)

_CELLS_IN_ID_ORDER = f"""{RATINGS},
cells AS (
    SELECT *, dense_rank() OVER (ORDER BY user_id) - 1 AS row_ix, dense_rank() OVER (ORDER BY song_id) - 1 AS col_ix,
        count(DISTINCT user_id) OVER () AS n_rows, count(DISTINCT song_id) OVER () AS n_cols,
        count(*) OVER () AS n_cells
    FROM ratings
)"""

_INDEX_BY_APPEARANCE = """numbering AS (
    SELECT kind, entity_id, row_number() OVER (PARTITION BY kind ORDER BY min(id)) - 1 AS ix
    FROM (SELECT id, unnest(['user', 'song']) AS kind, unnest([user_id, song_id]) AS entity_id FROM user_song_relation
          WHERE category = 'last_week' AND user_id IS NOT NULL AND song_id IS NOT NULL AND score IS NOT NULL)
    GROUP BY kind, entity_id
)"""

RATING_TRIPLES_CSV = "SELECT DISTINCT user_id, song_id, score FROM user_song_relation WHERE category = 'last_week'"

RELATION_COMPACT = f"WITH {CURRENT_SCORES} SELECT * FROM current_scores"

ID_INDEX_JSON = f"""WITH {_CELLS_IN_ID_ORDER}
SELECT 'user' AS kind, user_id AS entity_id, row_ix AS ix FROM cells UNION SELECT 'song', song_id, col_ix FROM cells"""

RATING_MATRIX_BUILD = f"""WITH {RATINGS}, {_INDEX_BY_APPEARANCE},
filled AS (
    SELECT user_id, list(ix ORDER BY ix) AS song_ixs, list(score ORDER BY ix) AS scores, count(*) AS n
    FROM ratings JOIN numbering ON kind = 'song' AND entity_id = song_id GROUP BY user_id
)
SELECT ix AS user_ix, entity_id AS user_id, coalesce(song_ixs, []) AS song_ixs, coalesce(scores, []) AS scores,
    (sum(coalesce(n, 0)) OVER (ORDER BY ix) - coalesce(n, 0))::BIGINT AS row_start,
    (sum(coalesce(n, 0)) OVER (ORDER BY ix))::BIGINT AS row_end
FROM numbering LEFT JOIN filled ON entity_id = filled.user_id WHERE kind = 'user'"""

SONG_USER_MATRIX_BUILD = f"""WITH {CURRENT_SCORES}
SELECT song_id, user_id, dense_rank() OVER (ORDER BY song_id) - 1 AS song_ix,
    dense_rank() OVER (ORDER BY user_id) - 1 AS user_ix, score::DOUBLE AS score
FROM current_scores WHERE category = 'last_week'"""

MATRIX_RELOAD_TRIPLES = (
    f"WITH {_CELLS_IN_ID_ORDER} SELECT row_ix, col_ix, score, n_rows, n_cols FROM cells"
)

MATRIX_COORDINATE_TEXT = f"""WITH {_CELLS_IN_ID_ORDER}
SELECT row_ix, list(col_ix ORDER BY col_ix) AS col_ixs, list(score ORDER BY col_ix) AS scores, n_rows, n_cols, n_cells
FROM cells GROUP BY ALL"""

MATRIX_INDEX_EXTEND = f"""WITH {_INDEX_BY_APPEARANCE}, {LANDED_RANKS},
added AS (
    SELECT kind, entity_id, min([arrival_seq, position]) AS first_seen
    FROM (SELECT arrival_seq, position, unnest(['user', 'song']) AS kind, unnest([user_id, song_id]) AS entity_id
          FROM ranked WHERE song_id IS NOT NULL AND score IS NOT NULL)
    ANTI JOIN numbering USING (kind, entity_id) GROUP BY kind, entity_id
)
SELECT kind, entity_id, row_number() OVER (PARTITION BY kind ORDER BY ix NULLS LAST, first_seen) - 1 AS ix,
    first_seen IS NOT NULL AS is_new
FROM (SELECT * FROM numbering UNION ALL BY NAME SELECT * FROM added)"""

MATRIX_STATS = f"""WITH {CURRENT_SCORES}
SELECT category, count(DISTINCT user_id) AS n_users, count(DISTINCT song_id) AS n_songs, count(*) AS n_cells,
    n_cells / (n_users * n_songs) AS density, max(row_cells) AS max_row_cells, max(col_cells) AS max_col_cells
FROM (SELECT *, count(*) OVER (PARTITION BY category, user_id) AS row_cells,
          count(*) OVER (PARTITION BY category, song_id) AS col_cells
      FROM current_scores WHERE score <> 0)
GROUP BY category"""

USER_VECTOR_STATS = f"""WITH {RATINGS}
SELECT user_id, count(*) AS n_songs, sum(score)::BIGINT AS score_sum, sum(score::BIGINT * score)::BIGINT AS square_sum,
    score_sum / n_songs AS mean_score, sqrt(square_sum) AS norm
FROM ratings GROUP BY user_id"""

USER_GRAM_MATRIX = f"""WITH {RATINGS}
SELECT a.user_id AS user_a, b.user_id AS user_b, sum(a.score::BIGINT * b.score)::BIGINT AS product
FROM ratings a JOIN ratings b USING (song_id) GROUP BY ALL"""

LISTEN_COMMENT_PRODUCT = f"""WITH {RATINGS}, {DEDUPED_COMMENTS}
SELECT r.song_id AS listened_song, c.song_id AS commented_song, sum(score)::BIGINT AS product,
    count(DISTINCT user_id) AS n_users
FROM ratings r JOIN comments c USING (user_id) WHERE c.song_id IS NOT NULL GROUP BY ALL"""

SONG_TRANSITION_MATRIX = f"""WITH {RATINGS},
steps AS (
    SELECT user_id, song_id, score / sum(score) OVER (PARTITION BY song_id) AS to_listener,
        score / sum(score) OVER (PARTITION BY user_id) AS to_song
    FROM ratings WHERE score > 0
)
SELECT a.song_id AS from_song, b.song_id AS to_song, sum(a.to_listener * b.to_song) AS probability
FROM steps a JOIN steps b USING (user_id) GROUP BY a.song_id, b.song_id"""

RATING_MATRIX_CORE = f"""WITH RECURSIVE {RATINGS},
peeled AS (
    SELECT *, 0::BIGINT AS n_user_songs, 0::BIGINT AS n_song_users, false AS is_core FROM ratings
    UNION ALL
    SELECT *, min(least(n_user_songs, n_song_users)) OVER () >= 5
    FROM (SELECT user_id, song_id, score, count(*) OVER (PARTITION BY user_id) AS n_user_songs,
              count(*) OVER (PARTITION BY song_id) AS n_song_users
          FROM peeled WHERE NOT is_core)
    QUALIFY least(n_user_songs, n_song_users) >= 5
)
SELECT * EXCLUDE (is_core) FROM peeled WHERE is_core"""
