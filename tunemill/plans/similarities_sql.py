"""DuckDB SQL equivalents of the jobs in :mod:`tunemill.plans.similarities`."""

from tunemill.plans.inputs_sql import CURRENT_SCORES, LANDED_RANKS, RATINGS

_PAIR_AGGREGATES = """count(*) AS n, sum((x - y) * (x - y)) AS d, 1 / (1 + sqrt(d)) AS closeness,
        sum(x) AS sx, sum(y) AS sy, sum(x * x) AS sxx, sum(y * y) AS syy, sum(x * y) AS sxy"""


def _pairs(entity_key: str, join_key: str, ratings_table: str = "ratings") -> str:
    """Build a self-join subquery that aggregates scores for each ordered pair of distinct users or songs."""
    return f"""(SELECT a, b, {_PAIR_AGGREGATES}
    FROM (SELECT p.{entity_key} AS a, q.{entity_key} AS b, p.score::BIGINT AS x, q.score::BIGINT AS y
          FROM {ratings_table} p JOIN {ratings_table} q ON p.{join_key} = q.{join_key} AND p.{entity_key} <> q.{entity_key})
    GROUP BY a, b)"""


def _nearest_neighbours_sql(entity_key: str, join_key: str) -> str:
    return f"""SELECT a AS {entity_key}, (row_number() OVER (PARTITION BY a ORDER BY d, n DESC, b))::INTEGER AS place,
    b AS neighbour_id, n AS n_shared, closeness AS similarity
FROM {_pairs(entity_key, join_key)} QUALIFY place <= 10"""


_USER_PAIRS = _pairs("user_id", "song_id")
_SONG_PAIRS = _pairs("song_id", "user_id")
_VARIANCE_PRODUCT = "(n * sxx - sx * sx)::DOUBLE * (n * syy - sy * sy)"
_CORRELATION = f"CASE WHEN {_VARIANCE_PRODUCT} > 0 THEN (n * sxy - sx * sy) / sqrt({_VARIANCE_PRODUCT}) ELSE 0 END"

USER_SIMILARITY_EUCLIDEAN = f"""WITH {RATINGS}
SELECT a AS user_a, b AS user_b, n AS n_shared, closeness AS similarity FROM {_USER_PAIRS} WHERE a < b"""

USER_SIMILARITY_PEARSON = f"""WITH {RATINGS}
SELECT a AS user_a, b AS user_b, n AS n_shared, {_CORRELATION} AS similarity FROM {_USER_PAIRS} WHERE a < b"""

USER_SIMILARITY_PEARSON_RAW = f"""WITH {RATINGS},
totals AS (SELECT user_id, sum(score), sum(score::BIGINT * score) FROM ratings GROUP BY user_id)
SELECT a AS user_a, b AS user_b, n AS n_shared, {_CORRELATION} AS similarity
FROM (SELECT a, b, n, sxy FROM {_USER_PAIRS} WHERE a < b)
JOIN totals of_a(a, sx, sxx) USING (a) JOIN totals of_b(b, sy, syy) USING (b)"""

USER_TASTE_DRIFT = f"""WITH {CURRENT_SCORES},
sides AS (
    SELECT user_id, max(score::BIGINT) FILTER (category = 'all_time') AS x,
        max(score::BIGINT) FILTER (category = 'last_week') AS y
    FROM current_scores WHERE score <> 0 AND category IN ('all_time', 'last_week') GROUP BY user_id, song_id
),
sums AS (SELECT user_id, {_PAIR_AGGREGATES} FROM sides WHERE x IS NOT NULL AND y IS NOT NULL GROUP BY user_id)
SELECT user_id, coalesce(n, 0) AS n_shared, coalesce(closeness, 0) AS euclidean, {_CORRELATION} AS pearson
FROM (SELECT DISTINCT user_id FROM sides) LEFT JOIN sums USING (user_id)"""

USER_NEAREST_NEIGHBOURS = (
    f"WITH {RATINGS} {_nearest_neighbours_sql('user_id', 'song_id')}"
)

SONG_NEAREST_NEIGHBOURS = (
    f"WITH {RATINGS} {_nearest_neighbours_sql('song_id', 'user_id')}"
)

SIMILAR_LISTENERS = f"""WITH {RATINGS},
sizes AS (SELECT user_id, count(*) FROM ratings GROUP BY user_id)
SELECT a AS user_a, b AS user_b, n AS n_shared, n / (size_a + size_b - n) AS jaccard
FROM {_USER_PAIRS} JOIN sizes of_a(a, size_a) USING (a) JOIN sizes of_b(b, size_b) USING (b)
WHERE a < b AND jaccard >= 0.5"""

SONG_COSINE = f"""WITH {RATINGS},
liked AS (SELECT * FROM ratings WHERE score > 0 QUALIFY count(*) OVER (PARTITION BY song_id) >= 5),
lengths AS (SELECT song_id, sqrt(sum(score::BIGINT * score)) FROM liked GROUP BY song_id)
SELECT a AS song_a, b AS song_b, round(sxy / (length_a * length_b), 10) AS cosine
FROM {_pairs("song_id", "user_id", "liked")}
JOIN lengths of_a(a, length_a) USING (a) JOIN lengths of_b(b, length_b) USING (b)
WHERE a < b AND cosine >= 0.5"""

_USER_BASED_RECOMMENDATIONS = f"""nearest AS ({_nearest_neighbours_sql("user_id", "song_id")}),
candidates AS (
    SELECT nearest.user_id, song_id, sum(similarity * score) / sum(similarity) AS predicted, count(*) AS support
    FROM nearest JOIN ratings ON ratings.user_id = neighbour_id GROUP BY ALL
)
SELECT user_id,
    (row_number() OVER (
        PARTITION BY user_id ORDER BY round(predicted, 6) DESC, support DESC, song_id))::INTEGER AS place,
    song_id, predicted, support
FROM candidates ANTI JOIN ratings USING (user_id, song_id) QUALIFY place <= 10"""

_SONG_BASED_RECOMMENDATIONS = f"""strongest AS (
    SELECT a, b, sxy FROM {_SONG_PAIRS} QUALIFY row_number() OVER (PARTITION BY a ORDER BY sxy DESC, b) <= 10
),
candidates AS (
    SELECT user_id, b AS song_id, sum(score * sxy)::BIGINT AS strength, count(*) AS support
    FROM ratings JOIN strongest ON a = ratings.song_id GROUP BY user_id, b
)
SELECT user_id, (row_number() OVER (PARTITION BY user_id ORDER BY strength DESC, song_id))::INTEGER AS place,
    song_id, strength, support
FROM candidates ANTI JOIN ratings USING (user_id, song_id) QUALIFY place <= 10"""

RECOMMEND_USER_BASED = f"WITH {RATINGS}, {_USER_BASED_RECOMMENDATIONS}"

RECOMMEND_SONG_BASED = f"WITH {RATINGS}, {_SONG_BASED_RECOMMENDATIONS}"

_TRAIN_TEST_SPLIT = """training AS (SELECT * FROM ratings WHERE (user_id::HUGEINT - song_id) % 5 <> 0),
held_out AS (SELECT * FROM ratings EXCEPT SELECT * FROM training)"""

RECOMMENDER_EVALUATION = f"""WITH {RATINGS}, {_TRAIN_TEST_SPLIT},
tested AS (SELECT user_id, count(*) AS n_held_out FROM held_out SEMI JOIN training USING (user_id) GROUP BY user_id),
lists AS (
    SELECT 'user_based' AS method, user_id, place, song_id FROM (WITH ratings AS (FROM training), {_USER_BASED_RECOMMENDATIONS})
    UNION ALL
    SELECT 'song_based', user_id, place, song_id FROM (WITH ratings AS (FROM training), {_SONG_BASED_RECOMMENDATIONS})
    UNION ALL
    SELECT 'popular', user_id, row_number() OVER (PARTITION BY user_id ORDER BY n DESC, song_id) AS place, song_id
    FROM (FROM tested, (SELECT song_id, count(*) AS n FROM training GROUP BY song_id))
    ANTI JOIN training USING (user_id, song_id) QUALIFY place <= 10
),
judged AS (FROM lists JOIN tested USING (user_id) LEFT JOIN held_out USING (user_id, song_id)),
per_user AS (
    SELECT method, count(*) AS hits, hits / n_held_out AS recall,
        sum(1 / log2(place + 1)) / list_sum([1 / log2(n + 2) FOR n IN range(least(n_held_out, 10))]) AS ndcg
    FROM judged WHERE score IS NOT NULL GROUP BY method, user_id, n_held_out
)
SELECT method, n_users, coalesce(sum(hits), 0)::BIGINT AS n_hits,
    (SELECT count(DISTINCT song_id) FROM judged WHERE judged.method = methods.method) AS n_songs,
    n_hits / 10 / nullif(n_users, 0) AS precision_at_10, coalesce(sum(recall), 0) / nullif(n_users, 0) AS recall_at_10,
    coalesce(sum(ndcg), 0) / nullif(n_users, 0) AS ndcg_at_10
FROM (SELECT unnest(['user_based', 'song_based', 'popular']) AS method, count(*) AS n_users FROM tested) methods
LEFT JOIN per_user USING (method) GROUP BY method, n_users"""

NEIGHBOUR_SCORE_PREDICTION = f"""WITH {RATINGS}, {_TRAIN_TEST_SPLIT},
means AS (SELECT user_id, avg(score) AS mean_score FROM training GROUP BY user_id),
weights AS (SELECT a, b, {_CORRELATION} AS w FROM {_pairs("user_id", "song_id", "training")} WHERE w > 0),
shifts AS (
    SELECT a AS user_id, song_id, sum(w * (score - mean_score)) / sum(w) AS shift, count(*) AS n_neighbours
    FROM weights JOIN training ON training.user_id = b JOIN means ON means.user_id = b GROUP BY a, song_id
)
SELECT user_id, song_id, score AS actual, mean_score + coalesce(shift, 0) AS predicted,
    coalesce(n_neighbours, 0) AS n_neighbours
FROM held_out LEFT JOIN means USING (user_id) LEFT JOIN shifts USING (user_id, song_id)"""

SIMILARITY_REFRESH = f"""WITH {RATINGS}, {LANDED_RANKS},
new_scores AS (
    SELECT * FROM (
        SELECT user_id, song_id, score, create_date FROM current_scores WHERE category = 'last_week'
        UNION ALL SELECT user_id, song_id, score, create_date FROM ranked
        WHERE song_id IS NOT NULL AND score IS NOT NULL)
    QUALIFY row_number() OVER (PARTITION BY user_id, song_id ORDER BY create_date DESC NULLS LAST, score DESC) = 1
),
new_ratings AS (SELECT * FROM new_scores WHERE score <> 0)
SELECT a AS user_a, b AS user_b,
    CASE WHEN earlier.d IS NULL THEN 'inserted' WHEN later.d IS NULL THEN 'deleted' ELSE 'updated' END AS action,
    coalesce(earlier.closeness, 0) AS old_similarity, coalesce(later.closeness, 0) AS new_similarity
FROM {_USER_PAIRS} earlier FULL JOIN {_pairs("user_id", "song_id", "new_ratings")} later USING (a, b)
WHERE a < b AND earlier.d IS DISTINCT FROM later.d"""
