"""Brute-force DuckDB reference queries for the jobs that can be expressed in SQL."""

EXACT_NEIGHBOURS = """
WITH vectors AS (
    SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS vector
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INTEGER AS rank, vec_id, score
FROM (
    SELECT query.vec_id AS query_id, other.vec_id, list_inner_product(query.vector, other.vector)::BIGINT AS score
    FROM vectors query JOIN vectors other ON query.vec_id <> other.vec_id
    WHERE query.vec_id % 50 = 0
)
QUALIFY rank <= 5
"""

NEAR_DUPLICATES = r"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place, len(words) AS n_words FROM worded
),
shingles AS (
    SELECT DISTINCT doc_id, concat_ws(' ', word, lead(word, 1) OVER onward, lead(word, 2) OVER onward,
                                      lead(word, 3) OVER onward, lead(word, 4) OVER onward) AS shingle
    FROM placed
    WINDOW onward AS (PARTITION BY doc_id ORDER BY place)
    QUALIFY place <= greatest(n_words - 4, 1)
),
sizes AS (SELECT doc_id, count(*) AS size FROM shingles GROUP BY doc_id),
sized AS (FROM shingles JOIN sizes USING (doc_id)),
links AS (
    SELECT a.doc_id, b.doc_id AS other_id
    FROM sized a JOIN sized b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 75 * (a.size + b.size - count(*))
),
reachable AS (
    SELECT doc_id, doc_id AS origin FROM documents
    UNION
    SELECT other_id, origin FROM reachable JOIN links USING (doc_id)
)
SELECT doc_id, coalesce(any_value(size), 0) AS n_shingles, min(origin) AS component_id
FROM reachable LEFT JOIN sizes USING (doc_id)
GROUP BY doc_id
"""

URL_VERDICTS = """
WITH rules (verdict, rule_host, rule_path) AS (
    VALUES ('allow', 'org', '/'), ('block', 'example.org', '/es/'), ('block', 'example.org', '/en/1'),
           ('allow', 'com', '/fr/'), ('block', 'com', '/de/')
),
located AS (
    SELECT page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, host, path, rule_host || rule_path AS rule, coalesce(verdict, 'allow') AS verdict
FROM located LEFT JOIN rules ON ends_with('.' || host, '.' || rule_host) AND starts_with(path, rule_path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule_host || rule_path) DESC) = 1
"""

BENCHMARK_MATCHES = r"""
WITH texts AS (
    SELECT true AS is_item, item_id AS id, text FROM benchmark UNION ALL SELECT false, doc_id, text FROM documents
),
counts AS (
    SELECT is_item, id, term, count(*) AS tf FROM (
        SELECT is_item, id, unnest(regexp_extract_all(
            translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
        FROM texts)
    GROUP BY ALL
),
postings AS (
    SELECT id AS doc_id, term, tf, sum(tf) OVER (PARTITION BY id) AS length, count(*) OVER (PARTITION BY term) AS df
    FROM counts WHERE NOT is_item
),
corpus AS (SELECT count(DISTINCT doc_id) AS n_docs, sum(tf) AS n_terms FROM postings),
scores AS (
    SELECT item_id, doc_id, sum(
        floor(1000 * ln((2 * n_docs + 2) / (2 * df + 1)))::BIGINT
        * (1000000000 * tf // (1000 * tf + 8 * (10 + 90 * length * n_docs // n_terms))))::BIGINT AS score
    FROM (SELECT id AS item_id, term FROM counts WHERE is_item) JOIN postings USING (term), corpus
    GROUP BY ALL
)
SELECT item_id, (row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id))::INTEGER AS rank, doc_id, score
FROM scores WHERE score > 0
QUALIFY rank <= 10
"""
