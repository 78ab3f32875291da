"""DuckDB reference queries for :mod:`tunemill.plans.matching`, using brute-force pairwise comparison."""

from tunemill.plans.inputs_sql import DEDUPED_SONGS, DEDUPED_USERS, LANDED_RANKS


def _edit_distance_subquery(pairs_table: str, max_edits: int) -> str:
    """Build a subquery that prefilters candidate pairs and adds the edit ``distance`` of ``name_a`` and ``name_b``.

    DuckDB measures edit distance in bytes, so each code point in a pair is first mapped to one ASCII character.
    The result is exact for pairs with up to 127 distinct code points.
    """
    encode_template = "list_transform(string_split({}, ''), lambda c: chr(list_position(alphabet, c)))"
    encoded_names = (
        f"coalesce(array_to_string({encode_template.format(name)}, ''), '')"
        for name in ("name_a", "name_b")
    )
    return f"""(SELECT * EXCLUDE (alphabet), levenshtein({", ".join(encoded_names)})::INTEGER AS distance
    FROM (SELECT *, list_distinct(string_split(name_a || name_b, '')) AS alphabet FROM {pairs_table}
          WHERE abs(length(name_a) - length(name_b)) <= {max_edits}
              AND levenshtein(name_a, name_b) <= {4 * max_edits}))"""


_WITHIN_RELATIVE_TOLERANCE = "3 * distance <= greatest(length(name_a), length(name_b))"

_SONG_MATCHES = f"""{DEDUPED_SONGS},
pairs AS (
    SELECT a.song_id AS song_a, b.song_id AS song_b, a.song_name AS name_a, b.song_name AS name_b
    FROM songs a JOIN songs b ON a.artist_ids = b.artist_ids AND a.song_id < b.song_id
    WHERE a.artist_ids <> '' AND a.song_name <> '' AND b.song_name <> ''
),
matches AS (SELECT * FROM {_edit_distance_subquery("pairs", 3)} WHERE distance <= 3 AND {_WITHIN_RELATIVE_TOLERANCE})"""

SONG_NAME_MATCHES = f"WITH {_SONG_MATCHES} SELECT * FROM matches"

SONG_DUPLICATE_GROUPS = f"""WITH RECURSIVE {_SONG_MATCHES},
links AS (SELECT song_a AS here, song_b AS there FROM matches UNION ALL SELECT song_b, song_a FROM matches),
reach(song_id, reached) AS (
    SELECT song_id, song_id FROM songs UNION SELECT song_id, there FROM reach JOIN links ON here = reached
)
SELECT song_id, min(reached) AS canonical_id, count(*) AS group_size FROM reach GROUP BY song_id"""

USER_NAME_LOOKALIKES = f"""WITH {DEDUPED_USERS},
counted AS (SELECT user_name, count(*) AS n_users FROM users WHERE length(user_name) >= 5 GROUP BY user_name),
pairs AS (SELECT * FROM counted a(name_a, users_a) JOIN counted b(name_b, users_b) ON name_a < name_b)
SELECT name_a, name_b, users_a, users_b FROM {_edit_distance_subquery("pairs", 1)} WHERE distance = 1"""

NEW_ARTIST_MATCHES = f"""WITH {LANDED_RANKS},
known AS (
    SELECT DISTINCT try_cast(entry AS BIGINT) AS known_id, name_b
    FROM (SELECT unnest(string_split(artist_ids, ';')) AS entry, unnest(string_split(artist_names, ';')) AS name_b
          FROM song_info WHERE len(string_split(artist_ids, ';')) = len(string_split(artist_names, ';')))
    WHERE regexp_full_match(entry, '[+-]?[0-9]+') AND known_id IS NOT NULL
),
newcomers AS (
    SELECT DISTINCT try_cast(artist ->> '$.id' AS BIGINT) AS artist_id, artist ->> '$.name' AS name_a
    FROM (SELECT unnest(json_extract(e, '$.song.ar[*]')) AS artist FROM rank_usable)
    WHERE name_a <> '' AND artist_id IS NOT NULL AND artist_id NOT IN (SELECT known_id FROM known)
),
pairs AS (SELECT * FROM newcomers JOIN known ON abs(length(name_a) - length(name_b)) <= 2),
nearest AS (
    SELECT * FROM {_edit_distance_subquery("pairs", 2)} WHERE distance <= 2 AND {_WITHIN_RELATIVE_TOLERANCE}
    QUALIFY row_number() OVER (PARTITION BY artist_id, name_a ORDER BY distance, known_id) = 1
)
SELECT artist_id, name_a AS artist_name, known_id, distance
FROM newcomers LEFT JOIN nearest USING (artist_id, name_a)"""
