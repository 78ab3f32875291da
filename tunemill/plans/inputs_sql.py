"""DuckDB common table expressions (CTEs) shared by the jobs' SQL queries."""

CURRENT_SCORES = """current_scores AS (
    SELECT user_id, song_id, category, score, create_date,
           count(*) OVER (PARTITION BY user_id, song_id, category) AS n_rows
    FROM user_song_relation
    WHERE user_id IS NOT NULL AND song_id IS NOT NULL AND category IS NOT NULL AND score IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY user_id, song_id, category ORDER BY create_date DESC NULLS LAST, score DESC) = 1
)"""

RATINGS = f"""{CURRENT_SCORES},
ratings AS (SELECT user_id, song_id, score FROM current_scores WHERE category = 'last_week' AND score <> 0)"""

DEDUPED_COMMENTS = """comments AS (
    SELECT * FROM comment_info QUALIFY comment_id IS NULL OR id = min(id) OVER (PARTITION BY comment_id)
)"""

DEDUPED_USERS = """users AS (
    SELECT * FROM user_info WHERE user_id IS NOT NULL QUALIFY id = min(id) OVER (PARTITION BY user_id)
)"""

DEDUPED_SONGS = """songs AS (
    SELECT * FROM song_info WHERE song_id IS NOT NULL QUALIFY id = min(id) OVER (PARTITION BY song_id)
)"""


def json_integer(json_expr: str, path: str, sql_type: str = "BIGINT") -> str:
    """Build SQL that extracts the integer at a JSON path, or null for any other type."""
    is_integer = f"json_type({json_expr}, '$.{path}') IN ('BIGINT', 'UBIGINT')"
    return f"CASE WHEN {is_integer} THEN try_cast(({json_expr} ->> '$.{path}') AS {sql_type}) END"


def json_text(json_expr: str, path: str) -> str:
    """Build SQL that extracts the string at a JSON path, or null for any other type."""
    return f"CASE WHEN json_type({json_expr}, '$.{path}') = 'VARCHAR' THEN ({json_expr} ->> '$.{path}') END"


def json_timestamp(path: str) -> str:
    """Build SQL that parses the epoch milliseconds at a path of ``e``, floored to seconds. Second 0 becomes null."""
    return f"make_timestamp(nullif(floor(({json_integer('e', path)}) / 1000)::BIGINT, 0) * 1000000)"


def time_text(timestamp_expr: str) -> str:
    """Build SQL that formats a timestamp as a string. Null becomes an empty string."""
    return f"coalesce(strftime({timestamp_expr}, '%Y-%m-%d %H:%M:%S'), '')"


def _fields_valid_sql(field_types: dict[str, str], json_expr: str = "e") -> str:
    """Build a SQL predicate that validates a JSON object's fields. A type ending in ``!`` marks a required field."""
    checks = [f"json_type({json_expr}) = 'OBJECT'"]
    for path, expected_type in field_types.items():
        actual_type = f"coalesce(json_type({json_expr}, '$.{path}'), 'NULL')"
        if expected_type == "TIME!":
            checks.append(
                f"({json_integer(json_expr, path)}) BETWEEN -62135596800000 AND 253402300799999"
            )
        elif expected_type.endswith("!"):
            checks.append(f"{actual_type} = '{expected_type[:-1]}'")
        elif expected_type == "VARCHAR":
            checks.append(f"{actual_type} IN ('NULL', 'VARCHAR')")
        else:
            checks.append(
                f"({actual_type} = 'NULL' OR ({json_integer(json_expr, path, expected_type)}) IS NOT NULL)"
            )
    return f"coalesce({' AND '.join(checks)}, false)"


def _all_elements_sql(path: str, predicate: str) -> str:
    return f"len(list_filter(json_extract(e, '$.{path}[*]'), lambda item: NOT coalesce({predicate}, false))) = 0"


_IS_VALID_COMMENT = _fields_valid_sql(
    {
        "commentId": "BIGINT",
        "likedCount": "BIGINT",
        "time": "TIME!",
        "content": "VARCHAR",
        "user": "OBJECT!",
        "user.userId": "BIGINT",
        "user.nickname": "VARCHAR",
        "user.vipType": "INTEGER",
        "user.userType": "INTEGER",
        "user.avatarUrl": "VARCHAR",
    }
)
_SONG_FIELDS = {
    "score": "INTEGER",
    "song": "OBJECT!",
    "song.id": "BIGINT",
    "song.name": "VARCHAR",
    "song.ar": "ARRAY!",
    "song.al": "OBJECT!",
    "song.al.id": "BIGINT",
    "song.al.name": "VARCHAR",
}
_IS_VALID_SONG = (
    _fields_valid_sql(_SONG_FIELDS)
    + " AND "
    + _all_elements_sql(
        "song.ar", _fields_valid_sql({"id": "BIGINT", "name": "VARCHAR!"}, "item")
    )
)
_PLAY_LIST_FIELDS = {
    "id": "BIGINT",
    "name": "VARCHAR",
    "playCount": "BIGINT",
    "tags": "ARRAY!",
    "trackCount": "BIGINT",
    "subscribedCount": "BIGINT",
    "subscribers": "ARRAY!",
    "createTime": "TIME!",
    "commentThreadId": "VARCHAR",
    "creator": "OBJECT!",
    "creator.birthday": "TIME!",
    "creator.city": "INTEGER",
    "creator.province": "INTEGER",
    "creator.gender": "INTEGER",
    "creator.description": "VARCHAR",
    "creator.signature": "VARCHAR!",
}
_IS_VALID_PLAY_LIST = " AND ".join(
    [
        _fields_valid_sql(_PLAY_LIST_FIELDS),
        *(
            _all_elements_sql(path, "json_type(item) = 'VARCHAR'")
            for path in ("tags", "subscribers")
        ),
    ]
)


def _build_triage_ctes(
    kind: str,
    array_field: str,
    is_valid_sql: str,
    can_be_denied: bool,
    require_all_valid: bool,
    paginated: bool,
) -> str:
    """Build the CTEs ``<kind>_elements``, ``<kind>_triage`` and ``<kind>_usable`` (the loadable elements)."""
    return f"""{kind}_documents AS (
    SELECT DISTINCT *, CASE WHEN json_valid(body) THEN body END AS doc FROM {kind}_responses
),
{kind}_elements AS MATERIALIZED (
    SELECT *, coalesce({is_valid_sql}, false) AS is_sound FROM (
        SELECT arrival_seq, (generate_subscripts(items, 1) - 1)::INTEGER AS position, unnest(items) AS e
        FROM (SELECT arrival_seq, json_extract(doc, '$.{array_field}[*]') AS items FROM {kind}_documents))
),
{kind}_triage AS MATERIALIZED (
    SELECT d.*, {json_integer("doc", "total")} AS total,
        coalesce(c.n_sound, 0)::INTEGER AS n_sound, coalesce(c.n_bad, 0)::INTEGER AS n_bad,
        CASE WHEN status = 404 THEN 'not_found'
             WHEN {can_be_denied} AND contains(body, '无权限访问') THEN 'denied'
             WHEN status IS DISTINCT FROM 200 THEN 'http_error'
             WHEN coalesce(body, '') = '' THEN 'empty'
             WHEN doc IS NULL THEN 'bad_json'
             WHEN json_type(doc) <> 'OBJECT' THEN 'not_object'
             WHEN json_type(doc, '$.code') IS NULL THEN 'missing_code'
             WHEN try_cast((doc -> '$.code')::VARCHAR AS DOUBLE) IS DISTINCT FROM 200 THEN 'wrong_code'
             WHEN json_type(doc, '$.{array_field}') IS DISTINCT FROM 'ARRAY' THEN 'missing_array'
             WHEN {require_all_valid} AND c.n_bad > 0 THEN 'bad_element'
             WHEN {paginated} AND total IS NULL THEN 'missing_total'
             ELSE 'ok' END AS reason,
        CASE WHEN reason = 'ok' THEN 'parse'
             WHEN reason = 'not_found' THEN 'drop'
             WHEN reason = 'denied' THEN 'denied'
             WHEN reason IN ('empty', 'bad_json', 'wrong_code') THEN 'reject'
             ELSE 'retry' END AS route
    FROM {kind}_documents d LEFT JOIN (
        SELECT arrival_seq, count(*) FILTER (is_sound) AS n_sound, count(*) FILTER (NOT is_sound) AS n_bad
        FROM {kind}_elements GROUP BY arrival_seq) c USING (arrival_seq)
),
{kind}_usable AS MATERIALIZED (
    SELECT t.* EXCLUDE (body, doc), position, e FROM {kind}_triage t JOIN {kind}_elements USING (arrival_seq)
    WHERE reason = 'ok' AND is_sound
)"""


LANDED_COMMENTS = f"""{_build_triage_ctes("comment", "comments", _IS_VALID_COMMENT, False, True, True)},
sightings AS (
    SELECT arrival_seq, position, uri, page, song_id, total,
        try_cast(e ->> '$.commentId' AS BIGINT) AS comment_id, try_cast(e ->> '$.user.userId' AS BIGINT) AS user_id,
        e ->> '$.user.nickname' AS user_name, try_cast(e ->> '$.user.vipType' AS INTEGER) AS vip_type,
        try_cast(e ->> '$.user.userType' AS INTEGER) AS user_type, e ->> '$.user.avatarUrl' AS image_url,
        try_cast(e ->> '$.likedCount' AS BIGINT) AS like_num, {json_timestamp("time")} AS publish_time,
        e ->> '$.content' AS content, fetched_at AS create_date
    FROM comment_usable
)"""

_SONG_COLUMNS = """try_cast(e ->> '$.score' AS INTEGER) AS score, try_cast(e ->> '$.song.id' AS BIGINT) AS song_id,
        e ->> '$.song.name' AS song_name,
        coalesce(array_to_string(
            list_transform(json_extract_string(e, '$.song.ar[*]'), lambda a: coalesce(a ->> '$.id', 'None')),
            ';'), '') AS artist_ids,
        coalesce(array_to_string(json_extract_string(e, '$.song.ar[*].name'), ';'), '') AS artist_names,
        try_cast(e ->> '$.song.al.id' AS BIGINT) AS album_id, e ->> '$.song.al.name' AS album_name"""

LANDED_RANKS = f"""{_build_triage_ctes("rank", "allData", _IS_VALID_SONG, True, False, False)},
ranked AS (SELECT arrival_seq, position, user_id, {_SONG_COLUMNS}, fetched_at AS create_date FROM rank_usable),
ranked_twice AS (SELECT *, unnest(['all_time', 'last_week']) AS category FROM ranked)"""

LANDED_WEEKLY_RANKS = f"""{LANDED_RANKS},
weekly_usable AS MATERIALIZED (
    SELECT * FROM (
        SELECT arrival_seq, user_id, (generate_subscripts(items, 1) - 1)::INTEGER AS position, unnest(items) AS e
        FROM (SELECT *, json_extract(doc, '$.weekData[*]') AS items FROM rank_triage WHERE reason = 'ok'))
    WHERE {_IS_VALID_SONG}
),
weekly AS (SELECT arrival_seq, position, user_id, {_SONG_COLUMNS} FROM weekly_usable)"""

LANDED_PLAY_LISTS = f"""{_build_triage_ctes("playlist", "playlist", _IS_VALID_PLAY_LIST, True, True, False)},
play_lists AS (
    SELECT arrival_seq, position, user_id, {json_timestamp("creator.birthday")} AS user_birth,
        try_cast(e ->> '$.creator.city' AS INTEGER) AS user_city, e ->> '$.creator.description' AS user_desc,
        try_cast(e ->> '$.creator.province' AS INTEGER) AS user_province, e ->> '$.creator.signature' AS user_sign,
        CASE (e ->> '$.creator.gender') WHEN '1' THEN 'male' WHEN '2' THEN 'female' ELSE '' END AS user_gender,
        try_cast(e ->> '$.id' AS BIGINT) AS list_id, e ->> '$.name' AS list_name,
        try_cast(e ->> '$.playCount' AS BIGINT) AS list_play_count, json_extract_string(e, '$.tags[*]') AS list_tags,
        try_cast(e ->> '$.trackCount' AS BIGINT) AS list_song_num,
        try_cast(e ->> '$.subscribedCount' AS BIGINT) AS list_followers_num,
        json_extract_string(e, '$.subscribers[*]') AS list_followers, {json_timestamp("createTime")} AS list_create_time,
        e ->> '$.commentThreadId' AS comment_thread_id, fetched_at
    FROM playlist_usable
)"""
