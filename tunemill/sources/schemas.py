"""Explicit schemas for the tables and their JSON payloads. Schema inference is never used."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql.types import (
    ArrayType,
    DataType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

# Columns of the four stored tables, excluding each table's leading surrogate key ``id``.
STORED_COLUMNS = {
    "comment_info": {
        "uri": "string",
        "page": "int",
        "song_id": "bigint",
        "comment_id": "bigint",
        "user_id": "bigint",
        "like_num": "bigint",
        "content": "string",
        "publish_time": "timestamp_ntz",
        "create_date": "timestamp_ntz",
    },
    "user_info": {
        "user_id": "bigint",
        "user_name": "string",
        "user_type": "string",
        "vip_type": "string",
        "image_url": "string",
        "create_date": "timestamp_ntz",
    },
    "user_song_relation": {
        "user_id": "bigint",
        "song_id": "bigint",
        "category": "string",
        "score": "int",
        "create_date": "timestamp_ntz",
    },
    "song_info": {
        "song_id": "bigint",
        "song_name": "string",
        "artist_ids": "string",
        "artist_names": "string",
        "album_id": "bigint",
        "album_name": "string",
        "create_date": "timestamp_ntz",
    },
}

# The deduplication key of each table. ``user_song_relation`` is append-only and has none.
NATURAL_KEYS = {
    "comment_info": "comment_id",
    "user_info": "user_id",
    "song_info": "song_id",
}

ALL_TIME = "all_time"
LAST_WEEK = "last_week"
CATEGORIES = (ALL_TIME, LAST_WEEK)

QUEUE_NAMES = ("comment_jobs", "comment_results", "user_jobs", "song_results")

_LANDING_COLUMNS = {"arrival_seq": "bigint", "fetched_at": "timestamp_ntz"}
_RESPONSE_COLUMNS = {"status": "int", "body": "string"}

INPUT_TABLES = {
    **{name: {"id": "bigint", **columns} for name, columns in STORED_COLUMNS.items()},
    "comment_responses": {
        **_LANDING_COLUMNS,
        "song_id": "bigint",
        "page": "int",
        "uri": "string",
        **_RESPONSE_COLUMNS,
    },
    "rank_responses": {**_LANDING_COLUMNS, "user_id": "bigint", **_RESPONSE_COLUMNS},
    "playlist_responses": {
        **_LANDING_COLUMNS,
        "user_id": "bigint",
        **_RESPONSE_COLUMNS,
    },
    "queue_items": {"item_seq": "bigint", "queue_name": "string", "message": "string"},
}


def to_ddl(columns: Mapping[str, str]) -> str:
    """Format column names and types as a DDL schema string."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in columns.items())


# First and last millisecond of the years 1 to 9999.
_EPOCH_MILLIS_RANGE = (-62_135_596_800_000, 253_402_300_799_999)

_TEXT = StringType()
_INT = IntegerType()
_BIGINT = LongType()


def _build_struct(
    *required_fields: StructField, **optional_fields: DataType
) -> StructType:
    return StructType(
        [
            *required_fields,
            *(
                StructField(name, data_type)
                for name, data_type in optional_fields.items()
            ),
        ]
    )


def _required_field(name: str, data_type: DataType) -> StructField:
    return StructField(name, data_type, nullable=False)


def _epoch_millis_field(name: str) -> StructField:
    return StructField(
        name, _BIGINT, nullable=False, metadata={"range": _EPOCH_MILLIS_RANGE}
    )


# Schemas of the array elements in API responses, using the API's field names.
_AUTHOR_SCHEMA = _build_struct(
    userId=_BIGINT, nickname=_TEXT, vipType=_INT, userType=_INT, avatarUrl=_TEXT
)
COMMENT_SCHEMA = _build_struct(
    _required_field("user", _AUTHOR_SCHEMA),
    _epoch_millis_field("time"),
    commentId=_BIGINT,
    likedCount=_BIGINT,
    content=_TEXT,
)

_ARTIST_SCHEMA = _build_struct(_required_field("name", _TEXT), id=_BIGINT)
_ALBUM_SCHEMA = _build_struct(id=_BIGINT, name=_TEXT)
_SONG_SCHEMA = _build_struct(
    _required_field("ar", ArrayType(_ARTIST_SCHEMA)),
    _required_field("al", _ALBUM_SCHEMA),
    id=_BIGINT,
    name=_TEXT,
)
RANKED_SONG_SCHEMA = _build_struct(_required_field("song", _SONG_SCHEMA), score=_INT)

_CREATOR_SCHEMA = _build_struct(
    _epoch_millis_field("birthday"),
    _required_field("signature", _TEXT),
    city=_INT,
    province=_INT,
    gender=_INT,
    description=_TEXT,
)
PLAY_LIST_SCHEMA = _build_struct(
    _required_field("creator", _CREATOR_SCHEMA),
    _required_field("tags", ArrayType(_TEXT)),
    _required_field("subscribers", ArrayType(_TEXT)),
    _epoch_millis_field("createTime"),
    id=_BIGINT,
    name=_TEXT,
    playCount=_BIGINT,
    trackCount=_BIGINT,
    subscribedCount=_BIGINT,
    commentThreadId=_TEXT,
)

# Schemas of the queue messages, and of the array elements in the two result queues.
COMMENT_JOB_SCHEMA = _build_struct(song_id=_BIGINT, page=_INT)
COMMENT_BATCH_SCHEMA = _build_struct(song_id=_BIGINT, page=_INT, uri=_TEXT)
COMMENT_RESULT_SCHEMA = _build_struct(
    comment_id=_BIGINT,
    user_id=_BIGINT,
    user_name=_TEXT,
    vip_type=_BIGINT,
    user_type=_BIGINT,
    image_url=_TEXT,
    like_num=_BIGINT,
    publish_time=_TEXT,
    content=_TEXT,
    create_date=_TEXT,
)
SONG_BATCH_SCHEMA = _build_struct(user_id=_BIGINT)
SONG_RESULT_SCHEMA = _build_struct(
    cate=_TEXT,
    score=_INT,
    song_name=_TEXT,
    song_id=_BIGINT,
    artist_id=_TEXT,
    artist_name=_TEXT,
    album_id=_BIGINT,
    album_name=_TEXT,
    create_date=_TEXT,
)
