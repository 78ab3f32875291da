"""Flatten usable responses and queued result messages into records."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tunemill.functions import strict_json
from tunemill.functions.text import gender_label, join_ids, join_texts, strip_space
from tunemill.functions.times import from_epoch_millis, from_time_text
from tunemill.operators.skew import ensure_parallelism
from tunemill.sources import schemas


def explode_elements(batches: DataFrame) -> DataFrame:
    """Explode ``elements`` into one row per ``position``, with its ``element`` and an ``is_sound`` validity flag.

    A batch without elements keeps one row with a null position. The functions below accept exploded or nested batches.
    """
    # The outer explode also stops Spark from inferring a size filter that would recompute the array.
    exploded = batches.select(
        "*", F.posexplode_outer("elements").alias("position", "element")
    )
    return exploded.drop("elements").withColumn(
        "is_sound", F.col("element").isNotNull()
    )


def _explode_valid_elements(batches: DataFrame) -> DataFrame:
    return (
        explode_elements(batches) if "elements" in batches.columns else batches
    ).filter("is_sound")


def extract_comments(pages: DataFrame) -> DataFrame:
    """Return one row per comment on a usable page, with its author and the page's key columns."""
    comment = F.col("element")
    author = F.col("element.user")
    return _explode_valid_elements(pages).select(
        "arrival_seq",
        "position",
        "uri",
        "page",
        "song_id",
        "total",
        comment["commentId"].alias("comment_id"),
        author["userId"].alias("user_id"),
        author["nickname"].alias("user_name"),
        author["vipType"].alias("vip_type"),
        author["userType"].alias("user_type"),
        author["avatarUrl"].alias("image_url"),
        comment["likedCount"].alias("like_num"),
        from_epoch_millis(comment["time"]).alias("publish_time"),
        comment["content"].alias("content"),
        F.col("fetched_at").alias("create_date"),
    )


def cast_type_codes_to_string(user_records: DataFrame) -> DataFrame:
    """Cast ``user_type`` and ``vip_type`` to strings to match the user table schema."""
    return user_records.withColumns(
        {name: F.col(name).cast("string") for name in ("user_type", "vip_type")}
    )


def extract_ranked_songs(
    rank_responses: DataFrame, *passthrough_cols: str
) -> DataFrame:
    """Return one row per valid element of a usable listening rank response; ``artists`` remains an array."""
    song = F.col("element.song")
    return _explode_valid_elements(rank_responses).select(
        "arrival_seq",
        *passthrough_cols,
        "position",
        "user_id",
        "element.score",
        song["id"].alias("song_id"),
        song["name"].alias("song_name"),
        join_ids(song["ar"]["id"]).alias("artist_ids"),
        join_texts(song["ar"]["name"]).alias("artist_names"),
        song["al"]["id"].alias("album_id"),
        song["al"]["name"].alias("album_name"),
        song["ar"].alias("artists"),
        F.col("fetched_at").alias("create_date"),
    )


def extract_ranked_songs_by_category(
    rank_responses: DataFrame, weekly_list: str | None = None
) -> DataFrame:
    """Return the ranked songs for each category, with ``copy`` 0 for all time and 1 for last week.

    The user-song table stores the all-time list under both categories. Pass a column name as ``weekly_list``
    to read last week's songs from that column instead.
    """
    categories = F.posexplode(F.lit(list(schemas.CATEGORIES))).alias("copy", "category")
    if weekly_list is None:
        return extract_ranked_songs(rank_responses).select("*", categories)
    elements = F.when(
        F.col("category") == schemas.LAST_WEEK, F.col(weekly_list)
    ).otherwise(F.col("elements"))
    return extract_ranked_songs(
        rank_responses.select("*", categories).withColumn("elements", elements),
        "copy",
        "category",
    )


def extract_play_lists(responses: DataFrame) -> DataFrame:
    """Return one row per play list in a usable response, with its creator's profile; list fields remain arrays."""
    play_list = F.col("element")
    creator = F.col("element.creator")
    return _explode_valid_elements(responses).select(
        "arrival_seq",
        "position",
        "user_id",
        from_epoch_millis(creator["birthday"]).alias("user_birth"),
        creator["city"].alias("user_city"),
        creator["description"].alias("user_desc"),
        creator["province"].alias("user_province"),
        strip_space(creator["signature"]).alias("user_sign"),
        gender_label(creator["gender"]).alias("user_gender"),
        play_list["id"].alias("list_id"),
        play_list["name"].alias("list_name"),
        play_list["playCount"].alias("list_play_count"),
        play_list["tags"].alias("list_tags"),
        play_list["trackCount"].alias("list_song_num"),
        play_list["subscribedCount"].alias("list_followers_num"),
        play_list["subscribers"].alias("list_followers"),
        from_epoch_millis(play_list["createTime"]).alias("list_create_time"),
        play_list["commentThreadId"].alias("comment_thread_id"),
        "fetched_at",
    )


@dataclass(frozen=True)
class ResultListSpec:
    """Parsing configuration for the messages in one result queue."""

    name: str
    envelope: StructType
    array: str
    element: StructType
    time_fields: tuple[str, ...]


COMMENT_RESULTS = ResultListSpec(
    "comment_results",
    schemas.COMMENT_BATCH_SCHEMA,
    "comments",
    schemas.COMMENT_RESULT_SCHEMA,
    ("publish_time", "create_date"),
)
SONG_RESULTS = ResultListSpec(
    "song_results",
    schemas.SONG_BATCH_SCHEMA,
    "songs",
    schemas.SONG_RESULT_SCHEMA,
    ("create_date",),
)

# Maps message field names to table column names where they differ.
_COLUMN_RENAMES = {
    "cate": "category",
    "artist_id": "artist_ids",
    "artist_name": "artist_names",
}


def _parse_messages(queue_items: DataFrame, spec: ResultListSpec) -> DataFrame:
    messages = ensure_parallelism(queue_items.filter(F.col("queue_name") == spec.name))
    renamed = messages.select(
        F.col("queue_name").alias("source"),
        F.col("item_seq").alias("arrival_seq"),
        "message",
    )
    return strict_json.with_document(renamed, F.col("message"))


def _message_entries(spec: ResultListSpec) -> Column:
    return strict_json.entries(F.col("document"), F.col("message"), spec.array)


def parse_result_records(queue_items: DataFrame, spec: ResultListSpec) -> DataFrame:
    """Return one row per JSON object in each well-formed message, using the table's column names and types."""
    batches = _parse_messages(queue_items, spec).select(
        "source",
        "arrival_seq",
        *strict_json.extract_scalar_fields(
            F.col("document"), F.col("message"), spec.envelope
        ),
        _message_entries(spec).alias("elements"),
    )
    value = F.col("element.value")
    raw_json = F.col("element.json")
    objects = _explode_valid_elements(batches).filter(strict_json.is_object(value))
    records = objects.select(
        "*", *strict_json.extract_scalar_fields(value, raw_json, spec.element)
    )
    timestamp_cols = {name: from_time_text(F.col(name)) for name in spec.time_fields}
    return (
        records.drop("element", "is_sound")
        .withColumns(timestamp_cols)
        .withColumnsRenamed(_COLUMN_RENAMES)
    )


def find_malformed_messages(queue_items: DataFrame, spec: ResultListSpec) -> DataFrame:
    """Return the messages in a result queue that cannot be parsed as a batch, with the reason."""
    document = F.col("document")
    reason = (
        F.when(document.isNull(), "bad_json")
        .when(~strict_json.is_object(document), "not_object")
        .when(_message_entries(spec).isNull(), "missing_array")
    )
    classified = _parse_messages(queue_items, spec).select(
        "source", "arrival_seq", reason.alias("reason"), "message"
    )
    return classified.filter(F.col("reason").isNotNull())
