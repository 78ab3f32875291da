"""Timestamp helpers. All values are UTC ``timestamp_ntz``, so results do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z"


def _epoch() -> Column:
    return F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")


def null_if_epoch(time: Column) -> Column:
    """Replace the Unix epoch, the site's sentinel for an unknown timestamp, with null."""
    return F.nullif(time, _epoch())


def from_epoch_millis(millis: Column) -> Column:
    """Convert epoch milliseconds to a timestamp, flooring to seconds (negative values too); null for second 0."""
    return null_if_epoch(F.timestamp_add("SECOND", F.floor(millis / 1000), _epoch()))


def truncate_to_hour(time: Column) -> Column:
    """Truncate to the hour without ``date_trunc``, which would convert through the session time zone."""
    return F.timestamp_add(
        "HOUR", F.hour(time), time.cast("date").cast("timestamp_ntz")
    )


def time_text(time: Column) -> Column:
    """Format as ``YYYY-MM-DD HH:MM:SS``; null becomes an empty string."""
    return F.coalesce(F.substring_index(time.cast("string"), ".", 1), F.lit(""))


def date_text(time: Column) -> Column:
    """Format as ``YYYY-MM-DD``; null becomes an empty string."""
    return F.coalesce(time.cast("date").cast("string"), F.lit(""))


def month_text(time: Column) -> Column:
    """Format as ``YYYY-MM``; null stays null."""
    return F.substring_index(time.cast("date").cast("string"), "-", 2)


def from_time_text(text: Column) -> Column:
    """Parse a ``YYYY-MM-DD HH:MM:SS`` timestamp; null for any other input."""
    return F.when(text.rlike(_TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))
