"""String parsing and formatting helpers for the stored tables."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Delimiter for lists stored in a string column, and the placeholder for null ids in those lists.
LIST_SEPARATOR = ";"
UNKNOWN_ID = "None"

# The lookbehind ensures each interior whitespace run is tried only once, keeping matching linear on long strings.
_TRIM_PATTERN = r"\A\p{IsWhite_Space}++|(?<!\p{IsWhite_Space})\p{IsWhite_Space}++\z"
_ASCII_WHITESPACE = " \t\n\v\f\r"


def strip_space(text: Column) -> Column:
    """Strip leading and trailing Unicode whitespace; ``trim`` removes only spaces."""
    return F.regexp_replace(text, _TRIM_PATTERN, "")


def integer(text: Column) -> Column:
    """Parse an optional sign and ASCII digits as a 64-bit integer; null for any other input."""
    return F.when(text.rlike(r"\A[+-]?[0-9]+\z"), text.try_cast("bigint"))


def padded_integer(text: Column) -> Column:
    """Parse like :func:`integer`, ignoring surrounding ASCII whitespace."""
    return integer(F.btrim(text, F.lit(_ASCII_WHITESPACE)))


def join_texts(texts: Column) -> Column:
    """Join an array of strings into a delimited string; an empty array gives an empty string."""
    return F.array_join(texts, LIST_SEPARATOR)


def join_ids(ids: Column) -> Column:
    """Join an array of ids into a delimited string, writing nulls as ``UNKNOWN_ID`` to preserve positions."""
    return F.array_join(ids.cast("array<string>"), LIST_SEPARATOR, UNKNOWN_ID)


def split_list(text: Column) -> Column:
    """Split a delimited string into an array."""
    return F.split(text, LIST_SEPARATOR)


def gender_label(code: Column) -> Column:
    """Map the site's gender code to a label, or to an empty string if unspecified."""
    return F.when(code == 1, "male").when(code == 2, "female").otherwise("")
