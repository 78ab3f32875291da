"""Column helpers that keep an operator's intermediate columns from colliding with the caller's."""

from __future__ import annotations

from collections.abc import Callable
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A word is a run of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once per row even if ``body`` uses it repeatedly or in a loop."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def sanitized_text() -> Column:
    """Return ``text`` made safe for Python UDFs: null becomes an empty string and invalid UTF-8 becomes U+FFFD."""
    return F.make_valid_utf8(F.coalesce("text", F.lit("")))


def document_key(*extra_cols: str) -> Column:
    """Build a non-null join key that distinguishes documents even if their ids are null or duplicated."""
    return F.struct(
        F.col("doc_id").isNull().alias("no_id"),
        "doc_id",
        F.xxhash64("text", *extra_cols).alias("content"),
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it does not collide with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name.lower() in existing_names:
        name += "_"
    return name


def left_join_columns(df: DataFrame, key: Column, lookup_df: DataFrame) -> DataFrame:
    """Left join the narrow ``lookup_df`` to ``df``, matching its first column to ``key``; unmatched rows get nulls.

    The added columns replace any of the same name. The wide rows of ``df`` are shuffled once and never sorted.
    """
    key_col = unique_column_name(df, "join_key")
    added_cols = lookup_df.columns[1:]
    keyed_df = df.withColumn(key_col, key).drop(*added_cols)
    return keyed_df.join(
        lookup_df.toDF(key_col, *added_cols).hint("shuffle_hash"), key_col, "left"
    ).drop(key_col)


def threshold_to_fraction(threshold: float) -> Fraction:
    """Convert a similarity threshold to a fraction, so that rounding does not drop pairs exactly at the threshold."""
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1.")
    return Fraction(threshold).limit_denominator(10_000)


def meets_jaccard_threshold(threshold: Fraction, intersection_size, size_sum):
    """Check the Jaccard threshold given two sets' intersection size and summed sizes; accepts columns or arrays."""
    return (
        intersection_size * (threshold.denominator + threshold.numerator)
        >= size_sum * threshold.numerator
    )


def are_jaccard_similar(threshold: Fraction, left: Column, right: Column) -> Column:
    """Check whether two arrays of distinct values have a Jaccard similarity of at least ``threshold``."""
    return meets_jaccard_threshold(
        threshold,
        F.size(F.array_intersect(left, right)).cast("long"),
        F.size(left).cast("long") + F.size(right),
    )
