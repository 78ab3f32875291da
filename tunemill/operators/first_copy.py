"""Deduplication rules for stored tables: the first row per key is kept, and null keys never match."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunemill.functions.hashing import fingerprint
from tunemill.operators.ordering import first_per_group


def deduplicate_by_key(df: DataFrame, key: str) -> DataFrame:
    """Keep the row with the smallest ``id`` for each key, and all rows with a null key."""
    # Each null-key row forms its own group, which also spreads those rows across tasks and avoids skew.
    null_key_id = F.when(F.col(key).isNull(), F.col("id")).alias("keyless_id")
    first_values = [
        F.min_by(name, "id").alias(name)
        for name in df.columns
        if name not in (key, "id")
    ]
    return (
        df.groupBy(key, null_key_id)
        .agg(F.min("id").alias("id"), *first_values)
        .select(*df.columns)
    )


def deduplicate_non_null_keys(df: DataFrame, key: str) -> DataFrame:
    """Keep the row with the smallest ``id`` for each key, dropping rows with a null key."""
    first_values = [
        F.min_by(name, "id").alias(name) for name in df.columns if name != key
    ]
    return (
        df.filter(F.col(key).isNotNull())
        .groupBy(key)
        .agg(*first_values)
        .select(*df.columns)
    )


def get_rows_to_insert(
    incoming: DataFrame,
    existing: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
) -> DataFrame:
    """Return the incoming rows that a row-by-row insert-if-absent, in ``order_by`` order, would add to ``existing``.

    Incoming rows that are equal in every column, including the ``order_by`` columns, count as one row.
    """
    keys = list(keys)
    has_key = reduce(and_, (F.col(name).isNotNull() for name in keys))
    first_rows = first_per_group(incoming.filter(has_key), keys, order_by)
    # For a small batch Spark broadcasts the incoming keys, so the existing table is scanned but not shuffled.
    existing_keys = (
        existing.select(*keys)
        .distinct()
        .join(incoming.select(*keys).distinct(), keys, "left_semi")
    )
    return (
        first_rows.join(existing_keys, keys, "left_anti")
        .unionByName(incoming.filter(~has_key).distinct())
        .select(*incoming.columns)
    )


def count_insert_outcomes(incoming: DataFrame, existing: DataFrame) -> DataFrame:
    """Count, per ``target``, how many incoming rows would be inserted and how many already exist.

    Both inputs have the columns ``target`` and ``key_id``; ``incoming`` also has a row count, ``n_offers``.
    """
    incoming_counts = incoming.groupBy("target", "key_id").agg(
        F.sum("n_offers").alias("n_offers")
    )
    existing_keys = existing.distinct().withColumn("is_stored", F.lit(True))
    n_incoming = F.col("n_offers")
    is_stored = F.col("is_stored").isNotNull()
    n_inserted = (
        F.when(F.col("key_id").isNull(), n_incoming).when(is_stored, 0).otherwise(1)
    )
    n_existing = F.when(is_stored, n_incoming).otherwise(0)
    return (
        incoming_counts.join(existing_keys, ["target", "key_id"], "left")
        .groupBy("target")
        .agg(
            F.sum(n_incoming).alias("offered"),
            F.sum(n_inserted).alias("inserted"),
            F.sum(n_existing).alias("existed_stored"),
            F.sum(n_incoming - n_inserted - n_existing).alias("existed_earlier"),
        )
    )


def find_duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Return each duplicate key with its row count, smallest ``id`` and number of distinct versions."""
    content_columns = [
        name for name in df.columns if name not in (key, "id", "create_date")
    ]
    versions = (
        df.filter(F.col(key).isNotNull())
        .groupBy(F.col(key).alias("key_id"), *fingerprint(*content_columns))
        .agg(F.count("*").alias("n_copies"), F.min("id").alias("kept_id"))
    )
    key_stats = versions.groupBy("key_id").agg(
        F.sum("n_copies").alias("n_copies"),
        F.min("kept_id").alias("kept_id"),
        F.count("*").alias("n_versions"),
    )
    return key_stats.filter(F.col("n_copies") > 1)
