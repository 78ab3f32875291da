"""Deterministic, size-limited sampling of labelled documents for training."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunemill.llm.columns import sanitized_text


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, max_docs: int
) -> DataFrame:
    """Sample at most ``max_docs`` distinct texts with their ``label``, selected by a hash of the id.

    ``labels`` has ``doc_id`` and ``label`` columns. Rows with a null id or a label other than 0 or 1 are ignored.
    If an id or a text has several labels, the maximum label is used; if an id has several texts, the maximum text.
    """
    valid_labels = (
        labels.filter(F.col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max("label").cast("int").alias("label"))
    )
    matched_labels = valid_labels.join(docs.select("doc_id"), "doc_id", "left_semi")
    sampled_labels = matched_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(
        max_docs
    )
    texts = docs.select("doc_id", sanitized_text().alias("text")).join(
        F.broadcast(sampled_labels), "doc_id"
    )
    deduplicated = texts.groupBy("doc_id", "label").agg(F.max("text").alias("text"))
    return deduplicated.groupBy("text").agg(F.max("label").alias("label"))
