"""Exact BM25 search over a whole corpus for a set of query items, such as benchmark questions.

A single pass reduces each document to its length and the frequencies of the terms that occur in any item. Corpus
statistics are computed from these term vectors. Each task then builds frequent-pattern trees
(:mod:`tunemill.llm.fp_tree`) from its vectors and searches them locally. Only each task's top hits are shuffled, so
neither frequent terms nor large groups of duplicates cause skew.
"""

from __future__ import annotations

import math
import string
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunemill.llm.arrays import (
    byte_lengths,
    get_data_buffer,
    to_list_array,
    lengths_to_offsets,
    iter_chunk_slices,
)
from tunemill.llm.columns import sanitized_text
from tunemill.llm.fp_tree import Bm25, FpTree, QueryBatch, TopKHits
from tunemill.llm.sharing import broadcast_model
from tunemill.operators.ordering import running_sums, top_per_group
from tunemill.operators.skew import salted_join
from tunemill.scratch import Workspace
from tunemill.sources.tables import empty_df

# A term is a run of ASCII letters, ASCII digits and non-ASCII characters. Only A-Z is lowercased.
TERM_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_TERM_TRANSLATION_TABLE = bytes(
    byte if byte > 0x7F or chr(byte).isalnum() else ord(" ") for byte in range(256)
).lower()

# Items are broadcast to the executors in blocks of about this size, and never more than twice this size.
ITEM_BLOCK_BYTES = 16 * 2**20
_TERM_OVERHEAD_BYTES = 16

_TEXT_BYTES_AT_ONCE = 4 * 2**20
_ITEM_TERM_BATCH_SIZE = 1024
# Limit on (documents per tree) x (terms searched at once), which bounds the tree's table of maximum term counts.
_MAX_TREE_CELLS = 2**24
_VECTOR_SCHEMA = "doc_id bigint, length bigint, terms array<int>, counts array<int>"


def rank_documents(
    items: DataFrame,
    docs: DataFrame,
    k: int = 10,
    bm25: Bm25 = Bm25(),
    block_bytes: int = ITEM_BLOCK_BYTES,
) -> DataFrame:
    """Return ``rank``, ``doc_id`` and ``score`` of the top ``k`` documents with a positive score per ``item_id``.

    Both tables have a ``text`` column, which is never truncated. Each item's terms are deduplicated, and rows with
    the same ``item_id`` (including null) form one item. Ties are broken by ascending ``doc_id``, nulls last. Every
    row of ``docs`` is a document, so duplicate rows are counted and ranked separately. A text that is null, empty or
    has no terms never matches. Other columns are ignored, and the result is empty if either table is empty.

    The corpus is scanned once per ``block_bytes`` of item terms. A single item above that size raises ``ValueError``.
    """
    if k < 1:
        raise ValueError("k must be at least 1.")
    schema = f"item_id {dict(items.dtypes)['item_id']}, doc_id bigint, score bigint"
    with Workspace(docs.sparkSession) as workspace:
        item_terms, n_blocks = _assign_item_blocks(workspace, items, block_bytes)
        results = [empty_df(docs.sparkSession, f"{schema}, place int")]
        for block in range(n_blocks):
            if len(
                block_terms := item_terms.filter(F.col("block") == block)
                .select("item.item_id", "term")
                .toArrow()
            ):
                results.append(_search_block(block_terms, docs, k, bm25, schema))
    return reduce(DataFrame.union, results).selectExpr(
        "item_id", "place AS rank", "doc_id", "score"
    )


def _assign_item_blocks(
    workspace: Workspace, items: DataFrame, block_bytes: int
) -> tuple[DataFrame, int]:
    """Return the distinct (``item``, ``term``) pairs with the ``block`` each item starts in, and the block count."""
    lowercased = F.translate(
        sanitized_text(), string.ascii_uppercase, string.ascii_lowercase
    )
    term = F.explode(F.regexp_extract_all(lowercased, F.lit(TERM_PATTERN), 0)).alias(
        "term"
    )
    item_terms = workspace.table(
        items.select(F.struct("item_id").alias("item"), term).distinct()
    )
    size = F.sum(F.octet_length("term") + _TERM_OVERHEAD_BYTES).alias("size")
    item_sizes, metrics = workspace.measured(
        item_terms.groupBy("item").agg(size), largest=F.max("size")
    )
    if (metrics["largest"] or 0) > block_bytes:
        raise ValueError(
            f"The terms of one item take {metrics['largest']} bytes; raise block_bytes to search for it."
        )
    cumulative = running_sums(item_sizes, ["item.item_id"], ["size"])
    blocks = cumulative.rows.selectExpr(
        "item", f"(size_so_far - size) div {block_bytes} AS block"
    )
    return salted_join(item_terms, blocks, "item"), math.ceil(
        cumulative.totals[""]["size"] / block_bytes
    )


def _search_block(
    block_terms: pa.Table, docs: DataFrame, k: int, bm25: Bm25, schema: str
) -> DataFrame:
    """Return the top ``k`` documents per item, ranked by ``place``, for one block of (``item_id``, ``term``) pairs."""
    spark = docs.sparkSession
    terms = block_terms["term"].combine_chunks().dictionary_encode()
    get_vocabulary = broadcast_model(spark, terms.dictionary)

    def vectorize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = get_vocabulary()
        for batch in batches:
            for chunk in iter_chunk_slices(
                byte_lengths(batch["text"]), _TEXT_BYTES_AT_ONCE
            ):
                yield build_term_vectors(batch[chunk], vocabulary)

    with Workspace(spark) as workspace:
        texts = docs.select(
            F.col("doc_id").cast("bigint"), sanitized_text().alias("text")
        )
        vectors, corpus_stats = workspace.measured(
            texts.mapInArrow(vectorize, _VECTOR_SCHEMA),
            n_docs=F.count_if(F.col("length") > 0),
            n_terms=F.sum("length"),
        )
        doc_counts = (
            vectors.select(F.explode("terms").alias("term"))
            .groupBy("term")
            .count()
            .toArrow()
        )
        doc_freqs = np.zeros(len(terms.dictionary), np.int64)
        doc_freqs[doc_counts["term"].to_numpy()] = doc_counts["count"].to_numpy()
        get_queries = broadcast_model(
            spark,
            _build_weighted_queries(
                block_terms["item_id"],
                terms.indices.to_numpy(),
                doc_freqs,
                corpus_stats["n_docs"],
            ),
        )

        def search_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            yield find_top_k_hits(batches, *get_queries(), k, bm25)

        scale = bm25.b_percent * corpus_stats["n_docs"]
        length_norm = f"{100 - bm25.b_percent} + CAST(length AS decimal(38, 0)) * {scale} div {corpus_stats['n_terms'] or 1} AS norm"
        hits = (
            vectors.filter("size(terms) > 0")
            .selectExpr("doc_id", length_norm, "terms", "counts")
            .mapInArrow(search_partition, schema)
        )
        top_hits = top_per_group(
            hits, ["item_id"], [F.desc("score"), F.asc_nulls_last("doc_id")], k
        )
        return workspace.keep(workspace.table(top_hits))


def build_term_vectors(docs: pa.RecordBatch, vocabulary: pa.Array) -> pa.RecordBatch:
    """Return each document's ``length`` in terms, its in-vocabulary ``terms`` and their ``counts``."""
    n_docs = len(docs)
    offsets = pa.py_buffer(lengths_to_offsets(byte_lengths(docs["text"])))
    normalized = pa.py_buffer(
        get_data_buffer(docs["text"]).tobytes().translate(_TERM_TRANSLATION_TABLE)
    )
    tokenized = pc.ascii_split_whitespace(
        pa.LargeStringArray.from_buffers(n_docs, offsets, normalized)
    )
    words = tokenized.flatten()
    doc_indices = tokenized.value_parent_indices().to_numpy().astype(np.int64)
    term_ids = pc.index_in(words, vocabulary.cast(words.type)).fill_null(-1).to_numpy()
    doc_term_keys, counts = np.unique(
        (doc_indices << 32 | term_ids)[term_ids >= 0], return_counts=True
    )
    vector_offsets = lengths_to_offsets(
        np.bincount(doc_term_keys >> 32, minlength=n_docs)
    )
    return pa.record_batch(
        {
            "doc_id": docs["doc_id"],
            "length": np.bincount(
                doc_indices[byte_lengths(words) > 0], minlength=n_docs
            ),
            "terms": to_list_array(vector_offsets, doc_term_keys.astype(np.int32)),
            "counts": to_list_array(vector_offsets, counts.astype(np.int32)),
        }
    )


def _build_weighted_queries(
    item_ids: pa.ChunkedArray, terms: np.ndarray, doc_freqs: np.ndarray, n_docs: int
) -> tuple[pa.Array, QueryBatch, np.ndarray]:
    """Return the ids and IDF-weighted queries of items that can score, and term ranks by descending frequency."""
    idf = np.array(
        [
            math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1)))
            for n in doc_freqs.tolist()
        ]
    )
    term_ranks = np.argsort(np.argsort(-doc_freqs, kind="stable"))
    can_score = (doc_freqs[terms] > 0) & (idf[terms] > 0)
    encoded_ids = (
        item_ids.combine_chunks()
        .filter(can_score)
        .dictionary_encode(null_encoding="encode")
    )
    item_indices = encoded_ids.indices.to_numpy()
    terms = terms[can_score][np.argsort(item_indices, kind="stable")]
    return (
        encoded_ids.dictionary,
        QueryBatch(
            lengths_to_offsets(np.bincount(item_indices)), term_ranks[terms], idf[terms]
        ),
        term_ranks,
    )


def find_top_k_hits(
    batches: Iterator[pa.RecordBatch],
    item_ids: pa.Array,
    queries: QueryBatch,
    term_ranks: np.ndarray,
    k: int,
    bm25: Bm25,
) -> pa.RecordBatch:
    """Return each item's top ``k`` hits in a partition. Hits from one tree raise the pruning threshold for the next."""
    top_k = TopKHits(len(item_ids), k)
    query_slices = list(
        iter_chunk_slices(np.diff(queries.offsets), _ITEM_TERM_BATCH_SIZE)
    )
    max_terms = max(
        (
            queries.offsets[query_slice.stop] - queries.offsets[query_slice.start]
            for query_slice in query_slices
        ),
        default=1,
    )
    for batch in batches:
        for chunk in iter_chunk_slices(np.full(len(batch), max_terms), _MAX_TREE_CELLS):
            doc_ids, norms, terms, counts = batch[chunk].columns
            ranks = term_ranks[terms.flatten().to_numpy()]
            lengths = terms.value_lengths().to_numpy()
            tree = FpTree(
                doc_ids, norms.to_numpy(), lengths, ranks, counts.flatten().to_numpy()
            )
            for query_slice in query_slices:
                tree.search(queries, query_slice, top_k, bm25)
    is_hit = top_k.hits["loss"] < 0
    hits = top_k.hits[is_hit]
    doc_ids = pa.array(hits["doc_id"].copy(), mask=hits["lacks_id"].copy())
    return pa.record_batch(
        {
            "item_id": item_ids.take(np.nonzero(is_hit)[0]),
            "doc_id": doc_ids,
            "score": -hits["loss"],
        }
    )
