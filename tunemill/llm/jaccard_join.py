"""Exact Jaccard self-join on word shingles, using a token-group matrix (Li, Yu and Koudas, 2021).

Tokens are hashed shingles. Similar texts are grouped, and the matrix stores the union of each group's tokens.
A text's overlap with that union is an upper bound on its overlap with any member of the group, so only the groups
whose bound reaches the threshold are loaded and compared member by member.

Three optimizations keep the work roughly linear in the input size. Exact duplicates are processed once. Texts with
too many tokens that occur in no other text are pruned before the matrix is built. A group whose members are all
similar to its centre is already connected, so it is never compared with itself, regardless of its size.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tunemill.llm.arrays import (
    byte_lengths,
    to_list_array,
    lengths_to_offsets,
    lengths_to_parent_indices,
    iter_chunk_slices,
    run_start_mask,
)
from tunemill.llm.columns import (
    are_jaccard_similar,
    threshold_to_fraction,
    left_join_columns,
    document_key,
    meets_jaccard_threshold,
    unique_column_name,
    sanitized_text,
)
from tunemill.llm.shingles import shingle_sets
from tunemill.llm.union_find import find_component_roots
from tunemill.operators.skew import (
    MAX_TASKS,
    HotKeys,
    salted_join,
    task_count,
    tiled_join,
)
from tunemill.scratch import Workspace, free_shuffle_files, materialize

# Groups are stored and loaded in pages of about PAGE_TOKENS tokens and, on average, at most PAGE_TEXTS texts.
PAGE_TOKENS, PAGE_TEXTS = 2**17, 256

_N_ANCHORS = 4
_TEXT_BYTES_AT_ONCE = 4 * 2**20
_TEXT_BYTES_PER_SHARD = 16 * 2**20
_FEWEST_SHARDS = 64
_COLUMN_BATCH_SIZE = 2**13
# Comparing two sets, or two typical pages, costs about as much as shuffling this many narrow rows.
_COMPARISON_COST = 1000


def near_duplicate_components(
    docs: DataFrame, n_words: int = 5, threshold: float = 0.75
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id`` (the smallest id in the connected component) per row.

    Two documents are connected if their sets of ``n_words``-word shingles have a Jaccard similarity of at least
    ``threshold``. A-Z is lowercased, a text with fewer words is a single shingle, and texts and shingles are
    compared by 64-bit hash. A text that is null or has no words has no shingles and matches nothing. Duplicate
    input rows each produce an output row. A null id is matched like any other, but becomes the ``component_id``
    only if the component has no other id. Empty input returns no rows, and other input columns are ignored.
    A very long text is shingled and compared whole, in a single task.
    """
    doc_keys = materialize(
        docs.select("doc_id", document_key()["content"].alias("key")).hint("rebalance")
    )
    clustered = salted_join(
        doc_keys,
        _cluster_distinct_texts(docs, n_words, threshold_to_fraction(threshold)),
        "key",
    )
    return clustered.selectExpr(
        "doc_id",
        "size AS n_shingles",
        "if(size > 0, head.doc_id, doc_id) AS component_id",
    )


def drop_near_duplicates(
    docs: DataFrame, n_words: int = 5, threshold: float = 0.75
) -> DataFrame:
    """Keep the row with the smallest id, unchanged, from each component of :func:`near_duplicate_components`.

    All documents without words are kept. Ties between rows with the same id and text are broken by a hash of the
    other columns.
    """
    clusters = _cluster_distinct_texts(docs, n_words, threshold_to_fraction(threshold))
    key_col, is_head_col, row_num_col = (
        unique_column_name(docs, name) for name in ("key", "is_head", "copy")
    )
    representatives = (
        clusters.filter("size > 0 AND head.content = key")
        .select("key", F.lit(True))
        .toDF(key_col, is_head_col)
    )
    has_words = F.coalesce(F.col("text").rlike(r"\S"), F.lit(False))
    other_cols = (
        F.col(f"`{name.replace('`', '``')}`").cast("string")
        for name in docs.columns
        if name != "text"
    )
    deduplicated = (
        docs.withColumn(
            key_col,
            F.when(has_words, document_key()["content"]).otherwise(
                F.xxhash64(document_key())
            ),
        )
        .withColumn(
            row_num_col,
            F.row_number().over(
                Window.partitionBy(key_col).orderBy(
                    document_key(), F.xxhash64(*other_cols)
                )
            ),
        )
        .filter(F.col(row_num_col) == 1)
    )
    return (
        left_join_columns(deduplicated, F.col(key_col), representatives)
        .filter(F.col(is_head_col) | ~has_words)
        .drop(key_col, is_head_col, row_num_col)
    )


def _cluster_distinct_texts(
    docs: DataFrame, n_words: int, ratio: Fraction
) -> DataFrame:
    """Return each distinct text's ``key``, token set ``size`` and ``head`` (the first document of its component)."""
    spark = docs.sparkSession
    with Workspace(spark) as workspace:
        sets, metrics = workspace.measured(
            _build_token_sets(docs, n_words, ratio),
            n_sets=F.count("tokens"),
            n_cells=F.sum(F.array_size("tokens")),
        )
        free_shuffle_files(spark)
        candidates = sets.filter(F.col("tokens").isNotNull())
        profiles = workspace.table(
            _build_set_profiles(workspace, candidates, metrics["n_cells"] or 0, ratio)
        )
        members = workspace.table(
            _assign_groups(workspace, profiles, metrics["n_sets"], ratio)
        )
        workspace.release(profiles)
        free_shuffle_files(spark)

        centre_edges = members.filter("is_close").select("key", "centre")
        roots = find_component_roots(
            centre_edges.union(_find_cross_group_edges(workspace, members, ratio)).toDF(
                "a", "b"
            )
        )
        with_roots = candidates.select("key", "first").join(
            roots.toDF("key", "root"), "key"
        )
        heads = with_roots.groupBy("root").agg(F.min("first").alias("head"))
        with_heads = salted_join(
            with_roots.drop("first"),
            heads,
            "root",
            hot=HotKeys.of(roots, "root", metrics["n_sets"]),
        )
        clusters = sets.join(with_heads, "key", "left").select(
            "key", "size", F.coalesce("head", "first").alias("head")
        )
        clusters = workspace.table(clusters.hint("rebalance"))
        free_shuffle_files(spark)
        return workspace.keep(clusters)


def _build_token_sets(docs: DataFrame, n_words: int, ratio: Fraction) -> DataFrame:
    """Return each distinct text's ``key``, ``first`` document, ``size`` and ``tokens`` (null if too few are shared)."""
    n_bytes = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_shards = max(_FEWEST_SHARDS, math.ceil(n_bytes / _TEXT_BYTES_PER_SHARD))
    texts = (
        docs.select(document_key().alias("doc"), sanitized_text().alias("text"))
        .groupBy(F.col("doc.content").alias("key"))
        .agg(F.min("doc").alias("first"), F.first("text").alias("text"))
    )

    def shard_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, tokens, sizes in _shingle_batches(batches, n_words):
            yield _shard_tokens(
                tokens, np.repeat(rows["key"].to_numpy(), sizes), n_shards
            )

    def build_set_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for rows, tokens, sizes in _shingle_batches(batches, n_words):
            n_shared = rows["n_shared"].fill_null(0).to_numpy()
            is_pruned = (sizes == 0) | (
                n_shared * ratio.denominator < sizes * ratio.numerator
            )
            offsets = pa.array(lengths_to_offsets(sizes * ~is_pruned), pa.int32())
            token_lists = pa.ListArray.from_arrays(
                offsets, tokens[np.repeat(~is_pruned, sizes)], mask=pa.array(is_pruned)
            )
            yield pa.record_batch(
                {
                    "key": rows["key"],
                    "first": rows["first"],
                    "size": sizes,
                    "tokens": token_lists,
                }
            )

    # Both passes read the same columns of `texts`, so they can reuse one shuffle.
    shards = texts.mapInArrow(
        shard_batches, "shard int, tags array<int>, owners array<long>"
    )
    # Shards are equal in size; hash partitioning would put several in one task and leave other tasks idle.
    grouped_shards = shards.repartitionById(min(n_shards, MAX_TASKS), "shard").groupBy(
        "shard"
    )
    shared_counts = (
        grouped_shards.applyInArrow(_count_shared_tokens, "key long, n long")
        .groupBy("key")
        .agg(F.sum("n").alias("n_shared"))
    )
    schema = (
        f"key long, first {dict(texts.dtypes)['first']}, size long, tokens array<long>"
    )
    return (
        texts.join(shared_counts, "key", "left")
        .mapInArrow(build_set_batches, schema)
        .hint("rebalance")
    )


def _shingle_batches(
    batches: Iterator[pa.RecordBatch], n_words: int
) -> Iterator[tuple]:
    for batch in batches:
        for chunk in iter_chunk_slices(
            byte_lengths(batch["text"]), _TEXT_BYTES_AT_ONCE
        ):
            yield batch[chunk], *shingle_sets(batch["text"][chunk], n_words)


def _duplicate_mask(values: np.ndarray) -> np.ndarray:
    order = np.argsort(values)
    is_first = run_start_mask(values[order])
    is_duplicate = np.empty(len(values), bool)
    is_duplicate[order] = ~(is_first & np.roll(is_first, -1))
    return is_duplicate


def _shard_tokens(
    tokens: np.ndarray, text_keys: np.ndarray, n_shards: int
) -> pa.RecordBatch:
    """Pack tokens into one row per shard, as 32-bit tags. A tag collision can only cause a text to escape pruning.

    A token that occurs in several of these texts is emitted once, without a text key, so that frequent tokens do not
    skew their shard. Each text containing it instead emits tag 0, which always counts as shared, to a shard derived
    from the text's key.
    """
    is_duplicate = _duplicate_mask(tokens)
    shared_tokens = np.unique(tokens[is_duplicate])
    emitted = np.concatenate(
        [np.where(is_duplicate, text_keys << 32, tokens), shared_tokens]
    )
    text_keys = np.concatenate([text_keys, np.zeros_like(shared_tokens)])
    shard_ids = ((emitted >> 32) % n_shards).astype(np.min_scalar_type(n_shards))
    order = np.argsort(shard_ids, kind="stable")
    shard_starts = np.flatnonzero(run_start_mask(shard_ids[order]))
    offsets = np.append(shard_starts, len(order))
    list_columns = {
        "tags": to_list_array(offsets, emitted[order].astype(np.int32)),
        "owners": to_list_array(offsets, text_keys[order]),
    }
    return pa.record_batch(
        {"shard": shard_ids[order[shard_starts]].astype(np.int32), **list_columns}
    )


def _count_shared_tokens(shard: pa.Table) -> pa.Table:
    tags, text_keys = (
        shard[name].combine_chunks().flatten().to_numpy() for name in ("tags", "owners")
    )
    keys, counts = np.unique(
        text_keys[_duplicate_mask(tags) | (tags == 0)], return_counts=True
    )
    return pa.table({"key": keys, "n": counts})


def _build_set_profiles(
    workspace: Workspace, sets: DataFrame, n_cells: int, ratio: Fraction
) -> DataFrame:
    """Compute each set's ``typicality`` score and its ``probes``, the tokens used for prefix filtering.

    A matching set of equal or greater size lacks at most ``max_missing`` of the set's tokens, so it must contain one
    of any ``max_missing + 1``. The rarest tokens are chosen, and those that occur in no other set are then dropped.
    """
    set_tokens = sets.select("key", F.explode("tokens").alias("token"))
    token_counts = (
        set_tokens.groupBy("token")
        .agg(F.count("*").alias("n_rows"))
        .filter("n_rows > 1")
    )
    token_counts = workspace.table(token_counts.hint("rebalance"))
    hot_keys = HotKeys.from_counts(token_counts.toDF("hot_key", "n_rows"), n_cells)
    by_rarity = F.sort_array(F.collect_list(F.struct("n_rows", "token")))["token"]
    ranked = (
        salted_join(set_tokens, token_counts, "token", hot=hot_keys)
        .groupBy("key")
        .agg(by_rarity.alias("by_rarity"), F.sum("n_rows").alias("company"))
    )
    max_missing = F.expr(
        f"size * {ratio.denominator - ratio.numerator} div {ratio.denominator + ratio.numerator}"
    )
    n_probes = F.greatest(
        max_missing + 1 - (F.col("size") - F.size("by_rarity")), F.lit(0)
    ).cast("int")
    return (
        sets.join(ranked, "key")
        .select(
            "key",
            "size",
            "tokens",
            F.slice("by_rarity", 1, n_probes).alias("probes"),
            (F.col("company") / F.sqrt("size")).alias("typicality"),
        )
        .hint("rebalance")
    )


def _assign_groups(
    workspace: Workspace, profiles: DataFrame, n_sets: int, ratio: Fraction
) -> DataFrame:
    """Assign each set a ``centre``, a ``group`` and a ``page`` within that group.

    Sets that share one of their smallest tokens are likely to be similar, and the one with the highest
    ``typicality`` becomes a centre. Sets that meet the threshold with their centre (``is_close``) form one group.
    Each page of the remaining sets is a separate group.
    """
    centre_priority = F.struct("typicality", F.col("key").alias("centre")).alias(
        "standing"
    )
    anchors = profiles.select(
        "key",
        centre_priority,
        F.explode(F.slice("tokens", 1, _N_ANCHORS)).alias("anchor"),
    )
    centres = anchors.groupBy("anchor").agg(F.max("standing").alias("standing"))
    hot_keys = HotKeys.of(anchors, "anchor", n_sets * _N_ANCHORS)
    candidates = salted_join(
        anchors.drop("standing"), centres, "anchor", hot=hot_keys
    ).filter("key <> standing.centre")
    candidates, n_candidates = workspace.counted(
        candidates.select("key", "standing.*").distinct().hint("rebalance")
    )
    compared = salted_join(
        candidates.join(profiles.select("key", "tokens"), "key"),
        profiles.selectExpr("key AS centre", "tokens AS centre_tokens"),
        "centre",
        hot=HotKeys.of(candidates, "centre", n_candidates * _COMPARISON_COST),
    ).withColumn(
        "is_close", are_jaccard_similar(ratio, F.col("tokens"), F.col("centre_tokens"))
    )
    best_centres = compared.groupBy("key").agg(
        F.max(F.struct("is_close", "typicality", "centre")).alias("choice")
    )
    assigned = profiles.join(best_centres, "key", "left").selectExpr(
        "key",
        "size",
        "named_struct('centre', nvl(choice.centre, key), 'is_close', nvl(choice.is_close, true)) family",
    )
    assigned = workspace.table(assigned.hint("rebalance"))

    padded_size = F.sum(F.greatest("size", F.lit(PAGE_TOKENS // PAGE_TEXTS)))
    page_counts = assigned.groupBy("family").agg(
        F.ceil(padded_size / PAGE_TOKENS).alias("n_pages")
    )
    paged = salted_join(
        assigned, page_counts, "family", hot=HotKeys.of(assigned, "family", n_sets)
    ).select(
        "key", "family.*", F.xxhash64("family", F.pmod("key", "n_pages")).alias("page")
    )
    grouped = paged.withColumn(
        "group", F.when(F.col("is_close"), F.col("centre")).otherwise(F.col("page"))
    )
    return profiles.drop("typicality").join(grouped, "key").hint("rebalance")


def _find_cross_group_edges(
    workspace: Workspace, members: DataFrame, ratio: Fraction
) -> DataFrame:
    """Return edges that connect all similar sets, except those already connected through a common centre."""
    spark = members.sparkSession

    def aggregate_by_token(column: str) -> DataFrame:
        group_tokens = members.select(F.explode(column).alias("token"), "group", "size")
        return group_tokens.groupBy("token", "group").agg(
            F.min("size").alias("smallest"), F.max("size").alias("largest")
        )

    probes = workspace.table(
        aggregate_by_token("probes")
        .toDF("token", "asker", "least", "most")
        .hint("rebalance")
    )
    # Only the matrix columns that match a probe token are ever read.
    matrix = aggregate_by_token("tokens").join(
        probes.select("token").hint("shuffle_hash"), "token", "left_semi"
    )
    size_filter = (F.col("largest") >= F.col("least")) & (
        F.col("smallest") * ratio.numerator <= F.col("most") * ratio.denominator
    )
    probe_matches = tiled_join(
        probes, workspace.table(matrix.hint("rebalance")), ["token"]
    ).filter(size_filter)

    page_index = members.groupBy("group", "page", "is_close").agg(
        F.count("*").alias("n_sets")
    )
    needs_comparison = (F.col("asker") != F.col("group")) | (
        ~F.col("is_close") & (F.col("n_sets") > 1)
    )
    page_pairs = (
        probe_matches.select("asker", "group")
        .distinct()
        .join(page_index, "group")
        .filter(needs_comparison)
        .join(page_index.selectExpr("group AS asker", "page AS asking_page"), "asker")
    )
    page_pairs, n_pairs = workspace.counted(
        page_pairs.select("asking_page", "page").hint("rebalance")
    )

    def compare_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = zip(batch["queries"], batch["sets"])
            edges = [
                find_page_edges(
                    GroupPage.of(queries.values), GroupPage.of(sets.values), ratio
                )
                for queries, sets in pairs
            ]
            yield pa.record_batch(list(np.hstack(edges)), ["a", "b"])

    required_pages = page_pairs.select(
        F.explode(F.array("asking_page", "page")).alias("page")
    ).distinct()
    pages = (
        members.join(required_pages, "page")
        .groupBy("page")
        .agg(F.collect_list(F.struct("key", "tokens")).alias("sets"))
    )
    n_tasks = task_count(spark, _COMPARISON_COST * n_pairs)
    joined = page_pairs
    for join_key, page_contents in (
        ("page", pages),
        ("asking_page", pages.toDF("asking_page", "queries").hint("merge")),
    ):
        joined = salted_join(
            joined,
            page_contents,
            join_key,
            hot=HotKeys.of(page_pairs, join_key, n_pairs),
        )
    repartitioned = joined.repartition(n_tasks, "asking_page", "page")
    return repartitioned.select("queries", "sets").mapInArrow(
        compare_pages, "a long, b long"
    )


class GroupPage(NamedTuple):
    """One page of a group's sets, as a sparse matrix: ``rows`` index the sets and ``columns`` their token ``union``."""

    keys: np.ndarray
    sizes: np.ndarray
    union: np.ndarray
    rows: np.ndarray
    columns: np.ndarray

    @classmethod
    def of(cls, sets: pa.StructArray) -> GroupPage:
        """Build a page from structs of ``key`` and ``tokens``."""
        keys, tokens = sets.flatten()
        sizes = tokens.value_lengths().to_numpy().astype(np.int64)
        union, columns = np.unique(tokens.flatten().to_numpy(), return_inverse=True)
        return cls(
            keys.to_numpy(), sizes, union, lengths_to_parent_indices(sizes), columns
        )

    def held(self, columns: np.ndarray) -> np.ndarray:
        """Count how many of the given token columns each set contains."""
        return np.bincount(
            self.rows[self._places(columns) >= 0], minlength=len(self.keys)
        )

    def incidence(self, columns: np.ndarray) -> np.ndarray:
        """Return the 0/1 incidence matrix of the sets against the given token columns."""
        positions = self._places(columns)
        matrix = np.zeros((len(self.keys), len(columns)), np.float32)
        matrix[self.rows[positions >= 0], positions[positions >= 0]] = 1
        return matrix

    def _places(self, columns: np.ndarray) -> np.ndarray:
        positions = np.full(len(self.union), -1)
        positions[columns] = np.arange(len(columns))
        return positions[self.columns]


def find_page_edges(queries: GroupPage, page: GroupPage, ratio: Fraction) -> np.ndarray:
    """Return edges, as two rows of keys, with the same connectivity as the matches between the queries and the page.

    Exact overlaps are computed only for queries whose overlap with the page's union could meet the threshold, given
    the sizes of the page's sets.
    """
    _, query_cols, page_cols = np.intersect1d(
        queries.union, page.union, assume_unique=True, return_indices=True
    )
    upper_bounds = np.minimum(queries.held(query_cols), page.held(page_cols).max())
    candidates = np.flatnonzero(
        meets_jaccard_threshold(
            ratio,
            upper_bounds,
            queries.sizes + np.maximum(upper_bounds, page.sizes.min()),
        )
    )
    overlaps = np.zeros((len(candidates), len(page.keys)), np.int64)
    for start in range(
        0, len(query_cols) if len(candidates) else 0, _COLUMN_BATCH_SIZE
    ):
        chunk = slice(start, start + _COLUMN_BATCH_SIZE)
        overlaps += (
            queries.incidence(query_cols[chunk])[candidates]
            @ page.incidence(page_cols[chunk]).T
        ).astype(np.int64)
    rows, columns = np.nonzero(
        meets_jaccard_threshold(
            ratio, overlaps, queries.sizes[candidates, None] + page.sizes
        )
    )
    keys = np.concatenate([queries.keys, page.keys])
    labels = _label_components(len(keys), candidates[rows], len(queries.keys) + columns)
    return np.stack([keys, keys[labels]])[:, keys != keys[labels]]


def _label_components(n_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Label each node with the smallest node index in its connected component."""
    labels = np.arange(n_nodes)
    while (labels[src] != labels[dst]).any():
        np.minimum.at(labels, src, labels[dst])
        np.minimum.at(labels, dst, labels[src])
        labels = labels[labels]
    return labels
