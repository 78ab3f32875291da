"""Tests for lexical search against brute-force BM25 scoring of every item-document pair."""

import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.comparing import assert_same_rows
from tests.llm.made_up import (
    assert_matches_corpus_sql,
    make_documents_df,
    prose,
    with_clashing_columns,
)
from tunemill.llm import jobs, jobs_sql
from tunemill.llm.fp_tree import Bm25, FpTree, QueryBatch, TopKHits
from tunemill.llm.lexical_search import TERM_PATTERN, rank_documents


def terms(text):
    return re.findall(TERM_PATTERN, (text or "").encode().lower().decode())


def brute_force_bm25(items, rows, k, k1=8, b=90):
    docs = [(doc_id, Counter(terms(text))) for doc_id, text in rows if terms(text)]
    n_terms = sum(counts.total() for _, counts in docs)
    doc_freqs = Counter(term for _, counts in docs for term in counts)
    idf = {
        term: math.floor(1000 * math.log((2 * len(docs) + 2) / (2 * n + 1)))
        for term, n in doc_freqs.items()
    }
    for item_id in {item_id for item_id, _ in items}:
        query_terms, scored_docs = {
            term for row_id, text in items if row_id == item_id for term in terms(text)
        }, []
        for doc_id, counts in docs:
            norm = 100 - b + b * counts.total() * len(docs) // n_terms
            term_scores = (
                idf[t] * (10**9 * counts[t] // (1000 * counts[t] + k1 * norm))
                for t in query_terms & counts.keys()
            )
            scored_docs.append((-sum(term_scores), doc_id is None, doc_id or 0))
        for rank, (neg_score, is_null_id, doc_id) in enumerate(
            sorted(scored_docs)[:k], start=1
        ):
            if neg_score:
                yield item_id, rank, None if is_null_id else doc_id, -neg_score


def make_items_df(spark, rows):
    return make_documents_df(spark, rows).withColumnRenamed("doc_id", "item_id")


def test_sample_matches_reference_sql(spark, sample_dir):
    result_df = jobs.benchmark_matches(spark, sample_dir)
    assert_matches_corpus_sql(
        result_df, sample_dir, "benchmark documents", jobs_sql.BENCHMARK_MATCHES
    )


@pytest.mark.parametrize(
    ("k1", "b", "block_bytes"), [(8, 90, 2**20), (12, 100, 15_000), (0, 0, 2**20)]
)
def test_duplicates_prefixes_and_ties_match_brute_force_across_block_sizes(
    spark, k1, b, block_bytes
):
    rng = random.Random(k1)
    texts = [prose(rng, rng.randint(1, 60)) for _ in range(900)]
    texts += (
        [texts[0]] * 400
        + [f"{texts[1]} " * n for n in range(1, 30)]
        + [texts[2][:n] for n in range(60)]
    )
    rows = list(zip(rng.sample(range(-5_000, 5_000), len(texts)), texts))
    items = list(
        enumerate(
            [
                *texts[:5],
                "unheard",
                *(prose(rng, rng.randint(1, 40)) for _ in range(80)),
            ]
        )
    )
    result_df = rank_documents(
        make_items_df(spark, items),
        make_documents_df(spark, rows),
        7,
        Bm25(k1, b),
        block_bytes,
    )
    assert_same_rows(result_df, brute_force_bm25(items, rows, 7, k1, b))


def test_score_bounds_prune_most_of_tree():
    rng, n_docs = np.random.default_rng(0), 4_000
    topics = rng.integers(20, size=n_docs)
    paths = np.array(
        [
            [topic, *(20 + 50 * topic + rng.choice(50, 5, replace=False))]
            for topic in topics
        ]
    )
    lengths = np.full(n_docs, 6)
    counts = np.ones(paths.size, int)
    tree = FpTree(
        pa.array(range(n_docs)), np.full(n_docs, 100), lengths, paths.ravel(), counts
    )
    top_k = TopKHits(1, 1)
    n_evaluated = tree.search(
        QueryBatch(np.array([0, 6]), paths[17], np.full(6, 1_000)),
        slice(0, 1),
        top_k,
        Bm25(),
    )
    assert top_k.hits["doc_id"].tolist() == [[17]]
    assert n_evaluated < n_docs / 10


def test_handles_edge_case_rows(spark):
    long_text = prose(random.Random(1), 60_000)
    rows = [
        (1, None),
        (2, ""),
        (3, " ?! "),
        (None, "Same words"),
        (4, "same_words"),
        (4, "same_words"),
        (5, long_text),
    ]
    rows += [
        (6, "ÉTÉ été x 日本😀 a\x00b 42"),
        (2**63 - 1, "words, same"),
        (7, "x" * 500_000),
        (8, "b " * 70_000),
    ]
    items = [
        (1, None),
        (2, ""),
        (None, "SAME"),
        (3, "ÉtÉ"),
        (3, "b"),
        (4, "été"),
        (5, long_text),
        (6, "日本😀-42"),
    ]
    result_df = rank_documents(
        *map(
            with_clashing_columns,
            (make_items_df(spark, items), make_documents_df(spark, rows)),
        )
    )
    assert result_df.dtypes == [
        ("item_id", "bigint"),
        ("rank", "int"),
        ("doc_id", "bigint"),
        ("score", "bigint"),
    ]
    assert_same_rows(result_df, brute_force_bm25(items, rows, 10))


@pytest.mark.parametrize(
    ("items", "rows"), [([], [(1, "a")]), ([(1, "a")], []), ([(1, "a")], [(1, "b")])]
)
def test_returns_no_hits_without_items_documents_or_common_terms(spark, items, rows):
    assert rank_documents(
        make_items_df(spark, items), make_documents_df(spark, rows)
    ).isEmpty()


def test_rejects_item_larger_than_block_size(spark):
    with pytest.raises(ValueError, match="block_bytes"):
        rank_documents(
            make_items_df(spark, [(1, "a b c")]),
            make_documents_df(spark, []),
            block_bytes=20,
        )
