"""Test exact and approximate vector search against a brute-force baseline."""

import io
import math

import numpy as np
import pyarrow as pa
import pytest

from tests.comparing import assert_distributed, assert_same_rows
from tests.llm.made_up import (
    assert_matches_corpus_sql,
    read_table_rows,
    with_clashing_columns,
)
from tunemill.llm import cover_tree, jobs, jobs_sql, one_bit_search
from tunemill.llm.cover_tree import build_tree, exact_top_k, quantize, search_trees
from tunemill.llm.one_bit_search import approximate_neighbours

EDGE_CASE_ROWS = [
    (0, [1.0, 0.0]),
    (1, [1.0]),
    (2, [1.0, 5.0]),
    (2, [1.0, 5.0]),
    (3, [-0.001, 0.0]),
    (4, [0.0, 0.0]),
    (5, []),
    (6, None),
    (7, [1.0, None]),
    (8, [math.nan, 1.0]),
    (9, [math.inf, 1.0]),
    (None, [9.0, 9.0]),
]


def make_embeddings_df(spark, rows, element_type=pa.float64()):
    schema = pa.schema({"vec_id": pa.int64(), "embedding": pa.list_(element_type)})
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    )


def brute_force_top_k(vectors, query_stride, k):
    for query_id in range(0, len(vectors), query_stride):
        scores = vectors @ vectors[query_id]
        ranked_ids = [
            vec_id
            for vec_id in np.argsort(-scores, kind="stable").tolist()
            if vec_id != query_id
        ]
        yield from (
            (query_id, rank, vec_id, scores[vec_id].item())
            for rank, vec_id in enumerate(ranked_ids[:k], start=1)
        )


def make_clustered_vectors(rng, n, dim):
    return (
        rng.normal(size=(12, dim))[rng.integers(12, size=n)] * 100
        + rng.normal(size=(n, dim)) * 4
    ).astype(int)


@pytest.mark.parametrize("shape", ["clustered", "ties", "copies"])
def test_exact_top_k_matches_brute_force_across_blocks(spark, shape):
    rng = np.random.default_rng(0)
    vectors = (
        rng.integers(-1, 2, (900, 5))
        if shape == "ties"
        else make_clustered_vectors(rng, 900, 8)
    )
    if shape == "copies":
        vectors[rng.random(900) < 0.4] = vectors[0]
    embeddings_df = make_embeddings_df(spark, enumerate(vectors.tolist()), pa.int64())
    result_df = exact_top_k(
        embeddings_df.filter("vec_id % 2 = 0"), embeddings_df, 5, block_size=200
    )
    assert_distributed(result_df)
    assert_same_rows(result_df, brute_force_top_k(vectors, 2, 5))


def test_exact_top_k_prunes_most_block_pairs_for_clustered_vectors(spark, monkeypatch):
    vectors = make_clustered_vectors(np.random.default_rng(5), 3_000, 8)
    pair_counts = []
    original_search = cover_tree.search_pairs
    monkeypatch.setattr(
        cover_tree,
        "search_pairs",
        lambda *args: pair_counts.append(args[2]) or original_search(*args),
    )
    embeddings_df = make_embeddings_df(spark, enumerate(vectors.tolist()), pa.int64())
    assert_same_rows(
        exact_top_k(embeddings_df, embeddings_df, 5, block_size=100),
        brute_force_top_k(vectors, 1, 5),
    )
    assert sum(pair_counts) < 0.3 * 30 * 30


def test_cover_tree_satisfies_covering_and_separation_invariants():
    vectors = make_clustered_vectors(np.random.default_rng(1), 400, 3)
    tree = build_tree(vectors)

    def validate_subtree(node):
        children = range(
            tree["first_child"][node],
            tree["first_child"][node] + tree["n_children"][node],
        )
        members = [point for child in children for point in validate_subtree(child)]
        members = (
            members
            or tree["members"][tree["first_member"][node] :][
                : tree["n_members"][node]
            ].tolist()
        )
        assert (
            np.linalg.norm(
                vectors[members] - vectors[tree["centre"][node]], axis=1
            ).max()
            <= tree["radius"][node]
        )
        centres = vectors[tree["centre"][children]]
        sibling_distances = np.linalg.norm(centres[:, None] - centres, axis=2)[
            np.triu_indices(len(centres), 1)
        ]
        assert (
            sibling_distances > tree["radius"][node] / cover_tree.SCALE_BASE - 1e-3
        ).all()
        return members

    assert sorted(validate_subtree(0)) == list(range(400))


def test_tree_search_prunes_most_point_pairs_for_clustered_vectors(monkeypatch):
    vectors = make_clustered_vectors(np.random.default_rng(2), 3_000, 4)
    query_tree, data_tree = (
        {"vectors": points, **build_tree(points)} for points in (vectors[:300], vectors)
    )
    scored_counts = []
    original_check = cover_tree._may_hold_matches
    monkeypatch.setattr(
        cover_tree,
        "_may_hold_matches",
        lambda *args: scored_counts.append(args[4].size) or original_check(*args),
    )
    assert (
        sum(len(rows) for rows, _, _ in search_trees(query_tree, data_tree, 5))
        == 300 * 5
    )
    assert sum(scored_counts) < 0.2 * 300 * 3_000


def test_tree_search_raises_on_int64_score_overflow():
    vectors = np.array([[2**40]])
    with pytest.raises(OverflowError, match="too long"):
        next(search_trees(*[{"vectors": vectors, **build_tree(vectors)}] * 2, 1))


def test_exact_neighbours_matches_reference_sql_on_sample_data(spark, sample_dir):
    result_df = jobs.exact_neighbours(spark, sample_dir)
    assert_matches_corpus_sql(
        result_df, sample_dir, "embeddings", jobs_sql.EXACT_NEIGHBOURS
    )


def test_exact_search_handles_edge_case_rows(spark):
    embeddings_df = quantize(
        with_clashing_columns(make_embeddings_df(spark, EDGE_CASE_ROWS)), 256
    )
    result_df = exact_top_k(
        embeddings_df.filter("vec_id IN (0, 6, 7, 8)"), embeddings_df, 9
    )
    assert_same_rows(
        result_df,
        [
            (0, 1, 1, 65_536),
            (0, 2, 2, 65_536),
            (0, 3, 4, 0),
            (0, 4, 5, 0),
            (0, 5, 3, -256),
        ],
    )


def assert_high_recall(result_rows, vectors, query_stride, k):
    expected = {
        (query_id, vec_id)
        for query_id, _, vec_id, _ in brute_force_top_k(vectors, query_stride, k)
    }
    assert len(result_rows) == len(expected)
    assert len(
        {(row.query_id, row.vec_id) for row in result_rows} & expected
    ) >= 0.97 * len(expected)
    exact_scores = [vectors[row.query_id] @ vectors[row.vec_id] for row in result_rows]
    assert [row.score for row in result_rows] == pytest.approx(exact_scores, abs=1e-12)
    assert sorted(result_rows) == sorted(
        result_rows, key=lambda row: (row.query_id, -row.score, row.vec_id)
    )


def test_approximate_search_has_high_recall_with_varying_norms_across_blocks(spark):
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(6_000, 48)) * rng.uniform(0.5, 2, (6_000, 1)) + 0.3
    embeddings_df = make_embeddings_df(spark, enumerate(vectors.tolist()))
    result_df = approximate_neighbours(
        embeddings_df.filter("vec_id % 20 = 0"), embeddings_df, 20, block_size=2_500
    )
    assert_high_recall(result_df.collect(), vectors, 20, 20)


def test_approximate_search_has_high_recall_on_sample_data(spark, sample_dir):
    vectors = np.array(
        [
            vector
            for _, vector in sorted(
                read_table_rows(sample_dir, "embeddings", "vec_id", "embedding")
            )
        ]
    )
    assert_high_recall(
        jobs.nearest_neighbours(spark, sample_dir).collect(), vectors, 20, 20
    )


def test_approximate_search_scans_only_codes_and_reranks_few_candidates(
    spark, monkeypatch
):
    vectors = np.random.default_rng(6).normal(size=(8_000, 64))
    metrics = {}
    original_requests = one_bit_search._requests

    def spy_requests(queries, code_shards, *args):
        requests_df = original_requests(queries, code_shards, *args)
        metrics["shelves"] = [len(row.arrays) for row in code_shards.rows.collect()]
        metrics["reranked"] = sum(
            len(np.load(io.BytesIO(row.request))["places"])
            for row in requests_df.collect()
        )
        return requests_df

    monkeypatch.setattr(one_bit_search, "_requests", spy_requests)
    embeddings_df = make_embeddings_df(spark, enumerate(vectors.tolist()))
    result_df = approximate_neighbours(
        embeddings_df.filter("vec_id % 20 = 0"), embeddings_df, 5, block_size=200
    )
    assert_high_recall(result_df.collect(), vectors, 20, 5)
    assert len(metrics["shelves"]) == 3
    assert sum(metrics["shelves"]) < vectors.nbytes / 8
    assert metrics["reranked"] < 0.06 * 400 * 8_000


def test_skewed_block_is_reranked_across_multiple_tasks(spark, monkeypatch):
    vectors = np.random.default_rng(7).uniform(1, 2, size=(600, 16))
    vectors[:4] *= np.array([[400], [300], [200], [100]])
    monkeypatch.setattr(one_bit_search, "_REQUEST_BYTES_PER_TASK", 10_000)
    embeddings_df = make_embeddings_df(spark, enumerate(vectors.tolist()))
    assert_same_rows(
        approximate_neighbours(embeddings_df, embeddings_df, 3, block_size=100),
        brute_force_top_k(vectors, 1, 3),
    )


def test_inner_product_estimates_are_unbiased_with_calibrated_std_dev():
    rng = np.random.default_rng(4)
    queries = rng.normal(size=(100, 64))
    vectors = rng.normal(size=(500, 64))
    rotation = one_bit_search.random_rotation(64, 256, seed=0)
    codes = one_bit_search.encode(vectors, rotation)
    assert codes["bits"].nbytes == 500 * 256 // 8
    _, estimate, std_dev = next(
        one_bit_search.estimate_inner_products(queries, codes, rotation)
    )
    z_scores = (estimate - queries @ vectors.T) / std_dev
    assert (z_scores.mean(), z_scores.std()) == pytest.approx((0, 1), abs=0.05)


def test_approximate_search_handles_edge_case_rows(spark):
    embeddings_df = with_clashing_columns(make_embeddings_df(spark, EDGE_CASE_ROWS))
    result_df = approximate_neighbours(
        embeddings_df.filter("vec_id IN (0, 4, 5, 6, 7, 8)"), embeddings_df, 9
    )
    assert_same_rows(result_df, [(0, 1, 1, 1.0), (0, 2, 2, 1.0), (0, 3, 3, -0.001)])


@pytest.mark.parametrize("block_size", [20, 8192])
def test_ties_between_duplicate_vectors_are_broken_by_id(spark, block_size):
    embeddings_df = make_embeddings_df(
        spark, [(vec_id, [0.1, 0.7, -0.3]) for vec_id in range(500)]
    )
    result_df = approximate_neighbours(
        embeddings_df.filter("vec_id = 1"), embeddings_df, 3, block_size=block_size
    ).orderBy("rank")
    assert [row.vec_id for row in result_df.collect()] == [0, 2, 3]


@pytest.mark.parametrize("search", [exact_top_k, approximate_neighbours])
def test_search_returns_no_rows_when_either_input_is_empty(spark, search):
    non_empty_df = make_embeddings_df(spark, [(1, [1])], pa.int64())
    empty_df = make_embeddings_df(spark, [], pa.int64())
    assert search(non_empty_df, empty_df, 3).isEmpty()
    assert search(empty_df, non_empty_df, 3).isEmpty()
