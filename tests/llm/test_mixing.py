"""Test that source mixes meet their targets and documents are sampled at their expected rates."""

import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tests.comparing import assert_distributed, assert_same_rows
from tests.llm.made_up import (
    assert_conflicting_columns_preserved,
    make_documents_df,
    prose,
    run_without_python_udfs,
    read_table_rows,
    with_clashing_columns,
)
from tunemill.llm import jobs
from tunemill.llm.columns import document_key
from tunemill.llm.mixing import MixRecipe, mix_sources, plan_mix

EDGE_CASE_ROWS = [
    (1, None, "a"),
    (2, " \t\n", "wordless"),
    (None, "one\x0btwo\u00a0two", "a"),
    (3, "same row", None),
    (3, "same row", None),
    (3, "same id but another text", None),
    (4, "long " * 200_000, "b"),
]


def compute_expected_targets(sizes, weights, total, max_copies):
    """Compute per-source targets by iteratively capping sources and redistributing the excess by weight."""
    targets = {}
    while remaining := [source for source in sizes if source not in targets]:
        size_per_weight = (total - sum(targets.values())) / sum(
            weights[source] for source in remaining
        )
        shares = {source: weights[source] * size_per_weight for source in remaining}
        capped = {
            source: max_copies * sizes[source]
            for source in remaining
            if shares[source] > max_copies * sizes[source]
        }
        targets |= capped or shares
    return targets


def assert_targets_are_met(plan):
    by_source = defaultdict(list)
    for row in plan:
        assert row.taken == row.copies * row.size <= 2 * row.size
        assert row.expected_copies - 1 < row.copies < row.expected_copies + 1
        by_source[row.source].append(row)
    for rows in by_source.values():
        assert (
            abs(sum(row.taken for row in rows) - rows[0].target)
            <= max(row.size for row in rows) / 2 + 1e-6
        )
        assert sum(row.expected_copies * row.size for row in rows) == pytest.approx(
            rows[0].target
        )


def test_sample_corpus_mix_meets_targets(spark, sample_dir, checked_writes):
    rows = read_table_rows(sample_dir, "documents", "doc_id", "text", "source")
    doc_sizes = {
        doc_id: len(re.findall(r"[^ \t-\r]+", text)) for doc_id, text, _ in rows
    }
    source_sizes = Counter()
    for doc_id, _, source in rows:
        source_sizes[source] += doc_sizes[doc_id]
    weights = {
        source: (3, 1, 2)[index % 3]
        for index, source in enumerate(sorted(source_sizes))
    }
    targets = compute_expected_targets(
        source_sizes, weights, 1.5 * source_sizes.total(), 2
    )

    result = run_without_python_udfs(jobs.source_mix, spark, sample_dir)
    assert_distributed(result)
    plan = result.collect()
    expected = [
        (doc_id, doc_sizes[doc_id], source_sizes[source], float(targets[source]))
        for doc_id, _, source in rows
    ]
    assert_same_rows([row[:4] for row in plan], expected)
    assert_targets_are_met(plan)


def test_weights_are_assigned_in_code_point_order_with_nulls_last(spark):
    sources = ["B", "a", "\uffee", "😀", None]
    docs = make_documents_df(
        spark, [(doc_id, "x " * 100, source) for doc_id, source in enumerate(sources)]
    )
    targets = dict(plan_mix(docs, jobs.MIX_RECIPE).select("source", "target").collect())
    # Of 750 words, the two sources with weight 3 are capped at 200 each; the remaining 350 are split 1:2:1.
    assert [targets[source] for source in sources] == pytest.approx(
        [200, 87.5, 175, 200, 87.5]
    )


def test_sampling_is_proportional_to_merit_and_independent_of_partitioning(spark):
    rng = random.Random(0)
    docs = make_documents_df(
        spark,
        [(n, prose(rng, 3), "hot" if n < 6_000 else "unlisted") for n in range(6_100)],
    )
    recipe = MixRecipe(
        {"hot": 1},
        total_share=0.8,
        merit=lambda size: F.lit([1, 2, 6])[(F.col("doc_id") % 3).cast("int")],
    )
    plan = plan_mix(docs, recipe).collect()
    assert_targets_are_met(plan)
    assert not any(row.copies for row in plan if row.source == "unlisted")
    mean_copies = [
        sum(row.copies for row in plan if row.doc_id % 3 == tier) / 2_000
        for tier in range(3)
    ]
    assert mean_copies == pytest.approx(
        [merit * 0.8 * 6_100 / 18_000 for merit in (1, 2, 6)], abs=0.03
    )
    assert_same_rows(plan_mix(docs.repartition(7), recipe), plan)


def test_sampling_matches_global_sort_by_pareto_rank(spark):
    rng = random.Random(1)
    recipe = MixRecipe([1], total_share=1.3)
    docs = make_documents_df(
        spark, [(n, prose(rng, rng.randint(1, 200)), "only") for n in range(500)]
    )
    hashes = dict(
        docs.select(
            "doc_id", F.xxhash64(F.lit(recipe.seed), document_key("source"))
        ).collect()
    )
    plan = plan_mix(docs, recipe).collect()

    def pareto_rank(row):
        uniform = hashes[row.doc_id] % 2**64 / 2**64
        probability = row.expected_copies % 1
        return uniform / (1 - uniform) / (probability / (1 - probability))

    copies = {row.doc_id: int(row.expected_copies) for row in plan}
    shortfall = plan[0].target - sum(copies[row.doc_id] * row.size for row in plan)
    for row in sorted(
        (row for row in plan if row.expected_copies % 1), key=pareto_rank
    ):
        if shortfall < row.size / 2:
            break
        copies[row.doc_id], shortfall = copies[row.doc_id] + 1, shortfall - row.size
    assert {row.doc_id: row.copies for row in plan} == copies


def test_plans_and_upsamples_edge_case_rows(spark):
    docs = with_clashing_columns(make_documents_df(spark, EDGE_CASE_ROWS))
    recipe = MixRecipe([1], total_share=5)
    expected = [
        (1, 0, 0),
        (2, 0, 0),
        (None, 2, 4),
        (3, 2, 4),
        (3, 2, 4),
        (3, 5, 10),
        (4, 200_000, 400_000),
    ]
    assert_same_rows(plan_mix(docs, recipe).select("doc_id", "size", "taken"), expected)
    mixed = mix_sources(docs, recipe)
    assert mixed.columns == docs.columns
    assert_conflicting_columns_preserved(rows := mixed.collect())
    assert_same_rows(
        [(row.doc_id, row.text, row.source) for row in rows], 2 * EDGE_CASE_ROWS[2:]
    )


@pytest.mark.parametrize("n_rows", [1_000, 70_001])
def test_duplicate_rows_meet_target(spark, n_rows):
    docs = spark.range(n_rows).selectExpr(
        "7L AS doc_id", "'three equal words' AS text", "'only' AS source"
    )
    plan = plan_mix(docs, MixRecipe([1], total_share=1.5)).collect()
    assert len(plan) == n_rows
    assert_targets_are_met(plan)


def test_mixing_duplicate_rows_matches_plan_and_preserves_extra_columns(spark):
    rng = random.Random(2)
    recipe = MixRecipe([1], total_share=1.4)
    rows = [
        row
        for n in range(40)
        for row in [(n, prose(rng, n + 1), "only")] * rng.choice([1, 1, 2, 7, 50])
    ]
    docs = spark.createDataFrame(
        [(*row, {"number": index}) for index, row in enumerate(rows)],
        "doc_id long, text string, source string, row map<string, int>",
    )
    plan = plan_mix(docs, recipe).collect()
    mixed = mix_sources(docs, recipe).collect()
    assert_targets_are_met(plan)
    copies = Counter(row.row["number"] for row in mixed)
    assert all(row[:3] == rows[row.row["number"]] for row in mixed)
    assert_same_rows(
        [(row[0], copies[index]) for index, row in enumerate(rows)],
        [(row.doc_id, row.copies) for row in plan],
    )
    assert (
        Counter(
            row.row["number"]
            for row in mix_sources(docs.repartition(5), recipe).collect()
        )
        == copies
    )


def test_empty_input_returns_empty_plan(spark):
    assert plan_mix(make_documents_df(spark, []), jobs.MIX_RECIPE).isEmpty()


def test_rejects_negative_weights():
    with pytest.raises(ValueError, match="weights"):
        MixRecipe([1, -1])
