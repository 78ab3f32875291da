"""Tests for line deduplication against a brute-force pairwise comparison of lines."""

import random
import string
from collections import Counter
from itertools import combinations

import pytest

from tests.comparing import assert_same_rows
from tests.llm.made_up import (
    assert_conflicting_columns_preserved,
    find_connected_components,
    make_documents_df,
    apply_random_edits,
    prose,
    run_without_python_udfs,
    with_clashing_columns,
    write_corpus,
)
from tunemill.llm import jobs, line_dedup
from tunemill.llm.line_dedup import (
    LineMatching,
    deduplicate_lines,
    deduplicate_lines_with_counts,
)


def shingles(line):
    return {line[start : start + 10] for start in range(max(len(line) - 9, 1))}


def similarity(left, right):
    return len(left & right) / len(left | right)


def brute_force_dedup_lines(rows):
    sets = {
        line: shingles(line)
        for _, text in rows
        for line in text.split("\n")
        if line.strip()
    }
    roots = find_connected_components(
        sets,
        (
            pair
            for pair in combinations(sets, 2)
            if similarity(*map(sets.get, pair)) >= 0.75
        ),
    )
    seen = set()
    for doc_id, text in sorted(rows):
        kept_lines = []
        for line in text.split("\n"):
            if line not in roots or roots[line] not in seen:
                kept_lines.append(line)
                seen.add(roots.get(line))
        n_lines = sum(line in roots for line in text.split("\n"))
        yield doc_id, "\n".join(kept_lines), n_lines, len(text.split("\n")) - len(
            kept_lines
        )


def test_chains_large_clusters_and_near_misses_match_brute_force(
    spark, tmp_path, small_keys_are_hot, checked_writes
):
    rng = random.Random(0)
    base_line = prose(rng, 40)
    held_out_line = prose(rng, 40)
    chain = [prose(rng, 40)]
    for _ in range(25):
        chain.append(apply_random_edits(rng, chain[-1], 1))
    lines = [
        base_line,
        *chain,
        *["all rights reserved"] * 200,
        *["ok", "", "  "] * 5,
        "日本語" * 9,
        "日本語" * 30,
    ]
    lines += [
        apply_random_edits(rng, base_line, rng.choice([1, 1, 1, 1, 5]))
        for _ in range(400)
    ]
    lines += [apply_random_edits(rng, held_out_line, 4) for _ in range(30)] + [
        prose(rng, rng.randint(1, 30)) for _ in range(100)
    ]
    rng.shuffle(lines)
    rows = [
        (rng.getrandbits(40), "\n".join(lines[start : start + 5]))
        for start in range(0, len(lines), 5)
    ]

    result_df = run_without_python_udfs(
        jobs.deduplicated_lines, spark, write_corpus(tmp_path, rows)
    )
    assert_same_rows(result_df, brute_force_dedup_lines(rows))


def test_lsh_banding_has_high_recall_near_threshold(spark):
    rng, pairs = random.Random(1), []
    while len(pairs) < 600:
        line = prose(rng, 35)
        if (
            0.75
            <= similarity(
                shingles(line), shingles(variant := apply_random_edits(rng, line, 2))
            )
            < 0.78
        ):
            pairs.append(f"{line}\n{variant}")
    buckets_df = (
        LineMatching()
        .buckets(make_documents_df(spark, enumerate(pairs)))
        .selectExpr("line", "explode(buckets) AS bucket")
    )
    candidates_df = (
        buckets_df.join(buckets_df.toDF("other", "bucket"), "bucket")
        .filter("line < other")
        .select("line", "other")
    )
    assert 0.99 * 600 <= candidates_df.distinct().count() <= 600


@pytest.mark.parametrize("length", [13, 17, 25, 41, 73, 209])
def test_lsh_banding_has_high_recall_at_threshold_across_line_lengths(spark, length):
    rng, n_pairs = random.Random(length), 3_000
    lines = [
        "".join(rng.choices(string.ascii_letters, k=length)) for _ in range(n_pairs)
    ]
    pairs = [(line, line[(length - 9) // 4 :]) for line in lines]
    assert {similarity(*map(shingles, pair)) for pair in pairs} == {0.75}
    bucketed_rows = (
        LineMatching()
        .buckets(make_documents_df(spark, enumerate(map("\n".join, pairs))))
        .collect()
    )
    bucket_sizes = Counter(bucket for row in bucketed_rows for bucket in row.buckets)
    assert (
        sum(
            any(bucket_sizes[bucket] > 1 for bucket in row.buckets)
            for row in bucketed_rows
        )
        >= 0.99 * 2 * n_pairs
    )


def make_templated_lines(rng, n_lines):
    prefix = "This entry was posted in the archive and is filed under the number "
    return [
        prefix + "".join(rng.choices(string.ascii_lowercase, k=16))
        for _ in range(n_lines)
    ]


def test_templated_lines_joined_on_rare_shingles_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(line_dedup, "_FEW_RIVALS", 5)
    rng = random.Random(4)
    lines = make_templated_lines(rng, 300)
    for line in rng.choices(lines, k=250):
        n_trimmed = rng.randint(2, 13)
        lines.append(
            line[:-n_trimmed]
            + "".join(
                rng.choices(string.ascii_uppercase, k=n_trimmed + rng.randint(-2, 6))
            )
        )
    rows = list(enumerate(rng.sample(lines, len(lines))))
    assert_same_rows(
        deduplicate_lines_with_counts(make_documents_df(spark, rows)),
        expected := list(brute_force_dedup_lines(rows)),
    )
    assert 50 < sum(n_removed for *_, n_removed in expected) < 450


def test_templated_lines_do_not_cause_quadratic_join(spark, monkeypatch):
    join_row_counts = []
    original_join = line_dedup.tiled_join

    def counting_join(*args):
        join_row_counts.append((joined_df := original_join(*args)).count())
        return joined_df

    monkeypatch.setattr(line_dedup, "tiled_join", counting_join)
    line_dedup.deduplicate_lines(
        make_documents_df(
            spark, enumerate(make_templated_lines(random.Random(5), 8_000))
        )
    )
    assert sum(join_row_counts) < 100 * 8_000


def test_repetitive_lines_of_different_lengths_share_all_buckets(spark):
    suffix = prose(random.Random(3), 12)
    buckets_df = LineMatching().buckets(
        make_documents_df(
            spark, [(n, "over and " * n + suffix) for n in (3, 200, 9_000)]
        )
    )
    assert len({tuple(row.buckets) for row in buckets_df.collect()}) == 1


def test_signature_depends_only_on_shingle_set_not_line_length(spark):
    cycles = ["abcdefghijk", "añb日c😀defghijklmnopqrstuvwxyz0123456789"]
    lines = [
        (cycle * 4)[: len(cycle) + 9 + extra] for cycle in cycles for extra in range(20)
    ]
    for matcher in (LineMatching(), LineMatching(n_bands=20, band_size=4)):
        counts_df = (
            matcher.buckets(make_documents_df(spark, enumerate(lines)))
            .groupBy("buckets")
            .count()
        )
        assert [row["count"] for row in counts_df.collect()] == [20, 20]


def test_handles_edge_case_rows(spark):
    long_line = prose(random.Random(2), 40_000)
    rows = [
        (None, "shared line\nonly without an id"),
        (1, None),
        (2, ""),
        (3, " \n\t"),
        (4, "shared line\n\nshared line\n"),
        (5, "repeated row"),
        (5, "repeated row"),
        (6, long_line),
        (7, f"{long_line} with an afterthought\n😀"),
        (8, "repeated row\n"),
    ]
    docs_df = with_clashing_columns(make_documents_df(spark, rows))
    result_df = deduplicate_lines(docs_df, drop_emptied=True)
    assert result_df.columns == docs_df.columns
    assert_conflicting_columns_preserved(actual := result_df.collect())
    expected = [
        (None, "only without an id"),
        *rows[1:4],
        (4, "shared line\n\n"),
        *rows[5:8],
        (7, "😀"),
    ]
    assert_same_rows([row[:2] for row in actual], expected)


def test_empty_input_returns_empty_result(spark):
    assert deduplicate_lines_with_counts(make_documents_df(spark, [])).isEmpty()
