"""Tests for the Jaccard similarity join against a brute-force pairwise comparison of documents."""

import random
import re
from fractions import Fraction
from itertools import combinations

import pyarrow as pa

from tests.comparing import assert_same_rows
from tests.llm.made_up import (
    assert_conflicting_columns_preserved,
    assert_matches_corpus_sql,
    find_connected_components,
    make_documents_df,
    apply_random_edits,
    prose,
    with_clashing_columns,
)
from tunemill.llm import jobs, jobs_sql
from tunemill.llm.jaccard_join import (
    GroupPage,
    drop_near_duplicates,
    find_page_edges,
    near_duplicate_components,
)
from tunemill.llm.shingles import shingle_sets

LONG_TEXT = prose(random.Random(0), 150_000)
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n"),
    (4, ""),
    (5, "Too\x0bFEW words"),
    (6, " too few\nwords "),
    (None, "too few words"),
    (None, "nothing like it"),
    (7, "É"),
    (8, "é"),
    (9, "repeated row"),
    (9, "repeated row"),
    (10, LONG_TEXT),
    (11, f"{LONG_TEXT} and an afterthought"),
]


def shingles(text, n_words=5):
    words = [
        re.sub("[A-Z]", lambda match: match[0].lower(), word)
        for word in re.findall(r"[^ \t-\r]+", text or "")
    ]
    return {
        tuple(words[start : start + n_words])
        for start in range(max(len(words) - n_words + 1, bool(words)))
    }


def brute_force_components(rows, n_words, threshold_pct):
    sets = {doc_id: shingles(text, n_words) for doc_id, text in rows}
    pairs = combinations((doc_id for doc_id in sets if sets[doc_id]), 2)
    edges = (
        (a, b)
        for a, b in pairs
        if 100 * len(sets[a] & sets[b]) >= threshold_pct * len(sets[a] | sets[b])
    )
    roots = find_connected_components(sets, edges)
    return [(doc_id, len(sets[doc_id]), roots[doc_id]) for doc_id in sets]


def assert_components_match_brute_force(spark, n_words, threshold_pct):
    rng = random.Random(n_words)
    base_text = prose(rng, 80)
    held_out_text = prose(rng, 80)
    shared_suffix = prose(rng, 40)
    chain = [prose(rng, 60)]
    for _ in range(30):
        chain.append(apply_random_edits(rng, chain[-1], 1))
    texts = [
        *[base_text] * 50,
        *chain,
        *(
            apply_random_edits(rng, base_text, rng.choice([1, 2, 3, 12]))
            for _ in range(700)
        ),
    ]
    texts += [apply_random_edits(rng, held_out_text, 2) for _ in range(60)]
    texts += [f"{prose(rng, rng.randint(1, 30))} {shared_suffix}" for _ in range(60)]
    texts += [" ".join(rng.choices("ab", k=rng.randint(1, 12))) for _ in range(80)]
    # With five-word shingles, a Jaccard similarity of 3/4 is exactly at the threshold and 5/7 is just below it.
    texts += [
        "1 2 3 4 5 6 7",
        "1 2 3 4 5 6 7 8",
        "k l m n o p q r s",
        "k l m n o p q r s t u",
    ]
    rows = list(zip(rng.sample(range(-10_000, 10_000), len(texts)), texts))
    result_df = near_duplicate_components(
        make_documents_df(spark, rows), n_words, threshold_pct / 100
    )
    assert_same_rows(result_df, brute_force_components(rows, n_words, threshold_pct))


def test_five_word_shingles_match_brute_force_with_hot_keys_split(
    spark, small_keys_are_hot
):
    assert_components_match_brute_force(spark, 5, 75)


def test_bigrams_at_lower_threshold_match_brute_force(spark):
    assert_components_match_brute_force(spark, 2, 60)


def test_sample_matches_reference_sql(spark, sample_dir):
    assert_matches_corpus_sql(
        jobs.near_duplicates(spark, sample_dir),
        sample_dir,
        "documents",
        jobs_sql.NEAR_DUPLICATES,
    )


def test_assigns_components_to_edge_case_rows(spark):
    result_df = near_duplicate_components(
        with_clashing_columns(make_documents_df(spark, EDGE_CASE_ROWS))
    )
    roots = [1, 2, 3, 4, 5, 5, 5, None, 7, 8, 9, 9, 10, 10]
    assert_same_rows(
        result_df,
        [
            (doc_id, len(shingles(text)), root)
            for (doc_id, text), root in zip(EDGE_CASE_ROWS, roots)
        ],
    )


def test_keeps_one_edge_case_row_per_component(spark):
    docs_df = with_clashing_columns(make_documents_df(spark, EDGE_CASE_ROWS))
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert_conflicting_columns_preserved(rows := deduped_df.collect())
    assert_same_rows(
        [row[:2] for row in rows],
        [EDGE_CASE_ROWS[i] for i in (0, 1, 2, 3, 4, 7, 8, 9, 10, 12)],
    )


def test_empty_input_has_no_components(spark):
    assert near_duplicate_components(make_documents_df(spark, [])).isEmpty()


def test_shingle_set_sizes_for_sliced_array():
    texts = [
        "skipped",
        "",
        "a a a a a a a",
        " ",
        "a\u00a0b c d e f",
        "a b c d e f",
        "a",
    ]
    assert shingle_sets(pa.array(texts)[1:], 5)[1].tolist() == [
        len(shingles(text)) for text in texts[1:]
    ]


def test_page_token_union_covering_query_does_not_imply_edge():
    def make_page(**sets):
        return GroupPage.of(
            pa.array(
                [{"key": ord(key), "tokens": tokens} for key, tokens in sets.items()]
            )
        )

    queries = make_page(a=[1, 2, 3, 4], b=[1, 2, 8])
    edges = find_page_edges(
        queries, make_page(x=[1, 2, 8, 9], y=[3, 4, 6, 7]), Fraction(3, 4)
    )
    assert edges.T.tolist() == [[ord("x"), ord("b")]]
