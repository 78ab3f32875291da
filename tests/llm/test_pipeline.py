"""Test the pipeline on a synthetic corpus with low-quality text, duplicates and edge-case rows."""

import random
from collections import Counter

import corpus_pipeline
from tests.llm.made_up import (
    assert_conflicting_columns_preserved,
    junk,
    prose,
    with_clashing_columns,
    write_corpus,
)
from tests.made_up import make_df
from tunemill.llm import jobs
from tunemill.scratch import materialize


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    rng = random.Random(0)
    footer = prose(rng, 12)
    clean_texts = {n: prose(rng, 120) for n in range(150)}
    rows = [
        (n, f"{text}\n{footer}", ("a", "b", None)[n % 3])
        for n, text in clean_texts.items()
    ]
    rows += [(n, junk(rng, 120), "a") for n in range(200, 300)]
    # This duplicate has different line breaks, so it passes line dedup but has the same shingles.
    rewrapped = "".join(
        word + " \n"[index % 15 == 14]
        for index, word in enumerate(clean_texts[1].split())
    )
    rows += [
        (300, rows[0][1], "b"),
        (301, rewrapped, "b"),
        rows[2],
        (None, prose(rng, 30_000), "c"),
    ]
    data_dir = write_corpus(tmp_path, rows, [(n, int(n < 200), 0) for n in range(300)])

    docs = with_clashing_columns(jobs.read_corpus_table(spark, data_dir, "documents"))
    results = []
    for _, stage in corpus_pipeline.STAGES:
        columns = docs.columns
        docs = materialize(stage(spark, docs, data_dir))
        results.append(docs.collect())
        if stage is not corpus_pipeline.tokenize:
            assert docs.columns == columns
            assert_conflicting_columns_preserved(results[-1])

    filtered, line_deduped, doc_deduped, mixed, tokenized = (
        Counter(row.doc_id for row in result) for result in results
    )
    assert filtered == Counter([*clean_texts, 2, None, 300, 301])
    assert line_deduped == Counter([*clean_texts, 2, None, 301])
    assert [row.doc_id for row in results[1] if footer in row.text] == [0]
    assert doc_deduped == Counter([*clean_texts, None])
    assert mixed.keys() <= doc_deduped.keys() and max(mixed.values()) == 2
    assert tokenized == mixed
    assert all(
        row.decodes_back and row.n_tokens == len(row.token_ids) > 0
        for row in results[-1]
    )


def test_line_dedup_recomputes_n_chars(spark, tmp_path):
    rows = [
        (1, "a shared line", 13),
        (2, "a shared line\nnaïve 😀", 21),
        (3, None, 0),
        (4, "own", None),
    ]
    docs = make_df(spark, "doc_id bigint, text string, n_chars bigint", rows)
    deduped = corpus_pipeline.remove_repeated_lines(spark, docs, str(tmp_path))
    assert deduped.dtypes == docs.dtypes
    assert sorted(deduped.collect()) == [
        rows[0],
        (2, "naïve 😀", 7),
        rows[2],
        (4, "own", 3),
    ]


def test_only_mix_stage_drops_null_and_empty_texts(spark, tmp_path):
    data_dir = write_corpus(
        tmp_path, [(1, None, None), (2, "", "a"), (None, None, None)]
    )
    docs = jobs.read_corpus_table(spark, data_dir, "documents")
    counts = [
        len(stage(spark, docs, data_dir).collect())
        for _, stage in corpus_pipeline.STAGES
    ]
    assert counts == [3, 3, 3, 0, 3]


def test_empty_corpus_returns_empty_result(spark, tmp_path):
    result = corpus_pipeline.run(spark, write_corpus(tmp_path, []))
    assert result.columns == [
        "doc_id",
        "source",
        "token_ids",
        "n_tokens",
        "decodes_back",
    ]
    assert result.isEmpty()
