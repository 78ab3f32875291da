"""Test maximal-scoring segments against brute force, and toxicity detection on held-out documents."""

import math
import random
import zlib

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from tests.llm.made_up import (
    assert_conflicting_columns_preserved,
    make_documents_df,
    prose,
    read_table_rows,
    with_clashing_columns,
    write_corpus,
)
from tests.made_up import make_df
from tunemill.llm import jobs, toxicity

# Synthetic insults used as test data.
INSULTS = ["zorkhead", "zorkface", "quibblewit", "vexmonger"]


def brute_force_segments(scores, start=0):
    """Find maximal segments by taking the highest-scoring one (shortest on ties) and recursing on both sides."""
    candidates = [
        (sum(scores[a:b]), a - b, a, b)
        for a in range(len(scores))
        for b in range(a + 1, len(scores) + 1)
    ]
    total, _, a, b = max(candidates, default=(0, 0, 0, 0))
    if total <= 0:
        return []
    left = brute_force_segments(scores[:a], start)
    right = brute_force_segments(scores[b:], start + b)
    return [*left, (start + a, start + b - 1, total), *right]


def test_maximal_segments_match_brute_force():
    rng = np.random.default_rng(0)
    counts = rng.integers(0, 25, 300)
    scores = rng.integers(-5, 5, counts.sum())
    expected = [
        (doc_index, *segment)
        for doc_index, start in enumerate(np.cumsum(counts) - counts)
        for segment in brute_force_segments(
            scores[start : start + counts[doc_index]].tolist(), start
        )
    ]
    assert (
        list(zip(*toxicity.find_maximal_segments(scores.astype(float), counts)))
        == expected
    )


def test_tokenize_returns_code_point_offsets_and_shared_stems():
    words = toxicity.tokenize(
        pa.array(["skipped", "😀 Zorkhead, ZORKFACE", "", "?!", "é zorkhead"])[1:]
    )
    assert words.counts.tolist() == [2, 0, 0, 2]
    assert list(zip(words.starts, words.ends)) == [(2, 10), (12, 20), (0, 1), (2, 10)]
    zorkhead_terms, zorkface_terms, _, lowercase_zorkhead_terms = words.terms[
        words.forms
    ]
    assert (zorkhead_terms == lowercase_zorkhead_terms).all()
    assert (zorkhead_terms == zorkface_terms).tolist() == [
        False,
        True,
        False,
        False,
        False,
    ]


def test_gumbel_fit_recovers_known_parameters():
    rng = np.random.default_rng(1)
    n_words = rng.integers(10, 2_000, 20_000)
    max_scores = np.maximum(
        (rng.gumbel(size=20_000) + np.log(0.002 * n_words)) / 1.5, 0
    )
    fitted = toxicity.GumbelParams.fit(max_scores, n_words)
    assert (fitted.density, fitted.decay) == pytest.approx((0.002, 1.5), rel=0.06)


def test_multi_passage_score_matches_reference_implementation():
    rng = random.Random(2)
    counts = {"zork": (40, 1), "vex": (30, 9), "meh": (3, 20)}
    terms = toxicity.tokenize(pa.array([" ".join(counts)])).terms[:, 0]
    lexicon = toxicity.Lexicon(
        pd.Index(terms), *np.array(list(counts.values())).T, toxic_share=0.25
    )
    model = toxicity.ToxicityModel(
        lexicon, toxicity.GumbelParams(0.01, 1.5), np.array([-3, 0.5, 0.4])
    )
    words = rng.choices([*counts, "fine"], [1, 1, 3, 30], k=150)

    def score_word(word):
        n_toxic, n_clean = (
            n + prior for n, prior in zip(counts.get(word, (0, 0)), (1, 3))
        )
        return (
            max(
                math.log(3 * n_toxic / n_clean)
                - 2 * math.sqrt(1 / n_toxic + 1 / n_clean),
                0,
            )
            - 0.25
        )

    segments = brute_force_segments(list(map(score_word, words)))
    evidence = [
        math.log1p(math.exp(1.5 * total) / (0.01 * len(words)))
        for *_, total in segments
    ]
    log_odds = -3 + 0.5 * math.log1p(max(evidence)) + 0.4 * math.log1p(sum(evidence))
    assert len(segments) > 1
    (prediction,) = model.judge(pa.array([" ".join(words)]), significance=1).to_pylist()
    assert prediction["score"] == pytest.approx(1 / (1 + math.exp(-log_odds)))


def test_calibration_uses_all_segments_to_separate_classes(spark):
    rows = [(label, 9_000, [3.0] * (1_000 if label else 100)) for label in (0, 1) * 40]
    model = toxicity.calibrate(
        None,
        spark.createDataFrame(rows, "label long, n_words long, scores array<double>"),
    )
    evidence = model.chance.evidence(
        np.repeat([0, 1], [100, 1_000]), np.full(1_100, 3.0), np.full(2, 9_000)
    )
    assert np.sign(evidence @ model.coefficients).tolist() == [-1, 1]


def test_rejects_lexicon_exceeding_max_terms(spark, monkeypatch):
    monkeypatch.setattr(toxicity, "MAX_TERMS", 2)
    docs = make_documents_df(
        spark,
        [(0, "kind words of all sorts"), (1, "zorkhead one"), (2, "zorkhead two")],
    )
    with pytest.raises(ValueError, match="max_docs"):
        toxicity.fit_toxicity_model(
            docs, make_df(spark, "doc_id bigint, label int", [(0, 0), (1, 1), (2, 1)])
        )


def test_held_out_recall_on_large_sample_corpus(spark, tables):
    labels = dict(read_table_rows(tables["large"], "labels", "doc_id", "toxic"))
    scored = jobs.toxicity_scores(spark, tables["large"]).collect()
    assert len(scored) == len(read_table_rows(tables["large"], "documents", "doc_id"))
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in scored
    )
    for label, min_recall in ((0, 0.99), (1, 0.85)):
        predictions = [
            row.predicted
            for row in scored
            if row.held_out and labels.get(row.doc_id) == label
        ]
        assert predictions.count(label) >= min_recall * len(predictions) > 0


def test_scores_edge_case_rows_and_finds_all_passages_in_long_text(spark):
    rng = random.Random(0)
    examples = [
        (n, " ".join([prose(rng, 50), *rng.sample(INSULTS, 2 * (n % 5 == 0))]))
        for n in range(600)
    ]
    labels = make_df(
        spark, "doc_id bigint, label int", [(n, int(n % 5 == 0)) for n in range(600)]
    )
    model = toxicity.fit_toxicity_model(make_documents_df(spark, examples), labels)

    passages = ["Quibblewit, you zorkbrain vexmonger", "zorkface zorkhead quibblewit"]
    clean_text = prose(rng, 100_000)
    long_text = f"😀 {passages[0]}. {clean_text} {passages[1]}"
    rows = [
        (1, None),
        (2, ""),
        (None, "..."),
        (3, clean_text),
        (4, long_text),
        (4, long_text),
    ]
    scored = toxicity.score_toxicity(
        with_clashing_columns(make_documents_df(spark, rows)), model
    ).collect()
    assert_conflicting_columns_preserved(scored)
    assert len(scored) == 6
    for row in scored:
        assert (row.score >= 0.5) == (row.doc_id == 4)
        assert [row.text[span.start : span.end] for span in row.passages] == (
            passages if row.doc_id == 4 else []
        )
    assert toxicity.score_toxicity(make_documents_df(spark, []), model).isEmpty()


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    rows = [(doc_id, f"{INSULTS[0]} {doc_id}") for doc_id in range(200)]
    labels = [
        (doc_id, 1, 1) for doc_id in range(200) if zlib.crc32(b"%d" % doc_id) % 5 == 0
    ]
    scored = jobs.toxicity_scores(spark, write_corpus(tmp_path, rows, labels)).collect()
    assert len({row.score for row in scored}) == 1
    assert not any(row.predicted for row in scored)
