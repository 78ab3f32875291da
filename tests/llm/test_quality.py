"""Test the byte-level quality classifier's chunking, gradients and held-out accuracy."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.comparing import assert_same_rows
from tests.llm.made_up import (
    assert_conflicting_columns_preserved,
    make_documents_df,
    junk,
    prose,
    read_table_rows,
    with_clashing_columns,
    write_corpus,
)
from tests.made_up import make_df
from tunemill.llm import jobs, quality
from tunemill.llm.labelled import sample_labelled_docs

LABELS_SCHEMA = "doc_id bigint, label int"


@pytest.mark.parametrize("length", [259, 260, 261, 516, 517, 3_000])
def test_chunks_cover_every_byte_window(length):
    text = random.Random(length).randbytes(length)
    chunks, counts = quality.split_into_chunks(pa.array([b"before", b"", text])[1:])
    assert counts[0] == 1
    windows = {
        tuple(chunk[start : start + 5])
        for chunk in chunks[1:].tolist()
        for start in range(256)
    }
    assert {window for window in windows if max(window) < 256} == {
        tuple(text[i : i + 5]) for i in range(length - 4)
    }


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    texts = pa.array([prose(random.Random(n), 20 * n) for n in range(4)])
    labels, (chunks, counts) = np.array([0, 1, 1, 0]), quality.split_into_chunks(texts)
    initial_weights = quality.train(
        chunks.__getitem__, counts, labels, n_steps=0, seed=0
    )
    network = quality.NetworkWeights(
        *(rng.normal(size=weights.shape) * 0.3 for weights in initial_weights)
    )

    def compute_loss(**overrides):
        probabilities = quality.predict_probabilities(
            network._replace(**overrides), texts
        )
        return -np.mean(np.log(np.where(labels, probabilities, 1 - probabilities)))

    for name, gradient in (
        quality.compute_gradients(network, chunks, counts, labels)._asdict().items()
    ):
        weights, step = getattr(network, name), rng.normal(size=gradient.shape) * 1e-7
        difference = compute_loss(**{name: weights + step}) - compute_loss(
            **{name: weights - step}
        )
        assert difference / 2 == pytest.approx((gradient * step).sum(), rel=1e-4), name


def test_forward_pass_matches_reference_implementation():
    rng = np.random.default_rng(1)
    text = prose(random.Random(1), 130).encode()
    initial_weights = quality.train(
        None, np.zeros(0, int), np.zeros(0, int), n_steps=0, seed=0
    )
    network = quality.NetworkWeights(
        *(rng.normal(size=weights.shape) * 0.3 for weights in initial_weights)
    )
    log_odds = []
    for start in [*range(0, len(text) - 260, 256), len(text) - 260]:
        windows = [text[i : i + 5] for i in range(start, start + 256)]
        embedded = [
            np.concatenate([network.embedding[:, byte] for byte in window])
            for window in windows
        ]
        pooled = [
            max(kernel @ window for window in embedded) for kernel in network.filters
        ] + network.filter_bias
        log_odds.append(
            np.maximum(pooled @ network.hidden + network.hidden_bias, 0)
            @ network.output
        )
    expected = 1 / (1 + np.exp(-np.mean(log_odds) - network.output_bias))
    assert quality.predict_probabilities(network, pa.array([text])) == pytest.approx(
        expected
    )


def test_training_samples_every_chunk_of_long_text():
    chunks, counts = quality.split_into_chunks(
        pa.array([prose(random.Random(0), 1_500), "JUNK!!"])
    )
    sampled_indices = []
    quality.train(
        lambda indices: sampled_indices.extend(indices) or chunks[indices],
        counts,
        np.array([1, 0]),
        150,
        seed=0,
    )
    assert counts[0] > 32
    assert sampled_indices == list(range(len(chunks)))


def test_held_out_recall_on_sample_corpus(spark, sample_dir):
    labels = dict(read_table_rows(sample_dir, "labels", "doc_id", "quality"))
    scored = jobs.quality_scores(spark, sample_dir).collect()
    assert len(scored) == len(read_table_rows(sample_dir, "documents", "doc_id"))
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1) for row in scored
    )
    for label, min_recall in ((0, 0.85), (1, 0.97)):
        predictions = [
            row.predicted
            for row in scored
            if row.held_out and labels.get(row.doc_id) == label
        ]
        assert predictions.count(label) >= min_recall * len(predictions) > 0


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    rows = [(doc_id, "some text") for doc_id in range(30)]
    labels = [
        (doc_id, 0, 1) for doc_id in range(30) if zlib.crc32(b"%d" % doc_id) % 3 == 1
    ]
    assert {
        row.score
        for row in jobs.quality_scores(
            spark, write_corpus(tmp_path, rows, labels)
        ).collect()
    } == {0.5}


def test_scores_edge_case_rows_without_truncating_long_text(spark):
    rng = random.Random(0)
    examples = [(n, (prose if n % 2 else junk)(rng, 80)) for n in range(200)]
    network = quality.fit_quality_model(
        make_documents_df(spark, examples),
        make_df(spark, LABELS_SCHEMA, [(n, n % 2) for n in range(200)]),
        n_steps=120,
    )
    clean_text = prose(rng, 2_000)
    rows = [
        (1, None),
        (2, ""),
        (None, clean_text),
        (3, clean_text),
        (3, clean_text),
        (4, clean_text + " WHAT!! A!! MESS!!" * 100_000),
    ]
    docs = with_clashing_columns(make_documents_df(spark, rows)).withColumn(
        "score", F.lit("theirs")
    )
    assert_conflicting_columns_preserved(
        scored := quality.score_quality(docs, network).collect()
    )
    scores = {row.doc_id: row.score for row in scored}
    assert len(scored) == 6
    assert 0 <= scores[1] == pytest.approx(scores[2])
    assert scores[4] < 0.5 < scores[3] == pytest.approx(scores[None])
    filtered = quality.keep_good(docs.filter("doc_id > 2"), network)
    assert filtered.select("doc_id", "score").collect() == [(3, "theirs")] * 2
    assert quality.score_quality(make_documents_df(spark, []), network).isEmpty()


def test_training_sample_respects_limit_and_ignores_invalid_labels(spark):
    docs = make_documents_df(
        spark,
        [
            (1, "a"),
            (2, "a"),
            (3, None),
            (4, "b"),
            (5, "c"),
            (None, "d"),
            (6, "e"),
            (6, "f"),
        ],
    )
    labels = make_df(
        spark,
        LABELS_SCHEMA,
        [(1, 0), (2, 1), (3, 0), (4, None), (5, 7), (None, 1), (6, 0), (6, 0), (99, 1)],
    )
    assert_same_rows(
        sample_labelled_docs(docs, labels, 10), [("a", 1), ("", 0), ("f", 0)]
    )
    assert sample_labelled_docs(docs, labels, 1).count() == 1
