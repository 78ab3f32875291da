"""A byte-level quality classifier, implemented as a small convolutional network in NumPy.

Each document is split into overlapping chunks that cover every window of its bytes. Learned filters are convolved
over a chunk's byte embeddings and max-pooled. A hidden layer maps the pooled values to the chunk's logit, and the
mean logit over all chunks gives the document's probability. Scoring maps over partitions and needs no shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunemill.llm.arrays import (
    byte_lengths,
    get_data_buffer,
    to_list_array,
    lengths_to_offsets,
    lengths_to_parent_indices,
    iter_chunk_slices,
    concat_ranges,
)
from tunemill.llm.columns import sanitized_text
from tunemill.llm.labelled import sample_labelled_docs
from tunemill.llm.logistic import sigmoid
from tunemill.scratch import Workspace

FILTER_WIDTH = 5
WINDOWS_PER_CHUNK = 256
CHUNK_BYTES = WINDOWS_PER_CHUNK + FILTER_WIDTH - 1
EMBEDDING_SIZE, N_FILTERS, N_HIDDEN = 6, 32, 24

# Pads texts that are shorter than one chunk.
_PAD_TOKEN = 256
_TEXT_BYTES_AT_ONCE = 2**20
_CHUNKS_PER_BATCH = 16
_DOCS_PER_CLASS_AND_STEP = 16
_CHUNKS_PER_DOC_AND_STEP = 3
_LEARNING_RATE = 0.02


class NetworkWeights(NamedTuple):
    """The weights of the classifier."""

    embedding: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_docs: int = 4096,
    n_steps: int = 500,
    seed: int = 0,
) -> NetworkWeights:
    """Train the classifier on the full texts of at most ``max_docs`` labelled documents.

    Each step samples documents, then chunks from anywhere in them. The executors extract the sampled chunks, so the
    driver collects at most 25 kB per step regardless of text length. See :func:`sample_labelled_docs` for how
    ``labels`` is interpreted. If either class has no examples, every text is scored with the smoothed proportion of
    label 1, which is 0.5 when there are no labels.
    """
    spark = docs.sparkSession
    with Workspace(spark) as workspace:
        sampled = sample_labelled_docs(docs, labels, max_docs)
        sample = workspace.table(
            sampled.selectExpr(
                "sha2(text, 256) AS key", "label", "binary(text) AS content"
            )
        )
        keys, sample_labels, lengths = (
            sample.select("key", "label", F.length("content"))
            .toArrow()
            .sort_by("key")
            .columns
        )
        starts, counts = _chunk_starts(lengths.to_numpy())

        def fetch_chunks(chunk_ids: np.ndarray) -> np.ndarray:
            offsets = np.searchsorted(chunk_ids, lengths_to_offsets(counts))
            starts_df = spark.createDataFrame(
                pa.table(
                    {"key": keys, "starts": to_list_array(offsets, starts[chunk_ids])}
                )
            )
            chunks_col = F.expr(
                f"transform(starts, start -> substring(content, int(start) + 1, {CHUNK_BYTES})) AS chunks"
            )
            chunks_by_doc = (
                sample.join(F.broadcast(starts_df), "key")
                .select("key", chunks_col)
                .toArrow()
                .sort_by("key")
            )
            return split_into_chunks(
                chunks_by_doc["chunks"].combine_chunks().flatten()
            )[0]

        return train(fetch_chunks, counts, sample_labels.to_numpy(), n_steps, seed)


def score_quality(docs: DataFrame, network: NetworkWeights) -> DataFrame:
    """Add or replace the ``score`` column with the probability of label 1, computed from the full ``text`` only.

    A null text is scored as an empty string, which is one chunk of padding. Rows are scored independently, so
    duplicate rows and nulls in other columns pass through. An empty input yields no rows.
    """
    return docs.withColumn("score", _quality_score(network))


def keep_good(
    docs: DataFrame, network: NetworkWeights, min_score: float = 0.5
) -> DataFrame:
    """Filter to the rows whose :func:`score_quality` score is at least ``min_score``, leaving all columns unchanged."""
    return docs.filter(_quality_score(network) >= min_score)


def _quality_score(network: NetworkWeights) -> Column:
    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for batch_slice in iter_chunk_slices(
                byte_lengths(texts), _TEXT_BYTES_AT_ONCE
            ):
                yield pa.array(predict_probabilities(network, texts[batch_slice]))

    return score(sanitized_text())


def _chunk_starts(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each chunk's offset in its text and the chunk count per text. The last chunk aligns with the text's end."""
    last_start = np.maximum(lengths - CHUNK_BYTES, 0)
    counts = -(-last_start // WINDOWS_PER_CHUNK) + 1
    return (
        np.minimum(
            concat_ranges(0, counts) * WINDOWS_PER_CHUNK, last_start.repeat(counts)
        ),
        counts,
    )


def split_into_chunks(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return all chunks of the texts, one per row, and the chunk count per text."""
    lengths = byte_lengths(texts)
    starts, counts = _chunk_starts(lengths)
    text_indices = lengths_to_parent_indices(counts)
    starts += lengths_to_offsets(lengths)[text_indices]
    padded = np.concatenate([get_data_buffer(texts), np.zeros(CHUNK_BYTES, np.uint8)])
    chunks = np.lib.stride_tricks.sliding_window_view(padded, CHUNK_BYTES)[
        starts
    ].astype(np.uint16)
    short_rows = np.flatnonzero(lengths[text_indices] < CHUNK_BYTES)
    chunks[short_rows] = np.where(
        np.arange(CHUNK_BYTES) < lengths[text_indices[short_rows], None],
        chunks[short_rows],
        _PAD_TOKEN,
    )
    return chunks, counts


def predict_probabilities(network: NetworkWeights, texts: pa.Array) -> np.ndarray:
    """Return the probability of label 1 for each text. The texts must be non-null."""
    chunks, counts = split_into_chunks(texts)
    starts = range(0, len(chunks), _CHUNKS_PER_BATCH)
    maxima = np.hstack(
        [
            _convolve(network, chunks[start : start + _CHUNKS_PER_BATCH]).max(axis=2)
            for start in starts
        ]
    )
    return sigmoid(_forward_head(network, maxima.T.astype(float), counts)[-1])


def _convolve(network: NetworkWeights, chunks: np.ndarray) -> np.ndarray:
    """Return the filter activations, with shape (filter, chunk, window)."""
    embedded = np.take(network.embedding, chunks, axis=1)
    windows = np.concatenate(
        [
            embedded[:, :, shift : shift + WINDOWS_PER_CHUNK]
            for shift in range(FILTER_WIDTH)
        ]
    )
    return (network.filters @ windows.reshape(len(windows), -1)).reshape(
        N_FILTERS, len(chunks), WINDOWS_PER_CHUNK
    )


def _forward_head(
    network: NetworkWeights, maxima: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Compute the hidden layer's input and output, and each document's logit, from the max-pooled activations."""
    pooled = maxima + network.filter_bias
    hidden = np.maximum(pooled @ network.hidden + network.hidden_bias, 0)
    return (
        pooled,
        hidden,
        np.bincount(lengths_to_parent_indices(counts), hidden @ network.output) / counts
        + network.output_bias,
    )


def compute_gradients(
    network: NetworkWeights, chunks: np.ndarray, counts: np.ndarray, labels: np.ndarray
) -> NetworkWeights:
    """Backpropagate the mean cross-entropy loss. Max pooling passes gradient only to each filter's argmax window."""
    activations = _convolve(network, chunks)
    max_indices = activations.argmax(axis=2, keepdims=True)
    pooled, hidden, logits = _forward_head(
        network, np.take_along_axis(activations, max_indices, axis=2)[:, :, 0].T, counts
    )

    grad_doc_logits = (sigmoid(logits) - labels) / len(labels)
    grad_chunk_logits = np.repeat(grad_doc_logits / counts, counts).astype(hidden.dtype)
    grad_hidden = np.outer(grad_chunk_logits, network.output) * (hidden > 0)
    grad_pooled = network.hidden @ grad_hidden.T

    # The tokens in each argmax window, with shape (filter, chunk, position in window).
    tokens = chunks[
        np.arange(len(chunks))[:, None], max_indices + np.arange(FILTER_WIDTH)
    ]
    windows = network.embedding.T[tokens].reshape(N_FILTERS, len(chunks), -1)
    kernels = network.filters.reshape(N_FILTERS, 1, FILTER_WIDTH, EMBEDDING_SIZE)
    grad_embedding = [
        np.bincount(
            tokens.ravel(),
            (grad_pooled[:, :, None] * kernels[..., dimension]).ravel(),
            _PAD_TOKEN + 1,
        )
        for dimension in range(EMBEDDING_SIZE)
    ]
    return NetworkWeights(
        embedding=np.array(grad_embedding),
        filters=(grad_pooled[:, None, :] @ windows)[:, 0],
        filter_bias=grad_pooled.sum(axis=1),
        hidden=pooled.T @ grad_hidden,
        hidden_bias=grad_hidden.sum(axis=0),
        output=grad_chunk_logits @ hidden,
        output_bias=grad_doc_logits.sum(keepdims=True),
    )


def _sample_chunks(
    offsets: np.ndarray, counts: np.ndarray, max_chunks: int, phase: float
) -> tuple[np.ndarray, np.ndarray]:
    """Sample up to ``max_chunks`` evenly spaced chunks per document. Return their ids and the count per document."""
    n_sampled = np.minimum(counts, max_chunks)
    doc_indices = lengths_to_parent_indices(n_sampled)
    return (
        offsets[doc_indices]
        + (
            (concat_ranges(0, n_sampled) + phase) * (counts / n_sampled)[doc_indices]
        ).astype(int),
        n_sampled,
    )


def _init_network(rng: np.random.Generator) -> NetworkWeights:
    fan_in = FILTER_WIDTH * EMBEDDING_SIZE
    network = NetworkWeights(
        embedding=rng.normal(size=(EMBEDDING_SIZE, _PAD_TOKEN + 1)),
        filters=rng.normal(size=(N_FILTERS, fan_in)) / math.sqrt(fan_in),
        filter_bias=np.zeros(N_FILTERS),
        hidden=rng.normal(size=(N_FILTERS, N_HIDDEN)) / math.sqrt(N_FILTERS),
        hidden_bias=np.zeros(N_HIDDEN),
        output=np.zeros(N_HIDDEN),
        output_bias=np.zeros(1),
    )
    return NetworkWeights(*(weights.astype(np.float32) for weights in network))


def train(
    fetch_chunks: Callable[[np.ndarray], np.ndarray],
    counts: np.ndarray,
    labels: np.ndarray,
    n_steps: int,
    seed: int,
) -> NetworkWeights:
    """Train with Adam on class-balanced batches, then shift the output bias to match the true class prior.

    ``counts`` holds the number of chunks per document, and chunk ids run consecutively across documents.
    ``fetch_chunks`` returns the chunks for an ascending array of ids.
    """
    rng = np.random.default_rng(seed)
    network = _init_network(rng)
    offsets = lengths_to_offsets(counts)[:-1]
    class_indices = [np.flatnonzero(labels == label) for label in (0, 1)]
    if n_steps and all(len(indices) for indices in class_indices):
        batches = np.hstack(
            [
                rng.choice(indices, (n_steps, _DOCS_PER_CLASS_AND_STEP))
                for indices in class_indices
            ]
        )
        samples = [
            _sample_chunks(
                offsets[batch], counts[batch], _CHUNKS_PER_DOC_AND_STEP, rng.random()
            )
            for batch in batches
        ]
        chunk_ids = np.unique(
            np.concatenate([sampled_ids for sampled_ids, _ in samples])
        )
        chunks = fetch_chunks(chunk_ids)
        network.filter_bias[:] = (
            -_convolve(network, rng.choice(chunks, 64)).max(axis=2).mean(axis=1)
        )
        first_moments, second_moments = (
            [np.zeros(weights.shape) for weights in network] for _ in range(2)
        )
        for step, (batch, (sampled_ids, n_sampled)) in enumerate(
            zip(batches, samples), start=1
        ):
            step_size = (
                _LEARNING_RATE
                * (1 - (step - 1) / n_steps)
                * math.sqrt(1 - 0.99**step)
                / (1 - 0.9**step)
            )
            grads = compute_gradients(
                network,
                chunks[np.searchsorted(chunk_ids, sampled_ids)],
                n_sampled,
                labels[batch],
            )
            for weights, grad, first_moment, second_moment in zip(
                network, grads, first_moments, second_moments
            ):
                first_moment += 0.1 * (grad - first_moment)
                second_moment += 0.01 * (np.square(grad) - second_moment)
                weights -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
    network.output_bias[:] += math.log(
        (len(class_indices[1]) + 1) / (len(class_indices[0]) + 1)
    )
    return network
