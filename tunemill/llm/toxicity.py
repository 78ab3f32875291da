"""Toxic passage detection using maximal-scoring segments of word log-odds.

Terms (words and word prefixes) are counted in toxic and in clean documents, and their log-odds are smoothed by
a Dirichlet prior (Monroe, Colaresi and Quinn, 2008). A word's score is that of its highest-scoring term minus a
constant drift, and a linear-time scan finds all maximal segments (Ruzzo and Tompa, 1999). The top segment score of a
clean text follows a Gumbel distribution whose location depends on the text length (Karlin and Altschul, 1990). This
null distribution gives every passage a p-value, and the passages' evidence is calibrated into one probability per
document.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunemill.llm.arrays import (
    byte_lengths,
    get_data_buffer,
    to_list_array,
    lengths_to_offsets,
    lengths_to_parent_indices,
    iter_chunk_slices,
    run_start_mask,
)
from tunemill.llm.columns import unique_column_name, sanitized_text
from tunemill.llm.labelled import sample_labelled_docs
from tunemill.llm.logistic import fit_logistic, sigmoid
from tunemill.llm.sharing import broadcast_model
from tunemill.scratch import Workspace

# Word prefixes of these lengths are also terms, so that unseen forms of a toxic stem still match.
STEM_LENGTHS = (4, 5, 6, 7)
# Dirichlet prior pseudo-count per term, split between the classes in proportion to their total term counts.
PRIOR_DOCUMENTS = 4.0
# Log-odds are reduced by this many standard errors and then clipped at zero.
_SHRINKAGE_Z_SCORE = 2.0
# Per-word penalty that keeps segments from growing indefinitely.
DRIFT = 0.25
# The whole lexicon is broadcast to every task, at 24 bytes per term. A larger one is rejected, never truncated.
MAX_TERMS = 10_000_000

_HASH_BASE = 0x9E3779B97F4A7C15
_TEXT_BYTES_AT_ONCE = 2**20
_RESULT_SCHEMA = "score double, passages array<struct<start int, end int, log_odds double, p_value double>>"


class TokenizedTexts(NamedTuple):
    """The words of a batch of texts, in order, with their code point offsets from the start of their text."""

    counts: np.ndarray
    owners: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    # Each word's row index in ``terms``, which has one row of hashes per distinct word; a hash of 0 means no term.
    forms: np.ndarray
    terms: np.ndarray


class Segments(NamedTuple):
    """Maximal segments in order, each with its text index, first and last word indices, and score."""

    owners: np.ndarray
    firsts: np.ndarray
    lasts: np.ndarray
    scores: np.ndarray


@dataclass(frozen=True)
class Lexicon:
    """Hashed ``terms`` with their document frequencies in the toxic and clean classes."""

    terms: pd.Index
    n_toxic: np.ndarray
    n_clean: np.ndarray
    toxic_share: float

    def word_scores(
        self, tokens: TokenizedTexts, without_label: int | None = None
    ) -> np.ndarray:
        """Return each word's score. Set ``without_label`` for leave-one-out scores of training texts with that label."""
        toxic = (
            np.maximum(self.n_toxic - (without_label == 1), 0)
            + PRIOR_DOCUMENTS * self.toxic_share
        )
        clean = np.maximum(self.n_clean - (without_label == 0), 0) + PRIOR_DOCUMENTS * (
            1 - self.toxic_share
        )
        log_odds = np.log(toxic / clean) - math.log(
            self.toxic_share / (1 - self.toxic_share)
        )
        # Unknown terms get index -1, which selects the appended zero.
        shrunk_log_odds = np.append(
            np.maximum(
                log_odds - _SHRINKAGE_Z_SCORE * np.sqrt(1 / toxic + 1 / clean), 0
            ),
            0,
        )
        term_scores = shrunk_log_odds[
            self.terms.get_indexer(tokens.terms.ravel())
        ].reshape(tokens.terms.shape)
        return term_scores.max(axis=1)[tokens.forms] - DRIFT


@dataclass(frozen=True)
class GumbelParams:
    """Null distribution: a clean text of n words averages ``density * n * exp(-decay * s)`` segments scoring over s."""

    density: float
    decay: float

    @classmethod
    def fit(cls, max_scores: np.ndarray, n_words: np.ndarray) -> GumbelParams:
        """Fit by maximum likelihood to the top segment score of each clean text, where 0 means no segment."""
        # A one-word pseudo-observation with score 1 keeps the estimate finite when no clean text has a segment.
        max_scores, n_words = np.append(max_scores, 1.0), np.append(n_words, 1)
        n_observed = np.count_nonzero(max_scores)
        decays = np.geomspace(0.01, 20, 200)
        exposures = np.array(
            [n_words @ np.exp(-decay * max_scores) for decay in decays]
        )
        best_idx = np.argmax(
            n_observed * np.log(decays / exposures) - decays * max_scores.sum()
        )
        return cls(n_observed / exposures[best_idx], decays[best_idx])

    def surprise(self, scores: np.ndarray, n_words: np.ndarray) -> np.ndarray:
        """Return the negative log E-value, where the E-value is the number of such segments expected by chance."""
        return self.decay * scores - np.log(self.density * n_words)

    def evidence(
        self, owners: np.ndarray, scores: np.ndarray, n_words: np.ndarray
    ) -> np.ndarray:
        """Return calibration features per text: an intercept, and the maximum and total evidence of its segments."""
        per_segment = np.logaddexp(0, self.surprise(scores, n_words[owners]))
        best = np.zeros(len(n_words))
        np.maximum.at(best, owners, per_segment)
        return np.column_stack(
            [
                np.ones(len(best)),
                np.log1p(best),
                np.log1p(np.bincount(owners, per_segment, len(best))),
            ]
        )


@dataclass(frozen=True)
class ToxicityModel:
    """The lexicon, the null distribution of segment scores, and the coefficients that map evidence to log-odds."""

    lexicon: Lexicon
    chance: GumbelParams
    coefficients: np.ndarray

    def judge(self, texts: pa.Array, significance: float) -> pa.StructArray:
        """Return the ``score`` and the significant ``passages`` of each text. Texts must be non-null."""
        tokens = tokenize(texts)
        segments = find_maximal_segments(
            self.lexicon.word_scores(tokens), tokens.counts
        )
        score = sigmoid(
            self.chance.evidence(segments.owners, segments.scores, tokens.counts)
            @ self.coefficients
        )
        p_values = -np.expm1(
            -np.exp(
                -self.chance.surprise(segments.scores, tokens.counts[segments.owners])
            )
        )
        fields = [
            tokens.starts[segments.firsts],
            tokens.ends[segments.lasts],
            segments.scores,
            p_values,
        ]
        is_significant = p_values <= significance
        passages = pa.StructArray.from_arrays(
            [field[is_significant] for field in fields],
            ["start", "end", "log_odds", "p_value"],
        )
        offsets = lengths_to_offsets(
            np.bincount(segments.owners[is_significant], minlength=len(texts))
        )
        return pa.StructArray.from_arrays(
            [score, to_list_array(offsets, passages)], ["score", "passages"]
        )


def fit_toxicity_model(
    docs: DataFrame, labels: DataFrame, max_docs: int = 20_000
) -> ToxicityModel:
    """Fit a model on at most ``max_docs`` labelled documents, using all terms and segments of their full texts.

    See :func:`sample_labelled_docs` for how ``labels`` is interpreted. Counting and scanning run on the executors;
    only the lexicon and a few values per sampled text are collected. Without toxic examples no text scores 0.5 or more.
    """
    with Workspace(docs.sparkSession) as workspace:
        sample = workspace.table(sample_labelled_docs(docs, labels, max_docs))
        lexicon = _fit_lexicon(workspace, sample)
        get_lexicon = broadcast_model(docs.sparkSession, lexicon)

        def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            local_lexicon = get_lexicon()
            return (
                scan_leave_one_out(local_lexicon, texts, label)
                for texts, label in _iter_texts_by_label(batches)
            )

        segment_scores = sample.mapInArrow(
            scan_batches, "label long, n_words long, scores array<double>"
        )
        return calibrate(lexicon, workspace.table(segment_scores))


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, significance: float = 0.01
) -> DataFrame:
    """Add or replace ``score`` (the probability of label 1) and ``passages``, using only the full ``text`` column.

    Passages have a p-value of at most ``significance``; ``start`` and the exclusive ``end`` are code point offsets.
    A null, empty or wordless text has no passages and gets the baseline score for no evidence. Rows are scored
    independently, so duplicate rows and nulls in other columns pass through, and empty input gives empty output.
    """
    get_model = broadcast_model(docs.sparkSession, model)

    @F.arrow_udf(_RESULT_SCHEMA)
    def score_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        local_model = get_model()
        for texts in batches:
            for chunk in iter_chunk_slices(byte_lengths(texts), _TEXT_BYTES_AT_ONCE):
                yield local_model.judge(texts[chunk], significance)

    temp_col = unique_column_name(docs, "judged")
    fields = {field: F.col(temp_col)[field] for field in ("score", "passages")}
    return (
        docs.withColumn(temp_col, score_texts(sanitized_text()))
        .withColumns(fields)
        .drop(temp_col)
    )


def tokenize(texts: pa.Array) -> TokenizedTexts:
    """Split texts into lower-cased alphanumeric words, and hash each word and its prefixes."""
    padded_texts = pc.binary_join_element_wise(
        pc.utf8_lower(texts).cast(pa.string()), "", " "
    )
    characters = np.frombuffer(
        get_data_buffer(padded_texts).tobytes().decode().encode("utf-32-le"), "<U1"
    )
    boundaries = np.flatnonzero(np.diff(np.strings.isalnum(characters), prepend=False))
    starts, ends = boundaries[::2], boundaries[1::2]
    text_starts = lengths_to_offsets(pc.utf8_length(padded_texts).to_numpy())
    counts = np.diff(np.searchsorted(starts, text_starts))

    # With a polynomial hash modulo 2**64, the hash of any substring can be computed from two prefix sums.
    powers = np.cumprod(np.full(len(characters), _HASH_BASE, np.uint64))
    prefix_sums = np.zeros(len(characters) + 1, np.uint64)
    np.cumsum(powers * characters.view("<u4"), out=prefix_sums[1:])
    inverse_power = np.uint64(pow(_HASH_BASE, -len(characters), 2**64))

    def hash_substrings(start: np.ndarray, stop: np.ndarray) -> np.ndarray:
        return (
            (prefix_sums[stop] - prefix_sums[start])
            * powers[::-1][start]
            * inverse_power
        ).view(np.int64)

    word_ids, word_hashes = pd.factorize(hash_substrings(starts, ends))
    representatives = np.zeros(len(word_hashes), int)
    representatives[word_ids] = np.arange(len(word_ids))
    start = starts[representatives]
    stop = ends[representatives]
    stem_hashes = [
        hash_substrings(start, np.where(start + length <= stop, start + length, start))
        for length in STEM_LENGTHS
    ]
    owners = lengths_to_parent_indices(counts)
    word_offsets = (
        (position - text_starts[owners]).astype(np.int32) for position in (starts, ends)
    )
    # The bitwise complement distinguishes a whole word from a stem with the same letters.
    return TokenizedTexts(
        counts,
        owners,
        *word_offsets,
        word_ids,
        np.column_stack([~word_hashes, *stem_hashes]),
    )


def find_maximal_segments(scores: np.ndarray, counts: np.ndarray) -> Segments:
    """Find all maximal-scoring segments in each text. ``counts`` gives the number of consecutive scores per text."""
    segments = [
        (owner, start + first, start + last, score)
        for owner, (start, stop) in enumerate(
            pairwise(lengths_to_offsets(counts).tolist())
        )
        for first, last, score in _scan(scores[start:stop])
    ]
    owners, firsts, lasts, totals = np.array(segments, float).reshape(-1, 4).T
    return Segments(
        owners.astype(int), firsts.astype(int), lasts.astype(int), totals.copy()
    )


def _scan(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """Run the Ruzzo-Tompa algorithm on one text. Only positive scores need to be visited."""
    positive = np.flatnonzero(scores > 0)
    # Per segment: first and last index, cumulative sum before and after, and the nearest earlier segment with a
    # lower starting sum.
    stack: list[tuple[int, int, float, float, int]] = []
    for last, high, score in zip(
        positive.tolist(),
        np.cumsum(scores)[positive].tolist(),
        scores[positive].tolist(),
    ):
        first, low, prev_idx = last, high - score, len(stack) - 1
        while True:
            while prev_idx >= 0 and stack[prev_idx][2] >= low:
                prev_idx = stack[prev_idx][4]
            if prev_idx < 0 or stack[prev_idx][3] >= high:
                break
            merge_idx = prev_idx
            first, _, low, _, prev_idx = stack[merge_idx]
            del stack[merge_idx:]
        stack.append((first, last, low, high, prev_idx))
    return [(first, last, high - low) for first, last, low, high, _ in stack]


def _iter_texts_by_label(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.Array, int]]:
    for batch in batches:
        for label in (0, 1):
            texts = batch["text"].filter(pc.equal(batch["label"], label))
            yield from (
                (texts[chunk], label)
                for chunk in iter_chunk_slices(byte_lengths(texts), _TEXT_BYTES_AT_ONCE)
            )


def count_document_frequencies(texts: pa.Array, label: int) -> pa.RecordBatch:
    """Count the texts that contain each ``term``. Counting once per text keeps a repetitive document from dominating."""
    tokens = tokenize(texts)
    term_ids, terms = pd.factorize(tokens.terms.ravel())
    term_doc_keys = np.sort(
        term_ids.reshape(tokens.terms.shape)[tokens.forms] * len(texts)
        + tokens.owners[:, None],
        axis=None,
    )
    doc_freqs = np.bincount(term_doc_keys[run_start_mask(term_doc_keys)] // len(texts))[
        terms != 0
    ]
    return pa.record_batch(
        {
            "term": terms[terms != 0],
            "n_toxic": doc_freqs * label,
            "n_clean": doc_freqs * (1 - label),
        }
    )


def _fit_lexicon(workspace: Workspace, sample: DataFrame) -> Lexicon:
    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            count_document_frequencies(texts, label)
            for texts, label in _iter_texts_by_label(batches)
        )

    sum_exprs = {
        name: F.coalesce(F.sum(name), F.lit(0)).alias(name)
        for name in ("n_toxic", "n_clean")
    }
    partial_counts = sample.mapInArrow(
        count_terms, "term long, n_toxic long, n_clean long"
    )
    counts, totals = workspace.measured(
        partial_counts.groupBy("term").agg(*sum_exprs.values()), **sum_exprs
    )
    toxic_share = (totals["n_toxic"] + 1) / (totals["n_toxic"] + totals["n_clean"] + 2)

    n_toxic = F.col("n_toxic")
    term_toxic_share = (n_toxic + PRIOR_DOCUMENTS * toxic_share) / (
        n_toxic + F.col("n_clean") + PRIOR_DOCUMENTS
    )
    toxic_terms = counts.where((n_toxic > 1) & (term_toxic_share > toxic_share))
    if (n_terms := toxic_terms.count()) > MAX_TERMS:
        raise ValueError(
            f"A lexicon of {n_terms} terms is too large to send to every task; lower max_docs."
        )
    terms, *columns = (column.to_numpy() for column in toxic_terms.toArrow().columns)
    return Lexicon(pd.Index(terms), *columns, toxic_share)


def scan_leave_one_out(lexicon: Lexicon, texts: pa.Array, label: int) -> pa.RecordBatch:
    """Return the ``label``, ``n_words`` and segment ``scores`` of each training text, excluding its own term counts."""
    tokens = tokenize(texts)
    segments = find_maximal_segments(
        lexicon.word_scores(tokens, without_label=label), tokens.counts
    )
    scores = to_list_array(
        lengths_to_offsets(np.bincount(segments.owners, minlength=len(texts))),
        segments.scores,
    )
    return pa.record_batch(
        {
            "label": np.full(len(texts), label),
            "n_words": tokens.counts,
            "scores": scores,
        }
    )


def calibrate(lexicon: Lexicon, segment_scores: DataFrame) -> ToxicityModel:
    """Fit the null distribution, then a logistic model of label 1, on the output of :func:`scan_leave_one_out`."""

    def collect_sorted(df: DataFrame) -> np.ndarray:
        return np.array(sorted(df.collect()), float).reshape(-1, len(df.columns))

    clean_df = segment_scores.where("label = 0").selectExpr(
        "coalesce(array_max(scores), 0D)", "n_words"
    )
    null_distribution = GumbelParams.fit(*collect_sorted(clean_df).T)

    def compute_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for labels, n_words, scores in (batch.columns for batch in batches):
            owners = lengths_to_parent_indices(scores.value_lengths().to_numpy())
            features = null_distribution.evidence(
                owners, scores.flatten().to_numpy(), n_words.to_numpy()
            )
            yield pa.record_batch(
                [labels, *features.T.copy()], ["label", "constant", "best", "total"]
            )

    training_data = collect_sorted(
        segment_scores.mapInArrow(
            compute_features, "label long, constant double, best double, total double"
        )
    )
    labels = training_data[:, 0]
    features = training_data[:, 1:]
    coefficients = fit_logistic(
        features,
        labels,
        np.ones(len(labels)),
        prior=np.array([-3.0, 1.0, 1.0]),
        penalty=0.5,
    )
    return ToxicityModel(lexicon, null_distribution, coefficients)
