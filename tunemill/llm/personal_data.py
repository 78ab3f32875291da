"""PII detection by weak supervision (Ratner et al., 2017), using only DataFrame operations.

Regex detectors generate candidate spans, and regex, gazetteer and context labelers vote on them. No hand labels are
needed: expectation-maximisation estimates each labeler's reliability from vote agreement across the corpus.
The resulting soft labels train a logistic span classifier, which also uses a span's kind and shape as features. A
span on which all labelers abstain is labelled with the base rate. Both models are fitted to corpus-wide counts of
each feature combination, a table whose size is independent of the corpus size.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tunemill.llm.columns import left_join_columns, document_key, let
from tunemill.llm.logistic import fit_logistic, sigmoid
from tunemill.llm.span_labelers import (
    DETECTORS,
    PII_KINDS,
    SpanDetector,
    is_valid_match,
    labeler_votes,
)
from tunemill.scratch import materialize

# Prior probability that a candidate without votes is PII.
BASE_RATE = 0.3
# Prior accuracy of each labeler, and the strength of that prior as a pseudo-count of votes.
PRIOR_RELIABILITY, PRIOR_VOTES = 0.8, 20

_CONTEXT_CHARACTERS = 40


@dataclass(frozen=True)
class SpanModel:
    """Estimated labeler accuracies, and the classifier's weights for votes and span features (``traits``)."""

    reliabilities: dict[str, float]
    vote_weights: dict[str, float]
    trait_weights: dict[str, float]

    def probability(self) -> Column:
        """Return the probability that a :func:`find_candidate_spans` row is PII. Unseen features have zero weight."""
        names = F.lit(["", *self.trait_weights])
        weights = F.lit([0.0, *self.trait_weights.values()])
        weight_map = F.map_from_arrays(names, weights)
        feature_score = F.aggregate(
            "traits",
            F.lit(0.0),
            lambda acc, feature: acc + F.nvl(weight_map[feature], F.lit(0.0)),
        )
        vote_score = sum(
            F.col("votes")[name] * weight for name, weight in self.vote_weights.items()
        )
        return 1 / (1 + F.exp(-(_logit(BASE_RATE) + vote_score + feature_score)))


def detect_pii(
    docs: DataFrame, model: SpanModel | None = None, min_probability: float = 0.5
) -> DataFrame:
    """Add or replace the ``spans`` column with the PII found in each full ``text``, ordered by kind and then start.

    A span has a ``kind``, a ``start`` and an exclusive ``end`` in code points, a ``probability``, and an ``is_base``
    flag for valid strict matches. Base spans are always included; others only if the classifier accepts them and
    they overlap no base span. If no ``model`` is given, one is fitted to these documents.

    A null or empty text has no spans. Every input row, including duplicates and rows with a null id, yields one
    output row with its other columns unchanged. An empty input yields no rows.
    """
    candidates = materialize(find_candidate_spans(docs).hint("rebalance"))
    model = model or fit_span_model(candidates)
    accepted = candidates.withColumn("probability", model.probability()).filter(
        F.col("is_base")
        | (~F.col("is_strict") & (F.col("probability") >= min_probability))
    )

    doc_window = Window.partitionBy("doc")
    base_end = F.max(F.when(F.col("is_base"), F.col("end"))).over(
        doc_window.orderBy("start")
    )
    base_start = F.min(F.when(F.col("is_base"), F.col("start"))).over(
        doc_window.orderBy(F.desc("start"))
    )
    overlaps = F.coalesce(
        (base_end > F.col("start")) | (base_start < F.col("end")), F.lit(False)
    )
    span = F.struct("kind", "start", "end", "probability", "is_base").alias("span")
    sorted_spans = F.sort_array(
        F.collect_list(
            F.struct(F.array_position(F.lit(list(PII_KINDS)), F.col("kind")), span)
        )
    )
    spans_by_doc = (
        accepted.withColumn("overlaps", overlaps)
        .filter("is_base OR NOT overlaps")
        .groupBy("doc")
        .agg(sorted_spans["span"].alias("spans"))
    )
    return left_join_columns(docs, document_key(), spans_by_doc).withColumn(
        "spans", F.coalesce("spans", F.array())
    )


def find_candidate_spans(docs: DataFrame) -> DataFrame:
    """Return each detector's leftmost non-overlapping matches per ``doc``, with their ``votes`` and ``traits``."""
    matches = docs.select(document_key().alias("doc"), "text").select(
        F.inline(
            let(
                F.col("doc"),
                lambda doc: F.concat(
                    *(_find_matches(doc, detector) for detector in DETECTORS)
                ),
            )
        )
    )
    # A match's end offset is the running sum of match and gap lengths, up to and including that match.
    running_window = Window.partitionBy("doc", "kind", "is_strict").orderBy("number")
    kind, value, before, is_strict, is_base = map(
        F.col, ("kind", "value", "before", "is_strict", "is_base")
    )
    vote_columns = (
        vote.alias(name)
        for name, vote in labeler_votes(kind, value, before, is_strict, is_base).items()
    )
    return (
        matches.distinct()
        .withColumn("end", F.sum(F.col("gap") + F.length(value)).over(running_window))
        .withColumn("is_base", is_strict & is_valid_match(kind, value))
        .select(
            "doc",
            kind,
            (F.col("end") - F.length(value)).alias("start"),
            "end",
            is_strict,
            is_base,
            F.struct(*vote_columns).alias("votes"),
            _span_features(kind, value, before, is_strict).alias("traits"),
        )
    )


def _find_matches(doc: Column, detector: SpanDetector) -> Column:
    def build_match_structs(values: Column, gaps: Column) -> Column:
        return F.transform(
            values,
            lambda value, index: F.struct(
                doc.alias("doc"),
                F.lit(detector.kind).alias("kind"),
                F.lit(detector.is_strict).alias("is_strict"),
                index.alias("number"),
                value.alias("value"),
                F.length(gaps[index]).alias("gap"),
                F.substring(
                    gaps[index], -_CONTEXT_CHARACTERS, _CONTEXT_CHARACTERS
                ).alias("before"),
            ),
        )

    def with_gaps(values: Column) -> Column:
        return F.when(
            F.size(values) > 0,
            let(
                F.split("text", detector.pattern),
                lambda gaps: build_match_structs(values, gaps),
            ),
        )

    values = F.when(
        F.col("text").rlike(detector.hint),
        F.regexp_extract_all("text", F.lit(detector.pattern), 0),
    )
    return F.coalesce(let(values, with_gaps), F.array())


def _span_features(
    kind: Column, value: Column, before: Column, is_strict: Column
) -> Column:
    """Build the categorical features the classifier uses alongside the votes. Each has low cardinality per detector."""
    detector_name = F.concat(kind, F.when(is_strict, " strict").otherwise(" loose"))
    shape_features = {
        "length": F.least(F.floor(F.log2(F.length(value))), F.lit(6)),
        "digits": F.round(
            2 * F.regexp_count(value, F.lit(r"\d")) / F.length(value)
        ).cast("int"),
        "assigned": before.rlike(r"""[:=]\s*["']?\z"""),
    }
    return F.array(
        detector_name,
        *(
            F.concat_ws(" ", detector_name, F.lit(name), col.cast("string"))
            for name, col in shape_features.items()
        ),
    )


def _logit(probability: float) -> float:
    return math.log(probability / (1 - probability))


def estimate_reliabilities(
    vote_matrix: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Estimate each labeler's accuracy and the probability that each row of votes is PII.

    Runs expectation-maximisation until convergence (Dawid and Skene, 1979), weighting the rows by ``counts``.
    """
    reliabilities = np.full(vote_matrix.shape[1], PRIOR_RELIABILITY)
    while True:
        posteriors = sigmoid(
            _logit(BASE_RATE)
            + vote_matrix @ np.log(reliabilities / (1 - reliabilities))
        )
        # Ignore rows with a single vote: with nothing to compare against, they say nothing about labeler accuracy.
        row_weights = counts * (np.count_nonzero(vote_matrix, axis=1) > 1)
        n_correct = (row_weights * posteriors) @ (vote_matrix > 0) + (
            row_weights * (1 - posteriors)
        ) @ (vote_matrix < 0)
        updated = (n_correct + PRIOR_VOTES * PRIOR_RELIABILITY) / (
            row_weights @ (vote_matrix != 0) + PRIOR_VOTES
        )
        if np.abs(updated - reliabilities).max() < 1e-9:
            return updated, posteriors
        reliabilities = updated


def fit_span_model(candidates: DataFrame) -> SpanModel:
    """Fit the label model and the classifier to all rows of :func:`find_candidate_spans`.

    With few rows, the classifier stays close to its prior and follows the votes.
    """
    labelers: Sequence[str] = candidates.schema["votes"].dataType.names
    groups = sorted(map(tuple, candidates.groupBy("votes", "traits").count().collect()))
    trait_names = sorted({trait for _, traits, _ in groups for trait in traits})
    vote_matrix = np.array([votes for votes, _, _ in groups], float).reshape(
        len(groups), len(labelers)
    )
    trait_matrix = np.array(
        [[name in traits for name in trait_names] for _, traits, _ in groups], float
    )
    counts = np.array([count for _, _, count in groups], float)

    reliabilities, soft_labels = estimate_reliabilities(vote_matrix, counts)
    prior = np.concatenate(
        [np.full(len(labelers), _logit(PRIOR_RELIABILITY)), np.zeros(len(trait_names))]
    )
    features = np.hstack(
        [vote_matrix, trait_matrix.reshape(len(groups), len(trait_names))]
    )
    weights = fit_logistic(features, soft_labels, counts, prior, 1.0, _logit(BASE_RATE))
    return SpanModel(
        dict(zip(labelers, reliabilities.tolist())),
        dict(zip(labelers, weights[: len(labelers)].tolist())),
        dict(zip(trait_names, weights[len(labelers) :].tolist())),
    )
