"""Latent-factor models of ratings (``user_id``, ``song_id``, ``score``)."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunemill.operators.least_squares import ALSParams, factorize
from tunemill.operators.matrix import SONG, USER
from tunemill.operators.ratings import USER_SONG_KEY
from tunemill.operators.skew import HotKeys, salted_join
from tunemill.scratch import Workspace

SCORE_SETTINGS = ALSParams(rank=8, iterations=5, penalty=100.0)
PREFERENCE_SETTINGS = ALSParams(rank=32, iterations=5, penalty=25.0, confidence=0.1)

_BIAS_ITERATIONS = 3


@dataclass(frozen=True)
class FactorModel:
    """User and song factors (``features``). A prediction is their dot product plus ``mean`` and any bias (``offset``)."""

    users: DataFrame
    songs: DataFrame
    mean: float = 0.0


def fit_explicit_model(
    training: DataFrame, params: ALSParams = SCORE_SETTINGS, shrinkage: float = 2.0
) -> FactorModel:
    """Fit an explicit-feedback model: the global mean, biases shrunk towards 0, and factors for the residuals."""
    mean = training.agg(F.avg("score")).first()[0] or 0.0
    centred = training.withColumn("score", F.col("score") - mean)
    hot_keys = {key: HotKeys.of(training, key) for key in USER_SONG_KEY}
    biases = {}

    def subtract_biases(*keys: str) -> DataFrame:
        residuals = centred
        for key in keys:
            joined = salted_join(residuals, biases[key], key, hot=hot_keys[key])
            residuals = joined.selectExpr(*USER_SONG_KEY, "score - offset AS score")
        return residuals

    with Workspace(training.sparkSession) as workspace:
        for key in USER_SONG_KEY * _BIAS_ITERATIONS:
            workspace.release(biases.pop(key, None))
            regularized_bias = (F.sum("score") / (F.count("*") + shrinkage)).alias(
                "offset"
            )
            biases[key] = workspace.table(
                subtract_biases(*biases).groupBy(key).agg(regularized_bias)
            )
        keyed_factors = zip(
            USER_SONG_KEY,
            factorize(workspace.table(subtract_biases(*USER_SONG_KEY)), params),
        )
        return FactorModel(
            *(
                factors.join(workspace.keep(biases[key]), key)
                for key, factors in keyed_factors
            ),
            mean,
        )


def predict_scores(model: FactorModel, pairs: DataFrame) -> DataFrame:
    """Add a ``predicted`` column to user-song pairs. An unknown user or song contributes no bias or factors."""
    joined = pairs
    for entity, factors in ((USER, model.users), (SONG, model.songs)):
        key = f"{entity}_id"
        terms = factors.select(
            key, F.struct("offset", "features").alias(f"of_{entity}")
        )
        joined = salted_join(joined, terms, key, "left", hot=HotKeys.of(pairs, key))
    dot_product = "aggregate(zip_with(of_user.features, of_song.features, (u, s) -> double(u) * s), 0D, (a, b) -> a + b)"
    terms = F.expr(
        f"coalesce(of_user.offset, 0D) + coalesce(of_song.offset, 0D) + coalesce({dot_product}, 0D)"
    )
    return joined.select(*pairs.columns, (model.mean + terms).alias("predicted"))


def fit_implicit_model(
    training: DataFrame, params: ALSParams = PREFERENCE_SETTINGS
) -> FactorModel:
    """Fit an implicit-feedback model, using scores as confidence weights.

    A song's bias is its share of all listeners, a popularity fallback for users whom the factors model poorly.
    """
    user_factors, song_factors = factorize(training, params)
    popularity = training.groupBy("song_id").agg(
        (F.count("*") / max(user_factors.count(), 1)).alias("offset")
    )
    return FactorModel(user_factors, song_factors.join(popularity, "song_id"))
