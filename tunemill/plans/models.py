"""Jobs that fit models to the rating matrix: truncated SVD, k-means clustering and matrix factorization."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunemill.operators import factors, retrieval
from tunemill.operators.clustering import k_means
from tunemill.operators.factors import PREFERENCE_SETTINGS, SCORE_SETTINGS, FactorModel
from tunemill.operators.ratings import (
    USER_SONG_KEY,
    to_user_song_matrix,
    train_test_split,
)
from tunemill.operators.spectrum import truncated_svd
from tunemill.operators.thresholds import normalize_rows
from tunemill.plans import inputs
from tunemill.scratch import materialize
from tunemill.session import run_concurrently
from tunemill.sources import folders
from tunemill.sources.outputs import Outputs, VersionedOutput
from tunemill.sources.tables import DataDir, single_row_df


def save_model(model: FactorModel, versions: VersionedOutput) -> None:
    """Save a factor model as a new version containing the ``users``, ``songs`` and ``mean`` tables."""
    mean = single_row_df(versions.spark, mean=float(model.mean))
    versions.write_tables({"users": model.users, "songs": model.songs, "mean": mean})


def load_model(versions: VersionedOutput) -> FactorModel:
    """Load the latest saved factor model."""
    folder = versions.latest_folder()
    users, songs, mean = (
        versions.spark.read.parquet(folders.join_path(folder, name))
        for name in ("users", "songs", "mean")
    )
    return FactorModel(users, songs, mean.first()["mean"])


def matrix_singular_values(
    spark: SparkSession, data_dir: DataDir, out_dir: str | None = None, *, k: int = 10
) -> DataFrame:
    """Return the top ``k`` singular values of the user-by-song matrix and save the user and song embeddings."""
    svd = truncated_svd(
        to_user_song_matrix(materialize(inputs.read_ratings(spark, data_dir))), k
    )
    Outputs(spark, out_dir).versions("taste_directions").write_tables(
        {
            "users": svd.rows.toDF("user_id", "coordinates"),
            "songs": svd.columns.toDF("song_id", "coordinates"),
        }
    )
    singular_values = single_row_df(
        spark, values=F.lit(svd.singular_values).cast("array<double>")
    )
    return singular_values.select(F.posexplode("values")).selectExpr(
        "pos + 1 AS place", "col AS singular_value"
    )


def listener_taste_clusters(
    spark: SparkSession, data_dir: DataDir, out_dir: str | None = None, *, k: int = 8
) -> DataFrame:
    """Group listeners into ``k`` clusters with k-means on their L2-normalized rating vectors and save the centroids."""
    normalized_cells = materialize(
        normalize_rows(
            to_user_song_matrix(materialize(inputs.read_ratings(spark, data_dir)))
        )
    )
    clusters = k_means(normalized_cells, k)
    Outputs(spark, out_dir).versions("segment_centres").write(
        clusters.centres.withColumnRenamed("col_id", "song_id")
    )
    return clusters.members.withColumnRenamed("row_id", "user_id")


def factor_score_prediction(
    spark: SparkSession,
    data_dir: DataDir,
    out_dir: str | None = None,
    *,
    rank: int = SCORE_SETTINGS.rank,
    iterations: int = SCORE_SETTINGS.iterations,
) -> DataFrame:
    """Train and save an explicit-feedback factor model, predict the scores of a 20% holdout set and report the RMSE.

    Each user and song gets ``rank`` latent factors, fitted in ``iterations`` rounds of alternating least squares.
    """
    outputs = Outputs(spark, out_dir)
    train_df, test_df = train_test_split(
        materialize(inputs.read_ratings(spark, data_dir))
    )
    versions = outputs.versions("score_model")
    save_model(
        factors.fit_explicit_model(
            train_df, replace(SCORE_SETTINGS, rank=rank, iterations=iterations)
        ),
        versions,
    )

    model = load_model(versions)
    predictions = factors.predict_scores(
        model, test_df.withColumnRenamed("score", "actual")
    )
    written = outputs.versions("factor_predictions").write(predictions)
    prediction_cols = {
        "model_rmse": F.col("predicted"),
        "training_mean_rmse": F.lit(model.mean),
    }
    rmse_exprs = (
        F.sqrt(F.avg(F.pow(pred - F.col("actual"), 2))).alias(name)
        for name, pred in prediction_cols.items()
    )
    outputs.report(
        "factor_score_prediction", **written.agg(*rmse_exprs).first().asDict()
    )
    return written


def factor_recommendations(
    spark: SparkSession,
    data_dir: DataDir,
    out_dir: str | None = None,
    *,
    k: int = 10,
    folds: int = 5,
    rank: int = PREFERENCE_SETTINGS.rank,
    iterations: int = PREFERENCE_SETTINGS.iterations,
) -> DataFrame:
    """Train and save an implicit-feedback factor model and recommend ``k`` unseen songs to each user.

    One in ``folds`` ratings is held out to report hit counts for the model and for a popularity baseline.
    For user-facing recommendations, pass ``folds=0`` to train on all ratings. Each user and song gets ``rank``
    latent factors, fitted in ``iterations`` rounds of alternating least squares.
    """
    outputs = Outputs(spark, out_dir)
    train_df, test_df = train_test_split(
        materialize(inputs.read_positive_ratings(spark, data_dir)), folds
    )

    def train_and_recommend() -> DataFrame:
        versions = outputs.versions("preference_model")
        settings = replace(PREFERENCE_SETTINGS, rank=rank, iterations=iterations)
        save_model(factors.fit_implicit_model(train_df, settings), versions)
        return retrieval.recommend_top_k(load_model(versions), train_df, k)

    def count_popularity_hits() -> int:
        return retrieval.popularity_hits(train_df, test_df, k).count()

    recommendations, popularity_hits = run_concurrently(
        spark, train_and_recommend, count_popularity_hits
    )
    model_hits = recommendations.join(test_df, USER_SONG_KEY).count()
    outputs.report(
        "factor_recommendations", model_hits=model_hits, popularity_hits=popularity_hits
    )
    return recommendations
