"""Jobs that compute user and song similarities from ratings and generate nearest-neighbour recommendations."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunemill.operators import ratings, recommenders, records, similarity, thresholds
from tunemill.operators.neighbours import top_k_by_euclidean
from tunemill.operators.ratings import (
    USER_SONG_KEY,
    to_song_user_matrix,
    to_user_song_matrix,
)
from tunemill.operators.responses import RANKS, usable
from tunemill.plans import inputs
from tunemill.scratch import materialize
from tunemill.session import run_concurrently
from tunemill.sources.outputs import KeyedTable, Outputs
from tunemill.sources.schemas import CATEGORIES
from tunemill.sources.tables import DataDir, read_table

_USER_PAIR_ALIASES = {"a": "user_a", "b": "user_b"}


def _materialize_ratings(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    return materialize(inputs.read_ratings(spark, data_dir))


def user_similarity_euclidean(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Compute the Euclidean similarity over co-rated songs for each pair of users with a song in common."""
    return similarity.euclidean(
        to_user_song_matrix(_materialize_ratings(spark, data_dir))
    ).withColumnsRenamed(_USER_PAIR_ALIASES)


def user_similarity_pearson(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Compute the Pearson correlation over co-rated songs for each pair of users with a song in common."""
    return similarity.pearson(
        to_user_song_matrix(_materialize_ratings(spark, data_dir))
    ).withColumnsRenamed(_USER_PAIR_ALIASES)


def user_similarity_pearson_raw(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Compute a Pearson-style score for each pair of users with a song in common, using sums over all their ratings."""
    return similarity.pearson_whole_rows(
        to_user_song_matrix(_materialize_ratings(spark, data_dir))
    ).withColumnsRenamed(_USER_PAIR_ALIASES)


def user_taste_drift(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Compare each user's weekly and all-time ratings by Euclidean and Pearson similarity; low values mean drift."""
    latest_scores = ratings.latest_scores_by_category(
        inputs.read_relation(spark, data_dir)
    )
    category_ratings = materialize(
        ratings.filter_nonzero_scores(latest_scores)
        .filter(F.col("category").isin(*CATEGORIES))
        .select(*USER_SONG_KEY, "category", "score")
    )
    all_time, last_week = (
        to_user_song_matrix(category_ratings.filter(F.col("category") == category))
        for category in CATEGORIES
    )
    self_pairs = (
        category_ratings.select("user_id")
        .distinct()
        .selectExpr("user_id AS a", "user_id AS b")
    )
    return (
        similarity.similarities_for_pairs(self_pairs, all_time, last_week)
        .drop("b")
        .withColumnRenamed("a", "user_id")
    )


def user_nearest_neighbours(
    spark: SparkSession, data_dir: DataDir, *, k: int = 10
) -> DataFrame:
    """Return each user's ``k`` nearest neighbours by Euclidean similarity."""
    neighbours = top_k_by_euclidean(
        to_user_song_matrix(_materialize_ratings(spark, data_dir)), k
    )
    return neighbours.selectExpr(
        "a AS user_id", "place", "b AS neighbour_id", "n_shared", "similarity"
    )


def song_nearest_neighbours(
    spark: SparkSession, data_dir: DataDir, *, k: int = 10
) -> DataFrame:
    """Return each song's ``k`` nearest neighbours by Euclidean similarity over their shared listeners."""
    neighbours = top_k_by_euclidean(
        to_song_user_matrix(_materialize_ratings(spark, data_dir)), k
    )
    return neighbours.selectExpr(
        "a AS song_id", "place", "b AS neighbour_id", "n_shared", "similarity"
    )


def approx_similar_listeners(
    spark: SparkSession, data_dir: DataDir, *, threshold: float = 0.5
) -> DataFrame:
    """Find user pairs whose song sets meet the Jaccard ``threshold``, with their exact Jaccard similarity."""
    return thresholds.jaccard_pairs(
        to_user_song_matrix(_materialize_ratings(spark, data_dir)), threshold
    ).withColumnsRenamed(_USER_PAIR_ALIASES)


def approx_song_cosine(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    threshold: float = 0.5,
    min_ratings: int = 5,
) -> DataFrame:
    """Find song pairs that meet the cosine ``threshold``, among songs with at least ``min_ratings`` ratings."""
    matrix = to_song_user_matrix(
        materialize(inputs.read_positive_ratings(spark, data_dir))
    )
    normalized_matrix = materialize(thresholds.normalize_rows(matrix, min_ratings))
    return thresholds.cosine_pairs(normalized_matrix, threshold).toDF(
        "song_a", "song_b", "cosine"
    )


def recommend_user_based(
    spark: SparkSession, data_dir: DataDir, *, n_neighbours: int = 10, n_songs: int = 10
) -> DataFrame:
    """Recommend new songs to each user with user-based collaborative filtering."""
    return recommenders.from_similar_users(
        _materialize_ratings(spark, data_dir), n_neighbours, n_songs
    )


def recommend_song_based(
    spark: SparkSession, data_dir: DataDir, *, n_neighbours: int = 10, n_songs: int = 10
) -> DataFrame:
    """Recommend new songs to each user with item-based collaborative filtering."""
    return recommenders.from_similar_songs(
        _materialize_ratings(spark, data_dir), n_neighbours, n_songs
    )


def recommender_evaluation(
    spark: SparkSession, data_dir: DataDir, *, n_neighbours: int = 10, k: int = 10
) -> DataFrame:
    """Evaluate the top ``k`` of both neighbour recommenders and a popularity baseline against held-out ratings."""
    train_df, test_df = ratings.train_test_split(_materialize_ratings(spark, data_dir))
    methods = {
        "user_based": partial(
            recommenders.from_similar_users, train_df, n_neighbours, k
        ),
        "song_based": partial(
            recommenders.from_similar_songs, train_df, n_neighbours, k
        ),
        "popular": partial(recommenders.most_popular, train_df, k),
    }
    metrics = recommenders.evaluate_recommendations(
        dict(zip(methods, run_concurrently(spark, *methods.values()))),
        train_df,
        test_df,
        k,
    )
    return metrics.withColumnsRenamed(
        {name: f"{name}_at_{k}" for name in ("precision", "recall", "ndcg")}
    )


def neighbour_score_prediction(
    spark: SparkSession, data_dir: DataDir, out_dir: str | None = None
) -> DataFrame:
    """Predict a 20% holdout of the ratings from Pearson neighbours, and report RMSE and coverage."""
    outputs = Outputs(spark, out_dir)
    train_df, test_df = ratings.train_test_split(_materialize_ratings(spark, data_dir))
    predictions = recommenders.predict_from_correlations(
        train_df, test_df.withColumnRenamed("score", "actual")
    )
    written = outputs.versions("neighbour_predictions").write(predictions)
    metrics = written.selectExpr(
        "sqrt(avg(pow(predicted - actual, 2))) AS rmse",
        "avg(int(n_neighbours > 0)) AS share_with_neighbours",
    )
    outputs.report("neighbour_score_prediction", **metrics.first().asDict())
    return written


def get_current_scores_table(
    outputs: Outputs, name: str, relation: DataFrame
) -> KeyedTable:
    """Return the current weekly scores table, seeded from the relation. Zeros are kept to supersede older scores."""
    table = outputs.keyed_table(
        name,
        "user_id bigint, song_id bigint, score int, create_date timestamp_ntz",
        USER_SONG_KEY,
    )
    return table.create_if_missing(
        ratings.latest_scores(ratings.filter_by_category(relation)).drop("n_rows")
    )


def extract_latest_scores(responses: DataFrame) -> DataFrame:
    """Extract the latest score per user and song from rank responses."""
    return ratings.latest_scores(
        records.extract_ranked_songs(usable(responses, RANKS, repeats=True))
    ).drop("n_rows")


def get_similarity_table(outputs: Outputs) -> KeyedTable:
    """Return the table of stored Euclidean similarities between users."""
    schema = "user_a bigint, user_b bigint, similarity double"
    return outputs.keyed_table(
        "user_similarities", schema, list(_USER_PAIR_ALIASES.values())
    )


def similarity_refresh(
    spark: SparkSession, data_dir: DataDir, out_dir: str | None = None
) -> DataFrame:
    """Incrementally update the stored Euclidean similarities from landed ranks and return the changed pairs.

    The first run builds the table. Later runs only write to it, deriving the changes from a companion scores
    table. The scores are merged last, so a run interrupted between the two merges can be completed by rerunning it.
    """
    outputs = Outputs(spark, out_dir)
    similarity_table = get_similarity_table(outputs)

    def initialize_tables() -> KeyedTable:
        scores_table = get_current_scores_table(
            outputs, "similarity_scores", inputs.read_relation(spark, data_dir)
        )
        if not similarity_table.has_base():
            pairs = similarity.euclidean(
                to_user_song_matrix(ratings.filter_nonzero_scores(scores_table.read()))
            )
            similarity_table.create_if_missing(
                pairs.drop("n_shared").withColumnsRenamed(_USER_PAIR_ALIASES)
            )
        return scores_table

    ranks = read_table(spark, data_dir, RANKS.table)
    scores_table, landed_scores = run_concurrently(
        spark, initialize_tables, partial(materialize, extract_latest_scores(ranks))
    )
    score_upserts = materialize(
        ratings.get_scores_to_upsert(
            landed_scores,
            scores_table.rows_matching(landed_scores.select(*USER_SONG_KEY)),
        )
    )
    changed_scores = score_upserts.filter("score != coalesce(old_score, 0)").withColumn(
        "score", F.nullifzero("score")
    )
    similarity_changes = similarity.euclidean_changes(
        to_user_song_matrix(ratings.filter_nonzero_scores(scores_table.read())),
        to_user_song_matrix(changed_scores),
    )
    written = similarity_table.merge(
        similarity_changes.withColumnsRenamed(_USER_PAIR_ALIASES).withColumn(
            "deleted", F.col("similarity").isNull()
        )
    )
    scores_table.merge(score_upserts)

    return written.selectExpr(
        "user_a",
        "user_b",
        "CASE WHEN deleted THEN 'deleted' WHEN old_similarity IS NULL THEN 'inserted' ELSE 'updated' END AS action",
        "coalesce(old_similarity, 0D) AS old_similarity",
        "coalesce(similarity, 0D) AS new_similarity",
    )
