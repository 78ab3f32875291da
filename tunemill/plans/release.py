"""End-to-end pipeline from listening ranks to published recommendations.

Loads are idempotent and every later stage writes a new version, so a release interrupted at any point can be completed
by rerunning it. Readers see the previous version of ``recommendations`` until the new one is fully written.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunemill.operators import ratings, recommenders, records
from tunemill.operators.first_copy import deduplicate_non_null_keys
from tunemill.operators.responses import RANKS
from tunemill.operators.skew import salted_join
from tunemill.plans.loads import RELATION_TABLE, load_responses, load_results
from tunemill.plans.matrices import save_rating_matrix, load_saved_ratings
from tunemill.scratch import materialize
from tunemill.session import run_concurrently
from tunemill.sources.store import Store
from tunemill.sources.tables import DataDir, read_table


class MatrixMismatchError(RuntimeError):
    """Raised when the saved matrix does not exactly match the ratings in the relation table."""


def _validate_cells(saved: DataFrame, expected: DataFrame) -> int:
    """Check that every rating occurs exactly once in each DataFrame, and return the number of ratings."""
    combined = saved.withColumn("is_saved", F.lit(True)).unionByName(
        expected.withColumn("is_saved", F.lit(False))
    )
    is_match = (F.count_if("is_saved") == 1) & (F.count("*") == 2)
    comparison = combined.groupBy(*saved.columns).agg(is_match.alias("is_sound"))
    n_cells, n_wrong = comparison.selectExpr(
        "count(*)", "count_if(NOT is_sound)"
    ).first()
    if n_wrong:
        raise MatrixMismatchError(
            f"The saved matrix and the relation differ in {n_wrong} ratings; nothing was published."
        )
    return n_cells


def recommendation_release(
    spark: SparkSession,
    data_dir: DataDir,
    out_dir: str | None = None,
    *,
    n_neighbours: int = 10,
    n_songs: int = 10,
) -> DataFrame:
    """Load queued and landed ranks, save and validate the matrix, and publish recommendations with song names.

    User-based recommendations are computed from the matrix as read back from storage. If its cells differ from the
    relation's ratings, the job fails and publishes nothing. Returns the published version of ``recommendations``.
    """
    store = Store(spark, data_dir, out_dir)
    load_results(
        store, read_table(spark, data_dir, "queue_items"), records.SONG_RESULTS
    )
    load_responses(store, (read_table(spark, data_dir, RANKS.table), RANKS))

    relation = store.table(RELATION_TABLE)
    matrix_dir = save_rating_matrix(relation, store.outputs)
    saved_ratings = materialize(load_saved_ratings(spark, matrix_dir))
    n_cells, songs = run_concurrently(
        spark,
        partial(_validate_cells, saved_ratings, ratings.current_ratings(relation)),
        partial(
            materialize, deduplicate_non_null_keys(store.table("song_info"), "song_id")
        ),
    )

    recommendations = materialize(
        recommenders.from_similar_users(saved_ratings, n_neighbours, n_songs)
    )
    enriched = salted_join(
        recommendations,
        songs.select("song_id", "song_name", "artist_names"),
        "song_id",
        "left",
    )
    published = store.outputs.versions("recommendations").write(
        enriched.select(
            "user_id",
            "place",
            "song_id",
            "song_name",
            "artist_names",
            "predicted",
            "support",
        )
    )
    store.outputs.report(
        "recommendation_release",
        matrix=matrix_dir,
        n_ratings=n_cells,
        n_published=published.count(),
    )
    return published
