"""Jobs that build, export, profile and multiply the user-by-song matrix."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunemill.operators import matrix, peeling, ratings, records, similarity
from tunemill.operators.matrix import SONG, USER
from tunemill.operators.responses import RANKS, usable
from tunemill.operators.skew import HotKeys, salted_join
from tunemill.plans import inputs
from tunemill.scratch import materialize, materialize_measured
from tunemill.session import run_concurrently
from tunemill.sources import folders, matrix_files
from tunemill.sources.matrix_files import Shape
from tunemill.sources.outputs import Outputs
from tunemill.sources.tables import DataDir, read_table


def rating_triples_csv(
    spark: SparkSession, data_dir: DataDir, out_dir: str | None = None
) -> DataFrame:
    """Export the distinct weekly (user, song, score) triples as CSV and return the reloaded data."""
    folder = Outputs(spark, out_dir).versions("triples_csv").next_folder()
    matrix_files.save_triples_csv(
        ratings.distinct_triples(inputs.read_relation(spark, data_dir)), folder
    )
    return matrix_files.load_triples_csv(spark, folder)


def relation_compact(
    spark: SparkSession, data_dir: DataDir, out_dir: str | None = None
) -> DataFrame:
    """Compact the relation to the latest score per user, song and category, partitioned by category."""
    latest_scores = ratings.latest_scores_by_category(
        inputs.read_relation(spark, data_dir)
    )
    written = (
        Outputs(spark, out_dir)
        .versions("compact_relation")
        .write(latest_scores, partition_by=["category"])
    )
    # Spark reads an empty-string partition value back as null. No null category was written, so the fill is safe.
    return written.fillna({"category": ""})


def id_index_json(
    spark: SparkSession, data_dir: DataDir, out_dir: str | None = None
) -> DataFrame:
    """Index users and songs by ascending id, save both indexes as JSON and return the reloaded data."""
    folder = Outputs(spark, out_dir).versions("id_index").next_folder()
    matrix_files.save_index_json(
        matrix.index_by_id(inputs.read_ratings(spark, data_dir)).rows, folder
    )
    return matrix_files.load_index_json(spark, folder)


def save_rating_matrix(relation: DataFrame, outputs: Outputs) -> str:
    """Save the relation's weekly matrix and id indexes as the next ``rating_matrix`` version and return its path."""
    spark = outputs.spark
    weekly_scores = ratings.filter_by_category(relation)
    index, (scores, metrics) = run_concurrently(
        spark,
        partial(matrix.index_by_appearance, weekly_scores, ["id"]),
        partial(
            materialize_measured,
            ratings.current_ratings(relation),
            n_cells=F.count("*"),
        ),
    )
    shape = Shape(index.sizes[USER], index.sizes[SONG], metrics["n_cells"])
    segments = matrix.coo_to_csr(matrix.to_cells(scores, index.rows), shape.n_rows)

    versions = outputs.versions("rating_matrix")
    folder = versions.next_folder()
    run_concurrently(
        spark,
        partial(matrix_files.save_compressed_rows, segments, shape, folder),
        partial(
            matrix_files.save_index_json, index.rows, folders.join_path(folder, "index")
        ),
    )
    versions.mark_complete(folder)
    return folder


def _load_id_index(spark: SparkSession, folder: str, kind: str) -> DataFrame:
    return matrix.get_index_entries(
        matrix_files.load_index_json(spark, folders.join_path(folder, "index")), kind
    )


def load_saved_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Load a saved matrix as ``user_id``, ``song_id`` and ``score`` rows; ids missing from its indexes are null."""
    segments, shape = matrix_files.load_compressed_rows(spark, folder)
    cells_with_ids = cells = matrix.csr_to_coo(segments).withColumnsRenamed(
        {"row_ix": "user_ix", "col_ix": "song_ix"}
    )
    for kind in (SONG, USER):
        hot_keys = HotKeys.of(cells, f"{kind}_ix", shape.n_cells)
        cells_with_ids = salted_join(
            cells_with_ids,
            _load_id_index(spark, folder, kind),
            f"{kind}_ix",
            "left",
            hot_keys,
        )
    return cells_with_ids.select(*ratings.USER_SONG_KEY, "score")


def rating_matrix_build(
    spark: SparkSession, data_dir: DataDir, out_dir: str | None = None
) -> DataFrame:
    """Save the weekly matrix in CSR format, with users and songs indexed by first appearance.

    Returns the saved matrix with one row per user. A user whose scores are all 0 keeps an empty row.
    """
    folder = save_rating_matrix(
        inputs.read_relation(spark, data_dir), Outputs(spark, out_dir)
    )
    rows = matrix.merge_row_segments(
        matrix_files.load_compressed_rows(spark, folder)[0]
    )
    users = _load_id_index(spark, folder, USER)
    return users.join(
        rows.withColumnsRenamed({"row_ix": "user_ix", "col_ixs": "song_ixs"}), "user_ix"
    )


def song_user_matrix_build(
    spark: SparkSession, data_dir: DataDir, out_dir: str | None = None
) -> DataFrame:
    """Export the weekly triples as CSV and return the song-by-user matrix as indexed cells, including zero scores."""
    outputs = Outputs(spark, out_dir)
    latest_scores = ratings.latest_scores(
        ratings.filter_by_category(inputs.read_relation(spark, data_dir))
    )
    scores, _ = run_concurrently(
        spark,
        partial(materialize, latest_scores.select("user_id", "song_id", "score")),
        partial(rating_triples_csv, spark, data_dir, outputs.folder),
    )
    index = matrix.index_by_id(scores)
    outputs.report(
        "song_user_matrix_build", n_songs=index.sizes[SONG], n_users=index.sizes[USER]
    )
    cells = matrix.with_matrix_indices(scores, index.rows)
    return cells.select(
        "song_id", "user_id", "song_ix", "user_ix", F.col("score").cast("double")
    )


def _build_cells_in_id_order(
    spark: SparkSession, data_dir: DataDir
) -> tuple[DataFrame, Shape]:
    scores, metrics = materialize_measured(
        inputs.read_ratings(spark, data_dir), n_cells=F.count("*")
    )
    index = matrix.index_by_id(scores)
    return matrix.to_cells(scores, index.rows), Shape(
        index.sizes[USER], index.sizes[SONG], metrics["n_cells"]
    )


def matrix_reload_triples(
    spark: SparkSession, data_dir: DataDir, out_dir: str | None = None
) -> DataFrame:
    """Save the matrix in CSR format, then reload it and return it as COO triples with its shape."""
    cells, shape = _build_cells_in_id_order(spark, data_dir)
    versions = Outputs(spark, out_dir).versions("compressed_rows")
    folder = versions.next_folder()
    matrix_files.save_compressed_rows(
        matrix.coo_to_csr(cells, shape.n_rows), shape, folder
    )
    versions.mark_complete(folder)

    segments, saved_shape = matrix_files.load_compressed_rows(spark, folder)
    return (
        matrix.csr_to_coo(segments).withColumns(saved_shape.columns()).drop("n_cells")
    )


def matrix_coordinate_text(
    spark: SparkSession, data_dir: DataDir, out_dir: str | None = None
) -> DataFrame:
    """Write the matrix in Matrix Market coordinate format, then reload it as one record per user."""
    folder = Outputs(spark, out_dir).versions("matrix_market").next_folder()
    matrix_files.save_matrix_market(*_build_cells_in_id_order(spark, data_dir), folder)
    cells, shape = matrix_files.load_matrix_market(spark, folder)
    return matrix.collect_sparse_rows(cells).withColumns(shape.columns())


def matrix_index_extend(
    spark: SparkSession, data_dir: DataDir, out_dir: str | None = None
) -> DataFrame:
    """Append new users and songs from the landed rankings to the matrix index, leaving existing entries unchanged.

    The first saved version indexes the stored relation. Each later version holds the entries added
    by one run, which are flagged with ``is_new`` in the result.
    """
    versions = Outputs(spark, out_dir).versions("growing_index")

    def ensure_base_index() -> None:
        if versions.latest() is None:
            weekly_scores = ratings.filter_by_category(
                inputs.read_relation(spark, data_dir)
            )
            matrix_files.save_index_json(
                matrix.index_by_appearance(weekly_scores, ["id"]).rows,
                versions.next_folder(),
            )

    def load_index() -> DataFrame:
        parts = (
            matrix_files.load_index_json(spark, versions.folder(version))
            for version in versions.complete()
        )
        return reduce(
            DataFrame.union,
            (part.withColumn("is_new", F.lit(i > 0)) for i, part in enumerate(parts)),
        )

    order_cols = ["arrival_seq", "position"]
    songs = records.extract_ranked_songs(
        usable(read_table(spark, data_dir, RANKS.table), RANKS, repeats=True)
    )
    landed_pairs, _ = run_concurrently(
        spark,
        partial(
            materialize,
            ratings.filter_complete_rows(songs).select(
                *ratings.USER_SONG_KEY, *order_cols
            ),
        ),
        ensure_base_index,
    )
    new_entries = matrix.index_by_appearance(
        landed_pairs, order_cols, known=load_index()
    )
    if new_entries.sizes:
        matrix_files.save_index_json(new_entries.rows, versions.next_folder())
    return load_index()


def matrix_stats(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Compute the shape, density and maximum nonzero count per row and column of each category's rating matrix."""
    cells = ratings.filter_nonzero_scores(
        ratings.latest_scores_by_category(inputs.read_relation(spark, data_dir))
    )
    axis_entries = cells.select(
        "category", F.posexplode(F.array("user_id", "song_id")).alias("axis", "line")
    )
    row_nnz, col_nnz = (
        F.when(F.col("axis") == axis, F.col("count")) for axis in (0, 1)
    )
    return (
        axis_entries.groupBy("category", "axis", "line")
        .count()
        .groupBy("category")
        .agg(
            F.count(row_nnz).alias("n_users"),
            F.count(col_nnz).alias("n_songs"),
            F.sum(row_nnz).alias("n_cells"),
            (
                F.sum(row_nnz) / (F.count(row_nnz).cast("double") * F.count(col_nnz))
            ).alias("density"),
            F.max(row_nnz).alias("max_row_cells"),
            F.max(col_nnz).alias("max_col_cells"),
        )
    )


def rating_matrix_core(
    spark: SparkSession, data_dir: DataDir, *, min_ratings: int = 5
) -> DataFrame:
    """Return the k-core of the ratings, in which every user and song has at least ``min_ratings`` ratings."""
    core = peeling.k_core_cells(
        ratings.to_user_song_matrix(materialize(inputs.read_ratings(spark, data_dir))),
        min_ratings,
    )
    renamed = core.toDF("user_id", "song_id", "score", "n_user_songs", "n_song_users")
    return renamed.withColumn("score", F.col("score").cast("int"))


def user_vector_stats(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Compute the entry count, sum, sum of squares, mean and L2 norm of each user's rating vector."""
    square_sum = F.sum(F.col("score").cast("bigint") * F.col("score"))
    return (
        inputs.read_ratings(spark, data_dir)
        .groupBy("user_id")
        .agg(
            F.count("*").alias("n_songs"),
            F.sum("score").alias("score_sum"),
            square_sum.alias("square_sum"),
            F.avg("score").alias("mean_score"),
            F.sqrt(square_sum).alias("norm"),
        )
    )


def user_gram_matrix(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Multiply the user-by-song matrix by its transpose, giving the dot product of each pair of users sharing a song."""
    cells = ratings.to_user_song_matrix(
        materialize(inputs.read_ratings(spark, data_dir))
    )
    return similarity.gram_matrix(cells).toDF("user_a", "user_b", "product")


def listen_comment_product(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Multiply song-by-user scores by user-by-song comment counts to show what each song's listeners comment on."""
    comments = inputs.read_comments(spark, data_dir).dropna(
        subset=ratings.USER_SONG_KEY
    )
    counts = comments.groupBy(*ratings.USER_SONG_KEY).agg(F.count("*").alias("score"))
    listen_scores, comment_counts = run_concurrently(
        spark,
        partial(materialize, inputs.read_ratings(spark, data_dir)),
        partial(materialize, counts),
    )
    product = similarity.multiply(
        ratings.to_song_user_matrix(listen_scores),
        ratings.to_user_song_matrix(comment_counts),
    )
    return product.toDF("listened_song", "commented_song", "product", "n_users")


def song_transition_matrix(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Compute song-to-song transition probabilities for a song -> listener -> song random walk."""
    cells = ratings.to_song_user_matrix(
        materialize(inputs.read_positive_ratings(spark, data_dir))
    )
    return similarity.transition_probabilities(cells).toDF(
        "from_song", "to_song", "probability"
    )
