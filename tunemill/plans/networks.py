"""Jobs on the user-song graph: reachability, connected components, community detection and PageRank."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunemill.operators import graphs
from tunemill.operators.meetings import canonicalize_pairs
from tunemill.operators.neighbours import top_k_by_dot_product
from tunemill.operators.ratings import to_song_user_matrix, to_user_song_matrix
from tunemill.operators.skew import salted_join
from tunemill.operators.thresholds import normalize_rows
from tunemill.plans import inputs
from tunemill.scratch import materialize
from tunemill.session import run_concurrently
from tunemill.sources.outputs import Outputs
from tunemill.sources.tables import DataDir, read_table


def crawl_reach_depth(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Compute the BFS depth of every user and song reachable from the most commented song.

    The crawl follows edges from a song to its commenters, and from a user to the songs in their ranking.
    """
    comment_edges = read_table(spark, data_dir, "comment_info").selectExpr(
        "song_id AS node", "user_id AS target"
    )
    rank_edges = inputs.read_relation(spark, data_dir).selectExpr(
        "user_id AS node", "song_id AS target"
    )
    seed_node = (
        comment_edges.filter(F.col("node").isNotNull())
        .groupBy("node")
        .count()
        .orderBy(F.desc("count"), "node")
        .limit(1)
    )
    song_to_user, user_to_song = run_concurrently(
        spark,
        *(
            partial(materialize, edges.dropna().distinct())
            for edges in (comment_edges, rank_edges)
        ),
    )
    visited = graphs.bipartite_bfs(seed_node, song_to_user, user_to_song)
    return visited.selectExpr(
        "IF(depth % 2 = 0, 'song', 'user') AS kind", "node AS entity_id", "depth"
    )


def listening_components(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Find the connected components of listeners linked by shared songs; similarity across components is zero."""
    ratings = materialize(inputs.read_ratings(spark, data_dir).drop("score"))
    # Linking a song's listeners to a single anchor listener gives the same components as linking every pair.
    anchors = materialize(
        ratings.groupBy("song_id").agg(F.min("user_id").alias("anchor"))
    )
    labels = graphs.connected_components(
        salted_join(ratings, anchors, "song_id").selectExpr(
            "user_id AS a", "anchor AS b"
        )
    )
    users = (
        ratings.selectExpr("user_id AS node", "0 AS n_anchored")
        .union(anchors.selectExpr("anchor", "1"))
        .groupBy("node")
        .agg(F.sum("n_anchored").alias("n_anchored"))
    )
    members = materialize(
        users.join(labels, "node", "left").withColumn(
            "label", F.coalesce("label", "node")
        )
    )
    return graphs.assign_group_ids(members, n_songs="n_anchored").toDF(
        "user_id", "component_id", "n_users", "n_songs"
    )


def song_walk_rank(
    spark: SparkSession, data_dir: DataDir, *, damping: float = 0.85
) -> DataFrame:
    """Compute each song's PageRank: its stationary probability in a song -> listener -> song random walk."""
    cells = to_song_user_matrix(
        materialize(inputs.read_positive_ratings(spark, data_dir))
    )
    return graphs.bipartite_pagerank(cells, damping).toDF("song_id", "visit_share")


def listener_communities(
    spark: SparkSession,
    data_dir: DataDir,
    out_dir: str | None = None,
    *,
    n_neighbours: int = 10,
) -> DataFrame:
    """Detect communities of listeners with similar taste, without fixing the number of communities in advance.

    Each user is linked to their nearest neighbours by cosine similarity. Ratings are IDF-weighted because
    popular songs say little about taste. Label propagation then runs on this graph until it converges.
    A community is identified by its smallest user id, and an isolated user forms a singleton community.
    Reports the modularity of the communities on the nearest-neighbour graph.
    """
    ratings = materialize(inputs.read_positive_ratings(spark, data_dir))
    users = ratings.selectExpr("user_id AS node").distinct()
    idf = ratings.groupBy("song_id").agg(
        F.log1p(users.count() / F.count("*")).alias("rarity")
    )
    cells_with_idf = salted_join(
        to_user_song_matrix(ratings), idf.toDF("col_id", "rarity"), "col_id"
    )
    user_vectors = normalize_rows(
        materialize(
            cells_with_idf.selectExpr("row_id", "col_id", "value * rarity AS value")
        )
    )

    knn_edges = canonicalize_pairs(
        top_k_by_dot_product(materialize(user_vectors), n_neighbours)
    )
    communities = graphs.propagate_labels(
        materialize(knn_edges.select("a", "b").distinct())
    )
    Outputs(spark, out_dir).report(
        "listener_communities",
        modularity=communities.modularity,
        n_passes=communities.n_passes,
    )
    members = materialize(
        users.join(communities.labels, "node", "left").withColumn(
            "label", F.coalesce("label", "node")
        )
    )
    return graphs.assign_group_ids(members).toDF("user_id", "community_id", "n_members")
