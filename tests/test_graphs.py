"""Test graph algorithms against closed-form results and dense linear algebra."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from tests.comparing import assert_same_rows, load_dense_ratings
from tests.made_up import make_df, make_weekly_scores, write_tables
from tunemill.operators import graphs
from tunemill.plans import networks

EDGES_SCHEMA = "node bigint, target bigint"


def test_connected_components_of_long_chain_large_star_and_pair(spark):
    chain, star = range(1_000), range(5_000, 70_000)
    edges = [
        *zip(chain, chain[1:]),
        *((6_000, leaf) for leaf in star),
        (-1, -2),
        (-2, -1),
        (-9, -9),
    ]
    groups_df = graphs.assign_group_ids(
        graphs.connected_components(make_df(spark, "a bigint, b bigint", edges))
    )
    assert_same_rows(
        groups_df,
        [
            (node, group[0], len(group))
            for group in (chain, star, (-2, -1))
            for node in group
        ],
    )


def test_bfs_traverses_long_cycle_once_and_respects_edge_direction(spark):
    n_steps = 18
    song_to_user_df = make_df(
        spark, EDGES_SCHEMA, [(song, song) for song in range(n_steps)] + [(99, 0)]
    )
    user_to_song_df = make_df(
        spark, EDGES_SCHEMA, [(user, (user + 1) % n_steps) for user in range(n_steps)]
    )
    result_df = graphs.bipartite_bfs(
        make_df(spark, "node bigint", [(0,)]), song_to_user_df, user_to_song_df
    )
    assert_same_rows(result_df, [(depth // 2, depth) for depth in range(2 * n_steps)])


def assert_walk_is_stationary(spark, data_dir):
    _, songs, scores = load_dense_ratings(data_dir, "score > 0")
    transitions = (scores / scores.sum(axis=0)).T @ (
        scores / scores.sum(axis=1, keepdims=True)
    )
    expected = np.linalg.solve(
        np.eye(len(songs)) - 0.85 * transitions.T,
        np.full(len(songs), 0.15 / len(songs)),
    )

    actual = networks.song_walk_rank(spark, data_dir).orderBy("song_id").collect()
    assert [row.song_id for row in actual] == songs
    assert [row.visit_share for row in actual] == pytest.approx(expected, rel=0.005)
    assert sum(row.visit_share for row in actual) == pytest.approx(1, abs=1e-9)


@pytest.mark.parametrize("name", ["sample", "odd"])
def test_random_walk_matches_stationary_distribution(spark, tables, name):
    assert_walk_is_stationary(spark, tables[name])


def test_random_walk_converges_with_slow_mixing_chain_and_hub(spark, tmp_path):
    chain = [
        (user, user + step, 1 + 99 * step) for user in range(40) for step in (0, 1)
    ]
    hub = [
        (user, song, score)
        for user in range(100, 300)
        for song, score in ((500, 100), (1_000 + user, 1))
    ]
    scores = make_weekly_scores([*chain, *hub, (900, 900, 1)])
    assert_walk_is_stationary(spark, write_tables(tmp_path, user_song_relation=scores))


def test_recovers_planted_communities_that_share_a_popular_song(spark, tmp_path):
    rng = random.Random(0)
    groups = [range(start, start + 15) for start in range(0, 500, 100)]
    triples = [
        (user, song, rng.randint(50, 100))
        for group in groups
        for user in group
        for song in rng.sample(group, 10)
    ]
    triples += [(user, 9_999, 60) for group in groups for user in group] + [
        (700, 700, 5),
        (None, 1, 5),
        (800, 1, 0),
    ]
    result_df = networks.listener_communities(
        spark, write_tables(tmp_path, user_song_relation=make_weekly_scores(triples))
    )

    members = defaultdict(set)
    for row in result_df.collect():
        members[row.community_id, row.n_members].add(row.user_id)
    assert members == {(group[0], len(group)): set(group) for group in [*groups, [700]]}


def test_label_propagation_recovers_large_sparse_noisy_communities(spark):
    rng, size = random.Random(0), 400
    nodes = range(8 * size)

    def sample_neighbour(node):
        return (
            node // size * size + rng.randrange(size)
            if rng.random() < 0.8
            else rng.choice(nodes)
        )

    sampled_pairs = [(node, sample_neighbour(node)) for node in nodes for _ in range(6)]
    edges = {(min(pair), max(pair)) for pair in sampled_pairs if pair[0] != pair[1]}
    result = graphs.propagate_labels(make_df(spark, "a bigint, b bigint", edges))
    labels = dict(result.labels.collect())

    top_labels = [
        Counter(labels[node] for node in nodes[start:][:size]).most_common(1)[0]
        for start in nodes[::size]
    ]
    assert len({label for label, _ in top_labels}) == 8
    assert min(n_members for _, n_members in top_labels) >= 0.95 * size
    degrees = Counter(labels[node] for edge in edges for node in edge)
    internal_fraction = sum(labels[a] == labels[b] for a, b in edges) / len(edges)
    assert result.modularity == pytest.approx(
        internal_fraction - sum((n / degrees.total()) ** 2 for n in degrees.values())
    )


def test_label_propagation_converges_on_long_cycle_with_tied_boundaries(spark):
    size = 5_000
    cycle_df = make_df(
        spark, "a bigint, b bigint", [(node, (node + 1) % size) for node in range(size)]
    )
    labels = dict(graphs.propagate_labels(cycle_df, max_passes=60).labels.collect())
    assert all(
        labels[node] in (labels[(node - 1) % size], labels[(node + 1) % size])
        for node in range(size)
    )


def test_label_propagation_raises_if_not_converged(spark):
    with pytest.raises(RuntimeError, match="did not settle"):
        graphs.propagate_labels(
            make_df(spark, "a bigint, b bigint", [(1, 2)]), max_passes=1
        )


@pytest.mark.parametrize(
    "job", [networks.song_walk_rank, networks.listener_communities]
)
def test_empty_ratings_return_no_rows(spark, empty_dir, job):
    assert job(spark, empty_dir).isEmpty()
