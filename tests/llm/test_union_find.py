"""Test distributed union-find against an in-memory reference implementation."""

import random

from tests.comparing import assert_same_rows
from tests.llm.made_up import find_connected_components
from tests.made_up import make_df
from tunemill.llm.union_find import find_component_roots


def test_finds_components_of_shuffled_chain_large_star_and_isolated_pairs(spark):
    chain = random.Random(0).sample(range(60), 60)
    edges = [
        *zip(chain, chain[1:]),
        *((9_000, leaf) for leaf in range(1_000, 61_000)),
        (-1, -2),
        (-2, -1),
    ]
    result = find_component_roots(
        make_df(spark, "a bigint, b bigint", [*edges, (-7, -7), (None, 5)])
    )
    assert_same_rows(
        result,
        find_connected_components(
            {node for edge in edges for node in edge}, edges
        ).items(),
    )


def test_empty_edge_list_returns_no_rows(spark):
    assert find_component_roots(make_df(spark, "a bigint, b bigint", [])).isEmpty()
