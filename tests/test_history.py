"""Test that version history is correct when a key's observations span many partitions."""

import random
from itertools import groupby

import pytest

from tests.comparing import assert_same_rows
from tests.made_up import make_df, hours_after_start
from tunemill.operators import history


@pytest.mark.parametrize("change_chance", [0.002, 0.5])
def test_builds_versions_for_skewed_key(spark, like_a_cluster, change_chance):
    rng = random.Random(3)
    observations, name = [], None
    for seq, key in enumerate([1] * 5 + [2] * 2_000 + [3] * 300 + [4]):
        name = rng.choice(["a", "b", None]) if rng.random() < change_chance else name
        observations += [
            (
                key,
                seq,
                name,
                rng.choice([None, hours_after_start(seq), hours_after_start(seq)]),
            )
        ] * rng.choice([1, 1, 2])

    expected = []
    for key, key_rows in groupby(observations, lambda row: row[0]):
        starts = [next(run) for _, run in groupby(key_rows, lambda row: row[2])]
        ends = [*(start[3] for start in starts[1:]), None]
        expected += [
            (key, version, *start[2:], end)
            for version, (start, end) in enumerate(zip(starts, ends), start=1)
        ]

    df = make_df(
        spark,
        "key bigint, turn int, name string, seen timestamp_ntz",
        rng.sample(observations, len(observations)),
    )
    assert_same_rows(history.versions(df, "key", ["turn"], ["name"], "seen"), expected)
