"""Test that signature-based fuzzy joins return the same matches as a brute-force comparison of all pairs."""

import random
from functools import cache
from itertools import combinations, product

import pytest

from tests.comparing import assert_same_rows
from tests.made_up import make_df
from tunemill.operators.fuzzy import (
    EditTolerance,
    fuzzy_join,
    fuzzy_self_join,
    fuzzy_self_join_in_blocks,
)

TEXTS_SCHEMA = "block int, text string"
ALPHABET = "ab c日本😀😁́"


def distance(left, right):
    @cache
    def suffix_distance(i, j):
        if i == len(left) or j == len(right):
            return len(left) - i + len(right) - j
        return (
            suffix_distance(i + 1, j + 1)
            if left[i] == right[j]
            else 1
            + min(
                suffix_distance(i + 1, j),
                suffix_distance(i, j + 1),
                suffix_distance(i + 1, j + 1),
            )
        )

    return suffix_distance(0, 0)


def make_misspelled_texts(seed):
    """Generate random strings of varying length, each in several variants with up to four edits at any position."""
    rng = random.Random(seed)
    texts = set()
    for length in [*range(14), 17, 31, 33, 70]:
        original = rng.choices(ALPHABET, k=length)
        for _ in range(14):
            chars = list(original)
            for _ in range(rng.choice([0, 1, 1, 1, 2, 2, 3, 4])):
                pos = rng.choice(
                    [
                        0,
                        len(chars),
                        rng.randrange(len(chars) + 1),
                        rng.randrange(len(chars) + 1),
                    ]
                )
                chars[pos : pos + rng.randrange(2)] = rng.choice(
                    ["", rng.choice(ALPHABET)]
                )
            texts.add((rng.choice([0, 0, 0, 1]), "".join(chars)))
    return sorted(texts)


def flatten_matches(matches_df):
    return matches_df.select("a.block", "a.text", "b.text", "distance")


def brute_force_matches(pairs, tolerance):
    for (left_block, left), (right_block, right) in pairs:
        max_distance = min(
            tolerance.max_edits, max(len(left), len(right)) // tolerance.chars_per_edit
        )
        if (
            left_block == right_block
            and abs(len(left) - len(right)) <= max_distance
            and distance(left, right) <= max_distance
        ):
            yield left_block, left, right, distance(left, right)


@pytest.mark.parametrize(
    "tolerance",
    [EditTolerance(1), EditTolerance(2), EditTolerance(3), EditTolerance(3, 3)],
    ids=str,
)
def test_fuzzy_self_join_matches_brute_force_in_large_and_small_blocks(
    spark, tolerance
):
    texts = make_misspelled_texts(tolerance.max_edits)
    matches_df = flatten_matches(
        fuzzy_self_join_in_blocks(
            make_df(spark, TEXTS_SCHEMA, texts), tolerance, small_block=100
        )
    )
    assert_same_rows(matches_df, brute_force_matches(combinations(texts, 2), tolerance))


def test_fuzzy_join_matches_brute_force_with_longer_text_on_either_side(spark):
    texts = [row for row in make_misspelled_texts(5) if row[0] == 0]
    tolerance = EditTolerance(2, 3)
    left, right = texts[::2], texts[::3]
    matches_df = flatten_matches(
        fuzzy_join(
            make_df(spark, TEXTS_SCHEMA, left),
            make_df(spark, TEXTS_SCHEMA, right),
            tolerance,
        )
    )
    assert_same_rows(matches_df, brute_force_matches(product(left, right), tolerance))


def test_fuzzy_self_join_detects_edit_at_end_of_long_text(spark):
    prefix = "la" * 5_000
    matches_df = flatten_matches(
        fuzzy_self_join(
            make_df(
                spark,
                TEXTS_SCHEMA,
                [(0, prefix + suffix) for suffix in ("a", "b", "xyz")],
            ),
            EditTolerance(1),
        )
    )
    assert matches_df.collect() == [(0, prefix + "a", prefix + "b", 1)]


def test_edit_tolerance_rejects_more_than_three_edits():
    with pytest.raises(ValueError, match="1 to 3 edits"):
        EditTolerance(4)
