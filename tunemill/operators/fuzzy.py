"""Exact edit-distance joins that avoid comparing all pairs.

The longer text of a pair is split into segments. With ``k`` edits allowed, at most ``k`` segments are
affected, and the rest appear unchanged in the other text at known offsets. Each way of omitting ``k``
segments yields a signature; texts are joined on signature and the candidates verified by Levenshtein distance.
The number of signatures per text does not grow with its length. Distances count Unicode code points.
"""

from __future__ import annotations

import json
from dataclasses import dataclass
from itertools import accumulate, combinations_with_replacement, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunemill.operators.skew import salted_join, ensure_parallelism, tiled_join
from tunemill.scratch import materialize_measured

# Segments per text, indexed by number of edits. More segments mean more signatures but fewer false positives.
_PIECES_BY_MAX_EDITS = (1, 32, 6, 5)

# For blocks of at most this many texts, comparing all pairs is cheaper than generating signatures.
SMALL_BLOCK_SIZE = 128


@dataclass(frozen=True)
class EditTolerance:
    """Match threshold: at most ``max_edits`` edits, and at most one per ``chars_per_edit`` of the longer text."""

    max_edits: int
    chars_per_edit: int = 1

    def __post_init__(self) -> None:
        if (
            not 1 <= self.max_edits < len(_PIECES_BY_MAX_EDITS)
            or self.chars_per_edit < 1
        ):
            raise ValueError(
                f"Expected 1 to {len(_PIECES_BY_MAX_EDITS) - 1} edits and at least 1 character per edit."
            )

    def edits_for(self, length: Column) -> Column:
        """Return the number of edits allowed when the longer text has the given length."""
        return F.least(
            F.floor(length / self.chars_per_edit), F.lit(self.max_edits)
        ).cast("int")


def fuzzy_self_join(texts: DataFrame, tolerance: EditTolerance) -> DataFrame:
    """Return matching rows ``a`` and ``b``, in text order, with their ``distance``. Expects distinct ``text`` values."""
    return _deduplicate_pairs(
        _match_by_edit_distance(
            _generate_signatures(texts, tolerance),
            _generate_signatures(texts, tolerance, edited=True),
            tolerance,
        )
    )


def fuzzy_self_join_in_blocks(
    texts: DataFrame, tolerance: EditTolerance, small_block: int = SMALL_BLOCK_SIZE
) -> DataFrame:
    """Apply :func:`fuzzy_self_join` within each ``block``, regardless of block size."""
    block_sizes = texts.groupBy("block").count()
    with_block_size, metrics = materialize_measured(
        salted_join(texts, block_sizes, "block"), largest=F.max("count")
    )
    small_block_rows = with_block_size.filter(F.col("count").between(2, small_block))
    left = right = small_block_rows.select(
        F.struct(*texts.columns).alias("row"), F.xxhash64("block").alias("signature")
    )
    if (metrics["largest"] or 0) > small_block:
        large_block_rows = with_block_size.filter(F.col("count") > small_block).select(
            *texts.columns
        )
        left = left.union(
            _generate_signatures(large_block_rows, tolerance, F.col("block"))
        )
        right = right.union(
            _generate_signatures(
                large_block_rows, tolerance, F.col("block"), edited=True
            )
        )
    return _deduplicate_pairs(
        _match_by_edit_distance(left, right, tolerance, same_block=True)
    )


def fuzzy_join(
    left: DataFrame, right: DataFrame, tolerance: EditTolerance
) -> DataFrame:
    """Join rows ``a`` of ``left`` to rows ``b`` of ``right`` with ``text`` within tolerance, adding their ``distance``."""

    def build_signatures(texts: DataFrame, is_left: bool) -> DataFrame:
        # Either side can hold the longer text. The signature encodes which one, keeping the two cases separate.
        longer_signatures = _generate_signatures(texts, tolerance, F.lit(is_left))
        return longer_signatures.union(
            _generate_signatures(texts, tolerance, F.lit(not is_left), edited=True)
        )

    return _match_by_edit_distance(
        build_signatures(left, True), build_signatures(right, False), tolerance
    ).distinct()


def _match_by_edit_distance(
    left: DataFrame,
    right: DataFrame,
    tolerance: EditTolerance,
    same_block: bool = False,
) -> DataFrame:
    candidates = tiled_join(
        left.toDF("a", "signature"), right.toDF("b", "signature"), ["signature"]
    )
    # levenshtein returns -1 above the threshold. pmod maps that to max_edits + 1, so one comparison is enough.
    edits = F.pmod(
        F.levenshtein("a.text", "b.text", tolerance.max_edits),
        F.lit(tolerance.max_edits + 2),
    )
    distance = F.when(F.expr("a.text = b.text"), 0).otherwise(edits)
    if same_block:
        distance = F.when(F.expr("a.block = b.block"), distance)
    max_distance = tolerance.edits_for(
        F.greatest(F.length("a.text"), F.length("b.text"))
    )
    return candidates.filter(distance <= max_distance).select(
        "a", "b", distance.alias("distance")
    )


def _deduplicate_pairs(matches: DataFrame) -> DataFrame:
    canonical_pair = {
        "a": F.expr("IF(a.text < b.text, a, b)"),
        "b": F.expr("IF(a.text < b.text, b, a)"),
    }
    return matches.filter("a.text != b.text").withColumns(canonical_pair).distinct()


def _enumerate_edit_layouts(max_edits: int, edited: bool) -> list[dict]:
    """Enumerate the ways to distribute up to ``max_edits`` edits over the segments of the longer text.

    A layout consists of the allowed ``edits``, the ``gaps`` (omitted segments) and the ``shifts`` (offsets in the
    other text after each gap). Without ``edited``, only the unshifted layouts of the longer text are returned.
    """
    layouts = set()
    for edits in range(max_edits + 1):
        segments = range(_PIECES_BY_MAX_EDITS[edits])
        for edited_segments in combinations_with_replacement(segments, edits):
            unedited_segments = [
                segment for segment in segments if segment not in edited_segments
            ]
            gaps = sorted(
                {
                    *edited_segments,
                    *unedited_segments[: edits - len(set(edited_segments))],
                }
            )
            for length_deltas in product((-1, 0, 1) if edited else (0,), repeat=edits):
                shifts = list(
                    accumulate(
                        sum(
                            delta
                            for segment, delta in zip(edited_segments, length_deltas)
                            if segment == gap
                        )
                        for gap in gaps
                    )
                )
                # Adjacent gaps have no text between them, so layouts that differ only in that shift are equivalent.
                for i in reversed(range(edits - 1)):
                    if gaps[i] + 1 == gaps[i + 1]:
                        shifts[i] = shifts[i + 1]
                if sum(length_deltas) <= 0:
                    layouts.add((edits, tuple(gaps), tuple(shifts)))
    return [
        _layout_to_runs(*layout, n_runs=max_edits + 1) for layout in sorted(layouts)
    ]


def _layout_to_runs(
    edits: int, gaps: tuple[int, ...], shifts: tuple[int, ...], n_runs: int
) -> dict:
    """Convert a layout to the runs of segments between its gaps, padded to ``n_runs`` with empty runs."""
    starts = [0, *(gap + 1 for gap in gaps)]
    stops = [*gaps, _PIECES_BY_MAX_EDITS[edits]]
    offsets = [0, *shifts]
    runs = [
        {"start": start, "stop": stop, "shift": shift}
        for start, stop, shift in zip(starts, stops, offsets)
    ]
    return {
        "edits": edits,
        "pieces": _PIECES_BY_MAX_EDITS[edits],
        "shrink": -offsets[-1],
        "min_length": starts[-1],
        "runs": runs + [{"start": 0, "stop": 0, "shift": 0}] * (n_runs - len(runs)),
    }


def _generate_signatures(
    texts: DataFrame,
    tolerance: EditTolerance,
    *blocking_keys: Column,
    edited: bool = False,
) -> DataFrame:
    """Generate the signatures of each ``row`` as the longer text of a pair or, with ``edited``, as the other text.

    Only rows with equal ``blocking_keys`` can share a signature.
    """
    schema = "edits int, pieces int, shrink int, min_length int, runs array<struct<start int, stop int, shift int>>"
    layouts = F.from_json(
        F.lit(json.dumps(_enumerate_edit_layouts(tolerance.max_edits, edited))),
        f"array<struct<{schema}>>",
    )
    longer_length = F.col("longer")
    with_layouts = (
        ensure_parallelism(texts)
        .withColumn("own_length", F.length("text"))
        .select("*", F.inline(layouts))
        .withColumn("longer", F.col("own_length") + F.col("shrink"))
        .filter(
            (F.col("edits") == tolerance.edits_for(longer_length))
            & (longer_length >= F.col("min_length"))
        )
    )

    def segment_offset(segment: Column) -> Column:
        return segment * F.expr("int(longer div pieces)") + F.least(
            segment, longer_length % F.col("pieces")
        )

    hash_inputs = [*blocking_keys, longer_length]
    for run in (F.col("runs")[i] for i in range(tolerance.max_edits + 1)):
        start = segment_offset(run["start"])
        stop = segment_offset(run["stop"])
        hash_inputs += [
            run["start"],
            F.col("text").substr(start + run["shift"] + 1, stop - start),
        ]
    return with_layouts.select(
        F.struct(*texts.columns).alias("row"),
        F.xxhash64(*hash_inputs).alias("signature"),
    )
