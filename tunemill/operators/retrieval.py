"""Top-k retrieval of each user's unheard songs from a factor model, with a popularity baseline for comparison."""

from __future__ import annotations

import json
import math
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tunemill.operators.cones import factor_matrix, build_cone_buckets
from tunemill.operators.factors import FactorModel
from tunemill.operators.ordering import number_rows, top_per_group
from tunemill.operators.skew import salted_join
from tunemill.operators.tiles import (
    TILE_SIZE,
    ComparisonResult,
    TileKernel,
    top_k_in_tile,
    map_tiles,
)
from tunemill.scratch import Workspace, materialize
from tunemill.sources.tables import empty_df

# One row per bucket group is collected to the driver and embedded in the plan. Past this limit, groups grow instead.
MAX_BUCKET_GROUPS = 4096

_BUCKETS_PER_GROUP = 32
# The first bucket group of each pass. The last pass covers all remaining candidate groups.
_INITIAL_GROUP_BOUNDS = (0, 1, 8)
# When sizing tiles, one user counts as this many songs.
_SONGS_PER_USER = 2
_USER_BATCH_SIZE = 256
# Norms are subject to rounding error, so upper bounds derived from them need a safety margin.
_BOUND_MARGIN = 1 + 1e-9
_TILE_RESULT_SCHEMA = "user_id bigint, n_scored bigint, found array<struct<song_id: bigint, preference: double>>"
_RECOMMENDATION_SCHEMA = "user_id bigint, song_id bigint, preference double"
# Heard songs are masked with negative infinity, so they always fall below this threshold.
_MIN_PREFERENCE = float(np.finfo(np.float64).min)


def recommend_top_k(
    model: FactorModel, heard: DataFrame, k: int, tile_size: int = TILE_SIZE
) -> DataFrame:
    """Return the exact top ``k`` songs by ``preference`` for each user, excluding their ``heard`` songs."""
    return search_top_k_unheard(model, heard, k, tile_size).rows.select(
        "user_id", "place", "song_id", "preference"
    )


def search_top_k_unheard(
    model: FactorModel, heard: DataFrame, k: int, tile_size: int = TILE_SIZE
) -> ComparisonResult:
    """Return the recommendations of :func:`recommend_top_k` along with the number of user-song pairs scored.

    A preference is the song's offset plus a dot product. Songs are range-partitioned into large bucket groups (the
    ``rack`` column), highest offsets and norms first. Each pass searches a wider range of groups, skipping any group
    whose upper bound is below the user's current k-th best preference. The buckets of
    :mod:`tunemill.operators.cones` prune further within a tile, where scanning a bucket needs no shuffle.
    """
    n_songs = model.songs.count()
    if not n_songs:
        return ComparisonResult(
            empty_df(heard.sparkSession, f"{_RECOMMENDATION_SCHEMA}, place int"), 0
        )
    norm = F.expr(
        "sqrt(aggregate(features, 0D, (sum, entry) -> sum + double(entry) * entry))"
    )
    mean_user_norm = model.users.agg(F.avg(norm)).first()[0] or 0.0
    estimated_bound = F.col("offset") + F.col("length") * mean_user_norm
    group_size = _BUCKETS_PER_GROUP * tile_size
    songs = number_rows(
        model.songs.withColumn("length", norm), [estimated_bound.desc(), "song_id"]
    ).rows
    songs = songs.withColumn(
        "rack",
        F.floor(F.col("ix") / max(group_size, math.ceil(n_songs / MAX_BUCKET_GROUPS))),
    )
    group_stats = sorted(
        songs.groupBy("rack")
        .agg(*(F.max(name).alias(name) for name in ("length", "offset")))
        .collect()
    )
    song_rows = songs.selectExpr(
        "rack", "song_id AS row_id", "features", "offset", "1 AS weight"
    )
    scorer = _make_tile_scorer(k, mean_user_norm, tile_size)

    with Workspace(heard.sparkSession) as workspace:
        heard_lists = workspace.table(
            salted_join(
                heard.select("user_id", "song_id"),
                songs.select("song_id", "rack"),
                "song_id",
            )
            .groupBy("user_id", "rack")
            .agg(F.collect_list("song_id").alias("heard"))
        )
        users = model.users.select("user_id", "features", norm.alias("length"))
        users_with_threshold, top_k, n_pairs = (
            users.withColumn("to_reach", F.lit(_MIN_PREFERENCE)),
            None,
            0,
        )
        for start, end in pairwise(
            [
                *(start for start in _INITIAL_GROUP_BOUNDS if start < len(group_stats)),
                len(group_stats),
            ]
        ):
            active_users, n_users = workspace.counted(
                users_with_threshold.withColumn(
                    "next", _candidate_bucket_groups(group_stats[start:end])
                ).filter(F.size("next") > 0)
            )
            if top_k is not None and not n_users:
                continue
            user_group_pairs = active_users.withColumn("rack", F.explode("next")).join(
                heard_lists, ["user_id", "rack"], "left"
            )
            user_rows = user_group_pairs.selectExpr(
                "rack",
                "user_id AS row_id",
                "features",
                "to_reach",
                "heard",
                f"{_SONGS_PER_USER} AS weight",
            )
            songs_in_pass = song_rows.filter(F.col("rack").between(start, end - 1))
            scored, metrics = workspace.measured(
                map_tiles(
                    user_rows,
                    songs_in_pass,
                    "rack",
                    scorer,
                    _TILE_RESULT_SCHEMA,
                    group_size,
                ).rows,
                n_pairs=F.sum("n_scored"),
            )
            new_candidates = scored.select("user_id", F.inline("found"))
            candidates = (
                new_candidates
                if top_k is None
                else new_candidates.union(top_k.drop("place"))
            )
            updated_top_k = workspace.table(
                top_per_group(
                    candidates, ["user_id"], [F.desc("preference"), "song_id"], k
                )
            )
            workspace.release(active_users, scored, top_k)
            top_k, n_pairs = updated_top_k, n_pairs + (metrics["n_pairs"] or 0)
            thresholds = top_k.filter(F.col("place") == k).selectExpr(
                "user_id", "preference AS to_reach"
            )
            users_with_threshold = users.join(thresholds, "user_id", "left").fillna(
                _MIN_PREFERENCE, "to_reach"
            )
        return ComparisonResult(workspace.keep(top_k), n_pairs)


def _candidate_bucket_groups(group_stats: list[Row]) -> Column:
    """Return the ids of the groups whose upper bound, given a user's norm ``length``, is at least ``to_reach``."""
    groups_json = json.dumps([group.asDict() for group in group_stats])
    groups = F.from_json(
        F.lit(groups_json),
        "array<struct<rack: bigint, length: double, offset: double>>",
    )
    padded_user_norm = F.col("length") * _BOUND_MARGIN
    return F.filter(
        groups,
        lambda group: group["offset"] + group["length"] * padded_user_norm
        >= F.col("to_reach"),
    )["rack"]


def _make_tile_scorer(k: int, mean_user_norm: float, bucket_size: int) -> TileKernel:
    """Build a kernel that finds each user's top ``k`` unheard songs in a tile, most promising bucket first."""

    def score_tile(
        _: int, users: pa.StructArray, songs: pa.StructArray
    ) -> dict[str, np.ndarray | pa.Array]:
        songs, heard = songs.sort(by="row_id"), users.field("heard")
        user_ids, song_ids = (
            side.field("row_id").to_numpy() for side in (users, songs)
        )
        user_factors, song_factors = (
            factor_matrix(side.field("features")) for side in (users, songs)
        )
        offsets = songs.field("offset").to_numpy()
        heard_ids = heard.flatten().to_numpy()
        is_in_tile = np.isin(heard_ids, song_ids)
        heard_user_idx = np.repeat(
            np.arange(len(users)), heard.value_lengths().fill_null(0).to_numpy()
        )[is_in_tile]
        heard_song_idx = np.searchsorted(song_ids, heard_ids[is_in_tile])

        thresholds = users.field("to_reach").to_numpy().copy()
        n_scored = np.zeros(len(users), np.int64)
        top_scores = np.full((len(users), k), -np.inf)
        top_ids = np.zeros((len(users), k), np.int64)

        def score_bucket(
            user_idx: np.ndarray, song_idx: np.ndarray, heard_pair_idx: np.ndarray
        ) -> None:
            scores = user_factors[user_idx] @ song_factors[song_idx].T
            scores += offsets[song_idx]
            heard_pair_idx = heard_pair_idx[
                np.isin(heard_user_idx[heard_pair_idx], user_idx)
            ]
            scores[
                np.searchsorted(user_idx, heard_user_idx[heard_pair_idx]),
                np.searchsorted(song_idx, heard_song_idx[heard_pair_idx]),
            ] = -np.inf
            rows, columns = top_k_in_tile(
                scores, song_ids[song_idx], k, thresholds[user_idx]
            )
            n_scored[user_idx] += len(song_idx)
            updated_users = np.unique(user_idx[rows])
            candidate_users = np.append(np.repeat(updated_users, k), user_idx[rows])
            candidate_scores = np.append(
                top_scores[updated_users], scores[rows, columns]
            )
            candidate_ids = np.append(
                top_ids[updated_users], song_ids[song_idx[columns]]
            )
            order = np.lexsort((candidate_ids, -candidate_scores, candidate_users))
            top_idx = order[
                np.searchsorted(candidate_users[order], updated_users)[:, None]
                + np.arange(k)
            ]
            top_scores[updated_users], top_ids[updated_users] = (
                candidate_scores[top_idx],
                candidate_ids[top_idx],
            )
            thresholds[updated_users] = np.maximum(
                thresholds[updated_users], top_scores[updated_users, -1]
            )

        buckets = build_cone_buckets(song_factors, offsets, mean_user_norm, bucket_size)
        upper_bounds, axis_scores = buckets.prospects(user_factors)
        best_buckets = (upper_bounds + axis_scores).argmax(axis=1)
        for is_best_bucket_pass in (True, False):
            for bucket_id in np.argsort(-upper_bounds.sum(axis=0)):
                song_idx = np.sort(buckets.members[bucket_id])
                heard_pair_idx = np.flatnonzero(np.isin(heard_song_idx, song_idx))
                user_idx = np.flatnonzero(
                    ((best_buckets == bucket_id) == is_best_bucket_pass)
                    & (upper_bounds[:, bucket_id] >= thresholds)
                )
                for start in range(0, len(user_idx), _USER_BATCH_SIZE):
                    score_bucket(
                        user_idx[start : start + _USER_BATCH_SIZE],
                        song_idx,
                        heard_pair_idx,
                    )

        is_filled = top_scores > -np.inf
        top_songs = pa.StructArray.from_arrays(
            [top_ids[is_filled], top_scores[is_filled]], ["song_id", "preference"]
        )
        list_offsets = np.append(0, is_filled.sum(axis=1).cumsum()).astype(np.int32)
        return {
            "user_id": user_ids,
            "n_scored": n_scored,
            "found": pa.ListArray.from_arrays(list_offsets, top_songs),
        }

    return score_tile


def popularity_hits(training: DataFrame, held_out: DataFrame, k: int) -> DataFrame:
    """Return the held-out user-song pairs hit by recommending each training user's ``k`` most-rated unheard songs.

    A song is recommended to a user if fewer than ``k`` of their unheard songs are more popular.
    """
    listener_counts = training.groupBy("song_id").agg(F.count("*").alias("n_listeners"))
    popularity_ranks = number_rows(
        listener_counts, [F.desc("n_listeners"), "song_id"]
    ).rows.select("song_id", "ix")
    heard = materialize(
        salted_join(training, popularity_ranks, "song_id").selectExpr(
            "user_id", "ix AS heard_ix"
        )
    )
    candidates = top_per_group(
        salted_join(held_out, popularity_ranks, "song_id"), ["user_id"], ["ix"], k
    )
    return (
        salted_join(heard, candidates.select("user_id", "song_id", "ix"), "user_id")
        .groupBy("user_id", "song_id", "ix")
        .agg(F.count_if(F.col("heard_ix") < F.col("ix")).alias("heard_before"))
        .filter(F.col("ix") - F.col("heard_before") < k)
        .select("user_id", "song_id")
    )
