"""Cone index over song factors, with upper bounds on a user's score for each bucket of songs.

Each song is assigned to the cone with the nearest axis. Each cone is split into buckets in descending order of
estimated score. The angle between a user and any song in a bucket is at least the user's angle to the axis minus the
bucket's maximum angle. This bounds the dot product (Koenigstein, Ram and Shavitt, 2012), even if all norms are equal.
"""

from __future__ import annotations

import math
import sys
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_BUCKETS_PER_CONE = 2
_SAMPLES_PER_CONE = 32
_KMEANS_ITERATIONS = 5
# Angles near 0 are only accurate to about the square root of the floating-point error.
_ANGLE_MARGIN = 1e-6


def factor_matrix(features: pa.Array) -> np.ndarray:
    """Convert a non-empty Arrow array of factor vectors to a float64 matrix."""
    return features.flatten().to_numpy().astype(np.float64).reshape(len(features), -1)


def _norms_and_unit_vectors(factors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    norms = np.linalg.norm(factors, axis=1)
    return norms, factors / np.where(norms > 0, norms, 1)[:, None]


@dataclass(frozen=True)
class ConeBuckets:
    """Per-bucket song indices, cone axis, maximum angle, minimum and maximum norm, and maximum offset."""

    members: list[np.ndarray]
    axes: np.ndarray
    widest: np.ndarray
    shortest: np.ndarray
    longest: np.ndarray
    top_offsets: np.ndarray

    def prospects(self, user_factors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return, per user and bucket, an upper bound on the score and the score of a max-norm song on the axis."""
        norms, unit_vectors = _norms_and_unit_vectors(user_factors)
        cosines = np.clip(unit_vectors @ self.axes.T, -1, 1)
        max_cosines = (
            np.cos(np.maximum(np.arccos(cosines) - self.widest, 0)) + _ANGLE_MARGIN
        )
        bounds = (
            norms[:, None]
            * max_cosines
            * np.where(max_cosines > 0, self.longest, self.shortest)
        )
        return (
            bounds + self.top_offsets,
            norms[:, None] * cosines * self.longest + self.top_offsets,
        )


def build_cone_buckets(
    factors: np.ndarray, offsets: np.ndarray, typical_norm: float, bucket_size: int
) -> ConeBuckets:
    """Assign the songs of a tile to cone buckets.

    The axes are fitted on a sample, which only affects how tight the bounds are. Bucket statistics cover all songs.
    """
    norms, unit_vectors = _norms_and_unit_vectors(factors)
    n_cones = math.ceil(len(factors) / (_BUCKETS_PER_CONE * bucket_size))
    axes = _fit_cone_axes(
        unit_vectors[:: math.ceil(len(factors) / (n_cones * _SAMPLES_PER_CONE))],
        n_cones,
    )
    cosines = unit_vectors @ axes.T
    cone_ids = cosines.argmax(axis=1)
    angles = np.arccos(np.clip(cosines.max(axis=1), -1, 1))

    order = np.lexsort((-(offsets + norms * typical_norm), cone_ids))
    ranks_in_cone = np.arange(len(order)) - np.searchsorted(
        cone_ids[order], cone_ids[order]
    )
    starts = np.flatnonzero(ranks_in_cone % bucket_size == 0)
    reductions = (
        (np.maximum, angles),
        (np.minimum, norms),
        (np.maximum, norms),
        (np.maximum, offsets),
    )
    bucket_stats = (
        ufunc.reduceat(values[order], starts) for ufunc, values in reductions
    )
    return ConeBuckets(
        np.split(order, starts[1:]), axes[cone_ids[order[starts]]], *bucket_stats
    )


def _fit_cone_axes(unit_vectors: np.ndarray, n_axes: int) -> np.ndarray:
    """Fit the cone axes using spherical k-means with farthest-first initialization."""
    unit_vectors = (
        unit_vectors[unit_vectors.any(axis=1)]
        if unit_vectors.any()
        else np.eye(1, unit_vectors.shape[1])
    )
    seed_indices = [0]
    max_similarity = unit_vectors @ unit_vectors[0]
    while len(seed_indices) < n_axes:
        seed_indices.append(max_similarity.argmin())
        max_similarity = np.maximum(
            max_similarity, unit_vectors @ unit_vectors[seed_indices[-1]]
        )
    axes = unit_vectors[seed_indices]
    for _ in range(_KMEANS_ITERATIONS):
        sums = np.zeros(axes.shape)
        np.add.at(sums, (unit_vectors @ axes.T).argmax(axis=1), unit_vectors)
        norms, centroids = _norms_and_unit_vectors(sums)
        axes = np.where(norms[:, None] > 0, centroids, axes)
    return axes
