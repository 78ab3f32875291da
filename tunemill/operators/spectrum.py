"""Truncated singular value decomposition (SVD) of a sparse matrix of any size.

Uses subspace iteration with Chebyshev acceleration. A narrow block of vectors is stored as a table with one row
per matrix row, and each iteration multiplies it by the matrix and its transpose using two joins. Only the
block's small Gram matrix is collected to the driver.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.mllib.linalg.distributed import RowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunemill.operators.skew import salted_join, repeated_lookups
from tunemill.scratch import Workspace, materialize

# Squared singular values below this fraction of the largest are treated as rounding noise.
_NOISE_FLOOR = 1e-13


@dataclass(frozen=True)
class SVDResult:
    """Singular values in descending order, and the latent ``coordinates`` of each ``row_id`` and ``col_id``."""

    singular_values: list[float]
    rows: DataFrame
    columns: DataFrame


def truncated_svd(
    cells: DataFrame, k: int, tolerance: float = 0.01, max_iterations: int = 200
) -> SVDResult:
    """Compute the top ``k`` components, capped at the rank, with each singular value within relative ``tolerance``."""
    if cells.isEmpty():
        empty_coordinates = F.array().cast("array<double>").alias("coordinates")
        return SVDResult(
            [],
            cells.select("row_id", empty_coordinates),
            cells.select("col_id", empty_coordinates),
        )

    width = 2 * k + 4
    random_vector = F.transform(
        F.sequence(F.lit(1), F.lit(width)),
        lambda seed: F.xxhash64("row_id", seed) / 2.0**63,
    )
    initial_cols = {
        "current": random_vector,
        "previous": F.array_repeat(F.lit(0.0), width),
    }

    with (
        Workspace(cells.sparkSession) as workspace,
        repeated_lookups(cells, "row_id") as join_on_row,
        repeated_lookups(cells, "col_id") as join_on_column,
    ):
        block = workspace.table(
            cells.select("row_id").distinct().withColumns(initial_cols)
        )
        for _ in range(max_iterations):
            column_sums = _weighted_sums(join_on_row(block), "col_id", "current", width)
            row_sums = _weighted_sums(
                join_on_column(column_sums), "row_id", "image", width
            )
            state, _ = workspace.advance(block.join(row_sums, "row_id"))
            ritz_values, residuals, rotation = _ritz_pairs(
                _gram_matrix(state, F.concat("current", "image"), 2 * width)
            )
            if np.all(
                residuals[:k]
                <= 2 * tolerance * ritz_values[:k] + _NOISE_FLOOR * ritz_values[0]
            ):
                break
            next_vectors = _multiply_by_matrix(
                F.concat("current", "image", "previous"),
                _next_block_transform(ritz_values, residuals, rotation),
            )
            width = ritz_values.size
            next_cols = {
                "current": F.slice("both", 1, width),
                "previous": F.slice("both", width + 1, width),
            }
            block, _ = workspace.advance(
                state.select("row_id", next_vectors.alias("both"))
                .withColumns(next_cols)
                .drop("both")
            )
        else:
            raise RuntimeError(
                f"The singular values did not settle in {max_iterations} passes."
            )
        singular_values = np.sqrt(ritz_values[:k])
        coordinates = _multiply_by_matrix(
            F.col("current"), rotation[:, :k] * singular_values
        )
        row_factors = materialize(
            state.select("row_id", coordinates.alias("coordinates"))
        )

    column_projections = _weighted_sums(
        salted_join(cells, row_factors, "row_id"),
        "col_id",
        "coordinates",
        singular_values.size,
    )
    column_coordinates = F.zip_with(
        "image", F.lit(singular_values.tolist()), lambda x, sigma: x / sigma
    )
    return SVDResult(
        singular_values.tolist(),
        row_factors,
        column_projections.select("col_id", column_coordinates.alias("coordinates")),
    )


def _ritz_pairs(gram: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Apply Rayleigh-Ritz to the Gram matrix of [block, image].

    Returns the Ritz values (estimates of the squared singular values), their residuals, and the rotation
    that maps the block to the Ritz vectors.
    """
    width = len(gram) // 2
    block_gram = gram[:width, :width]
    cross_gram = gram[:width, width:]
    image_gram = gram[width:, width:]
    norms = np.sqrt(np.maximum(np.diag(block_gram), np.finfo(float).tiny))
    eigenvalues, eigenvectors = np.linalg.eigh(block_gram / np.outer(norms, norms))
    is_independent = eigenvalues > 1e-10 * eigenvalues[-1]
    basis = eigenvectors[:, is_independent] / np.outer(
        norms, np.sqrt(eigenvalues[is_independent])
    )
    ritz_values, ritz_coefficients = np.linalg.eigh(basis.T @ cross_gram @ basis)
    descending_idx = np.flatnonzero(
        ritz_values > _NOISE_FLOOR * ritz_values.max(initial=0.0)
    )[::-1]
    ritz_values = ritz_values[descending_idx]
    rotation = basis @ ritz_coefficients[:, descending_idx]

    # Include the rounding error in the residual so that cancellation is never mistaken for convergence.
    rounding_error = (
        4 * np.finfo(float).eps * (np.sqrt(np.diag(image_gram)) @ np.abs(rotation)) ** 2
    )
    squared_residuals = (
        np.einsum("ij,ij->j", rotation, image_gram @ rotation) - ritz_values**2
    )
    return ritz_values, np.sqrt(np.abs(squared_residuals) + rounding_error), rotation


def _next_block_transform(
    ritz_values: np.ndarray, residuals: np.ndarray, rotation: np.ndarray
) -> np.ndarray:
    """Build the matrix that maps [current, image, previous] to the next [current, previous].

    The recurrence damps all components below the smallest Ritz value and keeps each vector close to unit norm.
    """
    shift = ritz_values[-1] / 2
    scaled_rotation = rotation / np.hypot(ritz_values, residuals)
    zeros = np.zeros_like(scaled_rotation)
    return np.block(
        [
            [-shift * scaled_rotation, scaled_rotation],
            [scaled_rotation, zeros],
            [-(shift**2) / 4 * scaled_rotation, zeros],
        ]
    )


def _weighted_sums(
    cells: DataFrame, key: str, vector_col: str, width: int
) -> DataFrame:
    """Sum ``vector_col`` per ``key``, weighted by cell value, into the ``image`` column."""
    sum_exprs = ", ".join(f"sum(value * {vector_col}[{i}])" for i in range(width))
    return cells.groupBy(key).agg(F.expr(f"array({sum_exprs})").alias("image"))


def _multiply_by_matrix(vectors: Column, matrix: np.ndarray) -> Column:
    @F.arrow_udf("array<double>")
    def multiply(batch: pa.Array) -> pa.Array:
        product = batch.flatten().to_numpy().reshape(-1, len(matrix)) @ matrix
        return pa.ListArray.from_arrays(
            np.arange(0, product.size + 1, matrix.shape[1], dtype=np.int32),
            product.ravel(),
        )

    return multiply(vectors)


def _gram_matrix(df: DataFrame, vectors: Column, width: int) -> np.ndarray:
    mllib_vectors = MLUtils.convertVectorColumnsFromML(
        df.select(array_to_vector(vectors).alias("vector"))
    )
    return RowMatrix(mllib_vectors, numCols=width).computeGramianMatrix().toArray()
