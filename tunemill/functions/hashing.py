"""Hash fingerprints used in place of wide values to reduce shuffle size."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def fingerprint(*column_names: str) -> list[Column]:
    """Return a null-safe 128-bit hash of the given columns as two 64-bit columns."""
    # xxhash64 skips nulls, so also hash each column's null flag to distinguish null positions.
    hash_inputs = [*column_names, *(F.col(name).isNull() for name in column_names)]
    return [F.xxhash64(F.lit(seed), *hash_inputs) for seed in (0, 1)]
