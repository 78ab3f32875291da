"""Skew-resistant joins for data in which one key holds a large share of the rows.

A key is hot if it accounts for more than a quarter of an average task's work. There are therefore at most
four hot keys per task, which bounds the size of the only table these joins broadcast. Salts are deterministic
hashes of the row's values, so a retried task sends every row to the same partition.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tunemill.scratch import materialize

ROWS_PER_TASK = 4_000_000
MAX_TASKS = 100_000
_SPLITS_PER_TASK = 4
_SMALLEST_PIECE = 1_000
_FEW_ROWS = 50_000


def task_count(spark: SparkSession, n_rows: float) -> int:
    """Return enough tasks to use every core and keep the number of rows per task moderate."""
    usable_cores = min(
        spark.sparkContext.defaultParallelism, math.ceil(n_rows / _SMALLEST_PIECE)
    )
    return max(2, usable_cores, min(math.ceil(n_rows / ROWS_PER_TASK), MAX_TASKS))


def ensure_parallelism(df: DataFrame) -> DataFrame:
    """Repartition a scan that has too few partitions to use the cores, such as a few highly compressed files."""
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(n_cores) if 3 * df.rdd.getNumPartitions() < 2 * n_cores else df
    )


def _target_split_size(spark: SparkSession, n_rows: float) -> float:
    return max(n_rows / (_SPLITS_PER_TASK * task_count(spark, n_rows)), _SMALLEST_PIECE)


def _hash_salt(n: Column, rows: DataFrame) -> Column:
    # Exclude floating-point columns from the salt: sums can differ in their last bits when recomputed.
    hash_cols = [
        name
        for name, data_type in rows.dtypes
        if "double" not in data_type and "float" not in data_type
    ]
    return (
        F.when(n.isNull(), 0).otherwise(F.pmod(F.xxhash64(*hash_cols), n)).cast("int")
    )


def _explode_salts(n: Column) -> Column:
    return F.explode(F.sequence(F.lit(0), F.coalesce(n, F.lit(1)).cast("int") - 1))


@dataclass(frozen=True)
class HotKeys:
    """The hot values of a join key and the number of salt buckets for each; ``pieces`` is None if no key is hot."""

    n_rows: int
    pieces: DataFrame | None

    @classmethod
    def of(cls, rows: DataFrame, key: str, at_most: int | None = None) -> HotKeys:
        """Detect hot keys by counting the rows per key. Null counts as a key because outer joins keep it.

        ``at_most`` is a known upper bound on the row count. If it is too small for skew to matter, the count is skipped.
        """
        if at_most is not None and at_most <= _FEW_ROWS:
            return cls(at_most, None)
        return cls.from_counts(
            rows.groupBy(F.col(key).alias("hot_key")).agg(F.count("*").alias("n_rows"))
        )

    @classmethod
    def from_counts(cls, counts: DataFrame, total: int | None = None) -> HotKeys:
        """Build from the ``n_rows`` of each candidate ``hot_key``. Pass the overall ``total`` if rare keys are omitted."""
        count_sum, max_count = counts.agg(
            F.sum("n_rows"), F.coalesce(F.max("n_rows"), F.lit(0))
        ).first()
        total = total or count_sum
        split_size = _target_split_size(counts.sparkSession, total or 0)
        if not total or max_count <= split_size:
            return cls(total or 0, None)
        hot_counts = counts.filter(F.col("n_rows") > split_size)
        return cls(
            total,
            materialize(
                hot_counts.select(
                    "hot_key", F.ceil(F.col("n_rows") / split_size).alias("n_pieces")
                )
            ),
        )

    def _salted(self, rows: DataFrame, key: str, salt: Column) -> DataFrame:
        if self.pieces is None:
            return rows
        with_bucket_counts = rows.join(
            F.broadcast(self.pieces), F.col(key).eqNullSafe(F.col("hot_key")), "left"
        )
        return with_bucket_counts.select(*rows.columns, salt.alias("salt"))

    def scatter(self, rows: DataFrame, key: str) -> DataFrame:
        """Assign each row of a hot key to one of its salt buckets."""
        return self._salted(rows, key, _hash_salt(F.col("n_pieces"), rows))

    def repeat(self, lookup: DataFrame, key: str) -> DataFrame:
        """Replicate each row of a hot key across all of its salt buckets."""
        return self._salted(lookup, key, _explode_salts(F.col("n_pieces")))

    def split(self, rows: DataFrame, key: str) -> tuple[DataFrame, DataFrame | None]:
        """Return the rows with non-hot keys and the rows with hot keys; the latter is None if no key is hot."""
        if self.pieces is None:
            return rows, None
        is_hot = F.col(key).eqNullSafe(F.col("hot_key"))
        hot_keys_df = F.broadcast(self.pieces)
        return rows.join(hot_keys_df, is_hot, "left_anti"), rows.join(
            hot_keys_df, is_hot, "left_semi"
        )

    def join_columns(self, key: str) -> list[str]:
        """Return the join keys for matching salted rows to replicated rows."""
        return [key] if self.pieces is None else [key, "salt"]


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    key: str,
    how: str = "inner",
    hot: HotKeys | None = None,
) -> DataFrame:
    """Join ``rows`` to a ``lookup`` with few rows per key, salting hot keys to spread them over several tasks.

    If ``hot`` is omitted, ``rows`` is scanned an extra time to detect hot keys, so it should be cheap to compute.
    """
    hot = hot or HotKeys.of(rows, key)
    return (
        hot.scatter(rows, key)
        .join(hot.repeat(lookup, key), hot.join_columns(key), how)
        .drop("salt")
    )


@contextmanager
def repeated_lookups(
    rows: DataFrame, key: str
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a :func:`salted_join` for iterative algorithms that shuffles and sorts ``rows`` only once.

    The cache keeps its lineage, so partitions lost with an executor are recomputed.
    """
    hot = HotKeys.of(rows, key)
    join_keys = hot.join_columns(key)
    n_tasks = task_count(rows.sparkSession, hot.n_rows)
    cached_rows = (
        hot.scatter(rows, key)
        .repartition(n_tasks, *join_keys)
        .sortWithinPartitions(*join_keys)
        .persist()
    )

    def join_lookup(lookup: DataFrame) -> DataFrame:
        # If the lookup is already partitioned by the key into more partitions, Spark would reshuffle the cached rows.
        return cached_rows.join(
            hot.repeat(lookup, key).repartition(n_tasks, *join_keys).hint("merge"),
            join_keys,
        ).drop("salt")

    try:
        yield join_lookup
    finally:
        cached_rows.unpersist()


def join_key_stats(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each join key's row counts, ``n_left`` and ``n_right``, and the ``work`` to read and match those rows."""
    tagged_keys = left.select(*keys, F.lit(1.0).alias("is_left")).union(
        right.select(*keys, F.lit(0.0))
    )
    return (
        tagged_keys.groupBy(*keys)
        .agg(
            F.sum("is_left").alias("n_left"),
            F.sum(1 - F.col("is_left")).alias("n_right"),
        )
        .withColumn("work", (F.col("n_left") + 1) * (F.col("n_right") + 1))
    )


def tiled_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Run a many-to-many inner join, salting hot keys on both sides.

    The task count is based on the output size, which Spark cannot infer from the inputs. Each hot key is
    split into a grid of tiles: a left row goes to one grid row and a right row to one grid column, so each
    match is produced in exactly one tile. Keys must not be null. Both sides are scanned twice.
    """
    spark, keys = left.sparkSession, list(keys)
    key_stats = join_key_stats(left, right, keys)
    total_work, max_work = key_stats.agg(F.sum("work"), F.max("work")).first()
    split_size = _target_split_size(spark, total_work or 0)

    join_keys = keys
    if total_work and max_work > split_size:
        n_tiles = F.ceil(F.col("work") / split_size)
        aspect_ratio = (F.col("n_left") + 1) / (F.col("n_right") + 1)
        grid_height = F.least(n_tiles, F.ceil(F.sqrt(n_tiles * aspect_ratio)))
        grid_shape = [
            grid_height.alias("grid_height"),
            F.ceil(n_tiles / grid_height).alias("grid_width"),
        ]
        grids = F.broadcast(
            materialize(
                key_stats.filter(F.col("work") > split_size).select(*keys, *grid_shape)
            )
        )
        left = _salt_for_grid_join(
            left,
            grids,
            keys,
            own=("tile_row", "grid_height"),
            every=("tile_col", "grid_width"),
        )
        right = _salt_for_grid_join(
            right,
            grids,
            keys,
            own=("tile_col", "grid_width"),
            every=("tile_row", "grid_height"),
        )
        join_keys = [*keys, "tile_row", "tile_col"]

    n_tasks = task_count(spark, total_work or 0)
    joined = left.repartition(n_tasks, *join_keys).join(
        right.repartition(n_tasks, *join_keys).hint("merge"), join_keys
    )
    return joined.drop("tile_row", "tile_col")


def _salt_for_grid_join(
    rows: DataFrame,
    grids: DataFrame,
    keys: list[str],
    own: tuple[str, str],
    every: tuple[str, str],
) -> DataFrame:
    return rows.join(grids, keys, "left").select(
        *rows.columns,
        _hash_salt(F.col(own[1]), rows).alias(own[0]),
        _explode_salts(F.col(every[1])).alias(every[0]),
    )
