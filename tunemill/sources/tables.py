"""Readers for the input tables, each a Parquet file or directory named ``<table>.parquet``."""

from __future__ import annotations

import os
from collections.abc import Mapping, Sequence
from functools import reduce
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunemill.sources import folders
from tunemill.sources.schemas import INPUT_TABLES, to_ddl

# One directory of tables, or several whose tables are unioned, e.g. an export and the output of later loads.
DataDir = str | os.PathLike | Sequence[str]


def to_folder_list(data_dir: DataDir) -> list[str]:
    """Normalize a ``DataDir`` to a list of directory paths."""
    return (
        [str(data_dir)]
        if isinstance(data_dir, str | os.PathLike)
        else [str(folder) for folder in data_dir]
    )


def table_path(folder: str, name: str) -> str:
    """Return the path of a table within a directory."""
    return folders.join_path(folder, f"{name}.parquet")


def find_table_paths(spark: SparkSession, data_dir: DataDir, name: str) -> list[str]:
    """Return the distinct paths at which the table exists."""
    paths = dict.fromkeys(
        folders.qualify_path(spark, table_path(folder, name))
        for folder in to_folder_list(data_dir)
    )
    return [path for path in paths if folders.exists(spark, path)]


def single_row_df(spark: SparkSession, **values: Any) -> DataFrame:
    """Create a single-row DataFrame from Python values or literal columns."""
    return spark.range(1, numPartitions=1).select(
        *(F.lit(value).alias(name) for name, value in values.items())
    )


def empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so joins against it are optimized away."""
    return (
        spark.range(0)
        .select(F.lit(None).cast(f"struct<{schema}>").alias("row"))
        .select("row.*")
        .filter("false")
    )


def read_paths(
    spark: SparkSession, paths: Sequence[str], columns: Mapping[str, str]
) -> DataFrame:
    """Read the declared columns from several Parquet paths and union the results."""
    return union_tables(
        spark,
        [spark.read.schema(to_ddl(columns)).parquet(path) for path in paths],
        columns,
    )


def union_tables(
    spark: SparkSession, dfs: Sequence[DataFrame], columns: Mapping[str, str]
) -> DataFrame:
    """Union the given columns of several DataFrames. Returns an empty DataFrame if ``dfs`` is empty."""
    if not dfs:
        return empty_df(spark, to_ddl(columns))
    return reduce(DataFrame.union, (df.select(*columns) for df in dfs))


def read_table(spark: SparkSession, data_dir: DataDir, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    paths = find_table_paths(spark, data_dir, name)
    if not paths:
        raise FileNotFoundError(
            f"No table {name}.parquet in {', '.join(to_folder_list(data_dir))}"
        )
    return read_paths(spark, paths, INPUT_TABLES[name])
