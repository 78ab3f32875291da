"""Readers and writers for the rating matrix: CSV, JSON Lines, compressed sparse row (CSR) and Matrix Market."""

from __future__ import annotations

from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tunemill.session import run_concurrently
from tunemill.sources import folders
from tunemill.sources.tables import single_row_df

MATRIX_MARKET_BANNER = "%%MatrixMarket matrix coordinate integer general"

_SEGMENT_SCHEMA = "row_ix bigint, col_ixs array<bigint>, scores array<int>, cell_start bigint, cell_end bigint"


class Shape(NamedTuple):
    """The dimensions and stored entry count of a sparse matrix."""

    n_rows: int
    n_cols: int
    n_cells: int

    def columns(self) -> dict[str, Column]:
        """Return the three sizes as bigint literal columns."""
        return {
            name: F.lit(size).cast("bigint") for name, size in self._asdict().items()
        }


def save_triples_csv(triples_df: DataFrame, path: str) -> None:
    """Write ``user_id,song_id,score`` as CSV files, each with that header."""
    triples_df.select("user_id", "song_id", "score").write.csv(path, header=True)


def load_triples_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read triples from CSV, failing on a mismatched header or a malformed record."""
    schema = "user_id bigint, song_id bigint, score int"
    return spark.read.csv(
        path, schema, header=True, enforceSchema=False, mode="FAILFAST"
    )


def save_index_json(index: DataFrame, path: str) -> None:
    """Write the user and song indexes as JSON Lines, in the partitions ``kind=user`` and ``kind=song``."""
    index.select("kind", "entity_id", "ix").write.partitionBy("kind").json(path)


def load_index_json(spark: SparkSession, path: str) -> DataFrame:
    """Read the user and song indexes as ``kind``, ``entity_id`` and ``ix``."""
    index_df = spark.read.json(
        path, "entity_id bigint, ix bigint, kind string", mode="FAILFAST"
    )
    return index_df.select("kind", "entity_id", "ix")


def save_compressed_rows(segments: DataFrame, shape: Shape, path: str) -> None:
    """Write CSR row segments (values, column indices and pointers) under ``rows``, and the shape under ``shape``."""
    spark = segments.sparkSession
    run_concurrently(
        spark,
        partial(segments.write.parquet, folders.join_path(path, "rows")),
        partial(
            single_row_df(spark, **shape.columns()).write.json,
            folders.join_path(path, "shape"),
        ),
    )


def load_compressed_rows(spark: SparkSession, path: str) -> tuple[DataFrame, Shape]:
    """Read the CSR row segments and the matrix shape."""
    shape_df = spark.read.json(
        folders.join_path(path, "shape"),
        "n_rows bigint, n_cols bigint, n_cells bigint",
        mode="FAILFAST",
    )
    return spark.read.schema(_SEGMENT_SCHEMA).parquet(
        folders.join_path(path, "rows")
    ), Shape(*shape_df.first())


def save_matrix_market(cells_df: DataFrame, shape: Shape, path: str) -> None:
    """Write Matrix Market coordinate format in parallel. Concatenate the part files in name order for a single file."""
    header = f"{MATRIX_MARKET_BANNER}\n{shape.n_rows} {shape.n_cols} {shape.n_cells}"
    lines_df = cells_df.select(
        F.concat_ws(" ", F.col("row_ix") + 1, F.col("col_ix") + 1, "score")
    )
    single_row_df(cells_df.sparkSession, line=header).union(lines_df).write.text(path)


def load_matrix_market(spark: SparkSession, path: str) -> tuple[DataFrame, Shape]:
    """Read Matrix Market coordinate format, from a file or a directory of part files, as zero-based triples."""
    position_cols = ["file_name", "file_block_start"]
    lines_df = (
        spark.read.text(path)
        .select(
            F.btrim("value", F.lit(" \t")).alias("line"),
            *(f"_metadata.{name}" for name in position_cols),
        )
        .filter((F.col("line") != "") & ~F.col("line").startswith("%"))
    )
    size_line = (
        lines_df.withColumn("serial", F.monotonically_increasing_id())
        .orderBy(*position_cols, "serial")
        .first()
    )
    if size_line is None:
        raise ValueError(f"No size line in {path}")

    # The entry in the last row and column can be identical to the size line, so drop only one occurrence.
    matches_size_line = (F.col("file_name") == size_line["file_name"]) & (
        F.col("line") == size_line["line"]
    )
    last_cell_df = (
        lines_df.filter(matches_size_line).groupBy("line").count().filter("count > 1")
    )
    cell_lines_df = (
        lines_df.filter(~matches_size_line)
        .select("line")
        .union(last_cell_df.select("line"))
    )
    fields = F.split("line", r"[ \t]+")
    cells_df = cell_lines_df.select(
        (fields[0].cast("bigint") - 1).alias("row_ix"),
        (fields[1].cast("bigint") - 1).alias("col_ix"),
        fields[2].cast("int").alias("score"),
    )
    return cells_df, Shape(*map(int, size_line["line"].split()))
