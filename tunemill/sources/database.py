"""Read the stored tables over JDBC from the SQL database of an earlier crawl."""

from __future__ import annotations

import math
import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunemill.scratch import write_with_metrics
from tunemill.sources import folders
from tunemill.sources.schemas import INPUT_TABLES, STORED_COLUMNS
from tunemill.sources.tables import table_path

IDS_PER_QUERY = 1_000_000


def read_database_table(
    spark: SparkSession,
    url: str,
    name: str,
    source_table: str | None = None,
    properties: Mapping[str, str] | None = None,
    max_connections: int = 64,
) -> DataFrame:
    """Read the stored table ``name`` over JDBC, partitioned by ``id`` range and cast to its declared schema.

    ``source_table`` is the table's name in the database, if different, and ``properties`` are JDBC connection
    properties. Filters and projections on the result are pushed down to the database.
    """
    source_table = source_table or name
    options = {"preferTimestampNTZ": "true", **(properties or {})}
    bounds_query = (
        f"(SELECT min(id) AS lowest, max(id) AS highest FROM {source_table}) extent"
    )
    min_id, max_id = (
        int(bound or 0)
        for bound in spark.read.jdbc(url, bounds_query, properties=options).first()
    )
    n_partitions = min(
        math.ceil((max_id - min_id + 1) / IDS_PER_QUERY), max_connections
    )
    df = spark.read.jdbc(
        url, source_table, "id", min_id, max_id, n_partitions, properties=options
    )
    return df.select(
        *(
            F.col(column).cast(data_type)
            for column, data_type in INPUT_TABLES[name].items()
        )
    )


def import_database(
    spark: SparkSession,
    url: str,
    out_dir: str,
    source_tables: Mapping[str, str] | None = None,
    properties: Mapping[str, str] | None = None,
) -> dict[str, int]:
    """Copy the stored tables from a SQL database into a folder that every job can take as input.

    ``source_tables`` maps the tables to copy to their names in the database; by default all four are copied from
    tables of the same name. Each table is staged and moved into place once complete, and existing tables are skipped,
    so an interrupted import is safe to rerun. Returns the row count of each copied table.
    """
    source_tables = source_tables or {name: name for name in STORED_COLUMNS}
    if unknown_tables := sorted(source_tables.keys() - STORED_COLUMNS.keys()):
        raise ValueError(
            f"No stored table is named {', '.join(unknown_tables)}; choose from {', '.join(STORED_COLUMNS)}."
        )
    row_counts = {}
    for name, source_table in source_tables.items():
        if folders.exists(spark, table_path(out_dir, name)):
            continue
        staging_path = folders.join_path(out_dir, f"_{name}-{uuid.uuid4().hex}")
        df = read_database_table(spark, url, name, source_table, properties)
        _, metrics = write_with_metrics(df, staging_path, n_rows=F.count("*"))
        folders.move(spark, staging_path, table_path(out_dir, name))
        row_counts[name] = metrics["n_rows"]
    return row_counts
