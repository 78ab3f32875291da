"""Helpers for running reference SQL in DuckDB, comparing results regardless of row order, and checking query plans."""

import math
from contextlib import contextmanager
from pathlib import Path

import duckdb
import numpy as np

from tunemill.plans.inputs_sql import RATINGS
from tunemill.sources.schemas import INPUT_TABLES

CHECK_WRITES_KEY = "tunemill.tests.checkWrites"

_SPARK_TYPES = {
    "BIGINT": "bigint",
    "INTEGER": "int",
    "DOUBLE": "double",
    "VARCHAR": "string",
    "BOOLEAN": "boolean",
    "TIMESTAMP": "timestamp_ntz",
    "BIGINT[]": "array<bigint>",
    "INTEGER[]": "array<int>",
}


def connect(data_dir):
    connection = duckdb.connect()
    for name in INPUT_TABLES:
        path = Path(data_dir) / f"{name}.parquet"
        if path.exists():
            files = path / "**" / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{files}')"
            )
    return connection


def fetch_sql_rows(data_dir, query):
    return connect(data_dir).execute(query).fetchall()


def fetch_rating_rows(data_dir, condition="true"):
    return fetch_sql_rows(
        data_dir, f"WITH {RATINGS} SELECT * FROM ratings WHERE {condition} ORDER BY ALL"
    )


def load_dense_ratings(data_dir, condition="true"):
    """Return the sorted user ids, the sorted song ids and the dense user-by-song rating matrix."""
    user_ids, song_ids, scores = np.array(fetch_rating_rows(data_dir, condition)).T
    (users, rows), (songs, columns) = (
        np.unique(ids, return_inverse=True) for ids in (user_ids, song_ids)
    )
    matrix = np.zeros((len(users), len(songs)))
    matrix[rows, columns] = scores
    return users.tolist(), songs.tolist(), matrix


def _sort_key(row):
    non_floats = [
        (value is not None, value)
        for value in row
        if not isinstance(value, float) and value is not None
    ]
    return (
        [value is None for value in row],
        non_floats,
        [round(value, 6) for value in row if isinstance(value, float)],
    )


def assert_same_rows(actual, expected):
    """Assert that the rows are equal as multisets, comparing floating-point values within a tolerance."""
    actual = actual.collect() if hasattr(actual, "collect") else actual
    expected = expected.collect() if hasattr(expected, "collect") else expected
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        rows_match = len(actual_row) == len(expected_row) and all(
            (
                math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
                if isinstance(a, float) and b is not None
                else a == b
            )
            for a, b in zip(actual_row, expected_row)
        )
        assert (
            rows_match
        ), f"{actual_row} != {expected_row} ({len(actual)} and {len(expected)} rows)"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(result, data_dir, query):
    """Assert that the result has the same column names, types and rows as the query, and return the row count."""
    connection = connect(data_dir)
    sql_schema = connection.execute(f"DESCRIBE {query}").fetchall()
    assert result.dtypes == [
        (name, _SPARK_TYPES[sql_type]) for name, sql_type, *_ in sql_schema
    ]
    expected = connection.execute(query).fetchall()
    assert_same_rows(result, expected)
    return len(expected)


def get_physical_plan(result):
    return result._jdf.queryExecution().executedPlan().toString()


def get_shuffle_row_counts(result):
    """Yield the number of rows written by each shuffle of a DataFrame that has already been collected."""
    nodes = [result._jdf.queryExecution().executedPlan()]
    while nodes:
        node = nodes.pop()
        if node.nodeName() == "Exchange":
            yield node.metrics().apply("shuffleRecordsWritten").value()
        if node.nodeName() == "AdaptiveSparkPlan":
            nodes.append(node.executedPlan())
        elif node.nodeName().endswith("QueryStage"):
            nodes.append(node.plan())
        nodes += [node.children().apply(i) for i in range(node.children().size())]


def assert_distributed(result):
    """Assert the plan has no Cartesian or nested loop join, row-at-a-time Python UDF or single-partition shuffle."""
    plan = get_physical_plan(result)
    assert not [
        node
        for node in (
            "Cartesian",
            "NestedLoop",
            "BatchEvalPython",
            "Exchange SinglePartition",
        )
        if node in plan
    ]


def assert_no_python(result):
    assert not [
        node
        for node in ("Python", "Pandas", "InArrow")
        if node in get_physical_plan(result)
    ]


@contextmanager
def checking_writes(spark, check=assert_distributed):
    """Make the ``checked_writes`` fixture apply ``check`` to writes from this thread and the threads it starts."""
    spark.sparkContext.setLocalProperty(CHECK_WRITES_KEY, check.__name__)
    try:
        yield
    finally:
        spark.sparkContext.setLocalProperty(CHECK_WRITES_KEY, None)
