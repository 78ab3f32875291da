"""Builders for small test corpora. All texts, addresses and numbers here are synthetic."""

import random
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tests.comparing import assert_no_python, assert_same_rows, checking_writes

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
LABELS_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "quality": pa.int32(), "toxic": pa.int32()}
)

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = """
    a.b both_ways copies copy doc first is_head join_key judged kept key label line page rank size stratum target value
""".split()

_SYLLABLES = [consonant + vowel for consonant in "bdfgklmnprst" for vowel in "aeiouéü"]


def random_words(rng: random.Random, n: int) -> list[str]:
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n)]


def prose(rng: random.Random, n: int) -> str:
    return " ".join(random_words(rng, n))


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    words = text.split(" ")
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = random_words(rng, 1)[0]
    return " ".join(words)


def junk(rng: random.Random, n: int) -> str:
    """Generate low-quality text: all caps, symbol-heavy, or a single repeated word."""
    kind = rng.randrange(3)
    if kind == 0:
        return "!! ".join(random_words(rng, n)).upper()
    if kind == 1:
        return " ".join(word + 3 * rng.choice("#$%&") for word in random_words(rng, n))
    return " ".join(random_words(rng, 1) * n)


def _make_documents_table(rows) -> pa.Table:
    """Build an Arrow table from (doc_id, text) or (doc_id, text, source) tuples."""
    return pa.Table.from_pylist(
        [dict(zip(("doc_id", "text", "source"), row)) for row in rows], DOCUMENTS_SCHEMA
    )


def make_documents_df(spark, rows):
    return spark.createDataFrame(_make_documents_table(rows)).repartition(3)


def with_clashing_columns(rows):
    return rows.withColumns({name: F.lit("theirs") for name in CONFLICTING_COLUMNS})


def assert_conflicting_columns_preserved(result):
    assert result
    assert all(row[name] == "theirs" for row in result for name in CONFLICTING_COLUMNS)


def write_corpus(output_dir, rows, labels=()):
    Path(output_dir).mkdir(exist_ok=True)
    pq.write_table(_make_documents_table(rows), Path(output_dir, "documents.parquet"))
    labels_table = pa.Table.from_pylist(
        [dict(zip(LABELS_SCHEMA.names, row)) for row in labels], LABELS_SCHEMA
    )
    pq.write_table(labels_table, Path(output_dir, "labels.parquet"))
    return str(output_dir)


def read_table_rows(data_dir, table_name, *columns):
    table = pq.read_table(
        Path(data_dir, f"{table_name}.parquet"), columns=list(columns)
    )
    return [tuple(row.values()) for row in table.to_pylist()]


def assert_matches_corpus_sql(result, data_dir, table_names, query):
    connection = duckdb.connect()
    for table in table_names.split():
        connection.execute(
            f"CREATE VIEW {table} AS FROM read_parquet('{data_dir}/{table}.parquet')"
        )
    assert result.columns == [
        name for name, *_ in connection.execute(f"DESCRIBE {query}").fetchall()
    ]
    assert_same_rows(result, connection.execute(query).fetchall())


def run_without_python_udfs(job, spark, data_dir):
    """Run the job and return its result, asserting that its plan uses no Python UDFs.

    When the ``checked_writes`` fixture is active, every table that the job writes is checked too.
    """
    with checking_writes(spark, assert_no_python):
        result = job(spark, data_dir)
    assert_no_python(result)
    return result


def find_connected_components(nodes, edges):
    """Map each node to the smallest node in its connected component, using union-find."""
    parents = {node: node for node in nodes}

    def find(node):
        while parents[node] != node:
            parents[node] = node = parents[parents[node]]
        return node

    for a, b in edges:
        low, high = sorted((find(a), find(b)))
        parents[high] = low
    return {node: find(node) for node in nodes}
