"""Hash index for key lookups on a large table without a full scan.

An indexed part is Parquet sorted by a hash of the key and written with small pages. The hash's top bits select one of
the ``bucket=N`` partitions, of about a million rows each. A lookup reads only the buckets of its keys and pushes their
hashes down as equality predicates, so Parquet's page index prunes the scan to about one page per key, regardless of key
distribution or table size. A batch with too many keys to collect still uses bucket pruning, provided the table has
enough buckets to make it worthwhile.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, field
from functools import cached_property, reduce
from itertools import batched

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tunemill.sources import folders
from tunemill.sources.schemas import to_ddl
from tunemill.sources.tables import empty_df

# These thresholds affect how much is scanned, never the result. Fully scanning a small table is faster than
# collecting a batch's keys, and a batch with more than MAX_LISTED_KEYS keys reads whole buckets.
SMALL_TABLE_ROWS = 200_000
MAX_LISTED_KEYS = 50_000
PAGE_ROWS = 512
BUCKET_ROWS = 2**20

_HASH_BITS = 31
_MAX_KEYS_PER_SCAN = 500
# Spark pushes a longer IN list down only as a min/max range filter.
_MAX_KEYS_PER_IN_LIST = 10


def _key_hash(key: str) -> Column:
    return F.shiftrightunsigned(
        F.xxhash64(F.col(key).cast("string")), 64 - _HASH_BITS
    ).cast("int")


@dataclass(frozen=True)
class TablePart:
    """One directory of a table, identified by its relative ``name``. It is indexed if ``bucket_bits`` is set.

    ``greatest`` holds the max values of selected columns. A part without statistics has neither these nor ``n_rows``.
    """

    name: str
    n_rows: int | None = None
    greatest: Mapping[str, int | None] = field(default_factory=dict)
    bucket_bits: int | None = None
    empty_buckets: Sequence[int] = ()

    def buckets_of(self, hashes: Sequence[int]) -> list[str]:
        """Return the relative paths of the buckets that may contain keys with these hashes."""
        buckets = {key_hash >> (_HASH_BITS - self.bucket_bits) for key_hash in hashes}
        return [
            folders.join_path(self.name, f"bucket={bucket}")
            for bucket in sorted(buckets.difference(self.empty_buckets))
        ]


@dataclass(frozen=True)
class LookupKeys:
    """The values of column ``key`` in a batch, including null. They are collected only for lookups on large tables."""

    rows: DataFrame
    key: str

    @cached_property
    def hashes(self) -> list[int] | None:
        """The sorted distinct key hashes, or None if there are more than ``MAX_LISTED_KEYS``."""
        hash_rows = (
            self.rows.select(_key_hash(self.key)).distinct().take(MAX_LISTED_KEYS + 1)
        )
        return (
            sorted(key_hash for (key_hash,) in hash_rows)
            if len(hash_rows) <= MAX_LISTED_KEYS
            else None
        )

    def are_few_for(self, n_rows: int) -> bool:
        """Return whether the keys are selective enough to skip pages in a table of ``n_rows`` rows."""
        return self.hashes is not None and len(self.hashes) * PAGE_ROWS < n_rows

    def one_hash_per_bucket(self, bucket_bits: int) -> list[int]:
        """Return the minimum hash of each bucket that has a key. The result size is bounded by the bucket count."""
        by_bucket = self.rows.groupBy(
            F.shiftright(_key_hash(self.key), _HASH_BITS - bucket_bits)
        )
        return [
            min_hash
            for _, min_hash in by_bucket.agg(F.min(_key_hash(self.key))).collect()
        ]


def write_indexed(
    rows: DataFrame, n_rows: int, key: str, root: str, name: str
) -> TablePart:
    """Write about ``n_rows`` rows as the indexed part ``name`` under ``root``. A skewed key spans several files."""
    bucket_bits = min((max(n_rows - 1, 0) // BUCKET_ROWS).bit_length(), _HASH_BITS)
    tiebreaker = F.xxhash64(
        key,
        *(
            column
            for column, data_type in rows.dtypes
            if data_type not in ("string", "double")
        ),
    )
    (
        rows.withColumn("key_hash", _key_hash(key))
        .withColumn("bucket", F.shiftright("key_hash", _HASH_BITS - bucket_bits))
        .orderBy("bucket", "key_hash", tiebreaker)
        .write.option("parquet.page.row.count.limit", PAGE_ROWS)
        .partitionBy("bucket")
        .parquet(folders.join_path(root, name))
    )
    written_entries = set(
        folders.entries(rows.sparkSession, folders.join_path(root, name))
    )
    empty_buckets = [
        bucket
        for bucket in range(2**bucket_bits)
        if f"bucket={bucket}" not in written_entries
    ]
    return TablePart(name, n_rows, bucket_bits=bucket_bits, empty_buckets=empty_buckets)


def read_candidate_rows(
    spark: SparkSession,
    root: str,
    parts: Sequence[TablePart],
    columns: Mapping[str, str],
    wanted: LookupKeys | None,
) -> DataFrame:
    """Read a superset of the rows matching the lookup keys, each once. The caller's join does the exact filtering."""

    def scan(relative_paths: Sequence[str], schema: Mapping[str, str]) -> DataFrame:
        paths = (folders.join_path(root, name) for name in relative_paths)
        return spark.read.schema(to_ddl(schema)).parquet(
            *paths, recursiveFileLookup=True
        )

    indexed_parts = [part for part in parts if part.bucket_bits is not None]
    use_index = (
        wanted is not None
        and sum(part.n_rows for part in indexed_parts) > SMALL_TABLE_ROWS
    )
    page_pruned_parts = [
        part for part in indexed_parts if use_index and wanted.are_few_for(part.n_rows)
    ]
    bucket_pruned_parts = [
        part
        for part in indexed_parts
        if use_index
        and part not in page_pruned_parts
        and 2**part.bucket_bits > 2 * MAX_LISTED_KEYS
    ]
    full_scan_paths = [
        part.name
        for part in parts
        if part not in page_pruned_parts + bucket_pruned_parts
    ]
    if bucket_pruned_parts:
        bucket_hashes = wanted.one_hash_per_bucket(
            max(part.bucket_bits for part in bucket_pruned_parts)
        )
        full_scan_paths += [
            name
            for part in bucket_pruned_parts
            for name in part.buckets_of(bucket_hashes)
        ]
    scans = [scan(full_scan_paths, columns)] if full_scan_paths else []
    for hashes in batched(
        wanted.hashes if page_pruned_parts else (), _MAX_KEYS_PER_SCAN
    ):
        if bucket_paths := [
            name for part in page_pruned_parts for name in part.buckets_of(hashes)
        ]:
            predicates = (
                f"key_hash IN ({', '.join(map(str, chunk))})"
                for chunk in batched(hashes, _MAX_KEYS_PER_IN_LIST)
            )
            scans.append(
                scan(bucket_paths, {**columns, "key_hash": "int"})
                .filter(" OR ".join(predicates))
                .drop("key_hash")
            )
    return reduce(DataFrame.union, scans) if scans else empty_df(spark, to_ddl(columns))


def count_scanned_rows(found: DataFrame) -> int:
    """Execute a :func:`read_candidate_rows` result with an empty projection and count the rows its scans read."""
    execution = found.select()._jdf.queryExecution()
    execution.toRdd().count()
    scans = execution.executedPlan().collectLeaves()
    return sum(
        scans.apply(i).metrics().apply("numOutputRows").value()
        for i in range(scans.size())
    )


class LazyIndex:
    """An immutable table with a lazily built, indexed copy in ``folder``.

    The copy is written on the first selective lookup against a large table and is reused by later runs.
    """

    def __init__(
        self, rows: DataFrame, key: str, folder: str, n_rows: int | None = None
    ):
        self._rows = rows
        self._key = key
        self._folder = folder
        self._n_rows = n_rows

    @cached_property
    def _part(self) -> TablePart:
        spark = self._rows.sparkSession
        metadata_file = "index.json"
        if not folders.exists(spark, folders.join_path(self._folder, metadata_file)):
            part = write_indexed(
                self._rows, self._n_rows, self._key, self._folder, uuid.uuid4().hex
            )
            folders.write_json(spark, self._folder, metadata_file, asdict(part))
        return TablePart(
            **folders.read_json(spark, folders.join_path(self._folder, metadata_file))
        )

    def near(self, wanted: LookupKeys | None) -> DataFrame:
        """Return a superset of the rows matching the lookup keys, or all rows if ``wanted`` is None."""
        if wanted is None:
            return self._rows
        if self._n_rows is None:
            self._n_rows = self._rows.count()
        if self._n_rows <= SMALL_TABLE_ROWS or not wanted.are_few_for(self._n_rows):
            return self._rows
        return read_candidate_rows(
            self._rows.sparkSession,
            self._folder,
            [self._part],
            dict(self._rows.dtypes),
            wanted,
        )
