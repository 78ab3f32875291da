"""Path helpers for any Hadoop-compatible file system."""

from __future__ import annotations

import json
import uuid
from typing import Any

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def join_path(folder: str, *names: str) -> str:
    """Join path components onto ``folder``."""
    return "/".join([str(folder).rstrip("/"), *names])


def resolve(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` fully qualified: absolute and with its scheme."""
    fs, hadoop_path = resolve(spark, str(path))
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = resolve(spark, path)
    return fs.exists(hadoop_path)


def size(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a folder."""
    fs, hadoop_path = resolve(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def is_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether ``folder`` has the ``_SUCCESS`` marker of a completed write."""
    return exists(spark, join_path(folder, "_SUCCESS"))


def write_marker(spark: SparkSession, folder: str, marker: str) -> None:
    """Create an empty marker file in ``folder``."""
    fs, hadoop_path = resolve(spark, join_path(folder, marker))
    fs.createNewFile(hadoop_path)


def entries(spark: SparkSession, folder: str) -> list[str]:
    """List the sorted names in ``folder``, excluding the hidden marker and staging files that Spark's readers skip."""
    fs, hadoop_path = resolve(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(name for name in names if not name.startswith(("_", ".")))


def make_dirs(spark: SparkSession, folder: str) -> None:
    """Create a folder and its parents if they do not exist."""
    fs, hadoop_path = resolve(spark, folder)
    fs.mkdirs(hadoop_path)


def move(spark: SparkSession, path: str, new_path: str) -> None:
    """Move a file or folder within a file system. The destination must not exist."""
    fs, source_path = resolve(spark, path)
    _, target_path = resolve(spark, new_path)
    fs.mkdirs(target_path.getParent())
    if fs.exists(target_path) or not fs.rename(source_path, target_path):
        raise OSError(f"Could not move {path} to {new_path}")


def get_fingerprint(spark: SparkSession, path: str) -> tuple[int, int, int]:
    """Return the size in bytes, file count and modification time of a file or folder, for detecting rewrites."""
    fs, hadoop_path = resolve(spark, path)
    summary = fs.getContentSummary(hadoop_path)
    return (
        summary.getLength(),
        summary.getFileCount(),
        fs.getFileStatus(hadoop_path).getModificationTime(),
    )


def write_json(spark: SparkSession, folder: str, name: str, document: Any) -> None:
    """Atomically create a small JSON file."""
    staging_path = join_path(folder, f"_unfinished-{uuid.uuid4().hex}")
    fs, hadoop_path = resolve(spark, staging_path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(json.dumps(document).encode() + b"\n")
    finally:
        stream.close()
    move(spark, staging_path, join_path(folder, name))


def read_json(spark: SparkSession, path: str) -> Any:
    """Read and parse a small JSON file."""
    fs, hadoop_path = resolve(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return json.loads(stream.readAllBytes())
    finally:
        stream.close()


class NumberedEntries:
    """The sequentially numbered entries of a folder, such as ``version=7``.

    The folder is listed once and the highest number is cached. Later calls only probe for the next name, so finding
    the last entry does not get slower as a stream writes more batches.
    """

    def __init__(
        self, spark: SparkSession, folder: str, prefix: str = "", suffix: str = ""
    ):
        self._spark = spark
        self.folder = folder
        self._prefix = prefix
        self._suffix = suffix
        self._last: int | None = None

    def name(self, number: int) -> str:
        """Return the name of the entry with this number."""
        return f"{self._prefix}{number}{self._suffix}"

    def path(self, number: int) -> str:
        """Return the path of the entry with this number."""
        return join_path(self.folder, self.name(number))

    def last(self) -> int:
        """Return the highest number in use, or 0 if there are no entries."""
        last = self._last
        if last is None:
            names = entries(self._spark, self.folder)
            stems = (
                name.removeprefix(self._prefix).removesuffix(self._suffix)
                for name in names
            )
            last = max((int(stem) for stem in stems if stem.isdecimal()), default=0)
        while exists(self._spark, self.path(last + 1)):
            last += 1
        self._last = last
        return last

    def next_name(self) -> str:
        """Return the name to use for the next entry."""
        return self.name(self.last() + 1)
