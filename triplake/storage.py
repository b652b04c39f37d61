"""Replace a folder of data files so that a stop at any point loses and repeats no row.

The new files are written to a hidden folder beside the old one and marked as
ready when all are complete. From then on they are what the folder holds:
`current_folders` says where to read them until they have been moved in. A
stopped replacement is finished by the next write to the folder. Readers that
don't ask `current_folders` see a gap while the files are moved.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import SparkSession
from pyspark.sql import types as T

READY, EMPTIED = "_READY", "_EMPTIED"


class _Store:
    """The Hadoop file system that holds a folder, as Spark is configured to reach it."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        self.fs = self.path(path).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def names(self, folder: str) -> list[str]:
        place = self.path(folder)
        return [s.getPath().getName() for s in self.fs.listStatus(place)] if self.fs.exists(place) else []

    def data(self, folder: str) -> list[str]:
        return [n for n in self.names(folder) if not n.startswith(("_", "."))]

    def mark(self, folder: str, name: str) -> None:
        self.fs.create(self.path(folder, name)).close()


def _staged_name(path: str) -> tuple[str, str]:
    parent, _, name = path.rstrip("/").rpartition("/")
    return parent, f"_{name}_next-"


def _waiting(store: _Store, path: str) -> list[str]:
    """Complete new contents of `path` with files that have not been moved in."""
    parent, prefix = _staged_name(path)
    found = [f"{parent}/{n}" for n in store.names(parent) if n.startswith(prefix)]
    return [f for f in sorted(found) if READY in store.names(f) and store.data(f)]


def current_folders(spark: SparkSession, path: str) -> list[str]:
    """The folders that together hold the current files of `path`, each once."""
    store = _Store(spark, path)
    for staged in _waiting(store, path):
        return [staged, path] if EMPTIED in store.names(staged) and store.data(path) else [staged]
    return [path]


def finish_replacement(spark: SparkSession, path: str) -> None:
    """Move in the new files of a replacement that was stopped after they were ready."""
    store = _Store(spark, path)
    for staged in _waiting(store, path):
        if EMPTIED not in store.names(staged):
            # Spark's overwrite removes the old files; the one without rows that it leaves is our own.
            spark.createDataFrame([], T.StructType([T.StructField("empty", T.IntegerType())])).write.mode("overwrite").parquet(path)
            for name in store.data(path):
                store.fs.delete(store.path(path, name), False)
            store.mark(staged, EMPTIED)
        for name in store.data(staged):
            store.fs.rename(store.path(staged, name), store.path(path, name))


def replace_folder(spark: SparkSession, path: str, save: Callable[[str], None]) -> None:
    """Put what `save(folder)` writes in place of all files in `path`. It may read `path` itself."""
    finish_replacement(spark, path)
    parent, prefix = _staged_name(path)
    staged = f"{parent}/{prefix}{uuid.uuid4().hex[:12]}"
    save(staged)
    store = _Store(spark, path)
    store.mark(staged, READY)
    finish_replacement(spark, path)
    if not store.data(staged):
        store.fs.delete(store.path(staged), True)
