"""File operations missing from the DataFrame API, for any file system Spark can access."""

from __future__ import annotations

import json
import re
from typing import Any
from uuid import uuid4

from pyspark.sql import SparkSession


class ConcurrentWriteError(RuntimeError):
    """Another writer modified a table after this job read it."""


def get_fs_and_path(spark: SparkSession, path: str):
    """Return the Hadoop FileSystem and Path objects for a path string."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that readers that expand wildcards match the path literally."""
    return re.sub(r"[*?\[\]{}]", r"\\\g<0>", path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether the path is a file rather than a directory."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.isFile(hadoop_path)


def list_child_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the names of a directory's immediate children, or an empty list if it does not exist."""
    fs, hadoop_path = get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hadoop_path)]


class RevisionStore:
    """A small versioned JSON document stored as numbered files. Each revision is committed atomically."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder

    def newest(self) -> int:
        """Return the latest revision number, or 0 if there are no revisions."""
        fs, pattern = get_fs_and_path(
            self._spark, f"{escape_glob(self._folder)}/*.json"
        )
        sorted_statuses = fs.globStatus(pattern)
        return (
            int(sorted_statuses[-1].getPath().getName().removesuffix(".json"))
            if sorted_statuses
            else 0
        )

    def read(self, revision: int) -> Any:
        """Read the document at the given revision."""
        fs, revision_path = self._locate(revision)
        stream = fs.open(revision_path)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def write(self, revision: int, document: Any) -> None:
        """Write a new revision, raising ConcurrentWriteError if another writer has already committed it."""
        fs, revision_path = self._locate(revision)
        staging_path = revision_path.suffix(f".{uuid4().hex}.draft")
        stream = fs.create(staging_path, False)
        try:
            stream.write(json.dumps(document).encode())
        finally:
            stream.close()
        if fs.exists(revision_path) or not fs.rename(staging_path, revision_path):
            raise ConcurrentWriteError(
                f"another writer has already made revision {revision} of {self._folder}"
            )

    def _locate(self, revision: int):
        return get_fs_and_path(self._spark, f"{self._folder}/{revision:08d}.json")
