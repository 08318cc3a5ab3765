"""Direct binary file I/O from Spark tasks, on any file system that Arrow supports."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote
from uuid import uuid4

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession

from starmart.storage.files import escape_glob, list_child_names, get_fs_and_path


def create_output_dir(spark: SparkSession, path: str) -> str:
    """Create an output directory and return its fully qualified URI. Raises rather than clearing a non-empty one."""
    if list_child_names(spark, path):
        raise FileExistsError(f"{path} is not empty")
    file_system, hadoop_path = get_fs_and_path(spark, path)
    file_system.mkdirs(hadoop_path)
    return file_system.makeQualified(hadoop_path).toString()


def mark_complete(spark: SparkSession, path: str) -> None:
    """Write the `_SUCCESS` marker. Call this after every task has written its files."""
    file_system, marker_path = get_fs_and_path(spark, f"{path}/_SUCCESS")
    file_system.create(marker_path, False).close()


def list_files(spark: SparkSession, directory: str, pattern: str) -> DataFrame:
    """Recursively list matching file URIs as `path`, partitioned by file size. File contents are not read."""
    options = {"pathGlobFilter": pattern, "recursiveFileLookup": True}
    return spark.read.load(escape_glob(directory), "binaryFile", **options).select(
        "path"
    )


def open_file(uri: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    file_system, path = _resolve_uri(uri)
    return file_system.open_input_file(path)


def open_stream(uri: str) -> pa.NativeFile:
    """Open a file for sequential reads, decompressing it if its name ends in `.gz`."""
    file_system, path = _resolve_uri(uri)
    return file_system.open_input_stream(path)


@contextmanager
def write_file(uri: str) -> Iterator[pa.NativeFile]:
    """Write to a hidden temporary file and rename it on success, so a failed task leaves no partial file at `uri`."""
    file_system, path = _resolve_uri(uri)
    temp_path = f"{path.rpartition('/')[0]}/.{uuid4().hex}.draft"
    with file_system.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as stream:
        yield stream
    file_system.move(temp_path, path)


def _resolve_uri(uri: str) -> tuple[FileSystem, str]:
    """Resolve a URI to an Arrow file system and path. Hadoop URIs are unescaped, but Arrow expects percent-encoding."""
    return FileSystem.from_uri(quote(uri, safe=":/@"))
