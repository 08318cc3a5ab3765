"""Scratch storage for intermediate results that must survive executor loss."""

from __future__ import annotations

import tempfile
from functools import cache
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from starmart.storage.files import escape_glob, get_fs_and_path


class Scratch:
    """A new, private folder inside the shared folder named by `spark.checkpoint.dir`.

    Used as a context manager it removes that private folder on exit. Otherwise the folder stays,
    because the DataFrames read from it are lazy.
    """

    def __init__(self, spark: SparkSession, compression: str | None = None):
        self.spark = spark
        self._compression = compression
        self._path = f"{_get_scratch_root(spark).rstrip('/')}/starmart-{uuid4().hex}"

    def __enter__(self) -> Scratch:
        return self

    def __exit__(self, *_) -> None:
        file_system, path = get_fs_and_path(self.spark, self._path)
        file_system.delete(path, True)

    def folder(self) -> str:
        """Return a new, unique path inside the scratch directory."""
        return f"{self._path}/{uuid4().hex}"

    def keep(self, df: DataFrame, partition_by: str | None = None) -> DataFrame:
        """Materialize a DataFrame as Parquet to truncate its lineage and give the planner size statistics."""
        path = self.folder()
        df.write.parquet(path, partitionBy=partition_by, compression=self._compression)
        return self.spark.read.schema(df.schema).parquet(escape_glob(path))


def _get_scratch_root(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return _get_local_temp_dir().name


@cache
def _get_local_temp_dir() -> tempfile.TemporaryDirectory:
    """Return the fallback temporary directory for local mode, which lasts until the process exits."""
    return tempfile.TemporaryDirectory(prefix="starmart-", ignore_cleanup_errors=True)
