"""Change feeds that stream an archived table's files, reading each file once."""

from __future__ import annotations

import posixpath
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from starmart.sources.catalog import SOURCE_TABLES
from starmart.sources.source import Source, parquet_source, table_path
from starmart.storage.files import is_file


@dataclass(frozen=True)
class ChangeFeed:
    """A directory that keeps receiving new extract files. `files_per_batch` limits the micro-batch size."""

    spark: SparkSession
    folder: str
    files_per_batch: int | None = None

    def stream(self, table: str) -> DataFrame:
        """Read a table as a stream using its declared schema."""
        path = table_path(self.folder, table)
        if is_file(self.spark, path):
            # The file stream source accepts a directory or a glob pattern, but not a single file path.
            path = "{}/{{{}}}".format(*posixpath.split(path))
        reader = self.spark.readStream.schema(SOURCE_TABLES[table].ddl)
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        return reader.parquet(path)

    def row_count(self, table: str) -> int:
        """Count the rows received so far for a table."""
        return (
            self.spark.read.schema(SOURCE_TABLES[table].ddl)
            .parquet(table_path(self.folder, table))
            .count()
        )

    def static(self) -> Source:
        """Return a batch source over the tables' current contents, for lookups."""
        return parquet_source(self.spark, self.folder)


def process_available_batches(
    stream: DataFrame,
    checkpoint_path: str,
    process_batch: Callable[[DataFrame, int], None],
) -> None:
    """Process all data that arrived since the checkpoint, then stop. A failed batch is replayed on restart."""
    writer = stream.writeStream.foreachBatch(process_batch).option(
        "checkpointLocation", checkpoint_path
    )
    writer.trigger(availableNow=True).start().awaitTermination()
