"""A backend-independent interface for reading the order system's tables."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from datetime import date
from functools import cache

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from starmart.operators.temporal import get_latest_rows, get_latest_rows_prefiltered
from starmart.sources.catalog import (
    ARCHIVED_TABLES,
    EXTRACT_DAY,
    HISTORY_TABLES,
    SOURCE_TABLES,
)
from starmart.storage.scratch import Scratch


class SourceError(LookupError):
    """A declared source table or column does not exist."""


class Source:
    """Source tables accessed by name, each opened lazily.

    In an archive of extracts, an id has a row for each date it was extracted, and rows with the same id
    and extract date are duplicates. A live source has no extract date and holds one row per id.
    """

    def __init__(self, spark: SparkSession, open_table: Callable[[str], DataFrame]):
        self.spark = spark
        self._open = cache(open_table)

    def rows(self, table: str) -> DataFrame:
        """Return the table's raw rows, including duplicates."""
        return self._open(table)

    def latest(self, table: str) -> DataFrame:
        """Return each id's latest row by extract date (not modification time), or distinct rows if there is no history."""
        df = self.rows(table)
        if EXTRACT_DAY in df.columns:
            return get_latest_rows(df, [SOURCE_TABLES[table].id], EXTRACT_DAY)
        return df if table in HISTORY_TABLES else df.distinct()

    def arrivals(self, table: str) -> DataFrame:
        """Return each id in an archived table with its first extract date as `arrived_on`."""
        return (
            self.rows(table)
            .groupBy(SOURCE_TABLES[table].id)
            .agg(F.min(EXTRACT_DAY).alias("arrived_on"))
        )

    def seen_on(self, as_of: date) -> Source:
        """Return a point-in-time view of the source that excludes rows extracted after `as_of`."""

        def open_table(table: str) -> DataFrame:
            df = self.rows(table)
            return (
                df.filter(col(EXTRACT_DAY) <= as_of)
                if EXTRACT_DAY in df.columns
                else df
            )

        return Source(self.spark, open_table)

    def with_rows(self, overrides: Mapping[str, DataFrame]) -> Source:
        """Return a source with the tables in `overrides` replaced by the given DataFrames."""
        return Source(
            self.spark,
            lambda table: overrides[table] if table in overrides else self.rows(table),
        )


class PrefilteredSource(Source):
    """A source for full scans of orders and lines, in which ids extracted only once skip the deduplication shuffle.

    DataFrames returned by `latest` are valid for the lifetime of `scratch`.
    """

    def __init__(self, source: Source, scratch: Scratch):
        super().__init__(source.spark, source.rows)
        self._scratch = scratch

    def latest(self, table: str) -> DataFrame:
        df = self.rows(table)
        if (
            table in ("salesorderdetail", "salesorderheader")
            and EXTRACT_DAY in df.columns
        ):
            return get_latest_rows_prefiltered(
                df, [SOURCE_TABLES[table].id], EXTRACT_DAY, self._scratch
            )
        return super().latest(table)


def table_path(archive_dir: str, table: str) -> str:
    """Return a table's path in an archive, either a single Parquet file or a directory of them."""
    return f"{archive_dir}/{table}.parquet"


def require_columns(
    actual_columns: list[str], required_columns: list[str], location: str
) -> None:
    """Raise SourceError if the table at `location` lacks a required column, ignoring the case of its column names."""
    present = {name.lower() for name in actual_columns}
    if missing := [name for name in required_columns if name not in present]:
        raise SourceError(
            f"source table {location} lacks the columns {', '.join(missing)}"
        )


def parquet_source(spark: SparkSession, archive_dir: str) -> Source:
    """Return a source that reads an archive of Parquet extracts using the declared schemas."""

    def open_table(table: str) -> DataFrame:
        spec = ARCHIVED_TABLES[table]
        path = table_path(archive_dir, table)
        try:
            actual_columns = spark.read.parquet(path).columns
        except AnalysisException as error:
            raise SourceError(
                f"source table {table} cannot be read at {path}"
            ) from error
        # Validate first: with an explicit schema, Spark silently fills missing columns with nulls.
        require_columns(actual_columns, spec.columns, path)
        return spark.read.schema(spec.ddl).parquet(path)

    return Source(spark, open_table)
