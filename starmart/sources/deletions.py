"""Tombstone handling for rows an extract found missing. An id stays deleted until a later extract contains it."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from starmart.operators.joins import filter_by_ids, lookup_join
from starmart.sources.catalog import DELETION_TABLES, EXTRACT_DAY, SOURCE_TABLES
from starmart.sources.source import Source


def without_deleted(source: Source) -> Source:
    """Return the source without row versions that were deleted on or after their extract date."""

    def exclude_deleted_rows(table: str) -> DataFrame:
        id_column = SOURCE_TABLES[table].id
        df = source.rows(table)
        deletions = filter_by_ids(
            source.rows(DELETION_TABLES[table]),
            id_column,
            df.select(id_column),
            hot=False,
        )
        is_deleted = f"{EXTRACT_DAY} <= deleted_on"
        return lookup_join(
            df,
            _last_deletions(deletions, id_column),
            id_column,
            "left_anti",
            is_deleted,
            hot=False,
        )

    return source.with_rows(
        {table: exclude_deleted_rows(table) for table in DELETION_TABLES}
    )


def get_deleted_ids(source: Source, table: str, since: date) -> DataFrame:
    """Return the ids deleted on or after `since` that have not reappeared in a later extract."""
    id_column = SOURCE_TABLES[table].id
    is_recent = col(EXTRACT_DAY) >= since
    deletions = _last_deletions(
        source.rows(DELETION_TABLES[table]).filter(is_recent), id_column
    )
    last_seen = (
        source.rows(table)
        .filter(is_recent)
        .groupBy(id_column)
        .agg(F.max(EXTRACT_DAY).alias("delivered_on"))
    )
    return lookup_join(
        deletions,
        last_seen,
        id_column,
        "left_anti",
        "delivered_on > deleted_on",
        hot=False,
    ).select(id_column)


def _last_deletions(deletions: DataFrame, id_column: str) -> DataFrame:
    return deletions.groupBy(id_column).agg(F.max(EXTRACT_DAY).alias("deleted_on"))
