"""Temporal joins for point-in-time queries over an archive of daily extracts.

A span is a row with the validity interval during which it was the latest for its id: `seen_from` (inclusive)
to `seen_until` (exclusive). An id has at most one span per extract day, so the number of days bounds
the size of every window partition here.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    greatest,
    isnull,
    last,
    lead,
    least,
    struct,
)

from starmart.operators.bitmaps import MIGHT_MATCH, flag_possible_matches
from starmart.operators.joins import lookup_join, union_all
from starmart.storage.scratch import Scratch

# SQL sentinels for open-ended spans. They lie outside the years 1 to 9999, so no real date equals them.
MAX_DATE = "date'+99999-01-01'"
_MIN_DATE = "date'-99999-01-01'"

# Below this row count, a full shuffle is faster than prefiltering for duplicate keys.
MIN_SIFTED_ROWS = 50_000


def get_latest_rows(rows: DataFrame, keys: list[str], order: str) -> DataFrame:
    """Return the row with the greatest `order` value for each key. Tied rows must be exact duplicates.

    Uses an aggregate instead of a window, so hot keys are partially aggregated before the shuffle.
    Each column is aggregated separately, so unused columns can be pruned.
    """
    value_columns = [name for name in rows.columns if name not in keys]
    return rows.groupBy(*keys).agg(
        *[expr(f"max_by(`{name}`, `{order}`) as `{name}`") for name in value_columns]
    )


def get_latest_rows_prefiltered(
    rows: DataFrame, keys: list[str], order: str, scratch: Scratch
) -> DataFrame:
    """Like `get_latest_rows`, for a stored table with mostly unique keys. Most unique rows skip the shuffle.

    A first pass counts only the keys and writes the duplicated ones to `scratch`, where the result reads them.
    """
    if rows.count() < MIN_SIFTED_ROWS:
        return get_latest_rows(rows, keys, order)
    duplicate_keys = scratch.keep(
        rows.groupBy(*keys).count().filter("count > 1").select(*keys)
    )
    flagged = flag_possible_matches(rows, duplicate_keys)
    needs_dedup = col(MIGHT_MATCH) | isnull(order)
    deduplicated = get_latest_rows(
        flagged.filter(needs_dedup).drop(MIGHT_MATCH), keys, order
    )
    return deduplicated.unionByName(flagged.filter(~needs_dedup).drop(MIGHT_MATCH))


def spans(rows: DataFrame, id_column: str, day: str) -> DataFrame:
    """Convert extract rows to spans. Rows with the same id and day must be exact duplicates."""
    next_start = lead("seen_from").over(
        Window.partitionBy(id_column).orderBy("seen_from")
    )
    return (
        rows.distinct()
        .withColumnRenamed(day, "seen_from")
        .withColumn("seen_until", coalesce(next_start, expr(MAX_DATE)))
    )


def join_intervals(
    left: DataFrame, right: DataFrame, on: str, how: str = "inner"
) -> DataFrame:
    """Join overlapping spans, splitting each left span wherever the matching right row changes.

    A left join also keeps the days before the right row first appeared, with null right-side columns.
    """
    if how == "left":
        leading_gaps = right.groupBy(on).agg(F.min("seen_from").alias("seen_until"))
        right = union_all(
            [right, leading_gaps.withColumn("seen_from", expr(_MIN_DATE))]
        )
    right = right.withColumnsRenamed({"seen_from": "_from", "seen_until": "_until"})
    return (
        lookup_join(
            left, right, on, how, where="_from < seen_until and seen_from < _until"
        )
        .withColumns(
            {
                "seen_from": greatest("seen_from", "_from"),
                "seen_until": least("seen_until", "_until"),
            }
        )
        .drop("_from", "_until")
    )


def join_daily_as_of(
    rows: DataFrame, changes: DataFrame, on: str, day: str
) -> DataFrame:
    """Add the columns of the latest change on or before each row's day, or nulls if there is none.

    Both sides must have at most one row per key and day. They are unioned and forward-filled instead
    of joined, so the cost grows with the sum of their sizes rather than the product.
    """
    value_columns = [name for name in changes.columns if name not in (on, day)]
    timeline = union_all(
        [rows, changes.select(on, day, struct(*value_columns).alias("_change"))]
    )
    fill_window = (
        Window.partitionBy(on)
        .orderBy(day, isnull("_change"))
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        timeline.withColumn(
            "_then", last("_change", ignorenulls=True).over(fill_window)
        )
        .filter("_change is null")
        .select(*rows.columns, "_then.*")
    )


def join_as_of(rows: DataFrame, day: str, *histories: DataFrame) -> DataFrame:
    """Like `join_daily_as_of`, for any number of rows per key and day. Each history's first column is its join key.

    Each distinct key and day is looked up once, which costs an extra scan of `rows` per history.
    """
    result = rows
    for changes in histories:
        join_key = changes.columns[0]
        lookup = join_daily_as_of(
            rows.select(join_key, day).distinct(), changes, join_key, day
        )
        result = lookup_join(result, lookup, [join_key, day], "left")
    return result
