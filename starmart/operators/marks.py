"""Watermarks for incremental loads.

A load reads rows with a timestamp strictly after its watermark, then advances the watermark to the latest
timestamp read. Rows with a null timestamp and late-arriving rows at or before the watermark are skipped.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, greatest

from starmart.functions.dates import timestamp_ntz_lit

# Watermark for a process that has not loaded any rows yet.
INITIAL_WATERMARK = datetime(1900, 1, 1)


def is_after_watermark(timestamp_col: str, watermark: datetime) -> Column:
    """Return whether the timestamp is strictly after the watermark, or null if the timestamp is null."""
    return col(timestamp_col) > timestamp_ntz_lit(watermark)


def compute_daily_watermarks(
    df: DataFrame, date_col: str, timestamp_col: str
) -> DataFrame:
    """Return the watermark before (`mark_before`) and after (`mark`) the load for each day on which rows arrived.

    The running maximum covers only one row per calendar day, so an unpartitioned window is safe.
    """
    date_window = Window.orderBy(date_col)

    def running_watermark(frame_end: int) -> Column:
        running_max = F.max("_newest").over(
            date_window.rowsBetween(Window.unboundedPreceding, frame_end)
        )
        return greatest(running_max, timestamp_ntz_lit(INITIAL_WATERMARK))

    daily_max = df.groupBy(date_col).agg(F.max(timestamp_col).alias("_newest"))
    return daily_max.select(
        date_col,
        running_watermark(-1).alias("mark_before"),
        running_watermark(0).alias("mark"),
    )


def with_watermarks(df: DataFrame, date_col: str, timestamp_col: str) -> DataFrame:
    """Add the daily watermarks to each row. `df` is scanned twice, and only one row per day is broadcast."""
    return df.join(
        broadcast(compute_daily_watermarks(df, date_col, timestamp_col)), date_col
    )
