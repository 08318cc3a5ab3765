"""Health metrics for the order-line feed, per extract date."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from starmart.operators.joins import union_all
from starmart.sources.catalog import EXTRACT_DAY
from starmart.storage.schema import TableSpec, fields
from starmart.storage.scratch import Scratch
from starmart.storage.table import Change, Table
from starmart.streaming.feed import ChangeFeed, process_available_batches

SEEN_ROWS = TableSpec(
    "feed_seen_rows", fields(line_id="bigint", **{EXTRACT_DAY: "date"})
)
FEED_HEALTH = TableSpec(
    "feed_health",
    fields(
        **{EXTRACT_DAY: "date"},
        row_count="bigint",
        repeated_rows="bigint",
        late_rows="bigint",
        unstamped_rows="bigint",
        max_lag_days="int",
    ),
)

_COUNTERS = ("row_count", "repeated_rows", "late_rows", "unstamped_rows")


def monitor_feed(feed: ChangeFeed, location: str) -> DataFrame:
    """Update and return the feed's metrics for volume, duplicates, missing timestamps and late arrivals.

    A row is late if it was extracted more than a day after it was modified. Duplicates count toward volume
    but not the late or missing-timestamp counts. The seen-rows table detects duplicates across batches.
    """
    seen, health = (
        Table(feed.spark, location, spec).create() for spec in (SEEN_ROWS, FEED_HEALTH)
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        # Incrementing counts is not idempotent, so each table records its last committed batch ID. Commit
        # the counts first because they depend on the rows seen before this batch.
        commit_metadata = {"batch_id": batch_id}
        with Scratch(feed.spark) as scratch:
            deduplicated = scratch.keep(_deduplicate_batch(batch, seen.read()))
            if health.state.note != commit_metadata:
                health.replace(
                    _aggregate_daily_counts(
                        union_all([health.read(), _to_health_counts(deduplicated)])
                    ),
                    commit_metadata,
                )
            if seen.state.note != commit_metadata:
                seen.commit(Change(deduplicated.filter("is_first")), commit_metadata)

    lines = feed.stream("salesorderdetail").selectExpr(
        "salesorderdetailid as line_id",
        EXTRACT_DAY,
        f"datediff({EXTRACT_DAY}, date(modifieddate)) as lag_days",
    )
    process_available_batches(lines, f"{health.path}/checkpoint", process_batch)
    return health.read()


def _deduplicate_batch(batch: DataFrame, seen_keys: DataFrame) -> DataFrame:
    """Deduplicate by line and extract date, counting occurrences and flagging keys not seen before."""
    # Each batch appends files covering only its own extract dates, so this filter skips nearly all files.
    recent_keys = seen_keys.filter(
        col(EXTRACT_DAY) >= batch.agg(F.min(EXTRACT_DAY)).scalar()
    )
    return (
        batch.groupBy("line_id", EXTRACT_DAY)
        .agg(count("*").alias("copies"), F.max("lag_days").alias("lag_days"))
        .join(
            recent_keys.withColumn("is_first", lit(False)),
            ["line_id", EXTRACT_DAY],
            "left",
        )
        .fillna({"is_first": True})
    )


def _to_health_counts(df: DataFrame) -> DataFrame:
    return df.selectExpr(
        EXTRACT_DAY,
        "copies as row_count",
        "copies - int(is_first) as repeated_rows",
        "if(is_first and lag_days > 1, 1, 0) as late_rows",
        "if(is_first and lag_days is null, 1, 0) as unstamped_rows",
        "lag_days as max_lag_days",
    )


def _aggregate_daily_counts(counts: DataFrame) -> DataFrame:
    sum_exprs = [F.sum(name).alias(name) for name in _COUNTERS]
    return counts.groupBy(EXTRACT_DAY).agg(
        *sum_exprs, F.max("max_lag_days").alias("max_lag_days")
    )
