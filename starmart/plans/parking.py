"""Quarantine table that tracks order lines that failed to load and their retry status."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnotnull, min_by

from starmart.functions.dates import timestamp_ntz_lit
from starmart.functions.money import MONEY_TYPE
from starmart.operators.joins import union_all
from starmart.plans.dimensions import DROP_REASON, filter_valid_rows
from starmart.plans.warehouse import Warehouse
from starmart.storage.schema import TableSpec, fields

# A line can be quarantined again after it has loaded. `reason` and `net_revenue` describe its first quarantine
# and release; `last_parked_at` and `last_loaded_at` determine whether it is currently quarantined.
QUARANTINED_LINES = TableSpec(
    "fact_sales_parked",
    fields(
        line_id="bigint",
        first_parked_at="timestamp_ntz",
        reason="string",
        first_loaded_at="timestamp_ntz",
        net_revenue=MONEY_TYPE,
        last_parked_at="timestamp_ntz",
        last_loaded_at="timestamp_ntz",
    ),
    id="line_id",
)


def get_quarantined_line_ids(warehouse: Warehouse, last_run_at: datetime) -> DataFrame:
    """Return the IDs of currently quarantined lines. A release takes effect only once its run has completed."""
    is_released = expr("last_loaded_at >= last_parked_at") & (
        col("last_loaded_at") <= timestamp_ntz_lit(last_run_at)
    )
    return (
        warehouse.read(QUARANTINED_LINES)
        .filter(~is_released.eqNullSafe(True))
        .select("line_id")
    )


def update_quarantine(
    warehouse: Warehouse, batch_df: DataFrame, run_at: datetime, last_run_at: datetime
) -> None:
    """Quarantine the batch's dropped lines and release any quarantined lines that are now valid."""
    run_timestamp = timestamp_ntz_lit(run_at)
    quarantined_df = batch_df.filter(isnotnull(DROP_REASON)).select(
        "line_id",
        run_timestamp.alias("first_parked_at"),
        col(DROP_REASON).alias("reason"),
        run_timestamp.alias("last_parked_at"),
    )
    released_df = (
        filter_valid_rows(batch_df)
        .join(get_quarantined_line_ids(warehouse, last_run_at), "line_id", "left_semi")
        .select(
            "line_id",
            run_timestamp.alias("first_loaded_at"),
            "net_revenue",
            run_timestamp.alias("last_loaded_at"),
        )
    )
    table = warehouse.table(QUARANTINED_LINES)
    table.replace(
        _merge_line_events(union_all([table.read(), quarantined_df, released_df]))
    )


def _merge_line_events(events_df: DataFrame) -> DataFrame:
    return events_df.groupBy("line_id").agg(
        F.min("first_parked_at").alias("first_parked_at"),
        min_by("reason", "first_parked_at").alias("reason"),
        F.min("first_loaded_at").alias("first_loaded_at"),
        min_by("net_revenue", "first_loaded_at").alias("net_revenue"),
        F.max("last_parked_at").alias("last_parked_at"),
        F.max("last_loaded_at").alias("last_loaded_at"),
    )
