"""Audits of how late-arriving data affects incremental loads."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    greatest,
    last_day,
    max_by,
    when,
    year,
)

from starmart.audits.drift import compare_monthly_sales
from starmart.functions.money import TOTAL_TYPE, net_revenue, total
from starmart.operators.joins import lookup_join
from starmart.operators.marks import with_watermarks
from starmart.operators.temporal import (
    join_daily_as_of,
    join_intervals,
    get_latest_rows,
    spans,
)
from starmart.plans import facts
from starmart.sources.catalog import EXTRACT_DAY, MODIFIED, SOURCE_TABLES
from starmart.sources.source import Source
from starmart.storage.scratch import Scratch


def trace_watermarks(source: Source, table: str) -> DataFrame:
    """Return the watermarks and the loaded and skipped row counts per extract date for a daily load of `table`."""
    extracts = source.rows(table).select(
        SOURCE_TABLES[table].id, col(EXTRACT_DAY).alias("run_date"), MODIFIED
    )
    loaded_count = count_if(col(MODIFIED) > col("mark_before"))
    return (
        with_watermarks(extracts.distinct(), "run_date", MODIFIED)
        .groupBy("run_date", "mark_before", "mark")
        .agg(
            loaded_count.alias("rows_taken"),
            (count("*") - loaded_count).alias("rows_passed_over"),
        )
    )


def find_missed_changes(source: Source, run_dates: Sequence[date]) -> DataFrame:
    """Return new or changed order lines that a run skips because their timestamp is not after the watermark.

    `is_new` distinguishes missed inserts (no earlier run saw the line) from missed updates.
    """
    first_visible_run = coalesce(
        *[when(col(EXTRACT_DAY) <= day, day) for day in sorted(run_dates)]
    )

    def build_run_intervals(df: DataFrame, id_column: str) -> DataFrame:
        visible_rows = df.withColumn("run_date", first_visible_run).filter(
            col(EXTRACT_DAY) <= max(run_dates)
        )
        return spans(
            get_latest_rows(visible_rows, [id_column, "run_date"], EXTRACT_DAY).drop(
                EXTRACT_DAY
            ),
            id_column,
            "run_date",
        )

    lines = facts.map_line_columns(source.rows("salesorderdetail"), EXTRACT_DAY)
    orders = facts.map_order_columns(source.rows("salesorderheader"), EXTRACT_DAY)
    joined = join_intervals(
        build_run_intervals(
            lines.select("line_id", "order_id", "line_modified_at", EXTRACT_DAY),
            "line_id",
        ),
        build_run_intervals(
            orders.select("order_id", "order_modified_at", EXTRACT_DAY), "order_id"
        ),
        "order_id",
    )
    changes = Scratch(source.spark).keep(
        joined.select(
            col("seen_from").alias("run_date"),
            "line_id",
            "order_id",
            greatest("line_modified_at", "order_modified_at").alias("stamp"),
            (
                col("seen_from")
                == F.min("seen_from").over(Window.partitionBy("line_id"))
            ).alias("is_new"),
        )
    )
    return (
        with_watermarks(changes, "run_date", "stamp")
        .filter("stamp is null or stamp <= mark_before")
        .selectExpr(
            "run_date", "line_id", "order_id", "stamp", "mark_before as mark", "is_new"
        )
    )


def restated_since_close(source: Source) -> DataFrame:
    """Compare each month's current sales with its sales as of the first day of the next month.

    The gap is the restatement caused by late-arriving orders and updates since month-end close.
    """
    sales_by_name = {
        "current": facts.get_sales(source),
        "closing": _sales_at_close(source),
    }
    return compare_monthly_sales(
        {
            name: sales.withColumn("net_revenue", net_revenue())
            for name, sales in sales_by_name.items()
        }
    )


def _sales_at_close(source: Source) -> DataFrame:
    """Return each month's sales as of its close date. An order whose date changed may count in several months."""
    valid_at_close = "seen_from <= closed_on and closed_on < seen_until"
    arrived_by_close = "arrived_on <= closed_on"
    customers = source.arrivals("salescustomer").withColumnRenamed(
        "customerid", "customer_id"
    )
    products = source.arrivals("product").withColumnRenamed("productid", "product_id")

    headers = facts.map_order_columns(source.rows("salesorderheader"), EXTRACT_DAY)
    orders = (
        spans(
            headers.select("order_id", "order_date", "customer_id", EXTRACT_DAY),
            "order_id",
            EXTRACT_DAY,
        )
        .withColumn("closed_on", last_day("order_date") + 1)
        .filter(valid_at_close)
        .drop("seen_from", "seen_until")
    )
    orders = lookup_join(
        orders, customers, "customer_id", "left_semi", where=arrived_by_close
    )

    details = facts.map_line_columns(source.rows("salesorderdetail"), EXTRACT_DAY).drop(
        "promotion_id", "line_modified_at"
    )
    lines = spans(details, "line_id", EXTRACT_DAY).filter(facts.HAS_MEASURES)
    return lookup_join(
        lookup_join(lines, orders, "order_id", where=valid_at_close),
        products,
        "product_id",
        "left_semi",
        where=arrived_by_close,
    )


def margin_at_order_cost(source: Source) -> DataFrame:
    """Compute profit per product and year at both the cost as of the order date and the current cost.

    Loads apply the latest cost to every line, which misstates historical orders. Orders that predate a
    product's first extract use its earliest known cost. Sales missing either cost are excluded.
    """
    daily_sales = (
        facts.get_sales(source)
        .groupBy("product_id", col("order_date").alias("day"))
        .agg(F.sum("quantity").alias("quantity"), total(net_revenue()).alias("revenue"))
    )
    cost_history = (
        source.rows("product")
        .selectExpr("productid as product_id", EXTRACT_DAY, "standardcost")
        .distinct()
    )
    product_window = Window.partitionBy("product_id")
    is_first_extract = col(EXTRACT_DAY) == F.min(EXTRACT_DAY).over(product_window)
    costs = cost_history.select(
        "product_id",
        # A null day sorts first, so the earliest cost also applies to all earlier dates.
        when(~is_first_extract, col(EXTRACT_DAY)).alias("day"),
        col("standardcost").alias("unit_then"),
        max_by("standardcost", EXTRACT_DAY).over(product_window).alias("unit_now"),
    )
    return (
        join_daily_as_of(daily_sales, costs, "product_id", "day")
        .dropna(subset=["unit_then", "unit_now"])
        .groupBy("product_id", year("day").alias("year"))
        .agg(
            total("revenue").alias("revenue"),
            total(expr("quantity * unit_then")).alias("cost_then"),
            total(expr("quantity * unit_now")).alias("cost_now"),
        )
        .withColumns(
            {
                "profit_then": expr("revenue - cost_then").cast(TOTAL_TYPE),
                "profit_now": expr("revenue - cost_now").cast(TOTAL_TYPE),
            }
        )
    )
