"""Incremental monthly revenue aggregation from the order-line feed."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from starmart.functions.money import TOTAL_TYPE, net_revenue, safe_divide
from starmart.operators.merge import combine_and_upsert, get_matching_rows
from starmart.operators.temporal import get_latest_rows
from starmart.plans import facts
from starmart.reports.summary import MonthlyTotals
from starmart.sources.catalog import EXTRACT_DAY
from starmart.sources.source import Source
from starmart.storage.schema import TableSpec, conform, fields
from starmart.storage.scratch import Scratch
from starmart.storage.table import Table
from starmart.streaming.feed import ChangeFeed, process_available_batches

# A line that is not a valid sale is kept as a tombstone (null order date) so an older extract cannot restore it.
LINE_REVENUE = TableSpec(
    "streamed_line_revenue",
    fields(
        line_id="bigint",
        order_id="bigint",
        order_date="date",
        net_revenue=TOTAL_TYPE,
        **{EXTRACT_DAY: "date"},
    ),
    id="line_id",
)


def follow_monthly_revenue(feed: ChangeFeed, location: str) -> DataFrame:
    """Update the stored monthly totals from the available order lines and return them.

    A newer version of a line replaces or retracts its contribution. Only orders with changed lines are
    re-aggregated. Orders, products and customers are looked up as of the time a row is processed.
    """
    line_revenue = Table(feed.spark, location, LINE_REVENUE).create()
    totals = MonthlyTotals(feed.spark, location, "streamed_monthly_revenue")

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        lines = _get_latest_per_line(facts.map_line_columns(batch, EXTRACT_DAY))
        source = feed.static()
        with Scratch(feed.spark) as scratch:
            changed_orders = None
            if not line_revenue.is_empty:
                lines = scratch.keep(lines)
                source = facts.prune_source_to_lines(lines, source, scratch)
                changed_orders = (
                    get_matching_rows(line_revenue, lines)
                    .select("order_id")
                    .union(lines.select("order_id"))
                )
            draft = line_revenue.write(
                combine_and_upsert(
                    line_revenue,
                    _to_revenue_contributions(lines, source),
                    _get_latest_per_line,
                    scratch,
                )
            )
            # Publish the totals first: a replayed batch must still see the orders its lines previously belonged to.
            sales = line_revenue.preview(draft).read().filter("order_date is not null")
            totals.restate(sales, changed_orders, {"batch": batch_id})
        line_revenue.publish(draft)

    process_available_batches(
        feed.stream("salesorderdetail"),
        f"{line_revenue.path}/checkpoint",
        process_batch,
    )
    return (
        totals.read()
        .drop("line_count")
        .withColumn("avg_ticket", safe_divide(col("revenue"), col("orders"), 2))
    )


def _to_revenue_contributions(lines: DataFrame, source: Source) -> DataFrame:
    """Compute each line's net revenue and order date. The date is null if the line is not a valid sale."""
    enriched_lines = facts.with_sale_details(lines, source, "left")
    revenue_columns = {
        "order_date": when(col("is_sale"), col("order_date")),
        "net_revenue": net_revenue(),
    }
    return conform(enriched_lines.withColumns(revenue_columns), LINE_REVENUE)


def _get_latest_per_line(rows: DataFrame) -> DataFrame:
    return get_latest_rows(rows, ["line_id"], EXTRACT_DAY)
