"""A materialized monthly sales summary, refreshed incrementally as the facts change."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lit

from starmart.functions.dates import year_and_month
from starmart.functions.money import TOTAL_TYPE
from starmart.operators.bitmaps import prefilter_by_ids
from starmart.operators.joins import lookup_join, union_all
from starmart.operators.marks import is_after_watermark
from starmart.operators.merge import stage_batch, upsert
from starmart.plans.maintenance import REPAIR_PROCESS
from starmart.plans.model import FACT_SALES, LINE_COMPRESSION
from starmart.plans.warehouse import REMOVED_FACTS, Warehouse
from starmart.reports.kpis import revenue
from starmart.session import bounded_tasks
from starmart.storage.schema import TableSpec, fields
from starmart.storage.scratch import Scratch
from starmart.storage.table import Table

# All metrics are additive. `valued_lines` counts non-null revenues; if it is 0, the month's revenue is null, not 0.
_METRIC_TYPES = {
    "line_count": "bigint",
    "orders": "bigint",
    "revenue": TOTAL_TYPE,
    "valued_lines": "bigint",
}
_ORDER_MONTH = {
    "order_month": "string",
    "order_id": "bigint",
    "year": "int",
    "month": "int",
}


class MonthlyTotals:
    """Line count, distinct order count and revenue per month, stored in the table `name`.

    Distinct counts are not additive, so a second table stores each order's contribution to each month.
    An incremental refresh recomputes the changed orders and applies the delta between new and old metrics.
    """

    def __init__(self, spark: SparkSession, location: str, name: str):
        orders_spec = TableSpec(
            f"{name}_orders",
            fields(**_ORDER_MONTH, **_METRIC_TYPES),
            id="order_month",
            compression=LINE_COMPRESSION,
        )
        self._orders = Table(spark, location, orders_spec)
        self._months = Table(
            spark,
            location,
            TableSpec(name, fields(year="int", month="int", **_METRIC_TYPES)),
        )

    @property
    def note(self) -> dict:
        """The commit metadata of the last completed refresh."""
        return self._months.state.note

    def read(self) -> DataFrame:
        """Return the totals for each month with sales."""
        return self._months.read().drop("valued_lines")

    def restate(
        self, sales: DataFrame, changed_order_ids: DataFrame | None, metadata: dict
    ) -> None:
        """Refresh the totals from `sales` for `changed_order_ids`, or rebuild them all if it is None.

        `metadata` must change whenever the sales do. It detects a refresh interrupted between the two table commits.
        """
        if changed_order_ids is None or self._orders.state.note != self.note:
            self._orders.replace(_aggregate_by_order(sales), metadata)
            self._months.replace(_aggregate_by_month(self._orders.read()), metadata)
            return

        with Scratch(sales.sparkSession) as scratch:
            ids = scratch.keep(changed_order_ids.toDF("order_id").distinct())
            lines = prefilter_by_ids(sales, ids)
            stored_totals = prefilter_by_ids(self._orders.read(), ids)
            new_totals = _aggregate_by_order(
                lookup_join(lines, ids, "order_id", "left_semi")
            ).withColumn("sign", lit(1))
            old_totals = lookup_join(
                stored_totals, ids, "order_id", "left_semi", hot=False
            ).withColumn("sign", lit(-1))
            signed_totals = scratch.keep(union_all([new_totals, old_totals]))

            new_metric_sums = [
                expr(f"sum(if(sign > 0, {name}, 0)) as {name}")
                for name in _METRIC_TYPES
            ]
            updates = signed_totals.groupBy(*_ORDER_MONTH).agg(*new_metric_sums)
            batch = stage_batch(
                self._orders,
                updates,
                scratch,
                ids=signed_totals.filter("sign < 0").select("order_month"),
            )
            self._orders.commit(upsert(self._orders, batch), metadata)
            deltas = signed_totals.withColumns(
                {name: expr(f"if(sign > 0, {name}, -{name})") for name in _METRIC_TYPES}
            )
            self._months.replace(
                _aggregate_by_month(union_all([self._months.read(), deltas])), metadata
            )


def refresh_monthly_summary(warehouse: Warehouse, rebuild: bool = False) -> DataFrame:
    """Sync `monthly_summary` with the fact table, catching up on any missed loads.

    Loads never reassign a fact to another order, so only orders with written or removed facts can have
    changed. A repair can reassign facts, so it triggers a full rebuild.
    """
    totals = MonthlyTotals(warehouse.spark, warehouse.location, "monthly_summary")
    fact = warehouse.table(FACT_SALES)
    repair = warehouse.control.state(REPAIR_PROCESS)
    previous_metadata = totals.note
    metadata = {
        "load": fact.state.note.get("last_run_at"),
        "repair": repair and repair.to_json(),
        "fact": fact.revision,
    }
    changed_ids = None
    if (
        not rebuild
        and previous_metadata.get("load")
        and previous_metadata["repair"] == metadata["repair"]
    ):
        watermark = datetime.fromisoformat(previous_metadata["load"])
        upserted_ids = (
            fact.read()
            .filter(is_after_watermark("updated_at", watermark))
            .select("order_id")
        )
        changed_ids = upserted_ids.union(
            warehouse.read(REMOVED_FACTS)
            .filter(is_after_watermark("removed_at", watermark))
            .select("order_id")
        )
    with bounded_tasks(warehouse.spark, fact.read().count()):
        totals.restate(fact.read(), changed_ids, metadata)
    return totals.read()


def _aggregate_by_order(sales: DataFrame) -> DataFrame:
    totals = sales.groupBy("order_id", *year_and_month()).agg(
        count("*").alias("line_count"),
        revenue(),
        count("net_revenue").alias("valued_lines"),
    )
    return totals.selectExpr(
        "concat_ws('/', order_id, year, month) as order_month", "*", "1L as orders"
    )


def _aggregate_by_month(metrics: DataFrame) -> DataFrame:
    totals = metrics.groupBy("year", "month").agg(
        *[F.sum(name).alias(name) for name in _METRIC_TYPES]
    )
    return totals.filter("line_count > 0").withColumn(
        "revenue", expr("if(valued_lines > 0, revenue, null)")
    )
