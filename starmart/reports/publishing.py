"""Publish reports and exports for downstream tools."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame

from starmart.functions.money import MONEY_TYPE
from starmart.plans import facts, model
from starmart.plans.warehouse import Star, Warehouse
from starmart.reports.kpis import order_year, standard_reports
from starmart.session import bounded_tasks, run_concurrently
from starmart.storage.exports import export
from starmart.storage.schema import TableSpec, conform, fields

WIDE_SALES = TableSpec(
    "sales_wide",
    fields(
        line_id="bigint",
        order_id="bigint",
        order_date="date",
        year="int",
        product_name="string",
        category="string",
        customer_name="string",
        salesperson="string",
        territory="string",
        promotion="string",
        quantity="int",
        net_revenue=MONEY_TYPE,
    ),
)

_LABELS = {
    model.DIM_PRODUCT: ("product_name", "category"),
    model.DIM_CUSTOMER: ("full_name as customer_name",),
    model.DIM_SALESPERSON: ("full_name as salesperson",),
    model.DIM_TERRITORY: ("territory",),
    model.DIM_PROMOTION: ("description as promotion",),
}


def run_reports(
    warehouse: Warehouse, output_dir: str, as_of: date
) -> dict[str, DataFrame]:
    """Write the ten standard reports to subdirectories, replacing previous output, and return them by name.

    All reports use the same snapshot. Reading a report's part files in name order preserves its sort order.
    """
    star = warehouse.snapshot()
    reports = standard_reports(as_of)

    def export_report(name: str) -> DataFrame:
        return export(reports[name](star), output_dir, name)

    with bounded_tasks(warehouse.spark, star.read(model.FACT_SALES).count()):
        return dict(
            zip(
                reports,
                run_concurrently(
                    warehouse.spark, [partial(export_report, name) for name in reports]
                ),
            )
        )


def export_wide_sales(star: Star, output_dir: str) -> DataFrame:
    """Write all sales with their dimension labels to `output_dir/sales_wide`, partitioned by order year.

    Replaces the previous export and returns the written rows.
    """
    sales = star.read(model.FACT_SALES).withColumn("year", order_year())
    for dimension, labels in _LABELS.items():
        dimension_df = star.read(dimension).selectExpr(dimension.key, *labels)
        sales = facts.join_dimension(sales, dimension, dimension_df, dimension.key)
    wide_sales = conform(sales, WIDE_SALES, keep=["year as order_year"])
    with bounded_tasks(sales.sparkSession):
        return export(
            wide_sales, output_dir, WIDE_SALES.name, partition_by="order_year"
        ).drop("order_year")
