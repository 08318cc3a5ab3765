"""Transformations that derive fact rows from order headers and order lines."""

from __future__ import annotations

from contextlib import AbstractContextManager

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    greatest,
    isnull,
    struct,
    try_subtract,
    when,
)

from starmart.functions import labels, money
from starmart.operators.joins import filter_by_ids, lookup_join, optional_lookup
from starmart.operators.versions import SOURCE_MODIFIED_AT, is_versioned
from starmart.plans import model
from starmart.plans.dimensions import DROP_REASON
from starmart.plans.warehouse import Star
from starmart.session import bounded_tasks
from starmart.sources.catalog import EXTRACT_DAY
from starmart.sources.changes import ChangeScope
from starmart.sources.source import Source
from starmart.storage.schema import TableSpec
from starmart.storage.scratch import Scratch

# A line is reloaded when it or its order changes. A product cost change alone does not trigger a reload.
LINE_SCOPE = ChangeScope(
    "salesorderdetail", {"salesorderheader": "salesorderid"}, {"product": "productid"}
)

HAS_MEASURES = (
    "quantity is not null and unit_price is not null and line_discount is not null"
)
MISSING_MEASURE = "no_measure"

# Measures overwritten on update. Dimension keys, discount, unit cost, freight and tax keep their initial values.
REFRESHED_MEASURES = (
    "quantity",
    "unit_price",
    "gross_revenue",
    "net_revenue",
    "cost",
    "profit",
    "margin",
)
# Input columns for revenue, cost, profit and margin.
PRICING_COLUMNS = ("quantity", "unit_price", "line_discount", "unit_cost")
# Order-level columns needed to allocate freight and tax to a line.
ORDER_AMOUNTS = ("subtotal", "order_freight", "order_tax")
# Columns that `with_amounts` derives from PRICING_COLUMNS and ORDER_AMOUNTS.
DERIVED_AMOUNTS = ("gross_revenue", "net_revenue", "cost", "profit", "freight", "tax")


def size_tasks_for_source(source: Source) -> AbstractContextManager[None]:
    """Return a `bounded_tasks` context sized by the source's order line count."""
    return bounded_tasks(source.spark, source.rows("salesorderdetail").count())


def map_order_columns(headers_df: DataFrame, *extra_exprs: str) -> DataFrame:
    """Map source order header columns to warehouse column names."""
    return headers_df.selectExpr(
        "salesorderid as order_id",
        "date(orderdate) as order_date",
        "customerid as customer_id",
        "salespersonid as salesperson_id",
        "territoryid as territory_id",
        "subtotal",
        "freight as order_freight",
        "taxamt as order_tax",
        "modifieddate as order_modified_at",
        *extra_exprs,
    )


def map_line_columns(details_df: DataFrame, *extra_exprs: str) -> DataFrame:
    """Map source order line columns to warehouse column names."""
    return details_df.selectExpr(
        "salesorderdetailid as line_id",
        "salesorderid as order_id",
        "productid as product_id",
        "specialofferid as promotion_id",
        "orderqty as quantity",
        "unitprice as unit_price",
        "unitpricediscount as line_discount",
        "modifieddate as line_modified_at",
        *extra_exprs,
    )


def map_cost_columns(products_df: DataFrame, *extra_exprs: str) -> DataFrame:
    """Map the source product ID and standard cost to warehouse column names."""
    return products_df.selectExpr(
        "productid as product_id", "standardcost as unit_cost", *extra_exprs
    )


def get_latest_orders(source: Source) -> DataFrame:
    """Return the latest record for each order, with `order_extracted_on` if the source is an archive."""
    headers_df = source.latest("salesorderheader")
    return map_order_columns(
        headers_df, *_extract_day_exprs(headers_df, "order_extracted_on")
    )


def get_latest_lines(source: Source) -> DataFrame:
    """Return the latest record for each order line, with `line_extracted_on` if the source is an archive."""
    details_df = source.latest("salesorderdetail")
    return map_line_columns(
        details_df, *_extract_day_exprs(details_df, "line_extracted_on")
    )


def _extract_day_exprs(df: DataFrame, alias: str) -> list[str]:
    return [f"{EXTRACT_DAY} as {alias}"] if EXTRACT_DAY in df.columns else []


def get_product_costs(source: Source) -> DataFrame:
    """Return each product's current source cost, which is the unit cost applied to lines at load time."""
    return map_cost_columns(source.latest("product"))


def join_orders(lines_df: DataFrame, orders_df: DataFrame) -> DataFrame:
    """Inner-join lines to orders and set `source_modified_at` to the later of their modification timestamps."""
    latest_modified_at = greatest("line_modified_at", "order_modified_at")
    return lookup_join(lines_df, orders_df, "order_id").withColumn(
        SOURCE_MODIFIED_AT, latest_modified_at
    )


def with_sale_details(lines_df: DataFrame, source: Source, how: str) -> DataFrame:
    """Enrich order lines with their order's columns, `customer_type`, `unit_cost`, `subcategory_id` and `is_sale`.

    A line is a sale if it has all required measures, an order date, and an existing product and customer.
    Modification timestamps do not affect this check.
    """
    customers_df = source.latest("salescustomer").select(
        col("customerid").alias("customer_id"),
        labels.customer_type(col("personid")).alias("customer_type"),
    )
    products_df = map_cost_columns(
        source.latest("product"),
        "productsubcategoryid as subcategory_id",
        "true as has_product",
    )
    orders_df = lookup_join(
        get_latest_orders(source).filter("order_date is not null"),
        customers_df,
        "customer_id",
    )
    lines_with_cost_df = lookup_join(lines_df, products_df, "product_id", how)
    is_sale = expr(
        f"{HAS_MEASURES} and has_product is not null and order_date is not null"
    )
    return (
        lookup_join(lines_with_cost_df, orders_df, "order_id", how)
        .withColumn("is_sale", is_sale)
        .drop("has_product")
    )


def prune_source_to_lines(
    lines_df: DataFrame, source: Source, scratch: Scratch
) -> Source:
    """Filter the source to the orders, products and customers of a few stored lines, for `with_sale_details`."""

    def filter_table(table_name: str, id_column: str, ids_df: DataFrame) -> DataFrame:
        return filter_by_ids(source.rows(table_name), id_column, ids_df, hot=False)

    headers_df = scratch.keep(
        filter_table("salesorderheader", "salesorderid", lines_df.select("order_id"))
    )
    return source.with_rows(
        {
            "salesorderheader": headers_df,
            "product": filter_table(
                "product", "productid", lines_df.select("product_id")
            ),
            "salescustomer": filter_table(
                "salescustomer", "customerid", headers_df.select("customerid")
            ),
        }
    )


def get_sales(source: Source) -> DataFrame:
    """Return the latest order lines that qualify as sales."""
    return (
        with_sale_details(get_latest_lines(source), source, "inner")
        .filter("is_sale")
        .drop("is_sale")
    )


def with_measures(df: DataFrame) -> DataFrame:
    """Add gross and net revenue, cost, profit and margin, each rounded once from exact inputs.

    Margin is a fraction of net revenue, or 0 when net revenue is not positive.
    """
    has_positive_revenue = expr("sign(gross_revenue) * sign(1 - line_discount) > 0")
    return _with_revenues(df).withColumn(
        "margin", when(has_positive_revenue, _unit_margin()).otherwise(0)
    )


def with_amounts(df: DataFrame) -> DataFrame:
    """Add revenues, cost, profit, freight and tax. Apply this last, as they make up half of a fact row's size."""
    return with_allocations(_with_revenues(df))


def _with_revenues(df: DataFrame) -> DataFrame:
    net_cents = col("_net_cents")
    return (
        df.withColumns(
            {
                "gross_revenue": expr("quantity * unit_price"),
                "cost": expr("quantity * unit_cost"),
            }
        )
        .withColumn(
            "_net_cents",
            money.discounted_cents(col("gross_revenue"), col("line_discount")),
        )
        .withColumns(
            {
                "net_revenue": money.from_cents(net_cents),
                "profit": money.from_cents(try_subtract(net_cents, col("cost") * 100)),
            }
        )
        .drop("_net_cents")
    )


def _unit_margin() -> Column:
    """Compute the per-unit margin, which equals the line margin.

    If the net price is too large to divide by, the cost is negligible and the margin falls back to 1.
    """
    net_cents = money.discounted_cents(col("unit_price"), col("line_discount"))
    unit_cost = col("unit_cost")
    return coalesce(
        money.safe_divide(try_subtract(net_cents, unit_cost * 100), net_cents, 4),
        when(unit_cost.isNotNull(), 1),
    )


def with_allocations(df: DataFrame) -> DataFrame:
    """Allocate each order's freight and tax to its lines in proportion to unrounded net revenue.

    The divisor is the subtotal stored on the order and remainders are not redistributed, so each line
    is computed independently and the allocations may not sum to the order's amounts.
    """
    pro_rata_args = expr("quantity * unit_price"), col("line_discount"), col("subtotal")
    return df.withColumns(
        {
            name: money.pro_rata(col(f"order_{name}"), *pro_rata_args)
            for name in ("freight", "tax")
        }
    )


def with_refreshed_measures(df: DataFrame) -> DataFrame:
    """Compute allocations from the initially loaded pricing, and the refreshed measures from the `last` struct."""
    immutable_columns = [
        name for name in PRICING_COLUMNS if name not in REFRESHED_MEASURES
    ]
    initial_df = with_allocations(df).withColumn("_fixed", struct(*immutable_columns))
    refreshed_df = with_measures(
        initial_df.withColumns({name: col(f"last.{name}") for name in PRICING_COLUMNS})
    )
    return refreshed_df.withColumns(
        {name: col(f"_fixed.{name}") for name in immutable_columns}
    ).drop("_fixed", "last")


def join_dimension(
    df: DataFrame, dimension: TableSpec, dimension_df: DataFrame, join_key: str
) -> DataFrame:
    """Left-join orders or lines to a dimension.

    Often most rows have no member in an optional dimension, so those are distributed evenly to avoid skew.
    """
    if dimension in model.OPTIONAL_DIMENSIONS:
        return optional_lookup(
            df,
            dimension_df,
            join_key,
            spread_by="line_id" if "line_id" in df.columns else "order_id",
        )
    return lookup_join(df, dimension_df, join_key, "left")


def with_dimension_keys(df: DataFrame, star: Star, *dimensions: TableSpec) -> DataFrame:
    """Add the current surrogate key from each dimension, or null if there is no match."""
    for dimension in dimensions:
        dimension_df = star.read(dimension)
        id_column = model.natural_id(dimension)
        current_df = (
            dimension_df.filter("is_current")
            if is_versioned(dimension)
            else dimension_df
        )
        keys_df = current_df.select(col(dimension.id).alias(id_column), dimension.key)
        df = join_dimension(df, dimension, keys_df, id_column)
    return df


def with_natural_keys(
    facts_df: DataFrame, star: Star, *dimensions: TableSpec
) -> DataFrame:
    """Add the natural key and version (if any) of each referenced dimension row. Inverse of `with_dimension_keys`."""
    for dimension in dimensions:
        id_column = model.natural_id(dimension)
        version_exprs = (
            [f"version as {model.get_entity_name(dimension)}_version"]
            if is_versioned(dimension)
            else []
        )
        dimension_df = star.read(dimension).selectExpr(
            dimension.key, f"{dimension.id} as {id_column}", *version_exprs
        )
        facts_df = join_dimension(
            facts_df.drop(id_column), dimension, dimension_df, dimension.key
        )
    return facts_df


def read_facts_with_natural_keys(star: Star) -> DataFrame:
    """Read the fact table, replacing dimension surrogate keys with natural keys and versions."""
    return with_natural_keys(
        star.read(model.FACT_SALES), star, *model.DIMENSIONS
    ).select(
        "sale_key",
        "line_id",
        "order_id",
        "order_date",
        "product_id",
        "product_version",
        "customer_id",
        "customer_version",
        "salesperson_id",
        "salesperson_version",
        "territory_id",
        "promotion_id",
        *[field.name for field in (*model.LINE_MEASURES, *model.ALLOCATIONS)],
        "loaded_at",
        "updated_at",
    )


def build_fact_candidates(source: Source, star: Star) -> DataFrame:
    """Build a candidate fact row for each line that has an order, with its first failed check as `drop_reason`.

    Order-level and product-level surrogate keys are resolved before joining to the lines.
    Orders are joined last because they widen each row much more than products do.
    """
    orders_df = with_dimension_keys(
        get_latest_orders(source),
        star,
        model.DIM_DATE,
        model.DIM_CUSTOMER,
        model.DIM_SALESPERSON,
        model.DIM_TERRITORY,
    )
    products_df = with_dimension_keys(
        get_product_costs(source), star, model.DIM_PRODUCT
    )
    df = lookup_join(
        with_dimension_keys(get_latest_lines(source), star, model.DIM_PROMOTION),
        products_df,
        "product_id",
        "left",
    )
    df = with_allocations(with_measures(join_orders(df, orders_df)))
    return df.withColumn(
        DROP_REASON,
        when(isnull("date_key"), "no_date")
        .when(isnull("product_key"), "no_product")
        .when(isnull("customer_key"), "no_customer")
        .when(~expr(HAS_MEASURES), MISSING_MEASURE),
    )
