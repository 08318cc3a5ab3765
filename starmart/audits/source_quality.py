"""Data quality checks on the source before loading."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, expr, lit, when

from starmart.functions.money import MONEY_TYPE, net_revenue, zero_if_null
from starmart.operators.constraints import (
    find_orphan_references,
    column_violations,
    find_duplicate_keys,
)
from starmart.operators.joins import lookup_join, union_all
from starmart.operators.marks import INITIAL_WATERMARK, is_after_watermark
from starmart.operators.versions import SOURCE_MODIFIED_AT
from starmart.plans import dimensions, facts, model
from starmart.plans.source_star import SourceStar
from starmart.sources.catalog import EXTRACT_DAY, HISTORY_TABLES, SOURCE_TABLES
from starmart.sources.source import Source

# Child table -> foreign key column -> parent table.
FOREIGN_KEYS = {
    "salesorderdetail": {
        "salesorderid": "salesorderheader",
        "productid": "product",
        "specialofferid": "specialoffer",
    },
    "salesorderheader": {
        "customerid": "salescustomer",
        "salespersonid": "salesperson",
        "territoryid": "salesterritory",
    },
}


def find_initial_load_violations(source: Source) -> DataFrame:
    """Return the column constraint violations a full load would encounter: table_name, id, column_name, rule."""
    star = SourceStar(source, stamped_after=INITIAL_WATERMARK)
    orders = facts.with_dimension_keys(
        facts.get_latest_orders(source), star, model.DIM_CUSTOMER
    )
    products = star.read(model.DIM_PRODUCT).selectExpr(
        "product_id", "standard_cost as unit_cost"
    )
    lines = facts.join_orders(
        lookup_join(facts.get_latest_lines(source), products, "product_id"),
        orders.dropna(subset=["order_date", "customer_key"]),
    )
    fact_rows = facts.with_measures(
        lines.filter(is_after_watermark(SOURCE_MODIFIED_AT, INITIAL_WATERMARK))
    )
    source_dimensions = [
        dimension for dimension in model.DIMENSIONS if dimension is not model.DIM_DATE
    ]
    return union_all(
        [
            *(
                column_violations(star.read(dimension), dimension)
                for dimension in source_dimensions
            ),
            column_violations(fact_rows, model.FACT_SALES),
        ]
    )


def missing_fact_values(source: Source) -> DataFrame:
    """Return the required keys and revenues that would be null in a full load, each with its `cause`.

    Lines with a null input or no matching dimension row are dropped. Lines whose only problem is revenue
    overflow are stored with null revenue (`is_stored`), so that revenue is missing from every report.
    """
    star = SourceStar(source, stamped_after=INITIAL_WATERMARK)
    orders = facts.with_dimension_keys(
        facts.get_latest_orders(source), star, model.DIM_CUSTOMER
    )
    lines = facts.join_orders(
        facts.with_dimension_keys(
            facts.get_latest_lines(source), star, model.DIM_PRODUCT
        ),
        orders,
    )
    cause_clauses = {
        "date_key": "when order_date is null then 'null_input'",
        "product_key": "when product_id is null then 'null_input' when product_key is null then 'unmatched'",
        "customer_key": "when customer_id is null then 'null_input' when customer_key is null then 'unmatched'",
        "gross_revenue": "when quantity is null or unit_price is null then 'null_input'"
        f" when try_cast(quantity * unit_price as {MONEY_TYPE}) is null then 'too_large'",
        "net_revenue": f"when not ({facts.HAS_MEASURES}) then 'null_input' when net is null then 'too_large'",
    }
    cause_structs = ", ".join(
        f"struct('{name}' as column_name, case {clause} end as cause)"
        for name, clause in cause_clauses.items()
    )
    return (
        lines.filter(is_after_watermark(SOURCE_MODIFIED_AT, INITIAL_WATERMARK))
        .withColumn("net", net_revenue().try_cast(MONEY_TYPE))
        .selectExpr(
            "line_id",
            "order_id",
            f"filter(array({cause_structs}), column -> column.cause is not null) as missing",
        )
        .selectExpr(
            "line_id",
            "order_id",
            "inline(missing)",
            "forall(missing.cause, cause -> cause = 'too_large') as is_stored",
        )
    )


def find_duplicate_ids(source: Source) -> DataFrame:
    """Find ids that are duplicated in a raw table and would therefore fail an upsert.

    Rows with the same id and extract date are exact duplicates, so those two columns identify distinct rows.
    """
    extracts = union_all(
        source.rows(table).selectExpr(
            f"'{table}' as table_name", f"{SOURCE_TABLES[table].id} as id", EXTRACT_DAY
        )
        for table in HISTORY_TABLES
    )
    return find_duplicate_keys(extracts, ["table_name", "id"])


def dangling_ids(source: Source) -> DataFrame:
    """Return foreign keys in orders and order lines that have no parent row, with a row count for each."""

    def get_ids(table: str) -> DataFrame:
        return source.latest(table).select(SOURCE_TABLES[table].id)

    return union_all(
        find_orphan_references(
            source.latest(table),
            {column: get_ids(parent) for column, parent in references.items()},
        ).select(lit(table).alias("table_name"), "*")
        for table, references in FOREIGN_KEYS.items()
    )


def compute_allocation_gaps(source: Source) -> DataFrame:
    """Return each order's header subtotal, freight and tax minus the net revenue, freight and tax of its lines."""
    orders = facts.get_latest_orders(source)
    line_totals = (
        facts.with_allocations(
            facts.join_orders(facts.get_latest_lines(source), orders)
        )
        .groupBy("order_id")
        .agg(
            count("*").alias("lines"),
            F.sum(net_revenue()).alias("net"),
            F.sum("freight").alias("freight"),
            F.sum("tax").alias("tax"),
        )
    )
    return orders.join(line_totals, "order_id", "left").select(
        "order_id",
        coalesce("lines", lit(0)).alias("line_count"),
        (col("subtotal") - zero_if_null("net")).alias("subtotal_gap"),
        (col("order_freight") - zero_if_null("freight")).alias("freight_gap"),
        (col("order_tax") - zero_if_null("tax")).alias("tax_gap"),
    )


def promotion_misuse(source: Source) -> DataFrame:
    """Count the sales that violate each promotion's period, quantity range or rate, and sum their discounts.

    A null bound is treated as unbounded, and a promotion with a null rate allows any rate.
    """
    violation_conditions = {
        "outside_period": "order_date < date(starts_at) or order_date > date(ends_at)",
        "outside_quantity": "quantity < min_quantity or quantity > max_quantity",
        "other_rate": "line_discount != discount_rate",
    }
    discount = expr("quantity * unit_price") - net_revenue()
    return (
        lookup_join(
            facts.get_sales(source), dimensions.promotions(source), "promotion_id"
        )
        .groupBy("promotion_id")
        .agg(
            count("*").alias("line_count"),
            *[
                count_if(expr(condition)).alias(name)
                for name, condition in violation_conditions.items()
            ],
            zero_if_null(
                F.sum(when(expr(" or ".join(violation_conditions.values())), discount))
            ).alias("discount_at_issue"),
        )
    )
