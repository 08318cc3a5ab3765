"""Star schema definition: one fact table at order line grain and six dimensions."""

from starmart.functions.money import MONEY_TYPE
from starmart.operators.merge import LOADED_AT, UPDATED_AT
from starmart.operators.versions import versioned_table
from starmart.storage.schema import Field, Partitioning, TableSpec, fields, text

RATE = "decimal(5,4)"
RATIO = "decimal(10,4)"

# Codec for files at order line grain. Amounts are mostly leading zeros, which zstd compresses far better than Snappy.
LINE_COMPRESSION = "zstd"

DIM_DATE = TableSpec(
    "dim_date",
    fields(
        date_key="bigint",
        date="date",
        year="int",
        quarter="int",
        month="int",
        month_name="string",
        iso_week="int",
        day="int",
        day_name="string",
        is_weekend="boolean",
    ),
    id="date",
    key="date_key",
)

DIM_TERRITORY = TableSpec(
    "dim_territory",
    (
        *fields(territory_key="bigint", territory_id="bigint"),
        text("territory", required=True),
        text("country", 10),
        text("region"),
    ),
    id="territory_id",
    key="territory_key",
)

DIM_PROMOTION = TableSpec(
    "dim_promotion",
    (
        *fields(promotion_key="bigint", promotion_id="bigint"),
        text("description", 255),
        text("discount_type"),
        text("category"),
        Field("discount_rate", RATE, range_checked=True),
        *fields(
            min_quantity="int",
            max_quantity="int",
            starts_at="timestamp_ntz",
            ends_at="timestamp_ntz",
        ),
    ),
    id="promotion_id",
    key="promotion_key",
)

DIM_PRODUCT = versioned_table(
    "dim_product",
    (
        *fields(product_key="bigint", product_id="bigint"),
        text("product_name", required=True),
        text("product_number", 50),
        text("color", 30),
        text("size", 10),
        Field("weight", RATIO, range_checked=True),
        *fields(list_price=MONEY_TYPE, standard_cost=MONEY_TYPE),
        text("subcategory"),
        text("category"),
        text("class", 10),
        text("product_line", 10),
    ),
    id="product_id",
    key="product_key",
)

DIM_CUSTOMER = versioned_table(
    "dim_customer",
    (
        *fields(customer_key="bigint", customer_id="bigint"),
        text("full_name", 200),
        text("customer_type"),
        text("store_name"),
        text("email"),
        text("phone", 25),
        Field("territory_id", "bigint"),
        text("territory"),
        text("region"),
        text("country", 10),
        text("state"),
        text("city"),
        text("postal_code", 20),
    ),
    id="customer_id",
    key="customer_key",
)

DIM_SALESPERSON = versioned_table(
    "dim_salesperson",
    (
        *fields(salesperson_key="bigint", salesperson_id="bigint"),
        text("full_name", 200),
        text("job_title"),
        text("territory"),
        text("region"),
        text("country", 10),
        *fields(quota=MONEY_TYPE, bonus=MONEY_TYPE),
        Field("commission_rate", RATE, range_checked=True),
    ),
    id="salesperson_id",
    key="salesperson_key",
)

DIMENSIONS = (
    DIM_DATE,
    DIM_PRODUCT,
    DIM_CUSTOMER,
    DIM_SALESPERSON,
    DIM_TERRITORY,
    DIM_PROMOTION,
)
VERSIONED_DIMENSIONS = (DIM_PRODUCT, DIM_CUSTOMER, DIM_SALESPERSON)
OPTIONAL_DIMENSIONS = (DIM_SALESPERSON, DIM_TERRITORY, DIM_PROMOTION)

LINE_MEASURES = (
    Field("quantity", "int", required=True),
    Field("unit_price", MONEY_TYPE, required=True),
    Field("line_discount", MONEY_TYPE, required=True, default="0"),
    *fields(
        unit_cost=MONEY_TYPE,
        gross_revenue=MONEY_TYPE,
        net_revenue=MONEY_TYPE,
        cost=MONEY_TYPE,
        profit=MONEY_TYPE,
    ),
    Field("margin", RATIO, range_checked=True),
)
ALLOCATIONS = fields(freight=MONEY_TYPE, tax=MONEY_TYPE)

FACT_SALES = TableSpec(
    "fact_sales",
    (
        *fields(
            sale_key="bigint", line_id="bigint", order_id="bigint", order_date="date"
        ),
        *(Field(dimension.key, "bigint") for dimension in DIMENSIONS),
        *LINE_MEASURES,
        *ALLOCATIONS,
        LOADED_AT,
        UPDATED_AT,
    ),
    id="line_id",
    key="sale_key",
    partitioning=Partitioning(
        "order_year", "year(order_date)", "int", sorted_by=("order_date",)
    ),
    compression=LINE_COMPRESSION,
)

STAR_TABLES = (FACT_SALES, *DIMENSIONS)


def natural_id(dimension: TableSpec) -> str:
    """Return the order line column that holds the dimension's natural key."""
    return "order_date" if dimension is DIM_DATE else dimension.id


def get_entity_name(dimension: TableSpec) -> str:
    """Return the dimension's entity name, such as `product` for `dim_product`."""
    return dimension.name.removeprefix("dim_")
