"""Transformations that build each dimension's rows from the source.

Every function returns all members, regardless of timestamp, with `source_modified_at` set to the latest
timestamp among the rows used for change detection. The load jobs decide which members to process.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    dayofmonth,
    explode,
    greatest,
    isnull,
    lit,
    min_by,
    month,
    quarter,
    sequence,
    trunc,
    weekofyear,
    year,
)

from starmart.functions import dates, labels
from starmart.operators.joins import lookup_join
from starmart.operators.versions import SOURCE_MODIFIED_AT
from starmart.sources.source import Source

# Set on rows that advance the watermark but are not stored.
DROP_REASON = "drop_reason"


def calendar(source: Source) -> DataFrame:
    """Build the date dimension covering the source's orders."""
    return build_calendar(source.latest("salesorderheader"))


def build_calendar(order_headers: DataFrame) -> DataFrame:
    """Generate one row per day from 1 January of the first order's year through the last order date."""
    days = order_headers.agg(
        sequence(
            trunc(F.min("orderdate").cast("date"), "year"),
            F.max("orderdate").cast("date"),
        ).alias("days")
    )
    day = col("date")
    return days.select(explode("days").alias("date")).withColumns(
        {
            "year": year(day),
            "quarter": quarter(day),
            "month": month(day),
            "month_name": dates.month_name(month(day)),
            "iso_week": weekofyear(day),
            "day": dayofmonth(day),
            "day_name": dates.day_name(day),
            "is_weekend": dates.is_weekend(day),
        }
    )


def territories(source: Source) -> DataFrame:
    """Return sales territories with their country and region."""
    return map_territory_columns(
        source.latest("salesterritory"), f"modifieddate as {SOURCE_MODIFIED_AT}"
    )


def map_territory_columns(rows: DataFrame, *extra_columns: str) -> DataFrame:
    """Map source territory columns to their warehouse names."""
    return rows.selectExpr(
        "territoryid as territory_id",
        "name as territory",
        "countryregioncode as country",
        "territorygroup as region",
        *extra_columns,
    )


def promotions(source: Source) -> DataFrame:
    """Return special offers with their terms."""
    return map_promotion_columns(source.latest("specialoffer"))


def map_promotion_columns(rows: DataFrame, *extra_columns: str) -> DataFrame:
    """Map source special offer columns to their warehouse names."""
    return rows.selectExpr(
        "specialofferid as promotion_id",
        "description",
        "type as discount_type",
        "category",
        "discountpct as discount_rate",
        "minqty as min_quantity",
        "maxqty as max_quantity",
        "startdate as starts_at",
        "enddate as ends_at",
        f"modifieddate as {SOURCE_MODIFIED_AT}",
        *extra_columns,
    )


def products(source: Source) -> DataFrame:
    """Return the latest row for each product, denormalized."""
    return flatten_products(source.latest("product"), source)


def flatten_products(rows: DataFrame, source: Source, *extra_columns: str) -> DataFrame:
    """Join products to their subcategory and category, and fill missing attributes with default labels.

    Every version of a product is valid from its sell start date, so the validity intervals
    overlap and must not be used for point-in-time lookups.
    """
    subcategories = source.rows("productsubcategory").selectExpr(
        "productsubcategoryid",
        "productsubcategoryid as subcategory_id",
        "name as subcategory",
        "categoryname as category",
    )
    denormalized = lookup_join(
        rows, subcategories, "productsubcategoryid", "left"
    ).selectExpr(
        "productid as product_id",
        "name as product_name",
        "productnumber as product_number",
        "color",
        "size",
        "weight",
        "listprice as list_price",
        "standardcost as standard_cost",
        "subcategory_id",
        "subcategory",
        "category",
        "class",
        "productline as product_line",
        "date(sellstartdate) as valid_from",
        f"modifieddate as {SOURCE_MODIFIED_AT}",
        *extra_columns,
    )
    defaults = dict.fromkeys(
        ["color", "size", "class", "product_line"], labels.NOT_AVAILABLE
    )
    return denormalized.fillna(
        {
            "subcategory": labels.NO_SUBCATEGORY,
            "category": labels.NO_CATEGORY,
            **defaults,
        }
    )


def customers(source: Source) -> DataFrame:
    """Return customer accounts with their name, contact details, territory and address.

    Change detection covers only the account, its person and its store: an updated contact, address or
    territory appears in the customer's next version. The person is joined last, as it widens the rows the most.
    """
    accounts = with_address(source.latest("salescustomer"), source).withColumnRenamed(
        "territoryid", "territory_id"
    )
    people = with_contacts(map_person_columns(source.latest("person")), source)
    rows = lookup_join(
        accounts, map_store_columns(source.latest("store")), "storeid", "left"
    )
    rows = lookup_join(rows, people, "personid", "left")
    return derive_customer_attributes(_with_territory(rows, source))


def map_person_columns(rows: DataFrame, *extra_columns: str) -> DataFrame:
    """Select the person columns to join to accounts: id, full name and modification timestamp."""
    return rows.select(
        col("businessentityid").alias("personid"),
        labels.person_name().alias("person_name"),
        col("modifieddate").alias("person_modified_at"),
        *extra_columns,
    )


def map_store_columns(rows: DataFrame, *extra_columns: str) -> DataFrame:
    """Select the store columns to join to accounts: id, name and modification timestamp."""
    return rows.selectExpr(
        "businessentityid as storeid",
        "name as store_name",
        "modifieddate as store_modified_at",
        *extra_columns,
    )


def with_contacts(people: DataFrame, source: Source) -> DataFrame:
    """Add each person's minimum email address and phone number, aggregated before the join to avoid fan-out."""
    contacts = (
        source.rows("personcontact")
        .groupBy(col("businessentityid").alias("personid"))
        .agg(F.min("emailaddress").alias("email"), F.min("phonenumber").alias("phone"))
    )
    return people.join(contacts, "personid", "left")


def with_address(accounts: DataFrame, source: Source) -> DataFrame:
    """Add the address with the lowest id among those whose business entity id equals the customer id.

    Addresses belong to people and stores, whose ids overlap customer ids only by coincidence, so this
    often matches someone else's address. It is this warehouse's established rule and is kept deliberately.
    """
    addresses = (
        source.rows("entityaddress")
        .groupBy(col("businessentityid").alias("customerid"))
        .agg(
            min_by("statename", "addressid").alias("state"),
            min_by("city", "addressid").alias("city"),
            min_by("postalcode", "addressid").alias("postal_code"),
        )
    )
    return accounts.join(addresses, "customerid", "left")


def derive_customer_attributes(rows: DataFrame) -> DataFrame:
    """Derive the name, type and modification timestamp of accounts already joined to their person and store."""
    timestamp_columns = ("modifieddate", "person_modified_at", "store_modified_at")
    return rows.withColumns(
        {
            "customer_id": col("customerid"),
            "full_name": labels.customer_name("person_name", "store_name"),
            "customer_type": labels.customer_type(col("personid")),
            "store_name": coalesce("store_name", lit("")),
            SOURCE_MODIFIED_AT: greatest(*timestamp_columns),
        }
    ).drop("customerid", "personid", "storeid", "person_name", *timestamp_columns)


def salespeople(source: Source) -> DataFrame:
    """Return salespeople with a matching person row. Non-employees advance the watermark but are not stored."""
    staff = source.latest("salesperson").withColumnRenamed(
        "businessentityid", "personid"
    )
    return _with_territory(
        map_salesperson_columns(
            staff.join(map_person_columns(source.latest("person")), "personid")
        ),
        source,
    )


def map_salesperson_columns(rows: DataFrame, *extra_columns: str) -> DataFrame:
    """Map the joined salesperson and person columns to their warehouse names."""
    return rows.selectExpr(
        "personid as salesperson_id",
        "person_name as full_name",
        "jobtitle as job_title",
        "territoryid as territory_id",
        "salesquota as quota",
        "bonus",
        "commissionpct as commission_rate",
        f"greatest(modifieddate, person_modified_at) as {SOURCE_MODIFIED_AT}",
        f"if(isemployee, null, 'not_employee') as {DROP_REASON}",
        *extra_columns,
    )


def filter_valid_rows(rows: DataFrame) -> DataFrame:
    """Return the rows that have no `drop_reason` set."""
    return rows.filter(isnull(DROP_REASON)) if DROP_REASON in rows.columns else rows


def _with_territory(rows: DataFrame, source: Source) -> DataFrame:
    return lookup_join(
        rows,
        map_territory_columns(source.latest("salesterritory")),
        "territory_id",
        "left",
    )
