"""Business rules that map values to the labels shown in dimensions and reports."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, concat, lit, when

# Placeholders stored for missing values.
NOT_AVAILABLE = "N/A"
NO_CATEGORY = "Sem Categoria"
NO_SUBCATEGORY = "Sem Subcategoria"
UNKNOWN_NAME = "Desconhecido"

# Customer types: accounts with a person ID are individuals; all others are stores.
INDIVIDUAL = "Individual"
STORE = "Loja"


def person_name(
    first_name_col: str = "firstname", last_name_col: str = "lastname"
) -> Column:
    """Return the full name, or null if either part is null so that a fallback can apply."""
    return concat(first_name_col, lit(" "), last_name_col)


def customer_name(
    person_name_col: Column | str, store_name_col: Column | str
) -> Column:
    """Return the person name, falling back to the store name and then `UNKNOWN_NAME`."""
    return coalesce(person_name_col, store_name_col, lit(UNKNOWN_NAME))


def customer_type(person_id: Column) -> Column:
    """Return `INDIVIDUAL` for any non-null person ID, even an orphaned one, and `STORE` otherwise."""
    return when(person_id.isNotNull(), INDIVIDUAL).otherwise(STORE)


def customer_segment(
    recency_days: Column, order_count: Column, revenue: Column
) -> Column:
    """Assign an RFM segment based on days since the last order, order count and revenue."""
    return (
        when(
            (recency_days <= 365) & (order_count >= 5) & (revenue >= 10_000), "Premium"
        )
        .when((recency_days <= 730) & (order_count >= 2), "Recorrente")
        .otherwise("Ocasional")
    )


def quota_status(revenue: Column, quota: Column) -> Column:
    """Label quota attainment as met, near (at least 80%) or below. A null quota counts as below."""
    return (
        when(revenue >= quota, "Atingiu")
        .when(revenue * 100 >= quota * 80, "Próximo")
        .otherwise("Abaixo")
    )
