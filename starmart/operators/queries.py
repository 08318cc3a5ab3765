"""Predefined queries that run the load operators on the large tables in an extract directory.

The merge queries split a source table into one batch per run in `starmart.schedule`, apply the
batches in order to an initially empty table, and return its final contents.
"""

from __future__ import annotations

from collections.abc import Iterator
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from starmart.functions.money import MONEY_TYPE
from starmart.operators.constraints import split_valid_invalid
from starmart.operators.merge import (
    LOADED_AT,
    UPDATED_AT,
    Batch,
    commit_unique,
    insert_absent,
    stage_batch,
    upsert,
)
from starmart.operators.versions import (
    SOURCE_MODIFIED_AT,
    add_versions,
    compact_versions,
    is_versioned,
    stage_versions,
    versioned_table,
)
from starmart.schedule import LAST_RUN, RUN_TIMES
from starmart.sources.catalog import EXTRACT_DAY
from starmart.sources.source import parquet_source
from starmart.storage.schema import Field, TableSpec, conform, fields, text
from starmart.storage.scratch import Scratch
from starmart.storage.table import Change, Table

CATALOGUE = TableSpec(
    "catalogue",
    (
        Field("product_id", "bigint"),
        text("product_name", required=True),
        text("size", 10),
        Field("weight", "decimal(10,4)", range_checked=True),
        *fields(list_price=MONEY_TYPE, valid_from="date", valid_to="date"),
        Field("is_current", "boolean", default="true"),
        LOADED_AT,
    ),
    id="product_id",
)
CATALOGUE_REJECTS = TableSpec(
    "catalogue_misfits",
    fields(
        product_id="bigint",
        product_name="string",
        size="string",
        weight=MONEY_TYPE,
        list_price=MONEY_TYPE,
        valid_from="date",
    ),
)
ORDERS = TableSpec(
    "orders",
    (
        *fields(
            salesorderid="bigint",
            orderdate="timestamp_ntz",
            customerid="bigint",
            subtotal=MONEY_TYPE,
            freight=MONEY_TYPE,
        ),
        LOADED_AT,
    ),
    id="salesorderid",
)
ORDER_AUDIT = TableSpec(
    "order_audit",
    (
        *fields(
            salesorderid="bigint", subtotal=MONEY_TYPE, modifieddate="timestamp_ntz"
        ),
        LOADED_AT,
        UPDATED_AT,
    ),
    id="salesorderid",
)
ACCOUNTS = TableSpec(
    "accounts",
    (
        *fields(
            customer_key="bigint",
            customerid="bigint",
            personid="bigint",
            storeid="bigint",
            territoryid="bigint",
        ),
        Field("modifieddate", "timestamp_ntz"),
        Field("writes", "int", default="1"),
    ),
    id="customerid",
    key="customer_key",
)
ORDER_LINES = TableSpec(
    "order_lines",
    (
        *fields(salesorderdetailid="bigint", salesorderid="bigint", productid="bigint"),
        *fields(orderqty="int", unitprice=MONEY_TYPE, unitpricediscount=MONEY_TYPE),
        LOADED_AT,
        UPDATED_AT,
    ),
    id="salesorderdetailid",
)
PEOPLE = versioned_table(
    "people",
    fields(
        person_key="bigint",
        businessentityid="bigint",
        firstname="string",
        lastname="string",
    ),
    id="businessentityid",
    key="person_key",
)
ACCOUNT_HISTORY = TableSpec(
    "account_history",
    fields(
        customerid="bigint",
        valid_from="date",
        valid_to="date",
        is_current="boolean",
        personid="bigint",
        storeid="bigint",
        territoryid="bigint",
        versions_merged="bigint",
    ),
)
LINE_KEYS = TableSpec(
    "line_keys",
    fields(line_id="bigint", sale_key="bigint", batch="int"),
    id="line_id",
    key="sale_key",
)


def conform_write(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write products with enforced types, constraints and defaults, routing invalid rows to a rejects table."""
    products = (
        parquet_source(spark, sf_dir)
        .latest("product")
        .selectExpr(
            "productid as product_id",
            "name as product_name",
            "size",
            "weight",
            "listprice as list_price",
            "sellstartdate as valid_from",
        )
    )
    valid_rows, invalid_rows = split_valid_invalid(products, CATALOGUE, LAST_RUN)
    location = Scratch(spark).folder()
    Table(spark, location, CATALOGUE_REJECTS).create().commit(Change(invalid_rows))
    return Table(spark, location, CATALOGUE).create().commit(Change(valid_rows)).read()


def insert_if_absent(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load orders insert-only: later batches add new orders and never update existing ones."""
    table = _create_empty_table(spark, ORDERS)
    for _, batch in _iter_batches(table, sf_dir, "salesorderheader"):
        commit_unique(table, insert_absent(table, batch))
    return table.read()


def upsert_all(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert customer accounts, overwriting all attributes while keeping surrogate keys stable."""
    table = _create_empty_table(spark, ACCOUNTS)
    for _, batch in _iter_batches(table, sf_dir, "salescustomer"):
        commit_unique(table, upsert(table, batch, computed={"writes": "writes + 1"}))
    return table.read()


def upsert_columns(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert order lines, updating only the quantity, price and `updated_at` of existing rows."""
    table = _create_empty_table(spark, ORDER_LINES)
    for _, batch in _iter_batches(table, sf_dir, "salesorderdetail"):
        commit_unique(
            table, upsert(table, batch, ["orderqty", "unitprice", "updated_at"])
        )
    return table.read()


def audit_stamps(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert orders with audit timestamps for the load that inserted them and the last load that wrote them."""
    table = _create_empty_table(spark, ORDER_AUDIT)
    for _, batch in _iter_batches(table, sf_dir, "salesorderheader"):
        commit_unique(table, upsert(table, batch))
    return table.read()


def scd2_apply(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the SCD Type 2 history of person names, applying only changes newer than the current version."""
    table = _create_empty_table(spark, PEOPLE)
    for run_at, batch in _iter_batches(
        table, sf_dir, "person", {"modifieddate": SOURCE_MODIFIED_AT}
    ):
        commit_unique(table, add_versions(table, batch, run_at.date()))
    return table.read().drop("version", "loaded_on")


def scd2_compaction(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the customer account history, merging consecutive unchanged records into one version."""
    history = (
        parquet_source(spark, sf_dir)
        .rows("salescustomer")
        .withColumnRenamed(EXTRACT_DAY, "valid_from")
    )
    compacted = compact_versions(
        history, "customerid", ["personid", "storeid", "territoryid"]
    )
    return _create_empty_table(spark, ACCOUNT_HISTORY).replace(compacted).read()


def surrogate_keys(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign gapless surrogate keys to order lines, in id order within the batch where each line first appears."""
    table = _create_empty_table(spark, LINE_KEYS)
    for _, batch in _iter_batches(
        table, sf_dir, "salesorderdetail", {"salesorderdetailid": "line_id"}
    ):
        commit_unique(table, insert_absent(table, batch))
    return table.read()


def _create_empty_table(spark: SparkSession, spec: TableSpec) -> Table:
    return Table(spark, Scratch(spark).folder(), spec).create()


def _iter_batches(
    table: Table,
    sf_dir: str,
    source_table: str,
    column_mapping: dict[str, str] | None = None,
) -> Iterator[tuple[datetime, Batch]]:
    """Yield each run time with a batch of the latest row per id extracted since the previous run.

    The last run includes all remaining rows.
    """
    source = parquet_source(table.spark, sf_dir)
    remaining = source.rows(source_table)
    stage_fn = stage_versions if is_versioned(table.spec) else stage_batch
    with Scratch(table.spark) as scratch:
        for batch_number, run_at in enumerate(RUN_TIMES, start=1):
            in_batch = (
                lit(True) if run_at == LAST_RUN else col(EXTRACT_DAY) <= run_at.date()
            )
            rows = source.with_rows({source_table: remaining.filter(in_batch)}).latest(
                source_table
            )
            rows = rows.withColumnsRenamed(column_mapping or {}).withColumn(
                "batch", lit(batch_number)
            )
            yield run_at, stage_fn(table, conform(rows, table.spec, run_at), scratch)
            remaining = remaining.filter(~in_batch)
