"""SCD Type 2 history of product prices and costs, ordered by event time rather than arrival time."""

from pyspark.sql import DataFrame

from starmart.functions.money import MONEY_TYPE
from starmart.operators.merge import combine_and_upsert
from starmart.operators.temporal import get_latest_rows
from starmart.operators.versions import with_validity_intervals
from starmart.sources.catalog import EXTRACT_DAY
from starmart.storage.schema import TableSpec, fields
from starmart.storage.scratch import Scratch
from starmart.storage.table import Table
from starmart.streaming.feed import ChangeFeed, process_available_batches

PRICE_HISTORY = TableSpec(
    "streamed_price_history",
    fields(
        version_id="string",
        product_id="bigint",
        valid_from="timestamp_ntz",
        valid_to="timestamp_ntz",
        is_current="boolean",
        product_name="string",
        list_price=MONEY_TYPE,
        standard_cost=MONEY_TYPE,
        **{EXTRACT_DAY: "date"},
    ),
    id="version_id",
)


def follow_price_history(feed: ChangeFeed, location: str) -> DataFrame:
    """Merge the available product changes into the history table and return the history.

    Each modification timestamp starts a version. A late-arriving row splits the validity interval it
    falls into, and timestamp ties are resolved by the latest extract date. Rows with a null timestamp
    are dropped. A batch rewrites versions only for the products it contains.
    """
    table = Table(feed.spark, location, PRICE_HISTORY).create()
    changes = (
        feed.stream("product")
        .filter("modifieddate is not null")
        .selectExpr(
            "concat(productid, '@', modifieddate) as version_id",
            "productid as product_id",
            "modifieddate as valid_from",
            "name as product_name",
            "listprice as list_price",
            "standardcost as standard_cost",
            EXTRACT_DAY,
        )
    )

    def process_batch(batch: DataFrame, _: int) -> None:
        with Scratch(feed.spark) as scratch:
            table.commit(
                combine_and_upsert(
                    table,
                    _build_price_versions(batch),
                    _build_price_versions,
                    scratch,
                    by="product_id",
                )
            )

    process_available_batches(changes, f"{table.path}/checkpoint", process_batch)
    return table.read().drop("version_id", EXTRACT_DAY)


def _build_price_versions(rows: DataFrame) -> DataFrame:
    return with_validity_intervals(
        get_latest_rows(rows, ["version_id"], EXTRACT_DAY), "product_id", "valid_from"
    )
