"""Incremental load of the sales fact table from the order-line feed."""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, max_by, min_by, struct

from starmart.functions.money import MONEY_TYPE
from starmart.operators.merge import (
    STORED,
    combine_and_upsert,
    stage_batch,
    get_matching_rows,
    upsert,
)
from starmart.plans import facts, maintenance, model
from starmart.plans.control import ProcessState
from starmart.plans.loads import SALES
from starmart.plans.warehouse import Warehouse
from starmart.session import bounded_tasks
from starmart.sources.catalog import EXTRACT_DAY
from starmart.sources.source import Source
from starmart.storage.schema import TableSpec, conform, fields
from starmart.storage.scratch import Scratch
from starmart.storage.table import Change
from starmart.streaming.feed import ChangeFeed, process_available_batches

# The earliest and latest extract dates applied to each line's fact row.
APPLIED_ROWS = TableSpec(
    "fact_sales_applied",
    fields(line_id="bigint", first_extract="date", last_extract="date"),
    id="line_id",
)

# Early-arriving facts: complete rows whose order, order date, product or customer has not arrived yet.
WAITING_ROWS = TableSpec(
    "fact_sales_waiting",
    fields(
        line_id="bigint",
        order_id="bigint",
        product_id="bigint",
        promotion_id="bigint",
        quantity="int",
        unit_price=MONEY_TYPE,
        line_discount=MONEY_TYPE,
        **{EXTRACT_DAY: "date"},
    ),
)

_PRICING_ORDER_COLUMNS = (EXTRACT_DAY, *facts.PRICING_COLUMNS)
_TIEBREAKER_COLUMNS = ("order_id", *map(model.natural_id, model.DIMENSIONS))
_FIRST_ROW_COLUMNS = (
    "order_id",
    "order_date",
    *(dimension.key for dimension in model.DIMENSIONS),
    "line_discount",
    "unit_cost",
    "freight",
    "tax",
)


def catch_up_sales(
    feed: ChangeFeed, location: str, run_at: datetime | None = None
) -> DataFrame:
    """Upsert the order lines received since the last call into the fact table, and return the facts.

    As in the scheduled load, a line's first loadable row sets its foreign keys and its last sets its revenue.
    Rows are ordered by extract date, so late arrivals are not lost. A row that arrives before its order, product
    or customer is held as pending and retried on every call. Other tables are looked up as of its load time.

    Missing dimension members referenced by the facts are inserted. High-water marks are not advanced, so
    scheduled refreshes can still run between calls.
    """
    warehouse, run_at = Warehouse(feed.spark, location), run_at or datetime.now()
    pending_table = warehouse.table(WAITING_ROWS).create()

    def process_batch(rows: DataFrame, is_retry: bool) -> None:
        with Scratch(feed.spark, model.LINE_COMPRESSION) as scratch:
            source = lookup_source = feed.static()
            if not warehouse.table(APPLIED_ROWS).is_empty:
                rows = scratch.keep(rows)
                lookup_source = facts.prune_source_to_lines(rows, source, scratch)
            enriched_lines = scratch.keep(
                facts.with_sale_details(rows, lookup_source, "left")
            )
            if not (valid_sales := enriched_lines.filter("is_sale")).isEmpty():
                _load(
                    _get_first_and_last_rows(valid_sales),
                    source,
                    warehouse,
                    run_at,
                    scratch,
                )
            elif is_retry:
                return
            pending_table.commit(
                Change(
                    enriched_lines.filter("not is_sale").distinct(),
                    pending_table.paths() if is_retry else (),
                )
            )

    with bounded_tasks(feed.spark, feed.row_count("salesorderdetail")):
        if not pending_table.is_empty:
            process_batch(pending_table.read(), is_retry=True)
        lines = facts.map_line_columns(feed.stream("salesorderdetail"), EXTRACT_DAY)
        complete_lines = lines.filter(facts.HAS_MEASURES).dropna(
            subset=["order_id", "product_id"]
        )
        process_available_batches(
            complete_lines,
            f"{pending_table.path}/checkpoint",
            lambda batch, _: process_batch(batch, is_retry=False),
        )
    measure_columns = [
        field.name for field in (*model.LINE_MEASURES, *model.ALLOCATIONS)
    ]
    return facts.read_facts_with_natural_keys(warehouse).select(
        "line_id", *_TIEBREAKER_COLUMNS, *measure_columns
    )


def _get_first_and_last_rows(sales: DataFrame) -> DataFrame:
    """Return each line's `first` and `last` row by extract date, deduplicating before measures are computed."""
    return sales.groupBy("line_id").agg(
        min_by(
            struct(*_PRICING_ORDER_COLUMNS, *_TIEBREAKER_COLUMNS, *facts.ORDER_AMOUNTS),
            EXTRACT_DAY,
        ).alias("first"),
        max_by(struct(*_PRICING_ORDER_COLUMNS), EXTRACT_DAY).alias("last"),
    )


def _load(
    first_last_rows: DataFrame,
    source: Source,
    warehouse: Warehouse,
    run_at: datetime,
    scratch: Scratch,
) -> None:
    """Upsert the facts before recording their extract dates, so a batch that fails in between is reapplied."""
    fact_table = warehouse.table(model.FACT_SALES)
    applied_table = warehouse.table(APPLIED_ROWS)
    first_last_rows = scratch.keep(first_last_rows)
    maintenance.add_missing_members(
        source, warehouse, run_at, needed_by=first_last_rows.select("first.*")
    )

    # A fact row written only by the scheduled load keeps its foreign keys.
    flagged_lines = first_last_rows.join(
        get_matching_rows(applied_table, first_last_rows), "line_id", "left"
    ).selectExpr(
        "line_id",
        "first",
        "last",
        f"coalesce(first.{EXTRACT_DAY} < first_extract, false) as is_earlier",
        f"coalesce(last.{EXTRACT_DAY} > last_extract, true) as is_later",
    )
    fact_rows = conform(
        _build_fact_rows(flagged_lines, warehouse),
        fact_table.spec,
        run_at,
        keep=["is_earlier", "is_later"],
    )
    update_conditions = {
        **dict.fromkeys(_FIRST_ROW_COLUMNS, "is_earlier"),
        **dict.fromkeys(facts.REFRESHED_MEASURES, "is_later"),
    }
    batch = stage_batch(
        fact_table,
        fact_rows,
        scratch,
        accept="is_earlier or is_later",
        totals=["count_if(is_earlier) as retied"],
        ids=first_last_rows.select("line_id"),
        remember=list(update_conditions),
    )
    merged = batch.rows.withColumns(
        {
            name: expr(f"if({STORED} is null or {condition}, {name}, {STORED}.{name})")
            for name, condition in update_conditions.items()
        }
    )
    draft = SALES.write_and_audit(
        warehouse, fact_table, upsert(fact_table, replace(batch, rows=merged))
    )
    if batch.totals.retied:
        warehouse.control.record(
            ProcessState(
                maintenance.REPAIR_PROCESS, run_at, rows_updated=batch.totals.retied
            )
        )
    fact_table.publish(draft)

    extract_ranges = first_last_rows.selectExpr(
        "line_id",
        f"first.{EXTRACT_DAY} as first_extract",
        f"last.{EXTRACT_DAY} as last_extract",
    )
    applied_table.commit(
        combine_and_upsert(
            applied_table, extract_ranges, _merge_extract_ranges, scratch
        )
    )


def _build_fact_rows(first_last_rows: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Build fact rows with refreshed measures from each line's last row and all other columns from its first."""
    passthrough_columns = first_last_rows.drop("first", "last").columns
    return facts.with_refreshed_measures(
        facts.with_dimension_keys(
            first_last_rows.select(*passthrough_columns, "first.*", "last"),
            warehouse,
            *model.DIMENSIONS,
        )
    )


def _merge_extract_ranges(rows: DataFrame) -> DataFrame:
    return rows.groupBy("line_id").agg(
        F.min("first_extract").alias("first_extract"),
        F.max("last_extract").alias("last_extract"),
    )
