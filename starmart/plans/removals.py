"""Archive and remove facts whose line or order was deleted in the source."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date, datetime

from pyspark.sql import DataFrame

from starmart.operators.joins import lookup_join, union_all
from starmart.operators.marks import INITIAL_WATERMARK
from starmart.operators.merge import (
    commit_unique,
    delete_ids,
    insert_absent,
    stage_batch,
)
from starmart.plans.model import FACT_SALES
from starmart.plans.warehouse import REMOVED_FACTS, Warehouse
from starmart.sources.deletions import get_deleted_ids
from starmart.sources.source import Source
from starmart.storage.schema import conform
from starmart.storage.scratch import Scratch
from starmart.storage.table import Change, Table, TableState


def remove_deleted_facts(
    source: Source,
    warehouse: Warehouse,
    fact_table: Table,
    run_at: datetime,
    write: Callable[[Change], TableState],
) -> None:
    """Move facts whose line or stored order was deleted in the source to `fact_sales_removed`.

    Rows are archived by sale key, then deleted, and only then is the deletion watermark advanced to the
    run date. This makes a run safe to retry from any point, and later runs process only newer deletions.
    """
    archive_table = warehouse.table(REMOVED_FACTS)
    since = date.fromisoformat(
        archive_table.state.note.get("heeded_on", f"{INITIAL_WATERMARK.date()}")
    )
    with Scratch(fact_table.spark) as scratch:
        deletions = scratch.keep(
            _find_deleted_facts(source, fact_table, since, scratch)
        )
        if not deletions.isEmpty():
            change = delete_ids(fact_table, deletions.select("line_id"), scratch)
            removed = conform(
                _with_removal_reasons(
                    fact_table.read_paths(change.replaces), deletions
                ),
                REMOVED_FACTS,
                run_at,
            )
            commit_unique(
                archive_table,
                insert_absent(
                    archive_table, stage_batch(archive_table, removed, scratch)
                ),
            )
            fact_table.publish(write(change))
    archive_table.publish(archive_table.state, {"heeded_on": f"{run_at.date()}"})


def fact_lifetimes(warehouse: Warehouse) -> DataFrame:
    """Return the last stored state of every fact ever inserted, with its removal date and reason, if any."""
    return union_all(
        [warehouse.read(FACT_SALES), warehouse.read(REMOVED_FACTS)]
    ).selectExpr(
        "line_id",
        "date(loaded_at) as loaded_on",
        "order_id",
        "order_date",
        "quantity",
        "net_revenue",
        "date(removed_at) as removed_on",
        "reason",
    )


def _with_removal_reasons(facts: DataFrame, deletions: DataFrame) -> DataFrame:
    """Return the deleted facts with their removal reason.

    The filter is needed because Spark builds a runtime Bloom filter only from a join side with a predicate.
    """
    return facts.join(deletions.filter("reason in ('order', 'line')"), "line_id")


def _find_deleted_facts(
    source: Source, fact_table: Table, since: date, scratch: Scratch
) -> DataFrame:
    """Return the `line_id` and `reason` of each fact to remove, reading only two ID columns of the fact table."""
    deleted_lines = scratch.keep(
        get_deleted_ids(source, "salesorderdetail", since).toDF("line_id")
    )
    deleted_orders = scratch.keep(
        get_deleted_ids(source, "salesorderheader", since).toDF("order_id")
    )
    fact_ids = fact_table.read().select("line_id", "order_id")
    by_order = lookup_join(fact_ids, deleted_orders, "order_id", "left_semi")
    by_line = lookup_join(
        lookup_join(fact_ids, deleted_lines, "line_id", "left_semi", hot=False),
        deleted_orders,
        "order_id",
        "left_anti",
    )
    return by_order.selectExpr("line_id", "'order' as reason").union(
        by_line.selectExpr("line_id", "'line'")
    )
