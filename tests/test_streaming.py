"""Streaming results match batch results regardless of arrival order or failure point."""

import random
from itertools import count

import pytest
from pyspark.errors import StreamingQueryException

from starmart.plans.warehouse import Warehouse
from starmart.reports import kpis
from starmart.storage.table import Table
from starmart.streaming import (
    duckdb_sql,
    matching,
    monitor,
    price_history,
    revenue,
    sales,
)
from starmart.streaming.feed import ChangeFeed
from tests.compare import assert_matches_sql, collect_sorted_tuples
from tests.extracts import (
    ExtractArchive,
    generate_dirty_tables,
    make_customer,
    make_order_line,
    order,
    product,
)

LINES = "salesorderdetail"
HEADERS = "salesorderheader"

# Maps each job to its reference SQL, streamed tables, and number of tables published per batch.
JOBS = {
    sales.catch_up_sales: (duckdb_sql.CAUGHT_UP_FACTS, [LINES], 3),
    revenue.follow_monthly_revenue: (duckdb_sql.MONTHLY_REVENUE, [LINES], 3),
    matching.match_order_lines: (duckdb_sql.MATCHED_LINES, [LINES, HEADERS], 2),
    price_history.follow_price_history: (duckdb_sql.PRICE_HISTORY, ["product"], 1),
    monitor.monitor_feed: (duckdb_sql.FEED_HEALTH, [LINES], 2),
}


@pytest.mark.parametrize("job", JOBS)
def test_stream_matches_batch_despite_out_of_order_rows_duplicates_and_crashes(
    spark, tmp_path, monkeypatch, job
):
    reference_sql, streamed_tables, publishes_per_batch = JOBS[job]
    tables = generate_dirty_tables(seed=6)
    rng = random.Random(6)
    original_publish = Table.publish
    archive = ExtractArchive(tmp_path / "extracts", tables, streamed_tables)

    def run_job():
        return job(ChangeFeed(spark, archive.folder), str(tmp_path / "tables"))

    def deliver_sample(fraction):
        for table in streamed_tables:
            archive.deliver(
                table, rng.sample(tables[table], int(fraction * len(tables[table])))
            )

    def make_crashing_publish(crash_on_call):
        call_counter = count(1)

        def publish_then_crash(*args, **kwargs):
            table = original_publish(*args, **kwargs)
            if next(call_counter) == crash_on_call:
                raise InterruptedError
            return table

        return publish_then_crash

    deliver_sample(0.5)
    run_job()
    for crash_point in range(1, publishes_per_batch + 1):
        deliver_sample(0.4)
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="InterruptedError"
        ):
            patch.setattr(Table, "publish", make_crashing_publish(crash_point))
            run_job()
        assert_matches_sql(run_job(), reference_sql, archive.folder)
    deliver_sample(0.05)
    assert_matches_sql(run_job(), reference_sql, archive.folder)
    assert_matches_sql(run_job(), reference_sql, archive.folder)


def test_pending_lines_are_loaded_and_reported_after_late_order_product_and_customer_arrive(
    spark, tmp_path
):
    archive = ExtractArchive(
        tmp_path / "extracts", {}, [LINES, HEADERS, "product", "salescustomer"]
    )
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))

    def ingest_and_collect_facts(**rows_by_table):
        for table, rows in rows_by_table.items():
            archive.deliver(table, rows)
        facts_df = sales.catch_up_sales(
            ChangeFeed(spark, archive.folder), warehouse.location
        )
        assert_matches_sql(facts_df, duckdb_sql.CAUGHT_UP_FACTS, archive.folder)
        return collect_sorted_tuples(facts_df, "line_id", "order_id")

    order_lines = [
        make_order_line(1, 2),
        make_order_line(1, 1, day="2025-02-01"),
        make_order_line(2, 2),
        make_order_line(3, productid=2),
        make_order_line(4, 3),
    ]
    initial_tables = {
        HEADERS: [order(1), order(3, customerid=2)],
        "product": [product()],
        "salescustomer": [make_customer()],
    }
    assert ingest_and_collect_facts(salesorderdetail=order_lines, **initial_tables) == [
        (1, 1)
    ]
    assert ingest_and_collect_facts(
        salesorderheader=[order(2, orderdate="2024-06-01")]
    ) == [(1, 2), (2, 2)]
    assert ingest_and_collect_facts(product=[product(2)]) == [(1, 2), (2, 2), (3, 1)]
    assert ingest_and_collect_facts(salescustomer=[make_customer(2)]) == [
        (1, 2),
        (2, 2),
        (3, 1),
        (4, 3),
    ]
    assert warehouse.table(sales.WAITING_ROWS).is_empty
    assert collect_sorted_tuples(
        kpis.top_products(warehouse), "product_name", "revenue"
    ) == [("Product 1", 300), ("Product 2", 100)]


def test_monthly_revenue_drops_month_when_last_sale_is_moved_or_retracted(
    spark, tmp_path
):
    orders = [order(month, orderdate=f"2025-0{month}-01") for month in (1, 2, 3)]
    tables = {
        HEADERS: orders,
        "product": [product()],
        "salescustomer": [make_customer()],
    }
    archive = ExtractArchive(tmp_path / "extracts", tables, [LINES])
    feed = ChangeFeed(spark, archive.folder, files_per_batch=1)

    def ingest_and_collect_revenue(*batches):
        for rows in batches:
            archive.deliver(LINES, rows)
        monthly_revenue_df = revenue.follow_monthly_revenue(
            feed, str(tmp_path / "tables")
        )
        return collect_sorted_tuples(monthly_revenue_df, "month", "revenue")

    assert ingest_and_collect_revenue(
        [make_order_line(1, 1), make_order_line(2, 2)]
    ) == [(1, 100), (2, 100)]
    moved_line = make_order_line(1, 3, day="2025-04-01")
    retracted_line = make_order_line(2, 2, day="2025-04-01", orderqty=None)
    assert ingest_and_collect_revenue(
        [moved_line], [retracted_line], [make_order_line(2, 2, day="2025-03-01")]
    ) == [(3, 100)]
