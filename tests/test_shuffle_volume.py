"""Tests that jobs avoid shuffling rows they only pass through, count or filter out."""

import shutil
from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from starmart.audits import drift
from starmart.operators import bitmaps, constraints, merge, temporal
from starmart.plans import loads, model, queries
from starmart.plans.replay import replay, run_scheduled_refresh
from starmart.plans.warehouse import Warehouse
from starmart.reports.summary import refresh_monthly_summary
from starmart.schedule import FIRST_RUN, LAST_RUN
from starmart.sources.source import parquet_source
from starmart.storage.table import TableState
from tests.compare import collect_row_counts, collect_sorted_tuples
from tests.extracts import (
    make_customer,
    make_source_row,
    make_order_line,
    order,
    product,
    write_extracts,
)
from tests.frames import create_dataframe
from tests.test_small_batches import get_shuffle_row_counts

NUM_ORDERS = 3000


@pytest.fixture(scope="module")
def source(spark, tmp_path_factory):
    """Single-line orders with distinct products. After the first run, one order, line and product change and one order is added."""
    ids = range(1, NUM_ORDERS + 1)
    change_date = "2025-05-20"
    changed_orders = [
        order(1, day=change_date),
        order(0, day=change_date, orderdate="2025-05-19"),
    ]
    return parquet_source(
        spark,
        write_extracts(
            tmp_path_factory.mktemp("extracts"),
            salescustomer=[make_customer()],
            product=[*map(product, ids), product(1, day=change_date)],
            salesorderheader=[*map(order, ids), *changed_orders],
            salesorderdetail=[
                *(make_order_line(id_, id_, productid=id_) for id_ in ids),
                make_order_line(1, 1, day=change_date, orderqty=3),
            ],
        ),
    )


@pytest.fixture(scope="module")
def first_loaded(source):
    return replay(source, run_times=[FIRST_RUN])


@pytest.fixture
def warehouse(spark, first_loaded, tmp_path):
    """An isolated copy of the warehouse after the first run."""
    return Warehouse(
        spark,
        str(
            shutil.copytree(
                first_loaded.location.removeprefix("file:"), tmp_path / "warehouse"
            )
        ),
    )


def get_shuffle_stats(plan):
    """Yield the column names and row count of each shuffle in an executed plan."""
    node_type = plan.getClass().getSimpleName()
    if node_type == "ShuffleExchangeExec":
        yield set(plan.schema().fieldNames()), next(get_shuffle_row_counts(plan))
    if node_type == "AdaptiveSparkPlanExec" or node_type.endswith("QueryStageExec"):
        yield from get_shuffle_stats(
            plan.plan() if node_type.endswith("QueryStageExec") else plan.executedPlan()
        )
    for index in range(plan.children().size()):
        yield from get_shuffle_stats(plan.children().apply(index))


@pytest.fixture
def shuffles_of(spark, configure, monkeypatch):
    """Run a job as if its tables were large, returning its result and the shuffle stats of its writes and collects."""
    dataframe_class = type(spark.range(0))

    def measure_shuffles(job):
        shuffles = []
        original_write = DataFrameWriter.parquet
        original_collect = dataframe_class.collect

        def instrumented_write(writer, *args, **kwargs):
            execution = writer._df.select("*")._jdf.queryExecution()
            execution.toRdd().count()
            shuffles.extend(get_shuffle_stats(execution.executedPlan()))
            original_write(writer, *args, **kwargs)

        def instrumented_collect(df):
            rows = original_collect(df)
            shuffles.extend(get_shuffle_stats(df._jdf.queryExecution().executedPlan()))
            return rows

        configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
        with monkeypatch.context() as patch:
            patch.setattr(temporal, "MIN_SIFTED_ROWS", 0)
            patch.setattr(DataFrameWriter, "parquet", instrumented_write)
            patch.setattr(dataframe_class, "collect", instrumented_collect)
            patch.setattr(
                dataframe_class,
                "count",
                lambda df: df.groupBy().count().collect()[0][0],
            )
            return job(), shuffles

    return measure_shuffles


def get_max_shuffle_rows(shuffles, column, wider_than=0):
    """Return the largest row count among shuffles that include `column` and have more than `wider_than` columns."""
    return max(
        row_count
        for columns, row_count in shuffles
        if column in columns and len(columns) > wider_than
    )


@pytest.mark.parametrize("max_slots", [bitmaps.MAX_SLOTS, 70])
def test_prefilter_returns_same_latest_rows_regardless_of_bitmap_saturation(
    spark, scratch, monkeypatch, max_slots
):
    monkeypatch.setattr(temporal, "MIN_SIFTED_ROWS", 0)
    monkeypatch.setattr(bitmaps, "MAX_SLOTS", max_slots)
    df = spark.range(1100).selectExpr(
        "if(id % 400 = 7, null, xxhash64(id % 1000)) as key",
        "if(id % 9 = 0, null, id) as day",
        "nullif(id % 5, 0) v",
    )
    df = df.union(df.filter("day % 50 = 1"))
    expected = collect_row_counts(temporal.get_latest_rows(df, ["key"], "day"))
    assert (
        collect_row_counts(
            temporal.get_latest_rows_prefiltered(df, ["key"], "day", scratch)
        )
        == expected
    )


def test_reconciliation_deduplicates_only_lines_with_multiple_versions(
    source, first_loaded, shuffles_of
):
    monthly_rows, shuffles = shuffles_of(
        lambda: drift.monthly_reconciliation(source, first_loaded).collect()
    )
    assert monthly_rows == [
        (
            2025,
            1,
            NUM_ORDERS,
            NUM_ORDERS,
            100 * NUM_ORDERS + 200,
            100 * NUM_ORDERS,
            200,
            False,
        )
    ]
    assert (
        get_max_shuffle_rows(shuffles, "salesorderdetailid", wider_than=2)
        < NUM_ORDERS / 5
    )


def test_initial_load_deduplicates_only_lines_and_orders_with_multiple_versions(
    source, shuffles_of
):
    warehouse = replay(source, loads.DIMENSION_LOADS, [LAST_RUN])
    sales_loads = [loads.SALES_WITH_LATE_CHANGES]
    _, shuffles = shuffles_of(
        lambda: run_scheduled_refresh(
            source, warehouse.location, LAST_RUN, loads=sales_loads
        )
    )
    assert collect_row_counts(warehouse.read(model.FACT_SALES).select("quantity")) == {
        (1,): NUM_ORDERS - 1,
        (3,): 1,
    }
    assert (
        get_max_shuffle_rows(shuffles, "salesorderdetailid", wider_than=2)
        < NUM_ORDERS / 5
    )
    assert get_max_shuffle_rows(shuffles, "salesorderid", wider_than=2) < NUM_ORDERS / 5


def test_summary_refresh_shuffles_few_unchanged_orders_without_broadcast(
    source, warehouse, shuffles_of
):
    refresh_monthly_summary(warehouse)
    run_scheduled_refresh(source, warehouse.location, LAST_RUN, loads=[loads.SALES])
    summary_df, shuffles = shuffles_of(lambda: refresh_monthly_summary(warehouse))
    assert collect_sorted_tuples(summary_df) == [
        (2025, 1, NUM_ORDERS, NUM_ORDERS, 100 * NUM_ORDERS + 200)
    ]
    assert get_max_shuffle_rows(shuffles, "order_id") < NUM_ORDERS / 5


def test_key_audit_does_not_shuffle_every_fact_row(first_loaded, shuffles_of):
    table = first_loaded.table(model.FACT_SALES)
    _, shuffles = shuffles_of(
        lambda: merge.audit_keys(table.preview(TableState()), table.state)
    )
    assert get_max_shuffle_rows(shuffles, "line_id") < NUM_ORDERS / 5


@pytest.mark.parametrize(
    "extra, unique",
    [
        ((63, False), True),
        ((63, True), False),
        ((-1, True), False),
        ((-(2**63), True), False),
        ((5, False), False),
        ((500, None), False),
        ((None, True), False),
    ],
)
def test_bitmap_uniqueness_check_matches_per_key_check(spark, extra, unique):
    unique_rows = [
        (id_, True) for id_ in (-(2**63), -65, -64, -1, 0, 31, 32, 63, 64, 2**63 - 1)
    ]
    key_dfs = [
        create_dataframe(spark, "id bigint, holds boolean", [*unique_rows, extra])
    ]
    assert (
        constraints.all_unique(key_dfs)
        == constraints.find_uniqueness_violations(key_dfs).isEmpty()
        == unique
    )


def test_duplicate_key_does_not_mask_adjacent_key_without_current_row(spark):
    assert not constraints.all_unique(
        [
            create_dataframe(
                spark, "id bigint, holds boolean", [(1, True), (1, True), (2, False)]
            )
        ]
    )


def test_revenue_on_current_versions_is_not_shuffled_per_version(
    source, warehouse, shuffles_of
):
    run_scheduled_refresh(source, warehouse.location, LAST_RUN, loads=[loads.PRODUCTS])
    revenue_rows, shuffles = shuffles_of(
        lambda: drift.revenue_on_closed_versions(warehouse).drop("closed_pct").collect()
    )
    totals = (2025, NUM_ORDERS, 100 * NUM_ORDERS)
    assert sorted(revenue_rows) == [
        ("dim_customer", *totals, 0, 0),
        ("dim_product", *totals, 1, 100),
    ]
    assert get_max_shuffle_rows(shuffles, "key") < NUM_ORDERS / 5


def test_foreign_key_audit_does_not_shuffle_every_dimension_row(
    first_loaded, shuffles_of
):
    table = first_loaded.table(model.FACT_SALES)
    load = loads.SALES_WITH_RETRY
    _, shuffles = shuffles_of(
        lambda: load.audit(first_loaded, table.preview(TableState()), table.state)
    )
    assert get_max_shuffle_rows(shuffles, "missing_id") < NUM_ORDERS / 5


@pytest.mark.parametrize(
    "key, found",
    [(63, True), (None, True), (62, False), (64, False), (-1, False), (127, False)],
)
def test_orphan_key_is_not_masked_by_adjacent_keys_or_other_columns(spark, key, found):
    df = create_dataframe(spark, "a bigint, b bigint", [(1, 62), (key, None)])
    parent_keys = {"a": spark.range(1, 126, 2), "b": spark.range(0, 126, 2)}
    assert (
        constraints.all_references_exist(df, parent_keys)
        == constraints.find_orphan_references(df, parent_keys).isEmpty()
        == found
    )


def test_table_summary_counts_ids_without_shuffling_every_fact_row(
    first_loaded, shuffles_of
):
    summary_rows, shuffles = shuffles_of(
        lambda: queries._summarize_table(first_loaded, model.FACT_SALES).collect()
    )
    assert summary_rows == [
        ("fact_sales", NUM_ORDERS, NUM_ORDERS, NUM_ORDERS, 100 * NUM_ORDERS)
    ]
    assert get_max_shuffle_rows(shuffles, "line_id") < NUM_ORDERS / 5


def test_date_dimension_is_extended_without_shuffling_older_orders(
    source, warehouse, shuffles_of
):
    _, shuffles = shuffles_of(
        lambda: run_scheduled_refresh(
            source, warehouse.location, LAST_RUN, loads=[loads.CALENDAR]
        )
    )
    assert collect_sorted_tuples(
        warehouse.read(model.DIM_DATE).selectExpr("max(date)", "count(*)")
    ) == [(date(2025, 5, 19), 139)]
    assert get_max_shuffle_rows(shuffles, "salesorderid") < NUM_ORDERS / 5


def test_customer_load_joins_contacts_last_and_compresses_with_zstd(
    source_of, shuffles_of
):
    # The names and email address are synthetic test data.
    source = source_of(
        salescustomer=[make_source_row(customerid=1, personid=2, storeid=3)],
        person=[make_source_row(businessentityid=2, firstname="Ana", lastname="Lima")],
        store=[make_source_row(businessentityid=3, name="Corner Shop")],
        personcontact=[{"businessentityid": 2, "emailaddress": "ana@example.com"}],
    )
    warehouse, shuffles = shuffles_of(
        lambda: replay(source, [loads.CUSTOMERS], [FIRST_RUN])
    )
    assert shuffles and not any(
        {"storeid", "email"} <= columns for columns, _ in shuffles
    )
    files = warehouse.read(model.DIM_CUSTOMER).inputFiles()
    assert {
        pq.read_metadata(file).row_group(0).column(0).compression for file in files
    } == {"ZSTD"}
