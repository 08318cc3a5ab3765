"""Scenario tests for the scheduled load, with manually calculated expected results."""

from datetime import date, datetime

import pytest

from starmart.audits import lateness, source_quality
from starmart.operators.constraints import ConstraintError
from starmart.operators.marks import INITIAL_WATERMARK
from starmart.operators.merge import stage_batch, upsert
from starmart.plans import facts, loads, model, removals
from starmart.plans.parking import QUARANTINED_LINES
from starmart.plans.refresh import refresh
from starmart.plans.replay import replay, run_scheduled_refresh
from starmart.plans.source_star import SourceStar
from starmart.plans.warehouse import DROPPED_LINES, Warehouse, violations_log
from starmart.reports import kpis, summary
from starmart.sources.changes import changed_since
from starmart.sources.source import Source, SourceError, parquet_source
from starmart.storage.table import Change, Table
from tests.compare import collect_sorted_tuples
from tests.extracts import (
    make_customer,
    make_source_row,
    make_order_line,
    order,
    product,
    write_extracts,
)

JANUARY, FEBRUARY, MARCH = (datetime(2025, month, 10) for month in (1, 2, 3))
SECOND, THIRD = "2025-02-02", "2025-03-02"

SOURCE_EXTRACTS = {
    "salesterritory": [
        make_source_row(territoryid=1, name="North", territorygroup="Cold"),
        make_source_row(SECOND, territoryid=1, name="Far North"),
    ],
    "specialoffer": [
        make_source_row(
            specialofferid=1, description="Sale", type="Bulk", discountpct="0.1"
        ),
        make_source_row(
            SECOND,
            specialofferid=1,
            description="Big sale",
            type="Other",
            discountpct="0.2",
        ),
    ],
    "product": [
        product(1),
        product(1, day=SECOND, standardcost=70),
        product(1, day=THIRD),
        product(2, day=SECOND),
    ],
    "salescustomer": [
        make_customer(1, personid=7, territoryid=1),
        make_customer(2, storeid=8, territoryid=1),
        make_customer(3),
    ],
    "person": [
        make_source_row(businessentityid=7, firstname="Ana", lastname="Lima"),
        make_source_row(SECOND, businessentityid=7, firstname="Ana", lastname="Reis"),
    ],
    "store": [make_source_row(businessentityid=8, name="Acme")],
    "salesperson": [make_source_row(businessentityid=7, isemployee=False)],
    "entityaddress": [
        {"businessentityid": 7, "addressid": 1, "city": "Of the person"},
        {"businessentityid": 1, "addressid": 3, "city": "Later address"},
        {"businessentityid": 1, "addressid": 2, "city": "Of the customer id"},
    ],
    "salesorderheader": [
        order(1, subtotal=200, freight=10, salespersonid=7, territoryid=1)
    ],
    "salesorderdetail": [
        make_order_line(1),
        make_order_line(1, day=SECOND, orderqty=3, unitpricediscount="0.5"),
        make_order_line(2, productid=2),
        make_order_line(3, day=SECOND, modifieddate="2025-01-01"),
    ],
}


@pytest.fixture(scope="module")
def story(spark, tmp_path_factory):
    return parquet_source(
        spark, write_extracts(tmp_path_factory.mktemp("story"), **SOURCE_EXTRACTS)
    )


@pytest.fixture(scope="module")
def loaded(story, tmp_path_factory):
    location = str(tmp_path_factory.mktemp("warehouse"))
    return [
        run_scheduled_refresh(story, location, run_at)
        for run_at in (JANUARY, FEBRUARY, MARCH)
    ][-1]


def test_scd1_overwrites_territories_fully_and_promotions_partially(loaded):
    assert collect_sorted_tuples(
        loaded.read(model.DIM_TERRITORY), "territory_key", "territory", "region"
    ) == [(1, "Far North", None)]
    promotion = loaded.read(model.DIM_PROMOTION).first()
    assert (
        promotion.description,
        float(promotion.discount_rate),
        promotion.discount_type,
    ) == ("Big sale", 0.2, "Bulk")


def test_scd2_retains_all_product_versions(loaded):
    assert collect_sorted_tuples(
        loaded.read(model.DIM_PRODUCT).filter("product_id = 1"),
        "version",
        "standard_cost",
        "valid_to",
    ) == [
        (1, 60, FEBRUARY.date()),
        (2, 70, MARCH.date()),
        (3, 60, None),
    ]


def test_person_rename_creates_customer_version_but_territory_rename_does_not(loaded):
    columns = (
        "customer_id",
        "version",
        "full_name",
        "customer_type",
        "store_name",
        "territory",
        "city",
    )
    assert collect_sorted_tuples(loaded.read(model.DIM_CUSTOMER), *columns) == [
        (1, 1, "Ana Lima", "Individual", "", "North", "Of the customer id"),
        (1, 2, "Ana Reis", "Individual", "", "Far North", "Of the customer id"),
        (2, 1, "Acme", "Loja", "Acme", "North", None),
        (3, 1, "Desconhecido", "Loja", "", None, None),
    ]


def test_non_employee_salesperson_is_skipped_but_advances_watermark(loaded):
    assert loaded.read(model.DIM_SALESPERSON).isEmpty()
    assert loaded.control.mark("dim_salesperson") == datetime(2025, 2, 1)


def test_line_update_recomputes_revenue_but_preserves_dimension_keys_discount_and_freight(
    loaded,
):
    updated_columns = ("quantity", "net_revenue", "cost", "updated_at")
    preserved_columns = (
        "line_id",
        "product_key",
        "salesperson_key",
        "line_discount",
        "unit_cost",
        "freight",
        "loaded_at",
    )
    assert collect_sorted_tuples(loaded.read(model.FACT_SALES), *updated_columns) == [
        (3, 150, 210, FEBRUARY)
    ]
    assert collect_sorted_tuples(loaded.read(model.FACT_SALES), *preserved_columns) == [
        (1, 1, None, 0, 60, 5, JANUARY)
    ]


def test_dropped_line_is_logged_once_and_not_retried(loaded):
    assert collect_sorted_tuples(loaded.read(DROPPED_LINES)) == [
        (JANUARY, 2, 1, "no_product")
    ]


def test_facts_on_expired_versions_are_excluded_only_from_product_reports(loaded):
    assert kpis.category_margin(loaded).isEmpty()
    assert collect_sorted_tuples(kpis.monthly_revenue(loaded), "revenue") == [(150,)]


def test_changed_since_returns_only_latest_rows_modified_after_watermark(source_of):
    watermark = "2025-01-01"
    source = source_of(
        salesorderdetail=[
            make_order_line(1, modifieddate=watermark),
            make_order_line(2, modifieddate=f"{watermark} 00:00:00.000001"),
            make_order_line(3, modifieddate=None),
            make_order_line(4, day=SECOND),
            make_order_line(4, day=THIRD, modifieddate="2024-01-01"),
        ]
    )
    changed_df = changed_since(
        source, "salesorderdetail", datetime.fromisoformat(watermark)
    )
    assert collect_sorted_tuples(changed_df, "salesorderdetailid") == [(2,)]
    assert changed_since(source, "salesorderdetail", None).isEmpty()


def test_strict_refresh_blocks_invalid_tables_and_resumes_after_source_fix(
    source_of, tmp_path
):
    def run_strict_refresh(product_name, quantity):
        source = source_of(
            product=[product(name=product_name)],
            salescustomer=[make_customer()],
            salesorderheader=[order()],
            salesorderdetail=[
                make_order_line(1),
                make_order_line(2, orderqty=quantity),
            ],
        )
        warehouse = refresh(source, str(tmp_path), JANUARY, strict=True)
        status_df = warehouse.status(
            [model.DIM_CUSTOMER, model.DIM_PRODUCT, model.FACT_SALES]
        )
        return warehouse, [
            row[1:]
            for row in collect_sorted_tuples(
                status_df, "process", "status", "bad_rows", "row_count"
            )
        ]

    warehouse, statuses = run_strict_refresh(None, None)
    assert statuses == [("OK", 0, 1), ("FAILED", 1, 0), ("SKIPPED", None, 0)]
    assert collect_sorted_tuples(warehouse.read(violations_log(model.DIM_PRODUCT))) == [
        (JANUARY, 1, "product_name", "required")
    ]
    assert warehouse.control.mark("dim_product") == INITIAL_WATERMARK
    assert run_strict_refresh("Kettle", None)[1] == [
        ("OK", 0, 1),
        ("OK", 0, 1),
        ("FAILED", 1, 0),
    ]
    assert run_strict_refresh("Kettle", 2)[1] == [
        ("OK", 0, 1),
        ("OK", 0, 1),
        ("OK", 0, 2),
    ]
    assert warehouse.read(violations_log(model.DIM_PRODUCT)).isEmpty()


def test_next_run_recovers_from_crash_between_write_and_watermark_commit(
    story, tmp_path
):
    def simulate_crash(_):
        raise InterruptedError

    with pytest.raises(InterruptedError):
        run_scheduled_refresh(
            story,
            str(tmp_path),
            JANUARY,
            loads=[loads.TERRITORIES],
            on_written=simulate_crash,
        )
    assert (
        Warehouse(story.spark, str(tmp_path)).control.mark("dim_territory")
        == INITIAL_WATERMARK
    )

    next_day = JANUARY.replace(day=11)
    state = run_scheduled_refresh(
        story, str(tmp_path), next_day, loads=[loads.TERRITORIES]
    ).control.state("dim_territory")
    assert (state.last_run_at, state.mark, state.rows_updated) == (
        next_day,
        datetime(2025, 1, 1),
        0,
    )


def test_quarantined_line_survives_crash_between_release_and_load(
    story, tmp_path, monkeypatch
):
    loads_with_retry = (
        loads.CALENDAR,
        loads.PRODUCTS,
        loads.CUSTOMERS,
        loads.SALES_WITH_RETRY,
    )
    original_publish = Table.publish

    def crash_on_fact_publish(table, *args, **kwargs):
        if table.spec is model.FACT_SALES:
            raise InterruptedError
        return original_publish(table, *args, **kwargs)

    warehouse = run_scheduled_refresh(
        story, str(tmp_path), JANUARY, loads=loads_with_retry
    )
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Table, "publish", crash_on_fact_publish)
        run_scheduled_refresh(story, str(tmp_path), FEBRUARY, loads=loads_with_retry)
    assert collect_sorted_tuples(
        warehouse.read(model.FACT_SALES), "line_id", "quantity"
    ) == [(1, 1)]

    run_scheduled_refresh(story, str(tmp_path), FEBRUARY, loads=loads_with_retry)
    assert collect_sorted_tuples(
        warehouse.read(model.FACT_SALES), "sale_key", "line_id", "quantity"
    ) == [(1, 1, 3), (2, 2, 1)]
    assert collect_sorted_tuples(
        warehouse.read(QUARANTINED_LINES), "line_id", "reason", "first_loaded_at"
    ) == [(2, "no_product", FEBRUARY)]


def test_failed_run_records_error_and_can_be_retried(story, tmp_path):
    def raise_source_error(table):
        raise SourceError(f"{table} is unreachable")

    with pytest.raises(SourceError):
        run_scheduled_refresh(
            Source(story.spark, raise_source_error),
            str(tmp_path),
            JANUARY,
            loads=[loads.TERRITORIES],
        )
    control = Warehouse(story.spark, str(tmp_path)).control
    assert collect_sorted_tuples(control.read(), "status", "message", "mark") == [
        ("FAILED", "SourceError: salesterritory is unreachable", INITIAL_WATERMARK)
    ]
    run_scheduled_refresh(story, str(tmp_path), JANUARY, loads=[loads.TERRITORIES])
    assert collect_sorted_tuples(
        control.read(), "status", "message", "rows_inserted"
    ) == [("OK", None, 1)]


def test_late_changes_option_loads_late_arriving_line_with_old_timestamp(story):
    loads_with_late_changes = (
        loads.CALENDAR,
        loads.PRODUCTS,
        loads.CUSTOMERS,
        loads.SALES_WITH_LATE_CHANGES,
    )
    warehouse = replay(story, loads_with_late_changes, [JANUARY, FEBRUARY])
    assert collect_sorted_tuples(
        warehouse.read(model.FACT_SALES), "line_id", "loaded_at"
    ) == [(1, JANUARY), (3, FEBRUARY)]


def test_retry_dropped_and_late_changes_can_be_combined(story):
    sales_load = loads.SalesLoad(retry_dropped=True, late_changes=True)
    warehouse = replay(
        story,
        (loads.CALENDAR, loads.PRODUCTS, loads.CUSTOMERS, sales_load),
        [JANUARY, FEBRUARY],
    )
    loaded_at = dict(
        collect_sorted_tuples(warehouse.read(model.FACT_SALES), "line_id", "loaded_at")
    )
    assert loaded_at == {1: JANUARY, 2: FEBRUARY, 3: FEBRUARY}


def test_late_arriving_dimensions_are_loaded_with_their_facts(source_of):
    stale_date = "2024-06-01"
    source = source_of(
        product=[
            product(1),
            product(1, day=SECOND, modifieddate=stale_date, standardcost=70),
            product(2, day=SECOND, modifieddate=None),
            product(2, day=THIRD),
            product(3, standardcost="1.2345"),
            product(3, day=SECOND, modifieddate=stale_date, standardcost="1.2345"),
        ],
        salescustomer=[
            make_customer(1),
            make_customer(2, day=SECOND, modifieddate=stale_date),
        ],
        salesterritory=[
            make_source_row(territoryid=1, name="North"),
            make_source_row(SECOND, territoryid=2, modifieddate=None),
        ],
        salesorderheader=[order(1), order(2, day=SECOND, customerid=2, territoryid=2)],
        salesorderdetail=[
            make_order_line(1),
            make_order_line(2, 2, day=SECOND, productid=2),
        ],
    )
    warehouse = replay(
        source,
        loads.with_dimension_loads(loads.SALES_WITH_LATE_CHANGES),
        [JANUARY, FEBRUARY],
    )
    natural_keys = collect_sorted_tuples(
        facts.read_facts_with_natural_keys(warehouse),
        "line_id",
        "product_id",
        "customer_id",
        "territory_id",
    )
    assert natural_keys == [(1, 1, 1, None), (2, 2, 2, 2)]

    # A standard load can supersede a version with a null timestamp. Product 3 was redelivered unchanged.
    warehouse = run_scheduled_refresh(
        source, warehouse.location, MARCH, loads=[loads.PRODUCTS]
    )
    assert collect_sorted_tuples(
        warehouse.read(model.DIM_PRODUCT), "product_id", "version", "is_current"
    ) == [
        (1, 1, False),
        (1, 2, True),
        (2, 1, False),
        (2, 2, True),
        (3, 1, True),
    ]


def test_deletes_propagate_to_fact_table_and_summary_after_crash(
    source_of, tmp_path, monkeypatch
):
    source = source_of(
        product=[product()],
        salescustomer=[make_customer()],
        salesorderheader=[order(1), order(2, orderdate="2024-12-01")],
        salesorderdetail=[
            make_order_line(1),
            make_order_line(2),
            make_order_line(3, 2),
            make_order_line(4, 2),
            make_order_line(4, 1, day=SECOND),
            make_order_line(2, day=SECOND),
        ],
        linedeletion=[{"salesorderdetailid": 2, "extractdate": SECOND}],
        orderdeletion=[{"salesorderid": 2, "extractdate": SECOND}],
    )
    loads_with_deletions = (
        loads.CALENDAR,
        loads.PRODUCTS,
        loads.CUSTOMERS,
        loads.SalesLoad(deletions=True),
    )
    warehouse = run_scheduled_refresh(
        source, str(tmp_path), JANUARY, loads=loads_with_deletions
    )
    assert collect_sorted_tuples(summary.refresh_monthly_summary(warehouse)) == [
        (2024, 12, 2, 1, 200),
        (2025, 1, 2, 1, 200),
    ]

    def simulate_crash(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(loads.SalesLoad, "audit", simulate_crash)
        run_scheduled_refresh(
            source, str(tmp_path), FEBRUARY, loads=loads_with_deletions
        )
    run_scheduled_refresh(source, str(tmp_path), FEBRUARY, loads=loads_with_deletions)
    first_run = JANUARY.date()
    second_run = FEBRUARY.date()
    assert collect_sorted_tuples(
        removals.fact_lifetimes(warehouse),
        "line_id",
        "loaded_on",
        "removed_on",
        "reason",
    ) == [
        (1, first_run, None, None),
        (2, first_run, second_run, "line"),
        (3, first_run, second_run, "order"),
        (4, first_run, second_run, "order"),
        (4, second_run, None, None),
    ]
    assert collect_sorted_tuples(
        warehouse.read(model.FACT_SALES), "line_id", "sale_key"
    ) == [(1, 1), (4, 5)]
    assert collect_sorted_tuples(summary.refresh_monthly_summary(warehouse)) == [
        (2025, 1, 2, 1, 200)
    ]


def test_revenue_overflow_is_reported(source_of):
    overflow_values = {"orderqty": 2, "unitprice": 5 * 10**14}
    lines = [
        make_order_line(1),
        make_order_line(2, **overflow_values),
        make_order_line(3, **overflow_values, unitpricediscount="0.5", productid=9),
    ]
    source = source_of(
        product=[product()],
        salescustomer=[make_customer()],
        salesorderheader=[order()],
        salesorderdetail=lines,
    )
    assert collect_sorted_tuples(
        source_quality.missing_fact_values(source).drop("order_id")
    ) == [
        (2, "gross_revenue", "too_large", True),
        (2, "net_revenue", "too_large", True),
        (3, "gross_revenue", "too_large", False),
        (3, "product_key", "unmatched", False),
    ]


def test_late_line_with_timestamp_equal_to_watermark_is_reported_as_missed(story):
    missed_df = lateness.find_missed_changes(
        story, [run_at.date() for run_at in (JANUARY, FEBRUARY, MARCH)]
    )
    assert collect_sorted_tuples(missed_df) == [
        (FEBRUARY.date(), 3, 1, datetime(2025, 1, 1), datetime(2025, 1, 1), True)
    ]


def test_closed_month_is_restated_by_updates_and_late_arriving_lines_and_products(
    story,
):
    assert collect_sorted_tuples(lateness.restated_since_close(story)) == [
        (2025, 1, 3, 1, 350, 100, 250, False)
    ]


def test_sql_views_show_updated_facts(loaded):
    loaded.create_views()
    result_df = loaded.spark.sql(
        """
        select full_name, month_name, net_revenue, (select count(*) from load_control)
        from fact_sales join dim_customer using (customer_key) join dim_date using (date_key)"""
    )
    assert collect_sorted_tuples(result_df) == [("Ana Lima", "Janeiro", 150, 7)]
    assert collect_sorted_tuples(
        loaded.spark.sql("select reason from fact_sales_dropped")
    ) == [("no_product",)]


def test_audit_rejects_facts_with_orphan_foreign_keys(loaded):
    table = loaded.table(model.FACT_SALES)
    staged_state = table.write(Change(table.read().fillna({"salesperson_key": 99})))
    with pytest.raises(ConstraintError, match="salesperson_key"):
        loads.SALES.audit(loaded, table, staged_state)


@pytest.mark.parametrize("updated", ["sale_key = 1", "true"])
def test_upsert_with_orphan_foreign_key_is_rejected_at_any_batch_size(
    awkward_warehouse, scratch, updated
):
    table = awkward_warehouse.table(model.FACT_SALES)
    batch = stage_batch(
        table,
        table.read().filter(updated).selectExpr("line_id", "-1L as product_key"),
        scratch,
    )
    with pytest.raises(ConstraintError, match="product_key"):
        loads.SALES.write_and_audit(
            awkward_warehouse, table, upsert(table, batch, ["product_key"])
        )


@pytest.mark.parametrize(
    "dates, days",
    [
        (["2024-01-10", "2024-01-05", "2025-01-02"], [10, 10, 12]),
        (["2024-12-31", "2025-01-02", "2025-01-03"], [366, 368, 369]),
        (["2024-01-10", "2023-01-03", "2023-01-05"], [10, 13, 15]),
    ],
)
def test_date_dimension_extends_as_single_order_date_changes(
    source_of, tmp_path, dates, days
):
    order_versions = [
        order(day=day, orderdate=order_date)
        for day, order_date in zip(("2025-01-02", SECOND, THIRD), dates)
    ]
    source = source_of(salesorderheader=order_versions)
    run_times = (JANUARY, FEBRUARY, MARCH)
    calendar_dfs = [
        run_scheduled_refresh(
            source, str(tmp_path), run_at, loads=[loads.CALENDAR]
        ).read(model.DIM_DATE)
        for run_at in run_times
    ]
    assert [df.count() for df in calendar_dfs] == days


def test_date_dimension_starts_on_january_first_and_uses_iso_weeks(source_of):
    source = source_of(
        salesorderheader=[
            order(1, orderdate="2011-05-31"),
            order(2, orderdate="2014-06-30 23:59"),
        ]
    )
    rows_by_date = {
        row.date: row for row in SourceStar(source).read(model.DIM_DATE).collect()
    }
    assert (len(rows_by_date), min(rows_by_date)) == (1277, date(2011, 1, 1))
    year_boundary_rows = (
        rows_by_date[date(2012, 1, 1)],
        rows_by_date[date(2013, 12, 30)],
    )
    date_attributes = [
        (row.iso_week, row.day_name, row.is_weekend) for row in year_boundary_rows
    ]
    assert date_attributes == [(52, "Domingo", True), (1, "Segunda", False)]
