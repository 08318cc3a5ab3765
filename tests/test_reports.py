"""Tests for report thresholds, tie handling and sort order."""

from datetime import date, timedelta
from decimal import Decimal

import duckdb
import pyarrow.parquet as pq
import pytest

from starmart.plans.source_star import SourceStar
from starmart.reports import breakdowns, kpis, products, publishing
from tests.compare import collect_sorted_tuples
from tests.extracts import (
    make_customer,
    make_source_row,
    make_order_line,
    order,
    product,
)

TODAY = date(2025, 7, 1)


@pytest.fixture
def star_of(source_of):
    """Return a factory that builds a star schema with one order per (amount, header or line overrides) pair."""

    def build_star(sales, **tables):
        defaults = {
            "product": [product(n) for n in range(1, 15)],
            "salescustomer": [make_customer(n) for n in range(1, 9)],
        }
        headers = [order(n, **overrides) for n, (_, overrides) in enumerate(sales)]
        lines = [
            make_order_line(n, n, unitprice=amount, **overrides)
            for n, (amount, overrides) in enumerate(sales)
        ]
        return SourceStar(
            source_of(
                salesorderheader=headers, salesorderdetail=lines, **defaults | tables
            )
        )

    return build_star


def column(df, name):
    return [row[name] for row in df.collect()]


def test_monthly_change_skips_missing_months_and_has_null_percentage_after_zero(
    star_of,
):
    amounts = {"2025-04-01": 50, "2025-01-31": 100, "2025-03-01": 0}
    star = star_of([(amount, {"orderdate": day}) for day, amount in amounts.items()])
    assert [tuple(row)[2:] for row in kpis.monthly_revenue(star).collect()] == [
        ("Janeiro", 100, None, None),
        ("Março", 0, -100, -100),
        ("Abril", 50, 50, None),
    ]


def test_average_ticket_counts_distinct_orders_and_rounds_half_away_from_zero(
    source_of,
):
    lines = [
        make_order_line(1, 1, unitprice="1"),
        make_order_line(2, 1, unitprice="0.5"),
        make_order_line(3, 2, unitprice="0.51"),
        make_order_line(4, 3),
    ]
    headers = [
        order(1),
        order(2, orderdate="2025-01-31 23:59"),
        order(3, orderdate="2025-02-01"),
        order(4),
    ]
    source = source_of(
        salesorderdetail=lines,
        salesorderheader=headers,
        product=[product()],
        salescustomer=[make_customer()],
    )
    assert [
        row[1:]
        for row in collect_sorted_tuples(kpis.average_ticket(SourceStar(source)))
    ] == [
        (1, "Janeiro", 2, Decimal("2.01"), Decimal("1.01")),
        (2, "Fevereiro", 1, 100, 100),
    ]


def test_territory_share_excludes_sales_without_territory(star_of):
    sales = [
        (100, {"territoryid": 1, "orderqty": 2}),
        (100, {"territoryid": 2}),
        (900, {}),
        (900, {"territoryid": 9}),
    ]
    territories = [
        make_source_row(territoryid=n, name=name)
        for n, name in ((1, "North"), (2, "South"))
    ]
    star = star_of(
        [*sales, (7, {"territoryid": 2, "orderdate": "2024-12-31"})],
        salesterritory=territories,
    )
    assert [tuple(row)[2:] for row in kpis.territory_share(star).collect()] == [
        ("South", 2024, 1, 1, 7, 100),
        ("North", 2025, 1, 2, 200, Decimal("66.67")),
        ("South", 2025, 1, 1, 100, Decimal("33.33")),
    ]


def test_discount_impact_averages_offer_rate_over_lines_and_sums_line_discounts(
    star_of,
):
    offer_terms = [("Sale", "0.1"), ("Sale", "0.2"), ("None", "0")]
    offers = [
        make_source_row(specialofferid=n, description=name, discountpct=rate)
        for n, (name, rate) in enumerate(offer_terms)
    ]
    line_discounts = [(0, "0.1"), (0, "0.5"), (1, "0"), (2, "0"), (None, "0.9")]
    star = star_of(
        [
            (100, {"specialofferid": n, "unitpricediscount": rate})
            for n, rate in line_discounts
        ],
        specialoffer=offers,
    )
    assert [
        (row.promotion, *row[3:]) for row in kpis.discount_impact(star).collect()
    ] == [
        ("Sale", Decimal("13.33"), 3, 3, 300, 240, 60),
        ("None", 0, 1, 1, 100, 100, 0),
    ]


def test_yoy_growth_compares_to_previous_year_with_sales(star_of):
    amounts = {2021: 300, 2023: 100, 2024: 250}
    star = star_of(
        [(amount, {"orderdate": f"{year}-06-01"}) for year, amount in amounts.items()]
    )
    assert collect_sorted_tuples(kpis.yoy_growth(star)) == [
        (2021, 300, None, None, None),
        (2023, 100, 300, -200, Decimal("-66.67")),
        (2024, 250, 100, 150, 150),
    ]


def test_sales_cube_counts_distinct_orders_per_category_and_in_total(source_of):
    source = source_of(
        salesorderdetail=[
            make_order_line(1, 1),
            make_order_line(2, 1, productid=2, unitprice=10),
            make_order_line(3, 2, unitprice=1),
        ],
        salesorderheader=[order(1), order(2)],
        product=[product(n, productsubcategoryid=n) for n in (1, 2)],
        productsubcategory=[
            {"productsubcategoryid": n, "categoryname": ["Pots", "Cups"][n - 1]}
            for n in (1, 2)
        ],
        salescustomer=[make_customer()],
    )
    cells = collect_sorted_tuples(
        breakdowns.sales_cube(SourceStar(source)), "category", "orders", "revenue"
    )
    assert (
        cells == [(None, 2, 111)] * 4 + [("Cups", 1, 10)] * 4 + [("Pots", 2, 101)] * 4
    )


def test_top_products_share_ranks_and_break_ties_by_name(star_of):
    names = ["b", "a", None, "é", "Z", *"stuvwxy"]
    sales = [(50 if n < 2 else 40, {"productid": n}) for n in range(len(names))]
    report_df = kpis.top_products(
        star_of(sales, product=[product(n, name=name) for n, name in enumerate(names)])
    )
    assert column(report_df, "product_name") == list("abZstuvwxy")
    assert column(report_df, "rank") == [1, 1] + [3] * 8


def test_quota_status_uses_unrounded_revenue_and_null_attainment_sorts_first(star_of):
    cases = [(10, None), (10, 0), (100, 100), (80, 100), ("79.9999", 100)]
    star = star_of(
        [(amount, {"salespersonid": n}) for n, (amount, _) in enumerate(cases)],
        salesperson=[
            make_source_row(businessentityid=n, salesquota=quota, isemployee=True)
            for n, (_, quota) in enumerate(cases)
        ],
        person=[
            make_source_row(businessentityid=n, firstname="No.", lastname=str(n))
            for n in range(len(cases))
        ],
    )
    assert [
        (row.attainment_pct, row.status)
        for row in kpis.quota_attainment(star).collect()
    ] == [
        (None, "Abaixo"),
        (None, "Atingiu"),
        (100, "Atingiu"),
        (80, "Próximo"),
        (80, "Abaixo"),
    ]


def test_customer_rfm_segment_boundaries(star_of):
    cases = [
        (1, 1, "50000", "Ocasional"),
        (366, 5, "10000.0001", "Recorrente"),
        (365, 5, "10000", "Premium"),
        (365, 5, "9999.9999", "Recorrente"),
        (730, 2, "2", "Recorrente"),
        (731, 2, "1", "Ocasional"),
    ]
    sales = [
        (
            monetary if n == 0 else 0,
            {
                "customerid": len(cases) - index,
                "orderdate": TODAY - timedelta(days=recency),
            },
        )
        for index, (recency, frequency, monetary, _) in enumerate(cases)
        for n in range(frequency)
    ]
    assert column(kpis.customer_rfm(star_of(sales), TODAY), "segment") == [
        case[-1] for case in cases
    ]


def test_seasonality_compares_same_quarter_across_years(star_of):
    sales = [
        (100, {"orderdate": "2023-02-01"}),
        (300, {"orderdate": "2023-05-01"}),
        (300, {"orderdate": "2024-03-31"}),
    ]
    report_df = kpis.seasonality(star_of(sales))
    assert [
        (row.period, row.year_share_pct, row.seasonality_index)
        for row in report_df.collect()
    ] == [
        ("Q1/2023", 25, 50),
        ("Q2/2023", 75, 100),
        ("Q1/2024", 100, 150),
    ]


def test_abc_classes_split_at_exact_thresholds_and_keep_ties_together(star_of):
    star = star_of(
        [
            (amount, {"productid": n})
            for n, amount in enumerate([40, 40, 15, 5, 0, -30], start=1)
        ]
    )
    assert [row[1:] for row in collect_sorted_tuples(products.abc_classes(star))] == [
        (40, 80, "A"),
        (40, 80, "A"),
        (15, 95, "B"),
        (5, 100, "C"),
        (0, 100, "C"),
        (-30, 100, "C"),
    ]


def test_revenue_bridge_separates_volume_price_discount_and_assortment_effects(star_of):
    prior_year = {"orderdate": "2023-06-01"}
    current_year = {"orderdate": "2024-06-01"}
    star = star_of(
        [
            (10, {"orderqty": 2, **prior_year}),
            (12, {"orderqty": 5, "unitpricediscount": "0.1", **current_year}),
            (7, {"productid": 2, **prior_year}),
            (9, {"productid": 3, **current_year}),
        ]
    )
    assert [
        row[1:] for row in collect_sorted_tuples(products.revenue_bridge(star))
    ] == [
        (2023, 0, 0, 0, 0, 27, 0, 27),
        (2024, 27, 30, 10, -6, 9, -7, 63),
    ]


def test_published_files_preserve_report_sort_order(
    awkward_warehouse, tmp_path, configure
):
    def desc_nulls_first(value):
        return Decimal("-Infinity") if value is None else -value

    sort_keys = {
        "kpi_monthly_revenue": lambda row: (row["year"], row["month"]),
        "kpi_average_ticket": lambda row: (row["year"], row["month"]),
        "kpi_category_margin": lambda row: desc_nulls_first(row["margin_pct"]),
        "kpi_top_products": lambda row: desc_nulls_first(row["revenue"]),
        "kpi_quota_attainment": lambda row: (
            row["year"],
            desc_nulls_first(row["attainment_pct"]),
        ),
        "kpi_territory_share": lambda row: (
            row["year"],
            desc_nulls_first(row["revenue"]),
        ),
        "kpi_discount_impact": lambda row: desc_nulls_first(row["discount_given"]),
        "kpi_yoy_growth": lambda row: row["year"],
        "kpi_customer_rfm": lambda row: desc_nulls_first(row["monetary"]),
        "kpi_seasonality": lambda row: (row["year"], row["quarter"]),
    }
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    (tmp_path / "reports" / "kpi_seasonality").mkdir(parents=True)
    (tmp_path / "reports" / "kpi_seasonality" / "left-by-a-failed-run.parquet").touch()
    assert (
        publishing.run_reports(
            awkward_warehouse, str(tmp_path / "reports"), TODAY
        ).keys()
        == sort_keys.keys()
    )
    for name, key_fn in sort_keys.items():
        files = sorted((tmp_path / "reports" / name).glob("*.parquet"))
        keys = [
            key_fn(row) for file in files for row in pq.read_table(file).to_pylist()
        ]
        assert len(keys) > 1 and keys == sorted(keys), name


def test_export_overwrites_previous_output(star_of, tmp_path):
    def export_and_read_years(*years):
        star = star_of([(1, {"orderdate": f"{year}-06-01"}) for year in years])
        publishing.export_wide_sales(star, str(tmp_path))
        return duckdb.sql(
            f"SELECT order_year FROM '{tmp_path}/sales_wide/**/*.parquet' ORDER BY 1"
        ).fetchall()

    assert export_and_read_years(2023, 2024, 2024) == [(2023,), (2024,), (2024,)]
    assert export_and_read_years(2024) == [(2024,)]
