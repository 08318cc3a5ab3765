"""DuckDB SQL equivalents of the report queries."""

from starmart.duckdb_sql import MONTH_NAME, SALES, divide, percent, ratio, units
from starmart.plans.duckdb_sql import WAREHOUSE

_SALES_AGGREGATES = "count(DISTINCT order_id) AS orders, sum(quantity)::BIGINT AS quantity, sum(net_revenue) AS revenue"


def _segment_sql(recency: str, orders: str, monetary: str) -> str:
    return f"""CASE WHEN {recency} <= 365 AND {orders} >= 5 AND {monetary} >= 10000 THEN 'Premium'
        WHEN {recency} <= 730 AND {orders} >= 2 THEN 'Recorrente' WHEN {orders} > 0 THEN 'Ocasional' END"""


def _segment_as_of_sql(cutoff: str) -> str:
    date_filter = f"FILTER (order_date < DATE '{cutoff}')"
    recency = f"DATE '{cutoff}' - max(order_date) {date_filter}"
    return _segment_sql(
        recency,
        f"count(DISTINCT order_id) {date_filter}",
        f"sum(net_revenue) {date_filter}",
    )


MONTHLY_REVENUE = f"""
WITH {SALES},
months AS (
    SELECT year, month, sum(net_revenue) AS revenue, lag(revenue) OVER (ORDER BY year, month) AS previous
    FROM sales GROUP BY year, month
)
SELECT year, month, {MONTH_NAME} AS month_name, revenue, revenue - previous AS change,
    {percent("revenue - previous", "previous")} AS change_pct
FROM months ORDER BY year, month
"""

AVERAGE_TICKET = f"""
WITH {SALES}
SELECT year, month, {MONTH_NAME} AS month_name, orders, revenue, {ratio("revenue", "orders")} AS avg_ticket
FROM (SELECT year, month, {_SALES_AGGREGATES} FROM sales GROUP BY ALL) ORDER BY year, month
"""

CATEGORY_MARGIN = f"""
WITH {SALES}
SELECT *, {percent("profit", "revenue")} AS margin_pct
FROM (
    SELECT category, subcategory, sum(net_revenue) AS revenue, sum(cost) AS cost, sum(profit) AS profit
    FROM sales GROUP BY ALL
) ORDER BY margin_pct DESC NULLS FIRST
"""

TOP_PRODUCTS = f"""
WITH {SALES}
SELECT (rank() OVER (ORDER BY revenue DESC))::INT AS rank, * EXCLUDE (orders)
FROM (SELECT product_name, category, subcategory, {_SALES_AGGREGATES}, sum(profit) AS profit FROM sales GROUP BY ALL)
ORDER BY revenue DESC, product_name NULLS LAST, category, subcategory LIMIT 10
"""

QUOTA_ATTAINMENT = f"""
WITH {SALES}
SELECT *, {percent("revenue", "quota")} AS attainment_pct,
    CASE WHEN revenue >= quota THEN 'Atingiu' WHEN 5 * revenue >= 4 * quota THEN 'Próximo' ELSE 'Abaixo' END AS status
FROM (
    SELECT firstname || ' ' || lastname AS salesperson, t.name AS territory, year,
        sum(net_revenue) AS revenue, max(salesquota) AS quota
    FROM last_salesperson JOIN last_person USING (businessentityid) LEFT JOIN last_salesterritory t USING (territoryid)
    JOIN sales ON salesperson_id = businessentityid
    WHERE isemployee GROUP BY ALL
) ORDER BY year, attainment_pct DESC NULLS FIRST
"""

TERRITORY_SHARE = f"""
WITH {SALES}
SELECT *, {percent("revenue", "sum(revenue) OVER (PARTITION BY year)")} AS year_share_pct
FROM (
    SELECT territorygroup AS region, countryregioncode AS country, name AS territory, year, {_SALES_AGGREGATES}
    FROM sales JOIN last_salesterritory ON territoryid = territory_id GROUP BY ALL
) ORDER BY year, revenue DESC
"""

DISCOUNT_IMPACT = f"""
WITH {SALES}
SELECT description AS promotion, type AS discount_type, o.category,
    {percent("sum(discountpct)", "count(discountpct)")} AS avg_discount_pct,
    count(DISTINCT order_id) AS orders, sum(quantity)::BIGINT AS quantity, sum(gross_revenue) AS gross_revenue,
    sum(net_revenue) AS net_revenue, sum(s.gross_revenue) - sum(s.net_revenue) AS discount_given
FROM sales s JOIN last_specialoffer o ON specialofferid = promotion_id
GROUP BY description, type, o.category ORDER BY discount_given DESC
"""

YEARLY_GROWTH = f"""
WITH {SALES}
SELECT *, revenue - prior_revenue AS change, {percent("revenue - prior_revenue", "prior_revenue")} AS growth_pct
FROM (
    SELECT year, sum(net_revenue) AS revenue, lag(revenue) OVER (ORDER BY year) AS prior_revenue
    FROM sales GROUP BY year
)
ORDER BY year
"""

_CUSTOMER_LABELS = """customer_labels AS (
    SELECT customerid AS customer_id, coalesce(firstname || ' ' || lastname, s.name, 'Desconhecido') AS full_name,
        countryregioncode AS country
    FROM last_salescustomer LEFT JOIN last_salesterritory USING (territoryid)
    LEFT JOIN last_person p ON p.businessentityid = personid LEFT JOIN last_store s ON s.businessentityid = storeid
)"""

CUSTOMER_RFM = f"""
WITH {SALES}, {_CUSTOMER_LABELS}
SELECT customer_id, full_name, customer_type, country, last_purchase,
    (DATE '2025-07-01' - last_purchase)::INT AS recency_days, orders, {ratio("revenue", "1")} AS monetary,
    {ratio("revenue", "orders")} AS avg_ticket, {_segment_sql("recency_days", "orders", "revenue")} AS segment
FROM (SELECT customer_id, customer_type, max(order_date) AS last_purchase, {_SALES_AGGREGATES} FROM sales GROUP BY ALL)
JOIN customer_labels USING (customer_id) ORDER BY revenue DESC
"""

SEASONALITY = f"""
WITH {SALES}
SELECT year, quarter, format('Q{{}}/{{}}', quarter, year) AS period, orders, quantity, revenue,
    {ratio("revenue", "lines")} AS avg_line_revenue, {percent("revenue", "of_year")} AS year_share_pct,
    {percent("revenue * years", "of_quarter")} AS seasonality_index
FROM (
    SELECT year, quarter, {_SALES_AGGREGATES}, count(*) AS lines, sum(revenue) OVER (PARTITION BY year) AS of_year,
        sum(revenue) OVER (PARTITION BY quarter) AS of_quarter, count(*) OVER (PARTITION BY quarter) AS years
    FROM sales GROUP BY year, quarter
) ORDER BY year, quarter
"""

_CURRENT_VERSION_JOIN = "(FROM dim_{0}_writes WHERE is_current) d ON d.{0}_id = fact.{0}_id AND version = {0}_version"
_TOTAL_REVENUE_SQL = "SELECT sum(net_revenue) AS revenue FROM fact"
_REPORT_ROWS = {
    "kpi_monthly_revenue": f"{_TOTAL_REVENUE_SQL} GROUP BY date_trunc('month', order_date)",
    "kpi_average_ticket": f"{_TOTAL_REVENUE_SQL} GROUP BY date_trunc('month', order_date)",
    "kpi_category_margin": f"{_TOTAL_REVENUE_SQL} JOIN {_CURRENT_VERSION_JOIN.format('product')} GROUP BY category, subcategory",
    "kpi_top_products": f"""{_TOTAL_REVENUE_SQL} JOIN {_CURRENT_VERSION_JOIN.format('product')}
        GROUP BY product_name, category, subcategory ORDER BY revenue DESC LIMIT 10""",
    "kpi_quota_attainment": f"""{_TOTAL_REVENUE_SQL} JOIN {_CURRENT_VERSION_JOIN.format("salesperson")}
        GROUP BY full_name, territory, year(order_date)""",
    "kpi_territory_share": f"""{_TOTAL_REVENUE_SQL} JOIN dim_territory USING (territory_id)
        GROUP BY region, country, territory, year(order_date)""",
    "kpi_discount_impact": f"""{_TOTAL_REVENUE_SQL} JOIN dim_promotion USING (promotion_id)
        GROUP BY description, discount_type, category""",
    "kpi_yoy_growth": f"{_TOTAL_REVENUE_SQL} GROUP BY year(order_date)",
    "kpi_customer_rfm": f"""SELECT round(revenue, 2) AS revenue
        FROM ({_TOTAL_REVENUE_SQL} JOIN {_CURRENT_VERSION_JOIN.format("customer")} GROUP BY d.customer_id)""",
    "kpi_seasonality": f"{_TOTAL_REVENUE_SQL} GROUP BY date_trunc('quarter', order_date)",
}

REPORT_TOTALS = f"WITH {WAREHOUSE} " + " UNION ALL ".join(
    f"""SELECT '{name}' AS report, count(*) AS row_count, coalesce(sum(revenue), 0)::DECIMAL(38,4) AS revenue_total
    FROM ({query})"""
    for name, query in _REPORT_ROWS.items()
)

WIDE_SALES = f"""
WITH {SALES}, {_CUSTOMER_LABELS}
SELECT line_id, order_id, order_date, year, product_name, s.category, full_name AS customer_name,
    firstname || ' ' || lastname AS salesperson, t.name AS territory, description AS promotion, quantity, net_revenue
FROM sales s JOIN customer_labels USING (customer_id)
LEFT JOIN (FROM last_person SEMI JOIN (FROM last_salesperson WHERE isemployee) USING (businessentityid))
    ON businessentityid = salesperson_id
LEFT JOIN last_salesterritory t ON territoryid = territory_id
LEFT JOIN last_specialoffer ON specialofferid = promotion_id
"""

SALES_CUBE = f"""
WITH {SALES}
SELECT grouping(year, territorygroup, category)::INT AS total_level,
    year, territorygroup AS region, category, {_SALES_AGGREGATES}
FROM sales LEFT JOIN last_salesterritory ON territoryid = territory_id
GROUP BY CUBE (year, territorygroup, category) HAVING count(*) > 0
"""

DAILY_SALES = f"""
WITH {SALES},
days AS (
    SELECT territoryid AS territory_id, unnest((
        SELECT generate_series(date_trunc('year', min(orderdate)), max(orderdate), INTERVAL 1 DAY)
        FROM last_salesorderheader
    ))::DATE AS order_date
    FROM last_salesterritory
)
SELECT territory_id, order_date AS date, isodow(order_date) >= 6 AS is_weekend, count(DISTINCT order_id) AS orders,
    coalesce(sum(net_revenue), 0) AS revenue,
    sum(revenue) OVER (PARTITION BY territory_id ORDER BY order_date RANGE INTERVAL 6 DAYS PRECEDING) AS revenue_7d,
    sum(revenue) OVER (PARTITION BY territory_id, year(order_date) ORDER BY order_date) AS revenue_ytd
FROM days LEFT JOIN sales USING (territory_id, order_date) GROUP BY territory_id, order_date
"""

TOP_PRODUCTS_BY_TERRITORY = f"""
WITH {SALES}
SELECT territory_id, year, product_id, (rank() OVER (there ORDER BY revenue DESC))::INT AS rank, quantity, revenue,
    {percent("revenue", "sum(revenue) OVER there")} AS share_pct
FROM (
    SELECT territory_id, year, product_id, {_SALES_AGGREGATES}
    FROM sales JOIN last_salesterritory ON territoryid = territory_id GROUP BY ALL
)
WINDOW there AS (PARTITION BY territory_id, year)
QUALIFY row_number() OVER (there ORDER BY revenue DESC, product_id) <= 10
"""

ABC_CLASSES = f"""
WITH {SALES},
ranked AS (
    SELECT *, greatest(revenue, 0) AS earned, sum(earned) OVER () AS whole,
        sum(earned) OVER (ORDER BY revenue DESC) AS reached, reached - sum(earned) OVER (PARTITION BY revenue) AS above
    FROM (SELECT product_id, sum(net_revenue) AS revenue FROM sales GROUP BY product_id)
)
SELECT product_id, revenue, {percent("reached", "whole")} AS cumulative_pct,
    CASE WHEN 100 * above < 80 * whole THEN 'A' WHEN 100 * above < 95 * whole THEN 'B' ELSE 'C' END AS abc_class
FROM ranked
"""

_VOLUME_EFFECT = divide(
    f"((n.quantity - p.quantity) * {units('p.gross')})", "(p.quantity * 10000)", 4
)

REVENUE_BRIDGE = f"""
WITH {SALES},
yearly AS (
    SELECT category, year, product_id, sum(gross_revenue) AS gross, {_SALES_AGGREGATES} FROM sales GROUP BY ALL
),
effects AS (
    SELECT category, year, p.revenue AS before, n.revenue AS after, coalesce({_VOLUME_EFFECT}, 0) AS volume,
        n.gross - p.gross - volume AS price, (n.revenue - n.gross) - (p.revenue - p.gross) AS discount
    FROM yearly n FULL JOIN (SELECT * REPLACE (year + 1 AS year) FROM yearly) p USING (category, year, product_id)
)
SELECT category, year, coalesce(sum(before), 0) AS prior_revenue, sum(volume) AS volume_effect,
    coalesce(sum(price), 0) AS price_effect, coalesce(sum(discount), 0) AS discount_effect,
    coalesce(sum(after) FILTER (before IS NULL), 0) AS new_products,
    coalesce(-sum(before) FILTER (after IS NULL), 0) AS lost_products, coalesce(sum(after), 0) AS revenue
FROM effects WHERE year IN (SELECT year FROM sales) GROUP BY ALL
"""

RESTATED_MONTHS = f"""
WITH {WAREHOUSE},
summaries AS (
    SELECT r.run_date, year(f.order_date)::INT AS year, month(f.order_date)::INT AS month, count(*) AS line_count,
        count(DISTINCT f.order_id) AS orders, sum(w.net_revenue) AS revenue
    FROM fact f JOIN fact_sales_writes w USING (line_id)
    JOIN runs r ON w.run_date <= r.run_date AND coalesce(w.valid_to > r.run_date, true)
    GROUP BY ALL
)
SELECT *, revenue - coalesce(lag(revenue) OVER by_run, 0) AS revenue_change
FROM summaries WINDOW by_run AS (PARTITION BY year, month ORDER BY run_date)
QUALIFY (line_count, orders, revenue) IS DISTINCT FROM lag((line_count, orders, revenue)) OVER by_run
"""

_COMMISSION_UNITS = f"coalesce(sum({units('net_revenue')} * {units('rate')}), 0)"

MONTHLY_COMMISSIONS = f"""
WITH {WAREHOUSE},
rates AS (
    SELECT salesperson_id, version AS salesperson_version, try_cast(commission_rate AS DECIMAL(5,4)) AS rate
    FROM dim_salesperson_writes
)
SELECT salesperson_id, year(order_date)::INT AS year, month(order_date)::INT AS month,
    coalesce(sum(net_revenue), 0) AS revenue, coalesce(sum(net_revenue) FILTER (rate IS NULL), 0) AS unrated_revenue,
    {divide(_COMMISSION_UNITS, "100000000", 2)} AS commission
FROM fact JOIN rates USING (salesperson_id, salesperson_version) GROUP BY ALL
"""

SEGMENT_MIGRATION = f"""
WITH {SALES}
SELECT segment_before, segment_after, count(*) AS customers, coalesce(sum(spent), 0) AS revenue_between
FROM (
    SELECT {_segment_as_of_sql("2024-07-01")} AS segment_before, {_segment_as_of_sql("2025-07-01")} AS segment_after,
        sum(net_revenue) FILTER (order_date BETWEEN DATE '2024-07-01' AND DATE '2025-06-30') AS spent
    FROM sales GROUP BY customer_id
) WHERE segment_after IS NOT NULL GROUP BY ALL
"""

COHORT_RETENTION = f"""
WITH {SALES},
cohorts AS (
    SELECT customer_id, date_trunc('quarter', min(order_date))::DATE AS cohort,
        count(*) OVER (PARTITION BY cohort) AS size
    FROM sales GROUP BY customer_id
)
SELECT cohort, date_diff('quarter', cohort, order_date)::INT AS quarters_since,
    count(DISTINCT customer_id) AS customers,
    sum(net_revenue) AS revenue, {percent("count(DISTINCT customer_id)", "max(size)")} AS retention_pct
FROM sales JOIN cohorts USING (customer_id) GROUP BY cohort, quarters_since
"""
