"""DuckDB reference SQL for the audit queries."""

from starmart.duckdb_sql import IDS, LATEST, NET, NO_MARK, SALES, SEEN, percent, share
from starmart.plans.duckdb_sql import (
    FIRST_LOAD,
    LOADS,
    VERSIONED,
    VIOLATIONS,
    WAREHOUSE,
)


def _union_all(template: str, *format_args: tuple[str, ...]) -> str:
    return " UNION ALL ".join(f"({template.format(*args)})" for args in format_args)


_SCD2_ENTITIES = [(table.removeprefix("dim_"),) for table in VERSIONED]

COLUMN_VIOLATIONS = f"WITH {FIRST_LOAD} {VIOLATIONS}"

MISSING_FACT_VALUES = f"""
WITH {FIRST_LOAD},
causes AS (
    SELECT line_id, order_id, reason IS NULL AS is_stored,
        CASE WHEN order_date IS NULL THEN 'null_input' END AS date_key,
        CASE WHEN product_id IS NULL THEN 'null_input' WHEN product_version IS NULL THEN 'unmatched' END AS product_key,
        CASE WHEN customer_id IS NULL THEN 'null_input' WHEN customer_version IS NULL THEN 'unmatched'
            END AS customer_key,
        CASE WHEN quantity IS NULL OR unit_price IS NULL THEN 'null_input' WHEN gross_revenue IS NULL THEN 'too_large'
            END AS gross_revenue,
        CASE WHEN quantity IS NULL OR unit_price IS NULL OR line_discount IS NULL THEN 'null_input'
            WHEN net_revenue IS NULL THEN 'too_large' END AS net_revenue
    FROM fact_sales_taken
)
SELECT line_id, order_id, column_name, cause, is_stored
FROM causes UNPIVOT (cause FOR column_name IN (date_key, product_key, customer_key, gross_revenue, net_revenue))
"""

DUPLICATE_IDS = _union_all(
    """SELECT '{0}' AS table_name, {1} AS id, count(*) AS row_count, count(DISTINCT t) AS distinct_rows
    FROM {0} t GROUP BY {1} HAVING count(*) > 1""",
    *IDS.items(),
)

ORPHANED_FOREIGN_KEYS = f"WITH {LATEST} " + _union_all(
    """SELECT '{0}' AS table_name, '{1}' AS column_name, {1} AS missing_id, count(*) AS row_count
    FROM last_{0} WHERE {1} IS NOT NULL AND {1} NOT IN (SELECT #1 FROM {2}) GROUP BY {1}""",
    ("salesorderdetail", "salesorderid", "salesorderheader"),
    ("salesorderdetail", "productid", "product"),
    ("salesorderdetail", "specialofferid", "specialoffer"),
    ("salesorderheader", "customerid", "salescustomer"),
    ("salesorderheader", "salespersonid", "salesperson"),
    ("salesorderheader", "territoryid", "salesterritory"),
)

ALLOCATION_GAPS = f"""
WITH {LATEST}
SELECT salesorderid AS order_id, count(salesorderdetailid) AS line_count,
    subtotal - coalesce(sum({NET}), 0) AS subtotal_gap,
    freight - coalesce(sum({share("freight", 38)}), 0) AS freight_gap,
    taxamt - coalesce(sum({share("taxamt", 38)}), 0) AS tax_gap
FROM last_salesorderheader LEFT JOIN last_salesorderdetail USING (salesorderid)
GROUP BY salesorderid, subtotal, freight, taxamt
"""

PROMOTION_VIOLATIONS = f"""
WITH {SALES}
SELECT promotion_id, count(*) AS line_count, count(*) FILTER (wrong_day) AS outside_period,
    count(*) FILTER (wrong_quantity) AS outside_quantity, count(*) FILTER (wrong_rate) AS other_rate,
    coalesce(sum(gross_revenue - net_revenue) FILTER (wrong_day OR wrong_quantity OR wrong_rate), 0)
        AS discount_at_issue
FROM (
    SELECT sales.*, order_date < startdate::DATE OR order_date > enddate::DATE AS wrong_day,
        quantity < minqty OR quantity > maxqty AS wrong_quantity, line_discount != discountpct AS wrong_rate
    FROM sales JOIN last_specialoffer ON specialofferid = promotion_id
) GROUP BY promotion_id
"""

DAILY_WATERMARKS = _union_all(
    f"""SELECT '{{0}}' AS process, extractdate AS run_date, mark_before,
        greatest(mark_before, max(modifieddate)) AS mark,
        count(*) FILTER (modifieddate > mark_before) AS rows_taken, count(*) - rows_taken AS rows_passed_over
    FROM (
        SELECT DISTINCT *,
            greatest({NO_MARK}, (SELECT max(modifieddate) FROM {{1}} e WHERE e.extractdate < t.extractdate))
                AS mark_before
        FROM {{1}} t
    ) GROUP BY extractdate, mark_before""",
    ("dim_product", "product"),
    ("dim_territory", "salesterritory"),
    ("dim_promotion", "specialoffer"),
)

MISSED_CHANGES = f"""
WITH {WAREHOUSE}
SELECT run_date, line_id, order_id, stamp, mark_before AS mark,
    NOT EXISTS (FROM fact_sales_seen e WHERE e.line_id = s.line_id AND e.run_date < s.run_date) AS is_new
FROM fact_sales_seen s JOIN fact_sales_marks USING (run_date)
WHERE coalesce(extractdate > (SELECT max(run_date) FROM runs r WHERE r.run_date < s.run_date), true)
    AND coalesce(stamp <= mark_before, true)
"""

RESTATED_SINCE_CLOSE = f"""
WITH {SALES},
runs AS (SELECT DISTINCT last_day(orderdate) + 1 AS run_date FROM salesorderheader), {SEEN},
closing AS (
    SELECT year(orderdate)::INT AS year, month(orderdate)::INT AS month, count(*) AS lines, sum({NET}) AS revenue
    FROM seen_salesorderdetail
    JOIN seen_salesorderheader USING (run_date, salesorderid)
    JOIN seen_product USING (run_date, productid)
    JOIN seen_salescustomer USING (run_date, customerid)
    WHERE last_day(orderdate) + 1 = run_date AND {NET} IS NOT NULL GROUP BY ALL
)
SELECT year, month, coalesce(n.lines, 0) AS current_lines, coalesce(c.lines, 0) AS closing_lines,
    coalesce(n.revenue, 0) AS current_revenue, coalesce(c.revenue, 0) AS closing_revenue,
    current_revenue - closing_revenue AS revenue_gap, current_lines = closing_lines AND revenue_gap = 0 AS agrees
FROM (SELECT year, month, count(*) AS lines, sum(net_revenue) AS revenue FROM sales GROUP BY ALL) n
FULL JOIN closing c USING (year, month)
"""

PROFIT_AT_ORDER_COST = f"""
WITH {SALES},
costs AS (
    SELECT productid AS product_id, arg_min_null(standardcost, extractdate) AS earliest FROM product GROUP BY productid
),
priced AS (
    SELECT s.*, if(p.productid IS NULL, earliest, standardcost) AS unit_then
    FROM sales s JOIN costs USING (product_id)
    ASOF LEFT JOIN (SELECT DISTINCT * FROM product) p ON productid = product_id AND order_date >= extractdate
)
SELECT product_id, year, sum(net_revenue) AS revenue, sum(quantity * unit_then) AS cost_then,
    sum(quantity * unit_cost) AS cost_now, revenue - cost_then AS profit_then, revenue - cost_now AS profit_now
FROM priced WHERE unit_then IS NOT NULL AND unit_cost IS NOT NULL GROUP BY product_id, year
"""

MONTHLY_RECONCILIATION = f"""
WITH {WAREHOUSE}, {SALES}
SELECT year, month, coalesce(s.lines, 0) AS source_lines, coalesce(f.lines, 0) AS fact_lines,
    coalesce(s.revenue, 0) AS source_revenue, coalesce(f.revenue, 0) AS fact_revenue,
    source_revenue - fact_revenue AS revenue_gap, source_lines = fact_lines AND revenue_gap = 0 AS agrees
FROM (SELECT year, month, count(*) AS lines, sum(net_revenue) AS revenue FROM sales GROUP BY ALL) s
FULL JOIN (
    SELECT year(order_date)::INT AS year, month(order_date)::INT AS month,
        count(*) AS lines, sum(net_revenue) AS revenue
    FROM fact GROUP BY ALL
) f USING (year, month)
"""

INCONSISTENT_FACTS = f"""
WITH {WAREHOUSE}
SELECT line_id, net_revenue, try_cast({NET} AS DECIMAL(19,4)) AS implied_net,
    cost, try_cast(quantity * unit_cost AS DECIMAL(19,4)) AS implied_cost
FROM (SELECT *, quantity AS orderqty, unit_price AS unitprice, line_discount AS unitpricediscount FROM fact)
WHERE net_revenue IS DISTINCT FROM implied_net OR cost IS DISTINCT FROM implied_cost
"""

REVENUE_ON_EXPIRED_VERSIONS = f"WITH {WAREHOUSE} " + _union_all(
    f"""SELECT *, {percent("closed_revenue", "revenue")} AS closed_pct FROM (
        SELECT 'dim_{{0}}' AS dimension, year(order_date)::INT AS year,
            count(*) AS line_count, sum(net_revenue) AS revenue,
            count(*) FILTER (NOT is_current) AS closed_lines,
            coalesce(sum(net_revenue) FILTER (NOT is_current), 0) AS closed_revenue
        FROM fact f JOIN dim_{{0}}_writes d ON d.{{0}}_id = f.{{0}}_id AND version = {{0}}_version GROUP BY 2
    )""",
    *_SCD2_ENTITIES,
)

SCD2_VALIDITY = f"WITH {WAREHOUSE} " + _union_all(
    """SELECT 'dim_{0}' AS dimension, count(*) AS id_count, coalesce(sum(versions), 0)::BIGINT AS version_count,
        coalesce(max(versions), 0) AS max_versions, count(*) FILTER (open != 1) AS ids_not_one_current,
        (
            SELECT count(DISTINCT {0}_id) FROM dim_{0}_writes a JOIN dim_{0}_writes b USING ({0}_id)
            WHERE a.version < b.version
                AND greatest(a.{1}, b.{1}, DATE '-infinity') < least(a.valid_to, b.valid_to, DATE 'infinity')
        ) AS ids_overlapping
    FROM (SELECT count(*) AS versions, count(*) FILTER (is_current) AS open FROM dim_{0}_writes GROUP BY {0}_id)""",
    ("product", "valid_from"),
    ("customer", "run_date"),
    ("salesperson", "run_date"),
)

# A fourth run on the sentinel date 9999-12-31 captures the latest source state.
CUSTOMER_DRIFT = f"""
WITH runs(run_date) AS (VALUES (DATE '2025-05-01'), (DATE '2025-06-01'), (DATE '2025-07-01'), (DATE '9999-12-31')),
{LOADS},
stored AS (FROM dim_customer_writes WHERE year(run_date) < 9999 AND coalesce(year(valid_to) = 9999, true))
""" + _union_all(
    """SELECT customer_id, '{0}' AS attribute, d.{0} AS stored_value, s.{0} AS source_value
    FROM stored d JOIN dim_customer_seen s USING (customer_id)
    WHERE year(s.run_date) = 9999 AND d.{0} IS DISTINCT FROM s.{0}""",
    *zip(
        "full_name customer_type store_name email phone territory region country state city postal_code".split()
    ),
)
