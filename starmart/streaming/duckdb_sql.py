"""DuckDB reference SQL for the results of the streaming queries once all input is processed."""

from starmart.duckdb_sql import LATEST, MEASURES, SALES, ratio, share

CAUGHT_UP_FACTS = f"""
WITH {LATEST},
loadable AS (
    SELECT DISTINCT salesorderdetailid AS line_id, d.extractdate, salesorderid AS order_id,
        orderdate::DATE AS order_date,
        productid AS product_id, customerid AS customer_id, s.businessentityid AS salesperson_id,
        t.territoryid AS territory_id, o.specialofferid AS promotion_id, {MEASURES},
        {share("h.freight")} AS freight, {share("taxamt")} AS tax
    FROM salesorderdetail d JOIN last_salesorderheader h USING (salesorderid)
    JOIN last_product USING (productid) JOIN last_salescustomer USING (customerid)
    LEFT JOIN (FROM last_salesperson SEMI JOIN person USING (businessentityid) WHERE isemployee) s
        ON s.businessentityid = salespersonid
    LEFT JOIN last_salesterritory t ON t.territoryid = h.territoryid
    LEFT JOIN last_specialoffer o ON o.specialofferid = d.specialofferid
    WHERE orderdate IS NOT NULL AND orderqty IS NOT NULL AND unitprice IS NOT NULL AND unitpricediscount IS NOT NULL
)
SELECT line_id, f.order_id, f.order_date, f.product_id, f.customer_id, f.salesperson_id, f.territory_id, f.promotion_id,
    l.quantity, l.unit_price, f.line_discount, f.unit_cost, l.gross_revenue, l.net_revenue, l.cost, l.profit, l.margin,
    f.freight, f.tax
FROM (FROM loadable QUALIFY extractdate = min(extractdate) OVER (PARTITION BY line_id)) f
JOIN (FROM loadable QUALIFY extractdate = max(extractdate) OVER (PARTITION BY line_id)) l USING (line_id)
"""

MONTHLY_REVENUE = f"""
WITH {SALES}
SELECT *, {ratio("revenue", "orders")} AS avg_ticket
FROM (SELECT year, month, count(DISTINCT order_id) AS orders, sum(net_revenue) AS revenue FROM sales GROUP BY ALL)
"""

MATCHED_LINES = f"""
WITH {LATEST}
SELECT salesorderdetailid AS line_id, d.salesorderid AS order_id, h.salesorderid IS NOT NULL AS matched,
    orderdate::DATE AS order_date, customerid AS customer_id, orderqty AS quantity,
    greatest(d.modifieddate, h.modifieddate) AS changed_at
FROM last_salesorderdetail d LEFT JOIN last_salesorderheader h ON h.salesorderid = d.salesorderid
"""

PRICE_HISTORY = """
SELECT productid AS product_id, modifieddate AS valid_from,
    lead(modifieddate) OVER (PARTITION BY productid ORDER BY modifieddate) AS valid_to, valid_to IS NULL AS is_current,
    name AS product_name, listprice AS list_price, standardcost AS standard_cost
FROM (
    FROM product WHERE modifieddate IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY productid, modifieddate ORDER BY extractdate DESC) = 1
)
"""

FEED_HEALTH = """
SELECT extractdate, sum(copies)::BIGINT AS row_count, sum(copies - 1)::BIGINT AS repeated_rows,
    count(*) FILTER (extractdate - modifieddate::DATE > 1) AS late_rows,
    count(*) FILTER (modifieddate IS NULL) AS unstamped_rows, max(extractdate - modifieddate::DATE)::INT AS max_lag_days
FROM (SELECT *, count(*) AS copies FROM salesorderdetail GROUP BY ALL) GROUP BY extractdate
"""
