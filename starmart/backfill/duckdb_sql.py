"""DuckDB reference SQL for the backfill queries."""

from starmart.duckdb_sql import IDS, MEASURES, NO_MARK
from starmart.plans.duckdb_sql import LOADS


def _daily_incremental_cte(name: str, source_sql: str) -> str:
    """Build the CTE `<name>`, which filters the rows first seen on each `day` to those after the previous watermark."""
    return f"""
    {name}_seen AS ({source_sql}),
    {name} AS (
        SELECT s.* FROM {name}_seen s JOIN (
            SELECT day, max(max(stamp)) OVER (ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mark
            FROM {name}_seen GROUP BY day
        ) USING (day) WHERE stamp > greatest(mark, {NO_MARK})
    )"""


def _join_as_of_day(table: str, alias: str, join_condition: str) -> str:
    return f"JOIN (SELECT DISTINCT * FROM {table}) {alias} ON {join_condition} AND day >= {alias}.extractdate"


_DAILY_CUSTOMERS = f"""
    SELECT day, id AS customer_id, coalesce(firstname || ' ' || lastname, s.name, 'Desconhecido') AS full_name,
        if(personid IS NULL, 'Loja', 'Individual') AS customer_type, territoryid AS territory_id,
        greatest(c.modifieddate, p.modifieddate, s.modifieddate) AS stamp
    FROM (
        SELECT customerid AS id, extractdate AS day FROM salescustomer
        UNION SELECT customerid, p.extractdate FROM salescustomer JOIN person p ON businessentityid = personid
        UNION SELECT customerid, s.extractdate FROM salescustomer JOIN store s ON businessentityid = storeid
    )
    ASOF {_join_as_of_day("salescustomer", "c", "customerid = id")}
    ASOF LEFT {_join_as_of_day("person", "p", "p.businessentityid = personid")}
    ASOF LEFT {_join_as_of_day("store", "s", "s.businessentityid = storeid")}"""

_DAILY_LINES = f"""
    SELECT day, id AS line_id, orderdate::DATE AS order_date, productid AS product_id, customerid AS customer_id,
        NULL::DECIMAL(19,4) AS standardcost, {MEASURES}, greatest(d.modifieddate, h.modifieddate) AS stamp
    FROM (
        SELECT salesorderdetailid AS id, extractdate AS day FROM salesorderdetail
        UNION SELECT salesorderdetailid, h.extractdate
        FROM salesorderdetail JOIN salesorderheader h USING (salesorderid)
    )
    ASOF {_join_as_of_day("salesorderdetail", "d", "salesorderdetailid = id")}
    ASOF {_join_as_of_day("salesorderheader", "h", "h.salesorderid = d.salesorderid")}"""

_DAILY_HISTORIES = f"""
{_daily_incremental_cte("products", "SELECT DISTINCT *, extractdate AS day, modifieddate AS stamp FROM product")},
{_daily_incremental_cte("customers", _DAILY_CUSTOMERS)},
product_history AS (
    SELECT productid AS product_id, (row_number() OVER by_id)::INT AS version, day AS loaded_on,
        sellstartdate::DATE AS valid_from, lead(day) OVER by_id AS valid_to, valid_to IS NULL AS is_current,
        name AS product_name, listprice AS list_price, standardcost AS standard_cost
    FROM products WINDOW by_id AS (PARTITION BY productid ORDER BY day)
),
customer_history AS (
    SELECT customer_id, (row_number() OVER by_id)::INT AS version, day AS valid_from, lead(day) OVER by_id AS valid_to,
        valid_to IS NULL AS is_current, full_name, customer_type, territory_id
    FROM customers WINDOW by_id AS (PARTITION BY customer_id ORDER BY day)
)"""

DAILY_PRODUCT_HISTORY = f"WITH {_DAILY_HISTORIES} FROM product_history"

DAILY_CUSTOMER_HISTORY = (
    f"WITH {_DAILY_HISTORIES} SELECT * EXCLUDE (version) FROM customer_history"
)

DAILY_SALES_HISTORY = f"""
WITH {_DAILY_HISTORIES}, {_daily_incremental_cte("lines", _DAILY_LINES)},
loads AS (
    SELECT l.*, p.version AS product_version, c.version AS customer_version
    FROM lines l
    ASOF JOIN product_history p ON p.product_id = l.product_id AND day >= p.loaded_on
    ASOF JOIN customer_history c ON c.customer_id = l.customer_id AND day >= c.valid_from
    WHERE order_date IS NOT NULL AND quantity IS NOT NULL AND unit_price IS NOT NULL AND line_discount IS NOT NULL
)
SELECT line_id, min(day) AS loaded_on, max(day) AS updated_on, arg_min(order_date, day) AS order_date,
    arg_min(product_id, day) AS product_id, arg_min(product_version, day) AS product_version,
    arg_min(customer_id, day) AS customer_id, arg_min(customer_version, day) AS customer_version,
    arg_max(quantity, day) AS quantity, arg_max_null(net_revenue, day) AS net_revenue
FROM loads GROUP BY line_id
"""

# Simulating a run for every extract date is only feasible on small tables.
DAILY_RUNS = "runs(run_date) AS ({})".format(
    " UNION ".join(f"SELECT extractdate FROM {table}" for table in IDS)
)

FACTS_OF_DAILY_RUNS = f"""
WITH {DAILY_RUNS}, {LOADS}
SELECT * REPLACE (row_number() OVER (ORDER BY line_id) AS sale_key) FROM fact
"""
