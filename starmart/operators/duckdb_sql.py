"""DuckDB SQL equivalents of the operator queries."""

from starmart.duckdb_sql import IDS, LATEST


def _batch_ctes(table: str) -> str:
    """Build CTEs for each id's latest row per batch, and for its rows in its `first` and `last` batches."""
    return f"""
    numbered AS (
        SELECT *, {IDS[table]} AS id,
            1 + (extractdate > DATE '2025-05-01')::INT + (extractdate > DATE '2025-06-01')::INT AS batch,
            make_timestamp(2025, 4 + batch, 1, 0, 0, 0) AS run_at
        FROM {table}
    ),
    batches AS (FROM numbered QUALIFY row_number() OVER (PARTITION BY id, batch ORDER BY extractdate DESC) = 1),
    first AS (FROM batches QUALIFY batch = min(batch) OVER (PARTITION BY id)),
    last AS (
        SELECT *, (count(*) OVER (PARTITION BY id))::INT AS writes
        FROM batches QUALIFY batch = max(batch) OVER (PARTITION BY id)
    )"""


VALID_PRODUCTS = f"""
WITH {LATEST}
SELECT productid AS product_id, name AS product_name, size, try_cast(weight AS DECIMAL(10,4)) AS weight,
    listprice AS list_price, sellstartdate::DATE AS valid_from, NULL::DATE AS valid_to, true AS is_current,
    TIMESTAMP '2025-07-01' AS loaded_at
FROM last_product p
WHERE length(name) <= 100 AND coalesce(length(size) <= 10, true) AND coalesce(abs(p.weight) < 1000000, true)
"""

FIRST_DELIVERED_ORDERS = f"""
WITH {_batch_ctes("salesorderheader")}
SELECT salesorderid, orderdate, customerid, subtotal, freight, run_at AS loaded_at FROM first
"""

AUDITED_ORDERS = f"""
WITH {_batch_ctes("salesorderheader")}
SELECT l.salesorderid, l.subtotal, l.modifieddate, f.run_at AS loaded_at, l.run_at AS updated_at
FROM first f JOIN last l USING (id)
"""

OVERWRITTEN_ACCOUNTS = f"""
WITH {_batch_ctes("salescustomer")}
SELECT row_number() OVER (ORDER BY f.batch, id) AS customer_key,
    l.customerid, l.personid, l.storeid, l.territoryid, l.modifieddate, writes
FROM first f JOIN last l USING (id)
"""

PARTLY_UPDATED_LINES = f"""
WITH {_batch_ctes("salesorderdetail")}
SELECT f.salesorderdetailid, f.salesorderid, f.productid, l.orderqty, l.unitprice, f.unitpricediscount,
    f.run_at AS loaded_at, l.run_at AS updated_at
FROM first f JOIN last l USING (id)
"""

PERSON_VERSIONS = f"""
WITH {_batch_ctes("person")},
accepted AS (
    FROM batches b
    WHERE modifieddate IS NOT NULL
        AND NOT EXISTS (FROM batches e WHERE e.id = b.id AND e.batch < b.batch AND e.modifieddate >= b.modifieddate)
)
SELECT row_number() OVER (ORDER BY batch, id) AS person_key, businessentityid, firstname, lastname,
    modifieddate AS source_modified_at, run_at::DATE AS valid_from,
    lead(run_at::DATE) OVER (PARTITION BY id ORDER BY batch) AS valid_to, valid_to IS NULL AS is_current
FROM accepted
"""

LINE_SURROGATE_KEYS = f"""
WITH {_batch_ctes("salesorderdetail")}
SELECT id AS line_id, row_number() OVER (ORDER BY batch, id) AS sale_key, batch FROM first
"""

COMPACTED_ACCOUNTS = """
WITH islands AS (
    SELECT *, row_number() OVER (PARTITION BY customerid ORDER BY extractdate)
        - row_number() OVER (PARTITION BY customerid, personid, storeid, territoryid ORDER BY extractdate) AS island
    FROM (SELECT DISTINCT * FROM salescustomer)
)
SELECT customerid, min(extractdate) AS valid_from,
    lead(min(extractdate)) OVER (PARTITION BY customerid ORDER BY min(extractdate)) AS valid_to,
    valid_to IS NULL AS is_current, personid, storeid, territoryid, count(*) AS versions_merged
FROM islands GROUP BY customerid, personid, storeid, territoryid, island
"""
