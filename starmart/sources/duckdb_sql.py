"""DuckDB SQL equivalents of the source queries."""

from starmart.duckdb_sql import IDS, LATEST

_STAGED = {table: f"count(*), max(modifieddate) FROM last_{table}" for table in IDS} | {
    table: f"count(*), NULL FROM (SELECT DISTINCT * FROM {table})"
    for table in ("productsubcategory", "personcontact", "entityaddress")
}
_PER_TABLE = " UNION ALL ".join(
    f"""SELECT '{table}', (SELECT count(*) FROM {table}),
        (SELECT count(*) FROM (SELECT DISTINCT * FROM {table})), {staged_sql}"""
    for table, staged_sql in _STAGED.items()
)

STAGING_SUMMARY = f"""
WITH {LATEST}
FROM ({_PER_TABLE}) t(table_name, rows_read, distinct_rows, staged_rows, newest_stamp)
"""
