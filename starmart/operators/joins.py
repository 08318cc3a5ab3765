"""Skew-resistant join and union helpers."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, ceil, col, desc, expr, least, lit

# SQL templates equivalent to a = b, by key type. Integer keys stay integers, which Spark hashes fastest.
_EQUALITY_BY_TYPE = {
    "bigint": "~{0} = ~{1}",
    "int": "~{0} = ~{1}",
    "date": "unix_date({0}) = unix_date({1})",
}
_DEFAULT_EQUALITY = "{0} <=> {1} and {1} is not null"

ROWS_PER_SALT = 1000
MAX_SALTS = 1024
MAX_SALTED_KEYS = 10_000


def lookup_join(
    rows: DataFrame,
    table: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    where: str | None = None,
    hot: bool = True,
) -> DataFrame:
    """Equi-join `rows` to a lookup table with few rows per key, with an optional extra SQL condition.

    Spark broadcasts the table if it is small enough. Otherwise adaptive query execution (AQE) splits a
    hot key across tasks, but only if the join has its own shuffles: next to an aggregation on the same
    key, it reuses that shuffle and stays skewed. To prevent this reuse, `hot=True` compares the keys
    with an equivalent expression that partitions differently from the raw key.
    """
    keys = [on] if isinstance(on, str) else list(on)
    dtypes = dict(table.dtypes)
    aliases = {key: f"_lookup_{key}" for key in keys}
    templates = [
        _EQUALITY_BY_TYPE.get(dtypes[key], _DEFAULT_EQUALITY) if hot else "{0} = {1}"
        for key in keys
    ]
    predicates = [
        template.format(f"`{key}`", f"`{aliases[key]}`")
        for template, key in zip(templates, keys)
    ]
    condition = expr(" and ".join([*predicates, f"({where})"] if where else predicates))
    return rows.join(table.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def optional_lookup(
    rows: DataFrame, table: DataFrame, on: str, spread_by: str
) -> DataFrame:
    """Left join on a nullable integer key. Null keys never match and are distributed by `spread_by` to avoid skew."""
    condition = expr(
        f"coalesce(~`{on}`, xxhash64(`{spread_by}`)) = ~_lookup and `{on}` is not null"
    )
    return rows.join(table.withColumnRenamed(on, "_lookup"), condition, "left").drop(
        "_lookup"
    )


def salted_lookup(
    rows: DataFrame,
    table: DataFrame,
    on: str | Sequence[str],
    spread_by: str,
    how: str = "inner",
    counted: DataFrame | None = None,
) -> DataFrame:
    """Inner or left join to a lookup table, salting the most frequent keys instead of relying on AQE.

    Rows with a hot key are salted by the hash of `spread_by`, and the matching lookup rows are replicated
    for each salt. Hot keys are detected on the first join column only, by scanning `rows` a second time
    or scanning `counted` as a cheaper alternative. The counts affect only the partitioning, never the result.
    """
    key, *other_keys = [on] if isinstance(on, str) else on
    frequent_keys = (
        (rows if counted is None else counted)
        .groupBy(key)
        .count()
        .filter(col("count") > ROWS_PER_SALT)
    )
    num_salts = least(ceil(col("count") / ROWS_PER_SALT), lit(MAX_SALTS)).alias(
        "_salts"
    )
    hot_keys = frequent_keys.orderBy(desc("count"), key).limit(MAX_SALTED_KEYS)
    salt_counts = broadcast(hot_keys.select(col(key).alias("_hot"), num_salts))

    def add_salt(df: DataFrame, salt_expr: str) -> DataFrame:
        joined = df.join(salt_counts, col(key).eqNullSafe(col("_hot")), "left")
        return joined.withColumn("_salt", expr(salt_expr)).drop("_hot", "_salts")

    salted_rows = add_salt(rows, f"pmod(xxhash64(`{spread_by}`), coalesce(_salts, 1))")
    replicated_table = add_salt(table, "explode(sequence(0L, coalesce(_salts, 1) - 1))")
    return salted_rows.join(replicated_table, [key, *other_keys, "_salt"], how).drop(
        "_salt"
    )


def filter_by_ids(
    rows: DataFrame, id_col: str, ids: DataFrame, hot: bool = True
) -> DataFrame:
    """Keep rows whose `id_col` is in `ids`, a single-column DataFrame that may contain duplicates."""
    return lookup_join(rows, ids.toDF(id_col).distinct(), id_col, "left_semi", hot=hot)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
