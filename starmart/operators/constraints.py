"""Checks for constraints that Parquet cannot enforce. Violations are returned as rows."""

from __future__ import annotations

from collections.abc import Collection, Iterator, Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    col,
    count,
    count_if,
    get,
    lit,
    posexplode,
    spark_partition_id,
    when,
)

from starmart.operators.bitmaps import BIT, to_bitmap_blocks
from starmart.operators.joins import union_all
from starmart.session import task_count
from starmart.storage.schema import TableSpec, conform

_MAX_ERROR_EXAMPLES = 5


class ConstraintError(ValueError):
    """Raised when rows violate a key constraint. Nothing is published."""


def build_violation_condition(spec: TableSpec, columns: Collection[str]) -> str:
    """Build a SQL condition, never null, that is true if a row violates a table rule on the given columns."""
    conditions = [
        f"({condition})" for _, _, condition in _iter_column_rules(spec, columns)
    ]
    return f"(({' or '.join(conditions) or 'false'}) <=> true)"


def column_violations(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Return one row per value that is missing, too long or too large: table_name, id, column_name, rule."""
    checks_sql = ", ".join(
        f"('{column}', '{rule}', {condition})"
        for column, rule, condition in _iter_column_rules(spec, df.columns)
    )
    return (
        df.filter(build_violation_condition(spec, df.columns))
        .selectExpr(
            f"'{spec.name}' as table_name",
            f"`{spec.id}` as id",
            f"inline(cast(array({checks_sql}) as array<struct<column_name string, rule string, broken boolean>>))",
        )
        .filter("broken")
        .drop("broken")
    )


def split_valid_invalid(
    df: DataFrame, spec: TableSpec, run_at: datetime
) -> tuple[DataFrame, DataFrame]:
    """Return the valid rows conformed to the table schema, and the invalid rows unchanged."""
    is_invalid = build_violation_condition(spec, df.columns)
    return conform(df.filter(f"not {is_invalid}"), spec, run_at), df.filter(is_invalid)


def find_duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return duplicate keys with their row_count and number of distinct rows.

    Keys compress so well that Spark would assign many millions to one task, so the partition count is based
    on the row count. Exact duplicates are pre-aggregated per input partition before the shuffle by key.
    """
    num_partitions = task_count(df.sparkSession, df.count())
    repartitioned = df.withColumn("_origin", spark_partition_id()).repartition(
        num_partitions, *df.columns, "_origin"
    )
    partial_counts = (
        repartitioned.groupBy(*repartitioned.columns)
        .agg(count("*").alias("_copies"))
        .drop("_origin")
    )
    row_counts = (
        partial_counts.repartition(num_partitions, *keys)
        .groupBy(*df.columns)
        .agg(F.sum("_copies").alias("_copies"))
    )
    return (
        row_counts.groupBy(*keys)
        .agg(F.sum("_copies").alias("row_count"), count("*").alias("distinct_rows"))
        .filter("row_count > 1")
    )


def find_uniqueness_violations(key_dfs: Sequence[DataFrame]) -> DataFrame:
    """Return key values that are null or not counted exactly once, with their row_count.

    Each DataFrame has a key column and a boolean column indicating whether the row counts as an
    occurrence of the key. The key columns are checked independently, but in a single aggregation.
    """
    key_cols = list(dict.fromkeys(df.columns[0] for df in key_dfs))
    is_null = " and ".join(f"`{name}` is null" for name in key_cols)
    return (
        union_all(df.toDF(df.columns[0], "_holds") for df in key_dfs)
        .groupBy(*key_cols)
        .agg(count_if("_holds").alias("row_count"))
        .filter(f"row_count != 1 or ({is_null})")
    )


def all_unique(key_dfs: Sequence[DataFrame]) -> bool:
    """Return whether `find_uniqueness_violations` would be empty, using bitmap blocks to reduce the shuffle.

    A block is valid if each of its keys is counted and the occurrence count equals the number of distinct keys.
    """
    key_cols = list(dict.fromkeys(df.columns[0] for df in key_dfs))
    blocks = union_all(
        to_bitmap_blocks(df.toDF(df.columns[0], "_holds"), df.columns[0])
        for df in key_dfs
    )
    block_stats = blocks.groupBy(*key_cols).agg(
        bit_or(BIT).alias("_present"),
        bit_or(when(col("_holds"), col(BIT))).alias("_held"),
        count_if("_holds").alias("_holders"),
    )
    return (
        block_stats.filter(
            "(_held = _present and _holders = bit_count(_present)) is not true"
        ).count()
        == 0
    )


def find_orphan_references(
    df: DataFrame, targets: Mapping[str, DataFrame]
) -> DataFrame:
    """Return non-null foreign key values missing from their target: column_name, missing_id, row_count.

    `targets` maps each foreign key column to its valid ids. All columns are checked in one scan, and
    values are aggregated before the join, so a hot key reaches the join as a single row.
    """
    columns = list(targets)
    references, valid_ids = _get_references_and_targets(df, targets)
    reference_counts = references.groupBy("position", "missing_id").agg(
        count("*").alias("row_count")
    )
    orphans = reference_counts.join(valid_ids, ["position", "missing_id"], "left_anti")
    return orphans.select(
        get(lit(columns), "position").alias("column_name"), "missing_id", "row_count"
    )


def all_references_exist(df: DataFrame, targets: Mapping[str, DataFrame]) -> bool:
    """Return whether `find_orphan_references` would be empty for bigint keys, using bitmaps to reduce the shuffle."""
    used_blocks, valid_blocks = (
        to_bitmap_blocks(ids, "missing_id")
        .groupBy("position", "missing_id")
        .agg(bit_or(BIT).alias(name))
        for ids, name in zip(
            _get_references_and_targets(df, targets), ("used", "valid")
        )
    )
    return (
        used_blocks.join(valid_blocks, ["position", "missing_id"], "left")
        .filter("(used & ~coalesce(valid, 0)) != 0")
        .count()
        == 0
    )


def raise_on_violations(violations: DataFrame, message: str) -> None:
    """Raise `ConstraintError` with the first few violations, if there are any."""
    if examples := violations.orderBy(*violations.columns).take(_MAX_ERROR_EXAMPLES):
        raise ConstraintError(
            f"{message}, for example {[row.asDict() for row in examples]}"
        )


def _get_references_and_targets(
    df: DataFrame, targets: Mapping[str, DataFrame]
) -> tuple[DataFrame, DataFrame]:
    """Return the non-null referenced ids and the valid ids, each with the position of its foreign key column."""
    references = df.select(posexplode(array(*targets)).alias("position", "missing_id"))
    valid_ids = union_all(
        ids.selectExpr(f"{position} as position", f"`{ids.columns[0]}` as missing_id")
        for position, ids in enumerate(targets.values())
    )
    return references.filter("missing_id is not null"), valid_ids


def _iter_column_rules(
    spec: TableSpec, columns: Collection[str]
) -> Iterator[tuple[str, str, str]]:
    """Yield (column, rule name, SQL violation condition) for each rule on the given columns."""
    for field in spec.only(columns).fields:
        quoted_col = f"`{field.name}`"
        if field.required:
            yield field.name, "required", f"{quoted_col} is null"
        if field.max_length is not None:
            yield field.name, "too_long", f"length({quoted_col}) > {field.max_length}"
        if field.range_checked:
            yield field.name, "too_large", f"{quoted_col} is not null and try_cast({quoted_col} as {field.type}) is null"
