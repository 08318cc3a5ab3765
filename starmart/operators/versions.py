"""Type 2 slowly changing dimensions (SCD2): tables that keep every version of a row."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    isnull,
    lag,
    lead,
    row_number,
    struct,
    when,
)

from starmart.operators.joins import union_all
from starmart.operators.merge import (
    STORED,
    Batch,
    apply_updates,
    stage_batch,
    with_surrogate_keys,
)
from starmart.storage.schema import RUN_TIME, Field, Partitioning, TableSpec
from starmart.storage.scratch import Scratch
from starmart.storage.table import Change, Table

CURRENT = "current"
SOURCE_MODIFIED_AT = "source_modified_at"

# Closed versions are immutable, so they are appended to a partition that no merge rewrites.
_CURRENT_FLAG_PARTITIONING = Partitioning(
    "versions", f"if(is_current, '{CURRENT}', 'closed')"
)
_VERSION_FIELDS = (
    Field("version", "int"),
    Field(SOURCE_MODIFIED_AT, "timestamp_ntz"),
    Field("loaded_on", "date", default=RUN_TIME),
    Field("valid_from", "date", default=RUN_TIME),
    Field("valid_to", "date"),
    Field("is_current", "boolean", default="true"),
)


def versioned_table(
    name: str, fields: tuple[Field, ...], id: str, key: str
) -> TableSpec:
    """Declare a table with the given columns plus the SCD2 metadata columns."""
    return TableSpec(
        name,
        (*fields, *_VERSION_FIELDS),
        id,
        key,
        _CURRENT_FLAG_PARTITIONING,
        compression="zstd",
    )


def is_versioned(spec: TableSpec) -> bool:
    """Return whether a table was declared by `versioned_table`."""
    return spec.partitioning == _CURRENT_FLAG_PARTITIONING


def stage_versions(
    table: Table,
    rows: DataFrame,
    scratch: Scratch,
    *,
    accept: str = "true",
    totals: Sequence[str] = (),
    ids: DataFrame | None = None,
    by_content: bool = False,
) -> Batch:
    """Stage a batch for a versioned table; see `stage_batch`.

    A row is accepted only if its source timestamp is later than that of its id's current version, so replayed
    and stale changes are ignored. Attributes are not compared: a newer timestamp creates a new version.

    Use `by_content` for rows known to be the source's latest. It also accepts a row with an old or null
    timestamp if its id is new or any attribute differs from the current version.
    """
    conditions = [
        f"{SOURCE_MODIFIED_AT} is not null and coalesce({SOURCE_MODIFIED_AT} > {STORED}.{SOURCE_MODIFIED_AT}, true)"
    ]
    lookup_columns = ["version", SOURCE_MODIFIED_AT]
    if by_content:
        for field in table.spec.only(rows.columns).fields:
            if field not in _VERSION_FIELDS:
                lookup_columns.append(f"`{field.name}`")
                conditions.append(
                    f"not try_cast(`{field.name}` as {field.type}) <=> {STORED}.`{field.name}`"
                )
    accept = f"({accept}) and ({' or '.join(conditions)})"
    return stage_batch(
        table,
        rows,
        scratch,
        accept=accept,
        totals=totals,
        ids=ids,
        partitions=[CURRENT],
        remember=lookup_columns,
    )


def add_versions(table: Table, batch: Batch, close_date: date) -> Change:
    """Insert each accepted row as its id's current version and close the previous version on `close_date`."""
    id_column = table.spec.id
    insert_count = batch.new + batch.stored
    if not insert_count:
        return Change()
    new_versions = batch.rows.drop("version", "valid_to", "is_current").selectExpr(
        "*", f"coalesce({STORED}.version, 0) + 1 as version", "true as is_current"
    )
    new_versions = with_surrogate_keys(table, new_versions, insert_count)
    if not batch.stored:
        return Change(new_versions, inserted=insert_count)
    matched_ids = batch.rows.filter(f"{STORED} is not null").select(id_column)
    close_exprs = {"valid_to": f"date'{close_date}'", "is_current": "false"}
    existing_versions = apply_updates(
        table.read_paths(batch.files), matched_ids, id_column, close_exprs
    )
    return Change(
        union_all([existing_versions, new_versions]),
        batch.files,
        insert_count,
        batch.stored,
    )


def with_validity_intervals(
    rows: DataFrame, id_column: str, start_column: str
) -> DataFrame:
    """Add `version`, `valid_to` and `is_current` per id in `start_column` order. Each version ends when the next starts."""
    version_window = Window.partitionBy(id_column).orderBy(start_column)
    return rows.withColumns(
        {
            "version": row_number().over(version_window),
            "valid_to": lead(start_column).over(version_window),
        }
    ).withColumn("is_current", isnull("valid_to"))


def compact_versions(
    history: DataFrame, id_column: str, attributes: Sequence[str]
) -> DataFrame:
    """Merge consecutive versions with identical attributes, counting them in `versions_merged`.

    Versions start on `valid_from`. Rows are deduplicated by an aggregate first, which leaves at most
    one row per id and day for the window functions.
    """
    version_window = Window.partitionBy(id_column).orderBy("valid_from")
    unbounded_window = version_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    values = struct(*attributes)
    changes = (
        history.select(id_column, "valid_from", *attributes)
        .distinct()
        .withColumns(
            {
                "_position": row_number().over(version_window),
                "_end": count("*").over(unbounded_window) + 1,
                "_repeats": values.eqNullSafe(lag(values).over(version_window)),
            }
        )
        .filter("not _repeats")
    )
    merged_count = coalesce(lead("_position").over(version_window), "_end") - col(
        "_position"
    )
    return with_validity_intervals(changes, id_column, "valid_from").select(
        id_column,
        "valid_from",
        "valid_to",
        "is_current",
        *attributes,
        merged_count.alias("versions_merged"),
    )


def audit_validity(history: DataFrame, id_column: str) -> DataFrame:
    """Return one row counting ids, versions, ids without exactly one current version, and ids with overlaps.

    A version is valid from `valid_from` (inclusive) to `valid_to` (exclusive); a null bound is open-ended.
    Ordered by start date, a version overlaps if it starts before the latest end of the preceding versions.
    """
    intervals = history.selectExpr(
        id_column,
        "is_current",
        "coalesce(double(unix_date(valid_from)), double('-inf')) as starts",
        "coalesce(double(unix_date(valid_to)), double('inf')) as ends",
    )
    is_nonempty = col("starts") < col("ends")
    preceding_window = (
        Window.partitionBy(id_column)
        .orderBy("starts")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    overlaps = is_nonempty & (
        col("starts") < F.max(when(is_nonempty, col("ends"))).over(preceding_window)
    )
    return (
        intervals.withColumn("overlaps", overlaps)
        .groupBy(id_column)
        .agg(
            count("*").alias("versions"),
            count_if("is_current").alias("current"),
            bool_or("overlaps").alias("overlapping"),
        )
        .selectExpr(
            "count(*) as id_count",
            "coalesce(sum(versions), 0) as version_count",
            "coalesce(max(versions), 0) as max_versions",
            "count_if(`current` != 1) as ids_not_one_current",
            "count_if(overlapping) as ids_overlapping",
        )
    )
