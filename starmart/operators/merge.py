"""Merge a batch into a stored table that has one row per id.

`stage_batch` looks up the ids in the table, a merge function builds a `Change` from the result, and
`commit_unique` writes, audits and publishes it. New rows are appended. Updates and deletes are
copy-on-write: only the files that contain their ids are rewritten. The edits are broadcast, so the
many unchanged rows in those files are not shuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, expr, lit

from starmart.operators.constraints import (
    all_unique,
    find_uniqueness_violations,
    raise_on_violations,
)
from starmart.operators.joins import filter_by_ids, lookup_join, union_all
from starmart.operators.ordering import assign_keys
from starmart.storage.schema import RUN_TIME, Field
from starmart.storage.scratch import Scratch
from starmart.storage.table import FILE_PATH_EXPR, Change, Table, TableState

# Both default to the run time. An upsert preserves `loaded_at` and overwrites `updated_at`.
LOADED_AT = Field("loaded_at", "timestamp_ntz", default=RUN_TIME)
UPDATED_AT = Field("updated_at", "timestamp_ntz", default=RUN_TIME)

# Struct column that is non-null when a staged row's id already exists in the table.
STORED = "_stored"

# Broadcast size limits for edits. A file whose edits exceed the per-file limit is shuffled instead.
EDIT_BYTES_PER_WRITE = 32 * 2**20
EDIT_BYTES_PER_FILE = 4 * 2**20


@dataclass(frozen=True)
class Batch:
    """Materialized rows that have been matched against the target table.

    `staged` contains all rows and `rows` those accepted for the merge. Of these, `new` counts the
    unmatched rows and `stored` the matched ones, whose existing rows are in `files`. `totals` holds
    the caller's aggregates. `derive` recomputes columns of the new rows after key assignment, which
    keeps those columns out of that shuffle.
    """

    staged: DataFrame
    rows: DataFrame
    new: int
    stored: int
    files: list[str]
    totals: Row
    scratch: Scratch
    derive: Callable[[DataFrame], DataFrame] | None = None


def stage_batch(
    table: Table,
    rows: DataFrame,
    scratch: Scratch,
    *,
    accept: str = "true",
    totals: Sequence[str] = (),
    ids: DataFrame | None = None,
    partitions: Sequence[str] | None = None,
    remember: Sequence[str] = (),
) -> Batch:
    """Write rows to scratch space, recording whether each id exists in the table and in which file.

    `accept` is a SQL predicate selecting the rows to merge and `totals` are SQL aggregates over all rows.
    The lookup reads the table's id column and the `remember` columns, optionally only in `partitions`.
    `ids` prefilters the table before the join, so it must include every batch id that is already stored.
    """
    spec = table.spec
    struct_fields = ", ".join([f"{FILE_PATH_EXPR} as file", *remember])
    existing = table.read(partitions).selectExpr(
        spec.id, f"struct({struct_fields}) as {STORED}"
    )
    if ids is not None:
        existing = lookup_join(
            existing, ids.toDF(spec.id), spec.id, "left_semi", hot=False
        )
    staged = scratch.keep(rows.join(existing, spec.id, "left"))
    stats = staged.selectExpr(
        f"count_if(({accept}) and {STORED} is null) as new",
        f"count_if(({accept}) and {STORED} is not null) as stored",
        f"collect_set({STORED}.file) filter (where {accept}) as files",
        *totals,
    ).first()
    return Batch(
        staged,
        staged.filter(accept),
        stats.new,
        stats.stored,
        stats.files,
        stats,
        scratch,
    )


def insert_absent(table: Table, batch: Batch) -> Change:
    """Append the rows whose id is not in the table yet, leaving existing rows unchanged."""
    return Change(_prepare_inserts(table, batch), inserted=batch.new)


def upsert(
    table: Table,
    batch: Batch,
    columns: Sequence[str] | None = None,
    computed: Mapping[str, str] | None = None,
    delete: DataFrame | None = None,
) -> Change:
    """Insert rows with new ids and overwrite `columns` of existing rows, even with nulls.

    By default every column is overwritten except the keys and `loaded_at`. `computed` sets additional
    columns of a matched row from SQL expressions over its stored values. `delete` lists other ids to remove.
    """
    if not batch.stored and delete is None:
        return insert_absent(table, batch)

    spec, computed = table.spec, computed or {}
    if columns is None:
        columns = [
            name
            for name in spec.columns
            if name not in (spec.id, spec.key, LOADED_AT.name, *computed)
        ]
    edits = batch.rows.filter(f"{STORED} is not null").selectExpr(
        spec.id, *columns, f"{STORED}.file as _file", "false as _deleted"
    )
    if delete is not None:
        edits = union_all(
            [
                edits,
                batch.scratch.keep(_find_files_for_ids(table, delete)).withColumn(
                    "_deleted", lit(True)
                ),
            ]
        )

    rewrites, replaced_files = [], []
    for files, group_edits in _group_edits_by_files(edits, batch.scratch):
        existing = table.read_paths(files)
        if delete is not None:
            existing = existing.join(
                group_edits.filter("_deleted").select(spec.id), spec.id, "left_anti"
            )
        rewrites.append(
            apply_updates(
                existing,
                group_edits.filter("not _deleted").drop("_deleted"),
                spec.id,
                computed,
            )
        )
        replaced_files += files
    first_write = [
        rows
        for rows in (*rewrites[:1], _prepare_inserts(table, batch))
        if rows is not None
    ]
    return Change(
        union_all(first_write) if first_write else None,
        replaced_files,
        batch.new,
        batch.stored,
        rewrites[1:],
    )


def delete_ids(table: Table, ids: DataFrame, scratch: Scratch) -> Change:
    """Delete the rows with the given ids by rewriting the files that contain them."""
    groups = _group_edits_by_files(
        scratch.keep(_find_files_for_ids(table, ids)), scratch
    )
    rewrites = [
        table.read_paths(files).join(deletes, table.spec.id, "left_anti")
        for files, deletes in groups
    ]
    return Change(
        rewrites[0] if rewrites else None,
        [file for files, _ in groups for file in files],
        more_rows=rewrites[1:],
    )


def apply_updates(
    rows: DataFrame,
    updates: DataFrame,
    id_column: str,
    computed: Mapping[str, str] | None = None,
) -> DataFrame:
    """Update rows matched by id with the values in `updates`, including nulls, and the `computed` SQL expressions."""
    exprs = {name: f"`_new_{name}`" for name in updates.columns if name != id_column}
    updates = updates.selectExpr(
        f"`{id_column}`",
        "true as _updated",
        *[f"`{name}` as {exprs[name]}" for name in exprs],
    )
    exprs.update(computed or {})
    return rows.join(updates, id_column, "left").selectExpr(
        *[
            (
                f"if(_updated, {exprs[name]}, `{name}`) as `{name}`"
                if name in exprs
                else f"`{name}`"
            )
            for name in rows.columns
        ]
    )


def combine_and_upsert(
    table: Table,
    rows: DataFrame,
    combine: Callable[[DataFrame], DataFrame],
    scratch: Scratch,
    by: str | None = None,
) -> Change:
    """Union `rows` with the stored rows that match on id (or column `by`), apply `combine` and upsert the result.

    Both `rows` and the output of `combine` must be unique by id. If `combine` ignores order and
    duplicates, as "keep the latest" does, the merge is order-independent and idempotent.
    """
    if table.is_empty:
        return Change(rows)
    rows = scratch.keep(rows)
    combined = scratch.keep(
        combine(union_all([get_matching_rows(table, rows, by), rows]))
    )
    return upsert(
        table, stage_batch(table, combined, scratch, ids=combined.select(table.spec.id))
    )


def get_matching_rows(
    table: Table, rows: DataFrame, by: str | None = None
) -> DataFrame:
    """Return the table's rows that match `rows` on id, or on the column `by` if given."""
    join_key = by or table.spec.id
    return filter_by_ids(
        table.read(), join_key, rows.select(join_key), hot=by is not None
    )


def with_surrogate_keys(table: Table, rows: DataFrame, row_count: int) -> DataFrame:
    """If the table uses surrogate keys, assign them in id order, continuing from the highest key issued."""
    spec = table.spec
    return (
        assign_keys(rows, spec.key, [spec.id], table.state.last_key, row_count)
        if spec.key
        else rows
    )


def audit_keys(table: Table, draft: TableState) -> None:
    """Raise if the rows written for a draft contain a duplicate or null id or surrogate key.

    In a versioned table, every written id must have exactly one current version. Rows that the
    draft did not write are not rescanned.
    """
    spec = table.spec
    written = table.rows_added_by(draft)
    if written is not None:
        ids = written.selectExpr(
            spec.id, "is_current" if "is_current" in spec.columns else "true"
        )
        keys = [written.selectExpr(spec.key, "true")] if spec.key else []
        if not all_unique([ids, *keys]):
            raise_on_violations(
                find_uniqueness_violations([ids, *keys]),
                f"{spec.name} would hold a repeated or null key",
            )


def commit_unique(table: Table, change: Change) -> Table:
    """Write, audit and publish a change, raising if it would introduce a duplicate id or key."""
    draft = table.write(change)
    audit_keys(table, draft)
    return table.publish(draft)


def _prepare_inserts(table: Table, batch: Batch) -> DataFrame | None:
    if not batch.new:
        return None
    rows = with_surrogate_keys(table, batch.rows.filter(f"{STORED} is null"), batch.new)
    return batch.derive(rows) if batch.derive else rows


def _find_files_for_ids(table: Table, ids: DataFrame) -> DataFrame:
    """Return the given ids that exist in the table, each with its file path in `_file`."""
    return filter_by_ids(
        table.read().selectExpr(table.spec.id, f"{FILE_PATH_EXPR} as _file"),
        table.spec.id,
        ids,
        hot=False,
    )


def _group_edits_by_files(
    edits: DataFrame, scratch: Scratch
) -> list[tuple[list[str], DataFrame]]:
    """Group edits by their target `_file` and return a (files, edits) pair for each group of files.

    Files with few edits are bin-packed so each group's edits can be broadcast, regardless of table size.
    Files whose edits exceed `EDIT_BYTES_PER_FILE` form a final group, whose join strategy is left to Spark.
    """
    groups = []
    unhinted_files = []
    remaining_bytes = 0
    for file, edit_bytes in sorted(
        edits.groupBy("_file")
        .agg(F.sum(_estimate_row_bytes(edits.drop("_file"))))
        .collect()
    ):
        if edit_bytes > EDIT_BYTES_PER_FILE:
            unhinted_files.append(file)
            continue
        if edit_bytes > remaining_bytes:
            groups.append([])
            remaining_bytes = EDIT_BYTES_PER_WRITE
        groups[-1].append(file)
        remaining_bytes -= edit_bytes
    if unhinted_files:
        groups.append(unhinted_files)

    edits_by_group = [edits.drop("_file")]
    if len(groups) > 1:
        group_lookup = [
            (file, group_id) for group_id, files in enumerate(groups) for file in files
        ]
        group_lookup = broadcast(
            edits.sparkSession.createDataFrame(
                group_lookup, "_file string, file_group int"
            )
        )
        partitioned = scratch.keep(
            edits.join(group_lookup, "_file").drop("_file"), partition_by="file_group"
        )
        edits_by_group = [
            partitioned.filter(f"file_group = {group_id}").drop("file_group")
            for group_id in range(len(groups))
        ]
    return [
        (files, df if files is unhinted_files else broadcast(df))
        for files, df in zip(groups, edits_by_group)
    ]


def _estimate_row_bytes(rows: DataFrame) -> Column:
    """Estimate the size in bytes of each row in a join's hash table."""

    def column_size_expr(name: str, dtype: str) -> str:
        if dtype.startswith(("string", "binary", "array", "map", "struct")):
            return f"16 + coalesce(octet_length(string(`{name}`)), 0)"
        return "24" if dtype.startswith("decimal") else "8"

    return expr(
        " + ".join(
            ["40L", *(column_size_expr(name, dtype) for name, dtype in rows.dtypes)]
        )
    )
