import random
from datetime import date, datetime
from itertools import accumulate

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from starmart.operators.constraints import ConstraintError
from starmart.operators.merge import commit_unique, insert_absent, stage_batch, upsert
from starmart.operators.ordering import assign_keys, with_running_total
from starmart.operators.versions import (
    SOURCE_MODIFIED_AT,
    add_versions,
    audit_validity,
    compact_versions,
    stage_versions,
    versioned_table,
)
from starmart.storage.schema import Partitioning, TableSpec, conform, fields
from starmart.storage.table import Change, Table
from tests.compare import collect_sorted_tuples
from tests.frames import create_dataframe

ITEMS = TableSpec(
    "items",
    fields(key="bigint", id="bigint", shelf="int", a="string", b="string"),
    id="id",
    key="key",
    partitioning=Partitioning("on_shelf", "shelf"),
)
PEOPLE = versioned_table(
    "people", fields(key="bigint", id="bigint", name="string"), id="id", key="key"
)


@pytest.fixture
def merge(spark, scratch):
    def run_merge(table, operation, rows, **options):
        batch = stage_batch(
            table,
            create_dataframe(spark, "id bigint, shelf int, a string, b string", rows),
            scratch,
        )
        change = operation(table, batch, **options)
        commit_unique(table, change)
        return change.inserted, change.updated

    return run_merge


@pytest.fixture
def items(spark, tmp_path):
    return lambda: Table(spark, str(tmp_path), ITEMS)


def test_insert_absent_does_not_modify_existing_rows(items, merge):
    table = items()
    assert merge(table, insert_absent, [(20, 1, "first", None)]) == (1, 0)
    assert merge(
        table, insert_absent, [(20, 2, "second", "x"), (10, 1, "new", None)]
    ) == (1, 0)
    assert merge(table, insert_absent, [(10, 1, "again", None)]) == (0, 0)
    assert collect_sorted_tuples(table.read()) == [
        (1, 20, 1, "first", None),
        (2, 10, 1, "new", None),
    ]


def test_upsert_overwrites_with_nulls_preserves_keys_and_rewrites_only_affected_partitions(
    items, merge
):
    table = items()
    merge(table, upsert, [(1, 1, "a", "b"), (2, 2, "a", "b")])
    unaffected_paths = table.paths(["2"])
    assert merge(table, upsert, [(1, 3, None, "c")]) == (0, 1)
    assert collect_sorted_tuples(table.read()) == [
        (1, 1, 3, None, "c"),
        (2, 2, 2, "a", "b"),
    ]
    assert (table.paths(["1"]), table.paths(["2"]), len(table.paths(["3"]))) == (
        [],
        unaffected_paths,
        1,
    )


def test_update_and_delete_rewrite_only_affected_files_and_are_visible_to_parquet_readers(
    spark, items, merge
):
    table = items().commit(
        Change(
            spark.range(0, 8, 1, 4).selectExpr(
                "id as key", "id", "1 as shelf", "'old' as a"
            )
        )
    )
    original_files = set(table.read().inputFiles())
    merge(
        table,
        upsert,
        [(0, 9, "new", "ignored")],
        columns=["a"],
        delete=create_dataframe(spark, "id bigint", [(7,)]),
    )
    assert (
        len(original_files),
        len(original_files & set(table.read().inputFiles())),
        len(table.superseded_paths()),
    ) == (4, 2, 2)

    parquet_rows = [
        row
        for path in table.paths()
        for row in pq.read_table(f"{table.path}/{path}").to_pylist()
    ]
    assert sorted((row["id"], row["a"]) for row in parquet_rows) == [
        (0, "new"),
        *((id_, "old") for id_ in range(1, 7)),
    ]


@pytest.mark.parametrize("seed", [3, 4])
def test_random_merges_match_in_memory_reference(spark, items, merge, seed):
    rng, table, expected, last_key = random.Random(seed), items(), {}, 0
    merges = [
        (["a"], 0),
        (["a"], 0),
        (["a"], 0),
        (["b"], 0),
        (["b"], 0),
        (["shelf"], 0),
        (["a"], 0),
        (["a"], 3),
    ]
    for columns, num_deletes in merges:
        ids = rng.sample(range(25), 12 + num_deletes)
        rows = [
            (
                id_,
                rng.randrange(4),
                rng.choice([None, "p", "q"]),
                rng.choice([None, "r", "s"]),
            )
            for id_ in ids[:12]
        ]
        delete_df = (
            create_dataframe(spark, "id bigint", zip(ids[12:])) if num_deletes else None
        )
        merge(table, upsert, rows, columns=columns, delete=delete_df)
        for row in sorted(rows):
            values = dict(zip(("id", "shelf", "a", "b"), row))
            if row[0] not in expected:
                last_key += 1
                expected[row[0]] = {"key": last_key} | values
            expected[row[0]].update({name: values[name] for name in columns})
        expected = {id_: row for id_, row in expected.items() if id_ not in ids[12:]}
        assert collect_sorted_tuples(table.read()) == sorted(
            tuple(row.values()) for row in expected.values()
        )


@pytest.mark.parametrize("bad_id", [1, 2, None], ids=["stored", "new", "null"])
def test_duplicate_id_fails_merge_and_leaves_table_unchanged(items, merge, bad_id):
    merge(items(), upsert, [(1, 1, "a", "b")])
    with pytest.raises(ConstraintError):
        merge(
            items(),
            upsert,
            [(bad_id, 1, "x", "x"), (bad_id, 1, "y", "y")],
            columns=["a"],
        )
    assert collect_sorted_tuples(items().read()) == [(1, 1, 1, "a", "b")]


def test_computed_column_is_derived_from_its_current_value(items, merge):
    table = items()
    for a in "xyz":
        merge(
            table,
            upsert,
            [(1, 1, a, "seen")],
            columns=["a"],
            computed={"b": "concat(b, ' again')"},
        )
    assert collect_sorted_tuples(table.read()) == [(1, 1, 1, "z", "seen again again")]


def test_rejects_duplicate_surrogate_key(spark, items):
    with pytest.raises(ConstraintError, match="'key': 7"):
        commit_unique(
            items(),
            Change(
                create_dataframe(
                    spark, "key bigint, id bigint, shelf int", [(7, 1, 1), (7, 2, 1)]
                )
            ),
        )


@pytest.mark.parametrize("flags", [(True, True), (False, False)])
def test_rejects_id_without_exactly_one_current_version(spark, tmp_path, flags):
    versions_df = create_dataframe(
        spark,
        "key bigint, id bigint, is_current boolean",
        [(n, 1, flag) for n, flag in enumerate(flags)],
    )
    with pytest.raises(ConstraintError, match="'id': 1"):
        commit_unique(
            Table(spark, str(tmp_path), PEOPLE),
            Change(conform(versions_df, PEOPLE, datetime(2025, 1, 1))),
        )


@pytest.mark.parametrize("rows_per_range", [10_000, 7])
def test_running_total_accumulates_across_range_partitions(spark, rows_per_range):
    rng = random.Random(4)
    rows = sorted(
        (date.fromordinal(day), rng.randrange(-50, 100))
        for day in rng.sample(range(730_000, 740_000), 200)
    )
    shuffled_df = create_dataframe(
        spark, "day date, amount bigint", rng.sample(rows, len(rows))
    ).repartition(3)
    totals_df = with_running_total(
        shuffled_df, "so_far", col("amount"), ["day"], rows_per_range=rows_per_range
    )
    assert [total for *_, total in collect_sorted_tuples(totals_df)] == list(
        accumulate(amount for _, amount in rows)
    )


@pytest.mark.parametrize("partitions, rows_per_range", [(1, 10_000), (7, 20)])
def test_surrogate_keys_are_consecutive_regardless_of_id_distribution_or_partitioning(
    spark, partitions, rows_per_range
):
    ids = [-(2**63), *range(-5, 300), *range(2**62, 2**62 + 40), 2**63 - 1]
    df = create_dataframe(
        spark, "id bigint", zip(random.Random(1).sample(ids, len(ids)))
    ).repartition(partitions)
    keyed_df = assign_keys(
        df, "key", ["id"], after=2**40, rows_per_range=rows_per_range
    )
    assert collect_sorted_tuples(keyed_df) == [
        (id_, 2**40 + n) for n, id_ in enumerate(ids, start=1)
    ]


def test_scd2_ignores_replayed_stale_and_null_timestamp_changes(
    spark, scratch, tmp_path
):
    table = Table(spark, str(tmp_path), PEOPLE)

    def apply_changes(month, *changes):
        changes_df = create_dataframe(
            spark,
            f"id bigint, name string, {SOURCE_MODIFIED_AT} timestamp_ntz",
            changes,
        )
        batch = stage_versions(
            table, conform(changes_df, PEOPLE, datetime(2025, month, 1)), scratch
        )
        commit_unique(table, add_versions(table, batch, date(2025, month, 1)))

    early, middle, late = (datetime(2024, 1, day) for day in (1, 2, 3))
    apply_changes(1, (1, "a", early), (2, "b", middle), (3, "c", None))
    apply_changes(2, (1, "a", middle), (2, "older", early))
    apply_changes(3, (1, "a", middle))
    closed_paths = table.paths(["closed"])
    apply_changes(4, (1, None, late))
    assert collect_sorted_tuples(
        table.read(),
        "key",
        "id",
        "version",
        "name",
        "valid_from",
        "valid_to",
        "is_current",
    ) == [
        (1, 1, 1, "a", date(2025, 1, 1), date(2025, 2, 1), False),
        (2, 2, 1, "b", date(2025, 1, 1), None, True),
        (3, 1, 2, "a", date(2025, 2, 1), date(2025, 4, 1), False),
        (4, 1, 3, None, date(2025, 4, 1), None, True),
    ]
    assert table.paths(["closed"])[:1] == closed_paths


def test_compaction_merges_only_consecutive_identical_versions(spark):
    names = ["a", "a", None, None, None, "a"]
    rows = [(1, date(2025, 1, day), name) for day, name in enumerate(names, start=1)]
    compacted_df = compact_versions(
        create_dataframe(spark, "id int, valid_from date, name string", rows * 2),
        "id",
        ["name"],
    )
    assert collect_sorted_tuples(compacted_df.drop("id")) == [
        (date(2025, 1, 1), date(2025, 1, 3), False, "a", 2),
        (date(2025, 1, 3), date(2025, 1, 6), False, None, 3),
        (date(2025, 1, 6), None, True, "a", 1),
    ]


def test_validity_audit_detects_overlaps_and_invalid_current_flags(spark):
    def make_date(day):
        return day and date(2025, 1, day)

    versions = {
        "adjacent": [(1, 5, False), (5, None, True)],
        "empty span inside another": [(1, None, True), (7, 3, False), (4, 4, False)],
        "open start": [(None, 5, False), (4, None, True)],
        "two current": [(1, None, True), (2, None, True)],
        "none current": [(1, 2, False)],
    }
    rows = [
        (name, make_date(start), make_date(end), is_current)
        for name, intervals in versions.items()
        for start, end, is_current in intervals
    ]
    history_df = create_dataframe(
        spark, "id string, valid_from date, valid_to date, is_current boolean", rows
    )
    assert collect_sorted_tuples(audit_validity(history_df, "id")) == [(5, 10, 3, 2, 2)]
