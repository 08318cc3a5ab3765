from datetime import datetime
from decimal import Decimal
from pathlib import Path
from types import SimpleNamespace

import pytest

from starmart.storage.files import ConcurrentWriteError
from starmart.storage.schema import (
    RUN_TIME,
    Field,
    Partitioning,
    TableSpec,
    conform,
    fields,
)
from starmart.storage.scratch import Scratch
from starmart.storage.table import Change, Table
from tests.compare import collect_sorted_tuples
from tests.frames import create_dataframe

NUMBERS = TableSpec(
    "numbers",
    fields(id="bigint"),
    id="id",
    partitioning=Partitioning("parity", "id % 2"),
)


@pytest.fixture
def location(tmp_path):
    return str(tmp_path / "odd [name] {1}")


def test_create_initializes_empty_table_and_preserves_existing_rows(spark, location):
    table = Table(spark, location, NUMBERS).create()
    assert (table.read().dtypes, table.read().count()) == ([("id", "bigint")], 0)
    table.commit(Change(spark.range(3)))
    assert Table(spark, location, NUMBERS).create().read().count() == 3


def test_partition_overwrite_does_not_affect_other_partitions_or_existing_readers(
    spark, location
):
    table = Table(spark, location, NUMBERS).commit(Change(spark.range(4)))
    snapshot_df = table.read()
    even_paths = table.paths(["0"])
    odd_paths = table.paths(["1"])
    table.commit(Change(spark.range(7, 8), replaces=odd_paths))
    assert collect_sorted_tuples(table.read()) == [(0,), (2,), (7,)]
    assert snapshot_df.count() == 4
    assert (table.paths(["0"]), table.superseded_paths()) == (
        even_paths,
        [f"{table.path}/{path}" for path in odd_paths],
    )


def test_failed_or_unpublished_writes_are_not_visible_to_readers(spark, location):
    table = Table(spark, location, NUMBERS).commit(Change(spark.range(2)))
    table.write(Change(spark.range(5, 9)))
    with pytest.raises(Exception, match="broken task"):
        table.replace(
            spark.range(0, 100, 1, 4).selectExpr(
                "if(id = 99, raise_error('broken task'), id) as id"
            )
        )
    assert collect_sorted_tuples(Table(spark, location, NUMBERS).read()) == [(0,), (1,)]


def test_stale_writer_raises_concurrent_write_error(spark, location):
    first_writer = Table(spark, location, NUMBERS)
    second_writer = Table(spark, location, NUMBERS)
    first_writer.commit(Change(spark.range(1)))
    with pytest.raises(ConcurrentWriteError):
        second_writer.commit(Change(spark.range(1, 2)))


def test_table_rejects_schema_mismatch(spark, location):
    Table(spark, location, NUMBERS).create()
    with pytest.raises(ValueError, match="not the declared"):
        Table(spark, location, TableSpec("numbers", fields(id="string")))


def test_conform_fills_omitted_columns_but_keeps_supplied_nulls(spark):
    spec = TableSpec(
        "t",
        (
            Field("rate", "decimal(5,4)", default="0"),
            Field("active", "boolean", default="true"),
            Field("at", "timestamp_ntz", default=RUN_TIME),
        ),
    )
    input_df = create_dataframe(
        spark,
        "rate decimal(19,4), other int",
        [(None, 1), (Decimal(12), 1), (Decimal("0.5"), 1)],
    )
    dst_gap_timestamp = datetime(2024, 9, 29, 2, 30, 0, 7)
    expected = [
        (rate, True, dst_gap_timestamp) for rate in (None, None, Decimal("0.5"))
    ]
    assert collect_sorted_tuples(conform(input_df, spec, dst_gap_timestamp)) == expected


def test_scratch_dir_cleans_up_only_its_own_directory(spark):
    other_scratch_df = Scratch(spark).keep(spark.range(3))
    with Scratch(spark) as scratch:
        scratch_file = Path(
            scratch.keep(spark.range(1)).inputFiles()[0].removeprefix("file://")
        )
        assert scratch_file.exists()
    assert not scratch_file.exists()
    assert other_scratch_df.count() == 3


def test_scratch_dir_uses_configured_checkpoint_dir_on_cluster():
    def make_cluster_session(conf):
        spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        return SimpleNamespace(conf=conf, sparkContext=spark_context)

    configured_session = make_cluster_session(
        {"spark.checkpoint.dir": "hdfs:///shared/"}
    )
    assert Scratch(configured_session).folder().startswith("hdfs:///shared/starmart-")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        Scratch(make_cluster_session({}))
