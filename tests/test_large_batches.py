"""Tests that full-table jobs minimize shuffled rows and columns and keep task size bounded as tables grow."""

import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from starmart import session
from starmart.operators import merge
from starmart.operators.constraints import find_duplicate_keys
from starmart.plans import model
from starmart.plans.replay import create_empty_warehouse, replay
from starmart.plans.source_star import SourceStar
from starmart.reports.publishing import export_wide_sales, run_reports
from starmart.schedule import LAST_RUN, REPORT_DAY
from starmart.storage.schema import TableSpec, fields
from starmart.storage.table import Change, Table
from starmart.streaming.feed import ChangeFeed
from starmart.streaming.sales import catch_up_sales
from tests.compare import collect_sorted_tuples
from tests.extracts import (
    ExtractArchive,
    make_customer,
    make_order_line,
    order,
    product,
)
from tests.frames import create_dataframe

NOTES = TableSpec(
    "notes", fields(id="bigint", text="string", untouched="bigint"), id="id"
)
MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"


@pytest.fixture
def spark(spark):
    """Return a new session isolated from configuration set by other tests."""
    return spark.newSession()


@pytest.fixture
def shuffled_columns(configure, monkeypatch):
    """Record the column names of each shuffle in a test's Parquet writes, with automatic broadcast joins disabled."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.debug.maxToStringFields": "100",
        }
    )
    shuffles = []
    original_write = DataFrameWriter.parquet

    def write_spy(writer, *args, **kwargs):
        plan = writer._spark._jvm.PythonSQLUtils.explainString(
            writer._df._jdf.queryExecution(), "formatted"
        )
        shuffles.extend(
            set(re.findall(r"(\w+)#", inputs))
            for inputs in re.findall(r"\) Exchange\nInput (.*)", plan)
        )
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", write_spy)
    return shuffles


@pytest.fixture
def split_sizes(spark, monkeypatch):
    """Record the maxPartitionBytes values in effect during a test's Parquet writes."""
    sizes = set()
    original_write = DataFrameWriter.parquet

    def write_spy(writer, *args, **kwargs):
        sizes.add(spark.conf.get(MAX_PARTITION_BYTES_KEY))
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", write_spy)
    return sizes


@pytest.fixture
def notes(spark, tmp_path):
    """Create a table of 60 rows, stored as six files of 10 rows each."""
    df = spark.range(0, 60, 1, 6).selectExpr("id", "'old' as text", "-id as untouched")
    return Table(spark, str(tmp_path), NOTES).commit(Change(df))


@pytest.fixture
def one_sale(source_of):
    return source_of(
        product=[product()],
        salescustomer=[make_customer()],
        salesorderheader=[order(1)],
        salesorderdetail=[make_order_line(1, 1)],
    )


def test_upsert_does_not_shuffle_existing_rows(spark, notes, scratch, shuffled_columns):
    batch = merge.stage_batch(
        notes, spark.range(0, 60, 10).selectExpr("id", "'new' as text"), scratch
    )
    merge.commit_unique(
        notes, merge.upsert(notes, batch, ["text"], delete=spark.range(59, 70))
    )
    assert collect_sorted_tuples(notes.read()) == [
        (id_, "old" if id_ % 10 else "new", -id_) for id_ in range(59)
    ]
    assert shuffled_columns and not any(
        "untouched" in columns for columns in shuffled_columns
    )


def test_upsert_over_broadcast_limit_is_written_in_chunks_with_single_commit(
    spark, notes, scratch, monkeypatch
):
    monkeypatch.setattr(merge, "EDIT_BYTES_PER_WRITE", 200)
    monkeypatch.setattr(merge, "EDIT_BYTES_PER_FILE", 200)
    texts = {1: "new", 11: None, 21: "long" * 100, 31: "new", 60: "added"}
    batch = merge.stage_batch(
        notes,
        create_dataframe(spark, "id bigint, text string", list(texts.items())),
        scratch,
    )
    change = merge.upsert(notes, batch, ["text"], delete=spark.range(39, 42))
    revision = notes.revision
    merge.commit_unique(notes, change)
    assert (len(change.more_rows), len(change.replaces), notes.revision) == (
        3,
        5,
        revision + 1,
    )
    retained_rows = [
        (id_, texts.get(id_, "old"), -id_)
        for id_ in range(60)
        if id_ not in range(39, 42)
    ]
    assert collect_sorted_tuples(notes.read()) == [*retained_rows, (60, "added", None)]


def test_fact_table_files_use_zstd_compression(spark, tmp_path):
    sale_df = spark.sql(
        "select 1L as line_id, date'2025-01-01' as order_date, null as loaded_at, null as updated_at"
    )
    files = (
        Table(spark, str(tmp_path), model.FACT_SALES)
        .commit(Change(sale_df))
        .read()
        .inputFiles()
    )
    assert {
        pq.read_metadata(file).row_group(0).column(0).compression for file in files
    } == {"ZSTD"}


def test_load_shuffles_order_lines_without_measures_and_joins_headers_last(
    one_sale, shuffled_columns
):
    warehouse = replay(one_sale, run_times=[LAST_RUN])
    assert warehouse.read(model.FACT_SALES).filter("profit is not null").count() == 1
    assert not any(
        "profit" in columns or {"product_id", "subtotal"} <= columns
        for columns in shuffled_columns
    )


def test_load_uses_small_input_splits_and_restores_session_config(
    spark, one_sale, split_sizes
):
    original_conf = spark.conf.getAll
    replay(one_sale, run_times=[LAST_RUN])
    assert split_sizes == {"16m"} and spark.conf.getAll == original_conf


def test_bounded_tasks_scales_partitions_with_row_count_and_preserves_caller_config(
    spark,
):
    spark.conf.set(MAX_PARTITION_BYTES_KEY, "1g")
    original_conf = spark.conf.getAll
    with pytest.raises(InterruptedError), session.bounded_tasks(
        spark, 5000 * session.ROWS_PER_TASK
    ):
        assert (
            spark.conf.get("spark.sql.adaptive.coalescePartitions.initialPartitionNum")
            == "5000"
        )
        assert spark.conf.get(MAX_PARTITION_BYTES_KEY) == "1g"
        raise InterruptedError
    assert spark.conf.getAll == original_conf


def test_reports_use_small_input_splits(spark, scratch, split_sizes):
    run_reports(create_empty_warehouse(spark), scratch.folder(), REPORT_DAY)
    assert split_sizes == {"16m"}


def test_delete_does_not_shuffle_retained_rows(spark, notes, scratch, shuffled_columns):
    notes.commit(merge.delete_ids(notes, spark.range(0, 100, 7), scratch))
    notes.commit(merge.delete_ids(notes, spark.range(100, 105), scratch))
    assert collect_sorted_tuples(notes.read()) == [
        (id_, "old", -id_) for id_ in range(60) if id_ % 7
    ]
    assert shuffled_columns and not any(
        "untouched" in columns for columns in shuffled_columns
    )


def test_catch_up_resolves_keys_before_computing_measures(
    spark, tmp_path, shuffled_columns, split_sizes
):
    static_tables = {
        "product": [product()],
        "salescustomer": [make_customer()],
        "salesorderheader": [order(1)],
    }
    archive = ExtractArchive(tmp_path / "extracts", static_tables, ["salesorderdetail"])
    archive.deliver("salesorderdetail", [make_order_line(1, 1)])
    assert (
        catch_up_sales(
            ChangeFeed(spark, archive.folder), str(tmp_path / "tables")
        ).count()
        == 1
    )
    assert not any(
        {"freight", "customer_id"} <= columns for columns in shuffled_columns
    )
    assert split_sizes == {"16m"}


def test_find_duplicate_keys_bounds_partition_size(spark, monkeypatch):
    monkeypatch.setattr(session, "ROWS_PER_TASK", 300)
    df = spark.range(0, 9000, 1, 4).selectExpr("id % 3000 as key", "id div 6000 as day")
    duplicates_df = find_duplicate_keys(df, ["key"])
    assert collect_sorted_tuples(duplicates_df) == [(key, 3, 2) for key in range(3000)]
    assert (
        duplicates_df.groupBy(spark_partition_id())
        .count()
        .agg(F.max("count"))
        .first()[0]
        < 200
    )


def test_wide_export_uses_small_input_splits(one_sale, scratch, split_sizes):
    assert export_wide_sales(SourceStar(one_sale), scratch.folder()).count() == 1
    assert split_sizes == {"16m"}
