"""Shuffle volume for a small batch scales with the batch size, not the stored table size."""

from datetime import datetime

import pytest
from pyspark.sql import DataFrameWriter

from starmart.plans import loads
from starmart.plans.refresh import refresh
from starmart.reports.summary import refresh_monthly_summary
from starmart.sources.source import parquet_source
from starmart.streaming import matching, revenue, sales
from starmart.streaming.feed import ChangeFeed
from tests.extracts import (
    ExtractArchive,
    make_customer,
    make_order_line,
    order,
    product,
)

NUM_ORDERS = 20_000
FIRST = datetime(2025, 1, 10)
SECOND = datetime(2025, 2, 10)


@pytest.fixture
def archive(tmp_path, configure):
    # High enough to broadcast a batch, but too low for even one column of a stored table.
    configure({"spark.sql.autoBroadcastJoinThreshold": "24k"})
    streamed_tables = ["salesorderdetail", "salesorderheader"]
    archive = ExtractArchive(
        tmp_path / "extracts",
        {"product": [product()], "salescustomer": [make_customer()]},
        streamed_tables,
    )
    order_ids = [i * 0x9E3779B97F4A7C15 % 2**62 for i in range(NUM_ORDERS)]
    archive.deliver(
        "salesorderheader",
        [
            order(order_id, orderdate=f"2024-{order_id % 12 + 1:02}-01")
            for order_id in order_ids
        ],
    )
    archive.deliver(
        "salesorderdetail",
        [make_order_line(order_id, order_id) for order_id in order_ids],
    )
    return archive


def deliver_small_batch(archive):
    archive.deliver(
        "salesorderheader", [order(7, day="2025-02-02", orderdate="2024-12-03")]
    )
    archive.deliver(
        "salesorderdetail",
        [
            make_order_line(7, 7, day="2025-02-02"),
            make_order_line(0, 0, day="2025-02-02", orderqty=5),
        ],
    )


def get_shuffle_row_counts(plan):
    """Yield the number of rows written by each shuffle in an executed plan."""
    node_type = plan.getClass().getSimpleName()
    if node_type == "ShuffleExchangeExec":
        yield plan.metrics().apply("shuffleRecordsWritten").value()
    if node_type == "AdaptiveSparkPlanExec" or node_type.endswith("QueryStageExec"):
        yield from get_shuffle_row_counts(
            plan.plan() if node_type.endswith("QueryStageExec") else plan.executedPlan()
        )
    for child_index in range(plan.children().size()):
        yield from get_shuffle_row_counts(plan.children().apply(child_index))


@pytest.fixture
def largest_shuffle(monkeypatch):
    """Return a function that runs a job and reports the row count of its largest shuffle.

    Each DataFrame written to Parquet is executed an extra time to collect shuffle metrics.
    """

    def measure(job):
        row_counts = []
        original_write = DataFrameWriter.parquet

        def write_with_metrics(writer, *args, **kwargs):
            query_execution = writer._df.select("*")._jdf.queryExecution()
            query_execution.toRdd().count()
            row_counts.extend(get_shuffle_row_counts(query_execution.executedPlan()))
            original_write(writer, *args, **kwargs)

        with monkeypatch.context() as patch:
            patch.setattr(DataFrameWriter, "parquet", write_with_metrics)
            job()
        return max(row_counts)

    return measure


@pytest.mark.parametrize(
    "job",
    [revenue.follow_monthly_revenue, matching.match_order_lines, sales.catch_up_sales],
)
def test_streaming_job_does_not_shuffle_stored_tables(
    spark, archive, tmp_path, largest_shuffle, job
):
    job(ChangeFeed(spark, archive.folder), str(tmp_path / "tables"))
    deliver_small_batch(archive)
    assert (
        largest_shuffle(
            lambda: job(ChangeFeed(spark, archive.folder), str(tmp_path / "tables"))
        )
        < NUM_ORDERS / 20
    )


def test_incremental_calendar_and_summary_refreshes_do_not_shuffle_history(
    spark, archive, tmp_path, largest_shuffle
):
    location = str(tmp_path / "warehouse")
    warehouse = refresh(parquet_source(spark, archive.folder), location, FIRST)
    assert largest_shuffle(lambda: refresh_monthly_summary(warehouse)) == NUM_ORDERS

    deliver_small_batch(archive)
    source = parquet_source(spark, archive.folder)
    assert (
        largest_shuffle(lambda: refresh(source, location, SECOND, [loads.CALENDAR]))
        < NUM_ORDERS / 20
    )
    refresh(source, location, SECOND)
    assert largest_shuffle(lambda: refresh_monthly_summary(warehouse)) < NUM_ORDERS / 20
