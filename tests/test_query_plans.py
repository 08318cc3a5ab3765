"""Tests for the physical plan properties that let the jobs scale to large, skewed data."""

import re
from datetime import timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, spark_partition_id

from starmart.audits import queries as audits
from starmart.operators.components import connected_components
from starmart.operators.joins import lookup_join, optional_lookup, salted_lookup
from starmart.operators.marks import is_after_watermark
from starmart.operators.merge import get_matching_rows
from starmart.operators.temporal import get_latest_rows
from starmart.plans import facts, model
from starmart.plans import queries as plans
from starmart.reports import queries as reports
from starmart.schedule import FIRST_RUN, LAST_RUN
from starmart.sources.changes import changed_since
from starmart.sources.source import parquet_source, table_path
from tests.compare import assert_same_rows, collect_row_counts

NO_BROADCASTS = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("key", ["k", "date_from_unix_date(int(k))", "string(k)"])
def test_aqe_splits_skewed_join_between_aggregations_on_join_key(
    spark, configure, plan_of, key
):
    configure(
        NO_BROADCASTS
        | {
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    skewed_df = spark.range(0, 60_000, 1, 8).selectExpr(
        "if(id % 3 = 0, 0, id % 1000) as k", "xxhash64(id) as value"
    )
    history_df = spark.range(2000).selectExpr("id % 1000 as k", "id as day")
    skewed_df, history_df = (
        df.withColumn("k", expr(key)) for df in (skewed_df, history_df)
    )

    result_df = (
        lookup_join(skewed_df, get_latest_rows(history_df, ["k"], "day"), "k")
        .groupBy("k")
        .agg(F.max("value"), F.max("day"))
    )
    assert len(result_df.collect()) == 1000
    assert "skew=true" in plan_of(result_df)


@pytest.mark.parametrize(
    "join, hot_key", [(optional_lookup, "null"), (salted_lookup, "0")]
)
def test_null_or_hot_key_is_spread_across_partitions_without_aqe(
    spark, configure, join, hot_key
):
    configure(NO_BROADCASTS | {"spark.sql.adaptive.enabled": "false"})
    skewed_df = spark.range(90_000).selectExpr(
        f"if(id % 3 = 0, id % 1000, {hot_key}) as k", "id"
    )
    joined_df = join(
        skewed_df,
        spark.range(1000).selectExpr("id as k", "-id as value"),
        "k",
        spread_by="id",
    )
    partition_sizes_df = (
        joined_df.where("value <=> -k").groupBy(spark_partition_id()).count()
    )
    max_partition_rows, total_rows = partition_sizes_df.agg(
        F.max("count"), F.sum("count")
    ).first()
    assert total_rows == 90_000 and max_partition_rows < total_rows / 4


def test_composite_key_is_salted_using_counts_from_another_table(spark, configure):
    configure(NO_BROADCASTS | {"spark.sql.adaptive.enabled": "false"})
    keys_df = spark.range(45_000).selectExpr("if(id % 3 = 0, id % 1000, 0) as k", "id")
    skewed_df = keys_df.selectExpr("*", "explode(array(0, 1, 2)) as part")
    lookup_df = spark.range(2000).selectExpr(
        "id div 2 as k", "int(id % 2) as part", "id as value"
    )
    joined_df = salted_lookup(
        skewed_df, lookup_df, ["k", "part"], spread_by="id", counted=keys_df
    )
    partition_sizes_df = (
        joined_df.where("value = 2 * k + part").groupBy(spark_partition_id()).count()
    )
    max_partition_rows, total_rows = partition_sizes_df.agg(
        F.max("count"), F.sum("count")
    ).first()
    assert (
        total_rows == joined_df.count() == 90_000
        and max_partition_rows < total_rows / 4
    )


def test_connected_components_handles_high_degree_node(spark, scratch):
    edges_df = spark.range(1, 6000).selectExpr("id", "if(id < 5000, 2500, id - id % 2)")
    roots_df = connected_components(edges_df, scratch)
    expected = {(node, 1) for node in range(2, 5000)} | {
        (node, node - 1) for node in range(5001, 6000, 2)
    }
    assert collect_row_counts(roots_df) == dict.fromkeys(expected, 1)


def test_existing_facts_are_matched_with_plain_equi_join(loaded_once, plan_of):
    table = loaded_once.table(model.FACT_SALES)
    assert "~" not in plan_of(get_matching_rows(table, table.read().limit(3)))


def test_year_filter_prunes_partitions_and_files_are_sorted_by_date(
    spark, loaded_once, plan_of
):
    loaded_once.create_views()
    single_year_df = spark.sql(
        "select distinct year(order_date) from fact_sales where order_year = 2024"
    )
    assert re.search(
        r"PartitionFilters: .*order_year#\d+ = 2024", plan_of(single_year_df)
    )
    assert collect_row_counts(single_year_df) == {(2024,): 1}
    for file in loaded_once.read(model.FACT_SALES).inputFiles():
        order_dates = pq.read_table(file)["order_date"].to_pylist()
        assert order_dates == sorted(order_dates)


def test_deduplication_partially_aggregates_before_shuffle(
    spark, sample_folder, plan_of
):
    plan = plan_of(parquet_source(spark, sample_folder).latest("salesorderdetail"))
    assert "partial_max_by" in plan and "Window" not in plan


def test_watermark_filter_is_pushed_down_to_scan(spark, sample_folder, plan_of):
    plan = plan_of(
        changed_since(
            parquet_source(spark, sample_folder), "salesorderdetail", FIRST_RUN
        )
    )
    assert "GreaterThan(modifieddate,2025-05-01T00:00)" in plan


def test_as_of_read_prunes_extract_date_partitions(
    spark, awkward_folder, tmp_path, plan_of
):
    unpartitioned_source = parquet_source(spark, awkward_folder)
    unpartitioned_source.rows("store").write.partitionBy("extractdate").parquet(
        table_path(tmp_path, "store")
    )
    snapshot_df = (
        parquet_source(spark, str(tmp_path)).seen_on(FIRST_RUN.date()).latest("store")
    )
    assert re.search(r"PartitionFilters: .*<= 2025-05-01", plan_of(snapshot_df))
    assert_same_rows(
        collect_row_counts(snapshot_df),
        collect_row_counts(
            unpartitioned_source.seen_on(FIRST_RUN.date()).latest("store")
        ),
    )


def test_small_change_set_is_detected_without_shuffling_order_lines(
    spark, larger_folder, scratch, configure, plan_of
):
    # High enough to broadcast one day's changed IDs, but not the ID column of any order table.
    configure({"spark.sql.autoBroadcastJoinThreshold": "16k"})
    source = parquet_source(spark, larger_folder)
    watermark = LAST_RUN - timedelta(days=1)
    candidate_ids_df = facts.LINE_SCOPE.suspects(
        source, is_after_watermark("modifieddate", watermark), scratch
    )
    candidates_df = facts.LINE_SCOPE.since(source, watermark, scratch).source.rows(
        "salesorderdetail"
    )
    assert "hashpartitioning" not in plan_of(candidate_ids_df) + plan_of(candidates_df)
    assert 0 < candidates_df.count() < source.rows("salesorderdetail").count() / 10


def test_large_change_set_applies_bloom_filter_before_shuffle(
    spark, sample_folder, scratch, configure, plan_of
):
    configure(
        NO_BROADCASTS
        | {
            "spark.sql.optimizer.runtime.bloomFilter.applicationSideScanSizeThreshold": "1k"
        }
    )
    candidates = facts.LINE_SCOPE.since(
        parquet_source(spark, sample_folder), FIRST_RUN, scratch
    )
    assert "might_contain" in plan_of(candidates.source.rows("salesorderdetail"))


def test_sales_cube_does_not_expand_order_level_rows(spark, sample_folder, plan_of):
    (expand_input,) = re.findall(
        r"Expand\nInput .*", plan_of(reports.sales_cube(spark, sample_folder))
    )
    assert "order_id" not in expand_input


def test_reports_prune_unused_tables_and_columns(spark, sample_folder, plan_of):
    read_schemas = " ".join(
        re.findall(
            r"ReadSchema: .*", plan_of(reports.kpi_customer_rfm(spark, sample_folder))
        )
    )
    assert not re.search(
        "emailaddress|postalcode|standardcost|freight|modifieddate", read_schemas
    )


def test_top_products_applies_window_group_limit_before_shuffle(
    spark, sample_folder, plan_of
):
    assert re.search(
        r"row_number\(\), 11, Partial",
        plan_of(reports.top_products_by_territory(spark, sample_folder)),
    )


@pytest.mark.parametrize(
    "query",
    [
        reports.kpi_monthly_revenue,
        reports.kpi_top_products,
        reports.kpi_quota_attainment,
        reports.kpi_territory_share,
        reports.kpi_customer_rfm,
        reports.sales_cube,
        reports.daily_sales,
        plans.fact_allocation,
        audits.check_columns,
        audits.check_references,
        audits.margin_at_order_cost,
    ],
)
def test_no_cross_joins_python_udfs_or_forced_broadcasts(
    spark, sample_folder, configure, plan_of, query
):
    configure(NO_BROADCASTS)
    assert not re.search(
        "Cartesian|Broadcast|EvalPython|InPandas", plan_of(query(spark, sample_folder))
    )
