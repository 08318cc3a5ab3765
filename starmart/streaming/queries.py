"""Streaming job entry points. Each loads all available extracts into new tables in a scratch directory."""

from pyspark.sql import DataFrame, SparkSession

from starmart.schedule import LAST_RUN
from starmart.storage.scratch import Scratch
from starmart.streaming import matching, monitor, price_history, revenue, sales
from starmart.streaming.feed import ChangeFeed


def fact_catch_up(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the sales facts after processing all available order lines."""
    return sales.catch_up_sales(
        ChangeFeed(spark, sf_dir), Scratch(spark).folder(), LAST_RUN
    )


def stream_monthly_revenue(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return monthly orders, revenue and average ticket, updated incrementally from new and corrected lines."""
    return revenue.follow_monthly_revenue(
        ChangeFeed(spark, sf_dir), Scratch(spark).folder()
    )


def stream_order_line_match(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return all streamed order lines, left-joined to the headers received so far."""
    return matching.match_order_lines(
        ChangeFeed(spark, sf_dir), Scratch(spark).folder()
    )


def stream_product_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each product's price and cost history by event time, including late-arriving changes."""
    return price_history.follow_price_history(
        ChangeFeed(spark, sf_dir), Scratch(spark).folder()
    )


def stream_extract_monitor(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return order-line volume, duplicate, missing-timestamp and late-arrival metrics per extract date."""
    return monitor.monitor_feed(ChangeFeed(spark, sf_dir), Scratch(spark).folder())
