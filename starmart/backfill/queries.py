"""Predefined backfills that each load a directory of extracts into a new warehouse in scratch space."""

from pyspark.sql import DataFrame, SparkSession
from starmart.plans import facts
from starmart.plans.replay import create_empty_warehouse
from starmart.sources.source import parquet_source
