"""Predefined source jobs over a directory of extracts."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from starmart.operators.joins import lookup_join
from starmart.sources.source import parquet_source
from starmart.storage.scratch import Scratch
