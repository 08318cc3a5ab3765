"""Starmart: an incrementally loaded sales warehouse on Spark, with reports and audits."""

__version__ = "0.2.0"
