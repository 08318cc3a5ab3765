"""Running totals and consecutive keys over a whole table, without a single-partition sort."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, unix_date

ROWS_PER_RANGE = 20_000
MAX_RANGES = 10_000
_SAMPLES_PER_RANGE = 100


def with_running_total(
    rows: DataFrame,
    output_column: str,
    amount: Column,
    order_by: Sequence[str],
    row_count: int | None = None,
    rows_per_range: int = ROWS_PER_RANGE,
) -> DataFrame:
    """Set `output_column` to the inclusive cumulative sum of `amount`, which must not be null.

    The `order_by` columns must uniquely identify a row, and the first must be a high-cardinality number or date.
    Its quantiles partition the rows into ranges of similar size; each range is summed independently and
    offset by the total of the preceding ranges. `rows` is scanned more than once and should be cheap to read.
    """
    row_count = rows.count() if row_count is None else row_count
    num_ranges = min(math.ceil(row_count / rows_per_range), MAX_RANGES)
    running_window = Window.orderBy(*order_by).rowsBetween(Window.unboundedPreceding, 0)
    if num_ranges <= 1:
        return rows.withColumn(output_column, F.sum(amount).over(running_window))

    bucketed = with_range_bucket(rows, order_by[0], num_ranges, row_count)
    offsets = (
        bucketed.groupBy("_range")
        .agg(F.sum(amount).alias("_total"))
        .select(
            "_range",
            (F.sum("_total").over(Window.orderBy("_range")) - col("_total")).alias(
                "_offset"
            ),
        )
    )
    # Safe to broadcast: there are at most MAX_RANGES offsets.
    return (
        bucketed.join(broadcast(offsets), "_range")
        .withColumn(
            output_column,
            col("_offset") + F.sum(amount).over(running_window.partitionBy("_range")),
        )
        .drop("_range", "_offset")
    )


def assign_keys(
    rows: DataFrame,
    key_column: str,
    order_by: Sequence[str],
    after: int = 0,
    row_count: int | None = None,
    rows_per_range: int = ROWS_PER_RANGE,
) -> DataFrame:
    """Set `key_column` to after + 1, after + 2, ... in ascending order of `order_by`.

    The keys are deterministic and independent of partitioning, so a retried task produces the same keys.
    """
    numbered = with_running_total(
        rows, key_column, lit(1), order_by, row_count, rows_per_range
    )
    return numbered.withColumn(key_column, col(key_column) + after)


def with_range_bucket(
    rows: DataFrame, column: str, num_ranges: int, row_count: int
) -> DataFrame:
    """Add a `_range` quantile bucket. Boundaries come from a bounded sample and affect only how even the buckets are."""
    position = unix_date(column) if dict(rows.dtypes)[column] == "date" else col(column)
    with_position = rows.withColumn("_position", position.cast("double"))
    sample = with_position.sample(
        fraction=min(1.0, _SAMPLES_PER_RANGE * num_ranges / row_count), seed=0
    )
    quantiles = sample.approxQuantile(
        "_position", [n / num_ranges for n in range(1, num_ranges)], 0.25 / num_ranges
    )
    splits = [-math.inf, *sorted(set(quantiles)), math.inf]
    return (
        Bucketizer(splits=splits, inputCol="_position", outputCol="_range")
        .transform(with_position)
        .drop("_position")
    )
