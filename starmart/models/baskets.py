"""Market basket analysis of subcategories that are purchased together."""

import math
from fractions import Fraction

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_join, col, collect_set, size, sort_array

from starmart.storage.scratch import Scratch

_ITEMSET_SCHEMA = "itemset string, set_size int, orders bigint, support double"


def frequent_itemsets(
    sales: DataFrame, item_col: str, min_support: Fraction = Fraction(1, 100)
) -> DataFrame:
    """Return every set of `item_col` values that appears in at least `min_support` of the non-empty baskets.

    Each order's basket is collected into one row, so `item_col` should be a low-cardinality column
    such as the subcategory, which bounds the basket size regardless of the number of order lines.
    """
    spark = sales.sparkSession
    baskets = Scratch(spark).keep(
        sales.dropna(subset=[item_col])
        .groupBy("order_id")
        .agg(collect_set(item_col).alias("items"))
        .select("items")
    )
    basket_count = baskets.count()
    if not basket_count:
        return spark.createDataFrame([], _ITEMSET_SCHEMA)

    # FP-growth computes ceil(support * baskets) in floating point, so subtract 0.5 to avoid rounding errors.
    min_count = math.ceil(min_support * basket_count)
    itemsets = (
        FPGrowth(minSupport=(min_count - 0.5) / basket_count).fit(baskets).freqItemsets
    )
    return itemsets.select(
        array_join(sort_array("items").cast("array<string>"), ",").alias("itemset"),
        size("items").alias("set_size"),
        col("freq").alias("orders"),
        (col("freq") / basket_count).alias("support"),
    )
