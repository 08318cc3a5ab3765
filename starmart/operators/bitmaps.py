"""Id sets encoded as 64-bit bitmap blocks, which shuffle far less data than one row per id."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    col,
    expr,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

BIT = "_bit"
MIGHT_MATCH = "_maybe_listed"

# The false positive rate is about 1 in 16, and rises once the bitmap reaches its cap of about a million rows.
SLOTS_PER_ID = 16
MAX_SLOTS = 2**26


def to_bitmap_blocks(rows: DataFrame, id_col: str) -> DataFrame:
    """Replace each id with the index of its 64-id block and add its bitmask as `BIT`. Both are null for a null id.

    If the column is not a bigint, each id gets its own block.
    """
    if dict(rows.dtypes)[id_col] != "bigint":
        return rows.withColumn(BIT, expr(f"if(`{id_col}` is null, null, 1L)"))
    return rows.withColumns(
        {
            BIT: expr(f"shiftleft(1L, int(`{id_col}` & 63))"),
            id_col: shiftright(id_col, 6),
        }
    )


def flag_possible_matches(rows: DataFrame, ids: DataFrame) -> DataFrame:
    """Add `MIGHT_MATCH` without shuffling `rows`: true for matches on the columns of `ids` and a few false positives.

    Rows with the same id get the same flag. Only a bitmap of bounded size is broadcast, regardless of
    the number of ids. `ids` is scanned twice and should be cheap to read.
    """
    dtypes = dict(rows.dtypes)
    num_slots = min(SLOTS_PER_ID * (ids.count() + 1), MAX_SLOTS)
    slot = pmod(
        xxhash64(*[col(name).try_cast(dtypes[name]) for name in ids.columns]),
        lit(num_slots),
    )

    def hash_to_blocks(df: DataFrame) -> DataFrame:
        return to_bitmap_blocks(df.withColumn("_slot", slot), "_slot")

    bitmap = hash_to_blocks(ids).groupBy("_slot").agg(bit_or(BIT).alias("_taken"))
    return (
        hash_to_blocks(rows)
        .join(broadcast(bitmap), "_slot", "left")
        .select(
            *rows.columns,
            expr(f"(coalesce(_taken, 0) & {BIT}) != 0").alias(MIGHT_MATCH),
        )
    )


def prefilter_by_ids(rows: DataFrame, ids: DataFrame) -> DataFrame:
    """Keep the rows flagged by `flag_possible_matches`, to reduce the shuffle in a later exact join to `ids`."""
    return flag_possible_matches(rows, ids).filter(MIGHT_MATCH).drop(MIGHT_MATCH)
