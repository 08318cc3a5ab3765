"""Spark helpers shared by the operators: reading tables, handling row IDs and running Python on executors."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator
from contextlib import closing
from pathlib import Path
from threading import Lock

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, floor, log2, max_by, struct, to_json

from starmart.llm.arrays import release_memory
from starmart.sources.source import table_path
from starmart.storage.files import escape_glob, get_fs_and_path
from starmart.storage.scratch import Scratch

Batches = Iterator[pa.RecordBatch]

_PACKAGE_DIR = Path(__file__).resolve().parents[1]
_BINS_PER_DOUBLING = 8

_ship_lock = Lock()
_shipped_app_ids: set[str] = set()


def read_table(spark: SparkSession, input_dir: str, table_name: str) -> DataFrame:
    """Read the Parquet table `table_name` from `input_dir`."""
    return spark.read.parquet(escape_glob(table_path(input_dir, table_name)))


def in_fold(id_col: str, num_folds: int, fold: int) -> Column:
    """Return whether a row belongs to `fold`, based on the CRC-32 of its ID as a string. False for null IDs."""
    return (crc32(col(id_col).cast("string")) % num_folds).eqNullSafe(fold)


def quoted_columns(df: DataFrame) -> list[Column]:
    """Return all columns, backtick-quoted to handle special characters in their names."""
    return [col("`" + name.replace("`", "``") + "`") for name in df.columns]


def deduplicate_by_id(
    df: DataFrame, id_col: str = "doc_id", prefer: str = "text"
) -> DataFrame:
    """Drop rows with a null ID and keep the row with the greatest `prefer` value for each ID.

    The duplicate check shuffles only the IDs, so no text is shuffled when they are already unique.
    """
    df = df.filter(col(id_col).isNotNull())
    if df.groupBy(id_col).count().filter("count > 1").isEmpty():
        return df
    row_struct = struct(*quoted_columns(df))
    preferred_row = max_by(row_struct, struct(prefer, to_json(row_struct)))
    return df.groupBy(id_col).agg(preferred_row.alias("row")).select("row.*")


def top_k_rows(df: DataFrame, score: Column, tie_break_col: str, k: int) -> DataFrame:
    """Return the `k` highest-scoring rows. Scores must be positive, and `df` is scanned twice.

    A plain top-k collects `k` rows from every partition on one node. Here a score histogram first prunes
    rows that cannot be in the top k, so only slightly more than `k` rows are collected in total.
    """
    score_bin = floor(_BINS_PER_DOUBLING * log2(score))
    cumulative_count = 0
    for bin_index, row_count in sorted(
        df.groupBy(score_bin).count().collect(), reverse=True
    ):
        if (cumulative_count := cumulative_count + row_count) >= k:
            df = df.filter(score_bin >= bin_index)
            break
    return df.orderBy(score.desc(), tie_break_col).limit(k)


def filter_rows(
    df: DataFrame, expression: Column, predicate: Callable[[Column], Column]
) -> DataFrame:
    """Return the rows where `expression` satisfies `predicate`, preserving the input columns."""
    evaluated_df = df.select(
        struct(*quoted_columns(df)).alias("row"), expression.alias("judgement")
    )
    return evaluated_df.filter(predicate(col("judgement"))).select("row.*")


def map_batches(
    df: DataFrame, func: Callable[[Batches], Iterable[pa.RecordBatch]], schema: str
) -> DataFrame:
    """Run `mapInArrow` with this package shipped to the executors, releasing unused worker memory after each task."""

    def apply_and_release_memory(batches: Batches) -> Batches:
        yield from func(batches)
        release_memory()

    ship_package(df.sparkSession)
    return df.mapInArrow(apply_and_release_memory, schema)


def ship_package(spark: SparkSession) -> None:
    """Distribute this package to the executors so that Python workers can import it without installing it."""
    sc = spark.sparkContext
    with _ship_lock:
        if sc.applicationId in _shipped_app_ids or not _PACKAGE_DIR.is_dir():
            return
        file_system, zip_path = get_fs_and_path(
            spark, f"{Scratch(spark).folder()}/{_PACKAGE_DIR.name}-modules.zip"
        )
        with closing(file_system.create(zip_path, False)) as stream:
            stream.write(_zip_package())
        sc.addPyFile(file_system.makeQualified(zip_path).toUri().toString())
        _shipped_app_ids.add(sc.applicationId)


def _zip_package() -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as zip_file:
        for module_path in sorted(_PACKAGE_DIR.rglob("*.py")):
            zip_file.writestr(
                module_path.relative_to(_PACKAGE_DIR.parent).as_posix(),
                module_path.read_bytes(),
            )
    return buffer.getvalue()
