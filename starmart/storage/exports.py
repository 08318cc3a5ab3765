"""Export plain Parquet to a fixed path for external tools that do not use this library."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame

from starmart.storage.files import ConcurrentWriteError, escape_glob, get_fs_and_path

PREVIOUS_EXPORTS_DIR = "_earlier"


def export(
    df: DataFrame, output_dir: str, name: str, partition_by: str | None = None
) -> DataFrame:
    """Overwrite `output_dir/name` with `df` and return the rows read back from that path.

    Data is written to a staging directory first, so a failed write leaves the previous export intact.
    Replaced exports are archived in `output_dir/_earlier`.
    """
    spark = df.sparkSession
    attempt_id = f"{name}-{uuid4().hex}"
    df.write.parquet(f"{output_dir}/_{attempt_id}", partitionBy=partition_by)

    fs, target_path = get_fs_and_path(spark, f"{output_dir}/{name}")
    staging_path, backup_path = (
        get_fs_and_path(spark, f"{output_dir}/{path}")[1]
        for path in (f"_{attempt_id}", f"{PREVIOUS_EXPORTS_DIR}/{attempt_id}")
    )
    if fs.exists(target_path):
        fs.mkdirs(backup_path.getParent())
        fs.rename(target_path, backup_path)
    if fs.exists(target_path) or not fs.rename(staging_path, target_path):
        raise ConcurrentWriteError(f"{output_dir}/{name} could not be replaced")
    return spark.read.schema(df.schema).parquet(escape_glob(f"{output_dir}/{name}"))
