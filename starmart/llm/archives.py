"""Convert legacy ARC files to WARC with payload deduplication, and read WARC files.

The conversion reads every ARC file twice and never shuffles payloads. The first pass lists the records with
their digests, Spark identifies the duplicates, and the second pass writes one WARC file per ARC file.
"""

from __future__ import annotations

import gzip
import io
import uuid
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from typing import BinaryIO, TypeVar

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, regexp_replace, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starmart.llm import warc
from starmart.llm.arc import ArcRecord, CorruptArchiveError, read_arc
from starmart.llm.corpus import Batches, map_batches
from starmart.llm.shards import (
    list_files,
    mark_complete,
    create_output_dir,
    open_stream,
    write_file,
)
from starmart.operators.joins import salted_lookup
from starmart.storage.scratch import Scratch

T = TypeVar("T")

_CAPTURE_SCHEMA = "path string, offset long, url string, date string, http_head string, payload_bytes long, digest string"
_RECORD_SCHEMA = (
    "path string, record_type string, record_id string, url string, date string, ip_address string, "
    "content_type string, payload_digest string, refers_to string, truncated string, http_head string, payload binary"
)
_BATCH_ROWS = 2048
_BATCH_BYTES = 8 << 20
_TASKS_PER_CORE = 16


def convert_arc_files(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    min_revisit_bytes: int = 0,
    precedence: Column | None = None,
    compression_level: int = 3,
) -> DataFrame:
    """Convert each `.arc` or `.arc.gz` under `input_dir` to a `.warc.gz` in the new directory `output_dir`.

    Version blocks become `metadata` records, HTTP and DNS captures `response` records, and the rest `resource`
    records. HTTP captures with identical payloads of at least `min_revisit_bytes` are deduplicated: the one with
    the highest `precedence` stays a response and the others become `revisit` records that refer to it.
    `precedence` is an expression over `url`, `date` and `http_head`, and prefers the earliest capture by default.
    Ties, such as between duplicate records, go to the last by path and offset. Record IDs are derived from path
    and offset, so task retries write identical bytes.

    Empty and very large payloads get no special handling. A missing IP address or content type is omitted. A
    record cut off by EOF is kept and marked as truncated, while invalid framing raises `CorruptArchiveError`.

    Returns one row per input file with `source`, `path`, `records` and `revisits`; empty if there are no files.
    """
    uri = create_output_dir(spark, output_dir)
    scratch = Scratch(spark)
    files = list_files(spark, input_dir, "*.{arc,arc.gz}")
    captures = scratch.keep(_read_files(files, _list_captures, _CAPTURE_SCHEMA))
    captures = captures.where(col("payload_bytes") >= min_revisit_bytes)
    earliest = -regexp_replace("date", r"\D", "").cast("long")
    sort_key = struct(
        (earliest if precedence is None else precedence).alias("rank"),
        "path",
        "offset",
        "url",
        "date",
    )
    originals = captures.groupBy("digest").agg(
        F.max(sort_key).alias("original"), F.count("*").alias("copies")
    )
    locations = captures.select("digest", "path", "offset")
    matches = salted_lookup(
        locations, originals.where("copies > 1"), "digest", spread_by="offset"
    )
    revisits = matches.where(
        "path != original.path or offset != original.offset"
    ).select("path", "offset", "original")

    def convert_group(file_table: pa.Table, revisit_table: pa.Table) -> pa.Table:
        originals = dict(
            zip(
                revisit_table["offset"].to_pylist(),
                revisit_table["original"].to_pylist(),
            )
        )
        return pa.Table.from_pylist(
            [
                _convert_file(
                    file_table["source"][0].as_py(), uri, originals, compression_level
                )
            ]
        )

    # These rows are tiny but each represents a whole file, so Spark must not coalesce their partitions by size.
    num_partitions = max(
        1, min(files.count(), _TASKS_PER_CORE * spark.sparkContext.defaultParallelism)
    )
    by_file = (
        files.toDF("source").repartition(num_partitions, "source").groupBy("source")
    )
    grouped = by_file.cogroup(
        revisits.repartition(num_partitions, "path").groupBy("path")
    )
    stats = scratch.keep(
        grouped.applyInArrow(
            convert_group, "source string, path string, records long, revisits long"
        )
    )
    mark_complete(spark, output_dir)
    return stats


def read_warc_files(
    spark: SparkSession, input_dir: str, payloads: bool = True
) -> DataFrame:
    """Read all records from the `.warc` and `.warc.gz` files under `input_dir`, with payload sizes in `stored_bytes`.

    A revisit has no payload; its `refers_to` holds the `record_id` of the record that does. If `payloads` is
    false, payloads are verified but not returned. A length or digest mismatch raises `CorruptArchiveError`.
    """
    files = list_files(spark, input_dir, "*.{warc,warc.gz}")
    return _read_files(
        files,
        partial(_list_records, payloads=payloads),
        f"{_RECORD_SCHEMA}, stored_bytes long",
    )


def record_id(path: str, offset: int | str) -> str:
    """Return a deterministic WARC record ID for an ARC file path and offset."""
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{path}#{offset}')}>"


def _list_captures(path: str) -> Iterator[dict]:
    """Yield metadata for a file's untruncated HTTP captures, the only records eligible for deduplication."""
    for record in _iter_archive_records(path, read_arc):
        http_head, payload = warc.split_http(record.content)
        if http_head and not record.truncated:
            yield {
                "path": path,
                "offset": record.offset,
                "url": record.url,
                "date": _format_warc_date(record),
                "http_head": http_head.decode("latin-1"),
                "payload_bytes": len(payload),
                "digest": warc.digest(payload),
            }


def _convert_file(
    arc_path: str,
    output_dir: str,
    originals_by_offset: dict[int, dict],
    compression_level: int,
) -> dict:
    info_id = record_id(arc_path, "warcinfo")
    # The suffix prevents collisions between files with the same name in different directories.
    filename = f"{arc_path.rpartition('/')[2].removesuffix('.gz').removesuffix('.arc')}-{info_id[-13:-1]}.warc.gz"
    count = 0
    with write_file(f"{output_dir}/{filename}") as file:

        def write_record(headers: dict, block: bytes) -> None:
            file.write(
                gzip.compress(
                    warc.format_record(headers, block), compression_level, mtime=0
                )
            )

        for count, record in enumerate(_iter_archive_records(arc_path, read_arc), 1):
            if count == 1:
                info = {
                    "WARC-Type": "warcinfo",
                    "WARC-Record-ID": info_id,
                    "WARC-Date": _format_warc_date(record),
                }
                fields = f"format: WARC File Format 1.1\r\ndescription: converted from {arc_path}\r\n"
                write_record(
                    {
                        **info,
                        "WARC-Filename": filename,
                        "Content-Type": "application/warc-fields",
                    },
                    fields.encode(),
                )
            type_headers, block = _to_warc_record(
                record, originals_by_offset.get(record.offset)
            )
            common_headers = {
                "WARC-Record-ID": record_id(arc_path, record.offset),
                "WARC-Warcinfo-ID": info_id,
                "WARC-Date": _format_warc_date(record),
                "WARC-Target-URI": record.url,
                "WARC-IP-Address": record.ip_address,
                "WARC-Truncated": "unspecified" if record.truncated else None,
            }
            write_record({**type_headers, **common_headers}, block)
    return {
        "source": arc_path,
        "path": f"{output_dir}/{filename}",
        "records": count,
        "revisits": len(originals_by_offset),
    }


def _to_warc_record(record: ArcRecord, original: dict | None) -> tuple[dict, bytes]:
    """Return the type-specific WARC headers and the content block for an ARC record."""
    if record.is_version_block:
        return {"WARC-Type": "metadata", "Content-Type": "text/plain"}, record.content
    http_head, payload = warc.split_http(record.content)
    headers = {
        "WARC-Type": (
            "response" if http_head or record.url.startswith("dns:") else "resource"
        ),
        "Content-Type": warc.HTTP_RESPONSE if http_head else record.content_type,
        "WARC-Payload-Digest": warc.digest(payload),
    }
    if original is None:
        return headers, record.content
    revisit_headers = {
        "WARC-Type": "revisit",
        "WARC-Profile": warc.IDENTICAL_PAYLOAD_PROFILE,
        "WARC-Refers-To": record_id(original["path"], original["offset"]),
        "WARC-Refers-To-Target-URI": original["url"],
        "WARC-Refers-To-Date": original["date"],
    }
    return {**headers, **revisit_headers}, http_head


def _format_warc_date(record: ArcRecord) -> str:
    return record.date.isoformat() + "Z"


def _list_records(path: str, payloads: bool) -> Iterator[dict]:
    for headers, block in _iter_archive_records(path, warc.read_records):
        is_http = headers.get("content-type", "").startswith("application/http")
        http_head, payload = warc.split_http(block) if is_http else (b"", block)
        yield {
            "path": path,
            "record_type": headers.get("warc-type"),
            "record_id": headers.get("warc-record-id"),
            "url": headers.get("warc-target-uri"),
            "date": headers.get("warc-date"),
            "ip_address": headers.get("warc-ip-address"),
            "content_type": headers.get("content-type"),
            "payload_digest": headers.get("warc-payload-digest"),
            "refers_to": headers.get("warc-refers-to"),
            "truncated": headers.get("warc-truncated"),
            "http_head": http_head.decode("latin-1") or None,
            "payload": payload if payloads else None,
            "stored_bytes": len(payload),
        }


def _iter_archive_records(
    path: str, reader: Callable[[BinaryIO], Iterator[T]]
) -> Iterator[T]:
    with open_stream(path) as stream:
        try:
            yield from reader(io.BufferedReader(stream, 1 << 20))
        except CorruptArchiveError as error:
            raise CorruptArchiveError(f"{path}: {error}") from None


def _read_files(
    files: DataFrame, read_rows: Callable[[str], Iterable[dict]], ddl: str
) -> DataFrame:
    """Stream each file's rows in batches of bounded size."""
    schema = to_arrow_schema(StructType.fromDDL(ddl))

    def read_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        buffered_rows, buffered_bytes = [], 0
        for row in (
            row
            for batch in batches
            for path in batch["path"].to_pylist()
            for row in read_rows(path)
        ):
            buffered_rows.append(row)
            buffered_bytes += len(row.get("payload") or b"")
            if len(buffered_rows) >= _BATCH_ROWS or buffered_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(buffered_rows, schema)
                buffered_rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(buffered_rows, schema)

    return map_batches(files, read_partition, ddl)
