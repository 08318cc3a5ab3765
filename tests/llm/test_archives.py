"""Tests for ARC-to-WARC conversion using hand-written archives. All addresses and pages are synthetic."""

import gzip
import io
from pathlib import Path

import pytest
from pyspark.sql.functions import col

from starmart.llm import warc
from starmart.llm.arc import CorruptArchiveError, read_arc
from starmart.llm.archives import convert_arc_files, read_warc_files
from tests.compare import collect_sorted_tuples

HTTP_HEADERS = b"HTTP/1.0 200 OK\r\nContent-Type: text/html\r\n\r\n"
# A payload that looks like the start of a record in both formats.
HEADER_LIKE_PAYLOAD = b"\nhttp://a.example/ 192.0.2.1 19970101000000 text/html 3\nabc\r\n\r\nWARC/1.1\r\n\xff\x00"


def record(
    version, url, date, content, content_type="text/html", ip_address="192.0.2.7"
):
    v2_fields = "200 - - 0 a.arc " if version == 2 else ""
    return (
        f"{url} {ip_address} {date} {content_type} {v2_fields}{len(content)}\n".encode()
        + content
        + b"\n"
    )


def build_archive(version, *records):
    version_block = f"{version} 0 Test\nURL IP-address Archive-date\n".encode()
    header_record = record(
        version,
        "filedesc://a.arc",
        "19960923142103",
        version_block,
        "text/plain",
        "0.0.0.0",
    )
    return header_record + b"".join(record(version, *fields) for fields in records)


V1_ARCHIVE = build_archive(
    1,
    ("http://a.example/x y", "19970102030405", HTTP_HEADERS + HEADER_LIKE_PAYLOAD),
    ("dns:a.example", "199701020304", b"192.0.2.7", "text/dns"),
    ("ftp://a.example/f", "19970102030405", HEADER_LIKE_PAYLOAD, "no-type", "0.0.0.0"),
    ("http://a.example/empty", "19970102030405", HTTP_HEADERS),
    ("http://a.example/empty", "19970102030405", HTTP_HEADERS),
)
V2_ARCHIVE = build_archive(
    2,
    (
        "http://b.example/",
        "19980102030405",
        b"HTTP/1.0 200 OK\n\n" + HEADER_LIKE_PAYLOAD,
    ),
    ("http://b.example/long", "19980102030405", HTTP_HEADERS + b"x" * 3_000_000),
    ("http://b.example/cut", "19980102030405", HTTP_HEADERS + b"0123456789"),
)[:-6]


@pytest.fixture
def legacy(tmp_path):
    (tmp_path / "old crawl" / "1998").mkdir(parents=True)
    (tmp_path / "old crawl" / "a.arc").write_bytes(V1_ARCHIVE)
    gzip_members = gzip.compress(V2_ARCHIVE[:200]) + gzip.compress(V2_ARCHIVE[200:])
    (tmp_path / "old crawl" / "1998" / "a.arc.gz").write_bytes(gzip_members)
    return str(tmp_path / "old crawl")


def test_conversion_preserves_content_and_assigns_record_types(spark, legacy, tmp_path):
    summary_df = convert_arc_files(spark, legacy, str(tmp_path / "new"))
    assert collect_sorted_tuples(summary_df, "records", "revisits") == [(4, 1), (6, 1)]

    warc_df = read_warc_files(spark, str(tmp_path / "new"))
    captures_df = warc_df.filter("record_type not in ('warcinfo', 'metadata')")
    assert collect_sorted_tuples(
        captures_df, "url", "record_type", "date", "ip_address", "truncated", "payload"
    ) == [
        (
            "dns:a.example",
            "response",
            "1997-01-02T03:04:00Z",
            "192.0.2.7",
            None,
            b"192.0.2.7",
        ),
        (
            "ftp://a.example/f",
            "resource",
            "1997-01-02T03:04:05Z",
            None,
            None,
            HEADER_LIKE_PAYLOAD,
        ),
        (
            "http://a.example/empty",
            "response",
            "1997-01-02T03:04:05Z",
            "192.0.2.7",
            None,
            b"",
        ),
        (
            "http://a.example/empty",
            "revisit",
            "1997-01-02T03:04:05Z",
            "192.0.2.7",
            None,
            b"",
        ),
        (
            "http://a.example/x%20y",
            "response",
            "1997-01-02T03:04:05Z",
            "192.0.2.7",
            None,
            HEADER_LIKE_PAYLOAD,
        ),
        (
            "http://b.example/",
            "revisit",
            "1998-01-02T03:04:05Z",
            "192.0.2.7",
            None,
            b"",
        ),
        (
            "http://b.example/cut",
            "response",
            "1998-01-02T03:04:05Z",
            "192.0.2.7",
            "unspecified",
            b"01234",
        ),
        (
            "http://b.example/long",
            "response",
            "1998-01-02T03:04:05Z",
            "192.0.2.7",
            None,
            b"x" * 3_000_000,
        ),
    ]
    records_by_id = {row.record_id: row for row in warc_df.collect()}
    assert len(records_by_id) == 12
    digests = {
        row.payload_digest
        for row in records_by_id.values()
        if row.record_type == "revisit"
    }
    assert digests == {
        "sha1:3I42H3S6NNFQ2MSVX7XZKYAYSCX5QBYJ",
        warc.digest(HEADER_LIKE_PAYLOAD),
    }
    for row in records_by_id.values():
        assert (
            not row.refers_to
            or warc.digest(records_by_id[row.refers_to].payload) == row.payload_digest
        )


def test_revisits_respect_precedence_and_min_size_and_are_deterministic(
    spark, legacy, tmp_path
):
    for name in ("one", "other"):
        convert_arc_files(
            spark,
            legacy,
            str(tmp_path / name),
            min_revisit_bytes=1,
            precedence=col("date"),
        )
    revisits_df = read_warc_files(spark, str(tmp_path / "one")).filter(
        "record_type = 'revisit'"
    )
    assert collect_sorted_tuples(revisits_df, "url", "http_head") == [
        ("http://a.example/x%20y", HTTP_HEADERS.decode())
    ]
    first_output, second_output = (
        list(map(Path.read_bytes, sorted((tmp_path / name).glob("*.gz"))))
        for name in ("one", "other")
    )
    assert first_output == second_output


def test_empty_input_directory_produces_no_output(spark, tmp_path):
    (tmp_path / "old").mkdir()
    assert (
        convert_arc_files(spark, str(tmp_path / "old"), str(tmp_path / "new")).count()
        == 0
    )
    assert read_warc_files(spark, str(tmp_path / "new")).count() == 0


def test_reads_concatenated_archives_with_different_versions():
    records = list(read_arc(io.BytesIO(V1_ARCHIVE + V2_ARCHIVE)))
    assert (
        len(records) == 10
        and records[6].is_version_block
        and records[6].offset == len(V1_ARCHIVE)
    )


# Deliberately corrupted.
@pytest.mark.parametrize(
    "data",
    [
        record(1, "http://a.example/", "19970102030405", b"no version block"),
        build_archive(3),
        build_archive(1) + b"not a header\n",
        build_archive(2)
        + record(1, "http://a.example/", "19970102030405", b"too few fields"),
        build_archive(1, ("http://a.example/", "19971402030405", b"month 14")),
    ],
)
def test_malformed_arc_raises(data):
    with pytest.raises(CorruptArchiveError):
        list(read_arc(io.BytesIO(data)))


def test_modified_or_truncated_warc_record_raises():
    valid_record = warc.format_record(
        {"WARC-Type": "resource", "Note": "folded\r\n\tline"}, b"content"
    )
    ((headers, block),) = warc.read_records(io.BytesIO(valid_record))
    assert (headers["note"], block) == ("folded line", b"content")
    for corrupt_record in (
        valid_record.replace(b"\ncontent", b"\nCONTENT"),
        valid_record[:-6],
        valid_record[1:],
    ):
        with pytest.raises(CorruptArchiveError):
            list(warc.read_records(io.BytesIO(corrupt_record)))
