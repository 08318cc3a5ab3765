import gzip
import json
from datetime import date, datetime
from decimal import Decimal

import pytest
from starmart.plans import model
from starmart.sources.catalog import SOURCE_TABLES
from starmart.sources.dump import ingest_dump_archive, ingest_dump
from starmart.sources.source import SourceError, parquet_source, table_path
from starmart.storage.schema import TableSpec, fields
from tests.compare import collect_sorted_tuples

NOTES = TableSpec(
    "notes",
    fields(id="bigint", note="string", amount="decimal(19,4)", at="timestamp_ntz"),
)


def test_source_error_names_missing_table_or_columns(spark, tmp_path):
    spark.range(1).toDF("businessentityid").write.parquet(table_path(tmp_path, "store"))
    source = parquet_source(spark, str(tmp_path))
    with pytest.raises(SourceError, match="source table person"):
        source.rows("person")
    with pytest.raises(
        SourceError, match="lacks the columns name, modifieddate, extractdate"
    ):
        source.rows("store")


def test_ingest_dump_preserves_values_and_quarantines_malformed_lines(spark, tmp_path):
    expected_by_raw_note = {
        r"\N": None,
        "": "",
        r"\\N": r"\N",
        r"a\tb\nc\rd": "a\tb\nc\rd",
        r"\\n\\\t\\": "\\n\\\t\\",
        ' "007", ': ' "007", ',
        "e\u0301 \u2028😀": "e\u0301 \u2028😀",
    }
    valid_lines = [
        f"{2**40 + i}\t{raw_note}\t-0.0001\t2024-09-29 02:30:00.000007".encode()
        for i, raw_note in enumerate(expected_by_raw_note)
    ]
    # Lines corrupted on purpose for this test.
    malformed_lines = [
        b"1\ttoo few",
        b"1\ttoo\t\\N\t\\N\tmany",
        b"x\tbad id\t\\N\t\\N",
        b"1\tempty amount\t\t\\N",
        b"1\tbad day\t\\N\t2024-02-30 00:00:00",
        b"1\tstray \\q\t\\N\t\\N",
        b"1\tnot UTF-8 \xff\t\\N\t\\N",
        b"",
    ]
    (tmp_path / "dump").mkdir()
    for filename, lines in (
        ("a.gz", valid_lines[:3] + malformed_lines),
        ("b.gz", valid_lines[3:]),
    ):
        (tmp_path / "dump" / filename).write_bytes(
            gzip.compress(b"".join(line + b"\n" for line in lines))
        )

    parsed_df, quarantined_df = ingest_dump(
        spark, str(tmp_path / "dump"), NOTES, str(tmp_path / "tables")
    )
    amount_and_timestamp = (Decimal("-0.0001"), datetime(2024, 9, 29, 2, 30, 0, 7))
    assert collect_sorted_tuples(parsed_df) == [
        (2**40 + i, note, *amount_and_timestamp)
        for i, note in enumerate(expected_by_raw_note.values())
    ]
    assert collect_sorted_tuples(quarantined_df) == sorted(
        (line.decode(errors="replace"),) for line in malformed_lines
    )


def test_ingest_dump_archive_returns_source_or_raises_on_malformed_lines(
    spark, tmp_path
):
    for table in SOURCE_TABLES:
        (tmp_path / "dumps" / table).mkdir(parents=True)
    store_dir = tmp_path / "dumps" / "store"
    (store_dir / "a.txt").write_text(
        "8\tAcme\t\\N\t2025-01-02\n8\tAcme Two\t\\N\t2025-01-03\n"
    )
    source = ingest_dump_archive(
        spark, str(tmp_path / "dumps"), str(tmp_path / "tables")
    )
    assert collect_sorted_tuples(source.latest("store"), "name") == [("Acme Two",)]
    assert source.rows("person").isEmpty()

    (store_dir / "b.txt").write_text("9\tcut short\n")
    with pytest.raises(SourceError, match="store has 1 malformed"):
        ingest_dump_archive(spark, str(tmp_path / "dumps"), str(tmp_path / "tables"))


@pytest.fixture(scope="module")
def archive(spark, awkward_folder):
    return parquet_source(spark, awkward_folder)
