r"""Parse and ingest text table dumps: one row per line, tab-separated, plain or compressed.

Null is encoded as \N. Within a value, backslash, tab, line feed and carriage return are escaped as
\\, \t, \n and \r. Quotes are literal characters, so Spark's CSV reader is not suitable. Gzip files
are not splittable, so a large table should be dumped into many files.
"""

from __future__ import annotations

from functools import partial, reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    exists,
    get,
    is_valid_utf8,
    lit,
    make_valid_utf8,
    nullif,
    replace,
    size,
    split,
    transform,
    when,
)

from starmart.session import run_concurrently
from starmart.sources.catalog import SOURCE_TABLES
from starmart.sources.source import Source, SourceError
from starmart.storage.schema import Field, Partitioning, TableSpec
from starmart.storage.table import Table

NULL = r"\N"
ESCAPES = {r"\t": "\t", r"\n": "\n", r"\r": "\r"}

_BACKSLASH = "\\"
_PARSE_STATUS_PARTITIONING = Partitioning(
    "outcome", "if(malformed_line is null, 'typed', 'malformed')"
)


def parse_dump(lines: DataFrame, spec: TableSpec) -> DataFrame:
    """Parse lines into the declared schema. `malformed_line` holds the text of any line that fails to parse."""
    lines = lines.toDF("_line").withColumn("_values", split("_line", "\t"))
    raw_values = {
        field: nullif(get("_values", i), lit(NULL))
        for i, field in enumerate(spec.fields)
    }
    parsed_df = lines.withColumns(
        {field.name: _parse_value(value, field) for field, value in raw_values.items()}
    )
    is_valid = reduce(
        and_,
        [
            value.isNull() | col(field.name).isNotNull()
            for field, value in raw_values.items()
        ],
        (size("_values") == len(spec.fields)) & is_valid_utf8("_line"),
    )
    return parsed_df.select(
        *spec.columns, when(~is_valid, make_valid_utf8("_line")).alias("malformed_line")
    )


def ingest_dump(
    spark: SparkSession, dump_path: str, spec: TableSpec, location: str
) -> tuple[DataFrame, DataFrame]:
    """Ingest a dump in one pass, replacing any previous one. Return the parsed rows and the quarantined lines."""
    target_spec = TableSpec(
        spec.name,
        (*spec.fields, Field("malformed_line", "string")),
        partitioning=_PARSE_STATUS_PARTITIONING,
    )
    table = Table(spark, location, target_spec).replace(
        parse_dump(spark.read.text(dump_path, lineSep="\n"), spec)
    )
    return table.read(["typed"]).drop("malformed_line"), table.read(
        ["malformed"]
    ).select("malformed_line")


def ingest_dump_archive(spark: SparkSession, archive_dir: str, location: str) -> Source:
    """Ingest an archive with one subdirectory of dump files per table, and return it as a source.

    Malformed lines raise SourceError, because a load would silently miss quarantined rows.
    """

    def ingest_table(spec: TableSpec) -> DataFrame:
        parsed_df, malformed_df = ingest_dump(
            spark, f"{archive_dir}/{spec.name}", spec, location
        )
        if count := malformed_df.count():
            raise SourceError(
                f"the dump of {spec.name} has {count} malformed lines; `ingest_dump` lists them"
            )
        return parsed_df

    tables = dict(
        zip(
            SOURCE_TABLES,
            run_concurrently(
                spark, [partial(ingest_table, spec) for spec in SOURCE_TABLES.values()]
            ),
        )
    )
    return Source(spark, lambda table: tables[table])


def _parse_value(value: Column, field: Field) -> Column:
    """Parse a value as the field's declared type, returning null if it is invalid."""
    if field.type != "string":
        return value.try_cast(field.type)
    # Split on escaped backslashes first so that \\n is not mistaken for an escaped line feed.
    pieces = transform(split(value, _BACKSLASH * 4), _unescape_whitespace)
    has_invalid_escape = exists(pieces, lambda piece: piece.contains(_BACKSLASH))
    return when(~value.contains(_BACKSLASH), value).when(
        ~has_invalid_escape, array_join(pieces, _BACKSLASH)
    )


def _unescape_whitespace(piece: Column) -> Column:
    for escape, character in ESCAPES.items():
        piece = replace(piece, lit(escape), lit(character))
    return piece
