"""Table specifications: columns, constraints, defaults, keys and partitioning."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass, replace
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

# Default expression for audit columns that record when a row was written.
RUN_TIME = "timestamp_ntz'{run_at}'"


@dataclass(frozen=True)
class Field:
    """A column definition. `default` is the SQL expression used when a batch omits it, such as `RUN_TIME`.

    `required`, `max_length` and `range_checked` are constraints validated by `operators.constraints`.
    """

    name: str
    type: str
    required: bool = False
    max_length: int | None = None
    range_checked: bool = False
    default: str = "null"


def text(name: str, max_length: int = 100, required: bool = False) -> Field:
    """Define a string column with a maximum length in code points."""
    return Field(name, "string", required=required, max_length=max_length)


def fields(**types: str) -> tuple[Field, ...]:
    """Define columns without constraints or defaults from name=type pairs."""
    return tuple(Field(name, type_) for name, type_ in types.items())


@dataclass(frozen=True)
class Partitioning:
    """A table's partition layout. `expression` is SQL that returns a short string or number, never null.

    Each file is sorted by the `sorted_by` columns, so filters on them can skip most of its data.
    """

    name: str = "part"
    expression: str = "0"
    type: str = "string"
    sorted_by: tuple[str, ...] = ()

    @property
    def column(self) -> Column:
        return expr(self.expression)


@dataclass(frozen=True)
class TableSpec:
    """A table definition. `id` is the natural key and `key` is the generated surrogate key.

    `compression` overrides the session's Parquet codec for the table's files and staged batches.
    """

    name: str
    fields: tuple[Field, ...]
    id: str | None = None
    key: str | None = None
    partitioning: Partitioning = Partitioning()
    compression: str | None = None

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def ddl(self) -> str:
        return ", ".join(f"`{field.name}` {field.type}" for field in self.fields)

    def only(self, columns: Collection[str]) -> TableSpec:
        """Return a copy of the spec with only the given columns."""
        return replace(
            self, fields=tuple(field for field in self.fields if field.name in columns)
        )


def conform(
    df: DataFrame,
    spec: TableSpec,
    run_at: datetime | None = None,
    keep: Collection[str] = (),
) -> DataFrame:
    """Cast a DataFrame to the table's schema, dropping extra columns unless they are listed in `keep`.

    Missing columns get their defaults, while explicit nulls are preserved. Decimals that overflow
    their column become null. Strings are never truncated.
    """
    input_columns = set(df.columns)
    missing_audit_columns = [
        field.name
        for field in spec.fields
        if field.default == RUN_TIME and field.name not in input_columns
    ]
    if missing_audit_columns and run_at is None:
        raise ValueError(
            f"{spec.name} needs a run time to fill {', '.join(missing_audit_columns)}"
        )

    def build_cast_expr(field: Field) -> str:
        source_expr = (
            f"`{field.name}`"
            if field.name in input_columns
            else field.default.format(run_at=run_at)
        )
        cast = "try_cast" if field.type.startswith("decimal") else "cast"
        return f"{cast}({source_expr} as {field.type}) as `{field.name}`"

    return df.selectExpr(*map(build_cast_expr, spec.fields), *keep)
