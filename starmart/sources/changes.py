"""Change detection: select the source rows that an incremental load needs to process."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from starmart.operators.joins import filter_by_ids, lookup_join, union_all
from starmart.operators.marks import INITIAL_WATERMARK, is_after_watermark
from starmart.sources.catalog import EXTRACT_DAY, MODIFIED, SOURCE_TABLES
from starmart.sources.source import Source
from starmart.storage.scratch import Scratch


@dataclass(frozen=True)
class Candidates:
    """A source filtered to the rows that may have changed, with their distinct `ids` if computed."""

    source: Source
    ids: DataFrame | None = None


@dataclass(frozen=True)
class ChangeScope:
    """The source tables that one load depends on.

    A `root` row counts as changed if it or one of its `contributors` changed. `details` supply attributes
    but do not trigger changes. Both map a table name to the foreign key column in `root`.
    """

    root: str
    contributors: Mapping[str, str] = field(default_factory=dict)
    details: Mapping[str, str] = field(default_factory=dict)

    def since(
        self,
        source: Source,
        watermark: datetime,
        scratch: Scratch,
        also: DataFrame | None = None,
    ) -> Candidates:
        """Return the candidates needed to load rows modified after the watermark or with an id in `also`."""
        if watermark == INITIAL_WATERMARK:
            return Candidates(source)
        return self.matching(
            source, is_after_watermark(MODIFIED, watermark), scratch, also
        )

    def of_ids(self, source: Source, ids: DataFrame, scratch: Scratch) -> Source:
        """Filter the source to the rows needed to load `ids`, regardless of modification time."""
        return self.matching(source, lit(False), scratch, also=ids).source

    def matching(
        self,
        source: Source,
        is_changed: Column,
        scratch: Scratch,
        also: DataFrame | None = None,
    ) -> Candidates:
        """Return the candidates for which any version of the root row or a contributor matches `is_changed`.

        A filter on the greatest of several timestamps cannot be pushed down to a scan, so on its own it would
        make every run deduplicate and join full tables. Instead, the predicate is applied to each table separately
        to find the ids that may have changed. The caller still applies the exact filter afterwards.
        """
        if not self.contributors and also is None:
            return Candidates(
                source.with_rows(
                    {
                        self.root: filter_recent_extracts(
                            source.rows(self.root), is_changed
                        )
                    }
                )
            )

        join_keys = {
            self.root: SOURCE_TABLES[self.root].id,
            **self.contributors,
            **self.details,
        }
        candidates_df = self.suspects(source, is_changed, scratch, also)
        id_lists = _IdLists(
            candidates_df.unpivot([], sorted(set(join_keys.values())), "list", "id"),
            scratch,
        )
        filtered_tables = {
            table: id_lists.filter(
                source.rows(table), SOURCE_TABLES[table].id, join_key, hot=False
            )
            for table, join_key in join_keys.items()
        }
        return Candidates(
            source.with_rows(filtered_tables), id_lists.ids(join_keys[self.root])
        )

    def suspects(
        self,
        source: Source,
        is_changed: Column,
        scratch: Scratch,
        also: DataFrame | None = None,
    ) -> DataFrame:
        """Return `root` versions that match `is_changed`, reference a contributor that does, or have an id in `also`."""
        root_df = source.rows(self.root)
        candidate_dfs = [root_df.filter(is_changed)]
        if self.contributors:
            changed_ids = union_all(
                source.rows(table)
                .filter(is_changed)
                .selectExpr(f"'{table}' as list", f"{SOURCE_TABLES[table].id} as id")
                for table in self.contributors
            )
            id_lists = _IdLists(changed_ids, scratch)
            candidate_dfs += [
                id_lists.filter(root_df, join_key, table)
                for table, join_key in self.contributors.items()
            ]
        if also is not None:
            candidate_dfs.append(
                filter_by_ids(root_df, SOURCE_TABLES[self.root].id, also, hot=False)
            )
        return union_all(candidate_dfs)


class _IdLists:
    """Named lists of distinct ids, built from a DataFrame with `list` and `id` columns.

    The lists are materialized because Spark cannot estimate filter selectivity. With their size known, it
    broadcasts them if possible, or may build a Bloom filter, instead of shuffling a whole table.
    """

    def __init__(self, rows: DataFrame, scratch: Scratch):
        self._rows = scratch.keep(rows.distinct())

    def ids(self, list_name: str) -> DataFrame:
        return self._rows.filter(f"list = '{list_name}'").select("id")

    def filter(
        self, rows: DataFrame, join_key: str, list_name: str, hot: bool = True
    ) -> DataFrame:
        """Return the rows whose `join_key` value is in the named id list."""
        return lookup_join(
            rows, self.ids(list_name).toDF(join_key), join_key, "left_semi", hot=hot
        )


def changed_since(source: Source, table: str, watermark: datetime | None) -> DataFrame:
    """Return each id's latest row if it was modified after the watermark. A None watermark selects no rows."""
    if watermark is None:
        return source.latest(table).filter("false")
    is_changed = is_after_watermark(MODIFIED, watermark)
    return (
        source.with_rows(
            {table: filter_recent_extracts(source.rows(table), is_changed)}
        )
        .latest(table)
        .filter(is_changed)
    )


def filter_recent_extracts(rows: DataFrame, is_changed: Column) -> DataFrame:
    """Return the changed rows and all rows extracted on or after the earliest one, as those may supersede them."""
    if EXTRACT_DAY not in rows.columns:
        return rows.filter(is_changed)
    return rows.filter(
        col(EXTRACT_DAY) >= rows.filter(is_changed).agg(F.min(EXTRACT_DAY)).scalar()
    )
