"""The star schema as a view over the source, for reports that should not wait for a load."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from starmart.operators.marks import is_after_watermark
from starmart.operators.versions import SOURCE_MODIFIED_AT
from starmart.plans import facts, model
from starmart.plans.dimensions import filter_valid_rows
from starmart.plans.loads import DIMENSION_LOADS
from starmart.sources.source import Source
from starmart.storage.schema import TableSpec

_DIMENSION_BUILDERS = {load.spec.name: load.members for load in DIMENSION_LOADS}


@dataclass(frozen=True)
class SourceStar:
    """A read-only view of the latest source data in the warehouse's star schema.

    Each dimension member has one version, so natural keys replace surrogate keys; a foreign key may have
    no match in an optional dimension. With `stamped_after`, dimensions contain only the rows that an
    incremental load from that watermark would read.
    """

    source: Source
    stamped_after: datetime | None = None

    def read(self, spec: TableSpec) -> DataFrame:
        """Return the table's rows, computed lazily from the source."""
        if spec is model.FACT_SALES:
            foreign_keys = {
                dimension.key: col(model.natural_id(dimension))
                for dimension in model.DIMENSIONS
            }
            return facts.with_allocations(
                facts.with_measures(facts.get_sales(self.source))
            ).withColumns(foreign_keys)
        members = filter_valid_rows(_DIMENSION_BUILDERS[spec.name](self.source))
        if self.stamped_after and SOURCE_MODIFIED_AT in members.columns:
            members = members.filter(
                is_after_watermark(SOURCE_MODIFIED_AT, self.stamped_after)
            )
        return members.withColumns({spec.key: col(spec.id), "is_current": lit(True)})
