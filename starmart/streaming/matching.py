"""Join order lines to their headers, regardless of which side arrives or changes first."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import greatest, isnotnull

from starmart.operators.joins import filter_by_ids, optional_lookup, union_all
from starmart.operators.merge import (
    combine_and_upsert,
    stage_batch,
    get_matching_rows,
    upsert,
)
from starmart.operators.temporal import get_latest_rows
from starmart.plans import facts
from starmart.sources.catalog import EXTRACT_DAY
from starmart.storage.schema import TableSpec, fields
from starmart.storage.scratch import Scratch
from starmart.storage.table import Change, Table
from starmart.streaming.feed import ChangeFeed, process_available_batches

HEADERS = TableSpec(
    "streamed_orders",
    fields(
        order_id="bigint",
        order_date="date",
        customer_id="bigint",
        order_modified_at="timestamp_ntz",
        **{EXTRACT_DAY: "date"},
    ),
    id="order_id",
)
_LINE_FIELDS = fields(
    line_id="bigint",
    order_id="bigint",
    quantity="int",
    line_modified_at="timestamp_ntz",
    **{EXTRACT_DAY: "date"},
)
_LINE_COLUMNS = [field.name for field in _LINE_FIELDS]
MATCHES = TableSpec(
    "streamed_order_lines",
    (
        *_LINE_FIELDS,
        *fields(
            matched="boolean",
            order_date="date",
            customer_id="bigint",
            changed_at="timestamp_ntz",
        ),
    ),
    id="line_id",
)


def match_order_lines(feed: ChangeFeed, location: str) -> DataFrame:
    """Process the available headers and lines, and return all lines, matched or unmatched.

    A stream-stream join is append-only and cannot update earlier matches. Both streams are therefore
    unioned into one query, and each batch joins its own lines and rejoins the stored lines of its headers.
    """
    headers, matches = (
        Table(feed.spark, location, spec).create() for spec in (HEADERS, MATCHES)
    )

    def rematch_lines(
        new_lines: DataFrame, new_order_ids: DataFrame, scratch: Scratch
    ) -> Change:
        """Rejoin the lines affected by the batch, filtering stored lines and headers before any shuffle."""
        existing_lines = [
            get_matching_rows(matches, new_lines),
            filter_by_ids(matches.read(), "order_id", new_order_ids),
        ]
        lines = scratch.keep(
            _latest_per_line(
                union_all([new_lines, *existing_lines]).select(_LINE_COLUMNS)
            )
        )
        matching_headers = filter_by_ids(
            headers.read(), "order_id", lines.select("order_id"), hot=False
        )
        return upsert(
            matches,
            stage_batch(
                matches,
                _join_headers(lines, matching_headers),
                scratch,
                ids=lines.select("line_id"),
            ),
        )

    def process_batch(batch: DataFrame, _: int) -> None:
        with Scratch(feed.spark) as scratch:
            batch = scratch.keep(batch)
            new_headers = batch.filter("line_id is null").select(HEADERS.columns)
            new_lines = batch.filter("line_id is not null").select(_LINE_COLUMNS)
            headers.commit(
                combine_and_upsert(
                    headers, _latest_per_order(new_headers), _latest_per_order, scratch
                )
            )
            if matches.is_empty:
                matches.commit(
                    Change(_join_headers(_latest_per_line(new_lines), headers.read()))
                )
            else:
                matches.commit(
                    rematch_lines(new_lines, new_headers.select("order_id"), scratch)
                )

    combined_stream = union_all(
        [
            facts.map_order_columns(
                feed.stream("salesorderheader"), EXTRACT_DAY
            ).select(HEADERS.columns),
            facts.map_line_columns(feed.stream("salesorderdetail"), EXTRACT_DAY).select(
                _LINE_COLUMNS
            ),
        ]
    )
    process_available_batches(
        combined_stream, f"{matches.path}/checkpoint", process_batch
    )
    return matches.read().select(
        "line_id",
        "order_id",
        "matched",
        "order_date",
        "customer_id",
        "quantity",
        "changed_at",
    )


def _join_headers(lines: DataFrame, headers: DataFrame) -> DataFrame:
    header_lookup = headers.withColumnRenamed(EXTRACT_DAY, "header_extract")
    return optional_lookup(
        lines, header_lookup, "order_id", spread_by="line_id"
    ).withColumns(
        {
            "matched": isnotnull("header_extract"),
            "changed_at": greatest("line_modified_at", "order_modified_at"),
        }
    )


def _latest_per_line(rows: DataFrame) -> DataFrame:
    return get_latest_rows(rows, ["line_id"], EXTRACT_DAY)


def _latest_per_order(rows: DataFrame) -> DataFrame:
    return get_latest_rows(rows, ["order_id"], EXTRACT_DAY)
