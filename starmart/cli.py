"""The command line: one subcommand per job that a scheduler or an operator would start."""

from __future__ import annotations

import argparse
import json
import logging
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from datetime import date, datetime, timedelta
from pathlib import Path

from pyspark.sql import DataFrame

from starmart.audits import drift, source_quality
from starmart.backfill.star import backfill_warehouse
from starmart.models import regressions, repeat_purchase, segments, sketches
from starmart.plans import loads, maintenance, model
from starmart.plans.control import OK
from starmart.plans.refresh import refresh, refresh_from_database
from starmart.plans.warehouse import Star, Warehouse
from starmart.reports import (
    breakdowns,
    commissions,
    customers,
    products,
    publishing,
    summary,
)
from starmart.session import build_session
from starmart.sources.database import Database, database_source
from starmart.sources.deletions import without_deleted
from starmart.sources.dump import ingest_dump_archive
from starmart.sources.source import Source, parquet_source
from starmart.sources.staging import stage_source
from starmart.storage.exports import export
from starmart.storage.scratch import Scratch
from starmart.streaming import matching, monitor, price_history, revenue, sales
from starmart.streaming.feed import ChangeFeed

STREAMS = {
    "facts": sales.catch_up_sales,
    "monthly-revenue": revenue.follow_monthly_revenue,
    "order-lines": matching.match_order_lines,
    "prices": price_history.follow_price_history,
    "feed-health": monitor.monitor_feed,
}

# Each takes the star and the day on which it is run.
ANALYSES: dict[str, Callable[[Star, date], DataFrame]] = {
    "cube": lambda star, _: breakdowns.sales_cube(star),
    "daily-sales": lambda star, _: breakdowns.daily_sales(star),
    "territory-top-products": lambda star, _: breakdowns.top_products_by_territory(
        star
    ),
    "abc-classes": lambda star, _: products.abc_classes(star),
    "revenue-bridge": lambda star, _: products.revenue_bridge(star),
    "commissions": lambda star, _: commissions.monthly_commissions(star),
    "cohorts": lambda star, _: customers.cohort_retention(star),
    "segment-migration": lambda star, day: customers.segment_migration(
        star, day - timedelta(days=365), day
    ),
    "ticket-percentiles": lambda star, _: sketches.order_value_percentiles(star),
    "forecast": lambda star, _: regressions.forecast_territory_revenue(star),
    "clusters": lambda star, day: segments.rfm_clusters(
        customers.customer_sales(star), day
    ),
    "repeat-purchase": lambda star, day: repeat_purchase.repeat_purchase_scores(
        customers.customer_sales(star), day
    ),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job that the arguments name."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("starmart").setLevel(logging.INFO)
    arguments.job(Warehouse(build_session(), arguments.warehouse), arguments)


def _refresh(warehouse: Warehouse, arguments: argparse.Namespace) -> None:
    """Load what changed since the last run, or finish a run that was interrupted."""
    fact_load = loads.SalesLoad(
        arguments.retry_dropped, arguments.late_changes, arguments.deletions
    )
    processes = loads.with_dimension_loads(fact_load)
    if arguments.database:
        if arguments.late_changes or arguments.deletions:
            raise SystemExit(
                "late changes and deletions can only be told from an archive of extracts"
            )
        database = _build_database(warehouse, arguments)
        refresh_from_database(
            database,
            warehouse.location,
            arguments.at,
            arguments.retry_dropped,
            arguments.strict,
        )
    else:
        with _open_source(warehouse, arguments) as source:
            refresh(
                source, warehouse.location, arguments.at, processes, arguments.strict
            )
    warehouse.control.read().show(truncate=False)
    if any(warehouse.control.state(load.spec.name).status != OK for load in processes):
        raise SystemExit("not all tables were loaded")


def _status(warehouse: Warehouse, _: argparse.Namespace) -> None:
    """Show each table's size, mark and latest outcome."""
    warehouse.status().show(truncate=False)


def _report(warehouse: Warehouse, arguments: argparse.Namespace) -> None:
    """Write the ten standard reports."""
    publishing.run_reports(warehouse, arguments.output, arguments.at.date())


def _analyse(warehouse: Warehouse, arguments: argparse.Namespace) -> None:
    """Write one further breakdown, estimate or model result."""
    ANALYSES[arguments.analysis](
        warehouse.snapshot(), arguments.at.date()
    ).write.parquet(arguments.output)


def _sql(warehouse: Warehouse, arguments: argparse.Namespace) -> None:
    """Show or write the result of a Spark SQL query over the star, the logs and the control table."""
    warehouse.create_views()
    result = warehouse.spark.sql(arguments.query)
    if arguments.output:
        result.write.parquet(arguments.output)
    else:
        result.show(arguments.rows, truncate=False)


def _summarise(warehouse: Warehouse, arguments: argparse.Namespace) -> None:
    """Bring the stored monthly summary up to the last load."""
    summary.refresh_monthly_summary(warehouse, arguments.rebuild)


def _export(warehouse: Warehouse, arguments: argparse.Namespace) -> None:
    """Write all sales as one wide table, replacing the last export."""
    publishing.export_wide_sales(warehouse.snapshot(), arguments.output)


def _audit(warehouse: Warehouse, arguments: argparse.Namespace) -> None:
    """Write findings on the source and on how far the warehouse has drifted from it."""
    with _open_source(warehouse, arguments) as delivered:
        source = without_deleted(delivered) if arguments.deletions else delivered
        findings = {
            "column_violations": source_quality.find_initial_load_violations(source),
            "missing_fact_values": source_quality.missing_fact_values(source),
            "dangling_ids": source_quality.dangling_ids(source),
            "promotion_misuse": source_quality.promotion_misuse(source),
            "monthly_reconciliation": drift.monthly_reconciliation(source, warehouse),
            "customer_drift": drift.customer_drift(source, warehouse),
            "self_contradicting_facts": drift.self_contradicting_facts(warehouse),
            "revenue_on_closed_versions": drift.revenue_on_closed_versions(warehouse),
            "version_validity": drift.version_validity(warehouse),
        }
        for name, rows in findings.items():
            export(rows, arguments.output, name)


def _repair(warehouse: Warehouse, arguments: argparse.Namespace) -> None:
    """Insert, correct and delete facts until they match the source."""
    with _open_source(warehouse, arguments) as delivered:
        source = without_deleted(delivered) if arguments.deletions else delivered
        maintenance.repair_sales(source, warehouse, arguments.at).groupBy(
            "action"
        ).count().show()


def _rekey(warehouse: Warehouse, _: argparse.Namespace) -> None:
    """Tie facts to the current versions of their dimensions."""
    print(f"{maintenance.rekey_to_current(warehouse).count()} facts moved")


def _compact(warehouse: Warehouse, _: argparse.Namespace) -> None:
    """Rewrite the tables for faster reading and list the paths that are no longer used."""
    for spec in model.STAR_TABLES:
        print(*maintenance.compact(warehouse.table(spec)).superseded_paths(), sep="\n")


def _backfill(warehouse: Warehouse, arguments: argparse.Namespace) -> None:
    """Fill a new warehouse with what a load on every day of the archived extracts would have left."""
    backfill_warehouse(parquet_source(warehouse.spark, arguments.extracts), warehouse)


def _follow(warehouse: Warehouse, arguments: argparse.Namespace) -> None:
    """Apply the extract files that arrived since the last call to a streamed table, then stop."""
    feed = ChangeFeed(warehouse.spark, arguments.extracts, arguments.files_per_batch)
    STREAMS[arguments.stream](feed, warehouse.location)


@contextmanager
def _open_source(
    warehouse: Warehouse, arguments: argparse.Namespace
) -> Iterator[Source]:
    """The whole source that the arguments name. A database or dump is read once, into scratch space."""
    if arguments.deletions and not arguments.extracts:
        raise SystemExit("deletions are listed only in an archive of Parquet extracts")
    spark = warehouse.spark
    with Scratch(spark) as scratch:
        if arguments.extracts:
            yield parquet_source(spark, arguments.extracts).seen_on(arguments.at.date())
        elif arguments.dumps:
            yield ingest_dump_archive(spark, arguments.dumps, scratch.folder()).seen_on(
                arguments.at.date()
            )
        else:
            yield stage_source(
                database_source(_build_database(warehouse, arguments)), scratch.folder()
            )


def _build_database(warehouse: Warehouse, arguments: argparse.Namespace) -> Database:
    options = json.loads(arguments.database.read_text())
    return Database(warehouse.spark, options.pop("url"), options)


def _source_options(command: argparse.ArgumentParser) -> None:
    origin = command.add_mutually_exclusive_group(required=True)
    origin.add_argument("--extracts", help="folder of archived Parquet extracts")
    origin.add_argument(
        "--dumps", help="folder with a subfolder of text dump files per table"
    )
    origin.add_argument(
        "--database",
        type=Path,
        help="JSON file with a JDBC url and further reader options",
    )
    command.add_argument(
        "--deletions",
        action="store_true",
        help="heed the archive's deleted lines and orders",
    )


def _extracts_option(command: argparse.ArgumentParser) -> None:
    command.add_argument(
        "--extracts", required=True, help="folder of archived Parquet extracts"
    )


def _time_option(command: argparse.ArgumentParser) -> None:
    command.add_argument(
        "--at", type=_local_time, default=datetime.now(), help="run time (default: now)"
    )


def _output_option(command: argparse.ArgumentParser) -> None:
    command.add_argument("--output", required=True, help="folder to write to")


def _local_time(text: str) -> datetime:
    value = datetime.fromisoformat(text)
    if value.tzinfo:
        raise argparse.ArgumentTypeError(
            "give the time without a zone, as the source's stamps have none"
        )
    return value


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="starmart", description="Load, report on and maintain a sales warehouse."
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(
        job: Callable, *options: Callable[[argparse.ArgumentParser], None]
    ) -> argparse.ArgumentParser:
        added = commands.add_parser(
            job.__name__.lstrip("_"), help=job.__doc__, description=job.__doc__
        )
        added.set_defaults(job=job)
        added.add_argument("--warehouse", required=True, help="folder of the warehouse")
        for add_option in options:
            add_option(added)
        return added

    refreshing = command(_refresh, _source_options, _time_option)
    refreshing.add_argument(
        "--strict", action="store_true", help="fail a table's load on any bad row"
    )
    refreshing.add_argument(
        "--retry-dropped",
        action="store_true",
        help="park lines that cannot load and try again",
    )
    refreshing.add_argument(
        "--late-changes",
        action="store_true",
        help="also take rows with an old stamp or none",
    )
    command(_status)
    command(_report, _time_option, _output_option)
    command(_analyse, _time_option, _output_option).add_argument(
        "analysis", choices=ANALYSES
    )
    querying = command(_sql)
    querying.add_argument("query")
    querying.add_argument("--rows", type=int, default=100, help="most rows to show")
    querying.add_argument("--output", help="new folder to write all rows to instead")
    command(_summarise).add_argument(
        "--rebuild", action="store_true", help="recompute all months"
    )
    command(_export, _output_option)
    command(_audit, _source_options, _time_option, _output_option)
    command(_repair, _source_options, _time_option)
    command(_rekey)
    command(_compact)
    command(_backfill, _extracts_option)
    following = command(_follow, _extracts_option)
    following.add_argument("stream", choices=STREAMS)
    following.add_argument(
        "--files-per-batch", type=int, help="most files in one micro-batch"
    )
    return parser
