"""The command line: run any job against real locations, or any named query over a data folder."""

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import date
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from lintel.audits.site_changes import infer_site_selectors
from lintel.catalog import PACKAGES, all_queries, package_queries
from lintel.errors import LintelError
from lintel.operators.selectors import DEFAULT_SITE, SiteSelectors
from lintel.plans import withdrawal
from lintel.plans.all_sources import load_all_sources
from lintel.plans.backfill import Backfill
from lintel.plans.daily_load import Destinations, daily_load
from lintel.plans.guarded_load import GuardedLoad
from lintel.plans.ingest import read_crawls
from lintel.plans.recovery import recover_crawls
from lintel.session import build_session
from lintel.sources.inputs import read_input, read_pages, read_sightings
from lintel.sources.lake import Lake
from lintel.sources.objects import list_objects
from lintel.sources.page_files import read_page_files
from lintel.sources.snapshots import DatedRejects, Snapshots
from lintel.sources.tables import Table
from lintel.sources.warehouse import Warehouse
from lintel.streaming.job import UpsertJob
from lintel.streaming.listings import CurrentListings, LakeMerge, ListingSpells
from lintel.streaming.pages import CrawlStatus, PageIngest, PageJob
from lintel.streaming.prices import PriceDropAlerts, PriceStats, RollingPrices
from lintel.streaming.records import RecordLoad

STREAMS = {
    "page-ingest": PageIngest,
    "crawl-status": CrawlStatus,
    "record-load": RecordLoad,
    "lake-merge": LakeMerge,
    "current-listings": CurrentListings,
    "listing-spells": ListingSpells,
    "price-stats": PriceStats,
    "rolling-prices": RollingPrices,
    "price-drop-alerts": PriceDropAlerts,
}
STORES = {
    "table": Table,
    "snapshots": Snapshots,
    "rejects": DatedRejects,
    "warehouse": Warehouse,
}

_LOCATION_HELP = {
    "data": "folder with the input tables, each as <name>.parquet",
    "source": "an existing table of listings",
    "lake": "the lake table",
    "snapshots": "folder of the dated snapshots",
    "warehouse": "folder of the warehouse tables' files",
    "quarantine": "folder for rejected pages and cards",
    "ledger": "table of the dates that are finished",
    "prefix": "folder of the Parquet files to load",
    "inbox": "folder in which the stream's Parquet files land",
    "folder": "folder of the job's checkpoint and tables",
    "crawls": "folder of the crawls' snapshots and verdicts",
    "recovered": "table for the recovered listings",
    "bucket": "storage folder to list",
    "path": "where it is stored; the lake is a table",
}


def run_query(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a named query over a data folder, and show or store its result."""
    _show_or_write(all_queries()[options.name](spark, options.data), options)


def run_list_objects(spark: SparkSession, options: argparse.Namespace) -> None:
    """List every object under a storage folder, and show or store the inventory."""
    _show_or_write(list_objects(spark, options.bucket), options)


def _show_or_write(result: DataFrame, options: argparse.Namespace) -> None:
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(options.rows, truncate=40)


def _read_selected_pages(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    if options.html:
        pages = read_page_files(spark, options.html)
    else:
        pages = read_pages(spark, options.data)
    return pages.filter(pages.crawl_date.isin(options.date)) if options.date else pages


def run_daily_load(spark: SparkSession, options: argparse.Namespace) -> None:
    """Ingest pages, write snapshots, merge into the lake and reload staging."""
    destinations = Destinations(
        Snapshots(spark, options.snapshots),
        Lake(spark, options.lake),
        Warehouse(spark, options.warehouse),
        DatedRejects(spark, options.quarantine),
    )
    pages = _read_selected_pages(spark, options)
    searches = read_input(spark, options.data, "searches")
    result = daily_load(
        pages, searches, destinations, None, options.selectors, options.strict
    )
    result.totals.orderBy(result.totals.crawl_date.desc(), "sink").show()


def run_guarded_load(spark: SparkSession, options: argparse.Namespace) -> None:
    """Load only faultless crawls, so that a bad rerun leaves a good run's rows in place."""
    lake = Lake(spark, options.lake)
    warehouse = Warehouse(spark, options.warehouse)
    load = GuardedLoad(options.crawls, lake, warehouse)
    totals = load.run(
        read_crawls(_read_selected_pages(spark, options), options.selectors),
        options.strict,
    )
    totals.orderBy(totals.crawl_date.desc()).show()


def run_recover_crawls(spark: SparkSession, options: argparse.Namespace) -> None:
    """Ingest the restyled pages under selectors repaired with the help of the earlier pages."""
    pages = [
        read_pages(spark, options.data, name)
        for name in ("restyled_pages", "listing_pages")
    ]
    recover_crawls(
        *pages, options.recovered, options.quarantine, options.selectors
    ).show()


def run_load_all(spark: SparkSession, options: argparse.Namespace) -> None:
    """Merge pages, card texts, JSON records and typed batches into the lake."""
    pages = read_pages(spark, options.data)
    table_names = ("raw_cards", "listing_records", "daily_listings")
    tables = [read_input(spark, options.data, name) for name in table_names]
    added = load_all_sources(
        options.lake, options.quarantine, pages, *tables, options.selectors
    )
    added.groupBy("source").count().show()


def run_load_runs(spark: SparkSession, options: argparse.Namespace) -> None:
    """Merge typed batches into the lake, and take the runs that landed again back out of it."""
    lake = Lake(spark, options.lake, origin=withdrawal.RUN_ORIGIN)
    sightings = read_sightings(spark, options.data)
    superseded = withdrawal.superseded_runs(sightings)
    withdrawal.withdraw_runs(lake, superseded, sightings).groupBy(
        "action"
    ).count().show()
    withdrawal.load_runs(
        lake, sightings.join(superseded, superseded.columns, "left_anti")
    )


def run_backfill(spark: SparkSession, options: argparse.Namespace) -> None:
    """Load all unfinished dates of typed listings into the snapshots and the lake."""
    backfill = Backfill(
        spark, options.snapshots, options.lake, options.ledger, by_area=True
    )
    ledger = backfill.run(read_sightings(spark, options.data))
    ledger.orderBy(ledger.snapshot_date.desc()).show()


def run_import_lake(spark: SparkSession, options: argparse.Namespace) -> None:
    """Create a lake table from an existing table of listings."""
    Lake(spark, options.lake).create(Lake(spark, options.source).read())


def run_compact(spark: SparkSession, options: argparse.Namespace) -> None:
    """Rewrite the lake into few files without exact copies."""
    Lake(spark, options.lake).compact()


def run_expired(spark: SparkSession, options: argparse.Namespace) -> None:
    """List the folders that reruns have replaced, for an operator to archive or delete."""
    for folder in STORES[options.kind](spark, options.path).expired_folders():
        print(folder)


def run_bulk_copy(spark: SparkSession, options: argparse.Namespace) -> None:
    """Append a folder of Parquet files to the staging table by column position."""
    Warehouse(spark, options.warehouse).bulk_copy(options.prefix)


def run_promote(spark: SparkSession, options: argparse.Namespace) -> None:
    """Upsert the staging table into the production table."""
    warehouse = Warehouse(spark, options.warehouse)
    warehouse.promote()
    warehouse.check(warehouse.production).show()


def run_stream(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a streaming job: until it has caught up, or for good with --every."""
    job_type = STREAMS[options.name]
    if job_type is LakeMerge and options.lake:
        job = LakeMerge(spark, options.folder, Lake(spark, options.lake))
    elif issubclass(job_type, PageJob):
        job = job_type(spark, options.folder, options.selectors)
    else:
        job = job_type(spark, options.folder)
    stream = job.read_inbox(options.inbox, options.max_files)
    if options.every:
        job.start(stream, processingTime=options.every)
        spark.streams.awaitAnyTermination()
    else:
        job.catch_up(stream)
        if options.fold and isinstance(job, UpsertJob):
            job.fold()


def run_repair_selectors(spark: SparkSession, options: argparse.Namespace) -> None:
    """Infer renamed classes from the saved pages, and print selectors that accept them."""
    print(
        infer_site_selectors(
            read_pages(spark, options.data), options.selectors
        ).to_json()
    )


def selectors_file(path: str) -> SiteSelectors:
    """The selectors in a JSON file, such as one that repair-selectors printed."""
    return SiteSelectors.from_json(Path(path).read_text("utf-8"))


def list_queries() -> None:
    """Print every named query with what it returns."""
    for package in PACKAGES:
        print(package)
        for name, query in package_queries(package).items():
            print(f"  {name:26}{query.__doc__.splitlines()[0]}")


def build_parser() -> argparse.ArgumentParser:
    """Build the CLI parser. Each subcommand uses its handler's docstring as help text."""
    parser = argparse.ArgumentParser(prog="lintel", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, handler: Callable, *locations: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for location in locations:
            subparser.add_argument(
                f"--{location}", required=True, help=_LOCATION_HELP[location]
            )
        return subparser

    add_command("list", list_queries)

    query_parser = add_command("query", run_query, "data")
    query_parser.add_argument(
        "name", choices=all_queries(), metavar="name", help="see: lintel list"
    )
    for report_parser in (
        query_parser,
        add_command("list-objects", run_list_objects, "bucket"),
    ):
        report_parser.add_argument(
            "--output", help="new folder to write the result to, as Parquet"
        )
        report_parser.add_argument(
            "--rows", type=int, default=20, help="rows to show otherwise"
        )

    sinks = ("lake", "warehouse")
    load_parsers = (
        add_command(
            "daily-load", run_daily_load, "data", "snapshots", *sinks, "quarantine"
        ),
        add_command("guarded-load", run_guarded_load, "data", "crawls", *sinks),
    )
    for load_parser in load_parsers:
        load_parser.add_argument(
            "--date", type=date.fromisoformat, nargs="+", help="default: all dates"
        )
        load_parser.add_argument(
            "--html", help="read pages from this folder of HTML files instead"
        )
        load_parser.add_argument(
            "--strict", action="store_true", help="store nothing if any input is bad"
        )

    recover_parser = add_command(
        "recover-crawls", run_recover_crawls, "data", "recovered", "quarantine"
    )
    load_all_parser = add_command(
        "load-all", run_load_all, "data", "lake", "quarantine"
    )
    add_command("load-runs", run_load_runs, "data", "lake")
    add_command("backfill", run_backfill, "data", "snapshots", "lake", "ledger")
    add_command("import-lake", run_import_lake, "source", "lake")
    add_command("compact", run_compact, "lake")
    add_command("bulk-copy", run_bulk_copy, "prefix", "warehouse")
    add_command("promote", run_promote, "warehouse")
    add_command("expired", run_expired, "path").add_argument("kind", choices=STORES)

    stream_parser = add_command("stream", run_stream, "inbox", "folder")
    stream_parser.add_argument("name", choices=STREAMS)
    stream_parser.add_argument(
        "--lake", help="the table for lake-merge; default: in the job's folder"
    )
    stream_parser.add_argument(
        "--every", help="time between batches, such as '1 minute'"
    )
    stream_parser.add_argument(
        "--max-files", type=int, help="most files to take in one batch"
    )
    stream_parser.add_argument(
        "--fold", action="store_true", help="once caught up, merge its upserts"
    )

    repair_parser = add_command("repair-selectors", run_repair_selectors, "data")
    for command_parser in (
        *load_parsers,
        recover_parser,
        load_all_parser,
        stream_parser,
        repair_parser,
    ):
        command_parser.add_argument(
            "--selectors",
            type=selectors_file,
            default=DEFAULT_SITE,
            help=selectors_file.__doc__,
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a CLI command, exiting without a traceback on :class:`LintelError`."""
    options = build_parser().parse_args(argv)
    if options.run is list_queries:
        list_queries()
        return
    logging.basicConfig(format="%(asctime)s %(name)s %(message)s")
    logging.getLogger("lintel").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session(
        f"lintel {options.command}"
    )
    try:
        options.run(spark, options)
    except LintelError as error:
        raise SystemExit(f"lintel: {error}") from error
