"""Purchase analytics on Spark: ingest the feed, maintain its tables and publish reports."""

from __future__ import annotations

import inspect
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from spendmap import plans, sql_functions
from spendmap.jobs.daily_tables import DailyProductTotals
from spendmap.jobs.report_runner import REPORT_SCHEMAS, ReportRequest, run_report
from spendmap.jobs.upkeep import PartitionArchive, PartitionRestorer
from spendmap.jobs.warehouse import REPORT_TABLES, Warehouse, publish_feed
from spendmap.operators import geolocation, quality, records
from spendmap.session import CATALOG_SETTING, build_session, with_hive_support
from spendmap.sources import dimension_files, synthetic
from spendmap.sources.inputs import Inputs
from spendmap.sources.jdbc import PASSWORD_VARIABLE, Database
from spendmap.sources.landing import ALL_FILES, COMPACT_FILE_BYTES, LandingZone
from spendmap.sources.line_files import FORMATS, TEXT
from spendmap.sources.purchase_table import PurchaseTable
from spendmap.streaming.arrivals import BurstAlerts, LineDeduplicator
from spendmap.streaming.event_time import CategoryWindows, StreamingSessionizer
from spendmap.streaming.feeds import (
    FILES_PER_BATCH,
    read_timestamped_stream,
    read_text_stream,
)
from spendmap.streaming.geolocation import StreamingGeolocator
from spendmap.streaming.job import DEFAULT_INTERVAL, StreamJob
from spendmap.streaming.landing import ROLL_AFTER_LINES, LandFeed
from spendmap.streaming.rankings import (
    LiveTopCategories,
    LiveTopCountries,
    LiveTopProducts,
)

_STREAM_JOB_FACTORIES: dict[str, Callable[[Inputs, str], StreamJob]] = {
    "top-categories": lambda inputs, folder: LiveTopCategories(inputs.spark, folder),
    "top-products": lambda inputs, folder: LiveTopProducts(inputs.spark, folder),
    "top-countries": lambda inputs, folder: LiveTopCountries(
        geolocation.build_geo_id_locator(inputs.networks), inputs.countries, folder
    ),
    "geolocation": lambda inputs, folder: StreamingGeolocator(
        inputs.spark, lambda: inputs.network_releases, folder
    ),
    "windows": lambda inputs, folder: CategoryWindows(inputs.spark, folder),
    "sessions": lambda inputs, folder: StreamingSessionizer(inputs.spark, folder),
    "resends": lambda inputs, folder: LineDeduplicator(inputs.spark, folder),
    "bursts": lambda inputs, folder: BurstAlerts(inputs.spark, folder),
    "daily-totals": lambda inputs, folder: DailyProductTotals(inputs.spark, folder),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected subcommand."""
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("spendmap").setLevel(logging.INFO)
    args = _build_parser().parse_args(argv)
    args.action(args)


def _report(args: Namespace) -> None:
    """Run a report on landed SequenceFiles and publish it to a database table."""
    try:
        request = ReportRequest(
            args.name, args.pattern, args.blocks, args.locations, args.strict
        )
    except ValueError as error:
        args.parser.error(str(error))
    if not args.url:
        args.parser.error("--url is required.")
    database = Database.at(build_session(), args.url, args.user)
    run_report(request, database, args.table, args.append)


def _cmd_land(args: Namespace) -> None:
    """Stream new text files from a directory into the landing zone."""
    zone = _build_landing_zone(args)
    feed = read_text_stream(zone.spark, args.inbox, args.files_per_batch)
    job = LandFeed(zone, args.progress or zone.progress, args.lines_per_file)
    job.run(feed, None if args.once else args.interval)


def _publish(args: Namespace) -> None:
    """Ingest new files, rebuild the three report tables and export them to a database."""
    zone = _build_landing_zone(args, _build_hive_session())
    inputs = Inputs(zone.spark, args.tables)
    publish_feed(
        read_text_stream(zone.spark, args.inbox),
        zone,
        inputs.networks,
        inputs.countries,
        Warehouse(zone.spark, args.database, args.warehouse),
        Database.at(zone.spark, args.url, args.user),
        args.progress,
    )


def _cmd_stream(args: Namespace) -> None:
    """Run a streaming job on Parquet files of timestamped lines as they arrive in a directory."""
    spark = build_session()
    job = _STREAM_JOB_FACTORIES[args.job](Inputs(spark, args.tables), args.folder)
    feed = read_timestamped_stream(spark, args.inbox, args.files_per_batch)
    job.run(feed, None if args.once else args.interval)
    job.result().show(truncate=60)


def _cmd_backfill(args: Namespace) -> None:
    """Overwrite daily partitions in the landing zone with lines from the given text files."""
    zone = _build_landing_zone(args)
    zone.backfill(_read_source_lines(zone, args))


def _cmd_compact(args: Namespace) -> None:
    """Compact small files in the landing zone's daily partitions."""
    _build_landing_zone(args).compact(args.target_bytes, args.only)


def _cmd_attach(args: Namespace) -> None:
    """Create the purchase table over the landing zone if needed and register missing partitions."""
    _print_by_day(_build_purchase_table(args).attach_new_days())


def _cmd_reconcile(args: Namespace) -> None:
    """Reconcile against the feed archive: count sent, landed, missing and extra lines per day."""
    zone = _build_landing_zone(args)
    _print_by_day(
        quality.reconcile_landing(_read_source_lines(zone, args), zone.read())
    )


def _cmd_restore(args: Namespace) -> None:
    """Restore daily partitions that differ from the feed archive and count the changed lines."""
    zone = _build_landing_zone(args)
    changes = PartitionRestorer(zone, args.changes).restore(
        _read_source_lines(zone, args)
    )
    _print_by_day(changes.groupBy("dt").count())


def _cmd_archive(args: Namespace) -> None:
    """Move purchase table partitions older than a cutoff date into a compressed archive."""
    for day in PartitionArchive(_build_purchase_table(args), args.to).retire_before(
        args.before
    ):
        print(day)


def _cmd_recover(args: Namespace) -> None:
    """Complete a file swap left pending by an interrupted job."""
    _build_landing_zone(args).recover()


def _cmd_load(args: Namespace) -> None:
    """Append a CSV file of CIDR blocks or locations to its table."""
    warehouse = _build_warehouse(args)
    load = (
        warehouse.load_networks
        if args.table == "networks"
        else warehouse.load_countries
    )
    load(args.file)


def _cmd_ranges(args: Namespace) -> None:
    """Rebuild the IP range table from the loaded CIDR blocks."""
    warehouse = _build_warehouse(args)
    warehouse.rebuild_ip_ranges(warehouse.read("networks"))


def _cmd_functions(args: Namespace) -> None:
    """Register ipToGeo (backed by the loaded blocks) and the other IP functions in the catalog."""
    warehouse = _build_warehouse(args)
    sql_functions.install(
        warehouse.read("networks"), args.database, warehouse.path("functions")
    )


def _cmd_store(args: Namespace) -> None:
    """Rebuild a report table from the purchase table and the other warehouse tables."""
    warehouse = _build_warehouse(args)
    warehouse.rebuild_report(args.report, warehouse.read(args.table))


def _cmd_export(args: Namespace) -> None:
    """Export a stored report to the database table of the same name, using a single writer."""
    warehouse = _build_warehouse(args)
    database = Database.at(warehouse.spark, args.url, args.user)
    warehouse.export(args.report, database, args.replace)


def _cmd_generate(args: Namespace) -> None:
    """Write synthetic feed lines to text files for load testing."""
    networks = dimension_files.read_networks(build_session(), args.blocks)
    purchases = synthetic.generate_purchases(
        networks, args.count, args.start, args.end, args.seed
    )
    TEXT.write(records.format_purchases(purchases), args.output)


def _cmd_jobs(args: Namespace) -> None:
    """List the built-in jobs."""
    for name, job in plans.all_jobs().items():
        print(f"{name:28} {inspect.getdoc(job).splitlines()[0]}")


def _cmd_run(args: Namespace) -> None:
    """Run a built-in job on a directory of input tables."""
    result = plans.all_jobs()[args.job](build_session(), args.data_dir)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=60)


def _build_hive_session() -> SparkSession:
    """Return a Hive-enabled session, which persists tables across commands and reads SequenceFiles."""
    active_session = SparkSession.getActiveSession()
    return with_hive_support(
        active_session or build_session(settings={CATALOG_SETTING: "hive"})
    )


def _build_landing_zone(
    args: Namespace, spark: SparkSession | None = None
) -> LandingZone:
    return LandingZone(spark or build_session(), args.root, FORMATS[args.format])


def _build_purchase_table(args: Namespace) -> PurchaseTable:
    table = PurchaseTable(
        _build_landing_zone(args, _build_hive_session()), args.database, args.table
    )
    table.declare()
    return table


def _build_warehouse(args: Namespace) -> Warehouse:
    return Warehouse(_build_hive_session(), args.database, args.warehouse)


def _read_source_lines(zone: LandingZone, args: Namespace) -> DataFrame:
    return zone.spark.read.text(args.source, lineSep="\n").toDF("line")


def _print_by_day(df: DataFrame) -> None:
    for row in df.orderBy("dt").toLocalIterator():
        print(*row)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="spendmap", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(name: str, action: Callable[[Namespace], None]) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        subparser.set_defaults(action=action, parser=subparser)
        return subparser

    def add_zone_command(
        name: str, action: Callable[[Namespace], None]
    ) -> ArgumentParser:
        subparser = add_command(name, action)
        subparser.add_argument("root", help="the landing zone")
        subparser.add_argument("--format", choices=FORMATS, default="sequence")
        return subparser

    def add_table_command(
        name: str, action: Callable[[Namespace], None]
    ) -> ArgumentParser:
        subparser = add_zone_command(name, action)
        subparser.add_argument("--database", required=True, help="the catalog database")
        subparser.add_argument("--table", default="purchases")
        return subparser

    def add_warehouse_command(
        name: str, action: Callable[[Namespace], None]
    ) -> ArgumentParser:
        subparser = add_command(name, action)
        _add_warehouse_options(subparser)
        return subparser

    report = add_command("report", _report)
    report.add_argument("name", nargs="?", help=", ".join(REPORT_SCHEMAS))
    report.add_argument("pattern", nargs="?", help="such as /events/2017/10/*/*")
    report.add_argument("--blocks", help="the block CSV file, for top10countries")
    report.add_argument("--locations", help="the location CSV file, for top10countries")
    _add_login_options(report, required=False)
    report.add_argument("--table", help="by default the report's name")
    report.add_argument(
        "--append", action="store_true", help="add to an existing table"
    )
    report.add_argument(
        "--strict", action="store_true", help="fail on a short line or bad price"
    )

    land = add_zone_command("land", _cmd_land)
    _add_stream_options(land)
    land.add_argument("--lines-per-file", type=int, default=ROLL_AFTER_LINES)

    publish = add_zone_command("publish", _publish)
    publish.add_argument(
        "--inbox", required=True, help="the folder that the collector fills"
    )
    publish.add_argument(
        "--tables", default=".", help="the folder with networks and countries"
    )
    _add_warehouse_options(publish)
    _add_login_options(publish, required=True)
    for ingest_parser in (land, publish):
        ingest_parser.add_argument(
            "--progress", help="where to save progress; by default beside the zone"
        )

    stream = add_command("stream", _cmd_stream)
    stream.add_argument("job", choices=_STREAM_JOB_FACTORIES)
    stream.add_argument(
        "folder", help="where the job keeps its progress and its output"
    )
    stream.add_argument(
        "--tables", default=".", help="the folder with the tables for lookups"
    )
    _add_stream_options(stream)

    add_zone_command("backfill", _cmd_backfill).add_argument(
        "source", help="text files or a pattern"
    )

    compact = add_zone_command("compact", _cmd_compact)
    compact.add_argument("--target-bytes", type=int, default=COMPACT_FILE_BYTES)
    compact.add_argument("--only", default=ALL_FILES, help="such as 2017/10/*/*")

    add_zone_command("recover", _cmd_recover)
    add_zone_command("reconcile", _cmd_reconcile).add_argument(
        "source", help="the archive's text files"
    )

    restore = add_zone_command("restore", _cmd_restore)
    restore.add_argument(
        "source", help="the archive's text files, which must hold all days"
    )
    restore.add_argument(
        "--changes", required=True, help="where to keep the removed lines"
    )

    add_table_command("attach", _cmd_attach)

    archive = add_table_command("archive", _cmd_archive)
    archive.add_argument("--before", required=True, type=date.fromisoformat)
    archive.add_argument("--to", required=True, help="the archive's folder")

    load = add_warehouse_command("load", _cmd_load)
    load.add_argument("table", choices=["networks", "countries"])
    load.add_argument("file")

    add_warehouse_command("ranges", _cmd_ranges)
    add_warehouse_command("functions", _cmd_functions)

    store = add_warehouse_command("store", _cmd_store)
    store.add_argument("report", choices=REPORT_TABLES)
    store.add_argument("--table", default="purchases", help="the table to report on")

    export = add_warehouse_command("export", _cmd_export)
    export.add_argument("report", choices=REPORT_TABLES)
    export.add_argument(
        "--replace", action="store_true", help="do not keep the table's rows"
    )
    _add_login_options(export, required=True)

    generate = add_command("generate", _cmd_generate)
    generate.add_argument("count", type=int)
    generate.add_argument("output", help="a new folder")
    generate.add_argument(
        "--blocks", required=True, help="the block CSV file to draw from"
    )
    generate.add_argument("--start", required=True, type=datetime.fromisoformat)
    generate.add_argument("--end", required=True, type=datetime.fromisoformat)
    generate.add_argument("--seed", type=int, default=0)

    add_command("jobs", _cmd_jobs)

    run = add_command("run", _cmd_run)
    run.add_argument("job", choices=plans.all_jobs(), metavar="job")
    run.add_argument("data_dir")
    run.add_argument(
        "--output", help="a new folder for the result as Parquet; else it is shown"
    )
    return parser


def _add_stream_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--inbox", required=True, help="the folder that the collector fills"
    )
    parser.add_argument("--files-per-batch", type=int, default=FILES_PER_BATCH)
    parser.add_argument("--interval", default=DEFAULT_INTERVAL)
    parser.add_argument(
        "--once", action="store_true", help="stop after the files that are there"
    )


def _add_warehouse_options(parser: ArgumentParser) -> None:
    parser.add_argument("--database", required=True, help="the catalog database")
    parser.add_argument("--warehouse", required=True, help="the folder for its tables")


def _add_login_options(parser: ArgumentParser, required: bool) -> None:
    parser.add_argument(
        "--url", required=required, help="the JDBC address to publish to"
    )
    parser.add_argument("--user", help=f"its password is read from {PASSWORD_VARIABLE}")
