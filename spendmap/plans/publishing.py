"""Jobs that publish their results to a relational database.

They use the database configured in ``spark.spendmap.jdbc.url``. Without that setting they fall
back to an embedded database, which only works when Spark runs in a single process.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendmap import schemas
from spendmap.jobs import report_runner, warehouse
from spendmap.jobs.report_runner import REPORT_SCHEMAS, ReportRequest
from spendmap.jobs.warehouse import Warehouse
from spendmap.operators import geolocation, records, reports
from spendmap.plans._workspace import backfill_landing_zone, create_workspace, restore
from spendmap.sources.inputs import Inputs
from spendmap.sources.jdbc import Database
from spendmap.sources.landing import LandingZone
from spendmap.sources.line_files import SEQUENCE, TEXT
from spendmap.streaming.feeds import FeedReplay


def feed_to_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline from feed to database and return the union of the three reports."""
    inputs = Inputs(spark, data_dir)
    workspace = create_workspace(spark)
    database = Database.configured(spark)
    replay = FeedReplay(inputs.purchase_lines, workspace.path("replay"), batches=2)
    replay.release()
    zone = LandingZone(spark, workspace.path("events"), TEXT)
    tables = warehouse.publish_feed(
        replay.stream(), zone, inputs.networks, inputs.countries, workspace, database
    )
    union_df = _union_reports(
        {name.removeprefix("top_"): table for name, table in tables.items()}
    )
    return union_df.select(
        "report", "category", "product", "country_name", "cnt", "value"
    )


def run_report_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the feed and overwrite a database table with the ``top10categories`` report."""
    workspace, zone = _land_feed(spark, data_dir)
    return _publish(_build_report_request("top10categories", zone), workspace)


def run_report_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the feed and overwrite a database table with the ``top10products`` report."""
    workspace, zone = _land_feed(spark, data_dir)
    return _publish(_build_report_request("top10products", zone), workspace)


def run_report_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the feed and overwrite the ``top10countries`` table, using the raw dimension files."""
    workspace, zone = _land_feed(spark, data_dir)
    dimension_files = _restore_dimension_files(Inputs(spark, data_dir), workspace)
    return _publish(
        _build_report_request("top10countries", zone, *dimension_files), workspace
    )


def run_all_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the feed once, publish every report by name and return the union of their tables."""
    workspace, zone = _land_feed(spark, data_dir)
    dimension_files = _restore_dimension_files(Inputs(spark, data_dir), workspace)
    requests = [
        _build_report_request(name, zone, *dimension_files) for name in REPORT_SCHEMAS
    ]
    return _union_reports(
        {request.report: _publish(request, workspace) for request in requests}
    )


def run_report_append(spark: SparkSession, data_dir: str, runs: int = 2) -> DataFrame:
    """Land the feed and append ``top10categories`` to the same database table on every run."""
    database = Database.configured(spark)
    workspace, zone = _land_feed(spark, data_dir)
    request = _build_report_request("top10categories", zone)
    table = request.report + workspace.suffix
    database.create_table(table, REPORT_SCHEMAS[request.report])
    for _ in range(runs):
        report_runner.run_report(request, database, table, append=True)
    return database.read(table)


def export_report_to_database(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the product report as delimited files and export them to a typed database table."""
    database = Database.configured(spark)
    workspace = create_workspace(spark)
    workspace.rebuild(
        "top_products", reports.top_products(Inputs(spark, data_dir).purchases)
    )
    return workspace.export("top_products", database)


def export_country_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the country report as delimited files and export them to a typed database table."""
    database = Database.configured(spark)
    workspace = create_workspace(spark)
    inputs = Inputs(spark, data_dir)
    locator = geolocation.build_geo_id_locator(inputs.networks)
    report = reports.top_countries(inputs.purchases, locator, inputs.countries)
    workspace.rebuild("top_countries", report)
    return workspace.export("top_countries", database)


def load_files_and_export_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load both dimension files, rebuild the IP ranges, and write and export the country report."""
    database = Database.configured(spark)
    workspace = create_workspace(spark)
    inputs = Inputs(spark, data_dir)
    blocks_file, locations_file = _restore_dimension_files(inputs, workspace)
    workspace.load_networks(blocks_file)
    workspace.load_countries(locations_file)
    workspace.rebuild_ip_ranges(workspace.read("networks"))
    workspace.rebuild_report("top_countries", inputs.purchases)
    return workspace.export("top_countries", database)


def sink_jdbc_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the feed's top categories over JDBC, then overwrite them with the purchase table's."""
    database = Database.configured(spark)
    table = "categories" + create_workspace(spark).suffix
    for report in _build_category_reports(Inputs(spark, data_dir)):
        database.replace(report, table)
    return database.read(table)


def sink_jdbc_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the top categories of both the feed and the purchase table to one database table."""
    database = Database.configured(spark)
    table = "categories" + create_workspace(spark).suffix
    database.create_table(table, schemas.CATEGORY_REPORT)
    for report in _build_category_reports(Inputs(spark, data_dir)):
        database.append(report, table)
    return database.read(table)


def _build_category_reports(inputs: Inputs) -> list[DataFrame]:
    sources = [records.parse_purchases(inputs.purchase_lines), inputs.purchases]
    return [reports.top_categories(purchases) for purchases in sources]


def _land_feed(spark: SparkSession, data_dir: str) -> tuple[Warehouse, LandingZone]:
    workspace = create_workspace(spark)
    return workspace, backfill_landing_zone(
        Inputs(spark, data_dir).purchase_lines, workspace, SEQUENCE
    )


def _restore_dimension_files(inputs: Inputs, workspace: Warehouse) -> tuple[str, str]:
    blocks_file = restore(inputs.network_lines, workspace, "blocks.csv")
    return blocks_file, restore(inputs.country_lines, workspace, "locations.csv")


def _union_reports(tables: dict[str, DataFrame]) -> DataFrame:
    labelled = [
        table.select(F.lit(name).alias("report"), "*") for name, table in tables.items()
    ]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), labelled)


def _build_report_request(
    name: str, zone: LandingZone, *dimension_files: str
) -> ReportRequest:
    return ReportRequest(name, zone.pattern(), *dimension_files, allow_empty=True)


def _publish(request: ReportRequest, workspace: Warehouse) -> DataFrame:
    database = Database.configured(workspace.spark)
    table = request.report + workspace.suffix
    report_runner.run_report(request, database, table)
    return database.read(table)
