"""Catalog tables for reporting, and the end-to-end pipeline from the feed to the database."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from spendmap import schemas
from spendmap.operators import address_space, blocks, reports
from spendmap.sources import catalog, delimited, dimension_files
from spendmap.sources.files import Files
from spendmap.sources.jdbc import Database
from spendmap.sources.landing import LandingZone
from spendmap.sources.purchase_table import PurchaseTable
from spendmap.streaming.landing import LandFeed

REPORT_TABLES = {
    "top_categories": schemas.CATEGORY_REPORT,
    "top_products": schemas.PRODUCT_REPORT,
    "top_countries": schemas.COUNTRY_REPORT,
}


@dataclass(frozen=True)
class Warehouse:
    """A catalog ``database`` whose tables are stored under ``folder``.

    A ``suffix`` on all table names lets several warehouses share one database.
    """

    spark: SparkSession
    database: str
    folder: str
    suffix: str = ""

    def path(self, name: str) -> str:
        """Return a table's or job's storage path, fully qualified as catalogs require."""
        return Files(self.spark, self.folder).qualify(f"{self.folder}/{name}")

    def table(self, name: str) -> str:
        """Return the fully qualified table name."""
        return f"{self.database}.{name}{self.suffix}"

    def read(self, name: str) -> DataFrame:
        """Read a table written by an earlier stage."""
        return self.spark.table(self.table(name))

    def purchase_table(self, zone: LandingZone) -> PurchaseTable:
        """Create the purchase table over a landing zone if it does not exist."""
        self._create_database()
        table = PurchaseTable(zone, self.database, f"purchases{self.suffix}")
        table.declare()
        return table

    def append(self, name: str, df: DataFrame) -> DataFrame:
        """Append rows to a Parquet table, creating it if needed, and return the table."""
        self._create_database()
        df.write.saveAsTable(
            self.table(name), "parquet", "append", path=self.path(name)
        )
        return self.read(name)

    def load_networks(self, csv_path: str) -> DataFrame:
        """Append a CSV file of CIDR blocks to the ``networks`` table and return the table."""
        return self.append(
            "networks", dimension_files.read_networks(self.spark, csv_path)
        )

    def load_countries(self, csv_path: str) -> DataFrame:
        """Append a CSV file of locations to the ``countries`` table and return the table."""
        return self.append(
            "countries", dimension_files.read_countries(self.spark, csv_path)
        )

    def rebuild(self, name: str, df: DataFrame) -> DataFrame:
        """Recreate a comma-delimited table from ``df`` and return the table."""
        self._create_database()
        return delimited.rebuild_table(df, self.table(name), self.path(name))

    def rebuild_ip_ranges(self, networks: DataFrame) -> DataFrame:
        """Recreate the numeric IP range table, sorted by address within each file."""
        ranges = blocks.ip_ranges(networks)
        return self.rebuild("ip_ranges", blocks.sort_ranges_within_files(ranges))

    def rebuild_report(
        self, name: str, purchases: DataFrame, countries: DataFrame | None = None
    ) -> DataFrame:
        """Recreate one of the ``REPORT_TABLES`` and return it.

        The country report uses the stored IP ranges; ``countries`` defaults to the stored table.
        """
        if name == "top_countries":
            geo_id_locator = address_space.build_range_locator(self.read("ip_ranges"))
            countries = self.read("countries") if countries is None else countries
            return self.rebuild(
                name, reports.top_countries(purchases, geo_id_locator, countries)
            )
        report_builders = {
            "top_categories": reports.top_categories,
            "top_products": reports.top_products,
        }
        return self.rebuild(name, report_builders[name](purchases))

    def export(self, name: str, database: Database, replace: bool = False) -> DataFrame:
        """Export one of the ``REPORT_TABLES`` to a same-named database table and return that table."""
        table = f"{name}{self.suffix}"
        schema = REPORT_TABLES[name]
        if not replace:
            database.create_table(table, schema)
        database.export_folder(self.path(name), schema, table, replace)
        return database.read(table)

    def _create_database(self) -> None:
        catalog.create_database(self.spark, self.database, self.path("_database"))


def publish_feed(
    feed: DataFrame,
    zone: LandingZone,
    networks: DataFrame,
    countries: DataFrame,
    warehouse: Warehouse,
    database: Database,
    checkpoint_dir: str | None = None,
) -> dict[str, DataFrame]:
    """Ingest the available data from a ``line`` stream, rebuild the reports and export them.

    Ingestion resumes from its checkpoint and every later stage overwrites its output, so the
    pipeline is safe to rerun after any interruption. Returns the database tables by report name.
    """
    LandFeed(zone, checkpoint_dir or zone.progress).run(feed)
    purchase_table = warehouse.purchase_table(zone)
    purchase_table.attach(zone.days())
    warehouse.rebuild_ip_ranges(networks)
    for name in REPORT_TABLES:
        warehouse.rebuild_report(name, purchase_table.read(), countries)
    return {
        name: warehouse.export(name, database, replace=True) for name in REPORT_TABLES
    }
