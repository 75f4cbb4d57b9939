"""Expose the landing zone as a typed, date-partitioned catalog table."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendmap.functions import feed, money
from spendmap.schemas import PURCHASE_FIELDS
from spendmap.session import create_local_df
from spendmap.sources import catalog
from spendmap.sources.catalog import NULL_PARTITION, quote_identifier, quote_literal
from spendmap.sources.landing import Day, LandingZone, require_no_pending_swap
from spendmap.sources.line_files import SequenceFiles

# Hive's null marker: a line containing only this text is read as null.
_HIVE_NULL = r"\N"


class PurchaseTable:
    """An external table ``<name>_lines`` over the landing zone, with a typed view ``<name>``.

    The view parses the lines because Spark's CSV reader handles quotes and empty fields
    differently from the feed format. No data is copied, and only registered partitions are
    visible. Text files work in any session; SequenceFiles require Hive support (see
    ``session.with_hive_support``).
    """

    def __init__(
        self, zone: LandingZone, database: str, name: str = "purchases"
    ) -> None:
        self.zone = zone
        self.database = database
        self.name = f"{database}.{name}"
        self._spark = zone.spark
        self._view = quote_identifier(self.name)
        self._lines = quote_identifier(f"{self.name}_lines")

    def declare(self) -> None:
        """Create the database, table and view if they do not exist."""
        catalog.create_database(self._spark, self.database)
        self._spark.sql(
            f"CREATE EXTERNAL TABLE IF NOT EXISTS {self._lines} (line STRING) {self._storage()} "
            f"PARTITIONED BY (dt STRING) LOCATION {quote_literal(self.zone.root)}"
        )
        select_list = ", ".join(
            f"{_field_sql(name)} AS `{name}`" for name in PURCHASE_FIELDS
        )
        split_expr = f"split(coalesce(line, {quote_literal(_HIVE_NULL)}), {quote_literal(feed.SEPARATOR)})"
        self._spark.sql(
            f"CREATE VIEW IF NOT EXISTS {self._view} AS "
            f"SELECT {select_list}, nullif(dt, '{NULL_PARTITION}') AS dt "
            f"FROM (SELECT {split_expr} AS fields, dt FROM {self._lines})"
        )

    def attach(self, days: Iterable[Day]) -> None:
        """Register the directories for ``days`` as partitions, skipping any already registered."""
        partition_specs = " ".join(
            f"PARTITION (dt = {quote_literal(day)}) LOCATION {quote_literal(self.zone.folder(day))}"
            for day in days
        )
        if partition_specs:
            self._spark.sql(
                f"ALTER TABLE {self._lines} ADD IF NOT EXISTS {partition_specs}"
            )
        self._spark.catalog.refreshTable(self._lines)

    def detach(self, days: Iterable[str]) -> None:
        """Drop any partitions for ``days`` from the catalog without deleting their files."""
        partition_specs = ", ".join(
            f"PARTITION (dt = {quote_literal(day)})" for day in days
        )
        if partition_specs:
            self._spark.sql(
                f"ALTER TABLE {self._lines} DROP IF EXISTS {partition_specs}"
            )

    def attached_days(self) -> set[Day]:
        """Return the partition dates registered in the catalog."""
        partition_rows = self._spark.sql(f"SHOW PARTITIONS {self._lines}").collect()
        values = (row.partition.removeprefix("dt=") for row in partition_rows)
        return {
            None if value in (NULL_PARTITION, "null") else value for value in values
        }

    def attach_new_days(self) -> DataFrame:
        """Register new partitions with valid dates and return a status row per dated directory.

        ``status`` is ``known``, ``added`` or ``rejected``; ``cnt`` is the number of rows now
        visible in the table for that partition.
        """
        registered = self.attached_days()
        statuses = [
            (
                day,
                (
                    "known"
                    if day in registered
                    else "added" if is_valid_date(day) else "rejected"
                ),
            )
            for day in self.zone.days()
            if day is not None
        ]
        self.attach(day for day, status in statuses if status == "added")
        return (
            create_local_df(self._spark, statuses, "dt string, status string")
            .join(self.read().groupBy("dt").count(), "dt", "left")
            .select("dt", "status", F.coalesce("count", F.lit(0)).alias("cnt"))
        )

    def read(self) -> DataFrame:
        """Read the five typed purchase fields and ``dt`` from all registered partitions."""
        require_no_pending_swap(self._spark, self.zone.root)
        self._spark.catalog.refreshTable(self._lines)
        return self._spark.table(self._view)

    def drop(self) -> None:
        """Drop the view and table from the catalog without deleting the data files."""
        self._spark.sql(f"DROP VIEW IF EXISTS {self._view}")
        self._spark.sql(f"DROP TABLE IF EXISTS {self._lines}")

    def _storage(self) -> str:
        if not isinstance(self.zone.line_format, SequenceFiles):
            return r"USING text OPTIONS (lineSep '\n')"
        if self._spark.conf.get("spark.sql.catalogImplementation") != "hive":
            raise RuntimeError(
                "A table over SequenceFiles needs a session with Hive support."
            )
        return (
            "ROW FORMAT SERDE 'org.apache.hadoop.hive.serde2.lazy.LazySimpleSerDe' "
            "WITH SERDEPROPERTIES ('serialization.last.column.takes.rest' = 'true') "
            "STORED AS SEQUENCEFILE"
        )


def _field_sql(name: str) -> str:
    """Return the SQL equivalent of ``feed.get_field``, since persistent views require SQL text."""
    field_expr = f"get(fields, {PURCHASE_FIELDS.index(name)})"
    if name != "price":
        return field_expr
    price_expr = f"try_cast({field_expr} AS DOUBLE)"
    is_valid = f"{field_expr} RLIKE r'{money.PRICE_PATTERN}' AND abs({price_expr}) < double('Infinity')"
    return f"CASE WHEN {is_valid} THEN {price_expr} END"


def is_valid_date(day: str) -> bool:
    """Return whether a ``yyyy-MM-dd`` partition value is a valid calendar date."""
    try:
        date.fromisoformat(day)
    except ValueError:
        return False
    return True
