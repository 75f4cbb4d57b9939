"""Day-partitioned tables that are updated incrementally, without recomputing history."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from spendmap.functions import money
from spendmap.operators import geo_reports, records
from spendmap.operators.geolocation import Locator
from spendmap.operators.totals import cents_to_spend, roll_up, totals_by
from spendmap.sources.day_table import DayPartitionedTable, is_in_days
from spendmap.streaming.job import StreamJob, get_batch_name


def overwrite_day_partitions(df: DataFrame, folder: str) -> DataFrame:
    """Overwrite the daily partitions present in ``df`` and return the full table at ``folder``."""
    table = DayPartitionedTable(df.sparkSession, folder, df.schema.toNullable())
    table.replace_days(df)
    return table.read()


def refresh_daily_top_countries(
    purchases: DataFrame,
    geo_id_locator: Locator,
    countries: DataFrame,
    folder: str,
    days: Sequence[str] | None = None,
) -> DataFrame:
    """Recompute the daily country ranking, reading and overwriting only ``days`` if given.

    If a recomputed day no longer has any countries, its existing rows are deleted.
    """
    if days is not None:
        purchases = purchases.filter(is_in_days(F.col("dt"), days))
    ranking = geo_reports.daily_top_countries(purchases, geo_id_locator, countries)
    table = DayPartitionedTable(
        purchases.sparkSession, folder, ranking.schema.toNullable()
    )
    table.replace_days(ranking, table.days() if days is None else days)
    return table.read()


class DailyProductTotals(StreamJob):
    """Purchase count and spend per day, category and product, updated by batch or streaming input.

    Spend is stored in exact cents, so the totals do not depend on batch boundaries.
    """

    _KEY = ("dt", "category", "product")
    _TOTALS = f"dt string, category string, product string, cnt bigint, cents {money.CENTS_TYPE}"

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.table = DayPartitionedTable(spark, f"{folder}/totals", self._TOTALS)

    def add(self, batch_name: str, purchases: DataFrame) -> None:
        """Upsert purchase totals into their daily partitions. Idempotent per ``batch_name``."""
        self.table.merge(batch_name, totals_by(purchases, *self._KEY), self._sum_of)

    def writers(self, feed: DataFrame) -> dict[str, DataStreamWriter]:
        purchases = records.parse_purchases(records.with_event_day(feed))
        return {
            "totals": purchases.select(*self._KEY, "price").writeStream.foreachBatch(
                self._add
            )
        }

    def result(self) -> DataFrame:
        return cents_to_spend(self.table.read())

    def _add(self, purchases: DataFrame, batch_id: int) -> None:
        self.add(get_batch_name(purchases, batch_id), purchases)

    def _sum_of(self, existing_totals: DataFrame, batch_totals: DataFrame) -> DataFrame:
        return roll_up(batch_totals.unionByName(existing_totals), *self._KEY)
