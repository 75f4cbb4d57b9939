"""The three main top-k reports, updated incrementally from the feed without rereading input."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from spendmap import schemas
from spendmap.functions import money
from spendmap.operators import records, reports
from spendmap.operators.geolocation import Locator
from spendmap.operators.reports import REPORT_SIZE
from spendmap.operators.totals import roll_up
from spendmap.sources.ledger import TransactionalStore
from spendmap.streaming.job import StreamJob, make_idempotent_handler


class LiveTopCategories(StreamJob):
    """Counts categories in the state store and replaces the published ranking after each batch."""

    def __init__(self, spark: SparkSession, folder: str, k: int = REPORT_SIZE) -> None:
        super().__init__(spark, folder)
        self.k = k
        self._report = TransactionalStore(spark, f"{folder}/report")

    def writers(self, feed: DataFrame) -> dict[str, DataStreamWriter]:
        top_categories = reports.top_categories(records.parse_purchases(feed), self.k)
        handler = make_idempotent_handler(self._report, self._publish)
        return {
            "counts": top_categories.writeStream.outputMode("complete").foreachBatch(
                handler
            )
        }

    def result(self) -> DataFrame:
        return self._report.snapshot(schemas.CATEGORY_REPORT)

    def _publish(self, top_categories: DataFrame, batch_id: int) -> None:
        self._report.commit(batch_id, snapshot=top_categories)


class LiveTopProducts(StreamJob):
    """Counts all products in the state store and upserts the changed counts into the report.

    Counts only increase, so a product can only enter the report in a batch that updates its count.
    It is therefore enough to rank the existing report rows together with the updates, and the
    long tail is never read back.
    """

    def __init__(self, spark: SparkSession, folder: str, k: int = REPORT_SIZE) -> None:
        super().__init__(spark, folder)
        self.k = k
        self._report = TransactionalStore(spark, f"{folder}/report")

    def writers(self, feed: DataFrame) -> dict[str, DataStreamWriter]:
        counts = reports.count_by_product(records.parse_purchases(feed))
        handler = make_idempotent_handler(self._report, self._upsert)
        return {"counts": counts.writeStream.outputMode("update").foreachBatch(handler)}

    def result(self) -> DataFrame:
        return self._report.snapshot(schemas.PRODUCT_REPORT)

    def _upsert(self, updates: DataFrame, batch_id: int) -> None:
        existing = self._report.snapshot(schemas.PRODUCT_REPORT, batch_id - 1).drop(
            "pos"
        )
        candidates = updates.unionByName(existing).groupBy("category", "product")
        latest_counts = candidates.agg(F.max("cnt").alias("cnt"))
        self._report.commit(
            batch_id, snapshot=reports.rank_products(latest_counts, self.k)
        )


class LiveTopCountries(StreamJob):
    """Adds each batch's spend per geo id to running totals and replaces the published ranking.

    The lookup runs on each batch as a static DataFrame, so purchases can be pre-aggregated by IP
    address, which a streaming query with its own aggregation would not allow.
    """

    _TOTALS = f"geo_id bigint, cnt bigint, cents {money.CENTS_TYPE}"
    _REPORT = f"geo_id bigint, {schemas.COUNTRY_REPORT}"

    def __init__(
        self,
        geo_id_locator: Locator,
        countries: DataFrame,
        folder: str,
        k: int = REPORT_SIZE,
    ) -> None:
        super().__init__(countries.sparkSession, folder)
        self.by_id = geo_id_locator
        self.countries = countries
        self.k = k
        self._totals = TransactionalStore(self.spark, f"{folder}/totals")
        self._report = TransactionalStore(self.spark, f"{folder}/report")

    def writers(self, feed: DataFrame) -> dict[str, DataStreamWriter]:
        purchases = records.parse_purchases(feed).select("client_ip", "price")
        handler = make_idempotent_handler(self._report, self._publish)
        return {"totals": purchases.writeStream.foreachBatch(handler)}

    def result(self) -> DataFrame:
        return self._report.snapshot(self._REPORT)

    def _publish(self, purchases: DataFrame, batch_id: int) -> None:
        if not self._totals.has(batch_id):
            batch_totals = reports.totals_by_location(
                records.filter_identified_clients(purchases), self.by_id
            )
            combined_totals = batch_totals.unionByName(
                self._totals.snapshot(self._TOTALS, batch_id - 1)
            )
            self._totals.commit(batch_id, snapshot=roll_up(combined_totals, "geo_id"))
        totals = self._totals.snapshot(self._TOTALS, batch_id)
        self._report.commit(
            batch_id, snapshot=reports.rank_geo_ids(totals, self.countries, self.k)
        )
