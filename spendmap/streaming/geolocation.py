"""Geolocate the live feed while picking up new releases of the CIDR block list."""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from spendmap.operators import records
from spendmap.operators.releases import ReleaseLocator, list_release_dates
from spendmap.sources.ledger import TransactionalStore
from spendmap.streaming.job import StreamJob, make_idempotent_handler


class StreamingGeolocator(StreamJob):
    """Appends each line's geo id, looked up in the release in effect on the day it was received.

    ``read_releases`` is called for every batch, so new or corrected releases are picked up
    without a restart. The index is rebuilt only then, and rows already written never change.
    """

    _LOCATED = "line_no bigint, client_ip string, release_date date, geo_id bigint"

    def __init__(
        self, spark: SparkSession, read_releases: Callable[[], DataFrame], folder: str
    ) -> None:
        super().__init__(spark, folder)
        self._read_releases = read_releases
        self._located = TransactionalStore(spark, f"{folder}/located")
        self._locator: ReleaseLocator | None = None
        self._contents: Row | None = None

    def writers(self, feed: DataFrame) -> dict[str, DataStreamWriter]:
        day = F.col("received_at").cast("date")
        client_ips = records.parse_purchases(feed).select(
            "line_no", "client_ip", day.alias("day")
        )
        handler = make_idempotent_handler(self._located, self._locate)
        return {"lookup": client_ips.writeStream.foreachBatch(handler)}

    def result(self) -> DataFrame:
        return self._located.log(self._LOCATED)

    def _locate(self, batch: DataFrame, batch_id: int) -> None:
        first_day = batch.agg(F.min("day")).collect()[0][0] or date.max
        geolocated = self._locator_from(first_day).locate(batch, F.col("day"))
        self._located.commit(batch_id, log=geolocated.drop("day"))

    def _locator_from(self, first_day: date) -> ReleaseLocator:
        releases = self._read_releases()
        release_dates = list_release_dates(releases)
        required_dates = release_dates[
            max(bisect_right(release_dates, first_day) - 1, 0) :
        ]
        checksum = releases.agg(
            F.sum(F.xxhash64(*releases.columns).cast("decimal(20,0)"))
        ).first()
        if (
            checksum != self._contents
            or self._locator.dates[-len(required_dates) :] != required_dates
        ):
            self._locator, self._contents = (
                ReleaseLocator(releases, required_dates),
                checksum,
            )
        return self._locator
