"""Event-time windows and sessions, with watermarks that never drop rows.

Client clocks can be off by years, and one such line would advance the watermark past all valid
data. Each line's event time is therefore first validated against its arrival time. On-time lines
are out of order by at most the width of that tolerance, so a watermark delay of the same width
is safe: it only evicts state that no later line can update.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from spendmap import schemas
from spendmap.functions import feed as wire
from spendmap.functions import money, times
from spendmap.functions.times import DAY, HOUR, MINUTE
from spendmap.operators import records
from spendmap.operators.clients import SESSION_GAP_SECONDS
from spendmap.operators.derived import with_required_column
from spendmap.session import create_empty_df
from spendmap.sources.day_table import DayPartitionedTable
from spendmap.sources.ledger import TransactionalStore
from spendmap.streaming.job import (
    StreamJob,
    get_batch_name,
    skip_batch,
    make_idempotent_handler,
)

# How long before or after its event time a line may arrive and still count as on time.
MAX_EARLY = HOUR
MAX_LATE = DAY


def is_on_time(datetime_text: Column) -> Column:
    """Check for a valid event time received at most an hour early or a day late. Never null."""
    delay = F.col("received_at") - times.parse_timestamp_ntz(datetime_text)
    return delay.between(
        times.interval(-MAX_EARLY), times.interval(MAX_LATE)
    ).eqNullSafe(True)


def parse_on_time_purchases(feed: DataFrame) -> DataFrame:
    """Parse on-time lines into purchases with a watermarked ``event_time``, interpreted as UTC."""
    event_time = F.when(is_on_time(F.col("datetime")), times.parse_timestamp_utc())
    on_time_purchases = with_required_column(
        records.parse_purchases(feed), "event_time", event_time
    )
    return on_time_purchases.withWatermark(
        "event_time", f"{MAX_EARLY + MAX_LATE + 1} seconds"
    )


class CategoryWindows(StreamJob):
    """Aggregates purchase count and spend per category over sliding windows and upserts changes.

    Lines that are not on time are written unchanged to a quarantine table.
    """

    _KEY = ("window_start", "category")
    _TOTALS = "window_start timestamp_ntz, category string, cnt bigint, spend double, dt string"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        length: int = HOUR,
        slide: int = 15 * MINUTE,
    ) -> None:
        super().__init__(spark, folder)
        self.length = length
        self.slide = slide
        self._totals = DayPartitionedTable(spark, f"{folder}/windows", self._TOTALS)
        self._set_aside = f"{folder}/set_aside"

    def writers(self, feed: DataFrame) -> dict[str, DataStreamWriter]:
        window = F.window(
            "event_time", f"{self.length} seconds", f"{self.slide} seconds"
        )
        totals = (
            parse_on_time_purchases(feed)
            .groupBy(window, "category")
            .agg(F.count("*").alias("cnt"), money.sum_spend().alias("spend"))
            .select(
                _to_timestamp_ntz("window.start").alias("window_start"),
                "category",
                "cnt",
                "spend",
            )
            .withColumn("dt", F.col("window_start").cast("date").cast("string"))
        )
        quarantined_lines = feed.filter(
            ~is_on_time(wire.get_field(wire.split_line(), "datetime"))
        )
        return {
            "windows": totals.writeStream.outputMode("update").foreachBatch(
                self._upsert
            ),
            "set_aside": quarantined_lines.writeStream.format("parquet").option(
                "path", self._set_aside
            ),
        }

    def result(self) -> DataFrame:
        return self._totals.read().drop("dt")

    def set_aside(self) -> DataFrame:
        """Return the quarantined lines: too early, too late or without a valid event time."""
        return self.spark.read.schema(schemas.FEED).parquet(self._set_aside)

    def _upsert(self, updates: DataFrame, batch_id: int) -> None:
        batch_name = get_batch_name(updates, batch_id)
        if self._totals.has_read(batch_name):
            skip_batch(updates)
        self._totals.merge(batch_name, updates, self._newer_of)

    def _newer_of(self, existing: DataFrame, updates: DataFrame) -> DataFrame:
        """Return the latest totals per key. Every update raises the count, so the highest wins."""
        versions = updates.unionByName(existing).groupBy("dt", *self._KEY)
        return versions.agg(
            F.max("cnt").alias("cnt"), F.max_by("spend", "cnt").alias("spend")
        )


class StreamingSessionizer(StreamJob):
    """Groups each client's purchases into sessions, which late data may still extend or merge.

    When the watermark passes a session, it is appended to the closed sessions table and evicted
    from the state store. Open sessions are snapshotted from the state store into a separate table
    every ``publish_every`` batches and whenever a run ends. The result reads both tables as of the
    same batch, so it never shows two versions of a session. By default it lags a running stream
    by one batch; less frequent snapshots save work but increase the lag.
    """

    _SESSIONS = "client_ip string, session_start timestamp_ntz, session_end timestamp_ntz, cnt bigint"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        gap: int = SESSION_GAP_SECONDS,
        publish_every: int = 1,
    ) -> None:
        super().__init__(spark, folder)
        self.gap = gap
        self.publish_every = publish_every
        self._closed = TransactionalStore(spark, f"{folder}/closed")
        self._open = TransactionalStore(spark, f"{folder}/open")

    def writers(self, feed: DataFrame) -> dict[str, DataStreamWriter]:
        session_window = F.session_window("event_time", f"{self.gap} seconds")
        sessions = (
            records.filter_identified_clients(parse_on_time_purchases(feed))
            .groupBy("client_ip", session_window)
            .count()
        )
        handler = make_idempotent_handler(self._closed, self._store_closed)
        return {
            "sessions": sessions.writeStream.outputMode("append").foreachBatch(handler)
        }

    def run(
        self,
        feed: DataFrame,
        interval: str | None = None,
        partitions: int | None = None,
    ) -> None:
        super().run(feed, interval, partitions)
        if self._closed.last_step() is not None:
            state_metadata = self.spark.read.format("state-metadata").load(
                self.checkpoint("sessions")
            )
            self._store_open(state_metadata.first().maxBatchId)

    def result(self) -> DataFrame:
        batch_id = self._open.last_step()
        if batch_id is None:
            return create_empty_df(self.spark, self._SESSIONS)
        closed_sessions = self._closed.log(self._SESSIONS, batch_id)
        return closed_sessions.union(self._open.snapshot(self._SESSIONS, batch_id))

    def _store_closed(self, sessions: DataFrame, batch_id: int) -> None:
        if batch_id and batch_id % self.publish_every == 0:
            self._store_open(batch_id - 1)
        self._closed.commit(batch_id, log=self._as_sessions(sessions))

    def _store_open(self, batch_id: int) -> None:
        if not self._open.has(batch_id):
            reader = self.spark.read.format("statestore").option("batchId", batch_id)
            sessions = reader.load(self.checkpoint("sessions")).select("value.*")
            self._open.commit(batch_id, snapshot=self._as_sessions(sessions))

    def _as_sessions(self, sessions: DataFrame) -> DataFrame:
        return sessions.select(
            "client_ip",
            _to_timestamp_ntz("session_window.start").alias("session_start"),
            (_to_timestamp_ntz("session_window.end") - times.interval(self.gap)).alias(
                "session_end"
            ),
            F.col("count").alias("cnt"),
        )


def _to_timestamp_ntz(timestamp_col: str) -> Column:
    return times.from_epoch_seconds(F.unix_seconds(timestamp_col))
