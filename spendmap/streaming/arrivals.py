"""Deduplication and burst detection over a lookback window of recently received lines.

State keyed by line text or by client would route all lines from a hot key through one task,
just when these rules matter most. Instead, each batch is unioned with a short buffer of the
preceding lines and reduced map-side. That lookback buffer is the only state, so idle keys
expire automatically. The feed must arrive in ``received_at`` order.
"""

from __future__ import annotations

from abc import abstractmethod

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from spendmap import schemas
from spendmap.functions import times
from spendmap.operators import ranking, records
from spendmap.session import cached
from spendmap.sources.ledger import TransactionalStore
from spendmap.streaming.job import StreamJob, make_idempotent_handler

_ARRIVAL_ORDER = ("received_at", "line_no")


class _LookBackJob(StreamJob):
    """Commits each batch's output together with the lookback buffer for the next batch."""

    _TAIL: str
    _FINDINGS: str

    def __init__(self, spark: SparkSession, folder: str, look_back: int) -> None:
        super().__init__(spark, folder)
        self._look_back = look_back
        self._ledger = TransactionalStore(spark, f"{folder}/tables")

    def writers(self, feed: DataFrame) -> dict[str, DataStreamWriter]:
        handler = make_idempotent_handler(self._ledger, self._handle)
        return {"arrivals": self._select(feed).writeStream.foreachBatch(handler)}

    def result(self) -> DataFrame:
        return self._ledger.log(self._FINDINGS)

    def remembered(self) -> DataFrame:
        """Return the lookback buffer: the lines that can still affect later batches."""
        return self._ledger.snapshot(self._TAIL)

    def _handle(self, batch: DataFrame, batch_id: int) -> None:
        buffered_lines = self._ledger.snapshot(self._TAIL, batch_id - 1).withColumn(
            "is_new", F.lit(False)
        )
        lines = batch.withColumn("is_new", F.lit(True)).unionByName(buffered_lines)
        with cached(self._thin_out(lines)) as candidates:
            received_epoch = times.to_epoch_seconds("received_at")
            latest_epoch = candidates.agg(F.max(received_epoch)).collect()[0][0] or 0
            recent_lines = candidates.filter(
                received_epoch >= latest_epoch - self._look_back
            ).select(*batch.columns)
            self._ledger.commit(
                batch_id, log=self._find(candidates), snapshot=recent_lines
            )

    @abstractmethod
    def _select(self, feed: DataFrame) -> DataFrame:
        """Select the rows and columns of the feed that the rule needs."""

    @abstractmethod
    def _thin_out(self, lines: DataFrame) -> DataFrame:
        """Reduce to a bounded row count per key and time bucket without changing the output."""

    @abstractmethod
    def _find(self, candidates: DataFrame) -> DataFrame:
        """Apply the rule and return the output rows for the new lines."""


class LineDeduplicator(_LookBackJob):
    """Appends each line unless the same text arrived at most ``within`` seconds earlier.

    Dropped duplicates also count as earlier arrivals.
    """

    _TAIL = _FINDINGS = schemas.FEED

    def __init__(
        self, spark: SparkSession, folder: str, within: int = 10 * times.MINUTE
    ) -> None:
        super().__init__(spark, folder, look_back=within)
        self.within = within

    def _select(self, feed: DataFrame) -> DataFrame:
        return feed.select("line_no", "received_at", "line")

    def _thin_out(self, lines: DataFrame) -> DataFrame:
        """Aggregate to the first and last occurrence of each text per time bucket.

        Only the first can survive deduplication, and only the last affects later buckets.
        """
        bucket = times.slot(times.to_epoch_seconds("received_at"), self.within)
        return lines.groupBy("line", bucket.alias("slot")).agg(
            F.min(F.struct("received_at", "is_new", "line_no")).alias("opener"),
            F.max("received_at").alias("received_at"),
            F.max_by("line_no", "received_at").alias("line_no"),
        )

    def _find(self, candidates: DataFrame) -> DataFrame:
        last_seen = F.lag("received_at").over(
            Window.partitionBy("line").orderBy("slot")
        )
        gap = F.col("opener.received_at") - last_seen
        return (
            candidates.withColumn(
                "is_resend", (gap <= times.interval(self.within)).eqNullSafe(True)
            )
            .filter(F.col("opener.is_new") & ~F.col("is_resend"))
            .select("opener.line_no", "opener.received_at", "line")
        )


class BurstAlerts(_LookBackJob):
    """Appends one alert when a client reaches a rate of ``lines`` lines in ``within`` seconds.

    Further alerts for that client are suppressed until one of its lines arrives below that rate.
    """

    _TAIL = "line_no bigint, client_ip string, received_at timestamp_ntz"
    _FINDINGS = f"{_TAIL}, burst_start timestamp_ntz"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        lines: int = 5,
        within: int = times.MINUTE,
    ) -> None:
        # Double the lookback: an alert also depends on whether the previous line was in a burst.
        super().__init__(spark, folder, look_back=2 * within)
        self.lines = lines
        self.within = within

    def _select(self, feed: DataFrame) -> DataFrame:
        purchases = records.filter_identified_clients(records.parse_purchases(feed))
        return purchases.select("line_no", "client_ip", "received_at")

    def _thin_out(self, lines: DataFrame) -> DataFrame:
        """Keep the first and last ``self.lines`` rows per client and time bucket.

        Only the first rows can start a burst, and only the last rows affect later buckets.
        """
        bucketed_lines = lines.withColumn(
            "slot", times.slot(times.to_epoch_seconds("received_at"), self.within)
        )
        first_lines, last_lines = (
            ranking.top_k_per_group(
                bucketed_lines, ["client_ip", "slot"], order, self.lines
            ).drop("pos")
            for order in (_ARRIVAL_ORDER, [F.desc(column) for column in _ARRIVAL_ORDER])
        )
        return first_lines.union(last_lines).repartition("client_ip").distinct()

    def _find(self, candidates: DataFrame) -> DataFrame:
        client_window = Window.partitionBy("client_ip").orderBy(*_ARRIVAL_ORDER)
        elapsed = F.col("received_at") - F.col("burst_start")
        return (
            candidates.withColumn(
                "burst_start", F.lag("received_at", self.lines - 1).over(client_window)
            )
            .withColumn(
                "is_fast", (elapsed <= times.interval(self.within)).eqNullSafe(True)
            )
            .withColumn("was_fast", F.lag("is_fast", 1, False).over(client_window))
            .filter(F.col("is_new") & F.col("is_fast") & ~F.col("was_fast"))
            .select("line_no", "client_ip", "received_at", "burst_start")
        )
