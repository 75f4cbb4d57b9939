"""Base class and helpers for streaming jobs: checkpointing, startup and idempotent batches."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from spendmap.session import using_settings
from spendmap.sources.files import Files
from spendmap.sources.ledger import TransactionalStore

# Default trigger interval, which also bounds how long a landed file stays open.
DEFAULT_INTERVAL = "10 seconds"

BatchHandler = Callable[[DataFrame, int], None]

_SPARK_CONFIGS = {
    # Evict expired state in the next batch with data instead of running an extra, empty batch.
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
    # Merge sessions map-side, before a high-volume client's lines are shuffled to one task.
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
}

# On a mounted file system the default manager spawns several processes for every file it writes.
_MOUNTED_STORAGE_CONFIGS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing."
        "FileSystemBasedCheckpointFileManager"
    )
}


class StreamJob(ABC):
    """A streaming job that checkpoints under ``folder`` and resumes from there on restart."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder

    @abstractmethod
    def writers(self, feed: DataFrame) -> dict[str, DataStreamWriter]:
        """Return the job's stream writers by query name, ready to be started."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output the job has published so far."""

    def start(
        self,
        feed: DataFrame,
        interval: str | None = DEFAULT_INTERVAL,
        partitions: int | None = None,
    ) -> list[StreamingQuery]:
        """Trigger a batch every ``interval`` or, if None, process the available input and stop.

        ``partitions`` overrides the session's shuffle partitions. The state store's partition
        count is fixed on the first run, and each state partition costs one commit per batch.
        """
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        settings = dict(_SPARK_CONFIGS)
        if Files(self.spark, self.folder).is_local:
            settings |= _MOUNTED_STORAGE_CONFIGS
        if partitions:
            settings["spark.sql.shuffle.partitions"] = str(partitions)
        writers = self.writers(feed)
        # A query copies the session's settings when it starts.
        with using_settings(feed.sparkSession, settings):
            return [
                writer.trigger(**trigger).start(
                    checkpointLocation=self.checkpoint(query_name)
                )
                for query_name, writer in writers.items()
            ]

    def run(
        self,
        feed: DataFrame,
        interval: str | None = None,
        partitions: int | None = None,
    ) -> None:
        """Start the job and await termination. If one query fails, the others are stopped."""
        queries = self.start(feed, interval, partitions)
        try:
            active_queries = queries
            while active_queries:
                active_queries = [
                    query
                    for query in active_queries
                    if not query.awaitTermination(timeout=1)
                ]
        finally:
            for query in queries:
                query.stop()

    def checkpoint(self, query_name: str) -> str:
        """Return the checkpoint location that holds the query's offsets and state."""
        return f"{self.folder}/checkpoints/{query_name}"


def get_batch_name(batch: DataFrame, batch_id: int) -> str:
    """Return a unique name for the batch that is stable across retries."""
    query_id = batch.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId")
    if query_id is None:
        raise RuntimeError("A batch can only be named from within its streaming query.")
    return f"{query_id}-{batch_id}"


def skip_batch(batch: DataFrame) -> None:
    """Discard a batch that Spark replays because it stopped just before its checkpoint commit.

    The batch is still computed with a no-op write, which is required to update the query's state.
    """
    batch.write.format("noop").mode("append").save()


def make_idempotent_handler(
    store: TransactionalStore, handler: BatchHandler
) -> BatchHandler:
    """Wrap ``handler`` so that it only processes batches not yet committed to ``store``.

    The query fails if the checkpoint was reset while the output was kept, or vice versa.
    """

    def idempotent_handler(batch: DataFrame, batch_id: int) -> None:
        if store.has(batch_id + 1) or (batch_id > 0 and not store.has(batch_id - 1)):
            raise RuntimeError(f"{store.folder} does not belong to the saved progress.")
        if store.has(batch_id):
            skip_batch(batch)
        else:
            handler(batch, batch_id)

    return idempotent_handler
