"""Streaming sources: folders written by a collector, or a replay of the archived feed."""

from __future__ import annotations

import math
import time

from pyspark.sql import DataFrame, SparkSession

from spendmap import schemas
from spendmap.sources.files import Files
from spendmap.streaming.job import StreamJob

# Rate limit: the maximum number of new files read per micro-batch.
FILES_PER_BATCH = 1000

# A replay targets the maximum file size, or smaller files if needed to fill its batches.
_MAX_LINES_PER_FILE = 1_000_000
_MIN_LINES_PER_FILE = 20_000


def read_text_stream(
    spark: SparkSession, folder: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Stream the text files in a folder as a ``line`` column, splitting on line feeds only."""
    reader = spark.readStream.option("maxFilesPerTrigger", files_per_batch)
    return reader.text(folder, lineSep="\n").toDF("line")


def read_timestamped_stream(
    spark: SparkSession, folder: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Stream ``line_no``, ``received_at`` and ``line`` from a folder of Parquet files."""
    reader = spark.readStream.option("maxFilesPerTrigger", files_per_batch)
    return reader.schema(schemas.FEED).parquet(folder)


class FeedReplay:
    """Replays archived lines as a stream in arrival order, in ``batches`` or more micro-batches.

    The archive is range-partitioned into files by arrival time. The files are moved into the
    source folder with increasing modification times, which determine the order Spark reads them.
    """

    def __init__(self, archive: DataFrame, folder: str, batches: int = 3) -> None:
        self.spark = archive.sparkSession
        self._files = Files(self.spark, folder)
        self._inbox = f"{folder}/inbox"
        self._files.make_folder(self._inbox)

        lines_per_batch = archive.count() / batches
        parallelism = min(
            self.spark.sparkContext.defaultParallelism,
            lines_per_batch / _MIN_LINES_PER_FILE,
        )
        target_files_per_batch = math.ceil(
            max(1, parallelism, lines_per_batch / _MAX_LINES_PER_FILE)
        )
        self.files_per_batch = min(target_files_per_batch, FILES_PER_BATCH)

        partitioned_archive = archive.repartitionByRange(
            target_files_per_batch * batches, "received_at", "line_no"
        )
        partitioned_archive.write.parquet(f"{folder}/waiting")
        part_files = self._files.glob(f"{folder}/waiting/part-*")
        self._waiting = sorted(part_files, key=lambda file: (len(file.name), file.name))
        self._clock = int(time.time()) - len(part_files)

    def stream(self) -> DataFrame:
        """Return a stream of all lines released so far."""
        return read_timestamped_stream(self.spark, self._inbox, self.files_per_batch)

    def release(self, batches: int | None = None) -> None:
        """Move files for the next ``batches`` (default: all remaining) into the source folder."""
        file_count = (
            len(self._waiting) if batches is None else batches * self.files_per_batch
        )
        files_to_release, self._waiting = (
            self._waiting[:file_count],
            self._waiting[file_count:],
        )
        for file in files_to_release:
            self._clock += 1
            self._files.set_modified(file.path, self._clock)
            self._files.move(file.path, f"{self._inbox}/{file.name}")

    def play(self, job: StreamJob, batches: int | None = None) -> None:
        """Release ``batches``, then run ``job`` from its checkpoint until it has caught up."""
        self.release(batches)
        shuffle_partitions = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        job.run(
            self.stream(), partitions=min(shuffle_partitions, 2 * self.files_per_batch)
        )
