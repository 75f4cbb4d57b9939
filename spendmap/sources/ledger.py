"""Transactional output storage for jobs with numbered steps, such as micro-batches or releases."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendmap.session import create_empty_df
from spendmap.sources.files import Files

# A reader may still be scanning an older snapshot when the next one is committed.
SNAPSHOTS_KEPT = 10

# Commit markers are sharded into directories so finding the latest avoids a full listing.
COMMITS_PER_FOLDER = 1000


class TransactionalStore:
    """Two Parquet tables updated atomically: an append-only *log* and a replaceable *snapshot*.

    Each step writes its own directories, then a commit marker. Readers ignore uncommitted steps,
    so a partially written step is invisible and safe to retry. Only one writer may run at a time.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder
        self._files = Files(spark, folder)
        self._own_snapshots: list[str] = []

    def has(self, step: int) -> bool:
        """Return whether a step is committed."""
        return self._files.exists(self._note(step))

    def last_step(self) -> int | None:
        """Return the latest committed step, or None if there are no commits."""
        shards = self._files.glob(f"{self.folder}/commits/*")
        for shard in sorted(shards, key=lambda shard: -int(shard.name)):
            if markers := self._files.glob(f"{shard.path}/*"):
                return max(int(marker.name) for marker in markers)
        return None

    def commit(
        self, step: int, log: DataFrame | None = None, snapshot: DataFrame | None = None
    ) -> None:
        """Atomically append rows to the log and replace the snapshot."""
        if log is not None:
            log.write.parquet(f"{self.folder}/log/step={step}", mode="overwrite")
        if snapshot is None:
            self._files.write_note(self._note(step))
            return
        snapshot_dir = self._files.new_own_folder(f"{self.folder}/snapshots")
        try:
            snapshot.write.parquet(snapshot_dir)
            self._files.write_note(self._note(step), posixpath.basename(snapshot_dir))
        finally:
            if not self.has(step):
                self._files.discard_if_own(snapshot_dir)
        self._own_snapshots.append(snapshot_dir)
        if len(self._own_snapshots) > SNAPSHOTS_KEPT:
            self._files.discard_if_own(self._own_snapshots.pop(0))

    def log(self, schema: str, as_of: int | None = None) -> DataFrame:
        """Read the log up to and including a committed step (default: latest)."""
        step = self.last_step() if as_of is None else as_of
        if step is None or not self.has(step):
            return create_empty_df(self.spark, schema)
        log_df = self.spark.read.schema(f"{schema}, step bigint").parquet(
            f"{self.folder}/log"
        )
        return log_df.filter(F.col("step") <= step).drop("step")

    def snapshot(self, schema: str, as_of: int | None = None) -> DataFrame:
        """Read a step's snapshot (default: latest); empty if the step is not committed."""
        step = self.last_step() if as_of is None else as_of
        if step is None or not self.has(step):
            return create_empty_df(self.spark, schema)
        snapshot_id = self._files.read_note(self._note(step))
        return self.spark.read.schema(schema).parquet(
            f"{self.folder}/snapshots/{snapshot_id}"
        )

    def _note(self, step: int) -> str:
        return f"{self.folder}/commits/{step // COMMITS_PER_FOLDER}/{step}"
