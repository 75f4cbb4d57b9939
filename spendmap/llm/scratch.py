"""Intermediate tables stored in the cluster's shared folder so that they survive executor loss."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, SparkSession

from spendmap.session import get_shared_folder, using_settings
from spendmap.sources.files import Files, unique_name

WRITE_SETTINGS = {
    # Upstream shuffle files are never read again once a table is written, so delete them eagerly.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Keep batches small: several copies of each are held off-heap and in the Python worker.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
    "spark.sql.parquet.compression.codec": "zstd",
}

# Concurrent writers let a task whose rows all belong to one bucket write them without sorting.
_IN_PLACE_SETTINGS = WRITE_SETTINGS | {"spark.sql.maxConcurrentOutputFileWriters": "2"}

_active_scratches: ContextVar[list[Scratch]] = ContextVar("scratch_in_scope")


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


class Scratch:
    """Manages the temporary tables that one operator run writes to truncate its lineage."""

    def __init__(self, spark: SparkSession) -> None:
        self.spark = spark
        self.root = f"{get_shared_folder(spark)}/spendmap"
        self._files = Files(spark, self.root)
        self._folders: dict[DataFrame, str] = {}
        _active_scratches.get([]).append(self)

    def store(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` as Parquet in a new folder and read it back."""
        folder = self._files.new_own_folder(self.root)
        with using_settings(self.spark, WRITE_SETTINGS):
            df.write.parquet(folder)
        stored_df = self.spark.read.schema(df.schema).parquet(folder)
        self._folders[stored_df] = folder
        return stored_df

    def store_bucketed(
        self, df: DataFrame, key: str, shuffle: bool = True
    ) -> DataFrame:
        """Like ``store``, but bucketed by ``key`` so that joins on it do not reshuffle the rows.

        Pass ``shuffle=False`` if ``df`` was computed bucket by bucket from such a table.
        """
        folder = self._files.new_own_folder(self.root)
        table_name = f"scratch_{unique_name()}"
        n_buckets = get_shuffle_partitions(self.spark)
        writer = (df.repartition(n_buckets, key) if shuffle else df).write.bucketBy(
            n_buckets, key
        )
        with using_settings(
            self.spark, WRITE_SETTINGS if shuffle else _IN_PLACE_SETTINGS
        ):
            writer.saveAsTable(table_name, "parquet", path=folder)
        stored_df = self.spark.table(table_name)
        # Bucketing metadata requires a catalog entry, but the resolved plan no longer needs it.
        self.spark.sql(f"DROP TABLE {table_name}")
        self._folders[stored_df] = folder
        return stored_df

    def store_measured(self, df: DataFrame, agg_expr: Column) -> tuple[DataFrame, int]:
        """Like ``store``, but also return an integer aggregate of the stored rows (0 if null)."""
        stored_df = self.store(df)
        return stored_df, int(stored_df.agg(agg_expr).collect()[0][0] or 0)

    def discard(self, *tables: DataFrame) -> None:
        """Delete tables stored by this instance. No result may still depend on them."""
        for table in tables:
            self._files.discard_if_own(self._folders.pop(table))

    def keep_only(self, *tables: DataFrame) -> None:
        """Delete all tables stored by this instance except ``tables``."""
        self.discard(*(self._folders.keys() - set(tables)))


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete scratch tables created by operators in this block on exit. Write results out first."""
    scratches: list[Scratch] = []
    token = _active_scratches.set(scratches)
    try:
        yield
    finally:
        _active_scratches.reset(token)
        for scratch in scratches:
            scratch.keep_only()
