"""Parquet tables partitioned by ``dt`` and updated by overwriting whole partitions."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from spendmap.session import as_struct, cached, create_empty_df, materialize
from spendmap.sources.catalog import NULL_PARTITION
from spendmap.sources.files import FileEntry, Files, unique_name

Combine = Callable[[DataFrame, DataFrame], DataFrame]

# Spark writes empty strings and nulls to the same partition. To keep them distinct, an empty
# value is escaped with this prefix, as is any value that already starts with the prefix.
_ESCAPE_PREFIX = "_"


class DayPartitionedTable:
    """A plain partitioned Parquet table that any Spark reader can open. Single writer only."""

    def __init__(
        self, spark: SparkSession, folder: str, schema: str | StructType
    ) -> None:
        self.spark = spark
        self.folder = folder
        self.schema = as_struct(schema)
        self._files = Files(spark, folder)

    def read(self, days: Sequence[str | None] | None = None) -> DataFrame:
        """Read the table, or only the ``days`` partitions. It is empty before the first write."""
        if not self._files.exists(self.folder):
            return create_empty_df(self.spark, self.schema)
        df = self.spark.read.schema(self.schema).parquet(self.folder)
        if days is not None:
            df = df.filter(is_in_days(_unescape_day(), days))
        return df.withColumn("dt", _unescape_day()).select(*self.schema.names)

    def replace_days(self, df: DataFrame, days: Sequence[str | None] = ()) -> None:
        """Overwrite the partitions present in ``df`` and clear any of ``days`` that it lacks.

        Rebalancing writes a small partition as one file and splits a large one across tasks. A
        cleared partition's folder is moved to ``_cleared``, which readers ignore.
        """
        df = materialize(df) if days else df
        output_df = (
            df.to(self.schema).withColumn("dt", _escape_day()).hint("rebalance", "dt")
        )
        writer = output_df.write.option("partitionOverwriteMode", "dynamic")
        writer.parquet(self.folder, mode="overwrite", partitionBy="dt")
        if days:
            empty_days = set(days) - {
                row.dt for row in df.select("dt").distinct().collect()
            }
            trash_path = f"{self.folder}/_cleared/{unique_name()}"
            folders = (
                folder for day, folder in self._folders().items() if day in empty_days
            )
            self._files.move_all(
                (folder.path, f"{trash_path}/{folder.name}") for folder in folders
            )

    def days(self) -> list[str | None]:
        """Return the ``dt`` values of the existing partitions."""
        return list(self._folders())

    def has_read(self, batch: str) -> bool:
        """Return whether ``batch`` is staged or applied, so its changes will not be read again."""
        return any(
            self._files.exists(self._note(state, batch))
            for state in ("staged", "applied")
        )

    def merge(self, batch: str, changes: DataFrame, combine: Combine) -> None:
        """Overwrite the partitions in ``changes`` with ``combine(existing, changes)`` exactly once.

        The merged rows are staged before any partition is overwritten. After an interruption, the
        next merge first applies the staged rows, so it never reads partially overwritten data.
        """
        for marker in self._files.glob(self._note("staged", "*")):
            self._apply(marker.name)
        if self.has_read(batch):
            return
        staging_path = self._files.new_own_folder(f"{self.folder}/_merges/rows")
        with cached(changes):
            days = [row.dt for row in changes.select("dt").distinct().collect()]
            combine(self.read(days), changes).to(self.schema).write.parquet(
                staging_path
            )
        self._files.write_note(self._note("staged", batch), staging_path)
        self._apply(batch)

    def _apply(self, batch: str) -> None:
        staging_path = self._files.read_note(self._note("staged", batch))
        self.replace_days(self.spark.read.schema(self.schema).parquet(staging_path))
        self._files.move(self._note("staged", batch), self._note("applied", batch))
        self._files.discard_if_own(staging_path)

    def _folders(self) -> dict[str | None, FileEntry]:
        folders = self._files.glob(f"{self.folder}/dt=*")
        values = (unquote(folder.name.removeprefix("dt=")) for folder in folders)
        days = (
            None if value == NULL_PARTITION else value.removeprefix(_ESCAPE_PREFIX)
            for value in values
        )
        return dict(zip(days, folders, strict=True))

    def _note(self, state: str, batch: str) -> str:
        return f"{self.folder}/_merges/{state}/{batch}"


def is_in_days(day: Column, days: Sequence[str | None]) -> Column:
    """Build a null-safe ``isin`` predicate in which ``None`` matches rows with a null ``day``."""
    in_days = day.isin([value for value in days if value is not None])
    return in_days | day.isNull() if None in days else in_days


def _escape_day() -> Column:
    day = F.col("dt")
    return F.when(
        (day == "") | day.startswith(_ESCAPE_PREFIX),
        F.concat(F.lit(_ESCAPE_PREFIX), day),
    ).otherwise(day)


def _unescape_day() -> Column:
    day = F.col("dt")
    return F.when(day.startswith(_ESCAPE_PREFIX), F.substr(day, F.lit(2))).otherwise(
        day
    )
