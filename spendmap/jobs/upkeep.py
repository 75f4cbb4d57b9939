"""Landing zone maintenance: restore daily partitions from the feed archive and archive old ones.

Both jobs first stage their rows under a change ID, then commit that change in the landing zone.
Staged rows become visible only after the commit. An interrupted run therefore either has no
effect or is completed by the next run, and no line is lost or duplicated.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendmap import schemas
from spendmap.operators import quality, records
from spendmap.session import create_empty_df
from spendmap.sources.day_table import is_in_days
from spendmap.sources.files import Files, unique_name
from spendmap.sources.landing import LandingZone, require_no_pending_swap
from spendmap.sources.purchase_table import PurchaseTable, is_valid_date


class PartitionRestorer:
    """Restores daily partitions and keeps a change log under ``folder``."""

    _CHANGES = f"{schemas.LANDED_LINES}, cnt_before bigint, cnt_after bigint"

    def __init__(self, zone: LandingZone, folder: str) -> None:
        self.zone = zone
        self.folder = folder

    def restore(self, archive_df: DataFrame) -> DataFrame:
        """Restore each daily partition to match the archive exactly, and return the changes.

        The result has one row per partition and line whose occurrence count changed. Only
        mismatched partitions are rewritten; they are then read back and verified against the archive.
        """
        zone, change_id = self.zone, unique_name()
        zone.recover()
        _diff_line_counts(archive_df, zone.read()).write.parquet(
            f"{self.folder}/change={change_id}"
        )
        changes = zone.spark.read.schema(self._CHANGES).parquet(
            f"{self.folder}/change={change_id}"
        )
        if mismatched_days := [
            row.dt for row in changes.select("dt").distinct().collect()
        ]:
            expected_df = records.with_event_day(archive_df).filter(
                is_in_days(F.col("dt"), mismatched_days)
            )
            zone.replace(expected_df, mismatched_days, change_id)
            restored_df = zone.read_files(zone.files_of(mismatched_days))
            if not _diff_line_counts(expected_df.select("line"), restored_df).isEmpty():
                raise RuntimeError(
                    f"The mended days of {zone.root} still differ from the archive."
                )
        return changes

    def quarantine(self) -> DataFrame:
        """Return every occurrence of a ``line`` removed by any restore, with its partition ``dt``."""
        removed_count = F.col("cnt_before") - F.col("cnt_after")
        changes = _read_committed_changes(self.zone, self.folder, self._CHANGES).filter(
            removed_count > 0
        )
        return changes.select(
            "dt", "line", F.explode(F.sequence(F.lit(1), removed_count))
        ).drop("col")


class PartitionArchive:
    """Stores archived lines as compressed Parquet under ``folder``, partitioned by day."""

    def __init__(self, table: PurchaseTable, folder: str) -> None:
        self.table = table
        self.folder = folder

    def retire_before(self, cutoff: date) -> list[str]:
        """Archive, detach and delete partitions with a valid date before ``cutoff``.

        Late-arriving lines for an archived day are appended to its archive. Source files are removed
        only after the archive has been read back and verified. Returns the days that had data.
        """
        zone, change_id = self.table.zone, unique_name()
        zone.recover()

        def is_before_cutoff(day: str | None) -> bool:
            return (
                day is not None
                and is_valid_date(day)
                and date.fromisoformat(day) < cutoff
            )

        days = list(filter(is_before_cutoff, zone.days()))
        if files := zone.files_of(days):
            landed_df = zone.read_files(files)
            path = f"{self.folder}/change={change_id}"
            landed_df.hint("rebalance", "dt").write.parquet(
                path, partitionBy="dt", compression="zstd"
            )
            archived_df = zone.spark.read.schema(schemas.LANDED_LINES).parquet(path)
            if _compute_daily_checksums(archived_df) != _compute_daily_checksums(
                landed_df
            ):
                raise RuntimeError(
                    f"The archive at {path} differs from the landed lines."
                )
            zone.retire(files, change_id)
        self.table.detach(filter(is_before_cutoff, self.table.attached_days()))
        return days

    def read(self) -> DataFrame:
        """Return ``dt`` and ``line`` for all archived lines. Filters on ``dt`` prune partitions."""
        return _read_committed_changes(
            self.table.zone, self.folder, schemas.LANDED_LINES
        )

    def inventory(self) -> DataFrame:
        """Return daily counts of live table rows, archived lines and archived characters."""
        live_df = self.table.read().select("dt", F.lit(None).cast("int").alias("chars"))
        return (
            live_df.union(self.read().select("dt", F.length("line")))
            .groupBy("dt")
            .agg(
                F.count_if(F.col("chars").isNull()).alias("live_cnt"),
                F.count("chars").alias("archived_cnt"),
                F.zeroifnull(F.sum("chars")).alias("archived_chars"),
            )
        )


def _diff_line_counts(archive_df: DataFrame, landed_df: DataFrame) -> DataFrame:
    mismatches = quality.count_line_occurrences(archive_df, landed_df).filter(
        F.col("sent") != F.col("landed")
    )
    return mismatches.select("dt", "line", "landed", "sent").toDF(
        "dt", "line", "cnt_before", "cnt_after"
    )


def _compute_daily_checksums(lines: DataFrame) -> set[tuple]:
    checksum = F.sum(F.xxhash64("line").cast("decimal(20,0)"))
    return set(map(tuple, lines.groupBy("dt").agg(F.count("*"), checksum).collect()))


def _read_committed_changes(zone: LandingZone, folder: str, schema: str) -> DataFrame:
    require_no_pending_swap(zone.spark, zone.root)
    empty_df = create_empty_df(zone.spark, schema)
    change_dirs = Files(zone.spark, folder).glob(f"{folder}/change=*")
    committed_paths = [
        entry.path
        for entry in change_dirs
        if zone.has_made(entry.name.removeprefix("change="))
    ]
    reader = zone.spark.read.schema(f"{schema}, change string").option(
        "basePath", folder
    )
    return (
        reader.parquet(*committed_paths).select(*empty_df.columns)
        if committed_paths
        else empty_df
    )
