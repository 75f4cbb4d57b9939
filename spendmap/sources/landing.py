"""The landing zone: raw lines partitioned by event date into ``yyyy/MM/dd`` directories.

Spark's writers cannot produce this layout, so each commit has three phases: a job writes all new
files to a staging directory, a journal entry records the renames that publish them, and the
renames are applied. A commit that fails before its journal entry is written has no effect. One
that fails afterwards is completed by the next operation of the same type, or by ``recover``.
Reads fail while a file swap is pending, to avoid returning partial or duplicated partitions.

Landed files are never deleted. Replaced or archived files are moved to
``<root>_work/retired``, where the zone's owner is responsible for expiring them.
"""

from __future__ import annotations

import json
import math
import posixpath
import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendmap.operators import records
from spendmap.sources import line_files, staging
from spendmap.sources.files import FileEntry, Files, unique_name
from spendmap.sources.line_files import SEQUENCE, LineFormat
from spendmap.sources.staging import Day

UNDATED = "undated"
ALL_FOLDERS = f"{{[0-9][0-9][0-9][0-9]/[0-9][0-9]/[0-9][0-9],{UNDATED}}}"
ALL_FILES = f"{ALL_FOLDERS}/*"

BULK_LINES_PER_FILE = 2_000_000
COMPACT_FILE_BYTES = 128 * 1024 * 1024

_DAY_PATTERN = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


class IncompleteSwapError(RuntimeError):
    """Raised when a file swap in a landing zone is in progress or was interrupted."""


class LandingZone:
    """A date-partitioned store of raw lines.

    Appends may run concurrently with a file replacement, but two replacements must not overlap.
    """

    def __init__(
        self, spark: SparkSession, root: str, line_format: LineFormat = SEQUENCE
    ) -> None:
        self.spark = spark
        self.line_format = line_format
        self._files = Files(spark, root)
        self.root = self._files.qualify(root)
        self._work = _work_folder(self.root)
        # Ingestion jobs share this progress location by default, so no file is ingested twice.
        self.progress = f"{self._work}/progress"

    def folder(self, day: Day) -> str:
        """Return the partition directory for a ``yyyy-MM-dd`` date, or the undated one for None."""
        return f"{self.root}/{_relative_folder(day)}"

    def pattern(self, subpath: str = ALL_FILES) -> str:
        """Resolve a relative glob such as ``2017/10/*/*`` against the root."""
        return f"{self.root}/{subpath}"

    def days(self) -> list[Day]:
        """Return the dates of non-empty partitions without listing all their files."""
        partition_dirs = (
            entry.path for entry in self._files.glob(self.pattern(ALL_FOLDERS))
        )
        return [
            _parse_folder_day(path)
            for path in partition_dirs
            if self._files.is_filled(path)
        ]

    def files_by_day(self, subpath: str = ALL_FILES) -> dict[Day, list[FileEntry]]:
        """Return the matching data files grouped by partition date."""
        partition_files = defaultdict(list)
        for file in self._files.glob(self.pattern(subpath)):
            partition_files[_parse_folder_day(posixpath.dirname(file.path))].append(
                file
            )
        return dict(partition_files)

    def files_of(self, days: Iterable[Day]) -> list[FileEntry]:
        """List the data files in the given date partitions."""
        return [
            file for day in days for file in self._files.glob(f"{self.folder(day)}/*")
        ]

    def read(self, subpath: str = ALL_FILES, with_path: bool = False) -> DataFrame:
        """Read each ``line`` from the matching files, with its partition date as ``dt``."""
        pattern = self.pattern(subpath)
        require_no_pending_swap(self.spark, self.root)
        lines_df = _with_folder_day(
            line_files.read_pattern(self.spark, pattern, self.line_format)
        )
        return lines_df if with_path else lines_df.drop("path")

    def read_files(self, files: Sequence[FileEntry]) -> DataFrame:
        """Read ``dt`` and ``line`` from the given files only."""
        lines_df = line_files.read_files(self.spark, files, self.line_format)
        return _with_folder_day(lines_df).drop("path")

    def append(
        self, df: DataFrame, batch_id: str, lines_per_file: int = BULK_LINES_PER_FILE
    ) -> None:
        """Append lines to their event date partitions. Idempotent per ``batch_id``."""
        self._finish_pending("append")
        if not self._files.exists(_journal_path(self.root, "append", "done", batch_id)):
            staging_dir = self._new_stage()
            dated_df = records.with_event_day(df.select("line"))
            staged = staging.write_rolled(
                dated_df, self.line_format, staging_dir, lines_per_file
            )
            self._commit("append", batch_id, staged, [])
            self._files.discard_if_own(staging_dir)

    def backfill(
        self, df: DataFrame, lines_per_file: int = BULK_LINES_PER_FILE
    ) -> None:
        """Overwrite the partitions for the event dates in ``df``, leaving all others unchanged."""
        self.replace(
            records.with_event_day(df.select("line")), lines_per_file=lines_per_file
        )

    def replace(
        self,
        dated_df: DataFrame,
        days: Iterable[Day] = (),
        commit_id: str | None = None,
        lines_per_file: int = BULK_LINES_PER_FILE,
    ) -> None:
        """Overwrite each ``dt`` partition present in ``dated_df`` with its ``line`` values.

        Rows whose ``dt`` does not match ``yyyy-MM-dd`` go to the undated partition. Partitions in
        ``days`` are overwritten even if there are no rows for them.
        """
        self._finish_pending("replace")
        day_col = F.when(F.col("dt").rlike(_DAY_PATTERN), F.col("dt"))
        staging_dir = self._new_stage()
        dated_df = dated_df.select(day_col.alias("dt"), "line")
        # List files before writing so that concurrently appended files are not replaced.
        listings = {
            day: self._files.listing(f"{self.folder(day)}/*") for day in self.days()
        }
        staged = staging.write_rolled(
            dated_df, self.line_format, staging_dir, lines_per_file
        )
        replaced = [
            file for day in {*days, *staged.values()} for file in listings.get(day, ())
        ]
        self._commit("replace", commit_id or unique_name(), staged, replaced)
        self._files.discard_if_own(staging_dir)

    def retire(self, files: Sequence[FileEntry], commit_id: str) -> None:
        """Move files from their partitions to the ``retired`` directory."""
        self._finish_pending("replace")
        self._commit("replace", commit_id, {}, files)

    def has_made(self, commit_id: str) -> bool:
        """Return whether the ``replace`` or ``retire`` with this commit ID has completed."""
        return self._files.exists(
            _journal_path(self.root, "replace", "done", commit_id)
        )

    def recover(self) -> None:
        """Complete any file swap left pending by an interrupted job."""
        self._finish_pending("replace")

    def compact(
        self, target_bytes: int = COMPACT_FILE_BYTES, subpath: str = ALL_FILES
    ) -> None:
        """Compact partitions with too many small files into files of about ``target_bytes``.

        The new files are read back and their row counts verified before anything is replaced.
        """
        self._finish_pending("replace")
        partition_files = self.files_by_day(subpath)
        max_files = {
            day: max(1, math.ceil(sum(file.size for file in files) / target_bytes))
            for day, files in partition_files.items()
        }
        old_files = [
            file
            for day, files in partition_files.items()
            if len(files) > max_files[day]
            for file in files
        ]
        if not old_files:
            return
        expected: Counter[Day] = Counter()

        def plan_file_counts(row_counts: Counter[Day]) -> dict[Day, int]:
            expected.update(row_counts)
            return {
                day: min(max_files[day], count) for day, count in row_counts.items()
            }

        staging_dir = self._new_stage()
        staged = staging.write_balanced_files(
            self.read_files(old_files), self.line_format, staging_dir, plan_file_counts
        )
        actual = self._count_lines(staged)
        if actual != expected:
            raise RuntimeError(
                f"Compaction wrote {actual} lines instead of {expected}."
            )
        self._commit("replace", unique_name(), staged, old_files)
        self._files.discard_if_own(staging_dir)

    def _new_stage(self) -> str:
        return self._files.new_own_folder(f"{self._work}/staging")

    def _count_lines(self, staged: Mapping[FileEntry, Day]) -> Counter[Day]:
        lines_df = line_files.read_files(self.spark, list(staged), self.line_format)
        day_by_file_name = {file.name: day for file, day in staged.items()}
        row_counts: Counter[Day] = Counter()
        for name, count in (
            lines_df.groupBy(F.substring_index("path", "/", -1)).count().collect()
        ):
            row_counts[day_by_file_name[name]] += count
        return row_counts

    def _commit(
        self,
        operation: str,
        commit_id: str,
        staged: Mapping[FileEntry, Day],
        replaced: Sequence[FileEntry],
    ) -> None:
        run_id = unique_name()
        suffix = self.line_format.suffix
        retire_moves = [
            (
                file.path,
                f"{self._work}/retired/{run_id}{file.path.removeprefix(self.root)}",
            )
            for file in replaced
        ]
        publish_moves = [
            (file.path, f"{self.folder(day)}/events-{run_id}-{index}{suffix}")
            for index, (file, day) in enumerate(staged.items())
        ]
        payload = json.dumps(retire_moves + publish_moves)
        self._files.write_note(
            _journal_path(self.root, operation, "pending", commit_id), payload
        )
        self._finish(operation, commit_id)

    def _finish_pending(self, operation: str) -> None:
        for entry in self._files.glob(
            _journal_path(self.root, operation, "pending", "*")
        ):
            self._finish(operation, entry.name)

    def _finish(self, operation: str, commit_id: str) -> None:
        pending_path = _journal_path(self.root, operation, "pending", commit_id)
        self._files.move_all(json.loads(self._files.read_note(pending_path)))
        self._files.move(
            pending_path, _journal_path(self.root, operation, "done", commit_id)
        )


def require_no_pending_swap(spark: SparkSession, pattern: str) -> None:
    """Raise ``IncompleteSwapError`` if ``pattern`` is in a landing zone with a pending swap."""
    fs = Files(spark, pattern)
    root = re.sub(r"/[^/]*[*?\[{].*", "", pattern)
    while not fs.glob(_journal_path(root, "replace", "pending", "*")):
        root, name = posixpath.split(root)
        if not name.isdigit() and name != UNDATED:
            return
    raise IncompleteSwapError(
        f"Files in {root} are being replaced. If no job is running, recover it."
    )


def _work_folder(root: str) -> str:
    """Return the work directory, a sibling of ``root`` so zone globs never match staged files."""
    return f"{root}_work"


def _journal_path(root: str, operation: str, state: str, commit_id: str) -> str:
    return f"{_work_folder(root)}/journal/{operation}/{state}/{commit_id}"


def _relative_folder(day: Day) -> str:
    return UNDATED if day is None else day.replace("-", "/")


def _parse_folder_day(partition_dir: str) -> Day:
    return (
        None
        if partition_dir.endswith(UNDATED)
        else "-".join(partition_dir.split("/")[-3:])
    )


def _with_folder_day(df: DataFrame) -> DataFrame:
    partition_dir = F.substring_index(F.substring_index("path", "/", -4), "/", 3)
    day_col = F.when(
        ~partition_dir.endswith(UNDATED),
        F.replace(partition_dir, F.lit("/"), F.lit("-")),
    )
    return df.select(day_col.alias("dt"), "line", "path")
