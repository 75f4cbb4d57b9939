"""Per-run workspaces for files and tables, with helpers for staging archived input."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spendmap.jobs.warehouse import Warehouse
from spendmap.session import get_shared_folder
from spendmap.sources import dimension_files
from spendmap.sources.files import unique_name
from spendmap.sources.landing import LandingZone
from spendmap.sources.line_files import LineFormat
from spendmap.streaming.feeds import FeedReplay
from spendmap.streaming.job import StreamJob

DATABASE = "spendmap"


def create_workspace(spark: SparkSession) -> Warehouse:
    """Create an isolated warehouse for this run in the shared folder."""
    run_id = unique_name()
    return Warehouse(
        spark, DATABASE, f"{get_shared_folder(spark)}/{DATABASE}/{run_id}", f"_{run_id}"
    )


def backfill_landing_zone(
    lines: DataFrame, workspace: Warehouse, line_format: LineFormat
) -> LandingZone:
    """Backfill archived feed lines into the workspace's landing zone."""
    zone = LandingZone(workspace.spark, workspace.path("events"), line_format)
    zone.backfill(lines)
    return zone


def restore(numbered_lines: DataFrame, workspace: Warehouse, file_name: str) -> str:
    """Restore an archived file to the workspace and return its path."""
    dimension_files.restore_file(numbered_lines, workspace.path(file_name))
    return workspace.path(file_name)


def replay_with_restart(
    lines: DataFrame, workspace: Warehouse, job: StreamJob
) -> DataFrame:
    """Replay the archived feed through a streaming job, restarting the job mid-stream."""
    replay = FeedReplay(lines, workspace.path("replay"), batches=3)
    replay.play(job, batches=2)
    replay.play(job)
    return job.result()
