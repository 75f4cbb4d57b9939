"""Jobs that ingest the feed into daily partitions, then register, scan and maintain them."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendmap.jobs.upkeep import PartitionArchive, PartitionRestorer
from spendmap.jobs.warehouse import Warehouse
from spendmap.operators import quality
from spendmap.plans._workspace import (
    backfill_landing_zone,
    create_workspace,
    replay_with_restart,
)
from spendmap.session import create_local_df, with_hive_support
from spendmap.sources.inputs import Inputs
from spendmap.sources.landing import LandingZone
from spendmap.sources.line_files import SEQUENCE, TEXT, read_pattern
from spendmap.sources.purchase_table import PurchaseTable
from spendmap.streaming.feeds import FeedReplay, read_text_stream
from spendmap.streaming.landing import LandFeed

# Initial partitions of a new purchase table: 2017-10-01 to 2017-10-07.
FIRST_WEEK = tuple(f"2017-10-{day:02d}" for day in range(1, 8))


def land_purchase_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed into daily partitions of rolled SequenceFiles, with one restart."""
    workspace = create_workspace(spark)
    job = LandFeed(
        LandingZone(spark, workspace.path("events")), workspace.path("landing")
    )
    return replay_with_restart(Inputs(spark, data_dir).purchase_lines, workspace, job)


def stream_purchase_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the feed from a collector's text files, limiting the files per micro-batch."""
    workspace = create_workspace(spark)
    cores = spark.sparkContext.defaultParallelism
    spool_df = Inputs(spark, data_dir).purchase_lines.repartition(2 * cores, "line_no")
    TEXT.write(spool_df, workspace.path("spool"))
    job = LandFeed(
        LandingZone(spark, workspace.path("events"), TEXT), workspace.path("landing")
    )
    job.run(read_text_stream(spark, workspace.path("spool"), files_per_batch=cores))
    return job.result().select("line")


def stream_route_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed into daily partitions of text files and count the lines per partition."""
    workspace = create_workspace(spark)
    job = LandFeed(
        LandingZone(spark, workspace.path("events"), TEXT), workspace.path("landing")
    )
    landed_df = replay_with_restart(
        Inputs(spark, data_dir).purchase_lines, workspace, job
    )
    return _count_by_day(landed_df)


def stream_roll_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed into rolled files and report lines, files and max lines per file by day."""
    zone = _stream_to_text(spark, data_dir, batches=3)
    lines_per_file = zone.read(with_path=True).groupBy("dt", "path").count()
    return lines_per_file.groupBy("dt").agg(
        F.sum("count").alias("cnt"),
        F.count("*").alias("files"),
        F.max("count").alias("longest"),
    )


def backfill_and_scan_month(
    spark: SparkSession, data_dir: str, month: str = "2017/10"
) -> DataFrame:
    """Backfill the feed into daily SequenceFile partitions and read one month back by glob."""
    zone = backfill_landing_zone(
        Inputs(spark, data_dir).purchase_lines, create_workspace(spark), SEQUENCE
    )
    return zone.read(f"{month}/*/*")


def sink_sequencefile_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the feed into daily SequenceFile partitions and count the lines per partition."""
    zone = backfill_landing_zone(
        Inputs(spark, data_dir).purchase_lines, create_workspace(spark), SEQUENCE
    )
    return _count_by_day(zone.read())


def scan_sequencefile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the feed as SequenceFiles and read all their values back with a single glob."""
    zone = backfill_landing_zone(
        Inputs(spark, data_dir).purchase_lines, create_workspace(spark), SEQUENCE
    )
    return read_pattern(spark, zone.pattern()).select("line")


def reconcile_landed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile a collector's partitions with the feed archive to find missing and extra lines."""
    inputs = Inputs(spark, data_dir)
    zone = _build_collector_zone(inputs, create_workspace(spark))
    return quality.reconcile_landing(inputs.purchase_lines, zone.read())


def restore_landed_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore a collector's damaged partitions from the feed archive and return the change log."""
    inputs = Inputs(spark, data_dir)
    workspace = create_workspace(spark)
    restorer = PartitionRestorer(
        _build_collector_zone(inputs, workspace), workspace.path("changes")
    )
    return restorer.restore(inputs.purchase_lines)


def archive_old_days(
    spark: SparkSession, data_dir: str, cutoff: date = date.fromisoformat(FIRST_WEEK[0])
) -> DataFrame:
    """Archive the purchase partitions before ``cutoff`` and return table and archive counts."""
    table = _declare_table(spark, data_dir)
    table.attach(table.zone.days())
    archive = PartitionArchive(table, create_workspace(spark).path("archive"))
    archive.retire_before(cutoff)
    return archive.inventory()


def feed_to_sequencefile_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed into SequenceFiles and aggregate them by day and category in SQL."""
    spark = with_hive_support(spark)
    workspace = create_workspace(spark)
    zone = LandingZone(spark, workspace.path("events"))
    replay = FeedReplay(
        Inputs(spark, data_dir).purchase_lines, workspace.path("replay"), batches=2
    )
    replay.play(LandFeed(zone, workspace.path("landing")))
    table = workspace.purchase_table(zone)
    table.attach(zone.days())
    return spark.sql(
        """
        SELECT dt, category, count(*) AS cnt,
               double(sum(try_cast(price AS DECIMAL(18, 2)))) AS spend
        FROM IDENTIFIER(:purchases)
        GROUP BY dt, category
        """,
        args={"purchases": table.name},
    )


def register_purchase_table(
    spark: SparkSession, data_dir: str, days: Sequence[str] = FIRST_WEEK
) -> DataFrame:
    """Create the external purchase table over the landed feed and add partitions for ``days``."""
    table = _declare_table(spark, data_dir)
    table.attach(days)
    return table.read()


def add_day_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count of each daily partition added to the purchase table."""
    return _count_by_day(register_purchase_table(spark, data_dir))


def scan_external_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register all landed partitions, including the undated one, and read the purchase table."""
    table = _declare_table(spark, data_dir)
    table.attach(table.zone.days())
    return table.read()


def attach_new_days(
    spark: SparkSession, data_dir: str, known_days: Sequence[str] = FIRST_WEEK
) -> DataFrame:
    """Register the landed partitions missing from a purchase table that has ``known_days``."""
    table = _declare_table(spark, data_dir)
    table.attach(known_days)
    return table.attach_new_days()


def compact_landed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the feed in four batches, compact each partition and report its line and file counts."""
    zone = _stream_to_text(spark, data_dir, batches=4)
    files_before = zone.files_by_day()
    zone.compact()
    file_counts = create_local_df(
        spark,
        [
            (day, len(files_before[day]), len(files))
            for day, files in zone.files_by_day().items()
        ],
        "folder string, files_before bigint, files_after bigint",
    )
    lines_by_day = zone.read().groupBy("dt")
    sizes = lines_by_day.agg(
        F.count("*").alias("cnt"), F.sum(F.length("line")).alias("chars")
    )
    return sizes.join(file_counts, F.col("dt").eqNullSafe(F.col("folder"))).drop(
        "folder"
    )


def _build_collector_zone(inputs: Inputs, workspace: Warehouse) -> LandingZone:
    zone = LandingZone(inputs.spark, workspace.path("events"))
    zone.replace(inputs.landed_lines)
    return zone


def _stream_to_text(spark: SparkSession, data_dir: str, batches: int) -> LandingZone:
    workspace = create_workspace(spark)
    zone = LandingZone(spark, workspace.path("events"), TEXT)
    replay = FeedReplay(
        Inputs(spark, data_dir).purchase_lines, workspace.path("replay"), batches
    )
    replay.play(LandFeed(zone, workspace.path("landing")))
    return zone


def _declare_table(spark: SparkSession, data_dir: str) -> PurchaseTable:
    workspace = create_workspace(spark)
    return workspace.purchase_table(
        backfill_landing_zone(Inputs(spark, data_dir).purchase_lines, workspace, TEXT)
    )


def _count_by_day(rows: DataFrame) -> DataFrame:
    return rows.groupBy("dt").agg(F.count("*").alias("cnt"))
