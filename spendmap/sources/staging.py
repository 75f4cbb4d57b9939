"""Write dated lines to staging files, one day per file, ready to be moved into day partitions."""

from __future__ import annotations

import math
import posixpath
import re
from collections import Counter
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendmap.operators.joins import Dimension, fits_broadcast
from spendmap.session import materialize, create_local_df
from spendmap.sources.catalog import NULL_PARTITION
from spendmap.sources.files import FileEntry, Files
from spendmap.sources.line_files import LineFormat, TextFiles

Day = str | None

# A day with more than one core's share of the lines is split further. This is the minimum share.
_MIN_LINES_PER_TASK = 25_000

# Up to this many runs take only a few megabytes, so they are broadcast without a size check.
_FEW_RUNS = 50_000


def write_rolled(
    dated_lines: DataFrame, line_format: LineFormat, folder: str, lines_per_file: int
) -> dict[FileEntry, Day]:
    """Write rows of ``dt`` and ``line`` as files of at most ``lines_per_file`` lines."""
    spark = dated_lines.sparkSession
    if isinstance(line_format, TextFiles):
        staged_files = Files(spark, folder).glob(
            line_format.write_rolled(dated_lines, folder, lines_per_file)
        )
        return {file: _parse_partition_day(file) for file in staged_files}

    def get_file_counts(line_counts: Counter[Day]) -> dict[Day, int]:
        lines_per_core = max(
            line_counts.total() / spark.sparkContext.defaultParallelism,
            _MIN_LINES_PER_TASK,
        )
        return {
            day: math.ceil(n / min(lines_per_file, lines_per_core))
            for day, n in line_counts.items()
        }

    return write_balanced_files(dated_lines, line_format, folder, get_file_counts)


def write_balanced_files(
    dated_lines: DataFrame,
    line_format: LineFormat,
    folder: str,
    get_file_counts: Callable[[Counter[Day]], dict[Day, int]],
) -> dict[FileEntry, Day]:
    """Distribute each day's lines round-robin across that day's files.

    ``get_file_counts`` maps the line count per day to the file count per day.

    The input is read once and materialized with consecutive ids within each *run* (one task's
    lines for one day). The run lengths then give every line an index within its day that is
    stable across task retries. Each file gets its own task, because Hadoop output formats can
    only write one file per task.
    """
    spark = dated_lines.sparkSession
    id_columns = {"task": F.spark_partition_id(), "id": F.monotonically_increasing_id()}
    keyed_lines = dated_lines.select(F.coalesce("dt", F.lit("")).alias("day"), "line")
    lines = materialize(keyed_lines.sortWithinPartitions("day").withColumns(id_columns))
    runs = lines.groupBy("task", "day").agg(F.min("id"), F.count("*")).collect()
    if not runs:
        return {}

    line_counts: Counter[Day] = Counter()
    run_offsets = []
    for task, day, first_id, count in sorted(runs):
        run_offsets.append((task, day, line_counts[day or None] - first_id))
        line_counts[day or None] += count
    day_by_partition: list[Day] = []
    partition_ranges = {}
    for day, file_count in get_file_counts(line_counts).items():
        partition_ranges[day or ""] = len(day_by_partition), file_count
        day_by_partition += [day] * file_count

    layout = create_local_df(
        spark,
        [
            (task, day, offset, *partition_ranges[day])
            for task, day, offset in run_offsets
        ],
        "task int, day string, shift bigint, first_part int, parts int",
    )
    layout = Dimension(
        layout, ["task", "day"], len(runs) <= _FEW_RUNS or fits_broadcast(layout)
    )
    partition_id = F.col("first_part") + (F.col("id") + F.col("shift")) % F.col("parts")
    assigned_lines = layout.attach(lines, "inner").select(
        "line", partition_id.cast("int").alias("part")
    )
    line_format.write(
        assigned_lines.repartitionById(len(day_by_partition), "part"), folder
    )
    staged_files = [
        file for file in Files(spark, folder).glob(f"{folder}/part-*") if file.size
    ]
    return {
        file: day_by_partition[int(re.search("[0-9]+", file.name).group())]
        for file in staged_files
    }


def _parse_partition_day(file: FileEntry) -> Day:
    value = posixpath.dirname(file.path).rpartition("/dt=")[2]
    return None if value == NULL_PARTITION else value
