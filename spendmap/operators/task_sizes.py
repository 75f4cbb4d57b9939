"""Task sizing based on row count.

Spark sizes tasks by compressed input bytes. That is a poor estimate of memory use when a task
explodes rows or aggregates on a nearly unique key.
"""

from __future__ import annotations

from math import ceil

from pyspark.sql import DataFrame, SparkSession

from spendmap.session import materialize, using_settings

ROWS_PER_TASK_SETTING = "spark.spendmap.rowsPerTask"
DEFAULT_ROWS_PER_TASK = 500_000


def get_task_count(spark: SparkSession, row_count: int) -> int:
    """Return the number of tasks for ``row_count`` rows, with a minimum of one per core."""
    rows_per_task = int(
        spark.conf.get(ROWS_PER_TASK_SETTING, str(DEFAULT_ROWS_PER_TASK))
    )
    return max(ceil(row_count / rows_per_task), spark.sparkContext.defaultParallelism)


def materialize_aggregation(aggregated: DataFrame, row_count: int) -> DataFrame:
    """Materialize an aggregation of ``row_count`` rows with enough tasks for one group per row.

    Unlike repartitioning before the aggregation, this preserves map-side aggregation of hot keys.
    """
    spark = aggregated.sparkSession
    task_count = get_task_count(spark, row_count)
    if task_count == spark.sparkContext.defaultParallelism:
        return materialize(aggregated)
    settings = {
        "spark.sql.files.minPartitionNum": str(task_count),
        "spark.sql.shuffle.partitions": str(task_count),
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with using_settings(spark, settings):
        return materialize(aggregated)
