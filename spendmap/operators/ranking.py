"""Top-k, row numbers, running totals and exact quantiles without sorting a group in one task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendmap.functions.columns import ColumnOrName
from spendmap.session import materialize

Order = Sequence[ColumnOrName]


def top_k(df: DataFrame, order_by: Order, k: int) -> DataFrame:
    """Return the top ``k`` rows. Each task keeps a local top ``k``, avoiding a full sort."""
    return df.orderBy(*order_by).limit(k)


def top_k_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: Order, k: int
) -> DataFrame:
    """Return the top ``k`` rows of each group, with a 1-based row number in ``pos``.

    Spark pushes the rank filter into each map task before the shuffle, so even a skewed group
    shuffles at most ``k`` rows per task. This optimization does not apply for very large ``k``.
    """
    if k > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        ranked = with_group_row_number(df, group_cols, order_by).filter(
            F.col("pos") <= k
        )
        return ranked.withColumn("pos", F.col("pos").cast("int"))
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn("pos", row_number).filter(F.col("pos") <= k)


def range_partition(
    df: DataFrame, order_by: Order, num_partitions: int | None = None
) -> DataFrame:
    """Range-partition ``df`` on ``order_by``.

    The source partition id breaks ties, so heavily duplicated keys are also split across partitions.
    """
    partition_args = [] if num_partitions is None else [num_partitions]
    tagged = df.withColumn("_origin", F.spark_partition_id())
    return tagged.repartitionByRange(*partition_args, *order_by, "_origin").drop(
        "_origin"
    )


def with_global_row_number(df: DataFrame, order_by: Order) -> DataFrame:
    """Add a consecutive, 1-based global row number as the bigint column ``pos``.

    Each partition is sorted and numbered locally, then offset by the preceding partitions' row counts.
    """
    sorted_df = range_partition(df, order_by).sortWithinPartitions(*order_by)
    id_cols = {"_slice": F.spark_partition_id(), "pos": F.monotonically_increasing_id()}
    partitioned = materialize(sorted_df.withColumns(id_cols))
    partition_stats = partitioned.groupBy("_slice").agg(F.min("pos"), F.count("*"))
    id_ranges = {
        partition_id: (first_id, count)
        for partition_id, first_id, count in partition_stats.collect()
    }
    offsets, next_pos = [], 1
    for partition_id in range(max(id_ranges, default=0) + 1):
        first_id, count = id_ranges.get(partition_id, (0, 0))
        offsets.append(f"{next_pos - first_id}L")
        next_pos += count
    return partitioned.select(
        *df.columns, F.expr(f"pos + array({', '.join(offsets)})[_slice] AS pos")
    )


def with_running_totals(
    df: DataFrame, group_cols: Sequence[str], order_by: Order, **weights: ColumnOrName
) -> DataFrame:
    """Add a cumulative ``running_<name>`` and a group ``total_<name>`` for each named weight.

    Rows are range-partitioned evenly and summed within each partition. Only the first and last
    group of a partition can span other partitions, so the broadcast corrections table has at
    most two rows per partition.
    """
    partitioned = materialize(
        range_partition(df, [*group_cols, *order_by]).withColumn(
            "_slice", F.spark_partition_id()
        )
    )
    local_keys = ["_slice", *group_cols]

    group_window = Window.partitionBy(*group_cols).orderBy("_slice")
    preceding_frame = group_window.rowsBetween(Window.unboundedPreceding, -1)
    group_frame = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    corrections = (
        partitioned.groupBy(*local_keys)
        .agg(*[F.sum(weight).alias(f"_sum_{name}") for name, weight in weights.items()])
        .select(
            *[F.col(name).alias(f"_of_{name}") for name in local_keys],
            F.count("*").over(group_frame).alias("_pieces"),
            *[
                F.sum(f"_sum_{name}").over(preceding_frame).alias(f"_before_{name}")
                for name in weights
            ],
            *[
                F.sum(f"_sum_{name}").over(group_frame).alias(f"_all_{name}")
                for name in weights
            ],
        )
        .filter(F.col("_pieces") > 1)
    )

    local_window = Window.partitionBy(*local_keys).orderBy(*order_by)
    running_frame = local_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    local_frame = local_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    total_cols = []
    for name, weight in weights.items():
        running_total = F.sum(weight).over(running_frame) + F.coalesce(
            f"_before_{name}", F.lit(0)
        )
        group_total = F.coalesce(f"_all_{name}", F.sum(weight).over(local_frame))
        total_cols += [
            running_total.alias(f"running_{name}"),
            group_total.alias(f"total_{name}"),
        ]

    join_condition = [
        F.col(name).eqNullSafe(F.col(f"_of_{name}")) for name in local_keys
    ]
    return partitioned.join(F.broadcast(corrections), join_condition, "left").select(
        *df.columns, *total_cols
    )


def with_group_row_number(
    df: DataFrame, group_cols: Sequence[str], order_by: Order
) -> DataFrame:
    """Add a 1-based row number within each group as the bigint column ``pos``."""
    numbered = with_running_totals(df, group_cols, order_by, rows_seen=F.lit(1))
    return numbered.select(*df.columns, F.col("running_rows_seen").alias("pos"))


def exact_quantiles(
    histogram: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, Fraction],
    *aggregates: Column,
) -> DataFrame:
    """Compute nearest-rank quantiles (rank ``ceil(q * n)``) and any extra ``aggregates`` per group.

    ``histogram`` holds one row per group and value, with the number of occurrences in ``cnt``.
    """
    cumulative = with_running_totals(histogram, group_cols, [value_col], cnt="cnt")

    def build_quantile_expr(q: Fraction) -> Column:
        reaches_rank = (
            F.col("running_cnt") * q.denominator >= F.col("total_cnt") * q.numerator
        )
        return F.min(F.when(reaches_rank, F.col(value_col)))

    quantile_cols = [
        build_quantile_expr(q).alias(name) for name, q in quantiles.items()
    ]
    return cumulative.groupBy(*group_cols).agg(*quantile_cols, *aggregates)
