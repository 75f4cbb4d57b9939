"""Skew-resistant group aggregates, joins, row numbering and connected components.

Each group is salted into as many buckets as there are shuffle partitions, so it is not confined to
one task. Only the buckets' partial results are merged in a single task. Nothing is broadcast, and
keys must not be null.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendmap.functions.columns import ColumnOrName
from spendmap.llm.scratch import Scratch, get_shuffle_partitions
from spendmap.operators.joins import JoinType

# An aggregate that can also merge its own partial results (sum, min, max), and its input.
AggregateSpec = tuple[Callable[[ColumnOrName], Column], ColumnOrName]


def with_salt(rows: DataFrame, *salt_by: str) -> DataFrame:
    """Add ``salt``, a deterministic bucket number hashed from the given columns."""
    n_buckets = get_shuffle_partitions(rows.sparkSession)
    return rows.withColumn("salt", F.pmod(F.xxhash64(*salt_by), F.lit(n_buckets)))


def with_group_aggregates(
    rows: DataFrame,
    key: str,
    salt_by: str,
    having: Column | None = None,
    **totals: AggregateSpec,
) -> DataFrame:
    """Add the group aggregates in ``totals`` to each row, keeping groups that match ``having``."""
    rows = with_salt(rows, salt_by)
    partials = rows.groupBy(key, "salt").agg(
        *(agg_fn(value).alias(name) for name, (agg_fn, value) in totals.items())
    )
    group_window = Window.partitionBy(key)
    merged = partials.withColumns(
        {name: agg_fn(name).over(group_window) for name, (agg_fn, _) in totals.items()}
    )
    return rows.join(
        merged if having is None else merged.filter(having), [key, "salt"]
    ).drop("salt")


def salted_join(
    rows: DataFrame, lookup: DataFrame, key: str, salt_by: str, how: JoinType = "inner"
) -> DataFrame:
    """Join a lookup table with one row per key, replicating that row across the key's salts."""
    rows = with_salt(rows, salt_by)
    replicated = rows.select(key, "salt").distinct().join(lookup, key)
    return rows.join(replicated, [key, "salt"], how).drop("salt")


def with_group_row_number(
    rows: DataFrame, key: str, order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Number each group's rows consecutively from 0, in a pseudorandom order set by ``order_by``."""
    rows = with_salt(rows, *order_by)
    running_count = F.sum("count").over(Window.partitionBy(key).orderBy("salt"))
    offsets = (
        rows.groupBy(key, "salt")
        .count()
        .withColumn(output_col, running_count - F.col("count"))
    )
    index = F.row_number().over(Window.partitionBy(key, "salt").orderBy(*order_by)) - 1
    numbered = rows.join(offsets.drop("count"), [key, "salt"]).withColumn(
        output_col, F.col(output_col) + index
    )
    return numbered.drop("salt")


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each non-root ``node`` with its ``root``, the smallest node in its component.

    ``edges`` has two bigint columns. Uses the large-star and small-star steps of Kiveris et al.,
    "Connected Components in MapReduce and Beyond" (2014). Each change lowers the sum of all edge
    endpoints, so an unchanged sum means that the graph has converged to stars.
    """
    scratch = Scratch(edges.sparkSession)
    high = F.col("high")
    low = F.col("low")
    # The offset keeps every edge's contribution positive, even with negative ids.
    endpoint_sum = F.sum(
        high.cast("decimal(28,0)") + low + F.lit(2.0**65).cast("decimal(28,0)")
    )
    oriented = edges.select(F.greatest(*edges.columns), F.least(*edges.columns)).toDF(
        "high", "low"
    )
    stars, current_sum = scratch.store_measured(
        oriented.filter(high != low), endpoint_sum
    )
    previous_sum = 0
    while current_sum != previous_sum:
        bidirectional = stars.union(stars.select(low, high)).toDF("node", "other")
        large_star = with_group_aggregates(
            bidirectional, "node", "other", least=(F.min, "other")
        )
        large_star = large_star.filter(F.col("other") > F.col("node")).select(
            F.col("other").alias("high"), F.least("node", "least").alias("low")
        )
        small_star = with_group_aggregates(
            large_star, "high", "low", least=(F.min, "low")
        )
        child = F.when(low == F.col("least"), high).otherwise(low)
        small_star = small_star.select(child, "least").toDF("high", "low").distinct()
        previous_stars, previous_sum = stars, current_sum
        stars, current_sum = scratch.store_measured(small_star, endpoint_sum)
        scratch.discard(previous_stars)
    return stars.toDF("node", "root")
