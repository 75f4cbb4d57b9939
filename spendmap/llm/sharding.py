"""Build shards of near-equal byte size that co-locate identical texts, using best-fit decreasing.

Groups of identical texts are never split. In descending size order, each group is assigned to the
shard with the least free space that still fits it, found with a balanced tree. A new shard is
opened only if none fits.

Groups of the same size are interchangeable, and the best-fit shard remains so until it cannot hold
another. The exact packing can therefore be computed from the size histogram alone, as ranges.
Spark builds the histogram, numbers the groups of each size and joins them to their ranges. The
histogram has one entry per distinct size: fewer than sqrt(2n) for a corpus of n bytes, and in
practice roughly the byte length of its longer documents.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendmap.llm.balanced_tree import BalancedTree
from spendmap.llm.documents import nest_rows, unnest_rows, text_or_empty
from spendmap.llm.groups import salted_join, with_group_row_number
from spendmap.llm.scratch import Scratch
from spendmap.operators.joins import Dimension
from spendmap.session import create_local_df

# Bytes per record in addition to its text, used by the id.
RECORD_OVERHEAD = 8

_BLOCK_BITS = 8

# (group size, group count) pairs in descending size order.
Histogram = Sequence[tuple[int, int]]


class ShardRange(NamedTuple):
    """Assigns the groups of size ``group_size`` numbered ``[first, end)`` to ``shard``."""

    group_size: int
    first: int
    end: int
    shard: int


def assign_shards(
    documents: DataFrame, shards: int | None = None, capacity: int | None = None
) -> DataFrame:
    """Build a manifest of ``doc_id``, ``size``, ``text_crc32``, ``shard`` and ``slot``.

    Pass either ``capacity`` in bytes, to use as few shards as best fit needs, or the number of
    ``shards``, to search for the smallest sufficient capacity. A group that exceeds the capacity
    gets its own shard, and with few groups the last shards may be empty.

    Slots are contiguous from 0, and every row gets one, even with a null or duplicate id. A null
    text is treated as empty. Columns other than ``doc_id`` and ``text`` are ignored.
    """
    if (shards is None) == (capacity is None) or (shards or capacity or 0) < 1:
        raise ValueError(
            "Give either a positive number of shards or a positive capacity."
        )
    spark = documents.sparkSession
    scratch = Scratch(spark)
    digest = F.unhex(F.sha2(text_or_empty(), 256)).alias("digest")
    df = scratch.store(documents.select(*_manifest_key_columns(), digest))
    groups = scratch.store(df.groupBy("digest").agg(F.sum("size").alias("group_size")))

    counts = (
        groups.groupBy("group_size")
        .count()
        .toArrow()
        .sort_by([("group_size", "descending")])
    )
    histogram = list(zip(*counts.to_pydict().values()))
    ranges = best_fit_ranges(
        histogram, capacity or find_min_capacity(histogram, shards)
    )
    ranges = create_local_df(
        spark, ranges, "group_size bigint, first bigint, end bigint, shard int"
    )

    numbered_groups = with_group_row_number(groups, "group_size", ["digest"], "number")
    assignments = scratch.store(
        _join_shard_ranges(numbered_groups, ranges).select("digest", "shard")
    )
    df = scratch.store(salted_join(df, assignments, "digest", "doc_id").drop("digest"))
    scratch.keep_only(df)
    df = with_group_row_number(df, "shard", ["doc_id", "size", "text_crc32"], "slot")
    return df.select("doc_id", "size", "text_crc32", "shard", "slot")


def write_shards(documents: DataFrame, manifest: DataFrame, path: str) -> None:
    """Write the documents to a new ``path`` as Parquet, partitioned by shard and sorted by slot.

    Partition folders are named ``shard=<n>``. Any existing ``shard`` column is replaced.
    """
    assignments = manifest.select(
        F.struct("doc_id", "size", "text_crc32").alias("key"), "shard", "slot"
    )
    assignments = assignments.groupBy("key", "shard").agg(F.min("slot").alias("slot"))
    df = nest_rows(documents.drop("shard"), F.struct(*_manifest_key_columns())).join(
        assignments, "key"
    )
    df = df.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot")
    df = df.withColumn("row", F.col("row").withField("shard", F.col("shard")))
    unnest_rows(df).write.partitionBy("shard").parquet(path)


def best_fit_ranges(histogram: Histogram, capacity: int) -> list[ShardRange]:
    """Compute shard ranges with best-fit decreasing, breaking ties by lowest shard number."""
    free_space = BalancedTree()
    n_shards = 0
    ranges = []
    for size, count in histogram:
        n_assigned = 0
        while n_assigned < count:
            free_bytes, shard = free_space.pop_at_least((size,)) or (
                max(capacity, size),
                n_shards,
            )
            n_shards = max(n_shards, shard + 1)
            n_to_assign = min(count - n_assigned, free_bytes // size)
            ranges.append(ShardRange(size, n_assigned, n_assigned + n_to_assign, shard))
            free_space.add((free_bytes - n_to_assign * size, shard))
            n_assigned += n_to_assign
    return ranges


def find_min_capacity(histogram: Histogram, shards: int) -> int:
    """Find a capacity at which best fit needs at most ``shards`` and one byte less is too small."""
    total_bytes = sum(size * count for size, count in histogram)
    remaining_shards = shards
    for size, count in histogram:
        if size * remaining_shards <= total_bytes:
            break
        total_bytes = total_bytes - size * count
        remaining_shards = remaining_shards - count
    lower_bound = max(-(-total_bytes // remaining_shards), 1)

    def is_feasible(slack: int) -> bool:
        return all(
            r.shard < shards for r in best_fit_ranges(histogram, lower_bound + slack)
        )

    infeasible_slack, slack = -1, 0
    while not is_feasible(slack):
        infeasible_slack, slack = slack, 4 * slack + 4
    return lower_bound + bisect_left(
        range(slack), True, lo=infeasible_slack + 1, key=is_feasible
    )


def _join_shard_ranges(groups: DataFrame, ranges: DataFrame) -> DataFrame:
    """Range-join on blocks of row numbers, to limit fan-out when a group size has many ranges."""
    first = F.col("first")
    number = F.col("number")
    end = F.col("end")
    blocks = F.sequence(
        F.shiftright(first, _BLOCK_BITS), F.shiftright(end - 1, _BLOCK_BITS)
    )
    ranges_by_block = Dimension.of(
        ranges.withColumn("block", F.explode(blocks)), "group_size", "block"
    )
    groups = groups.withColumn("block", F.shiftright(number, _BLOCK_BITS))
    return ranges_by_block.attach(groups, "inner", costly=True).filter(
        (first <= number) & (number < end)
    )


def _manifest_key_columns() -> list[Column]:
    return [
        F.col("doc_id").cast("bigint").alias("doc_id"),
        (F.octet_length(text_or_empty()).cast("bigint") + RECORD_OVERHEAD).alias(
            "size"
        ),
        F.crc32(text_or_empty().cast("binary")).alias("text_crc32"),
    ]
