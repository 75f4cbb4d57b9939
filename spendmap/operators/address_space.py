"""Disjoint IPv4 address ranges: labelling, coverage gaps and conversion to CIDR blocks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendmap.functions import ipv4
from spendmap.functions.columns import ColumnOrName
from spendmap.operators import blocks, ranking
from spendmap.operators.block_index import BlockIndex
from spendmap.operators.geolocation import UNKNOWN_GEO_ID, Locator
from spendmap.operators.totals import (
    address_number_totals,
    cents_to_spend,
    roll_up_addresses,
)


def build_labelled_ranges(labelled_blocks: DataFrame, label: ColumnOrName) -> DataFrame:
    """Split the address space into maximal ``low_num`` to ``high_num`` ranges with one ``label``.

    An address takes the label of its most specific block, or null. The label can only change at a
    block boundary, so only the addresses on either side of each boundary are looked up.
    """
    index = BlockIndex.build(labelled_blocks, label)
    zero_address = labelled_blocks.sparkSession.range(1, numPartitions=1)
    boundaries = (
        labelled_blocks.selectExpr("explode(array(low_num, high_num + 1)) AS low_num")
        .union(zero_address)
        .filter(F.col("low_num") < ipv4.ADDRESS_COUNT)
        .distinct()
    )
    is_zero_address = F.col("low_num") == 0
    previous_address = F.when(~is_zero_address, F.col("low_num") - 1)
    labelled = index.attach(boundaries, "low_num", "label", costly=True)
    labelled = index.attach(labelled, previous_address, "label_before", costly=True)
    starts = labelled.filter(
        is_zero_address | ~F.col("label").eqNullSafe(F.col("label_before"))
    )

    ranges = ranking.with_global_row_number(
        starts.select("low_num", "label"), ["low_num"]
    )
    ends = ranges.select(F.col("pos") - 1, F.col("low_num") - 1).toDF("pos", "high_num")
    high_num = F.coalesce("high_num", F.lit(ipv4.ADDRESS_COUNT - 1))
    return ranges.join(ends, "pos", "left").select(
        "low_num", high_num.alias("high_num"), "label"
    )


def flatten_ranges(networks: DataFrame) -> DataFrame:
    """Flatten ``networks`` into the fewest disjoint ranges that preserve each address's geo id."""
    ranges = build_labelled_ranges(blocks.get_geolocated_blocks(networks), "geo_id")
    return ranges.filter(F.col("label").isNotNull()).withColumnRenamed(
        "label", "geo_id"
    )


def to_cidr_blocks(ranges: DataFrame) -> DataFrame:
    """Split each range into the fewest CIDR blocks, given as ``low_num`` and ``prefix_len``.

    Among the aligned blocks of one size within a range, only the first and last can lack a
    sibling to merge with, so two candidates per prefix length are enough.
    """
    block_size = ipv4.block_size("prefix_len")
    first_block = ipv4.first_address(F.col("low_num") + block_size - 1, "prefix_len")
    last_block = ipv4.first_address(F.col("high_num") + 1, "prefix_len") - block_size

    def is_right_sibling(start: Column) -> Column:
        return start.bitwiseAND(block_size) != 0

    unmerged = F.array(
        F.when(is_right_sibling(first_block), first_block),
        F.when(~is_right_sibling(last_block), last_block),
    )
    return (
        ranges.withColumn(
            "prefix_len", F.explode(F.sequence(F.lit(0), F.lit(ipv4.ADDRESS_BITS)))
        )
        .filter(first_block <= last_block)
        .withColumn("low_num", F.explode(unmerged))
        .filter(F.col("low_num").isNotNull())
        .drop("high_num")
    )


def build_range_locator(ranges: DataFrame) -> Locator:
    """Build a locator from a range table or file with ``low_num``, ``high_num`` and ``geoname_id``.

    Ranges that are exact CIDR blocks may be nested or duplicated. All others must be disjoint.
    """
    cidr_blocks = to_cidr_blocks(ranges.select("low_num", "high_num", "geoname_id"))
    return Locator(
        BlockIndex.build(cidr_blocks, "geoname_id"), "geo_id", UNKNOWN_GEO_ID
    )


def aggregate_blocks(networks: DataFrame) -> DataFrame:
    """Return the fewest disjoint CIDR blocks that preserve each address's geo id."""
    return to_cidr_blocks(flatten_ranges(networks)).select(
        ipv4.format_cidr("low_num", "prefix_len").alias("network"),
        "geo_id",
        ipv4.block_size("prefix_len").alias("addresses"),
    )


def find_uncovered_ranges(purchases: DataFrame, networks: DataFrame) -> DataFrame:
    """Return each gap in geolocation coverage with its purchase count, address count and spend."""
    ranges = build_labelled_ranges(blocks.get_geolocated_blocks(networks), F.lit(True))
    gaps = ranges.filter(F.col("label").isNull()).select(
        "low_num", "high_num", F.col("low_num").alias("gap")
    )
    index = BlockIndex.build(to_cidr_blocks(gaps), "gap")
    address_totals = address_number_totals(purchases)
    labelled = index.attach(address_totals, "ip_num", "gap", costly=True)
    gap_totals = roll_up_addresses(labelled, "gap")
    report = (
        gaps.join(gap_totals, "gap", "left").fillna(0, ["cnt", "addresses"]).drop("gap")
    )
    return cents_to_spend(report)
