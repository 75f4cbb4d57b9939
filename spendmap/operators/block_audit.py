"""Data quality checks to run on a CIDR block table before using it for lookups."""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendmap.functions import ipv4
from spendmap.operators import blocks
from spendmap.operators.joins import Dimension
from spendmap.schemas import FLAG_FIELDS, GEO_ID_FIELDS


class OverlappingBlocksError(ValueError):
    """Raised when blocks that must be disjoint overlap."""


def count_block_issues(networks: DataFrame, countries: DataFrame) -> DataFrame:
    """Count the failing rows per ``network`` and ``problem``. Valid rows produce no output."""
    joined = networks
    for field in GEO_ID_FIELDS:
        known_ids = countries.select(F.col("geoname_id").alias(f"known_{field}"))
        joined = joined.join(known_ids, F.col(field) == F.col(f"known_{field}"), "left")

    unknown_ids = [
        ~F.col(field).eqNullSafe(F.col(f"known_{field}")) for field in GEO_ID_FIELDS
    ]
    invalid_flags = [
        F.col(flag).isNull() | ~F.col(flag).isin(0, 1) for flag in FLAG_FIELDS
    ]
    host_bits = ipv4.block_address("network") % ipv4.block_size(
        ipv4.prefix_length("network")
    )
    issue_counts = {
        "malformed": F.count_if(
            F.col("network").isNull() | ~ipv4.is_cidr_block("network")
        ),
        "host_bits": F.count_if(host_bits != 0),
        "no_geo_id": F.count_if(blocks.coalesce_geo_id().isNull()),
        "unknown_geo_id": F.count_if(reduce(operator.or_, unknown_ids)),
        "bad_flag": F.count_if(reduce(operator.or_, invalid_flags)),
        "repeated": F.when(F.count("network") > 1, F.count("network")),
    }
    return (
        joined.groupBy("network")
        .agg(*[count.alias(issue) for issue, count in issue_counts.items()])
        .unpivot("network", list(issue_counts), "problem", "cnt")
        .filter(F.col("cnt") > 0)
    )


def find_overlaps(networks: DataFrame, strict: bool = False) -> DataFrame:
    """Find nested or duplicate geolocated blocks and flag whether their geo ids conflict.

    CIDR blocks can only overlap by nesting, so each block is joined to at most 32 possible
    ancestors. With ``strict``, any overlap raises ``OverlappingBlocksError``.
    """
    distinct_blocks = (
        blocks.get_geolocated_blocks(networks)
        .groupBy("low_num", "prefix_len")
        .agg(
            F.count("*").alias("listings"),
            F.min("geo_id").alias("min_id"),
            F.max("geo_id").alias("max_id"),
        )
    )
    block_lookup = Dimension.of(distinct_blocks, "low_num", "prefix_len")
    ancestors = (
        block_lookup.rows.select(
            F.struct(*distinct_blocks.columns).alias("block"),
            F.explode(F.sequence(F.lit(0), "prefix_len")).alias("prefix_len"),
        )
        .filter(
            (F.col("prefix_len") < F.col("block.prefix_len"))
            | (F.col("block.listings") > 1)
        )
        .withColumn("low_num", ipv4.first_address("block.low_num", "prefix_len"))
    )
    has_conflict = F.least("min_id", "block.min_id") != F.greatest(
        "max_id", "block.max_id"
    )
    overlaps = block_lookup.attach(ancestors, "inner").select(
        ipv4.format_cidr("low_num", "prefix_len").alias("outer_block"),
        ipv4.format_cidr("block.low_num", "block.prefix_len").alias("inner_block"),
        has_conflict.alias("conflict"),
    )
    if strict and (overlap := overlaps.first()):
        raise OverlappingBlocksError(
            f"{overlap.outer_block} overlaps {overlap.inner_block}."
        )
    return overlaps
