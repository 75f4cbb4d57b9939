"""Parsing of CIDR strings into numeric address ranges."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendmap.functions import ipv4
from spendmap.operators import ranking
from spendmap.operators.derived import with_derived_column
from spendmap.schemas import GEO_ID_FIELDS


def coalesce_geo_id() -> Column:
    """Return a block's own geo id, falling back to its registered, then represented country."""
    return F.coalesce(*GEO_ID_FIELDS)


def resolve_geo_ids(networks: DataFrame) -> DataFrame:
    """Coalesce the three location ids into ``geo_id`` and drop blocks that have none."""
    resolved = networks.withColumn("geo_id", coalesce_geo_id()).drop(*GEO_ID_FIELDS)
    return resolved.filter(F.col("geo_id").isNotNull())


def join_country_names(networks: DataFrame, countries: DataFrame) -> DataFrame:
    """Join each ``network`` to its ``country`` name on ``geoname_id``, with no fallback id."""
    named_countries = countries.filter(F.col("country_name") != "")
    return networks.join(named_countries, "geoname_id").select(
        "network", F.col("country_name").alias("country")
    )


def with_numeric_bounds(df: DataFrame, cidr_col: str = "network") -> DataFrame:
    """Add ``prefix_len`` and the inclusive ``low_num`` and ``high_num``; null if invalid."""
    parsed = with_derived_column(df, "_address", ipv4.block_address(cidr_col))
    prefix_len = F.when(
        F.col("_address").isNotNull(), F.substring_index(cidr_col, "/", -1).cast("int")
    )
    bounds = {
        "low_num": ipv4.first_address("_address", "prefix_len"),
        "high_num": ipv4.last_address("_address", "prefix_len"),
    }
    return (
        parsed.withColumn("prefix_len", prefix_len).withColumns(bounds).drop("_address")
    )


def with_cidr_bounds(df: DataFrame, cidr_col: str = "network") -> DataFrame:
    """Add each block's bounds as IP strings and numbers, and its usable host range.

    Invalid blocks get empty strings and null numbers. Blocks too small to have usable hosts get
    a host range of 0 to 0.
    """

    def format_ip(address_col: str) -> Column:
        return F.when(
            F.col(cidr_col).isNotNull(),
            F.coalesce(ipv4.long_to_ip(address_col), F.lit("")),
        )

    def get_host_bound(address: Column) -> Column:
        return F.when(
            F.col("prefix_len") > ipv4.LONGEST_PREFIX_WITH_HOSTS, 0
        ).otherwise(address)

    return with_numeric_bounds(df, cidr_col).select(
        *df.columns,
        format_ip("low_num").alias("low"),
        format_ip("high_num").alias("high"),
        "low_num",
        "high_num",
        get_host_bound(F.col("low_num") + 1).alias("host_low_num"),
        get_host_bound(F.col("high_num") - 1).alias("host_high_num"),
    )


def filter_valid_blocks(df: DataFrame) -> DataFrame:
    """Keep rows whose ``network`` is a valid CIDR block and add its numeric bounds."""
    return with_numeric_bounds(df).filter(F.col("prefix_len").isNotNull())


def get_geolocated_blocks(networks: DataFrame) -> DataFrame:
    """Return the valid blocks that have a location, with their ``geo_id`` and numeric bounds."""
    return filter_valid_blocks(resolve_geo_ids(networks))


def ip_ranges(networks: DataFrame) -> DataFrame:
    """Build the range table from all valid geolocated blocks, keeping duplicates and overlaps."""
    return get_geolocated_blocks(networks).select(
        "network",
        ipv4.long_to_ip("low_num").alias("low"),
        ipv4.long_to_ip("high_num").alias("high"),
        "low_num",
        "high_num",
        F.col("geo_id").alias("geoname_id"),
    )


def sort_ranges(ranges: DataFrame) -> DataFrame:
    """Sort the range table globally across partitions."""
    sort_keys = ["low_num", "high_num", "geoname_id"]
    return ranking.range_partition(ranges, sort_keys).sortWithinPartitions(*sort_keys)


def sort_ranges_within_files(ranges: DataFrame) -> DataFrame:
    """Sort ranges within each partition, without a shuffle."""
    return ranges.sortWithinPartitions("low_num", "high_num")


def country_ranges(networks: DataFrame, countries: DataFrame) -> DataFrame:
    """Return the usable host range of each block with a country name, numbered in address order."""
    host_ranges = (
        filter_valid_blocks(join_country_names(networks, countries))
        .filter(F.col("prefix_len") <= ipv4.LONGEST_PREFIX_WITH_HOSTS)
        .select(
            "network",
            (F.col("low_num") + 1).alias("low_num"),
            (F.col("high_num") - 1).alias("high_num"),
            "country",
        )
    )
    sort_keys = ["low_num", "high_num", "country", "network"]
    return ranking.with_global_row_number(host_ranges, sort_keys).select(
        "pos", *host_ranges.columns
    )
