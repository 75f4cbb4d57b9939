"""Two IP geolocation rules for resolving a purchase to a country.

*By geo id*: longest-prefix match among blocks with any location id, including their network and
broadcast addresses. Unmatched addresses get id 0.
*By country name*: longest-prefix match among blocks whose own id has a country name, covering
usable host addresses only. Unmatched addresses get an empty string.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendmap.functions import ipv4, times
from spendmap.operators import blocks, records
from spendmap.operators.block_index import BlockIndex
from spendmap.operators.joins import Dimension, fits_broadcast

# Default value for each lookup type when an address matches no block.
UNKNOWN_GEO_ID = 0
UNKNOWN_COUNTRY = ""
UNMATCHED_ACCESS = "unmatched"


@dataclass(frozen=True)
class Locator:
    """A block index with its output column and the default value for unmatched addresses."""

    index: BlockIndex
    column: str
    miss: int | str

    def locate(self, df: DataFrame, costly: bool = False) -> DataFrame:
        """Look up ``client_ip`` and add the output column to a batch or streaming DataFrame."""
        enriched = self.index.attach(
            df, ipv4.ip_to_long("client_ip"), self.column, costly
        )
        return enriched.fillna(self.miss, [self.column])


def build_geo_id_locator(networks: DataFrame, column: str = "geo_id") -> Locator:
    """Build a locator that maps IP addresses to geo ids."""
    index = BlockIndex.build(blocks.get_geolocated_blocks(networks), "geo_id")
    return Locator(index, column, UNKNOWN_GEO_ID)


def build_country_locator(named_networks: DataFrame) -> Locator:
    """Build a country name locator from rows of ``network`` and ``country``."""
    index = BlockIndex.build(
        blocks.filter_valid_blocks(named_networks), "country", hosts_only=True
    )
    return Locator(index, "country", UNKNOWN_COUNTRY)


def build_access_locator(networks: DataFrame) -> Locator:
    """Build a longest-prefix locator for the access type: ``proxy``, ``satellite`` or ``plain``."""
    access_type = (
        F.when(F.bool_or(F.col("is_anonymous_proxy") == 1), "proxy")
        .when(F.bool_or(F.col("is_satellite_provider") == 1), "satellite")
        .otherwise("plain")
    )
    grouped_blocks = blocks.filter_valid_blocks(networks).groupBy(
        "low_num", "prefix_len"
    )
    index = BlockIndex.build(grouped_blocks.agg(access_type.alias("access")), "access")
    return Locator(index, "access", UNMATCHED_ACCESS)


def with_location_names(
    df: DataFrame, countries: DataFrame, *name_cols: str, how: str = "left"
) -> DataFrame:
    """Join columns from ``countries`` on ``geo_id``. An inner join drops unmatched ids."""
    locations = countries.select(F.col("geoname_id").alias("geo_id"), *name_cols)
    return df.join(locations, "geo_id", how).select(*df.columns, *name_cols)


def enrich_lines(
    lines: DataFrame, networks: DataFrame, countries: DataFrame
) -> DataFrame:
    """Parse numbered feed lines into typed, denormalized purchases with date and location."""
    purchases = records.parse_purchases(records.with_event_day(lines))
    geolocated = build_geo_id_locator(networks).locate(purchases)
    locations = countries.select(
        F.col("geoname_id").alias("geo_id"), "continent_name", "country_name"
    )
    enriched = Dimension(locations, ["geo_id"], fits_broadcast(locations)).attach(
        geolocated, costly=True
    )
    return enriched.select(
        "line_no",
        "product",
        "price",
        times.parse_timestamp_ntz().alias("purchased_at"),
        "category",
        "client_ip",
        "geo_id",
        "continent_name",
        "country_name",
        "dt",
    )
