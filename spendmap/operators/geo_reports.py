"""Reports that aggregate purchases by client location."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendmap.functions import ipv4
from spendmap.operators import blocks, geolocation, ranking, records
from spendmap.operators.block_index import BlockIndex
from spendmap.operators.geolocation import Locator
from spendmap.operators.reports import REPORT_SIZE, totals_by_location
from spendmap.operators.totals import (
    address_number_totals,
    address_totals,
    cents_to_spend,
    roll_up,
    roll_up_addresses,
)
from spendmap.session import materialize


def spend_rollup(
    purchases: DataFrame, geo_id_locator: Locator, countries: DataFrame
) -> DataFrame:
    """Return purchase count and spend per ``level``: ``country``, ``continent`` and ``total``."""
    country_totals = geolocation.with_location_names(
        materialize(totals_by_location(purchases, geo_id_locator)),
        countries,
        "continent_name",
        "country_name",
    )
    continent_totals = roll_up(country_totals, "continent_name").withColumn(
        "level", F.lit("continent")
    )
    grand_total = roll_up(country_totals).withColumn("level", F.lit("total"))
    all_levels = (
        country_totals.withColumn("level", F.lit("country"))
        .unionByName(continent_totals, allowMissingColumns=True)
        .unionByName(grand_total, allowMissingColumns=True)
    )
    output_cols = ["level", "continent_name", "geo_id", "country_name", "cnt", "cents"]
    return cents_to_spend(all_levels.select(*output_cols))


def daily_top_countries(
    purchases: DataFrame,
    geo_id_locator: Locator,
    countries: DataFrame,
    k: int = REPORT_SIZE,
) -> DataFrame:
    """Return each day's top ``k`` countries by spend. Only ids in ``countries`` are ranked."""
    dated_purchases = records.filter_identified_clients(purchases).filter(
        F.col("dt").isNotNull()
    )
    country_totals = geolocation.with_location_names(
        totals_by_location(dated_purchases, geo_id_locator, "dt"),
        countries,
        "country_name",
        how="inner",
    )
    top_countries = ranking.top_k_per_group(
        country_totals, ["dt"], [F.desc("cents"), "geo_id"], k
    )
    return cents_to_spend(
        top_countries.select("dt", "geo_id", "country_name", "cents", "pos")
    )


def top_products_by_country(
    purchases: DataFrame, geo_id_locator: Locator, k: int = REPORT_SIZE
) -> DataFrame:
    """Return the ``k`` most frequently purchased products per geo id."""
    geolocated = geo_id_locator.locate(records.filter_identified_products(purchases))
    counts = geolocated.groupBy("geo_id", "category", "product").agg(
        F.count("*").alias("cnt")
    )
    return ranking.top_k_per_group(
        counts, ["geo_id"], [F.desc("cnt"), "category", "product"], k
    )


def category_mix(purchases: DataFrame, geo_id_locator: Locator) -> DataFrame:
    """Return each category's purchase ``share`` per country and ``lift`` over its global share."""
    geolocated = geo_id_locator.locate(purchases.filter(F.col("category").isNotNull()))
    counts = materialize(
        geolocated.groupBy("geo_id", "category").agg(F.count("*").alias("cnt"))
    )
    total_count = counts.agg(F.sum("cnt")).collect()[0][0]
    country_counts = counts.groupBy("geo_id").agg(F.sum("cnt").alias("in_country"))
    category_counts = counts.groupBy("category").agg(F.sum("cnt").alias("in_category"))
    share = F.col("cnt") / F.col("in_country")
    lift = share / (F.col("in_category") / F.lit(total_count))
    return (
        counts.join(country_counts, "geo_id")
        .join(category_counts, "category")
        .select("geo_id", "category", "cnt", share.alias("share"), lift.alias("lift"))
    )


def top_networks(
    purchases: DataFrame, networks: DataFrame, k: int = REPORT_SIZE
) -> DataFrame:
    """Return each geo id's top ``k`` blocks by spend. Purchases count toward their matched block."""
    block_cols = ["geo_id", "low_num", "prefix_len"]
    index = BlockIndex.build(
        blocks.get_geolocated_blocks(networks), F.struct(*block_cols)
    )
    ip_totals = address_number_totals(purchases)
    geolocated = index.attach(ip_totals, "ip_num", "hit", costly=True)
    matched = geolocated.filter(F.col("hit").isNotNull()).select(
        "hit.*", "cnt", "cents"
    )
    block_totals = (
        roll_up_addresses(matched, *block_cols)
        .withColumn("block", ipv4.format_cidr("low_num", "prefix_len"))
        .select("geo_id", "block", "cnt", "addresses", "cents")
    )
    return cents_to_spend(
        ranking.top_k_per_group(block_totals, ["geo_id"], [F.desc("cents"), "block"], k)
    )


def spend_by_access_type(purchases: DataFrame, networks: DataFrame) -> DataFrame:
    """Return daily purchase count and spend by ``access``: proxy, satellite, plain or unmatched."""
    return cents_to_spend(
        totals_by_location(purchases, geolocation.build_access_locator(networks), "dt")
    )


def lookup_coverage(
    purchases: DataFrame, networks: DataFrame, countries: DataFrame
) -> DataFrame:
    """Return daily purchase count and spend by ``outcome``: named, or the first failure reason."""
    blocks_without_id = blocks.filter_valid_blocks(
        networks.filter(blocks.coalesce_geo_id().isNull())
    )
    unlocated_index = BlockIndex.build(blocks_without_id, F.lit(True))
    geo_id_index = geolocation.build_geo_id_locator(networks).index
    ip_totals = records.with_ip_number(address_totals(purchases, "dt"))
    flagged_totals = unlocated_index.attach(
        ip_totals, "ip_num", "unlocated", costly=True
    )
    geolocated = geo_id_index.attach(flagged_totals, "ip_num", "geo_id", costly=True)

    client_ip = F.coalesce("client_ip", F.lit(""))
    failure_reason = (
        F.when(client_ip == "", "missing")
        .when(client_ip == ipv4.PLACEHOLDER_ADDRESS, "placeholder")
        .when(F.col("ip_num").isNull(), "malformed")
        .when(F.col("geo_id").isNull() & F.col("unlocated").isNull(), "no_block")
        .when(F.col("geo_id").isNull(), "no_geo_id")
    )
    geo_id_totals = roll_up(
        geolocated.withColumn("fault", failure_reason), "dt", "fault", "geo_id"
    )

    name_status = F.when(F.col("country_name") != "", "named").otherwise(
        "unnamed_location"
    )
    enriched = geolocation.with_location_names(
        geo_id_totals, countries.withColumn("naming", name_status), "naming"
    )
    outcome = F.coalesce("fault", "naming", F.lit("unknown_location"))
    return cents_to_spend(
        roll_up(enriched.withColumn("outcome", outcome), "dt", "outcome")
    )


def compare_locators(purchases: DataFrame, left: Locator, right: Locator) -> DataFrame:
    """Return purchase count and spend grouped by the results of both locators."""
    geolocated = right.locate(
        left.locate(address_totals(purchases), costly=True), costly=True
    )
    return cents_to_spend(roll_up(geolocated, left.column, right.column))


def compare_country_rules(
    purchases: DataFrame, networks: DataFrame, countries: DataFrame
) -> DataFrame:
    """Compare geo id and country name lookups on the same purchases; ``agree`` flags matches."""
    pair_totals = compare_locators(
        purchases,
        geolocation.build_geo_id_locator(networks),
        geolocation.build_country_locator(
            blocks.join_country_names(networks, countries)
        ),
    )
    is_match = F.col("country") == F.coalesce(
        "country_name", F.lit(geolocation.UNKNOWN_COUNTRY)
    )
    return geolocation.with_location_names(
        pair_totals, countries, "country_name"
    ).select("geo_id", "country", is_match.alias("agree"), "cnt", "spend")
