"""Jobs for the CIDR block list: range tables, audits, compaction and release history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spendmap import sql_functions
from spendmap.jobs.block_history import BlockHistory
from spendmap.operators import address_space, block_audit, blocks, releases
from spendmap.plans._workspace import create_workspace
from spendmap.sources import dimension_files
from spendmap.sources.inputs import Inputs


def with_cidr_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each block's first address, last address and usable host range."""
    return blocks.with_cidr_bounds(Inputs(spark, data_dir).networks.select("network"))


def with_cidr_low(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each block's first address."""
    return with_cidr_bounds(spark, data_dir).select("network", "low", "low_num")


def with_cidr_high(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each block's last address."""
    return with_cidr_bounds(spark, data_dir).select("network", "high", "high_num")


def with_host_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each block's usable host range."""
    return with_cidr_bounds(spark, data_dir).select(
        "network", "host_low_num", "host_high_num"
    )


def sql_ip_functions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each block's bounds in SQL using the registered IP functions."""
    sql_functions.register_ip_functions(spark)
    return spark.sql(
        """
        SELECT network, low, high, ipToNum(low) AS low_num, ipToLong(high) AS high_num
        FROM (SELECT network, lowIp(network) AS low, highIp(network) AS high FROM {networks})
        """,
        networks=Inputs(spark, data_dir).networks,
    )


def resolve_geo_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best available geo id for each block that has one."""
    return blocks.resolve_geo_ids(Inputs(spark, data_dir).networks).select(
        "network", "geo_id"
    )


def join_networks_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join blocks to country names on their own location id, dropping blocks with no name."""
    inputs = Inputs(spark, data_dir)
    return blocks.join_country_names(inputs.networks, inputs.countries)


def create_table_as_select(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the blocks and their country names to a comma-delimited catalog table."""
    return create_workspace(spark).rebuild(
        "named_networks", join_networks_countries(spark, data_dir)
    )


def build_ip_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the catalog table of numeric IP ranges and their geo ids."""
    return create_workspace(spark).rebuild_ip_ranges(Inputs(spark, data_dir).networks)


def sort_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort the numeric IP ranges globally."""
    return blocks.sort_ranges(blocks.ip_ranges(Inputs(spark, data_dir).networks))


def sort_ranges_within_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort the numeric IP ranges within each partition."""
    return blocks.sort_ranges_within_files(
        blocks.ip_ranges(Inputs(spark, data_dir).networks)
    )


def build_country_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a numbered index of usable host ranges and their country names."""
    inputs = Inputs(spark, data_dir)
    return blocks.country_ranges(inputs.networks, inputs.countries)


def export_ip_range_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the sorted range file and read it back with each record's position."""
    return dimension_files.read_range_file(
        spark, _export_ranges(spark, data_dir), numbered=True
    )


def scan_ip_ranges_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the range file and read back only the bounds and geo ids needed for lookups."""
    return dimension_files.read_range_file(spark, _export_ranges(spark, data_dir))


def locate_by_range_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a geo id to each purchase using only the exported range file."""
    ranges = dimension_files.read_range_file(spark, _export_ranges(spark, data_dir))
    return address_space.build_range_locator(ranges).locate(
        Inputs(spark, data_dir).purchases
    )


def audit_networks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count data quality issues in the block table."""
    inputs = Inputs(spark, data_dir)
    return block_audit.count_block_issues(inputs.networks, inputs.countries)


def find_block_overlaps(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Find nested or duplicate blocks. With ``strict``, any overlap is an error."""
    return block_audit.find_overlaps(Inputs(spark, data_dir).networks, strict)


def flatten_ip_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the block table into a minimal set of disjoint ranges, preserving lookup results."""
    return address_space.flatten_ranges(Inputs(spark, data_dir).networks)


def aggregate_cidr_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the block table into a minimal set of disjoint CIDR blocks, preserving lookup results."""
    return address_space.aggregate_blocks(Inputs(spark, data_dir).networks)


def diff_network_releases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the blocks added, removed or changed in each release."""
    return releases.diff_releases(Inputs(spark, data_dir).network_releases)


def merge_network_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally merge releases into a history table of each block's geo id."""
    history = BlockHistory(spark, create_workspace(spark).path("block_history"))
    history.catch_up(Inputs(spark, data_dir).network_releases)
    return history.read()


def _export_ranges(spark: SparkSession, data_dir: str) -> str:
    path = create_workspace(spark).path("ranges.csv")
    dimension_files.write_range_file(
        blocks.ip_ranges(Inputs(spark, data_dir).networks), path
    )
    return path
