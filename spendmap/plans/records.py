"""Row-level transformations of purchases and feed lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spendmap.jobs import daily_tables
from spendmap.jobs.quarantine import ValidatedFeed
from spendmap.operators import geolocation, records, repair
from spendmap.plans._workspace import create_workspace
from spendmap.sources.inputs import Inputs


def parse_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the feed lines into typed purchase records."""
    return records.parse_purchases(
        Inputs(spark, data_dir).purchase_lines.select("line_no", "line")
    )


def format_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize the purchases as feed lines for replay or interchange."""
    return records.format_purchases(Inputs(spark, data_dir).purchases)


def nest_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nest each purchase's product name and category in a product struct."""
    return records.nest_purchases(Inputs(spark, data_dir).purchases)


def with_ip_number(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the numeric form of the client IP to each purchase."""
    return records.with_ip_number(Inputs(spark, data_dir).purchases)


def with_event_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the event date used for partitioning to each feed line."""
    return records.with_event_date_parts(
        Inputs(spark, data_dir).purchase_lines.drop("received_at")
    )


def filter_placeholder_ip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the purchases that have a non-placeholder client IP."""
    return records.filter_identified_clients(Inputs(spark, data_dir).purchases)


def validate_purchase_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write valid feed lines as purchases, quarantine the rest and return each line's status."""
    validated_feed = ValidatedFeed(spark, create_workspace(spark).path("validated"))
    validated_feed.replace(Inputs(spark, data_dir).purchase_lines)
    return validated_feed.statuses()


def repair_shifted_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover purchases that fail validation only because of a comma in the product name."""
    return repair.repair_shifted_lines(
        Inputs(spark, data_dir).purchase_lines.drop("received_at")
    )


def enrich_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the feed as a typed, geolocated table partitioned by day."""
    inputs = Inputs(spark, data_dir)
    enriched = geolocation.enrich_lines(
        inputs.purchase_lines, inputs.networks, inputs.countries
    )
    return daily_tables.overwrite_day_partitions(
        enriched, create_workspace(spark).path("enriched")
    )
