"""Approximate aggregations using sketches and sampling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spendmap.jobs import daily_tables
from spendmap.operators import estimates
from spendmap.operators.geolocation import build_geo_id_locator
from spendmap.plans._workspace import create_workspace
from spendmap.sources.inputs import Inputs


def approx_clients_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct clients per geo id."""
    inputs = Inputs(spark, data_dir)
    return estimates.estimate_clients_by_country(
        inputs.purchases, build_geo_id_locator(inputs.networks)
    )


def approx_rolling_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a sketch per day and category, and use them to estimate daily and weekly clients."""
    sketches = estimates.build_daily_client_sketches(Inputs(spark, data_dir).purchases)
    stored_sketches = daily_tables.overwrite_day_partitions(
        sketches, create_workspace(spark).path("client_sketches")
    )
    return estimates.estimate_rolling_clients(stored_sketches)


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper price quantiles per category."""
    return estimates.estimate_price_quantiles(Inputs(spark, data_dir).purchases)


def approx_frequent_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the most frequently purchased products without counting the long tail."""
    return estimates.estimate_frequent_products(Inputs(spark, data_dir).purchases)


def sampled_country_spend(
    spark: SparkSession, data_dir: str, fraction: float = 0.1, seed: int = 0
) -> DataFrame:
    """Estimate spend per geo id from a random sample of purchases."""
    inputs = Inputs(spark, data_dir)
    return estimates.estimate_spend_from_sample(
        inputs.purchases, build_geo_id_locator(inputs.networks), fraction, seed
    )
