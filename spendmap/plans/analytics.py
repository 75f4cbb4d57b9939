"""Exact analyses of trends, data quality, clients and products."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spendmap.operators import baskets, clients, product_paths, quality, repair, trends
from spendmap.sources.inputs import Inputs


def rank_products_in_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank products within each category and compute their cumulative share of purchases."""
    return trends.rank_products_in_category(Inputs(spark, data_dir).purchases)


def daily_top_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's top ten categories by purchase count, with their previous-day rank."""
    return trends.daily_top_categories(Inputs(spark, data_dir).purchases)


def hourly_purchase_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly count, spend and a rolling 24-hour count, including hours with no purchases."""
    return trends.hourly_trend(Inputs(spark, data_dir).purchases)


def category_demand_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hours where a category's purchase count spikes above its previous 24-hour mean."""
    return trends.detect_demand_spikes(Inputs(spark, data_dir).purchases)


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find purchases whose price is an outlier for their product."""
    return quality.price_outliers(Inputs(spark, data_dir).purchases)


def repeated_purchase_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much exact duplicates inflate daily category counts and spend."""
    return quality.count_duplicate_purchases(Inputs(spark, data_dir).purchases)


def feed_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure feed latency per day, to determine when daily reports are final."""
    return quality.feed_lateness(Inputs(spark, data_dir).purchase_lines)


def midnight_top_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show how late-arriving data changes each day's top categories after a midnight cutoff."""
    return quality.compare_midnight_rankings(Inputs(spark, data_dir).purchase_lines)


def category_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find spelling variants that split a category's count, each with its canonical spelling."""
    return repair.find_category_variants(Inputs(spark, data_dir).purchases)


def client_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each client's purchases into sessions."""
    return clients.sessionize(Inputs(spark, data_dir).purchases)


def client_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each client's recency, frequency, spend and top category."""
    return clients.build_client_profiles(Inputs(spark, data_dir).purchases)


def client_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily retention for client cohorts defined by first purchase date."""
    return clients.compute_cohort_retention(Inputs(spark, data_dir).purchases)


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find product pairs frequently bought by the same client on the same day, with their lift."""
    return baskets.find_frequent_pairs(Inputs(spark, data_dir).purchases)


def product_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's PageRank in the purchase transition graph."""
    return product_paths.compute_product_page_rank(Inputs(spark, data_dir).purchases)


def product_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster products that are frequently purchased in sequence."""
    return product_paths.cluster_products(Inputs(spark, data_dir).purchases)
