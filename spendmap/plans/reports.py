"""The main reports and their underlying aggregations and rankings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendmap.operators import blocks, geolocation, ranking, records, reports
from spendmap.operators.totals import cents_to_spend
from spendmap.plans._workspace import create_workspace
from spendmap.sources.inputs import Inputs


def top_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the ten most purchased categories to a report table."""
    report = reports.top_categories(Inputs(spark, data_dir).purchases)
    return create_workspace(spark).rebuild("top_categories", report)


def top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the ten most purchased products per category to a report table."""
    report = reports.top_products(Inputs(spark, data_dir).purchases)
    return create_workspace(spark).rebuild("top_products", report)


def top_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the highest-spending countries, resolved by geo id, to a report table."""
    inputs = Inputs(spark, data_dir)
    locator = geolocation.build_geo_id_locator(inputs.networks)
    report = reports.top_countries(inputs.purchases, locator, inputs.countries)
    return create_workspace(spark).rebuild("top_countries", report)


def top_countries_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten country names by spend, with one bucket for all unmatched purchases."""
    inputs = Inputs(spark, data_dir)
    locator = geolocation.build_country_locator(
        blocks.join_country_names(inputs.networks, inputs.countries)
    )
    return reports.top_countries_by_name(inputs.purchases, locator)


def count_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count purchases per category."""
    return reports.count_by_category(Inputs(spark, data_dir).purchases)


def count_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count purchases per product."""
    return reports.count_by_product(Inputs(spark, data_dir).purchases)


def spend_by_geo_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum spend per geo id, grouping unmatched purchases under id 0."""
    inputs = Inputs(spark, data_dir)
    totals = reports.totals_by_location(
        inputs.purchases, geolocation.build_geo_id_locator(inputs.networks)
    )
    return cents_to_spend(totals.drop("cnt"), "value")


def spend_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum spend per country name, grouping unmatched purchases under the empty string."""
    inputs = Inputs(spark, data_dir)
    locator = geolocation.build_country_locator(
        blocks.join_country_names(inputs.networks, inputs.countries)
    )
    totals = reports.totals_by_location(inputs.purchases, locator)
    return cents_to_spend(totals.drop("cnt"), "value")


def join_topk_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the ten highest-spending geo ids to their country names, dropping unmatched ids."""
    inputs = Inputs(spark, data_dir)
    locator = geolocation.build_geo_id_locator(inputs.networks)
    totals = reports.totals_by_location(
        records.filter_identified_clients(inputs.purchases), locator
    )
    return reports.rank_geo_ids(totals, inputs.countries)


def row_number_in_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each product a row number within its category, by descending purchase count."""
    counts = count_by_product(spark, data_dir)
    return ranking.with_group_row_number(
        counts, ["category"], [F.desc("cnt"), "product"]
    )


def best_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most purchased products across all categories."""
    order_by = [F.desc("cnt"), "category", "product"]
    return ranking.top_k(
        count_by_product(spark, data_dir), order_by, reports.REPORT_SIZE
    )


def best_sellers_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most purchased products per category, without ranks or a table write."""
    return reports.top_products(Inputs(spark, data_dir).purchases).drop("pos")


def insert_overwrite_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the feed's category counts as a report, then overwrite it with the purchase table's."""
    inputs = Inputs(spark, data_dir)
    workspace = create_workspace(spark)
    feed_counts = reports.count_by_category(
        records.parse_purchases(inputs.purchase_lines)
    )
    workspace.rebuild("category_counts", feed_counts)
    return workspace.rebuild(
        "category_counts", reports.count_by_category(inputs.purchases)
    )
