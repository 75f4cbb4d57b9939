"""Core reports: top categories, top products per category, and top countries by spend.

Ties are broken by ascending key, so results are deterministic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendmap.operators import geolocation, ranking, records
from spendmap.operators.geolocation import Locator
from spendmap.operators.totals import address_totals, cents_to_spend, roll_up

# Default k for top-k rankings.
REPORT_SIZE = 10


def count_by_category(purchases: DataFrame) -> DataFrame:
    """Count purchases per category. A null category gets a count of 0, so it ranks last."""
    return purchases.groupBy("category").agg(F.count("category").alias("cnt"))


def count_by_product(purchases: DataFrame) -> DataFrame:
    """Count purchases per category and product. A null product gets a count of 0."""
    return purchases.groupBy("category", "product").agg(F.count("product").alias("cnt"))


def totals_by_location(purchases: DataFrame, locator: Locator, *keys: str) -> DataFrame:
    """Aggregate ``cnt`` and ``cents`` by ``keys`` and ``locator.column``, including unmatched IPs."""
    located = locator.locate(address_totals(purchases, *keys), costly=True)
    return roll_up(located, *keys, locator.column)


def rank_categories(counts: DataFrame, k: int = REPORT_SIZE) -> DataFrame:
    """Return the top ``k`` categories by ``cnt``."""
    return ranking.top_k(counts, [F.desc("cnt"), "category"], k)


def rank_products(counts: DataFrame, k: int = REPORT_SIZE) -> DataFrame:
    """Return the top ``k`` products by ``cnt`` in each category, with their rank as ``pos``."""
    return ranking.top_k_per_group(counts, ["category"], [F.desc("cnt"), "product"], k)


def rank_geo_ids(
    totals: DataFrame, countries: DataFrame, k: int = REPORT_SIZE
) -> DataFrame:
    """Return the top ``k`` geo ids by ``cents``, with their country names.

    Ranking happens before the inner join to ``countries``. Unlocated spend and unmatched ids
    count towards the top ``k`` and are then dropped, so fewer than ``k`` rows may remain. An id
    with two country names produces two rows.
    """
    order_by = [F.desc("cents"), "geo_id"]
    top_geo_ids = ranking.top_k(totals, order_by, k)
    with_names = geolocation.with_location_names(
        top_geo_ids, countries, "country_name", how="inner"
    )
    sorted_totals = with_names.repartition(1).sortWithinPartitions(*order_by)
    return cents_to_spend(
        sorted_totals.select("geo_id", "country_name", "cents"), "value"
    )


def top_categories(purchases: DataFrame, k: int = REPORT_SIZE) -> DataFrame:
    """Return the ``k`` most frequently purchased categories."""
    return rank_categories(count_by_category(purchases), k)


def top_products(purchases: DataFrame, k: int = REPORT_SIZE) -> DataFrame:
    """Return the ``k`` most frequently purchased products in each category."""
    return rank_products(count_by_product(purchases), k)


def top_countries(
    purchases: DataFrame,
    geo_id_locator: Locator,
    countries: DataFrame,
    k: int = REPORT_SIZE,
) -> DataFrame:
    """Return the top countries by spend using the geo id lookup. Ids sharing a name are not merged."""
    totals = totals_by_location(
        records.filter_identified_clients(purchases), geo_id_locator
    )
    return rank_geo_ids(totals, countries, k).drop("geo_id")


def top_countries_by_name(
    purchases: DataFrame, country_locator: Locator, k: int = REPORT_SIZE
) -> DataFrame:
    """Return the top countries by spend using the name lookup. Unmatched IPs rank as an empty name."""
    totals = totals_by_location(purchases, country_locator).select("country", "cents")
    return cents_to_spend(
        ranking.top_k(totals, [F.desc("cents"), "country"], k), "value"
    )
