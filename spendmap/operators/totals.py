"""Purchase aggregates: a count in ``cnt`` and exact spend in ``cents``.

Totals are additive and can be rolled up to a coarser grain without losing precision. Cents are
converted to a double only in the final report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendmap.functions import ipv4, money
from spendmap.operators.derived import with_required_column


def totals_by(purchases: DataFrame, *keys: str) -> DataFrame:
    """Aggregate purchase count and spend by ``keys``."""
    return purchases.groupBy(*keys).agg(
        F.count("*").alias("cnt"), money.sum_cents().alias("cents")
    )


def address_totals(purchases: DataFrame, *keys: str) -> DataFrame:
    """Aggregate purchase count and spend by ``client_ip`` and ``keys``.

    Pre-aggregating means each address is parsed and looked up once instead of once per purchase.
    It also reduces skew: a gateway IP with a third of all purchases becomes one row per map task.
    """
    return totals_by(purchases, "client_ip", *keys)


def address_number_totals(purchases: DataFrame) -> DataFrame:
    """Aggregate totals by valid ``ip_num``, merging different string forms of the same address."""
    ip_num = ipv4.ip_to_long("client_ip")
    return roll_up(
        with_required_column(address_totals(purchases), "ip_num", ip_num), "ip_num"
    )


def roll_up(totals: DataFrame, *keys: str) -> DataFrame:
    """Re-aggregate totals to the coarser grain given by ``keys``."""
    return totals.groupBy(*keys).agg(
        F.coalesce(F.sum("cnt"), F.lit(0)).alias("cnt"), F.sum("cents").alias("cents")
    )


def roll_up_addresses(totals: DataFrame, *keys: str) -> DataFrame:
    """Roll up totals by ``keys`` and count ``addresses``. Expects one row per address."""
    return totals.groupBy(*keys).agg(
        F.sum("cnt").alias("cnt"),
        F.count("*").alias("addresses"),
        F.sum("cents").alias("cents"),
    )


def cents_to_spend(totals: DataFrame, output_col: str = "spend") -> DataFrame:
    """Replace the exact ``cents`` column with a double amount for reports, keeping column order."""
    return totals.withColumn("cents", money.cents_to_amount("cents")).withColumnRenamed(
        "cents", output_col
    )
