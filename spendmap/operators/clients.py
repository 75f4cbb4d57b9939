"""Sessionization, profiles and cohort retention by client IP address.

A single gateway address may account for a third of all purchases. To avoid this skew, raw purchases
are never sorted per client. They are first aggregated map-side by half hour, day or category.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendmap.functions import money, times
from spendmap.operators import records
from spendmap.operators.derived import with_required_column

# Maximum gap between consecutive purchases in a session.
SESSION_GAP_SECONDS = 30 * times.MINUTE


def sessionize(
    purchases: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS
) -> DataFrame:
    """Group each client's purchases into sessions, splitting on gaps longer than ``gap_seconds``.

    Purchases in the same time bucket of ``gap_seconds`` always share a session, so a session
    boundary can only fall between the last purchase of one bucket and the first of a later one.
    """
    time_buckets = (
        records.with_epoch_seconds(records.filter_identified_clients(purchases))
        .groupBy("client_ip", times.slot("seconds", gap_seconds).alias("slot"))
        .agg(
            F.min("seconds").alias("opened"),
            F.max("seconds").alias("closed"),
            F.count("*").alias("cnt"),
            money.sum_cents().alias("cents"),
        )
    )
    client_window = Window.partitionBy("client_ip").orderBy("slot")
    return (
        time_buckets.withColumn(
            "is_break",
            F.col("opened") - F.lag("closed").over(client_window) > gap_seconds,
        )
        .withColumn("visit", F.count_if("is_break").over(client_window))
        .groupBy("client_ip", "visit")
        .agg(
            times.from_epoch_seconds(F.min("opened")).alias("session_start"),
            times.from_epoch_seconds(F.max("closed")).alias("session_end"),
            F.sum("cnt").alias("cnt"),
            money.cents_to_amount(F.sum("cents")).alias("spend"),
        )
        .drop("visit")
    )


def build_client_profiles(purchases: DataFrame) -> DataFrame:
    """Return each client's purchase count, spend, time range, active days and top category."""
    client_purchases = records.filter_identified_clients(purchases).withColumn(
        "seconds", times.parse_epoch_seconds()
    )
    client_purchases = client_purchases.withColumn(
        "day", times.slot("seconds", times.DAY)
    )
    # Grouping sets compute the per-category and per-day aggregates in a single scan.
    grouping_sets = [["client_ip", "category"], ["client_ip", "day"]]
    subtotals = client_purchases.groupingSets(
        grouping_sets, "client_ip", "category", "day"
    ).agg(
        (F.grouping("day") == 1).alias("per_category"),
        F.count("*").alias("cnt"),
        money.sum_cents().alias("cents"),
        F.min("seconds").alias("earliest"),
        F.max("seconds").alias("latest"),
    )
    category_sort_key = F.when(
        F.col("category").isNotNull(), F.struct(-F.col("cnt"), "category")
    )
    return subtotals.groupBy("client_ip").agg(
        F.sum(F.when(F.col("per_category"), F.col("cnt"))).alias("cnt"),
        money.cents_to_amount(
            F.sum(F.when(F.col("per_category"), F.col("cents")))
        ).alias("spend"),
        times.from_epoch_seconds(F.min("earliest")).alias("first_at"),
        times.from_epoch_seconds(F.max("latest")).alias("last_at"),
        F.count("day").alias("active_days"),
        F.min(category_sort_key)["category"].alias("top_category"),
    )


def compute_cohort_retention(purchases: DataFrame) -> DataFrame:
    """Compute daily retention for client cohorts defined by first purchase date."""
    client_days = (
        records.filter_identified_clients(purchases)
        .select("client_ip", "dt")
        .distinct()
    )
    first_day = F.min("day").over(Window.partitionBy("client_ip"))
    active_counts = (
        with_required_column(client_days, "day", times.parse_date("dt"))
        .withColumn("cohort_date", first_day)
        .groupBy("cohort_date", F.datediff("day", "cohort_date").alias("days_later"))
        .agg(F.count("*").alias("active"))
    )
    cohort_size = F.first("active").over(
        Window.partitionBy("cohort_date").orderBy("days_later")
    )
    return active_counts.withColumn("retention", F.col("active") / cohort_size)
