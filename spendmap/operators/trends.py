"""Purchase trends over time and product rankings.

Window functions run over hourly or daily aggregates, so window size depends on the time range
rather than the number of purchases.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendmap.functions import money, times
from spendmap.functions.times import HOUR, HOURS_PER_DAY
from spendmap.operators import ranking, records
from spendmap.operators.reports import REPORT_SIZE


def rank_products_in_category(purchases: DataFrame) -> DataFrame:
    """Rank products within each category and compute their cumulative share of purchases."""
    by_product = records.filter_identified_products(purchases).groupBy(
        "category", "product"
    )
    counts = by_product.agg(F.count("*").alias("cnt"), money.sum_spend().alias("spend"))
    ranked = ranking.with_running_totals(
        counts, ["category"], [F.desc("cnt"), "product"], products=F.lit(1), cnt="cnt"
    )
    return ranked.select(
        *counts.columns,
        F.col("running_products").cast("int").alias("pos"),
        (F.col("running_cnt") / F.col("total_cnt")).alias("running_share"),
    )


def daily_top_categories(purchases: DataFrame, k: int = REPORT_SIZE) -> DataFrame:
    """Return each day's top ``k`` categories by purchase count, with their previous-day rank."""
    counts = (
        purchases.filter(F.col("category").isNotNull())
        .groupBy("dt", "category")
        .agg(F.count("*").alias("cnt"))
    )
    ranked = (
        ranking.with_group_row_number(counts, ["dt"], [F.desc("cnt"), "category"])
        .withColumns(
            {
                "pos": F.col("pos").cast("int"),
                "day": F.unix_date(times.parse_date("dt")),
            }
        )
        .filter(F.col("day").isNotNull())
    )
    previous_day_window = (
        Window.partitionBy("category").orderBy("day").rangeBetween(-1, -1)
    )
    with_previous_rank = ranked.withColumn(
        "previous_pos", F.max("pos").over(previous_day_window)
    )
    return with_previous_rank.filter(F.col("pos") <= k).drop("day")


def hourly_category_counts(purchases: DataFrame) -> DataFrame:
    """Count purchases by ``category`` and epoch ``hour``, skipping rows that lack either."""
    return (
        records.with_epoch_seconds(purchases.filter(F.col("category").isNotNull()))
        .groupBy("category", times.slot("seconds", HOUR).alias("hour"))
        .agg(F.count("*").alias("cnt"))
    )


def hourly_trend(purchases: DataFrame) -> DataFrame:
    """Compute count, spend and a rolling 24-hour count for every hour of each date with purchases.

    To avoid an unpartitioned window, each hourly aggregate is exploded to all hours of its own
    date (to fill gaps) and to the following 23 hours (for the rolling count).
    """
    hourly_totals = (
        records.with_epoch_seconds(purchases)
        .groupBy(times.slot("seconds", HOUR).alias("source"))
        .agg(F.count("*").alias("purchases"), money.sum_spend().alias("spent"))
    )
    source_hour = F.col("source")
    hour = F.col("hour")
    source_count = F.col("purchases")
    day_start = times.slot(source_hour, HOURS_PER_DAY) * HOURS_PER_DAY
    return (
        hourly_totals.withColumn(
            "hour", F.explode(F.sequence(day_start, source_hour + HOURS_PER_DAY - 1))
        )
        .groupBy("hour")
        .agg(
            F.bool_or(hour < day_start + HOURS_PER_DAY).alias("on_report"),
            F.sum(F.when(hour == source_hour, source_count).otherwise(0)).alias("cnt"),
            F.max(F.when(hour == source_hour, F.col("spent"))).alias("spend"),
            F.sum(F.when(hour >= source_hour, source_count).otherwise(0)).alias(
                "cnt_24h"
            ),
        )
        .filter("on_report")
        .select(
            times.from_epoch_seconds(hour * HOUR).alias("hour_start"),
            "cnt",
            "spend",
            "cnt_24h",
        )
    )


def detect_demand_spikes(
    purchases: DataFrame, min_count: int = 10, factor: int = 4
) -> DataFrame:
    """Find hours where a category's count exceeds ``factor`` times its previous 24-hour mean."""
    previous_24h_window = (
        Window.partitionBy("category").orderBy("hour").rangeBetween(-HOURS_PER_DAY, -1)
    )
    count = F.col("cnt")
    previous_count = F.col("previous_cnt")
    hour_start = times.from_epoch_seconds(F.col("hour") * HOUR)
    return (
        hourly_category_counts(purchases)
        .withColumn(
            "previous_cnt", F.coalesce(F.sum(count).over(previous_24h_window), F.lit(0))
        )
        .filter(
            (count >= min_count) & (count * HOURS_PER_DAY > previous_count * factor)
        )
        .select("category", hour_start.alias("hour_start"), "cnt", "previous_cnt")
    )
