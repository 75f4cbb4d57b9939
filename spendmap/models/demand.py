"""Forecast hourly purchase counts per category for one day.

The forecast is the product of the category's recent daily level, a day-of-week factor and the
hour's share of daily volume. Both seasonal components are pooled across categories and estimated
as medians over all prior days, so a flash sale or an hour without traffic does not distort the
forecast. Days are weighted by volume, which suppresses days that contain only bad timestamps.
"""

from __future__ import annotations

from datetime import date

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendmap.functions import times
from spendmap.functions.times import HOUR, HOURS_PER_DAY
from spendmap.operators import reports, trends
from spendmap.session import materialize

WEEK = 7


def forecast_demand(
    purchases_df: DataFrame, day: date, k: int = reports.REPORT_SIZE
) -> DataFrame:
    """Forecast hourly purchases on ``day`` for the top ``k`` categories by historical volume.

    Purchases on or after ``day`` are excluded.
    """
    first_hour = (day - date(1970, 1, 1)).days * HOURS_PER_DAY
    history_df = materialize(
        trends.hourly_category_counts(purchases_df)
        .withColumn("hours_ago", first_hour - F.col("hour"))
        .filter(F.col("hours_ago") > 0)
    )
    last_week_count = F.when(
        F.col("hours_ago") <= WEEK * HOURS_PER_DAY, F.col("cnt")
    ).otherwise(0)
    totals_df = history_df.groupBy("category").agg(
        F.sum("cnt").alias("cnt"), F.sum(last_week_count).alias("last_week")
    )
    weights = F.posexplode(F.lit(_fit_hourly_weights(history_df).tolist()))
    hour = F.col("hour").cast("bigint") + first_hour
    return (
        reports.rank_categories(totals_df, k)
        .select("category", "last_week", weights.alias("hour", "weight"))
        .select(
            "category",
            times.from_epoch_seconds(hour * HOUR).alias("hour_start"),
            (F.col("last_week") * F.col("weight")).alias("forecast"),
        )
    )


def _fit_hourly_weights(history_df: DataFrame) -> np.ndarray:
    """Estimate the next day's hourly purchases as fractions of the last week's total."""
    hours = range(HOURS_PER_DAY)
    total = F.col("total")
    daily_df = (
        history_df.groupBy(F.ceil(F.col("hours_ago") / HOURS_PER_DAY).alias("days_ago"))
        .agg(
            F.sum("cnt").alias("total"),
            F.array(*(_sum_at_hour(hour) / F.sum("cnt") for hour in hours)).alias(
                "shares"
            ),
        )
        .withColumn("week", F.ceil(F.col("days_ago") / WEEK))
    )
    # Each historical week starts on the same weekday as the forecast day.
    ratio_to_avg = total / F.avg(total).over(Window.partitionBy("week"))
    daily_df = daily_df.withColumn(
        "factor", F.when(F.col("days_ago") % WEEK == 0, ratio_to_avg)
    )
    shares = [F.col("shares")[hour] for hour in hours]
    active_days, weekday_factor, medians, means = daily_df.agg(
        F.count_if(F.col("week") == 1),
        F.percentile("factor", 0.5, total),
        F.array(*(F.percentile(share, 0.5, total) for share in shares)),
        F.array(*(F.sum(share * total) / F.sum(total) for share in shares)),
    ).first()
    if not active_days:
        return np.zeros(HOURS_PER_DAY)
    # Fall back to means on sparse data, as medians are unreliable when most hours are empty.
    profile = np.array(medians if sum(medians) >= 0.5 else means)
    return profile / profile.sum() * (weekday_factor or 1.0) / active_days


def _sum_at_hour(hour: int) -> Column:
    return F.sum(
        F.when(F.pmod("hour", F.lit(HOURS_PER_DAY)) == hour, F.col("cnt")).otherwise(0)
    )
