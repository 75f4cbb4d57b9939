"""Data quality checks for price outliers, duplicates, and late or missing lines."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendmap.functions import money, times
from spendmap.operators import ranking, records
from spendmap.operators.derived import with_required_column
from spendmap.operators.joins import Dimension
from spendmap.operators.reports import REPORT_SIZE
from spendmap.session import materialize

QUARTILES = {"q1": Fraction(1, 4), "q3": Fraction(3, 4)}
DELAY_QUANTILES = {"median_delay": Fraction(1, 2), "p99_delay": Fraction(99, 100)}


def price_outliers(
    purchases: DataFrame, min_purchases: int = 20, reach: int = 3
) -> DataFrame:
    """Return purchases priced more than ``reach`` IQRs below their product's Q1 or above its Q3."""
    product_keys = ["category", "product"]
    priced_purchases = with_required_column(
        records.filter_identified_products(purchases), "cents", money.to_cents()
    )
    histogram = priced_purchases.groupBy(*product_keys, "cents").agg(
        F.count("*").alias("cnt")
    )
    quartiles = ranking.exact_quantiles(
        histogram, product_keys, "cents", QUARTILES, F.sum("cnt").alias("purchases")
    )
    eligible_quartiles = quartiles.filter(F.col("purchases") >= min_purchases).drop(
        "purchases"
    )

    q1, q3 = F.col("q1"), F.col("q3")
    margin = (q3 - q1).cast("decimal(20,0)") * reach
    return (
        Dimension.of(eligible_quartiles, *product_keys)
        .attach(priced_purchases, "inner")
        .filter(~F.col("cents").between(q1 - margin, q3 + margin))
        .select(
            *purchases.columns,
            money.cents_to_amount(q1).alias("q1"),
            money.cents_to_amount(q3).alias("q3"),
        )
    )


def count_duplicate_purchases(purchases: DataFrame) -> DataFrame:
    """Return duplicate row count and spend per day and category, excluding first occurrences."""
    occurrence_counts = purchases.groupBy(*purchases.columns).agg(
        F.count("*").alias("copies")
    )
    duplicate_count = F.col("copies") - 1
    duplicate_cents = F.when(
        duplicate_count > 0, money.to_cents().cast("decimal(18,0)") * duplicate_count
    )
    return occurrence_counts.groupBy("dt", "category").agg(
        F.sum("copies").alias("cnt"),
        F.sum(duplicate_count).alias("extra_cnt"),
        money.cents_to_amount(F.sum(duplicate_cents)).alias("extra_spend"),
    )


def feed_lateness(lines: DataFrame) -> DataFrame:
    """Summarize the delay in seconds from event time to arrival time, per event date."""
    purchases = records.with_epoch_seconds(records.parse_purchases(lines))
    received_seconds = times.to_epoch_seconds("received_at")
    event_date = F.date_from_unix_date(times.slot("seconds", times.DAY).cast("int"))
    histogram = (
        purchases.withColumns(
            {"event_date": event_date, "delay": received_seconds - F.col("seconds")}
        )
        .groupBy("event_date", "delay")
        .agg(
            F.count("*").alias("cnt"),
            F.count_if(F.col("received_at").cast("date") > F.col("event_date")).alias(
                "after_day"
            ),
        )
    )
    summary = ranking.exact_quantiles(
        histogram,
        ["event_date"],
        "delay",
        DELAY_QUANTILES,
        F.sum("cnt").alias("lines"),
        F.sum(F.when(F.col("delay") < 0, F.col("cnt")).otherwise(0)).alias("early_cnt"),
        F.sum("after_day").alias("after_day_cnt"),
        F.max("delay").alias("max_delay"),
    )
    count_cols = [F.col("lines").alias("cnt"), "early_cnt", "after_day_cnt"]
    return summary.select("event_date", *count_cols, *DELAY_QUANTILES, "max_delay")


def compare_midnight_rankings(lines: DataFrame, k: int = REPORT_SIZE) -> DataFrame:
    """Compare each event date's final top ``k`` categories with the ranking as of midnight.

    ``midnight_pos`` is null for a category that was not in the top ``k`` at midnight.
    """
    event_date = times.parse_timestamp_ntz().cast("date")
    purchases = with_required_column(
        records.parse_purchases(lines), "event_date", event_date
    )
    is_on_time = F.col("received_at").cast("date") <= F.col("event_date")
    counts = (
        purchases.filter(F.col("category").isNotNull())
        .groupBy("event_date", "category")
        .agg(F.count("*").alias("cnt"), F.count_if(is_on_time).alias("midnight_cnt"))
    )
    counts = materialize(counts)

    def get_top_categories(count_col: str) -> DataFrame:
        nonzero_counts = counts.filter(F.col(count_col) > 0)
        return ranking.top_k_per_group(
            nonzero_counts, ["event_date"], [F.desc(count_col), "category"], k
        )

    midnight_ranks = get_top_categories("midnight_cnt").selectExpr(
        "event_date", "category", "pos AS midnight_pos"
    )
    comparison = get_top_categories("cnt").join(
        midnight_ranks, ["event_date", "category"], "left"
    )
    return comparison.select(
        "event_date", "category", "cnt", "pos", "midnight_cnt", "midnight_pos"
    )


def count_line_occurrences(sent: DataFrame, landed: DataFrame) -> DataFrame:
    """Count the ``sent`` and ``landed`` occurrences of each line per day.

    In ``landed``, ``dt`` comes from the partition directory, so a line written to the wrong
    partition appears under two dates.
    """

    def tag_source(lines: DataFrame, is_sent: bool) -> DataFrame:
        return lines.select("dt", "line", F.lit(is_sent).alias("is_sent"))

    return (
        tag_source(records.with_event_day(sent), True)
        .union(tag_source(landed, False))
        .groupBy("dt", "line")
        .agg(
            F.count_if("is_sent").alias("sent"),
            F.count_if(~F.col("is_sent")).alias("landed"),
        )
    )


def reconcile_landing(sent: DataFrame, landed: DataFrame) -> DataFrame:
    """Return daily counts of ``sent``, ``landed``, ``missing`` and ``surplus`` lines.

    A line in the wrong partition is missing from one day and surplus in another. Duplicates are
    counted individually.
    """
    line_counts = count_line_occurrences(sent, landed)
    matched_count = F.least("sent", "landed")
    return line_counts.groupBy("dt").agg(
        F.sum("sent").alias("sent"),
        F.sum("landed").alias("landed"),
        F.sum(F.col("sent") - matched_count).alias("missing"),
        F.sum(F.col("landed") - matched_count).alias("surplus"),
    )
