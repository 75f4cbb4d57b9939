"""Bounded-memory approximations of aggregates that would otherwise shuffle the whole table."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendmap.functions import money, times
from spendmap.operators import records
from spendmap.operators.derived import with_required_column
from spendmap.operators.geolocation import Locator
from spendmap.session import materialize

# HyperLogLog with 2^14 registers: at most 16 KB per sketch, with a standard error of 0.8%.
SKETCH_BITS = 14

# The frequent-items sketch never underestimates, and its error is at most 2.7 N / tracked items.
_TRACKED_PER_COUNTER = 3

PRICE_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def estimate_clients_by_country(
    purchases: DataFrame, geo_id_locator: Locator
) -> DataFrame:
    """Return the exact purchase count and approximate distinct client count per geo id."""
    geolocated = geo_id_locator.locate(records.filter_identified_clients(purchases))
    return geolocated.groupBy("geo_id").agg(
        F.count("*").alias("cnt"),
        F.hll_sketch_estimate(_client_sketch()).alias("clients"),
    )


def build_daily_client_sketches(purchases: DataFrame) -> DataFrame:
    """Build a mergeable HLL ``sketch`` of clients per valid date and category, for storage."""
    sketches = (
        records.filter_identified_clients(purchases)
        .filter(F.col("category").isNotNull())
        .groupBy("dt", "category")
        .agg(_client_sketch().alias("sketch"))
    )
    return with_required_column(sketches, "day", times.parse_date("dt")).drop("day")


def estimate_rolling_clients(sketches: DataFrame, days: int = 7) -> DataFrame:
    """Estimate distinct clients for each day with a sketch and its trailing ``days``-day window."""
    day_offset = F.col("age")
    daily_clients = F.max(F.when(day_offset == 0, F.hll_sketch_estimate("sketch")))
    rolling_clients = F.hll_sketch_estimate(F.hll_union_agg("sketch"))
    return (
        sketches.withColumn("age", F.explode(F.sequence(F.lit(0), F.lit(days - 1))))
        .groupBy(
            F.date_add(times.parse_date("dt"), day_offset).cast("string").alias("dt"),
            "category",
        )
        .agg(
            daily_clients.alias("clients_1d"),
            F.greatest(daily_clients, rolling_clients).alias(f"clients_{days}d"),
        )
        .filter(F.col("clients_1d").isNotNull())
    )


def estimate_price_quantiles(
    purchases: DataFrame,
    quantiles: Mapping[str, float] = PRICE_QUANTILES,
    accuracy: int = 2000,
) -> DataFrame:
    """Estimate price quantiles per category, with a rank error of at most ``cnt / accuracy``."""
    percentiles = F.percentile_approx("price", list(quantiles.values()), accuracy)
    return (
        purchases.filter(F.col("category").isNotNull() & money.is_finite("price"))
        .groupBy("category")
        .agg(
            F.count("*").alias("cnt"),
            *[percentiles[i].alias(name) for i, name in enumerate(quantiles)],
        )
    )


def estimate_frequent_products(
    purchases: DataFrame, one_in: int = 200, counters: int = 2000
) -> DataFrame:
    """Find products with at least ``1/one_in`` of the N purchases, using a frequent-items sketch.

    Each task keeps a fixed number of counters, so the long tail is never shuffled. Regardless of
    row order, ``est_cnt`` is within ``N / counters`` of the true count. There are no false
    negatives, and false positives fall below the threshold by at most that error bound.
    """
    if counters <= one_in:
        raise ValueError("There must be more counters than one_in.")
    # Prefix the category's length so the key is unambiguous whatever characters the names contain.
    product_key = F.concat(
        F.length("category").cast("string"), F.lit(":"), "category", "product"
    )
    sketch = F.expr(
        f"approx_top_k(pair, {counters}, {_TRACKED_PER_COUNTER * counters})"
    )
    frequent_items = (
        records.filter_identified_products(purchases)
        .select(product_key.alias("pair"))
        .agg(F.count("*").alias("total"), sketch.alias("leaders"))
        .select("total", F.inline("leaders"))
        .filter(F.col("count") * one_in >= F.col("total"))
    )
    key_parts = F.split("item", ":", 2)
    category_length = key_parts[0].cast("int")
    names = key_parts[1]
    return frequent_items.select(
        F.left(names, category_length).alias("category"),
        F.substr(names, category_length + 1).alias("product"),
        F.col("count").alias("est_cnt"),
    )


def estimate_spend_from_sample(
    purchases: DataFrame, geo_id_locator: Locator, rate: float = 0.1, seed: int = 0
) -> DataFrame:
    """Estimate spend per geo id from a random sample. Only sampled purchases are geolocated."""
    if not 0 < rate <= 1:
        raise ValueError("The sampling rate must be above 0 and at most 1.")
    valid_purchases = records.filter_identified_clients(purchases).filter(
        money.is_finite("price")
    )
    sample = valid_purchases.select("client_ip", "price").sample(float(rate), seed=seed)
    # Materialize so that a lookup that scans its input more than once sees the same sample.
    ip_totals = materialize(
        sample.groupBy("client_ip").agg(
            F.count("*").alias("cnt"), F.sum("price").alias("spent")
        )
    )
    geolocated = geo_id_locator.locate(ip_totals)
    return geolocated.groupBy("geo_id").agg(
        F.sum("cnt").alias("sample_cnt"), (F.sum("spent") / rate).alias("est_spend")
    )


def _client_sketch() -> Column:
    """Build an HLL sketch of client IPs, hashed first because sketches ignore empty strings."""
    return F.hll_sketch_agg(F.xxhash64("client_ip"), SKETCH_BITS)
