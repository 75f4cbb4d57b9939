"""Synthetic purchases for load tests, generated on the executors at any scale."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendmap.functions import ipv4, times
from spendmap.operators import blocks, ranking
from spendmap.operators.joins import Dimension

# Synthetic product catalog: prod_0 to prod_19 in each of cat_0 to cat_19, priced under 1,000.
PRODUCT_PREFIX = "prod_"
CATEGORY_PREFIX = "cat_"
PRODUCT_NAMES = 20
CATEGORIES = 20
PRICE_LIMIT_CENTS = 100_000


def generate_purchases(
    networks: DataFrame, count: int, start: datetime, end: datetime, seed: int = 0
) -> DataFrame:
    """Generate ``count`` purchases in ``[start, end)`` with every field sampled uniformly.

    Each client IP is the first usable host of a valid CIDR block, or the placeholder address if
    that block has no hosts. Sampling hashes the seed and the row id, so the result is
    deterministic regardless of partitioning or task retries.
    """
    duration_seconds = int((end - start).total_seconds())
    if duration_seconds <= 0:
        raise ValueError("The period must last at least one second.")
    client_ips = Dimension.of(_build_numbered_client_ips(networks), "pos")
    client_ip_count = client_ips.rows.count()
    if count and not client_ip_count:
        raise ValueError("There is no valid block to draw addresses from.")

    def sample_uniform(field: str, num_values: int) -> Column:
        return F.pmod(F.xxhash64(F.lit(seed), F.lit(field), "id"), F.lit(num_values))

    start_epoch = int((start - datetime(1970, 1, 1)).total_seconds())
    purchases = networks.sparkSession.range(count).select(
        F.concat(F.lit(PRODUCT_PREFIX), sample_uniform("product", PRODUCT_NAMES)).alias(
            "product"
        ),
        (sample_uniform("price", PRICE_LIMIT_CENTS) / 100).alias("price"),
        times.from_epoch_seconds(start_epoch + sample_uniform("time", duration_seconds))
        .cast("string")
        .alias("datetime"),
        F.concat(F.lit(CATEGORY_PREFIX), sample_uniform("category", CATEGORIES)).alias(
            "category"
        ),
        (sample_uniform("block", max(client_ip_count, 1)) + 1).alias("pos"),
    )
    return client_ips.attach(purchases, "inner").drop("pos")


def _build_numbered_client_ips(networks: DataFrame) -> DataFrame:
    host_ranges = blocks.with_cidr_bounds(
        networks.select("network").filter(ipv4.is_cidr_block("network"))
    )
    numbered_hosts = ranking.with_global_row_number(
        host_ranges.select("host_low_num"), ["host_low_num"]
    )
    return numbered_hosts.select(
        "pos", ipv4.long_to_ip("host_low_num").alias("client_ip")
    )
