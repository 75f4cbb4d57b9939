"""Hierarchical heavy hitters: IP addresses and subnets with a large share of purchases."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendmap.functions import ipv4
from spendmap.operators import records
from spendmap.operators.totals import address_number_totals
from spendmap.session import materialize, create_local_df

_SPLIT_LENGTH = 16


def find_heavy_hitter_subnets(purchases: DataFrame, k: int = 200) -> DataFrame:
    """Find subnets with at least ``1/k`` of all purchases after discounting nested heavy hitters.

    A subnet is a candidate only if its total count meets the threshold, so there are at most ``k``
    per prefix length. Spark finds candidates up to /16 first, then searches only within the /16s
    that meet the threshold. At most ``33 * k`` rows are collected to the driver for discounting.
    """
    totals = address_number_totals(records.filter_identified_clients(purchases))
    address_counts = materialize(totals.select("ip_num", "cnt"))
    total_count = address_counts.agg(F.sum("cnt")).collect()[0][0] or 0
    threshold = max(1, -(-total_count // k))

    prefix = ipv4.first_address("ip_num", F.lit(_SPLIT_LENGTH))
    prefix_counts = address_counts.groupBy(prefix.alias("ip_num")).agg(
        F.sum("cnt").alias("cnt")
    )
    heavy_prefixes = prefix_counts.filter(F.col("cnt") >= threshold).select(
        F.col("ip_num").alias("heavy")
    )
    candidate_addresses = address_counts.join(
        F.broadcast(heavy_prefixes), prefix == F.col("heavy"), "semi"
    )
    candidates = (
        _subnet_counts(prefix_counts, 0, _SPLIT_LENGTH)
        .union(
            _subnet_counts(candidate_addresses, _SPLIT_LENGTH + 1, ipv4.ADDRESS_BITS)
        )
        .filter(F.col("cnt") >= threshold)
    )
    heavy_hitters = create_local_df(
        purchases.sparkSession,
        _discount_nested(candidates.collect(), threshold),
        "prefix_len int, low_num bigint, cnt bigint, own_cnt bigint",
    )
    subnet = ipv4.format_cidr("low_num", "prefix_len")
    return heavy_hitters.select(subnet.alias("subnet"), "cnt", "own_cnt")


def _subnet_counts(
    address_counts: DataFrame, min_prefix_len: int, max_prefix_len: int
) -> DataFrame:
    return (
        address_counts.withColumn(
            "prefix_len",
            F.explode(F.sequence(F.lit(min_prefix_len), F.lit(max_prefix_len))),
        )
        .groupBy(
            "prefix_len", ipv4.first_address("ip_num", "prefix_len").alias("low_num")
        )
        .agg(F.sum("cnt").alias("cnt"))
    )


def _discount_nested(
    candidates: Iterable[tuple[int, int, int]], threshold: int
) -> list[tuple[int, int, int, int]]:
    """Select heavy hitters bottom-up, subtracting counts already attributed to nested ones."""
    discounts: Counter[tuple[int, int]] = Counter()
    heavy_hitters = []
    for prefix_len, low_num, count in sorted(candidates, reverse=True):
        prefix = low_num >> (ipv4.ADDRESS_BITS - prefix_len)
        discount = discounts[prefix_len, prefix]
        if count - discount >= threshold:
            heavy_hitters.append((prefix_len, low_num, count, count - discount))
            discount = count
        discounts[prefix_len - 1, prefix >> 1] += discount
    return heavy_hitters
