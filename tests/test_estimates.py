"""Test that approximate aggregations stay within their documented error bounds."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import date

import pytest
from pyspark.sql import functions as F

from spendmap.operators import estimates
from spendmap.plans import estimates as jobs
from spendmap.plans.sql import build_job_sql
from spendmap.sources.inputs import Inputs
from tests.support import connect_duckdb


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def group_client_purchases_by_geo_id(data_dir):
    purchases_by_geo_id = defaultdict(list)
    geolocated_rows = (
        connect_duckdb(data_dir).execute(build_job_sql("range_join_geo_id")).fetchall()
    )
    for _, price, _, _, client, _, geo_id in geolocated_rows:
        if client not in (None, "0.0.0.0"):
            purchases_by_geo_id[geo_id].append((client, price))
    return purchases_by_geo_id


def is_finite(price):
    return price is not None and math.isfinite(price)


def parse_date_ordinal(text):
    try:
        return date.fromisoformat(text or "").toordinal()
    except ValueError:
        return None


def approx_count(count):
    return pytest.approx(count, rel=0.05, abs=2)


def test_rolling_client_counts_are_within_tolerance(spark, data_dir):
    clients_by_day_category = defaultdict(set)
    for row in Inputs(spark, data_dir).purchases.collect():
        if (
            row.client_ip not in (None, "0.0.0.0")
            and row.category is not None
            and parse_date_ordinal(row.dt)
        ):
            clients_by_day_category[parse_date_ordinal(row.dt), row.category].add(
                row.client_ip
            )
    expected = {}
    for (day, category), daily_clients in clients_by_day_category.items():
        weekly_clients = set().union(
            *[
                clients_by_day_category.get((day - offset, category), ())
                for offset in range(7)
            ]
        )
        expected[day, category] = approx_count(len(daily_clients)), approx_count(
            len(weekly_clients)
        )
    actual = jobs.approx_rolling_clients(spark, data_dir).collect()
    assert {
        (parse_date_ordinal(row.dt), row.category): row[2:] for row in actual
    } == expected


def test_price_quantiles_are_within_rank_tolerance(spark, data_dir):
    prices = defaultdict(list)
    for row in Inputs(spark, data_dir).purchases.collect():
        if row.category is not None and is_finite(row.price):
            prices[row.category].append(row.price)
    actual = jobs.approx_price_quantiles(spark, data_dir).collect()
    assert {row.category: row.cnt for row in actual} == {
        key: len(prices[key]) for key in prices
    }
    for row in actual:
        sorted_prices = sorted(prices[row.category])
        tolerance = 0.002 * row.cnt + 1
        for name, q in estimates.PRICE_QUANTILES.items():
            min_rank = bisect_left(sorted_prices, row[name]) + 1
            max_rank = bisect_right(sorted_prices, row[name])
            assert min_rank <= max_rank
            assert min_rank - tolerance <= q * row.cnt <= max_rank + tolerance


@pytest.mark.parametrize(
    ("key", "ascending"), [("id", True), ("product", True), ("product", False)]
)
def test_finds_frequent_products_in_long_tail_data_regardless_of_row_order(
    spark, key, ascending
):
    bucket = F.col("id") % 1000
    product = (
        F.when(bucket < 300, "a hot")
        .when(bucket < 305, "b just frequent")
        .when(bucket < 307, "c too rare")
        .otherwise(F.concat(F.lit("tail "), "id"))
    )
    purchases_df = spark.range(100_000).withColumns(
        {"category": F.lit("toys"), "product": product}
    )
    null_products_df = spark.range(50_000).select(
        "id", F.lit("toys"), F.lit(None).cast("string")
    )
    sorted_df = (
        purchases_df.union(null_products_df)
        .repartition(2)
        .sortWithinPartitions(key, ascending=ascending)
    )
    frequent_df = estimates.estimate_frequent_products(sorted_df)
    assert {row.product: row.est_cnt for row in frequent_df.collect()} == {
        "a hot": pytest.approx(30_000, abs=100),
        "b just frequent": pytest.approx(500, abs=100),
    }


def test_frequent_product_counts_are_within_tolerance(spark, data_dir):
    pairs = Inputs(spark, data_dir).purchases.select("category", "product").dropna()
    counts = Counter(map(tuple, pairs.collect()))
    frequent_df = jobs.approx_frequent_products(spark, data_dir)
    estimated_counts = {row[:2]: row.est_cnt for row in frequent_df.collect()}
    total = counts.total()
    assert {pair for pair, count in counts.items() if count >= total / 200} <= set(
        estimated_counts
    )
    for pair, estimate in estimated_counts.items():
        assert counts[pair] >= total / 400
        assert abs(estimate - counts[pair]) <= total / 1000


def test_sampling_respects_rate_and_seed(spark, sample_dir):
    def count_sampled_rows(rate, seed):
        rows = jobs.sampled_country_spend(spark, sample_dir, rate, seed).collect()
        return sum(row.sample_cnt for row in rows)

    half_rate_count = count_sampled_rows(0.5, 1)
    assert half_rate_count == pytest.approx(count_sampled_rows(1, 1) / 2, rel=0.03)
    assert half_rate_count != count_sampled_rows(0.5, 2)
