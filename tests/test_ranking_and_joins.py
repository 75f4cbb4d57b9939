"""Tests that the ranking and join operators return exact results on skewed data."""

import math
import random
from collections import Counter, defaultdict
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from spendmap.operators import ranking
from spendmap.operators.joins import BROADCAST_LIMIT_SETTING, Dimension, fits_broadcast
from spendmap.session import create_local_df, using_settings
from tests.support import to_multiset, create_single_column_df, get_physical_plan


@pytest.fixture
def weighted_rows():
    rng = random.Random(2)
    groups = ["hot"] * 6 + [None, "", "cold"]
    return [(rng.choice(groups), item, rng.randrange(1, 5)) for item in range(600)]


@pytest.fixture
def weighted(spark, weighted_rows):
    return create_local_df(spark, weighted_rows, "kind string, item int, cnt bigint")


def get_max_partition_size(df):
    return df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]


def test_running_totals_continue_across_partitions(
    weighted, weighted_rows, many_partitions
):
    totals = Counter()
    running_totals = Counter()
    expected = []
    for kind, _, count in weighted_rows:
        totals[kind] += count
    for kind, item, count in sorted(weighted_rows, key=lambda row: (-row[2], row[1])):
        running_totals[kind] += count
        expected.append((kind, item, count, running_totals[kind], totals[kind]))
    result_df = ranking.with_running_totals(
        weighted, ["kind"], [F.desc("cnt"), "item"], cnt="cnt"
    )
    assert to_multiset(result_df) == to_multiset(expected)


def test_duplicates_span_partitions_and_get_consecutive_row_numbers(
    spark, many_partitions
):
    duplicates_df = spark.range(4000, numPartitions=8).select(
        F.lit("same").alias("text")
    )
    assert (
        get_max_partition_size(ranking.range_partition(duplicates_df, ["text"])) <= 1000
    )
    numbered_df = ranking.with_global_row_number(duplicates_df, ["text"])
    assert sorted(row.pos for row in numbered_df.collect()) == list(range(1, 4001))


def test_quantiles_are_exact(weighted, weighted_rows, many_partitions):
    values_by_kind = defaultdict(list)
    for kind, item, count in weighted_rows:
        values_by_kind[kind] += [item] * count
    quantiles = {"low": Fraction(1, 4), "high": Fraction(99, 100)}
    expected = [
        (
            kind,
            *[
                sorted_values[math.ceil(q * len(sorted_values)) - 1]
                for q in quantiles.values()
            ],
        )
        for kind, sorted_values in values_by_kind.items()
    ]
    assert to_multiset(
        ranking.exact_quantiles(weighted, ["kind"], "item", quantiles)
    ) == to_multiset(expected)


def test_top_k_per_group_limits_before_shuffle_or_range_partitions(
    spark, weighted, capsys
):
    order_by = [F.desc("cnt"), "item"]
    top_k_df = ranking.top_k_per_group(weighted, ["kind"], order_by, 10)
    assert "Partial" in get_physical_plan(top_k_df, capsys).partition("Exchange")[2]
    with using_settings(spark, {"spark.sql.optimizer.windowGroupLimitThreshold": "5"}):
        fallback_df = ranking.top_k_per_group(weighted, ["kind"], order_by, 10)
    assert (fallback_df.dtypes, to_multiset(fallback_df)) == (
        top_k_df.dtypes,
        to_multiset(top_k_df),
    )


@pytest.mark.parametrize("how", ["left", "inner"])
def test_dimension_join_matches_plain_join(spark, either_join, how):
    join_key = F.when(F.col("id") % 3 == 0, 8).when(F.col("id") % 3 == 1, F.col("id"))
    fact_df = spark.range(6000).withColumn("key", join_key)
    dim_df = spark.range(0, 6000, 2).select(
        F.col("id").alias("key"), F.hex("id").alias("name")
    )
    assert to_multiset(Dimension.of(dim_df, "key").attach(fact_df, how)) == to_multiset(
        fact_df.join(dim_df, "key", how)
    )


def test_hot_and_null_keys_are_spread_across_partitions(spark, many_partitions):
    join_key = F.when(F.col("id") % 3 == 0, 7).when(F.col("id") % 3 == 1, F.col("id"))
    fact_df = spark.range(30_000, numPartitions=8).select(join_key.alias("key"))
    large_dimension = Dimension(
        spark.range(30_000).toDF("key"), ["key"], is_small=False
    )
    assert get_max_partition_size(large_dimension.attach(fact_df)) < 4000


def test_broadcast_decision_uses_measured_bytes(spark):
    with using_settings(spark, {BROADCAST_LIMIT_SETTING: "1000"}):
        assert fits_broadcast(create_single_column_df(spark, ["x"] * 10))
        assert not fits_broadcast(create_single_column_df(spark, ["x" * 2000]))
    with using_settings(spark, {BROADCAST_LIMIT_SETTING: "0"}):
        assert not fits_broadcast(create_single_column_df(spark, ["x"]))


def test_array_elements_count_towards_broadcast_limit(spark):
    with using_settings(spark, {BROADCAST_LIMIT_SETTING: "1000"}):
        assert fits_broadcast(
            create_single_column_df(
                spark, [["x", None], [], None], "names array<string>"
            )
        )
        assert not fits_broadcast(
            create_single_column_df(
                spark, [["x" * 400] * 3, None], "names array<string>"
            )
        )
