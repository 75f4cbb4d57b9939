"""Tests that rows per task stay bounded as the input grows, without changing the results."""

from pyspark.sql import functions as F

from spendmap.models import features, recommendations
from spendmap.operators.task_sizes import ROWS_PER_TASK_SETTING
from spendmap.session import using_settings
from tests.support import to_multiset, purchase, create_purchases_df


def get_partition_sizes(df):
    return to_multiset(
        row[-1:] for row in df.select("*", F.spark_partition_id()).collect()
    ).values()


def create_single_purchases_df(spark, num_clients, products=40):
    rows = [
        purchase(f"client {n}", f"product {n % products}") for n in range(num_clients)
    ]
    return create_purchases_df(spark, rows)


def test_recommendation_scoring_keeps_partition_sizes_bounded(spark):
    purchases_df = create_single_purchases_df(spark, 2000)
    expected = to_multiset(recommendations.recommend(purchases_df))
    with using_settings(spark, {ROWS_PER_TASK_SETTING: "500"}):
        recommendations_df = recommendations.recommend(purchases_df)
    assert max(get_partition_sizes(recommendations_df)) <= 1000
    assert to_multiset(recommendations_df) == expected


def test_hit_lookup_keeps_partition_sizes_bounded(spark):
    recommendations_df = create_single_purchases_df(spark, 4000).select(
        "client_ip", "category", "product"
    )
    with using_settings(spark, {ROWS_PER_TASK_SETTING: "100"}):
        flagged_df = recommendations.with_hits(
            recommendations_df, create_single_purchases_df(spark, 4000, products=20)
        )
    assert max(get_partition_sizes(flagged_df)) <= 200
    expected = [(f"client {n}", n % 40 < 20) for n in range(4000)]
    assert to_multiset(flagged_df.select("client_ip", "hit")) == to_multiset(expected)


def test_behaviour_feature_aggregation_keeps_partition_sizes_bounded(spark):
    purchases_df = create_single_purchases_df(spark, 4000)
    original_conf = spark.conf.getAll
    with using_settings(spark, {ROWS_PER_TASK_SETTING: "100"}):
        features_df = features.build_behaviour_features(purchases_df, "client_ip")
    assert max(get_partition_sizes(features_df)) <= 200
    assert to_multiset(features_df) == to_multiset(
        features.build_behaviour_features(purchases_df, "client_ip")
    )
    assert spark.conf.getAll == original_conf
