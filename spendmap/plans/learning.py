"""Jobs that train a model and apply it."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from spendmap.models import anomalies, demand, proxies, recommendations, segments
from spendmap.models.categories import CategoryModel
from spendmap.operators import records
from spendmap.plans._workspace import create_workspace
from spendmap.sources.inputs import Inputs


def predict_missing_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a classifier on the purchases, save it and predict each feed line's category."""
    inputs = Inputs(spark, data_dir)
    model_path = create_workspace(spark).path("category_model")
    CategoryModel.train(inputs.purchases).save(model_path)
    lines = records.parse_purchases(inputs.purchase_lines).select(
        "line_no", "product", "price"
    )
    return (
        CategoryModel.load(spark, model_path)
        .predict(lines)
        .select("line_no", "predicted_category")
    )


def forecast_category_demand(
    spark: SparkSession, data_dir: str, day: date = date(2017, 10, 8)
) -> DataFrame:
    """Forecast one day's hourly purchase counts for the ten busiest categories."""
    return demand.forecast_demand(Inputs(spark, data_dir).purchases, day)


def segment_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster repeat clients into eight segments by the categories they buy."""
    return segments.segment_clients(Inputs(spark, data_dir).purchases)


def recommend_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten unpurchased products per client and flag those the client buys in the feed."""
    inputs = Inputs(spark, data_dir)
    holdout_df = records.parse_purchases(inputs.purchase_lines)
    return recommendations.with_hits(
        recommendations.recommend(inputs.purchases), holdout_df
    )


def score_proxy_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each client IP by how much it behaves like an anonymous proxy."""
    inputs = Inputs(spark, data_dir)
    return proxies.score_proxies(inputs.purchases, inputs.networks)


def flag_unusual_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the client IPs suspected of bot activity or fraud, each with the reason."""
    inputs = Inputs(spark, data_dir)
    return anomalies.flag_unusual_clients(inputs.purchases, inputs.networks)
