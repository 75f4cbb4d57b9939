"""The streaming jobs, run over a replay of the archived feed with one stop and restart."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spendmap.jobs.daily_tables import DailyProductTotals
from spendmap.operators.geolocation import build_geo_id_locator
from spendmap.plans._workspace import create_workspace, replay_with_restart
from spendmap.sources.inputs import Inputs
from spendmap.streaming.arrivals import BurstAlerts, LineDeduplicator
from spendmap.streaming.event_time import CategoryWindows, StreamingSessionizer
from spendmap.streaming.geolocation import StreamingGeolocator
from spendmap.streaming.rankings import (
    LiveTopCategories,
    LiveTopCountries,
    LiveTopProducts,
)


def stream_top_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a live ranking of the ten most purchased categories."""
    inputs = Inputs(spark, data_dir)
    workspace = create_workspace(spark)
    job = LiveTopCategories(spark, workspace.path("top_categories"))
    return replay_with_restart(inputs.purchase_lines, workspace, job)


def stream_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a live ranking of the ten most purchased products per category."""
    inputs = Inputs(spark, data_dir)
    workspace = create_workspace(spark)
    job = LiveTopProducts(spark, workspace.path("top_products"))
    return replay_with_restart(inputs.purchase_lines, workspace, job)


def stream_top_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a live ranking of the highest-spending countries."""
    inputs = Inputs(spark, data_dir)
    workspace = create_workspace(spark)
    locator = build_geo_id_locator(inputs.networks)
    job = LiveTopCountries(locator, inputs.countries, workspace.path("top_countries"))
    return replay_with_restart(inputs.purchase_lines, workspace, job)


def stream_geolocate_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Geolocate each incoming line using the network release in effect when it was received."""
    inputs = Inputs(spark, data_dir)
    workspace = create_workspace(spark)
    job = StreamingGeolocator(
        spark, lambda: inputs.network_releases, workspace.path("geolocation")
    )
    return replay_with_restart(inputs.purchase_lines, workspace, job)


def stream_category_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate categories in sliding one-hour event-time windows, diverting late/early lines."""
    inputs = Inputs(spark, data_dir)
    workspace = create_workspace(spark)
    job = CategoryWindows(spark, workspace.path("category_windows"))
    return replay_with_restart(inputs.purchase_lines, workspace, job)


def stream_client_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize the feed, allowing late lines to extend or merge sessions."""
    inputs = Inputs(spark, data_dir)
    workspace = create_workspace(spark)
    job = StreamingSessionizer(spark, workspace.path("sessions"))
    return replay_with_restart(inputs.purchase_lines, workspace, job)


def stream_drop_resent_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate feed lines that were repeated within ten minutes."""
    inputs = Inputs(spark, data_dir)
    workspace = create_workspace(spark)
    job = LineDeduplicator(spark, workspace.path("resends"))
    return replay_with_restart(inputs.purchase_lines, workspace, job)


def stream_burst_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit one alert per burst, when a client reaches five lines within a minute."""
    inputs = Inputs(spark, data_dir)
    workspace = create_workspace(spark)
    job = BurstAlerts(spark, workspace.path("bursts"))
    return replay_with_restart(inputs.purchase_lines, workspace, job)


def merge_daily_product_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write daily product totals for the purchase history, then upsert the feed batch by batch."""
    inputs = Inputs(spark, data_dir)
    workspace = create_workspace(spark)
    job = DailyProductTotals(spark, workspace.path("daily_product_totals"))
    job.add("history", inputs.purchases)
    return replay_with_restart(inputs.purchase_lines, workspace, job)
