"""Unsupervised anomaly detection on the purchase behaviour of client IPs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendmap.models import features
from spendmap.operators import geolocation, records

# Z-score of the 90th percentile of a normal distribution.
_P90_Z_SCORE = 1.2816

# Signals are log-scaled. Floor the standard deviation at 40%, even if most clients are very alike.
_MIN_DEVIATION = 0.4

# A single outlier price suggests a data entry error rather than a pattern.
_MIN_PURCHASES_FOR_PRICES = 3


def flag_unusual_clients(
    purchases_df: DataFrame, networks_df: DataFrame, threshold: float = 4.0
) -> DataFrame:
    """Return suspected bot or fraud clients for review before reports are published.

    Each signal's baseline comes from its median and 90th percentile across all clients, which are
    robust to outliers. ``score`` is the client's highest robust z-score, and ``reason`` names the
    signal that produced it. ``geo_id`` and ``access`` are added for context.
    """
    clients_df = features.build_behaviour_features(
        records.filter_identified_clients(purchases_df), "client_ip"
    )
    signals = _build_anomaly_signals()
    quantile_exprs = [
        F.percentile_approx(signal, [0.5, 0.9]) for signal in signals.values()
    ]
    baselines = clients_df.agg(*quantile_exprs).collect()[0]

    z_scores = []
    for (reason, signal), quantiles in zip(signals.items(), baselines, strict=True):
        median, p90 = quantiles or (0.0, 0.0)
        stddev = max((p90 - median) / _P90_Z_SCORE, _MIN_DEVIATION)
        score = F.coalesce((signal - median) / stddev, F.lit(0.0))
        z_scores.append(F.struct(score.alias("score"), F.lit(reason).alias("reason")))

    flagged_df = (
        clients_df.withColumn("worst", F.greatest(*z_scores))
        .select("client_ip", "cnt", "spend", "worst.score", "worst.reason")
        .filter(F.col("score") >= threshold)
    )
    geolocated_df = geolocation.build_geo_id_locator(networks_df).locate(flagged_df)
    return geolocation.build_access_locator(networks_df).locate(
        geolocated_df, costly=True
    )


def _build_anomaly_signals() -> dict[str, Column]:
    """Build signals where higher is more anomalous. Additive smoothing dampens small samples."""
    count = F.col("cnt")
    night_count = F.col(features.DAY_BANDS[0])
    price_level = F.when(count >= _MIN_PURCHASES_FOR_PRICES, F.col("mean_log_price"))
    return {
        "volume": F.ln(count),
        "speed": F.ln("peak_per_minute"),
        "high_prices": price_level,
        "low_prices": -price_level,
        "night_hours": F.ln((night_count + 1) / (count - night_count + 10)),
    }
