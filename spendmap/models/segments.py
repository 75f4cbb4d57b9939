"""K-means segmentation of repeat clients by purchase category."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendmap.models import features
from spendmap.models.training import ConvergenceCriteria
from spendmap.operators import records
from spendmap.session import materialize


def segment_clients(
    purchases: DataFrame,
    segments: int = 8,
    min_purchases: int = 5,
    seed: int = 0,
    until: ConvergenceCriteria = ConvergenceCriteria(1e-4),
) -> DataFrame:
    """Assign each client a ``segment`` by running k-means on its category shares.

    Clients with fewer than ``min_purchases`` categorized purchases are excluded.
    """
    valid_purchases = records.filter_identified_clients(purchases).filter(
        features.has_category()
    )
    profiles = materialize(
        features.build_category_share_vectors(valid_purchases, "client_ip")
        .filter(F.col("basis") >= min_purchases)
        .select("client_ip", F.col("shares").alias("features"))
    )
    if profiles.isEmpty():
        return profiles.select("client_ip", F.lit(0).alias("segment"))
    kmeans = KMeans(
        k=segments, seed=seed, tol=until.tolerance, maxIter=until.max_iterations
    )
    model = kmeans.setPredictionCol("segment").fit(profiles)
    until.check(model.summary.numIter)
    return model.transform(profiles).select("client_ip", "segment")
