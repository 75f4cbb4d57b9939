"""Detect anonymous proxies from purchase behaviour, to find those missing from the block list."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendmap.functions import ipv4
from spendmap.models import features
from spendmap.models.training import ConvergenceCriteria
from spendmap.operators import blocks
from spendmap.operators.block_index import BlockIndex
from spendmap.operators.derived import with_required_column
from spendmap.session import materialize


def score_proxies(
    purchases_df: DataFrame,
    networks_df: DataFrame,
    holdout_modulus: int = 5,
    convergence: ConvergenceCriteria = ConvergenceCriteria(1e-6),
) -> DataFrame:
    """Return each purchasing IP with its label and a logistic regression ``score`` from 0 to 1.

    The ``is_proxy`` label comes from network blocks flagged as proxies. Features cover categories,
    prices and timing, but never the IP itself. Labels of ``held_out`` IPs are reserved for
    evaluation.
    """
    proxy_blocks_df = blocks.filter_valid_blocks(
        networks_df.filter(F.col("is_anonymous_proxy") == 1)
    )
    labelled_df = materialize(
        BlockIndex.build(proxy_blocks_df, F.lit(True))
        .attach(_build_ip_features(purchases_df), "ip_num", "is_proxy", costly=True)
        .fillna(False, ["is_proxy"])
        .withColumn("held_out", F.col("ip_num") % holdout_modulus == 0)
        .withColumn("label", F.col("is_proxy").cast("double"))
    )
    train_df = labelled_df.filter(~F.col("held_out"))
    proxy_rate = train_df.agg(F.avg("label")).collect()[0][0] or 0.0
    if 0 < proxy_rate < 1:
        assemble = VectorAssembler(
            inputCols=["habits", "shares"], outputCol="features"
        ).transform
        estimator = LogisticRegression(regParam=0.05, tol=convergence.tolerance)
        model = estimator.setMaxIter(convergence.max_iterations).fit(assemble(train_df))
        convergence.check(model.summary.totalIterations)
        score = vector_to_array("probability")[1]
        scored_df = model.transform(assemble(labelled_df)).withColumn("score", score)
    else:
        scored_df = labelled_df.withColumn("score", F.lit(proxy_rate))
    return scored_df.select("ip_num", "is_proxy", "held_out", "score")


def _build_ip_features(purchases_df: DataFrame) -> DataFrame:
    with_ip_df = with_required_column(
        purchases_df, "ip_num", ipv4.ip_to_long("client_ip")
    )
    with_ip_df = with_ip_df.filter(F.col("ip_num") != 0)
    shares_df = features.build_category_share_vectors(with_ip_df, "ip_num")
    behaviour_features = F.array(
        F.ln("cnt"),
        F.ln("peak_per_minute"),
        F.coalesce("mean_log_price", F.lit(0.0)),
        *[F.col(name) / F.col("cnt") for name in ["hurried", *features.DAY_BANDS]],
    )
    return (
        features.build_behaviour_features(with_ip_df, "ip_num")
        .join(shares_df, "ip_num")
        .select("ip_num", array_to_vector(behaviour_features).alias("habits"), "shares")
    )
