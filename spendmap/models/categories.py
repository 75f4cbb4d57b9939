"""Predict a purchase's category from its product name and price.

The same product name often appears in several categories at different prices. The model is a kernel
density classifier on log price, precomputed on a grid. It is saved as a rule table, so scoring
takes a few many-to-one joins regardless of product name cardinality.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendmap.models import features
from spendmap.operators import ranking
from spendmap.operators.joins import Dimension, fits_broadcast
from spendmap.session import create_empty_df, materialize

# Prices are binned into 3% bands. Each purchase also votes in nearby bands with a lower weight.
BAND_WIDTH = 0.03
VOTES_BY_DISTANCE = (32, 24, 12, 4, 1, 1)

HOLD_OUT_ONE_IN = 5

# Join keys for each rule type, in fallback order.
_RULE_KEYS = {
    "name_and_price": ["product", "band"],
    "name": ["product"],
    "price": ["band"],
    "default": [],
}
_RULES_SCHEMA = "kind string, product string, band bigint, category string"


@dataclass(frozen=True)
class CategoryModel:
    """Rule table mapping product name and price band to a category, with coarser fallbacks."""

    rules: DataFrame

    @classmethod
    def train(
        cls, purchases_df: DataFrame, min_z_score: float | None = 3.0
    ) -> CategoryModel:
        """Train on the purchases that have a category.

        Price rules are included if they beat name-only rules on the holdout set by more than
        ``min_z_score`` standard deviations of sampling noise. Pass None to always include them.
        """
        is_holdout = F.xxhash64(*purchases_df.columns) % HOLD_OUT_ONE_IN == 0
        counts_df = materialize(
            purchases_df.filter(features.has_category())
            .groupBy("product", _price_band().alias("band"), "category")
            .agg(F.count("*").alias("votes"), F.count_if(is_holdout).alias("held_out"))
        )
        use_prices = min_z_score is None or _price_improves_accuracy(
            counts_df, min_z_score
        )
        rules_df = create_empty_df(purchases_df.sparkSession, _RULES_SCHEMA)
        for kind, keys in _RULE_KEYS.items():
            if use_prices or "band" not in keys:
                new_rules_df = _select_top_voted_categories(counts_df, keys).select(
                    F.lit(kind).alias("kind"), *keys, "category"
                )
                rules_df = rules_df.unionByName(new_rules_df, allowMissingColumns=True)
        return cls(rules_df)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> CategoryModel:
        """Load a saved model from ``path``."""
        return cls(spark.read.schema(_RULES_SCHEMA).parquet(path))

    def save(self, path: str) -> None:
        """Save the model to ``path``, which must not already exist."""
        self.rules.write.parquet(path)

    def predict(self, df: DataFrame) -> DataFrame:
        """Add a ``predicted_category`` column based only on ``product`` and ``price``."""
        can_broadcast_all = fits_broadcast(self.rules)
        scored_df = df.withColumn("band", _price_band())
        predictions = []
        for kind, keys in _RULE_KEYS.items():
            rules_df = self.rules.filter(F.col("kind") == kind)
            if keys:
                lookup_df = rules_df.select(
                    *keys, F.col("category").alias(f"by_{kind}")
                )
                lookup = Dimension(
                    lookup_df, keys, can_broadcast_all or fits_broadcast(lookup_df)
                )
                scored_df = lookup.attach(scored_df, costly=True)
                predictions.append(F.col(f"by_{kind}"))
            else:
                predictions += [F.lit(rule.category) for rule in rules_df.collect()]
        return scored_df.select(
            *df.columns, F.coalesce(*predictions).alias("predicted_category")
        )


def _price_band() -> Column:
    return F.floor(features.log_price() / BAND_WIDTH)


def _price_improves_accuracy(counts_df: DataFrame, min_z_score: float) -> bool:
    """Return whether adding price significantly improves holdout accuracy over name-only rules."""
    train_df = counts_df.withColumn("votes", F.col("votes") - F.col("held_out"))

    def count_correct(kind: str) -> DataFrame:
        return (
            _select_top_voted_categories(train_df, _RULE_KEYS[kind])
            .agg(F.lit(kind), F.sum("held_out"))
            .fillna(0)
        )

    correct = dict(
        count_correct("name_and_price").union(count_correct("name")).collect()
    )
    return correct["name_and_price"] > correct["name"] + min_z_score * math.sqrt(
        correct["name"]
    )


def _select_top_voted_categories(counts_df: DataFrame, keys: list[str]) -> DataFrame:
    """Return the top-voted category and its holdout count for each ``keys`` group."""
    non_null_df = counts_df.dropna(subset=keys) if keys else counts_df
    totals_df = (
        (_with_nearby_bands(non_null_df) if "band" in keys else non_null_df)
        .groupBy(*keys, "category")
        .agg(F.sum("votes").alias("votes"), F.sum("held_out").alias("held_out"))
        .filter(F.col("votes") > 0)
    )
    order_by = [F.desc("votes"), "category"]
    if not keys:
        return ranking.top_k(totals_df, order_by, 1)
    return ranking.top_k_per_group(totals_df, keys, order_by, 1)


def _with_nearby_bands(df: DataFrame) -> DataFrame:
    radius = len(VOTES_BY_DISTANCE) - 1
    distance = F.col("distance")
    exploded_df = df.withColumn(
        "distance", F.explode(F.sequence(F.lit(-radius), F.lit(radius)))
    )
    return exploded_df.withColumns(
        {
            "band": F.col("band") + distance,
            "votes": F.col("votes") * F.lit(list(VOTES_BY_DISTANCE))[F.abs(distance)],
            "held_out": F.when(distance == 0, F.col("held_out")).otherwise(0),
        }
    )
