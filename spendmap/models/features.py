"""Descriptions of how an address buys, however many purchases or categories it has."""

from __future__ import annotations

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from spendmap.functions import money, times
from spendmap.operators import ranking
from spendmap.operators.joins import Dimension
from spendmap.operators.task_sizes import materialize_aggregation
from spendmap.session import materialize

HOURS_PER_BAND = 4
DAY_BANDS = [
    f"from_{hour:02d}h" for hour in range(0, times.HOURS_PER_DAY, HOURS_PER_BAND)
]


def has_category() -> Column:
    """Whether a purchase's category is neither null nor empty."""
    return F.col("category") != ""


def log_price() -> Column:
    """The logarithm of a positive, finite price; else null."""
    return F.when((F.col("price") > 0) & money.is_finite("price"), F.ln("price"))


def build_category_share_vectors(purchases: DataFrame, key: str) -> DataFrame:
    """Per ``key``, its number of purchases as ``basis`` and their ``shares`` by category.

    Every category, the missing one too, has a dimension of its own in a sparse vector.
    """
    counts = materialize(
        purchases.groupBy(key, F.struct("category").alias("kind")).count()
    )
    kinds = ranking.with_global_row_number(counts.select("kind").distinct(), ["kind"])
    dimensions = Dimension.of(kinds, "kind")
    entry = F.struct((F.col("pos") - 1).alias("place"), "count")
    profiles = (
        dimensions.attach(counts, "inner")
        .groupBy(key)
        .agg(
            F.sum("count").alias("basis"),
            F.sort_array(F.collect_list(entry)).alias("entries"),
        )
    )
    shares = F.transform("entries.count", lambda count: count / F.col("basis"))
    vector = _sparse_vector(
        max(dimensions.rows.count(), 1), F.col("entries.place"), shares
    )
    return profiles.select(key, "basis", vector.alias("shares"))


def build_behaviour_features(purchases: DataFrame, key: str) -> DataFrame:
    """Per ``key``: how much it buys, at what prices, how fast and at which times of day.

    ``hurried`` counts the purchases that followed another within the same clock minute, and each
    of the ``DAY_BANDS`` those made in that part of the day. The result is computed once and stored.
    """
    minute = times.slot(times.parse_epoch_seconds(), times.MINUTE)
    minutes = purchases.groupBy(key, minute.alias("minute")).agg(
        F.count("*").alias("n"),
        money.sum_cents().alias("cents"),
        F.count(log_price()).alias("priced"),
        F.sum(log_price()).alias("log_prices"),
    )
    timed = F.when(F.col("minute").isNotNull(), F.col("n")).otherwise(1)
    band = F.pmod(times.slot("minute", HOURS_PER_BAND * 60), F.lit(len(DAY_BANDS)))
    per_key = minutes.groupBy(key).agg(
        F.sum("n").alias("cnt"),
        money.cents_to_amount(F.sum("cents")).alias("spend"),
        F.try_divide(F.sum("log_prices"), F.sum("priced")).alias("mean_log_price"),
        F.max(timed).alias("peak_per_minute"),
        F.sum(timed - 1).alias("hurried"),
        *[
            F.sum(F.when(band == i, F.col("n")).otherwise(0)).alias(name)
            for i, name in enumerate(DAY_BANDS)
        ],
    )
    return materialize_aggregation(per_key, purchases.count())


def _sparse_vector(size: int, places: Column, values: Column) -> Column:
    """SQL cannot construct a sparse vector, but it can read one from JSON."""
    fields = {
        "type": F.lit(0),
        "size": F.lit(size),
        "indices": places,
        "values": values,
    }
    vector = F.struct(*(field.alias(name) for name, field in fields.items())).alias(
        "vector"
    )
    schema = StructType().add("vector", VectorUDT())
    return F.from_json(F.to_json(F.struct(vector)), schema)["vector"]
