"""Exact product co-occurrence counts, computed without exploding baskets into pairs.

A pair can only be frequent if both its products are, which prunes the long tail. The remaining
counts form a co-occurrence matrix: the basket-by-product matrix multiplied by its transpose. Each
task accumulates baskets into one fixed-size band of matrix rows at a time, and shuffles only the
non-zero counts.

Purchases are shuffled by basket only once, after rare products are pruned and the rest encoded as
integer ids. Pruning is safe because a product's basket count cannot exceed its purchase count.

The few very large baskets, such as a gateway's, are handled separately. There are fewer of them
than the minimum support, so every frequent pair also occurs in a regular basket and can be looked
up in the large ones afterwards.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendmap.operators import ranking, records
from spendmap.operators.joins import Dimension
from spendmap.session import materialize

# Number of counters a task holds in memory at a time (32 MB).
CELLS_PER_BAND = 1 << 22

# Above this many frequent products, probing a basket is cheaper than enumerating its pairs.
LARGE_BASKET_SIZE = 256

# The true distinct count is rarely below this fraction of Spark's estimate (about 5% error).
_SAFE_SHARE = 0.8

_BASKET_KEY = ["client_ip", "dt"]
_PRODUCT_KEY = ["category", "product"]


def find_frequent_pairs(
    purchases: DataFrame,
    min_baskets: int = 5,
    one_in: int = 1000,
    cells_per_band: int = CELLS_PER_BAND,
    large_basket_size: int = LARGE_BASKET_SIZE,
) -> DataFrame:
    """Return frequent product pairs with their basket count and lift.

    A basket is one client's purchases on one day. A pair is frequent if it occurs in at least
    ``min_baskets`` baskets and in at least ``1/one_in`` of all baskets.
    """
    valid_purchases = records.filter_identified_products(
        records.filter_identified_clients(purchases)
    ).filter(F.col("dt").isNotNull())

    def get_min_support(basket_count: float) -> int:
        return max(min_baskets, math.ceil(basket_count / one_in))

    # The estimate only controls early pruning of rare products; it never affects the result.
    estimated_support = get_min_support(
        _SAFE_SHARE * _estimate_baskets(valid_purchases)
    )
    candidates, all_baskets = _build_candidates_and_baskets(
        valid_purchases, estimated_support
    )
    basket_count = all_baskets.count()
    min_support = get_min_support(basket_count)
    if min_support < estimated_support:
        candidates, all_baskets = _build_candidates_and_baskets(
            valid_purchases, min_support
        )

    counts = _contents(all_baskets).groupBy("candidate").agg(F.count("*").alias("own"))
    counts = candidates.attach(
        counts.filter(F.col("own") >= min_support), "inner", costly=True
    )
    frequent = Dimension.of(
        ranking.with_global_row_number(counts, _PRODUCT_KEY), "candidate"
    )

    def get_frequent_items(larger_than: int) -> DataFrame:
        return frequent.attach(_contents(all_baskets, larger_than), "inner").select(
            "basket", "pos"
        )

    large_baskets = _find_large_baskets(
        get_frequent_items(large_basket_size), large_basket_size, min_support // 2
    )
    large_basket_count = large_baskets.rows.count()

    # Lists are bounded by the number of frequent products: one_in times the mean basket size.
    regular_baskets = (
        large_baskets.attach(get_frequent_items(larger_than=1))
        .filter(F.col("giant").isNull())
        .groupBy("basket")
        .agg(F.sort_array(F.collect_list("pos")).alias("items"))
        .filter(F.size("items") > 1)
    )
    pairs = _count_pairs(regular_baskets, frequent.rows.count() + 1, cells_per_band)
    pairs = materialize(
        pairs.filter(F.col("baskets") >= min_support - large_basket_count)
    )
    if large_basket_count:
        pairs = _add_large_basket_counts(
            pairs, large_baskets.attach(get_frequent_items(large_basket_size), "inner")
        )
        pairs = materialize(pairs.filter(F.col("baskets") >= min_support))

    products_by_pos = frequent.keyed_by("pos")
    for side in "ab":
        renames = {column: f"{column}_{side}" for column in frequent.rows.columns}
        pairs = products_by_pos.renamed(**renames).attach(pairs, "inner")
    lift = (
        F.col("baskets")
        * float(basket_count)
        / (F.col("own_a").cast("double") * F.col("own_b"))
    )
    return pairs.select(
        "category_a",
        "product_a",
        "category_b",
        "product_b",
        "baskets",
        lift.alias("lift"),
    )


def _estimate_baskets(purchases: DataFrame) -> int:
    return purchases.agg(F.approx_count_distinct(F.xxhash64(*_BASKET_KEY))).collect()[
        0
    ][0]


def _build_candidates_and_baskets(
    purchases: DataFrame, min_purchases: int
) -> tuple[Dimension, DataFrame]:
    """Return the products bought at least ``min_purchases`` times, and all baskets.

    Each product gets a ``candidate`` id. Each basket is one row with a ``basket`` id and a possibly
    empty set of ``candidates``. Sets are merged map-side, so even a gateway's basket shuffles only
    one row per task.
    """
    common_products = (
        purchases.groupBy(*_PRODUCT_KEY).count().filter(F.col("count") >= min_purchases)
    )
    numbered = common_products.select(
        *_PRODUCT_KEY, F.monotonically_increasing_id().alias("candidate")
    )
    # Bounded by about one_in times the mean purchases per basket, regardless of the basket count.
    candidates = Dimension.of(numbered, *_PRODUCT_KEY)
    baskets = (
        candidates.attach(purchases.select(*_BASKET_KEY, *_PRODUCT_KEY))
        .groupBy(*_BASKET_KEY)
        .agg(F.collect_set("candidate").alias("candidates"))
        .select(F.monotonically_increasing_id().alias("basket"), "candidates")
    )
    return candidates.keyed_by("candidate"), materialize(baskets)


def _contents(baskets: DataFrame, larger_than: int = 0) -> DataFrame:
    """Explode baskets with more than ``larger_than`` candidates into one row per ``candidate``."""
    filtered = baskets.filter(F.size("candidates") > larger_than)
    return filtered.select("basket", F.explode("candidates").alias("candidate"))


def _find_large_baskets(items: DataFrame, size: int, limit: int) -> Dimension:
    """Return the ``limit`` largest baskets with over ``size`` items, each with a ``giant`` id."""
    large_baskets = items.groupBy("basket").count().filter(F.col("count") > size)
    largest = ranking.top_k(large_baskets, [F.desc("count"), "basket"], limit)
    numbered = largest.select("basket", F.monotonically_increasing_id().alias("giant"))
    return Dimension.of(numbered, "basket")


def _add_large_basket_counts(pairs: DataFrame, items: DataFrame) -> DataFrame:
    """Increment each pair's count by the number of large baskets containing both products."""
    baskets_by_product = materialize(items.groupBy("pos").agg(F.collect_list("giant")))
    for side in "ab":
        pairs = pairs.join(
            baskets_by_product.toDF(f"pos_{side}", side), f"pos_{side}", "left"
        )
    shared_count = F.zeroifnull(F.array_size(F.array_intersect("a", "b")))
    return pairs.select(
        "pos_a", "pos_b", (F.col("baskets") + shared_count).alias("baskets")
    )


def _count_pairs(baskets: DataFrame, width: int, cells_per_band: int) -> DataFrame:
    """Count the baskets containing each pair ``pos_a < pos_b``.

    Each ``items`` list must be sorted, with all values below ``width``.
    """
    band_height = min(width, max(1, cells_per_band // width))

    def count_partition_pairs(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(band_height * width, dtype=np.int64)

        def accumulate(band: int, item_lists: pa.ListArray) -> None:
            items = item_lists.flatten().to_numpy()
            sizes = pc.list_value_length(item_lists).to_numpy()
            (indices,) = np.nonzero(items // band_height == band)
            row_start = items[indices] % band_height * width
            basket_end = np.repeat(np.cumsum(sizes), sizes)[indices]
            # Pair each item in the band with the later items in its basket, vectorized over items.
            while (has_next := indices + 1 < basket_end).any():
                indices = indices[has_next] + 1
                row_start = row_start[has_next]
                basket_end = basket_end[has_next]
                np.add.at(counts, row_start + items[indices], 1)

        def flush(band: int) -> pa.RecordBatch:
            (nonzero,) = np.nonzero(counts)
            columns = [
                band * band_height + nonzero // width,
                nonzero % width,
                counts[nonzero],
            ]
            counts[nonzero] = 0
            return pa.record_batch(columns, names=["pos_a", "pos_b", "baskets"])

        current_band = None
        for batch in batches:
            for band in pc.unique(batch["band"]).to_pylist():
                if current_band not in (None, band):
                    yield flush(current_band)
                current_band = band
                accumulate(band, batch["items"].filter(pc.equal(batch["band"], band)))
        if current_band is not None:
            yield flush(current_band)

    bands = F.array_distinct(
        F.transform("items", lambda item: F.floor(item / band_height))
    )
    banded = baskets.select(F.explode(bands).alias("band"), "items", "basket")
    if band_height < width:
        # Salt each band across a few partitions, and spread a large basket's bands across many.
        num_partitions = int(
            baskets.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        num_salts = math.ceil(4 * num_partitions * band_height / width)
        banded = banded.repartition(
            num_partitions, "band", F.pmod(F.xxhash64("basket"), F.lit(num_salts))
        )
    return (
        banded.select("band", "items")
        .sortWithinPartitions("band")
        .mapInArrow(count_partition_pairs, "pos_a bigint, pos_b bigint, baskets bigint")
        .groupBy("pos_a", "pos_b")
        .agg(F.sum("baskets").alias("baskets"))
    )
