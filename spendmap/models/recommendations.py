"""Product recommendations based on each client's category affinity.

The probability that a client buys a product is modelled as its affinity for the category times
the product's share of that category's buyers. Affinities are smoothed towards the global prior:

    score = products bought in the category * category share + smoothing * overall share.

Products are ranked by popularity per category and globally. The ``shelf`` column identifies the
ranking and ``place`` is the rank within it. The score decreases down a category ranking, and down
the global ranking for categories the client has not bought from. A client's top ``k`` are
therefore among the first ``k`` unpurchased products of its category rankings and the global one,
so the result is exact without a cross join of clients and products.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendmap.models import features
from spendmap.operators import ranking, records
from spendmap.operators.derived import with_derived_column
from spendmap.operators.joins import Dimension
from spendmap.operators.task_sizes import materialize_aggregation, get_task_count

_PRODUCT_KEY = ["category", "product"]
_CLIENT_PRODUCT_KEY = ["client_ip", *_PRODUCT_KEY]

# A category's ranking id is the global rank of its best seller, which is at least 1.
_GLOBAL_RANKING_ID = 0

# A client's purchases in a ranking are stored as one bitmask per page of this many ranks.
_PAGE_SIZE = 64


def recommend(purchases: DataFrame, k: int = 10, smoothing: float = 3.0) -> DataFrame:
    """Return the top ``k`` unpurchased products for each client; ``pos`` 1 is the best."""
    valid_purchases = purchases.filter(
        features.has_category() & (F.col("product") != "")
    )
    client_products = records.filter_identified_clients(valid_purchases).select(
        *_CLIENT_PRODUCT_KEY
    )
    purchased = materialize_aggregation(client_products.distinct(), purchases.count())
    products = Dimension.of(_rank_products(purchased), *_PRODUCT_KEY)

    # Each purchased product can add another category ranking, and with it k more candidates.
    total_buyers = products.rows.agg(F.sum("buyers")).collect()[0][0] or 0
    num_partitions = get_task_count(purchases.sparkSession, total_buyers * k)

    rank_entries = F.expr(
        "inline(array(struct(category_shelf AS shelf, category_place AS place), "
        f"struct({_GLOBAL_RANKING_ID}L AS shelf, id AS place)))"
    )
    purchased_ranks = products.attach(purchased, "inner").select(
        "client_ip", rank_entries
    )
    product_ranks = products.rows.select(
        rank_entries, "id", "category_share", "overall_share"
    )
    candidates = Dimension(product_ranks, ["shelf", "place"], products.is_small).attach(
        _find_top_unpurchased_ranks(purchased_ranks, k, num_partitions),
        "inner",
        costly=True,
    )

    # Only a category ranking gives the full score. A product in one of the client's categories
    # that comes only from the global ranking is outscored by k others, so it cannot make the top k.
    affinity = F.when(
        F.col("shelf") != _GLOBAL_RANKING_ID, F.col("taken") * F.col("category_share")
    )
    score = F.coalesce(affinity, F.lit(0.0)) + smoothing * F.col("overall_share")
    scored = candidates.groupBy("client_ip", "id").agg(F.max(score).alias("score"))
    top_products = ranking.top_k_per_group(
        scored, ["client_ip"], [F.desc("score"), "id"], k
    )
    enriched = products.keyed_by("id").attach(top_products, "inner", costly=True)
    return enriched.select("client_ip", "pos", *_PRODUCT_KEY)


def with_hits(recommendations: DataFrame, later_purchases: DataFrame) -> DataFrame:
    """Add a ``hit`` column indicating whether the client later bought the recommended product.

    Uses a shuffle hash join: each task builds a hash table from a bounded partition of the later
    purchases and probes it with the recommendations.
    """
    num_partitions = get_task_count(
        later_purchases.sparkSession, later_purchases.count()
    )
    keyed_purchases = with_derived_column(
        later_purchases, "choice", F.struct(*_CLIENT_PRODUCT_KEY)
    )
    hits = keyed_purchases.select("choice.*").distinct().withColumn("hit", F.lit(True))
    lookup = hits.repartition(num_partitions, *_CLIENT_PRODUCT_KEY).hint("shuffle_hash")
    joined = recommendations.repartition(num_partitions, *_CLIENT_PRODUCT_KEY).join(
        lookup, _CLIENT_PRODUCT_KEY, "left"
    )
    return joined.fillna(False, ["hit"]).select(*recommendations.columns, "hit")


def _rank_products(purchased: DataFrame) -> DataFrame:
    """Return each product's ``buyers`` count, and its rank and share per category and globally.

    The global rank also serves as the product's ``id``.
    """
    buyer_counts = purchased.groupBy(*_PRODUCT_KEY).agg(F.count("*").alias("buyers"))
    numbered = ranking.with_global_row_number(
        buyer_counts, [F.desc("buyers"), *_PRODUCT_KEY]
    )
    global_ranks = numbered.withColumnRenamed("pos", "id")
    total_buyers = global_ranks.agg(F.sum("buyers")).collect()[0][0]
    ranking_ids = global_ranks.groupBy("category").agg(
        F.min("id").alias("category_shelf")
    )
    ranked = ranking.with_running_totals(
        global_ranks, ["category"], ["id"], place=F.lit(1), buyers="buyers"
    )
    return ranked.join(ranking_ids, "category").select(
        *_PRODUCT_KEY,
        "id",
        "buyers",
        (F.col("buyers") / F.lit(total_buyers)).alias("overall_share"),
        "category_shelf",
        F.col("running_place").alias("category_place"),
        (F.col("buyers") / F.col("total_buyers")).alias("category_share"),
    )


def _find_top_unpurchased_ranks(
    purchased_ranks: DataFrame, k: int, num_partitions: int
) -> DataFrame:
    """Return the first ``k`` unpurchased ranks per client and ranking.

    The ``taken`` column counts the products the client has bought from that ranking.

    Even a client that bought everything is reduced to one row per page before the shuffle. Each
    page then generates the candidate ranks up to the client's next page, stopping once ``k`` are
    found. Rows fan out after the shuffle, so Spark cannot choose ``num_partitions`` itself.
    """
    rank_bit = F.expr(f"shiftleft(1L, int(place % {_PAGE_SIZE}))")
    page = (F.col("place") - F.col("place") % _PAGE_SIZE).alias("page")
    page_masks = purchased_ranks.groupBy("client_ip", "shelf", page).agg(
        F.bit_or(rank_bit).alias("mask")
    )

    page_window = Window.partitionBy("client_ip", "shelf").orderBy("page")
    full_window = page_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    purchased_count = F.sum(F.bit_count("mask"))
    range_columns = {
        "taken": purchased_count.over(full_window),
        "start": F.when(F.row_number().over(page_window) == 1, 1).otherwise(
            F.col("page")
        ),
        "stop": F.least(
            F.lead("page").over(page_window) - 1, purchased_count.over(page_window) + k
        ),
    }
    return (
        page_masks.repartition(num_partitions, "client_ip")
        .withColumns(range_columns)
        .filter("start <= stop")
        .withColumn("place", F.explode(F.sequence("start", "stop")))
        .filter((page != F.col("page")) | (F.col("mask").bitwiseAND(rank_bit) == 0))
        .select("client_ip", "shelf", "place", "taken")
    )
