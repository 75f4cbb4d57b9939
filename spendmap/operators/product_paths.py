"""Build a product transition graph from consecutive purchases to rank and cluster products."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from spendmap.functions import times
from spendmap.operators import graphs, ranking, records
from spendmap.operators.clients import SESSION_GAP_SECONDS
from spendmap.operators.joins import Dimension
from spendmap.session import materialize

# Each client's purchases are sorted per time slot to limit skew from high-traffic gateway IPs.
_SLOT_SECONDS = 10 * times.MINUTE


def build_product_graph(
    purchases: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS
) -> tuple[Dimension, DataFrame]:
    """Return the products and edges that count same-client transitions within ``gap_seconds``.

    Products have ``category``, ``product``, a ``purchases`` count and an ``id`` assigned in
    name order. Edges have ``src``, ``dst`` and ``weight``.
    """
    valid_purchases = records.with_epoch_seconds(
        records.filter_identified_products(records.filter_identified_clients(purchases))
    )
    counts = valid_purchases.groupBy("category", "product").agg(
        F.count("*").alias("purchases")
    )
    numbered = ranking.with_global_row_number(counts, ["category", "product"])
    products = Dimension.of(
        numbered.withColumnRenamed("pos", "id"), "category", "product"
    )

    # Deduplicating is safe: duplicates are adjacent and share a product, so they add no edges.
    events = (
        products.attach(valid_purchases, "inner")
        .select("client_ip", "seconds", "id")
        .distinct()
    )
    transitions = _with_next_event(events).filter(
        (F.col("next_id") != F.col("id"))
        & (F.col("next_seconds") - F.col("seconds") <= gap_seconds)
    )
    edges = transitions.groupBy(F.col("id").alias("src"), F.col("next_id").alias("dst"))
    return products, materialize(edges.agg(F.count("*").alias("weight")))


def compute_product_page_rank(
    purchases: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute each product's PageRank ``score`` in the product transition graph."""
    products, edges = build_product_graph(purchases)
    scores = graphs.page_rank(products.rows, edges, iterations, damping)
    return products.rows.join(scores, "id").select("category", "product", "score")


def cluster_products(
    purchases: DataFrame, min_transitions: int = 3, one_in: int = 20
) -> DataFrame:
    """Cluster products that are frequently purchased consecutively.

    Two products are linked if they have at least ``min_transitions`` transitions between them,
    and at least one per ``one_in`` purchases of each product. Each connected component is a
    family, named after its member with the smallest id.
    """
    products, edges = build_product_graph(purchases)
    products_by_id = products.keyed_by("id")
    purchase_counts = Dimension(
        products.rows.select("id", "purchases"), ["id"], products.is_small
    )

    pairs = (
        edges.groupBy(
            F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias("dst")
        )
        .agg(F.sum("weight").alias("steps"))
        .filter(F.col("steps") >= min_transitions)
    )
    for endpoint in ("src", "dst"):
        pairs = purchase_counts.renamed(
            id=endpoint, purchases=f"{endpoint}_purchases"
        ).attach(pairs, "inner")
    frequent_pairs = pairs.filter(
        F.col("steps") * one_in >= F.greatest("src_purchases", "dst_purchases")
    )

    members = graphs.connected_components(frequent_pairs)
    cluster_sizes = members.groupBy(F.col("component").alias("id")).agg(
        F.count("*").alias("family_size")
    )
    clusters = products_by_id.attach(cluster_sizes, "inner").select(
        F.col("id").alias("component"),
        F.col("category").alias("family_category"),
        F.col("product").alias("family_product"),
        "family_size",
    )
    enriched = Dimension.of(clusters, "component").attach(
        products_by_id.attach(members, "inner"), "inner"
    )
    return enriched.select("category", "product", *clusters.columns[1:])


def _with_next_event(events: DataFrame) -> DataFrame:
    """Add the time and product of the client's next event.

    The first pass links events within each time slot. The second moves only the first and last
    event of each slot into a per-client window partition to link across slots, while interior
    events stay partitioned by slot.
    """

    def fill_next_event(df: DataFrame, window: WindowSpec) -> DataFrame:
        return df.withColumns(
            {
                f"next_{name}": F.coalesce(f"next_{name}", F.lead(name).over(window))
                for name in ("seconds", "id")
            }
        )

    null_bigint = F.lit(None).cast("bigint")
    slotted = events.withColumns(
        {
            "slot": times.slot("seconds", _SLOT_SECONDS),
            "next_seconds": null_bigint,
            "next_id": null_bigint,
        }
    )
    slot_window = Window.partitionBy("client_ip", "slot").orderBy("seconds", "id")
    is_interior = (F.row_number().over(slot_window) > 1) & F.lead("id").over(
        slot_window
    ).isNotNull()
    first_pass = fill_next_event(
        slotted.withColumn("is_inner", is_interior), slot_window
    )
    return fill_next_event(
        first_pass.withColumn("slot", F.when(F.col("is_inner"), F.col("slot"))),
        slot_window,
    )
