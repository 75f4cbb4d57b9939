"""Iterative graph algorithms over tables of positive bigint node ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendmap.operators.joins import Dimension, fits_broadcast
from spendmap.session import cached, materialize

# When scores are broadcast, this many iterations run as one query before lineage is truncated.
ITERATIONS_PER_CHECKPOINT = 5

_DANGLING_HUB_ID = 0


def page_rank(
    nodes: DataFrame, edges: DataFrame, iterations: int, damping: float
) -> DataFrame:
    """Compute the PageRank ``score`` of each ``id`` over ``src``, ``dst``, ``weight`` edges.

    Scores are initialized uniformly and always sum to 1. A dangling node (one with no outgoing
    edges) distributes its score evenly across all nodes.
    """
    with cached(materialize(_build_transition_edges(nodes, edges))) as transitions:
        initial_scores = transitions.groupBy(F.col("dst").alias("src")).agg(
            F.sum("even_share").alias("score")
        )
        scores = Dimension.of(initial_scores, "src")
        contribution = (1 - damping) * F.col("even_share") + damping * F.col(
            "share"
        ) * F.col("score")
        for iteration in range(1, iterations + 1):
            grouped_by_dst = scores.attach(transitions, "inner").groupBy(
                F.col("dst").alias("src")
            )
            new_scores = grouped_by_dst.agg(F.sum(contribution).alias("score"))
            if (
                not scores.is_small
                or iteration % ITERATIONS_PER_CHECKPOINT == 0
                or iteration == iterations
            ):
                new_scores = materialize(new_scores)
            scores = Dimension(new_scores, scores.keys, scores.is_small)
    return scores.rows.filter(F.col("src") != _DANGLING_HUB_ID).toDF("id", "score")


def _build_transition_edges(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Normalize edge weights to transition probabilities and add a virtual hub for dangling nodes.

    Every contribution to a dangling node is also sent to the hub, so the hub's score is their
    total, which it redistributes uniformly. Each iteration then needs one join and one sum, with
    no global aggregate.
    """
    uniform_share = F.lit(1 / max(nodes.count(), 1))
    out_weights = Dimension.of(
        edges.groupBy("src").agg(F.sum("weight").alias("outgoing")), "src"
    )
    normalized_edges = out_weights.attach(edges, "inner").select(
        "src",
        "dst",
        (F.col("weight") / F.col("outgoing")).alias("share"),
        F.lit(0.0).alias("even_share"),
    )
    transitions = normalized_edges.union(
        nodes.select(F.lit(_DANGLING_HUB_ID), "id", uniform_share, uniform_share)
    )
    edges_to_hub = (
        out_weights.renamed(src="dst")
        .attach(transitions)
        .filter(F.col("outgoing").isNull())
        .groupBy("src")
        .agg(F.lit(_DANGLING_HUB_ID), F.sum("share"), F.sum("even_share"))
    )
    return transitions.union(edges_to_hub)


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every ``id`` that has a ``src``-``dst`` edge with the smallest id in its component.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014). Neither step increases the edge count, and even a long chain
    converges to a star around its smallest node in a logarithmic number of iterations.
    """
    canonical_edges = edges.select(
        F.greatest("src", "dst"), F.least("src", "dst")
    ).toDF("high", "low")
    star_edges = materialize(
        canonical_edges.filter(F.col("high") != F.col("low")).distinct()
    )
    is_small = fits_broadcast(star_edges)

    def find_parents(current_edges: DataFrame) -> Dimension:
        parents = current_edges.groupBy("high").agg(F.min("low").alias("parent"))
        return Dimension(
            parents if is_small else materialize(parents), ["high"], is_small
        )

    # Every change lowers the sum of all edge endpoints, so an unchanged sum means convergence.
    previous_sum = None
    current_sum = _sum_edge_endpoints(star_edges)
    while current_sum != previous_sum:
        large_star = find_parents(star_edges).renamed(high="low").attach(star_edges)
        large_star = large_star.select("high", F.coalesce("parent", "low").alias("low"))
        child = F.when(F.col("low") == F.col("parent"), F.col("high")).otherwise(
            F.col("low")
        )
        small_star = (
            find_parents(large_star).attach(large_star, "inner").select(child, "parent")
        )
        star_edges = materialize(small_star.toDF("high", "low").distinct())
        previous_sum = current_sum
        current_sum = _sum_edge_endpoints(star_edges)
    roots = star_edges.select("low", F.col("low").alias("centre")).distinct()
    return star_edges.union(roots).toDF("id", "component")


def _sum_edge_endpoints(edges: DataFrame) -> int:
    endpoint_sum = F.col("high").cast("decimal(28,0)") + F.col("low")
    return int(edges.agg(F.sum(endpoint_sum)).collect()[0][0] or 0)
