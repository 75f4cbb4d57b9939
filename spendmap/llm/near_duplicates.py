"""Cluster near-duplicate documents using Order MinHash buckets and banded alignment.

Buckets are never capped or expanded into all pairs:

1. Texts with identical word sequences are deduplicated to one representative.
2. Representatives that share a sketch form a bucket. Each is aligned only with the bucket's hub,
   so a group of near duplicates of any size takes one alignment per member.
3. If a bucket's other members still span several clusters, there may be more edges, for example
   when they were bucketed by a common passage. An exact prefix filter (Xiao et al., 2008) finds
   every cross-cluster pair among them that shares enough k-mers, and these pairs are aligned too.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendmap.llm.documents import nest_rows, select_valid_utf8_texts, unnest_rows
from spendmap.llm.groups import (
    AggregateSpec,
    connected_components,
    salted_join,
    with_salt,
    with_group_aggregates,
)
from spendmap.llm.order_minhash import OrderMinHash
from spendmap.llm.scratch import Scratch

_SKETCH_SCHEMA = "doc_id bigint, digest binary, size bigint, sketches array<bigint>"


def cluster_near_duplicates(
    documents: DataFrame, minhash: OrderMinHash = OrderMinHash()
) -> DataFrame:
    """Return each row's ``doc_id`` and ``class_id``, the smallest ID in its connected component.

    Case and whitespace are ignored, and null, empty and blank texts are duplicates of each other.
    A text shorter than one k-mer only matches its exact duplicates. A row with a null ID cannot be
    referenced, so its ``class_id`` is null. Rows that share an ID are versions of one document, and
    all of them contribute edges. Columns other than ``doc_id`` and ``text`` are ignored.
    """
    scratch = Scratch(documents.sparkSession)
    docs = select_valid_utf8_texts(documents)
    docs_with_id = docs.filter(F.col("doc_id").isNotNull())

    sketches = scratch.store(docs_with_id.mapInArrow(minhash.sketch, _SKETCH_SCHEMA))
    exact_groups = scratch.store(
        with_group_aggregates(sketches, "digest", "doc_id", original=(F.min, "doc_id"))
    )
    buckets = _buckets(
        exact_groups.filter(F.col("doc_id") == F.col("original")), scratch
    )
    texts = scratch.store(docs_with_id.join(buckets, "doc_id", "semi").distinct())

    non_hubs = buckets.filter(F.col("doc_id") != F.col("hub.doc_id"))
    size_filter = minhash.is_enough(
        F.least("size", "hub.size"), F.col("size"), F.col("hub.size")
    )
    pairs = non_hubs.filter(size_filter).select(
        F.col("hub.doc_id").alias("hub"), "doc_id"
    )
    initial_roots = connected_components(
        _verify_candidate_pairs(pairs, texts, minhash, scratch)
    )

    cluster_id = F.coalesce("root", "doc_id").alias("class_id")
    clustered = non_hubs.join(
        initial_roots.toDF("doc_id", "root"), "doc_id", "left"
    ).select("*", cluster_id)
    pairs = _find_kmer_candidate_pairs(
        _find_unresolved_documents(clustered).join(texts, "doc_id"), minhash, scratch
    )
    edges = scratch.store(_verify_candidate_pairs(pairs, texts, minhash, scratch))
    merged_roots = connected_components(
        _map_to_roots(
            _map_to_roots(edges, initial_roots, "hub", "doc_id"),
            initial_roots,
            "doc_id",
            "hub",
        )
    )
    roots = scratch.store(
        _map_to_roots(initial_roots, merged_roots, "root", "node").union(merged_roots)
    )
    scratch.keep_only(exact_groups, roots)

    clusters = exact_groups.select("doc_id", F.col("original").alias("class_id"))
    clusters = _map_to_roots(clusters, roots, "class_id", "doc_id")
    return clusters.union(
        docs.filter(F.col("doc_id").isNull()).select("doc_id", "doc_id")
    )


def drop_near_duplicates(
    documents: DataFrame, minhash: OrderMinHash = OrderMinHash()
) -> DataFrame:
    """Keep the row with the smallest ID in each cluster, preserving all columns.

    If several rows share that ID, the one whose text sorts first is kept. Rows with a null ID are
    always kept.
    """
    clusters = cluster_near_duplicates(documents, minhash)
    canonical_ids = (
        clusters.filter(F.col("doc_id") == F.col("class_id"))
        .select("doc_id")
        .toDF("key")
    )
    canonical_ids = Scratch(documents.sparkSession).store(canonical_ids)
    canonical_docs = nest_rows(documents, F.col("doc_id").cast("bigint")).join(
        canonical_ids, "key", "semi"
    )
    version = F.row_number().over(Window.partitionBy("key").orderBy("row.text"))
    deduplicated = unnest_rows(
        canonical_docs.withColumn("version", version).filter(F.col("version") == 1)
    )
    return deduplicated.union(documents.filter(F.col("doc_id").isNull()))


def _buckets(representatives: DataFrame, scratch: Scratch) -> DataFrame:
    """Return the members of all non-singleton buckets, each with its bucket's ``hub``.

    The hub is the member with the largest total bucket size across its sketches. Among edited
    copies this is the least edited one, so it is the most likely to be similar to all the others.
    """
    entries = representatives.select(
        "doc_id", "size", F.explode("sketches").alias("sketch")
    )
    collisions = with_group_aggregates(
        entries,
        "sketch",
        "doc_id",
        having=F.col("members") > 1,
        members=(F.sum, F.lit(1)),
    )
    total_bucket_size = F.sum("members").over(Window.partitionBy("doc_id"))
    collisions = scratch.store(
        collisions.withColumn("company", total_bucket_size).drop("members")
    )
    hub_agg = (F.max, F.struct("company", "doc_id", "size"))
    buckets = scratch.store(
        with_group_aggregates(collisions, "sketch", "doc_id", hub=hub_agg).drop(
            "company"
        )
    )
    scratch.discard(collisions)
    return buckets


def _verify_candidate_pairs(
    pairs: DataFrame, texts: DataFrame, minhash: OrderMinHash, scratch: Scratch
) -> DataFrame:
    """Keep the ``hub, doc_id`` pairs that are similar. Hub text is replicated per salt value."""
    pairs = with_salt(scratch.store(pairs.distinct()), "doc_id")
    hub_texts = (
        pairs.select("hub", "salt")
        .distinct()
        .join(texts.toDF("hub", "hub_text"), "hub")
    )
    text_pairs = pairs.join(texts, "doc_id").join(hub_texts, ["hub", "salt"])
    return text_pairs.mapInArrow(minhash.verify, "hub bigint, doc_id bigint")


def _map_to_roots(
    df: DataFrame, roots: DataFrame, column: str, salt_by: str
) -> DataFrame:
    """Replace the IDs in ``column`` with their roots, using a salted join to handle skew."""
    joined = salted_join(df, roots.toDF(column, "followed"), column, salt_by, "left")
    return joined.withColumn(column, F.coalesce("followed", column)).select(*df.columns)


def _filter_multi_cluster_groups(
    df: DataFrame, key: str, **aggregates: AggregateSpec
) -> DataFrame:
    """Keep rows whose group spans more than one ``class_id`` and add the group's ``aggregates``."""
    return with_group_aggregates(
        df,
        key,
        "doc_id",
        having=F.col("lowest") != F.col("highest"),
        lowest=(F.min, "class_id"),
        highest=(F.max, "class_id"),
        **aggregates,
    ).drop("lowest", "highest")


def _find_unresolved_documents(non_hubs: DataFrame) -> DataFrame:
    """Return documents that share a bucket with another cluster but were not aligned with it."""
    return (
        _filter_multi_cluster_groups(non_hubs, "sketch")
        .select("doc_id", "class_id", "size")
        .distinct()
    )


def _find_kmer_candidate_pairs(
    documents: DataFrame, minhash: OrderMinHash, scratch: Scratch
) -> DataFrame:
    """Return cross-cluster ``hub, doc_id`` candidate pairs, with no false negatives.

    Such a pair can only share k-mers that occur in several clusters. With those sorted rarest
    first, the pair's overlap is bounded by ``ahead``, the number of k-mers from the first shared
    one onward. A text with enough unique content therefore produces no candidates, however widely
    the rest of it is shared.
    """
    size, max_overlap = F.col("size"), F.col("ahead")
    doc_kmers = scratch.store(
        documents.select("doc_id", "class_id", "size", "text").mapInArrow(
            minhash.spell_out,
            "doc_id bigint, class_id bigint, size bigint, kmers array<bigint>",
        )
    )
    kmers = doc_kmers.withColumn("kmer", F.explode("kmers")).drop("kmers")
    frequency_window = Window.partitionBy("doc_id").orderBy(F.desc("members"), "kmer")
    prefixes = scratch.store(
        _filter_multi_cluster_groups(
            kmers, "kmer", members=(F.sum, F.lit(1)), shortest=(F.min, "size")
        )
        .withColumn("ahead", F.row_number().over(frequency_window))
        .filter(
            minhash.is_enough(max_overlap, size, F.greatest("shortest", max_overlap))
        )
        .drop("members", "shortest")
    )
    scratch.discard(doc_kmers)

    # Exclude each k-mer's largest cluster from the probe side to avoid pairing its own members.
    largest_clusters = (
        prefixes.groupBy("kmer", "class_id")
        .count()
        .groupBy("kmer")
        .agg(F.max(F.struct("count", "class_id"))["class_id"].alias("largest"))
    )
    probes = (
        prefixes.join(scratch.store(largest_clusters), "kmer")
        .filter(F.col("class_id") != F.col("largest"))
        .select(
            "kmer",
            "largest",
            F.struct("doc_id", "class_id", "size", "ahead").alias("probe"),
        )
    )
    is_canonical_order = (F.col("class_id") == F.col("largest")) | (
        F.col("class_id") < F.col("probe.class_id")
    )
    overlap_filter = minhash.is_enough(
        F.least(max_overlap, "probe.ahead"), size, F.col("probe.size")
    )
    pairs = (
        scratch.store(probes)
        .join(prefixes, "kmer")
        .filter(is_canonical_order & overlap_filter)
    )
    return pairs.select(F.col("probe.doc_id").alias("hub"), "doc_id")
