"""Predefined jobs over a directory of Parquet tables. Each returns an audit row per input row."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendmap.llm import (
    licenses,
    main_text,
    packing,
    quality,
    repeated_passages,
    sharding,
)
from spendmap.llm.byte_bpe import BytePairCodec
from spendmap.llm.near_duplicates import cluster_near_duplicates
from spendmap.llm.tokenization import resolve_tokenizer_path

SHARDS = 24
PACKING_TOKENIZER = "word_bpe_49k.json"
BYTE_RANKS = "byte_bpe_50k.tiktoken"

# Phrases that the license report includes even when a more specific signature suppresses them.
BASE_PHRASES = ("cc by", "general public license", "all rights reserved")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table at ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics and whether it passes the quality rules."""
    return quality.evaluate_documents(read_table(spark, data_dir, "documents"))


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's license labels and the positions of its ``BASE_PHRASES`` matches."""
    signatures = licenses.load_default_signatures()
    base_signature_ids = [
        i for i, rule in enumerate(signatures) if rule.pattern in BASE_PHRASES
    ]
    base_detections = F.filter(
        "detections", lambda d: d["signature"].isin(base_signature_ids)
    )

    def format_labels(labels: Column) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(labels)), ",")

    return (
        read_table(spark, data_dir, "documents")
        .select("doc_id", F.inline(F.array(licenses.scan_licenses("text", signatures))))
        .withColumn("base", base_detections)
        .select(
            "doc_id",
            "n_words",
            F.size("base").cast("bigint").alias("n_base"),
            F.array_min("base.start").cast("bigint").alias("first_word"),
            F.array_max("base.start").cast("bigint").alias("last_word"),
            format_labels(F.col("base.label")).alias("base_labels"),
            format_labels(F.concat("base.label", "labels")).alias("labels"),
            "score",
        )
    )


def passage_removal_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes in repeated 400-byte substrings and hash the remaining text."""
    return _summarize_removals(_load_bucketed_texts(spark, data_dir)).drop("key")


def repeated_passage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extend ``passage_removal_report`` with the word count of repeated passages over 50 words.

    These passages count toward ``n_repeated_words`` even if they have too few bytes to be removed.
    """
    texts = _load_bucketed_texts(spark, data_dir)
    report = _summarize_removals(texts).join(
        repeated_passages.count_repeated_words(texts), "key", "left"
    )
    return report.drop("key").fillna(0, "n_repeated_words")


def packing_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece in the packed 2,048-token sequences."""
    return packing.pack_pieces(
        _build_checksummed_pieces(read_table(spark, data_dir, "documents")).drop("ids")
    )


def build_packed_pieces(documents: DataFrame) -> DataFrame:
    """Return the packed pieces of ``documents`` with their token IDs and a checksum of the IDs."""
    packed = packing.pack_pieces(_build_checksummed_pieces(documents))
    return packed.select(*packed.drop("ids").columns, "ids")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text, using weights fitted on the pages with article markup."""
    pages = read_table(spark, data_dir, "pages")
    weights = main_text.fit_weights(main_text.label_by_markup(pages))
    texts = pages.select(
        "page_id", "url", main_text.main_text("html", weights).alias("text")
    )
    return texts.withColumn("n_chars", F.length("text").cast("bigint"))


def shard_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a shard and slot across 24 shards of roughly equal byte size.

    ``law`` records the balancing strategy, which is by bytes. This strategy does not define where
    a row would move if a shard were added, so ``grown_shard`` is null.
    """
    manifest = sharding.assign_shards(
        read_table(spark, data_dir, "documents"), shards=SHARDS
    )
    strategy = F.lit("bytes").alias("law")
    grown_shard = F.lit(None).cast("int").alias("grown_shard")
    return manifest.select(
        "doc_id", "size", "text_crc32", strategy, "shard", "slot", grown_shard
    )


def duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using five-word shingles and a 0.8 similarity threshold."""
    return cluster_near_duplicates(read_table(spark, data_dir, "documents"))


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token IDs and decoded bytes."""
    codec = BytePairCodec(spark, resolve_tokenizer_path(BYTE_RANKS))
    return codec.round_trip(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def _load_bucketed_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return repeated_passages.materialize_texts(documents)


def _summarize_removals(texts: DataFrame) -> DataFrame:
    cleaned = repeated_passages.remove_spans(
        texts, repeated_passages.find_repeated_spans(texts)
    )
    return cleaned.select(
        "key",
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("spans").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def _build_checksummed_pieces(documents: DataFrame) -> DataFrame:
    pieces = packing.split_documents(
        documents, resolve_tokenizer_path(PACKING_TOKENIZER)
    )
    return pieces.withColumn("ids_crc32", F.crc32("ids"))
