"""Pipeline from raw documents to packed training sequences: filter, deduplicate twice, pack.

Each stage's output is written to shared storage and read back by the next stage, so losing an
executor recomputes at most part of one stage. All stages but the last preserve their input columns.
See each stage's underlying operator for how it handles nulls, empty text and duplicate rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spendmap.llm import jobs, near_duplicates, quality, repeated_passages
from spendmap.llm.scratch import Scratch, scratch_scope
from spendmap.llm.suffix_index import Sampling

# A 50-word passage averages about 300 bytes; a 250-byte minimum also catches those with short words.
PASSAGES = Sampling(min_length=250, depth=32)


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Strip per-source boilerplate lines and drop short, repetitive or heavily stripped documents."""
    return quality.filter_documents(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest ID in each group of exact and near duplicates."""
    return near_duplicates.drop_near_duplicates(docs)


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove the remaining long duplicate passages and drop documents left blank."""
    return repeated_passages.remove_repeated_passages(docs, PASSAGES)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack into 2,048-token sequences, returning each chunk's IDs and position."""
    return jobs.build_packed_pieces(docs)


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("near_dedup", drop_near_duplicates),
    ("suffix_dedup", remove_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``<sf_dir>/documents.parquet``."""
    scratch = Scratch(spark)
    docs = source_docs = jobs.read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        with scratch_scope():
            previous_docs, docs = docs, scratch.store(stage(spark, docs, sf_dir))
        if previous_docs is not source_docs:
            scratch.discard(previous_docs)
    return docs
