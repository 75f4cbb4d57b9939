"""Exact substring deduplication: remove every passage that occurs more than once in a corpus.

A byte is removed if it is covered by a substring of ``min_length`` UTF-8 bytes that also occurs
elsewhere, in the same document or another. All occurrences are removed, including overlapping
ones, and matching is done against the original input. Matches never cross document boundaries.
``suffix_index`` finds the matches and ``match_extension`` computes their lengths.
``count_repeated_words`` applies the same rule to word sequences.

Every row is a separate document, so duplicate rows match each other and all copies are stripped.
A null text is treated as empty, and ``doc_id`` may be null or duplicated.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendmap.llm.documents import document_key, nest_rows, unnest_rows
from spendmap.llm.expressions import let
from spendmap.llm.match_extension import extend_matches
from spendmap.llm.scratch import Scratch
from spendmap.llm.suffix_index import (
    Sampling,
    SuffixIndex,
    WordSampling,
    build_sorted_runs,
)
from spendmap.sources.files import unique_name

# The range of UTF-8 continuation bytes, and the maximum number of bytes per character.
_UTF8_CONTINUATION_RANGE = b"\x80", b"\xbf"
_MAX_UTF8_CHAR_BYTES = 4


def materialize_texts(documents: DataFrame) -> DataFrame:
    """Materialize documents as ``key``, the original ``row`` and its ``text`` as bytes.

    Later steps join to the texts twice. Bucketing by key means the texts are shuffled only here.
    """
    keyed_df = Scratch(documents.sparkSession).store_bucketed(
        nest_rows(documents, document_key()), "key"
    )
    return keyed_df.withColumn("text", F.coalesce("row.text", F.lit("")).cast("binary"))


def find_repeated_spans(
    texts: DataFrame,
    sampling: Sampling = Sampling(),
    batches: int = 4,
    slice_size: int = 512,
) -> DataFrame:
    """Return ``key`` and ``spans`` (maximal repeated byte ranges) for each document with repeats.

    Input partitions are indexed in up to ``batches`` batches. At most about ``slice_size`` matches
    are compared with each other. Neither parameter affects the result. With a ``WordSampling``,
    ranges are measured in words.
    """
    spark = texts.sparkSession
    scratch = Scratch(spark)
    runs = build_sorted_runs(texts, sampling).withColumn(
        "batch", F.spark_partition_id() % batches
    )
    runs, last_batch = scratch.store_measured(runs, F.max("batch"))
    index = SuffixIndex(spark, f"suffixes_{unique_name()}", scratch.root)
    try:
        matches = [
            index.add(runs.filter(F.col("batch") == n), scratch)
            for n in range(last_batch + 1)
        ]
    finally:
        index.drop()
    scratch.discard(runs)
    spans = matches_to_spans(
        texts, reduce(DataFrame.union, matches), sampling, slice_size
    )
    scratch.discard(*matches)
    return spans


def matches_to_spans(
    texts: DataFrame, matches: DataFrame, sampling: Sampling, slice_size: int = 512
) -> DataFrame:
    """Extend and merge all ``matches`` from a ``SuffixIndex``, as in ``find_repeated_spans``."""
    scratch = Scratch(texts.sparkSession)
    intervals = extend_matches(texts, matches, sampling, slice_size, scratch).distinct()

    window = Window.partitionBy("key").orderBy("start", "end")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    intervals = intervals.withColumn("after_gap", F.col("start") > prev_max_end)
    spans = scratch.store(
        intervals.withColumn("span", F.count_if("after_gap").over(window))
        .groupBy("key", "span")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .groupBy("key")
        .agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans"))
    )
    scratch.keep_only(spans)
    return spans


def count_repeated_words(
    texts: DataFrame, sampling: WordSampling = WordSampling()
) -> DataFrame:
    """Return ``key`` and ``n_repeated_words`` for each document with a long repeated word sequence.

    This detects passages of short words that fall below a byte threshold. The index is never
    updated afterwards, so the corpus is indexed in a single batch.
    """
    spans = find_repeated_spans(texts, sampling, batches=1)
    total = F.aggregate(
        "spans",
        F.lit(0).cast("bigint"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    return spans.select("key", total.alias("n_repeated_words"))


def remove_spans(texts: DataFrame, spans: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, ``spans``, ``kept`` (remaining bytes) and ``key`` per row."""
    remaining_text = _concat_gaps(_slice_bytes)
    return texts.join(spans, "key", "left").select(
        "key.doc_id",
        F.octet_length("text").cast("bigint").alias("n_bytes"),
        F.coalesce("spans", F.array()).alias("spans"),
        F.coalesce(remaining_text.cast("binary"), "text").alias("kept"),
        "key",
    )


def remove_repeated_passages(
    documents: DataFrame, sampling: Sampling = Sampling()
) -> DataFrame:
    """Remove repeated passages from the documents, preserving all columns.

    Characters split by a span boundary are dropped, as are documents left blank by the removal.
    """
    if isinstance(sampling, WordSampling):
        raise ValueError("Passages are cut by their length in bytes, not in words.")
    texts = materialize_texts(documents)
    df = texts.join(find_repeated_spans(texts, sampling), "key", "left")
    df = df.withColumn("kept", _concat_gaps(_slice_at_char_boundaries))
    return unnest_rows(
        df.filter(F.col("spans").isNull() | F.col("kept").rlike(r"\S")), F.col("kept")
    )


def _concat_gaps(slice_fn: Callable[[Column, Column, Column], Column]) -> Column:
    """Concatenate the text outside ``spans``, extracted by ``slice_fn``; null if there are no spans.

    ``array_join`` only accepts strings, but Spark strings preserve arbitrary bytes.
    """

    def join_gaps(text: Column) -> Column:
        starts = F.array_prepend("spans.end", F.lit(0).cast("bigint"))
        ends = F.array_append("spans.start", F.octet_length(text).cast("bigint"))
        gaps = F.zip_with(
            starts, ends, lambda start, end: slice_fn(text, start, end).cast("string")
        )
        return F.array_join(gaps, "")

    return F.when(F.col("spans").isNotNull(), let(F.col("text"), join_gaps))


def _slice_bytes(text: Column, start: Column, end: Column) -> Column:
    return F.substr(text, (start + 1).cast("int"), (end - start).cast("int"))


def _slice_at_char_boundaries(text: Column, start: Column, end: Column) -> Column:
    def find_boundary(offset: Column, step: int) -> Column:
        """Return the nearest UTF-8 character boundary in the direction of ``step``."""
        candidates = [
            offset + step * distance for distance in range(_MAX_UTF8_CHAR_BYTES)
        ]
        boundaries = [
            F.when(
                ~_slice_bytes(text, pos, pos + 1).between(*_UTF8_CONTINUATION_RANGE),
                pos,
            )
            for pos in candidates
        ]
        return F.coalesce(*boundaries, offset)

    return _slice_bytes(text, find_boundary(start, 1), find_boundary(end, -1))
