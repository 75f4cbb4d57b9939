"""Quality filtering: remove per-host boilerplate lines and reject low-quality documents.

Menus, notices and signatures recur on many pages of one host. Lines are normalised and hashed,
distinct documents are counted per host and line, and lines above the thresholds are removed. A
document is rejected if too little text remains, or if it was too short or repetitive to begin with.

Texts are scanned once into compact profiles. Counting shuffles only hashes and aggregates
map-side, so neither a large host nor a line that appears in every document causes skew.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendmap.llm.batches import (
    EncodedWords,
    count_occurrences,
    lengths_to_offsets,
    concat_ranges,
    iter_text_chunks,
)
from spendmap.llm.documents import document_key, nest_rows, unnest_rows, text_or_empty
from spendmap.llm.expressions import let
from spendmap.llm.scratch import Scratch
from spendmap.operators.joins import Dimension

# Characters that indicate leftover markup or spam.
SYMBOLS = b"#*$%&|<>"

STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for boilerplate detection and document filtering.

    A line is boilerplate on a host if it appears in more than ``max_line_documents`` of the host's
    documents, or in at least ``min_line_documents`` that make up more than ``max_line_share`` of
    them. A document needs ``min_words`` words, before and after boilerplate removal, and must
    retain ``min_share_left`` of its words. At most ``max_repeat_percent`` of its words may be
    covered by n-grams of ``repeat_width`` words that repeat within the document.
    """

    max_line_documents: int = 10
    min_line_documents: int = 3
    max_line_share: float = 0.3
    min_words: int = 20
    min_share_left: float = 0.2
    repeat_width: int = 8
    max_repeat_percent: int = 30


def evaluate_documents(
    documents: DataFrame, host_col: str = "source", rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return a quality verdict per row, using only ``doc_id``, ``text`` and ``host_col``.

    The output columns are ``doc_id``, ``n_words`` (split on ASCII whitespace), ``word_chars``
    (code points in those words), ``n_symbols``, ``n_dup_lines`` (non-blank lines that duplicate an
    earlier line), ``n_repeat_words``, ``base_failed`` (too short or repetitive), ``kept`` and
    ``n_removed_lines``.

    A null text is treated as empty and so rejected. A null host is treated like any other host.
    Duplicate texts count as one document regardless of id; deduplication decides which to keep.
    """
    verdicts = _compute_verdicts(
        documents, host_col, rules, Scratch(documents.sparkSession)
    )
    n_removed = F.coalesce(F.array_size("removed"), F.lit(0)).cast("bigint")
    return verdicts.select(
        "key.doc_id",
        *STATISTICS,
        "base_failed",
        "kept",
        n_removed.alias("n_removed_lines"),
    )


def filter_documents(
    documents: DataFrame, host_col: str = "source", rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that pass ``evaluate_documents``, with all columns and no boilerplate."""
    scratch = Scratch(documents.sparkSession)
    verdicts = _compute_verdicts(documents, host_col, rules, scratch).filter("kept")
    accepted_df = scratch.store(verdicts.select("key", "removed").distinct())
    df = nest_rows(documents, document_key(F.col(host_col))).join(accepted_df, "key")
    cleaned = let(
        F.split("row.text", "\n"), lambda lines: _remove_lines(lines, F.col("removed"))
    )
    df = df.withColumn("cleaned", F.when(F.col("removed").isNotNull(), cleaned))
    return unnest_rows(df, F.col("cleaned"))


def normalise_line(line: Column) -> Column:
    """Lowercase a line and collapse non-letters to spaces, to ignore dates, counters and spacing."""
    return F.trim(F.regexp_replace(F.lower(line), r"[^\p{L}\p{M}]+", " "))


def _compute_verdicts(
    documents: DataFrame, host_col: str, rules: QualityRules, scratch: Scratch
) -> DataFrame:
    profiles = scratch.store(_profile_documents(documents, host_col, rules))
    lines = profiles.select("key", "host", F.inline("lines")).filter(
        F.col("line_words") > 0
    )
    boilerplate = Dimension.of(
        _find_boilerplate_lines(profiles, lines, rules), "host", "line_hash"
    )
    removed_lines = (
        boilerplate.attach(lines, "inner")
        .groupBy("key")
        .agg(
            F.sort_array(F.collect_set(F.struct("line_no", "line_words"))).alias("lost")
        )
    )

    def count_words(lines_col: str) -> Column:
        return F.aggregate(f"{lines_col}.line_words", F.lit(0), lambda acc, n: acc + n)

    n_remaining = count_words("lines") - count_words("lost")
    too_few_remaining = (n_remaining < rules.min_words) | (
        n_remaining < rules.min_share_left * count_words("lines")
    )
    n_words = F.col("n_words")
    n_repeat_words = F.col("n_repeat_words")
    base_failed = (n_words < rules.min_words) | (
        100 * n_repeat_words > rules.max_repeat_percent * n_words
    )
    return profiles.join(scratch.store(removed_lines), "key", "left").select(
        "key",
        *STATISTICS,
        base_failed.alias("base_failed"),
        (~base_failed & (F.col("lost").isNull() | ~too_few_remaining)).alias("kept"),
        F.col("lost.line_no").alias("removed"),
    )


def _find_boilerplate_lines(
    profiles: DataFrame, lines: DataFrame, rules: QualityRules
) -> DataFrame:
    """Return the ``host`` and ``line_hash`` of lines above the document frequency thresholds."""
    n_distinct_texts = F.count_distinct("key.content")
    host_counts = Dimension.of(
        profiles.groupBy("host").agg(n_distinct_texts.alias("on_host")), "host"
    )
    line_counts = lines.groupBy("host", "line_hash").agg(
        n_distinct_texts.alias("with_line")
    )
    doc_frequency = F.col("with_line")
    exceeds_max = doc_frequency > rules.max_line_documents
    candidates = line_counts.filter(
        exceeds_max | (doc_frequency >= rules.min_line_documents)
    )
    return (
        host_counts.attach(candidates, "inner", costly=True)
        .filter(exceeds_max | (doc_frequency > rules.max_line_share * F.col("on_host")))
        .select("host", "line_hash")
    )


def _profile_documents(
    documents: DataFrame, host_col: str, rules: QualityRules
) -> DataFrame:
    """Compute the per-document line hashes and text statistics that the rules need."""

    def profile_line(line: Column, line_no: Column) -> Column:
        n_spaces = F.octet_length(line) - F.octet_length(F.replace(line, F.lit(" ")))
        return F.struct(
            line_no.alias("line_no"),
            F.xxhash64(line).alias("line_hash"),
            F.when(line == "", 0).otherwise(n_spaces + 1).alias("line_words"),
        )

    df = documents.select(
        document_key(F.col(host_col)),
        F.xxhash64(host_col).alias("host"),
        F.transform(
            F.transform(F.split(text_or_empty(), "\n"), normalise_line), profile_line
        ).alias("lines"),
        text_or_empty().alias("text"),
    )
    statistics_ddl = ", ".join(f"{name} bigint" for name in STATISTICS)
    schema = f"{df.drop('text').schema.toDDL()}, {statistics_ddl}"
    return df.mapInArrow(
        partial(_compute_text_statistics, width=rules.repeat_width), schema
    )


def _compute_text_statistics(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    """Replace the ``text`` column with the ``STATISTICS`` columns."""
    for chunk in iter_text_chunks(batches):
        words = EncodedWords.of(chunk["text"])
        texts = chunk["text"].cast(pa.large_binary()).to_pylist()
        non_blank_lines = (
            [line for line in text.split(b"\n") if line.strip()] for text in texts
        )
        statistics = [
            words.counts,
            words.sum_per_text(
                pc.utf8_length(words.vocabulary).to_numpy()[words.codes]
            ),
            [len(text) - len(text.translate(None, SYMBOLS)) for text in texts],
            [len(lines) - len(set(lines)) for lines in non_blank_lines],
            words.sum_per_text(_repeated_ngram_mask(words, width)),
        ]
        chunk = chunk.drop_columns("text")
        for name, values in zip(STATISTICS, statistics):
            chunk = chunk.append_column(name, pa.array(values, pa.int64()))
        yield chunk


def _repeated_ngram_mask(words: EncodedWords, width: int) -> np.ndarray:
    ngrams, counts = words.shingles(width)
    starts = concat_ranges(lengths_to_offsets(words.counts)[:-1], counts)[
        count_occurrences(ngrams, counts)[1] > 1
    ]
    mask = np.zeros(len(words.codes), bool)
    for offset in range(width):
        mask[starts + offset] = True
    return mask


def _remove_lines(lines: Column, removed_indices: Column) -> Column:
    remaining_indices = F.array_except(
        F.sequence(F.lit(0), F.size(lines) - 1), removed_indices
    )
    return F.array_join(
        F.transform(remaining_indices, lambda index: lines[index]), "\n"
    )
