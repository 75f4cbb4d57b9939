"""Pack tokenized documents into as few training sequences as possible, without truncation.

Only documents longer than a sequence are split. The piece lengths, without their tokens, are
hash-partitioned into groups of bounded size, so each group reflects the corpus's length
distribution. Each task packs one group with ``swap_search``, wasting about one sequence per group.
Tokens are shuffled once, when the placements are joined back, or not at all if the caller packs
the pieces without them.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendmap.llm.batches import lengths_to_offsets, concat_ranges, iter_text_chunks
from spendmap.llm.documents import nest_rows, select_valid_utf8_texts
from spendmap.llm.scratch import Scratch
from spendmap.llm.swap_search import SwapSearch, best_fit_decreasing
from spendmap.llm.tokenization import TextEncoder


def pack_documents(
    documents: DataFrame,
    tokenizer_path: str,
    capacity: int = 2048,
    end_id: int = 0,
    group_size: int = 20_000,
) -> DataFrame:
    """Tokenize ``doc_id, text`` rows, append ``end_id`` to each, and pack them into sequences.

    Returns one row per piece: ``doc_id``, ``piece`` (zero-based), ``start`` (token offset in the
    document), ``length``, ``ids`` (little-endian uint32), ``sequence_id`` and ``offset``
    (contiguous from 0). Sequence ids are not consecutive and do not depend on input partitioning.

    A null or empty text yields only ``end_id``. Every row is packed, including those with null or
    duplicate ids. Other columns are ignored.
    """
    pieces = split_documents(documents, tokenizer_path, capacity, end_id)
    return pack_pieces(pieces, capacity, group_size)


def split_documents(
    documents: DataFrame, tokenizer_path: str, capacity: int = 2048, end_id: int = 0
) -> DataFrame:
    """Tokenize and split documents into the pieces for ``pack_documents``, without a shuffle."""
    if capacity < 1:
        raise ValueError("The capacity must be positive.")
    encoder = TextEncoder(documents.sparkSession, tokenizer_path)
    return select_valid_utf8_texts(documents).mapInArrow(
        partial(_tokenize_and_split, encoder=encoder, capacity=capacity, end_id=end_id),
        "doc_id bigint, piece int, start bigint, length bigint, ids binary",
    )


def pack_pieces(
    pieces: DataFrame, capacity: int = 2048, group_size: int = 20_000
) -> DataFrame:
    """Assign a new ``sequence_id`` and ``offset`` to each ``doc_id, piece, length`` row.

    Other columns pass through, and duplicate rows are packed individually. The job fails if a
    length is null or outside the range 1 to ``capacity``.
    """
    if min(capacity, group_size) < 1:
        raise ValueError("The capacity and the group size must be positive.")
    keyed_df = nest_rows(
        pieces.drop("sequence_id", "offset"), F.monotonically_increasing_id()
    )
    keyed_df, n_rows = Scratch(pieces.sparkSession).store_measured(
        keyed_df, F.count("*")
    )
    group_id = F.pmod(
        F.xxhash64("doc_id", "piece", "length"), F.lit(n_rows // group_size + 1)
    )
    placements = (
        keyed_df.select("row.doc_id", "row.piece", "row.length", "key")
        .withColumn("group", group_id)
        .groupBy("group")
        .applyInArrow(
            lambda group: _assign_sequences(group, capacity),
            "key bigint, sequence_id bigint, offset bigint",
        )
    )
    return keyed_df.join(placements, "key").select("row.*", "sequence_id", "offset")


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Concatenate ``ids`` per ``sequence_id``, with ``doc_ids`` and ``lengths`` for attention masks."""
    sorted_parts = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    )
    return (
        pieces.groupBy("sequence_id")
        .agg(sorted_parts.alias("parts"))
        .select(
            "sequence_id",
            F.aggregate(
                "parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
            F.col("parts.doc_id").alias("doc_ids"),
            F.col("parts.length").alias("lengths"),
        )
    )


def _tokenize_and_split(
    batches: Iterator[pa.RecordBatch], encoder: TextEncoder, capacity: int, end_id: int
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_text_chunks(batches):
        token_ids, n_tokens = encoder.encode(chunk["text"])
        token_ids, n_tokens = (
            np.insert(token_ids, np.cumsum(n_tokens), end_id),
            n_tokens + 1,
        )
        n_pieces = -(-n_tokens // capacity)
        doc_indices = np.repeat(np.arange(len(chunk)), n_pieces)
        piece_indices = concat_ranges(np.zeros_like(n_pieces), n_pieces)
        lengths = np.minimum(n_tokens[doc_indices] - piece_indices * capacity, capacity)
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"].take(doc_indices),
                "piece": piece_indices.astype(np.int32),
                "start": piece_indices * capacity,
                "length": lengths,
                "ids": [
                    piece.tobytes()
                    for piece in np.split(token_ids, lengths_to_offsets(lengths)[1:-1])
                ],
            }
        )


def _assign_sequences(pieces: pa.Table, capacity: int) -> pa.Table:
    pieces = pieces.sort_by(
        [(name, "ascending") for name in ("doc_id", "piece", "key")]
    )
    lengths = pieces["length"].to_pylist()
    if not all(length and 0 < length <= capacity for length in lengths):
        raise ValueError(f"Every piece must have 1 to {capacity} tokens.")
    bins = SwapSearch(best_fit_decreasing(lengths, capacity), lengths, capacity).run()
    order = np.concatenate(bins)
    counts = np.array([len(items) for items in bins])
    offsets = lengths_to_offsets(np.array(lengths)[order])[:-1]
    sequence_ids = (pieces["group"][0].as_py() << 32) + np.arange(len(bins))
    return pa.table(
        {
            "key": pieces["key"].take(order),
            "sequence_id": np.repeat(sequence_ids, counts),
            "offset": offsets
            - np.repeat(offsets[lengths_to_offsets(counts)[:-1]], counts),
        }
    )
