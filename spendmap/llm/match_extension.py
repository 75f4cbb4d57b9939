"""Extend seed matches (suffixes with a common prefix) to the exact byte ranges of long matches.

A *piece* is extracted around each seed. It has the ``core`` shared with other suffixes, plus
``left`` and ``right`` flanks covering the substrings that sampled it. Pieces with the same core are
sorted by each flank, and the common prefixes of adjacent pieces identify the repeated substrings.

Most pieces do not need to be shuffled. Exact duplicates are detected by a 128-bit digest and are
repeated in full, and a piece that shares neither half with a different piece has no other matches.
As the corpus grows, fewer duplicates land in the same task and more cores match by chance, so both
cases are filtered out by hash before any text is shuffled.

A skewed core, with too many pieces for one task, is salted into slices, and each of its pieces is
split into narrower ones with longer cores and shorter flanks. This separates pieces that differ
near the core and deduplicates identical ones. Once the flanks are empty, the core is the match.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import partial, reduce
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendmap.llm.batches import lengths_to_offsets, iter_text_chunks, rebatch_by_group
from spendmap.llm.documents import KEY_TYPE
from spendmap.llm.scratch import Scratch
from spendmap.llm.suffix_index import Sampling
from spendmap.operators.joins import Dimension
from spendmap.session import using_settings

# Each split divides the flank length by this factor.
NARROWING_FACTOR = 20

# Slices of a skewed core are smaller than the size limit by this factor, to balance task sizes.
_REFINEMENT_FACTOR = 8

# Maximum number of distinct pieces that a task caches for deduplication.
_DEDUP_CACHE_SIZE = 30_000
_BATCH_ROWS = 4096

# Lets a join on the bucket column plus another key use the existing buckets and avoid a shuffle.
_BUCKET_JOIN_SETTINGS = {"spark.sql.requireAllClusterKeysForCoPartition": "false"}

_PIECE_SCHEMA = (
    f"key {KEY_TYPE}, start bigint, end bigint, core binary, left binary, right binary"
)
_ARROW_TYPES = (
    pa.struct({"doc_id": pa.int64(), "content": pa.int64()}),
    *[pa.int64()] * 2,
    *[pa.binary()] * 3,
)


class Piece(NamedTuple):
    """A document's byte range from ``start`` to ``end``. A null core marks a confirmed repeat."""

    key: dict
    start: int
    end: int
    core: bytes | None = None
    left: bytes | None = None
    right: bytes | None = None


def extend_matches(
    texts: DataFrame,
    matches: DataFrame,
    sampling: Sampling,
    slice_size: int,
    scratch: Scratch,
) -> DataFrame:
    """Return ``key, start, end`` symbol ranges that cover all long matches and may overlap.

    ``texts`` has ``key`` and binary ``text`` columns; ``matches`` has ``key`` and ``place``.
    """
    is_unresolved = F.col("core").isNotNull()
    positions = scratch.store(
        matches.groupBy("key").agg(F.collect_set("place").alias("places"))
    )
    df = texts.select("key", "text").join(positions, "key")
    df = df.mapInArrow(partial(_extract_pieces, sampling=sampling), _PIECE_SCHEMA)
    pieces = scratch.store_bucketed(_with_hashes(df, sampling), "key", shuffle=False)
    flagged = scratch.store(_flag_duplicates(pieces.filter(is_unresolved)))
    resolved_dfs = [pieces.filter(~is_unresolved), flagged.filter("copied")]

    df, n_unresolved = _materialize_candidates(pieces, flagged, scratch)
    reach = sampling.reach
    width = sampling.symbol_bytes
    while n_unresolved:
        grouped = _in_bounded_groups(df.filter(is_unresolved), slice_size)
        df = grouped.mapInArrow(
            partial(_resolve_groups, reach=reach * width, width=width), _PIECE_SCHEMA
        )
        df, n_unresolved = scratch.store_measured(df, F.count("core"))
        resolved_dfs.append(df.filter(~is_unresolved))
        reach //= NARROWING_FACTOR
    symbol_offset_exprs = [
        f"{column} DIV {width} AS {column}" for column in ("`start`", "`end`")
    ]
    return reduce(
        DataFrame.union,
        (part.selectExpr("key", *symbol_offset_exprs) for part in resolved_dfs),
    )


def _with_hashes(pieces: DataFrame, sampling: Sampling) -> DataFrame:
    """Add ``digest``, plus ``left_half`` and ``right_half`` hashes where the flank is long enough.

    A half is the core plus half the reach on one side. Every candidate substring of a piece
    contains at least one half.
    """
    half_bytes = (sampling.reach + 1) // 2 * sampling.symbol_bytes
    left_hash = F.xxhash64(F.substring("left", -half_bytes, half_bytes), "core")
    right_hash = F.xxhash64("core", F.substring("right", 1, half_bytes))
    return pieces.withColumns(
        {
            "digest": F.unhex(F.md5(F.concat("left", "core", "right"))),
            "left_half": F.when(F.octet_length("left") >= half_bytes, left_hash),
            "right_half": F.when(F.octet_length("right") >= half_bytes, right_hash),
        }
    )


def _flag_duplicates(pieces: DataFrame) -> DataFrame:
    """Flag exact duplicates as ``copied``, keeping the half hashes on only one piece per digest.

    Each task has already deduplicated its own pieces, so window partitions stay small even for
    very frequent pieces.
    """
    digest_window = Window.partitionBy("digest").orderBy("start")
    is_first, is_last = (
        offset_fn("start").over(digest_window).isNull() for offset_fn in (F.lag, F.lead)
    )
    pieces = pieces.withColumns({"is_first": is_first, "copied": ~(is_first & is_last)})
    half_hashes = (
        F.when(pieces.is_first, pieces[name]).alias(name)
        for name in ("left_half", "right_half")
    )
    return pieces.select("key", "start", "end", "copied", *half_hashes)


def _materialize_candidates(
    pieces: DataFrame, flagged: DataFrame, scratch: Scratch
) -> tuple[DataFrame, int]:
    """Materialize and count distinct pieces that share a half hash, unless all are ``copied``."""
    half_hash = F.explode(F.array("left_half", "right_half")).alias("half")
    half_hashes = flagged.select("key", "start", "copied", half_hash).filter(
        F.col("half").isNotNull()
    )
    is_unresolved = (F.count("*") > 1) & ~F.bool_and("copied")
    # Materialize first: Spark only splits skewed join keys if no aggregate shares the join's stage.
    shared_hashes = scratch.store(
        half_hashes.groupBy("half").agg(is_unresolved.alias("open")).filter("open")
    )
    candidate_keys = half_hashes.join(
        shared_hashes.hint("merge"), "half", "semi"
    ).select("key", "start")
    candidate_keys = scratch.store_bucketed(candidate_keys, "key")
    candidates = pieces.join(
        candidate_keys.hint("shuffle_hash"), ["key", "start"], "semi"
    )
    with using_settings(pieces.sparkSession, _BUCKET_JOIN_SETTINGS):
        return scratch.store_measured(candidates.select(*Piece._fields), F.count("*"))


def _in_bounded_groups(pieces: DataFrame, slice_size: int) -> DataFrame:
    """Partition and sort by ``group``, a core hash that is salted for skewed (``crowded``) cores."""
    skewed_cores = pieces.groupBy("core").count().filter(F.col("count") > slice_size)
    n_slices = F.ceil(_REFINEMENT_FACTOR * F.col("count") / slice_size).alias("slices")
    pieces = Dimension.of(skewed_cores.select("core", n_slices), "core").attach(pieces)
    group_key = F.xxhash64("core", F.pmod(F.xxhash64("key", "start"), "slices"))
    pieces = pieces.withColumns(
        {"group": group_key, "crowded": F.col("slices").isNotNull()}
    )
    return pieces.drop("slices").repartition("group").sortWithinPartitions("group")


def _extract_pieces(
    batches: Iterator[pa.RecordBatch], sampling: Sampling
) -> Iterator[pa.RecordBatch]:
    width = sampling.symbol_bytes

    def iter_pieces() -> Iterator[Piece]:
        for chunk in iter_text_chunks(batches):
            symbols, text_offsets = sampling.symbols(chunk["text"])
            fields = chunk["places"].flatten().flatten()
            positions = list(
                zip(
                    *((field.to_numpy() * np.int64(width)).tolist() for field in fields)
                )
            )
            position_offsets = lengths_to_offsets(
                chunk["places"].value_lengths().to_numpy()
            )
            for i, key in enumerate(chunk["key"].to_pylist()):
                text = symbols[text_offsets[i] : text_offsets[i + 1]].tobytes()
                for core_start, start, end in sorted(
                    positions[position_offsets[i] : position_offsets[i + 1]]
                ):
                    core_end = core_start + sampling.depth * width
                    parts = (
                        text[core_start:core_end],
                        text[start:core_start],
                        text[core_end:end],
                    )
                    yield Piece(key, start, end, *parts)

    return _to_batches(_deduplicate_pieces(iter_pieces()))


def _resolve_groups(
    batches: Iterator[pa.RecordBatch], reach: int, width: int
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_group(batches, "group"):
        yield from _to_batches(
            _find_repeated_ranges(
                batch.filter(pc.invert(batch["crowded"])), reach, width
            )
        )
        skewed_rows = batch.filter(batch["crowded"]).select(Piece._fields).to_pylist()
        split_pieces = (
            part
            for row in skewed_rows
            for part in _split_piece(Piece(**row), reach, width)
        )
        yield from _to_batches(_deduplicate_pieces(split_pieces))


def _find_repeated_ranges(
    pieces: pa.RecordBatch, reach: int, width: int
) -> Iterator[Piece]:
    """Yield each piece's range of substrings that also occur in another piece with the same core.

    Substrings are aligned to symbol boundaries, and each symbol is ``width`` bytes.
    """
    if not len(pieces):
        return
    core_ids = pieces["core"].dictionary_encode().indices.to_numpy()
    left_flanks = [left[::-1] for left in pieces["left"].to_pylist()]
    right_flanks = pieces["right"].to_pylist()
    label_left = _make_class_labeler(core_ids, left_flanks, reach)
    label_right = _make_class_labeler(core_ids, right_flanks, reach)
    left_lengths, right_lengths = (
        np.array([len(flank) for flank in side]) for side in (left_flanks, right_flanks)
    )
    matched_left = np.full(len(pieces), -1)
    matched_right = np.full(len(pieces), -1)
    for left_bytes in range(0, reach + 1, width):
        right_bytes = reach - left_bytes
        eligible_idx = np.flatnonzero(
            (left_lengths >= left_bytes) & (right_lengths >= right_bytes)
        )
        substring_ids = (
            label_left(left_bytes)[eligible_idx] * len(pieces)
            + label_right(right_bytes)[eligible_idx]
        )
        _, inverse, counts = np.unique(
            substring_ids, return_inverse=True, return_counts=True
        )
        repeated_idx = eligible_idx[counts[inverse] > 1]
        matched_left[repeated_idx] = left_bytes
        matched_right[repeated_idx] = np.maximum(
            matched_right[repeated_idx], right_bytes
        )

    matched_idx = np.flatnonzero(matched_left >= 0)
    starts = (pieces["start"].to_numpy() + left_lengths - matched_left)[matched_idx]
    ends = (pieces["end"].to_numpy() - right_lengths + matched_right)[matched_idx]
    yield from map(
        Piece,
        pieces["key"].take(matched_idx).to_pylist(),
        starts.tolist(),
        ends.tolist(),
    )


def _make_class_labeler(
    core_ids: np.ndarray, flanks: list[bytes], reach: int
) -> Callable[[int], np.ndarray]:
    """Return a function that labels pieces by their core and first ``length`` flank bytes."""
    padded = np.array(flanks, f"S{reach + 1}")
    order = np.lexsort((padded, core_ids))
    sorted_bytes = padded[order].view(np.uint8).reshape(len(flanks), -1)
    mismatches = sorted_bytes[1:] != sorted_bytes[:-1]
    mismatches[:, -1] = True
    lcp_lengths = np.where(np.diff(core_ids[order]) == 0, mismatches.argmax(axis=1), -1)
    lcp_lengths, rank = np.concatenate([[reach], lcp_lengths]), np.argsort(order)
    return lambda length: np.cumsum(lcp_lengths < length)[rank]


def _split_piece(piece: Piece, reach: int, width: int) -> Iterator[Piece]:
    """Split a piece into narrower pieces that together cover the same candidate substrings."""
    if not reach:
        yield Piece(*piece[:3])
        return
    new_reach = reach // width // NARROWING_FACTOR * width
    for offset in range(0, reach + 1, new_reach + width):
        left_bytes = min(offset, reach - new_reach)
        core_start = len(piece.left) - left_bytes
        right_bytes = reach - new_reach - left_bytes
        left = piece.left[max(core_start - new_reach, 0) : core_start]
        right = piece.right[right_bytes : right_bytes + new_reach]
        if (
            core_start >= 0
            and right_bytes <= len(piece.right)
            and len(left) + len(right) >= new_reach
        ):
            core = xxhash.xxh3_128_digest(
                piece.left[core_start:] + piece.core + piece.right[:right_bytes],
                seed=left_bytes,
            )
            end = piece.end - len(piece.right) + right_bytes + len(right)
            yield Piece(
                piece.key, piece.start + core_start - len(left), end, core, left, right
            )


def _deduplicate_pieces(pieces: Iterable[Piece]) -> Iterator[Piece]:
    """Emit duplicates as confirmed repeats, keeping only the first occurrence for more matching."""
    first_seen: dict[tuple, Piece | None] = {}
    for piece in pieces:
        content = piece[3:]
        if piece.core is None or content not in first_seen:
            if len(first_seen) == _DEDUP_CACHE_SIZE:
                first_seen.clear()
            first_seen[content] = piece
            yield piece
            continue
        if first := first_seen[content]:
            first_seen[content] = None
            yield Piece(*first[:3])
        yield Piece(*piece[:3])


def _merge_overlapping_ranges(pieces: Iterable[Piece]) -> Iterator[Piece]:
    """Merge consecutive repeated ranges that overlap or are adjacent."""
    pending = None
    for piece in pieces:
        if piece.core is not None:
            yield piece
        elif (
            pending
            and pending.key == piece.key
            and pending.start <= piece.start <= pending.end
        ):
            pending = Piece(pending.key, pending.start, max(pending.end, piece.end))
        else:
            if pending:
                yield pending
            pending = piece
    if pending:
        yield pending


def _to_batches(pieces: Iterable[Piece]) -> Iterator[pa.RecordBatch]:
    pieces = _merge_overlapping_ranges(pieces)
    while rows := list(islice(pieces, _BATCH_ROWS)):
        yield pa.record_batch(
            list(map(pa.array, zip(*rows), _ARROW_TYPES)), list(Piece._fields)
        )
