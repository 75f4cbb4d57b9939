"""Incremental corpus index backed by a logarithmic number of suffix arrays.

Each batch gets its own suffix array, which is merge-joined against the existing levels. Levels with
the same batch count are then compacted, like carries in a binary counter (Bentley and Saxe, 1980).
After n batches, both the level count and the rewrites per suffix are at most log2(n) + 1.

The arrays are sparse (Grabowski and Raniszewski, "Sampling the suffix array with minimizers",
2015). Each window of ``min_length`` bytes samples one suffix, based only on the window's content,
whose first ``depth`` bytes lie inside the window. Identical windows therefore index suffixes with
the same prefix, so no long match is missed. Suffixes are sorted by that prefix only, and duplicates
are collapsed into one entry with a count, so frequently repeated passages take little space.

Each level is a bucketed, sorted table. Scans and merges run as bucketed sort-merge joins and need
no shuffle.

With ``WordSampling``, texts are indexed by word instead of by byte.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from typing import ClassVar, NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spendmap.llm.batches import (
    GOLDEN_GAMMA,
    mix64,
    lengths_to_offsets,
    iter_text_chunks,
)
from spendmap.llm.documents import KEY_TYPE
from spendmap.llm.scratch import WRITE_SETTINGS, Scratch, get_shuffle_partitions
from spendmap.session import using_settings
from spendmap.sources.files import Files

_SCAN_SETTINGS = WRITE_SETTINGS | {
    "spark.sql.legacy.bucketedTableScan.outputOrdering": "true"
}

# Each task sorts suffixes for this much text at a time, and samples them in cache-sized blocks.
_RUN_BYTES = 8 << 20
_BLOCK_BYTES = 32 << 10
_WORD_BLOCK_BYTES = 64 << 10

_GRAM_BYTES = 8
_POSITION_MASK = np.uint64(0xFFFFFFFF)
_LOW_PRIORITY_BIT = np.uint64(1 << 63)


@dataclass(frozen=True)
class Sampling:
    """Suffix sampling settings: the minimum match length and the sort depth, in bytes."""

    min_length: int = 400
    depth: int = 48

    symbol_bytes: ClassVar[int] = 1

    def __post_init__(self) -> None:
        if not _GRAM_BYTES <= self.depth <= self.min_length:
            raise ValueError(
                f"The depth must lie between {_GRAM_BYTES} and the match length."
            )

    @property
    def reach(self) -> int:
        """Maximum distance a minimum-length match can extend on either side of a sorted prefix."""
        return self.min_length - self.depth

    def symbols(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated symbols of the binary texts and each text's offset."""
        texts = texts.to_pylist()
        offsets = lengths_to_offsets(np.array([len(text) for text in texts]))
        return np.frombuffer(b"".join(texts), np.uint8), offsets

    def sort_keys(self, prefixes: np.ndarray) -> np.ndarray:
        """Return the binary sort key for each row of ``depth`` symbols."""
        return prefixes.view(f"V{self.depth}").ravel()


@dataclass(frozen=True)
class WordSampling(Sampling):
    """``Sampling`` with lengths and positions measured in whitespace-delimited words.

    Words are compared by their 64-bit hashes.
    """

    min_length: int = 51
    depth: int = 8

    symbol_bytes: ClassVar[int] = 8

    def symbols(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return word hashes and text offsets. Splits on bytes, so invalid UTF-8 is allowed."""
        blocks = iter_text_chunks([pa.record_batch({"text": texts})], _WORD_BLOCK_BYTES)
        hashes, counts = zip(
            *(_hash_words(block["text"].to_pylist()) for block in blocks)
        )
        return np.concatenate(hashes), lengths_to_offsets(np.concatenate(counts))

    def sort_keys(self, prefixes: np.ndarray) -> np.ndarray:
        """Hash each row to keep the index small. Match extension compares the actual symbols."""
        return reduce(lambda acc, word: mix64(acc) ^ word, prefixes.T).view("V8")


class Level(NamedTuple):
    """A suffix array covering ``batches`` consecutive batches, starting at batch ``first``."""

    first: int
    batches: int


def build_sorted_runs(texts_df: DataFrame, sampling: Sampling) -> DataFrame:
    """Sample suffixes of each ``key``'s binary ``text`` into sorted runs, without a shuffle.

    Returns the columns ``prefix``, ``key``, ``place`` and ``count``. The ``place`` struct holds the
    suffix's ``position`` and the ``start`` and ``end`` of the windows that sampled it. For adjacent
    rows with the same prefix, ``count`` is the group size on the first row and 0 on the rest.
    """
    place_type = "struct<position:int,start:int,end:int>"
    schema = f"prefix binary, key {KEY_TYPE}, place {place_type}, count bigint"
    sort_partition = partial(_sort_suffixes, sampling=sampling)
    return texts_df.select("key", "text").mapInArrow(sort_partition, schema)


class SuffixIndex:
    """Suffix index with levels stored under ``folder`` as tables ``<name>_<first>_<batches>``.

    Reusing a name resumes from the levels in the catalog. All batches must use the same
    ``Sampling``. An interruption between merges loses no data, because a merged level is fully
    written before its inputs are dropped.
    """

    def __init__(
        self, spark: SparkSession, name: str, folder: str, buckets: int | None = None
    ) -> None:
        if not name.isidentifier():
            raise ValueError(f"{name!r} is no plain table name.")
        self._spark = spark
        self._name = name.lower()
        self._folder = folder
        self._buckets = buckets or get_shuffle_partitions(spark)
        self._files = Files(spark, folder)
        self._own_folders: dict[Level, str] = {}
        self.levels = self._stored_levels()

    def add(self, runs_df: DataFrame, scratch: Scratch) -> DataFrame:
        """Index one batch from ``build_sorted_runs`` and return each match's ``key`` and ``place``.

        Matches are new or existing suffixes that share a prefix with another for the first time.
        Previously matched suffixes may be returned again.
        """
        new_level = Level(sum(level.batches for level in self.levels), 1)
        with using_settings(self._spark, _SCAN_SETTINGS):
            self._write(new_level, self._suffix_array(runs_df))
            match_dfs = [
                runs_df.filter(F.col("count") != 1),
                self._spark.table(self._table(new_level)).filter("newly_matched"),
                *(self.merge_scan(new_level, level) for level in self.levels),
            ]
            location_dfs = (df.select("key", "place") for df in match_dfs)
            matches_df = scratch.store(reduce(DataFrame.union, location_dfs))
            self.levels.append(new_level)
            while (
                len(self.levels) > 1
                and self.levels[-2].batches <= self.levels[-1].batches
            ):
                self.levels[-2:] = [self._merge(*self.levels[-2:])]
        return matches_df

    def merge_scan(self, new: Level, old: Level) -> DataFrame:
        """Return suffixes that are unique within their level and have a match in the other."""
        joined_df = (
            self._entries(new, "new")
            .hint("merge")
            .join(self._entries(old, "old"), "prefix")
        )
        return joined_df.select(F.inline(F.array("new", "old"))).filter(
            F.col("count") == 1
        )

    def drop(self) -> None:
        """Drop all level tables and delete the files written by this instance."""
        while self.levels:
            self._drop(self.levels.pop())

    def _suffix_array(self, runs_df: DataFrame) -> DataFrame:
        """Merge the sorted runs. Each run shuffles only one row per prefix, even for hot keys."""
        prefix_window = Window.partitionBy("prefix").orderBy("place.position", "key")
        total = F.sum("count").over(
            prefix_window.rowsBetween(
                Window.unboundedPreceding, Window.unboundedFollowing
            )
        )
        deduped_df = runs_df.filter(F.col("count") > 0).repartition(
            self._buckets, "prefix"
        )
        return deduped_df.select(
            "prefix",
            "key",
            "place",
            F.when(F.row_number().over(prefix_window) == 1, total)
            .otherwise(0)
            .alias("count"),
            ((F.col("count") == 1) & (total > 1)).alias("newly_matched"),
        )

    def _merge(self, old: Level, new: Level) -> Level:
        merged = Level(old.first, old.batches + new.batches)
        joined_df = self._entries(old, "old").hint("merge")
        joined_df = joined_df.join(self._entries(new, "new"), "prefix", "full")
        entry = F.coalesce("old", "new")
        count = F.zeroifnull("old.count") + F.zeroifnull("new.count")
        merged_df = joined_df.select(
            "prefix", entry["key"], entry["place"], count, F.lit(False)
        )
        self._write(
            merged, merged_df.toDF("prefix", "key", "place", "count", "newly_matched")
        )
        self._drop(old)
        self._drop(new)
        return merged

    def _entries(self, level: Level, name: str) -> DataFrame:
        df = self._spark.table(self._table(level)).filter(F.col("count") > 0)
        return df.select("prefix", F.struct("key", "place", "count").alias(name))

    def _write(self, level: Level, df: DataFrame) -> None:
        folder = self._own_folders[level] = self._files.new_own_folder(self._folder)
        writer = (
            df.write.format("parquet")
            .bucketBy(self._buckets, "prefix")
            .sortBy("prefix")
        )
        writer.option("path", folder).saveAsTable(self._table(level))

    def _drop(self, level: Level) -> None:
        self._spark.sql(f"DROP TABLE {self._table(level)}")
        if level in self._own_folders:
            self._files.discard_if_own(self._own_folders.pop(level))

    def _table(self, level: Level) -> str:
        return f"{self._name}_{level.first}_{level.batches}"

    def _stored_levels(self) -> list[Level]:
        tables = self._spark.sql(
            f"SHOW TABLES LIKE '{self._name}_[0-9]+_[0-9]+'"
        ).collect()
        catalog_levels = (
            Level(*map(int, table.tableName.split("_")[-2:])) for table in tables
        )
        levels: list[Level] = []
        for level in sorted(
            catalog_levels, key=lambda level: (level.first, -level.batches)
        ):
            if level.first == sum(previous.batches for previous in levels):
                levels.append(level)
        return levels


def _sort_suffixes(
    batches: Iterator[pa.RecordBatch], sampling: Sampling
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_text_chunks(batches, _RUN_BYTES):
        data, offsets = sampling.symbols(chunk["text"])
        if np.diff(offsets).max() < sampling.min_length:
            continue
        # One byte per symbol is enough for identical windows to sample the same suffix.
        locations = _sample_positions(
            data.astype(np.uint8, copy=False), offsets, sampling
        )
        prefixes = sampling.sort_keys(
            sliding_window_view(data, sampling.depth)[locations[0]]
        )
        order = np.argsort(prefixes, kind="stable")
        locations = locations[:, order]
        prefixes = prefixes[order]
        group_starts = _run_starts(prefixes)
        counts = np.zeros(len(order), np.int64)
        counts[group_starts] = np.diff(group_starts, append=len(order))
        text_indices = np.searchsorted(offsets, locations[0], "right") - 1
        relative_locations = list((locations - offsets[text_indices]).astype(np.int32))
        yield pa.record_batch(
            {
                "prefix": pa.array(prefixes.tolist(), pa.binary()),
                "key": chunk["key"].take(text_indices),
                "place": pa.StructArray.from_arrays(
                    relative_locations, ["position", "start", "end"]
                ),
                "count": counts,
            }
        )


def _hash_words(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Split on ASCII whitespace and return the word hashes and each text's word count.

    Most words fit in one or two machine words, so they are hashed in bulk without being copied.
    """
    joined = b" ".join([b"", *texts, b" " * _GRAM_BYTES])
    data = np.frombuffer(joined, np.uint8)
    is_whitespace = (data == ord(" ")) | ((data >= ord("\t")) & (data <= ord("\r")))
    edges = np.flatnonzero(is_whitespace[1:] != is_whitespace[:-1])
    starts = edges[::2] + 1
    sizes = edges[1::2] - edges[::2]
    grams = np.ndarray(len(data) - _GRAM_BYTES + 1, "<u8", data, strides=(1,))
    unused_bits = 8 * np.maximum(_GRAM_BYTES - sizes, 0).view(np.uint64)
    hashes = mix64(grams[starts] << unused_bits) + sizes.view(np.uint64)
    long_idx = np.flatnonzero(sizes > _GRAM_BYTES)
    hashes[long_idx] = mix64(
        hashes[long_idx] ^ grams[starts[long_idx] + sizes[long_idx] - _GRAM_BYTES]
    )
    for idx in long_idx[sizes[long_idx] > 2 * _GRAM_BYTES]:
        hashes[idx] = xxhash.xxh3_64_intdigest(
            joined[starts[idx] : starts[idx] + sizes[idx]]
        )
    offsets = lengths_to_offsets(np.array([len(text) + 1 for text in texts]))
    return hashes, np.diff(np.searchsorted(starts, offsets))


def _sample_positions(
    data: np.ndarray, offsets: np.ndarray, sampling: Sampling
) -> np.ndarray:
    """Return rows of minimizer positions, window starts and window ends, clipped to each text."""
    samples = []
    for start in range(0, len(data) - sampling.min_length + 1, _BLOCK_BYTES):
        block = data[start : start + _BLOCK_BYTES + sampling.min_length - 1]
        minimizers = _window_minima(_ranks(block, sampling.depth), sampling.reach + 1)
        first = _run_starts(minimizers)
        last = np.append(first[1:], len(minimizers)) - 1
        positions = start + (minimizers[first] & _POSITION_MASK).astype(np.int64)
        next_text_idx = np.searchsorted(offsets, positions, "right")
        starts = np.maximum(start + first, offsets[next_text_idx - 1])
        ends = np.minimum(start + last + sampling.min_length, offsets[next_text_idx])
        samples.append(
            np.stack([positions, starts, ends])[:, ends - starts >= sampling.min_length]
        )
    positions, starts, ends = np.hstack(samples)
    first = _run_starts(positions)
    return np.stack([positions[first], starts[first], np.maximum.reduceat(ends, first)])


def _ranks(block: np.ndarray, depth: int) -> np.ndarray:
    """Rank each suffix by a hash of its leading bytes (high bits) and its position (low bits).

    In periodic text such as "ha ha ha", every repetition would tie for the minimum hash. Periodic
    suffixes are deprioritized, so they are sampled only when a window has no other candidates.
    """
    grams = np.ndarray(len(block) - _GRAM_BYTES + 1, "<u8", block, strides=(1,))
    hashes = (grams ^ GOLDEN_GAMMA) * GOLDEN_GAMMA
    count = len(block) - depth + 1
    high_bits = (hashes >> 48).astype(np.uint16)
    is_periodic = np.zeros(count, bool)
    for period in range(1, depth - _GRAM_BYTES + 1):
        is_periodic |= high_bits[:count] == high_bits[period : period + count]
    ranks = hashes[:count] >> 1 & ~_POSITION_MASK | np.arange(count, dtype=np.uint64)
    ranks[is_periodic] |= _LOW_PRIORITY_BIT
    return ranks


def _window_minima(values: np.ndarray, window_size: int) -> np.ndarray:
    width = 1
    while width < window_size:
        step = min(width, window_size - width)
        values = np.minimum(values[:-step], values[step:])
        width = width + step
    return values


def _run_starts(values: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1]]))
