"""Arrow and NumPy helpers for operators that process full texts inside tasks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Bytes of text a task processes at a time. Intermediate arrays are many times larger than the text.
CHUNK_BYTES = 2 << 20

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to unsigned 64-bit values."""
    values = values + GOLDEN_GAMMA
    values = (values ^ (values >> 30)) * _MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MULTIPLIERS[1]
    return values ^ (values >> 31)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive item, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``start, ..., start + length - 1`` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def iter_text_chunks(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches on row boundaries into chunks of about ``chunk_bytes`` of non-null ``text``."""
    for batch in batches:
        chunk_ids = (
            lengths_to_offsets(pc.binary_length(batch["text"]).to_numpy())[:-1]
            // chunk_bytes
        )
        for start, count in zip(
            *np.unique(chunk_ids, return_index=True, return_counts=True)[1:]
        ):
            yield batch.slice(start, count)


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by the numeric column ``key`` so that no group spans two batches."""
    pending = None
    for batch in batches:
        batch = batch if pending is None else pa.concat_batches([pending, batch])
        keys = batch[key].to_numpy()
        last_group_start = int(np.searchsorted(keys, keys[-1]))
        pending = batch.slice(last_group_start)
        if last_group_start:
            yield batch.slice(0, last_group_start)
    if pending is not None:
        yield pending


class EncodedWords(NamedTuple):
    """The words of several texts, in order, dictionary-encoded against a shared vocabulary."""

    vocabulary: pa.Array
    codes: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> EncodedWords:
        """Split texts on ASCII whitespace and dictionary-encode the words."""
        parts = pc.ascii_split_whitespace(texts)
        is_non_empty = pc.greater(pc.binary_length(parts.flatten()), 0)
        words = parts.flatten().filter(is_non_empty).dictionary_encode()
        text_indices = pc.list_parent_indices(parts).filter(is_non_empty).to_numpy()
        counts = np.bincount(text_indices, minlength=len(texts))
        return cls(words.dictionary, words.indices.to_numpy(), counts)

    def sum_per_text(self, word_values: np.ndarray) -> np.ndarray:
        """Sum per-word values for each text."""
        return np.diff(lengths_to_offsets(word_values)[lengths_to_offsets(self.counts)])

    def shingles(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hash of every ``width``-word shingle and the shingle count per text.

        A text with fewer than ``width`` words, even an empty one, yields a single shingle.
        """
        word_bytes = self.vocabulary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        word_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
        )
        offsets = lengths_to_offsets(np.maximum(self.counts, width))
        padded = np.zeros(offsets[-1], np.uint64)
        padded[concat_ranges(offsets[:-1], self.counts)] = word_hashes[self.codes]
        shingle_hashes = np.zeros(len(padded) - width + 1, np.uint64)
        for i in range(width):
            shingle_hashes = (
                shingle_hashes * GOLDEN_GAMMA + padded[i : i + len(shingle_hashes)]
            )
        counts = np.diff(offsets) - width + 1
        return shingle_hashes[concat_ranges(offsets[:-1], counts)], counts


def count_occurrences(
    hashes: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Count each hash's prior and total occurrences in its text, given hashes ordered by text."""
    salted = hashes ^ np.repeat(mix64(np.arange(len(counts), dtype=np.uint64)), counts)
    prior_counts = np.zeros(len(hashes), np.uint64)
    total_counts = np.ones(len(hashes), np.int64)
    sorted_hashes = np.sort(salted)
    duplicates = pa.array(sorted_hashes[1:][sorted_hashes[1:] == sorted_hashes[:-1]])
    indices = np.flatnonzero(
        pc.is_in(salted, duplicates).to_numpy(zero_copy_only=False)
    )
    indices = indices[np.argsort(salted[indices], kind="stable")]
    group_sizes = np.unique(salted[indices], return_counts=True)[1]
    prior_counts[indices] = concat_ranges(np.zeros_like(group_sizes), group_sizes)
    total_counts[indices] = np.repeat(group_sizes, group_sizes)
    return prior_counts, total_counts
