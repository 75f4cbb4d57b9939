"""Order MinHash sketching and edit similarity verification.

Based on Marçais et al., "Locality-sensitive hashing for the edit distance" (2019). The k-mers are
shingles of lowercased words, each labelled with its number of previous occurrences. A sketch takes
the lowest-ranked labelled k-mers under a random permutation and keeps them in text order, so
sketches are sensitive to both the order and the frequency of k-mers.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column

from spendmap.llm.alignment import is_within_edit_distance
from spendmap.llm.batches import (
    EncodedWords,
    mix64,
    count_occurrences,
    lengths_to_offsets,
    iter_text_chunks,
)

_POSITION_MASK = np.uint64(0xFFFFFFFF)

# Prevents floating-point error from rejecting a pair that is exactly at the threshold.
_ROUNDING_TOLERANCE = 1e-6

Count = Column | int


@dataclass(frozen=True)
class OrderMinHash:
    """Order MinHash with a configurable similarity threshold and sketch parameters.

    Two texts are similar if both of two measures reach ``threshold``. The Jaccard index of their
    k-mer sets compares content. The edit similarity of their k-mer sequences, defined as
    ``1 - edit_distance / max_length``, compares order.

    With the defaults, the false negative rate for a pair at the threshold is 3 in 100 million if
    its k-mers are distinct and in order, and 2 in 10,000 in the worst case.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    minima: int = 3
    sketches: int = 24

    def __post_init__(self) -> None:
        if (
            not 0 < self.threshold <= 1
            or min(self.shingle_words, self.minima, self.sketches) < 1
        ):
            raise ValueError(
                "The threshold must lie in (0, 1], and all counts be positive."
            )

    def sketch(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Map batches of ``doc_id, text`` to ``doc_id, digest, size, sketches``.

        ``size`` is the number of distinct k-mers.
        """
        multipliers = mix64(np.arange(self.sketches, dtype=np.uint64)) | np.uint64(1)
        for chunk in iter_text_chunks(batches):
            kmers, counts = self._kmers(chunk["text"])
            occurrences, offsets = count_occurrences(kmers, counts)[
                0
            ], lengths_to_offsets(counts)
            labelled_kmers = mix64(kmers + occurrences)
            sketch_matrix = np.column_stack(
                [self._one_sketch(labelled_kmers, offsets, m) for m in multipliers]
            )
            row_offsets = np.arange(
                0, sketch_matrix.size + 1, self.sketches, dtype=np.int32
            )
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "digest": [
                        xxhash.xxh3_128_digest(k)
                        for k in np.split(labelled_kmers, offsets[1:-1])
                    ],
                    "size": np.diff(lengths_to_offsets(occurrences == 0)[offsets]),
                    "sketches": pa.ListArray.from_arrays(
                        row_offsets, sketch_matrix.ravel().view(np.int64)
                    ),
                }
            )

    def spell_out(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Replace the ``text`` column with ``kmers``, the list of its distinct k-mers."""
        for chunk in iter_text_chunks(batches):
            kmers, counts = self._kmers(chunk["text"])
            is_first = count_occurrences(kmers, counts)[0] == 0
            offsets = lengths_to_offsets(is_first)[lengths_to_offsets(counts)].astype(
                np.int32
            )
            kmer_lists = pa.ListArray.from_arrays(
                offsets, kmers[is_first].view(np.int64)
            )
            yield chunk.drop_columns("text").append_column("kmers", kmer_lists)

    def verify(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Filter ``hub, doc_id, hub_text, text`` batches to the similar ``hub, doc_id`` pairs."""
        for chunk in iter_text_chunks(batches):
            kmers, counts = self._kmers(
                pa.concat_arrays([chunk["hub_text"], chunk["text"]])
            )
            sequences = np.split(kmers, lengths_to_offsets(counts)[1:-1])
            pairs = zip(sequences, sequences[len(chunk) :])
            is_similar = [
                self._similar(first.tolist(), second.tolist())
                for first, second in pairs
            ]
            yield chunk.select(["hub", "doc_id"]).filter(pa.array(is_similar))

    def is_enough(
        self, overlap: Count, size: Count, other_size: Count
    ) -> Column | bool:
        """Check whether sets of these sizes sharing ``overlap`` k-mers meet the Jaccard threshold."""
        return overlap + _ROUNDING_TOLERANCE >= self.threshold * (
            size + other_size - overlap
        )

    def _similar(self, first: list[int], second: list[int]) -> bool:
        kmer_sets = set(first), set(second)
        overlap = len(kmer_sets[0] & kmer_sets[1])
        sizes = list(map(len, kmer_sets))
        if not self.is_enough(overlap, *sizes):
            return False
        max_distance = int(
            (1 - self.threshold) * max(len(first), len(second)) + _ROUNDING_TOLERANCE
        )
        return is_within_edit_distance(
            first, second, max_distance, band=max(sizes) - overlap
        )

    def _kmers(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        return EncodedWords.of(pc.utf8_lower(texts)).shingles(self.shingle_words)

    def _one_sketch(
        self, labelled_kmers: np.ndarray, offsets: np.ndarray, seed: np.uint64
    ) -> np.ndarray:
        # Pack each k-mer's position into the low 32 bits, so the minimum rank also gives the argmin.
        ranks = labelled_kmers * seed & ~_POSITION_MASK | np.arange(
            len(labelled_kmers), dtype=np.uint64
        )
        min_positions = []
        for _ in range(self.minima):
            min_positions.append(
                np.minimum.reduceat(ranks, offsets[:-1]) & _POSITION_MASK
            )
            ranks[min_positions[-1]] |= ~_POSITION_MASK
        sketch = np.full(len(offsets) - 1, seed)
        for positions in np.sort(min_positions, axis=0):
            sketch = mix64(sketch ^ labelled_kmers[positions])
        return sketch
