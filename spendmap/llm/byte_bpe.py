"""Byte-level BPE encoding and decoding as a tree reduction.

Encodings form a monoid: ``join(encode(a), encode(b))`` equals ``encode(a + b)``. The input is
therefore split in half recursively, and two encodings are joined by re-encoding a window of tokens
around their boundary.

The window doubles until the tokens outside it are provably correct. A token sequence is the BPE
encoding of its bytes if and only if each adjacent pair, encoded on its own, yields the same pair
(Berglund and van der Merwe, "Formalizing BPE Tokenization", 2023): the first merge across any
boundary would also happen within that pair. Pairs inside the window and inside the untouched parts
already satisfy this, so only the two pairs at the window's edges need checking.

No token spans two pre-tokens (matches of the split pattern), so their encodings are concatenated.
"""

from __future__ import annotations

import base64
import heapq
from array import array
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendmap.llm.batches import lengths_to_offsets, iter_text_chunks
from spendmap.llm.documents import select_valid_utf8_texts

# The pre-tokenization pattern for the 50k byte-level rank files.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Letters and digits added after Unicode 16. ``regex`` recognizes them but tiktoken does not, so
# they must be split as unassigned characters to match tiktoken.
_POST_UNICODE_16_CHARS = (
    "[\u0558\u058b-\u058c\u088f\u0c5c\u0cdc\u208f\u209d-\u209f\ua7ce-\ua7cf\ua7d2\ua7d4\ua7dd"
    "\ua7e2\ua7f1\uab6c-\uab6d\U000107bb-\U000107bf\U00010940-\U00010959\U00010ec5-\U00010ec7"
    "\U00010ed9-\U00010eee\U00011b0a\U00011db0-\U00011ddb\U00011de0-\U00011de9\U00011df1"
    "\U0001246f\U00012475-\U0001247f\U00012550-\U00012686\U00016ea0-\U00016eb8"
    "\U00016ebb-\U00016ed3\U00016ff2-\U00016ff6\U000187f8-\U000187ff\U00018cd6-\U00018cda"
    "\U00018d09-\U00018d20\U00018d80-\U00018df2\U00018e00-\U00019191\U000191a0-\U000191d2"
    "\U0001b123-\U0001b128\U0001b168\U0001d6a6\U0001df1f-\U0001df24\U0001df2b-\U0001df81"
    "\U0001df90-\U0001df96\U0001dfcd-\U0001dfff\U0001e6c0-\U0001e6de\U0001e6e0-\U0001e6e2"
    "\U0001e6e4-\U0001e6e5\U0001e6e7-\U0001e6ed\U0001e6f0-\U0001e6f4\U0001e6fe-\U0001e6ff"
    "\U0002b73a-\U0002b73f\U0002b81e\U0002cea2-\U0002cead\U000323b0-\U00033479"
    "\U0003d000-\U0003fc3f]"
)
_NONCHARACTER = "\uffff"

LEAF_BYTES = 4
LEAF_IDS = 2048

# The memory limit per subtree cache, and the approximate size of an entry.
_MAX_CACHE_BYTES = 64 << 20
_CACHE_ENTRY_BYTES = 120
_BYTES_PER_ITEM = 4

_ENCODED_SCHEMA = "doc_id bigint, ids array<int>"
_DECODED_SCHEMA = f"{_ENCODED_SCHEMA}, decoded binary"

Tokens = tuple[int, ...]


def read_ranks(path: str) -> dict[bytes, int]:
    """Read token ranks from a file with one base64 token and its id per line."""
    lines = map(bytes.split, filter(None, Path(path).read_bytes().splitlines()))
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError(f"{path} lacks a token for some single byte.")
    return ranks


def split_texts(texts: pa.Array, pattern: str = SPLIT_PATTERN) -> Iterator[list[str]]:
    """Yield the matches of ``pattern`` in each text, using Unicode 16 character classes."""
    compiled = regex.compile(pattern)
    new_char_mask = pc.match_substring_regex(texts, _POST_UNICODE_16_CHARS)
    for text, has_new_chars in zip(texts.to_pylist(), new_char_mask.to_pylist()):
        if has_new_chars:
            matches = compiled.finditer(
                regex.sub(_POST_UNICODE_16_CHARS, _NONCHARACTER, text)
            )
            yield [text[match.start() : match.end()] for match in matches]
        else:
            yield compiled.findall(text)


class BytePairCodec:
    """Encodes and decodes DataFrames with a vocabulary that is read once and broadcast.

    No shuffle is needed. Each input row produces one output row, even if its id is null or
    duplicated. Extra columns are ignored.
    """

    def __init__(
        self, spark: SparkSession, ranks_path: str, pattern: str = SPLIT_PATTERN
    ) -> None:
        self._ranks = spark.sparkContext.broadcast(read_ranks(ranks_path))
        self._pattern = pattern

    def encode(self, documents: DataFrame) -> DataFrame:
        """Encode ``doc_id, text`` as ``doc_id, ids`` without special tokens. Null yields no ids."""
        return select_valid_utf8_texts(documents).mapInArrow(
            self._encode, _ENCODED_SCHEMA
        )

    def decode(self, encoded: DataFrame) -> DataFrame:
        """Return ``doc_id, ids, decoded``. Null ``ids`` yield empty bytes; an unknown id raises."""
        rows = encoded.select(
            F.col("doc_id").cast("bigint"), F.col("ids").cast("array<int>")
        )
        return rows.mapInArrow(self._decode, _DECODED_SCHEMA)

    def round_trip(self, documents: DataFrame) -> DataFrame:
        """Compute ``decode(encode(documents))`` with one Python worker per task instead of two."""
        texts = select_valid_utf8_texts(documents)
        return texts.mapInArrow(
            lambda batches: self._decode(self._encode(batches)), _DECODED_SCHEMA
        )

    def _encode(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree = TokenTree(self._ranks.value)
        cache = _BoundedCache(
            lambda match: array("i", tree.encode(match.encode())).tobytes()
        )
        for chunk in iter_text_chunks(batches):
            pretokenized = split_texts(chunk["text"], self._pattern)
            buffers = [
                b"".join(map(cache.__getitem__, matches)) for matches in pretokenized
            ]
            ids = np.frombuffer(b"".join(buffers), np.int32)
            offsets = (
                lengths_to_offsets(np.array([len(buf) for buf in buffers]))
                // ids.itemsize
            )
            id_lists = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), ids)
            yield pa.record_batch({"doc_id": chunk["doc_id"], "ids": id_lists})

    def _decode(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree = TokenTree(self._ranks.value)
        for batch in batches:
            id_lists = (
                row.values.to_numpy().tolist() if row.is_valid else []
                for row in batch["ids"]
            )
            yield batch.append_column(
                "decoded", pa.array([*map(tree.decode, id_lists)], pa.binary())
            )


class TokenTree:
    """The BPE tree reduction. Identical subtrees are common in text, so results are cached."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self._ranks = ranks
        self._spell = {rank: token for token, rank in ranks.items()}.__getitem__
        self._subtrees = _BoundedCache(self._reduce)
        self._windows = _BoundedCache(lambda tokens: self._merge(self.decode(tokens)))

    def encode(self, data: bytes) -> Tokens:
        """Return the token ids for one match of the split pattern."""
        return (self._ranks[data],) if data in self._ranks else self._reduce(data)

    def decode(self, ids: Tokens | list[int]) -> bytes:
        """Decode token ids by recursively concatenating their bytes."""
        if len(ids) <= LEAF_IDS:
            return b"".join(map(self._spell, ids))
        return self.decode(ids[: len(ids) // 2]) + self.decode(ids[len(ids) // 2 :])

    def join(self, left: Tokens, right: Tokens) -> Tokens:
        """Combine two encodings into the encoding of their concatenated bytes."""
        radius = 1
        while True:
            prefix, suffix = left[:-radius], right[radius:]
            boundary_tokens = left[-radius:] + right[:radius]
            window = self._windows[boundary_tokens]
            edge_pairs = prefix[-1:] + window[:1], window[-1:] + suffix[:1]
            if window == boundary_tokens or all(
                self._windows[pair] == pair for pair in edge_pairs
            ):
                return prefix + window + suffix
            radius *= 2

    def _reduce(self, data: bytes) -> Tokens:
        if len(data) <= LEAF_BYTES:
            return self._merge(data)
        middle = len(data) // 2
        return self.join(self._subtrees[data[:middle]], self._subtrees[data[middle:]])

    def _merge(self, data: bytes) -> Tokens:
        """Run standard BPE: repeatedly merge the lowest-ranked adjacent pair, leftmost first."""
        ends = {start: start + 1 for start in range(len(data))}
        starts = {end: start for start, end in ends.items()}
        heap: list[tuple[int, int, int]] = []

        def push_candidate(start: int | None, end: int | None) -> None:
            if start is not None and end is not None and data[start:end] in self._ranks:
                heapq.heappush(heap, (self._ranks[data[start:end]], start, end))

        for start in range(len(data) - 1):
            push_candidate(start, start + 2)
        while heap:
            _, start, end = heapq.heappop(heap)
            boundary = ends.get(start)
            if ends.get(boundary) == end:
                del ends[boundary], starts[boundary]
                ends[start], starts[end] = end, start
                push_candidate(starts.get(start), end)
                push_candidate(start, ends.get(end))
        return tuple(self._ranks[data[start:end]] for start, end in ends.items())


class _BoundedCache(dict):
    """A cache that computes missing values and clears itself once it exceeds its memory limit."""

    def __init__(self, compute: Callable) -> None:
        self._compute, self._memory = compute, 0

    def __missing__(self, key: str | bytes | Tokens) -> bytes | Tokens:
        if self._memory > _MAX_CACHE_BYTES:
            self.clear()
            self._memory = 0
        self._memory += _CACHE_ENTRY_BYTES + _BYTES_PER_ITEM * len(key)
        value = self[key] = self._compute(key)
        return value
