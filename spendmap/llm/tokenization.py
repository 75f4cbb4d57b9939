"""Encode text to token IDs using a ``tokenizers`` file and a per-worker word cache."""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from functools import cached_property
from itertools import filterfalse, pairwise
from pathlib import Path
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from spendmap.llm.batches import EncodedWords, lengths_to_offsets, concat_ranges

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"

ID_TYPE = np.dtype("<u4")

# Per-worker memory limit for the word cache, and the approximate size of an entry.
_MAX_CACHE_BYTES = 160 << 20
_CACHE_ENTRY_BYTES = 120
_BYTES_PER_LETTER = 3

_WORDS_PER_CALL = 200
_LATIN_END = 0x180
_PUNCTUATION = ".,"


def resolve_tokenizer_path(filename: str, directory: str | None = None) -> str:
    """Return the path to a tokenizer file. ``directory`` defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ[TOKENIZER_DIR_ENV_VAR], filename)


class TextEncoder:
    """Encoder that matches the tokenizer with ``add_special_tokens=False`` and no truncation.

    The file is read on the driver and broadcast, so executors do not need access to it. Workers
    reuse the broadcast value across tasks, which also preserves the word cache stored on it.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        state = SimpleNamespace(
            definition=Path(path).read_text("utf-8"), known={}, memory=0
        )
        self._state = spark.sparkContext.broadcast(state)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token IDs of all texts and each text's token count."""
        if not self._ignores_spacing:
            per_text = [self._ids(text) for text in texts.to_pylist()]
            return np.concatenate(per_text).astype(ID_TYPE), np.array(
                [len(ids) for ids in per_text]
            )
        words = EncodedWords.of(texts)
        encoded = self._look_up(
            words.vocabulary.to_numpy(zero_copy_only=False).tolist()
        )
        lengths = (
            np.fromiter(map(len, encoded), np.int64, len(encoded)) // ID_TYPE.itemsize
        )
        indices = concat_ranges(
            lengths_to_offsets(lengths)[words.codes], lengths[words.codes]
        )
        ids = np.frombuffer(b"".join(encoded), np.uint32)[indices].astype(
            ID_TYPE, copy=False
        )
        return ids, words.sum_per_text(lengths[words.codes])

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._state.value.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _ignores_spacing(self) -> bool:
        """Whether whitespace is only a delimiter, so words can be encoded independently."""
        return self._ids(" one two\t\n three ") == sum(
            map(self._ids, ["one", "two", "three"]), []
        )

    @cached_property
    def _spelling(self) -> dict[int, str]:
        """Translation table from Latin letters to their normalized, pre-tokenized mid-word forms.

        Words made of these letters can be passed directly to the tokenizer's model, which is
        several times faster. The table is empty unless this fast path produces the same IDs as
        the full tokenizer for every letter in every position.
        """
        tokenizer, table = self._tokenizer, {}
        added = [
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        ]
        if not tokenizer.pre_tokenizer or not all(
            text.startswith(("<", "[")) for text in added
        ):
            return {}
        normalize = tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
        for letter in filter(str.isalpha, map(chr, range(_LATIN_END))):
            (piece, _), *rest = tokenizer.pre_tokenizer.pre_tokenize_str(
                normalize(f"a{letter}a")
            )
            if not rest:
                table[ord(letter)] = piece[1:-1]
        probes = (
            f"{c}a{c}{c}a{c}{punct}"
            for c in map(chr, table)
            for punct in ("", *_PUNCTUATION)
        )
        ids_match = (self._by_model(word, table) == self._ids(word) for word in probes)
        return table if all(ids_match) else {}

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def _by_model(self, word: str, char_map: dict[int, str]) -> list[int]:
        tokenize = self._tokenizer.model.tokenize
        if word[-1] in _PUNCTUATION:
            return [
                t.id
                for t in tokenize(word[:-1].translate(char_map)) + tokenize(word[-1])
            ]
        return [token.id for token in tokenize(word.translate(char_map))]

    def _look_up(self, words: list[str]) -> list[bytes]:
        state = self._state.value
        if state.memory > _MAX_CACHE_BYTES:
            state.known, state.memory = {}, 0
        cached = list(map(state.known.get, words))
        misses = dict(
            self._encode_words(
                [word for word, ids in zip(words, cached) if ids is None]
            )
        )
        state.known.update(misses)
        state.memory += _CACHE_ENTRY_BYTES * len(misses) + _BYTES_PER_LETTER * sum(
            map(len, misses)
        )
        return list(map(misses.get, words, cached))

    def _encode_words(self, words: list[str]) -> Iterator[tuple[str, bytes]]:
        if char_map := self._spelling:
            is_latin = re.compile(
                f"[{''.join(map(chr, char_map))}]+[{_PUNCTUATION}]?"
            ).fullmatch
            for word in filter(is_latin, words):
                yield word, array("I", self._by_model(word, char_map)).tobytes()
            words = list(filterfalse(is_latin, words))
        for start in range(0, len(words), _WORDS_PER_CALL):
            batch = words[start : start + _WORDS_PER_CALL]
            encoding = self._tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            ids = array("I", encoding.ids)
            counts = np.bincount(
                np.array(encoding.word_ids, np.int64), minlength=len(batch)
            )
            offsets = lengths_to_offsets(counts).tolist()
            yield from zip(
                batch, (ids[lo:hi].tobytes() for lo, hi in pairwise(offsets))
            )
