"""Document fingerprints by winnowing, in SQL functions only and without a shuffle.

After Schleimer, Wilkerson and Aiken, "Winnowing: Local Algorithms for Document Fingerprinting"
(2003). Every run of ``gram`` words gets a rolling hash. From each ``window`` of consecutive hashes
the smallest is kept, the rightmost if several tie, together with its position. Two texts that share
``gram + window - 1`` words in a row are sure to share a kept hash inside those words, and fewer
than ``gram`` words never match.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from spendmap.functions.columns import ColumnOrName, as_column
from spendmap.llm.expressions import let

# Thai, Chinese and Japanese are written without spaces, so a word ends with each such character.
WORD_BREAK = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+|(?<=[\x{0E00}-\x{0E7F}\x{2E80}-\x{9FFF}])"

# Appending to an SQL array copies it, so the hash is rolled in strides of this many grams.
_STRIDE = 16


def winnow(text: ColumnOrName, gram: int = 4, window: int = 8) -> Column:
    """The kept ``position`` (in words, from 0) and ``hash`` pairs of a text, in text order.

    Case, spacing and ASCII punctuation do not count. A text too short for a window is one window,
    and one too short for a gram is one gram. A text without words, which a null text is too, is
    hashed as it stands. So no fingerprint is empty.
    """
    if not 0 < gram < 64 or window < 1:
        raise ValueError("A gram has 1 to 63 words, and a window at least one gram.")
    text = F.coalesce(as_column(text), F.lit(""))
    words = let(
        F.array_remove(F.split(F.lower(text), WORD_BREAK), ""),
        lambda found: F.when(F.size(found) > 0, found).otherwise(F.array(text)),
    )
    codes = F.transform(words, lambda word: F.xxhash64(word))
    hashes = let(codes, lambda codes: rolling_hashes(codes, gram))
    return let(hashes, lambda hashes: window_minima(hashes, window))


def rolling_hashes(codes: Column, gram: int) -> Column:
    """The cyclic polynomial hash of every ``gram`` consecutive codes, or of all if there are fewer.

    Rolling on rotates the hash by one bit, takes the code that leaves out, and the next one in.
    """
    last = F.greatest(F.size(codes) - gram, F.lit(0))

    def stride(start: Column) -> Column:
        def roll(hashes: Column, entering: Column) -> Column:
            leaving = _rotate_left(codes[start + F.size(hashes) - 1], gram)
            rolled = _update_hash(F.element_at(hashes, -1), entering).bitwiseXOR(
                leaving
            )
            return F.concat(hashes, F.array(rolled))

        first = F.aggregate(
            F.slice(codes, start + 1, gram), F.lit(0).cast("bigint"), _update_hash
        )
        return F.aggregate(
            F.slice(codes, start + gram + 1, _STRIDE - 1), F.array(first), roll
        )

    return F.flatten(F.transform(F.sequence(F.lit(0), last, F.lit(_STRIDE)), stride))


def window_minima(hashes: Column, window: int) -> Column:
    """``position`` and ``hash`` of each window's rightmost minimum, each position once.

    The windows double in width from pass to pass, each taking the better of two narrower ones.
    """

    def better(left: Column, right: Column) -> Column:
        return F.when(hashes[right] <= hashes[left], right).otherwise(left)

    def widened(positions: Column, step: int) -> Column:
        return let(
            positions,
            lambda at: F.zip_with(at, F.slice(at, step + 1, F.size(at)), better),
        )

    best = F.sequence(F.lit(0), F.size(hashes) - 1)
    width = 1
    while width < window:
        step = min(width, window - width)
        best, width = widened(best, step), width + step
    return F.transform(
        F.array_distinct(
            F.slice(best, 1, F.greatest(F.size(hashes) - window + 1, F.lit(1)))
        ),
        lambda position: F.struct(
            position.alias("position"), hashes[position].alias("hash")
        ),
    )


def jaccard_similarity(first: ColumnOrName, second: ColumnOrName) -> Column:
    """The share of two fingerprints' distinct hashes that both have, from 0 to 1."""
    hashes = as_column(first)["hash"], as_column(second)["hash"]
    return F.size(F.array_intersect(*hashes)) / F.size(F.array_union(*hashes))


def format_fingerprint(fingerprint: ColumnOrName) -> Column:
    """A fingerprint as ``position:hash`` items with hexadecimal hashes, joined by spaces."""
    items = F.transform(
        fingerprint,
        lambda kept: F.concat_ws(
            ":", kept["position"].cast("string"), F.hex(kept["hash"])
        ),
    )
    return F.array_join(items, " ")


def _update_hash(hashed: Column, code: Column) -> Column:
    return _rotate_left(hashed, 1).bitwiseXOR(code)


def _rotate_left(value: Column, bits: int) -> Column:
    return F.shiftleft(value, bits).bitwiseOR(F.shiftrightunsigned(value, 64 - bits))
