"""Test winnowing against its definition, including the guarantee and noise thresholds."""

import random
from functools import reduce

from pyspark.sql import functions as F

from spendmap.llm import winnowing
from tests.llm.support import create_df, generate_text


def hash_ngram(codes):
    def update_hash(acc, code):
        return ((acc << 1 | acc >> 63) ^ code) % 2**64

    return (reduce(update_hash, codes, 0) + 2**63) % 2**64 - 2**63


def test_rolling_hashes_match_direct_computation(spark):
    rng = random.Random(1)
    rows = [([rng.getrandbits(64) - 2**63 for _ in range(n)],) for n in range(1, 60)]
    df = create_df(spark, rows, "codes array<bigint>")
    for codes, hashes in df.select(
        "codes", winnowing.rolling_hashes(df.codes, 5)
    ).collect():
        assert hashes == [
            hash_ngram(codes[n : n + 5]) for n in range(max(len(codes) - 4, 1))
        ]


def test_window_minima_selects_rightmost_minimum_without_duplicates(spark):
    rng = random.Random(2)
    rows = [([rng.randint(-2, 2) for _ in range(n % 30 + 1)],) for n in range(200)]
    df = create_df(spark, rows, "hashes array<bigint>")
    for hashes, minima in df.select(
        "hashes", winnowing.window_minima(df.hashes, 4)
    ).collect():
        windows = (
            range(len(hashes))[n : n + 4] for n in range(max(len(hashes) - 3, 1))
        )
        positions = {min(window, key=lambda n: (hashes[n], -n)) for window in windows}
        assert minima == [
            (position, hashes[position]) for position in sorted(positions)
        ]


def test_eleven_shared_words_always_match_at_correct_offset_and_three_never_match(
    spark,
):
    def pad_text(tag, prefix_length, shared_text):
        return " ".join(
            [
                *(f"{tag}{k}" for k in range(prefix_length)),
                shared_text,
                f"{tag}x {tag}y {tag}z",
            ]
        )

    shared_texts = [(n, generate_text(n, 11 if n % 2 else 3)) for n in range(200)]
    rows = [
        (n, pad_text("a", n % 13, text), pad_text("b", 20, text.upper()))
        for n, text in shared_texts
    ]
    pairs = create_df(spark, rows, "n int, first string, second string")
    fingerprints = pairs.select(
        "n", winnowing.winnow("first"), winnowing.winnow("second")
    )
    for n, first, second in fingerprints.collect():
        offsets = {
            b.position - a.position for a in first for b in second if a.hash == b.hash
        }
        assert offsets == ({20 - n % 13} if n % 2 else set())


def test_jaccard_similarity_on_edge_cases(spark):
    long_text = generate_text(1, 100_000)
    rows = [
        (None, "", 1, 1),
        ("one", "One!", 1, 1),
        ("?!", "...", 0, 0),
        ("one", "", 0, 0),
        ("la " * 5000, "la " * 50, 1, 1),
        (
            "天地玄黄宇宙洪荒日月盈昃辰宿列张" * 3,
            "前" + "天地玄黄宇宙洪荒日月盈昃辰宿列张" * 3,
            0.5,
            1,
        ),
        (
            long_text,
            long_text[: len(long_text) // 2] + generate_text(2, 50_000),
            0.3,
            0.37,
        ),
    ]
    pairs = create_df(
        spark, rows, "first string, second string, least double, most double"
    )
    similarity = winnowing.jaccard_similarity(
        winnowing.winnow("first"), winnowing.winnow("second")
    )
    assert pairs.filter(~similarity.between(F.col("least"), F.col("most"))).count() == 0
    assert (
        create_df(spark, [])
        .select(winnowing.format_fingerprint(winnowing.winnow("text")))
        .collect()
        == []
    )
