"""Tests for near-duplicate clustering against a brute-force all-pairs edit distance reference."""

import random
from itertools import combinations

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from spendmap.llm.alignment import banded_edit_distance, is_within_edit_distance
from spendmap.llm.near_duplicates import drop_near_duplicates, cluster_near_duplicates
from spendmap.llm.order_minhash import OrderMinHash
from tests.llm.support import (
    create_df,
    sort_rows,
    many_examples,
    generate_text,
    with_clashing_columns,
)

SEQUENCES = st.lists(st.integers(0, 3), max_size=24)


def edit_distance(first, second):
    row = list(range(len(second) + 1))
    for i, item in enumerate(first, 1):
        prev_row, row = row, [i]
        for j, other in enumerate(second):
            row.append(
                min(prev_row[j] + (item != other), prev_row[j + 1] + 1, row[-1] + 1)
            )
    return row[-1]


def cluster_by_brute_force(texts_by_id):
    words = {doc_id: text.lower().split() for doc_id, text in texts_by_id.items()}
    kmers = {
        doc_id: [tuple(w[i : i + 5]) for i in range(max(len(w) - 4, 1))]
        for doc_id, w in words.items()
    }
    kmer_sets, clusters = {doc_id: set(kmers[doc_id]) for doc_id in texts_by_id}, {
        doc_id: doc_id for doc_id in texts_by_id
    }
    for a, b in combinations(texts_by_id, 2):
        max_length = max(len(kmers[a]), len(kmers[b]))
        in_different_clusters = clusters[a] != clusters[b]
        is_candidate = in_different_clusters and 5 * len(
            kmer_sets[a] & kmer_sets[b]
        ) >= 4 * len(kmer_sets[a] | kmer_sets[b])
        if is_candidate and 5 * edit_distance(kmers[a], kmers[b]) <= max_length:
            min_id, max_id = sorted([clusters[a], clusters[b]])
            clusters = {
                doc_id: min_id if c == max_id else c for doc_id, c in clusters.items()
            }
    return clusters


def apply_random_edits(text, seed, edits):
    rng, words = random.Random(seed), text.split()
    for n in range(edits):
        index = rng.randrange(len(words))
        words[index : index + rng.randint(0, 1)] = [f"new{seed}x{n}"][
            : rng.randint(0, 3)
        ]
    return " ".join(words)


def sketches(*texts, method=OrderMinHash(sketches=200)):
    batch = pa.record_batch({"doc_id": list(range(len(texts))), "text": list(texts)})
    return next(method.sketch([batch]))["sketches"].to_pylist()


@many_examples
@given(SEQUENCES, SEQUENCES, st.integers(0, 12))
def test_banded_alignment_is_exact_within_its_band(first, second, band):
    distance = edit_distance(first, second)
    assert is_within_edit_distance(first, second, band) == (distance <= band)
    if abs(len(first) - len(second)) <= band:
        actual = banded_edit_distance(first, second, band)
        assert actual == distance if distance <= band else actual >= distance


def test_sketches_are_sensitive_to_order_and_repetition():
    first = generate_text(1, 300)
    second = generate_text(2, 300)
    text = f"{first} {second}"
    original, *variants = sketches(
        text, apply_random_edits(text, 0, 1), f"{second} {first}", f"{text} {text}"
    )
    edited_matches, swapped_matches, doubled_matches = (
        sum(a == b for a, b in zip(original, variant)) for variant in variants
    )
    assert edited_matches > 170 and swapped_matches < 80 and doubled_matches < 50


def test_clusters_match_brute_force(spark):
    texts = [generate_text(n, 40 + n) for n in range(20)]
    for group in range(8):
        base_text = generate_text(100 + group, 120)
        texts += [
            apply_random_edits(base_text, 10 * group + n, edits=n) for n in range(9)
        ]
    for step in range(12):
        texts.append(
            apply_random_edits(
                texts[-1] if step else generate_text(200, 150), 500 + step, edits=3
            )
        )
    # A shared passage puts dissimilar texts in the same LSH buckets; only a few pairs truly match.
    passage = generate_text(300, 90)
    texts += [f"{passage} {generate_text(400 + n, 40)}" for n in range(60)]
    texts += [
        f"{passage} {apply_random_edits(generate_text(400 + n, 40), n, 2)}"
        for n in range(6)
    ]
    texts += [
        f"{generate_text(1, 60)} {generate_text(2, 60)}",
        f"{generate_text(2, 60)} {generate_text(1, 60)}",
    ]
    texts += [f"{generate_text(3, 50)} " * copies for copies in (1, 2, 9, 10)]
    texts += [texts[25].upper().replace(" ", "\n ")] * 80
    texts_by_id = dict(
        zip(random.Random(3).sample(range(-500, 500), len(texts)), texts)
    )

    actual = dict(
        cluster_near_duplicates(create_df(spark, texts_by_id.items())).collect()
    )
    assert actual == cluster_by_brute_force(texts_by_id)


def test_finds_pairs_not_involving_bucket_representative(spark):
    """Check that pairs are found when the bucket representative matches at most one other text.

    With one sketch of one minimum hash, all the selected texts share a bucket.
    """
    method = OrderMinHash(minima=1, sketches=1)
    passage = generate_text(1, 80)
    texts = [f"{passage} {generate_text(10 + n // 2, 40)} end{n}" for n in range(60)]
    (passage_sketch,), *text_sketches = sketches(passage, *texts, method=method)
    texts_by_id = {
        doc_id: text
        for doc_id, text in enumerate(texts)
        if text_sketches[doc_id] == [passage_sketch]
    }
    actual = dict(
        cluster_near_duplicates(create_df(spark, texts_by_id.items()), method).collect()
    )
    assert len(texts_by_id) > 20 and actual == cluster_by_brute_force(texts_by_id)


def test_deduplication_keeps_one_row_per_cluster_on_edge_cases(spark):
    long_text = generate_text(1, 60_000)
    expected = [
        (1, None),
        (4, "a b"),
        (6, "a c"),
        (7, long_text),
        (9, "again"),
        (None, "a b"),
        (None, None),
    ]
    duplicates = [
        (2, ""),
        (3, " \n"),
        (5, "A  b"),
        (8, apply_random_edits(long_text, 1, 30)),
        (9, "again"),
        (9, "other"),
    ]
    documents_df = with_clashing_columns(
        create_df(spark, expected + duplicates), "class_id", "key", "version"
    )
    deduplicated_df = drop_near_duplicates(documents_df)
    assert deduplicated_df.columns == documents_df.columns
    assert sort_rows(row[:2] for row in deduplicated_df.collect()) == sort_rows(
        expected
    )


def test_rejects_invalid_threshold():
    with pytest.raises(ValueError):
        OrderMinHash(threshold=0)
