"""Test passage removal against a brute-force count of all substrings of the match length."""

import hashlib
import random
import re
from collections import Counter
from functools import reduce

import pyarrow as pa
import pytest
from pyspark.sql import DataFrame

from spendmap.llm import jobs, match_extension, repeated_passages
from spendmap.llm.repeated_passages import materialize_texts
from spendmap.llm.scratch import Scratch
from spendmap.llm.suffix_index import (
    Level,
    Sampling,
    SuffixIndex,
    WordSampling,
    build_sorted_runs,
)
from tests.llm.support import create_df, sort_rows, generate_text, with_clashing_columns
from tests.support import get_physical_plan


def compute_expected_byte_spans(rows, length):
    """Return the ``doc_id``, repeated byte spans and remaining bytes of each row."""
    texts = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    counts = Counter(
        hash(t[k : k + length]) for _, t in texts for k in range(len(t) - length + 1)
    )
    results = []
    for doc_id, text in texts:
        mask = bytearray(len(text))
        for start in range(len(text) - length + 1):
            if counts[hash(text[start : start + length])] > 1:
                mask[start : start + length] = b"x" * length
        spans = [match.span() for match in re.finditer(b"x+", mask)]
        results.append(
            (
                doc_id,
                spans,
                bytes(b for b, is_repeated in zip(text, mask) if not is_repeated),
            )
        )
    return results


def compute_expected_word_spans(rows, length):
    """Return the ``doc_id`` and repeated spans, as word offsets, of each row."""
    texts = [(doc_id, tuple((text or "").encode().split())) for doc_id, text in rows]
    counts = Counter(
        t[k : k + length] for _, t in texts for k in range(len(t) - length + 1)
    )
    results = []
    for doc_id, words in texts:
        mask = bytearray(len(words))
        for start in range(len(words) - length + 1):
            if counts[words[start : start + length]] > 1:
                mask[start : start + length] = b"x" * length
        results.append((doc_id, [match.span() for match in re.finditer(b"x+", mask)]))
    return results


def remove_spans_and_collect(texts, spans):
    rows = repeated_passages.remove_spans(texts, spans).collect()
    return sort_rows(
        (row.doc_id, list(map(tuple, row.spans)), bytes(row.kept)) for row in rows
    )


def generate_overlapping_rows(length):
    """Generate overlapping passage fragments sized around the match length, plus edge cases."""
    rng = random.Random(length)
    passages = [generate_text(n, length)[: 3 * length] for n in range(3)]
    texts = [
        None,
        "",
        "a" * length,
        "b" * (length + 1),
        "\0" * (length - 1),
        "xyz" * 2 * length,
    ]
    for n in range(90):
        passage = rng.choice(passages)
        start = rng.randrange(2 * length)
        fragment = passage[
            start : start + rng.randint(length // 2, length + length // 8)
        ]
        texts.append(
            generate_text(100 + n, rng.randint(0, 9))
            + fragment
            + "\0" * rng.randint(0, 2)
        )
    text_to_split = generate_text(7, length)[:length]
    texts += [
        text_to_split,
        text_to_split[: length // 2],
        text_to_split[length // 2 :],
        *[generate_text(8, length)] * 40,
    ]
    return [
        *enumerate(texts),
        (None, generate_text(9, length)),
        (3, generate_text(10, length)),
        (4, texts[4]),
    ]


@pytest.mark.parametrize(
    ("sampling", "batches", "slice_size"),
    [(Sampling(), 4, 512), (Sampling(), 1, 2), (Sampling(40, 8), 3, 3)],
)
def test_byte_spans_match_reference_for_any_batch_count_and_slice_size(
    spark, sampling, batches, slice_size
):
    rows = generate_overlapping_rows(sampling.min_length)
    texts = materialize_texts(create_df(spark, rows))
    spans = repeated_passages.find_repeated_spans(texts, sampling, batches, slice_size)
    assert remove_spans_and_collect(texts, spans) == sort_rows(
        compute_expected_byte_spans(rows, sampling.min_length)
    )


def test_duplicates_and_short_shared_phrases_do_not_shuffle_text(spark, monkeypatch):
    phrase = generate_text(0, 40).encode()[:120].decode(errors="ignore")
    bodies = [generate_text(1 + n % 3, 300) for n in range(30)]
    bodies += [
        f"{generate_text(100 + n, 80)} {phrase} {generate_text(200 + n, 80)}"
        for n in range(30)
    ]
    rows = [
        *enumerate([*bodies, None, ""]),
        (None, bodies[0]),
        *[(3, generate_text(4, 300))] * 2,
    ]
    piece_counts = []
    original_in_bounded_groups = match_extension._in_bounded_groups

    def spy_in_bounded_groups(pieces, slice_size):
        piece_counts.append(pieces.count())
        return original_in_bounded_groups(pieces, slice_size)

    monkeypatch.setattr(match_extension, "_in_bounded_groups", spy_in_bounded_groups)
    texts = materialize_texts(create_df(spark, rows))
    spans = repeated_passages.find_repeated_spans(texts, batches=1)
    assert remove_spans_and_collect(texts, spans) == sort_rows(
        compute_expected_byte_spans(rows, 400)
    )
    assert piece_counts == []


@pytest.mark.parametrize("sampling", [Sampling(8, 8), Sampling(12, 8), Sampling(13, 8)])
def test_prefilter_keeps_min_length_matches_without_shuffle(
    spark, monkeypatch, capsys, sampling
):
    length = sampling.min_length
    rng = random.Random(1)
    strings = [rng.randbytes(length).hex()[:length] for _ in range(200)]
    strings_with_padding = [(string, rng.randbytes(8).hex()) for string in strings * 2]
    rows = [
        (n, padding[:8] + string + padding[8:])
        for n, (string, padding) in enumerate(strings_with_padding)
    ]
    plans, original_store = [], Scratch.store

    def spy_store(scratch, df):
        plans.append(get_physical_plan(df, capsys))
        return original_store(scratch, df)

    monkeypatch.setattr(Scratch, "store", spy_store)
    texts = materialize_texts(create_df(spark, rows))
    spans = repeated_passages.find_repeated_spans(texts, sampling, batches=1)
    assert remove_spans_and_collect(texts, spans) == sort_rows(
        compute_expected_byte_spans(rows, length)
    )
    assert ["Exchange" in plan for plan in plans if "ShuffledHashJoin" in plan] == [
        False
    ]


def test_removal_report_matches_reference_on_sample_data(spark, sample_dir):
    rows = (
        jobs.read_table(spark, sample_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    sizes = {doc_id: len(text.encode()) for doc_id, text in rows}
    assert sort_rows(
        jobs.passage_removal_report(spark, sample_dir).collect()
    ) == sort_rows(
        (
            doc_id,
            sizes[doc_id],
            sizes[doc_id] - len(remaining),
            len(spans),
            hashlib.sha256(remaining).hexdigest(),
        )
        for doc_id, spans, remaining in compute_expected_byte_spans(rows, 400)
    )


@pytest.mark.parametrize(
    ("sampling", "batches", "slice_size"),
    [(WordSampling(), 1, 512), (WordSampling(), 1, 2), (WordSampling(12, 9), 3, 3)],
)
def test_word_spans_match_reference_for_any_batch_count_and_slice_size(
    spark, sampling, batches, slice_size
):
    length = sampling.min_length
    rng = random.Random(slice_size)
    passages = [generate_text(n, 3 * length).split() for n in range(3)]
    bodies = [
        None,
        "",
        " \n",
        "ha " * length,
        "ho " * (length + 1),
        *[generate_text(8, length)] * 9,
    ]
    for n in range(60):
        start = rng.randrange(2 * length)
        fragment = rng.choice(passages)[
            start : start + rng.randint(length - 3, length + 6)
        ]
        words = [
            generate_text(100 + n, rng.randint(0, 9)),
            *fragment,
            generate_text(200 + n, rng.randint(0, 9)),
        ]
        bodies.append(rng.choice([" ", "\n", " \t"]).join(words))
    rows = [
        *enumerate(bodies),
        (None, generate_text(8, length)),
        *[(3, generate_text(9, length))] * 2,
    ]
    texts = materialize_texts(create_df(spark, rows))
    spans = repeated_passages.find_repeated_spans(texts, sampling, batches, slice_size)
    actual = texts.join(spans, "key", "left").select("key.doc_id", "spans").collect()
    assert sort_rows(
        (doc_id, list(map(tuple, doc_spans or []))) for doc_id, doc_spans in actual
    ) == sort_rows(compute_expected_word_spans(rows, length))


def test_over_fifty_repeated_words_are_reported_even_if_too_short_to_remove(
    spark, tmp_path
):
    def make_words(prefix, count):
        return " ".join(f"{prefix}{n}" for n in range(count)).encode()

    above_threshold = make_words("a", 51)
    at_threshold = make_words("b", 50)
    removable = make_words("lengthy", 60)
    # The invalid UTF-8 byte is synthetic test data.
    texts = [
        b"\xff " + above_threshold,
        above_threshold.replace(b" ", b"\n") + b" end",
        at_threshold,
        at_threshold,
        None,
        removable,
        removable,
    ]
    documents = create_df(spark, enumerate(texts), "doc_id bigint, text binary")
    documents = documents.withColumn("text", documents.text.cast("string"))
    documents.write.parquet(f"{tmp_path}/documents.parquet")

    def make_unchanged_row(doc_id, repeated_words):
        text = texts[doc_id] or b""
        return doc_id, len(text), 0, 0, hashlib.sha256(text).hexdigest(), repeated_words

    report = jobs.repeated_passage_report(spark, str(tmp_path))
    assert report.schema.simpleString() == (
        "struct<doc_id:bigint,n_bytes:bigint,n_removed:bigint,n_spans:bigint,"
        "kept_sha256:string,n_repeated_words:bigint>"
    )
    assert sort_rows(report.collect()) == [
        *(
            make_unchanged_row(n, repeated_words)
            for n, repeated_words in enumerate([51, 51, 0, 0, 0])
        ),
        *(
            (n, len(removable), len(removable), 1, hashlib.sha256().hexdigest(), 60)
            for n in (5, 6)
        ),
    ]


def test_words_differing_in_any_byte_map_to_distinct_symbols():
    base_words = [b"a" * size for size in range(1, 40)]
    words = base_words + [
        word[:k] + b"\0" + word[k + 1 :]
        for word in base_words
        for k in range(len(word))
    ]
    texts = pa.array([b" ".join(words), b"", b"\t\n\v\f\r".join(words)])
    symbols, offsets = WordSampling().symbols(texts)
    assert offsets.tolist() == [0, len(words), len(words), 2 * len(words)]
    assert symbols[: len(words)].tolist() == symbols[len(words) :].tolist()
    assert len(set(symbols)) == len(words)


def test_passage_removal_rejects_word_sampling(spark):
    with pytest.raises(ValueError, match="in bytes"):
        repeated_passages.remove_repeated_passages(create_df(spark, []), WordSampling())


def test_levels_compact_in_powers_of_two_across_restarts_and_scan_without_shuffle(
    spark, tmp_path
):
    sampling = Sampling(40, 8)
    scratch = Scratch(spark)
    rows = generate_overlapping_rows(40)
    level_sizes = []
    matches = []
    for batch in range(5):
        index = SuffixIndex(spark, "growing", str(tmp_path), buckets=2)
        runs = build_sorted_runs(
            materialize_texts(create_df(spark, rows[batch::5])), sampling
        )
        matches.append(index.add(runs, scratch))
        level_sizes.append([level.batches for level in index.levels])
    assert level_sizes == [[1], [2], [2, 1], [4], [4, 1]]

    plan = (
        index.merge_scan(Level(4, 1), Level(0, 4))._jdf.queryExecution().executedPlan()
    )
    assert "SortMergeJoin" in plan.toString() and "Exchange" not in plan.toString()
    index.drop()

    texts = materialize_texts(create_df(spark, rows))
    spans = repeated_passages.matches_to_spans(
        texts, reduce(DataFrame.union, matches), sampling
    )
    assert remove_spans_and_collect(texts, spans) == sort_rows(
        compute_expected_byte_spans(rows, 40)
    )


def test_passage_removal_preserves_columns_and_character_boundaries(spark):
    passage = generate_text(1, 100)
    long_text = generate_text(2, 200_000)
    # The characters around the passage share some bytes, so the match starts and ends mid-character.
    rows = [
        (1, f"Aé{passage}😀!"),
        (2, f"Bĩ{passage}😁?"),
        (3, f" {passage}"),
        (4, None),
        (5, long_text),
    ]
    documents = create_df(spark, rows).selectExpr("*", "-1L AS n_chars")
    cleaned_df = repeated_passages.remove_repeated_passages(
        with_clashing_columns(documents, "spans", "kept")
    )
    assert cleaned_df.columns == ["doc_id", "text", "n_chars", "spans", "kept"]
    assert sort_rows(row[:3] for row in cleaned_df.collect()) == [
        (1, "A!", 2),
        (2, "B?", 2),
        (4, None, -1),
        (5, long_text, -1),
    ]
