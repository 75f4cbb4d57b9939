"""Tests for license scanning, using synthetic notices and a brute-force reference scanner."""

import re

import pytest
from hypothesis import Phase, given, settings
from hypothesis import strategies as st

from spendmap.llm import jobs
from spendmap.llm.licenses import Signature, load_default_signatures, scan_licenses
from tests.llm.support import create_df, sort_rows, many_examples, generate_text
from tests.support import get_physical_plan

NOTICES = {
    None: [],
    "": [],
    "Ein Haus mit Garten, sent cc by e-mail.": [],
    "Licensed under CC BY-NC 4.0.": ["cc-by-nc"],
    "CC-BY-NC-SA, or else cc\nby": ["cc-by", "cc-by-nc-sa"],
    "See https://creativecommons.org/licenses/by-nc-nd/4.0/": ["cc-by-nc-nd"],
    "the GNU General Public License, version 3.": ["gpl-3.0"],
    "GNU Lesser General Public License, version 2.1": ["lgpl-2.1"],
    "GNU Affero General Public License": ["agpl"],
    "This is not licensed under the GPL. Released under the MIT License.": ["mit"],
    "SPDX-License-Identifier: MIT-0": ["mit-0"],
    "Licensed under the Apache License, Version 2.0.": ["apache-2.0"],
    "Copyright (c) 2019 Someone. ALL RIGHTS RESERVED.": ["copyright", "reserved"],
    "Tous droits réservés; not in the public domain": ["reserved"],
    "acc by, cc byé, all rights reservedly": [],
}


def split_words(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def scan_without_prefilter(text, signatures):
    normalized_text = f" {' '.join(split_words(text))} "
    detections = []
    for index, signature in enumerate(signatures):
        for match in re.finditer(f" ({signature.pattern})(?= )", normalized_text):
            start = normalized_text.count(" ", 0, match.start())
            detections.append(
                (
                    start,
                    start + match[1].count(" "),
                    index,
                    signature.label,
                    signature.priority,
                )
            )

    def suppresses(a, b):
        if a[4] != b[4]:
            return a[4] > b[4] and a[0] <= b[1] and b[0] <= a[1]
        return a[0] <= b[0] and b[1] <= a[1] and (a[:2] != b[:2] or a[2] < b[2])

    return [
        (*detection, any(suppresses(other, detection) for other in detections))
        for detection in sorted(detections)
    ]


def run_license_scan(spark, texts, signatures=None):
    scans_df = create_df(spark, enumerate(texts)).select(
        "text", scan_licenses("text", signatures)
    )
    return dict(scans_df.collect())


@pytest.fixture(scope="module")
def examples():
    """Generate a few matching texts for every default signature."""
    matches = set()
    for signature in load_default_signatures():

        @settings(many_examples, max_examples=6, phases=[Phase.generate])
        @given(
            st.from_regex(
                signature.pattern.replace(r"\S+", "w").replace(r"\d", "4"),
                fullmatch=True,
            )
        )
        def collect_match(text):
            matches.add((signature, text))

        collect_match()
    return sorted(matches, key=repr)


def test_every_match_contains_its_signature_keyword(examples):
    assert len(load_default_signatures()) > 200
    assert [
        text for signature, text in examples if signature.keyword not in text.split()
    ] == []


def test_prefiltered_bounded_scan_matches_brute_force(spark, examples):
    phrases = [text for _, text in examples]
    texts = [" ".join(phrases[n : n + 7]) for n in range(0, len(phrases), 5)] + list(
        NOTICES
    )
    for text, scan in run_license_scan(spark, texts).items():
        assert scan.detections == scan_without_prefilter(
            text, load_default_signatures()
        )


def test_known_notices_get_expected_labels(spark):
    scans = run_license_scan(spark, NOTICES)
    assert {text: scan.labels for text, scan in scans.items()} == NOTICES
    assert all(
        (scan.score > 0) == bool(scan.labels) and scan.score <= 1
        for scan in scans.values()
    )
    assert run_license_scan(spark, []) == {}


def test_plan_normalizes_once_without_extracting_and_rejoining_words(spark, capsys):
    texts_df = spark.range(1).selectExpr("string(id) AS text")
    plan = get_physical_plan(
        texts_df.select(scan_licenses("text").alias("scan")), capsys
    )
    assert plan.count("lower(") == 1
    assert "regexp_extract_all" not in plan and "array_join" not in plan


def test_word_splitting_matches_reference_for_all_separators(spark):
    separators = [
        *map(chr, range(128)),
        "  ",
        " .",
        ". ",
        "\r\n",
        " - " * 5000,
        "\x85",
        "\xa0",
        "😀",
    ]
    texts = [
        None,
        "",
        *separators,
        *(sep.join(["", "See", "CC", "BY", "é", ""]) for sep in separators),
    ]
    scans = run_license_scan(spark, texts * 2)
    signatures = load_default_signatures()
    for text in texts:
        assert scans[text].n_words == len(split_words(text))
        assert scans[text].detections == scan_without_prefilter(text, signatures)


def test_invalid_utf8_bytes_are_treated_as_word_characters(spark):
    # This synthetic input deliberately contains invalid UTF-8 bytes.
    df = create_df(spark, [(b"\xff cc by, cc by\xc3",)], "text binary")
    ((scan,),) = df.select(scan_licenses(df.text.cast("string"))).collect()
    assert (scan.n_words, [detection[:2] for detection in scan.detections]) == (
        5,
        [(1, 2)],
    )


def test_detection_ties_are_broken_by_signature_order(spark):
    signatures = [
        Signature("first", 50, "a", "a b"),
        Signature("second", 50, "b", "a b|b c"),
    ]
    scans = run_license_scan(spark, ["a b", "a b b c"], signatures)
    assert (scans["a b"].labels, scans["a b b c"].labels) == (
        ["first"],
        ["first", "second"],
    )


def test_handles_long_text_with_many_notices(spark):
    (scan,) = run_license_scan(
        spark, [generate_text(1, 100_000) + " cc by nc" * 20_000]
    ).values()
    assert (scan.n_words, len(scan.detections), scan.labels) == (
        160_000,
        40_000,
        ["cc-by-nc"],
    )


def test_license_report_locates_base_phrases_in_sample(spark, sample_dir):
    labels = dict(zip(jobs.BASE_PHRASES, ["cc-by", "gpl", "reserved"]))

    def summarize_base_phrases(text):
        words = split_words(text)
        ngrams = (
            (i, " ".join(words[i : i + n]))
            for n in (2, 3)
            for i in range(len(words) - n + 1)
        )
        matches = {i: labels[ngram] for i, ngram in ngrams if ngram in labels}
        bounds = min(matches, default=None), max(matches, default=None)
        return (
            len(words),
            len(matches),
            *bounds,
            ",".join(sorted(set(matches.values()))),
        )

    rows = (
        jobs.read_table(spark, sample_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    report = jobs.license_report(spark, sample_dir).collect()
    assert sort_rows(row[:6] for row in report) == sort_rows(
        (doc_id, *summarize_base_phrases(text)) for doc_id, text in rows
    )
    assert all(
        {*r.base_labels.split(",")} - {""} <= {*r.labels.split(",")} for r in report
    )
