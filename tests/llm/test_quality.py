"""Test the quality rules against a pure-Python reference implementation."""

import re
from collections import Counter

import pytest

from spendmap.llm import jobs
from spendmap.llm.quality import QualityRules, filter_documents, evaluate_documents
from tests.llm.support import create_df, sort_rows, generate_text, with_clashing_columns

SCHEMA = "doc_id bigint, text string, source string"
NOTICE = "Subscribe to our newsletter today"


def compute_expected_stats(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    ngrams = [tuple(words[n : n + 8]) for n in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeated_word_count = len(
        {n + k for n, ngram in enumerate(ngrams) if counts[ngram] > 1 for k in range(8)}
    )
    symbol_count = len(re.findall("[#*$%&|<>]", text))
    failed = len(words) < 20 or 100 * repeated_word_count > 30 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        repeated_word_count,
        failed,
    )


def test_stats_match_reference_on_edge_cases(spark):
    phrase = generate_text(0, 15)
    texts = [
        None,
        "",
        " \t\r\n\x0b\x0c",
        "a\xa0b\x1cc 😀 #*$%&|<>",
        "x\nx\n x\n\n\nx\r\nx",
        "la " * 8,
        "la " * 9,
        generate_text(1, 19),
        generate_text(1, 20),
        f"{phrase} {generate_text(2, 70)} {phrase}",
        f"{phrase} {generate_text(2, 69)} {phrase}",
        generate_text(3, 150_000),
    ]
    rows = [(n, text, None) for n, text in enumerate(texts)] + [
        (None, "no id", "a")
    ] * 2
    result_df = evaluate_documents(
        with_clashing_columns(create_df(spark, rows, SCHEMA), "kept", "key")
    )
    expected = [
        (n, *compute_expected_stats(text), not compute_expected_stats(text)[-1], 0)
        for n, text, _ in rows
    ]
    assert sort_rows(result_df.collect()) == sort_rows(expected)


def test_stats_match_reference_on_sample_data(spark, sample_dir):
    texts = dict(
        jobs.read_table(spark, sample_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    results = jobs.quality_verdicts(spark, sample_dir).collect()
    assert {row[0]: row[1:7] for row in results} == {
        doc_id: compute_expected_stats(text) for doc_id, text in texts.items()
    }
    assert not any(row.kept and row.base_failed for row in results)
    assert sum(row.kept for row in results) > 0.98 * sum(
        not row.base_failed for row in results
    )


@pytest.mark.usefixtures("either_join")
def test_removes_boilerplate_above_host_thresholds_and_drops_documents_left_too_short(
    spark,
):
    def make_boilerplate_page(n, host, word_count=30):
        return (
            n,
            f"{generate_text(n, word_count)}\n{NOTICE.upper() if n % 2 else NOTICE}, {2000 + n}!",
            host,
        )

    def make_clean_pages(doc_ids, host):
        return [(n, generate_text(n, 30), host) for n in doc_ids]

    above_count_limit = [make_boilerplate_page(n, "big") for n in range(4)]
    above_share_limit = [make_boilerplate_page(n, None) for n in range(10, 13)]
    at_count_limit = [make_boilerplate_page(n, "fair") for n in range(20, 24)]
    duplicates = [
        (n, make_boilerplate_page(30, "copied")[1], "copied") for n in range(30, 40)
    ]
    unchanged = (
        at_count_limit
        + duplicates
        + make_clean_pages(range(100, 130), "big")
        + make_clean_pages(range(200, 230), "fair")
    )
    short_page = make_boilerplate_page(4, "big", word_count=19)
    rows = [
        *above_count_limit,
        *above_share_limit,
        short_page,
        *unchanged,
        unchanged[0],
    ]

    documents = with_clashing_columns(
        create_df(spark, rows, SCHEMA), "row", "removed", "a.b"
    )
    filtered_df = filter_documents(documents, rules=QualityRules(max_line_documents=4))
    stripped = [
        (n, generate_text(n, 30), host)
        for n, _, host in above_count_limit + above_share_limit
    ]
    assert filtered_df.columns == documents.columns
    assert sort_rows(row[:3] for row in filtered_df.collect()) == sort_rows(
        [*stripped, *unchanged, unchanged[0]]
    )


def test_empty_input_returns_no_rows(spark):
    assert evaluate_documents(create_df(spark, [], SCHEMA)).collect() == []
