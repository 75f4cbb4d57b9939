"""Extract the main text of web pages as the maximum-scoring subsequence of their tokens.

Based on Pasternack and Roth, "Extracting Article Text from the Web with Maximum Subsequence
Segmentation" (2009). A word's score is the fraction of tokens of its kind found inside the article
on labelled pages. A tag's penalty is ``TAG_COST`` times the fraction of its kind found outside. A
single pass then finds the contiguous region with the highest total score.

A token's kind combines its name with whether it is inside the element marked up as the article or,
as a fallback, the densest container. If the page has neither, the kind is just the name. All three
variants are trained on every labelled page. Extraction is map-only and needs no shuffle.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendmap.functions.columns import ColumnOrName
from spendmap.llm import html_tokens
from spendmap.llm.html_tokens import (
    FURNITURE,
    LINK,
    OTHER,
    TEXT,
    Page,
    blocks,
    tokenize_page,
)
from spendmap.llm.page_zones import dense_zone, marked_zone

_LABELLED_COLUMNS = ("html", "main_text")

# Penalty, measured in words, for a tag that never appears inside an article.
TAG_COST = 3.25

# Smoothing: the prior's weight in labelled tokens, then the prior in-article probabilities.
PRIOR_TOKENS = 20
_PRIOR_BY_NAME = (
    dict.fromkeys(html_tokens.INLINE_TAGS | html_tokens.PROSE_TAGS, 0.9)
    | dict.fromkeys(html_tokens.LAYOUT_TAGS, 0.3)
    | {TEXT: 0.9, LINK: 0.1, FURNITURE: 0.1, OTHER: 0.5}
)
_PRIOR_BY_ZONE = {
    "marked ": 0.99,
    "not marked ": 0.001,
    "dense ": 0.9,
    "not dense ": 0.1,
}
_PRIOR = _PRIOR_BY_NAME | {
    zone + name: prior
    for zone, prior in _PRIOR_BY_ZONE.items()
    for name in _PRIOR_BY_NAME
}


@dataclass(frozen=True)
class TokenWeights:
    """Per-word or per-tag scores, keyed by token kind."""

    scores: Mapping[str, float]

    @classmethod
    def from_counts(cls, counts: Mapping[str, tuple[int, int]]) -> TokenWeights:
        """Build smoothed weights from the in-article and total token counts of each kind."""
        scores = {}
        for kind, prior in _PRIOR.items():
            n_inside, n_total = counts.get(kind, (0, 0))
            p_inside = (n_inside + PRIOR_TOKENS * prior) / (n_total + PRIOR_TOKENS)
            scores[kind] = (
                p_inside if kind.endswith((TEXT, LINK)) else -TAG_COST * (1 - p_inside)
            )
        return cls(scores)


def label_by_markup(pages: DataFrame, sample_pages: int = 5000) -> DataFrame:
    """Build ``html`` and ``main_text`` training rows from the pages that have article markup.

    Only about ``sample_pages`` pages are parsed, sampled by the hash of ``page_id``.
    """

    def extract_marked_text(html_batch: pa.Array) -> pa.Array:
        parsed = (tokenize_page(html.as_py() or "") for html in html_batch)
        texts = [
            _extract_region_text(page, span) if (span := marked_zone(page)) else None
            for page in parsed
        ]
        return pa.array(texts, pa.string())

    sample = pages.filter(
        F.pmod(F.xxhash64("page_id"), F.lit(max(pages.count(), 1))) < sample_pages
    )
    label_udf = F.arrow_udf(extract_marked_text, "string").asNondeterministic()
    return sample.select(
        "html", label_udf(F.make_valid_utf8("html")).alias("main_text")
    ).dropna()


def fit_weights(labelled_pages: DataFrame) -> TokenWeights:
    """Fit token weights from ``html`` and ``main_text``, whose blocks are separated by blank lines.

    The article spans from the first to the last page block that appears in ``main_text``. Rows
    with a null are skipped. If there are no rows, the weights come from the priors alone.
    """
    counts = labelled_pages.select(
        *(F.make_valid_utf8(name).alias(name) for name in _LABELLED_COLUMNS)
    ).dropna()
    counts = counts.mapInArrow(
        _count_token_kinds, "kind string, inside bigint, total bigint"
    )
    totals = counts.groupBy("kind").agg(F.sum("inside"), F.sum("total")).collect()
    return TokenWeights.from_counts(
        {kind: (n_inside, n_total) for kind, n_inside, n_total in totals}
    )


def main_text(html: ColumnOrName, weights: TokenWeights) -> Column:
    """Extract the article's text blocks in page order, separated by blank lines.

    Null input or a page without text gives an empty string. Character references are decoded, and
    whitespace within a block is collapsed to a single space. Score ties go to the first region.
    """

    def extract(html_batch: pa.Array) -> pa.Array:
        return pa.array(
            [extract_text(page.as_py() or "", weights) for page in html_batch],
            pa.string(),
        )

    return F.arrow_udf(extract, "string")(F.make_valid_utf8(html))


def extract_text(html: str, weights: TokenWeights) -> str:
    """Extract the main text of a single page, as described in ``main_text``."""
    page = tokenize_page(html)
    kinds = _iter_token_kinds(page, *next(_iter_zones(page)))
    return _extract_region_text(
        page, find_max_subarray(weights.scores[kind] * count for kind, count in kinds)
    )


def find_max_subarray(scores: Iterable[float]) -> range:
    """Return the range of the first maximum-sum subarray, which is empty if no score is positive."""
    best_range = range(0)
    best_sum = 0.0
    start = 0
    running_sum = 0.0
    for index, score in enumerate(scores):
        running_sum += score
        if running_sum > best_sum:
            best_range = range(start, index + 1)
            best_sum = running_sum
        elif running_sum <= 0:
            start, running_sum = index + 1, 0.0
    return best_range


def _iter_zones(page: Page) -> Iterator[tuple[str, range]]:
    """Yield the page's zones from most to least informative, ending with the whole page."""
    for name, find_zone in (("marked ", marked_zone), ("dense ", dense_zone)):
        if span := find_zone(page):
            yield name, span
    yield "", range(len(page.tokens))


def _iter_token_kinds(page: Page, zone: str, span: range) -> Iterator[tuple[str, int]]:
    """Yield each token's kind and the number of words or tags it represents."""
    for index, token in enumerate(page.tokens):
        kind = zone + token.name if index in span else f"not {zone}{token.name}"
        yield kind, token.words if token.name in (TEXT, LINK) else 1


def _extract_region_text(page: Page, region: range) -> str:
    """Return the full text of every block that overlaps ``region``."""
    return "\n\n".join(
        " ".join(text.split())
        for block, text in blocks(page.tokens)
        if block.start < region.stop and region.start < block.stop
    )


def _count_token_kinds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    inside_counts: Counter[str] = Counter()
    total_counts: Counter[str] = Counter()
    for batch in batches:
        for html, label in zip(*batch.to_pydict().values()):
            page = tokenize_page(html)
            label_blocks = {tuple(block.split()) for block in label.split("\n\n")}
            matched_blocks = [
                block
                for block, text in blocks(page.tokens)
                if tuple(text.split()) in label_blocks
            ]
            if not matched_blocks:
                continue
            # Include the first block's opening tag and the last block's closing tag.
            article_span = range(
                matched_blocks[0].start - 1, matched_blocks[-1].stop + 1
            )
            for zone in _iter_zones(page):
                for index, (kind, count) in enumerate(_iter_token_kinds(page, *zone)):
                    total_counts[kind] += count
                    inside_counts[kind] += count * (index in article_span)
    if total_counts:
        counts = {
            "inside": [inside_counts[kind] for kind in total_counts],
            "total": list(total_counts.values()),
        }
        yield pa.record_batch({"kind": list(total_counts), **counts})
