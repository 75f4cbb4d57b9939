"""Heuristics that locate a page's main content from its markup or, failing that, its layout.

A detected zone is only a signal. Its weight is learned from labelled pages.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from itertools import accumulate

from spendmap.llm.html_tokens import TEXT, Page, blocks

# Weight of a nested container's words in its parent's score, and the boost for containing a title.
NESTED_SHARE = 0.5
TITLE_FACTOR = 3

# Maximum distance, in words, at which a preceding title is attached to a container.
TITLE_DISTANCE = 30

_CONTAINER_TAGS = frozenset("article body center div form main section td".split())


class _PrefixSums:
    """Prefix sums of per-token values, for range sum queries over any span."""

    def __init__(self, values: Iterable[int]) -> None:
        self._before = list(accumulate(values, initial=0))
        self.total = self._before[-1]

    def __call__(self, span: range) -> int:
        return self._before[span.stop] - self._before[span.start]


@dataclass(slots=True)
class _Container:
    span: range
    words: float
    titles: int


def marked_zone(page: Page) -> range | None:
    """Return the span of the content-marked element with the most words, or a dominant descendant."""
    count_words, count_titles = _build_prefix_sums(page)
    marked_parts = [part for part in page.parts if part.is_marked]
    if not marked_parts:
        return None
    best = max(marked_parts, key=lambda part: count_words(part.span))
    for part in marked_parts:
        is_candidate = part.span.start in best.span and bool(
            count_titles(part.span)
        ) == bool(count_titles(best.span))
        has_most_words = 2 * count_words(part.span) > count_words(best.span)
        is_titled_article = part.name == "article" and count_titles(part.span)
        if (
            is_candidate
            and best.name != "article"
            and (is_titled_article or has_most_words)
        ):
            best = part
    is_titled_article = best.name == "article" and count_titles(best.span)
    return (
        best.span
        if is_titled_article or 4 * count_words(best.span) >= count_words.total
        else None
    )


def dense_zone(page: Page) -> range | None:
    """Return the span of the container with the most words in its direct child blocks.

    An article's paragraphs share one container, while comments and teasers are each nested in
    their own and so contribute less to the parent's score.
    """
    count_words, count_titles = _build_prefix_sums(page)
    block_starts = {block.start for block, _ in blocks(page.tokens)}
    count_blocks = _PrefixSums(
        index in block_starts for index in range(len(page.tokens))
    )
    containers: list[_Container] = []
    ancestors: list[_Container] = []
    for span, tag, _ in page.parts:
        if tag not in _CONTAINER_TAGS or count_blocks(span) < 2:
            continue
        while ancestors and span.start > ancestors[-1].span.stop:
            ancestors.pop()
        # Nested words are not discounted any further beyond two levels up.
        for depth, ancestor in enumerate(reversed(ancestors[-2:])):
            ancestor.words -= (
                count_words(span) * (1 - NESTED_SHARE) * NESTED_SHARE**depth
            )
        if ancestors:
            ancestors[-1].titles -= count_titles(span)
        ancestors.append(_Container(span, count_words(span), count_titles(span)))
        containers.append(ancestors[-1])
    if not containers:
        return None
    best = max(
        containers, key=lambda c: c.words * (TITLE_FACTOR if c.titles else 1)
    ).span
    h1_indices = [
        index for index in range(best.start) if page.tokens[index].name == "h1"
    ]
    if (
        h1_indices
        and not count_titles(best)
        and count_words(range(h1_indices[-1], best.start)) <= TITLE_DISTANCE
    ):
        return range(h1_indices[-2:][0], best.stop)
    return best


def _build_prefix_sums(page: Page) -> tuple[_PrefixSums, _PrefixSums]:
    """Return prefix sums of non-link word counts and of title (``h1``) tags."""
    word_sums = _PrefixSums(
        token.words if token.name == TEXT else 0 for token in page.tokens
    )
    return word_sums, _PrefixSums(token.name == "h1" for token in page.tokens)
