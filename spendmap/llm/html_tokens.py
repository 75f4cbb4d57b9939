"""Tokenize HTML into tags and text runs, tolerating malformed markup as a browser does.

An element whose tag or attributes mark it as boilerplate, such as a menu, an ad or reader comments,
is collapsed into a single ``FURNITURE`` token and its text is dropped.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from html import unescape
from itertools import accumulate
from typing import NamedTuple

TEXT, LINK, FURNITURE, OTHER = "#text", "#link", "#furniture", "#other"

# HTML elements grouped by their effect on text flow.
INLINE_TAGS = frozenset(
    "a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark nobr q ruby s "
    "samp small span strike strong sub sup time tt u var wbr".split()
)
PROSE_TAGS = frozenset(
    "blockquote dd dl dt figcaption figure h1 h2 h3 h4 h5 h6 p pre".split()
)
LAYOUT_TAGS = frozenset(
    "address article aside body caption center details dialog div fieldset footer form head header "
    "hgroup hr html li main menu nav ol section summary table tbody td tfoot th thead tr ul".split()
)
_BLOCK_TAGS = PROSE_TAGS | LAYOUT_TAGS
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_MAIN_TAGS = ("article", "main")
_SIBLING_TAGS = frozenset("dd dt li option td th tr".split())
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer form header menu nav object select svg video".split()
)

# Keywords in a class, id or role that indicate boilerplate, and those that indicate main content.
_BOILERPLATE_KEYWORDS = frozenset(
    "ad ads adsbygoogle adv advert adverts advertisement advertising alert banner breadcrumb "
    "breadcrumbs comment comments complementary consent contentinfo cookie cookies dialog disqus "
    "footer gdpr header masthead menu modal nav navbar navigation newsletter notice pagination "
    "popup promo related replies reply search share sidebar signup social sponsor sponsored "
    "subscribe toolbar topbar widget".split()
)
_MAIN_KEYWORDS = frozenset("article articlebody content entry main post story".split())

_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)
      | <[!?][^>]*+>?
      | <(script|style|title|textarea|noscript|template|iframe)(?=[\s/>]).*?(?:</\1\s*>|\Z)
      | <(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)>?""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_LETTERS = re.compile("[a-z]+")


class Token(NamedTuple):
    """A tag, which may end a text block, or a text run with its word count."""

    name: str
    breaks: bool = False
    text: str = ""
    words: int = 0


class ElementSpan(NamedTuple):
    """An element's token index range, and whether it is marked as main content."""

    span: range
    name: str
    is_marked: bool


class Page(NamedTuple):
    """A page's tokens and its non-boilerplate layout elements, in document order."""

    tokens: list[Token]
    parts: list[ElementSpan]


@dataclass(slots=True)
class _Element:
    name: str
    attributes: str
    start: int
    end: int = 0
    closed: bool = False


_TAG_TOKENS = {
    name: Token(name, name in _BLOCK_TAGS) for name in INLINE_TAGS | _BLOCK_TAGS
}
_TAG_TOKENS["br"] = Token("br", text=" ")


def tokenize_page(html: str) -> Page:
    """Tokenize a page in linear time, dropping scripts, styles and comments."""
    tokens, elements = _scan(html)
    cum_words = list(
        accumulate((t.words if t.name == TEXT else 0 for t in tokens), initial=0)
    )
    cum_titles = list(accumulate((t.name in ("h1", "main") for t in tokens), initial=0))

    output: list[Token] = []
    index_map = [0] * (len(tokens) + 1)
    layout, cursor, article_end = [], 0, 0
    for element in elements:
        if element.start < cursor:
            continue
        role = _classify_element(element, within_article=element.start < article_end)
        # A class like "has-sidebar", a page-wide form or a missing end tag can wrap the article.
        is_definite_boilerplate = (
            element.closed
            and element.name in _BOILERPLATE_TAGS
            and element.name != "form"
        )
        wraps_article = cum_titles[element.end] > cum_titles[element.start] and (
            element.name in _MAIN_TAGS
            or 2 * (cum_words[element.end] - cum_words[element.start]) > cum_words[-1]
        )
        if role == FURNITURE and (is_definite_boilerplate or not wraps_article):
            stop = element.start + 1
            index_map[cursor:stop] = range(len(output), len(output) + stop - cursor)
            output += [
                *tokens[cursor : element.start],
                Token(FURNITURE, element.name in _BLOCK_TAGS),
            ]
            cursor = element.end
        elif element.name in LAYOUT_TAGS:
            layout.append((element, role == TEXT))
            if element.name == "article":
                article_end = max(article_end, element.end)
    index_map[cursor:] = range(len(output), len(output) + len(tokens) + 1 - cursor)
    output += tokens[cursor:]
    spans = [
        ElementSpan(range(index_map[e.start] + 1, index_map[e.end]), e.name, is_main)
        for e, is_main in layout
    ]
    return Page(output, spans)


def blocks(tokens: list[Token]) -> Iterator[tuple[range, str]]:
    """Yield the token index range and text of each non-blank block, preserving whitespace."""
    ends = [i for i, token in enumerate(tokens) if token.breaks]
    for prev_end, end in zip([-1, *ends], [*ends, len(tokens)]):
        if (
            text := "".join(token.text for token in tokens[prev_end + 1 : end])
        ).strip():
            yield range(prev_end + 1, end), text


def _scan(html: str) -> tuple[list[Token], list[_Element]]:
    """Return all tokens and the candidate boilerplate or layout elements, in document order."""
    tokens: list[Token] = []
    elements: list[_Element] = []
    stack: list[_Element] = []
    depth: Counter[str] = Counter()

    def close_element(name: str, has_end_tag: bool) -> None:
        while depth[name]:
            element = stack.pop()
            depth[element.name] -= 1
            element.closed = has_end_tag and element.name == name
            element.end = len(tokens) + element.closed
            if element.name == name:
                break

    parts = [*_MARKUP.split(html), None, None, None, None]
    for text, _, slash, name, attributes in zip(*[iter(parts)] * 5):
        if text:
            text = unescape(text)
            tokens.append(
                Token(LINK if depth["a"] else TEXT, False, text, len(text.split()))
            )
        if not name:
            continue
        name = name.lower()
        if slash:
            close_element(name, True)
        else:
            if name in _BLOCK_TAGS:
                close_element("p", False)
            if (
                name == "a"
                or name in _SIBLING_TAGS
                and stack
                and stack[-1].name == name
            ):
                close_element(name, False)
            if name not in _VOID_TAGS and (
                name in _TAG_TOKENS or not attributes.endswith("/")
            ):
                stack.append(_Element(name, attributes, len(tokens)))
                depth[name] += 1
                if attributes or name in _BOILERPLATE_TAGS or name in LAYOUT_TAGS:
                    elements.append(stack[-1])
        tokens.append(_TAG_TOKENS.get(name) or Token(OTHER))
    for element in stack:
        element.end = len(tokens)
    return tokens, elements


def _classify_element(element: _Element, within_article: bool) -> str | None:
    """Classify an element as boilerplate (``FURNITURE``), main content (``TEXT``) or neither."""
    if element.name in ("html", "body"):
        return None
    attrs = dict(_ATTRIBUTE.findall(element.attributes.lower()))
    hint_text = " ".join(
        attrs.get(attribute, "") for attribute in ("class", "id", "role", "itemprop")
    )
    hints = set(_LETTERS.findall(hint_text))
    is_boilerplate_tag = element.name in _BOILERPLATE_TAGS
    if within_article:
        hints.discard("header")
        is_boilerplate_tag &= element.name != "header"
    is_hidden = "hidden" in attrs or "display:none" in attrs.get("style", "").replace(
        " ", ""
    )
    if is_hidden or is_boilerplate_tag or hints & _BOILERPLATE_KEYWORDS:
        return FURNITURE
    return TEXT if hints & _MAIN_KEYWORDS or element.name in _MAIN_TAGS else None
