"""Tests for main text extraction on synthetic pages with known article text."""

import random
import re
from html import unescape

import pytest
from hypothesis import given
from hypothesis import strategies as st

from spendmap.llm import jobs
from spendmap.llm.main_text import (
    TokenWeights,
    find_max_subarray,
    extract_text,
    fit_weights,
    label_by_markup,
    main_text,
)
from tests.llm.support import (
    create_df,
    sort_rows,
    many_examples,
    generate_text,
    with_clashing_columns,
)

PRIORS = TokenWeights.from_counts({})
BODY = generate_text(1, 40)


def unmarked_page(seed):
    """Return the HTML and article text of a flat page with no markup or layout hints."""
    rng = random.Random(seed)
    blocks = [
        generate_text(rng.random(), rng.randint(2, 60))
        for _ in range(rng.randint(3, 6))
    ]

    def generate_boilerplate():
        cells = (
            f"<div>{generate_text(rng.random(), rng.randint(1, 4))}</div>"
            for _ in range(5)
        )
        return (
            f"<tr><a href=/>{generate_text(rng.random(), 9)}</a>{''.join(cells)}</tr>"
        )

    article = "".join(f"<li>{block}</li>" for block in blocks)
    return (
        f"<table>{generate_boilerplate()}<tr>{article}</tr>{generate_boilerplate()}</table>",
        "\n\n".join(blocks),
    )


def blog_page(seed):
    """Return the HTML and article text of a blog page with a long notice, sidebar and comments.

    Only odd seeds produce semantic class names.
    """
    rng = random.Random(seed)
    use_semantic_classes = seed % 2

    def sample_text(min_words, max_words):
        return generate_text(rng.random(), rng.randint(min_words, max_words))

    def wrap_in_div(class_name, html):
        return f"<div class={class_name if use_semantic_classes else f'c{rng.randrange(99)}'}>{html}</div>"

    blocks = [
        sample_text(3, 9),
        *(sample_text(3, 90) for _ in range(rng.randint(2, 9))),
    ]
    article = f"<h1>{blocks[0]}</h1>" + "".join(
        f"<p>{block}</p>" for block in blocks[1:]
    )
    comments = [
        f"<div><h4>{sample_text(1, 2)}</h4><p>{sample_text(5, 60)}</p></div>"
        for _ in range(seed % 7)
    ]
    sections = [
        wrap_in_div(
            "menu", "".join(f"<a href=/>{sample_text(1, 2)}</a> " for _ in range(8))
        ),
        wrap_in_div("notice", f"<p>{sample_text(20, 40)}</p>"),
        wrap_in_div(
            "wrap",
            wrap_in_div("post", article) + wrap_in_div("comments", "".join(comments)),
        ),
        wrap_in_div(
            "sidebar", f"<h3>{sample_text(1, 3)}</h3><p>{sample_text(20, 60)}</p>"
        ),
        wrap_in_div("footer", sample_text(5, 20)),
    ]
    return f"<body>{''.join(sections)}</body>", "\n\n".join(blocks)


@many_examples
@given(st.lists(st.integers(-5, 5), max_size=15))
def test_max_subarray_matches_brute_force(scores):
    max_sum = max(
        sum(scores[a:b]) for a in range(len(scores) + 1) for b in range(len(scores) + 1)
    )
    assert sum(scores[index] for index in find_max_subarray(scores)) == max_sum


@pytest.mark.parametrize(
    ("html", "expected"),
    [
        ("", ""),
        ("<nav><a>Home</a></nav><script>x</script>", ""),
        ("a < b &amp;&lt;c&gt; &#233;&#x4E2D; \n\t d", "a < b &<c> é中 d"),
        (
            "<P title='a>b'>un<B>bro</B>ken<br>line<p>next<!-- <p>no",
            "unbroken line\n\nnext",
        ),
        (
            '<script>var a="</p>";</script><style>p{}</style><title>T</title>Text',
            "Text",
        ),
        (
            f"<header><h1>Site</h1></header><div class='cookie-notice'>{generate_text(2, 90)}</div>"
            f"<main><article><header><h1>Title</h1></header><p>{BODY}</p>"
            f"<div class=ad><div>Buy</div> now</div><form>Sign up</form><ul><li>One<li><a>Two</a>"
            f"</ul></article><section id=comments><article>{generate_text(3, 300)}</article></section>"
            f"</main><aside>{generate_text(4, 90)}</aside><div>{generate_text(5, 30)}</div><footer>End</footer>",
            f"Title\n\n{BODY}\n\nOne\n\nTwo",
        ),
        (
            f"<form><div class='has-sidebar'><h1>Title</h1>{BODY}</div></form>",
            f"Title\n\n{BODY}",
        ),
        (
            f"<article class=comments-open><h1>Title</h1></article><div id=comments>{BODY}",
            "Title",
        ),
        (f"<nav><a>Home</a><article><h1>Title</h1><p>{BODY}", f"Title\n\n{BODY}"),
        (
            f"<article>Teaser</article><article>{BODY}<p hidden>No<p>Yes",
            f"{BODY}\n\nYes",
        ),
    ],
)
def test_extracts_expected_text_from_known_pages(html, expected):
    assert extract_text(html, PRIORS) == expected


@pytest.mark.parametrize(
    "part", ["<div>", "<a ", "<b>x", "</p>", "<!--", '<a b="', "<article>x"]
)
def test_pathological_markup_is_parsed_in_linear_time(part):
    assert set(extract_text(part * 50_000, PRIORS)) <= {"x", "\n"}


def test_fitted_weights_extract_articles_from_held_out_pages(spark):
    training_rows = [*map(unmarked_page, range(200)), (None, "x"), ("<p>x", None)]
    weights = fit_weights(
        create_df(spark, training_rows, "html string, main_text string")
    )

    def compute_accuracy(weights):
        pages = map(unmarked_page, range(1000, 1200))
        return (
            sum(extract_text(html, weights) == article for html, article in pages) / 200
        )

    assert compute_accuracy(weights) > 0.97 > 0.9 > compute_accuracy(PRIORS)
    assert weights.scores["#text"] > 0 > weights.scores["li"] > weights.scores["div"]


def test_weights_fitted_on_markup_labels_generalize_to_unmarked_pages(spark):
    pages_df = create_df(
        spark, [(n, blog_page(n)[0]) for n in range(200)], "page_id bigint, html string"
    )
    weights = fit_weights(label_by_markup(pages_df))
    held_out = map(blog_page, range(1000, 1400, 2))
    assert (
        sum(extract_text(html, weights) == article for html, article in held_out) / 200
        > 0.95
    )


def test_handles_nulls_duplicates_and_empty_input(spark):
    schema = "page_id bigint, html string"
    rows = [(1, None), (None, "<article>x</article>"), (2, "<p>y"), (2, "<p>y")]
    pages_df = with_clashing_columns(
        create_df(spark, rows, schema), "main_text", "text"
    )
    actual_df = pages_df.select(
        "page_id", main_text("html", fit_weights(label_by_markup(pages_df)))
    )
    assert sort_rows(actual_df.collect()) == sort_rows(
        [(1, ""), (None, "x"), (2, "y"), (2, "y")]
    )
    assert fit_weights(label_by_markup(create_df(spark, [], schema))) == PRIORS


def test_sample_page_texts_match_article_elements(spark, sample_dir):
    def extract_article(html):
        inner_html = html.partition("<article>")[2].partition("</article>")[0]
        parts = re.split("</?(?:p|h1)>", inner_html)
        blocks = (unescape(re.sub("<[^>]*>", "", part)).split() for part in parts)
        return "\n\n".join(" ".join(words) for words in blocks if words)

    pages = jobs.read_table(spark, sample_dir, "pages").collect()
    assert sort_rows(jobs.page_texts(spark, sample_dir).collect()) == sort_rows(
        (page_id, url, extract_article(html), len(extract_article(html)))
        for page_id, url, html in pages
    )
