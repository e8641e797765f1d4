"""Tests for HTML main text extraction. All pages, including the malformed ones, are synthetic."""

import random
import re
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit, struct

from skyledger.llm.corpus import read_corpus_table
from skyledger.llm.html_extraction import (
    UNKNOWN,
    find_max_subarray,
    extract_main_text,
    fit_extraction_model,
)
from skyledger.llm.html_tokens import LINK_WORDS, WORDS
from tests.builders import make_df, values
from tests.llm.samples import get_executed_plan, generate_text

PAGES_SCHEMA = "page_id bigint, html string"
NAV_LINKS_HTML = "<ul>" + "<li><a href='/x'>Other page</a></li>" * 6 + "</ul>"
ARTICLE_TEXT = "The river rose all night and the mill stood in water by morning."


def make_html_page(content: str) -> str:
    return (
        "<!DOCTYPE html><html><head><title>Site</title><style>p{}</style>"
        "<script>if (a<b) write('</p><article>no')</script></head><body class='with-nav sidebar'>"
        f"<header><h1>Site</h1><nav>{NAV_LINKS_HTML}</nav></header><div>We use cookies. {ARTICLE_TEXT}</div>"
        f"{content}<aside><article>Teaser {ARTICLE_TEXT}</article></aside>"
        f"<section id=comments><article><p>{ARTICLE_TEXT * 9}</p></article></section>"
        "<footer>&copy; Site</footer></body></html>"
    )


@pytest.fixture(scope="module", params=["trained", "untrained"])
def model(request, spark):
    rng = random.Random(1)
    articles = [
        "".join(f"<p>{generate_text(rng, 80)}</p>" for _ in range(9)) for _ in range(30)
    ]
    rows = [
        (n, make_html_page(f"<article>{article}</article>"))
        for n, article in enumerate(articles)
    ]
    rows += [(30, None), (31, "no markup")]
    return fit_extraction_model(
        make_df(spark, PAGES_SCHEMA, rows if request.param == "trained" else [])
    )


@settings(deadline=None, database=None)
@given(st.lists(st.integers(-5, 5), max_size=25))
def test_max_subarray_matches_brute_force(scores):
    ranges = [
        (start, end) for end in range(len(scores) + 1) for start in range(end + 1)
    ]
    max_sum = max(sum(scores[start:end]) for start, end in ranges)
    assert sum(scores[slice(*find_max_subarray(scores))]) == max_sum


def test_word_weights_are_non_negative_and_tag_weights_are_negative(model):
    for (_, token_type), weight in model.weights.items():
        assert weight >= 0 if token_type in (WORDS, LINK_WORDS) else weight < 0
    assert model.weights[UNKNOWN, WORDS] > model.weights[UNKNOWN, LINK_WORDS]


@pytest.mark.parametrize(
    ("content", "expected"),
    [
        ("<h1>T</h1><p><b>One<br><p>Two</p><p>.</p>", "T\nOne\nTwo\n."),
        ("<p> a\n\tb&nbsp;&amp;lt; &#x41;&eacute; &am </p><p> </p>", "a b &lt; Aé &am"),
        (
            "<p><a href='a>b'>Un</a><i>bro</i><!-- <p>x -->ken 1 < 2</P>",
            "Unbroken 1 < 2",
        ),
        (
            f"<p>A</p><div class='top-ad'>Buy{NAV_LINKS_HTML}</div><form>Join<input></form><p>B",
            "A\nB",
        ),
        ("<p class=advert>Buy<p>A<ul><li class=share>Post<li>B</ul>", "A\nB"),
        (
            "<header><h1>T</h1><p>By me</p></header><p>A</p><footer>Tags</footer>",
            "T\nA",
        ),
        (
            "<h2 id=social-life>T</h2><p class='shadow tag-cookies'>A</p><p hidden>B</p>",
            "T\nA",
        ),
        ("<table><tr><td>1<td>2</table><script>x</script></span></div>3", "1\n2\n3"),
        ("<div class=comments-open><p>A<div id=readerComments>B</div></div>", "A"),
        ("", ""),
    ],
)
def test_extracts_full_tagged_article_without_boilerplate(model, content, expected):
    assert model.main_text(make_html_page(f"<article>{content}</article>")) == expected
    assert model.main_text(make_html_page(f"<main>{content}</main>")) == expected


def test_extracts_article_from_page_wrapped_in_form(model):
    assert (
        model.main_text(f"<form>Search<article><p>{ARTICLE_TEXT}</article></form>")
        == ARTICLE_TEXT
    )


def test_page_without_semantic_markup_falls_back_to_word_and_tag_weights(model):
    html = f"<div>Site</div>{NAV_LINKS_HTML}<h1>Flood</h1><p>{ARTICLE_TEXT}</p><p>{ARTICLE_TEXT}</p>{NAV_LINKS_HTML}<div>Imprint"
    assert model.main_text(html).endswith(f"{ARTICLE_TEXT}\n{ARTICLE_TEXT}")
    assert "Site" not in model.main_text(html) and model.main_text(NAV_LINKS_HTML) == ""


def test_precision_and_recall_on_held_out_pages_without_semantic_markup(
    spark, data_dir
):
    pages_df = read_corpus_table(spark, data_dir, "pages")
    is_held_out = col("page_id") % 4 == 0
    model = fit_extraction_model(pages_df.filter(~is_held_out))
    n_expected = n_extracted = n_correct = 0
    for html in values(pages_df.filter(is_held_out), "html"):
        stripped_html = re.sub(
            r"<(/?)(article|div|footer|nav)\b[^>]*>", r"<\1div>", html
        )
        expected, extracted = (
            Counter(model.main_text(page).split()) for page in (html, stripped_html)
        )
        n_expected = n_expected + expected.total()
        n_extracted = n_extracted + extracted.total()
        n_correct += (expected & extracted).total()
    assert n_correct > 0.99 * n_expected and n_correct > 0.9 * n_extracted


def test_learns_content_boundary_tags_from_labelled_regions(spark):
    def make_labelled_pages(content_tag: str, boilerplate_tag: str):
        html = f"<{content_tag}>one two three</{content_tag}>" * 4
        rows = [
            (n, html + f"<{boilerplate_tag}>four five</{boilerplate_tag}>" * 4)
            for n in range(50)
        ]
        return make_df(spark, PAGES_SCHEMA, rows), struct(lit(0), lit(len(html)))

    mixed_html = "<p>a b</p><p>c d</p><td>e f</td><td>g h</td>"
    assert (
        fit_extraction_model(*make_labelled_pages("p", "td")).main_text(mixed_html)
        == "a b\nc d"
    )
    assert (
        fit_extraction_model(*make_labelled_pages("td", "p")).main_text(mixed_html)
        == "e f\ng h"
    )


def test_returns_text_for_every_edge_case_page(spark, model):
    long_html = "<article>" + f"<div><p>{ARTICLE_TEXT}" * 30_000
    malformed_pages = [
        "<a href='" * 20_000,
        "<!--" + "<p>x" * 9,
        "<script>x",
        "</p>" * 9,
        "<",
    ]
    pages = [
        (1, None),
        (2, ""),
        (None, "plain"),
        (3, long_html),
        (4, "twice"),
        (4, "twice"),
    ]
    pages_df = make_df(
        spark, PAGES_SCHEMA, pages + list(enumerate(malformed_pages, 5))
    ).withColumn("text", lit("mine"))
    extracted_df = extract_main_text(pages_df, model)
    texts = [text for _, text in values(extracted_df, "page_id", "text")]
    assert texts == [
        "plain",
        "",
        "",
        "\n".join([ARTICLE_TEXT] * 30_000),
        "twice",
        "twice",
        *[""] * 4,
        "<",
    ]
    assert "Exchange" not in get_executed_plan(extracted_df)
    assert extract_main_text(make_df(spark, PAGES_SCHEMA, []), model).isEmpty()
