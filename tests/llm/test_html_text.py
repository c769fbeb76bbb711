"""Tests for main-text extraction from synthetic HTML pages."""

import html
import re

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from basketrank.llm.html_text import extract_main_text, extract_page_text
from basketrank.llm.queries import page_texts
from tests.llm.corpora import sort_nulls_first, prose, with_conflicting_columns
from tests.support import rows, table

PAGES_SCHEMA = "page_id long, url string, html string"
FIRST, SECOND, OTHER = (" ".join(prose(60, seed).split()) for seed in range(3))
ARTICLE_HTML = f"<h1>Title</h1><p>{FIRST}</p><p>Yes.</p><p>{SECOND}</p><p>End.</p>"
ARTICLE_TEXT = f"Title\n\n{FIRST}\n\nYes.\n\n{SECOND}\n\nEnd."


def test_extracts_exact_article_text_from_sample_pages(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    expected = []
    for page in pq.read_table(f"{data_dir}/pages.parquet").to_pylist():
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        blocks = (
            " ".join(html.unescape(part).split())
            for part in re.split("<[^>]*>", article)
        )
        text = "\n\n".join(filter(None, blocks))
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert rows(page_texts(spark, data_dir)) == sorted(expected)


def test_text_density_finds_article_without_semantic_markup():
    boilerplate = "".join(
        f"<div><span><b><i>Item {n}</i></b></span></div>" for n in range(6)
    )
    page = f"<body><div>{boilerplate}</div><div>{ARTICLE_HTML}</div><div>{boilerplate}</div></body>"
    assert extract_page_text(page) == ARTICLE_TEXT


@pytest.mark.parametrize("wrapper", ["article", "div"])
@pytest.mark.parametrize(
    "furniture",
    [
        f"<nav>{OTHER}</nav>",
        f"<aside><p>{OTHER}</p></aside>",
        f"<footer>{OTHER}</footer>",
        f"<form><label>{OTHER}</label><input></form>",
        f'<div class="cookie-notice">{OTHER}</div>',
        f'<div id="ad_top">{OTHER}</div>',
        f'<section id="comments"><article><p>{OTHER * 5}</p></article></section>',
        f'<div style="display: none">{OTHER}</div>',
        f'<script>write("</p>{OTHER}")</script><style>p {{}}</style><!-- {OTHER} -->',
        '<ul><li><a href="/">Home</a><li><a href="/news">News</a></ul>',
    ],
)
def test_removes_boilerplate_around_and_inside_article(wrapper, furniture):
    article = f"<{wrapper}>{ARTICLE_HTML}{furniture}</{wrapper}>"
    assert (
        extract_page_text(f"<header>{OTHER}</header>{furniture}{article}{furniture}")
        == ARTICLE_TEXT
    )


@pytest.mark.parametrize("frame", ["<form>", '<div class="content-sidebar-wrap">'])
def test_keeps_article_inside_boilerplate_like_wrapper(frame):
    article = f'<article>{ARTICLE_HTML}<div class="share">{OTHER}</div></article>'
    comments = f'<div id="comments"><article>{OTHER * 5}</article></div>'
    page = f"Skip{frame}<header><h1>Site</h1></header>{article}<aside>{OTHER}</aside>{comments}"
    assert extract_page_text(page) == ARTICLE_TEXT


def test_teaser_with_headline_does_not_replace_article():
    def make_teaser(text):
        return f"<aside><article><h1>Next</h1><p>{text}</p></article></aside>"

    assert (
        extract_page_text(f"{make_teaser(OTHER * 5)}<div>{ARTICLE_HTML}</div>")
        == ARTICLE_TEXT
    )
    assert (
        extract_page_text(f"{make_teaser('Read on.')}<div><p>{FIRST}</p></div>")
        == FIRST
    )


@pytest.mark.parametrize("tag", ["article", "main"])
@pytest.mark.parametrize("text", ["Read about the harvest next week.", OTHER])
def test_keeps_article_and_adjacent_teaser_outside_boilerplate(tag, text):
    article = f"<div>{ARTICLE_HTML}</div>"
    teaser = f"<{tag}><p>{text}</p></{tag}>"
    assert extract_page_text(article + teaser) == f"{ARTICLE_TEXT}\n\n{text}"
    assert extract_page_text(teaser + article) == f"{text}\n\n{ARTICLE_TEXT}"


@pytest.mark.parametrize(
    "page, text",
    [
        ("<p>a &amp;amp; &lt;b&gt; &#233;&#x1F600;</p>", "a &amp; <b> é😀"),
        ("<p> in<b>li</b>ne \n\t <a href=x>link</a><br>on </p>", "inline link on"),
        (
            "<p><b>open<p>next<ul><li>one<li>two</ul></b></div>",
            "open\n\nnext\n\none\n\ntwo",
        ),
        (
            "<article><header><h1>Head</h1></header><p>Text</p></article>",
            "Head\n\nText",
        ),
        ('<form><main class="has-sidebar"><p>Text</p></main></form>', "Text"),
        ("<![odd]><title>Tab</title>just text", "just text"),
        ("<nav>Home</nav>", ""),
    ],
)
def test_parses_markup_like_a_browser(page, text):
    assert extract_page_text(page) == text


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.sampled_from('< > </ /> <! <![ <? -- & &# ; = " p div a script x \0'.split())
    )
)
def test_malformed_markup_does_not_raise(fragments):
    text = extract_page_text("".join(fragments))
    assert text == text.strip()


def test_extracts_text_for_all_edge_case_rows(spark):
    long_page = "<div>" * 5000 + f"<p>{FIRST}</p>" * 3000
    pages = [
        (1, None, None),
        (2, "u", ""),
        (None, "u", ARTICLE_HTML),
        (3, "u", ARTICLE_HTML),
        (3, "u", ARTICLE_HTML),
    ]
    pages_df = with_conflicting_columns(
        table(spark, [*pages, (4, "u", long_page)], PAGES_SCHEMA)
    )
    texts = [
        "",
        "",
        ARTICLE_TEXT,
        ARTICLE_TEXT,
        ARTICLE_TEXT,
        "\n\n".join([FIRST] * 3000),
    ]
    expected = [
        (*page[:2], text, len(text)) for page, text in zip([*pages, (4, "u")], texts)
    ]
    conflicting_df = pages_df.withColumns({"text": F.lit(1), "n_chars": F.lit("x")})
    assert rows(extract_main_text(conflicting_df)) == sort_nulls_first(expected)
    assert rows(extract_main_text(table(spark, [], PAGES_SCHEMA))) == []
