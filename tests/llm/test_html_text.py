import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from moodmill.llm import queries
from moodmill.llm.html_text import find_dense_ranges, extract_main_text, main_text
from tests.llm.corpora import make_documents, sort_rows, collect_sorted_rows

# All pages defined here are synthetic.
FIRST_PARAGRAPH = "The mill ground its first sack of flour on Monday, after nine years of patient repair."
SECOND_PARAGRAPH = "Volunteers rebuilt the wheel from oak, and the stones came from a quarry up the valley."
ARTICLE_HTML = f"<h1>Mill turns</h1><p>{FIRST_PARAGRAPH}</p><p>Yes.</p><p>{SECOND_PARAGRAPH}</p><p>End.</p>"
ARTICLE_TEXT = "\n\n".join(
    ["Mill turns", FIRST_PARAGRAPH, "Yes.", SECOND_PARAGRAPH, "End."]
)
LINK_LIST_HTML = (
    "<ul>" + "<li><a href='/x'>A link with a rather long label</a>" * 9 + "</ul>"
)


def test_dense_ranges_are_bounded_by_gaps_and_require_a_density_peak():
    weights = [9, 0, 0, 0, 4, 100, 0, 0, 80, 3, 0, 0, 0, 12, 0, 0, 0, 70]
    assert [*find_dense_ranges(weights, window=3, surge=0.35)] == [
        range(4, 10),
        range(17, 18),
    ]


def test_keeps_regular_sections_next_to_very_long_paragraph():
    long_text = " ".join([FIRST_PARAGRAPH] * 12)
    section = f"<div><p>{FIRST_PARAGRAPH}</p><p>{SECOND_PARAGRAPH}</p></div>"
    page = f"<div>Sign in</div>{section}<div><p>{long_text}</p><p>Yes.</p></div>{section}<div>© Us</div>"
    assert extract_main_text(page) == "\n\n".join(
        [
            FIRST_PARAGRAPH,
            SECOND_PARAGRAPH,
            long_text,
            "Yes.",
            FIRST_PARAGRAPH,
            SECOND_PARAGRAPH,
        ]
    )


@pytest.mark.parametrize(
    "page",
    [
        ARTICLE_HTML,
        f"<div><div>{LINK_LIST_HTML}</div><div>Sign in</div></div>"
        f"<div><div>{ARTICLE_HTML}</div></div><div>© Us</div>",
        f"<div>Buy flour today</div><div>{ARTICLE_HTML}</div><div>All rights reserved</div>",
        f"<header>{FIRST_PARAGRAPH}</header><nav>{LINK_LIST_HTML}</nav>"
        f"<article>{ARTICLE_HTML}</article><aside>{FIRST_PARAGRAPH}</aside>",
        f"<div class='post has-sidebar'>{ARTICLE_HTML}</div><div id=userComments><p>{FIRST_PARAGRAPH * 9}</div>",
        "<main>"
        + ARTICLE_HTML.replace(
            "<p>Yes", "<div class=ad-slot>Buy</div><form>Go</form><p>Yes"
        ),
        f"<form>{LINK_LIST_HTML}<main><div class='post tag-social'>{ARTICLE_HTML}</div></main>{FIRST_PARAGRAPH}</form>",
        f"<TITLE>x</TITLE><script>a = '</p><p>{FIRST_PARAGRAPH}'</script>"
        f"{ARTICLE_HTML}<!-- <p>{FIRST_PARAGRAPH} --><style>p{{}}",
        f"<div role=alert>{FIRST_PARAGRAPH}</div><article>{ARTICLE_HTML}<p hidden>{FIRST_PARAGRAPH}</article><footer>{FIRST_PARAGRAPH}",
        "<article><header>"
        + ARTICLE_HTML.replace("</h1>", "</h1></header>").replace("</p>", ""),
        f"<article>{ARTICLE_HTML}<section><article><p>{FIRST_PARAGRAPH}</article></section></article>",
        f"<article><article>{ARTICLE_HTML}</article></article>",
        f"<article class='post comments-open'>{ARTICLE_HTML}<div class=comments>{FIRST_PARAGRAPH}</div></article>",
        f"<div class=content-sidebar-wrap><div>{ARTICLE_HTML}</div><div class=sidebar>{FIRST_PARAGRAPH}</div></div>",
        f"<form id=page><div class=menu>{FIRST_PARAGRAPH}</div><div>{ARTICLE_HTML}</div>",
        f"<main>{LINK_LIST_HTML}<article>{ARTICLE_HTML}</article><div>{LINK_LIST_HTML}</div></main>",
        f"<table><tr><td><a href=/>Home</a> <a href=/news>News</a><td>{ARTICLE_HTML}</table>",
        ARTICLE_HTML.replace("Mill turns", "<a href=/mill>Mill turns</a>"),
    ],
)
def test_extracts_article_from_varied_layouts(page):
    assert extract_main_text(page) == ARTICLE_TEXT


@pytest.mark.parametrize(
    "page",
    [
        "<div class=masthead><h1>Valley news</h1><p>Since 1901</div>",
        f"<div class=comments><p>{FIRST_PARAGRAPH}<p>{SECOND_PARAGRAPH}</div>",
        f"<aside>{ARTICLE_HTML}</aside>",
        f"<main>{LINK_LIST_HTML}</main>",
    ],
)
def test_boilerplate_only_page_returns_empty_text(page):
    assert extract_main_text(page) == ""


def test_handles_html_entities_whitespace_and_inline_markup():
    page = "<p title='a>b'> x &amp;lt; <b>y</b>z\n&#233;&nbsp; 1 < 2"
    page += "<br>on <a href=u>it</a><br> <br>next"
    assert extract_main_text(page) == "x &lt; yz é 1 < 2 on it\n\nnext"


@given(
    st.lists(
        st.sampled_from(
            [*"<>/=\"' a&;!-", "<p>", "</div>", "<nav>", "<main>", "&#x", "9"]
        )
    )
)
@settings(deadline=None)
def test_malformed_html_returns_trimmed_text(fragments):
    text = extract_main_text("".join(fragments))
    assert text == text.strip() and "  " not in text


@pytest.mark.parametrize(
    "piece", ["<", "<a ", "<a b='", "<!--", "<div>", "</b>", "<script", "&#", "1"]
)
def test_handles_pathological_html(piece):
    assert extract_main_text(f"<p>{FIRST_PARAGRAPH} &#{piece * 100_000}").startswith(
        FIRST_PARAGRAPH
    )


def test_handles_edge_case_rows(spark):
    long_page = ARTICLE_HTML * 5_000
    long_text = "\n\n".join([ARTICLE_TEXT] * 5_000)
    rows = [
        (1, None),
        (2, ""),
        (3, LINK_LIST_HTML),
        (None, ARTICLE_HTML),
        (4, ARTICLE_HTML),
        (4, ARTICLE_HTML),
        (5, long_page),
    ]
    expected = zip(rows, ["", "", "", *[ARTICLE_TEXT] * 3, long_text])
    actual_df = make_documents(spark, rows).select(
        "doc_id", main_text(F.col("text")).alias("main")
    )
    assert collect_sorted_rows(actual_df) == sort_rows(
        (row[0], text) for row, text in expected
    )
    assert make_documents(spark, []).select(main_text(F.col("text"))).collect() == []


def test_extracts_articles_from_corpus_pages(spark, corpus_dir):
    pages_df = queries.read_table(spark, corpus_dir, "pages")
    for row in (
        queries.extract_page_texts(spark, corpus_dir)
        .join(pages_df, "page_id")
        .collect()
    ):
        article = re.search("<article>(.*)</article>", row.html, re.DOTALL)[1]
        blocks = (
            " ".join(html.unescape(block).split())
            for block in re.split("<[^>]*>", article)
        )
        assert row.text == "\n\n".join(filter(None, blocks)) and row.n_chars == len(
            row.text
        )
