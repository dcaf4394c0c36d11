"""Tests for main text extraction. All pages are synthetic."""

from html import escape

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from curbcast.llm.main_text import extract_main_text, main_text
from curbcast.llm.tables import SCHEMAS
from curbcast.session import create_small_df
from tests.llm.corpus import prose

PARAGRAPHS = [prose(1), "Short.", prose(2, 30) + " <&> é😀", prose(3)]
BODY = "".join(f"<p>{escape(paragraph)}</p>" for paragraph in PARAGRAPHS)
LINKS = (
    "<ul>"
    + "".join(f"<li><a href='/{seed}'>{prose(seed, 6)}</a>" for seed in range(20))
    + "</ul>"
)
COMMENTS_HTML = "".join(
    f"<div><p>{prose(seed, 200)}</p></div>" for seed in range(10, 16)
)

LAYOUTS = {
    "semantic": f"<header>Site</header><nav>{LINKS}</nav><article>{BODY}</article><aside>{COMMENTS_HTML}</aside><footer>©",
    "unnamed": f"<div>{LINKS}</div><div><div>{BODY}</div></div><div><p>All rights reserved</p></div>",
    "named": f"<div id=cookieNotice>{prose(9)}</div><div class=post>{BODY}<div class=comments>{COMMENTS_HTML}</div></div>",
    "table": f"<table><tr><td>{LINKS}<td>{BODY}<tr><td>Imprint</table>",
    "intruders": f"<main>{BODY}<div class='ad'>Buy</div><form><p>Join</form>{LINKS}<p hidden>x<div role=alert>y</main>",
    "unclosed": f"<head><title>T</title><script>a='</p>'</script><body class=nav>{BODY.replace('</p>', '<b><br>')}",
    "divisions": f"<div>{LINKS}</div><div class='has-sidebar'>{BODY.replace('p>', 'div>')}</div>",
    "sections": f"<article>{BODY.replace('<p>', '<section><p>').replace('</p>', '</section>')}</article><p>Imprint",
    "wrapped": f"<div id=content><div>{BODY}</div><div><p>About us<p>Since 1999</div></div>",
    "breaks": f"<div>{LINKS}</div><div>{BODY.replace('<p>', '').replace('</p>', '<br> <br/>')}</div>",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_exact_article_text(layout):
    assert main_text(LAYOUTS[layout]) == "\n\n".join(PARAGRAPHS)


def test_keeps_sibling_elements_that_continue_the_article():
    page = f"<h2>Title</h2><div class=text>{BODY}</div><div>{LINKS}</div><div class=text>{BODY}</div><div>Imprint</div>"
    assert main_text(page) == "\n\n".join(["Title", *PARAGRAPHS * 2])


def test_keeps_short_section_next_to_long_section():
    assert main_text(
        f"<section>{BODY}</section><section><p>End</section>"
    ) == "\n\n".join([*PARAGRAPHS, "End"])


def test_headline_identifies_article_when_class_names_are_uninformative():
    other_content = f"<div class=b><p>{prose(4, 25)}<p>{prose(5, 25)}</div><div class=c><h3>Readers</h3>{COMMENTS_HTML}</div>"
    article = f"<div class=a><h1>Title</h1>{BODY}<h2 id=related-work>End</h2></div>"
    assert main_text(article + other_content) == "\n\n".join(
        ["Title", *PARAGRAPHS, "End"]
    )


def test_extracts_all_block_types_in_document_order():
    page = """<form id=page><header><h1><a href=/>Site</a></h1></header><article><header><h1>The\n title</h1></header>
        lead<p>in<i>line</i> <a href=x>link</a><span class=ad>buy</span>,<br>more&nbsp;&#x41;</p>tail<!-- note -->
        <ul><li>one<li>two</ul><blockquote>quote</blockquote><table><tr><td>a<td>b</table><p><a href=y>source</a>"""
    expected_blocks = [
        "The title",
        "lead",
        "inline link, more A",
        "tail",
        "one",
        "two",
        "quote",
        "a",
        "b",
        "source",
    ]
    assert main_text(page).split("\n\n") == expected_blocks


def test_ignores_boilerplate_when_article_is_short_or_missing():
    boilerplate = f"<nav>{LINKS}</nav><div class=ad>{prose(1)}</div><div>{LINKS}</div><footer>{prose(2)}</footer>"
    assert (main_text(f"{boilerplate}<article><p>Hi"), main_text(boilerplate)) == (
        "Hi",
        "",
    )


def test_handles_deeply_nested_and_very_long_pages():
    assert main_text("<div>" * 20_000 + "deep" + "</span>" * 20_000) == "deep"
    assert main_text("<p><b>word" * 20_000) == "\n\n".join(["word"] * 20_000)


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from(
            "<p> </p> <div> </div> <td> <li> <svg> </body> </h2> <h1> <![ <!-- &# < > a".split()
        )
    )
)
def test_malformed_html_yields_trimmed_blocks(parts):
    text = main_text("".join(parts))
    assert not text or all(
        block and block == " ".join(block.split()) for block in text.split("\n\n")
    )


def test_extracts_main_text_from_dataframe(spark):
    pages_df = create_small_df(
        spark, [(1, None, "<p>é😀"), (2, "u", None), (None, "u", "")], SCHEMAS["pages"]
    )
    assert extract_main_text(pages_df).select("text", "n_chars").collect() == [
        ("é😀", 2),
        ("", 0),
        ("", 0),
    ]
