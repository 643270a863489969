"""Tests for extracting article text from HTML. All pages are synthetic."""

from __future__ import annotations

import re
from html import unescape

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from nichescope.llm.html_text import extract_main_text, main_text
from nichescope.llm.queries import page_texts
from tests.llm.corpora import generate_text, read_sample_rows
from tests.support import assert_rows, make_df, get_physical_plan, sample_folder

ONE = generate_text(1, 60)
TWO = generate_text(2, 40)
OTHER = generate_text(3, 30)
BODY = f"<h1>Title</h1><p>{ONE}</p><p>Short.</p><p>{TWO}</p><p>End.</p>"
ARTICLE = f"Title\n{ONE}\nShort.\n{TWO}\nEnd."
MENU = "<ul><li><a href='/a'>Home</a><li><a href='/b'>About us</a></ul>"
POSTS = "".join(
    f"<div class=z><b>reader{i}</b><p>{OTHER}</p><a href=#>Reply</a></div>"
    for i in range(40)
)

LAYOUTS = {
    "semantic": f"<header>Site</header><nav>{MENU}</nav><main><article>{BODY}</article><div>{OTHER}</div></main>"
    f"<aside>{OTHER}</aside><footer>{OTHER}</footer>",
    "named": f"<div id='cookieBanner'>{OTHER}</div><div class='post'>{BODY}</div>"
    f"<div class='comment-list'><article><p>{OTHER * 9}</p></article></div>",
    "nameless": f"<div>{MENU}</div><div>{OTHER}</div><div>{BODY}</div><div><p>{OTHER}</p></div><div>{OTHER}</div>",
    "obscure names": f"<div class=w><div class=x1>{OTHER}</div><div class=x2>{BODY}</div><div class=x3>{OTHER}</div>",
    "table": f"<table><tr><td>{MENU}<td>{BODY}<td>{OTHER}</table>",
    "one form around all": f"<form><div>{MENU}</div><div class='has-sidebar'>{BODY}</div></form>",
    "advert inside": f"<div>{BODY.replace('<p>End', f'<div class=ad-slot>{OTHER}</div><form>Join</form><p>End')}</div>",
    "heading in a header": f"<article>{BODY.replace('<h1>Title</h1>', '<header><h1>Title</h1>By Kim</header>')}",
    "wrapped paragraphs": f"<div class=c>{BODY.replace('p>', 'div>')}</div><div class=d>{OTHER}</div>",
    "unclosed": f"<title>Page</title><div>{BODY.replace('</p>', '')}</div><div hidden>{OTHER * 9}</div><!-- open",
    "line breaks in the source": f"<div>\n{BODY.replace(' ', chr(10) * 5)}\n</div>",
    "nameless thread": f"<div class=a>{BODY.replace('h1', 'h2')}</div><div class=b>{POSTS}</div>",
    "thread inside": f"<article>{BODY}<section><h3>Have your say</h3>{POSTS}</section></article>",
    "announced comments": f"<div class=a>{BODY}<h3>2 Comments</h3><p>{OTHER}</p><p>{OTHER}</p></div>",
    "comments as articles": f"<main><div>{BODY}</div><section><article><p>{OTHER * 9}</p></article></section></main>",
    "teaser as article": f"<div class=a>{BODY}</div><div><article><h3>Next</h3><p>{OTHER * 4}</p></article></div>",
    "settings as names": f"<div class='post comments-open'>{BODY}</div><div class=comments>{OTHER * 9}</div>",
    "split body": f"<div class=w><h1>Title</h1><div class=a><p>{ONE}</p></div><div class=ad>{OTHER}</div>"
    f"<div class=b><div class=c>Short.</div></div><div class=d><p>{TWO}</p><p>End.</p></div></div><p>{OTHER}</p>",
    "lead and body": f"<main><h1>Title</h1><div class=lead><p>{ONE}</p></div>"
    f"<div class=text><p>Short.</p><p>{TWO}</p><p>End.</p></div><div class=x>{OTHER}</div></main>",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_without_boilerplate(layout):
    assert (
        main_text(f"<!DOCTYPE html><html><body>{LAYOUTS[layout]}</body></html>")
        == ARTICLE
    )


def test_strips_markup_decodes_entities_and_normalizes_whitespace():
    html = """<style>p{}</style><script>let a = "</p><p>no";</script>
        <p title="a > b"> 1 &lt; 2 &amp;amp; <b>bo</b>ld&#x21;\t\n<a href=x>link</a> a < b<br>next<!-- <p>no --></p>"""
    assert main_text(html) == "1 < 2 &amp; bold! link a < b\nnext"


def test_preserves_article_tables_lists_and_sections():
    table_html = f"<div class=a><h1>T</h1><p>{ONE}</p><table><tr><th>k<th>v</tr><tr><td>1<td>2</table><p>End.</p></div>"
    assert main_text(table_html) == f"T\n{ONE}\nk\nv\n1\n2\nEnd."
    list_html = f"<article><p>{ONE}</p><ol><li>First<p>{TWO}</p></li><li>Then<p><a href=x>read this</a> too</ol></article>"
    assert main_text(list_html) == f"{ONE}\nFirst\n{TWO}\nThen\nread this too"
    section_html = f"<article><p>{ONE}</p><h2>Comments in code</h2><ul><li><a href=x>a long link</a> here</ul></article>"
    assert main_text(section_html) == f"{ONE}\nComments in code\na long link here"


def test_prefers_short_article_over_longer_boilerplate():
    assert (
        main_text(
            f"<div>Log in</div><article><p>Hi.</p></article><footer>{OTHER}</footer>"
        )
        == "Hi."
    )


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from(
            '<div> </div> <p> </p> <td> <article> <main> </b> <b> <h1> <a < > " = &# x'.split()
        )
    )
)
def test_handles_malformed_html(fragments):
    assert all(
        line == " ".join(line.split()) != ""
        for line in main_text(" ".join(fragments)).splitlines()
    )


def test_handles_edge_case_rows(spark):
    nested_html = "<div>" * 5000 + "word " * 200_000
    rows = [
        (1, None, "x"),
        (2, "", "x"),
        (None, "<p>😀</p>", "x"),
        (3, nested_html, "x"),
        (3, "<nav>only</nav>", "x"),
    ]
    pages_df = make_df("page_id long, html string, text string", rows)
    expected = [
        (1, "", 0),
        (2, "", 0),
        (None, "😀", 1),
        (3, "word " * 199_999 + "word", 999_999),
        (3, "", 0),
    ]
    assert_rows(extract_main_text(pages_df).drop("html"), expected)
    assert extract_main_text(pages_df.limit(0)).collect() == []


def test_extracts_sample_articles_without_shuffle(spark):
    def extract_expected_text(html: str) -> str:
        blocks = re.split(
            r"</?(?:h1|p|br)>", re.search("<article>(.*)</article>", html, re.DOTALL)[1]
        )
        return "\n".join(
            filter(
                None,
                (
                    " ".join(unescape(block.replace("<b>", "")).split())
                    for block in blocks
                ),
            )
        )

    result_df = page_texts(spark, sample_folder("sf0.01"))
    expected = [
        (page["page_id"], extract_expected_text(page["html"]))
        for page in read_sample_rows("pages", "sf0.01")
    ]
    assert_rows(result_df.select("page_id", "text"), expected)
    assert "Exchange" not in get_physical_plan(result_df)
