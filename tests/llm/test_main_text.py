"""Main text of web pages; all pages are made up for these tests."""

from __future__ import annotations

import html

import pytest

from eventlake.llm.main_text import extract_main_text, main_text

from .conftest import sentence

LONG, OTHER = sentence(1, 60), sentence(2, 40)
MENU = '<ul><li><a href="/">Home</a></li><li><a href="/news">News</a></li></ul>'


@pytest.mark.parametrize(
    ("page", "expected"),
    [
        (None, ""),
        ("", ""),
        ("<nav>Home</nav><script>var a = '<p>no</p>'</script>", ""),
        ("plain <b>text</b>s", "plain texts"),
        # Everything around the article, longer than the article itself.
        (f"<title>T</title><header><h1>Shop</h1></header>{MENU}<article><h1>Title</h1><p>Short.</p></article><div class='ad'>{LONG}</div><p>{LONG}</p>", "Title\nShort."),
        # Unclosed elements, references, line breaks and white space.
        ("<article><p><b>A&amp;B &lt;p&gt;<br><p>c\n\t&nbsp; d<br>e<li>f</article></body>", "A&B <p>\nc d e\nf"),
        # Readers' comments, also without a class, and a form around the whole page.
        (f"<form id='page'><div class='with-sidebar'><article><p>Text.</p><article>{LONG}</article><div id='userComments'>{LONG}</div></article></div></form>", "Text."),
        # No article element: density and names decide.
        (
            f"<div id='siteHeader'><h1>Shop</h1></div><div>{MENU}</div><div><h1>Title</h1><div><p>{LONG}</p><p>Short.</p><p>{OTHER}</p></div></div><div class='sidebar'>{LONG}</div>",
            f"Title\n{LONG}\nShort.\n{OTHER}",
        ),
        (f"<div><a href='/'>Home</a> | <a href='/n'>News</a></div><h1>Title</h1><p>{LONG}</p>", f"Title\n{LONG}"),
        ("<main><table><tr><td>a<td>b<tr><td>c</table><ul><li>x<ul><li>y</ul><li>z</ul></main>", "a\nb\nc\nx\ny\nz"),
        ("<div>" * 5000 + "deep", "deep"),
    ],
)
def test_main_text(page, expected):
    assert main_text(page) == expected


def test_articles_come_back_whole():
    for seed in range(50):
        paragraphs = [sentence(100 * seed + i, 1 + seed * i % 70) for i in range(1 + seed % 9)]
        body = "".join(f"<p>{html.escape(text)}</p>" for text in paragraphs)
        page = f"<html><body><nav>{MENU}</nav><aside>{LONG}</aside><article>{body}</article><footer>{OTHER}</footer></body></html>"
        assert main_text(page) == "\n".join(paragraphs)


def test_tables_of_pages(spark):
    rows = [(1, None, "x", 5), (1, None, "x", 5), (None, "<p>Señor 𝄞</p>", None, None)]
    found = extract_main_text(spark.createDataFrame(rows, "page_id long, html string, text string, block int"))
    assert sorted(found.select("text", "n_chars", "block").collect()) == [("", 0, 5), ("", 0, 5), ("Señor 𝄞", 7, None)]
    assert extract_main_text(found.drop("text").limit(0)).count() == 0
