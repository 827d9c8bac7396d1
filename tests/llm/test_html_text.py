"""Rendered pages against what a reader sees."""

import pytest

from vendora.llm.html_text import render_pages, visible_text

PAGES = {
    "": "", None: "", "plain &amp; simple": "plain & simple",
    "<p>One<p>Two  <b>bold</b>\n text<div>box</div>after": "One\n\nTwo bold text\n\nbox\nafter",
    "<h1>T</h1>a<br>b<br><br>c<hr>d": "T\n\na\nb\n\nc\n\n---\n\nd",
    "<ul><li>a<li>b<ol start=3><li>x<li>y</ol><li>c</ul>": "- a\n- b\n  3. x\n  4. y\n- c",
    "<table><tr><th>Name<th>N<tr><td>long name<td>1<tr><td>b</td><td>22</table>after": "Name       N\nlong name  1\nb          22\n\nafter",
    "<table><tr><td rowspan=2>a<td>b<tr><td>c<tr><td colspan=2>wide cell here</table>": "a  b\n   c\nwide cell here",
    "<p>a<script>var t='</p>';if(a<b){}</script>b<style>p{}</style><!-- x > y -->c</p>": "abc",
    "<div hidden>x<p>y</div><p style='color:red; display: none'>z</p><span style='visibility:hidden'>w</span>seen": "seen",
    "<head><title>t</title></head><body>b<pre>  x\n\n  y</pre></body>": "b\n\n  x\n\n  y",
    "<head><title>t</title><body><p>Hello": "Hello",
    "<html><head><meta charset=utf-8><style>p{}</style>\n<p>One<p>Two": "One\n\nTwo",
    "<head><title>t</title>\n<!-- c --> bare &amp; text</head><p>more": "bare & text\n\nmore",
    "<head><noscript><img alt=pixel></noscript><template><p>x</template><link rel=a><head><html><body>seen": "seen",
    "<p>Sales<svg><title>tip</title><defs><text>d</text></defs><g><path d='M0'/><text x=1>Jan <tspan>1</tspan></text> <text>Feb</text></g></svg>end":
        "Sales\nJan 1\nFeb\nend",
    "a<svg/>b<svg><title/><svg><text display=none>x</text><foreignObject><div/>c<p>d</foreignObject>y</svg>z</svg>e": "ab\nc\n\nd\n\ne",
    "<input type=Submit value='Send &amp; close'> <input type=button value=Back> <input type=hidden value=x><input type=submit>": "Send & close Back",
    "</p></div>a < b <3 <b title='>'>c</b>": "a < b <3 c",
    '<p class=a">Hello</p><p class=b">World</p>': "Hello\n\nWorld", "<a title = 'x>y' href=a'b>c</a> it's": "c it's", "a</br>b": "a\nb",
    "<p>a<table><td><p>b<i><div>c</i>d</table>e": "a\n\nb\n\ncd\n\ne",
    "<table><tr><td><p>one<p>two</td><td>three</td></tr></table>": "one\n\ntwo\nthree",
}


@pytest.mark.parametrize("page", PAGES)
def test_layout(page):
    assert visible_text(page) == PAGES[page]


def test_very_deep_and_long_pages():
    assert visible_text("<b><div>" * 20000 + "x") == "x"
    assert len(visible_text("<p>word" * 50000).split()) == 50000
    assert visible_text("<a title='" * 2000) == ""


@pytest.mark.parametrize("page, words, length", [
    ("<i>" * 40000 + "<b>x</b>" * 40000, 1, 40000),
    ("<p><table><td>" + "<i>" * 40000 + "<div>x</div></b>" * 40000, 40000, 80000),
    ("<table>" + "<tr><td colspan=1000 rowspan=60000>x" * 20000, 20000, 40000),
    ("<ul><li>a" * 20000, 40000, 1200000),
    ("<table><tr>" + f"<td>{'y' * 70}" * 1000 + "<tr><td colspan=900><td>x" * 5000, 6000, 6000000)])
def test_pages_that_nest_or_span_without_end(page, words, length):
    """Each takes about a second or less, and its text does not grow out of proportion."""
    text = visible_text(page)
    assert len(text.split()) == words and len(text) <= length


def test_numbers_with_very_many_digits():
    long, zeros = "9" * 5000, "0" * 5000
    assert visible_text(f"&#{long};a&#{zeros}65;&#{zeros};") == "\ufffdaA\ufffd"
    assert visible_text(f"<ol start={zeros}7><li>a</ol><ol start={long}><li>b</ol>") == "7. a\n\n2147483647. b"
    assert visible_text(f"<table><tr><td colspan={long} rowspan={long}>a<td>b</table>") == "a  b"


def test_rows(spark):
    rows = spark.createDataFrame([(1, "<p>a", "old"), (1, "<p>a", "old"), (None, None, None)], "page_id long, html string, text string")
    found = render_pages(rows)
    assert found.columns == ["page_id", "text"] and sorted(r.text for r in found.collect()) == ["", "a", "a"]
    assert render_pages(rows.limit(0)).count() == 0
