"""Tests for HTML text extraction. All pages are synthetic, and many are deliberately malformed."""

import re
import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from strongroom.llm.html_text import extract_text, visible_text
from tests.support import tuples

PAGES = {
    "blocks": (
        "<h1>T</h1><p>a\n  b</p><p></p><div>c</div><div><div>d</div></div>",
        "T\n\na b\n\nc\nd",
    ),
    "inline": ("un<b>brok</b>en <i> and </i> spaced", "unbroken and spaced"),
    "line breaks": ("a<br> b<br><br>c</br>d<br><p>e", "a\nb\n\nc\nd\n\ne"),
    "implied ends": (
        "<p><b>a<p>b<div>c</div>d</p>e<h1>f<h2>g</h1>h",
        "a\n\nb\n\nc\nd\n\ne\n\nf\n\ng\n\nh",
    ),
    "references": (
        "&lt;p&gt; &amp &copy; &#x1F31F;&nbsp;&bogus; &#" + "9" * 5000,
        "<p> & © \U0001f31f &bogus; �",
    ),
    "not markup": (
        "1 < 2 <3 <!-- <p> --><!DOCTYPE x><?pi?>ok<a href='>'>!</a><a b=",
        "1 < 2 <3 ok!",
    ),
    "raw text": (
        "<title>t</title><script>'</p><p>'</SCRIPT >a<style>p{}</style>b<script>c",
        "ab",
    ),
    "preformatted": ("x<pre>\n a  <b>b</b>\n\n c</pre>y", "x\n\n a  b\n\n c\n\ny"),
    "hidden": (
        "a<span hidden><span>x</span>x</span><p style='color:red; DISPLAY : none'>x<p>b"
        "<template><p>x</template><dialog>x</dialog>",
        "a\n\nb",
    ),
    "shown again": (
        "<i style=visibility:hidden>x<b style='visibility:visible'>a</b>x</i>b",
        "ab",
    ),
    "style sheet": (
        "<style>/* p{} */ .ad, P#top, i.x.y {DISPLAY: none} .code {white-space: pre}</style>"
        "<p id=top>x<p class='big ad'>x<p><i class=x>a</i><i class='y x'>x</i><b class=code>  b",
        "a  b",
    ),
    "cascade": (
        "<style>#a {display: inline} .h {display: none} b {display: inline}"
        ".i {display: none !important} .j {display: none} .j {display: inline}</style>"
        "<b class=h>x</b><b class=h id=a>a</b><b class=h style=display:inline>b</b>"
        "<b class=i style=display:inline>x</b><b class=j>c</b>",
        "abc",
    ),
    "rules in doubt": (
        "<style>.tab {display: none} .open > .tab {display: block} nav b {display: none}"
        "@media print {.p {display: none}} .q::after {content: '}'; display: none}</style>"
        "<style media=print>b {display: none}</style><template><style>b {display: none}</style>"
        "</template><b class=tab>a</b><b class=tab hidden>x</b><b class='p q'>b</b>",
        "ab",
    ),
    "late style sheet": ("<b class=h>x</b>a<style>.h {visibility: hidden", "a"),
    "styled blocks": (
        "<style>a {display: block}</style><a>a</a><a>b</a>c<b style=display:flex>d</b>",
        "a\nb\nc\nd",
    ),
    "drawings": ("<svg><defs/><desc>x</desc><title/><text>a</text></svg>b", "ab"),
    "nested lists": (
        "<ul><li>a<br>b<ol start=9><li>c<li>d<br>e</ol><li>f</ul>",
        "- a\n  b\n  9. c\n  10. d\n      e\n- f",
    ),
    "numbering": (
        "<ol type=I reversed><li>a<li>b</ol><ol type=a><li value=26>c<li hidden>x<li>d</ol>",
        "II. a\nI. b\n\nz. c\naa. d",
    ),
    "indentation": (
        "<dl><dt>a<dd>b<dt>c</dl><blockquote><p>d<p>e",
        "a\n  b\nc\n\n  d\n\n  e",
    ),
    "options": ("<select><option>a<optgroup><option>b<option>c</select>", "a\nb\nc"),
    "columns": (
        "<table><th>Name<th>Sum<tr><td>世界<td align=right>5<tr><td>a<br>longer<td>1234",
        "Name    Sum\n世界       5\na       1234\nlonger",
    ),
    "spans": (
        "<table><tr><td rowspan=2>a<td colspan=2>wide<td>z<tr><td>b<td>c<td>y<tr><td><td><td>d",
        "a  wide  z\n   b  c  y\n      d",
    ),
    "table parts": (
        "<table>stray<tfoot><td>f<tbody><td>b<thead><td>h<caption>c</table><td>after",
        "stray\nc\nh\nb\nf\n\nafter",
    ),
    "inner table": (
        "<table><td>a<td><table><td>b<td>c<tr><td>d</table></div><td>e",
        "a  b  c  e\n   d",
    ),
}
TAGS = "p div b a li ul ol dd table tr td th tbody caption pre h1 br select option button".split()
TAG_SOUP = st.lists(
    st.sampled_from(["", "", "", *(f"<{s}{tag}>" for tag in TAGS for s in ("", "/"))])
)


@pytest.mark.parametrize(("html", "text"), PAGES.values(), ids=PAGES)
def test_visible_text_matches_rendered_layout(html, text):
    assert visible_text(html) == text


@settings(max_examples=500, deadline=None, database=None, derandomize=True)
@given(TAG_SOUP)
def test_arbitrary_tag_order_does_not_drop_or_duplicate_text(tags):
    text = visible_text("".join(f"{tag}[{i}]" for i, tag in enumerate(tags)))
    assert sorted(map(int, re.findall(r"\[(\d+)]", text))) == list(range(len(tags)))


@pytest.mark.parametrize(
    "unit",
    [
        "<div>x",
        "<b>x</i>",
        "<ul><li>x",
        "<table><td>x",
        "<td rowspan=0>x<tr>",
        "<td>x<br>",
    ],
)
def test_deep_nesting_preserves_text_with_bounded_time_and_output_size(unit):
    start_time = time.process_time()
    text = visible_text("<table>" + unit * 20_000)
    assert text.count("x") == 20_000 and len(text) < 20_000 * 250
    assert time.process_time() - start_time < 10


@pytest.mark.parametrize(
    "rule",
    [".a.b%d{display:none}", "i%d .a{display:inline}", "(%d", "{%d", "'%d", "/*%d"],
)
def test_large_or_malformed_stylesheet_is_processed_in_bounded_time(rule):
    start_time = time.process_time()
    stylesheet = "".join(rule % i for i in range(20_000))
    page = (
        f"<style>{stylesheet} u{{display:none}}</style>" + "<b class=a>x</b>" * 20_000
    )
    assert visible_text(page) == "x" * 20_000
    assert time.process_time() - start_time < 10


def test_extract_text_returns_one_row_per_input_row(spark):
    rows = [
        (1, b"<p>a", "old"),
        (1, b"<p>a", "old"),
        (None, b"b\xff", ""),
        (3, None, ""),
        (4, b"", ""),
    ]
    pages = spark.createDataFrame(rows, "page_id long, html binary, text string")
    assert tuples(extract_text(pages)) == [
        (1, "a"),
        (1, "a"),
        (3, ""),
        (4, ""),
        (None, "b�"),
    ]
    assert tuples(extract_text(pages.limit(0))) == []
