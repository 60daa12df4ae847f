"""Visible text of pages made up for the tests."""

from __future__ import annotations

import time

import pytest

from marketlens.llm.html_text import extract_text, page_text


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ('<div title="The hidden garden">visible</div>', "visible"),
        ("<div data-hidden=1 aria-hidden=true>shown</div><p hidden>no<p style='color:red; display : none'>no", "shown"),
        ("<p style=visibility:hidden>no</p><i title=it's>yes</i> <b title='a > b'>too</b>", "yes too"),
        ("<table><td>a<td>b<tr><td>c</table>", "a  b\nc"),
        ("<table><thead><th>x<th>y<tbody><td>1<td>2</table>", "x  y\n1  2"),
        ("<table><tr><form><td>in<td>form</form></table>", "in  form"),
        ("<table><tr>stray<td>cell</tr></table>", "stray\ncell"),
        ("<table><caption>Top</caption><tr hidden><td>no<tr><td>a<td hidden>no<td>b</table>", "Top\na  b"),
        ("<ol start=7><li>x<li>y</ol>", "7. x\n8. y"),
        ("a < b <3 &lt;i&gt; <!-- no > --> c <!doctype x> d", "a < b <3 <i> c d"),
        ("<p>kept<a href='never", "kept"),
        ("<div>" * 5000 + "deep<p hidden>no</p> text" + "</div>" * 5000 + "after", "deep text\nafter"),
    ],
)
def test_all_visible_text_is_shown(page, text):
    squeezed = "\n".join(line.rstrip() for line in page_text(page).split("\n") if line.strip())
    assert squeezed == text


@pytest.mark.parametrize("piece", ["<a ", "<div>", "<li>", "</p>", "<p><div>", '<a x="', "<!--", "<table><td>", "</script ", "<td>x", "<", "<b><i>"])
def test_a_megabyte_of_unclosed_markup_takes_linear_time(piece):
    start = time.perf_counter()
    page_text(piece * (250_000 // len(piece)))
    quarter = time.perf_counter() - start
    start = time.perf_counter()
    page_text(piece * (1_000_000 // len(piece)))
    assert time.perf_counter() - start < max(1.0, 8 * quarter)


def test_rows_of_pages(spark):
    rows = [(1, None, "x"), (1, "<b>a", "y"), (None, "", "z")]
    got = extract_text(spark.createDataFrame(rows, "page_id long, html string, text string"))
    assert sorted((tuple(r) for r in got.collect()), key=str) == [(1, ""), (1, "a"), (None, "")]
    assert extract_text(spark.createDataFrame([], "page_id long, html string")).isEmpty()
