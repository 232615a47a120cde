"""Tests for HTML-to-text rendering. All markup, including the malformed cases, is synthetic."""

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stockwright.llm.html_text import extract_text, render
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    create_df,
    add_conflicting_columns,
)

SPACING_CASES = {
    "<h1>Title</h1><p> a\n b<b>c</b> <i> d </i></p><div>e</div>f": "Title\n\na bc d\n\ne\nf",
    "a<br>b<br><br>c<br><p>d<br></p><p></p><div>e<br></div>f": "a\nb\n\nc\n\nd\n\ne\nf",
    "<pre>\n a  b\n\n  <b>c</b></pre>d": " a  b\n\n  c\n\nd",
    "&lt;a&gt;&nbsp;&nbsp;&eacute;&#x41;&#00000000066; &amp 1 < 2": "<a>  éAB & 1 < 2",
    "<blockquote>a<p>b</blockquote><dl><dt>c<dd>d<dt>e</dl>": "  a\n\n  b\n\nc\n  d\ne",
    "a<span style='display:block'>b</span>c<div style='display:inline'>d</div>": "a\nb\ncd",
}
IMPLIED_TAG_CASES = {
    "<p>a<p>b<div>c</div>d</p>e": "a\n\nb\n\nc\nd\n\ne",
    "<p hidden>a<p>b": "b",
    "<head><title>t</title><meta>a</b></div>b": "ab",
    "<ul><li hidden>a<li>b</ul>": "* b",
    "<table><td hidden>a<td>b<tr hidden><td>c<tr><td>d</table>e": "b\nd\n\ne",
    "<div hidden><table><td>a</div>b</table></div>c": "c",
    "<a title='a>b' href=x>c</a><b d": "c",
}
VISIBILITY_CASES = {
    '<script>var t="</p><p>";</script><style>p{}</style>a<!-- <p>b -->c': "ac",
    "<div style='color:red; DISPLAY : none !important'>a<p>b</div>c": "c",
    "<p style='visibility:hidden'>a<b style='visibility:visible'>b</b>c": "b",
    "<template><p>a</template><noscript>b</noscript><dialog>c</dialog>d": "d",
    "<details><summary>a</summary>b<p>c</details><details open>d</details>": "a\nd",
    "<svg><title/><defs/><text>a</text></svg><textarea><b>&amp;</textarea>": "a<b>&",
    "a<script>never closed": "a",
}
LIST_CASES = {
    "<ul><li>a<br>b<ol start=9><li>c<li>d</ol><li><p>e</ul>": "* a\n  b\n  9. c\n  10. d\n\n* e",
    "<ol reversed><li>a<li>b<li value=7>c</ol>": "3. a\n2. b\n7. c",
    "<ul><li><li><ul><li>a</ul></ul>b": "* * a\n\nb",
}
TABLE_CASES = {
    "<table><caption>T</caption><tr><th>Name<th>Qty<tr><td>Green tea<td align=right>5</table>": (
        "T\nName       Qty\nGreen tea    5"
    ),
    "<table><tr><td rowspan=2>a<td colspan=2>long text<td>e<tr><td>b<td>c<td>d</table>": (
        "a  long text  e\n   b  c       d"
    ),
    "<table><tr><td>a<br>bb<td>c<tr><td>茶葉<td>d<tr><td><td>e</table>": (
        "a     c\nbb\n茶葉  d\n      e"
    ),
    "<table>stray<tr><td><table><td>a<td>b<tr><td>cc<td>d</table><td>e</table>": (
        "stray\na   b  e\ncc  d"
    ),
}
HTML_CASES = (
    SPACING_CASES | IMPLIED_TAG_CASES | VISIBILITY_CASES | LIST_CASES | TABLE_CASES
)


@pytest.mark.parametrize("html, text", HTML_CASES.items())
def test_renders_expected_text(html, text):
    assert render(html) == text


TAGS = "p div b a ul ol li dl dd table caption tbody tr td th pre h1 br option button svg".split()


@settings(deadline=None, database=None, max_examples=500)
@given(
    st.lists(
        st.tuples(st.sampled_from(["<%s>", "</%s>"]), st.sampled_from(TAGS)),
        max_size=40,
    )
)
def test_malformed_html_does_not_drop_or_duplicate_words(tags):
    html = "".join(
        f"{tag_format % tag} w{i} " for i, (tag_format, tag) in enumerate(tags)
    )
    assert sorted(map(int, re.findall(r"w(\d+)", render(html)))) == list(
        range(len(tags))
    )


@pytest.mark.parametrize(
    "piece",
    [
        "<div>w",
        "<ul><li>w",
        "<table><td>w",
        "<b>w<p>",
        "<td colspan=999 rowspan=0>w",
        "<tr><td rowspan=0>w",
    ],
)
def test_extreme_nesting_and_spans_preserve_text_with_bounded_output(piece):
    text = render("<table><td>" + piece * 3000)
    assert text.count("w") == 3000 and len(text) < 3000 * 600


def test_extracts_one_row_per_page_for_edge_cases_and_long_pages(spark):
    rows = [(1, None), (2, ""), (None, "<p>a"), (None, "<p>a"), (3, "<p>word" * 50_000)]
    pages_df = add_conflicting_columns(
        create_df(spark, "page_id long, html string", [*rows, (4, "&#" + "9" * 5000)])
    )
    extracted_rows = extract_text(pages_df).collect()
    long_text = "\n\n".join(["word"] * 50_000)
    assert [row.text for row in extracted_rows] == [
        "",
        "",
        "a",
        "a",
        long_text,
        "\ufffd",
    ]
    assert_conflicting_columns_preserved(extracted_rows)
