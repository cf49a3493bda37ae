"""Test HTML-to-text extraction on synthetic pages."""

import random
import re

import pytest

from campaignmart.llm.html_text import extract_text, render
from campaignmart.llm.queries import page_texts
from campaignmart.sources.literals import create_literal_df
from tests.llm.corpus import random_text, with_conflicting_columns
from tests.support.results import to_multiset, column

LAYOUT_CASES = {
    "blocks": (
        "<h1>T</h1><p>a \n <b> b</b>c<br>d<p>e<div>f</div><div>g</div>",
        "T\n\na bc\nd\n\ne\n\nf\ng",
    ),
    "implied head": (
        "<!DOCTYPE html><html><head><title>t</title><meta a=b>body</body></html> after",
        "body after",
    ),
    "raw text": (
        '<script>a="</p><p>x"</script ><style>p{}</style>y<textarea>&lt;<b></textarea>',
        "y\n<<b>",
    ),
    "comments": ("a<!-- <p>b --><!-->c<?d?></>e<!-- open", "ace"),
    "references": (
        "&copy;&nbsp;&#65;&#x42;&amp;lt; &nope; 1 < 2",
        "© AB&lt; &nope; 1 < 2",
    ),
    "quoted attributes": ("<a title='a>b' data-x=\"hidden\" href=/it's>c</a>", "c"),
    "hidden": (
        "<p hidden>a<p>b<span STYLE='color:red; DISPLAY: none'>c</span><template><p>d</template>e",
        "be",
    ),
    "visibility": (
        "<div style='visibility:hidden'>a<i style='visibility:visible'>b</i><b>c</b></div>",
        "b",
    ),
    "style rules": (
        "<style>/* i{} */ @import 'x'; .no, U {display:none} #yes{display:inline} s{display:none!important}"
        "@media print { i {display:none} } p b {display:none}</style>"
        "<b class='x no'>a</b><b class=no id=yes>b</b><u>c</u><i>d</i><s style='display:inline'>e</s>",
        "bd",
    ),
    "folded": (
        "<details><summary>a</summary>b<p>c</details><details open>d</details><dialog>e</dialog>",
        "a\nd",
    ),
    "self-closing": ("<svg><defs/><title/><text>a</text></svg><div/>b", "a\nb"),
    "misnested": ("<b>a<p>b</b>c</p>d</p>e</div>f", "a\n\nbc\n\nd\n\nef"),
    "preformatted": (
        "a<pre>\n  b\r\n\n    <i>c</i>  d\n</pre>e",
        "a\n\n  b\n\n    c  d\n\ne",
    ),
    "lists": (
        "<ul><li>a<ol start=9><li>b<br>c<li>d</ol><li>e</ul>f",
        "- a\n  9. b\n     c\n  10. d\n- e\n\nf",
    ),
    "numbering": ("<ol reversed><li>a<li>b<li value=7>c</ol>", "3. a\n2. b\n7. c"),
    "indents": (
        "<dl><dt>a<dd>b<dt>c</dl><blockquote><p>d<p>e</blockquote>",
        "a\n  b\nc\n\n  d\n\n  e",
    ),
    "table": (
        "<table>stray<caption>cap<tfoot><td>sum<td>3<tbody><tr><th>name<th>n<tr><td>a<br>b<td>1<tr><td><td>2</table>",
        "stray\ncap\nname  n\na     1\nb\n      2\nsum   3",
    ),
    "spans": (
        "<table><tr><td rowspan=2>a<td colspan=2>wide cell<td>z<tr><td>b<td>c<td>d</table>",
        "a  wide cell  z\n   b  c       d",
    ),
    "wide characters": (
        "<table><tr><td>日本<td>a<tr><td>é<td>b</table>",
        "日本  a\né     b",
    ),
    "nested table": (
        "<table><td>a<td><table><td>b<td>c</table><td>d</table><td>e",
        "a  b  c  d\n\ne",
    ),
}


@pytest.mark.parametrize(("html", "text"), LAYOUT_CASES.values(), ids=LAYOUT_CASES)
def test_layout(html, text):
    assert render(html) == text


def test_malformed_html_renders_each_visible_word_exactly_once():
    rng = random.Random(0)
    tags = "p div b a li ul ol dd dl table tr td th tbody caption h1 h2 pre br select option button body x".split()
    for _ in range(1500):
        html = "".join(
            f"<{rng.choice(['', '', '/'])}{rng.choice(tags)}> w{n} " for n in range(40)
        )
        assert sorted(map(int, re.findall(r"w(\d+)", render(html)))) == list(
            range(40)
        ), html


@pytest.mark.parametrize(
    "opening", ["<div>", "<b>", "<ul><li>", "<table><td>", "<blockquote>"]
)
def test_deeply_nested_html_preserves_word_order(opening):
    html = "".join(f"{opening} w{n} " for n in range(3000))
    assert re.findall(r"w(\d+)", render(html)) == [str(n) for n in range(3000)]


@pytest.mark.parametrize(
    "unit", ["<", "<a ", "<!--", '<a b="', "&#1", "9", "</", "<style>/*", "<style>a{"]
)
def test_pathological_repetition_does_not_fail_or_hang(unit):
    assert render("start &#" + unit * 100_000).startswith("start")


def test_extracts_text_for_every_row(spark):
    long_text = random_text(1, 200_000)
    rows = [(1, None), (2, ""), (None, "<p>a"), (None, "<p>a"), (3, f"<p>{long_text}")]
    pages = with_conflicting_columns(
        create_literal_df(spark, rows, "page_id long, html string"), "text"
    )
    assert to_multiset(extract_text(pages).select("page_id", "text")) == {
        (1, ""): 1,
        (2, ""): 1,
        (None, "a"): 2,
        (3, long_text): 1,
    }
    assert extract_text(pages.limit(0)).isEmpty()


def test_strips_markup_and_scripts_from_sample_pages(spark, sample_dir):
    texts = column(page_texts(spark, sample_dir), "text")
    assert all(
        text and not re.search(r"</?(p|div|td)>|track\(", text) for text in texts
    )
