"""Tests for main-text extraction on synthetic sites with known article text."""

import html
import re

import pytest

from bidlens.llm import style_tree
from bidlens.llm.queries import main_text
from bidlens.llm.style_tree import extract_main_text
from tests.comparison import assert_same_rows
from tests.llm.corpora import pages, random_text, read_table_rows

SINGLE_PAGES = {
    "<p>a &amp;\n <b>b</b>old&nbsp;&#x1F600;<br>1 < 2<p>next": "a & bold \U0001f600\n1 < 2\nnext",
    '<title>t</title><script>a="</p>"</script><!-- <p>x --><P title="a>b">text</P><style>': "text",
    "<header>h</header><nav>n</nav><div>text</div><aside>a</aside><form>f</form>": "text",
    '<div class="cookieNotice">c</div><p hidden>h<p>text<div id="comments"><p>c</p></div>': "text",
    "<p>offer</p><article><header><h1>T</h1></header>text<footer>f</footer></article>": "T\ntext",
    '<form><div class="sidebar-layout"><main>text</main><nav>n</nav></div></form>': "text",
    '<div>text</div><div><h3>More</h3><ul><li><a href="/">another story</a></ul></div>': "text",
    '<ul><li>one<li>two</ul><table><tr><td>a<td>b <a href="/">c</a></table>': "one\ntwo\na\nb c",
    "<div>" * 5000 + "deep</span></section>": "deep",
    "<p>&#" + "9" * 5000 + ';<a href="': "\ufffd",
    '<div class="k"><h1>T</h1>the story</div><div class="q">a remark</div>': "T\nthe story",
    "<form><nav>n</nav><div><h2 id=social-life>S</h2><button>text</div></form>": "S\ntext",
    '<div>the story</div><article class="comment">a longer remark</article>': "the story",
    '<article class="comment">an opinion piece</article>': "an opinion piece",
    '<p>a <span hidden>x <span>y</span> z</span>b <ins class="ad">buy</ins>c': "a b c",
    '<p>a<span style="display: none">x<p><span class="comment"># code</span>': "a\n# code",
    "<nav>only a menu</nav>": "",
    "": "",
    None: "",
}


def unlabelled_page(page_id, article):
    """Build a page with more boilerplate than article text and no markup to distinguish them."""
    paragraphs = "".join(f"<p>{line}</p>" for line in article.split("\n"))
    return (
        f"<div>{random_text(-1, 80)}</div>"
        f'<div>{paragraphs}<div class="x{page_id}">{random_text(-2)}</div></div>'
        f"<div><div>Visitor {page_id}</div><div>{random_text(-3 - page_id % 2)}</div></div>"
    )


@pytest.mark.parametrize("bound", [1000, 0], ids=["broadcast", "joined"])
def test_removes_site_boilerplate_without_semantic_markup(spark, monkeypatch, bound):
    monkeypatch.setattr(style_tree, "BROADCAST_NODES", bound)
    texts = [
        f"Summary\n{random_text(100 + n, 20)}\n{random_text(200 + n)}"
        for n in range(10)
    ]
    articles = dict(enumerate(texts + texts[:1] * 5))
    hosts = ("http://www.a.example/", "https://A.example:8080/")
    rows = [
        (n, f"{hosts[n % 2]}{n}", unlabelled_page(n, text))
        for n, text in articles.items()
    ]
    other_site_rows = [
        (50, "http://b.example/", f"<div>{random_text(-1, 80)}</div><div>text</div>")
    ] * 4
    same_html_rows = [
        (n, f"http://c.example/{n}", f"<div>{random_text(7)}</div>")
        for n in range(60, 64)
    ]

    result_df = extract_main_text(
        pages(spark, rows + other_site_rows + same_html_rows)
    ).select("page_id", "text")
    expected_other_sites = [(50, f"{random_text(-1, 80)}\ntext")] * 4 + [
        (n, random_text(7)) for n in range(60, 64)
    ]
    assert_same_rows(result_df, [*articles.items(), *expected_other_sites])


def test_standalone_pages_use_markup_heuristics(spark):
    rows = [(n or None, None, page) for n, page in enumerate(SINGLE_PAGES)]
    expected = [(page_id, None, SINGLE_PAGES[page]) for page_id, _, page in rows]
    assert_same_rows(extract_main_text(pages(spark, rows)), expected)


def test_extracts_full_article_from_each_corpus_page(spark, corpus_dir):
    expected = []
    for page_id, url, page in read_table_rows(
        corpus_dir, "pages", "page_id", "url", "html"
    ):
        article = (page or "").partition("<article>")[2].partition("</article>")[0]
        blocks = (
            " ".join(html.unescape(part).split())
            for part in re.split("<[^>]*>", article)
        )
        text = "\n".join(filter(None, blocks))
        expected.append((page_id, url, text, len(text)))
    assert_same_rows(main_text(spark, corpus_dir), expected)


def test_empty_input_returns_no_rows(spark):
    assert extract_main_text(pages(spark, [])).collect() == []
