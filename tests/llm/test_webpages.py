"""Main-text extraction. All sites and pages here are made up for the tests."""

import html
import re

import pytest

from kinetrace.llm import queries
from kinetrace.llm.webpages.dom import Page
from kinetrace.llm.webpages.extraction import extract_main_text, extract_page_text
from tests.llm.corpus import collect_by_id, documents, prose
from tests.support import force_large_data_paths


def pages(spark, markup, urls, ids=None):
    return documents(spark, markup, ids, url=urls).withColumnsRenamed(
        {"doc_id": "page_id", "text": "html"}
    )


def unmarked_page(number: int) -> tuple[str, str]:
    """Return an HTML page with no semantic layout markup, and its expected article text."""
    title, *paragraphs = [
        prose(10 * number + n, 30 if n else 5) for n in range(2 + number % 3)
    ]
    sidebar = (
        "".join(f"<div>Fixed box {name}</div>" for name in "ABCD")
        + f"<div>{prose(-number - 999, 6)}</div>"
    )
    body = f"<h1>{title}</h1><p>{'<p>'.join(paragraphs)}<p>Thanks for reading.<div>Tell a friend</div>"
    markup = f"<div><ul><li>Home<li>News</ul></div><div>{body}</div><div>{sidebar}</div><div>Printed on day {number}</div>"
    return markup, "\n\n".join([title, *paragraphs, "Thanks for reading."])


@pytest.mark.parametrize(
    ("markup", "expected"),
    [
        ("", ""),
        ("bare  text &amp; 1 < 2", "bare text & 1 < 2"),
        ("<title>t</title><script>'</p>'</script><p>a<b>b</b>\n c<br>d", "ab c d"),
        ("<p>&lt;e&gt;&#233;<!-- <p>x -->", "<e>é"),
        (
            '<P title="a>b">one</P>two<hr>three<div>four</span></p>five',
            "one\n\ntwo\n\nthree\n\nfour\n\nfive",
        ),
        (
            "<header>site</header><article><header><h1>h</h1></header><p>p<footer>f</footer></article><p>x",
            "h\n\np",
        ),
        (
            "<p>a<button>b<svg>c</svg></button>d<span hidden>e</span><form><p>f</form><div id=comments><p>g",
            "ad",
        ),
        (
            "<main><article><p>a</article><section class='comment-list'><article>b</article></section></main>",
            "a",
        ),
        (
            "<form><div class=sidebar-layout><main><p>a</main><aside>b</aside></div></form>",
            "a",
        ),
        (
            "<table><tr><td>a<td>b<tr><td>c</table><ul><li>d<ul><li>e</ul><li>f</ul>",
            "\n\n".join("abcdef"),
        ),
        ("<nav>a</nav><article></article><div>b</div>", ""),
        ("<p>a<script>never closed", "a"),
        ("<h2 id=related-work>a</h2><p>b<h2 class=related>c</h2>", "a\n\nb"),
        (
            "<pre>a <span class=hljs-comment># b</span><i hidden>c</i></pre><p>d<span class=ad>e</span>",
            "a # b\n\nd",
        ),
        pytest.param("<div>" * 5000 + "deep", "deep", id="deep"),
    ],
)
def test_extracts_page_text_without_style_tree(markup, expected):
    assert extract_page_text(Page("site", markup), {}) == expected


def test_style_tree_removes_site_boilerplate_without_markup_hints(spark):
    markup, articles = zip(*map(unmarked_page, range(60)))
    urls = [f"https://{'big' if n < 54 else 'small'}.example/{n}" for n in range(60)]

    def extract_texts() -> tuple[str, ...]:
        actual = collect_by_id(
            extract_main_text(pages(spark, markup, urls), trust_markup=False), "page_id"
        )
        return tuple(actual[n]["text"] for n in range(60))

    assert extract_texts() == articles
    with force_large_data_paths(spark):
        assert extract_texts() == articles


@pytest.mark.parametrize("depth", [1, 70])
def test_removes_boilerplate_from_rare_site_layouts(spark, depth):
    markup, articles = zip(*map(unmarked_page, range(700)))
    markup = [
        "<div class=archive>" * depth * (n < 6) + page for n, page in enumerate(markup)
    ]
    actual = collect_by_id(
        extract_main_text(pages(spark, markup, ["https://big.example/"] * 700)),
        "page_id",
    )
    assert tuple(actual[n]["text"] for n in range(700)) == articles


def test_handles_edge_case_rows_and_site_with_only_duplicate_pages(spark):
    duplicate_page = "<nav>menu</nav><article><h1>title</h1><p>body</article>"
    long_text = prose(1, 300_000)
    markup = [None, "", f"<p>{long_text}", *[duplicate_page] * 5]
    ids = [0, 1, 2, 3, 3, 4, 5, None]
    extracted_df = extract_main_text(
        pages(spark, markup, [None, "no url", None, *["http://a.example"] * 5], ids)
    )
    rows = extracted_df.orderBy("page_id").select("text", "n_chars").collect()
    article = ("title\n\nbody", 11)
    assert list(map(tuple, rows)) == [
        article,
        ("", 0),
        ("", 0),
        (long_text, len(long_text)),
        *[article] * 4,
    ]


def test_extracts_all_articles_with_markup_hints_and_most_without(spark, data_dir):
    pages_df = queries.table(spark, data_dir, "pages")
    articles = {}
    for page in pages_df.collect():
        article = re.search("<article>(.*)</article>", page.html, re.DOTALL)[1]
        blocks = (
            " ".join(html.unescape(part).split())
            for part in re.split("<[^>]*>", article)
        )
        articles[page.page_id] = "\n\n".join(filter(None, blocks))
    assert (
        dict(
            queries.html_extraction(spark, data_dir).select("page_id", "text").collect()
        )
        == articles
    )
    # Hosts with only one or two pages have no style tree.
    style_tree_rows = extract_main_text(pages_df, trust_markup=False).collect()
    assert sum(
        row.text == articles[row.page_id] for row in style_tree_rows
    ) > 0.75 * len(articles)
