"""Tests for template inference and main text extraction. All pages and hosts are synthetic."""

import html
import re

import pytest

from deedworks.llm import reports
from deedworks.llm.main_text import extract_main_text
from deedworks.llm.markup import Page
from deedworks.llm.page_templates import TOP_LEVEL, infer_templates, nest_classes
from deedworks.sources.scratch import literal_table
from tests.builders import rows
from tests.llm.samples import prose, table, with_conflicting_columns

PAGES_SCHEMA = "page_id bigint, url string, html string"


def article(page_id: int) -> list[str]:
    return [
        prose(page_id, 5),
        *(
            prose(100 * page_id + k, 3 if page_id == 7 else 60)
            for k in range(1 + page_id % 3)
        ),
    ]


def make_non_semantic_page(page_id: int) -> str:
    """Build a page without semantic markup, so detecting boilerplate requires other pages from its host."""
    title, *paragraphs = article(page_id)
    menu = "".join(
        f"<li><a href='/{k}'>{prose(page_id + k, 2)}</a>"
        for k in range(2 + page_id % 4)
    )
    return (
        f"<html><body><div class=a><p>The Daily Example</p><ul>{menu}</ul></div>"
        f"<div class=b><div class=c><h1>{title}</h1><div class=d><p>{'<p>'.join(paragraphs)}"
        f"<p>Tell your friends!</p></div><div class=e>Printed on recycled electrons</div></div>"
        f"<div class=f><p>{prose(5000 + page_id, 25)}</p></div></div><div class=g>Page {page_id}</div>"
    )


def extract_texts(spark, pages: list[tuple]) -> list[str]:
    df = with_conflicting_columns(literal_table(spark, pages, PAGES_SCHEMA))
    extracted = extract_main_text(df, infer_templates(df))
    return [text for _, text in rows(extracted, "page_id", "text")]


@pytest.mark.parametrize(
    ("markup", "blocks"),
    [
        ("<p>a <b>b</b>c\n\t d<p>e<br>f", ["a bc d", "e", "f"]),
        ("<p>&lt;p&gt; &amp;amp; &#233;&#x1F600; &amp &am", ["<p> &amp; é😀 & &am"]),
        (
            '<script>var t="</p><p>x";</SCRIPT >a<style>p{}</style><!-- <p>y -->b',
            ["ab"],
        ),
        ("<p title=\"a>b\" data-x='c>'>1 < 2 <3</p>", ["1 < 2 <3"]),
        ("<b><p>a</b>b</p></div>c<p class=", ["ab", "c"]),
        ("<table><tr><td>a<td>b<tr><td>c</table>", ["a", "b", "c"]),
        ("<p>a<button>Buy</button> b<span hidden>c</span><!-- open", ["a b"]),
    ],
)
def test_parses_markup_into_visible_text_blocks(markup, blocks):
    assert [token.text for token in Page(markup).tokens if token.text] == blocks


def test_only_ordered_and_nested_classes_are_valid():
    classes = [[1, 2, 9], [3, 4], [5, 6], [7, 8], [10, 11], [12, 13]]
    page_tokens = [1, 3, 4, 3, 12, 13, 4, 5, 2, 6, 8, 7, 9]
    assert nest_classes(page_tokens, classes) == {0: TOP_LEVEL, 1: 1, 5: 3}


def test_template_removes_boilerplate_without_semantic_markup(spark, either_size):
    pages = [
        (n, f"https://News.example.com/{n}", make_non_semantic_page(n))
        for n in range(12)
    ]
    df = literal_table(spark, pages, PAGES_SCHEMA)
    templates = infer_templates(df)
    expected = [(n, "\n".join(article(n))) for n in range(12)]
    assert rows(extract_main_text(df, templates), "page_id", "text") == expected
    without_templates = rows(extract_main_text(df, templates.limit(0)), "text")
    assert all("Tell your friends!" in text for (text,) in without_templates)

    root, *children = templates.first().template
    assert (
        root.gap == TOP_LEVEL
        and children
        and all(child.gap in root.tokens for child in children)
    )


def test_removes_boilerplate_from_single_page_using_semantic_markup(spark):
    page = (
        "<body class='has-sidebar'><header><h1>Site</h1></header><nav>Home</nav>"
        "<div id=cookieNotice>We use cookies</div><div class='with-sidebar'><main><article>"
        "<header><h1>Title</h1></header><p>One.</p><div class='ad ad-3'>Buy</div>"
        "<ul><li>Two.<li><a href=x>Three.</a></ul><form><p>Email</p></form></article>"
        f"<section class=comments><article><p>{prose(0, 200)}</p></article></section></main>"
        "<aside>More</aside></div><footer>Legal</footer>"
    )
    assert extract_texts(spark, [(1, "http://a.example/", page)]) == [
        "Title\nOne.\nTwo.\nThree."
    ]


def test_shared_article_text_is_not_treated_as_boilerplate(spark):
    def make_page(page_id: int, title: str, *blocks: str) -> str:
        return f"<div>Banner</div><article><h1>{title}</h1><p>{'<p>'.join(blocks)}</article>{page_id}"

    articles = [article(1) if n % 3 else [*article(n), "Shared line"] for n in range(9)]
    pages = [
        (n, "http://mixed.example/", make_page(n, *blocks))
        for n, blocks in enumerate(articles)
    ]
    pages += [
        (n, "http://mirror.example/", make_page(n, *article(2))) for n in range(10, 14)
    ]
    assert extract_texts(spark, pages) == list(
        map("\n".join, articles + [article(2)] * 4)
    )


def test_handles_edge_case_pages(spark):
    paragraphs = [prose(n, 20) for n in range(5_000)]
    htmls = [
        None,
        "",
        "plain  text",
        "<",
        "<div>" * 5_000 + "deep",
        f"<p>{'<p>'.join(paragraphs)}",
    ]
    pages = [(n, (None, "", "not a url")[n % 3], page) for n, page in enumerate(htmls)]
    actual = extract_texts(spark, [(None, None, "<p>x"), *pages, pages[2]])
    assert actual == [
        "x",
        "",
        "",
        "plain text",
        "plain text",
        "<",
        "deep",
        "\n".join(paragraphs),
    ]
    assert extract_texts(spark, []) == []


def test_extracts_articles_from_stored_pages(spark, small_dir):
    expected = []
    for page in table(small_dir, "pages").itertuples():
        article_html = re.search("(?s)<article>(.*)</article>", page.html)[1].replace(
            "<b>", ""
        )
        blocks = (
            " ".join(html.unescape(raw).split())
            for raw in re.split("<[^>]*>", article_html)
        )
        text = "\n".join(filter(None, blocks))
        expected.append((page.page_id, page.url, text, len(text)))
    assert rows(reports.page_texts(spark, small_dir)) == sorted(expected)
