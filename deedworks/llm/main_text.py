"""Main text extraction for web pages, from the slots of their template's main element.

The template removes content repeated across a host's pages and identifies the element that
usually holds the most page-specific prose. Slots marked up as boilerplate, such as rotating ads
or reader comments, do not count as prose. Elements outside any template are scored using only
the current page.
"""

from __future__ import annotations

from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from deedworks.llm.corpus import sanitize_text
from deedworks.llm.markup import Container, Page, Token
from deedworks.llm.page_templates import (
    nest_classes,
    convert_once_per_site,
    hash_url_host,
)
from deedworks.operators.skew import lookup_join

# Minimum share of the prose for an element to qualify as the main one by its tag or headline.
MIN_PROSE_SHARE = 0.2


def _subtree_prose_totals(page: Page, prose: dict[Container, float]) -> Counter:
    totals = Counter(prose)
    for container in reversed(page.containers.values()):
        totals[container.parent] += totals[container]
    return totals


def _ancestor_containers(headline: Token | None) -> set[Container]:
    ancestors = set()
    node = headline and headline.container
    while node:
        ancestors.add(node)
        node = node.parent
    return ancestors


def _find_article(
    page: Page, prose: Counter, headline: Token | None
) -> Container | None:
    """Return the <article> with the headline, else the largest one meeting ``MIN_PROSE_SHARE``."""
    ancestors = _ancestor_containers(headline)
    min_prose = MIN_PROSE_SHARE * prose[page.root]
    articles = [node for node in page.containers.values() if node.name == "article"]
    candidates = [
        node for node in articles if node in ancestors or prose[node] >= min_prose
    ]
    return max(
        candidates, key=lambda node: (node in ancestors, prose[node]), default=None
    )


def _find_densest_container(
    page: Page, prose: Counter, headline: Token | None
) -> Container:
    """Return the innermost element with most of the prose, or the headline and a minimum share."""
    ancestors = _ancestor_containers(headline)
    children_by_parent: dict[Container | None, list[Container]] = {}
    for container in page.containers.values():
        children_by_parent.setdefault(container.parent, []).append(container)
    main = page.root
    while children := children_by_parent.get(main):
        with_headline = next((child for child in children if child in ancestors), None)
        largest = max(children, key=prose.__getitem__)
        if (
            with_headline
            and prose[with_headline] - headline.prose >= MIN_PROSE_SHARE * prose[main]
        ):
            main = with_headline
        elif main in ancestors and main.name not in ("", "body"):
            break
        elif 2 * prose[largest] > prose[main]:
            main = largest
        else:
            break
    return main


def _prose_by_container(blocks: list[Token]) -> Counter:
    prose = Counter()
    for block in blocks:
        prose[block.container] += block.prose
    return prose


def _extract_page_text(html: str, template: list[dict]) -> str:
    page = Page(html)
    valid_ids = nest_classes(
        [token.id for token in page.tokens], [c["tokens"] for c in template]
    )
    mean_prose = {}
    for class_id in valid_ids:
        mean_prose.update(
            zip(template[class_id]["tokens"], template[class_id]["prose"], strict=True)
        )
    blocks = [token for token in page.tokens if token.text and not token.is_furniture]
    slots = [block for block in blocks if block.id not in mean_prose]

    actual = _prose_by_container(slots)
    expected = {
        node: mean_prose.get(node.token, actual[node])
        for node in page.containers.values()
    }
    slot_prose = _subtree_prose_totals(page, expected)
    all_prose = _subtree_prose_totals(page, _prose_by_container(blocks))
    headline = next((block for block in slots if block.is_headline), None)
    main = (
        _find_article(page, slot_prose, headline)
        or _find_article(page, all_prose, headline)
        or _find_densest_container(
            page, slot_prose if slot_prose[page.root] else all_prose, headline
        )
    )
    main_subtree = {main}
    for container in page.containers.values():
        if container.parent in main_subtree:
            main_subtree.add(container)

    blocks = [
        block
        for block in blocks
        if block.container in main_subtree or block is headline
    ]
    if main.name != "article":
        blocks = [block for block in blocks if block.prose or block is headline]
    # Keep template text if it exceeds the slot text: the host's pages are then duplicates of one
    # article.
    if (
        sum(block.prose for block in blocks if block.id in mean_prose)
        <= slot_prose[main]
    ):
        blocks = [block for block in blocks if block.id not in mean_prose]
    return "\n".join(block.text for block in blocks)


def extract_main_text(pages: DataFrame, templates: DataFrame) -> DataFrame:
    """Return each page's ``page_id`` and ``url`` with the article in its ``html`` as ``text``.

    ``templates`` is the output of ``infer_templates`` for these pages or an earlier crawl.
    Character references are decoded, whitespace within a block is collapsed to one space, and
    blocks are joined with newlines. A null or empty page yields empty text, and a truncated page
    is parsed as far as it goes. Every row is processed, including duplicates and rows without an
    id or URL. Other columns are dropped, and empty input returns no rows.
    """

    def extract_batch(
        htmls: pa.Array, sites: pa.Array, site_templates: pa.Array
    ) -> pa.Array:
        pairs = zip(htmls, convert_once_per_site(sites, site_templates), strict=True)
        texts = (
            _extract_page_text(html.as_py(), template or []) for html, template in pairs
        )
        return pa.array(texts, pa.string(), size=len(htmls))

    with_site = pages.select(
        "page_id", "url", "html", hash_url_host("url").alias("site")
    )
    text = arrow_udf(extract_batch, "string")(sanitize_text("html"), "site", "template")
    return lookup_join(with_site, templates, ["site"]).select(
        "page_id", "url", text.alias("text")
    )
