"""Lenient HTML tokenizer that parses even malformed pages into block tags and text runs.

A token's id is a hash of its content and its ancestor elements, so an ``<li>`` in a menu and an
``<li>`` in an article are different tokens.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html import unescape

from xxhash import xxh3_64_intdigest

# Element categories from the HTML standard.
CONTAINER_TAGS = frozenset(
    "article aside body div footer form header main nav section td".split()
)
BLOCK_TAGS = CONTAINER_TAGS | frozenset(
    "address blockquote caption center dd details dialog dl dt fieldset figcaption figure h1 h2 "
    "h3 h4 h5 h6 hgroup legend li menu ol p pre summary table tbody tfoot th thead tr ul".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
NON_RENDERED_TAGS = frozenset(
    "iframe noscript script style template textarea title".split()
)
# Open elements that a start tag implicitly closes, innermost first. Every block also closes a <p>.
IMPLIED_END_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}

# Tags, and keywords in a class, id or role, that mark an element as boilerplate.
BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form menu nav select svg".split()
)
BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies footer masthead menu modal nav navbar "
    "navigation newsletter notice pagination popup promo related replies share sidebar social "
    "sponsor sponsored subscribe".split()
)
# Modifier classes such as "has-sidebar" or "tag-social" do not identify an element's purpose.
MODIFIER_PATTERN = re.compile(r"(?:^|[-_])(?:category|has|no|tag|with)[-_]")

MARKUP_PATTERN = re.compile(
    r"""<!--.*?(?:-->|\Z) | <[!?][^>]*>?
      | <(/?)([a-zA-Z][^\s/>]*)((?:[^>=]+ | =\s*"[^"]*" | =\s*'[^']*' | =)*)>?""",
    re.DOTALL | re.VERBOSE,
)
ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)


@dataclass(eq=False)
class Container:
    """A group of elements that can hold an article and share the same path from the root."""

    token: int
    name: str
    parent: Container | None


@dataclass
class Element:
    name: str
    token: int
    container: Container
    # Stack depth of the innermost enclosing block, or of the element itself if it is a block.
    block_depth: int
    is_furniture: bool


@dataclass
class Token:
    """A block's start tag, its end tag, or a run of ``text``.

    ``prose`` is the character count excluding links and boilerplate.
    """

    id: int
    container: Container
    text: str = ""
    prose: int = 0
    is_furniture: bool = False
    is_headline: bool = False


def _token_id(label: str, parent_id: int) -> int:
    return xxh3_64_intdigest(label.encode(), parent_id) >> 1


def _parse_attributes(attributes: str) -> tuple[str, set[str], bool]:
    """Return a label distinguishing an element from siblings, its keywords and a hidden flag."""
    values = {
        name.lower(): a or b or c
        for name, a, b, c in ATTRIBUTE_PATTERN.findall(attributes)
    }
    names = [
        name for key in ("class", "id", "role") for name in values.get(key, "").split()
    ]
    identifiers = " ".join(name for name in names if not MODIFIER_PATTERN.search(name))
    words = {word.lower() for word in re.findall("[A-Z]?[a-z]+|[A-Z]+", identifiers)}
    hidden = "hidden" in values or "display:none" in values.get("style", "").replace(
        " ", ""
    )
    return re.sub(r"[-_]\d+$|\d{3,}", "", names[0]) if names else "", words, hidden


class Page:
    """A parsed page: ``tokens`` in document order, ``containers`` with parents before children."""

    def __init__(self, html: str):
        self.root = Container(0, "", None)
        self.containers = {0: self.root}
        self.tokens: list[Token] = []
        self._stack = [Element("", 0, self.root, 0, False)]
        self._open: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._unlinked = 0

        position = 0
        while tag := MARKUP_PATTERN.search(html, position):
            self._add_text(html[position : tag.start()])
            position, name = tag.end(), (tag[2] or "").lower()
            if tag[1]:
                self._end(name)
            elif name in NON_RENDERED_TAGS and not tag[3].endswith("/"):
                end_tag = re.compile(rf"</{name}\b[^>]*>", re.IGNORECASE).search(
                    html, position
                )
                position = end_tag.end() if end_tag else len(html)
            elif name:
                self._start(name, tag[3])
        self._add_text(html[position:])
        self._end_block()
        self._close_from(1)

    def _add_text(self, raw_text: str) -> None:
        """Buffer text for the current block, skipping inline boilerplate such as buttons."""
        node = self._stack[-1]
        if raw_text and node.is_furniture == self._stack[node.block_depth].is_furniture:
            self._pieces.append(text := unescape(raw_text))
            self._unlinked += 0 if self._open["a"] else len(text.strip())

    def _end_block(self) -> None:
        if not self._pieces:
            return
        if text := " ".join("".join(self._pieces).split()):
            node = self._stack[-1]
            prose = 0 if node.is_furniture else min(self._unlinked, len(text))
            token_id = _token_id(f" {text}", node.token)
            in_h1 = self._open["h1"] > 0
            self.tokens.append(
                Token(token_id, node.container, text, prose, node.is_furniture, in_h1)
            )
        self._pieces, self._unlinked = [], 0

    def _start(self, name: str, attributes: str) -> None:
        is_block = name in BLOCK_TAGS
        if is_block or name in ("br", "hr"):
            self._end_block()
        if name in VOID_TAGS or (
            not is_block and name != "a" and attributes.endswith("/")
        ):
            return
        for implied_tag in ("p", *IMPLIED_END_TAGS.get(name, ())) if is_block else ():
            if self._stack[depth := self._stack[-1].block_depth].name == implied_tag:
                self._close_from(depth)

        parent = self._stack[-1]
        label, words, hidden = (
            _parse_attributes(attributes) if attributes else ("", set(), False)
        )
        is_banner = "header" in (name, label) and not (
            self._open["article"] or self._open["main"]
        )
        flagged = (
            hidden
            or is_banner
            or name in BOILERPLATE_TAGS
            or bool(words & BOILERPLATE_WORDS)
        )
        is_boilerplate = (parent.is_furniture or flagged) and name not in (
            "html",
            "body",
            "main",
        )
        element = Element(
            name, parent.token, parent.container, parent.block_depth, is_boilerplate
        )
        if is_block:
            element.token = token_id = _token_id(f"{name}.{label}", parent.token)
            element.block_depth = len(self._stack)
            if name in CONTAINER_TAGS and not element.is_furniture:
                new_container = Container(token_id, name, parent.container)
                element.container = self.containers.setdefault(token_id, new_container)
            self.tokens.append(Token(token_id, element.container))
        self._stack.append(element)
        self._open[name] += 1

    def _end(self, name: str) -> None:
        """Close the innermost matching element. An inline end tag never closes a block."""
        if name in BLOCK_TAGS:
            self._end_block()
        if self._open[name]:
            stop_depth = 0 if name in BLOCK_TAGS else self._stack[-1].block_depth
            depths = range(len(self._stack) - 1, stop_depth, -1)
            if depth := next((d for d in depths if self._stack[d].name == name), 0):
                self._close_from(depth)

    def _close_from(self, depth: int) -> None:
        while len(self._stack) > depth:
            element = self._stack.pop()
            self._open[element.name] -= 1
            if element.name in BLOCK_TAGS:
                self.tokens.append(
                    Token(_token_id("/", element.token), element.container)
                )
