"""Parse an HTML page into text blocks and the tree of block elements that contains them.

Real pages are rarely well formed, so the parser never fails: unmatched end tags are ignored, and
unclosed elements are closed with their parent. Inline elements contribute only their text.
"""

import re
from collections import Counter
from dataclasses import dataclass, field
from enum import IntEnum
from functools import lru_cache
from html import unescape
from typing import NamedTuple

from xxhash import xxh64_hexdigest

# Deeper elements are flattened into children of their ancestor at this depth to keep paths short.
# Each keeps its own text and role, and its label is a hash of its full path from that ancestor.
MAX_DEPTH = 64
# Siblings with the same label are distinguished by position up to this limit, and merged beyond it.
MAX_POSITION = 7

_SKIPPED_TAGS = "script|style|title|template|noscript|iframe|textarea|select|button|svg"
_ATTRIBUTES = r"""(?:=\s*"[^"]*"|=\s*'[^']*'|[^>])*+"""
_MARKUP = re.compile(
    rf"""<(?: !--.*?(?:-->|\Z)
            | (?P<unseen>{_SKIPPED_TAGS})(?![^\s>]){_ATTRIBUTES}(?<!/).*?(?:</(?P=unseen)\s*>|\Z)
            | (?P<closes>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>{_ATTRIBUTES})(?:>|\Z)
            | [!?][^>]*+(?:>|\Z) )""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([\w:-]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")

# Body text elements. Any number of consecutive ones count as a single node of the tree.
_PROSE_TAGS = frozenset(
    "p h2 h3 h4 h5 h6 ul ol li dl dt dd blockquote pre figure figcaption".split()
)
_BLOCK_TAGS = _PROSE_TAGS | frozenset(
    "h1 div section article main nav aside header footer form fieldset menu dialog details summary "
    "address center hgroup table caption thead tbody tfoot tr td th".split()
)
# Open elements that each start tag implicitly closes, in addition to `<p>`.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"tr", "td", "th"},
}
# Tags, and keywords in ids, classes and roles, that mark the boilerplate around an article.
_BOILERPLATE_TAGS = frozenset("nav aside header footer form menu dialog".split())
_BOILERPLATE_WORDS = frozenset(
    "nav navbar navigation menu breadcrumb breadcrumbs pagination pager header masthead banner "
    "footer contentinfo copyright sidebar complementary related share sharing social notice cookie "
    "cookies consent popup modal newsletter subscribe signup ad ads advert adverts advertisement "
    "sponsor sponsored promo comment comments replies".split()
)
# Classes such as `has-sidebar` or `tag-social` do not describe the element's own role.
_QUALIFIERS = frozenset("has with without no tag category".split())


class Role(IntEnum):
    """An element's role, inferred from markup. Elements inherit their ancestors' highest role."""

    UNMARKED = 0
    MAIN = 1
    ARTICLE = 2
    FURNITURE = 3


@dataclass(eq=False, slots=True)
class Element:
    """A block element. Its `label` distinguishes it from its siblings and is stable across pages.

    Some sites wrap a whole page in a form, so an article inherits the `role_without_forms`.
    """

    parent: "Element | None"
    tag: str
    label: str
    role: Role
    role_without_forms: Role
    labels_below: dict[str, int] = field(default_factory=dict)


class Block(NamedTuple):
    """A text block with whitespace collapsed, and the number of its characters inside links."""

    element: Element
    text: str
    link_chars: int


@lru_cache(maxsize=1024)
def _describe_element(tag: str, attributes: str, inherited: Role) -> tuple[str, Role]:
    """Return an element's label, built from its tag, id and classes, and its role.

    Digits in ids and classes are dropped because they are often page-specific.
    """
    attrs = {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE.findall(attributes)
    }
    names = " ".join(attrs.get(name, "") for name in ("id", "class", "role"))
    tokenised_names = [
        re.findall("[A-Z]?[a-z]+|[A-Z]+", name) for name in names.split()
    ]
    keywords = {
        word.lower()
        for words in tokenised_names
        if _QUALIFIERS.isdisjoint(words[:-1])
        for word in words
    }
    boilerplate_markers = keywords & _BOILERPLATE_WORDS | {tag} & _BOILERPLATE_TAGS
    if inherited == Role.ARTICLE:
        boilerplate_markers -= {"header"}
    if tag == "main" or attrs.get("role") == "main":
        role = Role.ARTICLE if inherited == Role.ARTICLE else Role.MAIN
    elif (
        boilerplate_markers
        or "hidden" in attrs
        or re.search(r"display:\s*none", attrs.get("style", ""))
    ):
        role = Role.FURNITURE
    else:
        role = max(inherited, Role.ARTICLE if tag == "article" else Role.UNMARKED)
    is_prose = tag in _PROSE_TAGS and not tokenised_names
    label = " ".join(
        ["prose" if is_prose else tag, *("-".join(words) for words in tokenised_names)]
    )
    return f"{label} {role.name}", role


class _BlockParser:
    """Tracks the open elements of one page and collects its text blocks."""

    def __init__(self) -> None:
        self.blocks: list[Block] = []
        self._open = [Element(None, "body", "body", Role.UNMARKED, Role.UNMARKED)]
        self._n_open: Counter[str] = Counter()
        self._parts: list[str] = []
        self._link_chars = 0
        self._in_link = self._after_break = False

    def text(self, raw: str) -> None:
        self._parts.append(text := _unescape_html(raw))
        self._after_break = self._after_break and text.isspace()
        self._link_chars += len(text.strip()) if self._in_link else 0

    def tag(self, tag: str, attributes: str, is_end_tag: bool) -> None:
        if tag in _BLOCK_TAGS:
            self._end(tag) if is_end_tag else self._start(tag, attributes)
        elif tag == "a":
            self._in_link = not is_end_tag and "href" in attributes.lower()
        elif tag == "hr" or tag == "br" and self._after_break:
            self.end_block()
        elif tag == "br":
            self._parts.append(" ")
            self._after_break = True

    def end_block(self) -> None:
        if self._parts and (text := " ".join("".join(self._parts).split())):
            self.blocks.append(
                Block(self._open[-1], text, min(self._link_chars, len(text)))
            )
            self._in_link = False
        self._parts, self._link_chars, self._after_break = [], 0, False

    def _start(self, tag: str, attributes: str) -> None:
        self.end_block()
        while self._open[-1].tag == "p" or self._open[-1].tag in _IMPLIED_END_TAGS.get(
            tag, ()
        ):
            self._close_innermost()
        parent = self._open[-1]
        inherited = parent.role_without_forms if tag == "article" else parent.role
        label, role = _describe_element(tag, attributes, inherited)
        non_form_tag = "div" if tag == "form" else tag
        _, role_without_forms = _describe_element(
            non_form_tag, attributes, parent.role_without_forms
        )
        position = parent.labels_below.get(label, 0)
        if tag not in _PROSE_TAGS:
            parent.labels_below[label] = min(position + 1, MAX_POSITION)
        label = f"{label} {position}"
        if len(self._open) > MAX_DEPTH:
            parent, label = self._open[MAX_DEPTH], xxh64_hexdigest(
                f"{parent.label}/{label}"
            )
        self._open.append(Element(parent, tag, label, role, role_without_forms))
        self._n_open[tag] += 1

    def _end(self, tag: str) -> None:
        self.end_block()
        if self._n_open[tag]:
            while self._close_innermost() != tag:
                continue

    def _close_innermost(self) -> str:
        tag = self._open.pop().tag
        self._n_open[tag] -= 1
        return tag


def _unescape_html(raw: str) -> str:
    """Decode character references, even those exceeding Python's integer conversion limit."""
    if "&" not in raw:
        return raw
    return unescape(re.sub(r"&#0*(\d{1,8})\d*", r"&#\1", raw))


def extract_blocks(html: str) -> list[Block]:
    """Return a page's text blocks in order. One `<br>` is whitespace; two in a row end a block."""
    parser = _BlockParser()
    position = int(html.startswith("\ufeff"))
    for markup in _MARKUP.finditer(html):
        if markup.start() > position:
            parser.text(html[position : markup.start()])
        if tag := markup["tag"]:
            parser.tag(tag.lower(), markup["attributes"], bool(markup["closes"]))
        position = markup.end()
    parser.text(html[position:])
    parser.end_block()
    return parser.blocks
