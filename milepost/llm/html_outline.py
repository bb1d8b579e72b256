"""Parse an HTML page into block-level elements and text blocks, tolerating malformed markup."""

import re
from collections import Counter
from html import unescape
from typing import NamedTuple

from xxhash import xxh64_intdigest

_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|title|noscript|template|textarea|select|button|svg|iframe)(?=[\s>])[^>]*"
    r"(?<!/)>.*?(?:</\1\s*>|\Z)"
    r"|<[!?][^>]*>?"
    r"""|<(/?)([a-z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)>?""",
    re.DOTALL | re.IGNORECASE,
)
_NAME = re.compile(
    r"""\s(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|\S+)""", re.IGNORECASE
)
_HIDDEN = re.compile(r"""\shidden(?=[\s=]|$)(?![^"'=]*["'](?:\s|$))|display:\s*none""")
_DIGITS = re.compile(r"\d+")

HEADINGS = frozenset(("h1", "h2", "h3", "h4", "h5", "h6"))
# Block-level tags, grouped into article content, page layout and boilerplate.
PROSE_TAGS = HEADINGS.union(
    "p pre blockquote ul ol li dl dt dd figure figcaption caption th address".split()
)
_LAYOUT_TAGS = frozenset(
    "body main article section div center table tr td details summary".split()
)
_BOILERPLATE_TAGS = frozenset("nav header footer aside form menu dialog".split())
_BLOCK_TAGS = PROSE_TAGS | _LAYOUT_TAGS | _BOILERPLATE_TAGS
# Open elements that each start tag implicitly closes, in addition to paragraphs and headings.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}
# Keywords in class, id or role attributes that commonly indicate boilerplate.
_BOILERPLATE_NAME = re.compile(
    r"(?<![a-z])(?<!has-)(?<!with-)(?<!no-)"
    r"(?:ads?|advert\w*|sponsor\w*|promo|banner|nav|navbar|navigation|menu|breadcrumbs?|header"
    r"|masthead|footer|contentinfo|sidebar|complementary|related|share|social|cookies?|consent"
    r"|notice|newsletter|comments?|replies)(?![a-z])"
)
_WRAPPER_NAME = re.compile(r"(?:sidebar|comments)[-_]|[-_]sidebar")


class Element(NamedTuple):
    """A block-level element. ``role`` is a hash of the tags and names on its path from the root.

    ``parent``, ``container`` and ``furniture`` are indices into the element list. ``container`` is
    the nearest layout element among this element and its ancestors, and ``furniture`` is the
    nearest boilerplate element, or 0 if there is none.
    """

    tag: str
    role: int
    parent: int
    container: int
    furniture: int
    name: str


class Block(NamedTuple):
    """The text between two block-level tags, with its element index and token position."""

    text: str
    link_chars: int
    element: int
    position: int


class Outline:
    """A page parsed into elements, text blocks and a token sequence.

    Each token represents a start tag, end tag or text block at a given DOM path, so identical
    markup at different paths produces different tokens. Tag tokens are even and text tokens are
    odd. Missing end tags are inferred, unmatched end tags are ignored, and inline markup is
    stripped. A single ``<br>`` is treated as whitespace; two in a row end the block.
    """

    def __init__(self, html: str):
        self.elements = [Element("", 0, 0, 0, 0, "")]
        self.blocks: list[Block] = []
        self.tokens = [0]
        self._open, self._open_tags = [0], Counter()
        self._pieces = []
        self._link_chars = 0
        self._in_link = False

        parts = _MARKUP.split(html.removeprefix("\ufeff"))
        self._add_text(parts[0])
        after_break = False
        for slash, tag, attributes, text in zip(
            *(parts[i::5] for i in (2, 3, 4, 5)), strict=True
        ):
            tag = tag and tag.lower()
            if tag in _BLOCK_TAGS and slash:
                self._end(tag)
            elif tag in _BLOCK_TAGS:
                self._start(tag, attributes)
            elif tag == "a":
                self._in_link = not slash
            elif tag == "hr" or (tag == "br" and after_break):
                self._end_block()
            elif tag == "br":
                self._pieces.append(" ")
            after_break = tag == "br" and not text.strip()
            if text:
                self._add_text(text)
        while self._open:
            self._close()

    def _add_text(self, raw_text: str) -> None:
        self._pieces.append(unescape(raw_text))
        if self._in_link:
            self._link_chars += len(self._pieces[-1])

    def _end_block(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            element_index = self._open[-1]
            link_chars = min(self._link_chars, len(text))
            self.blocks.append(Block(text, link_chars, element_index, len(self.tokens)))
            self.tokens.append(_token(text, self.elements[element_index].role) + 1)
        self._pieces, self._link_chars = [], 0

    def _start(self, tag: str, attributes: str) -> None:
        if self._pieces:
            self._end_block()
        parent = self.elements[self._open[-1]]
        while (
            parent.tag == "p"
            or parent.tag in HEADINGS
            or parent.tag in _IMPLIED_END_TAGS.get(tag, ())
        ):
            self._close()
            parent = self.elements[self._open[-1]]
        # Strip digits: they are usually page or entry ids and would split one role into many.
        name = attributes and _DIGITS.sub(
            "", " ".join(_NAME.findall(attributes)).lower()
        )
        is_boilerplate = tag in _BOILERPLATE_TAGS or _HIDDEN.search(attributes)
        if name and tag not in ("body", "main"):
            is_boilerplate = is_boilerplate or _BOILERPLATE_NAME.search(name)
        if tag == "h1" and parent.furniture:
            self._unmark_wrappers()
            parent = self.elements[self._open[-1]]
        index = len(self.elements)
        role = _token(f"{tag} {name}", parent.role)
        container_index = parent.container if tag in PROSE_TAGS else index
        boilerplate_index = (
            index if is_boilerplate else 0 if tag == "main" else parent.furniture
        )
        self.elements.append(
            Element(tag, role, self._open[-1], container_index, boilerplate_index, name)
        )
        self.tokens.append(role)
        self._open.append(index)
        self._open_tags[tag] += 1

    def _unmark_wrappers(self) -> None:
        """Clear boilerplate flags on the open elements if all flagged ones are page wrappers.

        A form, or an element named like "sidebar-left", is a page wrapper if it contains the title.
        """
        flagged = [
            self.elements[i] for i in self._open[1:] if self.elements[i].furniture == i
        ]
        if all(
            element.tag == "form" or _WRAPPER_NAME.search(element.name)
            for element in flagged
        ):
            for index in self._open:
                self.elements[index] = self.elements[index]._replace(furniture=0)

    def _end(self, tag: str) -> None:
        n_open = self._open_tags[tag]
        while n_open and self._open_tags[tag] == n_open:
            self._close()

    def _close(self) -> None:
        if self._pieces:
            self._end_block()
        element = self.elements[self._open.pop()]
        self._open_tags[element.tag] -= 1
        self.tokens.append(element.role + 2)


def _token(text: str, role: int) -> int:
    """Return a 63-bit hash with the two low bits cleared to hold the token type."""
    return xxh64_intdigest(text.encode(), role) >> 3 << 2
