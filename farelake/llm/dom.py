"""A lenient HTML parser that builds a tree of block elements with text nodes as leaves."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html import unescape

from farelake.llm.markup_names import BOILERPLATE_GROUPS, match_name_groups

TEXT = "#text"
# Standard HTML tags, grouped by their role in text extraction.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PROSE_TAGS = HEADING_TAGS | set(
    "p li dt dd td th blockquote pre caption figcaption".split()
)
BLOCK_TAGS = PROSE_TAGS | set(
    "address article aside center details dialog div dl fieldset figure footer form header hgroup "
    "legend main menu nav ol section summary table tbody tfoot thead tr ul".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
NON_TEXT_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)
# Maps a start tag to the open elements that it implicitly closes.
IMPLIED_END_TAGS = {
    "li": {"p", "li"},
    **dict.fromkeys(["dt", "dd"], {"p", "dt", "dd"}),
    **dict.fromkeys(["td", "th"], {"p", "td", "th"}),
    "tr": {"p", "td", "th", "tr"},
}
_AUTO_CLOSED_TAGS = HEADING_TAGS | {"p"}

# Unclosed markup matches to the end of the page, as in a browser, which prevents backtracking.
_MARKUP = re.compile(
    r"""<(?:!--.*?(?:-->|\Z)
    |(?i:(script|style|title|textarea|noscript|iframe)(?:\s[^<>]*/>|(?=[\s>]).*?(?:</\1\s*>|\Z)))
    |(/?)([a-zA-Z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)(?:>|\Z)
    |[!?/][^>]*(?:>|\Z))""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
# Python rejects integer strings with thousands of digits, and no code point needs that many.
_OVERSIZED_CHAR_REF = re.compile(r"&#[0-9]{1000,};?")
_NO_HINTS = frozenset()
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


@dataclass(slots=True)
class Node:
    """An element with ``hints`` derived from its class, id and role, or a ``text`` node."""

    tag: str
    parent: int
    depth: int
    hints: frozenset[str] = _NO_HINTS
    text: str = ""
    link_chars: int = 0


def _parse_hints_and_visibility(attributes: str) -> tuple[frozenset[str], bool]:
    parsed = {name.lower(): value for name, value in _ATTRIBUTE.findall(attributes)}
    names = " ".join(
        parsed[key] for key in ("class", "id", "role", "itemprop") if key in parsed
    )
    hidden = "hidden" in parsed or _HIDDEN_STYLE.search(parsed.get("style", ""))
    return match_name_groups(names), not hidden


class _TreeBuilder:
    """Builds a tree from tags and text in document order.

    Unclosed links and hidden spans end when their enclosing block closes.
    """

    def __init__(self) -> None:
        self.nodes = [Node("body", -1, 0)]
        self.open = [0]
        self.open_tags = Counter()
        self.run = []
        self.link_chars = 0
        self.link_depth = 0
        self.muted, self.muted_depth = [], 0

    def text(self, raw: str) -> None:
        if not self.muted:
            self.run.append(
                unescape(_OVERSIZED_CHAR_REF.sub("\ufffd", raw)) if "&" in raw else raw
            )
            self.link_chars += len(self.run[-1]) if self.link_depth else 0

    def end_run(self) -> None:
        if self.run and (text := " ".join("".join(self.run).split())):
            link_len = min(self.link_chars, len(text))
            self.nodes.append(
                Node(TEXT, self.open[-1], len(self.open), _NO_HINTS, text, link_len)
            )
        self.run, self.link_chars = [], 0

    def _close(self) -> str:
        self.end_run()
        tag = self.nodes[self.open.pop()].tag
        self.open_tags[tag] -= 1
        if len(self.open) < self.link_depth:
            self.link_depth = 0
        if len(self.open) < self.muted_depth:
            self.muted = []
        return tag

    def start(self, tag: str, attributes: str) -> None:
        hints, visible = (
            _parse_hints_and_visibility(attributes) if attributes else (_NO_HINTS, True)
        )
        is_container = not (
            tag in VOID_TAGS or tag in ("html", "body") or attributes.endswith("/")
        )
        # Outside prose, treat custom elements and spans or links with boilerplate hints as blocks.
        is_block_like = is_container and ("-" in tag or hints & BOILERPLATE_GROUPS)
        if tag in BLOCK_TAGS or (
            is_block_like and self.nodes[self.open[-1]].tag not in PROSE_TAGS
        ):
            self.end_run()
            while self.nodes[self.open[-1]].tag in IMPLIED_END_TAGS.get(
                tag, _AUTO_CLOSED_TAGS
            ):
                self._close()
            self.nodes.append(Node(tag, self.open[-1], len(self.open), hints))
            self.open.append(len(self.nodes) - 1)
            self.open_tags[tag] += 1
        elif tag in ("br", "hr"):
            self.end_run()
        if tag == "a" and "href" in attributes.lower():
            self.link_depth = len(self.open)
        if not is_container:
            return
        if self.muted and tag == self.muted[0]:
            self.muted.append(tag)
        elif not self.muted and (tag in NON_TEXT_TAGS or not visible):
            self.muted, self.muted_depth = [tag], len(self.open)

    def end(self, tag: str) -> None:
        if self.muted and tag == self.muted[0]:
            self.muted.pop()
        if tag == "a":
            self.link_depth = 0
        elif self.open_tags[tag]:
            while self._close() != tag:
                pass
        elif tag == "p":
            self.end_run()


def parse_html(html: str) -> list[Node]:
    """Parse HTML into nodes in document order, root first. Any input string produces a tree.

    Text nodes have character references decoded and whitespace collapsed. Text in comments,
    scripts, styles, controls and hidden elements is dropped, and ``<br>`` ends a text node.
    """
    builder = _TreeBuilder()
    offset = int(html.startswith("\ufeff"))
    for markup in _MARKUP.finditer(html):
        if markup.start() > offset:
            builder.text(html[offset : markup.start()])
        _, closing, tag, attributes = markup.groups()
        if closing:
            builder.end(tag.lower())
        elif tag:
            builder.start(tag.lower(), attributes)
        offset = markup.end()
    builder.text(html[offset:])
    builder.end_run()
    return builder.nodes
