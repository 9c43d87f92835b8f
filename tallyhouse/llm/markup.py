"""Parse possibly malformed HTML into a tree of layout nodes and a list of text blocks.

A node is a container, or any block-level element with a class or id. Plain paragraphs, headings
and list items are content of the enclosing node. Inline boilerplate, such as a button or a hidden
span, is skipped.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from functools import lru_cache
from html import unescape
from typing import NamedTuple

# Elements nested deeper than this are flattened, as browsers do. Their text is kept.
MAX_DEPTH = 256

# HTML tags grouped by parsing and layout behavior.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_RAW_TEXT_TAGS = frozenset(
    "iframe noembed noframes noscript script style textarea title".split()
)
_CONTAINER_TAGS = frozenset(
    "article aside center details dialog div dl fieldset figure footer form header main menu nav "
    "ol section table td ul".split()
)
_PARAGRAPH_TAGS = frozenset(
    "address blockquote br caption dd dt figcaption h1 h2 h3 h4 h5 h6 hr legend li p pre summary "
    "th tr".split()
)
_BLOCK_TAGS = _CONTAINER_TAGS | _PARAGRAPH_TAGS
_DOCUMENT_TAGS = frozenset({"html", "head", "body"})

# Maps a start tag to the open elements it implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}

# Tags, ARIA roles and class or id keywords that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer label menu nav object select svg template "
    "video".split()
)
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu menubar navigation "
    "search".split()
)
_BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent "
    "cookie cookies footer masthead menu modal nav navbar navigation newsletter notice pager "
    "pagination popup promo related replies reply share sidebar social sponsor sponsored "
    "subscribe".split()
)

# Matches a comment, tag or declaration. An unclosed one consumes the rest of the input, which keeps
# matching linear-time.
_TAG_PATTERN = re.compile(
    r"<(?:!--.*?(?:-->|\Z)"
    r"""|(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)(?:>|\Z)"""
    r"|[!?/][^>]*+(?:>|\Z))",
    re.DOTALL,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?+"""
)
_OVERLONG_CHARREF_PATTERN = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])|\Z", re.IGNORECASE) for tag in _RAW_TEXT_TAGS
}


class Element(NamedTuple):
    """A parsed start tag. `label` omits digits, which tend to be page-specific."""

    tag: str
    label: str
    is_node: bool
    is_furniture: bool = False
    suggests_furniture: bool = False
    marks_article: bool = False
    language: str = ""


@dataclass
class Node:
    """A layout node. `path` identifies it across pages; `style` lists its child block labels."""

    element: Element
    parent: int
    path: str
    style: list[str] = field(default_factory=list)
    n_chars: int = 0
    n_link_chars: int = 0
    is_furniture: bool = False
    in_article: bool = False
    holds_headline: bool = False


class Block(NamedTuple):
    """A contiguous run of text and the index of the node that contains it."""

    node: int
    text: str
    is_headline: bool


@dataclass
class Page:
    """A parsed page. `nodes` lists parents before children; `blocks` is in document order."""

    nodes: list[Node]
    blocks: list[Block]
    language: str = ""

    def visible_text(self) -> str:
        """Return the non-boilerplate text, falling back to all text if there is none."""
        content_blocks = [
            block for block in self.blocks if not self.nodes[block.node].is_furniture
        ]
        return "\n".join(block.text for block in content_blocks or self.blocks)


def parse(html: str) -> Page:
    """Parse HTML into a `Page`, decoding character references and collapsing whitespace."""
    builder, position = _PageBuilder(), 0
    while tag_match := _TAG_PATTERN.search(html, position):
        if tag_match.start() > position:
            builder.add_text(html[position : tag_match.start()])
        position = tag_match.end()
        is_end_tag, tag, attributes = tag_match.groups()
        tag = tag and tag.lower()
        if is_end_tag:
            builder.end(tag)
        elif tag in _RAW_TEXT_TAGS:
            position = _RAW_TEXT_END_PATTERNS[tag].search(html, position).start()
        elif tag:
            builder.start(tag, attributes)
    builder.add_text(html[position:])
    builder.end_block()
    _propagate_roles(builder.page.nodes)
    return builder.page


class _OpenElement(NamedTuple):
    """An open element, the node that receives its text, and the depth of the nearest block."""

    tag: str
    node: int
    in_link: bool
    is_muted: bool
    block_depth: int


class _PageBuilder:
    def __init__(self) -> None:
        self.page = Page([Node(Element("body", "body", True), 0, "")], [])
        self._stack = [_OpenElement("", 0, False, False, 0)]
        self._pieces: list[str] = []
        self._n_unnamed: Counter[tuple[int, str]] = Counter()

    def add_text(self, text: str) -> None:
        if self._stack[-1].is_muted:
            return
        if "&" in text:
            text = unescape(_OVERLONG_CHARREF_PATTERN.sub(r"&#\1", text))
        self._pieces.append(text)
        if self._stack[-1].in_link:
            self.page.nodes[self._stack[-1].node].n_link_chars += len(
                " ".join(text.split())
            )

    def end_block(self) -> None:
        if self._pieces and (text := " ".join("".join(self._pieces).split())):
            current = self._stack[-1]
            is_headline = self._stack[current.block_depth].tag == "h1"
            self.page.blocks.append(Block(current.node, text, is_headline))
            self.page.nodes[current.node].n_chars += len(text)
        self._pieces = []

    def start(self, tag: str, attributes: str) -> None:
        element = _parse_element(tag, attributes)
        self.page.language = self.page.language or element.language
        is_block = tag in _BLOCK_TAGS
        if is_block:
            self.end_block()
        if (
            tag in _VOID_TAGS
            or tag in _DOCUMENT_TAGS
            or (tag == "svg" and attributes.endswith("/"))
        ):
            return
        if is_block:
            tags_to_close = ("p", *_IMPLIED_END_TAGS.get(tag, ()))
            while self._stack[self._stack[-1].block_depth].tag in tags_to_close:
                del self._stack[self._stack[-1].block_depth :]
        if len(self._stack) > MAX_DEPTH:
            return
        _, node, in_link, skip_text, block_depth = self._stack[-1]
        if is_block:
            self.page.nodes[node].style.append(element.label)
            block_depth = len(self._stack)
        else:
            skip_text |= element.is_furniture or element.suggests_furniture
        if element.is_node:
            node = self._add_node(element, node)
        self.page.nodes[node].holds_headline |= tag == "h1"
        self._stack.append(
            _OpenElement(tag, node, in_link or tag == "a", skip_text, block_depth)
        )

    def end(self, tag: str) -> None:
        """Close the innermost matching element. An inline end tag never closes a block."""
        is_block = tag in _BLOCK_TAGS
        if is_block:
            self.end_block()
        stop_depth = 0 if is_block else self._stack[-1].block_depth
        for depth in range(len(self._stack) - 1, stop_depth, -1):
            if self._stack[depth].tag == tag:
                del self._stack[depth:]
                return

    def _add_node(self, element: Element, parent: int) -> int:
        """Append a node and return its index.

        Siblings with the same label share a path. Those without a class or id differ by position.
        """
        segment = element.label
        if segment == element.tag:
            self._n_unnamed[parent, segment] += 1
            segment += f"[{self._n_unnamed[parent, segment]}]"
        self.page.nodes.append(
            Node(element, parent, f"{self.page.nodes[parent].path}/{segment}")
        )
        return len(self.page.nodes) - 1


@lru_cache(maxsize=4096)
def _parse_element(tag: str, attributes: str) -> Element:
    attrs = {
        name.lower(): "".join(value)
        for name, *value in _ATTRIBUTE_PATTERN.findall(attributes)
    }
    names = re.findall(
        "[A-Z]?[a-z]+|[A-Z]+", f"{attrs.get('class', '')} {attrs.get('id', '')}"
    )
    words = [name.lower() for name in names]
    role = attrs.get("role", "").lower()
    style = attrs.get("style", "").lower().replace(" ", "")
    is_hidden = (
        "hidden" in attrs or "display:none" in style or "visibility:hidden" in style
    )
    is_boilerplate = is_hidden or tag in _BOILERPLATE_TAGS or role in _BOILERPLATE_ROLES
    has_boilerplate_hint = tag == "form" or not _BOILERPLATE_KEYWORDS.isdisjoint(words)
    marks_article = tag in ("article", "main") or role == "main"
    if tag == "meta" and attrs.get("http-equiv", "").lower() == "content-language":
        language = attrs.get("content", "")
    else:
        language = (
            attrs.get("lang", attrs.get("xml:lang", ""))
            if tag in _DOCUMENT_TAGS
            else ""
        )
    return Element(
        tag,
        ".".join([tag, *words]),
        tag in _CONTAINER_TAGS
        or (tag in _PARAGRAPH_TAGS and (is_boilerplate or bool(words))),
        is_boilerplate,
        has_boilerplate_hint,
        marks_article or attrs.get("itemprop") == "articleBody",
        re.match("[a-z]*", language.strip().lower()).group(),
    )


def _propagate_roles(nodes: list[Node]) -> None:
    """Propagate the boilerplate and article flags from parents to children.

    Boilerplate hints are ignored on nodes that wrap the main content.
    """
    subtree_chars = [node.n_chars for node in nodes]
    contains_article = [
        node.holds_headline or node.element.marks_article for node in nodes
    ]
    for index in range(len(nodes) - 1, 0, -1):
        subtree_chars[nodes[index].parent] += subtree_chars[index]
        contains_article[nodes[index].parent] |= contains_article[index]
    has_headline = any(node.holds_headline for node in nodes)
    for node in reversed(nodes[1:]):
        nodes[node.parent].holds_headline |= node.holds_headline
    for index, node in enumerate(nodes[1:], start=1):
        parent, element = nodes[node.parent], node.element
        is_wrapper = 2 * subtree_chars[index] > subtree_chars[0] and (
            node.holds_headline if has_headline else contains_article[index]
        )
        is_page_header = element.tag == "header" and not parent.in_article
        is_likely_boilerplate = (
            element.suggests_furniture or is_page_header
        ) and not is_wrapper
        node.is_furniture = (
            parent.is_furniture or element.is_furniture or is_likely_boilerplate
        )
        node.in_article = parent.in_article or element.marks_article
