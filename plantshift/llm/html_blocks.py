"""Parse an HTML page into leaf text blocks and the element tree that contains them."""

import re
from collections import Counter
from collections.abc import Collection
from dataclasses import dataclass
from html.parser import HTMLParser
from typing import NamedTuple

# HTML element categories. As in a browser, any element not listed as block-level is treated as inline.
BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hgroup hr legend li main menu nav ol p pre search section summary table "
    "tbody td tfoot th thead tr ul".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
SKIPPED_TAGS = frozenset(
    "audio button canvas datalist iframe noscript object script select style svg template textarea title video".split()
)
# Maps a start tag to the open elements it implicitly closes, since their end tags are optional.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
# Attributes that describe an element's purpose and are treated like class names.
ROLE_ATTRIBUTES = ("class", "role", "itemprop", "aria-label", "data-testid")

_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_TRUNCATED_MARKUP_PATTERN = re.compile(r"<!--|<[A-Za-z/!?][^>]*\Z")
# Python rejects integer strings with thousands of digits. Truncating to eight significant digits is safe, because
# such a value is already outside the Unicode range.
_PADDED_CHAR_REF_PATTERN = re.compile("&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


@dataclass(slots=True, eq=False)
class Node:
    """A block-level element, or an inline element with a class or id.

    ``classes`` also includes the role attributes and, for a custom element, the tag name.
    """

    tag: str
    parent: "Node | None"
    classes: str = ""
    id: str = ""


@dataclass(slots=True)
class TextBlock:
    """Text between block-level tags, with character references decoded and whitespace collapsed.

    ``node`` is the innermost node containing all of the text, and ``tag`` is the innermost block-level element's tag.
    """

    text: str
    link_chars: int
    tag: str
    node: Node
    parts: list[tuple[str, Node]]

    def insets(self) -> list[Node]:
        """Return the nested inline nodes that contain part of the text."""
        return list(
            dict.fromkeys(
                node
                for part, node in self.parts
                if node is not self.node and not part.isspace()
            )
        )

    def text_without(self, excluded_nodes: Collection[Node]) -> str:
        return " ".join(
            "".join(
                [" " if node in excluded_nodes else part for part, node in self.parts]
            ).split()
        )


class Page(NamedTuple):
    """A parsed page. ``nodes`` are in document order, so each comes after its parent."""

    title: str
    nodes: list[Node]
    blocks: list[TextBlock]


def parse_page(html: str | None) -> Page:
    """Parse a page into non-empty leaf blocks, in order, skipping scripts, styles, controls and hidden elements."""
    parser = _BlockParser()
    parser.feed(_PADDED_CHAR_REF_PATTERN.sub(r"&#\1", html or ""))
    parser.close()
    return Page(" ".join("".join(parser.title).split()), parser.nodes, parser.blocks)


class _OpenElement(NamedTuple):
    """An entry on the stack of open elements, including state inherited from its ancestors."""

    tag: str
    node: Node
    block: Node
    in_link: bool
    unread: bool


class _BlockParser(HTMLParser):
    def __init__(self):
        super().__init__()
        root = Node("body", None)
        self.blocks = []
        self.nodes = [root]
        self.title = []
        self._open = [_OpenElement("", root, root, False, False)]
        self._open_tags = Counter()
        self._parts, self._link_chars = [], 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in ("html", "head", "body"):
            return
        if tag == "br":
            self.handle_data(" ")
        is_block = tag in BLOCK_TAGS
        if is_block and SKIPPED_TAGS.isdisjoint(self._open_tags):
            self._end_block()
            while (
                innermost_tag := self._open[-1].block.tag
            ) == "p" or innermost_tag in IMPLIED_END_TAGS.get(tag, ()):
                self.handle_endtag(innermost_tag)
        if tag in VOID_TAGS:
            return
        _, node, block, in_link, is_skipped = self._open[-1]
        classes, element_id = tag * ("-" in tag), ""
        if attrs:
            attr_map = dict(attrs)
            classes = " ".join(
                [
                    classes,
                    *(
                        attr_map[name] or ""
                        for name in ROLE_ATTRIBUTES
                        if name in attr_map
                    ),
                ]
            ).strip()
            element_id = attr_map.get("id") or ""
            is_skipped = (
                is_skipped
                or "hidden" in attr_map
                or bool(_HIDDEN_STYLE_PATTERN.search(attr_map.get("style") or ""))
            )
        if is_block or "-" in tag or ((classes or element_id) and node is block):
            node = Node(tag if is_block else "span", node, classes, element_id)
            self.nodes.append(node)
        is_skipped = is_skipped or tag in SKIPPED_TAGS
        self._open.append(
            _OpenElement(
                tag,
                node,
                node if is_block else block,
                in_link or tag == "a",
                is_skipped,
            )
        )
        self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        while tag in self._open_tags:
            element = self._open[-1]
            if element.tag in BLOCK_TAGS and not element.unread:
                self._end_block()
            self._open.pop()
            self._open_tags[element.tag] -= 1
            if not self._open_tags[element.tag]:
                self._open_tags.pop(element.tag)
            if element.tag == tag:
                return

    def handle_data(self, data: str) -> None:
        element = self._open[-1]
        if element.tag == "title":
            self.title.append(data)
        elif not element.unread:
            self._parts.append((data, element.node))
            self._link_chars += len(data.strip()) if element.in_link else 0

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse ``<![...>`` as a comment, as browsers do. The base class may raise an exception instead."""
        return self.parse_bogus_comment(i, report)

    def updatepos(self, i: int, j: int) -> int:
        """Skip line number tracking, which is unused and takes about 10% of parse time."""
        return j

    def close(self) -> None:
        """Finish parsing, discarding any truncated trailing tag or comment that the base class would emit as text."""
        if not _TRUNCATED_MARKUP_PATTERN.match(self.rawdata):
            super().close()
        self._end_block()

    def _end_block(self) -> None:
        if not self._parts:
            return
        if text := " ".join("".join([part for part, _ in self._parts]).split()):
            block = self._open[-1].block
            parent_nodes = {node for part, node in self._parts if not part.isspace()}
            node = parent_nodes.pop() if len(parent_nodes) == 1 else block
            self.blocks.append(
                TextBlock(
                    text, min(self._link_chars, len(text)), block.tag, node, self._parts
                )
            )
        self._parts, self._link_chars = [], 0
