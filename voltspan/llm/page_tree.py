"""Parse HTML, including malformed markup, into a tree of layout nodes and a list of text blocks."""

from __future__ import annotations

import html
import re
from collections import Counter
from dataclasses import dataclass, field

import xxhash

# HTML tags grouped by how the parser handles them.
_RAW_TEXT_TAGS = {"script", "style", "title", "textarea"}
_NON_TEXT_TAGS = {
    "noscript",
    "template",
    "svg",
    "iframe",
    "object",
    "canvas",
    "audio",
    "video",
    "select",
    "button",
}
_VOID_TAGS = {
    "area",
    "base",
    "br",
    "col",
    "embed",
    "hr",
    "img",
    "input",
    "link",
    "meta",
    "source",
    "track",
    "wbr",
}
_BOILERPLATE_TAGS = {"nav", "aside", "header", "footer", "form", "dialog", "menu"}
_CONTAINER_TAGS = _BOILERPLATE_TAGS | {
    "main",
    "article",
    "section",
    "div",
    "center",
    "table",
    "td",
    "ul",
    "ol",
    "dl",
}
_TEXT_BLOCK_TAGS = {
    "p",
    "h1",
    "h2",
    "h3",
    "h4",
    "h5",
    "h6",
    "li",
    "dt",
    "dd",
    "tr",
    "th",
    "caption",
    "pre",
    "blockquote",
}
_TEXT_BLOCK_TAGS |= {
    "figure",
    "figcaption",
    "address",
    "details",
    "summary",
    "fieldset",
    "legend",
}

# Maps a start tag to the open elements that it implicitly closes.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
_IMPLIED_END_TAGS["tr"] = {"td", "th", "tr"}

# Keywords in a class, id or role attribute that indicate boilerplate.
_BOILERPLATE_NAME = re.compile(
    r"(?<![a-z])(?:ads?|advert[a-z]*|banner|breadcrumbs?|comments?|complementary|consent|contentinfo|cookies?"
    r"|footer|masthead|menu|modal|nav|navbar|navigation|newsletter|notice|pagination|popup|promo|related"
    r"|replies|share|sidebar|social|sponsor[a-z]*|subscribe|toolbar|widget)(?![a-z])"
)

_MARKUP = re.compile(
    r"""<(?:!--.*?(?:-->|\Z)|[!?][^>]*+>?|(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)>?)""",
    re.DOTALL,
)
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
_END_TAG_PATTERNS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])|\Z", re.IGNORECASE) for tag in _RAW_TEXT_TAGS
}
_SERIAL_NUMBER = re.compile("[-_][0-9]+|[0-9]{3,}")


@dataclass(eq=False)
class Node:
    """A layout node. Nodes at the same path have the same ``key`` across all pages of a host.

    Siblings with the same tag and name are merged into one node. Siblings that are unnamed, or differ only
    in a serial number, are distinguished by position.
    ``is_furniture`` is true if the markup identifies the node as boilerplate, such as a menu, footer or ad.
    """

    key: int
    parent: Node | None
    tag: str
    is_furniture: bool = False
    in_article: bool = False
    children: dict[str, Node] = field(default_factory=dict)


@dataclass(eq=False)
class Block:
    """A paragraph, heading or list item, and the node that directly contains it."""

    node: Node
    text: str
    link_chars: int
    is_headline: bool


class PageTree:
    """A parsed page. ``nodes`` lists parents before their children, and ``blocks`` is in document order."""

    def __init__(self, host: str, source: str) -> None:
        self.nodes = [Node(short_hash(host), None, "body")]
        self.blocks: list[Block] = []
        self._open: list[tuple[str, Node, bool]] = [("", self.nodes[0], False)]
        self._depth: Counter[str] = Counter()
        self._alike: Counter[tuple[Node, str]] = Counter()
        self._named: dict[tuple[Node, str, str], Node] = {}
        self._pieces: list[str] = []
        self._link_chars = 0
        pos = 0
        while markup := _MARKUP.search(source, pos):
            self._read_text(source[pos : markup.start()])
            pos = markup.end()
            is_end_tag, tag, attribute_text = markup.groups("")
            tag = tag.lower()
            if is_end_tag:
                self._end(tag)
            elif tag in _RAW_TEXT_TAGS:
                pos = (
                    pos
                    if attribute_text.endswith("/")
                    else _END_TAG_PATTERNS[tag].search(source, pos).start()
                )
            elif tag:
                self._start(tag, attribute_text)
        self._read_text(source[pos:])
        self._end_block()

    def _read_text(self, text: str) -> None:
        _, _, is_hidden = self._open[-1]
        if text and not is_hidden:
            self._pieces.append(
                html.unescape(re.sub(r"&#0*([0-9]{1,8})[0-9]*", r"&#\1", text))
            )
            self._link_chars += len(self._pieces[-1]) if self._depth["a"] else 0

    def _end_block(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            self.blocks.append(
                Block(
                    self._open[-1][1],
                    text,
                    min(self._link_chars, len(text)),
                    self._depth["h1"] > 0,
                )
            )
        self._pieces, self._link_chars = [], 0

    def _start(self, tag: str, attribute_text: str) -> None:
        attributes = {
            name: "".join(values)
            for name, *values in _ATTRIBUTE.findall(attribute_text.lower())
        }
        is_hidden = (
            tag in _NON_TEXT_TAGS
            or "hidden" in attributes
            or bool(_HIDDEN_STYLE.search(attributes.get("style", "")))
        )
        if tag in ("br", "hr"):
            self._end_block()
        elif tag in _CONTAINER_TAGS or tag in _TEXT_BLOCK_TAGS:
            self._end("p")
            while self._open[-1][0] in _IMPLIED_END_TAGS.get(tag, ()):
                self._end(self._open[-1][0])
            self._push(tag, self._node_for(tag, attributes), is_hidden)
        elif (
            (is_hidden or tag == "a")
            and tag not in _VOID_TAGS
            and not (is_hidden and attribute_text.endswith("/"))
        ):
            self._push(tag, self._open[-1][1], is_hidden)

    def _push(self, tag: str, node: Node, is_hidden: bool) -> None:
        self._open.append((tag, node, is_hidden or self._open[-1][2]))
        self._depth[tag] += 1

    def _end(self, tag: str) -> None:
        """Close the innermost open ``tag`` element, if any, along with its unclosed descendants."""
        if tag in _CONTAINER_TAGS or tag in _TEXT_BLOCK_TAGS:
            self._end_block()
        depth = self._depth[tag]
        while depth and self._depth[tag] == depth:
            self._depth[self._open.pop()[0]] -= 1

    def _node_for(self, tag: str, attributes: dict[str, str]) -> Node:
        parent = self._open[-1][1]
        name = " ".join(
            attributes[attr] for attr in ("class", "id", "role") if attributes.get(attr)
        )
        if not name and tag in _TEXT_BLOCK_TAGS:
            return parent
        if name and (parent, tag, name) in self._named:
            return self._named[parent, tag, name]
        style = f"{tag} {_SERIAL_NUMBER.sub('', name)}"
        self._alike[parent, style] += 1
        path_segment = f"{style} {self._alike[parent, style]}"
        in_article = parent.in_article or tag == "article"
        is_header = tag == "header" or "header" in name
        is_boilerplate = bool(_BOILERPLATE_NAME.search(name)) or (
            not in_article if is_header else tag in _BOILERPLATE_TAGS
        )
        node = Node(
            short_hash(path_segment, parent.key),
            parent,
            tag,
            is_boilerplate,
            in_article,
        )
        parent.children[path_segment] = self._named[parent, tag, name] = node
        self.nodes.append(node)
        return node


def short_hash(text: str, seed: int = 0) -> int:
    """Return a 63-bit hash of ``text``, which fits in a signed 64-bit column."""
    return xxhash.xxh3_64_intdigest(text.encode(errors="replace"), seed) >> 1
